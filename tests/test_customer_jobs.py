"""Jobs on everything held on a customer: nothing else is touched, and nothing is left behind."""

from __future__ import annotations

import json
from collections import Counter

import pytest
from pyspark.sql import functions as F

from ebbtide.operators.archive import Exemption
from ebbtide.operators.masking import masked_id
from ebbtide.plans import archive, customers, notify, purge
from ebbtide.plans.common import tables
from ebbtide.plans.settings import EMPTIED_COLUMNS, MASKED_COLUMNS, SERVICE_ACCOUNTS
from ebbtide.sources.schemas import SCHEMAS
from ebbtide.sources.sinks import committed_tables
from ebbtide.sources.tables import Tables
from tests.bags import bag


def listed(c):
    """Some service accounts and some ordinary customers."""
    return SERVICE_ACCOUNTS.predicate(c) | (c % 3 == 0)


@pytest.mark.parametrize("data", ["small_dir", "odd_dir"])
def test_erasure_leaves_all_other_rows_and_nothing_to_erase(spark, data, scratch_dir, request):
    root = request.getfixturevalue(data)
    removed = {(r["table_name"], r["customer_id"]): r["rows_removed"] for r in customers.erase_customers(spark, root, listed).collect()}
    assert removed and min(removed.values()) > 0 and len({t for t, _ in removed}) > 9
    customers.run_erase_customers(spark, root, f"{scratch_dir}/out", listed)
    left = Tables(spark, f"{scratch_dir}/out", pattern="{root}/{name}")
    assert set(committed_tables(spark, f"{scratch_dir}/out")) == set(SCHEMAS)
    for name in SCHEMAS:
        before, after = (bag(t[name].collect()) for t in (tables(spark, root), left))
        assert not after - before
        assert sum((before - after).values()) == sum(n for (t, _), n in removed.items() if t == name)
    assert customers.erase_customers(spark, left, listed).count() == 0


def test_a_stopped_erasure_changes_no_table(spark, small_dir, scratch_dir, monkeypatch):
    import ebbtide.sources.sinks as sinks

    written = []

    def stops(df, by):
        written.append(df)
        if len(written) == 5:
            raise RuntimeError("stopped")
        return df

    monkeypatch.setattr(sinks, "_sorted", stops)
    with pytest.raises(RuntimeError):
        customers.run_erase_customers(spark, small_dir, f"{scratch_dir}/out")
    with pytest.raises(Exception, match="PATH_NOT_FOUND"):
        committed_tables(spark, f"{scratch_dir}/out")


@pytest.mark.parametrize("data", ["small_dir", "odd_dir"])
def test_exported_records_are_the_rows_an_erasure_removes(spark, data, request):
    root = request.getfixturevalue(data)
    records = customers.export_customer_records(spark, root, listed).collect()
    held = {(r["table_name"], r["customer_id"]): r["rows_removed"] for r in customers.erase_customers(spark, root, listed).collect()}
    assert Counter((r["table_name"], r["customer_id"]) for r in records) == held
    stored = tables(spark, root)["tokens"].filter(listed(F.col("customer_id"))).collect()
    as_text = lambda v: v.isoformat(timespec="microseconds") if hasattr(v, "isoformat") else v
    want = Counter(json.dumps({k: as_text(v) for k, v in r.asDict().items()}, sort_keys=True) for r in stored)
    assert Counter(json.dumps(json.loads(r["record"]), sort_keys=True) for r in records if r["table_name"] == "tokens") == want


def test_each_customer_has_a_folder_of_records(spark, small_dir, scratch_dir):
    customers.run_export_customer_records(spark, small_dir, f"{scratch_dir}/out")
    written = spark.read.text(f"{scratch_dir}/out")
    counts = {(r["table_name"], r["customer_id"]): r["count"] for r in written.groupBy("table_name", "customer_id").count().collect()}
    assert counts == {(r["table_name"], r["customer_id"]): r["rows_removed"] for r in customers.erase_customers(spark, small_dir).collect()}


@pytest.mark.parametrize("data", ["small_dir", "odd_dir"])
def test_a_legal_hold_keeps_rows_and_only_them(spark, data, scratch_dir, request):
    root = request.getfixturevalue(data)
    report = {(r["job"], r["table_name"]): (r["rows_removed"], r["rows_held"]) for r in customers.purge_under_legal_hold(spark, root).collect()}
    free = {(r["job"], r["table_name"]): r for r in customers.purge_under_legal_hold(spark, root, held=lambda c: F.lit(False)).collect()}
    assert len(report) == 14 and sum(held for _, held in report.values()) > 0
    assert all(sum(counts) == free[of]["rows_removed"] and free[of]["rows_held"] == 0 for of, counts in report.items())
    ttl = {r["table_name"]: r["rows_removed"] for r in purge.ttl_purge_all(spark, root).collect()}
    assert ttl == {name: sum(report[job, name]) for name, job in customers.PURGES.items()}
    customers.run_purge_under_legal_hold(spark, root, f"{scratch_dir}/out")
    after = Tables(spark, f"{scratch_dir}/out", pattern="{root}/{name}", locations=(("failed_logins", f"{root}/failed_logins.parquet"),))
    for name in {name for _, name in report}:
        old, new = bag(tables(spark, root)[name].collect()), bag(after[name].collect())
        assert not new - old
        assert sum((old - new).values()) == sum(removed for (_, of), (removed, _) in report.items() if of == name)


SECRET = "made up for this test"


def test_masked_tables_keep_their_shape_and_links(spark, odd_dir):
    masked = customers.masked_tables(spark, odd_dir, SECRET)
    seen: dict[str, dict] = {}
    for name, copy in masked.items():
        original = tables(spark, odd_dir)[name]
        assert copy.dtypes == original.dtypes
        # Both are read in the same order, since nothing is shuffled.
        for old, new in zip(original.collect(), copy.collect(), strict=True):
            for column, value in old.asDict().items():
                if column in EMPTIED_COLUMNS or value is None:
                    assert new[column] is None
                elif column in MASKED_COLUMNS:
                    assert new[column] != value and seen.setdefault(column, {}).setdefault(value, new[column]) == new[column]
                else:
                    assert new[column] == value
    assert set(seen) == set(MASKED_COLUMNS) and all(len(set(m.values())) == len(m) for m in seen.values())
    again, other = (customers.mask_tables_for_development(spark, odd_dir, s).first() for s in (SECRET, SECRET + "!"))
    assert again == masked["logins"].first() and other["customer_id"] != again["customer_id"]


def test_jobs_select_the_same_rows_in_a_masked_copy(spark, small_dir, scratch_dir):
    customers.run_mask_tables_for_development(spark, small_dir, f"{scratch_dir}/out", SECRET)
    copy = Tables(spark, f"{scratch_dir}/out", pattern="{root}/{name}")
    accounts = tables(spark, small_dir)["logins"].filter(SERVICE_ACCOUNTS.predicate(F.col("customer_id"))).select(masked_id(SECRET, "customer_id", F.col("customer_id"))).distinct()
    listed = Exemption(ids=tuple(r[0] for r in accounts.collect()))
    ids = lambda df: sorted(r["login_id"] for r in df.collect())
    assert ids(archive.archive_logins(spark, copy, exempt=listed)) == ids(archive.archive_logins(spark, small_dir))
    assert ids(archive.trim_listed_accounts(spark, copy, listed)) == ids(archive.trim_listed_accounts(spark, small_dir))
    keys = lambda root: bag(notify.purge_notifications(spark, root).collect())
    assert keys(copy) == keys(small_dir)
