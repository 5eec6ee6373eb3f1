"""Every writer leaves exactly the rows its job does not remove: survivors plus removed rows are the input."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from ebbtide.plans import archive, notify, purge
from ebbtide.plans.settings import NOTIFICATION_TABLES, TTL_RULES
from tests.bags import bag

AS_OF = "2026-06-30 03:00:00"


def _table(spark, root, name):
    return spark.read.parquet(f"{root}/{name}.parquet")


ONE_TABLE = {
    **{f"purge {t}": (t, lambda s, r, d, t=t: purge.run_purge(s, r, t, d)) for t in TTL_RULES},
    "purge tokens in batches": ("tokens", purge.run_budgeted_purge),
    "purge by age": ("transaction_log", purge.run_ttl_purge),
    "delete by status": ("tokens", purge.run_delete_where),
    "trim accounts": ("logins", archive.run_trim_listed_accounts),
    "delete archived today": ("logins", archive.run_reconcile_archived),
    "delete archived": ("logins", archive.run_delete_by_keys),
}


@pytest.mark.parametrize("job", ONE_TABLE)
def test_survivors_and_removed_rows_are_the_input(spark, odd_dir, scratch_dir, job):
    name, run = ONE_TABLE[job]
    split = run(spark, odd_dir, f"{scratch_dir}/out")
    before = _table(spark, odd_dir, name)
    kept = spark.read.parquet(f"{scratch_dir}/out").select(*before.columns)
    assert bag(kept.collect()) + bag(split.removed.select(*before.columns).collect()) == bag(before.collect())


CASCADES = {
    "old details": (notify.run_purge_notifications, notify.stale_keys),
    "old errors": (notify.run_purge_notification_errors, notify.errored_keys),
    "first old details": (notify.run_purge_notifications_capped_pass, notify.capped_keys),
    "first old errors": (notify.run_purge_notification_errors_capped_pass, notify.capped_error_keys),
}


@pytest.mark.parametrize("job", CASCADES)
def test_cascades_remove_whole_keys_and_nothing_else(spark, small_dir, scratch_dir, job):
    run, keys_of = CASCADES[job]
    paths = run(spark, small_dir, f"{scratch_dir}/out")
    keys = [r[0] for r in keys_of(spark, small_dir).collect()]
    assert keys
    for name in NOTIFICATION_TABLES:
        before = _table(spark, small_dir, name)
        stay = before.filter(~F.coalesce(F.col("notification_key").isin(keys), F.lit(False)))
        assert bag(spark.read.parquet(paths[name]).select(*before.columns).collect()) == bag(stay.collect())


@pytest.mark.parametrize("live, run, deleted", [
    ("logins", archive.run_capped_pass, archive.archive_logins_capped_pass),
    ("failed_logins", archive.run_failed_capped_pass, archive.archive_failed_logins_capped_pass),
])
def test_capped_passes_delete_what_they_report(spark, small_dir, scratch_dir, live, run, deleted):
    run(spark, small_dir, f"{scratch_dir}/archive", f"{scratch_dir}/live")
    before = _table(spark, small_dir, live)
    kept = spark.read.parquet(f"{scratch_dir}/live").select(*before.columns)
    gone = deleted(spark, small_dir).select(*before.columns)
    assert gone.count() > 0
    assert bag(kept.collect()) + bag(gone.collect()) == bag(before.collect())


def test_archive_then_purge_keeps_every_row_not_expired(spark, small_dir, scratch_dir):
    paths = archive.run_archive_then_purge(spark, small_dir, f"{scratch_dir}/out")
    grown = archive.append_archive(spark, small_dir)
    kept = spark.read.parquet(paths["login_archive"]).select(*grown.columns)
    gone = archive.archive_then_purge_logins(spark, small_dir).select(*grown.columns)
    assert bag(kept.collect()) + bag(gone.collect()) == bag(grown.collect())


def test_a_statement_leaves_the_callers_views_alone(spark, small_dir):
    spark.range(3).createOrReplaceTempView("login_archive")
    try:
        removed = purge.run_retention_script(spark, small_dir).count()
        assert spark.table("login_archive").count() == 3
    finally:
        spark.catalog.dropTempView("login_archive")
    assert removed == purge.run_retention_script(spark, small_dir).count()


def test_ranks_do_not_depend_on_shuffle_reuse(spark, mid_dir):
    from ebbtide.plans.audit import recency_rank

    want = bag(recency_rank(spark, mid_dir).collect())
    spark.conf.set("spark.sql.exchange.reuse", "false")
    try:
        assert bag(recency_rank(spark, mid_dir).collect()) == want
    finally:
        spark.conf.unset("spark.sql.exchange.reuse")


def test_heads_reach_the_budget_with_ties_nulls_and_large_ids(spark):
    from ebbtide.operators.purge import head_by_lead

    ids = [None] * 40 + [2**53 + i // 3 for i in range(900)]
    frame = spark.createDataFrame([(i,) for i in ids], "id bigint")
    for nulls_first in (True, False):
        for budget in (1, 39, 41, 500, 900, 930, 940, 5000):
            head, rest = head_by_lead(frame, "id", budget, nulls_first)
            place = lambda v: (v is not None, v or 0) if nulls_first else (v is None, v or 0)
            first = sorted((place(r.id) for r in head.collect()))
            others = [place(r.id) for r in rest.collect()]
            assert len(first) + len(others) == len(ids)
            assert len(first) >= min(budget, len(ids))
            assert not others or first[-1] < min(others)
