"""Undone runs, dropped copies and repeated updates keep every row that they should."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from ebbtide.operators.copies import undo_run
from ebbtide.operators.updates import update_until_stable
from ebbtide.plans import mending, notify
from ebbtide.plans.common import tables
from ebbtide.plans.settings import NOTIFICATION_TABLES
from ebbtide.sources.tables import Tables
from tests.bags import bag

WRITTEN = "{root}/{name}"


def both(data):
    return pytest.mark.parametrize("root", data.split(), indirect=True)


@pytest.fixture()
def root(request):
    return request.getfixturevalue(request.param)


@both("small_dir odd_dir")
def test_an_undone_run_loses_no_login_and_returns_nothing_twice(spark, root, scratch_dir):
    before = tables(spark, root)
    returned = mending.restore_archive_run(spark, root)
    mending.run_restore_archive_run(spark, root, f"{scratch_dir}/out")
    after = Tables(spark, f"{scratch_dir}/out", pattern=WRITTEN)
    assert returned.count() > 0
    assert bag(after["logins"].collect()) == bag(before["logins"].collect()) + bag(returned.collect())
    ids = lambda t: {r[0] for n in ("logins", "login_archive") for r in t[n].select("login_id").collect()}
    assert ids(after) == ids(before)
    assert after["logins"].count() == after["logins"].select("login_id").distinct().count()
    other_days = F.col("archive_date") != F.lit("2026-06-30").cast("date")
    assert bag(after["login_archive"].filter(other_days).collect()) == bag(before["login_archive"].filter(other_days).collect())
    assert mending.restore_archive_run(spark, after).count() == 0


def test_logins_archived_in_several_versions_stay_archived(spark):
    live = spark.createDataFrame([(1, "a"), (9, "live")], "id bigint, text string")
    rows = [(1, "old", "x", 1), (2, "a", "x", 1), (2, "a", "y", 1), (3, "a", "x", 1), (3, "A", "x", 1), (4, None, "x", 1), (4, "", "x", 1), (5, None, "x", 1), (6, "b", "x", 2), (None, "c", "x", 1), (7, "d", "x", None)]
    archive = spark.createDataFrame(rows, "id bigint, text string, more string, run int")
    undone = undo_run(live, archive, "id", F.col("run") == 1)
    assert bag(undone.returned.collect()) == bag([(2, "a"), (5, None)])
    assert {r["id"] for r in undone.conflicts.collect()} == {3, 4}
    assert bag(undone.archive.collect()) == bag([r for r in rows if r[0] in (3, 4, 6, None, 7)])


@both("small_dir odd_dir")
def test_archives_without_copies_keep_every_differing_row(spark, root, scratch_dir):
    removed = mending.dedupe_login_archives(spark, root).collect()
    mending.run_dedupe_login_archives(spark, root, f"{scratch_dir}/out")
    after = Tables(spark, f"{scratch_dir}/out", pattern=WRITTEN)
    for name in mending.LOGIN_ARCHIVES:
        old, new = (t[name] for t in (tables(spark, root), after))
        gone = bag(old.collect()) - bag(new.collect())
        assert not bag(new.collect()) - bag(old.collect())
        assert sum(gone.values()) == sum(r["rows_removed"] for r in removed if r["table_name"] == name) > 0
        versions = lambda df: {tuple(r) for r in df.drop("archive_date").collect()}
        assert versions(old) == versions(new)
    differing = spark.read.parquet(f"{scratch_dir}/out/differing_logins")
    several = after["login_archive"].groupBy("login_id").count().filter("count > 1").count()
    assert differing.filter("table_name = 'login_archive'").count() == several
    assert mending.dedupe_login_archives(spark, after).count() == 0


def test_updates_repeat_until_nothing_changes_whatever_the_cap(spark):
    rows = [(i, n, None if i % 5 == 0 else "x") for i, n in enumerate([0, 1, 1, 3, 7, None, 2, 2, 9, 0])] * 2
    df = spark.createDataFrame(rows, "id int, n int, note string")
    step = {"n": F.col("n") + 1, "note": F.lit("x")}
    runs = {cap: update_until_stable(df, F.col("n") < 5, step, cap) for cap in (None, 1, 4, 100)}
    final = lambda r: (r[0], r[1] if r[1] is None or r[1] >= 5 else 5, r[2] if r[1] is None or r[1] >= 5 else "x")
    for updated in runs.values():
        assert bag(updated.table.collect()) == bag(map(final, rows))
        assert bag(updated.changed.collect()) == bag(final(r) for r in rows if r[1] is not None and r[1] < 5)
    needed = 2 * (5 + 4 + 4 + 2 + 3 + 3 + 5)
    assert [u.passes for u in runs.values()] == [6, needed + 1, -(-needed // 4) + 1, 6]


def test_updates_that_change_no_value_change_no_row(spark):
    df = spark.createDataFrame([(1, "a", None), (2, None, None)], "id int, a string, b string")
    same = update_until_stable(df, F.lit(True), {"a": F.col("a"), "b": F.lit(None)})
    assert (same.changed.count(), same.passes) == (0, 1) and bag(same.table.collect()) == bag(df.collect())
    with pytest.raises(ValueError, match="missing"):
        update_until_stable(df, F.lit(True), {"c": F.lit(1)})


@both("small_dir odd_dir")
def test_updated_tables_are_written_whole(spark, root, scratch_dir):
    changed, passes = mending.write_update(spark, root, f"{scratch_dir}/out")
    archive = tables(spark, root)["failed_login_archive"]
    redacted = archive.withColumns({c: F.lit(None).cast("string") for c in ("ip_address", "device_id")})
    assert bag(spark.read.parquet(f"{scratch_dir}/out").collect()) == bag(redacted.collect())
    assert (changed, passes) == (archive.filter("ip_address is not null or device_id is not null").count(), 2)


@both("small_dir odd_dir")
def test_purged_leftovers_and_survivors_are_the_input(spark, root, scratch_dir):
    splits = notify.leftover_splits(spark, root)
    notify.run_purge_notification_leftovers(spark, root, f"{scratch_dir}/out")
    after = Tables(spark, f"{scratch_dir}/out", pattern=WRITTEN)
    for name in NOTIFICATION_TABLES:
        assert bag(after[name].collect()) + bag(splits[name].removed.collect()) == bag(tables(spark, root)[name].collect())
    assert notify.purge_notification_leftovers(spark, after).count() == 0
