"""Writers can be repeated after a stop, never touch their inputs and refuse tables they would damage."""

from __future__ import annotations

import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from ebbtide.plans import archive, nightly, notify, purge
from ebbtide.sources import Tables, tables as sources
from ebbtide.sources.schemas import SCHEMAS
from ebbtide.sources.sinks import UnsafeDestination, overlaps
from ebbtide.sources.tables import SchemaMismatch, load_validated
from tests.bags import bag

LOGIN_JOBS = {
    "logins": ("login_archive", archive.run_archive_logins),
    "failed_logins": ("failed_login_archive", archive.run_archive_failed_logins),
}


def _copies(df):
    """How often each archived id occurs."""
    return Counter(r.login_id for r in df.select("login_id").collect())


@pytest.mark.parametrize("live", LOGIN_JOBS)
def test_repeat_after_stop_appends_nothing_to_a_separate_archive(spark, small_dir, scratch_dir, live):
    _, run = LOGIN_JOBS[live]
    dest = f"{scratch_dir}/archive"
    first = run(spark, small_dir, dest, f"{scratch_dir}/lost")
    once = _copies(spark.read.parquet(dest))
    assert once and max(once.values()) == 1
    # The survivors of the first run count as lost: the same call is made again.
    run(spark, small_dir, dest, f"{scratch_dir}/survivors")
    assert _copies(spark.read.parquet(dest)) == once
    kept = spark.read.parquet(f"{scratch_dir}/survivors")
    assert bag(kept.unionByName(first.live.removed).collect()) == bag(spark.read.parquet(f"{small_dir}/{live}.parquet").collect())


@pytest.mark.parametrize("live", LOGIN_JOBS)
def test_repeat_after_stop_appends_nothing_in_place(spark, small_dir, scratch_dir, live):
    name, run = LOGIN_JOBS[live]
    dest = f"{scratch_dir}/{name}"
    spark.read.parquet(f"{small_dir}/{name}.parquet").write.partitionBy("archive_date").parquet(dest)
    tables = Tables(spark, small_dir, locations=((name, dest),))
    before = _copies(spark.read.parquet(dest))
    run(spark, tables, dest, f"{scratch_dir}/lost")
    once = _copies(spark.read.parquet(dest))
    assert all(n == 1 for n in (once - before).values()) and once != before
    run(spark, tables, dest, f"{scratch_dir}/survivors")
    assert _copies(spark.read.parquet(dest)) == once


def test_destinations_are_refused_before_any_write(spark, small_dir, scratch_dir):
    root = f"{scratch_dir}/tables"
    for name in ("logins", "login_archive"):
        spark.read.parquet(f"{small_dir}/{name}.parquet").write.parquet(f"{root}/{name}.parquet")
    files = sorted(os.listdir(f"{root}/logins.parquet"))
    for dest in (f"{root}/logins.parquet", f"{root}/logins.parquet/new", root, f"{root}/login_archive.parquet/new"):
        with pytest.raises(UnsafeDestination):
            archive.run_archive_logins(spark, root, dest, f"{scratch_dir}/survivors")
    assert sorted(os.listdir(f"{root}/logins.parquet")) == files
    spark.range(1).write.parquet(f"{scratch_dir}/taken")
    with pytest.raises(FileExistsError):
        archive.run_archive_logins(spark, root, f"{scratch_dir}/archive", f"{scratch_dir}/taken")
    assert not os.path.exists(f"{scratch_dir}/archive") and not os.path.exists(f"{scratch_dir}/survivors")


def test_locations_are_compared_as_the_file_system_resolves_them(spark):
    here = os.getcwd()
    assert overlaps("data/logins/out", f"{here}/data/logins")
    assert overlaps(f"file://{here}/data/../data/logins", "data/logins/")
    assert overlaps("file:/data/logins/out", "/data/logins")
    assert not overlaps("/data/logins2", "/data/logins")
    assert not overlaps("hdfs://one/data/logins", "hdfs://two/data/logins")


def test_writers_refuse_columns_they_would_lose(spark, small_dir, scratch_dir):
    stored = spark.read.parquet(f"{small_dir}/tokens.parquet")
    stored.withColumn("note", F.lit("x")).write.parquet(f"{scratch_dir}/tokens.parquet")
    with pytest.raises(SchemaMismatch, match="note"):
        purge.run_purge(spark, scratch_dir, "tokens", f"{scratch_dir}/out")
    assert not os.path.exists(f"{scratch_dir}/out")
    assert purge.purge_tokens(spark, scratch_dir).count() == purge.purge_tokens(spark, small_dir).count()


def test_load_checks_every_file(spark, small_dir, scratch_dir):
    schema = SCHEMAS["logins"]
    good = spark.read.parquet(f"{small_dir}/logins.parquet").limit(50)
    for case, bad in (("lacks", good.drop("customer_id")), ("retyped", good.withColumn("customer_id", F.col("customer_id").cast("string")))):
        folder = f"{scratch_dir}/{case}"
        good.repartition(3).write.parquet(folder)
        load_validated(spark, folder, schema, "login_id")
        bad.coalesce(1).write.mode("append").parquet(folder)
        with pytest.raises(SchemaMismatch, match="customer_id"):
            load_validated(spark, folder, schema, "login_id")


def test_one_bad_file_among_good_ones_stops_a_writer(spark, small_dir, scratch_dir):
    good = spark.read.parquet(f"{small_dir}/tokens.parquet")
    good.repartition(3).write.parquet(f"{scratch_dir}/tokens.parquet")
    good.limit(5).drop("status_id").coalesce(1).write.mode("append").parquet(f"{scratch_dir}/tokens.parquet")
    with pytest.raises(SchemaMismatch, match="status_id"):
        purge.run_purge(spark, scratch_dir, "tokens", f"{scratch_dir}/out")
    assert not os.path.exists(f"{scratch_dir}/out")


def test_one_job_clears_all_good_files(spark, small_dir, scratch_dir):
    spark.read.parquet(f"{small_dir}/login_archive.parquet").write.partitionBy("archive_date").parquet(f"{scratch_dir}/a b")
    parts = spark.read.parquet(f"{scratch_dir}/a b").inputFiles()
    assert len(parts) > 1 and sources._doubtful(spark, list(parts), SCHEMAS["login_archive"]) == []
    for name, schema in SCHEMAS.items():
        files = list(spark.read.parquet(f"{small_dir}/{name}.parquet").inputFiles())
        assert sources._doubtful(spark, [*files, "unknown://store/file"], schema) == ["unknown://store/file"], name


def test_nightly_run_keeps_its_instant_inputs_and_columns(spark, small_dir, mid_dir, scratch_dir):
    run = f"{scratch_dir}/run"
    nightly.run_nightly(spark, small_dir, run, "2026-06-30 03:00:00", stop_after=0)
    with pytest.raises(ValueError, match="2026-06-30"):
        nightly.run_nightly(spark, small_dir, run, "2026-12-30 03:00:00", stop_after=0)
    with pytest.raises(ValueError, match="2026-06-30"):
        nightly.run_nightly(spark, mid_dir, run, "2026-06-30 03:00:00", stop_after=0)
    nightly.run_nightly(spark, small_dir, run, "2026-06-30 03:00:00", stop_after=0)
    spark.read.parquet(f"{small_dir}/logins.parquet").drop("customer_id").write.parquet(f"{scratch_dir}/logins")
    broken = Tables(spark, small_dir, locations=(("logins", f"{scratch_dir}/logins"),))
    with pytest.raises(SchemaMismatch):
        nightly.run_nightly(spark, broken, f"{scratch_dir}/other")
    assert not os.path.exists(f"{scratch_dir}/other")


def test_purge_writers_keep_every_row_that_is_not_removed(spark, small_dir, scratch_dir):
    split = purge.run_purge(spark, small_dir, "tokens", f"{scratch_dir}/tokens")
    rows = spark.read.parquet(f"{scratch_dir}/tokens").unionByName(split.removed)
    assert bag(rows.collect()) == bag(spark.read.parquet(f"{small_dir}/tokens.parquet").collect())
    paths = notify.run_purge_notification_errors(spark, small_dir, f"{scratch_dir}/notify")
    removed = {r.table_name: r.n for r in notify.purge_notification_errors(spark, small_dir).groupBy("table_name").agg(F.sum("rows_removed").alias("n")).collect()}
    for name, path in paths.items():
        kept, whole = spark.read.parquet(path), spark.read.parquet(f"{small_dir}/{name}.parquet")
        assert kept.count() + removed.get(name, 0) == whole.count()
        assert not bag(kept.collect()) - bag(whole.collect())
