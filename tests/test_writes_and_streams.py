"""Write order, unsafe destinations, commit markers, recovery, validated loads and stream restarts."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from ebbtide.plans.archive import archive_logins_result, run_archive_logins
from ebbtide.plans.purge import run_ttl_purge_all, ttl_purge_all
from ebbtide.sources.schemas import SCHEMAS
from ebbtide.sources.sinks import UnsafeDestination, assert_safe_destination, committed_tables
from ebbtide.sources.tables import SchemaMismatch, load_validated, read_declared
from ebbtide.streaming import newest
from ebbtide.streaming.newest import run_newest_per_group
from ebbtide.streaming.purge import run_purge_stream
from tests.bags import bag

D = dt.datetime


def _copy_tables(spark, src_root, dst_root, names):
    for name in names:
        spark.read.parquet(f"{src_root}/{name}.parquet").write.parquet(f"{dst_root}/{name}.parquet")


def test_archive_run_writes_in_order_and_reads_back(spark, small_dir, scratch_dir):
    root = f"{scratch_dir}/tables"
    _copy_tables(spark, small_dir, root, ["logins", "login_archive"])
    before = bag(spark.read.parquet(f"{root}/logins.parquet").collect())
    result = run_archive_logins(spark, root, f"{scratch_dir}/archive_new", f"{scratch_dir}/survivors")
    appended = spark.read.parquet(f"{scratch_dir}/archive_new")
    assert "archive_date" in appended.columns
    assert os.path.isdir(f"{scratch_dir}/archive_new/archive_date=2026-06-30")
    assert bag(spark.read.parquet(f"{scratch_dir}/survivors").collect()) == bag(result.live.kept.collect())
    assert bag(spark.read.parquet(f"{root}/logins.parquet").collect()) == before


def test_unsafe_destination_refused_before_any_write(spark, small_dir, scratch_dir):
    root = f"{scratch_dir}/tables"
    _copy_tables(spark, small_dir, root, ["logins", "login_archive"])
    with pytest.raises(UnsafeDestination):
        run_archive_logins(spark, root, f"{scratch_dir}/archive_new", f"{root}/logins.parquet/out")
    assert not os.path.exists(f"{scratch_dir}/archive_new")
    with pytest.raises(UnsafeDestination):
        assert_safe_destination(root, [f"{root}/logins.parquet"])
    assert_safe_destination(f"{scratch_dir}/elsewhere", [f"{root}/logins.parquet"])


def test_recovery_after_stop_between_writes(spark, small_dir, scratch_dir):
    root = f"{scratch_dir}/tables"
    _copy_tables(spark, small_dir, root, ["logins", "login_archive"])
    first = archive_logins_result(spark, root)
    survivors_once = bag(first.live.kept.collect())
    # Stop after the archive append: archive grows, live is unchanged.
    stopped = f"{scratch_dir}/stopped"
    _copy_tables(spark, root, stopped, ["logins"])
    first.archive.write.parquet(f"{stopped}/login_archive.parquet")
    again = archive_logins_result(spark, stopped)
    assert again.moved.count() == 0
    assert bag(again.live.kept.collect()) == survivors_once
    next_day = archive_logins_result(spark, stopped, "2026-07-01 03:00:00")
    moved_ids = [r.login_id for r in next_day.moved.select("login_id").collect()]
    archived = {r.login_id for r in first.archive.select("login_id").collect()}
    assert not set(moved_ids) & archived


def test_multi_table_run_commits_last(spark, small_dir, scratch_dir):
    paths = run_ttl_purge_all(spark, small_dir, f"{scratch_dir}/run")
    assert committed_tables(spark, f"{scratch_dir}/run") == paths
    counts = {r.table_name: r.rows_kept for r in ttl_purge_all(spark, small_dir).collect()}
    for name, path in paths.items():
        assert spark.read.parquet(path).count() == counts[name]


def test_validated_load_quarantines_and_rejects_drift(spark, scratch_dir):
    schema = SCHEMAS["logins"]
    rows = [(1, 10), (2, 10), (2, 11), (None, 12), (3, None)]
    base = spark.createDataFrame(rows, "login_id bigint, customer_id bigint")
    full = base.select(*[F.col(f.name) if f.name in base.columns else F.lit(None).cast(f.dataType).alias(f.name) for f in schema.fields])
    full.write.parquet(f"{scratch_dir}/raw")
    good, bad = load_validated(spark, f"{scratch_dir}/raw", schema, "login_id")
    assert sorted(r.login_id for r in good.collect()) == [1, 3]
    reasons = sorted((r.login_id or 0, r.reason) for r in bad.collect())
    assert reasons == [(0, "null login_id"), (2, "repeated login_id"), (2, "repeated login_id")]
    full.drop("api_key").write.parquet(f"{scratch_dir}/missing")
    with pytest.raises(SchemaMismatch):
        read_declared(spark, f"{scratch_dir}/missing", schema)
    full.withColumn("customer_id", F.col("customer_id").cast("string")).write.parquet(f"{scratch_dir}/retyped")
    with pytest.raises(SchemaMismatch):
        read_declared(spark, f"{scratch_dir}/retyped", schema)


def _login_files(spark, folder, parts, first=0):
    schema = SCHEMAS["logins"]
    for i, rows in enumerate(parts, start=first):
        df = spark.createDataFrame(rows, "login_id bigint, customer_id bigint, login_date timestamp_ntz")
        full = df.select(*[F.col(f.name) if f.name in df.columns else F.lit(None).cast(f.dataType).alias(f.name) for f in schema.fields])
        full.coalesce(1).write.parquet(f"{folder}/part{i}")


def test_stream_newest_survives_restart(spark, scratch_dir):
    src = f"{scratch_dir}/src"
    parts = [
        [(1, 1, D(2024, 1, 1)), (2, 2, D(2024, 1, 5))],
        [(3, 1, D(2024, 1, 1)), (4, 2, None)],
        [(5, None, D(2025, 1, 1)), (6, 3, D(2023, 1, 1))],
    ]
    _login_files(spark, src, parts[:2])
    state = f"{scratch_dir}/state"
    source = f"{src}/*"
    first = run_newest_per_group(spark, source, SCHEMAS["logins"], state, "customer_id", "login_date", "login_id", 1)
    assert sorted((r.customer_id, r.login_id) for r in first.collect()) == [(1, 3), (2, 4)]
    _login_files(spark, src, [parts[2]], first=2)
    final = run_newest_per_group(spark, source, SCHEMAS["logins"], state, "customer_id", "login_date", "login_id", 1)
    assert sorted((r.customer_id, r.login_id) for r in final.collect()) == [(1, 3), (2, 4), (3, 6)]


def test_stream_reads_its_last_snapshot_and_the_changes_since(spark, scratch_dir, monkeypatch):
    monkeypatch.setattr(newest, "FOLD_EVERY", 3)
    src, state = f"{scratch_dir}/src", f"{scratch_dir}/state"
    # Customer 1 has its newest login in the first file, customer 2 in the last but one.
    days = [9, 1, 2, 3, 4, 5, 6, 1]
    _login_files(spark, src, [[(10 * i + 1, 1, D(2024, 1, d)), (10 * i + 2, 2, D(2024, 2, i + 1 if i < 7 else 1))] for i, d in enumerate(days)])
    found = run_newest_per_group(spark, f"{src}/*", SCHEMAS["logins"], state, "customer_id", "login_date", "login_id", 1)
    assert sorted((r.customer_id, r.login_id) for r in found.collect()) == [(1, 1), (2, 62)]
    read = {f.split(f"{state}/")[1].rpartition("/")[0] for f in found.inputFiles()}
    assert read == {"snapshots/before=6", "changes/batch_id=6", "changes/batch_id=7"}


def test_purge_stream_restart_without_loss_or_repeats(spark, scratch_dir):
    schema = SCHEMAS["tokens"]
    src = f"{scratch_dir}/tokens"
    rows = [(i, i, "t", "v", i % 5, D(2025, 1, 1), D(2025, 1, 1) + dt.timedelta(days=30 * (i % 20))) for i in range(40)]
    df = spark.createDataFrame(rows, schema)
    df.filter("token_id < 20").coalesce(1).write.parquet(f"{src}/a")
    purge = F.col("status_id").isin(1, 2, 3) & (F.col("lastupdate_date") < F.lit("2026-03-30").cast("timestamp_ntz"))
    sink, cp = f"{scratch_dir}/sink", f"{scratch_dir}/cp"
    run_purge_stream(spark, f"{src}/*", schema, purge, sink, cp, 1)
    df.filter("token_id >= 20").coalesce(1).write.parquet(f"{src}/b")
    kept = run_purge_stream(spark, f"{src}/*", schema, purge, sink, cp, 1)
    expected = df.filter(~F.coalesce(purge, F.lit(False)))
    assert bag(kept.collect()) == bag(expected.collect())


def test_run_writers_leave_inputs_and_write_survivors(spark, small_dir, scratch_dir):
    from ebbtide.plans import archive, notify, purge

    split = purge.run_delete_where(spark, small_dir, f"{scratch_dir}/tokens")
    assert spark.read.parquet(f"{scratch_dir}/tokens").count() == split.kept.count()
    updated = purge.run_expire_stale_tokens(spark, small_dir, f"{scratch_dir}/tokens_expired")
    assert spark.read.parquet(f"{scratch_dir}/tokens_expired").count() == updated.count()
    trim = archive.run_trim_listed_accounts(spark, small_dir, f"{scratch_dir}/logins_trimmed")
    assert spark.read.parquet(f"{scratch_dir}/logins_trimmed").count() == trim.kept.count()
    paths = notify.run_purge_notifications(spark, small_dir, f"{scratch_dir}/notify")
    assert committed_tables(spark, f"{scratch_dir}/notify") == paths
    removed = {r.table_name: r.rows_removed for r in notify.chained_delete(spark, small_dir).collect()}
    for name, path in paths.items():
        total = spark.read.parquet(f"{small_dir}/{name}.parquet").count()
        assert spark.read.parquet(path).count() == total - removed[name]
    with pytest.raises(UnsafeDestination):
        purge.run_delete_where(spark, small_dir, f"{small_dir}/tokens.parquet")


def test_nightly_stages_resume_without_loss_or_repeats(spark, small_dir, scratch_dir):
    from ebbtide.plans.nightly import nightly, nightly_outputs, run_nightly

    whole = f"{scratch_dir}/whole"
    run_nightly(spark, small_dir, whole)
    resumed = f"{scratch_dir}/resumed"
    assert run_nightly(spark, small_dir, resumed, stop_after=4) == {}
    first_stages = sorted(d for d in os.listdir(resumed) if d != "_run")
    assert len(first_stages) == 4
    run_nightly(spark, small_dir, resumed)
    for stage in first_stages:
        assert len([d for d in os.listdir(f"{resumed}/{stage}") if d.startswith("attempt-")]) == 1
    a, b = nightly_outputs(spark, whole), nightly_outputs(spark, resumed)
    lazy = nightly(spark, small_dir)
    for name, df in lazy.tables.items():
        assert bag(a[name].collect()) == bag(df.collect()), name
        assert bag(b[name].collect()) == bag(df.collect()), name
    assert bag(a["retention_report"].collect()) == bag(lazy.report.collect())
    assert bag(b["retention_report"].collect()) == bag(lazy.report.collect())
    again = run_nightly(spark, small_dir, resumed)
    assert again == run_nightly(spark, small_dir, resumed)


def test_command_line_nightly_and_preview(spark, small_dir, scratch_dir, capsys):
    from ebbtide.__main__ import main

    assert main(["preview", "--root", small_dir]) == 0
    assert main(["nightly", "--root", small_dir, "--run-dir", f"{scratch_dir}/cli", "--as-of", "2026-06-30 03:00:00"]) == 0
    with pytest.raises(SystemExit):
        main(["nightly", "--root", small_dir, "--run-dir", f"{scratch_dir}/undated"])
    out = capsys.readouterr().out
    assert "archive_logins" in out and "purge_notification_errors" in out


def test_drain_and_validation_writers(spark, small_dir, scratch_dir):
    from ebbtide.plans import archive, audit

    paths = archive.run_archive_drain(spark, small_dir, f"{scratch_dir}/drain")
    deleted = archive.archive_drain_to_completion(spark, small_dir)
    live = spark.read.parquet(paths["logins"])
    total = spark.read.parquet(f"{small_dir}/logins.parquet").count()
    assert live.count() == total - deleted.count()
    assert live.join(deleted.select("login_id"), "login_id", "left_semi").count() == 0
    grown = spark.read.parquet(paths["login_archive"])
    assert grown.join(deleted.select("login_id"), "login_id", "left_semi").select("login_id").distinct().count() == deleted.count()
    checked = audit.run_load_and_validate_logins(spark, small_dir, f"{scratch_dir}/good", f"{scratch_dir}/bad")
    assert spark.read.parquet(f"{scratch_dir}/good").count() == checked.good.count() == total
    assert spark.read.parquet(f"{scratch_dir}/bad").count() == 0
    archive.run_failed_capped_pass(spark, small_dir, f"{scratch_dir}/farch", f"{scratch_dir}/flive")
    removed = archive.archive_failed_logins_capped_pass(spark, small_dir).count()
    assert spark.read.parquet(f"{scratch_dir}/flive").count() == spark.read.parquet(f"{small_dir}/failed_logins.parquet").count() - removed


def test_two_nightly_archive_runs_on_a_partitioned_archive(spark, small_dir, scratch_dir):
    from ebbtide.plans.archive import archive_logins_result, run_archive_logins
    from ebbtide.sources.tables import Tables

    day1 = f"{scratch_dir}/day1"
    spark.read.parquet(f"{small_dir}/logins.parquet").write.parquet(f"{day1}/logins")
    archive_dir = f"{scratch_dir}/archive/login_archive"
    spark.read.parquet(f"{small_dir}/login_archive.parquet").write.partitionBy("archive_date").parquet(archive_dir)
    tables1 = Tables(spark, day1, locations=(("logins", f"{day1}/logins"), ("login_archive", archive_dir)))
    first = run_archive_logins(spark, tables1, archive_dir, f"{scratch_dir}/day2/logins")
    moved = first.moved.count()
    archive_after = spark.read.parquet(archive_dir)
    assert archive_after.count() == spark.read.parquet(f"{small_dir}/login_archive.parquet").count() + moved
    tables2 = Tables(spark, day1, locations=(("logins", f"{scratch_dir}/day2/logins"), ("login_archive", archive_dir)))
    again = archive_logins_result(spark, tables2)
    assert again.moved.count() == 0
    assert again.live.removed.count() == 0
    nxt = archive_logins_result(spark, tables2, "2026-07-01 03:00:00")
    ids = nxt.moved.select("login_id")
    assert ids.count() == ids.distinct().count()
    assert ids.join(archive_after.select("login_id"), "login_id", "left_semi").count() == 0

