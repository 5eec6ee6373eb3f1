"""Laws the jobs promise, checked on the stored tables, and the shape of key plans."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from ebbtide.operators.purge import apply_rule
from ebbtide.operators.split import split_where
from ebbtide.plans import archive, audit, nightly, notify, purge
from ebbtide.plans.common import tables
from ebbtide.plans.settings import LOGIN_ARCHIVE_POLICY, TTL_RULES
from tests.bags import bag


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_purges_split_input_as_bag_and_are_idempotent(spark, odd_dir):
    t = tables(spark, odd_dir)
    for name, rule in TTL_RULES.items():
        df = t[name]
        split = apply_rule(df, rule, "2026-06-30 03:00:00")
        assert split.kept.count() + split.removed.count() == df.count(), name
        assert apply_rule(split.kept, rule, "2026-06-30 03:00:00").removed.count() == 0, name


def test_estimate_equals_removed_counts(spark, odd_dir):
    est = {r.table_name: r.estimated_rows for r in purge.retention_volume_estimate(spark, odd_dir).collect()}
    real = {n: purge.purge_split(spark, odd_dir, n).removed.count() for n in TTL_RULES}
    assert est == {k: float(v) for k, v in real.items()}


def test_archive_rerun_law(spark, odd_dir):
    result = archive.archive_logins_result(spark, odd_dir)
    from ebbtide.operators.archive import archive_move

    again = archive_move(result.live.kept, result.archive, LOGIN_ARCHIVE_POLICY, "2026-06-30 03:00:00")
    assert again.moved.count() == 0
    assert again.live.removed.count() == 0
    moved_ids = result.moved.select("login_id")
    assert moved_ids.count() == moved_ids.distinct().count()


def test_trim_keeps_one_row_per_listed_account(spark, small_dir):
    logins = tables(spark, small_dir)["logins"]
    split = archive.trim_split(logins)
    left = split.kept.filter(F.col("customer_id") >= 7_000_000_000).groupBy("customer_id").count()
    assert {r["count"] for r in left.collect()} == {1}
    assert split.kept.count() + split.removed.count() == logins.count()


def test_keep_latest_law(spark, odd_dir):
    failed = tables(spark, odd_dir)["failed_logins"]
    removed = audit.keep_latest(spark, odd_dir).select("login_id")
    kept = failed.filter(F.col("customer_id").isNotNull()).join(removed, "login_id", "left_anti")
    per = kept.groupBy("customer_id").count().join(
        failed.groupBy("customer_id").agg(F.count(F.lit(1)).alias("n")), "customer_id"
    )
    assert per.filter(F.col("count") != F.least(F.lit(3), F.col("n"))).count() == 0


def test_cascade_leaves_no_key_and_no_new_orphans(spark, odd_dir):
    before = {r.table_name: r.orphan_rows for r in notify.notification_orphans(spark, odd_dir).collect()}
    keys = notify.errored_keys(spark, odd_dir)
    from ebbtide.operators.cascade import cascade_purge

    frames = {n: tables(spark, odd_dir)[n] for n in ("notification_details", "notification_errors", "notification_requests")}
    splits = cascade_purge(frames, keys, "notification_key")
    for name, sp in splits.items():
        assert sp.kept.join(keys, "notification_key", "left_semi").count() == 0
        assert sp.kept.count() + sp.removed.count() == frames[name].count()
    req = splits["notification_requests"].kept.select("notification_key")
    for child in ("notification_details", "notification_errors"):
        orphans = splits[child].kept.filter(F.col("notification_key").isNotNull()).join(req, "notification_key", "left_anti").count()
        assert orphans <= before[child]


def test_drain_deletes_each_login_once_within_caps(spark, small_dir):
    out = archive.archive_drain_to_completion(spark, small_dir)
    assert out.count() == out.select("login_id").distinct().count()
    assert out.groupBy("pass").count().filter(F.col("count") > 1000).count() == 0


def test_nightly_report_matches_single_jobs(spark, small_dir):
    report = {(r.job, r.table_name): (r.rows_added, r.rows_removed) for r in nightly.nightly_retention_run(spark, small_dir).collect()}
    assert len(report) == 18
    assert report[("archive_logins", "login_archive")][0] == archive.archive_logins(spark, small_dir).count()
    for job, table in nightly.TTL_JOBS[2:]:
        assert report[(job, table)][1] == purge.purge_split(spark, small_dir, table).removed.count()


def test_uncapped_ttl_has_no_shuffle_and_pushes_filters(spark, mid_dir):
    df = purge.purge_tokens(spark, mid_dir)
    plan = _plan(df)
    assert "Exchange" not in plan
    assert "PushedFilters: [IsNotNull(lastupdate_date)" in plan or "LessThan(lastupdate_date" in plan


def test_archive_plan_has_no_python_udf_and_prunes_columns(spark, mid_dir):
    plan = _plan(archive.archive_logins(spark, mid_dir))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    ttl = _plan(purge.ttl_purge_all(spark, mid_dir))
    assert "request_body" not in ttl


def test_split_is_partition_independent(spark, odd_dir):
    logins = tables(spark, odd_dir)["logins"]
    a = archive.archive_logins_result(spark, odd_dir).moved
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        b = archive.archive_logins_result(spark, odd_dir).moved
        assert bag(a.collect()) == bag(b.collect())
        r3 = bag(audit.recency_rank(spark, odd_dir).collect())
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert r3 == bag(audit.recency_rank(spark, odd_dir).collect())
    assert split_where(logins, F.lit(None).cast("boolean")).kept.count() == logins.count()


def test_semi_join_right_side_is_collapsed_before_its_shuffle(spark, mid_dir):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = _plan(notify.semi_join(spark, mid_dir))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert "HashAggregate(keys=[notification_key" in plan
    assert plan.count("Exchange hashpartitioning(notification_key") == 2


def test_rank_range_partitions_instead_of_one_window_per_group(spark, mid_dir):
    plan = _plan(audit.recency_rank(spark, mid_dir))
    assert "rangepartitioning(customer_id" in plan
    assert "BroadcastExchange" in plan


def test_rank_branches_share_one_range_shuffle(spark, mid_dir):
    df = audit.recency_rank(spark, mid_dir)
    df.collect()
    final = df._jdf.queryExecution().executedPlan().toString()
    assert "isFinalPlan=true" in final
    assert "ReusedExchange" in final


def test_archive_merge_is_repeatable(spark, odd_dir):
    from ebbtide.operators.archive import flag_rows, merge_into_archive, to_archive_shape
    from ebbtide.plans.settings import FAILED_LOGIN_ARCHIVE_POLICY

    t = tables(spark, odd_dir)
    archive = t["failed_login_archive"]
    flagged = flag_rows(t["failed_logins"], FAILED_LOGIN_ARCHIVE_POLICY, "2026-06-30 03:00:00")
    candidates = to_archive_shape(flagged.filter("surplus or aged").drop("surplus", "aged"), archive.columns, FAILED_LOGIN_ARCHIVE_POLICY, "2026-06-30 03:00:00")
    once = merge_into_archive(archive, candidates, "login_id")
    twice = merge_into_archive(once, candidates, "login_id")
    assert bag(once.collect()) == bag(twice.collect())
    assert bag(once.collect()) == bag(archive_upsert_rows(spark, odd_dir))


def archive_upsert_rows(spark, root):
    from ebbtide.plans.archive import archive_upsert

    return archive_upsert(spark, root).collect()


@pytest.mark.parametrize("query", [notify.purge_notifications, notify.chained_delete])
def test_cascade_key_set_and_guard_are_computed_once(spark, mid_dir, query):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = query(spark, mid_dir)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    # The key set is the only anti join; it meets the counts of all tables in the only semi join.
    assert plan.count("LeftAnti") == 1
    assert plan.count("LeftSemi") == 1


def test_forecast_nights_add_up_to_the_last_night(spark, odd_dir):
    forecast = purge.purge_forecast_week(spark, odd_dir)
    totals = {r.table_name: r.total for r in forecast.groupBy("table_name").agg(F.sum("rows_due").alias("total")).collect()}
    for name in TTL_RULES:
        assert totals[name] == purge.purge_split(spark, odd_dir, name, "2026-07-06 03:00:00").removed.count(), name


def test_report_batches_add_up(spark, odd_dir):
    report = purge.retention_report(spark, odd_dir).collect()
    removed = {r.table_name: r.rows_removed for r in purge.ttl_purge_all(spark, odd_dir).collect()}
    for name, n in removed.items():
        rows = sorted((r for r in report if r.table_name == name), key=lambda r: r.batch)
        assert rows[-1].running_total == min(n, 200_000)
        assert sum(r.rows_removed for r in rows) == min(n, 200_000)
        assert all(r.rows_removed == 1000 for r in rows[:-1])
        assert rows[-1].batches == len(rows) or (n == 0 and rows[-1].batch == 0)


def test_integrity_counts_agree_with_plain_counts(spark, odd_dir):
    t = tables(spark, odd_dir)
    rows = {r.table_name: r for r in audit.archive_integrity_check(spark, odd_dir).collect()}
    for archive_name in ("login_archive", "failed_login_archive"):
        archive = t[archive_name]
        r = rows[archive_name]
        assert r.archive_rows == archive.count()
        assert r.identical_extra_rows == archive.count() - archive.distinct().count()
        assert r.repeated_ids == archive.groupBy("login_id").count().filter("count > 1").count()


def test_customer_summary_agrees_with_preview(spark, odd_dir):
    summary = audit.customer_retention_summary(spark, odd_dir).agg(F.sum("surplus").alias("s"), F.sum("aged").alias("a")).collect()[0]
    preview = archive.retention_preview(spark, odd_dir).filter(F.col("customer_id").isNotNull())
    assert summary.s == preview.filter("surplus").count()
    assert summary.a == preview.filter("aged").count()


def test_service_activity_counts_every_service_login(spark, odd_dir):
    total = audit.service_account_activity(spark, odd_dir).agg(F.sum("logins")).collect()[0][0] or 0
    assert total == tables(spark, odd_dir)["logins"].filter(F.col("customer_id") >= 7_000_000_000).count()


def test_distinct_key_copies_add_up_to_the_archive(spark, odd_dir):
    copies = audit.distinct_keys(spark, odd_dir)
    assert copies.agg(F.sum("copies")).collect()[0][0] == tables(spark, odd_dir)["login_archive"].count()
    assert copies.count() == copies.select("login_id").distinct().count()


def test_union_sweeps_match_preview_flags(spark, odd_dir):
    sweeps = archive.union_sweeps(spark, odd_dir)
    preview = archive.retention_preview(spark, odd_dir)
    assert sweeps.filter("sweep = 'surplus'").count() == preview.filter("surplus").count()
    assert sweeps.filter("sweep = 'aged'").count() == preview.filter("aged").count()


def test_backlog_rows_due_equal_purge_counts(spark, odd_dir):
    backlog = {r.table_name: r for r in purge.retention_backlog(spark, odd_dir).collect()}
    counts = {r.table_name: r.rows_removed for r in purge.ttl_purge_all(spark, odd_dir).collect()}
    for name, n in counts.items():
        assert backlog[name].rows_due == n
        assert backlog[name].batches_needed == -(-n // 1000)
