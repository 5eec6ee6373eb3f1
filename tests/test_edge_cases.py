"""Small hand-built tables covering NULLs, ties, exact cutoffs, month ends, orphans and repeats."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from ebbtide.functions.calendar import Age, cutoff
from ebbtide.operators.archive import ArchivePolicy, Exemption, PassCaps, aged_head_batch, archive_move, capped_pass, keep_latest
from ebbtide.operators.cascade import derive_keys, removed_counts
from ebbtide.operators.purge import budgeted_purge, ttl_purge
from ebbtide.operators.ranking import positions, recency_order, recency_rank
from ebbtide.operators.report import batch_report
from ebbtide.operators.split import null_aware_anti_join, subtract_batch, update_where

D = dt.datetime


def logins(spark, rows):
    return spark.createDataFrame(rows, "login_id bigint, customer_id bigint, login_date timestamp_ntz")


def archive_of(spark):
    return spark.createDataFrame([], "login_id bigint, customer_id bigint, login_date timestamp_ntz, ip_address string, device_id string, archive_date date")


POLICY = ArchivePolicy(
    group="customer_id",
    time_col="login_date",
    key="login_id",
    keep=1,
    age=Age(years=1),
    exempt=Exemption(ids=(9,)),
    null_columns={"ip_address": "string", "device_id": "string"},
)

ARCHIVE_ROWS = [
    (1, 1, D(2024, 1, 1)),
    (2, 1, D(2024, 2, 1)),
    (3, 2, D(2022, 6, 1)),
    (4, 3, D(2023, 2, 28)),
    (5, 4, D(2024, 1, 10)),
    (6, 4, D(2024, 1, 10)),
    (7, 9, D(2024, 1, 1)),
    (8, 9, D(2024, 2, 1)),
    (9, 9, D(2022, 1, 1)),
    (10, None, D(2024, 1, 1)),
    (11, None, D(2024, 2, 1)),
    (12, 5, None),
    (13, 5, D(2024, 2, 1)),
    (14, 1, D(2021, 1, 1)),
]


def test_archive_edge_cases(spark):
    live = logins(spark, ARCHIVE_ROWS)
    result = archive_move(live, archive_of(spark), POLICY, "2024-02-29 03:00:00")
    moved = sorted(r.login_id for r in result.moved.collect())
    assert moved == [1, 3, 5, 9, 13, 14]
    kept = sorted(r.login_id for r in result.live.kept.collect())
    assert kept == [2, 4, 6, 7, 8, 10, 11, 12]
    assert {r.archive_date for r in result.moved.collect()} == {dt.date(2024, 2, 29)}
    assert all(r.ip_address is None and r.device_id is None for r in result.moved.collect())


def test_rerun_moves_nothing(spark):
    live = logins(spark, ARCHIVE_ROWS)
    first = archive_move(live, archive_of(spark), POLICY, "2024-02-29 03:00:00")
    again = archive_move(live, first.archive, POLICY, "2024-02-29 03:00:00")
    assert again.moved.count() == 0
    assert sorted(r.login_id for r in again.live.kept.collect()) == sorted(r.login_id for r in first.live.kept.collect())


def test_trim_listed_account(spark):
    live = logins(spark, ARCHIVE_ROWS)
    removed = keep_latest(live, "customer_id", "login_date", "login_id", 1, only=Exemption(ids=(9,))).removed
    assert sorted(r.login_id for r in removed.collect()) == [7, 9]


def test_recency_rank_null_dates_and_ties(spark):
    live = logins(spark, ARCHIVE_ROWS)
    ranks = {r.login_id: r.recency_rank for r in recency_rank(live, "customer_id", "login_date", "login_id").collect()}
    assert ranks[12] == 1 and ranks[13] == 2
    assert ranks[6] == 1 and ranks[5] == 2
    assert ranks[10] is None and ranks[11] is None


def test_rank_matches_window_on_one_hot_group(spark):
    # One group holds most rows, spread over many range partitions.
    rows = [(i, 1 if i % 10 else i, D(2024, 1, 1) + dt.timedelta(minutes=i % 97)) for i in range(1, 3001)]
    df = logins(spark, rows)
    from pyspark.sql import Window

    w = Window.partitionBy("customer_id").orderBy(*recency_order("login_date", "login_id"))
    expected = {r.login_id: r.rn for r in df.withColumn("rn", F.row_number().over(w)).collect()}
    from ebbtide.operators.ranking import rank_within_groups

    got = {r.login_id: r.rk for r in rank_within_groups(df, ["customer_id"], recency_order("login_date", "login_id"), "rk", 23).collect()}
    assert got == expected


def test_positions_are_dense(spark):
    df = spark.range(1, 1001).select(F.col("id").alias("k"))
    pos = sorted(r.position for r in positions(df, [F.col("k").desc()]).collect())
    assert pos == list(range(1, 1001))


def test_notification_cascade_cases(spark):
    old, recent, edge = D(2022, 1, 1), D(2024, 11, 1), D(2024, 2, 29, 3)
    requests = spark.createDataFrame([(k,) for k in (1, 2, 3, 4, 5, 7, 8, 9)], "notification_key bigint")
    details = spark.createDataFrame(
        [
            (1, old, "standard"),
            (2, old, "protected"),
            (3, old, "standard"),
            (3, recent, "protected"),
            (4, old, "standard"),
            (5, recent, "protected"),
            (6, old, "standard"),
            (7, edge, "standard"),
            (8, old, None),
        ],
        "notification_key bigint, last_updated timestamp_ntz, template_name string",
    )
    errors = spark.createDataFrame([(4, recent), (5, old), (5, recent)], "notification_key bigint, error_time timestamp_ntz")
    as_of = "2024-11-30 03:00:00"
    stale = (F.col("last_updated") <= cutoff(as_of, Age(months=9), "timestamp")) & F.col("template_name").isNotNull() & ~F.col("template_name").isin("protected")
    keys = derive_keys(details, "notification_key", stale, errors)
    assert sorted(r[0] for r in keys.collect()) == [1, 3, 6, 7]
    aged_errors = derive_keys(errors, "notification_key", F.col("error_time") <= cutoff(as_of, Age(years=1), "timestamp"))
    assert [r[0] for r in aged_errors.collect()] == [5]
    tables = {"details": details, "errors": errors, "requests": requests}
    counts = {r.table_name: r.rows_removed for r in removed_counts(tables, keys, "notification_key").collect()}
    assert counts == {"details": 5, "errors": 0, "requests": 3}
    with_null = errors.unionByName(spark.createDataFrame([(None, recent)], errors.schema))
    assert derive_keys(details, "notification_key", stale, with_null).count() == 0


def test_null_aware_anti_join(spark):
    left = spark.createDataFrame([(1,), (2,), (None,)], "k bigint")
    right = spark.createDataFrame([(2,)], "k bigint")
    assert sorted(r.k for r in null_aware_anti_join(left, right, "k").collect()) == [1]
    empty = spark.createDataFrame([], "k bigint")
    assert sorted(r.k for r in null_aware_anti_join(left, empty, "k").collect()) == [1, 2]
    nulls = spark.createDataFrame([(2,), (None,)], "k bigint")
    assert null_aware_anti_join(left, nulls, "k").count() == 0


def test_ttl_exact_cutoffs(spark):
    rows = [
        (1, D(2024, 2, 28, 23, 59, 59)),
        (1, D(2024, 2, 29)),
        (1, D(2024, 2, 29, 0, 0, 1)),
        (4, D(2020, 1, 1)),
        (None, D(2020, 1, 1)),
        (1, None),
    ]
    df = spark.createDataFrame(rows, "status int, t timestamp_ntz")
    where = F.col("status").isin(1, 2, 3)
    strict = ttl_purge(df, "t", Age(months=3), "2024-05-31 03:00:00", where=where)
    inclusive = ttl_purge(df, "t", Age(months=3), "2024-05-31 03:00:00", inclusive=True, where=where)
    assert strict.removed.count() == 1 and strict.kept.count() == 5
    assert inclusive.removed.count() == 2 and inclusive.kept.count() == 4


def test_stalled_age_sweep(spark):
    live = logins(spark, [(1, 1, D(2024, 1, 1)), (2, 2, D(2024, 1, 2)), (3, 3, D(2020, 1, 1))])
    as_of = "2024-02-29 03:00:00"
    assert aged_head_batch(live, "login_id", "login_date", cutoff(as_of, Age(years=1)), 2).count() == 0
    moved = archive_move(live, archive_of(spark), POLICY, as_of).moved
    assert [r.login_id for r in moved.collect()] == [3]


def test_capped_pass_respects_caps(spark):
    rows = [(i, i % 7, D(2023, 1, 1) + dt.timedelta(days=i)) for i in range(1, 400)]
    live = logins(spark, rows)
    caps = PassCaps(max_groups=3, max_rows=20, head=15, max_deletes=25)
    step = capped_pass(live, archive_of(spark), POLICY, "2024-06-30 03:00:00", caps)
    assert step.surplus.count() <= 20
    assert step.deleted.count() <= 25
    assert step.appended.select("login_id").distinct().count() == step.appended.count()


def test_identical_rows_bag_difference(spark):
    df = spark.createDataFrame([(1, "x")] * 3, "a int, b string")
    batch = df.limit(2)
    assert subtract_batch(df, batch).count() == 1


def test_budget_batches(spark):
    df = spark.createDataFrame([(i, D(2020, 1, 1) + dt.timedelta(hours=i)) for i in range(25)], "id int, t timestamp_ntz")
    split = budgeted_purge(df, F.lit(True), [F.col("t"), F.col("id")], batch=10, max_passes=2)
    batches = sorted((r.batch, r.id) for r in split.removed.collect())
    assert [b for b, _ in batches].count(1) == 10 and [b for b, _ in batches].count(2) == 10
    assert split.kept.count() == 5
    assert sorted(r.id for r in split.kept.collect()) == [20, 21, 22, 23, 24]


def test_batch_report_zero_and_partial(spark):
    counts = spark.createDataFrame([("a", 0), ("b", 2500)], "table_name string, rows_removed bigint")
    rows = sorted(tuple(r) for r in batch_report(counts).collect())
    assert rows == [("a", 0, 0, 0, 0), ("b", 1, 1000, 1000, 3), ("b", 2, 1000, 2000, 3), ("b", 3, 500, 2500, 3)]


def test_update_where_reads_old_values(spark):
    df = spark.createDataFrame([(1, D(2020, 1, 1)), (1, None), (None, D(2020, 1, 1)), (3, D(2020, 1, 1))], "status int, t timestamp_ntz")
    stale = (F.col("status") == 1) & (F.col("t") < F.lit("2024-01-01").cast("timestamp_ntz"))
    once = update_where(df, stale, {"status": 2})
    assert sorted((r.status or 0) for r in once.collect()) == [0, 1, 2, 3]
    twice = update_where(once, stale, {"status": 2})
    assert sorted(map(tuple, twice.collect()), key=str) == sorted(map(tuple, once.collect()), key=str)


def test_month_end_clamping(spark):
    from ebbtide.functions.calendar import date_minus_months, date_minus_years, timestamp_minus_interval

    row = spark.range(1).select(
        date_minus_years(F.lit("2024-02-29").cast("date"), 1).alias("y"),
        date_minus_months(F.lit("2026-05-31 10:00:00").cast("timestamp_ntz"), 3).alias("m"),
        timestamp_minus_interval(F.lit("2024-11-30 03:04:05.123456").cast("timestamp_ntz"), months=9).alias("t"),
    ).collect()[0]
    assert row.y == dt.date(2023, 2, 28)
    assert row.m == dt.date(2026, 2, 28)
    assert row.t == D(2024, 2, 29, 3, 4, 5, 123456)


def test_empty_inputs_keep_schema(spark):
    live = logins(spark, [])
    result = archive_move(live, archive_of(spark), POLICY, "2024-02-29 03:00:00")
    assert result.moved.count() == 0
    assert result.moved.columns == archive_of(spark).columns
    ranked = recency_rank(live, "customer_id", "login_date", "login_id")
    assert ranked.count() == 0 and "recency_rank" in ranked.columns


def test_drop_first_rows_keeps_identical_copies_outside_batch(spark):
    from ebbtide.operators.purge import drop_first_rows

    rows = [(1, D(2020, 1, 1, 5, 6, 7, 8), None)] * 3 + [(0, D(2019, 1, 1), "a"), (5, D(2024, 1, 1), "z"), (2, None, "n")]
    df = spark.createDataFrame(rows, "id int, t timestamp_ntz, s string")
    eligible = F.col("t") < F.lit("2021-01-01").cast("timestamp_ntz")
    out = drop_first_rows(df, eligible, ["t", "id", "s"], 3)
    assert sorted(map(str, out.collect())) == sorted(map(str, [df.collect()[0]] + [r for r in df.collect() if r.id in (5, 2)]))
    assert out.count() == 3
    assert drop_first_rows(df, eligible, ["t", "id", "s"], 10).count() == 2
    assert bag_equal(drop_first_rows(df, F.lit(False), ["t", "id", "s"], 2), df)


def bag_equal(a, b):
    from collections import Counter

    return Counter(map(tuple, a.collect())) == Counter(map(tuple, b.collect()))


def test_budget_head_prefilter_matches_full_sort(spark):
    from ebbtide.operators.purge import label_batches

    rows = [(i, D(2020, 1, 1) + dt.timedelta(minutes=(i * 7919) % 5000)) for i in range(5000)]
    df = spark.createDataFrame(rows, "id int, t timestamp_ntz")
    order = [F.col("t").asc_nulls_last(), F.col("id").asc()]
    full, _ = label_batches(df, order, batch=100, max_passes=7)
    fast, rest = label_batches(df, order, batch=100, max_passes=7, lead="t")
    assert bag_equal(full, fast)
    assert fast.count() == 700 and rest.count() == 4300


def test_rank_stays_right_inside_a_union(spark):
    from pyspark.sql import Window

    from ebbtide.operators.ranking import rank_within_groups

    rows = [(i, i % 3, D(2024, 1, 1) + dt.timedelta(hours=i % 11)) for i in range(1, 400)]
    df = logins(spark, rows)
    order = recency_order("login_date", "login_id")
    w = Window.partitionBy("customer_id").orderBy(*order)
    expected = {r.login_id: r.rn for r in df.withColumn("rn", F.row_number().over(w)).collect()}
    filler = spark.range(-50, 0).select(F.col("id").alias("login_id"), F.lit(99).cast("bigint").alias("customer_id"), F.lit(None).cast("timestamp_ntz").alias("login_date"), F.lit(0).alias("rk"))
    ranked = rank_within_groups(df, ["customer_id"], order, "rk", 7)
    both = filler.repartition(5).unionByName(ranked)
    got = {r.login_id: r.rk for r in both.filter(F.col("login_id") > 0).collect()}
    assert got == expected


def test_reconcile_cap_applies_after_matching_live_ids(spark):
    from ebbtide.operators.archive import reconcile_archived

    live = logins(spark, [(i, 1, D(2024, 1, 1)) for i in range(1, 11)])
    archive = spark.createDataFrame(
        [(i, dt.date(2024, 2, 29)) for i in (2, 4, 4, 6, 8, 50)] + [(3, dt.date(2024, 2, 28))],
        "login_id bigint, archive_date date",
    )
    split = reconcile_archived(live, archive, "login_id", as_of="2024-02-29 03:00:00", max_keys=3)
    assert sorted(r.login_id for r in split.removed.collect()) == [2, 4, 6]
    assert split.kept.count() == 7
    every = reconcile_archived(live, archive, "login_id")
    assert sorted(r.login_id for r in every.removed.collect()) == [2, 3, 4, 6, 8]


def test_exemption_by_ids_and_floor(spark):
    df = spark.createDataFrame([(1,), (5,), (7_000_000_000,), (None,)], "c bigint")
    ex = Exemption(ids=(5,), min_id=7_000_000_000)
    flags = {r.c: r.x for r in df.select("c", ex.predicate(F.col("c")).alias("x")).collect()}
    assert flags[1] is False and flags[5] is True and flags[7_000_000_000] is True
    assert flags[None] is None
    assert Exemption().predicate(F.col("c")) is not None


def test_hot_group_spreads_over_range_partitions(spark):
    from pyspark.sql import Window

    from ebbtide.operators.ranking import rank_within_groups

    # One customer holds a third of all rows.
    n = 30_000
    df = spark.range(1, n + 1).select(
        F.col("id").alias("login_id"),
        F.when(F.col("id") % 3 == 0, F.lit(7)).otherwise(F.col("id") % 1000 + 100).cast("bigint").alias("customer_id"),
        (F.lit("2024-01-01").cast("timestamp_ntz") + F.make_dt_interval(F.lit(0), F.lit(0), (F.col("id") * 7919) % 50000)).alias("login_date"),
    )
    order = recency_order("login_date", "login_id")
    sort_cols = [F.col("customer_id").asc_nulls_first()] + order
    layout = (
        df.repartitionByRange(16, *sort_cols)
        .filter(F.col("customer_id") == 7)
        .groupBy(F.spark_partition_id().alias("pid"))
        .count()
        .collect()
    )
    assert len(layout) >= 4
    assert max(r["count"] for r in layout) < n // 3 // 2
    w = Window.partitionBy("customer_id").orderBy(*order)
    want = {r.login_id: r.rn for r in df.filter("customer_id = 7").withColumn("rn", F.row_number().over(w)).collect()}
    got = {r.login_id: r.rk for r in rank_within_groups(df, ["customer_id"], order, "rk", 16).filter("customer_id = 7").collect()}
    assert got == want
