"""Ranks and positions leave every other column as it was, and repeated statements run to their end."""

from __future__ import annotations

from pyspark.sql import functions as F

from ebbtide.operators.ranking import positions, recency_rank
from ebbtide.plans import purge


def test_far_dates_and_large_ids_pass_through(spark):
    rows = [(1, 9007199254740993, "0001-01-01"), (1, None, "9999-12-31"), (2, 5, "2024-01-01"), (1, 7, None), (None, 8, "2024-01-01")]
    frame = spark.createDataFrame(rows, "customer_id bigint, big bigint, day string").select(
        F.monotonically_increasing_id().alias("login_id"), "customer_id", "big", F.col("day").cast("timestamp_ntz").alias("login_date")
    )
    ranked = recency_rank(frame, "customer_id", "login_date", "login_id")
    assert ranked.drop("recency_rank").exceptAll(frame).isEmpty() and ranked.count() == len(rows)
    assert {r.big: r.recency_rank for r in ranked.select("big", "recency_rank").collect()} == {7: 1, None: 2, 9007199254740993: 3, 5: 1, 8: None}
    placed = positions(frame, [F.col("login_id")], "n")
    assert placed.drop("n").exceptAll(frame).isEmpty()


def test_statement_that_reads_its_target_repeats_until_nothing_matches(spark, small_dir):
    lowest = "login_id IN (SELECT login_id FROM logins ORDER BY login_id LIMIT 300)"
    split = purge.run_statement(spark, small_dir, "logins", lowest)
    total = spark.read.parquet(f"{small_dir}/logins.parquet").count()
    assert split.kept.count() == 0 and split.removed.count() == total
    assert split.removed.agg(F.max("pass")).first()[0] == -(-total // 300)


def test_statements_name_their_table_in_any_case(spark, small_dir):
    lowest = "login_id IN (SELECT login_id FROM LOGINS ORDER BY login_id LIMIT 10)"
    removed = purge.run_statement(spark, small_dir, "logins", lowest, max_passes=2).removed
    assert removed.agg(F.max("pass")).first()[0] == 2


def test_statements_keep_rows_whose_condition_is_unknown(spark, small_dir):
    logins = spark.read.parquet(f"{small_dir}/logins.parquet")
    for where in ("provider_id > 2 -- a comment", "login_id NOT IN (SELECT login_id FROM login_archive) AND provider_id > 2"):
        for cap in (None, 1):
            split = purge.run_statement(spark, small_dir, "logins", where, batch=50, max_passes=cap)
            removed = split.removed.drop("pass")
            assert removed.count() > 0 and (cap is None or removed.count() <= 50)
            both = split.kept.unionByName(removed)
            assert both.exceptAll(logins).isEmpty() and logins.exceptAll(both).isEmpty()
