"""Run reports: rows removed and kept per table, per batch, per job.

Counts come from one aggregate per table (no shuffle beyond the final
merge of partial counts). Batch reports follow from a table's removed count
alone, since every batch but the last is full.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ebbtide.operators.split import Split, is_true


def split_counts(name: str, df: DataFrame, predicate) -> DataFrame:
    """``(table_name, rows_removed, rows_kept)`` of a predicate split, in one pass."""
    hit = is_true(predicate)
    return df.agg(
        F.lit(name).alias("table_name"),
        F.count(F.when(hit, 1)).cast("bigint").alias("rows_removed"),
        F.count(F.when(~hit, 1)).cast("bigint").alias("rows_kept"),
    )


def pair_counts(first: DataFrame | None, second: DataFrame | None, first_name: str, second_name: str) -> DataFrame:
    """One row with the row counts of two DataFrames (``None`` counts 0), in one job."""
    spark = SparkSession.active()
    parts = []
    for df, flag in ((first, 0), (second, 1)):
        if df is not None:
            parts.append(df.select(F.lit(flag).alias("_side")))
    if not parts:
        parts.append(spark.range(0).select(F.lit(0).alias("_side")))
    marks = union_all(parts)
    return marks.agg(
        F.count(F.when(F.col("_side") == 0, 1)).cast("bigint").alias(first_name),
        F.count(F.when(F.col("_side") == 1, 1)).cast("bigint").alias(second_name),
    )


def removal_summary(splits: Mapping[str, Split]) -> DataFrame:
    """``(table_name, rows_removed, rows_kept)`` for every split."""
    parts = [
        pair_counts(sp.removed, sp.kept, "rows_removed", "rows_kept").select(
            F.lit(name).alias("table_name"), "rows_removed", "rows_kept"
        )
        for name, sp in splits.items()
    ]
    return union_all(parts)


def union_all(frames: list[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def batch_report(removed_counts: DataFrame, batch: int = 1000, max_passes: int = 200) -> DataFrame:
    """Per table and budget batch: rows removed, running total and batch count.

    ``removed_counts`` has ``(table_name, rows_removed)``. The budget keeps
    ``min(n, batch * max_passes)`` rows; batches 1..k-1 hold ``batch`` rows
    and the last the rest. A table with nothing removed gives batch 0.
    """
    n = F.least(F.col("rows_removed"), F.lit(batch * max_passes))
    k = F.ceil(n / F.lit(batch)).cast("int")
    base = removed_counts.select("table_name", n.alias("_n"), k.alias("batches"))
    seq = F.when(F.col("batches") > 0, F.sequence(F.lit(1), F.col("batches"))).otherwise(F.array(F.lit(0)))
    rows = base.select("table_name", "_n", "batches", F.explode(seq).alias("batch"))
    in_batch = F.when(
        F.col("batch") == 0, F.lit(0)
    ).otherwise(F.least(F.lit(batch), F.col("_n") - F.lit(batch) * (F.col("batch") - 1)))
    rows = rows.withColumn("rows_removed", in_batch.cast("bigint"))
    w = Window.partitionBy("table_name").orderBy("batch").rowsBetween(Window.unboundedPreceding, 0)
    return rows.select(
        "table_name",
        F.col("batch").cast("int").alias("batch"),
        "rows_removed",
        F.sum("rows_removed").over(w).cast("bigint").alias("running_total"),
        F.col("batches").cast("int").alias("batches"),
    )


def job_row(job: str, table: str, added: DataFrame | None, removed: DataFrame | None) -> DataFrame:
    """One ``(job, table_name, rows_added, rows_removed)`` row from two row sets."""
    return pair_counts(added, removed, "rows_added", "rows_removed").select(
        F.lit(job).alias("job"), F.lit(table).alias("table_name"), "rows_added", "rows_removed"
    )
