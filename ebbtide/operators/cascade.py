"""Cascade purges: one key set drives deletes in several related tables.

The key set is derived once from a driving table and reused for every
table, so all deletes see the same keys (persist it when several actions
consume it). A cascade deletes by key: one eligible row takes every row of
its key with it, whatever that row's own time or template.

Counts per key are aggregated before they meet the key set, so a key that
holds a large share of a table costs one partial aggregate, not a skewed
join; row-level deletes are plain semi/anti joins, which adaptive execution
splits when a key is skewed.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ebbtide.operators.report import union_all
from ebbtide.operators.split import Split, delete_by_keys, key_set, no_nulls


def derive_keys(
    driving: DataFrame,
    key: str,
    where: Column | None = None,
    unless_in: DataFrame | None = None,
    unless_key: str | None = None,
) -> DataFrame:
    """Distinct non-NULL keys of driving rows that meet ``where``.

    ``unless_in`` removes keys that occur there with SQL ``NOT IN``
    semantics: one NULL key in ``unless_in`` empties the key set.
    """
    rows = driving if where is None else driving.filter(where)
    keys = rows.select(key).filter(F.col(key).isNotNull()).distinct()
    if unless_in is not None:
        other = unless_key or key
        keys = keys.filter(no_nulls(unless_in, other))
        keys = keys.join(key_set(unless_in.select(F.col(other).alias(key)), key), key, "left_anti")
    return keys


def cascade_purge(tables: Mapping[str, DataFrame], keys: DataFrame, key: str) -> dict[str, Split]:
    """Remove every row whose key is in ``keys`` from each table."""
    return {name: delete_by_keys(df, keys, key) for name, df in tables.items()}


def removed_by_key(tables: Mapping[str, DataFrame], keys: DataFrame, key: str) -> DataFrame:
    """``(table_name, key, rows_removed)`` for each table and key of ``keys`` with rows there.

    The rows of all tables are counted per key in one aggregate, which then
    meets ``keys`` once, so the key set is derived once however many tables
    there are.
    """
    marked = union_all([df.select(key, F.lit(i).alias("_of")) for i, df in enumerate(tables.values())])
    counts = marked.filter(F.col(key).isNotNull()).groupBy(key).agg(
        *[F.count(F.when(F.col("_of") == i, 1)).alias(f"_n{i}") for i in range(len(tables))]
    )
    per_table = F.array(*[F.struct(F.lit(name).alias("table_name"), F.col(f"_n{i}").alias("rows_removed")) for i, name in enumerate(tables)])
    hit = counts.join(keys.select(key), key, "left_semi").select(key, F.explode(per_table).alias("_t"))
    return hit.select("_t.table_name", key, "_t.rows_removed").filter("rows_removed > 0")


def removed_counts(tables: Mapping[str, DataFrame], keys: DataFrame, key: str) -> DataFrame:
    """``(table_name, rows_removed)`` for each table, zero included."""
    names = list(tables)
    per_key = removed_by_key(tables, keys, key)
    totals = per_key.groupBy("table_name").agg(F.sum("rows_removed").alias("rows_removed"))
    spark = keys.sparkSession
    all_names = spark.createDataFrame([(n,) for n in names], "table_name string")
    return all_names.join(totals, "table_name", "left").select(
        "table_name", F.coalesce(F.col("rows_removed"), F.lit(0)).cast("bigint").alias("rows_removed")
    )

