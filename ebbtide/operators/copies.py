"""Copies in an archive: rows that are equal but for their archive date, and ids whose rows differ."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ebbtide.operators.split import anti_join, is_true, key_set


def drop_copies(archive: DataFrame, date_col: str = "archive_date") -> DataFrame:
    """One row of each set of copies, that with the latest date.

    Copies are equal in all other columns, nulls included; text counts byte for
    byte. One aggregate: copies meet in their map task first, then in one shuffle.
    """
    others = [c for c in archive.columns if c != date_col]
    return archive.groupBy(*others).agg(F.max(date_col).alias(date_col)).select(*archive.columns)


def copies_per_day(archive: DataFrame, survivors: DataFrame, key: str, date_col: str, count_col: str) -> DataFrame:
    """How many rows of each key and date of ``archive`` are not in ``survivors``, a part of it; none, no row."""
    rows = archive.select(key, date_col, F.lit(1).alias("_n")).unionByName(survivors.select(key, date_col, F.lit(-1).alias("_n")))
    return rows.groupBy(key, date_col).agg(F.sum("_n").cast("bigint").alias(count_col)).filter(F.col(count_col) > 0)


def differing_keys(rows: DataFrame, key: str) -> DataFrame:
    """Keys with several rows, once copies are gone."""
    return rows.groupBy(key).agg(F.count(F.lit(1)).alias("_n")).filter("_n > 1").select(key)


class Restored(NamedTuple):
    """What undoing an archive run gives."""

    returned: DataFrame  # rows that go back to the live table
    live: DataFrame  # the live table with them
    archive: DataFrame  # the archive without the run
    conflicts: DataFrame  # keys whose archived rows differ; their rows stay archived


def undo_run(live: DataFrame, archive: DataFrame, key: str, run: Column) -> Restored:
    """Return the rows of one archive run to the live table.

    ``run`` is the condition on archive rows that selects the run. A key whose
    rows there differ in any live column is in conflict and stays archived, as
    do rows without a key. All other rows leave the archive, and one row for each
    key returns, unless the live table already holds the key.
    """
    rows = archive.filter(run)
    values = F.struct(*live.columns)
    # The least and the greatest row of a key are equal only if all are.
    per_key = rows.filter(F.col(key).isNotNull()).groupBy(key).agg(F.min(values).alias("_least"), F.max(values).alias("_greatest"))
    agreed = F.col("_least").eqNullSafe(F.col("_greatest"))
    whole = per_key.filter(agreed)
    returned = anti_join(whole.select("_least.*"), live, key)
    leaving = key_set(whole, key)
    rest = archive.filter(~is_true(run)).unionByName(rows.join(leaving, key, "left_anti").select(*archive.columns))
    return Restored(returned, live.unionByName(returned), rest, per_key.filter(~agreed).select(key))
