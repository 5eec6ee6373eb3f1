"""User-supplied updates, repeated until they change nothing."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ebbtide.operators.report import union_all
from ebbtide.operators.split import is_true, update_where
from ebbtide.streaming.workdir import work_dir


class Updated(NamedTuple):
    """A table after a repeated update."""

    table: DataFrame  # all rows, updated
    changed: DataFrame  # the rows that changed at least once, as they are in the end
    passes: int  # passes until one changed no row, that one included


def changes(df: DataFrame, predicate: Column, assignments: Mapping[str, Column | object]) -> Column:
    """Whether an update gives a row any new value; nulls are equal, and text counts byte for byte."""
    types = dict(df.dtypes)
    differs = [~(v if isinstance(v, Column) else F.lit(v)).cast(types[c]).eqNullSafe(F.col(c)) for c, v in assignments.items()]
    return is_true(predicate) & reduce(Column.__or__, differs, F.lit(False))


def update_until_stable(
    df: DataFrame, predicate: Column, assignments: Mapping[str, Column | object], cap: int | None = None, folder: str | None = None
) -> Updated:
    """Assign new values where ``predicate`` is true, again and again, until no row changes.

    Condition and values depend on a row's own columns, so a row that a pass
    leaves alone is done. The first pass reads the table and each later one only
    the rows that the pass before it changed, which are written to ``folder``
    (by default a new one under the shared checkpoint folder).

    ``cap`` is the most rows that one pass may change. It never alters the
    result, so it only counts in ``passes``: the number needed if every pass
    changes as many rows as it may, those with most changes to come first.
    """
    missing = [c for c in assignments if c not in df.columns]
    if missing:
        raise ValueError(f"cannot update missing columns {missing}")
    if cap is not None and cap < 1:
        raise ValueError("a pass must be allowed to change one row at least")
    spark = df.sparkSession
    folder = folder or work_dir(spark, "update")
    changing = changes(df, predicate, assignments)
    rows, sizes, done = df, [], []
    while True:
        update_where(rows.filter(changing), predicate, assignments).write.parquet(f"{folder}/{len(sizes)}")
        rows = spark.read.schema(df.schema).parquet(f"{folder}/{len(sizes)}")
        sizes.append(rows.count())
        if not sizes[-1]:
            break
        done.append(rows.filter(~changing))
    changed = union_all(done) if done else rows
    return Updated(df.filter(~changing).unionByName(changed), changed, _passes(sizes, cap))


def _passes(sizes: list[int], cap: int | None) -> int:
    """Passes for rows of which ``sizes[i]`` change more than ``i`` times, the last empty pass included."""
    if cap is None:
        return len(sizes)
    # However rows are dealt, what is left after i passes needs at least sizes[i:] changes more.
    return 1 + max((i + -(-sum(sizes[i:]) // cap) for i in range(len(sizes) - 1)), default=0)
