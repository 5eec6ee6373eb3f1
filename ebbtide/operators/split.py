"""Deletes, updates and joins expressed as lazy splits of a DataFrame.

Parquet tables have no row-level delete, so a delete becomes a
:class:`Split`: ``removed`` holds the rows the statement would delete and
``kept`` the survivors. Both are lazy; writing ``kept`` to a new location is
the delete (see :mod:`ebbtide.sources.sinks`).

Predicates are evaluated NULL-safely: a row whose predicate is NULL is kept,
never removed, so ``kept`` plus ``removed`` always equals the input as a bag.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


class Split(NamedTuple):
    """The two halves of a delete: survivors and removed rows."""

    kept: DataFrame
    removed: DataFrame


def _on(on: str | Sequence[str]) -> list[str]:
    return [on] if isinstance(on, str) else list(on)


def is_true(predicate: Column) -> Column:
    """``predicate`` with NULL read as false."""
    return F.coalesce(predicate, F.lit(False))


def split_where(df: DataFrame, predicate: Column) -> Split:
    """Delete the rows a predicate selects; needs no key.

    A NULL predicate keeps the row. No shuffle: both halves are filters, and
    the removed half keeps the bare predicate (a filter drops NULL anyway) so
    Catalyst can push it to the Parquet scan.
    """
    return Split(kept=df.filter(~is_true(predicate)), removed=df.filter(predicate))


def delete_returning(split: Split, columns: Sequence[str] | None = None) -> DataFrame:
    """The deleted rows of a split, optionally narrowed to some columns."""
    return split.removed if columns is None else split.removed.select(*columns)


def key_set(keys: DataFrame, on: str | Sequence[str]) -> DataFrame:
    """Distinct non-NULL keys, the right side of a semi or anti join.

    A key repeated in a large share of rows (copies, a busy parent) would
    otherwise land in one join task, and the right side of an anti join
    cannot be split. The distinct collapses repeats map-side, and its hash
    partitioning on the key already serves the join, so it adds no shuffle.
    """
    cols = _on(on)
    out = keys.select(*cols)
    for c in cols:
        out = out.filter(F.col(c).isNotNull())
    return out.distinct()


def semi_join(df: DataFrame, keys: DataFrame, on: str | Sequence[str]) -> DataFrame:
    """Rows of ``df`` whose key occurs in ``keys`` (SQL ``IN``); each row once.

    NULL keys never match. Repeated keys on the right do not repeat rows.
    """
    cols = _on(on)
    return df.join(key_set(keys, cols), cols, "left_semi").select(*df.columns)


def anti_join(df: DataFrame, keys: DataFrame, on: str | Sequence[str]) -> DataFrame:
    """Rows of ``df`` whose key does not occur in ``keys`` (NULL-unaware)."""
    cols = _on(on)
    return df.join(key_set(keys, cols), cols, "left_anti").select(*df.columns)


def delete_by_keys(df: DataFrame, keys: DataFrame, on: str | Sequence[str]) -> Split:
    """Delete every row whose key is in ``keys``; NULL keys match nothing."""
    return Split(kept=anti_join(df, keys, on), removed=semi_join(df, keys, on))


def no_nulls(df: DataFrame, column: str) -> Column:
    """True when ``column`` of ``df`` holds no NULL.

    An uncorrelated ``EXISTS`` subquery: Spark runs it once, stopping at the
    first NULL, and the plan stays lazy.
    """
    return ~df.filter(F.col(column).isNull()).exists()


def null_aware_anti_join(df: DataFrame, keys: DataFrame, on: str, keys_on: str | None = None) -> DataFrame:
    """SQL ``NOT IN`` semantics on a single key column.

    One NULL among ``keys`` rejects every row; rows with a NULL key of their
    own never pass. Spark's native null-aware anti join broadcasts the right
    side whatever its size, so this runs an ordinary ``left_anti`` join and
    settles the NULL case with a guard subquery (see :func:`no_nulls`).
    """
    right = keys_on or on
    right_keys = key_set(keys.select(F.col(right).alias(on)), on)
    guarded = df.filter(F.col(on).isNotNull() & no_nulls(keys, right))
    return guarded.join(right_keys, on, "left_anti").select(*df.columns)


def update_where(df: DataFrame, predicate: Column, assignments: Mapping[str, Column | object]) -> DataFrame:
    """Conditional update: assign new values where ``predicate`` is true.

    Every assignment reads the row's old values, as in SQL ``UPDATE``. A NULL
    predicate changes nothing. Column order and types are kept.
    """
    hit = is_true(predicate)
    types = dict(df.dtypes)
    changes = {}
    for name, value in assignments.items():
        if name not in types:
            raise ValueError(f"cannot update missing column {name!r}")
        new = value if isinstance(value, Column) else F.lit(value)
        changes[name] = F.when(hit, new.cast(types[name])).otherwise(F.col(name))
    return df.withColumns(changes)


def subtract_batch(df: DataFrame, batch: DataFrame) -> DataFrame:
    """Bag difference: of ``n`` identical rows with ``m`` in ``batch``, ``n - m`` remain.

    An anti join would also drop identical rows outside the batch.
    """
    return df.exceptAll(batch.select(*df.columns))


def union_sweeps(*sweeps: DataFrame) -> DataFrame:
    """Bag union of sweeps that share column names."""
    out = sweeps[0]
    for other in sweeps[1:]:
        out = out.unionByName(other)
    return out
