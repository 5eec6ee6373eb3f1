"""Recency ranking, per-group limits, counts and positions.

Rank orders a group's rows newest first: by time descending with NULL times
first, then by key descending, so the higher key wins a tie.

Skew. One customer may hold a large share of all rows, so nothing here puts a
whole group into one task:

* :func:`top_per_group` keeps each group's first ``n`` rows. For ``n == 1``
  it is a hash aggregate of ``max(struct(...))`` with map-side combining; for
  larger ``n`` Spark runs a partial ``WindowGroupLimit`` before the shuffle,
  so each map task ships at most ``n`` rows per group.
* :func:`rank_within_groups` numbers every row. It range-partitions on
  ``(group, order)``, which splits a hot group across many partitions,
  numbers rows inside each partition in one streaming pass and adds, per
  partition and group, the number of rows of the same group in earlier
  partitions. Only the first and last group of each partition can span
  partitions, so the offset table has at most two rows per partition and is
  broadcast with that bound.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from ebbtide.streaming.workdir import ensure_checkpoint_dir

_PID = "_ebb_pid"
_LOCAL = "_ebb_local"
_COUNT = "_ebb_count"
_BEFORE = "_ebb_before"


def recency_order(time_col: str, key_col: str) -> list[Column]:
    """Newest first: time descending with NULLs first, then key descending."""
    return [F.col(time_col).desc_nulls_first(), F.col(key_col).desc_nulls_last()]


def oldest_first(time_col: str, *tie_breakers: str) -> list[Column]:
    """Oldest first: time ascending, then the tie-breakers ascending."""
    return [F.col(time_col).asc_nulls_last()] + [F.col(c).asc_nulls_first() for c in tie_breakers]


def _recency_struct(time_col: str, key_col: str) -> Column:
    # The greatest struct is the row ranked 1: a NULL time beats any time
    # (true > false), then the later time, then the higher key.
    return F.struct(
        F.col(time_col).isNull().alias("t_null"),
        F.col(time_col).alias("t"),
        F.col(key_col).alias("k"),
    )


def top_per_group(
    df: DataFrame,
    group: str,
    time_col: str,
    key_col: str,
    n: int,
) -> DataFrame:
    """Keys of each non-NULL group's ``n`` newest rows, as ``(key, group)``."""
    if n < 1:
        return df.select(key_col, group).limit(0)
    rows = df.filter(F.col(group).isNotNull())
    if n == 1:
        best = rows.groupBy(group).agg(F.max(_recency_struct(time_col, key_col)).alias("_best"))
        return best.select(F.col("_best.k").alias(key_col), F.col(group))
    w = Window.partitionBy(group).orderBy(*recency_order(time_col, key_col))
    return (
        rows.select(key_col, group, time_col)
        .withColumn("_rn", F.row_number().over(w))
        .filter(F.col("_rn") <= n)
        .select(key_col, group)
    )


def _numbering(group_cols: list[str], emit_rows: bool):
    """Per-partition pass over rows sorted by group.

    Rows carry their partition id in ``_PID`` (``spark_partition_id()``
    evaluated on the numbered plan itself, which stays right when the result
    is later unioned with other data). With ``emit_rows`` it yields every
    row with its 1-based place within its group in this partition.
    Otherwise it yields at most two summary rows: the first and the last
    group of the partition with their row counts there.
    """

    def run(batches):
        pid = None
        prev_key = None  # group of the last row seen
        run_len = 0  # rows of that group seen so far in this partition
        first_key = None
        first_count = None  # set once the partition's first group ends
        for pdf in batches:
            n = len(pdf)
            if n == 0:
                continue
            if pid is None:
                pid = int(pdf[_PID].iloc[0])
            same = np.ones(n, dtype=bool)
            if group_cols:
                vals = pdf[group_cols].to_numpy()
                same[1:] = (vals[1:] == vals[:-1]).all(axis=1)
                head, tail = tuple(vals[0]), tuple(vals[-1])
            else:
                head = tail = ()
            same[0] = prev_key is not None and head == prev_key
            idx = np.arange(n)
            run_start = np.maximum.accumulate(np.where(same, -1, idx))
            local = np.where(run_start >= 0, idx - run_start + 1, idx + 1 + run_len)
            if first_key is None:
                first_key = head
            if first_count is None:
                ends = np.flatnonzero(~same[1:] if prev_key is None else ~same)
                if prev_key is None:
                    ends = ends + 1
                if len(ends):
                    i = int(ends[0])
                    first_count = int(local[i - 1]) if i > 0 else run_len
            run_len = int(local[-1])
            prev_key = tail
            if emit_rows:
                out = pdf.copy()
                out[_LOCAL] = local.astype(np.int64)
                yield out
        if not emit_rows and prev_key is not None:
            rows = [(first_key, run_len)] if first_count is None else [(first_key, first_count), (prev_key, run_len)]
            recs = []
            for key, count in rows:
                rec = {c: key[i] for i, c in enumerate(group_cols)}
                rec[_PID] = pid
                rec[_COUNT] = count
                recs.append(rec)
            yield pd.DataFrame.from_records(recs, columns=[*group_cols, _PID, _COUNT])

    return run


def _number_rows(group_cols: list[str]):
    """Append each row's number to Arrow batches; all other columns pass through as they are."""
    run = _numbering(group_cols, True)

    def numbered(batches):
        held = []

        def frames():
            for batch in batches:
                if batch.num_rows:
                    held.append(batch)
                    yield batch.select([*group_cols, _PID]).to_pandas()

        for frame in run(frames()):
            batch = held.pop()
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(frame[_LOCAL])], names=[*batch.schema.names, _LOCAL])

    return numbered


def _count_edges(group_cols: list[str], schema: T.StructType):
    """Row counts of a partition's first and last group, from the same columns."""
    run, arrow_schema = _numbering(group_cols, False), to_arrow_schema(schema)

    def counted(batches):
        for frame in run(batch.select([*group_cols, _PID]).to_pandas() for batch in batches):
            yield pa.RecordBatch.from_pandas(frame, schema=arrow_schema, preserve_index=False)

    return counted


def rank_within_groups(
    df: DataFrame,
    group_cols: Sequence[str],
    order: Sequence[Column],
    rank_col: str = "rank",
    num_partitions: int | None = None,
) -> DataFrame:
    """Add ``rank_col``: each row's 1-based place in its group under ``order``.

    ``order`` must be total (end it with a unique key) so the numbering is
    reproducible if a task is retried. Group columns must be non-NULL; filter
    NULL groups out first. An empty ``group_cols`` numbers the whole table.
    Skew-safe: see the module notes. Per-group ranks are ``int``; whole-table
    positions (no group columns) are ``bigint``.
    """
    group_cols = list(group_cols)
    spark = df.sparkSession
    n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    sort_cols = [F.col(c).asc_nulls_first() for c in group_cols] + list(order)
    ranged = (
        df.repartitionByRange(n, *sort_cols)
        .sortWithinPartitions(*sort_cols)
        .withColumn(_PID, F.spark_partition_id())
    )
    if spark.conf.get("spark.sql.exchange.reuse") == "false":
        # Numbers and offsets must come from one range shuffle; without reuse each would sample its own.
        ensure_checkpoint_dir(spark)
        ranged = ranged.checkpoint()

    rows_schema = T.StructType(list(ranged.schema.fields) + [T.StructField(_LOCAL, T.LongType(), False)])
    numbered = ranged.mapInArrow(_number_rows(group_cols), rows_schema)

    group_fields = [ranged.schema[c] for c in group_cols]
    edge_schema = T.StructType(
        [T.StructField(f.name, f.dataType, True) for f in group_fields]
        + [T.StructField(_PID, T.IntegerType(), False), T.StructField(_COUNT, T.LongType(), False)]
    )
    edges = ranged.mapInArrow(_count_edges(group_cols, edge_schema), edge_schema)
    earlier = Window.partitionBy(*group_cols).orderBy(_PID).rowsBetween(Window.unboundedPreceding, -1)
    offsets = edges.select(*group_cols, _PID, F.coalesce(F.sum(_COUNT).over(earlier), F.lit(0)).alias(_BEFORE))
    # At most two offset rows per range partition: a bound fixed by n, not by the data.
    ranked = numbered.join(F.broadcast(offsets), [*group_cols, _PID], "left")
    rank_type = "int" if group_cols else "bigint"
    value = (F.col(_LOCAL) + F.coalesce(F.col(_BEFORE), F.lit(0))).cast(rank_type)
    return ranked.select(*df.columns, value.alias(rank_col))


def number_in_place(df: DataFrame, col: str = "row_number") -> DataFrame:
    """Number rows 1..n in their current partitions, partition by partition, with no shuffle.

    Useful where the order among rows does not matter (for example
    identical copies of one row): each partition counts its rows once and
    adds the counts of earlier partitions, at most one offset row per
    partition.
    """
    tagged = df.withColumn(_PID, F.spark_partition_id())
    rows_schema = T.StructType(list(tagged.schema.fields) + [T.StructField(_LOCAL, T.LongType(), False)])
    numbered = tagged.mapInArrow(_number_rows([]), rows_schema)
    edge_schema = T.StructType([T.StructField(_PID, T.IntegerType(), False), T.StructField(_COUNT, T.LongType(), False)])
    edges = tagged.mapInArrow(_count_edges([], edge_schema), edge_schema)
    earlier = Window.orderBy(_PID).rowsBetween(Window.unboundedPreceding, -1)
    # One row per input partition: a bound fixed by the partition count.
    offsets = edges.select(_PID, F.coalesce(F.sum(_COUNT).over(earlier), F.lit(0)).alias(_BEFORE))
    out = numbered.join(F.broadcast(offsets), _PID, "left")
    return out.select(*df.columns, (F.col(_LOCAL) + F.coalesce(F.col(_BEFORE), F.lit(0))).alias(col))


def recency_rank(
    df: DataFrame,
    group: str,
    time_col: str,
    key_col: str,
    rank_col: str = "recency_rank",
) -> DataFrame:
    """Number each group's rows newest first; rows of a NULL group get a NULL rank."""
    ranked = rank_within_groups(
        df.filter(F.col(group).isNotNull()), [group], recency_order(time_col, key_col), rank_col
    )
    nulls = df.filter(F.col(group).isNull()).withColumn(rank_col, F.lit(None).cast("int"))
    return ranked.unionByName(nulls)


def positions(df: DataFrame, order: Sequence[Column], col: str = "position") -> DataFrame:
    """Each row's 1-based place when the whole table is sorted by ``order``.

    A global sort with per-partition offsets; no single-partition window.
    """
    return rank_within_groups(df, [], order, col)


def group_count(df: DataFrame, group: str, count_col: str = "row_count") -> DataFrame:
    """Rows per group, counting non-NULL group values, so the NULL group counts 0."""
    return df.groupBy(group).agg(F.count(F.col(group)).alias(count_col))


def over_quota_groups(df: DataFrame, group: str, n: int, count_col: str = "row_count") -> DataFrame:
    """Non-NULL groups holding more than ``n`` rows, with their row counts."""
    return group_count(df.filter(F.col(group).isNotNull()), group, count_col).filter(F.col(count_col) > n)


def lowest(df: DataFrame, key: str, k: int) -> DataFrame:
    """The ``k`` rows with the lowest ``key`` (all rows if fewer).

    Each task keeps its own ``k`` lowest before one merge, so ``k`` bounds
    the rows that meet in the final task.
    """
    return df.orderBy(F.col(key).asc_nulls_last()).limit(k)
