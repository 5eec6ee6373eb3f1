"""Keep each group's newest row as rows arrive on a stream.

A streaming aggregation keeps, per group, the greatest
``struct(time IS NULL, time, key)``, which is the row ranked 1 (NULL time
first, then latest time, then highest key). The maximum does not depend on
arrival order or batch boundaries, and Spark keeps it in the state store
under the checkpoint, so a restarted query resumes where it stopped.

Each micro-batch's changed groups are written to ``changes/batch_id=N``
with overwrite, so a batch replayed after a failure rewrites the same files;
the current state is the greatest change per group. Every ``FOLD_EVERY``
batches, the last snapshot and the changes since are folded into the next
snapshot, so a reader opens one snapshot and a bounded number of changes,
however long the stream has run.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def newest_per_group_stream(stream: DataFrame, group: str, time_col: str, key_col: str) -> DataFrame:
    """Streaming aggregate: the best ``(t_null, t, k)`` struct per non-NULL group."""
    best = F.struct(
        F.col(time_col).isNull().alias("t_null"),
        F.col(time_col).alias("t"),
        F.col(key_col).alias("k"),
    )
    return stream.filter(F.col(group).isNotNull()).groupBy(group).agg(F.max(best).alias("best"))


#: Batches between two snapshots.
FOLD_EVERY = 16


def _changes(spark: SparkSession, state_dir: str, upto: int, schema: T.StructType) -> DataFrame:
    """All changes up to batch ``upto``: the last snapshot made by then, and the changes it lacks."""
    folded = upto // FOLD_EVERY * FOLD_EVERY
    paths = [f"{state_dir}/changes/batch_id={n}" for n in range(folded, upto + 1)]
    if folded:
        paths.append(f"{state_dir}/snapshots/before={folded}")
    # Each path is a table of its own here: the batch number is no column.
    return spark.read.schema(schema).option("recursiveFileLookup", "true").parquet(*paths)


def _greatest(changes: DataFrame, group: str) -> DataFrame:
    return changes.groupBy(group).agg(F.max("best").alias("best"))


def read_newest(spark: SparkSession, state_dir: str, group: str, time_col: str, key_col: str) -> DataFrame:
    """The current newest row per group, from the last snapshot of a stream and the changes since."""
    state_dir = state_dir.rstrip("/")
    stored = spark.read.option("recursiveFileLookup", "true").parquet(f"{state_dir}/changes")
    # Only names are listed here. A batch writes its changes after the snapshot of those before it.
    last = max(int(re.search(r"/batch_id=(\d+)/", f).group(1)) for f in stored.inputFiles())
    latest = _greatest(_changes(spark, state_dir, last, stored.schema), group)
    return latest.select(F.col(group), F.col("best.k").alias(key_col), F.col("best.t").alias(time_col))


def run_newest_per_group(
    spark: SparkSession,
    source: str,
    schema: T.StructType,
    state_dir: str,
    group: str,
    time_col: str,
    key_col: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Process every file now present under ``source``, then return the newest row per group.

    State and progress live in ``{state_dir}/checkpoint``; rerunning with the
    same ``state_dir`` picks up only new files.
    """
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    stream = reader.parquet(source)
    state_dir = state_dir.rstrip("/")

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        changed = batch.select(group, "best")
        if batch_id and batch_id % FOLD_EVERY == 0:
            folded = _greatest(_changes(spark, state_dir, batch_id - 1, changed.schema), group)
            folded.write.mode("overwrite").parquet(f"{state_dir}/snapshots/before={batch_id}")
        changed.write.mode("overwrite").parquet(f"{state_dir}/changes/batch_id={batch_id}")

    query = (
        newest_per_group_stream(stream, group, time_col, key_col)
        .writeStream.outputMode("update")
        .foreachBatch(write_batch)
        .option("checkpointLocation", f"{state_dir}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return read_newest(spark, state_dir, group, time_col, key_col)
