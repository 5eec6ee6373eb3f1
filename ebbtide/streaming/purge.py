"""Apply a purge rule continuously: kept rows flow to a file sink.

The keep predicate is the NULL-safe complement of the purge predicate, a
per-row filter, so the kept set does not depend on arrival order or batches.
The file sink records committed files in its own log under the sink path
and progress under the checkpoint, so a restart neither loses nor repeats
rows; reading the sink path back sees only committed files.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import types as T

from ebbtide.operators.split import is_true


def run_purge_stream(
    spark: SparkSession,
    source: str,
    schema: T.StructType,
    purge: Column,
    sink: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Stream ``source`` through the keep filter into ``sink``; return the kept rows."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    stream = reader.parquet(source)
    query = (
        stream.filter(~is_true(purge))
        .writeStream.format("parquet")
        .option("path", sink)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return spark.read.schema(schema).parquet(sink)
