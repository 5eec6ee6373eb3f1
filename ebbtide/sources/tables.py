"""Reading retention tables: by name, with declared schemas, validated.

A :class:`Tables` maps table names to storage locations under one root
(``{root}/{name}.parquet`` by default). Reads use the declared schema and
first compare it with the file's own schema, so drift fails loudly.
"""

from __future__ import annotations

from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from typing import NamedTuple
from urllib.parse import unquote

import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import from_arrow_schema

from ebbtide.sources.schemas import SCHEMAS


#: Footers that one task reads when every file of a table is checked.
FOOTERS_PER_TASK = 200
#: Files that Spark looks at one by one, at the same time.
FOOTERS_AT_ONCE = 16


class SchemaMismatch(ValueError):
    """A stored table lacks a declared column or stores it with another type."""


def _compatible(stored: T.DataType, declared: T.DataType) -> bool:
    if stored == declared:
        return True
    # Parquet timestamps written without a zone read as either flavour.
    stamps = (T.TimestampType, T.TimestampNTZType)
    return isinstance(stored, stamps) and isinstance(declared, stamps)


def check_schema(stored: T.StructType, declared: T.StructType, where: str = "table") -> None:
    """Raise :class:`SchemaMismatch` unless every declared column is stored with a compatible type."""
    have = {f.name: f.dataType for f in stored.fields}
    problems = []
    for f in declared.fields:
        if f.name not in have:
            problems.append(f"missing column {f.name}")
        elif not _compatible(have[f.name], f.dataType):
            problems.append(f"column {f.name} is {have[f.name].simpleString()}, declared {f.dataType.simpleString()}")
    if problems:
        raise SchemaMismatch(f"{where}: " + "; ".join(problems))


def read_declared(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read Parquet at ``path`` with ``schema`` after checking the stored schema.

    Reading the stored schema touches file footers only.
    """
    check_schema(spark.read.parquet(path).schema, schema, path)
    return spark.read.schema(schema).parquet(path)


def _declared_in(file: str, schema: T.StructType) -> T.StructType:
    """The columns that a file must hold itself; partition columns are part of its path."""
    from_path = {part.partition("=")[0] for part in file.split("/") if "=" in part}
    return T.StructType([f for f in schema.fields if f.name not in from_path])


def _doubtful(spark: SparkSession, files: list[str], schema: T.StructType) -> list[str]:
    """Files whose footers do not show that they match ``schema``, from one job that reads many footers per task."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            doubtful = []
            for file in batch.column(0).to_pylist():
                try:
                    store, path = FileSystem.from_uri(file)
                    check_schema(from_arrow_schema(pq.read_schema(path, filesystem=store)), _declared_in(file, schema))
                except Exception:
                    # A mismatch, or a store that only Spark can open: Spark itself looks at the file then.
                    doubtful.append(file)
            yield pa.RecordBatch.from_arrays([pa.array(doubtful, pa.string())], names=["file"])

    names = spark.createDataFrame([(f,) for f in files], "file string").repartition(-(-len(files) // FOOTERS_PER_TASK))
    return [r.file for r in names.mapInArrow(read, "file string").collect()]


def check_files(spark: SparkSession, path: str, schema: T.StructType) -> None:
    """Raise :class:`SchemaMismatch` unless every file at ``path`` matches ``schema``.

    A folder's schema is that of one of its files, and a column that another
    file lacks reads as NULL there. One job reads all footers; a file that it
    cannot clear is then read by a small job of its own, several at a time.
    """

    def check(file: str) -> None:
        check_schema(spark.read.parquet(unquote(file)).schema, _declared_in(unquote(file), schema), unquote(file))

    files = list(spark.read.schema(schema).parquet(path).inputFiles())
    with ThreadPoolExecutor(FOOTERS_AT_ONCE) as pool:
        list(pool.map(check, _doubtful(spark, files, schema) if len(files) > 1 else files))


@dataclass(frozen=True)
class Tables:
    """Named retention tables stored under one root.

    A table's location is ``pattern`` filled with the root and the name,
    unless ``locations`` names it explicitly (for example an archive kept
    elsewhere as a folder partitioned by archive date). With ``whole``, for
    jobs that rewrite tables, a table is refused if it stores columns beyond
    the declared ones or if any of its files lacks a declared one.
    """

    spark: SparkSession
    root: str
    pattern: str = "{root}/{name}.parquet"
    locations: tuple = ()
    whole: bool = False

    def path(self, name: str) -> str:
        explicit = dict(self.locations)
        if name in explicit:
            return explicit[name]
        return self.pattern.format(root=self.root.rstrip("/"), name=name)

    def read(self, name: str) -> DataFrame:
        """Read a table by name with its declared schema (or as stored, if none is declared)."""
        schema = SCHEMAS.get(name)
        if schema is None:
            return self.spark.read.parquet(self.path(name))
        df = read_declared(self.spark, self.path(name), schema)
        if self.whole:
            extra = [c for c in self.spark.read.parquet(self.path(name)).columns if c not in df.columns]
            if extra:
                raise SchemaMismatch(f"{self.path(name)}: undeclared columns {extra} would be lost")
            check_files(self.spark, self.path(name), schema)
        return df

    def __getitem__(self, name: str) -> DataFrame:
        return self.read(name)


def table_scan(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one stored retention table by name with its declared schema."""
    return Tables(spark, root).read(name)


class Validated(NamedTuple):
    """Rows that passed the key checks and the quarantined rest."""

    good: DataFrame
    quarantine: DataFrame


def validate_key(df: DataFrame, key: str, reason_col: str = "reason") -> Validated:
    """Reject rows whose ``key`` is NULL or repeated (every copy of a repeat is rejected).

    Repeats are found with a partially aggregated count per key, then joined
    back on the key, so no key's rows meet in one task before the join.
    """
    counts = df.filter(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("_ebb_n"))
    repeated = counts.filter(F.col("_ebb_n") > 1).select(key, F.lit(True).alias("_ebb_rep"))
    marked = df.join(repeated, key, "left")
    reason = (
        F.when(F.col(key).isNull(), F.lit(f"null {key}"))
        .when(F.col("_ebb_rep"), F.lit(f"repeated {key}"))
    )
    marked = marked.withColumn(reason_col, reason)
    good = marked.filter(F.col(reason_col).isNull()).select(*df.columns)
    bad = marked.filter(F.col(reason_col).isNotNull()).select(*df.columns, reason_col)
    return Validated(good=good, quarantine=bad)


def load_validated(spark: SparkSession, path: str, schema: T.StructType, key: str) -> Validated:
    """Read raw files with a declared schema, then split good rows from quarantined ones.

    Every file must hold every declared column, or the load fails.
    """
    check_files(spark, path, schema)
    return validate_key(read_declared(spark, path, schema), key)


def jdbc_ranges(
    spark: SparkSession,
    url: str,
    table: str,
    column: str,
    num_partitions: int,
    lower: int | None = None,
    upper: int | None = None,
    properties: dict | None = None,
) -> DataFrame:
    """Read a database table in ``num_partitions`` parallel ranges of ``column``.

    Bounds only shape the ranges; rows outside them still land in the first
    or last range. Without bounds they come from one ``min``/``max`` query
    that the database answers. Filters on the result are pushed into each
    range query.
    """
    props = dict(properties or {})
    if lower is None or upper is None:
        bounds = (
            spark.read.jdbc(url, f"(SELECT MIN({column}) AS lo, MAX({column}) AS hi FROM {table}) b", properties=props)
            .collect()[0]
        )
        lower = lower if lower is not None else (bounds["LO"] if "LO" in bounds.asDict() else bounds["lo"])
        upper = upper if upper is not None else (bounds["HI"] if "HI" in bounds.asDict() else bounds["hi"])
        if lower is None:
            lower, upper = 0, 0
    return spark.read.jdbc(
        url,
        table,
        column=column,
        lowerBound=int(lower),
        upperBound=int(upper) + 1,
        numPartitions=num_partitions,
        properties=props,
    )

