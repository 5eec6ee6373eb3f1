"""Writing retention results durably and safely.

Parquet has no row-level delete, so a delete is a rewrite: survivors go to a
*new* location and the caller switches over once every write has finished.
The writers enforce the order that makes a stopped run safe to rerun:
archive rows are appended (and durable) before live survivors are written,
and a multi-table run is only valid once its commit marker exists.

Overwriting a location that the same plan reads destroys the input, so every
writer refuses, before writing anything, a destination that equals, contains
or lies inside one of its inputs.
"""

from __future__ import annotations

import posixpath
from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ebbtide.operators.split import anti_join

COMMIT_MARKER = "_committed"


class UnsafeDestination(ValueError):
    """A destination overlaps an input location."""


def _hadoop_path(path: str):
    spark = SparkSession.active()
    return spark._jvm.org.apache.hadoop.fs.Path(str(path).strip()), spark._jsparkSession.sessionState().newHadoopConf()


def qualified(path: str) -> str:
    """``path`` with scheme, host and folder spelled out, as the session's file system resolves it."""
    p, conf = _hadoop_path(path)
    fs = SparkSession.active()._jvm.org.apache.hadoop.fs.FileSystem
    uri = p.makeQualified(fs.getDefaultUri(conf), fs.get(conf).getWorkingDirectory()).toUri()
    return f"{uri.getScheme()}://{uri.getAuthority() or ''}{posixpath.normpath(uri.getPath())}"


def exists(path: str) -> bool:
    """Whether a file or folder is stored at ``path``."""
    p, conf = _hadoop_path(path)
    return p.getFileSystem(conf).exists(p)


def overlaps(a: str, b: str) -> bool:
    """Whether two locations are equal or one lies inside the other."""
    x, y = qualified(a), qualified(b)
    return x == y or x.startswith(y.rstrip("/") + "/") or y.startswith(x.rstrip("/") + "/")


def assert_safe_destination(dest: str, sources: Iterable[str]) -> None:
    """Raise :class:`UnsafeDestination` if ``dest`` overlaps any source location."""
    for src in sources:
        if overlaps(dest, src):
            raise UnsafeDestination(f"destination {dest} overlaps input {src}")


def _sorted(df: DataFrame, sort_by: str | None) -> DataFrame:
    # A local sort (no shuffle) makes each file's row groups cover narrow time
    # ranges, so later age filters skip row groups by their min/max statistics.
    return df if sort_by is None else df.sortWithinPartitions(sort_by)


def append_partitioned(df: DataFrame, path: str, partition_col: str = "archive_date", sort_by: str | None = None) -> None:
    """Append rows to an archive stored partitioned by ``partition_col``.

    Existing files are never rewritten; each run adds files under its date.
    ``sort_by`` orders rows within each written file (for example by the
    column the archive later expires on).
    """
    _sorted(df, sort_by).write.mode("append").partitionBy(partition_col).parquet(path)


def write_new(df: DataFrame, path: str, sources: Iterable[str] = (), sort_by: str | None = None) -> None:
    """Write ``df`` to a location that must not exist yet and must not overlap an input."""
    assert_safe_destination(path, sources)
    _sorted(df, sort_by).write.mode("errorifexists").parquet(path)


def write_survivors(split, dest: str, sources: Iterable[str], sort_by: str | None = None) -> None:
    """Write the survivors of a :class:`~ebbtide.operators.split.Split` to a new location."""
    write_new(split.kept, dest, sources, sort_by)


def write_archive_run(
    moved: DataFrame,
    survivors: DataFrame,
    archive_path: str,
    survivors_path: str,
    live_source: str,
    archive_source: str,
    key: str,
    partition_col: str = "archive_date",
    sort_by: str | None = None,
) -> None:
    """Append moved rows to the archive, then write live survivors to a new location.

    Both destinations are checked before anything is written: neither may
    overlap an input (only the archive itself may be appended to in place),
    and the survivors' location must not exist yet. Rows whose ``key`` is
    already stored at ``archive_path`` are not appended again, so a run that
    stopped after the append can be repeated with the same call. Survivors
    never depend on the rows just appended: they come from the flags computed
    on the inputs.
    """
    in_place = qualified(archive_path) == qualified(archive_source)
    assert_safe_destination(archive_path, [live_source] if in_place else [live_source, archive_source])
    assert_safe_destination(survivors_path, [live_source, archive_source, archive_path])
    if exists(survivors_path):
        raise FileExistsError(f"survivors location {survivors_path} already exists")
    if not in_place and exists(archive_path):
        stored = moved.sparkSession.read.schema(moved.select(key).schema).parquet(archive_path)
        moved = anti_join(moved, stored, key)
    append_partitioned(moved, archive_path, partition_col, sort_by)
    _sorted(survivors, sort_by).write.mode("errorifexists").parquet(survivors_path)


def write_tables(
    outputs: Mapping[str, DataFrame],
    run_dir: str,
    sources: Iterable[str] = (),
    sort_by: Mapping[str, str] | None = None,
) -> dict[str, str]:
    """Write several tables under ``run_dir`` and then a commit marker.

    Each table lands in ``{run_dir}/{name}``, sorted within its files by
    ``sort_by[name]`` when given. The marker is written last, so a run that
    fails part-way leaves no marker and readers (see
    :func:`committed_tables`) ignore it; the inputs stay untouched either way.
    """
    sources = list(sources)
    order = dict(sort_by or {})
    assert_safe_destination(run_dir, sources)
    paths = {name: f"{run_dir.rstrip('/')}/{name}" for name in outputs}
    for name, df in outputs.items():
        _sorted(df, order.get(name) if order.get(name) in df.columns else None).write.mode("errorifexists").parquet(paths[name])
    spark = SparkSession.active()
    marker = spark.createDataFrame(sorted(paths.items()), "table_name string, path string")
    marker.coalesce(1).write.mode("errorifexists").json(f"{run_dir.rstrip('/')}/{COMMIT_MARKER}")
    return paths


def committed_tables(spark: SparkSession, run_dir: str) -> dict[str, str]:
    """Tables of a committed run (raises if the run has no commit marker)."""
    rows = spark.read.schema("table_name string, path string").json(f"{run_dir.rstrip('/')}/{COMMIT_MARKER}").collect()
    return {r["table_name"]: r["path"] for r in rows}


def count_rows(df: DataFrame) -> int:
    """Row count as a Python int (an action)."""
    return int(df.agg(F.count(F.lit(1))).collect()[0][0])
