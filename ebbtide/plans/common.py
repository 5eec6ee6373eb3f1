"""Helpers shared by the plans: table access and SQL files beside the code."""

from __future__ import annotations

from dataclasses import replace
from pathlib import Path

from pyspark.sql import SparkSession

from ebbtide.sources.tables import Tables


def tables(spark: SparkSession, root) -> Tables:
    """The retention tables under ``root``: a folder of ``{name}.parquet``, or a :class:`Tables` as given.

    Pass ``Tables(spark, folder, pattern="{root}/{name}")`` (for example) when
    tables are folders, such as an archive partitioned by archive date.
    """
    return root if isinstance(root, Tables) else Tables(spark, root)


def whole_tables(spark: SparkSession, root) -> Tables:
    """As :func:`tables`, for jobs that rewrite a table: reading one with undeclared columns fails, since they would be lost."""
    return replace(tables(spark, root), whole=True)


def sql_text(package_file: str, name: str) -> str:
    """Text of ``name.sql`` stored beside a plan module."""
    return (Path(package_file).parent / f"{name}.sql").read_text()


def sql_names(package_file: str) -> list[str]:
    """Names of the ``.sql`` files stored beside a plan module."""
    return sorted(p.stem for p in Path(package_file).parent.glob("*.sql"))
