"""Text a scheduler reads after a run."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def format_affected_rows(count: Column, verb: str = "DELETE") -> Column:
    """Two-line message: ``verb``, a line feed, then ``rows affected : <count>``."""
    return F.concat(F.lit(verb), F.char(F.lit(10)), F.lit("rows affected : "), count.cast("bigint").cast("string"))
