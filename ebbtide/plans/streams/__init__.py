"""Streaming retention: rules applied as rows arrive.

Both queries read a table location as a file stream (every file present
now, or arriving later) and run with an available-now trigger, so each call
processes what is there and stops. State lives under a work folder in the
session's shared checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ebbtide.plans.common import tables
from ebbtide.plans.settings import DEFAULT_AS_OF, TTL_RULES
from ebbtide.sources.schemas import SCHEMAS
from ebbtide.streaming.newest import run_newest_per_group
from ebbtide.streaming.purge import run_purge_stream
from ebbtide.streaming.workdir import work_dir


def stream_source(location: str) -> str:
    """A file-stream path for a table location that is a single file or a folder.

    A stream source must name a folder or a pattern; a one-name brace pattern
    matches exactly the table's own location.
    """
    parent, _, name = location.rstrip("/").rpartition("/")
    return f"{parent}/{{{name}}}"


def stream_keep_latest_logins(
    spark: SparkSession, root: str, state_dir: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Each customer's newest login, kept as stream state while logins arrive."""
    source = stream_source(tables(spark, root).path("logins"))
    folder = work_dir(spark, "keep-latest-logins", state_dir)
    newest = run_newest_per_group(
        spark, source, SCHEMAS["logins"], folder, "customer_id", "login_date", "login_id", max_files_per_trigger
    )
    return newest.select("customer_id", "login_id", "login_date")


def stream_purge_expired_tokens(
    spark: SparkSession,
    root: str,
    as_of=DEFAULT_AS_OF,
    state_dir: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Tokens the purge rule keeps, written continuously to a file sink and read back."""
    source = stream_source(tables(spark, root).path("tokens"))
    folder = work_dir(spark, "purge-expired-tokens", state_dir)
    return run_purge_stream(
        spark,
        source,
        SCHEMAS["tokens"],
        TTL_RULES["tokens"].predicate(as_of),
        f"{folder}/kept",
        f"{folder}/checkpoint",
        max_files_per_trigger,
    )
