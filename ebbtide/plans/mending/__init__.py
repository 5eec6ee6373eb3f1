"""Jobs that put archives right: undo a run, drop repeated copies, and apply updates of one's own."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ebbtide.functions.calendar import run_date
from ebbtide.operators.copies import Restored, copies_per_day, differing_keys, drop_copies, undo_run
from ebbtide.operators.report import union_all
from ebbtide.operators.updates import Updated, update_until_stable
from ebbtide.plans.common import tables, whole_tables
from ebbtide.plans.settings import DEFAULT_AS_OF, EXPIRY_COLUMNS
from ebbtide.sources.sinks import assert_safe_destination, write_new, write_tables

LOGIN_ARCHIVES = ("login_archive", "failed_login_archive")


def undo_archive_run(spark: SparkSession, root: str, date=DEFAULT_AS_OF) -> Restored:
    """Both login tables after the archive runs of one date are undone."""
    t = tables(spark, root)
    return undo_run(t["logins"], t["login_archive"], "login_id", F.col("archive_date") == run_date(date))


def restore_archive_run(spark: SparkSession, root: str, date=DEFAULT_AS_OF) -> DataFrame:
    """Logins that return to the live table when the archive runs of one date are undone.

    A login archived that day in several versions stays archived; one that is
    still live isn't returned. Archive rows of other dates stay and have no effect.
    """
    return undo_archive_run(spark, root, date).returned


def run_restore_archive_run(spark: SparkSession, root: str, run_dir: str, date=DEFAULT_AS_OF) -> dict[str, str]:
    """Undo one date's archive runs: write ``logins``, then ``login_archive``, then commit.

    Logins are on disk before the archive loses them. The ids of logins in
    conflict go to ``restore_conflicts``.
    """
    t = whole_tables(spark, root)
    undone = undo_archive_run(spark, t, date)
    outputs = {"logins": undone.live, "login_archive": undone.archive, "restore_conflicts": undone.conflicts}
    return write_tables(outputs, run_dir, [t.path("logins"), t.path("login_archive")], EXPIRY_COLUMNS)


def dedupe_login_archives(spark: SparkSession, root: str) -> DataFrame:
    """Rows removed per archive, login and archive date when only the latest of equal archived logins stays.

    Interrupted and overlapping runs leave such copies. Rows that differ in
    anything but their archive date all stay.
    """
    t = tables(spark, root)
    return union_all(
        [
            copies_per_day(t[name], drop_copies(t[name]), "login_id", "archive_date", "rows_removed").select(F.lit(name).alias("table_name"), "login_id", "archive_date", "rows_removed")
            for name in LOGIN_ARCHIVES
        ]
    )


def run_dedupe_login_archives(spark: SparkSession, root: str, run_dir: str) -> dict[str, str]:
    """Write both archives without copies under ``run_dir`` and commit them together.

    Logins that still have several, differing rows are listed in ``differing_logins``.
    """
    t = whole_tables(spark, root)
    survivors = {name: drop_copies(t[name]) for name in LOGIN_ARCHIVES}
    differing = union_all([differing_keys(rows, "login_id").select(F.lit(name).alias("table_name"), "login_id") for name, rows in survivors.items()])
    return write_tables({**survivors, "differing_logins": differing}, run_dir, [t.path(n) for n in LOGIN_ARCHIVES], EXPIRY_COLUMNS)


def _column(value: Column | str) -> Column:
    return F.expr(value) if isinstance(value, str) else value


def update_table(spark: SparkSession, root: str, table: str, where: Column | str, assignments: Mapping[str, Column | str], cap: int | None = None) -> Updated:
    """``UPDATE table SET ... WHERE ...``, repeated until it changes no row.

    Condition and values are Spark SQL text or columns. They read a row's own
    columns as they were before the pass. ``cap``: see
    :func:`~ebbtide.operators.updates.update_until_stable`.
    """
    return update_until_stable(whole_tables(spark, root)[table], _column(where), {c: _column(v) for c, v in assignments.items()}, cap)


#: The default update: no address and device in the archive of failed logins.
REDACTION = {"table": "failed_login_archive", "where": "ip_address IS NOT NULL OR device_id IS NOT NULL", "assignments": {"ip_address": "NULL", "device_id": "NULL"}}


def run_update_script(
    spark: SparkSession,
    root: str,
    table: str = REDACTION["table"],
    where: Column | str = REDACTION["where"],
    assignments: Mapping[str, Column | str] = REDACTION["assignments"],
    cap: int | None = None,
) -> DataFrame:
    """Rows that a repeated update changes, as they are in the end; by default it redacts archived failed logins."""
    return update_table(spark, root, table, where, assignments, cap).changed


def write_update(
    spark: SparkSession,
    root: str,
    dest: str,
    table: str = REDACTION["table"],
    where: Column | str = REDACTION["where"],
    assignments: Mapping[str, Column | str] = REDACTION["assignments"],
    cap: int | None = None,
) -> tuple[int, int]:
    """Write the whole updated table to the new location ``dest``; returns the rows changed and the passes it took."""
    t = whole_tables(spark, root)
    assert_safe_destination(dest, [t.path(table)])
    updated = update_table(spark, t, table, where, assignments, cap)
    write_new(updated.table, dest, [t.path(table)], EXPIRY_COLUMNS.get(table))
    return updated.changed.count(), updated.passes
