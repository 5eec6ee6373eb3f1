"""The nightly retention run: all twelve jobs in order, for one ``as_of``.

Each job reads the tables as left by the jobs before it. The report has one
row per job and table it changes (archive jobs: live removed, archive
added; cascades: three tables), zero counts included.
"""

from __future__ import annotations

import uuid
from typing import NamedTuple

from pyspark import StorageLevel
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from ebbtide.functions.calendar import cutoff, older_than
from ebbtide.operators.archive import archive_move, flag_rows
from ebbtide.operators.cascade import cascade_purge, derive_keys
from ebbtide.operators.purge import apply_rule
from ebbtide.operators.report import job_row, union_all
from ebbtide.plans.archive import trim_split
from ebbtide.plans.common import tables, whole_tables
from ebbtide.plans.notify import KEY, purgeable_detail
from ebbtide.plans.settings import (
    DEFAULT_AS_OF,
    EXPIRY_COLUMNS,
    FAILED_LOGIN_ARCHIVE_POLICY,
    LOGIN_ARCHIVE_POLICY,
    NOTIFICATION_ERROR_AGE,
    NOTIFICATION_TABLES,
    TTL_RULES,
)
from ebbtide.sources.schemas import SCHEMAS
from ebbtide.sources.sinks import assert_safe_destination, count_rows, exists, qualified
from ebbtide.streaming.workdir import ensure_checkpoint_dir

TTL_JOBS = (
    ("purge_login_archive", "login_archive"),
    ("purge_failed_login_archive", "failed_login_archive"),
    ("purge_recovery_actions", "recovery_actions"),
    ("purge_reservations", "reservations"),
    ("purge_invalid_reservations", "invalid_reservations"),
    ("purge_tokens", "tokens"),
    ("purge_transactions", "transaction_log"),
)


class NightlyRun(NamedTuple):
    """Final tables of the run and its per-job report."""

    tables: dict[str, DataFrame]
    report: DataFrame


class Change(NamedTuple):
    """How one job changes one table: ``append`` adds ``rows``; ``replace`` makes ``rows`` the table."""

    mode: str
    rows: DataFrame
    added: DataFrame | None = None
    removed: DataFrame | None = None


# Each step takes the tables, the instant and ``hold``, which stores rows that several results share.


def _archive(live, archive, policy):
    def step(state, as_of, hold):
        flagged = hold(flag_rows(state[live], policy, as_of))
        r = archive_move(state[live], state[archive], policy, as_of, flagged=flagged)
        return {live: Change("replace", r.live.kept, removed=r.live.removed), archive: Change("append", r.moved, added=r.moved)}

    return step


def _trim(state, as_of, hold):
    split = trim_split(state["logins"])
    return {"logins": Change("replace", split.kept, removed=split.removed)}


def _ttl(table):
    def step(state, as_of, hold):
        split = apply_rule(state[table], TTL_RULES[table], as_of)
        return {table: Change("replace", split.kept, removed=split.removed)}

    return step


def _cascade(keys_of):
    def step(state, as_of, hold):
        notif = {n: state[n] for n in NOTIFICATION_TABLES}
        splits = cascade_purge(notif, hold(keys_of(notif, as_of)), KEY)
        return {n: Change("replace", sp.kept, removed=sp.removed) for n, sp in splits.items()}

    return step


def _stale_keys(notif, as_of):
    return derive_keys(notif["notification_details"], KEY, purgeable_detail(as_of), notif["notification_errors"])


def _errored_keys(notif, as_of):
    old = older_than(F.col("error_time"), cutoff(as_of, NOTIFICATION_ERROR_AGE, "timestamp"), inclusive=True)
    return derive_keys(notif["notification_errors"], KEY, old)


# The jobs in run order.
JOBS = (
    ("archive_logins", _archive("logins", "login_archive", LOGIN_ARCHIVE_POLICY)),
    ("trim_listed_accounts", _trim),
    ("archive_failed_logins", _archive("failed_logins", "failed_login_archive", FAILED_LOGIN_ARCHIVE_POLICY)),
    *((job, _ttl(table)) for job, table in TTL_JOBS),
    ("purge_notifications", _cascade(_stale_keys)),
    ("purge_notification_errors", _cascade(_errored_keys)),
)


def _plan(state: dict[str, DataFrame], as_of, hold) -> NightlyRun:
    """Chain the jobs, each on the tables that the ones before it left."""
    rows = []
    for job, step in JOBS:
        for table, change in step(state, as_of, hold).items():
            rows.append(job_row(job, table, change.added, change.removed))
            state[table] = state[table].unionByName(change.rows) if change.mode == "append" else change.rows
    return NightlyRun(tables=state, report=union_all(rows))


def nightly(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> NightlyRun:
    """Plan the whole nightly run lazily."""
    t = tables(spark, root)
    return _plan({name: t[name] for name in SCHEMAS}, as_of, lambda df: df)


# What the jobs read of the login tables; a report needs no other columns.
_LIVE_COLUMNS = ["login_id", "customer_id", "login_date"]
_ARCHIVE_COLUMNS = ["login_id", "login_date", "archive_date"]
REPORT_COLUMNS = {
    "logins": _LIVE_COLUMNS,
    "failed_logins": _LIVE_COLUMNS,
    "login_archive": _ARCHIVE_COLUMNS,
    "failed_login_archive": _ARCHIVE_COLUMNS,
}


def nightly_retention_run(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Rows added and removed per job and table by the nightly run.

    The flags of the archive jobs and the key sets of the notification jobs
    are checkpointed as narrow rows, so the later jobs count from them and no
    job derives the ones before it again.
    """
    t = tables(spark, root)
    ensure_checkpoint_dir(spark)
    state = {name: t[name].select(*REPORT_COLUMNS.get(name, t[name].columns)) for name in SCHEMAS}
    return _plan(state, as_of, lambda df: df.checkpoint()).report


_STAGE_SCHEMA = "table_name string, paths array<string>, rows_added bigint, rows_removed bigint"


def _read_stage(spark: SparkSession, stage_dir: str) -> list | None:
    """Rows of a committed stage marker, or ``None`` if no attempt of the stage committed."""
    try:
        rows = spark.read.schema(_STAGE_SCHEMA + ", attempt string").json(f"{stage_dir}/attempt-*/_committed").collect()
    except AnalysisException:
        return None
    if not rows:
        return None
    first = min(r["attempt"] for r in rows)
    return [r for r in rows if r["attempt"] == first]


def _read_paths(spark: SparkSession, name: str, paths: list[str]) -> DataFrame:
    return spark.read.schema(SCHEMAS[name]).parquet(*paths)


def _pin_run(spark: SparkSession, base: str, as_of, inputs: list[str]) -> None:
    """Store a run's instant and inputs when it first starts; refuse to resume it with others."""
    schema, place = "as_of string, inputs array<string>", f"{base}/_run"
    stored = spark.read.schema(schema).json(place).collect() if exists(place) else []
    if not stored:
        spark.createDataFrame([(str(as_of), inputs)], schema).coalesce(1).write.mode("append").json(place)
    elif (stored[0]["as_of"], stored[0]["inputs"]) != (str(as_of), inputs):
        raise ValueError(f"the run under {base} started as of {stored[0]['as_of']} on {stored[0]['inputs']}; resume it with the same")


def run_nightly(spark: SparkSession, root: str, run_dir: str, as_of=DEFAULT_AS_OF, stop_after: int | None = None) -> dict[str, list[str]]:
    """Run the nightly jobs as durable stages under ``run_dir`` and commit the run.

    Each job writes the tables it changes into a fresh attempt folder of its
    stage, then a stage marker; the next job reads those written tables, so
    no job recomputes the ones before it. Archive jobs write only the rows
    they append (the archive is the list of its parts). Counts come from
    the written tables (observed while writing). Rerunning into the same ``run_dir`` reuses every
    committed stage and redoes the rest in new attempt folders, so an
    interrupted run loses and repeats nothing; the inputs are never written.
    A run keeps the ``as_of`` and inputs it started with: resuming it with
    others is refused.
    ``stop_after`` ends the run after that many jobs without a final commit.
    Returns the final locations (lists of parts) of every table and of the
    report once the run commits.
    """
    t = whole_tables(spark, root)
    base = run_dir.rstrip("/")
    assert_safe_destination(base, [t.path(n) for n in SCHEMAS])
    for name in SCHEMAS:
        t.read(name)  # fails before any write if a table is not as declared
    _pin_run(spark, base, as_of, [qualified(t.path(n)) for n in SCHEMAS])
    paths = {name: [t.path(name)] for name in SCHEMAS}
    report = []
    for index, (job, step) in enumerate(JOBS, start=1):
        if stop_after is not None and index > stop_after:
            return {}
        stage_dir = f"{base}/{index:02d}_{job}"
        committed = _read_stage(spark, stage_dir)
        if committed is None:
            attempt = uuid.uuid4().hex
            folder = f"{stage_dir}/attempt-{attempt}"
            state = {name: _read_paths(spark, name, p) for name, p in paths.items()}
            marker = []
            held = []

            def hold(df):
                held.append(df.persist(StorageLevel.MEMORY_AND_DISK))
                return df

            changes = step(state, as_of, hold)
            for table, change in changes.items():
                before = count_rows(state[table])
                target = f"{folder}/{table}"
                seen = Observation(f"{job}-{table}-{attempt}")
                rows = change.rows.sortWithinPartitions(EXPIRY_COLUMNS[table])
                rows.observe(seen, F.count(F.lit(1)).alias("rows")).write.mode("errorifexists").parquet(target)
                written = int(seen.get["rows"])
                if change.mode == "append":
                    marker.append((table, paths[table] + [target], written, 0, attempt))
                else:
                    marker.append((table, [target], 0, before - written, attempt))
            for df in held:
                df.unpersist()
            spark.createDataFrame(marker, _STAGE_SCHEMA + ", attempt string").coalesce(1).write.json(f"{folder}/_committed")
            committed = _read_stage(spark, stage_dir)
        for r in committed:
            paths[r["table_name"]] = list(r["paths"])
            report.append((job, r["table_name"], r["rows_added"], r["rows_removed"]))
    if _read_final(spark, base) is None:
        attempt = uuid.uuid4().hex
        folder = f"{base}/commit-{attempt}"
        report_df = spark.createDataFrame(report, "job string, table_name string, rows_added bigint, rows_removed bigint")
        report_df.coalesce(1).write.parquet(f"{folder}/retention_report")
        final = sorted(paths.items()) + [("retention_report", [f"{folder}/retention_report"])]
        marker = spark.createDataFrame([(n, p, attempt) for n, p in final], "table_name string, paths array<string>, attempt string")
        marker.coalesce(1).write.json(f"{folder}/_committed")
    return {r["table_name"]: list(r["paths"]) for r in _read_final(spark, base)}


def _read_final(spark: SparkSession, base: str) -> list | None:
    """Rows of the run's commit marker, or ``None`` before the run commits."""
    try:
        rows = spark.read.schema("table_name string, paths array<string>, attempt string").json(f"{base}/commit-*/_committed").collect()
    except AnalysisException:
        return None
    if not rows:
        return None
    first = min(r["attempt"] for r in rows)
    return [r for r in rows if r["attempt"] == first]


def nightly_outputs(spark: SparkSession, run_dir: str) -> dict[str, DataFrame]:
    """The final tables (and ``retention_report``) of a committed nightly run."""
    rows = _read_final(spark, run_dir.rstrip("/"))
    if rows is None:
        raise ValueError(f"nightly run under {run_dir} has not committed")
    out = {}
    for r in rows:
        parts = list(r["paths"])
        out[r["table_name"]] = _read_paths(spark, r["table_name"], parts) if r["table_name"] in SCHEMAS else spark.read.parquet(*parts)
    return out
