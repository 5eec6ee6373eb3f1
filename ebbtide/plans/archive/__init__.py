"""Login archive jobs: move surplus and aged logins to their archives.

``archive_logins`` keeps each customer's newest login (service accounts are
exempt) and moves every login older than a year; ``archive_failed_logins``
keeps the newest five failed logins and exempts nobody. Capped passes,
the drain loop, previews and the write path build on the same operators.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ebbtide.functions.calendar import Age, cutoff, older_than
from ebbtide.operators.archive import (
    ArchivePolicy,
    ArchiveResult,
    Exemption,
    PassCaps,
    aged_head_batch as aged_head_sweep,
    archive_move as move,
    capped_pass,
    deleted_in_one_pass,
    flag_rows,
    release,
    keep_latest,
    merge_into_archive,
    surplus_batch as surplus_sweep,
    to_archive_shape,
)
from ebbtide.operators.passes import pass_rows, repeat_passes, within_reach
from ebbtide.operators.ranking import lowest
from ebbtide.operators.split import Split, split_where
from ebbtide.plans.common import tables, whole_tables
from ebbtide.plans.settings import (
    CAPPED_PASS,
    DEFAULT_AS_OF,
    FAILED_LOGIN_ARCHIVE_POLICY,
    LOGIN_ARCHIVE_POLICY,
    MAX_PASSES,
    SERVICE_ACCOUNTS,
    TTL_RULES,
)
from ebbtide.sources.schemas import LOGIN_FIELDS
from ebbtide.sources.sinks import write_archive_run, write_survivors
from ebbtide.streaming.workdir import work_dir

#: Capped passes that the drain runs in one job.
PASSES_PER_JOB = 50


def login_policy(exempt: Exemption = SERVICE_ACCOUNTS) -> ArchivePolicy:
    """The login archive policy with a chosen exemption."""
    return ArchivePolicy(**{**LOGIN_ARCHIVE_POLICY.__dict__, "exempt": exempt})


def archive_logins_result(
    spark: SparkSession, root: str, as_of=DEFAULT_AS_OF, exempt: Exemption = SERVICE_ACCOUNTS, materialize: bool = False
) -> ArchiveResult:
    """Moved rows, live split and archive after the login archive job."""
    t = tables(spark, root)
    return move(t["logins"], t["login_archive"], login_policy(exempt), as_of, materialize=materialize)


def archive_logins(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF, exempt: Exemption = SERVICE_ACCOUNTS) -> DataFrame:
    """Logins the archive job appends: surplus beyond each customer's newest, or older than a year.

    Shaped as archive rows (IP and device NULL, archive date today); logins
    already archived are not copied again.
    """
    return archive_logins_result(spark, root, as_of, exempt).moved


def run_archive_logins(
    spark: SparkSession,
    root: str,
    archive_dest: str,
    survivors_dest: str,
    as_of=DEFAULT_AS_OF,
    exempt: Exemption = SERVICE_ACCOUNTS,
) -> ArchiveResult:
    """Run the login archive job: append to ``archive_dest``, then write survivors to ``survivors_dest``."""
    t = whole_tables(spark, root)
    result = archive_logins_result(spark, t, as_of, exempt, materialize=True)
    try:
        write_archive_run(
            result.moved, result.live.kept, archive_dest, survivors_dest, t.path("logins"), t.path("login_archive"), "login_id", sort_by="login_date"
        )
    finally:
        release(result)
    return result


def archive_failed_logins_result(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF, materialize: bool = False) -> ArchiveResult:
    """Moved rows, live split and archive after the failed-login archive job."""
    t = tables(spark, root)
    return move(t["failed_logins"], t["failed_login_archive"], FAILED_LOGIN_ARCHIVE_POLICY, as_of, materialize=materialize)


def archive_failed_logins(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Failed logins the archive job appends: beyond each customer's newest five, or older than a year.

    All columns are kept byte for byte, plus today's archive date.
    """
    return archive_failed_logins_result(spark, root, as_of).moved


def run_archive_failed_logins(spark: SparkSession, root: str, archive_dest: str, survivors_dest: str, as_of=DEFAULT_AS_OF) -> ArchiveResult:
    """Run the failed-login archive job with ordered writes."""
    t = whole_tables(spark, root)
    result = archive_failed_logins_result(spark, t, as_of, materialize=True)
    try:
        write_archive_run(
            result.moved,
            result.live.kept,
            archive_dest,
            survivors_dest,
            t.path("failed_logins"),
            t.path("failed_login_archive"),
            "login_id",
            sort_by="login_date",
        )
    finally:
        release(result)
    return result


def trim_split(logins: DataFrame, accounts: Exemption = SERVICE_ACCOUNTS) -> Split:
    """Split logins: all but the newest login of each listed account are removed."""
    p = LOGIN_ARCHIVE_POLICY
    return keep_latest(logins, p.group, p.time_col, p.key, 1, only=accounts)


def trim_listed_accounts(spark: SparkSession, root: str, accounts: Exemption = SERVICE_ACCOUNTS) -> DataFrame:
    """Logins deleted from listed service accounts: every one but each account's newest.

    No archive copy and no age test; other customers are untouched.
    """
    return trim_split(tables(spark, root)["logins"], accounts).removed


def trim_listed_accounts_capped_pass(spark: SparkSession, root: str, accounts: Exemption = SERVICE_ACCOUNTS, max_rows: int = 1000) -> DataFrame:
    """Logins one bounded trim deletes: the ``max_rows`` lowest ids of those the whole trim would."""
    return lowest(trim_listed_accounts(spark, root, accounts), "login_id", max_rows)


def archive_logins_capped_pass(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF, caps: PassCaps = CAPPED_PASS) -> DataFrame:
    """Live logins one bounded archive pass deletes (100 customers, 500 + 500 ids, 1000 deletions)."""
    t = tables(spark, root)
    return deleted_in_one_pass(t["logins"], t["login_archive"], LOGIN_ARCHIVE_POLICY, as_of, caps)


def archive_failed_logins_capped_pass(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF, caps: PassCaps = CAPPED_PASS) -> DataFrame:
    """Failed logins one bounded archive pass deletes."""
    t = tables(spark, root)
    return deleted_in_one_pass(t["failed_logins"], t["failed_login_archive"], FAILED_LOGIN_ARCHIVE_POLICY, as_of, caps)


def drain_state(
    live: DataFrame,
    archive: DataFrame,
    policy: ArchivePolicy,
    as_of,
    caps: PassCaps = CAPPED_PASS,
    max_passes: int = MAX_PASSES,
) -> DataFrame:
    """Repeat capped passes until one deletes nothing or ``max_passes`` ran.

    Returns the loop state: one row per key appended to the archive or
    deleted from live, with ``kind`` and the ``pass`` that did it. The tables are
    read once, into the rows that all passes can reach (see
    :func:`~ebbtide.operators.passes.within_reach`). From these, each round
    takes what its own passes can reach, runs them in one job and stores the
    keys they changed in the shared checkpoint folder.
    """
    spark = live.sparkSession
    folder = work_dir(spark, "capped-passes")

    def stored(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{folder}/{name}")
        return spark.read.schema(df.schema).parquet(f"{folder}/{name}")

    rows = stored(pass_rows(live, archive, policy, as_of), "live")
    rows = stored(within_reach(rows, policy.keep, caps, max_passes), "live-within-reach")
    changes = spark.createDataFrame([], "key bigint, appended int, deleted int")
    for first in range(1, max_passes + 1, PASSES_PER_JOB):
        numbers = range(first, min(first + PASSES_PER_JOB, max_passes + 1))
        # At most two changes per deletion the caps allow.
        known = F.broadcast(changes.groupBy("key").agg(F.count("appended").alias("copies"), F.count("deleted").alias("gone")))
        copied = F.coalesce(F.col("copies") > 0, F.lit(False))
        left = rows.join(known, "key", "left").where("gone IS NULL OR gone = 0").select(
            "key", "group", "time", "aged", (F.col("archived") | copied).alias("archived"), (F.col("today") | copied).alias("today")
        )
        new = stored(repeat_passes(within_reach(left, policy.keep, caps, len(numbers)), policy.keep, caps, numbers), f"passes-{first}")
        changes = changes.unionByName(new)
        if new.where(F.col("deleted") == numbers[-1]).isEmpty():
            break
    kinds = [changes.where(F.col(kind).isNotNull()).select(F.col("key").alias(policy.key), F.lit(kind).alias("kind"), F.col(kind).alias("pass")) for kind in ("appended", "deleted")]
    return kinds[0].unionByName(kinds[1])


def drain(
    live: DataFrame,
    archive: DataFrame,
    policy: ArchivePolicy,
    as_of,
    caps: PassCaps = CAPPED_PASS,
    max_passes: int = MAX_PASSES,
) -> DataFrame:
    """Rows deleted by repeated capped passes: ``(key, group, time, pass)``; see :func:`drain_state`."""
    key = policy.key
    state = drain_state(live, archive, policy, as_of, caps, max_passes)
    deleted = state.filter(F.col("kind") == "deleted").select(key, "pass")
    return live.join(deleted, key).select(key, policy.group, policy.time_col, F.col("pass").cast("int").alias("pass"))


def archive_drain_to_completion(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF, max_passes: int = MAX_PASSES) -> DataFrame:
    """Logins deleted by repeated capped archive passes, with the pass that deleted each.

    Stores what each round of passes changed under ``spark.checkpoint.dir`` (a shared folder).
    """
    t = tables(spark, root)
    return drain(t["logins"], t["login_archive"], LOGIN_ARCHIVE_POLICY, as_of, CAPPED_PASS, max_passes)


def archive_resume_after_stop(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Survivors of a rerun after a stop between the archive append and the live write.

    The stopped state is the archive with today's moved rows appended and
    live logins unchanged; the rerun appends nothing and yields the same
    survivors as an uninterrupted run.
    """
    t = tables(spark, root)
    logins, archive = t["logins"], t["login_archive"]
    first = move(logins, archive, LOGIN_ARCHIVE_POLICY, as_of)
    rerun = move(logins, first.archive, LOGIN_ARCHIVE_POLICY, as_of)
    return rerun.live.kept


def archive_then_purge_logins(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Archive rows removed by the archive purge run right after the login archive job.

    Expiry goes by login date, so rows archived today for age expire at once.
    """
    result = archive_logins_result(spark, root, as_of)
    return split_where(result.archive, TTL_RULES["login_archive"].predicate(as_of)).removed


def archive_move(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF, keep: int = 3, age: Age = Age(years=2)) -> DataFrame:
    """Generic archive move over logins with its own keep and age, nobody exempt."""
    t = tables(spark, root)
    policy = ArchivePolicy(**{**LOGIN_ARCHIVE_POLICY.__dict__, "keep": keep, "age": age, "exempt": Exemption()})
    return move(t["logins"], t["login_archive"], policy, as_of).moved


def archive_upsert(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """The failed-login archive after merging in today's candidates, never copying a login twice."""
    t = tables(spark, root)
    archive = t["failed_login_archive"]
    flagged = flag_rows(t["failed_logins"], FAILED_LOGIN_ARCHIVE_POLICY, as_of)
    candidates = flagged.filter(F.col("surplus") | F.col("aged")).drop("surplus", "aged")
    shaped = to_archive_shape(candidates, archive.columns, FAILED_LOGIN_ARCHIVE_POLICY, as_of)
    return merge_into_archive(archive, shaped, "login_id")


def append_archive(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """The login archive after the archive job's append (existing rows untouched)."""
    return archive_logins_result(spark, root, as_of).archive


def retention_preview(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF, exempt: Exemption = SERVICE_ACCOUNTS) -> DataFrame:
    """Which logins would move today and why (``surplus``, ``aged``); writes nothing."""
    flagged = flag_rows(tables(spark, root)["logins"], login_policy(exempt), as_of)
    return flagged.filter(F.col("surplus") | F.col("aged")).select("login_id", "customer_id", "login_date", "surplus", "aged")


def union_sweeps(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Both sweeps of the login archive job as a bag: one row per login and sweep."""
    flagged = flag_rows(tables(spark, root)["logins"], LOGIN_ARCHIVE_POLICY, as_of)
    surplus = flagged.filter(F.col("surplus")).select("login_id", F.lit("surplus").alias("sweep"))
    aged = flagged.filter(F.col("aged")).select("login_id", F.lit("aged").alias("sweep"))
    return surplus.unionByName(aged)


def surplus_batch(spark: SparkSession, root: str, max_groups: int = 100, max_rows: int = 500) -> DataFrame:
    """One capped surplus sweep: the lowest surplus login ids of the lowest over-quota customers."""
    return surplus_sweep(tables(spark, root)["logins"], LOGIN_ARCHIVE_POLICY, max_groups, max_rows).select("login_id")


def aged_head_batch(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF, head: int = 500) -> DataFrame:
    """One capped age sweep: the lowest login ids first, then those older than a year."""
    p = LOGIN_ARCHIVE_POLICY
    return aged_head_sweep(tables(spark, root)["logins"], p.key, p.time_col, cutoff(as_of, p.age), head)


def reconcile_archived(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Live logins already archived today, which the run must still delete."""
    from ebbtide.operators.archive import reconcile_archived as reconcile

    t = tables(spark, root)
    return reconcile(t["logins"], t["login_archive"], "login_id", as_of=as_of).removed


def write_result(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF, out_dir: str | None = None) -> DataFrame:
    """Run the login archive job with ordered writes and read the survivors back.

    Writes under ``out_dir`` (default: a fresh folder under
    ``spark.checkpoint.dir``): the appended archive rows to
    ``login_archive`` (partitioned by archive date), then the survivors to
    ``logins``. Inputs are never written.
    """
    folder = work_dir(spark, "write-result", out_dir)
    survivors = f"{folder}/logins"
    run_archive_logins(spark, root, f"{folder}/login_archive", survivors, as_of)
    return spark.read.parquet(survivors).select(*LOGIN_FIELDS)


def aged_rows(df: DataFrame, as_of, age: Age = Age(years=1)) -> DataFrame:
    """Rows whose login date is before the date cutoff ``age`` before the run."""
    return df.filter(older_than(F.col("login_date"), cutoff(as_of, age)))


def run_trim_listed_accounts(spark: SparkSession, root: str, dest: str, accounts: Exemption = SERVICE_ACCOUNTS) -> Split:
    """Trim the listed accounts: write the surviving logins to ``dest``."""
    t = whole_tables(spark, root)
    split = trim_split(t["logins"], accounts)
    write_survivors(split, dest, [t.path("logins")])
    return split


def run_reconcile_archived(spark: SparkSession, root: str, dest: str, as_of=DEFAULT_AS_OF) -> Split:
    """Delete live logins already archived today: write the surviving logins to ``dest``."""
    from ebbtide.operators.archive import reconcile_archived as reconcile

    t = whole_tables(spark, root)
    split = reconcile(t["logins"], t["login_archive"], "login_id", as_of=as_of)
    write_survivors(split, dest, [t.path("logins"), t.path("login_archive")])
    return split


def run_delete_by_keys(spark: SparkSession, root: str, dest: str) -> Split:
    """Delete live logins whose id is anywhere in the archive: write the survivors to ``dest``."""
    from ebbtide.operators.split import delete_by_keys as by_keys

    t = whole_tables(spark, root)
    split = by_keys(t["logins"], t["login_archive"].filter(F.col("login_id").isNotNull()), "login_id")
    write_survivors(split, dest, [t.path("logins"), t.path("login_archive")])
    return split


def run_capped_pass(spark: SparkSession, root: str, archive_dest: str, live_dest: str, as_of=DEFAULT_AS_OF) -> None:
    """One bounded login archive pass: append its rows to ``archive_dest``, then write live logins to ``live_dest``."""
    t = whole_tables(spark, root)
    step = capped_pass(t["logins"], t["login_archive"], LOGIN_ARCHIVE_POLICY, as_of, CAPPED_PASS)
    write_archive_run(step.appended, step.live, archive_dest, live_dest, t.path("logins"), t.path("login_archive"), "login_id")


def run_archive_then_purge(spark: SparkSession, root: str, run_dir: str, as_of=DEFAULT_AS_OF) -> dict[str, str]:
    """Archive logins, purge the grown archive, and commit surviving logins and archive rows together."""
    from ebbtide.sources.sinks import write_tables

    t = whole_tables(spark, root)
    result = archive_logins_result(spark, t, as_of)
    purged = split_where(result.archive, TTL_RULES["login_archive"].predicate(as_of))
    outputs = {"logins": result.live.kept, "login_archive": purged.kept}
    return write_tables(outputs, run_dir, [t.path("logins"), t.path("login_archive")])


def run_archive_drain(spark: SparkSession, root: str, run_dir: str, as_of=DEFAULT_AS_OF, max_passes: int = MAX_PASSES) -> dict[str, str]:
    """Drain the login archive job pass by pass, then commit the final logins and archive rows.

    Writes ``logins`` (live minus every deleted login) and ``login_archive``
    (the archive plus every appended login, shaped and dated today) under
    ``run_dir``; both key sets are bounded by the caps, so they are broadcast.
    """
    from ebbtide.sources.sinks import write_tables

    t = whole_tables(spark, root)
    live, archive = t["logins"], t["login_archive"]
    policy = LOGIN_ARCHIVE_POLICY
    state = drain_state(live, archive, policy, as_of, CAPPED_PASS, max_passes)
    deleted = state.filter(F.col("kind") == "deleted").select(policy.key)
    appended = state.filter(F.col("kind") == "appended").select(policy.key)
    final_live = live.join(F.broadcast(deleted), policy.key, "left_anti").select(*live.columns)
    added = to_archive_shape(live.join(F.broadcast(appended), policy.key, "left_semi"), archive.columns, policy, as_of)
    outputs = {"logins": final_live, "login_archive": archive.unionByName(added)}
    return write_tables(outputs, run_dir, [t.path("logins"), t.path("login_archive")])


def run_failed_capped_pass(spark: SparkSession, root: str, archive_dest: str, live_dest: str, as_of=DEFAULT_AS_OF) -> None:
    """One bounded failed-login archive pass: append its rows, then write the remaining failed logins."""
    t = whole_tables(spark, root)
    step = capped_pass(t["failed_logins"], t["failed_login_archive"], FAILED_LOGIN_ARCHIVE_POLICY, as_of, CAPPED_PASS)
    write_archive_run(step.appended, step.live, archive_dest, live_dest, t.path("failed_logins"), t.path("failed_login_archive"), "login_id")
