"""Time-to-live purges of the archive, recovery, reservation, token and transaction tables.

Each table expires by its own rule (see :data:`ebbtide.plans.settings.TTL_RULES`).
Uncapped purges are filters pushed to the scan; budgeted purges label removed
rows with their batch, oldest first.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ebbtide.functions.calendar import Age, cutoff, date_minus_days as minus_days, date_minus_months as minus_months
from ebbtide.operators.purge import apply_rule, budget_order, budgeted_purge as budgeted, drop_first_rows, first_batch, label_batches, ttl_purge as ttl
from ebbtide.operators.report import batch_report, split_counts, union_all
from ebbtide.operators.split import Split, split_where, update_where
from ebbtide.plans.common import tables, whole_tables
from ebbtide.plans.settings import BATCH_ROWS, DEFAULT_AS_OF, EXPIRY_COLUMNS, MAX_PASSES, TTL_RULES
from ebbtide.sources.schemas import SCHEMAS
from ebbtide.sources.sinks import write_new, write_survivors, write_tables
from ebbtide.streaming.workdir import work_dir

TTL_TABLES = tuple(TTL_RULES)

#: Passes of a run that nothing ends but the data.
NO_END = 1 << 40


def purge_split(spark: SparkSession, root: str, table: str, as_of=DEFAULT_AS_OF) -> Split:
    """Split one TTL table by its rule: survivors and expired rows."""
    return apply_rule(tables(spark, root)[table], TTL_RULES[table], as_of)


def run_purge(spark: SparkSession, root: str, table: str, dest: str, as_of=DEFAULT_AS_OF) -> Split:
    """Purge one TTL table: write its survivors to the new location ``dest``."""
    t = whole_tables(spark, root)
    split = purge_split(spark, t, table, as_of)
    write_new(split.kept, dest, [t.path(table)], sort_by=TTL_RULES[table].time_col)
    return split


def purge_login_archive(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Archived logins whose login date is one year old or more (inclusive)."""
    return purge_split(spark, root, "login_archive", as_of).removed


def purge_failed_login_archive(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Archived failed logins whose login date is one year old or more (inclusive)."""
    return purge_split(spark, root, "failed_login_archive", as_of).removed


def purge_recovery_actions(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Finished recovery actions (status 1, 3, 6, 7) created more than 31 days ago."""
    return purge_split(spark, root, "recovery_actions", as_of).removed


def purge_reservations(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Requested reservations (status 1) last updated more than three months ago."""
    return purge_split(spark, root, "reservations", as_of).removed


def purge_invalid_reservations(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Invalidated reservations last updated more than three months ago, row by row."""
    return purge_split(spark, root, "invalid_reservations", as_of).removed


def purge_tokens(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Validated, expired or invalidated tokens last updated more than three months ago."""
    return purge_split(spark, root, "tokens", as_of).removed


def purge_transactions(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Transaction log rows created more than 31 days ago."""
    return purge_split(spark, root, "transaction_log", as_of).removed


def ttl_purge_all(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Rows removed and kept by each of the seven TTL purges (one pass per table)."""
    t = tables(spark, root)
    return union_all([split_counts(name, t[name], TTL_RULES[name].predicate(as_of)) for name in TTL_TABLES])


def run_ttl_purge_all(spark: SparkSession, root: str, run_dir: str, as_of=DEFAULT_AS_OF) -> dict[str, str]:
    """Write the survivors of all seven tables under ``run_dir``, then commit the run.

    A run that fails part-way has no commit marker, so no table switches over.
    """
    t = whole_tables(spark, root)
    survivors = {name: apply_rule(t[name], TTL_RULES[name], as_of).kept for name in TTL_TABLES}
    return write_tables(survivors, run_dir, [t.path(n) for n in TTL_TABLES], EXPIRY_COLUMNS)


def retention_volume_estimate(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Rows each TTL purge would remove, counted before the run.

    The count is exact: each rule is a pushed-down filter over two or three
    columns, cheap enough that sampling would save little and cost accuracy.
    """
    t = tables(spark, root)
    due = lambda name: t[name].filter(TTL_RULES[name].predicate(as_of))
    return union_all([due(name).agg(F.lit(name).alias("table_name"), F.count(F.lit(1)).cast("double").alias("estimated_rows")) for name in TTL_TABLES])


def retention_report(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF, batch: int = BATCH_ROWS, max_passes: int = MAX_PASSES) -> DataFrame:
    """Rows removed per table and budget batch for the seven purges, with running totals."""
    return batch_report(ttl_purge_all(spark, root, as_of), batch, max_passes)


def budgeted_split(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF, batch: int = BATCH_ROWS, max_passes: int = MAX_PASSES) -> Split:
    """Token purge within the nightly budget: removed rows carry their batch."""
    tokens = tables(spark, root)["tokens"]
    order = budget_order(tokens, "lastupdate_date", ["token_id"])
    return budgeted(tokens, TTL_RULES["tokens"].predicate(as_of), order, batch, max_passes, lead="lastupdate_date")


def budgeted_purge(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF, batch: int = BATCH_ROWS, max_passes: int = MAX_PASSES) -> DataFrame:
    """Expired tokens removed within the budget (oldest first), labelled with their batch."""
    return budgeted_split(spark, root, as_of, batch, max_passes).removed.select("token_id", "lastupdate_date", "batch")


def limit_batch(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF, k: int = BATCH_ROWS) -> DataFrame:
    """One delete batch of expired transactions, oldest first, then by id."""
    removed = purge_split(spark, root, "transaction_log", as_of).removed
    order = [F.col("creation_date").asc(), F.col("transaction_id").asc()]
    return first_batch(removed.select("transaction_id", "creation_date"), order, k)


def subtract_batch(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF, k: int = BATCH_ROWS) -> DataFrame:
    """The login archive minus one capped batch of expired rows, as a bag.

    Of ``n`` identical rows with ``m`` in the batch, ``n - m`` remain.
    """
    archive = tables(spark, root)["login_archive"]
    lead = ["login_date", "login_id", "archive_date"]
    order = lead + [c for c in archive.columns if c not in lead]
    return drop_first_rows(archive, TTL_RULES["login_archive"].predicate(as_of), order, k)


def delete_where(spark: SparkSession, root: str, status: int = 2) -> DataFrame:
    """Tokens a keyless delete removes: those with the given status (expired, 2)."""
    return split_where(tables(spark, root)["tokens"], F.col("status_id") == status).removed


def expire_stale_tokens(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Every token, with validated tokens untouched for three months marked expired."""
    tokens = tables(spark, root)["tokens"]
    stale = (F.col("status_id") == 1) & (F.col("lastupdate_date") < cutoff(as_of, Age(months=3)))
    return update_where(tokens, stale, {"status_id": 2})


def ttl_purge(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Generic TTL purge: SMS_MT transaction log rows 90 days old, counted from the run instant."""
    log = tables(spark, root)["transaction_log"]
    return ttl(log, "creation_date", Age(days=90), as_of, inclusive=True, anchor="timestamp", where=F.col("transaction_type") == "SMS_MT").removed


def filter_equals(spark: SparkSession, root: str, status: int = 1) -> DataFrame:
    """Reservations with exactly the given status (requested, 1)."""
    res = tables(spark, root)["reservations"]
    return res.filter(F.col("reserve_status_id") == status)


def filter_in_list(spark: SparkSession, root: str, statuses: tuple = (1, 2, 3)) -> DataFrame:
    """Tokens whose status is in a list (validated, expired, invalidated)."""
    return tables(spark, root)["tokens"].filter(F.col("status_id").isin(list(statuses)))


def date_minus_days(spark: SparkSession, root: str, days: int = 31) -> DataFrame:
    """Per recovery action, the date ``days`` before its creation date."""
    ra = tables(spark, root)["recovery_actions"]
    return ra.select("action_id", minus_days(F.col("creation_date"), days).alias(f"minus_{days}"))


def date_minus_months(spark: SparkSession, root: str, months: int = 3) -> DataFrame:
    """Per reservation, the date three calendar months before its last update, clamped to month end."""
    res = tables(spark, root)["reservations"]
    return res.select("reserve_id", minus_months(F.col("last_updated"), months).alias(f"minus_{months}m"))


def run_statement(
    spark: SparkSession,
    root: str,
    target: str,
    where: str,
    batch: int = BATCH_ROWS,
    max_passes: int | None = None,
) -> Split:
    """A user-supplied delete, ``DELETE FROM target WHERE <where>``, repeated until nothing matches.

    The condition is Spark SQL and may read any table under ``root`` by
    name; the caller's own temporary views are neither read nor changed. A condition
    that does not read ``target`` is one set-based job in which each removed
    row carries the ``pass`` that would delete it (the first ``batch`` rows by
    all columns first). One that reads ``target`` is evaluated again on what
    each pass leaves, and every pass is written to the shared work folder.
    ``max_passes`` ends the run early; by default nothing does.
    """
    t = whole_tables(spark, root)
    named = {target} | {n for n in SCHEMAS if re.search(rf"\b{n}\b", where, re.IGNORECASE)}
    frames = {name: t[name] for name in sorted(named)}
    table = frames[target]
    if re.search(rf"\b{target}\b(?!\s*\.)", where, re.IGNORECASE):
        return _repeat_statement(frames, target, where, max_passes)
    matched = _matching(frames, target, where)
    order = [F.col(c).asc_nulls_first() for c in table.columns]
    labelled, beyond = label_batches(matched, order, batch, NO_END if max_passes is None else max_passes, "pass", lead=table.columns[0], lead_nulls_first=True)
    kept = _matching(frames, target, f"({where}\n) IS NOT TRUE")
    return Split(kept=kept if max_passes is None else kept.unionByName(beyond), removed=labelled)


def _matching(frames: dict[str, DataFrame], target: str, where: str, columns: str = "*") -> DataFrame:
    """Rows of ``target`` that meet a condition; it and ``columns`` may name any of ``frames``."""
    named = ", ".join(f"{name} AS (SELECT * FROM {{{name}}})" for name in frames)
    columns, where = (text.replace("{", "{{").replace("}", "}}") for text in (columns, where))
    return frames[target].sparkSession.sql(f"WITH {named} SELECT {columns} FROM {target} WHERE {where}", **frames)


def _repeat_statement(frames: dict[str, DataFrame], target: str, where: str, max_passes: int | None) -> Split:
    """Delete what matches, again and again, each time from what the last pass left.

    A pass writes its rows once, those that match apart from those that do not,
    so the condition is evaluated once a pass and no rows are compared.
    """
    table = frames[target]
    spark = table.sparkSession
    folder, kept, done = work_dir(spark, "statement"), table, 0
    stored = T.StructType([*table.schema.fields, T.StructField("pass", T.IntegerType()), T.StructField("_ebb_hit", T.IntegerType())])

    def passes() -> DataFrame:
        return spark.read.schema(stored).parquet(folder)

    while max_passes is None or done < max_passes:
        done += 1
        marked = _matching(frames | {target: kept}, target, "TRUE", f"*, CASE WHEN ({where}\n) THEN 1 ELSE 0 END AS _ebb_hit")
        marked.write.partitionBy("_ebb_hit").parquet(f"{folder}/pass={done}")
        this = passes().filter(F.col("pass") == done)
        kept = this.filter(F.col("_ebb_hit") == 0).drop("pass", "_ebb_hit")
        if this.filter(F.col("_ebb_hit") == 1).isEmpty():
            break
    removed = passes().filter(F.col("_ebb_hit") == 1).drop("_ebb_hit") if done else table.limit(0).withColumn("pass", F.lit(0))
    return Split(kept=kept, removed=removed)


def run_retention_script(
    spark: SparkSession,
    root: str,
    target: str = "logins",
    where: str = "login_id IN (SELECT login_id FROM login_archive)",
) -> DataFrame:
    """Rows a user-supplied retention statement removes, with the pass that removes each.

    The default statement deletes live logins that already have an archive copy.
    """
    return run_statement(spark, root, target, where).removed


def retention_backlog(
    spark: SparkSession, root: str, as_of=DEFAULT_AS_OF, batch: int = BATCH_ROWS, max_passes: int = MAX_PASSES
) -> DataFrame:
    """How far behind each TTL purge is: rows due, the oldest due time, and batches and nights to clear them.

    One aggregate per table over the pushed-down eligible rows; a night
    clears at most ``batch * max_passes`` rows.
    """
    t = tables(spark, root)
    parts = []
    for name in TTL_TABLES:
        rule = TTL_RULES[name]
        due = t[name].filter(rule.predicate(as_of))
        n = F.count(F.lit(1))
        parts.append(
            due.agg(
                F.lit(name).alias("table_name"),
                n.cast("bigint").alias("rows_due"),
                F.min(rule.time_col).cast("timestamp_ntz").alias("oldest_due"),
                F.ceil(n / F.lit(batch)).cast("bigint").alias("batches_needed"),
                F.ceil(n / F.lit(batch * max_passes)).cast("bigint").alias("nights_needed"),
            )
        )
    return union_all(parts)


def run_delete_where(spark: SparkSession, root: str, dest: str, status: int = 2) -> Split:
    """Delete tokens with the given status: write the survivors to ``dest``."""
    t = whole_tables(spark, root)
    split = split_where(t["tokens"], F.col("status_id") == status)
    write_survivors(split, dest, [t.path("tokens")])
    return split


def run_expire_stale_tokens(spark: SparkSession, root: str, dest: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Write the token table with stale validated tokens marked expired to ``dest``."""
    t = whole_tables(spark, root)
    updated = expire_stale_tokens(spark, t, as_of)
    write_new(updated, dest, [t.path("tokens")])
    return updated


def run_budgeted_purge(spark: SparkSession, root: str, dest: str, as_of=DEFAULT_AS_OF) -> Split:
    """Purge expired tokens within the nightly budget: write the surviving tokens to ``dest``."""
    t = whole_tables(spark, root)
    split = budgeted_split(spark, t, as_of)
    write_survivors(split, dest, [t.path("tokens")])
    return split


def run_ttl_purge(spark: SparkSession, root: str, dest: str, as_of=DEFAULT_AS_OF) -> Split:
    """Run the generic transaction-log TTL purge: write the survivors to ``dest``."""
    t = whole_tables(spark, root)
    log = t["transaction_log"]
    split = ttl(log, "creation_date", Age(days=90), as_of, inclusive=True, anchor="timestamp", where=F.col("transaction_type") == "SMS_MT")
    write_survivors(split, dest, [t.path("transaction_log")])
    return split


def purge_forecast_week(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF, nights: int = 7) -> DataFrame:
    """Rows each TTL purge removes on each of the next ``nights`` nightly runs.

    Night 1 runs at ``as_of`` and removes everything due then; each later
    night removes the rows that became due since the night before. One pass
    per table counts every night at once with conditional counts.
    """
    import datetime as _dt

    from ebbtide.functions.calendar import as_of_text

    start = _dt.datetime.fromisoformat(as_of_text(as_of))
    t = tables(spark, root)
    parts = []
    for name in TTL_TABLES:
        rule = TTL_RULES[name]
        due = [is_due(rule, start + _dt.timedelta(days=d)) for d in range(nights)]
        counts = []
        for d in range(nights):
            newly = due[d] if d == 0 else due[d] & ~due[d - 1]
            counts.append(F.count(F.when(newly, 1)).cast("bigint").alias(f"n{d + 1}"))
        row = t[name].agg(*counts)
        stack = ", ".join(f"{d + 1}, date'{(start + _dt.timedelta(days=d)).date().isoformat()}', n{d + 1}" for d in range(nights))
        parts.append(
            row.selectExpr(f"stack({nights}, {stack}) as (night, run_date, rows_due)").select(
                F.lit(name).alias("table_name"), F.col("night").cast("int"), "run_date", "rows_due"
            )
        )
    return union_all(parts)


def is_due(rule, as_of):
    """A rule's predicate at ``as_of`` with NULL read as false."""
    return F.coalesce(rule.predicate(as_of), F.lit(False))
