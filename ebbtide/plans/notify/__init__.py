"""Notification purges: cascade deletes across requests, details and errors.

``purge_notifications`` drives from details nine months old with an
unprotected template, skipping any key that ever had an error (``NOT IN``
semantics: one NULL error key stops the purge). ``purge_notification_errors``
drives from errors a year old and ignores protection. Both remove every row
of a chosen key from all three tables.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ebbtide.functions.calendar import cutoff, older_than, timestamp_minus_interval as minus_interval
from ebbtide.functions.messages import format_affected_rows as affected_rows_message
from ebbtide.operators.cascade import cascade_purge as cascade, derive_keys, removed_by_key, removed_counts
from ebbtide.operators.purge import first_batch
from ebbtide.operators.report import union_all
from ebbtide.operators.split import Split, is_true, key_set, no_nulls, null_aware_anti_join as not_in, semi_join as in_keys, split_where
from ebbtide.plans.common import tables, whole_tables
from ebbtide.plans.settings import (
    DEFAULT_AS_OF,
    EXPIRY_COLUMNS,
    NOTIFICATION_DETAIL_AGE,
    NOTIFICATION_ERROR_AGE,
    NOTIFICATION_TABLES,
    PROTECTED_TEMPLATES,
)
from ebbtide.sources.sinks import write_tables
from ebbtide.functions.calendar import Age

KEY = "notification_key"


def _frames(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    t = tables(spark, root)
    return {name: t[name] for name in NOTIFICATION_TABLES}


def purgeable_detail(as_of, protected: Sequence[str] = PROTECTED_TEMPLATES):
    """Detail rows old enough for the purge with an unprotected, non-NULL template."""
    old = older_than(F.col("last_updated"), cutoff(as_of, NOTIFICATION_DETAIL_AGE, "timestamp"), inclusive=True)
    template = F.col("template_name")
    return old & template.isNotNull() & ~template.isin(list(protected))


def stale_keys(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF, protected: Sequence[str] = PROTECTED_TEMPLATES) -> DataFrame:
    """Keys of the detail-driven purge: old unprotected details, never an error."""
    f = _frames(spark, root)
    return derive_keys(f["notification_details"], KEY, purgeable_detail(as_of, protected), f["notification_errors"])


def errored_keys(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Keys of the error-driven purge: an error a year old or more (time of day kept)."""
    errors = tables(spark, root)["notification_errors"]
    old = older_than(F.col("error_time"), cutoff(as_of, NOTIFICATION_ERROR_AGE, "timestamp"), inclusive=True)
    return derive_keys(errors, KEY, old)


def purge_notifications(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF, protected: Sequence[str] = PROTECTED_TEMPLATES) -> DataFrame:
    """Rows removed per table and key by the detail-driven notification purge."""
    return removed_by_key(_frames(spark, root), stale_keys(spark, root, as_of, protected), KEY)


def purge_notification_errors(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Rows removed per table and key by the error-driven notification purge."""
    return removed_by_key(_frames(spark, root), errored_keys(spark, root, as_of), KEY)


def run_cascade(spark: SparkSession, root: str, keys: DataFrame, run_dir: str) -> dict[str, str]:
    """Write the survivors of all three tables under ``run_dir`` and commit.

    The key set is materialized once (persisted) and drives every delete.
    """
    t = whole_tables(spark, root)
    keys = keys.persist()
    try:
        splits = cascade(_frames(spark, t), keys, KEY)
        survivors = {n: s.kept for n, s in splits.items()}
        return write_tables(survivors, run_dir, [t.path(n) for n in NOTIFICATION_TABLES], EXPIRY_COLUMNS)
    finally:
        keys.unpersist()


def run_purge_notifications(spark: SparkSession, root: str, run_dir: str, as_of=DEFAULT_AS_OF) -> dict[str, str]:
    """Run the detail-driven purge: survivors of the three tables, committed together."""
    return run_cascade(spark, root, stale_keys(spark, root, as_of), run_dir)


def run_purge_notification_errors(spark: SparkSession, root: str, run_dir: str, as_of=DEFAULT_AS_OF) -> dict[str, str]:
    """Run the error-driven purge: survivors of the three tables, committed together."""
    return run_cascade(spark, root, errored_keys(spark, root, as_of), run_dir)


def capped_keys(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF, protected: Sequence[str] = PROTECTED_TEMPLATES, max_rows: int = 1000) -> DataFrame:
    """Keys of one bounded pass: those of the first ``max_rows`` eligible details, oldest first."""
    f = _frames(spark, root)
    details, errors = f["notification_details"], f["notification_errors"]
    eligible = details.filter(purgeable_detail(as_of, protected) & F.col(KEY).isNotNull() & no_nulls(errors, KEY))
    eligible = eligible.join(key_set(errors, KEY), KEY, "left_anti")
    batch = first_batch(eligible.select("detail_id", KEY, "last_updated"), [F.col("last_updated").asc(), F.col("detail_id").asc()], max_rows)
    return batch.select(KEY).distinct()


def run_purge_notifications_capped_pass(spark: SparkSession, root: str, run_dir: str, as_of=DEFAULT_AS_OF) -> dict[str, str]:
    """Run one bounded notification pass: survivors of the three tables, committed together."""
    return run_cascade(spark, root, capped_keys(spark, root, as_of), run_dir)


def capped_error_keys(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF, max_rows: int = 1000) -> DataFrame:
    """Keys of one bounded error-driven pass: those of the first ``max_rows`` old errors, oldest first."""
    errors = tables(spark, root)["notification_errors"]
    old = older_than(F.col("error_time"), cutoff(as_of, NOTIFICATION_ERROR_AGE, "timestamp"), inclusive=True)
    eligible = errors.filter(old & F.col(KEY).isNotNull()).select(KEY, "error_time")
    return first_batch(eligible, [F.col("error_time").asc(), F.col(KEY).asc()], max_rows).select(KEY).distinct()


def purge_notification_errors_capped_pass(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF, max_rows: int = 1000) -> DataFrame:
    """Rows one bounded error-driven pass removes per table: 1000 driving errors, oldest first, then all their keys' rows."""
    return removed_counts(_frames(spark, root), capped_error_keys(spark, root, as_of, max_rows), KEY)


def run_purge_notification_errors_capped_pass(spark: SparkSession, root: str, run_dir: str, as_of=DEFAULT_AS_OF) -> dict[str, str]:
    """Run one bounded error-driven pass: survivors of the three tables, committed together."""
    return run_cascade(spark, root, capped_error_keys(spark, root, as_of), run_dir)


def run_cascade_purge(spark: SparkSession, root: str, run_dir: str, as_of=DEFAULT_AS_OF, age: Age = Age(years=1)) -> dict[str, str]:
    """Run the generic cascade: survivors of the three tables, committed together."""
    f = _frames(spark, root)
    old = older_than(F.col("last_updated"), cutoff(as_of, age, "timestamp"), inclusive=True)
    return run_cascade(spark, root, derive_keys(f["notification_details"], KEY, old), run_dir)


def purge_notifications_capped_pass(
    spark: SparkSession, root: str, as_of=DEFAULT_AS_OF, protected: Sequence[str] = PROTECTED_TEMPLATES, max_rows: int = 1000
) -> DataFrame:
    """Rows one bounded pass removes per table: 1000 driving details, oldest first, then all their keys' rows."""
    keys = capped_keys(spark, root, as_of, protected, max_rows)
    return removed_counts(_frames(spark, root), keys, KEY)


def cascade_purge(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF, age: Age = Age(years=1)) -> DataFrame:
    """Every row a generic cascade removes, as ``(table_name, notification_key)``.

    Keys come from details last updated ``age`` before the run (time of day
    kept), with no protection and no error guard.
    """
    f = _frames(spark, root)
    old = older_than(F.col("last_updated"), cutoff(as_of, age, "timestamp"), inclusive=True)
    keys = derive_keys(f["notification_details"], KEY, old)
    parts = [s.removed.select(F.lit(n).alias("table_name"), KEY) for n, s in cascade(f, keys, KEY).items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def chained_delete(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF, protected: Sequence[str] = PROTECTED_TEMPLATES) -> DataFrame:
    """Rows removed per table when one key set drives deletes in all three tables."""
    return removed_counts(_frames(spark, root), stale_keys(spark, root, as_of, protected), KEY)


def delete_returning(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Detail rows the error-driven purge deletes, returned for later steps and audit."""
    details = tables(spark, root)["notification_details"]
    removed = in_keys(details, errored_keys(spark, root, as_of), KEY)
    return removed.select("detail_id", KEY, "template_name", "last_updated")


def count_removed(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Requests the error-driven purge removes, as one row even when zero."""
    requests = tables(spark, root)["notification_requests"]
    removed = in_keys(requests, errored_keys(spark, root, as_of), KEY)
    return removed.agg(F.count(F.lit(1)).cast("bigint").alias("removed_requests"))


def format_affected_rows(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """The two-line ``DELETE`` / ``rows affected`` message per table of the detail-driven purge."""
    counts = chained_delete(spark, root, as_of)
    return counts.select("table_name", affected_rows_message(F.col("rows_removed")).alias("message"))


def notification_orphans(spark: SparkSession, root: str) -> DataFrame:
    """Rows breaking the parent-child link: children without a request, requests without children."""
    f = _frames(spark, root)
    requests = f["notification_requests"].select(KEY)
    parts = []
    for child in ("notification_details", "notification_errors"):
        # Counted per key before the join, so a request with very many rows is one row in it.
        counts = f[child].filter(F.col(KEY).isNotNull()).groupBy(KEY).agg(F.count(F.lit(1)).alias("_n"))
        per_key = counts.join(requests, KEY, "left_anti")
        parts.append(
            per_key.agg(
                F.lit(child).alias("table_name"),
                F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("orphan_rows"),
                F.count(F.lit(1)).cast("bigint").alias("orphan_keys"),
            )
        )
    children = key_set(f["notification_details"].select(KEY).unionByName(f["notification_errors"].select(KEY)), KEY)
    lonely = requests.filter(F.col(KEY).isNotNull()).join(children, KEY, "left_anti")
    parts.append(
        lonely.agg(
            F.lit("notification_requests").alias("table_name"),
            F.count(F.lit(1)).cast("bigint").alias("orphan_rows"),
            F.count(F.lit(1)).cast("bigint").alias("orphan_keys"),
        )
    )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def semi_join(spark: SparkSession, root: str) -> DataFrame:
    """Requests that have at least one error row, each once."""
    f = _frames(spark, root)
    return in_keys(f["notification_requests"], f["notification_errors"], KEY)


def self_semi_join(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """All error rows of keys that have any error a year old or more."""
    errors = tables(spark, root)["notification_errors"]
    return in_keys(errors, errored_keys(spark, root, as_of), KEY)


def null_aware_anti_join(spark: SparkSession, root: str) -> DataFrame:
    """Details whose key is ``NOT IN`` the error keys (one NULL error key rejects all)."""
    f = _frames(spark, root)
    return not_in(f["notification_details"], f["notification_errors"], KEY)


def filter_not_in_list(spark: SparkSession, root: str, protected: Sequence[str] = PROTECTED_TEMPLATES) -> DataFrame:
    """Details whose template is not protected (exact match); a NULL template does not pass."""
    details = tables(spark, root)["notification_details"]
    return details.filter(~F.col("template_name").isin(list(protected)))


def filter_conjunction(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF, protected: Sequence[str] = PROTECTED_TEMPLATES) -> DataFrame:
    """Details both old enough for the purge and unprotected; a NULL in either test excludes the row."""
    details = tables(spark, root)["notification_details"]
    return details.filter(purgeable_detail(as_of, protected))


def filter_at_or_before(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Errors at or before one year before the run instant, time of day kept."""
    errors = tables(spark, root)["notification_errors"]
    return errors.filter(older_than(F.col("error_time"), cutoff(as_of, NOTIFICATION_ERROR_AGE, "timestamp"), True))


def timestamp_minus_interval(spark: SparkSession, root: str, months: int = 9) -> DataFrame:
    """Per detail, the instant nine calendar months before its last update, time of day kept."""
    details = tables(spark, root)["notification_details"]
    return details.select("detail_id", minus_interval(F.col("last_updated"), months=months).alias(f"minus_{months}m"))


def leftover_splits(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF, protected: Sequence[str] = PROTECTED_TEMPLATES) -> dict[str, Split]:
    """Old rows that neither notification purge can reach, split from the rest of each table.

    Both purges start from a child row's key. So they miss requests without
    any child, and children without a key.
    """
    f = _frames(spark, root)
    requests = f["notification_requests"]
    due = split_where(requests, older_than(F.col("requested_at"), cutoff(as_of, NOTIFICATION_DETAIL_AGE, "timestamp"), inclusive=True))
    children = key_set(f["notification_details"].select(KEY).unionByName(f["notification_errors"].select(KEY)), KEY)
    lonely = due.removed.join(children, KEY, "left_anti").select(*requests.columns)
    parents = due.removed.join(children, KEY, "left_semi").select(*requests.columns)
    old_error = older_than(F.col("error_time"), cutoff(as_of, NOTIFICATION_ERROR_AGE, "timestamp"), inclusive=True)
    return {
        "notification_requests": Split(kept=due.kept.unionByName(parents), removed=lonely),
        "notification_details": split_where(f["notification_details"], F.col(KEY).isNull() & purgeable_detail(as_of, protected)),
        "notification_errors": split_where(f["notification_errors"], F.col(KEY).isNull() & old_error),
    }


def purge_notification_leftovers(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF, protected: Sequence[str] = PROTECTED_TEMPLATES) -> DataFrame:
    """Every old notification row that neither purge can reach, with the time that makes it old."""
    splits = leftover_splits(spark, root, as_of, protected)
    detail = {"notification_details": F.col("detail_id")}
    return union_all(
        [
            split.removed.select(F.lit(name).alias("table_name"), KEY, detail.get(name, F.lit(None).cast("bigint")).alias("detail_id"), F.col(EXPIRY_COLUMNS[name]).alias("row_time"))
            for name, split in splits.items()
        ]
    )


def run_purge_notification_leftovers(spark: SparkSession, root: str, run_dir: str, as_of=DEFAULT_AS_OF) -> dict[str, str]:
    """Purge the leftovers: survivors of the three tables, committed together."""
    t = whole_tables(spark, root)
    survivors = {name: split.kept for name, split in leftover_splits(spark, t, as_of).items()}
    return write_tables(survivors, run_dir, [t.path(n) for n in NOTIFICATION_TABLES], EXPIRY_COLUMNS)


def notification_purge_by_template(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF, protected: Sequence[str] = PROTECTED_TEMPLATES) -> DataFrame:
    """Detail rows that each notification purge removes, per template, and how many don't qualify themselves.

    Such rows go because a sibling or an error condemns their key. Rows are
    counted per key and template before they meet the keys to purge.
    """
    qualifies = is_true(purgeable_detail(as_of, protected))
    details = tables(spark, root)["notification_details"].filter(F.col(KEY).isNotNull())
    counts = details.groupBy(KEY, "template_name").agg(F.count(F.lit(1)).alias("_rows"), F.count(F.when(~qualifies, 1)).alias("_carried"))
    parts = []
    for purge, keys, carried in (("purge_notifications", stale_keys(spark, root, as_of, protected), "_carried"), ("purge_notification_errors", errored_keys(spark, root, as_of), "_rows")):
        gone = counts.join(keys, KEY, "left_semi").groupBy("template_name").agg(F.sum("_rows").alias("rows_removed"), F.sum(carried).alias("rows_carried"))
        is_protected = is_true(F.col("template_name").isin(list(protected))).alias("protected")
        parts.append(gone.select(F.lit(purge).alias("purge"), "template_name", is_protected, "rows_removed", "rows_carried"))
    return union_all(parts)
