"""Jobs on everything held on chosen customers, over all twelve tables.

Nine tables carry a customer id. Notification details and errors belong to the
customer of the request with their key, and invalidated reservations to that of
the reservation with their id.
"""

from __future__ import annotations

import secrets

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ebbtide.operators.masking import mask
from ebbtide.operators.ownership import Customers, held_counts, held_records, held_split, held_splits
from ebbtide.operators.purge import apply_rule
from ebbtide.operators.report import union_all
from ebbtide.operators.split import Split, delete_by_keys
from ebbtide.plans.archive import trim_split
from ebbtide.plans.common import tables, whole_tables
from ebbtide.plans.notify import KEY, errored_keys, stale_keys
from ebbtide.plans.settings import DEFAULT_AS_OF, EMPTIED_COLUMNS, EXPIRY_COLUMNS, MASKED_COLUMNS, NOTIFICATION_TABLES, PARENTS, SERVICE_ACCOUNTS, TTL_RULES
from ebbtide.sources.schemas import SCHEMAS
from ebbtide.sources.sinks import assert_safe_destination, write_tables
from ebbtide.sources.tables import Tables


def _frames(t: Tables) -> dict[str, DataFrame]:
    return {name: t[name] for name in SCHEMAS}


def erase_customers(spark: SparkSession, root: str, customers: Customers = SERVICE_ACCOUNTS.predicate) -> DataFrame:
    """Rows an erasure of chosen customers removes, per table and customer.

    Age, status, template protection and exemptions don't matter, and nothing
    is archived. Rows without a customer and children without a parent stay.
    """
    return held_counts(_frames(tables(spark, root)), PARENTS, customers, "rows_removed")


def run_erase_customers(spark: SparkSession, root: str, run_dir: str, customers: Customers = SERVICE_ACCOUNTS.predicate) -> dict[str, str]:
    """Erase chosen customers: write what is left of all twelve tables under ``run_dir``, committed together.

    A run that stops before its commit marker changes no table.
    """
    t = whole_tables(spark, root)
    splits = held_splits(_frames(t), PARENTS, customers)
    return write_tables({name: split.kept for name, split in splits.items()}, run_dir, [t.path(n) for n in SCHEMAS], EXPIRY_COLUMNS)


def export_customer_records(spark: SparkSession, root: str, customers: Customers = SERVICE_ACCOUNTS.predicate) -> DataFrame:
    """Everything held on chosen customers, one JSON record per row of any table, to answer their access requests."""
    return held_records(_frames(tables(spark, root)), PARENTS, customers)


def run_export_customer_records(spark: SparkSession, root: str, dest: str, customers: Customers = SERVICE_ACCOUNTS.predicate) -> None:
    """Write the records of each customer to a folder of their own, as text files of one JSON record a line.

    Folders are named ``customer_id=.../table_name=...``; ``dest`` must not exist yet.
    """
    t = whole_tables(spark, root)
    assert_safe_destination(dest, [t.path(n) for n in SCHEMAS])
    records = export_customer_records(spark, t, customers).select("customer_id", "table_name", "record")
    # Rebalanced, so that a customer with few records gets few files and one with very many is split.
    records.hint("rebalance", "customer_id", "table_name").write.partitionBy("customer_id", "table_name").text(dest)


#: The time-to-live purge of each table.
PURGES = {name: f"purge_{name}" for name in TTL_RULES} | {"transaction_log": "purge_transactions"}


def on_hold(customer: Column) -> Column:
    """Customers under legal hold unless a caller names others: every seventh id."""
    return customer % 7 == 0


def _deletions(spark: SparkSession, t: Tables, as_of) -> dict[tuple[str, str], Split]:
    """What every deleting job removes from each table, all judged on the tables as given."""
    out = {("trim_listed_accounts", "logins"): trim_split(t["logins"])}
    out |= {(PURGES[name], name): apply_rule(t[name], rule, as_of) for name, rule in TTL_RULES.items()}
    for job, keys in (("purge_notifications", stale_keys(spark, t, as_of)), ("purge_notification_errors", errored_keys(spark, t, as_of))):
        out |= {(job, name): delete_by_keys(t[name], keys, KEY) for name in NOTIFICATION_TABLES}
    return out


def purge_under_legal_hold(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF, held: Customers = on_hold) -> DataFrame:
    """Rows every deleting job removes and rows it would, but for a legal hold on their customers, per job and table.

    The hold keeps rows; it doesn't change which ones qualify. Notification
    rows are held with their request, invalidated reservations with theirs.
    """
    t = tables(spark, root)
    frames, deletions, parts = _frames(t), _deletions(spark, t, as_of), []
    for (job, name), split in deletions.items():
        hold = held_split(name, split.removed, frames, PARENTS, held)
        for rows, counts in ((hold.kept, (1, 0)), (hold.removed, (0, 1))):
            parts.append(rows.select(F.lit(job).alias("job"), F.lit(name).alias("table_name"), *(F.lit(n).cast("bigint").alias(c) for n, c in zip(counts, ("rows_removed", "rows_held"), strict=True))))
    parts.append(spark.createDataFrame([(*of, 0, 0) for of in deletions], "job string, table_name string, rows_removed bigint, rows_held bigint"))
    return union_all(parts).groupBy("job", "table_name").agg(F.sum("rows_removed").alias("rows_removed"), F.sum("rows_held").alias("rows_held"))


def run_purge_under_legal_hold(spark: SparkSession, root: str, run_dir: str, as_of=DEFAULT_AS_OF, held: Customers = on_hold) -> dict[str, str]:
    """Run every deleting job but keep rows under legal hold: survivors of all tables, committed together."""
    t = whole_tables(spark, root)
    frames = _frames(t)
    splits = {name: split for (_, name), split in _deletions(spark, t, as_of).items() if name not in NOTIFICATION_TABLES}
    keys = stale_keys(spark, t, as_of).unionByName(errored_keys(spark, t, as_of))
    splits |= {name: delete_by_keys(t[name], keys, KEY) for name in NOTIFICATION_TABLES}
    survivors = {name: split.kept.unionByName(held_split(name, split.removed, frames, PARENTS, held).removed) for name, split in splits.items()}
    return write_tables(survivors, run_dir, [t.path(n) for n in SCHEMAS], EXPIRY_COLUMNS)


def masked_tables(spark: SparkSession, root: str, secret: str) -> dict[str, DataFrame]:
    """All twelve tables with personal data replaced, and free text left out."""
    return {name: mask(df, secret, MASKED_COLUMNS, EMPTIED_COLUMNS) for name, df in _frames(tables(spark, root)).items()}


def mask_tables_for_development(spark: SparkSession, root: str, secret: str | None = None) -> DataFrame:
    """Every login with personal data replaced, as in the copy for the development database.

    The same secret gives the same replacements; by default it is new and kept nowhere.
    """
    return masked_tables(spark, root, secret or secrets.token_hex(32))["logins"]


def run_mask_tables_for_development(spark: SparkSession, root: str, run_dir: str, secret: str) -> dict[str, str]:
    """Write masked copies of all twelve tables under ``run_dir``, committed together.

    Retention jobs select the same rows there as in the originals, if listed
    accounts are given by their replacements
    (:func:`~ebbtide.operators.masking.masked_id`).
    """
    t = whole_tables(spark, root)
    return write_tables(masked_tables(spark, t, secret), run_dir, [t.path(n) for n in SCHEMAS], EXPIRY_COLUMNS)
