"""Audits and building blocks over the login tables.

Archive health checks (repeated ids, identical copies, rows still live),
whole-history views, per-customer ranks and counts, sorted positions, and
the row shaping the archive jobs use.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ebbtide.functions.calendar import cutoff, date_minus_years as minus_years, older_than
from ebbtide.operators.archive import null_columns as with_null_columns, project_columns as project, stamp_archive_date as stamp
from ebbtide.operators.ranking import (
    group_count as count_per_group,
    lowest,
    over_quota_groups as over_quota,
    positions,
    recency_rank as rank_recency,
)
from ebbtide.operators.split import semi_join
from ebbtide.plans.common import tables
from ebbtide.plans.settings import DEFAULT_AS_OF, FAILED_LOGIN_ARCHIVE_POLICY, LOGIN_ARCHIVE_POLICY, LOGIN_NULL_COLUMNS
from ebbtide.sources.schemas import FAILED_LOGIN_FIELDS, SCHEMAS
from ebbtide.sources.tables import Validated, load_validated, table_scan as scan


def _repeated(archive: DataFrame) -> DataFrame:
    """Whole rows of the login ids stored more than once.

    Only ids are shuffled to find them, so rows of other ids never leave their scan.
    """
    ids = archive.groupBy("login_id").agg(F.count(F.lit(1)).alias("_n")).filter(F.col("_n") > 1)
    ids = ids.select(F.col("login_id").alias("_id"))
    return archive.join(ids, archive["login_id"].eqNullSafe(ids["_id"]), "left_semi")


def archive_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Archived logins stored more than once: copies, archive dates and whether all copies are identical."""
    repeated = _repeated(tables(spark, root)["login_archive"])
    # Identical rows are grouped first (NULLs compare equal in grouping), so each level is a partially aggregated count.
    rows = repeated.groupBy(*repeated.columns).agg(F.count(F.lit(1)).alias("_n"))
    return rows.groupBy("login_id").agg(
        F.sum("_n").cast("bigint").alias("copies"),
        F.countDistinct("archive_date").cast("bigint").alias("archive_dates"),
        (F.count(F.lit(1)) == 1).alias("identical"),
    )


def integrity(name: str, archive: DataFrame, live: DataFrame) -> DataFrame:
    """One row of archive health against its live table; archive rows without an id are not counted."""
    archive = archive.filter(F.col("login_id").isNotNull())
    live_ids = live.select("login_id").filter(F.col("login_id").isNotNull()).distinct().withColumn("_live", F.lit(True))
    per_id = archive.groupBy("login_id").agg(F.count(F.lit(1)).alias("copies")).join(live_ids, "login_id", "left")
    counts = per_id.agg(
        F.sum("copies").alias("archive_rows"),
        F.count(F.when(F.col("_live"), 1)).alias("live_also_archived"),
        F.count(F.when(F.col("copies") > 1, 1)).alias("repeated_ids"),
    )
    copies = _repeated(archive).groupBy(*archive.columns).agg((F.count(F.lit(1)) - 1).alias("_extra"))
    both = counts.unionByName(copies.agg(F.sum("_extra").alias("identical_extra_rows")), allowMissingColumns=True)
    return both.agg(
        F.lit(name).alias("table_name"),
        *(F.coalesce(F.sum(c), F.lit(0)).cast("bigint").alias(c) for c in both.columns),
    )


def archive_integrity_check(spark: SparkSession, root: str) -> DataFrame:
    """Both login archives against their live tables: rows, ids still live, repeated ids, identical copies."""
    t = tables(spark, root)
    return integrity("login_archive", t["login_archive"], t["logins"]).unionByName(
        integrity("failed_login_archive", t["failed_login_archive"], t["failed_logins"])
    )


def login_history_union(spark: SparkSession, root: str) -> DataFrame:
    """Each login once across live and archive: live values first, else the latest archive copy.

    Copies archived on the same latest date are settled by the greatest
    customer id, then login date, so the result is reproducible.
    """
    t = tables(spark, root)
    live = t["logins"].select(
        "login_id", "customer_id", "login_date", F.lit("live").alias("source"), F.lit(1).alias("_tier"), F.lit(None).cast("date").alias("_date")
    )
    arch = t["login_archive"].select(
        "login_id", "customer_id", "login_date", F.lit("archive").alias("source"), F.lit(0).alias("_tier"), F.col("archive_date").alias("_date")
    )
    both = live.unionByName(arch).filter(F.col("login_id").isNotNull())
    best = both.groupBy("login_id").agg(
        F.max(F.struct("_tier", "_date", "customer_id", "login_date", "source")).alias("_best")
    )
    return best.select("login_id", "_best.customer_id", "_best.login_date", "_best.source")


def distinct_keys(spark: SparkSession, root: str) -> DataFrame:
    """One row per archived login id with its number of copies."""
    archive = tables(spark, root)["login_archive"]
    return archive.groupBy("login_id").agg(F.count(F.lit(1)).cast("bigint").alias("copies"))


def group_count(spark: SparkSession, root: str) -> DataFrame:
    """Logins per customer counted by non-NULL id, so the NULL group counts 0."""
    return count_per_group(tables(spark, root)["logins"], "customer_id", "login_count")


def over_quota_groups(spark: SparkSession, root: str, n: int = FAILED_LOGIN_ARCHIVE_POLICY.keep) -> DataFrame:
    """Customers with more failed logins than the archive keeps."""
    return over_quota(tables(spark, root)["failed_logins"], "customer_id", n)


def recency_rank(spark: SparkSession, root: str) -> DataFrame:
    """Each customer's logins numbered newest first (NULL customers get a NULL rank)."""
    logins = tables(spark, root)["logins"].select("login_id", "customer_id", "login_date")
    return rank_recency(logins, "customer_id", "login_date", "login_id").select("login_id", "customer_id", "recency_rank")


def filter_rank_above(spark: SparkSession, root: str, n: int = 1) -> DataFrame:
    """Surplus logins: rows ranked after each customer's newest ``n``, with their rank."""
    ranked = recency_rank(spark, root)
    return ranked.filter(F.col("recency_rank") > n)


def keep_latest(spark: SparkSession, root: str, keep: int = 3) -> DataFrame:
    """Failed logins beyond each customer's newest ``keep``, with their rank."""
    failed = tables(spark, root)["failed_logins"].select("login_id", "customer_id", "login_date")
    ranked = rank_recency(failed, "customer_id", "login_date", "login_id")
    return ranked.filter(F.col("recency_rank") > keep).select("login_id", "customer_id", "login_date", "recency_rank")


def sort_by_key(spark: SparkSession, root: str) -> DataFrame:
    """Each login's 1-based position when all logins are sorted by id (a distributed sort)."""
    logins = tables(spark, root)["logins"].select("login_id")
    return positions(logins, [F.col("login_id").asc_nulls_last()], "position")


def top_k_by_key(spark: SparkSession, root: str, k: int = 500) -> DataFrame:
    """The ``k`` logins with the lowest ids."""
    logins = tables(spark, root)["logins"].select("login_id", "customer_id", "login_date")
    return lowest(logins, "login_id", k)


def inner_join(spark: SparkSession, root: str) -> DataFrame:
    """Archive rows paired with the live login of the same id."""
    t = tables(spark, root)
    live = t["logins"].select("login_id", F.col("login_date").alias("live_login_date"))
    return t["login_archive"].join(live, "login_id").select("login_id", "archive_date", "live_login_date")


def delete_by_keys(spark: SparkSession, root: str) -> DataFrame:
    """Live logins whose id is already in the archive on any date."""
    t = tables(spark, root)
    return semi_join(t["logins"], t["login_archive"].filter(F.col("login_id").isNotNull()), "login_id")


def date_minus_years(spark: SparkSession, root: str, years: int = 1) -> DataFrame:
    """Per login, the date one calendar year before its login date."""
    logins = tables(spark, root)["logins"]
    return logins.select("login_id", minus_years(F.col("login_date"), years).alias(f"minus_{years}y"))


def filter_before(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Failed logins strictly before the date one year before the run date."""
    failed = tables(spark, root)["failed_logins"]
    return failed.filter(older_than(F.col("login_date"), cutoff(as_of, FAILED_LOGIN_ARCHIVE_POLICY.age)))


def project_columns(spark: SparkSession, root: str) -> DataFrame:
    """Failed-login rows in the archive's column list and order."""
    return project(tables(spark, root)["failed_logins"], FAILED_LOGIN_FIELDS)


def null_columns(spark: SparkSession, root: str) -> DataFrame:
    """Logins with IP address and device added (or overwritten) as NULL."""
    return with_null_columns(tables(spark, root)["logins"], LOGIN_NULL_COLUMNS)


def stamp_archive_date(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Failed logins stamped with the run date as ``archive_date``."""
    return stamp(tables(spark, root)["failed_logins"], as_of)


def table_scan(spark: SparkSession, root: str, name: str = "notification_details") -> DataFrame:
    """A stored retention table read by name with its declared schema."""
    return scan(spark, root, name)


def validated_logins(spark: SparkSession, root: str) -> Validated:
    """Raw logins split into good rows and a quarantine with the reason."""
    t = tables(spark, root)
    return load_validated(spark, t.path("logins"), SCHEMAS["logins"], "login_id")


def load_and_validate_logins(spark: SparkSession, root: str) -> DataFrame:
    """Logins whose id is present and unique, read with the declared schema."""
    return validated_logins(spark, root).good


def archive_growth_by_day(spark: SparkSession, root: str) -> DataFrame:
    """Rows each login archive holds per archive date, distinct ids, and rows whose id is still live.

    Growth per day shows stalled or repeated runs; ids still live show runs
    stopped between the archive copy and the live delete.
    """
    t = tables(spark, root)
    parts = []
    for archive_name, live_name in (("login_archive", "logins"), ("failed_login_archive", "failed_logins")):
        live_ids = t[live_name].select("login_id").filter(F.col("login_id").isNotNull()).distinct().withColumn("_live", F.lit(True))
        marked = t[archive_name].select("login_id", "archive_date").join(live_ids, "login_id", "left")
        parts.append(
            marked.groupBy("archive_date").agg(
                F.lit(archive_name).alias("table_name"),
                F.count(F.lit(1)).cast("bigint").alias("rows"),
                F.countDistinct("login_id").cast("bigint").alias("distinct_ids"),
                F.count(F.when(F.col("_live"), 1)).cast("bigint").alias("still_live"),
            )
        )
    out = parts[0].unionByName(parts[1])
    return out.select("table_name", "archive_date", "rows", "distinct_ids", "still_live")


def customer_retention_summary(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Per customer: logins, how many the archive job would move as surplus and as aged, and the newest login.

    Shows which customers drive archive volume; NULL customers are left out.
    """
    from ebbtide.operators.archive import flag_rows
    from ebbtide.plans.settings import LOGIN_ARCHIVE_POLICY

    flagged = flag_rows(tables(spark, root)["logins"], LOGIN_ARCHIVE_POLICY, as_of).filter(F.col("customer_id").isNotNull())
    return flagged.groupBy("customer_id").agg(
        F.count(F.lit(1)).cast("bigint").alias("logins"),
        F.count(F.when(F.col("surplus"), 1)).cast("bigint").alias("surplus"),
        F.count(F.when(F.col("aged"), 1)).cast("bigint").alias("aged"),
        F.max("login_date").alias("newest_login"),
    )


def run_load_and_validate_logins(spark: SparkSession, root: str, good_dest: str, quarantine_dest: str) -> Validated:
    """Write the clean logins and the quarantined ones (with their reason) to new locations."""
    from ebbtide.sources.sinks import write_new

    t = tables(spark, root)
    checked = validated_logins(spark, root)
    write_new(checked.good, good_dest, [t.path("logins")])
    write_new(checked.quarantine, quarantine_dest, [t.path("logins")])
    return checked


def service_account_activity(spark: SparkSession, root: str) -> DataFrame:
    """Logins per service account per day, to judge how many rows a trim should keep.

    Service accounts are the customers the archive job exempts. Logins with
    no date count under a NULL day.
    """
    from ebbtide.plans.settings import SERVICE_ACCOUNTS

    logins = tables(spark, root)["logins"]
    accounts = logins.filter(F.col("customer_id").isNotNull() & SERVICE_ACCOUNTS.predicate(F.col("customer_id")))
    return accounts.groupBy("customer_id", F.to_date("login_date").alias("login_day")).agg(
        F.count(F.lit(1)).cast("bigint").alias("logins")
    )


def archive_lag_by_customer(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Per customer, how far the oldest live login is past the archive cutoff and how many logins stand before it.

    A bounded archive pass looks at the lowest login ids only. ``logins_ahead``
    counts the logins with an id below the customer's lowest overdue one, so a
    customer with more than a pass examines is not reached while it stalls.
    Logins without a customer form one row.
    """
    logins = tables(spark, root)["logins"]
    limit = cutoff(as_of, LOGIN_ARCHIVE_POLICY.age)
    overdue = logins.filter(older_than(F.col("login_date"), limit))
    per_customer = overdue.groupBy("customer_id").agg(
        F.min("login_date").alias("oldest_login_date"), F.count(F.lit(1)).cast("bigint").alias("overdue_logins"), F.min("login_id").alias("login_id")
    )
    # Ids are numbered within sorted ranges, so no task sees them all.
    ahead = positions(logins.select("login_id"), [F.col("login_id").asc()]).select("login_id", (F.col("position") - 1).alias("logins_ahead"))
    days = F.date_diff(limit.cast("date"), F.col("oldest_login_date").cast("date"))
    return per_customer.join(ahead, "login_id").select("customer_id", "oldest_login_date", days.alias("days_overdue"), "overdue_logins", "logins_ahead")


def failed_attempts_before_login(spark: SparkSession, root: str) -> DataFrame:
    """Successful logins after failed attempts, with what failed since the customer's login before: possible takeovers.

    Live and archived logins count alike, and copies in an archive change nothing.
    A failed attempt belongs to its customer's next login, found within the same
    day or else as the first one of a later day, so a busy account's rows are
    never ordered in one task.
    """
    t = tables(spark, root)
    day = F.to_date("login_date").alias("day")
    known = "customer_id is not null and login_date is not null"
    login = ["login_id", "customer_id", "login_date"]
    successes = t["logins"].select(*login).unionByName(t["login_archive"].select(*login)).filter(known).distinct()
    attempts = t["failed_logins"].select(*login, "ip_address").unionByName(t["failed_login_archive"].select(*login, "ip_address")).filter(known).distinct()

    times = successes.select("customer_id", "login_date", day).distinct().withColumn("success", F.col("login_date"))
    events = attempts.select("*", day).unionByName(times, allowMissingColumns=True)
    # Latest first, so that the least success so far is the next one; attempts at the very time of a login are its own.
    same_day = F.min("success").over(Window.partitionBy("customer_id", "day").orderBy(F.desc("login_date")).rangeBetween(Window.unboundedPreceding, Window.currentRow))
    later_days = Window.partitionBy("customer_id").orderBy(F.desc("day")).rowsBetween(Window.unboundedPreceding, -1)
    per_day = events.groupBy("customer_id", "day").agg(F.min("success").alias("first"))
    later = per_day.select("customer_id", "day", F.min("first").over(later_days).alias("later"))

    failures = events.withColumn("same_day", same_day).filter("success is null").join(later, ["customer_id", "day"])
    belongs = failures.select("customer_id", F.coalesce("same_day", "later").alias("success"), "login_id", "ip_address", "login_date").filter("success is not null")
    counts = belongs.groupBy("customer_id", "success").agg(
        F.count_distinct("login_id").alias("failed_attempts"), F.count_distinct("ip_address").alias("ip_addresses"), F.min("login_date").alias("first_failure")
    )
    return successes.join(counts.withColumnRenamed("success", "login_date"), ["customer_id", "login_date"]).select(*login, "failed_attempts", "ip_addresses", "first_failure")
