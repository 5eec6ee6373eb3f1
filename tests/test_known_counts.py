"""Rule counts on views derived from the shared order, line-item and event tables.

The views reshape those tables into login, archive, time-to-live and
notification tables; the expected counts were computed separately in SQL.
They check the rules on data unlike the retention tables: ids out of time
order, dates at midnight, ties and duplicate line keys.
"""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from ebbtide.functions.calendar import Age, cutoff, older_than
from ebbtide.operators.archive import ArchivePolicy, Exemption, PassCaps, archive_move, capped_pass, keep_latest, reconcile_archived
from ebbtide.operators.cascade import derive_keys, removed_counts
from ebbtide.operators.purge import ttl_purge
from ebbtide.operators.ranking import over_quota_groups

AS_OF = "2001-08-31 03:00:00"
FAILED_AS_OF = "2025-01-20 03:00:00"
LISTED = Exemption(ids=(1, 2, 3))

EXPECTED = {
    "sf0.001": {
        "j1": 1387, "j2": 145, "j3": 17, "j4": 656, "j5": 81, "j6": 750, "j7": 724, "j8": 473, "j9": 870, "j10": 5776,
        "j11": (3482, 0, 866), "j12": (1924, 508, 394), "a2": (147, 15),
        "pass1": (500, 442, 648), "pass2": (126, 142, 145), "r5": (375, 52),
    },
    "sf0.01": {
        "j1": 13867, "j2": 1409, "j3": 26, "j4": 6576, "j5": 660, "j6": 7495, "j7": 7300, "j8": 4802, "j9": 8751, "j10": 57738,
        "j11": (34528, 0, 8710), "j12": (20464, 5268, 4124), "a2": (1495, 147),
        "pass1": (500, 444, 920), "pass2": (500, 500, 661), "r5": (3750, 513),
    },
}


def views(spark, root):
    for name in ("orders", "lineitem", "events"):
        spark.read.parquet(f"{root}/{name}.parquet").createOrReplaceTempView(name)
    sql = {
        "logins": "select o_orderkey as login_id, o_custkey as customer_id, cast(o_orderdate as timestamp_ntz) as login_date from orders",
        "failed_logins": "select event_id as login_id, user_id as customer_id, cast(ts as timestamp_ntz) as login_date from events where event_type = 'error'",
        "recovery_actions": "select o_orderkey as id, cast(o_orderkey % 8 as int) as status_id, cast(o_orderdate as timestamp_ntz) as creation_date from orders",
        "reservations": "select o_orderkey as id, cast(1 + o_orderkey % 2 as int) as reserve_status_id, cast(o_orderdate as timestamp_ntz) as last_updated from orders",
        "invalid_reservations": "select o_orderkey as id, cast(o_orderdate as timestamp_ntz) as last_updated from orders where o_orderstatus = 'F'",
        "tokens": "select o_orderkey as id, cast(o_orderkey % 5 as int) as status_id, cast(o_orderdate as timestamp_ntz) as lastupdate_date from orders",
        "transactions": "select l_orderkey as order_id, cast(l_shipdate as timestamp_ntz) as creation_date from lineitem",
        "requests": "select o_orderkey as notification_key from orders where o_orderkey % 50 <> 0",
        "details": "select l_orderkey as notification_key, cast(l_shipdate as timestamp_ntz) + make_dt_interval(0, l_linenumber) as last_updated, "
        "case when l_returnflag = 'R' then 'protected' else 'standard' end as template_name from lineitem",
        "errors": "select l_orderkey as notification_key, cast(l_shipdate as timestamp_ntz) + make_dt_interval(0, l_linenumber) as error_time from lineitem where l_quantity >= 46",
    }
    out = {name: spark.sql(q) for name, q in sql.items()}

    def archive_of(live, a, b):
        picked = live.filter(F.col("login_id") % 2 == 0).unionByName(live.filter(F.col("login_id") % 100 == 0))
        return picked.withColumn("archive_date", F.when(F.col("login_id") % 4 == 0, F.to_date(F.lit(a))).otherwise(F.to_date(F.lit(b))))

    out["login_archive"] = archive_of(out["logins"], "2001-08-31", "2001-08-30")
    out["failed_login_archive"] = archive_of(out["failed_logins"], "2025-01-20", "2025-01-19")
    return out


def policy(keep, exempt=Exemption()):
    return ArchivePolicy("customer_id", "login_date", "login_id", keep, Age(years=1), exempt)


def empty_archive(live):
    return live.limit(0).withColumn("archive_date", F.lit(None).cast("date"))


@pytest.fixture(scope="module", params=["sf0.001", "sf0.01"])
def case(request, spark):
    root = os.path.join(os.environ["TEST_DATA_DIR"], request.param)
    return views(spark, root), EXPECTED[request.param]


def test_archive_jobs(case):
    v, want = case
    assert archive_move(v["logins"], empty_archive(v["logins"]), policy(1, LISTED), AS_OF).moved.count() == want["j1"]
    assert archive_move(v["failed_logins"], empty_archive(v["failed_logins"]), policy(5), FAILED_AS_OF).moved.count() == want["j2"]
    assert keep_latest(v["logins"], "customer_id", "login_date", "login_id", 1, only=LISTED).removed.count() == want["j3"]


def test_ttl_jobs(case):
    v, want = case
    assert ttl_purge(v["login_archive"], "login_date", Age(years=1), AS_OF, inclusive=True).removed.count() == want["j4"]
    assert ttl_purge(v["failed_login_archive"], "login_date", Age(years=1), FAILED_AS_OF, inclusive=True).removed.count() == want["j5"]
    assert ttl_purge(v["recovery_actions"], "creation_date", Age(days=31), AS_OF, where=F.col("status_id").isin(1, 3, 6, 7)).removed.count() == want["j6"]
    assert ttl_purge(v["reservations"], "last_updated", Age(months=3), AS_OF, where=F.col("reserve_status_id") == 1).removed.count() == want["j7"]
    assert ttl_purge(v["invalid_reservations"], "last_updated", Age(months=3), AS_OF).removed.count() == want["j8"]
    assert ttl_purge(v["tokens"], "lastupdate_date", Age(months=3), AS_OF, where=F.col("status_id").isin(1, 2, 3)).removed.count() == want["j9"]
    assert ttl_purge(v["transactions"], "creation_date", Age(days=31), AS_OF).removed.count() == want["j10"]


def test_cascades(case):
    v, want = case
    tables = {"details": v["details"], "errors": v["errors"], "requests": v["requests"]}
    stale = older_than(F.col("last_updated"), cutoff(AS_OF, Age(months=9), "timestamp"), True) & F.col("template_name").isNotNull() & ~F.col("template_name").isin("protected")
    k11 = derive_keys(v["details"], "notification_key", stale, v["errors"])
    got = {r.table_name: r.rows_removed for r in removed_counts(tables, k11, "notification_key").collect()}
    assert (got["details"], got["errors"], got["requests"]) == want["j11"]
    old = older_than(F.col("error_time"), cutoff(AS_OF, Age(years=1), "timestamp"), True)
    k12 = derive_keys(v["errors"], "notification_key", old)
    got = {r.table_name: r.rows_removed for r in removed_counts(tables, k12, "notification_key").collect()}
    assert (got["details"], got["errors"], got["requests"]) == want["j12"]


def test_groups_passes_and_reconcile(case):
    v, want = case
    a2 = (
        over_quota_groups(v["logins"].filter(~F.col("customer_id").isin(1, 2, 3)), "customer_id", 1).count(),
        over_quota_groups(v["failed_logins"], "customer_id", 5).count(),
    )
    assert a2 == want["a2"]
    for live, as_of, pol, key in ((v["logins"], AS_OF, policy(1, LISTED), "pass1"), (v["failed_logins"], FAILED_AS_OF, policy(5), "pass2")):
        step = capped_pass(live, empty_archive(live), pol, as_of, PassCaps())
        both = step.surplus.select("login_id").unionByName(step.aged.select("login_id")).distinct().count()
        assert (step.surplus.count(), step.aged.count(), both) == want[key]
    r5 = (
        reconcile_archived(v["logins"], v["login_archive"], "login_id", as_of=AS_OF).removed.count(),
        reconcile_archived(v["failed_logins"], v["failed_login_archive"], "login_id", as_of=FAILED_AS_OF).removed.count(),
    )
    assert r5 == want["r5"]
