"""Generated small tables checked against brute-force Python versions of the rules."""

from __future__ import annotations

import datetime as dt
from collections import Counter, defaultdict

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from ebbtide.functions.calendar import Age
from ebbtide.operators.archive import ArchivePolicy, Exemption, archive_move
from ebbtide.operators.ranking import recency_rank
from ebbtide.operators.purge import ttl_purge

AS_OF = "2024-02-29 03:00:00"
CUTOFF = dt.datetime(2023, 2, 28)
BASE = dt.datetime(2022, 6, 1)

login_rows = st.lists(
    st.tuples(
        st.sampled_from([None, 1, 2, 3, 9]),
        st.one_of(st.none(), st.integers(0, 40).map(lambda d: BASE + dt.timedelta(days=20 * d))),
    ),
    min_size=0,
    max_size=40,
).map(lambda rows: [(i + 1, c, t) for i, (c, t) in enumerate(rows)])

SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


def brute_ranks(rows):
    groups = defaultdict(list)
    for lid, cust, t in rows:
        if cust is not None:
            groups[cust].append((lid, t))
    ranks = {}
    for members in groups.values():
        members.sort(key=lambda m: (m[1] is not None, -(m[1].timestamp() if m[1] else 0), -m[0]))
        for r, (lid, _) in enumerate(members, start=1):
            ranks[lid] = r
    return ranks


def frame(spark, rows):
    return spark.createDataFrame(rows, "login_id bigint, customer_id bigint, login_date timestamp_ntz")


@SETTINGS
@given(rows=login_rows)
def test_rank_matches_brute_force(spark, rows):
    got = {r.login_id: r.recency_rank for r in recency_rank(frame(spark, rows), "customer_id", "login_date", "login_id").collect()}
    want = brute_ranks(rows)
    assert got == {lid: want.get(lid) for lid, _, _ in rows}


@SETTINGS
@given(rows=login_rows, keep=st.integers(1, 3))
def test_archive_move_matches_brute_force(spark, rows, keep):
    policy = ArchivePolicy("customer_id", "login_date", "login_id", keep, Age(years=1), Exemption(ids=(9,)))
    archive = spark.createDataFrame([], "login_id bigint, customer_id bigint, login_date timestamp_ntz, archive_date date")
    result = archive_move(frame(spark, rows), archive, policy, AS_OF)
    ranks = brute_ranks(rows)
    want = {
        lid
        for lid, cust, t in rows
        if (cust is not None and cust != 9 and ranks[lid] > keep) or (t is not None and t < CUTOFF)
    }
    assert {r.login_id for r in result.moved.collect()} == want
    kept = {r.login_id for r in result.live.kept.collect()}
    assert kept == {lid for lid, _, _ in rows} - want
    again = archive_move(result.live.kept, result.archive, policy, AS_OF)
    assert again.moved.count() == 0


@SETTINGS
@given(
    rows=st.lists(
        st.tuples(st.sampled_from([None, 1, 2, 4]), st.one_of(st.none(), st.integers(0, 60).map(lambda d: BASE + dt.timedelta(days=10 * d)))),
        max_size=40,
    ),
    inclusive=st.booleans(),
)
def test_ttl_split_is_whole_and_null_safe(spark, rows, inclusive):
    df = spark.createDataFrame(rows, "status int, t timestamp_ntz")
    split = ttl_purge(df, "t", Age(months=3), AS_OF, inclusive=inclusive, where=F.col("status").isin(1, 2))
    limit = dt.datetime(2023, 11, 29)
    hit = Counter(r for r in rows if r[0] in (1, 2) and r[1] is not None and (r[1] <= limit if inclusive else r[1] < limit))
    assert Counter(map(tuple, split.removed.collect())) == hit
    assert Counter(map(tuple, split.kept.collect())) + hit == Counter(rows)


NOTE_OLD = dt.datetime(2022, 1, 1)
NOTE_NEW = dt.datetime(2024, 11, 1)


@SETTINGS
@given(
    details=st.lists(
        st.tuples(st.sampled_from([None, 1, 2, 3, 4]), st.sampled_from([NOTE_OLD, NOTE_NEW, None]), st.sampled_from(["standard", "protected", None])),
        max_size=15,
    ),
    errors=st.lists(st.sampled_from([None, 1, 2, 3, 4]), max_size=4),
    requests=st.sets(st.integers(1, 5)),
)
def test_notification_keys_match_brute_force(spark, details, errors, requests):
    from ebbtide.functions.calendar import cutoff, older_than
    from ebbtide.operators.cascade import derive_keys, removed_counts

    as_of = "2024-11-30 03:00:00"
    d = spark.createDataFrame(details, "notification_key bigint, last_updated timestamp_ntz, template_name string")
    e = spark.createDataFrame([(k,) for k in errors], "notification_key bigint")
    r = spark.createDataFrame([(k,) for k in sorted(requests)], "notification_key bigint")
    stale = older_than(F.col("last_updated"), cutoff(as_of, Age(months=9), "timestamp"), True) & F.col("template_name").isNotNull() & ~F.col("template_name").isin("protected")
    got = {row[0] for row in derive_keys(d, "notification_key", stale, e).collect()}
    limit = dt.datetime(2024, 2, 29, 3)
    if any(k is None for k in errors):
        want = set()
    else:
        want = {k for k, t, tpl in details if k is not None and t is not None and t <= limit and tpl == "standard"} - set(errors)
    assert got == want
    counts = {row.table_name: row.rows_removed for row in removed_counts({"d": d, "e": e, "r": r}, derive_keys(d, "notification_key", stale, e), "notification_key").collect()}
    assert counts == {
        "d": sum(1 for k, _, _ in details if k in want),
        "e": sum(1 for k in errors if k in want),
        "r": sum(1 for k in requests if k in want),
    }


@SETTINGS
@given(
    times=st.lists(st.one_of(st.none(), st.integers(0, 30)), min_size=0, max_size=60),
    batch=st.integers(1, 7),
    passes=st.integers(1, 4),
)
def test_budget_labels_match_brute_force(spark, times, batch, passes):
    from ebbtide.operators.purge import budget_order, budgeted_purge

    rows = [(i, None if t is None else BASE + dt.timedelta(days=t)) for i, t in enumerate(times)]
    df = spark.createDataFrame(rows, "id int, t timestamp_ntz")
    eligible = F.col("t") < F.lit("2022-06-20").cast("timestamp_ntz")
    split = budgeted_purge(df, eligible, budget_order(df, "t", ["id"]), batch, passes, lead="t")
    limit = dt.datetime(2022, 6, 20)
    ordered = sorted((t, i) for i, t in rows if t is not None and t < limit)
    want = {i: (p // batch) + 1 for p, (_, i) in enumerate(ordered[: batch * passes])}
    got = {r.id: r.batch for r in split.removed.collect()}
    assert got == want
    assert sorted(r.id for r in split.kept.collect()) == sorted(i for i, _ in rows if i not in want)


@SETTINGS
@given(
    rows=st.lists(
        st.tuples(st.sampled_from([None, 1, 2]), st.one_of(st.none(), st.integers(0, 5)), st.sampled_from([None, "a", "b"])),
        max_size=40,
    ),
    k=st.integers(1, 12),
)
def test_capped_batch_delete_matches_bag_difference(spark, rows, k):
    from ebbtide.operators.purge import drop_first_rows

    df = spark.createDataFrame(rows, "a int, t int, s string")
    eligible = F.col("t") < 4
    cols = ["t", "a", "s"]
    batch = df.filter(eligible).orderBy(*[F.col(c).asc_nulls_first() for c in cols]).limit(k)
    want = Counter(map(tuple, df.exceptAll(batch).collect()))
    got = Counter(map(tuple, drop_first_rows(df, eligible, cols, k).select("a", "t", "s").collect()))
    assert got == want


@SETTINGS
@given(values=st.lists(st.one_of(st.none(), st.integers(-5, 5)), max_size=80), parts=st.integers(1, 9))
def test_positions_match_sorted_order(spark, values, parts):
    from ebbtide.operators.ranking import rank_within_groups

    rows = list(enumerate(values))
    df = spark.createDataFrame(rows, "id int, v int").repartition(3)
    order = [F.col("v").desc_nulls_first(), F.col("id").asc()]
    got = {r.id: r.pos for r in rank_within_groups(df, [], order, "pos", parts).collect()}
    ranked = sorted(rows, key=lambda r: (r[1] is not None, -(r[1] or 0), r[0]))
    assert got == {i: p for p, (i, _) in enumerate(ranked, start=1)}


@SETTINGS
@given(
    live=st.lists(st.tuples(st.integers(1, 8), st.sampled_from([None, 10, 11])), max_size=6, unique_by=lambda r: r[0]),
    archived=st.lists(st.tuples(st.integers(1, 12), st.sampled_from([None, 10, 11]), st.integers(0, 2)), max_size=12),
)
def test_login_history_matches_brute_force(spark, live, archived):
    import tempfile

    from ebbtide.plans.audit import login_history_union
    from ebbtide.sources.schemas import SCHEMAS

    root = tempfile.mkdtemp(prefix="ebbtide-history-")
    when = dt.datetime(2024, 1, 1)

    def full(rows, schema):
        df = spark.createDataFrame(rows, ", ".join(f"{n} {t}" for n, t in schema_cols(rows)))
        return df.select(*[F.col(f.name) if f.name in df.columns else F.lit(None).cast(f.dataType).alias(f.name) for f in schema.fields])

    def schema_cols(rows):
        return [("login_id", "bigint"), ("customer_id", "bigint"), ("login_date", "timestamp_ntz")] + (
            [("archive_date", "date")] if rows and len(rows[0]) == 4 else []
        )

    live_rows = [(i, c, when + dt.timedelta(days=i)) for i, c in live]
    arch_rows = [(i, c, when + dt.timedelta(days=i + 100 * d), dt.date(2024, 6, 1) + dt.timedelta(days=d)) for i, c, d in archived]
    full(live_rows, SCHEMAS["logins"]).write.parquet(f"{root}/logins.parquet")
    arch = spark.createDataFrame(arch_rows, "login_id bigint, customer_id bigint, login_date timestamp_ntz, archive_date date")
    arch.select(*[F.col(f.name) if f.name in arch.columns else F.lit(None).cast(f.dataType).alias(f.name) for f in SCHEMAS["login_archive"].fields]).write.parquet(f"{root}/login_archive.parquet")
    got = {r.login_id: (r.customer_id, r.login_date, r.source) for r in login_history_union(spark, root).collect()}
    want = {i: (c, t, "live") for i, c, t in live_rows}
    for i in {r[0] for r in arch_rows} - set(want):
        copies = [r for r in arch_rows if r[0] == i]
        best = max(copies, key=lambda r: (r[3], r[1] is not None, r[1] or 0, r[2]))
        want[i] = (best[1], best[2], "archive")
    assert got == want
