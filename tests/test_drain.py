"""The drain loop against a plain pandas simulation of the same capped passes."""

from __future__ import annotations

import datetime as dt
import os
import random

import pandas as pd
import pytest

from ebbtide.operators.archive import PassCaps
from ebbtide.plans import archive as plans
from ebbtide.plans.archive import archive_drain_to_completion
from ebbtide.plans.settings import CAPPED_PASS, DEFAULT_AS_OF, LOGIN_ARCHIVE_POLICY

TODAY = dt.date(2026, 6, 30)
CUTOFF = pd.Timestamp("2025-06-30")


def simulate(logins: pd.DataFrame, archive: pd.DataFrame, max_passes: int = 200, caps: PassCaps = CAPPED_PASS) -> dict[int, int]:
    live = logins[["login_id", "customer_id", "login_date"]].copy()
    archived = set(archive["login_id"])
    today = set(archive.loc[archive["archive_date"] == TODAY, "login_id"])
    deleted = {}
    for k in range(1, max_passes + 1):
        scoped = live[live["customer_id"].notna() & (live["customer_id"] < 7_000_000_000)]
        counts = scoped.groupby("customer_id").size()
        groups = sorted(counts[counts > 1].index)[: caps.max_groups]
        rows = scoped[scoped["customer_id"].isin(groups)].copy()
        rows["null_first"] = rows["login_date"].isna()
        rows = rows.sort_values(["customer_id", "null_first", "login_date", "login_id"], ascending=[True, False, False, False])
        rows["rank"] = rows.groupby("customer_id").cumcount() + 1
        surplus = sorted(rows.loc[rows["rank"] > 1, "login_id"])[: caps.max_rows]
        head = live.sort_values("login_id").head(caps.head)
        aged = list(head.loc[head["login_date"].notna() & (head["login_date"] < CUTOFF), "login_id"])
        for lid in set(surplus) | set(aged):
            if lid not in archived:
                archived.add(lid)
                today.add(lid)
        doomed = sorted(set(live["login_id"]) & today)[: caps.max_deletes]
        for lid in doomed:
            deleted[lid] = k
        live = live[~live["login_id"].isin(doomed)]
        if not doomed:
            break
    return deleted


@pytest.mark.parametrize("data", ["sf0.001", "sf0.01", "odd"])
def test_drain_matches_simulation(spark, data):
    root = os.path.join(os.environ["TEST_DATA_DIR"], data)
    logins = pd.read_parquet(f"{root}/logins.parquet")
    archive = pd.read_parquet(f"{root}/login_archive.parquet")
    want = simulate(logins, archive)
    got = {r.login_id: r["pass"] for r in archive_drain_to_completion(spark, root).collect()}
    assert got == want


@pytest.mark.parametrize("seed", [3, 5])
def test_many_small_passes_match_simulation_in_few_jobs(spark, monkeypatch, seed):
    """Made-up logins: two busy customers, ties, missing customers and dates, and ids archived before."""
    rng = random.Random(seed)
    day = lambda: rng.choice([None, *(dt.datetime(2024, 6, 1) + dt.timedelta(days=rng.randrange(750)) for _ in range(9))])
    customer = lambda: rng.choice([3, 8, None, 7_000_000_001, *(rng.randrange(1, 60) for _ in range(8))])
    logins = [(i, customer() if i % 3 else 3, day()) for i in rng.sample(range(1, 2000), 500)]
    archive = [(i, rng.choice([TODAY, TODAY, dt.date(2026, 6, 1)])) for i, _, _ in rng.sample(logins, 60)]
    live = spark.createDataFrame(logins, "login_id bigint, customer_id bigint, login_date timestamp_ntz")
    copied = spark.createDataFrame(archive, "login_id bigint, archive_date date")
    caps = PassCaps(max_groups=3, max_rows=4, head=12, max_deletes=5)
    frame = pd.DataFrame(logins, columns=live.columns).astype({"customer_id": "Int64", "login_date": "datetime64[ns]"})
    want = simulate(frame, pd.DataFrame(archive, columns=copied.columns), caps=caps)
    assert max(want.values()) > 20

    monkeypatch.setattr(plans, "PASSES_PER_JOB", 8)
    found = plans.drain(live, copied, LOGIN_ARCHIVE_POLICY, DEFAULT_AS_OF, caps).collect()
    assert {r.login_id: r["pass"] for r in found} == want and len(found) == len(want)
    monkeypatch.setattr(plans, "PASSES_PER_JOB", 50)
    jobs = spark.sparkContext._jsc.sc().dagScheduler().numTotalJobs
    before = jobs()
    plans.drain(live, copied, LOGIN_ARCHIVE_POLICY, DEFAULT_AS_OF, caps).collect()
    assert jobs() - before < 2 * max(want.values())
