"""Repaired conversations against a search over all edits. All turns are made up for these tests."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict
from functools import lru_cache

import pytest

from ebbtide.llm import conversations

COLUMNS = "conv_id bigint, turn bigint, role string, text string, place string, code int"
BLANKS = " \t\n\x0b\f\r"


def searched(turns: list[tuple]) -> tuple:
    """Faults, cost, audit and digest of one conversation, from all sequences of edits."""
    rows = [(role or " ", " " if text is None else text) for _, role, text in turns]
    seen, faults = set(), []
    for role, text in rows:
        said = text.strip(BLANKS)
        faults.append("blank" if not said else "duplicate" if (role, text) in seen else "truncated" if said[-1] not in ".!?" else "")
        seen.add((role, text))
    follows = {"": "su", "s": "u", "u": "a", "a": "u"}

    @lru_cache(None)
    def best(i: int, last: str, inserted: int) -> tuple:
        """Cost, audit and turns from the i-th on, after a turn of role ``last``."""
        options = []
        if i == len(rows) and last in ("", "a"):
            options.append((0, "", ()))
        if i < len(rows):
            role, text = rows[i]
            cost, audit, rest = best(i + 1, last, 0)
            options.append((cost + 2, "D" + audit, rest))
            if faults[i] not in ("blank", "duplicate"):
                for to in follows[last]:
                    if to == role[0] or to in "ua":
                        cost, audit, rest = best(i + 1, to, 0)
                        same = to == role[0]
                        name = role if same else {"u": "user", "a": "assistant"}[to]
                        options.append((cost + (not same) + 5 * (faults[i] == "truncated"), ("K" if same else "R") + audit, ((name, text), *rest)))
        if inserted < 3:
            to = follows[last][-1]
            cost, audit, rest = best(i, to, inserted + 1)
            options.append((cost + 5, "I" + audit, (({"u": "user", "a": "assistant"}[to], ""), *rest)))
        return min(options) if options else (10**9, "", ())

    cost, audit, left = best(0, "", 0)
    numbers = {t for t, _, _ in turns if t is not None}
    gaps = max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0
    illegal = sum(a[0][0] + b[0][0] not in ("su", "ua", "au") for a, b in zip(rows, rows[1:]))
    digest = hashlib.sha256("\n".join(f"{r}:{t}" for r, t in left).encode()).hexdigest() if left else None
    return (gaps, *(faults.count(f) for f in ("blank", "duplicate", "truncated")), illegal, cost, audit, digest)


def made_up() -> list[tuple]:
    """Conversations with all faults; turns that share a number are equal."""
    rng = random.Random(6)
    rows = []
    for conv in range(300):
        for turn in range(rng.choice((1, 2, 5, 9, 30))):
            role = rng.choice(("user", "assistant")) if rng.random() < 0.3 else ("user", "assistant")[turn % 2]
            role = rng.choice(("system", "tool", None, "")) if rng.random() < 0.15 else role
            text = rng.choice((None, "", " \t\n", "Yes", "Yes.", "No!", "ok", "\x1c")) if rng.random() < 0.4 else f"Made-up turn {turn}{rng.choice(('.', '?', '! ', ' and'))}"
            rows += [(conv, turn * rng.choice((1, 1, 3)) if turn else None, role, text)] * rng.choice((1, 1, 1, 1, 2, 4))
    return [r for i, r in enumerate(rows) if all(r == s or r[:2] != s[:2] for s in rows[max(0, i - 200) : i])]


def repaired(spark, rows) -> dict[int, tuple]:
    frame = spark.createDataFrame([(*r, "x", 1) for r in rows], COLUMNS).repartition(4)
    fixed = conversations.repair(frame)
    digests = {r["conv_id"]: r["sha256"] for r in conversations.digests(fixed.turns).collect()}
    return {r["conv_id"]: (*tuple(r)[1:], digests.get(r["conv_id"])) for r in fixed.audits.collect()}


@pytest.mark.parametrize("batch", [10_000, 7])
def test_repairs_are_the_cheapest_edits_however_small_the_chunks(spark, batch):
    rows = made_up()
    by_conv = defaultdict(list)
    for conv, *turn in rows:
        by_conv[conv].append(tuple(turn))
    want = {conv: searched(sorted(turns, key=lambda t: (t[0] is not None, t[0] or 0))) for conv, turns in by_conv.items()}
    before = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", batch)
    try:
        assert repaired(spark, rows) == want
    finally:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", before)


def test_odd_tables(spark):
    assert repaired(spark, []) == {}
    assert repaired(spark, [(None, 1, "user", "Nobody's turn.")]) == {}
    assert repaired(spark, [(1, None, None, None)])[1][:7] == (0, 1, 0, 0, 0, 2, "D")
    long = [(1, i, ("user", "assistant")[i % 2], f"{i}. " + "word " * 30_000 + "end.") for i in range(4)]
    assert repaired(spark, long)[1][5:7] == (0, "KKKK")
