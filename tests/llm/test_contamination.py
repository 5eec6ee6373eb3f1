"""Benchmark passages in documents against a search for every window."""

from __future__ import annotations

import random
import re

import pytest

from ebbtide.llm import contamination

ITEMS = "item_id bigint, text string, row int"


def words(text: str | None) -> list[str]:
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)


def searched(text: str | None, items: list[tuple]) -> tuple[int, list[int], list[str]]:
    """Number of words, hit words and items of a text, trying every window everywhere."""
    own, hit, named = words(text), set(), set()
    for name, item in items:
        theirs = words(item)
        size = min(10, len(theirs))
        windows = {tuple(theirs[i : i + size]) for i in range(len(theirs) - size + 1)} if theirs else set()
        for i in range(len(own) - size + 1):
            if tuple(own[i : i + size]) in windows:
                hit.update(range(i, i + size))
                named |= {str(name)} if name is not None else set()
    return len(own), sorted(hit), sorted(named)


@pytest.fixture(scope="module")
def passages(rows):
    """Items cut from the documents, overlapping, short, repeated and odd ones included."""
    rng = random.Random(8)
    texts = [t.split() for _, t in rows if t and len(t) > 300]
    items = [(i, " ".join(texts[i % len(texts)][k : k + n])) for i, (k, n) in enumerate((rng.randint(0, 30), rng.randint(1, 40)) for _ in range(30))]
    return items + [(90, None), (91, ""), (92, "-- ?"), (93, "One, TWO"), (93, "one"), (None, items[3][1]), (94, items[4][1]), (95, " ".join(["ab"] * 25))]


@pytest.mark.parametrize("most", [contamination.AUTOMATON_WORDS, 300])
def test_hits_equal_a_search_for_every_window(spark, docs, rows, passages, most):
    found = contamination.find(docs, spark.createDataFrame([(*p, 1) for p in passages], ITEMS), automaton_words=most)
    got = [(r["row"]["doc_id"], r["n_words"], r["hit"], r["items"]) for r in found.collect()]
    want = [(i, *searched(t, passages)) for i, t in rows]
    order = lambda r: (r[0] is None, r[0] or 0, r[1])
    assert sorted(got, key=order) == sorted(want, key=order)


def test_only_hit_words_are_cut_and_covered_documents_go(spark, docs, rows, passages):
    items = [p for p in passages if p[0] not in (93, 95)]
    left = contamination.clean(docs, spark.createDataFrame([(*p, 1) for p in items], ITEMS))
    assert left.columns == docs.columns
    found = {(i, t): searched(t, items) for i, t in rows}
    want = [(i, [w for k, w in enumerate(words(t)) if k not in set(hit)]) for (i, t), (n, hit, _) in found.items() if 2 * len(hit) <= n]
    got = {(r["doc_id"], tuple(words(r["text"]))) for r in left.collect()}
    assert got == {(i, tuple(w)) for i, w in want}
    clean = {i: t for (i, t), (_, hit, _) in found.items() if not hit and i is not None}
    assert {r["doc_id"]: r["text"] for r in left.collect() if r["doc_id"] in clean} == clean


def test_empty_tables(spark, docs, no_docs):
    none = spark.createDataFrame([], ITEMS)
    assert contamination.find(no_docs, none).count() == 0
    assert {tuple(r["hit"]) for r in contamination.find(docs, none).collect()} == {()}
    assert contamination.clean(docs, none).count() == docs.count()
