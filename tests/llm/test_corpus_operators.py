"""Operators on whole corpora against brute-force versions, on small made-up rows."""

from __future__ import annotations

import hashlib
import math
import random
import re
from collections import Counter

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from ebbtide.llm import mixing, near_duplicates, repeats, warc
from ebbtide.llm.components import components
from tests.llm.conftest import prose


def shingles(text: str | None, size: int) -> frozenset:
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    return frozenset(tuple(words[i : i + size]) for i in range(max(1, len(words) - size + 1))) if words else frozenset()


@pytest.mark.parametrize("size", [2, 5])
def test_groups_match_all_pairs(docs, rows, size):
    known = [(i, shingles(t, size)) for i, t in rows if i is not None]
    head = {i: i for i, _ in known}
    for _ in known:
        for i, a in known:
            for j, b in known:
                if a and b and 100 * len(a & b) >= 80 * len(a | b):
                    head[i] = head[j] = min(head[i], head[j])
        if all(head[head[i]] == head[i] for i in head):
            break
    found = near_duplicates.group(docs, shingle_words=size).collect()
    assert Counter((r.doc_id, r.n_shingles, r.component_id, r.kept) for r in found if r.doc_id is not None) == Counter((i, len(s), head[i], head[i] == i) for i, s in known)
    assert [(r.component_id, r.kept) for r in found if r.doc_id is None] == [(None, True)] * 2


def test_pairs_inside_a_template_crowd_are_found(spark):
    """Made-up documents share a template that makes them 78 percent alike; some have a partner of just over 80 percent."""
    rng = random.Random(8)
    template, rows = prose(rng, 300).split(), []
    for i in range(1500):
        own = [f"own{i}x{k}" for k in range(42)]
        rows.append((i, " ".join(template + own)))
        if i < 150:
            rows.append((10_000 + i, " ".join(template + own[:5] + [f"other{i}x{k}" for k in range(37)])))
    sets = {i: shingles(t, 5) for i, t in rows}
    alike = lambda i, j: 100 * len(sets[i] & sets[j]) >= 80 * len(sets[i] | sets[j])
    assert all(alike(i, 10_000 + i) for i in range(150)) and not any(alike(0, i) for i in range(1, 1500))
    found = {r.doc_id: r.component_id for r in near_duplicates.group(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()}
    assert found == {i: i % 10_000 for i, _ in rows}


def test_sketches_drop_fewer_pairs_than_the_forest_misses():
    n = near_duplicates.TREES * near_duplicates.DEEP
    # Likenesses at which less than one in a million pairs of 80 percent shows up or less.
    least = next(k for k in range(n) if sum(math.comb(n, i) * 0.8**i * 0.2 ** (n - i) for i in range(k + 1)) > 1e-6)
    pair = pa.RecordBatch.from_arrays([pa.array([1]), pa.array([2]), pa.array([bytes(n)]), pa.array([bytes(least) + b"x" * (n - least)])], names=["a", "b", "x", "y"])
    assert [len(b) for b in near_duplicates._close(0.8)(iter([pair]))] == [1]


def test_one_document_of_each_group_stays(docs, no_docs):
    left = near_duplicates.keep_one(docs)
    ids = Counter(r.doc_id for r in left.collect())
    assert left.columns == docs.columns and max(n for i, n in ids.items() if i is not None) == 1
    assert ids[3] and not ids[30] and not ids[31] and not ids[32] and ids[40] and ids[None] == 2
    assert near_duplicates.keep_one(no_docs).count() == 0


def test_crowds_just_below_the_limit_are_joined_exactly(spark, monkeypatch):
    """Copies with so many changes that some pairs are links and most are not, compared in several small blocks."""
    monkeypatch.setattr(near_duplicates, "BUSY", 8)
    monkeypatch.setattr(near_duplicates, "BLOCK_SHINGLES", 4000)
    rng = random.Random(12)
    crowd = []
    for _ in range(2):
        base = prose(rng, 150).split()
        for _ in range(90):
            changed = list(base)
            for at in rng.sample(range(150), rng.choice((2, 5, 8, 9, 10, 12))):
                changed[at] = f"w{rng.randrange(10**6)}"
            crowd.append(changed)
    pairs = [frozenset(zip(w, w[1:])) for w in crowd]
    parent = list(range(len(crowd)))
    for i, a in enumerate(pairs):
        for j in range(i):
            if 100 * len(a & pairs[j]) >= 80 * len(a | pairs[j]) and parent[i] != parent[j]:
                low, high = sorted((parent[i], parent[j]))
                parent = [low if p == high else p for p in parent]
    docs = spark.createDataFrame([(i, " ".join(w)) for i, w in enumerate(crowd)], "doc_id bigint, text string")
    found = {r.doc_id: r.component_id for r in near_duplicates.group(docs, shingle_words=2).collect()}
    assert 4 < len(set(parent)) < 150 and found == dict(enumerate(parent))


@pytest.mark.parametrize("change", [near_duplicates.keep_one, repeats.remove, mixing.mix_documents])
def test_a_callers_columns_may_have_any_name(docs, change):
    names = "text_hash gone gone_text row kept drawn _text _gone _row _kept _drawn unit component core".split()
    named = docs.select("doc_id", "text", "source", *(F.lit(n).alias(n) for n in names))
    left = change(named)
    assert left.columns == named.columns
    assert {tuple(r)[3:] for r in left.collect()} == {tuple(names)}


def test_a_shared_id_removes_no_other_text(spark):
    rng = random.Random(2)
    copied, unique = prose(rng, 80), prose(rng, 80)
    docs = spark.createDataFrame([(1, copied), (2, copied), (2, unique)], "doc_id bigint, text string")
    assert {tuple(r) for r in near_duplicates.keep_one(docs).collect()} == {(1, copied), (2, unique)}


def test_components_of_a_long_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(100, 160)] + [(500, i) for i in range(200, 300)] + [(7, 7)]
    found = {r.id: r.component for r in components(spark.createDataFrame(links, "a bigint, b bigint")).collect()}
    assert found == {i: 100 for i in range(100, 161)} | {i: 200 for i in [*range(200, 300), 500]}


@pytest.mark.parametrize("size", [40, 400])
def test_cuts_match_all_strings(docs, rows, size):
    raw = [(i, (t or "").encode()) for i, t in rows]
    seen = Counter(b[p : p + size] for _, b in raw for p in range(len(b) - size + 1))
    want = Counter()
    for i, b in raw:
        gone = [False] * len(b)
        for p in range(len(b) - size + 1):
            if seen[b[p : p + size]] > 1:
                gone[p : p + size] = [True] * size
        spans = sum(g and not (p and gone[p - 1]) for p, g in enumerate(gone))
        want[i, len(b), sum(gone), spans, hashlib.sha256(bytes(c for c, g in zip(b, gone) if not g)).hexdigest()] += 1
    assert Counter(map(tuple, repeats.summarize(docs, min_bytes=size).collect())) == want


def test_cut_documents_keep_rows_and_columns(docs, no_docs):
    left = repeats.remove(docs)
    assert left.columns == docs.columns and left.count() == docs.count()
    assert left.where("doc_id = 30").first().text == "" and left.where("doc_id = 40").first().text is None
    assert repeats.remove(no_docs).count() == 0


def test_archives_round_trip(spark):
    long = "<p>é" * 400
    pages = spark.createDataFrame([(1, "http://a.example/", long), (2, None, long), (3, "u\r\nv", long), (4, "w", None), (5, "w", "x"), (6, "w", "x"), (None, "n", long), (7, "z", "y" * 300_000)], "page_id bigint, url string, html string")
    found = {r.page_id: r for r in warc.round_trip(pages.repartition(3)).collect()}
    digest = lambda text: hashlib.sha1(text.encode()).hexdigest()
    assert len(found) == 8
    assert [(found[i].record_type, found[i].refers_to) for i in (1, 2, 3)] == [("revisit", 3), ("revisit", 3), ("response", None)]
    assert all(found[i].payload_bytes == len(long.encode()) and found[i].payload_digest == digest(long) for i in (1, 2, 3, None))
    assert found[4].payload_digest == digest("") and found[5].record_type == found[6].record_type == "response"
    assert warc.round_trip(pages.limit(0)).count() == 0


def test_damaged_payloads_are_noticed():
    import io

    good = warc.record(1, "u", b"payload", hashlib.sha1(b"payload").hexdigest(), None, False, "2024-01-01T00:00:00Z")
    bad = warc.record(2, "u", b"payload", hashlib.sha1(b"other").hexdigest(), None, False, "2024-01-01T00:00:00Z")
    assert [payload for _, _, payload in warc.records(io.BytesIO(good + good))] == [b"payload"] * 2
    with pytest.raises(ValueError, match="digest"):
        list(warc.records(io.BytesIO(good + bad)))
    with pytest.raises(ValueError):
        list(warc.records(io.BytesIO(good[:-20])))


def test_mix_meets_its_weights(spark):
    rows = [(i, "big" if i % 10 else "small", "word " * (20 + i % 7)) for i in range(4000)]
    docs = spark.createDataFrame(rows, "doc_id bigint, source string, text string")
    drawn = mixing.schedule(docs, max_repeats=3.0, block_tokens=2000)
    shares = {r.source: r for r in drawn.groupBy("source").agg(F.sum("n_tokens").alias("n"), F.first("weight").alias("w"), F.count("*").alias("rows")).collect()}
    total = sum(r.n for r in shares.values())
    assert all(abs(r.n / total - r.w) < 0.01 for r in shares.values())
    assert shares["big"].rows == 3600 and abs(shares["small"].rows - 1200) <= 2
    first = drawn.orderBy("position").limit(1000).groupBy("source").agg(F.sum("n_tokens").alias("n")).collect()
    assert abs({r.source: r.n for r in first}["small"] / sum(r.n for r in first) - shares["small"].w) < 0.1
    half = mixing.schedule(docs, budget=total // 4, block_tokens=2000).agg(F.sum("n_tokens")).first()[0]
    assert abs(half - total // 4) < 100


def test_every_row_is_drawn(docs, no_docs):
    drawn = mixing.mix_documents(docs, max_repeats=2.0)
    assert drawn.columns == docs.columns and drawn.exceptAll(drawn.limit(0)).count() >= docs.count()
    assert docs.subtract(drawn).count() == 0
    assert mixing.schedule(no_docs).count() == 0


def test_documents_without_words_are_drawn_from_blocks_of_their_own(spark):
    rows = [(100 * s + i, f"s{s}", "" if i else "word " * 5000) for s in range(8) for i in range(20)]
    drawn = mixing.schedule(spark.createDataFrame(rows, "doc_id bigint, source string, text string"), block_tokens=1000)
    assert {r.doc_id for r in drawn.collect()} == {i for i, _, _ in rows}


def test_pipeline_stages_on_small_tables(spark, small_dir):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet")
    out = corpus_pipeline.run(spark, small_dir)
    assert out.columns == ["doc_id", "n_tokens", "ids"]
    assert 0 < out.select("doc_id").distinct().count() <= docs.count()
