"""The audit of filter orders against removing documents one filter after the other."""

from __future__ import annotations

import re
from collections import defaultdict
from itertools import permutations

from ebbtide.llm import filter_audit

LABELS = "doc_id bigint, quality int, toxic int, part string"


def failed(rows: list[tuple]) -> list[tuple]:
    """Every row's id and the letters of the filters that it fails."""
    first: dict[str, int] = {}
    for i, text in rows:
        if i is not None:
            first[text or ""] = min(i, first.get(text or "", i))
    out = []
    for i, text in rows:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        fails = [len(words) < 200, 100 * len(set(words)) < 50 * len(words), 100 * len(re.findall("[A-Z]", text)) > 3 * len(text), bool(re.search("[#$%&*|]", text)), i is not None and first[text] < i]
        out.append((i, {letter for letter, fail in zip("ABCDE", fails) if fail}))
    return out


def test_every_order_equals_filtering_step_by_step(spark, rows):
    rows = rows + [(60, "WORD Word " * 150), (61, "word # " * 150), (62, None), (63, " ".join(f"w{i}" for i in range(300)))] + [(70 + i, "same text") for i in range(9)]
    part = lambda i: None if i is None or i % 3 == 0 else "en" if i % 3 == 1 else "de"
    labels = [(i, i % 2, int(i % 5 == 0), "x") for i in range(0, 75)]
    docs = spark.createDataFrame([(i, t, part(i), "x", 2) for i, t in rows], "doc_id bigint, text string, lang string, part string, mask int").repartition(4)
    got = {tuple(r)[:3]: tuple(r)[3:] for r in filter_audit.audit(filter_audit.failure_masks(docs), spark.createDataFrame(labels, LABELS)).collect()}

    marks = {i: (q, t) for i, q, t, _ in labels}
    parts = defaultdict(list)
    for i, fails in failed(rows):
        parts[part(i) or ""].append((i, fails))
    want, shares = {}, defaultdict(int)
    for name, members in parts.items():
        for order in permutations("ABCDE"):
            left = members
            for step, letter in enumerate(order, 1):
                gone = [m for m in left if letter in m[1]]
                left = [m for m in left if letter not in m[1]]
                shares[name, letter] += len(gone)
                fails = sum(letter in m[1] for m in members)
                good, toxic = (sum(marks.get(i, (0, 0))[k] == 1 for i, _ in gone) for k in (0, 1))
                want[name, "".join(order), step] = (len(left), len(gone), fails - len(gone), sum(m[1] == {letter} for m in members), good, toxic)
    want = {key: (*value, shares[key[0], key[1][key[2] - 1]]) for key, value in want.items()}
    assert got == want and len(got) == 3 * 600


def test_no_documents_have_no_audit(spark, no_docs):
    assert filter_audit.audit(filter_audit.failure_masks(no_docs), spark.createDataFrame([], LABELS)).count() == 0


def test_swaps_lead_through_all_orders():
    for n in range(1, 6):
        order, seen = list(range(n)), set()
        for level in [None, *filter_audit.swaps(n)]:
            if level is not None:
                order[level], order[level + 1] = order[level + 1], order[level]
            seen.add(tuple(order))
        assert len(seen) == len(list(permutations(range(n)))) == 1 + sum(1 for _ in filter_audit.swaps(n))
