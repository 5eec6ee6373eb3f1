"""Operators on single texts against plain Python versions, on small made-up rows."""

from __future__ import annotations

import os
import random
import re
from collections import Counter

import pyarrow as pa
import pytest

from ebbtide.llm import bpe, fingerprints, html_text, language, quality, rules
from tests.llm.conftest import prose

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def plain_measures(text: str | None) -> tuple[int, ...]:
    words = WORD.findall(text or "")
    lines = [line for line in (text or "").split("\n") if WORD.search(line)]
    windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    seen = Counter(windows)
    covered = {i + j for i, w in enumerate(windows) if seen[w] > 1 for j in range(8)}
    return len(words), sum(map(len, words)), sum((text or "").count(c) for c in "#*$%&|<>"), len(lines) - len(set(lines)), len(covered)


def test_rule_measures_match_plain_counts(spark, docs, rows):
    extra = [(60, "a b c d e f g h " * 5), (61, "x\ny\nx\n\nx"), (62, "A! B! " * 30)]
    more = spark.createDataFrame(extra, "doc_id bigint, text string")
    found = rules.ledger(docs.select("doc_id", "text").union(more)).collect()
    got = Counter((r.doc_id, r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) for r in found)
    assert got == Counter((i, *plain_measures(t)) for i, t in [*rows, *extra])


def test_policies_and_ablations_read_the_ledger(docs, no_docs):
    entries = rules.apply_policy(rules.ledger(docs))
    assert {r.doc_id for r in entries.where("not kept").collect()} >= {40, 41, 42, 43, 44}
    assert {r.doc_id for r in entries.where("kept").collect()} >= set(range(25))
    few = rules.ablations(entries).where("rule = 'few_words'").first()
    assert few.n_failed >= 6 and few.n_failed >= few.n_only_this
    assert rules.ledger(no_docs).count() == 0


def test_fingerprints_follow_order_and_edits(docs, no_docs, rows):
    rng = random.Random(1)
    text = prose(rng, 400)
    half = text.split()
    swapped = " ".join(half[200:] + half[:200])
    a, b, c, d = fingerprints.signatures([text, text, swapped, prose(rng, 400)])
    assert fingerprints.likeness(a, b) == 1 and fingerprints.likeness(a, d) < 0.1
    assert fingerprints.likeness(a, c) < 0.95
    found = fingerprints.fingerprint(docs).collect()
    assert len(found) == len(rows) and len({r.fingerprint for r in found if r.doc_id in (40, 41, 42)}) == 1
    assert fingerprints.fingerprint(no_docs).count() == 0


def test_edits_continue_with_the_next_lower_id(docs, no_docs, rows):
    import hashlib

    order = sorted(rows, key=lambda r: (r[0] is None, -(r[0] or 0), r[1] is not None, r[1] or ""))
    want = Counter()
    for (i, a), (_, b) in zip(order, order[1:] + order[:1]):
        a, b = a or "", b or ""
        cut = len(a) // 2
        want[i, len(a), hashlib.sha256((a[: len(a) - cut] + b[:cut]).encode()).hexdigest()] += 1
    assert Counter((r.doc_id, r.n_chars, r.edited_sha256) for r in fingerprints.edit_sensitivity(docs).collect()) == want
    assert fingerprints.edit_sensitivity(no_docs).count() == 0


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="needs tokenizer files")
def test_encoding_equals_the_tokenizers_library(docs, rows):
    from tokenizers import Tokenizer

    path = bpe.tokenizer_file()
    theirs, ours = Tokenizer.from_file(path), {}
    for r in bpe.encode(docs, path).collect():
        ours.setdefault(r.doc_id, []).append((r.ids, r.decoded))
    for i, text in rows:
        ids = theirs.encode(text or "", add_special_tokens=False).ids
        assert (ids, theirs.decode(ids, skip_special_tokens=False)) in ours[i]


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="needs tokenizer files")
def test_random_strings_encode_exactly():
    import numpy as np
    from tokenizers import Tokenizer

    path, rng = bpe.tokenizer_file(), random.Random(2)
    theirs, ours = Tokenizer.from_file(path), bpe.codec(path)
    for _ in range(3000):
        text = "".join(rng.choices("aaabcdehinorst '.,!?019éßΣİ中😀\n\x1c", k=rng.randint(0, 25)))
        assert np.frombuffer(ours.encode(text), np.int32).tolist() == theirs.encode(text, add_special_tokens=False).ids, text


def test_language_of_held_out_texts(spark):
    rng = random.Random(3)
    stems = {"aa": "th er on an re", "bb": "sch ung ein ich ver", "cc": "eau oi que ai les"}
    made = [(i, prose(rng, rng.randint(10, 80), stems[lang]), lang) for i, lang in enumerate(list(stems) * 100)]
    frame = spark.createDataFrame(made, "doc_id bigint, text string, lang string")
    model = language.fit(frame.where("doc_id < 240"))
    odd = spark.createDataFrame([(900, None, None), (901, "123 !?", None), (902, "", None)], frame.schema)
    found = {r.doc_id: r for r in language.predict(frame.where("doc_id >= 240").union(odd), model).collect()}
    assert sum(found[i].lang_pred == lang for i, _, lang in made[240:]) >= 58
    assert all(found[i].lang_pred == "und" and found[i].score == 0 and not found[i].accepted for i in (900, 901, 902))


def test_quality_of_held_out_texts(spark):
    rng = random.Random(5)
    spoil = lambda text: " ".join(w + rng.choice(["***", "$$$", "!!"]) for w in text.split())
    made = [(i, spoil(t) if i % 4 == 0 else t) for i in range(400) for t in [prose(rng, rng.randint(20, 90))]]
    frame = spark.createDataFrame([*made, (None, None), (900, ""), (901, None)], "doc_id bigint, text string")
    labels = spark.createDataFrame([(i, int(i % 4 > 0)) for i in range(300)] + [(0, None), (1, 1), (None, 1)], "doc_id bigint, quality int")
    model = quality.fit(frame, labels)
    found = {r.doc_id: r for r in quality.score(frame, model).collect()}
    assert sum(found[i].predicted == (i % 4 > 0) for i in range(300, 400)) >= 97
    assert all(0 <= r.score <= 1 for r in found.values()) and 900 in found
    assert {r.doc_id for r in quality.accept(frame, model).collect()} == {i for i, r in found.items() if r.score >= 0.7}


# Made-up pages: an article amid elements that are no main text.
PAGE = """<html><head><title>T</title><script>var a="</p>";</script></head><body><nav><a href=/>Menu entry</a></nav>
<div class="cookie-notice">We use cookies</div><article><h1>Short &amp; sweet</h1><p>First   line<br>goes on.</p><aside>Side</aside>
<p>Ti.</p><form><p>Sign up</p></form><p>Last <b>bold</b>&nbsp;word</article><div id=comments><p>Nice post</p></div><footer>&copy; us</foot"""


def test_main_text():
    assert html_text.main_text(PAGE) == "Short & sweet\nFirst line goes on.\nTi.\nLast bold word"
    plain = PAGE.replace("article>", "div>").replace("Ti.", "A long paragraph " * 9)
    assert "Nice post" not in html_text.main_text(plain) and "A long paragraph" in html_text.main_text(plain)
    assert [html_text.main_text(p) for p in (None, "", "<nav>x</nav>", "just text", "<p>a < b")] == ["", "", "", "just text", "a < b"]


LONG = "A long paragraph of the main text. " * 8


@pytest.mark.parametrize(
    ("page", "text"),
    [
        (f'<div class="content no-sidebar"><article>{LONG}</article></div>', LONG),
        (f"<form><div><p>{LONG}</p></div></form>", LONG),
        (f'<article><div class="widget">{LONG}</div></article>', LONG),
        (f'<p class="ad">Buy<p>{LONG}<ul><li class="ad">Buy<li>{LONG}</ul>', f"{LONG}\n{LONG}"),
        (f'<div class="ad">{LONG}</div><article>Brief.</article>', "Brief."),
    ],
)
def test_wrappers_and_missing_end_tags_lose_no_main_text(page, text):
    assert html_text.main_text(page) == text.replace(" \n", "\n").strip()


@pytest.mark.parametrize(
    "beside",
    [
        f'<div class="user-posts"><p>{LONG}</p></div>',
        f'<ul class="commentList"><li>{LONG}<li>{LONG}</ul>',
        f'<div class="gdpr-bar">{LONG}</div>',
        f"<section><h3>3 Comments</h3><p>{LONG}</p><p>{LONG}</p></section>",
        f'<article class="comment-body">{LONG}</article>',
    ],
)
def test_an_article_is_all_of_the_main_text(beside):
    article = f"<article><h1>Title</h1><p>{LONG}</p><p>Short end.</p></article>"
    for page in (article + beside, beside + article, f"<body>{beside}{article}{beside}</body>"):
        assert html_text.main_text(page) == f"Title\n{LONG.strip()}\nShort end."


@pytest.mark.parametrize(
    ("page", "text"),
    [
        (f"<h1>Title</h1><nav>Contents</nav><p>{LONG}</p>", f"Title\n{LONG}"),
        (f"<h1>Title</h1><p>By us</p><nav>Contents</nav><p>{LONG}</p><footer>Us</footer>", f"Title\nBy us\n{LONG}"),
        (f"<header><h1>Site</h1></header><p>{LONG}</p>", LONG),
        (f"<article>Teaser</article><div><p>{LONG}</p></div>", LONG),
        (f'<p>{LONG}</p><div class="ad">Buy</div><p>Short end.</p><footer>Us</footer>', f"{LONG}\nShort end."),
        (f"<p>{LONG}</p><nav>Menu</nav><p>Short.</p><nav>Menu</nav><p>{LONG}</p>", f"{LONG}\nShort.\n{LONG}"),
    ],
)
def test_surge_and_dive_are_sought_on_the_whole_page(page, text):
    assert html_text.main_text(page) == text.replace(" \n", "\n").strip()


def test_arrow_slices_keep_their_texts():
    from ebbtide.llm import textbytes as tb

    column = pa.array(["drop", "one two", None, "three"]).slice(1)
    data, at = tb.buffers(column)
    assert [bytes(data[i:j]) for i, j in zip(at[:-1], at[1:])] == [b"one two", b"", b"three"]


def test_empty_tables_teach_nothing_and_have_empty_results(spark, docs, no_docs):
    no_labels = spark.createDataFrame([], "doc_id bigint, quality int")
    knows_nothing = quality.fit(no_docs, no_labels)
    assert quality.score(no_docs, knows_nothing).count() == quality.accept(no_docs, knows_nothing).count() == 0
    assert {(r.score, r.predicted) for r in quality.score(docs, quality.fit(docs, no_labels)).collect()} == {(0.5, 0)}
    mute = language.fit(no_docs)
    assert language.predict(no_docs, mute).count() == 0
    assert {(r.lang_pred, r.score, r.accepted) for r in language.predict(docs, mute).collect()} == {("und", 0.0, False)}
    assert html_text.extract(spark.createDataFrame([], "page_id bigint, url string, html string")).count() == 0
