"""Language identification from averaged subword embeddings.

Texts become counts of hashed 3- and 4-byte subwords. Each subword has a small
embedding; their average feeds a linear softmax. Both are trained together by
stochastic gradient descent in numpy on a bounded sample, then a temperature
and a rejection threshold are fitted on a part of the sample kept aside.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ebbtide.llm import textbytes as tb

BUCKETS = 4096
DIMENSIONS = 16
#: Documents learned from, in all and at least wanted per language.
SAMPLE_DOCS = 3000
#: Languages learned at most.
MAX_LANGUAGES = 1000
UNKNOWN = "und"

_LETTER = re.compile(r"[^\W\d_]")
#: Letters by a code of their own (A-Z as a-z), every other ASCII character as one blank.
_CODES = np.random.default_rng(8).integers(1, 2**32, 256, dtype=np.uint64).astype(np.uint32)
_CODES[0x41:0x5B] = _CODES[0x61:0x7B]
_CODES[[i for i in range(128) if not chr(i).isalpha()]] = 977
#: Averages are scaled by this before training, so that one learning rate suits embeddings and weights.
_SCALE = np.float32(32)


def _subwords(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of the 3-byte and the 4-byte subwords that begin at each byte."""
    c = _CODES[data]
    pairs = (c[:-1] * np.uint32(0x9E3779B1)) ^ (c[1:] >> np.uint32(5)) ^ (c[1:] << np.uint32(11))
    shift, half = np.uint32(32 - (BUCKETS.bit_length() - 2)), BUCKETS // 2
    three = ((pairs[:-1] * np.uint32(0x85EBCA6B)) ^ (c[2:] * np.uint32(0xC2B2AE35))) * np.uint32(0x27D4EB2F) >> shift
    four = ((pairs[:-2] * np.uint32(0x85EBCA6B)) ^ (pairs[2:] * np.uint32(0xC2B2AE35))) * np.uint32(0x165667B1) >> shift
    return three.astype(np.int64), four.astype(np.int64) + half


def features(column: pa.Array) -> Iterator[np.ndarray]:
    """The average subword counts of each text (zeros for texts under three bytes)."""
    data, offsets = tb.buffers(column)
    for lo, hi in tb.slices(offsets):
        at = offsets[lo : hi + 1] - offsets[lo]
        part = data[offsets[lo] : offsets[hi]]
        three, four = _subwords(part) if len(part) >= 4 else (np.zeros(0, np.int64),) * 2
        for i, j in zip(at[:-1], at[1:], strict=True):
            seen = np.bincount(three[i : max(i, j - 2)], minlength=BUCKETS) + np.bincount(four[i : max(i, j - 3)], minlength=BUCKETS)
            yield (seen / max(1, seen.sum())).astype(np.float32)


def softmax(z: np.ndarray) -> np.ndarray:
    e = np.exp(z - z.max(axis=-1, keepdims=True))
    return e / e.sum(axis=-1, keepdims=True)


@dataclass
class LanguageModel:
    """Weights per subword and language (embeddings times softmax), and what calibration found."""

    languages: list[str]
    weights: np.ndarray
    bias: np.ndarray
    temperature: float
    threshold: float

    def probabilities(self, x: np.ndarray) -> np.ndarray:
        return softmax((x * _SCALE @ self.weights + self.bias) / self.temperature)


def train(x: np.ndarray, labels: list[str], epochs: int = 40, rate: float = 0.5, target: float = 0.99, seed: int = 5) -> LanguageModel:
    """Fit embeddings and softmax; a fifth of the rows sets temperature and threshold.

    The threshold is the lowest probability from which on the rows kept aside
    are right in a ``target`` share of cases.
    """
    languages = sorted(set(labels))
    y = np.searchsorted(languages, labels)
    rng = np.random.default_rng(seed)
    order = rng.permutation(len(x))
    aside, learn = (order[: len(x) // 5], order[len(x) // 5 :]) if len(x) >= 50 else (order, order)
    embeddings = rng.normal(0, 0.1, (BUCKETS, DIMENSIONS)).astype(np.float32)
    weights = rng.normal(0, 0.1, (DIMENSIONS, len(languages))).astype(np.float32)
    bias = np.zeros(len(languages), np.float32)
    for epoch in range(epochs):
        step = rate * (1 - epoch / epochs)
        rng.shuffle(learn)
        for at in range(0, len(learn), 32):
            rows = learn[at : at + 32]
            given = x[rows] * _SCALE
            pooled = given @ embeddings
            wrong = softmax(pooled @ weights + bias)
            wrong[np.arange(len(rows)), y[rows]] -= 1
            wrong /= len(rows)
            back = wrong @ weights.T
            weights -= step * pooled.T @ wrong
            bias -= step * wrong.sum(axis=0)
            embeddings -= step * given.T @ back
    model = LanguageModel(languages, embeddings @ weights, bias, 1.0, 0.0)
    scores = x[aside] * _SCALE @ model.weights + bias
    loss = lambda t: -np.log(softmax(scores / t)[np.arange(len(aside)), y[aside]] + 1e-9).mean()
    model.temperature = float(min(np.geomspace(0.1, 10, 60), key=loss))
    found = model.probabilities(x[aside])
    best, right = found.max(axis=1), found.argmax(axis=1) == y[aside]
    falling = np.argsort(-best, kind="stable")
    share = np.cumsum(right[falling]) / np.arange(1, len(aside) + 1)
    enough = np.flatnonzero(share >= target)
    model.threshold = float(best[falling][enough[-1]]) if len(enough) else 1.0
    return model


def _sampled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = [(np.flatnonzero(x).astype(np.uint16), x[x > 0]) for x in features(batch.column(1))]
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array([i.tobytes() for i, _ in rows], pa.binary()), pa.array([v.tobytes() for _, v in rows], pa.binary())],
            names=["lang", "buckets", "shares"],
        )


def fit(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", key_col: str = "doc_id", sample_docs: int = SAMPLE_DOCS, max_languages: int = MAX_LANGUAGES) -> LanguageModel:
    """Learn from about ``sample_docs`` labelled documents, the same number of each language as far as they go.

    Which documents are learned from follows from a hash of their key, so a
    rerun learns the same model. Rows without a language or text are left out.
    Of more than ``max_languages`` languages, those with most documents are
    learned. Without any, the model knows no language.
    """
    rows = docs.select(F.col(lang_col).alias("lang"), F.col(text_col).alias("text"), F.xxhash64(F.col(key_col)).alias("h")).where("lang is not null and text is not null")
    counts = {r["lang"]: r["n"] for r in rows.groupBy("lang").agg(F.count("*").alias("n")).orderBy(F.desc("n"), "lang").limit(max_languages).collect()}
    if not counts:
        return LanguageModel([], np.zeros((BUCKETS, 0), np.float32), np.zeros(0, np.float32), 1.0, 1.0)
    each = sample_docs / len(counts)
    shares = F.create_map(*(F.lit(v) for lang, n in counts.items() for v in (lang, min(1.0, each / n))))
    chosen = rows.where(F.pmod("h", F.lit(1_000_000)) < F.element_at(shares, F.col("lang")) * 1_000_000)
    found = chosen.select("lang", "text").mapInArrow(_sampled, "lang string, buckets binary, shares binary").collect()
    found.sort(key=lambda r: (r["lang"], bytes(r["buckets"]), bytes(r["shares"])))
    x = np.zeros((len(found), BUCKETS), np.float32)
    for i, r in enumerate(found):
        x[i, np.frombuffer(r["buckets"], np.uint16)] = np.frombuffer(r["shares"], np.float32)
    return train(x, [r["lang"] for r in found])


def predict(docs: DataFrame, model: LanguageModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per document its id, ``lang_pred``, the calibrated ``score`` and ``accepted``.

    Null texts and texts without any letter are ``und`` with score 0, and so
    are all texts for a model that knows no language.
    ``accepted`` is false for these and for scores below the model's threshold.
    """

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            langs, scores = [], []
            for text, x in zip(batch.column(1), features(batch.column(1)), strict=True):
                text = text.as_py()
                if not model.languages or text is None or not _LETTER.search(text):
                    langs.append(UNKNOWN)
                    scores.append(0.0)
                    continue
                p = model.probabilities(x)
                langs.append(model.languages[int(p.argmax())])
                scores.append(float(p.max()))
            known = [lang != UNKNOWN and s >= model.threshold for lang, s in zip(langs, scores, strict=True)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(langs, pa.string()), pa.array(scores, pa.float64()), pa.array(known, pa.bool_())], names=["doc_id", "lang_pred", "score", "accepted"])

    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    return rows.mapInArrow(scored, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, lang_pred string, score double, accepted boolean")


def fold(id_col: str, folds: int) -> Column:
    """The fold of a row: the CRC-32 of its id as text, modulo ``folds`` (null for null ids)."""
    return F.pmod(F.crc32(F.col(id_col).cast("string")), F.lit(folds))
