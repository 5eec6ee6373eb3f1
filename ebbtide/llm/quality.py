"""A quality classifier on random-indexing word vectors.

Random indexing gives every term a fixed sparse vector of +1, 0 and -1 and
describes a term by the sum of the vectors around it. Terms are words and word
endings, both hashed, so unseen words still have a vector; a word that repeats
the one before counts as a term of its own. A document is the mean of its
terms' vectors and its length; a two-layer network in numpy turns these into a
probability, and a temperature fitted on rows kept aside calibrates it.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ebbtide.llm import textbytes as tb

TERMS = 1 << 14
DIMENSIONS = 48
HIDDEN = 32
NEIGHBOURS = 2
#: The term of words that repeat the word before them.
REPEATED = 0
#: Labelled documents learned from.
SAMPLE_DOCS = 6000
#: Tasks that sum word vectors; each sends one table of TERMS x DIMENSIONS numbers to the driver.
FIT_TASKS = 8


def _index_vectors() -> np.ndarray:
    """Every term's fixed vector: a few entries of +1 and -1."""
    rng = np.random.default_rng(77)
    drawn = rng.random((TERMS, DIMENSIONS))
    return ((drawn < 0.08).astype(np.float32) - (drawn > 0.92)).astype(np.float32)


def _terms(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Of each word of a slice the term of the word and of its ending, and the first word of each text."""
    words = tb.pieces(data, offsets)
    half = np.uint64(TERMS // 2 - 1)
    ending = np.zeros(len(words.ends), np.uint64)
    for back in (1, 2, 3):
        at = words.ends - back
        ending = ending * np.uint64(257) + np.where(at >= words.starts, data[np.maximum(at, 0)], 0).astype(np.uint64)
    whole = ((words.hashes >> np.uint64(20)) & half).astype(np.int64)
    ending = ((tb.mixed(ending + np.uint64(1)) >> np.uint64(20)) & half).astype(np.int64) + TERMS // 2
    again = np.flatnonzero(words.hashes[1:] == words.hashes[:-1]) + 1
    whole[again] = ending[again] = REPEATED
    return whole, ending, words.first


def _slices(column: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    data, offsets = tb.buffers(column)
    for lo, hi in tb.slices(offsets, tb.SLICE_BYTES // 2):
        at = offsets[lo : hi + 1]
        yield _terms(data[at[0] : at[-1]], at - at[0])


def context_sums(column: pa.Array, into: np.ndarray, index: np.ndarray) -> None:
    """Add to each term's row the index vectors of itself and of the words around it."""
    for whole, ending, first in _slices(column):
        own = index[whole] + index[ending]
        around = own.copy()
        text = np.repeat(np.arange(len(first) - 1), np.diff(first))
        for step in range(1, NEIGHBOURS + 1):
            together = (text[step:] == text[:-step])[:, None]
            around[step:] += own[:-step] * together
            around[:-step] += own[step:] * together
        for term in (whole, ending):
            if len(term):
                order = np.argsort(term, kind="stable")
                begins = np.flatnonzero(np.diff(term[order], prepend=-1))
                into[term[order][begins]] += np.add.reduceat(around[order], begins, axis=0)


def pooled(column: pa.Array, vectors: np.ndarray) -> np.ndarray:
    """The mean term vector of each text and the logarithm of its words (zeros for texts without words)."""
    out = []
    for whole, ending, first in _slices(column):
        sums = np.zeros((len(first) - 1, DIMENSIONS), np.float32)
        some = np.flatnonzero(np.diff(first))
        if len(some):
            sums[some] = np.add.reduceat(vectors[whole] + vectors[ending], first[some], axis=0)
        n = np.diff(first).astype(np.float32)[:, None]
        out.append(np.hstack([sums / np.maximum(1, 2 * n), np.log1p(n)]))
    return np.concatenate(out) if out else np.zeros((0, DIMENSIONS + 1), np.float32)


@dataclass
class QualityModel:
    """Term vectors, the network's layers and the temperature."""

    vectors: np.ndarray
    centre: np.ndarray
    spread: np.ndarray
    layers: list[np.ndarray]
    temperature: float = 1.0

    def logits(self, x: np.ndarray) -> np.ndarray:
        w1, b1, w2, b2 = self.layers
        return np.maximum(0, (x - self.centre) / self.spread @ w1 + b1) @ w2 + b2

    def score(self, x: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.logits(x) / self.temperature, -40, 40)))


def train(x: np.ndarray, y: np.ndarray, vectors: np.ndarray, epochs: int = 60, rate: float = 0.05, seed: int = 3) -> QualityModel:
    """Fit the network on four fifths of the rows and the temperature on the rest."""
    rng = np.random.default_rng(seed)
    order = rng.permutation(len(x))
    aside, learn = (order[: len(x) // 5], order[len(x) // 5 :]) if len(x) >= 50 else (order, order)
    layers = [rng.normal(0, (2 / x.shape[1]) ** 0.5, (x.shape[1], HIDDEN)), np.zeros(HIDDEN), rng.normal(0, (1 / HIDDEN) ** 0.5, HIDDEN), np.zeros(())]
    model = QualityModel(vectors, x[learn].mean(axis=0), x[learn].std(axis=0) + 1e-6, layers)
    given = (x - model.centre) / model.spread
    for epoch in range(epochs):
        step = rate * (1 - epoch / epochs)
        rng.shuffle(learn)
        for at in range(0, len(learn), 32):
            rows = learn[at : at + 32]
            w1, b1, w2, b2 = layers
            hidden = np.maximum(0, given[rows] @ w1 + b1)
            wrong = (1 / (1 + np.exp(-np.clip(hidden @ w2 + b2, -40, 40))) - y[rows]) / len(rows)
            back = np.outer(wrong, w2) * (hidden > 0)
            for layer, slope in zip(layers, (given[rows].T @ back, back.sum(axis=0), hidden.T @ wrong, wrong.sum()), strict=True):
                layer -= step * (slope + 1e-4 * layer)
    z, target = model.logits(x[aside]), y[aside]
    # In a sample without errors the likeliest temperature is 0: smoothed targets keep probabilities off 0 and 1.
    soft = target * 0.99 + 0.005
    loss = lambda t: np.mean(np.logaddexp(0, z / t) - soft * z / t)
    model.temperature = float(min(np.geomspace(0.1, 20, 80), key=loss))
    return model


def fit(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "quality", sample_docs: int = SAMPLE_DOCS) -> QualityModel:
    """Learn from about ``sample_docs`` labelled documents, chosen by a hash of their id.

    Ids repeated in the labels count once; labels that are null are left out.
    Without any labelled document nothing is learned, and every text scores 0.5.
    """
    known = labels.select(F.col(id_col).alias("doc_id"), F.col(label_col).cast("int").alias("y")).where("doc_id is not null and y in (0, 1)").groupBy("doc_id").agg(F.max("y").alias("y"))
    share = min(1.0, sample_docs / max(1, known.count()))
    chosen = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < share * 1_000_000)
    texts = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    sample = texts.join(F.broadcast(chosen), "doc_id").select("doc_id", "y", "text").repartition(FIT_TASKS, "doc_id").persist()

    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, index = np.zeros((TERMS, DIMENSIONS), np.float32), _index_vectors()
        for batch in batches:
            context_sums(batch.column(2), sums, index)
        yield pa.RecordBatch.from_arrays([pa.array([sums.tobytes()], pa.binary())], names=["sums"])

    vectors = np.zeros((TERMS, DIMENSIONS), np.float32)
    for row in sample.mapInArrow(summed, "sums binary").toLocalIterator():
        vectors += np.frombuffer(row["sums"], np.float32).reshape(TERMS, DIMENSIONS)
    # A term that the sample lacks is described by its own index vector alone.
    vectors = np.where(vectors.any(axis=1, keepdims=True), vectors, _index_vectors())
    vectors /= np.maximum(1e-6, np.linalg.norm(vectors, axis=1, keepdims=True))

    def described(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = pooled(batch.column(2), vectors)
            yield pa.RecordBatch.from_arrays([batch.column(0).cast(pa.string()), batch.column(1), pa.array([v.tobytes() for v in x], pa.binary())], names=["doc_id", "y", "x"])

    rows = sample.mapInArrow(described, "doc_id string, y int, x binary").collect()
    sample.unpersist()
    if not rows:
        wide = DIMENSIONS + 1
        return QualityModel(vectors, np.zeros(wide), np.ones(wide), [np.zeros((wide, HIDDEN)), np.zeros(HIDDEN), np.zeros(HIDDEN), np.zeros(())])
    rows.sort(key=lambda r: (r["doc_id"], bytes(r["x"])))
    x = np.array([np.frombuffer(r["x"], np.float32) for r in rows])
    return train(x, np.array([r["y"] for r in rows], float), vectors)


def accept(docs: DataFrame, model: QualityModel, least: float = 0.7, text_col: str = "text") -> DataFrame:
    """The rows, with all their columns, whose text scores ``least`` or more."""

    def accepted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            text = batch.column(batch.schema.get_field_index(text_col))
            yield batch.filter(pa.array(model.score(pooled(text, model.vectors)) >= least))

    return docs.mapInArrow(accepted, docs.schema)


def score(docs: DataFrame, model: QualityModel, id_col: str = "doc_id", text_col: str = "text", accept: float = 0.7) -> DataFrame:
    """Per document its id, ``score`` (probability of label 1) and ``predicted`` (1 from ``accept`` on).

    Null and empty texts are scored as texts without words; repeated rows get a row each.
    """

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = model.score(pooled(batch.column(1), model.vectors)).astype(np.float64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found), pa.array((found >= accept).astype(np.int32))], names=["doc_id", "score", "predicted"])

    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    return rows.mapInArrow(scored, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, score double, predicted int")
