"""Order MinHash fingerprints: document signatures that follow edit distance.

A text's words form overlapping k-mers, each numbered by its occurrence. Every
signature slot has a hash function of its own; it picks the few k-mers with the
smallest hashes, puts them back into text order and hashes that tuple. Two
texts agree in a slot only if they share those k-mers in the same order, so
moved or swapped passages lower the likeness, which plain MinHash misses.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ebbtide.llm import textbytes as tb

K_WORDS = 3
TUPLE = 2
SLOTS = 64
#: K-mers hashed by all slots at a time; bounds the memory for long texts.
BLOCK = 8192

_rng = np.random.default_rng(61)
_FACTORS = (_rng.integers(0, 2**31, SLOTS, dtype=np.uint32) * np.uint32(2) + np.uint32(1))[:, None]
_FLIPS = _rng.integers(0, 2**32, SLOTS, dtype=np.uint64).astype(np.uint32)[:, None]
_ROWS = np.arange(SLOTS)


def _numbered(kmers: np.ndarray) -> np.ndarray:
    """Make repeated k-mers distinct by mixing in how often each occurred before."""
    order = np.argsort(kmers, kind="stable")
    ordered = kmers[order]
    same = ordered[1:] == ordered[:-1]
    if not same.any():
        return kmers
    start = np.flatnonzero(np.concatenate(([True], ~same)))
    nth = np.arange(len(kmers)) - np.repeat(start, np.diff(np.append(start, len(kmers))))
    out = kmers.copy()
    out[order] = tb.mixed(ordered + nth.astype(np.uint64) * tb.MIX)
    return out


def signature(words: np.ndarray) -> np.ndarray:
    """The slots (16 bits each) for a text's word hashes; a text without words has only zeros."""
    if not len(words):
        return np.zeros(SLOTS, np.uint16)
    kmers = tb.runs(words, K_WORDS) if len(words) >= K_WORDS else tb.runs(words, len(words))
    kmers = _numbered(kmers)
    narrow = (kmers >> np.uint64(32)).astype(np.uint32)
    ranks, places = [], []
    for at in range(0, len(narrow), BLOCK):
        hashed = (narrow[at : at + BLOCK] ^ _FLIPS) * _FACTORS
        for _ in range(min(TUPLE, hashed.shape[1])):
            least = hashed.argmin(axis=1)
            ranks.append(hashed[_ROWS, least])
            places.append(least + at)
            hashed[_ROWS, least] = np.uint32(0xFFFFFFFF)
    ranks, places = np.array(ranks), np.array(places)
    if len(ranks) > TUPLE:
        least = np.argsort(ranks, axis=0, kind="stable")[:TUPLE]
        places = np.take_along_axis(places, least, axis=0)
    places = np.sort(places, axis=0)
    slot = kmers[places[0]]
    for place in places[1:]:
        slot = tb.mixed(slot * tb.MIX + kmers[place])
    return ((tb.mixed(slot + _ROWS.astype(np.uint64)) >> np.uint64(48)) | np.uint64(1)).astype(np.uint16)


def likeness(a: np.ndarray, b: np.ndarray) -> float:
    """Share of slots in which two signatures agree: 1.0 for equal texts, also for two empty ones."""
    return float(np.count_nonzero(a == b)) / SLOTS


def signatures(texts: list[str]) -> list[np.ndarray]:
    """The signature of each text."""
    data, offsets = tb.buffers(pa.array(texts, pa.large_string()))
    out = []
    for lo, hi in tb.slices(offsets):
        at = offsets[lo : hi + 1]
        words = tb.pieces(data[at[0] : at[-1]], at - at[0])
        out += [signature(words.hashes[i:j]) for i, j in zip(words.first[:-1], words.first[1:], strict=True)]
    return out


def fingerprint(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per document its id and ``fingerprint``, the signature in hexadecimal.

    Null texts count as empty; all empty texts share one fingerprint.
    """

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = [s.tobytes().hex() for s in signatures(batch.column(1).fill_null("").to_pylist())]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(prints, pa.string())], names=["doc_id", "fingerprint"])

    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    return rows.mapInArrow(hashed, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, fingerprint string")


EDITED = "doc_id bigint, n_chars bigint, edited_sha256 string, fingerprint string, edited_fingerprint string, near_edited double, near_next double"


def _edited(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compare each row with the next of its bucket; rows come sorted, and a bucket ends with rows lent by the following one."""
    held: tuple | None = None
    for batch in batches:
        for lo in range(0, batch.num_rows, 256):
            part = batch.slice(lo, 256)
            buckets, lent, ids, texts = (part.column(i).to_pylist() for i in range(4))
            texts = [t or "" for t in texts]
            rows = list(zip(buckets, lent, ids, texts, signatures(texts), strict=True))
            chain = [held, *rows] if held else rows
            pairs = [(a, b) for a, b in zip(chain, chain[1:]) if not a[1] and a[0] == b[0]]
            held = rows[-1]
            changed = [a[3][: len(a[3]) - len(a[3]) // 2] + b[3][: len(a[3]) // 2] for a, b in pairs]
            prints = signatures(changed)
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array([a[2] for a, _ in pairs], pa.int64()),
                    pa.array([len(a[3]) for a, _ in pairs], pa.int64()),
                    pa.array([hashlib.sha256(t.encode()).hexdigest() for t in changed], pa.string()),
                    pa.array([a[4].tobytes().hex() for a, _ in pairs], pa.string()),
                    pa.array([s.tobytes().hex() for s in prints], pa.string()),
                    pa.array([likeness(a[4], s) for (a, _), s in zip(pairs, prints, strict=True)], pa.float64()),
                    pa.array([likeness(a[4], b[4]) for a, b in pairs], pa.float64()),
                ],
                names=[column.split()[0] for column in EDITED.split(", ")],
            )


def edit_sensitivity(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """How the fingerprint of each document answers to a large edit and to another document.

    The edited text keeps the first half and continues with the beginning of
    the next document (as many characters as were cut, or all it has). Next is
    the next lower id; the lowest is followed by the highest, null ids come
    last, and repeated ids are ordered by text. A single row follows itself.

    Documents are dealt to id ranges whose limits are ids that occur; the rows
    at a limit also go to the range above, which needs them as its successors.
    So each range is worked through alone and texts are shuffled once.
    """
    spark = docs.sparkSession
    rows = docs.select(F.col(id_col).cast("bigint").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    n = max(1, int(spark.conf.get("spark.sql.shuffle.partitions")))
    order = F.coalesce("doc_id", F.lit(-(2**63)))
    shares = [i / n for i in range(1, n)]
    found = rows.select(order.alias("id")).agg(
        F.min("id").alias("least"), F.max("id").alias("most"), F.percentile_approx("id", shares or [0.5], 10_000).alias("limits")
    ).first()
    if found["least"] is None:
        return spark.createDataFrame([], EDITED)
    limits = sorted({x for x in found["limits"] if x < found["most"]} if n > 1 else set())
    above = F.array(*(F.lit(x).cast("bigint") for x in limits)) if limits else F.array().cast("array<bigint>")
    own = F.size(F.filter(above, lambda limit: limit < order))
    places = F.concat(
        F.array(F.struct(own.alias("bucket"), F.lit(False).alias("lent"))),
        F.when(F.array_contains(above, order), F.array(F.struct((own + 1).alias("bucket"), F.lit(True).alias("lent")))).otherwise(F.array()),
        F.when(order == F.lit(found["most"]), F.array(F.struct(F.lit(0).alias("bucket"), F.lit(True).alias("lent")))).otherwise(F.array()),
    )
    dealt = rows.select("doc_id", "text", F.explode(places).alias("at")).select("at.bucket", "at.lent", "doc_id", "text")
    return dealt.repartition(n, "bucket").sortWithinPartitions("bucket", "lent", F.desc_nulls_last("doc_id"), "text").mapInArrow(_edited, EDITED)
