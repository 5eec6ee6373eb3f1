"""Passages that occur more than once in a corpus, found from sampled positions.

Like the difference-cover way of building suffix arrays, this compares all
texts at sampled positions first and settles what lies between them after. It
differs in how it samples and in that no order of suffixes is built, since equal
strings of ``min_bytes`` are all that is sought:

1. Sample. Two equal strings must hold sampled positions at the same places. A
   difference cover takes fixed residues of the position; here the text itself
   decides (the byte whose following bytes have the smallest hash in a window),
   which samples about one position in 128. The best fixed cover for 400 bytes
   samples one in 17, and one sort of those positions takes more disk than the texts.
   Each sampled position stands for the strings around it.
2. Group by name. A name is a 64-bit hash of a stretch of text. A sampled piece
   that no other equals marks text that occurs once; where all that surrounds it
   is equal too, the strings around it are repeated.
3. Repeat this with ever shorter stretches where the piece is shared but its
   surroundings are not, that is at the borders of repeated passages, down to
   single strings of ``min_bytes`` bytes.

Strings never cross the end of a document.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ebbtide.llm import textbytes as tb
from ebbtide.llm.columns import unused
from ebbtide.streaming.workdir import work_dir

MIN_BYTES = 400
#: Strings that are judged together at the second level.
STRETCH = 16

_STRINGS = "core bigint, whole bigint, row bigint, start int, n int, anchor int, judged boolean"


def cover(min_bytes: int) -> tuple[int, int]:
    """Window and length of the sampled pieces: powers of two that fit into ``min_bytes`` together."""
    if min_bytes < 8:
        raise ValueError("min_bytes must be 8 or more")
    window = 1 << (2 * min_bytes // 3).bit_length() - 1
    return window, 1 << (min_bytes - window + 1).bit_length() - 1


def _strings(core: np.ndarray, whole: np.ndarray, row: np.ndarray, start: np.ndarray, n: np.ndarray, anchor: np.ndarray, judged: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [pa.array(core.view(np.int64)), pa.array(whole.view(np.int64)), pa.array(row), *(pa.array(x.astype(np.int32)) for x in (start, n, anchor)), pa.array(judged)],
        names=["core", "whole", "row", "start", "n", "anchor", "judged"],
    )


def _sampled(min_bytes: int):
    """Per sampled position the strings it stands for: ``n`` of them, the first at ``start``."""
    window, piece = cover(min_bytes)

    def sampled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = tb.buffers(batch.column(1))
            rows = batch.column(0).to_numpy()
            for lo, hi in tb.slices(offsets, tb.SLICE_BYTES // 4):
                at = offsets[lo : hi + 1] - offsets[lo]
                prefix = tb.Prefixes(data[offsets[lo] : offsets[hi]])
                if len(prefix) < min_bytes:
                    continue
                every = np.arange(len(prefix) - piece + 1)
                # The hash's upper half, then the position: the leftmost of equal pieces wins.
                hashed = (prefix.names(every, every + piece) >> np.uint64(32) << np.uint64(32)) | every.astype(np.uint64)
                found = []
                for k in np.flatnonzero(np.diff(at) >= min_bytes):
                    least = hashed[at[k] : at[k + 1] - piece + 1]
                    width = 1
                    while width < window:
                        least = np.minimum(least[:-width], least[width:])
                        width *= 2
                    least = least[: at[k + 1] - at[k] - min_bytes + 1]
                    begin = np.flatnonzero(np.concatenate(([True], least[1:] != least[:-1])))
                    found.append((np.full(len(begin), k), begin + at[k], np.diff(np.append(begin, len(least))), (least[begin] & np.uint64(0xFFFFFFFF)).astype(np.int64)))
                if found:
                    of, start, n, anchor = (np.concatenate(x) for x in zip(*found, strict=True))
                    yield _strings(prefix.names(anchor, anchor + piece), prefix.names(start, start + n - 1 + min_bytes), rows[lo + of], start - at[of], n, anchor - at[of], np.ones(len(of), bool))

    return sampled


def _stretched(min_bytes: int, size: int):
    """Cut the strings of each text's open places into stretches of ``size``, counted from the sampled position."""

    def stretched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = tb.buffers(batch.column(1))
            rows, places = batch.column(0).to_numpy(), batch.column(2)
            ends = np.concatenate(([0], np.cumsum([len(p) for p in places])))
            flat = places.flatten()
            start, n, anchor = (flat.field(i).to_numpy().astype(np.int64) for i in range(3))
            judged = flat.field(3).to_numpy(zero_copy_only=False)
            for k in range(batch.num_rows):
                i, j = ends[k], ends[k + 1]
                prefix = tb.Prefixes(data[offsets[k] : offsets[k + 1]])
                of = np.repeat(np.arange(i, j), n[i:j])
                each = np.arange(len(of)) - np.repeat(np.cumsum(n[i:j]) - n[i:j], n[i:j]) + start[of]
                nth = (anchor[of] - each) // size
                begin = np.flatnonzero(np.concatenate(([True], (of[1:] != of[:-1]) | (nth[1:] != nth[:-1]))))
                of, first, nth, count = of[begin], each[begin], nth[begin], np.diff(np.append(begin, len(each)))
                # What all strings of a full stretch have in common.
                core = anchor[of] - size * nth
                yield _strings(prefix.names(core, core - size + 1 + min_bytes), prefix.names(first, first + count - 1 + min_bytes), np.full(len(of), rows[k]), first, count, anchor[of], judged[of])

    return stretched


def _judge(strings: DataFrame, folder: str) -> tuple[DataFrame, DataFrame]:
    """Strings that are repeated, and those still open, each kind of open place with one example of all that it may equal."""
    spark = strings.sparkSession

    def stored(frame: DataFrame, name: str) -> DataFrame:
        # A join whose sides both come straight from a shuffle can split a piece that very many texts share.
        frame.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    cores = stored(strings.groupBy("core").agg(F.count("*").alias("c")).where("c > 1").select("core"), "cores")
    shared = stored(strings.join(cores, "core", "left_semi"), "shared")
    kinds = shared.groupBy("core", "whole").agg(F.count("*").alias("c"), F.min(F.struct("row", "start", "n", "anchor")).alias("one"), F.bool_or("judged").alias("judged"))
    kinds = stored(kinds, "kinds")
    repeated = shared.where("judged").join(kinds.where("c > 1").select("core", "whole"), ["core", "whole"], "left_semi").select("row", "start", "n")
    unsure = F.col("judged") & (F.col("c") == 1)
    still = stored(kinds.where(unsure).select("core").distinct(), "open")
    return repeated, kinds.join(still, "core", "left_semi").select("one.*", unsure.alias("judged"))


def row_key(id_col: str, text_col: str):
    """The hash that names a document's row; identical rows share it."""
    return F.xxhash64(F.col(id_col), F.col(text_col).cast("string"))


def repeated_spans(docs: DataFrame, folder: str, id_col: str = "doc_id", text_col: str = "text", min_bytes: int = MIN_BYTES) -> DataFrame:
    """Texts that hold repeated strings, as ``row`` (see ``row_key``), ``text`` and ``places``: first byte and number of such strings."""
    spark = docs.sparkSession
    rows = docs.select(row_key(id_col, text_col).alias("row"), F.col(text_col).cast("string").alias("text")).where(F.octet_length("text") >= min_bytes)
    rows.mapInArrow(_sampled(min_bytes), _STRINGS).write.parquet(f"{folder}/sampled")
    repeated, still = _judge(spark.read.parquet(f"{folder}/sampled"), f"{folder}/samples")

    # From here on only texts that share a sampled piece matter.
    shared = spark.read.parquet(f"{folder}/samples/shared").select("row").distinct()
    rows.join(shared, "row", "left_semi").dropDuplicates(["row"]).write.parquet(f"{folder}/texts")
    texts = spark.read.parquet(f"{folder}/texts")

    found = repeated
    for size in (STRETCH, 1):
        places = still.groupBy("row").agg(F.collect_list(F.struct("start", "n", "anchor", "judged")).alias("places"))
        strings = texts.join(places, "row").select("row", "text", "places").mapInArrow(_stretched(min_bytes, size), _STRINGS)
        strings.write.parquet(f"{folder}/strings-{size}")
        repeated, still = _judge(spark.read.parquet(f"{folder}/strings-{size}"), f"{folder}/stretches-{size}")
        found = found.union(repeated)
    places = found.groupBy("row").agg(F.collect_set(F.struct("start", "n")).alias("places"))
    return texts.join(places, "row").select("row", "text", "places")


def cut(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_bytes: int = MIN_BYTES, as_text: bool = False) -> DataFrame:
    """The documents that lose text: ``row`` (see ``row_key``), ``n_removed`` and ``n_spans``, and the bytes ``kept``.

    Every byte goes that is covered by a string of ``min_bytes`` bytes which
    also begins anywhere else, in another document or in the same one. All
    occurrences go, and all are judged on the texts as given. Null and shorter
    texts lose nothing. Identical rows are repeats of each other. With
    ``as_text``, ``kept`` is a string, without the characters of which a cut
    leaves only a part.
    """
    folder = work_dir(docs.sparkSession, "repeats")
    kind = pa.string() if as_text else pa.binary()

    def removed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = tb.buffers(batch.column(1))
            sizes, spans, texts = [], [], []
            for k, places in enumerate(batch.column(2)):
                text = data[offsets[k] : offsets[k + 1]]
                start, n = (places.values.field(i).to_numpy().astype(np.int64) for i in range(2))
                edges = np.zeros(len(text) + 1, np.int64)
                np.add.at(edges, start, 1)
                np.subtract.at(edges, start + n - 1 + min_bytes, 1)
                gone = np.cumsum(edges[:-1]) > 0
                sizes.append(int(gone.sum()))
                spans.append(int(gone[0]) + int(np.count_nonzero(gone[1:] & ~gone[:-1])))
                rest = text[~gone].tobytes()
                texts.append(rest.decode(errors="ignore") if as_text else rest)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sizes, pa.int64()), pa.array(spans, pa.int64()), pa.array(texts, kind)], names=["row", "n_removed", "n_spans", "kept"])

    return repeated_spans(docs, folder, id_col, text_col, min_bytes).mapInArrow(removed, f"row bigint, n_removed bigint, n_spans bigint, kept {kind}")


def summarize(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_bytes: int = MIN_BYTES) -> DataFrame:
    """Per document its id, length, what ``cut`` removes from it and the SHA-256 of the remaining bytes."""
    text = F.coalesce(F.col(text_col).cast("string"), F.lit("")).cast("binary")
    whole = docs.select(F.col(id_col).alias("doc_id"), row_key(id_col, text_col).alias("row"), F.octet_length(text).cast("bigint").alias("n_bytes"), F.sha2(text, 256).alias("whole"))
    less = cut(docs, id_col, text_col, min_bytes).select("row", "n_removed", "n_spans", F.sha2("kept", 256).alias("rest"))
    zero = F.lit(0).cast("bigint")
    return whole.join(less, "row", "left").select("doc_id", "n_bytes", F.coalesce("n_removed", zero).alias("n_removed"), F.coalesce("n_spans", zero).alias("n_spans"), F.coalesce("rest", "whole").alias("kept_sha256"))


def remove(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_bytes: int = MIN_BYTES) -> DataFrame:
    """The documents with repeated passages cut out of their text; all rows and other columns stay."""
    row, kept = unused(docs, "row"), unused(docs, "kept")
    less = cut(docs, id_col, text_col, min_bytes, as_text=True).select(F.col("row").alias(row), F.col("kept").alias(kept))
    joined = docs.join(less, row_key(id_col, text_col) == F.col(row), "left")
    return joined.withColumn(text_col, F.coalesce(kept, text_col)).drop(row, kept)
