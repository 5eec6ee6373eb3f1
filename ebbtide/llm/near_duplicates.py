"""Near-duplicate documents by an LSH forest over MinHash signatures.

Texts are sets of word shingles. Documents with equal sets are collapsed first.
For the rest, every tree of the forest sorts all documents by a MinHash
signature of its own; neighbours with a long common prefix are candidates. How
long it must be depends on how crowded the region is: small regions compare all
their members at the shallowest level, crowded ones go deeper, and where even
the full depth leaves a crowd, each member meets its nearest neighbours. That
joins crowds of copies quickly but leaves pairs out, so all members of crowded
regions are also joined on their rarest shingles, which misses no pair. Where
very many meet over such a shingle, they are compared in blocks inside tasks.
Candidates whose signatures are far apart are dropped; all others are confirmed
on the full sets, unless confirmed links already join their documents.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ebbtide.llm import textbytes as tb
from ebbtide.llm.columns import unused
from ebbtide.llm.components import components
from ebbtide.streaming.workdir import work_dir

TREES = 24
#: Signature values that two neighbours must share, and the most a tree compares.
SHALLOW, DEEP = 4, 6
#: Members of a region that are all compared with each other.
REGION = 8
#: Neighbours each member of a crowded region meets.
NEAREST = 2
#: Standard errors by which an estimated similarity may miss the limit before the pair is dropped.
SLACK = 6.0
#: Bytes that stand for one shingle when sets are compared.
SHINGLE_BYTES = 5
#: Sets that meet over a shingle before they count as a crowd; below, each set meets so many others at most.
BUSY = 64
#: Shingles in each of the two blocks of a crowd that a task compares.
BLOCK_SHINGLES = 1 << 20
#: Counters that share the work of estimating how frequent each shingle is.
COUNTERS = 1 << 22

_rng = np.random.default_rng(90)
_FACTORS = (_rng.integers(0, 2**31, TREES * DEEP, dtype=np.uint32) * np.uint32(2) + np.uint32(1))[:, None]
_FLIPS = _rng.integers(0, 2**32, TREES * DEEP, dtype=np.uint64).astype(np.uint32)[:, None]


def shingle_sets(column: pa.Array, size: int) -> Iterator[np.ndarray]:
    """Each text's distinct shingles as sorted hashes; A-Z count as a-z.

    A text with fewer than ``size`` words has one shingle, its whole sequence
    of words; a text without words has none.
    """
    data, offsets = tb.buffers(column)
    for lo, hi in tb.slices(offsets):
        at = offsets[lo : hi + 1]
        words = tb.pieces(data[at[0] : at[-1]], at - at[0], lower=True)
        shingles = tb.runs(words.hashes, size)
        for i, j in zip(words.first[:-1], words.first[1:], strict=True):
            if j - i >= size:
                yield np.unique(shingles[i : j - size + 1])
            else:
                yield tb.mixed(tb.runs(words.hashes[i:j], int(j - i)) + np.uint64(j - i)) if j > i else np.zeros(0, np.uint64)


def signature(shingles: np.ndarray) -> np.ndarray:
    """The smallest value of every hash function over a set that isn't empty."""
    narrow = (shingles >> np.uint64(32)).astype(np.uint32)
    out = np.full(len(_FACTORS), 0xFFFFFFFF, np.uint32)
    for at in range(0, len(narrow), 4096):
        hashed = (narrow[at : at + 4096] ^ _FLIPS) * _FACTORS
        np.minimum(out, hashed.min(axis=1), out=out)
    return out


def set_id(shingles: np.ndarray) -> int | None:
    """A 64-bit name of a set, the same for equal sets."""
    if not len(shingles):
        return None
    return int(tb.mixed(np.bitwise_xor.reduce(tb.mixed(shingles)) + shingles.sum(dtype=np.uint64, keepdims=True)).view(np.int64)[0])


def _described(size: int):
    """Number of shingles, set name, signature and its sketch (the last byte of every value) of each text."""

    def described(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n, names, signs = [], [], []
            for shingles in shingle_sets(batch.column(1), size):
                n.append(len(shingles))
                names.append(set_id(shingles))
                signs.append(signature(shingles).astype(">u4").tobytes() if len(shingles) else None)
            sketches = [s and s[3::4] for s in signs]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(2), pa.array(n, pa.int64()), pa.array(names, pa.int64()), pa.array(signs, pa.binary()), pa.array(sketches, pa.binary())],
                names=["doc_id", "text_hash", "n_shingles", "set_id", "signature", "sketch"],
            )

    return described


def _neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Candidate pairs among rows sorted by tree and label; members of crowded regions are also paired with themselves.

    A region is a run of rows that agree in the tree's first values. It is held
    in memory only as far as it can still be compared in full. One that may go
    on outside these rows counts as crowded.
    """
    schema = pa.schema([("a", pa.int64()), ("b", pa.int64())])
    width = 4 * DEEP

    def pairs(rows: np.ndarray, ids: np.ndarray, depth: int, out: list[np.ndarray]) -> None:
        """Compare a region, or split it one value deeper."""
        n = len(ids)
        if n < 2:
            return
        if n <= REGION:
            i, j = np.triu_indices(n, 1)
            out.append(np.stack([ids[i], ids[j]]))
        elif depth == DEEP:
            for step in range(1, NEAREST + 1):
                out.append(np.stack([ids[:-step], ids[step:]]))
        else:
            # Neighbours that part here still meet, so that crowds stay connected.
            cut = np.flatnonzero(rows[1:, depth] != rows[:-1, depth]) + 1
            out.append(np.stack([ids[cut - 1], ids[cut]]))
            for begin, end in zip(np.concatenate(([0], cut)), np.append(cut, n), strict=True):
                pairs(rows[begin:end], ids[begin:end], depth + 1, out)

    held: list[tuple[np.ndarray, np.ndarray]] = []
    came_on = True

    def flush(rows: np.ndarray, ids: np.ndarray, goes_on: bool) -> pa.RecordBatch:
        cut = np.flatnonzero((rows[1:, : SHALLOW + 1] != rows[:-1, : SHALLOW + 1]).any(axis=1)) + 1
        begins, ends = np.concatenate(([0], cut)), np.append(cut, len(ids))
        crowded = ends - begins > REGION
        crowded[0] |= came_on
        crowded[-1] |= goes_on
        members = ids[np.repeat(crowded, ends - begins)]
        out = [np.stack([members, members])]
        for k in np.flatnonzero(ends - begins > 1):
            pairs(rows[begins[k] : ends[k], 1:], ids[begins[k] : ends[k]], SHALLOW, out)
        a, b = np.concatenate(out, axis=1)
        a, b = np.minimum(a, b), np.maximum(a, b)
        return pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], schema=schema)

    for batch in batches:
        if not batch.num_rows:
            continue
        label = np.frombuffer(b"".join(batch.column(1).to_pylist()), ">u4").reshape(-1, width // 4).astype(np.uint32)
        rows, ids = np.hstack([batch.column(0).to_numpy().astype(np.uint32)[:, None], label]), batch.column(2).to_numpy()
        if held:
            rows, ids = np.vstack([held[0][0], rows]), np.concatenate([held[0][1], ids])
        # The last region may go on in the next batch; a crowd is worked off all the same and leaves its last rows as a bridge.
        same = (rows[:, : SHALLOW + 1] == rows[-1, : SHALLOW + 1]).all(axis=1)
        begin = int(np.argmax(same))
        if len(ids) - begin > 20_000:
            yield flush(rows, ids, True)
            held, came_on = [(rows[-NEAREST:], ids[-NEAREST:])], True
        else:
            if begin:
                yield flush(rows[:begin], ids[:begin], False)
                came_on = False
            held = [(rows[begin:], ids[begin:])]
    if held:
        yield flush(*held[0], True)


def _close(least: float):
    """Pairs whose sketches leave a likeness of ``least`` possible, with the estimate."""
    n = TREES * DEEP
    lowest = least - SLACK * (least * (1 - least) / n) ** 0.5

    def close(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                x, y = (np.frombuffer(b"".join(batch.column(i).to_pylist()), np.uint8).reshape(-1, n) for i in (2, 3))
                likeness = (x == y).mean(axis=1)
                yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(likeness)], names=["a", "b", "likeness"]).filter(pa.array(likeness >= lowest))

    return close


def _unpacked(shingles: pa.Scalar) -> np.ndarray:
    """A packed set's shingles as numbers."""
    narrow = np.frombuffer(shingles.as_buffer(), np.uint8).reshape(-1, SHINGLE_BYTES)
    return np.pad(narrow, ((0, 0), (0, 8 - SHINGLE_BYTES))).view(np.uint64).ravel()


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How many shingles of these sets fall to each counter."""
    total = np.zeros(COUNTERS, np.int64)
    for batch in batches:
        for shingles in batch.column(0):
            np.add.at(total, _unpacked(shingles) % np.uint64(COUNTERS), 1)
    used = np.flatnonzero(total)
    for lo in range(0, len(used), 100_000):
        part = used[lo : lo + 100_000]
        yield pa.RecordBatch.from_arrays([pa.array(part), pa.array(total[part])], names=["counter", "n"])


def _rarest(limit: int, frequency: np.ndarray):
    """Each set's first shingles, rare ones first, as far as a set that is ``limit`` percent alike must share one of them."""

    def rarest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lo in range(0, batch.num_rows, 1000):
                part = batch.slice(lo, 1000)
                firsts, sizes = [np.zeros(0, np.uint64)], []
                for shingles in part.column(1):
                    found = _unpacked(shingles)
                    found = np.sort(frequency[found % np.uint64(COUNTERS)] << np.uint64(8 * SHINGLE_BYTES) | found)
                    firsts.append(found[: len(found) - -(-limit * len(found) // 100) + 1])
                    sizes.append(len(found))
                lengths = np.array([len(f) for f in firsts[1:]])
                place = np.concatenate([np.arange(n) for n in lengths])
                columns = [np.concatenate(firsts).view(np.int64), np.repeat(part.column(0).to_numpy(), lengths), np.repeat(np.array(sizes), lengths), place]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["shingle", "set_id", "n", "place"])

    return rarest


def _first_shingles(crowd: DataFrame, limit: int, folder: str) -> DataFrame:
    """Of each set the shingles of which sets ``limit`` percent alike must share one, if another set has them too.

    Shingles are put in one order, rare ones first. Two sets that are alike
    enough have their first common shingle so early in both that what follows
    can still hold the overlap they need. Text that a crowd shares comes late
    in that order, so sets that share nothing else don't meet.
    """
    spark = crowd.sparkSession
    counts = crowd.select("shingles").mapInArrow(_counted, "counter bigint, n bigint").groupBy("counter").agg(F.sum("n").alias("n")).where("n > 1").toArrow()
    frequency = np.ones(COUNTERS, np.uint64)
    frequency[counts["counter"].to_numpy()] = np.minimum(counts["n"].to_numpy(), 2 ** (63 - 8 * SHINGLE_BYTES) - 1)
    crowd.select("set_id", "shingles").mapInArrow(_rarest(limit, frequency), "shingle bigint, set_id bigint, n bigint, place bigint").write.parquet(f"{folder}/rarest")
    rarest = spark.read.parquet(f"{folder}/rarest")
    # Most shingles stand in one set only and meet nothing.
    met = rarest.groupBy("shingle").agg(F.min("set_id").alias("low"), F.max("set_id").alias("high")).where("low < high").select("shingle")
    rarest.join(met, "shingle", "left_semi").write.parquet(f"{folder}/shared")
    return spark.read.parquet(f"{folder}/shared")


def _pairs(shared: DataFrame, limit: int) -> DataFrame:
    """All pairs of sets of different components (``of``) that can be ``limit`` percent alike."""
    side = lambda name: shared.select("shingle", *(F.col(c).alias(f"{c}_{name}") for c in ("set_id", "of", "n", "place")))
    # The smaller set needs more than this of its own shingles in common, so fewer of them can come first.
    small = side("a").where(f"(n_a - place_a) * {100 + limit} >= {2 * limit} * n_a")
    ordered = (F.col("n_a") < F.col("n_b")) | ((F.col("n_a") == F.col("n_b")) & (F.col("set_id_a") < F.col("set_id_b")))
    enough = F.expr(f"(least(n_a - place_a, n_b - place_b)) * {100 + limit} >= {limit} * (n_a + n_b)")
    pairs = small.join(side("b"), "shingle").where(ordered & (F.col("of_a") != F.col("of_b")) & enough)
    return pairs.select(F.least("set_id_a", "set_id_b").alias("a"), F.greatest("set_id_a", "set_id_b").alias("b")).distinct()


def _crowd_links(limit: int):
    """Links that join the components of a crowd's sets, from comparing sets of one block with those of another.

    Each set outside the largest component is compared with all others at once.
    A link between components that others join already is left out, so there are
    fewer links than sets.
    """

    def linked(sets: pd.DataFrame) -> pd.DataFrame:
        shingles = [np.frombuffer(packed, np.uint8).reshape(-1, SHINGLE_BYTES) for packed in sets["shingles"]]
        sizes = np.array([len(s) for s in shingles])
        begins = np.cumsum(sizes) - sizes
        values = np.pad(np.concatenate(shingles), ((0, 0), (0, 8 - SHINGLE_BYTES))).view(np.uint64).ravel()
        places = np.unique(values, return_inverse=True)[1]
        ids, block = sets["set_id"].to_numpy(), sets["block"].to_numpy()
        across = sets["low"].iloc[0] != sets["high"].iloc[0]
        component = np.unique(sets["of"].to_numpy(), return_inverse=True)[1]
        largest = np.bincount(component).argmax()
        own, found = np.zeros(places.max() + 1, bool), []
        for i in np.flatnonzero(component != largest):
            mine = places[begins[i] : begins[i] + sizes[i]]
            own[mine] = True
            common = np.add.reduceat(own[places], begins)
            own[mine] = False
            alike = (100 * common >= limit * (sizes + sizes[i] - common)) & (component != component[i])
            if across:
                alike &= block != block[i]
            for j in np.flatnonzero(alike):
                if component[j] != component[i]:
                    found.append((ids[i], ids[j]))
                    component[component == component[i]] = component[j]
        return pd.DataFrame(found, columns=["a", "b"], dtype="int64")

    return linked


def _confirmed(limit: int):
    """Pairs whose sets have ``limit`` percent of their union in common."""
    def confirmed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for x, y in zip(batch.column(2), batch.column(3), strict=True):
                both = np.concatenate([_unpacked(x), _unpacked(y)])
                both.sort(kind="stable")
                common = int(np.count_nonzero(both[1:] == both[:-1]))
                keep.append(100 * common >= limit * (len(both) - common))
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1)], names=["a", "b"]).filter(pa.array(keep, pa.bool_()))

    return confirmed


def _packed(size: int):
    """Each text's set with ``SHINGLE_BYTES`` bytes per shingle."""

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lo in range(0, batch.num_rows, 1000):
                part = batch.slice(lo, 1000)
                sets = list(shingle_sets(part.column(0), size))
                packed = [s.view(np.uint8).reshape(-1, 8)[:, :SHINGLE_BYTES].tobytes() for s in sets]
                yield pa.RecordBatch.from_arrays([pa.array(map(set_id, sets), pa.int64()), pa.array(packed, pa.binary())], names=["set_id", "shingles"])

    return packed


def keep_one(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 5, limit: int = 80) -> DataFrame:
    """The rows, with all their columns, of one document per group of near duplicates.

    Rows that repeat both id and text count as one. Rows with a null id stay.
    """
    text, of, version = (unused(docs, name) for name in ("text_hash", "gone", "gone_text"))
    gone = _grouped(docs, id_col, text_col, shingle_words, limit).where("not kept").select(F.col("doc_id").alias(of), F.col("text_hash").alias(version)).distinct()
    named = docs.withColumn(text, F.xxhash64(F.col(text_col).cast("string")))
    left = named.join(gone, (F.col(id_col).cast("bigint") == F.col(of)) & (F.col(text) == F.col(version)), "left_anti")
    return left.dropDuplicates([id_col, text]).drop(text)


def group(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 5, limit: int = 80, folder: str | None = None) -> DataFrame:
    """Per document its id, ``n_shingles``, ``component_id`` (the smallest id linked to it, directly or not) and ``kept``.

    Documents are linked when their sets share ``limit`` percent of their union
    or more. ``kept`` is true for the document that names the component. Texts
    without words are linked with nothing. Repeated rows get a row each, with
    the same component; rows with a null id get none and are kept.

    Two texts of exactly 80 percent likeness share the first four values of a
    tree with probability 0.41, so 24 trees miss them three times in a million;
    likelier pairs are missed less often. This holds in crowds too, and the
    sketches, which drop two such pairs in a hundred million, don't change it.
    """
    return _grouped(docs, id_col, text_col, shingle_words, limit, folder).drop("text_hash")


def _grouped(docs: DataFrame, id_col: str, text_col: str, shingle_words: int, limit: int, folder: str | None = None) -> DataFrame:
    """The groups, with a hash of each row's text."""
    spark = docs.sparkSession
    folder = folder or work_dir(spark, "near-duplicates")
    rows = docs.select(F.col(id_col).cast("bigint").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    hashed = rows.withColumn("text_hash", F.xxhash64("text"))
    hashed.mapInArrow(_described(shingle_words), "doc_id bigint, text_hash bigint, n_shingles bigint, set_id bigint, signature binary, sketch binary").write.parquet(f"{folder}/described")
    described = spark.read.parquet(f"{folder}/described")

    # Equal sets count as one; its smallest document stands for all.
    described.where("set_id is not null and doc_id is not null").groupBy("set_id").agg(F.min("doc_id").alias("doc_id")).write.parquet(f"{folder}/sets")
    sets = spark.read.parquet(f"{folder}/sets")
    signs = described.join(sets, ["set_id", "doc_id"], "left_semi").dropDuplicates(["set_id"]).select("set_id", "n_shingles", "signature", "sketch")
    signs.write.parquet(f"{folder}/signatures")
    signs = spark.read.parquet(f"{folder}/signatures")

    trees = F.explode(F.sequence(F.lit(0), F.lit(TREES - 1))).alias("tree")
    label = F.substring(F.col("signature"), F.col("tree") * (4 * DEEP) + 1, F.lit(4 * DEEP)).alias("label")
    forest = signs.select("signature", "set_id", trees).select("tree", label, "set_id")
    ordered = forest.repartitionByRange("tree", "label", "set_id").sortWithinPartitions("tree", "label", "set_id")
    candidates = ordered.mapInArrow(_neighbours, "a bigint, b bigint").distinct()

    side = lambda name: signs.select(F.col("set_id").alias(name), F.col("n_shingles").alias(f"n_{name}"), F.col("sketch").alias(f"sketch_{name}"))
    sized = F.least("n_a", "n_b") * 100 >= F.greatest("n_a", "n_b") * limit

    def likely(pairs: DataFrame) -> DataFrame:
        sketched = pairs.join(side("a"), "a").join(side("b"), "b").where(sized).select("a", "b", "sketch_a", "sketch_b")
        return sketched.mapInArrow(_close(limit / 100), "a bigint, b bigint, likeness double")

    likely(candidates).write.parquet(f"{folder}/near")
    met = spark.read.parquet(f"{folder}/near")
    near, crowded = met.where("a != b"), met.where("a = b").select(F.col("a").alias("set_id"))

    wanted = met.select(F.col("a").alias("set_id")).union(met.select("b")).distinct().join(sets, "set_id").select("doc_id").distinct()
    texts = rows.join(wanted, "doc_id", "left_semi").select("text")
    texts.mapInArrow(_packed(shingle_words), "set_id bigint, shingles binary").where("set_id is not null").write.parquet(f"{folder}/shingles")
    shingles = spark.read.parquet(f"{folder}/shingles").dropDuplicates(["set_id"])

    def confirm(pairs: DataFrame) -> DataFrame:
        side = lambda name: shingles.select(F.col("set_id").alias(name), F.col("shingles").alias(f"shingles_{name}"))
        return pairs.join(side("a"), "a").join(side("b"), "b").select("a", "b", "shingles_a", "shingles_b").mapInArrow(_confirmed(limit), "a bigint, b bigint")

    # First the likeliest partner of each document, then every pair that these links leave apart.
    best = near.groupBy("b").agg(F.max(F.struct("likeness", "a")).alias("best")).select("best.a", "b")
    confirm(best).write.parquet(f"{folder}/first")
    first = spark.read.parquet(f"{folder}/first")
    joined = components(first, f"{folder}/joined")
    part = lambda name: joined.select(F.col("id").alias(name), F.col("component").alias(f"of_{name}"))
    apart = near.join(best, ["a", "b"], "left_anti").join(part("a"), "a", "left").join(part("b"), "b", "left")
    apart = apart.where(F.coalesce("of_a", "a") != F.coalesce("of_b", "b")).select("a", "b")

    confirm(apart).write.parquet(f"{folder}/second")
    joined = components(first.union(spark.read.parquet(f"{folder}/second")), f"{folder}/joined-again")

    shared = _first_shingles(shingles.join(crowded, "set_id", "left_semi"), limit, folder)
    placed = lambda rows: rows.join(part("set_id"), "set_id", "left").withColumn("of", F.coalesce("of_set_id", "set_id")).drop("of_set_id")

    # Sets that meet over a busy shingle form a crowd; they are compared in blocks, without a row for every pair.
    busy = shared.groupBy("shingle").agg(F.count("*").alias("n"), F.min("set_id").alias("b")).where(F.col("n") > BUSY).select("shingle", "b")
    crowds = components(shared.join(busy, "shingle").select(F.col("set_id").alias("a"), "b"), f"{folder}/crowds")
    members = crowds.withColumnRenamed("id", "set_id").join(signs.select("set_id", "n_shingles"), "set_id")
    blocks = members.groupBy("component").agg(F.ceil(F.sum("n_shingles") / BLOCK_SHINGLES).alias("blocks"))
    dealt = placed(members.join(blocks, "component").withColumn("block", F.pmod(F.xxhash64("set_id"), "blocks")))
    dealt = dealt.withColumn("other", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("blocks") - 1)))
    dealt = dealt.withColumns({"low": F.least("block", "other"), "high": F.greatest("block", "other")}).join(shingles, "set_id")
    dealt.groupBy("component", "low", "high").applyInPandas(_crowd_links(limit), "a bigint, b bigint").write.parquet(f"{folder}/crowd-links")

    calm = placed(shared.join(busy, "shingle", "left_anti"))
    confirm(likely(_pairs(calm, limit)).select("a", "b")).write.parquet(f"{folder}/calm-links")
    late = spark.read.parquet(f"{folder}/crowd-links", f"{folder}/calm-links")
    found = components(joined.select(F.col("id").alias("a"), F.col("component").alias("b")).union(late), f"{folder}/found")

    named = sets.join(found.withColumnRenamed("id", "set_id"), "set_id", "left").withColumn("component", F.coalesce("component", "set_id"))
    # Written first, so that the join below can split a component with very many members.
    named.groupBy("component").agg(F.min("doc_id").alias("component_id")).write.parquet(f"{folder}/heads")
    heads = spark.read.parquet(f"{folder}/heads")
    named = named.join(heads, "component").select("set_id", "component_id")
    out = described.select("doc_id", "text_hash", "n_shingles", "set_id").join(named, "set_id", "left")
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id"))
    return out.select("doc_id", "text_hash", "n_shingles", component.alias("component_id"), F.coalesce(F.col("doc_id") == component, F.lit(True)).alias("kept"))
