"""Mixing sources by temperature, in DataFrame operations alone.

Each source's share of all tokens is raised to an exponent between 0 (all
sources equal) and 1 (as they are) and normalised. Bisection finds the flattest
mix that repeats no source more often than allowed, or the one of a wanted
entropy. Sources are cut into blocks; every pass over a source is a new
permutation of its blocks, and the last pass ends where its budget does.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ebbtide.llm.columns import unused
from ebbtide.streaming.workdir import work_dir

#: How often the most repeated source may be passed over for one pass of the least repeated.
MAX_REPEATS = 4.0
#: Tokens of a block, about.
BLOCK_TOKENS = 1_000_000
STEPS = 24


@dataclass
class Mix:
    """The exponent, and per source its tokens, share, weight and passes."""

    exponent: float
    sources: DataFrame


def words(text: Column) -> Column:
    """The words of a text, as a stand-in for tokens (null: none)."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^ \t-\r]+")), F.lit(0)).cast("bigint")


def solve(sizes: DataFrame, max_repeats: float = MAX_REPEATS, entropy: float | None = None, budget: int | None = None) -> Mix:
    """The mix for a table of ``source`` and ``tokens``.

    With ``entropy`` (in nats) the exponent is the one whose weights have it,
    else the smallest one that keeps repeats within ``max_repeats``. ``budget``
    is the number of tokens to draw; by default every source is passed over
    once at least. Each step of the bisection is one aggregate over the table
    of sources. Sources without tokens get no weight and one pass.
    """
    total = sizes.agg(F.sum("tokens")).first()[0] or 0
    shares = sizes.withColumn("share", F.col("tokens") / F.lit(float(max(1, total))))
    some = shares.where("tokens > 0")

    def sums(a: float) -> tuple[float, float, float, float]:
        """Sum of the powers, entropy, ratio of most to least repeats, and the least."""
        p = F.pow("share", F.lit(a))
        repeats = F.pow("share", F.lit(a - 1.0))
        row = some.agg(F.sum(p), F.sum(p * F.log("share")), F.max(repeats), F.min(repeats)).first()
        if row[0] is None:
            return 1.0, 0.0, 1.0, 1.0
        return row[0], math.log(row[0]) - a * row[1] / row[0], row[2] / row[3], row[3]

    low, high = 0.0, 1.0
    enough = (lambda s: s[1] <= entropy) if entropy is not None else (lambda s: s[2] <= max_repeats)
    if enough(sums(low)):
        high = low
    for _ in range(STEPS if high > low else 0):
        middle = (low + high) / 2
        low, high = (low, middle) if enough(sums(middle)) else (middle, high)
    norm, _, _, least = sums(high)
    weight = F.when(F.col("tokens") > 0, F.pow("share", F.lit(high)) / F.lit(norm)).otherwise(0.0)
    passes = F.pow("share", F.lit(high - 1.0)) / F.lit(least) if budget is None else F.col("weight") * F.lit(float(budget)) / F.col("tokens")
    return Mix(high, shares.withColumn("weight", weight).withColumn("passes", F.when(F.col("tokens") > 0, F.round(passes, 9)).otherwise(1.0)))


def schedule(docs: DataFrame, id_col: str = "doc_id", source_col: str = "source", text_col: str = "text", max_repeats: float = MAX_REPEATS, entropy: float | None = None, budget: int | None = None, block_tokens: int = BLOCK_TOKENS) -> DataFrame:
    """One row per document drawn: ``unit`` (its hash), doc_id, source, n_tokens, ``epoch`` and ``position``.

    ``position`` runs from 0 to 1; sorting by it interleaves the sources so
    that every stretch has about the target weights. Null sources count as one
    source of their own. Identical rows share a unit and are drawn together:
    ``n_rows`` says how many there are. Documents without words go with the
    block they fall into.
    """
    spark = docs.sparkSession
    folder = work_dir(spark, "mixing")
    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(source_col).cast("string").alias("source"), F.col(text_col).cast("string").alias("text"))
    units = rows.select(unit("doc_id", "source", "text").alias("unit"), "doc_id", "source", words(F.col("text")).alias("n_tokens"))
    units.groupBy("unit", "doc_id", "source", "n_tokens").agg(F.count("*").alias("n_rows")).write.parquet(f"{folder}/units")
    units = spark.read.parquet(f"{folder}/units").withColumn("tokens", F.col("n_tokens") * F.col("n_rows"))
    units.groupBy("source").agg(F.sum("tokens").alias("tokens")).write.parquet(f"{folder}/sizes")
    mix = solve(spark.read.parquet(f"{folder}/sizes"), max_repeats, entropy, budget)

    sources = mix.sources.select(F.col("source").alias("of"), F.col("tokens").alias("source_tokens"), "passes", "weight", F.greatest(F.lit(1), F.ceil(F.col("tokens") / block_tokens)).alias("n_blocks"))
    placed = units.join(sources, F.col("source").eqNullSafe(F.col("of"))).drop("of").withColumn("block", F.pmod("unit", F.col("n_blocks")))

    # Each pass over a source is a permutation of its blocks; `before` counts the tokens of earlier blocks.
    blocks = placed.groupBy("source", "block").agg(F.sum("tokens").alias("block_tokens"), F.first("passes").alias("passes"), F.first("source_tokens").alias("source_tokens"))
    epochs = F.explode(F.sequence(F.lit(0), F.greatest(F.lit(0), F.ceil("passes").cast("int") - 1))).alias("epoch")
    blocks = blocks.select("*", epochs).withColumn("dice", F.xxhash64("block", "epoch"))
    blocks = blocks.withColumn("before", F.expr("sum(block_tokens) over (partition by source, epoch order by dice, block) - block_tokens"))
    blocks = blocks.withColumn("allowed", F.least(F.lit(1.0), F.col("passes") - F.col("epoch")) * F.col("source_tokens") - F.col("before"))
    blocks = blocks.where("allowed > 0 or (allowed = 0 and block_tokens = 0 and epoch = 0)").select(F.col("source").alias("of"), F.col("block").alias("in_block"), "epoch", "before", "allowed", (F.col("allowed") < F.col("block_tokens")).alias("cut"))
    drawn = placed.join(blocks, F.col("source").eqNullSafe(F.col("of")) & (F.col("block") == F.col("in_block")))
    # Only the block in which a budget ends is counted out document by document.
    ended = drawn.where("cut").withColumn("inside", F.expr("sum(tokens) over (partition by source, epoch, block order by xxhash64(unit, epoch), unit) - tokens")).where("inside < allowed").drop("inside")
    drawn = drawn.where("not cut").unionByName(ended)
    spread = F.pmod(F.xxhash64("unit", "epoch"), F.lit(1_000_000)) / 1_000_000
    share = (F.col("before") + spread * F.least(F.lit(float(block_tokens)), F.col("source_tokens") - F.col("before"))) / F.greatest(F.lit(1), F.col("source_tokens"))
    return drawn.select("unit", "doc_id", "source", "n_tokens", "n_rows", "weight", F.col("epoch"), F.least(F.lit(1.0), (F.col("epoch") + share) / F.greatest(F.lit(1e-9), F.col("passes"))).alias("position"))


def unit(*columns: str) -> Column:
    """The hash that names a document's row."""
    return F.xxhash64(*columns)


def mix_documents(docs: DataFrame, max_repeats: float = MAX_REPEATS, **limits) -> DataFrame:
    """The documents themselves, each as often as the schedule draws it, with their own columns."""
    of = unused(docs, "drawn")
    drawn = schedule(docs, max_repeats=max_repeats, **limits).select(F.col("unit").alias(of))
    return docs.join(drawn, unit("doc_id", F.col("source").cast("string"), F.col("text").cast("string")) == F.col(of)).drop(of)
