"""What each quality filter removes, in every order in which filters could run.

A document's failures are a mask with one bit per filter. Per part of the corpus
only the number of documents with each mask matters, which Spark counts. A
decision diagram then splits these counts by one filter per level. Swapping two
neighbouring levels gives the diagram of another order, and a chain of swaps
leads through all orders. In each, the path on which every filter passes holds
what the order's steps keep and remove.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ebbtide.streaming.workdir import work_dir

#: One letter per filter, by bit: few words, repetitive, shouting, symbols, copy of an earlier document.
FILTERS = "ABCDE"

AUDIT_COLUMNS = (
    "part string, filter_order string, step int, kept bigint, removed bigint, redundant bigint, "
    "unique_fails bigint, good_lost bigint, toxic_lost bigint, shapley bigint"
)


def text_failures(text: Column) -> list[Column]:
    """Whether a text fails each of the first four filters; words lie between ASCII blanks, null counts as empty."""
    text = F.coalesce(text.cast("string"), F.lit(""))
    bare = F.btrim(text, F.lit(" \t\n\x0b\f\r"))
    words = F.when(bare == "", F.array().cast("array<string>")).otherwise(F.split(bare, r"[\x20\x09-\x0D]+"))
    capitals = F.length(text) - F.length(F.regexp_replace(text, "[A-Z]+", ""))
    return [
        F.size(words) < 200,
        100 * F.size(F.array_distinct(words)) < 50 * F.size(words),
        100 * capitals > 3 * F.length(text),
        text.rlike("[#$%&*|]"),
    ]


def failure_masks(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", part_col: str = "lang", folder: str | None = None) -> DataFrame:
    """Per document its id, its ``part`` (null: empty) and its failures as a ``mask``, bit 0 for the first filter.

    A document fails the last filter if one with a smaller id has the same text.
    Rows that share id and text are no copies of each other, and one without an
    id is no copy of any. The texts are read once; the narrow rows are written
    to ``folder`` (by default a new one under the shared checkpoint folder).
    """
    spark = docs.sparkSession
    folder = folder or work_dir(spark, "filter-audit")
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    bits = [F.when(fails, F.lit(1 << i)).otherwise(0) for i, fails in enumerate(text_failures(F.col(text_col)))]
    rows = docs.select(
        F.col(id_col).alias("doc_id"), F.coalesce(F.col(part_col).cast("string"), F.lit("")).alias("part"), sum(bits[1:], bits[0]).alias("mask"), F.unhex(F.md5(text)).alias("text_hash")
    )
    rows.write.parquet(f"{folder}/rows")
    rows = spark.read.parquet(f"{folder}/rows")
    # Joined on the id too, so that a text with very many copies meets its first one only.
    first = rows.groupBy("text_hash").agg(F.min("doc_id").alias("doc_id")).where("doc_id is not null").withColumn("is_first", F.lit(True))
    copy = F.col("doc_id").isNotNull() & F.col("is_first").isNull()
    return rows.join(first, ["doc_id", "text_hash"], "left").select("doc_id", "part", (F.col("mask") + F.when(copy, 1 << 4).otherwise(0)).alias("mask"))


class Node(NamedTuple):
    """Documents below a level: how many, how many good and toxic ones, and those that pass or fail the level's filter."""

    counts: tuple[int, ...]
    passed: Node | None = None
    failed: Node | None = None


def joined(passed: Node, failed: Node) -> Node:
    """The node above two others."""
    return Node(tuple(p + f for p, f in zip(passed.counts, failed.counts, strict=True)), passed, failed)


def diagram(leaves: list[tuple[int, ...]]) -> Node:
    """The diagram of counts listed by mask; its top level is the first filter's."""
    if len(leaves) == 1:
        return Node(leaves[0])
    return joined(diagram(leaves[::2]), diagram(leaves[1::2]))


def swapped(node: Node, level: int) -> Node:
    """The diagram after its levels ``level`` and ``level + 1`` changed places."""
    if level:
        return joined(swapped(node.passed, level - 1), swapped(node.failed, level - 1))
    (_, both, second), (_, first, neither) = node.passed, node.failed
    return joined(joined(both, first), joined(second, neither))


def swaps(n: int) -> Iterator[int]:
    """Levels to swap with the next one, in turn, to see every order of ``n`` filters once."""
    if n < 2:
        return
    others, down = swaps(n - 1), True
    while True:
        # The last filter travels through all places, then the others take their next order.
        yield from range(n - 2, -1, -1) if down else range(n - 1)
        level = next(others, None)
        if level is None:
            return
        yield level + down
        down = not down


def steps(counts: dict[int, tuple[int, ...]], filters: str = FILTERS) -> list[tuple]:
    """All orders' steps for documents counted by mask: order, step, then the counts of the audit."""
    root = diagram([counts.get(mask, (0, 0, 0)) for mask in range(1 << len(filters))])
    order, levels, found = list(filters), swaps(len(filters)), []
    while True:
        node = root
        for step, name in enumerate(order, 1):
            found.append(("".join(order), step, name, node.passed.counts[0], *node.failed.counts))
            node = node.passed
        level = next(levels, None)
        if level is None:
            break
        root = swapped(root, level)
        order[level], order[level + 1] = order[level + 1], order[level]
    # Run first, a filter removes all that fail it; run last, those that fail nothing else.
    fails = {name: removed for _, step, name, _, removed, *_ in found if step == 1}
    alone = {name: removed for _, step, name, _, removed, *_ in found if step == len(filters)}
    shares = dict.fromkeys(filters, 0)
    for _, _, name, _, removed, *_ in found:
        shares[name] += removed
    return [(order, step, kept, removed, fails[name] - removed, alone[name], good, toxic, shares[name]) for order, step, name, kept, removed, good, toxic in found]


def _audited(part: pd.DataFrame) -> pd.DataFrame:
    """All steps of one part, from at most one row per mask."""
    counts = {row.mask: (row.n, row.good, row.toxic) for row in part.itertuples()}
    out = pd.DataFrame(steps(counts), columns=["filter_order", "step", "kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley"])
    out.insert(0, "part", part["part"].iloc[0])
    return out


def audit(masks: DataFrame, labels: DataFrame) -> DataFrame:
    """For every part and order of filters, what each step keeps and removes.

    ``masks`` comes from :func:`failure_masks`; ``labels`` marks documents as
    good (``quality`` 1) or ``toxic`` (1), and those without a label as neither.
    Per step: documents ``kept`` after it, ``removed`` by it, ``redundant`` (they
    fail it but went earlier), failing it alone, good and toxic ones removed, and
    ``shapley``, what its filter removes in all orders together. A part without
    documents has no rows.
    """
    marks = labels.groupBy("doc_id").agg(F.max((F.col("quality") == 1).cast("int")).alias("good"), F.max((F.col("toxic") == 1).cast("int")).alias("toxic"))
    total = lambda name: F.coalesce(F.sum(name), F.lit(0)).alias(name)
    counts = masks.join(marks, "doc_id", "left").groupBy("part", "mask").agg(F.count("*").alias("n"), total("good"), total("toxic"))
    return counts.groupBy("part").applyInPandas(_audited, AUDIT_COLUMNS)
