"""Quality rules as a ledger of failure bits.

Every rule is evaluated once per document. The ledger keeps its measurements
and one bit per failed rule; a policy is a mask of the rules that reject a
document, so a new policy version, or the effect of leaving a rule out, needs
no second look at the texts.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ebbtide.llm import textbytes as tb

REPEAT_WINDOW = 8

#: Rule name -> condition under which a document fails it. Bit i belongs to the i-th rule;
#: append new rules at the end, so that stored ledgers stay readable.
RULES: dict[str, str] = {
    "few_words": "n_words < 20",
    "repeated_text": "100 * n_repeat_words > 30 * n_words",
    "symbols": "10 * n_symbols > n_words",
    "repeated_lines": "n_lines >= 5 and 2 * n_dup_lines > n_lines",
    "word_length": "word_chars < 2 * n_words or word_chars > 20 * n_words",
    "shouting": "2 * n_capital_words > n_words",
}

#: Policy version -> rules that reject a document.
POLICIES: dict[str, tuple[str, ...]] = {
    "base": ("few_words", "repeated_text"),
    "v1": ("few_words", "repeated_text", "symbols", "repeated_lines", "word_length", "shouting"),
}

MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_capital_words")

_SYMBOL = np.zeros(256, np.int64)
_SYMBOL[list(b"#*$%&|<>")] = 1
_SMALL = np.zeros(256, np.int64)
_SMALL[ord("a") : ord("z") + 1] = 1
_CAPITAL = np.zeros(256, np.int64)
_CAPITAL[ord("A") : ord("Z") + 1] = 1


def _sums(values: np.ndarray) -> np.ndarray:
    return np.concatenate(([0], np.cumsum(values, dtype=np.int64)))


def _measure(data: np.ndarray, offsets: np.ndarray) -> dict[str, np.ndarray]:
    """The measurements of each text of a slice."""
    n = len(offsets) - 1
    words = tb.pieces(data, offsets)
    of_word = np.repeat(np.arange(n), np.diff(words.first))
    per_text = lambda at: at[offsets[1:]] - at[offsets[:-1]]
    in_words = ~tb.BLANK[data]
    out = {
        "n_words": np.diff(words.first),
        "word_chars": per_text(_sums(in_words & tb.LEADING[data])),
        "n_symbols": per_text(_sums(_SYMBOL[data])),
    }

    lines = tb.pieces(data, offsets, tb.NEWLINE)
    worded = _sums(in_words)
    of_line = np.repeat(np.arange(n), np.diff(lines.first))
    with_word = worded[lines.ends] > worded[lines.starts]
    of_line, line = of_line[with_word], lines.hashes[with_word]
    out["n_lines"] = np.bincount(of_line, minlength=n)
    own = line ^ tb.mixed(of_line.astype(np.uint64) + np.uint64(1))
    _, first = np.unique(own, return_index=True)
    out["n_dup_lines"] = out["n_lines"] - np.bincount(of_line[first], minlength=n)

    small, capital = _sums(_SMALL[data]), _sums(_CAPITAL[data])
    loud = (small[words.ends] == small[words.starts]) & (capital[words.ends] - capital[words.starts] >= 2)
    out["n_capital_words"] = np.bincount(of_word[loud], minlength=n)

    window = tb.runs(words.hashes, REPEAT_WINDOW)
    covered = np.zeros(len(of_word) + 1, np.int64)
    if len(window):
        start = np.flatnonzero(of_word[: len(window)] == of_word[REPEAT_WINDOW - 1 :])
        own = window[start] ^ tb.mixed(of_word[start].astype(np.uint64) + np.uint64(1))
        order = np.argsort(own, kind="stable")
        same = own[order][1:] == own[order][:-1]
        again = np.zeros(len(own), bool)
        again[order[1:][same]] = True
        again[order[:-1][same]] = True
        covered[start[again]] += 1
        np.subtract.at(covered, start[again] + REPEAT_WINDOW, 1)
    out["n_repeat_words"] = np.bincount(of_word[np.cumsum(covered)[:-1] > 0], minlength=n)
    return out


def _measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        data, offsets = tb.buffers(batch.column(1))
        for lo, hi in tb.slices(offsets):
            at = offsets[lo : hi + 1]
            found = _measure(data[at[0] : at[-1]], at - at[0])
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).slice(lo, hi - lo), *(pa.array(found[name].astype(np.int64)) for name in MEASURES)],
                names=["doc_id", *MEASURES],
            )


def bits(rules: tuple[str, ...]) -> int:
    """The mask of the named rules."""
    return sum(1 << list(RULES).index(name) for name in rules)


def ledger(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", rules: Mapping[str, str] = RULES) -> DataFrame:
    """One row per document: its id, all measurements and ``failed``, the bits of the rules it fails.

    Null and empty texts have no words and fail ``few_words`` alone. Repeated
    rows get a row each; a null id stays null.
    """
    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    kind = rows.schema["doc_id"].dataType.simpleString()
    measured = rows.mapInArrow(_measured, f"doc_id {kind}, " + ", ".join(f"{name} bigint" for name in MEASURES))
    failed = [F.when(F.expr(test), F.lit(1 << i)).otherwise(F.lit(0)) for i, test in enumerate(rules.values())]
    total = failed[0]
    for one in failed[1:]:
        total = total.bitwiseOR(one)
    return measured.withColumn("failed", total.cast("bigint"))


def apply_policy(entries: DataFrame, policy: str = "v1") -> DataFrame:
    """Ledger entries with ``kept``: true where no rule of the policy failed."""
    return entries.withColumn("kept", F.col("failed").bitwiseAND(F.lit(bits(POLICIES[policy]))) == 0)


def ablations(entries: DataFrame, policy: str = "v1") -> DataFrame:
    """Per rule of a policy: documents that fail it, and those that only it rejects.

    The ledger shrinks to one row per distinct failure mask first, so the
    comparison of policies costs one small aggregate.
    """
    mask = bits(POLICIES[policy])
    masks = entries.groupBy(F.col("failed").bitwiseAND(F.lit(mask)).alias("failed")).agg(F.count("*").alias("n"))
    rule = F.explode(F.array(*(F.struct(F.lit(name).alias("rule"), F.lit(bits((name,))).cast("bigint").alias("bit")) for name in POLICIES[policy])))
    each = masks.select("failed", "n", rule.alias("r")).select("failed", "n", "r.*")
    hit = F.col("failed").bitwiseAND(F.col("bit")) != 0
    return each.groupBy("rule").agg(
        F.sum(F.when(hit, F.col("n")).otherwise(0)).alias("n_failed"),
        F.sum(F.when(F.col("failed") == F.col("bit"), F.col("n")).otherwise(0)).alias("n_only_this"),
    )
