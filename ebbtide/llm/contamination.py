"""Passages of benchmark items inside documents, found by a suffix automaton.

The automaton holds every run of words of every item. A document's words are
streamed through it, which gives the longest run that ends at each word and also
stands in an item. Where that run covers a whole window (``WINDOW`` words, or
an item that is shorter), the window's words are hit.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ebbtide.llm import textbytes as tb
from ebbtide.streaming.workdir import work_dir

#: Consecutive words of an item that count as a passage of it.
WINDOW = 10
#: Item words that one automaton holds at most, about 150 MB in each task; more items take more passes.
AUTOMATON_WORDS = 1 << 18

#: All ASCII but letters and digits separates words; capitals count as small letters.
SEPARATOR = np.zeros(256, bool)
SEPARATOR[[*range(0x00, 0x30), *range(0x3A, 0x41), *range(0x5B, 0x61), *range(0x7B, 0x80)]] = True


class Automaton:
    """A suffix automaton of several word sequences, with the windows that end in each state."""

    def __init__(self, items: list[tuple[str | None, list[int]]], window: int = WINDOW):
        self.following: list[dict[int, int]] = [{}]
        self.length = [0]
        self.shorter = [-1]
        for _, words in items:
            last = 0
            for word in words:
                last = self._append(last, word)
        # Per state the windows that end there: words, and the items that hold them.
        self.windows: dict[int, tuple[int, set[str]]] = {}
        for name, words in items:
            state, size = 0, min(window, len(words))
            for i, word in enumerate(words, 1):
                state = self.following[state][word]
                if i >= size:
                    holder = state
                    while self.length[self.shorter[holder]] >= size:
                        holder = self.shorter[holder]
                    self.windows.setdefault(holder, (size, set()))[1].update([name] if name is not None else [])
        # The nearest window on the way to ever shorter endings, the state's own included.
        self.nearest = [-1] * len(self.length)
        for state in sorted(range(1, len(self.length)), key=self.length.__getitem__):
            self.nearest[state] = state if state in self.windows else self.nearest[self.shorter[state]]
        self.least = min((size for size, _ in self.windows.values()), default=0)
        self.vocabulary = np.unique(np.array([w for _, words in items for w in words], np.uint64))

    def _state(self, length: int, following: dict[int, int], shorter: int) -> int:
        self.length.append(length)
        self.following.append(following)
        self.shorter.append(shorter)
        return len(self.length) - 1

    def _split(self, before: int, word: int, state: int) -> int:
        """Give the endings of ``state`` that are one longer than ``before`` a state of their own."""
        twin = self._state(self.length[before] + 1, dict(self.following[state]), self.shorter[state])
        self.shorter[state] = twin
        while before >= 0 and self.following[before].get(word) == state:
            self.following[before][word] = twin
            before = self.shorter[before]
        return twin

    def _append(self, last: int, word: int) -> int:
        """The state of the sequence at ``last`` with one more word."""
        known = self.following[last].get(word)
        if known is not None:
            return known if self.length[known] == self.length[last] + 1 else self._split(last, word, known)
        new = self._state(self.length[last] + 1, {}, 0)
        while last >= 0 and word not in self.following[last]:
            self.following[last][word] = new
            last = self.shorter[last]
        if last >= 0:
            known = self.following[last][word]
            self.shorter[new] = known if self.length[known] == self.length[last] + 1 else self._split(last, word, known)
        return new

    def matches(self, words: list[int]) -> Iterator[tuple[int, int]]:
        """Each window that ends in these words: its end and its state."""
        state = length = 0
        following, shorter = self.following, self.shorter
        for end, word in enumerate(words, 1):
            while word not in following[state]:
                state = shorter[state]
                if state < 0:
                    break
                length = self.length[state]
            if state < 0:
                state = length = 0
                continue
            state = following[state][word]
            length += 1
            found = self.nearest[state]
            if found == state and length < self.windows[state][0]:
                found = self.nearest[shorter[state]]
            while found > 0:
                yield end, found
                found = self.nearest[shorter[found]]


def _words(column: pa.Array) -> Iterator[tb.Pieces]:
    """The words of a column of texts, a slice at a time."""
    data, offsets = tb.buffers(column)
    for lo, hi in tb.slices(offsets):
        at = offsets[lo : hi + 1]
        yield tb.pieces(data[at[0] : at[-1]], at - at[0], SEPARATOR, lower=True)


def _matched(automaton: Automaton):
    """Every text's number of words, the words that are hit and the items they come from."""

    def hits(words: tb.Pieces) -> dict[int, tuple[set[int], set[str]]]:
        """Per text with a match its hit words and items."""
        known = np.isin(words.hashes, automaton.vocabulary)
        starts = np.zeros(len(known) + 1, bool)
        starts[words.first] = True
        begins, ends = known.copy(), known.copy()
        begins[1:] &= ~known[:-1] | starts[1:-1]
        ends[:-1] &= ~known[1:] | starts[1:-1]
        # Only stretches of known words that are long enough can hold a window.
        begin, end = np.flatnonzero(begins), np.flatnonzero(ends) + 1
        long = end - begin >= automaton.least
        found: dict[int, tuple[set[int], set[str]]] = {}
        for b, e in zip(begin[long].tolist(), end[long].tolist(), strict=True):
            for stop, state in automaton.matches(words.hashes[b:e].tolist()):
                text = int(np.searchsorted(words.first, b, "right")) - 1
                first = b - int(words.first[text])
                size, items = automaton.windows[state]
                hit, named = found.setdefault(text, (set(), set()))
                hit.update(range(first + stop - size, first + stop))
                named |= items
        return found

    def matched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n, hit, items = [np.zeros(0, np.int64)], [], []
            for words in _words(batch.column("text")):
                n.append(np.diff(words.first))
                found = hits(words) if automaton.windows else {}
                for i in range(len(n[-1])):
                    where, named = found.get(i, ((), ()))
                    hit.append(sorted(where))
                    items.append(sorted(named))
            new = [pa.array(np.concatenate(n)), pa.array(hit, pa.list_(pa.int32())), pa.array(items, pa.list_(pa.string()))]
            yield pa.RecordBatch.from_arrays([batch.column("row"), batch.column("text"), *new], names=["row", "text", "n_words", "hit", "items"])

    return matched


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each text without the words that are hit; what stood between two of them goes too."""
    for batch in batches:
        texts = batch.column("text").to_pylist()
        for i, hit in enumerate(batch.column("hit").to_pylist()):
            if hit:
                data = texts[i].encode()
                words = next(_words(pa.array([texts[i]])))
                at, where = 0, np.array(hit)
                kept = []
                for part in np.split(where, np.flatnonzero(np.diff(where) > 1) + 1):
                    kept.append(data[at : words.starts[part[0]]])
                    at = words.ends[part[-1]]
                texts[i] = b"".join([*kept, data[at:]]).decode()
        yield pa.RecordBatch.from_arrays([batch.column("row"), pa.array(texts, pa.string())], names=["row", "text"])


def _automata(items: DataFrame, id_col: str, text_col: str, window: int, most: int) -> Iterator[Automaton]:
    """Automata that hold all items together, each of about ``most`` words at most."""
    rows = items.select(F.col(id_col).cast("string").alias("name"), F.col(text_col).cast("string").alias("text"))
    # No text has more words than half its characters, rounded up.
    size = rows.agg(F.sum(F.ceil((F.length("text") + 1) / 2)).alias("n")).first()["n"] or 0
    blocks = max(1, -(-int(size) // most))
    for block in range(blocks):
        part = rows.where(F.pmod(F.xxhash64("name", "text"), F.lit(blocks)) == block).toArrow().combine_chunks()
        texts = part.column("text").combine_chunks()
        hashes = [words.hashes[i:j].tolist() for words in _words(texts) for i, j in zip(words.first[:-1], words.first[1:], strict=True)]
        yield Automaton([(name, words) for name, words in zip(part.column("name").to_pylist(), hashes, strict=True) if words], window)


def find(
    docs: DataFrame,
    items: DataFrame,
    text_col: str = "text",
    item_id: str = "item_id",
    item_text: str = "text",
    window: int = WINDOW,
    automaton_words: int = AUTOMATON_WORDS,
    folder: str | None = None,
) -> DataFrame:
    """Every document as ``row`` (a struct of its columns) with its ``text``, ``n_words``, and what benchmark items hit.

    ``hit`` lists the words inside a window of an item by place, from 0 on, and
    ``items`` the ids, as sorted strings, of the items whose windows occur. An
    item without an id hits words but isn't named; one without words hits none.
    Null texts have no words. One automaton serves all documents in one pass.
    Items with more than ``automaton_words`` words are dealt over several, and
    each pass is written to ``folder`` so that tasks hold one at a time.
    """
    spark = docs.sparkSession
    out = docs.select(F.struct("*").alias("row"), F.col(text_col).cast("string").alias("text"))
    found = out.select("*", F.lit(0).cast("bigint").alias("n_words"), *(F.array().cast(f"array<{t}>").alias(c) for c, t in (("hit", "int"), ("items", "string"))))
    for i, automaton in enumerate(_automata(items, item_id, item_text, window, automaton_words)):
        if i:
            folder = folder or work_dir(spark, "contamination")
            found.write.parquet(f"{folder}/{i}")
            found = spark.read.parquet(f"{folder}/{i}")
        before = found.select(F.struct("row", "hit", "items").alias("row"), "text")
        types = dict(before.dtypes)
        matched = before.mapInArrow(_matched(automaton), f"row {types['row']}, text string, n_words bigint, hit array<int>, items array<string>")
        both = lambda name: F.array_sort(F.array_union(f"row.{name}", name)).alias(name)
        found = matched.select("row.row", "text", "n_words", both("hit"), both("items"))
    return found


def clean(docs: DataFrame, items: DataFrame, text_col: str = "text", max_coverage: float = 0.5, **options) -> DataFrame:
    """The documents without passages of benchmark items, and without those that mostly consist of them.

    Words that are hit are cut out of ``text_col``. A document goes altogether if
    more than ``max_coverage`` of its words are hit. Texts without a hit stay as
    they are. ``options`` are those of :func:`find`.
    """
    found = find(docs, items, text_col, **options).where(F.size("hit") <= max_coverage * F.col("n_words"))
    cut = found.select("row", "text", "hit").mapInArrow(_cut, f"row {dict(found.dtypes)['row']}, text string")
    return cut.select(*(F.col("text").alias(c) if c == text_col else F.col(f"row.`{c}`") for c in docs.columns))
