"""Byte-pair encoding in linear time, and decoding.

A sequence of tokens is the one that merging would give exactly when every two
neighbours are compatible: encoding their joined text gives back these two. So
an Aho-Corasick automaton lists the tokens that match in a word, the encoder
takes the longest one compatible with the token before it, and steps back where
none fits. Decoding copies each token's text out of one buffer by an offset
table. Words are encoded once per task; their results are kept for repeats.

Reads tokenizer files of the ``tokenizers`` library whose model is BPE with an
end-of-word suffix and whose words come from a split pattern.
"""

from __future__ import annotations

import json
import os
import re
import unicodedata
from collections.abc import Iterator
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Words whose tokens a process keeps; the memory is cleared when it is full.
KEPT_WORDS = 400_000
_NEVER = 1 << 60
#: White space as the split pattern sees it (Python's own class has more).
_SPACE = r"\t-\r \x85\xa0" + "".join(map(chr, [0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]))


def _byte_characters() -> dict[str, int]:
    """The printable characters that stand for bytes in vocabulary files."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


#: What Python's str.split takes for white space beyond that.
_SEPARATORS = re.compile("[\x1c-\x1f]")
_BLANKS = regex.compile(f"[{_SPACE}]+")


class _Known(dict):
    """Token ids of the strings between white space, worked out when first asked for."""

    def __init__(self, work_out):
        self.work_out = work_out

    def __missing__(self, chunk: str) -> bytes:
        ids = self.work_out(chunk)
        if len(chunk) <= 100:
            if len(self) >= KEPT_WORDS:
                self.clear()
            self[chunk] = ids
        return ids


class Codec:
    """Encoder and decoder of one tokenizer file. Its words never hold white space, so texts can be cut there."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        model = spec["model"]
        suffix = model.get("end_of_word_suffix") or ""
        if model["type"] != "BPE" or not suffix:
            raise ValueError("a BPE tokenizer with an end-of-word suffix is needed")
        vocab, merges = model["vocab"], [m if isinstance(m, list) else m.split(" ") for m in model["merges"]]
        splitter = spec["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]
        self.words = regex.compile(splitter.replace(r"\s", _SPACE))
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.specials = re.compile("(" + "|".join(map(re.escape, sorted(self.special, key=len, reverse=True))) + ")") if self.special else None

        # Symbols 0-255 are bytes within a word, 256-511 the same bytes at its end.
        size = max([*vocab.values(), *self.special.values()]) + 1
        self.parts: list[tuple[int, int] | None] = [None] * size
        self.born = [-1] * size
        spelled: dict[int, str] = {}
        for char, byte in _byte_characters().items():
            spelled[vocab[char]], spelled[vocab[char + suffix]] = chr(byte), chr(256 + byte)
        self.merge: dict[tuple[int, int], int] = {}
        for rank, (left, right) in enumerate(merges):
            a, b, made = vocab[left], vocab[right], vocab[left + right]
            self.merge[a, b] = rank
            self.parts[made], self.born[made] = (a, b), rank
            spelled[made] = spelled[a] + spelled[b]
        self.pairs: dict[tuple[int, int], bool] = {}
        self.automaton = ahocorasick.Automaton()
        reachable = [True] * size
        for token in sorted(spelled, key=self.born.__getitem__):
            if parts := self.parts[token]:
                reachable[token] = reachable[parts[0]] and reachable[parts[1]] and self._undisturbed(*parts)
            if reachable[token]:
                self.automaton.add_word(spelled[token], (len(spelled[token]), token))
        self.automaton.make_automaton()

        names = [""] * size
        for name, token in [*vocab.items(), *self.special.items()]:
            names[token] = name
        texts = [f"{name} ".encode() for name in names]
        self.offsets = np.concatenate(([0], np.cumsum([len(t) for t in texts])))
        self.buffer = np.frombuffer(b"".join(texts), np.uint8)
        self.known = _Known(self._encode_chunk)

    def _undisturbed(self, left: int, right: int) -> bool:
        """Whether both tokens form before any merge joins the pieces that meet at their border."""
        ends, begins = [left], [right]
        while parts := self.parts[ends[-1]]:
            ends.append(parts[1])
        while parts := self.parts[begins[-1]]:
            begins.append(parts[0])
        i, j, born = len(ends) - 1, len(begins) - 1, self.born
        while i or j:
            grows_left = born[ends[i - 1]] if i else _NEVER
            grows_right = born[begins[j - 1]] if j else _NEVER
            joined = self.merge.get((ends[i], begins[j]), _NEVER)
            # Of equal merges the leftmost comes first.
            if joined < grows_left and joined <= grows_right:
                return False
            if grows_left <= grows_right:
                i -= 1
            else:
                j -= 1
        return True

    def compatible(self, left: int, right: int) -> bool:
        """Whether the two tokens can stand side by side in an encoding."""
        pair = (left, right)
        found = self.pairs.get(pair)
        if found is None:
            if len(self.pairs) > 2_000_000:
                self.pairs.clear()
            found = self.pairs[pair] = pair not in self.merge and self._undisturbed(left, right)
        return found

    def encode_word(self, word: str) -> list[int]:
        """The tokens of one word."""
        raw = word.encode()
        symbols = raw[:-1].decode("latin-1") + chr(256 + raw[-1])
        n = len(symbols)
        matches: list[list[tuple[int, int]]] = [[] for _ in range(n)]
        for end, (length, token) in self.automaton.iter(symbols):
            matches[end + 1 - length].append((length, token))
        # Matches come by rising end, so the last of each list is the longest.
        tokens: list[int] = []
        starts: list[int] = []
        at, failed = 0, bytearray(n + 1)
        while at < n:
            options = matches[at]
            while options:
                length, token = options.pop()
                if not failed[at + length] and (not tokens or self.compatible(tokens[-1], token)):
                    tokens.append(token)
                    starts.append(at)
                    at += length
                    break
            else:
                failed[at] = 1
                at = starts.pop()
                tokens.pop()
        return tokens

    def _encode_chunk(self, chunk: str) -> bytes:
        if not chunk.isascii():
            # Lower case character by character: no special form of sigma at a word's end.
            chunk = unicodedata.normalize("NFC", chunk).replace("Σ", "σ")
        return np.array([token for word in self.words.findall(chunk.lower()) for token in self.encode_word(word)], np.int32).tobytes()

    def encode(self, text: str) -> bytes:
        """The token ids of a text, as 32-bit integers."""
        out, known = [], self.known
        for part in self.specials.split(text) if self.specials and "<" in text else (text,):
            if part in self.special:
                out.append(np.int32(self.special[part]).tobytes())
            else:
                out += [known[chunk] for chunk in (_BLANKS.split(part) if _SEPARATORS.search(part) else part.split())]
        return b"".join(out)

    def decode(self, ids: np.ndarray) -> str:
        """The text of token ids: the tokens' own texts with a space between them."""
        if not len(ids):
            return ""
        lengths = self.offsets[ids + 1] - self.offsets[ids]
        ends = np.cumsum(lengths)
        places = np.arange(ends[-1]) + np.repeat(self.offsets[ids] - ends + lengths, lengths)
        return self.buffer[places[:-1]].tobytes().decode()


@lru_cache(maxsize=2)
def codec(path: str) -> Codec:
    """The codec of a file, built once per process."""
    return Codec(path)


def encode(docs: DataFrame, tokenizer: str, id_col: str = "doc_id", text_col: str = "text", decoded: bool = True) -> DataFrame:
    """Per document its id, the token ``ids`` of its whole text and, if asked for, the text ``decoded`` from them.

    ``tokenizer`` is the path of a tokenizer file that every executor can read.
    Null and empty texts have no tokens and decode to an empty text; strings of
    special tokens inside a text become those tokens.
    """

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tool = codec(tokenizer)
        for batch in batches:
            for lo in range(0, batch.num_rows, 500):
                part = batch.slice(lo, 500)
                ids = [tool.encode(text or "") for text in part.column(1).to_pylist()]
                offsets = np.concatenate(([0], np.cumsum([len(x) // 4 for x in ids]))).astype(np.int32)
                values = np.frombuffer(b"".join(ids), np.int32)
                columns = {"doc_id": part.column(0), "ids": pa.ListArray.from_arrays(pa.array(offsets), pa.array(values))}
                if decoded:
                    columns["decoded"] = pa.array([tool.decode(values[i:j]) for i, j in zip(offsets[:-1], offsets[1:], strict=True)], pa.string())
                yield pa.RecordBatch.from_pydict(columns)

    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    return rows.mapInArrow(encoded, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, ids array<int>" + ", decoded string" * decoded)


def tokenizer_file(name: str = "word_bpe_49k.json", folder: str | None = None) -> str:
    """The path of a tokenizer file in ``folder``, by default the folder that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)
