"""Words and lines of many texts at once, as numpy arrays over their UTF-8 bytes.

Texts arrive as Arrow columns. All functions work on slices of about a
megabyte, so memory stays bounded whatever the batch holds; one text is never
cut, however long. Null texts count as empty.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 20

_rng = np.random.default_rng(20240229)
_CODES = _rng.integers(0, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 2**64)
MIX = np.uint64(0xC2B2AE3D27D4EB4F)

#: The ASCII blanks that separate words: space and 0x09 to 0x0D.
BLANK = np.zeros(256, bool)
BLANK[[0x20, *range(0x09, 0x0E)]] = True
NEWLINE = np.zeros(256, bool)
NEWLINE[0x0A] = True
#: Bytes that begin a code point.
LEADING = (np.arange(256) & 0xC0) != 0x80

_LOWER = np.arange(256)
_LOWER[0x41:0x5B] += 32
_LOWER_CODES = _CODES[_LOWER]

_powers = np.ones(1, np.uint64), np.ones(1, np.uint64)


def _powers_up_to(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse modulo 2**64, at least n of each."""
    global _powers
    if len(_powers[0]) < n:
        size = max(n, SLICE_BYTES + 1)
        out = []
        for base in (_BASE, _BASE_INVERSE):
            factors = np.full(size, base, np.uint64)
            factors[0] = 1
            out.append(np.multiply.accumulate(factors))
        if size > 8 * SLICE_BYTES:
            return out[0], out[1]
        _powers = out[0], out[1]
    return _powers


def mixed(h: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit hashes over all bits."""
    h = h ^ (h >> np.uint64(32))
    h = h * MIX
    return h ^ (h >> np.uint64(29))


def buffers(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a string column and the offset at which each text begins (one more at the end)."""
    if column.null_count:
        column = column.fill_null("")
    column = column.cast(pa.large_string())
    _, offsets, data = column.buffers()
    at = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1] if len(column) else np.zeros(1, np.int64)
    return (np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)), at


def slices(offsets: np.ndarray, size: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """Ranges of rows whose texts hold about ``size`` bytes together, one row at least."""
    lo, n = 0, len(offsets) - 1
    while lo < n:
        hi = max(lo + 1, int(np.searchsorted(offsets, offsets[lo] + size, "right")) - 1)
        yield lo, min(hi, n)
        lo = min(hi, n)


@dataclass
class Pieces:
    """Words or lines of a slice: hash, first byte and end of each, and the first piece of each text."""

    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray


def pieces(data: np.ndarray, offsets: np.ndarray, delimiter: np.ndarray = BLANK, lower: bool = False) -> Pieces:
    """Cut texts at delimiter bytes and hash what lies between (``lower``: A-Z count as a-z).

    ``data`` holds the texts back to back and ``offsets`` begins with 0. Equal
    pieces have equal 64-bit hashes; empty pieces are left out.
    """
    n = len(data)
    if not n:
        none = np.zeros(0, np.int64)
        return Pieces(np.zeros(0, np.uint64), none, none, np.zeros(len(offsets), np.int64))
    inside = ~delimiter[data]
    cut = np.zeros(n + 1, bool)
    cut[offsets] = True
    begins = inside.copy()
    begins[1:] &= ~inside[:-1] | cut[1:n]
    finishes = inside.copy()
    finishes[:-1] &= ~inside[1:] | cut[1:n]
    starts, ends = np.flatnonzero(begins), np.flatnonzero(finishes) + 1
    up, down = _powers_up_to(n + 1)
    total = np.zeros(n + 1, np.uint64)
    np.cumsum((_LOWER_CODES if lower else _CODES)[data] * up[:n], out=total[1:])
    return Pieces(mixed((total[ends] - total[starts]) * down[starts]), starts, ends, np.searchsorted(starts, offsets))


def runs(hashes: np.ndarray, n: int) -> np.ndarray:
    """Hash of every run of n consecutive pieces (len(hashes) - n + 1 of them), order included."""
    out, have, done = None, hashes, 0
    width, left = 1, n
    while left:
        if left & 1:
            part = have[done : len(have)] if done else have
            if out is None:
                out = part
            else:
                size = min(len(out), len(part))
                out = mixed(out[:size] * np.uint64(_BASE) + part[:size])
            done += width
        left >>= 1
        if left:
            have = mixed(have[:-width] * np.uint64(_BASE) + have[width:]) if len(have) > width else have[:0]
            width *= 2
    return out[: max(0, len(hashes) - n + 1)]


class Prefixes:
    """Names for any stretch of a byte array, from hashes of its prefixes."""

    def __init__(self, data: np.ndarray):
        up, self._down = _powers_up_to(len(data) + 1)
        self._total = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(_CODES[data] * up[: len(data)], out=self._total[1:])

    def __len__(self) -> int:
        return len(self._total) - 1

    def names(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """The hash of each stretch from its start to its end; equal stretches have equal names."""
        return mixed((self._total[ends] - self._total[starts]) * self._down[starts])
