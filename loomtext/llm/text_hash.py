"""Hashes of words and byte windows, computed for whole blocks of text at once.

The hash of bytes ``s..e`` is a polynomial in an odd base modulo 2^64.  Prefix
sums over a block give the hash of any range by one subtraction and one
multiplication, so a block costs a few NumPy passes however many ranges are
asked for.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 1 << 20
BLOCK_ROWS = 1000
LONG_WORD = 512  # polynomials modulo 2^64 can clash by construction from about 1,000 bytes on
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every output bit depends on all input bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BYTE = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))
_BYTE_FOLDED = _BYTE.copy()
_BYTE_FOLDED[65:91] = _BYTE[97:123]
_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True

_powers = (np.ones(1, np.uint64), np.ones(1, np.uint64))


def _powers_to(n: int) -> tuple[np.ndarray, np.ndarray]:
    global _powers
    if len(_powers[0]) <= n:
        size = max(n + 1, BLOCK_BYTES + 1)
        both = []
        for base in (_BASE, _INVERSE):
            steps = np.full(size, base, np.uint64)
            steps[0] = 1
            both.append(np.cumprod(steps))
        if size > 16 * BLOCK_BYTES:  # one very long text; keep nothing of that size
            return both[0], both[1]
        _powers = (both[0], both[1])
    return _powers


def text_blocks(texts: pa.Array, max_bytes: int = BLOCK_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Cut a column of texts into blocks of whole texts: (first row, end row, bytes, offsets).

    ``offsets[i]`` is where text ``first + i`` starts in the bytes.  A null
    text is empty.  A text longer than ``max_bytes`` is a block of its own.
    """
    if len(texts) > BLOCK_ROWS:  # what is made of a batch stays small
        for at in range(0, len(texts), BLOCK_ROWS):
            for first, end, data, offsets in text_blocks(texts[at : at + BLOCK_ROWS], max_bytes):
                yield at + first, at + end, data, offsets
        return
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    if not len(texts):
        return
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    raw = texts.buffers()[2]
    data = np.frombuffer(raw, np.uint8) if raw is not None else np.zeros(0, np.uint8)
    first = 0
    while first < len(texts):
        end = int(np.searchsorted(offsets, offsets[first] + max_bytes, "right")) - 1
        end = min(max(end, first + 1), len(texts))
        yield first, end, data[offsets[first] : offsets[end]], offsets[first : end + 1] - offsets[first]
        first = end


class RangeHash:
    """Hashes of byte ranges of one block; ``folded`` treats A-Z as a-z."""

    def __init__(self, data: np.ndarray, folded: bool = False):
        powers, self._inverse = _powers_to(len(data))
        self._sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum((_BYTE_FOLDED if folded else _BYTE)[data] * powers[: len(data)], out=self._sums[1:])

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((self._sums[ends] - self._sums[starts]) * self._inverse[starts])

    def windows(self, size: int) -> np.ndarray:
        """The hash of ``size`` bytes from every position that has as many."""
        n = len(self._sums) - size
        return mix((self._sums[size:] - self._sums[:n]) * self._inverse[:n]) if n > 0 else np.zeros(0, np.uint64)


def window_hashes(items: np.ndarray, size: int) -> np.ndarray:
    """The hash of ``size`` neighbouring 64-bit items from every position that has as many."""
    powers, inverse = _powers_to(len(items))
    sums = np.zeros(len(items) + 1, np.uint64)
    np.cumsum(items * powers[: len(items)], out=sums[1:])
    n = len(sums) - size
    return mix((sums[size:] - sums[:n]) * inverse[:n]) if n > 0 else np.zeros(0, np.uint64)


def word_hashes(data: np.ndarray, offsets: np.ndarray, folded: bool = True) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words and where each text's words start among them; ``folded`` treats A-Z as a-z.

    A word is a run of bytes other than space and \\t \\n \\v \\f \\r.
    """
    if not len(data):
        return np.zeros(0, np.uint64), np.zeros(len(offsets), np.int64)
    inside = ~_SPACE[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    before = np.empty_like(inside)
    before[0] = False
    before[1:] = inside[:-1]
    after = np.empty_like(inside)
    after[-1] = False
    after[:-1] = inside[1:]
    starts = np.flatnonzero(inside & (~before | edge[:-1]))
    ends = np.flatnonzero(inside & (~after | edge[1:])) + 1
    hashes = RangeHash(data, folded).of(starts, ends)
    for i in np.flatnonzero(ends - starts >= LONG_WORD).tolist():
        word = data[starts[i] : ends[i]].tobytes()
        digest = hashlib.blake2b(word.lower() if folded else word, digest_size=8).digest()
        hashes[i] = int.from_bytes(digest, "little")
    return hashes, np.searchsorted(starts, offsets)
