"""Vectorised word splitting and hashing over Arrow string columns.

Tasks that compare word windows need a 64-bit hash of every word of every
text.  Doing this per word in Python is far too slow, so the bytes of a batch
are read as one numpy array: word edges come from a table of word bytes, and
word hashes from one running sum over the bytes.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

# Text bytes handled at once; a single longer text is handled on its own.
BLOCK_BYTES = 2 << 20

_RADIX = 0x9E3779B97F4A7C15 | 5          # odd, so it has an inverse modulo 2**64
_INVERSE = pow(_RADIX, -1, 1 << 64)

LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32                        # A-Z to a-z; other bytes stay


def bytes_outside(separators: bytes) -> np.ndarray:
    """Word bytes: all but the given separators."""
    table = np.ones(256, dtype=bool)
    table[list(separators)] = False
    return table


SPACED_WORDS = bytes_outside(b" \t\n\x0b\x0c\r")
# Digits, letters and every byte of a non-ASCII character (after lower-casing).
ALNUM_WORDS = bytes_outside(bytes([*range(0x30), *range(0x3A, 0x61), *range(0x7B, 0x80)]))


@dataclass
class Words:
    """The words of a run of texts, in order."""

    data: np.ndarray      # lower-cased bytes of all texts
    starts: np.ndarray    # first byte of each word
    ends: np.ndarray      # byte after each word
    hashes: np.ndarray    # uint64 per word
    first: np.ndarray     # index of each text's first word; one entry more than texts
    offsets: np.ndarray   # first byte of each text; one entry more than texts

    def text(self, word: int, count: int) -> tuple[bytes, ...]:
        """The given consecutive words as byte strings."""
        return tuple(self.data[s:e].tobytes()
                     for s, e in zip(self.starts[word:word + count], self.ends[word:word + count]))


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over all bits (a bijection)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_RADIX))


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, dtype=np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


def _split(data: np.ndarray, bounds: np.ndarray, word_bytes: np.ndarray, up: np.ndarray, down: np.ndarray) -> Words:
    """``bounds``: first byte of each text and the end of the last; ``up`` and
    ``down``: powers of the radix and of its inverse."""
    data = LOWER[data]
    inside = np.zeros(len(data) + 2, dtype=bool)
    inside[1:-1] = word_bytes[data]
    # A word starts where a word byte follows a separator or begins a text.
    begins, ends = inside[1:-1] & ~inside[:-2], inside[1:-1] & ~inside[2:]
    edges = bounds[:-1][bounds[:-1] < bounds[1:]]
    begins[edges] = inside[1:-1][edges]
    lasts = bounds[1:][bounds[:-1] < bounds[1:]] - 1
    ends[lasts] = inside[1:-1][lasts]
    starts, stops = np.flatnonzero(begins), np.flatnonzero(ends) + 1
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(_BYTE_VALUES[data] * up[:len(data)], out=sums[1:])
    hashes = mix((sums[stops] - sums[starts]) * down[starts] + (stops - starts).astype(np.uint64))
    return Words(data, starts, stops, hashes, np.searchsorted(starts, bounds), bounds)


def split_words(texts: pa.Array | pa.ChunkedArray, word_bytes: np.ndarray) -> Iterator[tuple[int, Words]]:
    """Yield (index of the first text, words) for runs of whole texts of
    about ``BLOCK_BYTES``.  A null text has no words.  Memory is about 40
    bytes per text byte of a run, so a very long text costs that by itself."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    if not len(texts):
        return
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, dtype=np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(data, dtype=np.uint8) if data else np.zeros(0, dtype=np.uint8)
    size = max(min(BLOCK_BYTES, int(offsets[-1] - offsets[0])), int(np.diff(offsets).max()))
    up, down = _powers(_RADIX, size), _powers(_INVERSE, size)
    at = 0
    while at < len(texts):
        to = max(at + 1, int(np.searchsorted(offsets, offsets[at] + BLOCK_BYTES, side="right")) - 1)
        to = min(to, len(texts))
        yield at, _split(data[offsets[at]:offsets[to]], offsets[at:to + 1] - offsets[at], word_bytes, up, down)
        at = to


def window_hashes(hashes: np.ndarray, length: int) -> np.ndarray:
    """Hash of every run of ``length`` consecutive words, whatever text the
    words are from; callers drop runs that cross texts."""
    n = len(hashes) - length + 1
    if n <= 0:
        return np.zeros(0, dtype=np.uint64)
    out = np.zeros(n, dtype=np.uint64)
    for k in range(length):
        out = out * np.uint64(_RADIX) + hashes[k:k + n]
    return mix(out)
