"""Vectorised hashes of words and shingles over Arrow text columns."""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_SPACE = np.zeros(256, bool)
_SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (the splitmix64 finaliser)."""
    x = x ^ (x >> np.uint64(30))
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


#: A 64-bit value for each byte, upper and lower case apart, 0 left out.
BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * _BASE)


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of all texts on end, and where each starts (one more entry than texts); null is empty."""
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, bounds, data = texts.buffers()
    bounds = np.frombuffer(bounds, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    raw = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return raw[bounds[0]:bounds[-1]], bounds - bounds[0]


#: Bytes of text that are hashed at a time.
PORTION = 1 << 21


def portions(texts: pa.Array, most: int = PORTION) -> Iterator[pa.Array]:
    """The texts in slices of about ``most`` bytes, since a hash needs many times a text's own size."""
    sizes = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False).astype(np.int64))
    at = 0
    while at < len(texts):
        end = max(at + 1, int(np.searchsorted(sizes, (sizes[at - 1] if at else 0) + most, "right")))
        yield texts.slice(at, end - at)
        at = end


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first n powers of the hash base and of its inverse modulo 2**64."""
    up, down = kept_powers() if n <= PORTION + 1 else new_powers(n)
    return up[:n], down[:n]


def new_powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    up, down = np.full(n, _BASE), np.full(n, _INVERSE)
    up[:1] = down[:1] = 1
    return np.multiply.accumulate(up), np.multiply.accumulate(down)


@cache
def kept_powers() -> tuple[np.ndarray, np.ndarray]:
    """As many as a portion of texts needs, computed once in each process."""
    return new_powers(PORTION + 1)


class Prefix:
    """Hashes of any substrings of a byte array after one pass over it."""

    def __init__(self, data: np.ndarray):
        up, self.down = powers(len(data) + 1)
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(BYTE_VALUES[data] * up[:-1], out=self.sums[1:])

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((self.sums[ends] - self.sums[starts]) * self.down[starts])

    def of_all(self, width: int) -> np.ndarray:
        """Hashes of the substrings of this length from every position."""
        return mix((self.sums[width:] - self.sums[:-width]) * self.down[:len(self.sums) - width])


def shingles(texts: pa.Array, words: int) -> Iterator[np.ndarray]:
    """Hashes of the word shingles of each text, in order of the text.

    Words are runs of characters other than space and U+0009 to U+000D, with
    A-Z lower-cased.  A text of fewer words gives its whole sequence as one
    shingle, a text without words none.
    """
    for portion in portions(texts, 1 << 19):
        hashes, at = _shingles(portion, words)
        yield from (hashes[a:b] for a, b in zip(at[:-1], at[1:]))


def _shingles(texts: pa.Array, words: int) -> tuple[np.ndarray, np.ndarray]:
    """All hashes on end, and where each text's start."""
    data, bounds = text_bytes(texts)
    if not len(data):
        return np.zeros(0, np.uint64), np.zeros(len(bounds), np.int64)
    inside = ~_SPACE[data]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    first = bounds[:-1][bounds[:-1] < len(data)]
    begins[first] = inside[first]
    ends = inside.copy()
    ends[:-1] &= ~inside[1:]
    last = bounds[1:][bounds[1:] > 0] - 1
    ends[last] = inside[last]
    starts = np.flatnonzero(begins)
    hashes = Prefix(_LOWER[data]).of(starts, np.flatnonzero(ends) + 1)
    at = np.searchsorted(starts, bounds)
    n = np.diff(at)
    # A shingle's hash adds up its words' hashes, each multiplied by the base once for its place.
    many = max(0, len(hashes) - words + 1)
    value = np.zeros(many, np.uint64)
    for k in range(words):
        value = value * _BASE + hashes[k:k + many]
    made = np.where(n >= words, n - words + 1, (n > 0).astype(np.int64))
    out_at = np.concatenate([[0], np.cumsum(made)])
    keep = np.repeat(at[:-1] - out_at[:-1], made) + np.arange(out_at[-1])
    out = np.zeros(len(keep), np.uint64)
    full = np.repeat(n >= words, made)
    out[full] = value[keep[full]]
    for i in np.flatnonzero((n > 0) & (n < words)):
        own = hashes[at[i]:at[i + 1]]
        out[out_at[i]] = np.sum(own * powers(len(own))[0]) ^ _BASE
    return mix(out), out_at
