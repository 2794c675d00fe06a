"""Words and word shingles of many texts at once, as 64-bit hashes in numpy.

A word is a run of bytes outside `[\\x20\\x09-\\x0D]`. All texts of a batch are
hashed in a few passes over their UTF-8 bytes, without a Python object a word.
"""

from __future__ import annotations

import dataclasses

import numpy as np
import pyarrow as pa

_RNG = np.random.Generator(np.random.PCG64(20240229))
BYTE_VALUES = _RNG.integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
BASE = np.uint64(0x9E3779B97F4A7C15)
BASE_INVERSE = np.uint64(pow(int(BASE), -1, 2**64))

SPACE = np.zeros(256, dtype=bool)
SPACE[[0x20, *range(0x09, 0x0E)]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A"):ord("Z") + 1] += 32


def mixed(x: np.ndarray) -> np.ndarray:
    """A 64-bit finaliser: every input bit reaches every output bit."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def raw_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of all texts back to back, and the n + 1 offsets between them."""
    if len(texts) == 0:
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = texts.buffers()
    ends = np.frombuffer(offsets, np.int32)[texts.offset:texts.offset + len(texts) + 1].astype(np.int64)
    whole = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return whole[ends[0]:ends[-1]], ends - ends[0]


class SpanHash:
    """Hashes of any byte spans of `data`, equal for equal bytes."""

    def __init__(self, data: np.ndarray):
        powers = np.full(len(data) + 1, BASE, np.uint64)
        powers[0] = 1
        np.cumprod(powers, out=powers)
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(BYTE_VALUES[data] * powers[:-1], out=self.sums[1:])
        powers.fill(BASE_INVERSE)
        powers[0] = 1
        self.back = np.cumprod(powers, out=powers)

    def of(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mixed((self.sums[end] - self.sums[start]) * self.back[start])


@dataclasses.dataclass
class Words:
    """Words of a batch in order; `first[i]:first[i + 1]` are those of text i."""

    start: np.ndarray
    end: np.ndarray
    first: np.ndarray
    key: np.ndarray


def find_words(data: np.ndarray, offsets: np.ndarray, hashes: SpanHash | None = None) -> Words:
    space = SPACE[data]
    before = np.ones(len(data) + 1, bool)
    before[1:] = space
    before[offsets] = True
    start = np.flatnonzero(~space & before[:-1])
    after = np.ones(len(data) + 1, bool)
    after[:-1] = space
    after[offsets] = True
    end = np.flatnonzero(~space & after[1:]) + 1
    key = (hashes or SpanHash(data)).of(start, end)
    return Words(start, end, np.searchsorted(start, offsets), key)


def shingles(texts: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct hashes of `size` consecutive words (A-Z lower-cased) by text.

    Returns the hashes, sorted within each text, and n + 1 offsets. A text of
    fewer words has one shingle of all its words; a text without words none.
    """
    data, offsets = raw_bytes(texts)
    words = find_words(LOWER[data], offsets)
    counts = np.diff(words.first)
    owner = np.repeat(np.arange(len(counts)), counts)
    key = np.zeros(len(words.key), np.uint64)
    left = words.first[1:][owner] - np.arange(len(owner))  # words from here to the text's end
    for i in range(size):
        part = np.zeros(len(key), np.uint64)
        part[:len(key) - i] = words.key[i:] if i else words.key
        part[left <= i] = 0
        key = key * BASE + part
    kept = (left >= size) | ((counts[owner] < size) & (left == counts[owner]))
    key, owner = mixed(key[kept]), owner[kept]
    order = np.lexsort((key, owner))
    key, owner = key[order], owner[order]
    new = np.ones(len(key), bool)
    new[1:] = (key[1:] != key[:-1]) | (owner[1:] != owner[:-1])
    key, owner = key[new], owner[new]
    return key, np.searchsorted(owner, np.arange(len(counts) + 1))
