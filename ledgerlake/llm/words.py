"""Words and word sequences of whole Arrow columns of text, as 64-bit hashes.

A word is a run of letters and digits (every character outside ASCII counts as a
letter), with A-Z in lower case. All words of a column are found and hashed at
once from its UTF-8 bytes, without a Python object for each.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# What a byte of a text counts as: 0 outside words, else the byte, A-Z in lower case.
LETTERS = np.array([b + 32 if 65 <= b <= 90 else b if b >= 128 or chr(b).isalnum() else 0 for b in range(256)], np.uint8)
# Texts are worked on in slices of about this many bytes, so memory does not follow the batch size.
SLICE_BYTES = 1 << 20
BASE = 0x9E3779B97F4A7C15
STEP = np.uint64(0xC2B2AE3D27D4EB4F)


def slices(texts: pa.Array, size: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """Row ranges of about ``size`` bytes of text each; a longer text has its own."""
    sizes = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False))
    low = 0
    while low < len(texts):
        before = sizes[low - 1] if low else 0
        high = max(low + 1, int(np.searchsorted(sizes, before + size, "right")))
        yield low, high
        low = high


@lru_cache(maxsize=1)
def _powers(length: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of BASE and of its inverse, modulo 2**64."""
    return tuple(np.multiply.accumulate(np.r_[np.uint64(1), np.full(length, x, np.uint64)])
                 for x in (BASE, pow(BASE, -1, 1 << 64)))


def mixed(hashes: np.ndarray) -> np.ndarray:
    hashes = (hashes ^ (hashes >> np.uint64(32))) * STEP
    return hashes ^ (hashes >> np.uint64(29))


class Words:
    """The words of a column: ``first[i]:first[i + 1]`` are those of text i.

    ``letters`` may name another table of what each byte counts as."""

    def __init__(self, texts: pa.Array, prefix: int = 0, letters: np.ndarray = LETTERS):
        texts = pc.fill_null(texts, "").cast(pa.large_string())
        offsets = np.frombuffer(texts.buffers()[1], np.int64, len(texts) + 1, 8 * texts.offset) if len(texts) else np.zeros(1, np.int64)
        data = texts.buffers()[2] if len(texts) else None
        self.letters = letters[np.frombuffer(data or b"", np.uint8)[offsets[0]:offsets[-1]]]
        offsets = offsets - offsets[0]
        inside = np.zeros(len(self.letters) + 2, bool)
        inside[1:-1] = self.letters != 0
        new_text = np.zeros(len(self.letters) + 1, bool)
        new_text[offsets] = True
        self.starts = np.flatnonzero(inside[1:] & (new_text | ~inside[:-1]))
        self.ends = np.flatnonzero(inside[:-1] & (new_text | ~inside[1:]))
        self.first = np.searchsorted(self.starts, offsets)
        self.hashes = np.empty(len(self.starts), np.uint64)
        self.prefixes = np.empty(len(self.starts), np.uint64) if prefix else None
        cuts = np.unique(np.r_[np.searchsorted(self.starts, np.arange(0, len(self.letters) + 1, SLICE_BYTES)), len(self.starts)])
        for low, high in zip(cuts[:-1], cuts[1:]):
            self._hash(low, high, prefix)

    def _hash(self, low: int, high: int, prefix: int) -> None:
        base = self.starts[low]
        starts, ends = self.starts[low:high] - base, self.ends[low:high] - base
        power, inverse = _powers(1 << int(max(SLICE_BYTES, ends[-1]) + 1).bit_length())
        sums = np.zeros(ends[-1] + 1, np.uint64)
        np.cumsum(self.letters[base:base + ends[-1]] * power[:ends[-1]], out=sums[1:])
        self.hashes[low:high] = mixed((sums[ends] - sums[starts]) * inverse[starts])
        if prefix:
            self.prefixes[low:high] = mixed((sums[np.minimum(ends, starts + prefix)] - sums[starts]) * inverse[starts])

    def grams(self, size: int, shorter: Iterable[int] = ()) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Hashes of all runs of ``size`` words, the word that each starts with, and
        how many words it has: a shorter text is one run of all its words. Runs of
        the ``shorter`` sizes come after them, hashed as texts of so many words are."""
        counts = np.diff(self.first)
        left = np.repeat(self.first[1:], counts) - np.arange(len(self.hashes))
        whole = np.repeat((counts < size), counts) & (left == np.repeat(counts, counts))
        at = np.flatnonzero((left >= size) | whole)
        length = np.minimum(left[at], size)
        for count in shorter:
            more = np.flatnonzero(left >= count)
            at, length = np.r_[at, more], np.r_[length, np.full(len(more), count)]
        total = np.zeros(len(at), np.uint64)
        padded = np.r_[self.hashes, np.zeros(size, np.uint64)]
        for k in range(size):
            part = padded[at + k]
            part[length <= k] = 0
            total = total * STEP + part
        return mixed(total), at, length

    def text(self, word: int, count: int) -> str:
        """``count`` words from this one on, joined by single spaces."""
        run = bytes(self.letters[self.starts[word]:self.ends[word + count - 1]])
        return b" ".join(filter(None, run.split(b"\0"))).decode("utf-8", "replace")

    def row_of(self, words: np.ndarray) -> np.ndarray:
        """The texts that these words stand in."""
        return np.searchsorted(self.first, words, "right") - 1


class HashFilter:
    """A bitmap of fixed size that passes all hashes that were put in and few others."""

    BITS = 24

    def __init__(self, bits: np.ndarray | None = None):
        self.bits = np.zeros(1 << (self.BITS - 3), np.uint8) if bits is None else bits

    @classmethod
    def of(cls, hashes: np.ndarray) -> HashFilter:
        new = cls()
        slots = hashes >> np.uint64(64 - cls.BITS)
        np.bitwise_or.at(new.bits, slots >> np.uint64(3), np.uint8(1) << (slots & np.uint64(7)).astype(np.uint8))
        return new

    def passes(self, hashes: np.ndarray) -> np.ndarray:
        slots = hashes >> np.uint64(64 - self.BITS)
        return (self.bits[slots >> np.uint64(3)] >> (slots & np.uint64(7)).astype(np.uint8) & 1).astype(bool)
