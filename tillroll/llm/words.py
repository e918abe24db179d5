"""Words of whole texts as numpy arrays, a batch of documents at a time.

A word is a longest run of bytes other than the six ASCII white-space
characters (space, tab, line feed, vertical tab, form feed, carriage return).
Word and window identities are 64-bit polynomial hashes taken from prefix sums,
so that the hash of any stretch of words costs one subtraction. Two independent
hashes together identify a window where an error must be out of the question.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

# Documents are taken in blocks of about this many bytes, to bound memory; a longer document is a block alone.
BLOCK_BYTES = 2_000_000

_SPACE = np.zeros(256, bool)
_SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True
_BASES = (0x9E3779B97F4A7C15, 0xD6E8FEB86659FD93)
_BYTE_CODES = np.random.Generator(np.random.PCG64(7)).integers(1, 2**63, 256, dtype=np.uint64)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (a bijection)."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


class _Powers:
    """Powers of a base and of its inverse modulo 2^64, kept for the longest stretch seen."""

    def __init__(self, base: int):
        self.base, self.inverse, self.up, self.down = base, pow(base, -1, 2**64), _powers(base, 0), _powers(base, 0)

    def get(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) < n:
            self.up, self.down = _powers(self.base, n), _powers(self.inverse, n)
        return self.up[:n], self.down[:n]


_POWERS = tuple(_Powers(b) for b in _BASES)


def stretch_hashes(codes: np.ndarray, starts: np.ndarray, ends: np.ndarray, which: int = 0) -> np.ndarray:
    """Hash of ``codes[start:end]`` for each stretch; equal stretches have equal hashes."""
    up, down = _POWERS[which].get(len(codes) + 1)
    sums = np.zeros(len(codes) + 1, np.uint64)
    np.cumsum(codes * up[: len(codes)], out=sums[1:])
    lengths = (ends - starts).astype(np.uint64)
    return mix((sums[ends] - sums[starts]) * down[starts] + lengths)


@dataclass
class Block:
    """Words of a few consecutive documents: ``codes`` holds one hash per word."""

    first: int  # index of the first document in the batch
    data: np.ndarray  # the documents' bytes
    offsets: np.ndarray  # where each document begins in data, and the end
    starts: np.ndarray  # of each word in data
    ends: np.ndarray
    codes: np.ndarray
    doc: np.ndarray  # index of each word's document in the block
    bounds: np.ndarray  # words bounds[i]:bounds[i + 1] belong to document i of the block

    @property
    def n_docs(self) -> int:
        return len(self.bounds) - 1

    def windows(self, size: int) -> np.ndarray:
        """First words of all windows of ``size`` words that lie in one document."""
        at = np.arange(max(0, len(self.codes) - size + 1))
        return at[self.doc[at] == self.doc[at + size - 1]] if len(at) else at


def blocks(texts: pa.Array | pa.ChunkedArray) -> Iterator[Block]:
    """The words of a column of texts, in blocks of whole documents; a null text has no words."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    if not len(texts):
        return
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    raw = np.frombuffer(texts.buffers()[2], np.uint8) if texts.buffers()[2] else np.zeros(0, np.uint8)
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + BLOCK_BYTES, "right")) - 1)
        last = min(last, len(texts))
        yield _block(first, raw[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first])
        first = last


def _block(first: int, data: np.ndarray, offsets: np.ndarray) -> Block:
    inside = ~_SPACE[data]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    edges = offsets[:-1][offsets[:-1] < len(data)]
    begins[edges] = inside[edges]  # a text's first byte begins a word even if the text before ended with one
    finish = np.zeros(len(data) + 1, bool)
    finish[1:] = inside
    finish[1:-1] &= ~inside[1:] | begins[1:]
    starts, ends = np.flatnonzero(begins), np.flatnonzero(finish)
    codes = stretch_hashes(_BYTE_CODES[data], starts, ends)
    bounds = np.searchsorted(starts, offsets)
    doc = np.repeat(np.arange(len(offsets) - 1), np.diff(bounds))
    return Block(first, data, offsets, starts, ends, codes, doc, bounds)


def repeated(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Whether each key occurs more than once, and whether it has occurred before."""
    order = np.argsort(keys, kind="stable")
    same = np.zeros(len(keys) + 1, bool)
    same[1:-1] = keys[order][1:] == keys[order][:-1]
    again, before = np.zeros(len(keys), bool), np.zeros(len(keys), bool)
    again[order], before[order] = same[1:] | same[:-1], same[:-1]
    return again, before


def in_document(hashes: np.ndarray, doc: np.ndarray) -> np.ndarray:
    """Keys that are equal only within one document."""
    return mix(hashes ^ mix(doc.astype(np.uint64) + np.uint64(1)))


def covered(starts: np.ndarray, size: int, n: int) -> np.ndarray:
    """Which of ``n`` words lie in one of the windows of ``size`` words."""
    edge = np.bincount(starts, minlength=n + 1) - np.bincount(starts + size, minlength=n + 1)[: n + 1]
    return np.cumsum(edge[:n]) > 0
