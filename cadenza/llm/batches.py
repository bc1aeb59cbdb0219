"""Array work on the texts of an Arrow batch: bytes, words and word n-grams of many documents at once.

A batch of texts is one byte buffer with document offsets, so NumPy handles
all documents of a slice in a few passes instead of looping over characters.
Slices are cut at document borders after about ``SLICE_BYTES``, which bounds
the memory of the temporary arrays whatever the batch holds; a single longer
document is a slice of its own.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 20

# White space that separates words: blank and the control characters tab to carriage return.
_SPACE = np.zeros(256, dtype=bool)
_SPACE[[32, 9, 10, 11, 12, 13]] = True

# Odd 64-bit multipliers of the hash functions.
_BASE = np.uint64(0x9E3779B97F4A7C15)
_MIX = np.uint64(0xBF58476D1CE4E5B9)
_GRAM = np.random.default_rng(20240607).integers(1, 2**63, size=64, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


class Texts(NamedTuple):
    """Documents ``first`` .. ``first + len(offsets) - 2`` of a batch as one byte array."""

    first: int
    data: np.ndarray
    offsets: np.ndarray


def slices(texts: pa.Array, limit: int = SLICE_BYTES) -> Iterator[Texts]:
    """The texts of an Arrow string array as byte slices; null is empty."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    if not len(texts):
        return
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data, dtype=np.uint8) if data is not None and data.size else np.zeros(0, dtype=np.uint8)
    at = 0
    while at < len(texts):
        to = max(at + 1, int(np.searchsorted(offsets, offsets[at] + limit, side="right")) - 1)
        yield Texts(at, data[offsets[at] : offsets[to]], offsets[at : to + 1] - offsets[at])
        at = to


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values, so that close inputs give unrelated outputs."""
    x = (x ^ (x >> np.uint64(30))) * _MIX
    x = (x ^ (x >> np.uint64(27))) * _BASE
    return x ^ (x >> np.uint64(31))


class Words(NamedTuple):
    """Words of a slice in text order: document number in the slice, first byte, end byte."""

    doc: np.ndarray
    start: np.ndarray
    end: np.ndarray


def words(t: Texts, separators: np.ndarray = _SPACE) -> Words:
    """Maximal runs of bytes that are not separators; no word crosses a document border."""
    n = len(t.data)
    if not n:
        none = np.zeros(0, dtype=np.int64)
        return Words(none, none, none)
    inside = ~separators[t.data]
    before, after = np.empty(n, dtype=bool), np.empty(n, dtype=bool)
    before[0], before[1:] = True, ~inside[:-1]
    after[-1], after[:-1] = True, ~inside[1:]
    full = t.offsets[:-1][t.offsets[1:] > t.offsets[:-1]]
    before[full] = True
    after[full[1:] - 1] = True
    start = np.flatnonzero(inside & before)
    return Words(np.searchsorted(t.offsets, start, side="right") - 1, start, np.flatnonzero(inside & after) + 1)


_powers: list[np.ndarray] = [np.ones(1, dtype=np.uint64), np.ones(1, dtype=np.uint64)]
_BASE_INVERSE = np.uint64(pow(int(_BASE), -1, 2**64))


def _power_tables(n: int) -> list[np.ndarray]:
    if len(_powers[0]) < n:
        size = max(n, SLICE_BYTES + 1)
        for k, base in enumerate((_BASE, _BASE_INVERSE)):
            steps = np.full(size, base, dtype=np.uint64)
            steps[0] = 1
            _powers[k] = np.cumprod(steps)
    return _powers


def range_hashes(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """A 64-bit hash of the bytes of each range, equal for equal bytes wherever they stand."""
    up, down = _power_tables(len(data) + 1)
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(mix(np.arange(1, 257, dtype=np.uint64))[data] * up[: len(data)], out=sums[1:])
    return mix((sums[end] - sums[start]) * down[start] + (end - start).astype(np.uint64))


def gram_hashes(t: Texts, w: Words, n: int) -> tuple[np.ndarray, np.ndarray]:
    """(document number, 64-bit hash) of every run of ``n`` words, in text order.

    A document of fewer words, but not none, has one run: all its words.
    """
    h = range_hashes(t.data, w.start, w.end)
    count = np.bincount(w.doc, minlength=len(t.offsets) - 1)
    first = np.cumsum(count) - count
    short = np.flatnonzero((count > 0) & (count < n))
    docs, grams = [], []
    if len(h) >= n:
        total = np.zeros(len(h) - n + 1, dtype=np.uint64)
        for k in range(n):
            total += h[k : len(h) - n + 1 + k] * _GRAM[k]
        whole = w.doc[: len(total)] == w.doc[n - 1 :]
        docs.append(w.doc[: len(total)][whole])
        grams.append(total[whole])
    if len(short):
        docs.append(short)
        grams.append(np.array([(h[first[d] : first[d] + count[d]] * _GRAM[: count[d]]).sum() for d in short], dtype=np.uint64))
    if not docs:
        return np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.uint64)
    doc, gram = np.concatenate(docs), np.concatenate(grams)
    if len(docs) == 2:
        order = np.argsort(doc, kind="stable")
        doc, gram = doc[order], gram[order]
    return doc, mix(gram)
