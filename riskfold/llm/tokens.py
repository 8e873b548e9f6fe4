"""Words, shingles and MinHash values of whole Arrow text columns, in numpy.

The helpers work on one slice of rows at a time inside Spark tasks.  A slice
holds a few megabytes of text (or one longer text), so memory does not depend
on how many rows a partition has; it is about 60 bytes per byte of the slice.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa

SLICE_BYTES = 2 << 20
_BASE = 0x9E3779B97F4A7C15 | 1
_MASK = (1 << 64) - 1


def _byte_table(keep, fold) -> np.ndarray:
    """Maps a byte to 0 (between words) or to 1 + its folded value."""
    return np.array([1 + fold(b) if keep(b) else 0 for b in range(256)], dtype=np.uint16)


def _lower(b: int) -> int:
    return b + 32 if 65 <= b <= 90 else b


# Letters, digits and everything beyond ASCII make words; A-Z are lower-cased.
WORDS = _byte_table(lambda b: b >= 128 or chr(b).isalnum(), _lower)
# Everything but the ASCII blanks makes words; case is kept.
NON_BLANK = _byte_table(lambda b: b != 32 and not 9 <= b <= 13, lambda b: b)


def slices(batches: Iterable[pa.RecordBatch], column: str, limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The rows of ``batches`` in slices of at most ``limit`` text bytes (at least one row each)."""
    for batch in batches:
        ends = _offsets(batch.column(column))[1:]
        row = 0
        while row < len(ends):
            start = ends[row - 1] if row else 0
            stop = max(row + 1, int(np.searchsorted(ends, start + limit, "right")))
            yield batch.slice(row, stop - row)
            row = stop


def _offsets(column: pa.Array) -> np.ndarray:
    """Byte offsets of the texts from the first one's start; a null has no bytes."""
    kind = np.int64 if pa.types.is_large_string(column.type) else np.int32
    if not len(column):
        return np.zeros(1, np.int64)
    raw = np.frombuffer(column.buffers()[1], dtype=kind)[column.offset : column.offset + len(column) + 1]
    return raw.astype(np.int64) - int(raw[0])


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """(bytes, offsets) of a text column; a null counts as an empty text."""
    if column.null_count:
        column = column.fill_null("")
    offsets = _offsets(column)
    if not offsets[-1]:
        return np.zeros(0, np.uint8), offsets
    kind = np.int64 if pa.types.is_large_string(column.type) else np.int32
    first = int(np.frombuffer(column.buffers()[1], dtype=kind)[column.offset])
    return np.frombuffer(column.buffers()[2], dtype=np.uint8)[first : first + int(offsets[-1])], offsets


def mix(h: np.ndarray) -> np.ndarray:
    """Spreads the bits of 64-bit hashes (a bijection)."""
    h = h ^ (h >> np.uint64(30))
    h *= np.uint64(0xBF58476D1CE4E5B9)
    h ^= h >> np.uint64(27)
    h *= np.uint64(0x94D049BB133111EB)
    h ^= h >> np.uint64(31)
    return h


@lru_cache(maxsize=4)
def _powers(base: int, size: int) -> np.ndarray:
    out = np.full(size, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


def _power(base: int, size: int) -> np.ndarray:
    return _powers(base, 1 << max(16, (size - 1).bit_length()))[:size]


@dataclass
class Words:
    """The words of a slice: hashes, byte spans, and where each text's words begin."""

    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray  # word offsets, one more than there are texts

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)


def spans(inside: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Byte spans of the runs in ``inside``; a run never crosses two texts."""
    if not len(inside):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    before, after = np.empty_like(inside), np.empty_like(inside)
    before[1:], after[:-1] = inside[:-1], inside[1:]
    edges = offsets[(offsets > 0) & (offsets < len(inside))]
    before[0] = after[-1] = False
    before[edges] = after[edges - 1] = False
    return np.flatnonzero(inside & ~before), np.flatnonzero(inside & ~after) + 1


def span_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """One hash for each span of ``values`` (1 or more each), the same wherever it stands.

    Polynomials from prefix sums modulo 2**64, moved to a common exponent.
    """
    if not len(starts):
        return np.zeros(0, np.uint64)
    total = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * _power(_BASE, len(values)), out=total[1:])
    return mix((total[ends] - total[starts]) * _power(pow(_BASE, -1, 1 << 64), len(values) + 1)[starts])


def words(column: pa.Array, table: np.ndarray = WORDS) -> Words:
    data, offsets = text_bytes(column)
    folded = table[data]
    starts, ends = spans(folded > 0, offsets)
    return Words(span_hashes(folded, starts, ends), starts, ends, np.searchsorted(starts, offsets))


def word_hashes(text: str) -> np.ndarray:
    return words(pa.array([text])).hashes


def phrase_places(found: Words, phrase: np.ndarray) -> np.ndarray:
    """Indexes of the words at which ``phrase`` begins and stands whole within one text."""
    at = np.flatnonzero(found.hashes == phrase[0])
    stop = found.first[1:][np.searchsorted(found.first, at, "right") - 1]
    at = at[at + len(phrase) <= stop]
    for k in range(1, len(phrase)):
        at = at[found.hashes[at + k] == phrase[k]]
    return at


def ngrams(hashes: np.ndarray, first: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(hash, index of its first word, offsets per text) of every run of ``n`` words inside a text."""
    counts = np.maximum(np.diff(first) - n + 1, 0)
    offsets = np.concatenate([[0], np.cumsum(counts)])
    if not offsets[-1]:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64), offsets
    at = np.arange(offsets[-1]) + np.repeat(first[:-1] - offsets[:-1], counts)
    joined = np.zeros(len(hashes) - n + 1, np.uint64)
    for k in range(n):
        joined = joined * np.uint64(0xD6E8FEB86659FD93) + hashes[k : len(hashes) - n + 1 + k]
    return mix(joined)[at], at, offsets


def sets(values: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct values of each text, with new offsets."""
    owner = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    order = np.lexsort((values, owner))
    values, owner = values[order], owner[order]
    keep = np.ones(len(values), bool)
    keep[1:] = (values[1:] != values[:-1]) | (owner[1:] != owner[:-1])
    return values[keep], np.searchsorted(owner[keep], np.arange(len(offsets)))


def permutations(count: int, seed: int = 1) -> tuple[np.ndarray, np.ndarray]:
    """Masks and odd factors of ``count`` 32-bit hash permutations; a smaller count gives the first of them."""
    drawn = np.random.default_rng(seed).integers(0, 1 << 32, (count, 2), np.uint64).astype(np.uint32)
    return drawn[:, 0], drawn[:, 1] | np.uint32(1)


def permuted(values: np.ndarray, mask: np.uint32, factor: np.uint32) -> np.ndarray:
    out = (values ^ mask) * factor
    out ^= out >> np.uint32(15)
    return out * np.uint32(0x2C1B3C6D)


def minhashes(values: np.ndarray, offsets: np.ndarray, count: int) -> np.ndarray:
    """A (texts, count) matrix of MinHash values; texts without values get the largest value."""
    out = np.full((len(offsets) - 1, count), 0xFFFFFFFF, np.uint32)
    filled = np.diff(offsets) > 0
    if filled.any():
        small, starts = (values >> np.uint64(32)).astype(np.uint32), offsets[:-1][filled]
        for k, (mask, factor) in enumerate(zip(*permutations(count), strict=True)):
            out[filled, k] = np.minimum.reduceat(permuted(small, mask, factor), starts)
    return out


def fold_rows(rows: np.ndarray) -> np.ndarray:
    """One 64-bit hash for each row of a matrix."""
    out = np.zeros(len(rows), np.uint64)
    for k in range(rows.shape[1]):
        out = mix(out * np.uint64(_BASE) + rows[:, k].astype(np.uint64) + np.uint64(k + 1))
    return out


def binary_column(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Binary values cut from one array at element ``offsets``."""
    values = np.ascontiguousarray(values)
    bounds = (offsets * values.itemsize).astype(np.int32)
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, [None, pa.py_buffer(bounds), pa.py_buffer(values)])


def list_column(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(offsets.astype(np.int32)), pa.array(values))
