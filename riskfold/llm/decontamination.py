"""Test items inside training documents: containment search by size-partitioned MinHash.

A test item is short and a document may be very long, so their Jaccard similarity
says little.  Items are therefore partitioned by size; for each size class a
document is cut into segments as long as the class's largest item, and any two
neighbouring segments make a window.  An item that occurs in the document lies
within one window of nearly its own size, where its similarity has a known lower
bound; the bound gives the number of MinHash values that reach the wanted recall.
Colliding windows are verified by the exact share of the item's n-grams in them.

Documents are never shuffled.  Items are the query set: they go to the tasks in
blocks of ``BLOCK_ITEMS``, each of which passes over all documents.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StructField, StructType

from riskfold.llm import tokens

BLOCK_ITEMS = 50_000
CLASS_STEP = math.sqrt(2)


@dataclass
class SizeClass:
    """Items of about one size and the sorted MinHash values they are found by."""

    segment: int
    items: np.ndarray
    lowest: np.ndarray  # (values, items), each row sorted
    order: np.ndarray  # which item each value of ``lowest`` belongs to


def bands_for(similarity: float, recall: float) -> int:
    return math.ceil(math.log(1 - recall) / math.log(1 - similarity))


def size_classes(sets: list[np.ndarray], containment: float, recall: float) -> list[SizeClass]:
    sizes = np.array([len(x) for x in sets])
    step = np.ceil(np.log(np.maximum(sizes, 1)) / math.log(CLASS_STEP) - 1e-9).astype(int)
    classes = []
    for k in np.unique(step[sizes > 0]):
        items = np.flatnonzero((step == k) & (sizes > 0))
        segment, least = int(sizes[items].max()), int(sizes[items].min())
        shared = containment * least
        count = bands_for(shared / (2 * segment + least - shared), recall)
        offsets = np.concatenate([[0], np.cumsum(sizes[items])])
        lowest = tokens.minhashes(np.concatenate([sets[i] for i in items]), offsets, count).T
        order = np.argsort(lowest, axis=1)
        classes.append(SizeClass(segment, items, np.take_along_axis(lowest, order, axis=1), items[order]))
    return classes


def _candidates(values: np.ndarray, offsets: np.ndarray, classes: list[SizeClass]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """(window start, window end, item) of colliding windows; positions index ``values``."""
    small = (values >> np.uint64(32)).astype(np.uint32)
    cuts = []
    for c in classes:
        segments = -(-np.diff(offsets) // c.segment)
        first = np.concatenate([[0], np.cumsum(segments)])
        starts = np.repeat(offsets[:-1] - first[:-1] * c.segment, segments) + np.arange(first[-1]) * c.segment
        ends = np.append(starts[1:], len(values))
        last = np.zeros(len(starts), bool)
        last[first[1:][segments > 0] - 1] = True
        cuts.append((starts, np.where(last, ends, np.append(ends[1:], len(values))), last))
    for k, (mask, factor) in enumerate(zip(*tokens.permutations(max(len(c.lowest) for c in classes)), strict=True)):
        hashed = None
        for c, (starts, ends, last) in zip(classes, cuts, strict=True):
            if k >= len(c.lowest):
                continue
            hashed = tokens.permuted(small, mask, factor) if hashed is None else hashed
            low = np.minimum.reduceat(hashed, starts)
            low = np.where(last, low, np.minimum(low, np.append(low[1:], low[-1])))
            left, right = np.searchsorted(c.lowest[k], low), np.searchsorted(c.lowest[k], low, "right")
            hit = np.flatnonzero(right > left)
            count = (right - left)[hit]
            window = np.repeat(hit, count)
            place = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count) + np.repeat(left[hit], count)
            yield starts[window], ends[window], c.order[k][place]


def item_finder(sets: list[np.ndarray], n: int, containment: float, recall: float) -> Callable[[pa.Array], tuple[np.ndarray, ...]]:
    """A function from texts to (row, item, share of the item's n-grams, first word) of each item found."""
    classes = size_classes(sets, containment, recall)

    def find(column: pa.Array) -> tuple[np.ndarray, ...]:
        found = tokens.words(column)
        values, at, offsets = tokens.ngrams(found.hashes, found.first, n)
        best: dict[tuple[int, int], tuple[float, int]] = {}
        if len(values) and classes:
            windows = np.unique(np.concatenate([np.stack(x, axis=1) for x in _candidates(values, offsets, classes)]), axis=0)
            rows = np.searchsorted(offsets, windows[:, 0], "right") - 1
            for row, (start, end, item) in zip(rows.tolist(), windows.tolist(), strict=True):
                inside = np.isin(values[start:end], sets[item])
                share = len(np.unique(values[start:end][inside])) / len(sets[item])
                if share >= containment - 1e-9 and share > best.get((row, item), (0, 0))[0]:
                    best[row, item] = (share, int(at[start + inside.argmax()] - found.first[row]))
        pairs = np.array(list(best), np.int64).reshape(-1, 2)
        return pairs[:, 0], pairs[:, 1], np.array([x[0] for x in best.values()]), np.array([x[1] for x in best.values()], np.int64)

    return find


def _item_blocks(items: DataFrame, id_column: str, text_column: str, n: int) -> Iterator[tuple[list, list[np.ndarray]]]:
    """Ids and n-gram sets of at most about ``BLOCK_ITEMS`` items at a time."""
    items = items.select(F.col(id_column).alias("id"), F.col(text_column).alias("text")).where("text is not null")
    blocks = -(-items.count() // BLOCK_ITEMS)
    for k in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("id", "text"), F.lit(blocks)) == k).collect() if blocks > 1 else items.collect()
        found = tokens.words(pa.array([r.text for r in rows], pa.string()))
        values, _, offsets = tokens.ngrams(found.hashes, found.first, n)
        yield [r.id for r in rows], [np.unique(values[a:b]) for a, b in zip(offsets[:-1], offsets[1:], strict=True)]


def find_test_items(docs: DataFrame, items: DataFrame, id_column: str = "doc_id", text_column: str = "text", item_id_column: str = "item_id", item_text_column: str = "text", n: int = 5, containment: float = 0.8, recall: float = 0.999) -> DataFrame:
    """One row for each document and test item that it holds: both ids, ``containment`` and ``first_word``.

    A document holds an item if a stretch of it has at least ``containment`` of
    the item's distinct runs of ``n`` words.  Null, empty and shorter texts hold
    nothing, and items of fewer than ``n`` words are too common to count.  Every
    repeated row or item is reported; null ids are kept.  No items, no rows.
    """
    names = [id_column, item_id_column if item_id_column != id_column else f"item_{item_id_column}", "containment", "first_word"]
    kinds = [docs.schema[id_column].dataType, items.schema[item_id_column].dataType, DoubleType(), LongType()]
    schema = StructType([StructField(a, b) for a, b in zip(names, kinds, strict=True)])
    result = docs.sparkSession.createDataFrame([], schema)
    item_kind = items.select(item_id_column).limit(0).toArrow().schema.field(0).type

    def search(ids: list, sets: list[np.ndarray]) -> Callable:
        def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            find = item_finder(sets, n, containment, recall)
            for part in tokens.slices(batches, "text"):
                row, item, share, first = find(part.column("text"))
                yield pa.RecordBatch.from_arrays([part.column("id").take(pa.array(row)), pa.array([ids[i] for i in item], item_kind), pa.array(share), pa.array(first)], names=names)

        return run

    texts = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    for ids, sets in _item_blocks(items, item_id_column, item_text_column, n):
        result = result.union(texts.mapInArrow(search(ids, sets), schema))
    return result


def without_test_items(docs: DataFrame, items: DataFrame, text_column: str = "text", item_id_column: str = "item_id", item_text_column: str = "text", n: int = 5, containment: float = 0.8, recall: float = 0.999) -> DataFrame:
    """``docs`` without the rows that hold a test item (see :func:`find_test_items`); other rows are unchanged."""
    def drop(sets: list[np.ndarray]) -> Callable:
        def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            find = item_finder(sets, n, containment, recall)
            for part in tokens.slices(batches, text_column):
                clean = np.ones(part.num_rows, bool)
                clean[find(part.column(text_column))[0]] = False
                yield part.filter(pa.array(clean))

        return run

    for _, sets in _item_blocks(items, item_id_column, item_text_column, n):
        docs = docs.mapInArrow(drop(sets), docs.schema)
    return docs
