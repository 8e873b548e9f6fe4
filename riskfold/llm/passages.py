"""Passages that repeat across documents, wherever they stand in the text.

A paragraph here is any run of ``length`` words, so that a passage is found
inside a longer line as well as in a line of its own.

1. Every paragraph has one MinHash value for each band.  Neighbouring paragraphs
   mostly share it, so a text keeps only about two values for each ``length``
   words and band.  Bands are tuned to the wanted recall at the threshold.
2. Paragraphs that collide are joined through the smallest text of their bucket.
3. For each pair of texts the n-grams are compared exactly: a span is kept if its
   Jaccard similarity to the matching span of the other text reaches the threshold.
4. The smallest text may hold no more than the few words of one value.  Texts that don't
   match it there are paired with all others of the bucket that share one of the lowest
   n-grams around the value, as similar paragraphs always do.  A few bits for what stands
   there rule out most of these pairs, the others are compared exactly too.
5. Overlapping spans of a text are merged; connected components of matching spans
   are classes, of which the first occurrence stays and the others may go.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskfold.llm import tokens
from riskfold.llm.components import connected_components
from riskfold.llm.storage import with_size_check, written

# The n-grams around a place set bits in this many numbers of 64 bits.
BIT_WORDS = 8


def bands_for(threshold: float, recall: float) -> int:
    """The fewest single-value bands that let a pair at the threshold collide with probability ``recall``."""
    return math.ceil(math.log(1 - recall) / math.log(1 - threshold) - 1e-9)


def lowest_in_windows(keys: np.ndarray, width: int) -> np.ndarray:
    """The smallest key of each window of ``width`` neighbours."""
    padded = np.full(-(-len(keys) // width) * width + width, np.iinfo(np.uint64).max, np.uint64)
    padded[: len(keys)] = keys
    blocks = padded.reshape(-1, width)
    from_start = np.minimum.accumulate(blocks, axis=1).ravel()
    to_end = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    last = len(keys) - width + 1
    return np.minimum(to_end[:last], from_start[width - 1 : width - 1 + last])


def _marks(values: np.ndarray, offsets: np.ndarray, width: int, bands: int) -> np.ndarray:
    """Indexes of the n-grams that hold the MinHash values of the windows inside a text, in order."""
    window = np.zeros(max(len(values) - width + 1, 0), bool)
    for a, b in zip(offsets[:-1], offsets[1:], strict=True):
        window[a : max(a, b - width + 1)] = True
    if not window.any():
        return np.zeros(0, np.int64)
    small, index = (values >> np.uint64(32)).astype(np.uint32), np.arange(len(values), dtype=np.uint64)
    chosen = np.zeros(len(values), bool)
    for mask, factor in zip(*tokens.permutations(bands, seed=2), strict=True):
        keys = tokens.permuted(small, mask, factor).astype(np.uint64) << np.uint64(32) | index
        chosen[(lowest_in_windows(keys, width)[window] & np.uint64(0xFFFFFFFF)).astype(np.int64)] = True
    return np.flatnonzero(chosen)


def _paragraph_marks(docs: DataFrame, n: int, length: int, bands: int) -> DataFrame:
    """(id, key, n_words, marks): the n-grams that hold the MinHash values of a text's paragraphs."""
    def mark(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in tokens.slices(batches, "text"):
            found = tokens.words(part.column("text"))
            values, _, offsets = tokens.ngrams(found.hashes, found.first, n)
            at = _marks(values, offsets, length - n + 1, bands)
            marks = tokens.list_column(values[at].view(np.int64), np.searchsorted(at, offsets))
            yield pa.RecordBatch.from_arrays([part.column("id"), part.column("key"), pa.array(found.counts), marks], names=["id", "key", "n_words", "marks"])

    return docs.mapInArrow(mark, f"id {docs.schema['id'].dataType.simpleString()}, key long, n_words long, marks array<long>")


def matching_spans(a: np.ndarray, b: np.ndarray, n: int, length: int, threshold: float) -> list[tuple[int, int, int, int]]:
    """(first word, end) in ``a`` and in ``b`` of spans of at least ``length`` words that match; a and b are n-gram hashes."""
    width = length - n + 1
    if min(len(a), len(b)) < width:
        return []
    order = np.argsort(b, kind="stable")
    first, past = np.searchsorted(b[order], a), np.searchsorted(b[order], a, "right")
    where = np.where(past > first, order[np.minimum(first, len(b) - 1)], -1)
    latest = order[past - 1]
    total = np.concatenate([[0], np.cumsum(where >= 0)])
    shared = total[width:] - total[:-width]

    def span(low: int, high: int) -> tuple[int, int, int, int] | None:
        """The n-grams low to high of ``a`` with their counterpart in ``b``, if these are similar enough."""
        inside = np.flatnonzero(where[low:high] >= 0) + low
        low, high = inside[0], inside[-1] + 1
        # Matches far from the middle one are stray repeats elsewhere in the other text.
        other = np.concatenate([where[inside], latest[inside]])
        other = other[np.abs(other - np.median(other)) <= high - low]
        if not len(other):
            return None
        left, right = other.min(), other.max() + 1
        x, y = np.unique(a[low:high]), np.unique(b[left:right])
        both = len(np.intersect1d(x, y, assume_unique=True))
        if both < threshold * (len(x) + len(y) - both) - 1e-9:
            return None
        return int(low), int(high) + n - 1, int(left), int(right) + n - 1

    # Two windows of equal size reach a Jaccard similarity t if they share 2t / (1 + t) of their n-grams.
    least = math.ceil(2 * threshold / (1 + threshold) * width - 1e-9)
    good = np.flatnonzero(shared >= least)
    runs = np.split(good, np.flatnonzero(np.diff(good) > width) + 1) if len(good) else []
    found = []
    for run in runs:
        whole = span(run[0], run[-1] + width)
        if whole:
            found.append(whole)
            continue
        for low, high in _parts(where, run[0], run[-1] + width, width):
            part = span(low, high) if high - low >= least else None
            # With scattered edits a part may fail too; then its paragraphs that match alone stand for it.
            middle = run + width // 2
            alone = run[(middle >= low) & (middle < high)]
            found += [part] if part else _merged(x for x in (span(k, k + width) for k in alone) if x)
    return found


def _parts(where: np.ndarray, low: int, high: int, width: int) -> list[tuple[int, int]]:
    """Cuts the n-grams low to high where their places ``where`` in the other text jump by more than ``width``."""
    inside = np.flatnonzero(where[low:high] >= 0) + low
    shift = where[inside] - inside
    order = np.argsort(shift, kind="stable")
    parts = []
    for same in np.split(inside[order], np.flatnonzero(np.diff(shift[order]) > width) + 1):
        same = np.sort(same)
        parts += [(int(x[0]), int(x[-1]) + 1) for x in np.split(same, np.flatnonzero(np.diff(same) > width) + 1)]
    return sorted(parts)


def _merged(spans: Iterable[tuple[int, int, int, int]]) -> list[tuple[int, int, int, int]]:
    """Joins spans (by first word) that overlap their predecessor in both texts."""
    out = []
    for low, high, left, right in spans:
        if out and low < out[-1][1] and left < out[-1][3] and out[-1][2] < right:
            a, b, c, d = out.pop()
            low, high, left, right = a, max(b, high), min(c, left), max(d, right)
        out.append((low, high, left, right))
    return out


def _near_marks(values: np.ndarray, marks: np.ndarray, width: int) -> np.ndarray:
    """The n-grams within ``width`` of a mark, each as 32 bits of its hash and 32 of its position."""
    change = np.zeros(len(values) + 1, np.int64)
    at = np.flatnonzero(np.isin(values, marks))
    np.add.at(change, np.maximum(at - width, 0), 1)
    np.add.at(change, np.minimum(at + width + 1, len(values)), -1)
    near = np.flatnonzero(np.cumsum(change[:-1]) > 0).astype(np.uint64)
    return (values[near.astype(np.int64)] >> np.uint64(32)) << np.uint64(32) | near


def _in_place(packed: bytes, filler: int) -> np.ndarray:
    """Undoes :func:`_near_marks`: hashes at their positions, with ``filler`` between them."""
    rows = np.frombuffer(packed, np.uint64)
    out = np.full(int(rows[-1] & np.uint64(0xFFFFFFFF)) + 1 if len(rows) else 0, filler, np.uint64)
    out[(rows & np.uint64(0xFFFFFFFF)).astype(np.int64)] = rows >> np.uint64(32)
    return out


def _surroundings(texts: DataFrame, n: int, width: int) -> DataFrame:
    """(key, other, marks, grams) for texts with ``wanted``, a list of (other, marks): what stands around these marks."""
    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in tokens.slices(batches, "text"):
            found = tokens.words(part.column("text"))
            values, _, offsets = tokens.ngrams(found.hashes, found.first, n)
            keys, others, marks, grams = [], [], [], []
            for key, wanted, low, high in zip(part.column("key").to_pylist(), part.column("wanted").to_pylist(), offsets[:-1], offsets[1:], strict=True):
                for one in wanted:
                    keys.append(key)
                    others.append(one["other"])
                    marks.append(one["marks"])
                    grams.append(_near_marks(values[low:high], np.array(one["marks"], np.int64).view(np.uint64), width).tobytes())
            yield pa.RecordBatch.from_arrays([pa.array(keys, pa.int64()), pa.array(others, pa.int64()), pa.array(marks, pa.list_(pa.int64())), pa.array(grams, pa.binary())], names=["key", "other", "marks", "grams"])

    return texts.mapInArrow(cut, "key long, other long, marks array<long>, grams binary")


def _inside(values: np.ndarray, low: int, high: int, marks: np.ndarray) -> np.ndarray:
    """Which ``marks`` stand in ``values`` from low to high and nowhere else."""
    outside = np.concatenate([values[:low], values[high:]])
    return np.isin(marks, values[low:high]) & ~np.isin(marks, outside)


def _verified(pairs: DataFrame, n: int, length: int, threshold: float) -> DataFrame:
    """The matching spans of the pairs, each with the marks that it ``covers`` in both texts."""
    def compare(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for key, other, marks, x, y in zip(*(batch.column(c).to_pylist() for c in ("key", "other", "marks", "grams", "other_grams")), strict=True):
                a, b, marks = _in_place(x, 1 << 32), _in_place(y, 1 << 33), np.array(marks, np.int64)
                short = marks.view(np.uint64) >> np.uint64(32)
                for span in matching_spans(a, b, n, length, threshold):
                    covers = _inside(a, span[0], span[1] - n + 1, short) & _inside(b, span[2], span[3] - n + 1, short)
                    rows.append((key, other, *span, marks[covers].tolist()))
            columns = list(zip(*rows, strict=True)) or [[]] * 7
            kinds = [pa.int64()] * 6 + [pa.list_(pa.int64())]
            yield pa.RecordBatch.from_arrays([pa.array(c, kind) for c, kind in zip(columns, kinds, strict=True)], names=["key", "other", "start", "end", "other_start", "other_end", "covers"])

    return pairs.mapInArrow(compare, "key long, other long, start long, end long, other_start long, other_end long, covers array<long>")


def _matches(shared: DataFrame, texts: DataFrame, n: int, length: int, threshold: float) -> DataFrame:
    """Matching spans of the pairs ``shared`` (key, other, marks) around their marks."""
    # A text asks for its surroundings of each partner's marks; a partner gives those of all its marks once.
    asking = shared.groupBy("key").agg(F.collect_list(F.struct("other", "marks")).alias("wanted"))
    giving = shared.select(F.col("other").alias("key"), F.explode("marks").alias("mark")).distinct().groupBy("key").agg(F.array(F.struct(F.lit(None).cast("long").alias("other"), F.collect_list("mark").alias("marks"))).alias("wanted"))
    ours, theirs = (_surroundings(texts.join(x, "key"), n, length) for x in (asking, giving))
    return written(_verified(ours.join(theirs.select(F.col("key").alias("other"), F.col("grams").alias("other_grams")), "other"), n, length, threshold), "matches")


def lowest_around(values: np.ndarray, at: int, width: int, count: int) -> np.ndarray:
    """The ``count`` lowest distinct values of each window of ``width`` that holds the one ``at``, which is left out itself."""
    windows = np.sort(np.lib.stride_tricks.sliding_window_view(values[max(0, at - width + 1) : at + width], width), axis=1)
    other = windows != values[at]
    other[:, 1:] &= windows[:, 1:] != windows[:, :-1]
    return np.unique(windows[other & (np.cumsum(other, axis=1) <= count)])


def _around(texts: DataFrame, n: int, width: int, count: int) -> DataFrame:
    """(key, mark, open, room, size, bits..., near) for texts with ``places``, a list of (mark, open).

    Each distinct n-gram around the mark sets a bit, so two places differ in at least as many
    n-grams as in bits; ``size`` counts them, ``room`` counts repeated ones twice.
    ``near`` are the ``count`` lowest of each window that holds the mark.
    """
    names = ["key", "mark", "open", "room", "size", *(f"bits_{i}" for i in range(BIT_WORDS))]

    def find(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in tokens.slices(batches, "text"):
            found = tokens.words(part.column("text"))
            values, _, offsets = tokens.ngrams(found.hashes, found.first, n)
            rows, bits, lowest = [], [], []
            for key, places, low, high in zip(part.column("key").to_pylist(), part.column("places").to_pylist(), offsets[:-1], offsets[1:], strict=True):
                text, wanted = values[low:high], {x["mark"]: x for x in places}
                for at in np.flatnonzero(np.isin(text, np.array(list(wanted), np.int64).view(np.uint64))):
                    near = text[max(0, at - width + 1) : at + width]
                    distinct, place = np.unique(near), wanted[int(text[at].view(np.int64))]
                    held = np.zeros(64 * BIT_WORDS, np.uint8)
                    held[distinct % np.uint64(64 * BIT_WORDS)] = 1
                    rows.append((key, place["mark"], place["open"], 2 * len(near) - len(distinct), len(distinct)))
                    bits.append(np.packbits(held).view(np.int64))
                    lowest.append(lowest_around(text, at, width, count).view(np.int64))
            columns = [pa.array(c, pa.bool_() if i == 2 else pa.int64()) for i, c in enumerate(list(zip(*rows, strict=True)) or [[]] * 5)]
            columns += [pa.array(c) for c in np.array(bits, np.int64).reshape(-1, BIT_WORDS).T.copy()]
            yield pa.RecordBatch.from_arrays([*columns, pa.array(lowest, pa.list_(pa.int64()))], names=[*names, "near"])

    return texts.mapInArrow(find, ", ".join(f"{x} {'boolean' if x == 'open' else 'long'}" for x in names) + ", near array<long>")


def _unmatched(shared: DataFrame, matches: DataFrame, texts: DataFrame, n: int, width: int, threshold: float) -> DataFrame:
    """Further pairs (key, other, marks) of the texts that don't match the smallest one of a bucket."""
    covered = matches.select("key", "other", F.explode("covers").alias("mark"), F.lit(False).alias("open")).distinct()
    places = shared.select("key", "other", F.explode("marks").alias("mark")).join(covered, ["key", "other", "mark"], "left")
    places = written(places.select("key", "mark", F.coalesce("open", F.lit(True)).alias("open")), "places")
    mixed = written(places.groupBy("mark").agg(F.count("*").alias("texts"), F.max("open").alias("any")).where("texts > 1 AND any").select("mark"), "mixed")
    wanted = places.join(mixed, "mark").groupBy("key").agg(F.collect_list(F.struct("mark", "open")).alias("places"))
    # Similar windows differ in at most this many n-grams, so the lowest that they share is among the next lowest of both.
    apart = math.floor((1 - threshold) * width + 1e-9)
    around = written(_around(texts.join(wanted, "key"), n, width, apart + 1), "around")
    left = around.where("open").select("mark", F.explode("near").alias("near"), "key", "room", *(F.col(f"bits_{i}").alias(f"own_{i}") for i in range(BIT_WORDS)))
    right = around.select("mark", F.explode("near").alias("near"), F.col("key").alias("other"), "open", "size", *(f"bits_{i}" for i in range(BIT_WORDS)))
    least = math.ceil(2 * threshold / (1 + threshold) * width - 1e-9)
    differing = F.expr(" + ".join(f"bit_count(bits_{i} ^ own_{i})" for i in range(BIT_WORDS)))
    pairs = left.join(right, ["mark", "near"]).where("key > other OR (key < other AND NOT open)").where(differing <= F.col("room") + F.col("size") - 2 * least)
    return written(pairs.groupBy("key", "other").agg(F.collect_set("mark").alias("marks")), "unmatched")


def repeated_passages(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", n: int = 5, length: int = 50, threshold: float = 0.8, recall: float = 0.99) -> DataFrame:
    """Every occurrence of a passage of ``length`` words or more that another row of ``docs`` repeats.

    Columns: the id, ``start_word`` and ``end_word`` (words from 0, end excluded),
    ``class_id`` (the id of the first occurrence), ``n_documents`` (rows with the
    passage) and ``removed`` (false for the first occurrence only).  Copies and
    repeated rows repeat their whole text.  Null, empty and shorter texts have no
    passages; a null id stays null and sorts before other ids.
    """
    docs = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text")).withColumn("key", F.xxhash64("text"))
    marks = written(_paragraph_marks(docs, n, length, bands_for(threshold, recall)).where(F.col("n_words") >= length), "marks")

    places = marks.select("key", F.explode("marks").alias("mark"))
    # Written, so that adaptive execution can split a bucket that very many texts share.
    leaders = written(places.groupBy("mark").agg(F.min("key").alias("other"), F.max("key").alias("most")).where("other < most").drop("most"), "leaders")
    shared = written(places.join(leaders, "mark").where("key <> other").groupBy("key", "other").agg(F.collect_set("mark").alias("marks")), "shared")
    known = with_size_check(written(shared.select(F.explode(F.array("key", "other")).alias("key")).distinct(), "known"))
    texts = written(docs.select("key", "text").join(known, "key", "left_semi").groupBy("key").agg(F.first("text").alias("text")), "repeating")
    matches = _matches(shared, texts, n, length, threshold)
    unmatched = _unmatched(shared, matches, texts, n, length - n + 1, threshold)
    matches = matches.union(_matches(unmatched, texts, n, length, threshold)).drop("covers")

    copies = marks.groupBy("key").agg(F.count("*").alias("copies"), F.first("n_words").alias("end")).where("copies > 1")
    spans = matches.select("key", "start", "end").union(matches.select("other", "other_start", "other_end")).union(copies.select("key", F.lit(0).cast("long"), "end")).distinct()
    in_order = Window.partitionBy("key").orderBy("start", "end")
    reached = F.max("end").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    regions = spans.withColumn("opens", F.when(reached > F.col("start"), None).otherwise(F.col("start"))).withColumn("region", F.max("opens").over(in_order))
    regions = written(regions.select("key", "start", "end", "region"), "regions")

    def side(key: str, start: str, end: str, name: str) -> DataFrame:
        return regions.select(F.col("key").alias(key), F.col("start").alias(start), F.col("end").alias(end), F.struct("key", "region").alias(name))

    links = matches.join(side("key", "start", "end", "a"), ["key", "start", "end"]).join(side("other", "other_start", "other_end", "b"), ["other", "other_start", "other_end"])
    classes = connected_components(links.select("a", "b"))
    merged = regions.groupBy("key", "region").agg(F.max("end").alias("end")).withColumn("node", F.struct("key", "region"))
    merged = merged.join(classes, "node", "left").select("key", "region", "end", F.coalesce("component", "node").alias("component"))

    found = written(marks.select("id", "key", F.monotonically_increasing_id().alias("row")).join(merged, "key"), "found")
    first = found.groupBy("component").agg(F.min(F.struct("id", "region")).alias("first"), F.count_distinct("row").alias("n_documents"))
    kept = F.row_number().over(Window.partitionBy("component", "id", "region").orderBy("end")) == 1
    return found.join(first, "component").select(
        F.col("id").alias(id_column), F.col("region").alias("start_word"), F.col("end").alias("end_word"), F.col("first.id").alias("class_id"), "n_documents",
        (~(F.struct("id", "region").eqNullSafe(F.col("first")) & kept)).alias("removed"),
    )
