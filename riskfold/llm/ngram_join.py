"""Near-duplicate documents: a Jaccard self-join on word n-grams with Bayesian pruning.

1. Every text becomes a sketch: a digest of its words, its number of distinct
   n-grams and ``BANDS * ROWS`` MinHash values.  Texts with the same words share
   one sketch from here on, so thousands of copies cost as much as one text.
2. Sketches that agree in a whole band are candidates.  Each is linked to the
   smallest digest of its bucket only, never to the whole bucket; the connected
   components of these links hold every colliding pair.
3. Components are dealt out in tiles of bounded size.  A tile compares MinHash
   values a few at a time and drops a pair once the posterior probability that
   it reaches the threshold falls below ``tolerance``; the n-gram sets of the
   remaining pairs are compared exactly.
4. A tile returns one row per text (its links and one neighbour), not its pairs.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskfold.llm import tokens
from riskfold.llm.components import connected_components
from riskfold.llm.storage import with_size_check, written

BANDS, ROWS = 20, 5
STEP = 20
TILE_TEXTS, TILE_NGRAMS = 512, 1 << 20


def _ngram_sets(column: pa.Array, n: int) -> tuple[tokens.Words, np.ndarray, np.ndarray]:
    """Distinct n-grams per text; a text of fewer than ``n`` words is one n-gram."""
    found = tokens.words(column)
    values, _, offsets = tokens.ngrams(found.hashes, found.first, n)
    short = (found.counts > 0) & (found.counts < n)
    if short.any():
        whole = [tokens.fold_rows(found.hashes[None, a:b])[0] for a, b in zip(found.first[:-1][short], found.first[1:][short], strict=True)]
        values = np.insert(values, offsets[:-1][short], np.array(whole, np.uint64))
        offsets = offsets + np.concatenate([[0], np.cumsum(short)])
    return found, *tokens.sets(values, offsets)


def _digests(found: tokens.Words) -> pa.Array:
    """128 bits over the word sequence of each text (of no words: zeros)."""
    out = np.zeros((len(found.counts), 2), np.uint64)
    filled = found.counts > 0
    if filled.any():
        place = np.arange(len(found.hashes)) - np.repeat(found.first[:-1], found.counts)
        for k in (0, 1):
            terms = tokens.mix(found.hashes + tokens.mix(place.astype(np.uint64) * np.uint64(2) + np.uint64(k + 7)))
            out[filled, k] = np.add.reduceat(terms, found.first[:-1][filled])
    return tokens.binary_column(out.ravel(), 2 * np.arange(len(out) + 1))


def _sketches(docs: DataFrame, n: int) -> DataFrame:
    def sketch(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in tokens.slices(batches, "text"):
            found, values, offsets = _ngram_sets(part.column("text"), n)
            hashes = tokens.minhashes(values, offsets, BANDS * ROWS)
            bands = np.stack([tokens.fold_rows(hashes[:, k * ROWS : (k + 1) * ROWS]) + np.uint64(k) for k in range(BANDS)], axis=1)
            size = np.arange(len(hashes) + 1)
            yield pa.RecordBatch.from_arrays(
                [part.column("id"), _digests(found), pa.array(np.diff(offsets)), tokens.binary_column(hashes.ravel(), size * BANDS * ROWS), tokens.list_column(bands.view(np.int64).ravel(), size * BANDS)],
                names=["id", "digest", "n_grams", "hashes", "bands"],
            )

    kind = docs.schema["id"].dataType.simpleString()
    return docs.mapInArrow(sketch, f"id {kind}, digest binary, n_grams long, hashes binary, bands array<long>")


def least_matches(threshold: float, tolerance: float) -> dict[int, int]:
    """For each number of compared MinHash values, the fewest matches that keep a pair.

    With a uniform prior the similarity after m matches of k is Beta(m + 1, k - m + 1);
    its tail above the threshold is a binomial sum.
    """
    def tail(m: int, k: int) -> float:
        return sum(math.comb(k + 1, i) * threshold**i * (1 - threshold) ** (k + 1 - i) for i in range(m + 1))

    return {k: next(m for m in range(k + 1) if tail(m, k) >= tolerance) for k in range(STEP, BANDS * ROWS + 1, STEP)}


def _similar_pairs(hashes: np.ndarray, sets: list[np.ndarray], rows: np.ndarray, columns: np.ndarray, threshold: float, least: dict[int, int]) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of a tile (a from ``rows``, b from ``columns``, a < b if both come from one block) that reach the threshold."""
    kept = []
    for a in rows:
        b = columns[columns > a] if rows is columns else columns
        matches = np.zeros(len(b), np.int64)
        for k, fewest in least.items():
            matches += (hashes[b, k - STEP : k] == hashes[a, k - STEP : k]).sum(axis=1)
            b, matches = b[matches >= fewest], matches[matches >= fewest]
        kept.append(np.stack([np.full(len(b), a), b]))
    a, b = np.concatenate(kept, axis=1) if kept else np.zeros((2, 0), np.int64)
    if not len(a):
        return a, b
    # Exact intersections: products of 0/1 matrices over the n-grams that several texts hold.
    used, place = np.unique(np.concatenate([a, b]), return_inverse=True)
    sizes = np.array([len(sets[i]) for i in used])
    owner = np.repeat(np.arange(len(used)), sizes)
    _, gram, times = np.unique(np.concatenate([sets[i] for i in used]), return_inverse=True, return_counts=True)
    shared = np.cumsum(times > 1) - 1
    owner, gram = owner[times[gram] > 1], shared[gram[times[gram] > 1]]
    order = np.argsort(gram, kind="stable")
    owner, gram = owner[order], gram[order]
    common = np.zeros((len(used), len(used)), np.float32)
    for low in range(0, int(shared[-1]) + 1, 4096):
        part = slice(*np.searchsorted(gram, [low, low + 4096]))
        matrix = np.zeros((len(used), 4096), np.float32)
        matrix[owner[part], gram[part] - low] = 1
        common += matrix @ matrix.T
    i, j = place[: len(a)], place[len(a) :]
    both = common[i, j].astype(np.int64)
    reach = both >= threshold * (sizes[i] + sizes[j] - both) - 1e-9
    return a[reach], b[reach]


def _forest(count: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For each text of a tile the smallest text that its pairs reach."""
    low = np.arange(count)
    while True:
        new = low.copy()
        np.minimum.at(new, a, low[b])
        np.minimum.at(new, b, low[a])
        new = new[new]
        if (new == low).all():
            return low
        low = new


def _verified(tiles: DataFrame, threshold: float, tolerance: float) -> DataFrame:
    least = least_matches(threshold, tolerance)

    def compare(table: pa.Table) -> pa.Table:
        digests, copies = table.column("digest").to_pylist(), np.asarray(table.column("copies"))
        hashes = np.frombuffer(b"".join(table.column("hashes").to_pylist()), np.uint32).reshape(len(digests), -1)
        sets = [np.frombuffer(x, np.uint64) for x in table.column("grams").to_pylist()]
        block = np.asarray(table.column("block"))
        rows = np.flatnonzero(block == table.column("tile_a")[0].as_py())
        columns = rows if table.column("tile_a")[0] == table.column("tile_b")[0] else np.flatnonzero(block == table.column("tile_b")[0].as_py())
        a, b = _similar_pairs(hashes, sets, rows, columns, threshold, least)
        links = np.bincount(a, copies[b], len(digests)) + np.bincount(b, copies[a], len(digests))
        linked = np.flatnonzero(links)
        low = _forest(len(digests), a, b)
        return pa.table({"digest": pa.array([digests[i] for i in linked], pa.binary()), "links": pa.array(links[linked].astype(np.int64)), "neighbour": pa.array([digests[low[i]] for i in linked], pa.binary())})

    return tiles.groupBy("component", "tile_a", "tile_b").applyInArrow(compare, "digest binary, links long, neighbour binary")


def _as_tiles(members: DataFrame) -> DataFrame:
    """Each member once for every tile that its block belongs to."""
    sizes = members.groupBy("component").agg(F.greatest(F.ceil(F.count("*") / TILE_TEXTS), F.ceil(F.sum("n_grams") / TILE_NGRAMS)).alias("blocks"))
    block = F.pmod(F.xxhash64("digest"), F.col("blocks"))
    other = F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1))
    return (
        members.join(sizes, "component")
        .select("*", block.alias("block"), other.alias("other"))
        .withColumns({"tile_a": F.least("block", "other"), "tile_b": F.greatest("block", "other")})
        .drop("blocks", "other")
    )


def ngram_join(docs: DataFrame, id_column: str = "doc_id", text_column: str | Column = "text", n: int = 5, threshold: float = 0.8, tolerance: float = 1e-4) -> DataFrame:
    """One row per row of ``docs``: (id, class_id, n_links).

    ``n_links`` counts the other rows whose text has a Jaccard similarity of at
    least ``threshold`` on sets of ``n`` words; ``class_id`` is the smallest id that
    such links lead to, directly or over other texts.  A text of fewer than ``n``
    words counts as one n-gram.  Null texts and texts without words link to
    nothing and keep their own id.  Repeated rows are copies of each other.  Null
    ids stay in the result and name a class only if no member has an id.
    """
    docs = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    sketches = written(_sketches(docs, n), "sketches")
    texts = sketches.where("n_grams > 0").groupBy("digest").agg(F.count("*").alias("copies"), F.min("id").alias("first_id"), F.first("n_grams").alias("n_grams"), F.first("hashes").alias("hashes"), F.first("bands").alias("bands"))
    texts = written(texts, "texts")

    keys = texts.select("digest", F.explode("bands").alias("band"))
    # Written, so that adaptive execution can split a band that very many texts share.
    leaders = written(keys.groupBy("band").agg(F.min("digest").alias("leader"), F.count("*").alias("size")).where("size > 1"), "leaders")
    near = connected_components(keys.join(leaders, "band").select(F.col("digest").alias("a"), F.col("leader").alias("b")))

    members = written(near.join(texts.drop("bands"), near.node == texts.digest).drop("node"), "members")
    wanted = with_size_check(written(members.select(F.col("first_id").alias("id")).distinct(), "wanted"))

    def grams(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in tokens.slices(batches, "text"):
            found, values, offsets = _ngram_sets(part.column("text"), n)
            yield pa.RecordBatch.from_arrays([_digests(found), tokens.binary_column(values, offsets)], names=["digest", "grams"])

    again = docs.join(wanted, docs.id.eqNullSafe(wanted.id), "left_semi").select("text").mapInArrow(grams, "digest binary, grams binary")
    members = written(members.join(again.dropDuplicates(["digest"]), "digest"), "members")
    linked = written(_verified(_as_tiles(members), threshold, tolerance), "linked")

    classes = connected_components(linked.select(F.col("digest").alias("a"), F.col("neighbour").alias("b")))
    named = classes.join(texts, classes.node == texts.digest).select("node", "component", "first_id")
    named = named.join(named.groupBy("component").agg(F.min("first_id").alias("class_id")), "component").select(F.col("node").alias("digest"), "class_id")
    found = texts.select("digest", "copies", "first_id").join(named, "digest", "left").join(linked.groupBy("digest").agg(F.sum("links").alias("links")), "digest", "left")
    found = written(found.select("digest", F.coalesce("class_id", "first_id").alias("class_id"), (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links")).where("n_links > 0"), "found")
    return sketches.select("id", "digest").join(found, "digest", "left").select(
        F.col("id").alias(id_column), F.coalesce("class_id", "id").alias("class_id"), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links")
    )
