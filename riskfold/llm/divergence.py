"""How far the vocabularies of sources lie apart, within each language.

Every (language, source) group has a smoothed share for each term that enough of the
language's documents use.  The divergence of two groups is a sum over all of these
terms, so the work forms a cube: groups x groups x terms.  It is cut into cells of
(group block, group block, term block).  Each cell gets the slices of shares that it
needs, compares all of its pairs of groups over its terms in numpy, and the cells'
partial sums are then added along the term axis.  A cell's size is bounded, however
many sources, terms or documents there are.

Shares are whole numbers of billionths, so results do not depend on the order of sums.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskfold.llm.storage import with_size_check, written

# Letters, and everything beyond ASCII, make terms; A-Z are lower-cased, other bytes part terms.
_TERM_BYTES = bytes(b if b >= 128 or 97 <= b <= 122 else b + 32 if 65 <= b <= 90 else 32 for b in range(256))
# Counted terms that a task holds before it passes them on, and bytes of a text split at once.
HELD_TERMS, SPLIT_BYTES = 300_000, 1 << 20


def _terms(text: bytes) -> Iterator[list[bytes]]:
    """The terms of a text in order, a megabyte at a time."""
    text, start = text.translate(_TERM_BYTES), 0
    while start < len(text):
        end = text.find(b" ", start + SPLIT_BYTES)
        end = len(text) if end < 0 else end
        yield text[start:end].split()
        start = end


def _term_counts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(lang, source, term, n, docs): occurrences of a term and texts with it, summed over many texts."""
    totals: dict[tuple[str, str], tuple[Counter, Counter]] = {}

    def rows() -> Iterator[pa.RecordBatch]:
        for (lang, source), (n, docs) in totals.items():
            if n:
                same = [pa.array([x] * len(n), pa.string()) for x in (lang, source)]
                terms = pa.array(n.keys(), pa.binary()).cast(pa.string())
                yield pa.RecordBatch.from_arrays([*same, terms, pa.array(n.values(), pa.int64()), pa.array([docs[x] for x in n], pa.int64())], names=["lang", "source", "term", "n", "docs"])
        totals.clear()

    for batch in batches:
        for lang, source, text in zip(batch.column("lang"), batch.column("source"), batch.column("text").cast(pa.binary()), strict=True):
            n, docs = totals.setdefault((lang.as_py(), source.as_py()), (Counter(), Counter()))
            found = set()
            for terms in _terms(text.as_py()):
                n.update(terms)
                found.update(terms)
            docs.update(found)
        if sum(len(n) for n, _ in totals.values()) > HELD_TERMS:
            yield from rows()
    yield from rows()


def _share(count: str, total: str, terms: str) -> Column:
    """1 + floor(10^9 (count + 2) / (total + 2 terms)), exactly; counts may exceed what a double or long holds."""
    return F.expr(f"1 + (1000000000BD * ({count} + 2)) div greatest({total} + 2 * {terms}, 1)")


def _distance(p: str, q: str) -> Column:
    return F.expr(f"(({p} - {q}) * ({p} - {q})) div ({p} + {q})")


def _cell(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
    """Partial divergences of one cell: every pair of groups over the terms that one of them has."""
    lang, a, b = key[:3]
    groups = rows[rows.term.isna()].sort_values(["block", "source"])
    terms = rows[rows.term.notna()]
    codes, names = pd.factorize(terms.term)
    shares = np.repeat(groups.p.to_numpy(np.int64)[:, None], len(names), axis=1)
    shares[pd.Index(groups.source).get_indexer(terms.source), codes] = terms.p.to_numpy(np.int64)
    out, sources, blocks = [], groups.source.to_numpy(), groups.block.to_numpy()
    for i in np.flatnonzero(blocks == a):
        others = np.flatnonzero((blocks == b) & (np.arange(len(sources)) > i))
        p, q = shares[i], shares[others]
        out.append(pd.DataFrame({"source": sources[i], "item": sources[others], "part_sum": ((p - q) ** 2 // (p + q)).sum(axis=1)}))
    return pd.concat([pd.DataFrame({"source": [], "item": [], "part_sum": []}), *out]).assign(lang=lang, seen=len(names))[["lang", "source", "item", "part_sum", "seen"]]


def _pairs(kept: DataFrame, groups: DataFrame, group_block: int, term_block: int) -> DataFrame:
    """(lang, source, item, value) for both directions of every pair of groups of a language."""
    blocks = groups.groupBy("lang").agg(F.ceil(F.count("*") / group_block).cast("int").alias("n_blocks"), F.greatest(F.ceil(F.max("terms") / term_block), F.lit(1)).cast("int").alias("n_slices"))
    sized = with_size_check(written(groups.join(blocks, "lang").withColumn("block", F.pmod(F.xxhash64("source"), "n_blocks").cast("int")), "groups"))
    # A group's row without a term holds its share of every term that it lacks.
    lacking = sized.select("lang", "source", "block", "n_blocks", F.explode(F.sequence(F.lit(0), F.col("n_slices") - 1)).alias("slice"), F.lit(None).cast("string").alias("term"), F.col("p_absent").alias("p"))
    having = kept.join(sized, ["lang", "source"]).select("lang", "source", "block", "n_blocks", F.pmod(F.xxhash64("term"), "n_slices").cast("int").alias("slice"), "term", _share("n", "total", "terms").alias("p"))
    copies = lacking.union(having).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("n_blocks") - 1)))
    cells = copies.select("lang", F.least("block", "other").alias("a"), F.greatest("block", "other").alias("b"), "slice", "source", "block", "term", "p")
    parts = cells.groupBy("lang", "a", "b", "slice").applyInPandas(_cell, "lang string, source string, item string, part_sum long, seen long")
    sums = parts.groupBy("lang", "source", "item").agg(F.sum("part_sum").alias("part_sum"), F.sum("seen").alias("seen"))
    ends = groups.select("lang", "source", "terms", F.col("p_absent").alias("p"))
    others = groups.select("lang", F.col("source").alias("item"), F.col("p_absent").alias("q"))
    both = sums.join(ends, ["lang", "source"]).join(others, ["lang", "item"])
    value = F.col("part_sum") + (F.col("terms") - F.col("seen")) * _distance("p", "q")
    sides = F.array(F.struct("source", "item"), F.struct(F.col("item").alias("source"), F.col("source").alias("item")))
    return both.select("lang", value.alias("value"), F.explode(sides).alias("side")).select("lang", "side.source", "side.item", "value")


def source_divergence(docs: DataFrame, min_docs: int = 10, top_terms: int = 10, group_block: int = 32, term_block: int = 4096) -> DataFrame:
    """(lang, source, part, item, value, rank): what sets each source of a language apart.

    Part ``pair`` lists the other sources of the language by divergence, largest
    first, all of them; part ``term`` the ``top_terms`` terms that the source uses
    more than its language does.  Only terms in at least ``min_docs`` of the
    language's documents count.  Null texts, languages and sources are empty strings;
    a source without terms takes part with its smoothed shares.  Repeated rows count
    as often as they occur; other columns are ignored; no rows give no rows.
    """
    texts = docs.select(*(F.coalesce(x, F.lit("")).alias(x) for x in ("lang", "source", "text")))
    counts = texts.mapInArrow(_term_counts, "lang string, source string, term string, n long, docs long")
    counts = counts.groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))
    whole = Window.partitionBy("lang", "term")
    counts = counts.withColumns({"lang_n": F.sum("n").over(whole), "lang_docs": F.sum("docs").over(whole)})
    kept = written(counts.where(F.col("lang_docs") >= min_docs).drop("docs", "lang_docs"), "terms")

    totals = kept.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    langs = kept.groupBy("lang", "term").agg(F.max("lang_n").alias("n")).groupBy("lang").agg(F.count("*").alias("terms"), F.sum("n").alias("lang_total"))
    groups = texts.select("lang", "source").distinct().join(totals, ["lang", "source"], "left").join(langs, "lang", "left")
    groups = groups.fillna(0, ["total", "terms", "lang_total"])
    groups = with_size_check(written(groups.withColumn("p_absent", _share("0", "total", "terms")), "groups"))

    pairs = _pairs(kept, groups, group_block, term_block).withColumn("part", F.lit("pair"))
    shares = kept.join(groups, ["lang", "source"]).select("lang", "source", F.col("term").alias("item"), _share("n", "total", "terms").alias("p"), _share("lang_n", "lang_total", "terms").alias("q"))
    terms = shares.where("p > q").select("lang", "source", "item", _distance("p", "q").alias("value"), F.lit("term").alias("part"))
    rank = F.row_number().over(Window.partitionBy("lang", "source", "part").orderBy(F.desc("value"), "item"))
    best = terms.withColumn("rank", rank).where(F.col("rank") <= top_terms)
    return pairs.withColumn("rank", rank).unionByName(best).select("lang", "source", "part", "item", "value", "rank")
