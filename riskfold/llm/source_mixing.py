"""Mixing sources to target weights by Poisson replication.

Each source has a repetition rate: the share it should have of the result, over the
share it has.  A document's number of copies is drawn from the Poisson distribution
with that mean by inverting it at a uniform number hashed from the document, so a
rerun or a lost task gives the same copies.  Copies are dealt out by a hash and
sorted by it, which shuffles them over the whole result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskfold.llm.storage import written


def tempered_weights(docs: DataFrame, exponent: float = 0.5, source_column: str = "source") -> DataFrame:
    """(source, weight): each source's number of documents to a power; below 1 small sources gain."""
    return docs.groupBy(F.col(source_column).alias("source")).agg((F.count("*") ** F.lit(exponent)).alias("weight"))


def _cumulative(rate: Column) -> Column:
    """P(count <= k) for k = 0, 1, ... as far as double precision tells it from 1; summed from logarithms."""
    last = F.ceil(rate + 12 * F.sqrt(rate) + 20).cast("int")
    start = F.struct((-rate).alias("log_p"), F.array(F.exp(-rate)).alias("sums"))

    def step(so_far: Column, k: Column) -> Column:
        log_p = so_far["log_p"] + F.log(rate) - F.log(k.cast("double"))
        return F.struct(log_p.alias("log_p"), F.concat(so_far["sums"], F.array(F.element_at(so_far["sums"], -1) + F.exp(log_p))).alias("sums"))

    return F.when(rate > 0, F.aggregate(F.sequence(F.lit(1), last), start, step, lambda x: x["sums"]))


def mix_sources(docs: DataFrame, weights: DataFrame, rows: int | None = None, id_column: str = "doc_id", text_column: str = "text", source_column: str = "source", copy_column: str = "copy", seed: int = 0) -> DataFrame:
    """``docs`` repeated so that sources have the shares of ``weights`` (source, weight), in random order.

    The result has about ``rows`` rows (by default as many as ``docs``) with the
    number of each copy, from 1, in ``copy_column``.  Sources without a positive
    weight are left out; a null source is a source of its own, and weights given
    twice are added.  Repeated rows get the same number of copies.
    """
    if copy_column in docs.columns:
        raise ValueError(f"docs already has a column {copy_column!r}; name another for the copy numbers")
    sizes = docs.groupBy(F.col(source_column).alias("_source")).agg(F.count("*").alias("n"))
    given = weights.where("weight > 0").groupBy("source").agg(F.sum("weight").alias("weight"))
    shares = written(sizes.join(given, sizes["_source"].eqNullSafe(given["source"])).select("_source", "n", "weight"), "shares")
    total = shares.agg(F.sum("weight").alias("weight")).first().weight or 1.0
    wanted = rows if rows is not None else sizes.agg(F.sum("n").alias("n")).first().n or 0
    rates = written(shares.select("_source", _cumulative(F.col("weight") / total * wanted / F.col("n")).alias("chances")), "rates")

    # The documents' own columns stay in a struct, so that no name can clash.
    draw = F.xxhash64(F.lit(seed), id_column, text_column)
    drawn = docs.select(F.struct(*docs.columns).alias("doc"), F.col(source_column).alias("of"), draw.alias("draw"))
    uniform = F.shiftrightunsigned("draw", 11) * F.lit(2.0**-53)
    drawn = drawn.join(rates, F.col("of").eqNullSafe(F.col("_source"))).select("doc", "draw", F.size(F.filter("chances", lambda p: p <= uniform)).alias("copies"))
    copied = drawn.where("copies > 0").select("doc", "draw", F.explode(F.sequence(F.lit(1), "copies")).alias("number"))
    placed = copied.select("doc", "number", F.xxhash64(F.lit(seed + 1), "draw", "number").alias("place"))
    return placed.repartition("place").sortWithinPartitions("place").select("doc.*", F.col("number").alias(copy_column))
