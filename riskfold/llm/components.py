"""Connected components of links, as joins and aggregates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskfold.llm.storage import written


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links`` (columns ``a``, ``b``).

    A component is named after its smallest node.  Each round points the
    larger neighbours of every node to the smallest one, then does the same
    for the smaller neighbours; distances shrink quickly, so a few rounds do.
    Minima are aggregated before the shuffle and written before they are joined
    back, so that adaptive execution can split a node with very many neighbours.  Links with a null
    end and links from a node to itself are ignored; no links give no rows.
    """
    pairs = links.select("a", "b").where("a <> b")
    pairs = written(pairs.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    before = None
    while True:
        both = pairs.union(pairs.select("b", "a"))
        lowest = written(both.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low")), "lowest")
        large = written(both.join(lowest, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct(), "large")
        lowest = written(large.groupBy("a").agg(F.min("b").alias("low")), "lowest")
        small = large.join(lowest, "a").select(F.explode(F.array("a", "b")).alias("a"), F.col("low").alias("b"))
        pairs = written(small.where("a <> b").distinct(), "links")
        state = pairs.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
    roots = pairs.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return pairs.select(F.col("a").alias("node"), F.col("b").alias("component")).union(roots)
