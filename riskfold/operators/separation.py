"""How client features and scores separate defaulting clients from others, and how they drift.

All comparisons run on counts per distinct value, for every feature at once: the matrix
is turned into (feature, value) rows, counted with partial aggregation, and ranked with
distributed running totals.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskfold.operators.matrix import FEATURE_COLUMNS
from riskfold.operators.ranks import running_totals

# Features whose absolute correlation reaches this repeat each other.
REDUNDANT_CORRELATION = 0.95


def rounded_value(feature: str) -> Column:
    """A feature to six decimals; NaN counts as missing."""
    value = F.col(feature).cast("double")
    return F.round(F.nanvl(value, F.lit(None).cast("double")), 6)


def feature_values(matrix: DataFrame, features: Sequence[str], *kept: str) -> DataFrame:
    """(feature_name, value) and the ``kept`` columns for every value that isn't missing."""
    pairs = F.array(*(F.struct(F.lit(f).alias("feature_name"), rounded_value(f).alias("value")) for f in features))
    rows = matrix.select(*kept, F.explode(pairs).alias("p")).select("p.feature_name", "p.value", *kept)
    return rows.where(F.col("value").isNotNull())


def class_separation(values: DataFrame, group: str, value: str) -> DataFrame:
    """Ranking quality of ``value`` against ``TARGET`` for each ``group``.

    ``auc`` is the share of (default, other) pairs in which the default has the greater
    value, equal ones counting half.  ``average_precision`` is the mean, over
    defaults, of the default share among rows with at least their value.  Both are
    null where a class is missing; rows without a label are left out.
    """
    labelled = values.where(F.col("TARGET").isin(0, 1))
    counts = labelled.groupBy(group, value).agg(F.count("*").alias("n"), F.sum("TARGET").cast("long").alias("defaults"))
    ranked = running_totals(counts, group, value, ["n", "defaults"])
    others = "(n - defaults)"
    beaten = F.expr(f"CAST(defaults AS DECIMAL(19, 0)) * (2 * (n_before - defaults_before) + {others})")
    share = F.expr("defaults * ((defaults_total - defaults_before) / (n_total - n_before))")
    sums = ranked.groupBy(group).agg(
        F.max("n_total").alias("clients"),
        F.max("defaults_total").alias("defaults"),
        F.sum(beaten).cast("double").alias("beaten"),
        F.sum(share).alias("precision"),
    )
    pairs = 2.0 * F.col("defaults") * (F.col("clients") - F.col("defaults"))
    both = (F.col("defaults") > 0) & (F.col("defaults") < F.col("clients"))
    return sums.select(
        group, "clients", "defaults",
        F.when(both, F.col("beaten") / pairs).alias("auc"),
        F.when(both, F.col("precision") / F.col("defaults")).alias("average_precision"),
    )


def feature_correlations(matrix: DataFrame, features: Sequence[str]) -> np.ndarray:
    """Pearson correlation of each pair of features over the rows that have both; NaN where one is constant.

    Tasks reduce their rows to sums per pair, so only (features x features) numbers
    are shuffled and returned.
    """
    values = matrix.select(*(rounded_value(f).alias(f) for f in features))
    # Sums of deviations from the mean keep their digits where amounts are large.
    means = values.agg(*(F.avg(f).alias(f) for f in features)).first()
    centre = np.array([0.0 if m is None else m for m in means])
    size = len(features)

    def sums(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            raw = batch.to_numpy(np.float64)
            has = ~np.isnan(raw)
            x, there = np.where(has, raw - centre, 0.0), has.astype(np.float64)
            low, high = np.empty((size, size)), np.empty((size, size))
            for k in range(size):
                both = has & has[:, [k]]
                low[:, k] = np.where(both, raw, np.inf).min(axis=0, initial=np.inf)
                high[:, k] = np.where(both, raw, -np.inf).max(axis=0, initial=-np.inf)
            columns = {"n": there.T @ there, "x": x.T @ there, "xx": (x * x).T @ there, "xy": x.T @ x, "low": low, "high": high}
            yield pd.DataFrame({"pair": np.arange(size * size), **{name: m.ravel() for name, m in columns.items()}})

    parts = values.mapInPandas(sums, "pair long, n double, x double, xx double, xy double, low double, high double")
    rows = parts.groupBy("pair").agg(*(F.sum(c).alias(c) for c in ("n", "x", "xx", "xy")), F.min("low").alias("low"), F.max("high").alias("high")).collect()
    total = {c: np.zeros(size * size) for c in ("n", "x", "xx", "xy", "low", "high")}
    for row in rows:
        for c in total:
            total[c][row.pair] = row[c]
    n, x, xx, xy, low, high = (m.reshape(size, size) for m in total.values())
    spread = np.where(high > low, n * xx - x * x, np.nan)
    with np.errstate(invalid="ignore"):
        return (n * xy - x * x.T) / np.sqrt(spread * spread.T)


def feature_selection(matrix: DataFrame, features: Sequence[str] = FEATURE_COLUMNS, threshold: float = REDUNDANT_CORRELATION) -> DataFrame:
    """(feature_name, auc, kept, redundant_with): which features to give a default model.

    Features are taken by how well each alone separates the classes, strongest first
    and equal ones by name.  One is dropped if it correlates with an already kept one
    by ``threshold`` or more.
    """
    found = class_separation(feature_values(matrix, features, "TARGET"), "feature_name", "value")
    auc = dict(found.select("feature_name", "auc").collect())
    strength = {f: 0.0 if auc.get(f) is None else round(abs(auc[f] - 0.5), 9) for f in features}
    correlation = dict(zip(features, np.abs(feature_correlations(matrix, features)), strict=True))
    place = {f: k for k, f in enumerate(features)}
    kept: list[str] = []
    rows = []
    for f in sorted(features, key=lambda f: (-strength[f], f)):
        same = next((k for k in kept if correlation[f][place[k]] >= threshold), None)
        kept += [f] if same is None else []
        rows.append((f, auc.get(f), same is None, same))
    return matrix.sparkSession.createDataFrame(rows, "feature_name string, auc double, kept boolean, redundant_with string")


def feature_drift(then: DataFrame, now: DataFrame, features: Sequence[str] = FEATURE_COLUMNS) -> DataFrame:
    """(feature_name, clients_then, clients_now, distance): features whose values have shifted between two matrices.

    ``distance`` is the greatest difference between the two cumulative distributions:
    0 for equal ones, 1 for ones without overlap, null if one side has no value.
    """
    sides = [feature_values(m, features).withColumns({"then": F.lit(a), "now": F.lit(b)}) for m, a, b in ((then, 1, 0), (now, 0, 1))]
    counts = sides[0].unionByName(sides[1]).groupBy("feature_name", "value").agg(F.sum("then").alias("then"), F.sum("now").alias("now"))
    ranked = running_totals(counts, "feature_name", "value", ["then", "now"])
    gap = F.abs(F.expr("(then_before + then) / then_total - (now_before + now) / now_total"))
    found = ranked.groupBy("feature_name").agg(F.max("then_total").alias("clients_then"), F.max("now_total").alias("clients_now"), F.max(gap).alias("distance"))
    names = then.sparkSession.createDataFrame([(f,) for f in features], "feature_name string")
    return names.join(found, "feature_name", "left").fillna(0, ["clients_then", "clients_now"])
