"""Ways to handle the rare default class, and how sure differences between the classes are."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskfold.operators.matrix import FEATURE_COLUMNS
from riskfold.operators.ranks import running_totals
from riskfold.operators.scoring import fit_classifier, is_holdout, model_inputs, with_score
from riskfold.operators.separation import class_separation, rounded_value

APPROACHES = ("plain", "weighted", "undersampled")


def undersampled(rows: DataFrame, key: str = "SK_ID_CURR", label: str = "TARGET", seed: int = 7) -> DataFrame:
    """Every row of the rarer class, and equally many of the other, drawn by a hash of the key.

    The draw ranks hashes with running totals, so it is exact, repeatable, and never
    sorts all rows in one task.
    """
    drawn = rows.withColumn("draw", F.xxhash64(F.lit(seed), key))
    counts = drawn.groupBy(label, "draw").agg(F.count("*").alias("n"))
    ranked = running_totals(counts, label, "draw", ["n"])
    rarer = ranked.groupBy(label).agg(F.max("n_total").alias("n")).agg(F.min("n")).first()[0] or 0
    return drawn.join(ranked.where(F.col("n_before") < rarer).select(label, "draw"), [label, "draw"], "left_semi").drop("draw")


def imbalance_comparison(matrix: DataFrame) -> DataFrame:
    """(approach, clients, defaults, roc_auc, average_precision) on the same untouched hold-out.

    The same classifier is fitted to the rows as they are, with equal total weights of
    both classes, and to equally many rows of both.
    """
    inputs, names = model_inputs(matrix.where(F.col("TARGET").isNotNull()))
    train, holdout = inputs.where(~is_holdout()), inputs.where(is_holdout())
    sizes = dict(train.groupBy("TARGET").count().collect())
    weight = F.lit(1.0)
    for label, n in sizes.items():
        weight = F.when(F.col("TARGET") == label, sum(sizes.values()) / (len(sizes) * n)).otherwise(weight)
    models = {
        "plain": fit_classifier(train, names),
        "weighted": fit_classifier(train.withColumn("weight", weight), names, "weight"),
        "undersampled": fit_classifier(undersampled(train), names),
    }
    scores = [with_score(model, holdout).withColumn("approach", F.lit(name)) for name, model in models.items()]
    found = class_separation(scores[0].union(scores[1]).union(scores[2]), "approach", "score")
    every = matrix.sparkSession.createDataFrame([(x,) for x in APPROACHES], "approach string")
    return every.join(found, "approach", "left").fillna(0, ["clients", "defaults"]).withColumnRenamed("auc", "roc_auc")


def feature_gap_intervals(matrix: DataFrame, features: Sequence[str] = FEATURE_COLUMNS, resamples: int = 2000, seed: int = 11) -> DataFrame:
    """(feature_name, mean_default, mean_other, gap, ci_low, ci_high) with 95% bootstrap intervals.

    Every row enters each resample a Poisson(1) number of times, fixed by its client,
    so one pass over the data serves all resamples and features, and repeated runs
    agree.  Tasks return only sums per class, resample and feature.
    """
    known = matrix.where(F.col("TARGET").isin(0, 1))
    values = known.select(F.xxhash64("SK_ID_CURR").alias("key"), "TARGET", *(rounded_value(f).alias(f) for f in features))
    exact = known.groupBy("TARGET").agg(*(F.avg(rounded_value(f)).alias(f) for f in features)).collect()
    means = {row.TARGET: row for row in exact}
    centre = np.array([next((m[f] for m in means.values() if m[f] is not None), 0.0) for f in features])

    # Chances of at most 0, 1, 2, ... draws.
    steps = np.exp(-1.0) * np.cumsum(1 / np.cumprod([1.0, *range(1, 12)]))

    def poisson_weights(keys: np.ndarray) -> np.ndarray:
        """A (rows, resamples) matrix of Poisson(1) counts that depend on the key and the resample alone."""
        with np.errstate(over="ignore"):
            h = keys.astype(np.uint64)[:, None] * np.uint64(0x9E3779B97F4A7C15) + np.arange(1, resamples + 1, dtype=np.uint64) * np.uint64(0xD1B54A32D192ED03) + np.uint64(seed)
            for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
                h = (h ^ (h >> np.uint64(shift))) * np.uint64(factor)
            h ^= h >> np.uint64(31)
        return np.searchsorted(steps, (h >> np.uint64(11)) * 2.0**-53, side="right").astype(np.float64)

    def sums(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in (b.iloc[k : k + 2000] for b in batches for k in range(0, len(b), 2000)):
            weights = poisson_weights(batch.key.to_numpy())
            raw = batch[list(features)].to_numpy(np.float64)
            has = ~np.isnan(raw)
            for label in (0, 1):
                rows = (batch.TARGET == label).to_numpy()
                total = weights[rows].T @ np.where(has, raw - centre, 0.0)[rows]
                yield pd.DataFrame({"TARGET": label, "resample": np.arange(resamples), "sums": list(total), "counts": list(weights[rows].T @ has[rows].astype(np.float64))})

    parts = values.mapInPandas(sums, "TARGET int, resample int, sums array<double>, counts array<double>")
    columns = [F.sum(F.get(c, F.lit(k))).alias(f"{c}_{k}") for k in range(len(features)) for c in ("sums", "counts")]
    drawn = parts.groupBy("resample", "TARGET").agg(*columns)
    means_drawn = drawn.select("resample", "TARGET", F.posexplode(F.array(*(F.try_divide(f"sums_{k}", f"counts_{k}") for k in range(len(features))))).alias("feature", "mean")).where("mean IS NOT NULL")
    gaps = means_drawn.groupBy("feature", "resample").agg(F.sum(F.when(F.col("TARGET") == 1, F.col("mean")).otherwise(-F.col("mean"))).alias("gap"), F.count("*").alias("n")).where("n = 2")
    # As many values as there are resamples for each feature.
    bounds = {row.feature: row.ci for row in gaps.groupBy("feature").agg(F.percentile("gap", F.array(F.lit(0.025), F.lit(0.975))).alias("ci")).collect()}
    rows = []
    for k, f in enumerate(features):
        default, other = (means[label][f] if label in means else None for label in (1, 0))
        gap = None if default is None or other is None else default - other
        low, high = (None, None) if gap is None else bounds.get(k, (gap, gap))
        rows.append((f, default, other, gap, low, high))
    return matrix.sparkSession.createDataFrame(rows, "feature_name string, mean_default double, mean_other double, gap double, ci_low double, ci_high double")
