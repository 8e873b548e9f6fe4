"""Default rates that rise or fall steadily: with a score, or over the values of a feature."""

from __future__ import annotations

from collections.abc import Sequence
from fractions import Fraction

from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskfold.operators.matrix import FEATURE_COLUMNS, default_rate_by_feature_decile
from riskfold.operators.scoring import HOLDOUT_MODULUS, fit_classifier, model_inputs, with_score
from riskfold.operators.separation import rounded_value


def calibrated_scores(matrix: DataFrame) -> DataFrame:
    """(SK_ID_CURR, TARGET, score, default_probability) for every application.

    Clients are split by the remainder of their key: 0 is held out, 1 only turns scores
    into probabilities, the others fit the classifier.  Probabilities come from a
    regression that never falls as the score rises.  Without labelled clients to
    learn them from, scores are taken as they are.
    """
    inputs, names = model_inputs(matrix)
    use = F.pmod("SK_ID_CURR", F.lit(HOLDOUT_MODULUS))
    scores = with_score(fit_classifier(inputs.where(use > 1), names), inputs)
    seen = scores.where((use == 1) & F.col("TARGET").isNotNull()).withColumn("TARGET", F.col("TARGET").cast("double"))
    if seen.isEmpty():
        return scores.withColumn("default_probability", F.col("score"))
    rates = IsotonicRegression(featuresCol="score", labelCol="TARGET", predictionCol="default_probability").fit(seen)
    return rates.transform(scores)


def reliability(scores: DataFrame, steps: int = 20) -> DataFrame:
    """Predicted against actual default rates of held-out clients, by predicted probability."""
    held_out = scores.where((F.pmod("SK_ID_CURR", F.lit(HOLDOUT_MODULUS)) == 0) & F.col("TARGET").isNotNull())
    step = F.least(F.floor(F.col("default_probability") * steps), F.lit(steps - 1)) / steps
    return held_out.groupBy(step.alias("probability_from")).agg(
        F.count("*").alias("clients"), F.avg("default_probability").alias("predicted_rate"), F.avg("TARGET").alias("actual_rate")
    )


def _steady(buckets: Sequence[tuple], sign: int) -> tuple[list[list[tuple]], Fraction]:
    """Neighbouring buckets (clients, defaults, ...) merged until rates strictly rise (or fall, for -1).

    Also returns the weighted sum of squared differences between the buckets' rates
    and their group's; merging whatever is out of order keeps it at its least.
    """
    def rate(group: Sequence[tuple]) -> Fraction:
        return Fraction(sum(b[1] for b in group), sum(b[0] for b in group))

    groups: list[list[tuple]] = []
    for bucket in buckets:
        groups.append([bucket])
        while len(groups) > 1 and sign * rate(groups[-2]) >= sign * rate(groups[-1]):
            groups[-2:] = [groups[-2] + groups[-1]]
    return groups, sum((b[0] * (Fraction(b[1], b[0]) - rate(g)) ** 2 for g in groups for b in g), Fraction(0))


def feature_risk_bins(matrix: DataFrame, features: Sequence[str] = FEATURE_COLUMNS) -> DataFrame:
    """(feature_name, bin, min_value, max_value, clients, defaults, default_rate) for every feature.

    Ten rank buckets per feature are counted in Spark; the few bucket rows are then
    merged until their default rates steadily rise or steadily fall, whichever fits
    better.  Bin 0 holds clients without a value.
    """
    values = matrix.select("TARGET", *(rounded_value(f).alias(f) for f in features))
    buckets: dict[str, list[tuple]] = {f: [] for f in features}
    for r in default_rate_by_feature_decile(values, features).orderBy("feature_name", "bucket").collect():
        buckets[r.feature_name].append((r.clients, r.defaults, r.min_value, r.max_value))
    default = (F.col("TARGET") == 1).cast("int")
    missing = values.agg(*(F.struct(F.count_if(F.col(f).isNull()).alias("clients"), F.coalesce(F.sum(F.when(F.col(f).isNull(), default)), F.lit(0)).alias("defaults")).alias(f) for f in features)).first()
    rows = []
    for f in features:
        if missing[f].clients:
            rows.append((f, 0, None, None, *missing[f], missing[f].defaults / missing[f].clients))
        rising, falling = _steady(buckets[f], 1), _steady(buckets[f], -1)
        groups = falling[0] if round(float(falling[1]), 9) < round(float(rising[1]), 9) else rising[0]
        for k, group in enumerate(groups, 1):
            clients, defaults = (sum(b[i] for b in group) for i in (0, 1))
            rows.append((f, k, group[0][2], group[-1][3], clients, defaults, defaults / clients))
    return matrix.sparkSession.createDataFrame(rows, "feature_name string, bin int, min_value double, max_value double, clients long, defaults long, default_rate double")
