"""Choosing the features of the logistic classifier by leave-one-out validation.

Every non-empty set of features is judged by how likely its held-out fits find
the true outcomes.  The passengers' removal sets are collected once, over all
features; those of a smaller set follow from them, and passengers who look the
same in it share one fit.  The sets are judged side by side, as their Spark
jobs are small and independent.
"""

from __future__ import annotations

from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skiffle.models.holdout_series import power_sums
from skiffle.models.logistic import FitError, ModelFit, compress, fit_models, softplus
from skiffle.models.passengers import FEATURES
from skiffle.models.saved import LogisticModel
from skiffle.models.validation import PATTERN, _persist, _refit, _signatures

#: Losses this close to the lowest count as equal to it.
SAME_LOSS = 1e-9


@dataclass(frozen=True)
class Judged:
    """A set of features, its mean held-out loss and its fit on all rows; both are None without a maximiser."""

    features: tuple[str, ...]
    loss: float | None = None
    fit: ModelFit | None = None

    @property
    def name(self) -> str:
        return "+".join(self.features)


def _heldout_loss(sets: DataFrame, models: DataFrame, features: Sequence[str]) -> float:
    """Sum over all rows of minus the log of the probability that the fit without them gives to their label."""

    def loss(r):
        margin = sum((F.col(f"b{j}") * r[f] for j, f in enumerate(features)), F.lit(0.0))
        return r["c"] * softplus((F.lit(1.0) - F.lit(2.0) * r["label"]) * margin)

    per_set = F.aggregate("removed", F.lit(0.0), lambda total, r: total + loss(r))
    return sets.join(models, "sig").agg(F.sum(F.col("passengers") * per_set)).first()[0]


def judge(patterns: DataFrame, removals: DataFrame, features: Sequence[str], tol: float = 1e-9, max_iter: int = 50) -> Judged:
    """Leave-one-out loss of the classifier on ``features``.

    ``patterns`` are the weighted patterns of all rows, ``removals`` the
    distinct ``removed`` patterns with the number of ``passengers`` that have them.
    """
    columns = ["label", *features]
    mine = _persist(patterns.groupBy(*columns).agg(F.sum("w").alias("w")))
    narrow = F.sort_array(F.transform("removed", lambda r: F.struct(*[r[c].alias(c) for c in [*columns, "c"]])))
    sets = removals.select(narrow.alias("removed"), "passengers").groupBy("removed").agg(F.sum("passengers").alias("passengers"))
    sets = _persist(sets.withColumn("sig", F.sha2(F.to_json("removed"), 256)))
    try:
        fit = fit_models(mine.withColumn("model", F.lit(0)), features)[0]
        models = _refit(sets, mine, power_sums(mine, features, fit.coefficients), tol, max_iter, features=features)
    except FitError:
        return Judged(tuple(features))
    return Judged(tuple(features), _heldout_loss(sets, models, features) / fit.rows, fit)


def best_of(judged: Sequence[Judged]) -> Judged | None:
    """The set with the lowest loss; of equal ones the smallest, then the first by name.  None if no set has a loss."""
    known = [j for j in judged if j.loss is not None]
    if not known:
        return None
    lowest = min(j.loss for j in known)
    return min((j for j in known if j.loss <= lowest + SAME_LOSS), key=lambda j: (len(j.features), j.name.encode()))


def select_features(rows: DataFrame, model_path: str) -> DataFrame:
    """``features, log_loss, chosen`` of every set of classifier features; the chosen set's model is stored.

    A set has no loss if leaving out some passenger leaves collinear features or
    separable classes, as then no finite, unique fit exists.  If this holds for
    all sets, as it does without rows, none is chosen and nothing is stored.
    """
    spark = rows.sparkSession
    patterns = _persist(compress(rows, PATTERN))
    removals = _persist(_signatures(rows).groupBy("removed").agg(F.count(F.lit(1)).alias("passengers")))
    choices = [c for size in range(1, len(FEATURES) + 1) for c in combinations(FEATURES, size)]
    with ThreadPoolExecutor(len(choices)) as pool:
        judged = list(pool.map(lambda features: judge(patterns, removals, features), choices))
    best = best_of(judged)
    if best:
        LogisticModel(best.features, tuple(best.fit.coefficients), best.fit.rows).save(spark, model_path)
    return spark.createDataFrame([(j.name, j.loss, j is best) for j in judged], "features string, log_loss double, chosen boolean")
