"""Classification metrics as Spark aggregations.

Confusion counts are four ``count_if`` aggregates in one pass.  Rates divide
with ``try_divide``, so an undefined ratio is null rather than an error.  The
score-based AUC is the Mann-Whitney statistic: scores are grouped into
distinct values with their positive and negative counts, and a running sum of
negatives over ascending scores (:func:`prefix_sum`, spread over score
ranges) gives each positive's number of lower-scored negatives, ties
counting half.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skiffle.operators.ordered import prefix_sum

RATE_COLUMNS = ["precision", "accuracy", "tpr", "fnr", "fpr", "tnr"]


def _tally(cond: Column, weight: str | None) -> Column:
    if weight is None:
        return F.count_if(cond)
    return F.coalesce(F.sum(F.when(cond, F.col(weight))), F.lit(0)).cast("bigint")


def confusion_counts(
    scored: DataFrame,
    by: Sequence[str] = (),
    predicted: str = "predicted",
    label: str = "label",
    weight: str | None = None,
) -> DataFrame:
    """TP, TN, FP and FN (bigint) per group, in one aggregation.

    With ``weight`` each row stands for that many rows (compressed patterns).
    """
    p, y = F.col(predicted), F.col(label)
    aggs = [
        _tally((p == 1) & (y == 1), weight).alias("tp"),
        _tally((p == 0) & (y == 0), weight).alias("tn"),
        _tally((p == 1) & (y == 0), weight).alias("fp"),
        _tally((p == 0) & (y == 1), weight).alias("fn"),
    ]
    return scored.groupBy(*by).agg(*aggs) if by else scored.agg(*aggs)


def _ratio(a: Column, b: Column) -> Column:
    return F.try_divide(a.cast("double"), b.cast("double"))


def rate_columns(tp: Column, tn: Column, fp: Column, fn: Column) -> dict[str, Column]:
    """Accuracy, precision, TPR, FNR, FPR and TNR from counts; null where undefined."""
    return {
        "precision": _ratio(tp, tp + fp),
        "accuracy": _ratio(tp + tn, tp + tn + fp + fn),
        "tpr": _ratio(tp, tp + fn),
        "fnr": _ratio(fn, tp + fn),
        "fpr": _ratio(fp, tn + fp),
        "tnr": _ratio(tn, tn + fp),
    }


def label_auc(tp: Column, tn: Column, fp: Column, fn: Column) -> Column:
    """AUC of 0/1 predictions used as scores: ``(TPR + TNR) / 2``, null with one class."""
    r = rate_columns(tp, tn, fp, fn)
    return (r["tpr"] + r["tnr"]) / F.lit(2.0)


def with_rates(counts: DataFrame) -> DataFrame:
    """Add the six rates and the label-based ``auc`` to a frame of counts."""
    tp, tn, fp, fn = (F.col(c) for c in ("tp", "tn", "fp", "fn"))
    out = counts
    for name, expr in rate_columns(tp, tn, fp, fn).items():
        out = out.withColumn(name, expr)
    return out.withColumn("auc", label_auc(tp, tn, fp, fn))


def score_auc(
    scored: DataFrame,
    by: Sequence[str] = (),
    score: str = "probability",
    label: str = "label",
    weight: str | None = None,
) -> DataFrame:
    """Chance that a random positive scores above a random negative (ties half), per group.

    Null for a group that lacks either class.
    """
    by = list(by)
    grouped = scored.groupBy(*by, score).agg(
        _tally(F.col(label) == 1, weight).alias("__pos"), _tally(F.col(label) == 0, weight).alias("__neg")
    )
    below = prefix_sum(grouped, score, "__neg", "__below", by)
    credited = below.withColumn("__c", F.col("__pos") * (F.col("__below") + F.col("__neg") * F.lit(0.5)))
    aggs = [F.sum("__c").alias("__c"), F.sum("__pos").alias("__p"), F.sum("__neg").alias("__n")]
    totals = credited.groupBy(*by).agg(*aggs) if by else credited.agg(*aggs)
    auc = F.when((F.col("__p") > 0) & (F.col("__n") > 0), F.col("__c") / (F.col("__p") * F.col("__n")))
    return totals.select(*by, auc.alias("auc_probability"))


def weighted_class_metrics(counts: DataFrame) -> DataFrame:
    """Accuracy and label-frequency-weighted precision, TPR and FPR over both classes.

    For class c: precision is predicted-c-and-labelled-c over predicted c, TPR
    is that over labelled c, FPR is predicted c among rows not labelled c over
    those rows; a zero denominator gives 0.
    """
    tp, tn, fp, fn = (F.col(c).cast("double") for c in ("tp", "tn", "fp", "fn"))
    n = tp + tn + fp + fn

    def safe(a: Column, b: Column) -> Column:
        return F.when(b == 0, F.lit(0.0)).otherwise(F.try_divide(a, b))

    w1, w0 = safe(tp + fn, n), safe(tn + fp, n)
    precision = w1 * safe(tp, tp + fp) + w0 * safe(tn, tn + fn)
    tpr = w1 * safe(tp, tp + fn) + w0 * safe(tn, tn + fp)
    fpr = w1 * safe(fp, tn + fp) + w0 * safe(fn, tp + fn)
    return counts.select(
        safe(tp + tn, n).alias("accuracy"),
        precision.alias("weighted_precision"),
        tpr.alias("weighted_tpr"),
        fpr.alias("weighted_fpr"),
        (F.lit(1.0) - tpr).alias("one_minus_tpr"),
        (F.lit(1.0) - fpr).alias("one_minus_fpr"),
    )
