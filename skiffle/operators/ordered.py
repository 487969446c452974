"""Running sums over a global order without funnelling rows into one task.

A window ordered over a whole table (no partition key) runs in a single
task.  :func:`prefix_sum` instead cuts the order into ranges at approximate
quantiles, sums each range, turns the per-range totals (a few rows per group)
into offsets, and finishes with windows partitioned by range.  The result is
exact; only the balance of the ranges depends on the approximation.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def range_bucket(df: DataFrame, order: str, buckets: int) -> F.Column:
    """Index of the quantile range holding each row's ``order`` value (0-based)."""
    if buckets <= 1:
        return F.lit(0)
    probs = [i / buckets for i in range(1, buckets)]
    cuts = df.agg(F.percentile_approx(F.col(order).cast("double"), probs, 10000)).first()[0] or []
    cuts = sorted(set(float(c) for c in cuts if c is not None))
    if not cuts:
        return F.lit(0)
    arr = F.array(*[F.lit(c) for c in cuts])
    return F.size(F.filter(arr, lambda c: c < F.col(order).cast("double")))


def prefix_sum(
    df: DataFrame, order: str, value: str, out: str, by: Sequence[str] = (), buckets: int = 64
) -> DataFrame:
    """Add ``out``: the sum of ``value`` over rows of the same group with a smaller ``order``.

    Rows must be unique per (group, order) value - aggregate ties first.
    """
    by = list(by)
    b = df.withColumn("__b", range_bucket(df, order, buckets))
    totals = b.groupBy(*by, "__b").agg(F.sum(value).alias("__t"))
    before = Window.partitionBy(*by).orderBy("__b").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.withColumn("__o", F.coalesce(F.sum("__t").over(before), F.lit(0))).drop("__t")
    within = Window.partitionBy(*by, "__b").orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    joined = b.join(offsets, on=[*by, "__b"], how="left")
    return joined.withColumn(out, F.col("__o") + F.coalesce(F.sum(value).over(within), F.lit(0))).drop("__b", "__o")
