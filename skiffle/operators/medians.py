"""Exact medians per group without bringing a group's values together.

Equal values are counted first.  Each group's values are cut into ranges at its
approximate quantiles and the ranges are counted, which tells the ranges that
hold its one or two middle values.  Only those are looked at further, and cut
into ranges again while they hold many different values.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skiffle.session import ensure_checkpoint_dir

RANGES = 64
#: Different values of one group that are sorted in one task, at most.
SORTED_VALUES = 1_000_000


def _same(a: str, b: str, names: Sequence[str]) -> Column:
    """Equality of named columns of two aliased frames, nulls being equal."""
    return reduce(Column.__and__, [F.col(f"{a}.{n}").eqNullSafe(F.col(f"{b}.{n}")) for n in names])


def _middle(before: Column, count: Column, total: Column) -> Column:
    """True where ``count`` rows after ``before`` others hold one of the two middle ranks of ``total`` rows."""
    return (before <= F.floor(total / 2)) & (before + count > F.floor((total - 1) / 2))


def _narrowed(counts: DataFrame, groups: Sequence[str], ranges: int) -> DataFrame:
    """The values in those ranges of each group that hold its middle, with the rows known to lie below them."""
    shares = [i / ranges for i in range(1, ranges)]
    cuts = counts.groupBy(*groups).agg(F.percentile_approx("value", shares).alias("cuts"))
    ranged = counts.alias("c").join(cuts.alias("q"), _same("c", "q", groups)).select(
        "c.*", F.size(F.filter("q.cuts", lambda cut: cut < F.col("c.value"))).alias("range")
    )
    totals = ranged.groupBy(*groups, "range").agg(F.sum("n").alias("n"), F.max("below").alias("below"), F.max("total").alias("total"))
    earlier = Window.partitionBy(*groups).orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    totals = totals.withColumn("below", F.col("below") + F.coalesce(F.sum("n").over(earlier), F.lit(0)))
    kept = totals.where(_middle(F.col("below"), F.col("n"), F.col("total"))).drop("n", "total")
    # Two neighbouring ranges can hold one middle value each; ranks are counted from the lower one.
    kept = kept.withColumn("below", F.min("below").over(Window.partitionBy(*groups)))
    joined = ranged.alias("r").join(kept.alias("k"), _same("r", "k", [*groups, "range"]))
    return joined.select(*[f"r.{c}" for c in (*groups, "value", "n", "total")], "k.below")


def group_medians(
    df: DataFrame, keys: Sequence[str], values: Sequence[str], ranges: int = RANGES, sorted_values: int = SORTED_VALUES
) -> DataFrame:
    """One row per distinct ``keys`` with the exact median of each value column, as doubles.

    Nulls are ignored; the median of an even number of values is the average of
    the two middle ones, and that of none is null.  Null keys form a group.
    """
    ensure_checkpoint_dir(df.sparkSession)
    groups = [*keys, "measure"]
    pairs = F.array(*[F.struct(F.lit(v).alias("measure"), F.col(v).cast("double").alias("value")) for v in values])
    long = df.select(*keys, F.explode(pairs).alias("p")).select(*keys, "p.measure", "p.value")
    # Groups without any value stay as a row with a null value, so that they keep their result row.
    counts = long.groupBy(*groups, "value").agg(F.count(F.lit(1)).alias("n")).checkpoint()
    known = counts.where(F.col("value").isNotNull())
    totals = known.groupBy(*groups).agg(F.sum("n").alias("total"), F.count(F.lit(1)).alias("different"))
    middle = known.alias("c").join(totals.alias("t"), _same("c", "t", groups)).select(
        *[f"c.{c}" for c in (*groups, "value", "n")], "t.total", F.lit(0).cast("bigint").alias("below")
    )
    most = totals.agg(F.max("different")).first()[0] or 0
    while most > max(sorted_values, 2):  # the two middle values can lie in different ranges
        middle = _narrowed(middle, groups, ranges).checkpoint()
        most = middle.groupBy(*groups).agg(F.count(F.lit(1)).alias("different")).agg(F.max("different")).first()[0]
    within = Window.partitionBy(*groups).orderBy("value").rowsBetween(Window.unboundedPreceding, -1)
    before = F.col("below") + F.coalesce(F.sum("n").over(within), F.lit(0))
    ranked = middle.withColumn("before", before).where(_middle(F.col("before"), F.col("n"), F.col("total")))
    both = ranked.select(*groups, "value").unionByName(counts.select(*groups, F.lit(None).cast("double").alias("value")).distinct())
    return both.groupBy(*keys).agg(*[F.avg(F.when(F.col("measure") == v, F.col("value"))).alias(v) for v in values])
