"""Reshaping and whole-column transforms: melt, z-scores, shares, ordered series.

Column-wide statistics are computed with a grouped aggregate and joined back on
the series key (adaptive execution broadcasts that small side), or taken as a
scalar subquery for a single global figure.  Nothing collects data to the
driver.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skiffle.operators.aggregates import column_stats, series_stats


def melt(
    df: DataFrame,
    ids: Sequence[str],
    var_name: str,
    value_name: str,
    values: Sequence[str] | None = None,
    drop_null: bool = True,
) -> DataFrame:
    """Turn the non-id columns into (id..., var, value) rows.

    Missing values give no row unless ``drop_null`` is false; Spark's
    ``unpivot`` alone would keep them.
    """
    cols = list(values) if values is not None else [c for c in df.columns if c not in ids]
    long = df.unpivot(list(ids), cols, var_name, value_name)
    return long.where(F.col(value_name).isNotNull()) if drop_null else long


def standardize(long: DataFrame, series: str, value: str, out: str) -> DataFrame:
    """Z-score ``value`` within each series: ``(x - mean) / sample sd``.

    Nulls are skipped when taking the statistics.  The result is null where
    the value is null, the series has fewer than two values, or its deviation
    is zero.
    """
    stats = series_stats(long, series, value).select(series, F.col("mean").alias("__m"), F.col("sd").alias("__s"))
    x = F.col(value).cast("double")
    z = F.when(x.isNotNull() & F.col("__s").isNotNull() & (F.col("__s") != 0), (x - F.col("__m")) / F.col("__s"))
    return long.join(stats, on=series, how="left").withColumn(out, z).drop("__m", "__s")


def standardize_bounded(long: DataFrame, series: str, value: str, out: str) -> DataFrame:
    """:func:`standardize` for frames with few rows per series (aggregates, yearly panels).

    The statistics are windows partitioned by series, so the input is read
    once instead of once for the statistics and once for the join.  Use
    :func:`standardize` when a series may hold a large share of the rows.
    """
    w = Window.partitionBy(series)
    x = F.col(value).cast("double")
    n = F.count(x).over(w)
    m = F.avg(x).over(w)
    sd = F.when(n >= 2, F.stddev_samp(x).over(w))
    z = F.when(x.isNotNull() & sd.isNotNull() & (sd != 0), (x - m) / sd)
    return long.withColumn(out, z)


def apply_columns(
    df: DataFrame,
    cols: Sequence[str],
    fn: Callable[[Column, dict[str, Column]], Column],
    keep: Sequence[str] = (),
) -> DataFrame:
    """Apply ``fn(column, stats)`` to each column, where ``stats`` holds its global
    ``mean``, ``sd``, ``total`` and ``n``.  All statistics come from one aggregate."""
    if not cols:
        return df.select(*keep)
    whole = column_stats(df, cols).select(F.struct("*")).scalar()
    out = [F.col(k) for k in keep]
    for c in cols:
        stats = {s: whole.getField(f"{c}_{s}") for s in ("mean", "sd", "total", "n")}
        out.append(fn(F.col(c).cast("double"), stats).alias(c))
    return df.select(*out)


def zscore_columns(df: DataFrame, cols: Sequence[str], keep: Sequence[str] = ()) -> DataFrame:
    """Z-score every column of a wide frame across its rows."""

    def z(v: Column, s: dict[str, Column]) -> Column:
        return F.when((s["n"] >= 2) & (s["sd"] != 0), (v - s["mean"]) / s["sd"])

    return apply_columns(df, cols, z, keep)


def share_of_total(df: DataFrame, value: str, out: str = "share", by: Sequence[str] = ()) -> DataFrame:
    """Divide ``value`` by the sum of the non-null values (of its group, with ``by``).

    Null where the value is null or the sum is zero; non-null shares sum to one.
    """
    v = F.col(value).cast("double")
    if by:
        totals = df.groupBy(*by).agg(F.sum(v).alias("__total"))
        joined = df.join(totals, on=list(by), how="left")
        total = F.col("__total")
    else:
        joined = df
        total = df.agg(F.sum(v)).scalar()
    # try_divide gives null for a null value and for a zero total, with one reference to the total.
    return joined.withColumn(out, F.try_divide(v, total)).drop("__total")


def series_points(df: DataFrame, series: str, x: str, keep: Sequence[str] = ()) -> DataFrame:
    """Number the points of each series 1, 2, 3... by ascending ``x`` without gaps."""
    w = Window.partitionBy(series).orderBy(F.col(x).asc_nulls_last(), *[F.col(k) for k in keep])
    return df.withColumn("position", F.row_number().over(w).cast("int"))


def stacked_shares(df: DataFrame, category: str, share: str) -> DataFrame:
    """Stack categories into a whole: each slice's start and end, in category order.

    ``df`` holds one row per category (an aggregated composition, so its size
    is the number of categories); rows with a null share are dropped first.
    """
    kept = df.where(F.col(share).isNotNull())
    w = Window.orderBy(F.col(category)).rowsBetween(Window.unboundedPreceding, -1)
    start = F.coalesce(F.sum(share).over(w), F.lit(0.0))
    return kept.withColumn("slice_start", start).withColumn("slice_end", F.col("slice_start") + F.col(share))
