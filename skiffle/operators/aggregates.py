"""Grouped and global aggregates.

Every grouped aggregate here is decomposable (count, sum, min, max, average),
so Spark combines rows map-side before the shuffle and a hot key costs no more
than a cold one.  Totals used as denominators are scalar subqueries: computed
once, inlined as a literal, never joined.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def group_mean(df: DataFrame, keys: Sequence[Column | str], value: Column | str, alias: str = "mean") -> DataFrame:
    """Unweighted mean of ``value`` (as double) per group; null when every value is null."""
    return df.groupBy(*keys).agg(F.avg(_col(value).cast("double")).alias(alias))


def group_count(df: DataFrame, key: Column | str, alias: str | None = None) -> DataFrame:
    """Rows per distinct value of ``key``; null is a group of its own."""
    k = _col(key)
    if alias:
        k = k.alias(alias)
    return df.groupBy(k).agg(F.count(F.lit(1)).alias("count"))


def group_count_nested(df: DataFrame, fields: Mapping[str, str], name: str = "_id") -> DataFrame:
    """Rows per value of a named, nested key ``{field: column}``."""
    key = F.struct(*[F.col(c).alias(f) for f, c in fields.items()]).alias(name)
    return df.groupBy(key).agg(F.count(F.lit(1)).alias("count"))


def labelled_count(df: DataFrame, label: str, label_name: str = "label") -> DataFrame:
    """Count under a constant key: one row, or no row at all when ``df`` is empty."""
    return df.groupBy(F.lit(label).alias(label_name)).agg(F.count(F.lit(1)).alias("count"))


def row_count(df: DataFrame) -> Column:
    """Number of rows of ``df`` as a scalar-subquery column."""
    return df.agg(F.count(F.lit(1))).scalar()


def group_percent(
    df: DataFrame,
    key: Column | str,
    alias: str,
    total_of: DataFrame | None = None,
) -> DataFrame:
    """Count per group and its share of all rows, ``count * 100 / N`` as a double.

    ``N`` is the row count of ``total_of`` (default: ``df`` itself), taken
    before any limit, so a top-1 result still reports its share of the whole.
    """
    counts = group_count(df, key, alias)
    total = row_count(total_of if total_of is not None else df)
    return counts.withColumn("percentage", F.col("count") * F.lit(100.0) / total)


def global_max(df: DataFrame, expr: Column | str, alias: str = "max") -> DataFrame:
    """Maximum of an expression over the whole frame."""
    return df.agg(F.max(_col(expr)).alias(alias))


def count_where(df: DataFrame, by: Sequence[str] = (), **predicates: Column) -> DataFrame:
    """Count rows satisfying each predicate, all in one aggregation pass."""
    aggs = [F.count_if(p).alias(name) for name, p in predicates.items()]
    return df.groupBy(*by).agg(*aggs) if by else df.agg(*aggs)


def column_stats(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Count, mean, sample standard deviation and sum of each column, in one pass.

    Returns one row with ``<col>_n``, ``<col>_mean``, ``<col>_sd`` and ``<col>_total``.
    """
    aggs = []
    for c in cols:
        v = F.col(c).cast("double")
        aggs += [
            F.count(v).alias(f"{c}_n"),
            F.avg(v).alias(f"{c}_mean"),
            F.stddev_samp(v).alias(f"{c}_sd"),
            F.sum(v).alias(f"{c}_total"),
        ]
    return df.agg(*aggs)


def series_stats(long: DataFrame, series: str, value: str) -> DataFrame:
    """Count, mean, sample deviation and sum per series of a long frame.

    ``sd`` is null below two values (not NaN), ``mean`` and ``total`` are null
    with no values.
    """
    v = F.col(value).cast("double")
    n = F.count(v)
    return long.groupBy(series).agg(
        n.alias("n"),
        F.avg(v).alias("mean"),
        F.when(n >= 2, F.stddev_samp(v)).alias("sd"),
        F.sum(v).alias("total"),
    )
