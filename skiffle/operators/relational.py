"""Relational building blocks: projection, filters, joins, sorts and unions.

Every function takes and returns a DataFrame so jobs can chain them with
``DataFrame.transform``.  Filters are plain Catalyst predicates, so a filter on
a stored column reaches the Parquet scan as a pushed filter.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def project_alias(df: DataFrame, *keep: str, **exprs: Column | str) -> DataFrame:
    """Select columns by name and add computed columns under new names."""
    cols = [F.col(k) for k in keep]
    cols += [_col(v).alias(k) for k, v in exprs.items()]
    return df.select(*cols)


def select_positions(df: DataFrame, positions: Iterable[int | tuple[int, int]]) -> DataFrame:
    """Select columns by 1-based position; a pair ``(a, b)`` is an inclusive range."""
    names = df.columns
    picked: list[str] = []
    for p in positions:
        if isinstance(p, tuple):
            lo, hi = p
            picked.extend(names[i - 1] for i in range(lo, hi + 1))
        else:
            picked.append(names[p - 1])
    return df.select(*[F.col(n) for n in picked])


def rename_all(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Rename every column, in order."""
    if len(names) != len(df.columns):
        raise ValueError(f"expected {len(df.columns)} names, got {len(names)}")
    return df.toDF(*names)


def derived_table(spark, sql: str, args: Mapping[str, object] | None = None, **frames: DataFrame) -> DataFrame:
    """Run SQL whose FROM clauses name DataFrames passed as keyword arguments.

    Values for the ``:name`` markers of the text come in ``args``; they are
    bound as values and never become part of the text.

    ``derived_table(spark, "SELECT year, avg(x) FROM {r} GROUP BY year", r=readings)``;
    subqueries in FROM are planned and flattened by Catalyst like any other.
    """
    return spark.sql(sql, dict(args or {}), **frames)


def filter_map(df: DataFrame, predicate: Column, exprs: Mapping[str, Column]) -> DataFrame:
    """Keep rows matching ``predicate`` and compute named columns from them, in one projection."""
    return df.where(predicate).select(*[e.alias(n) for n, e in exprs.items()])


def holdout_by_key(df: DataFrame, key: str, value: object) -> tuple[DataFrame, DataFrame]:
    """Split into (rows whose ``key`` equals ``value``, all other rows, nulls included)."""
    hit = F.col(key).eqNullSafe(F.lit(value))
    return df.where(hit), df.where(~hit)


def filter_equals(df: DataFrame, conditions: Mapping[str, object]) -> DataFrame:
    """Keep rows where every column equals its constant exactly (case and spaces count)."""
    if not conditions:
        return df
    pred = reduce(lambda a, b: a & b, [F.col(c) == F.lit(v) for c, v in conditions.items()])
    return df.where(pred)


def filter_like(df: DataFrame, column: str, pattern: str, case_sensitive: bool = True) -> DataFrame:
    """SQL LIKE filter; ``%`` and ``_`` are the only wildcards, a dot is literal."""
    c = F.col(column)
    return df.where(c.like(pattern) if case_sensitive else c.ilike(pattern))


def filter_year(df: DataFrame, column: str, year: int) -> DataFrame:
    """Keep one calendar year, written as a half-open date range.

    A range on the raw column reaches the Parquet reader as a pushed filter,
    which ``year(col) = y`` would not.
    """
    lo, hi = _dt.date(year, 1, 1), _dt.date(year + 1, 1, 1)
    c = F.col(column)
    return df.where((c >= F.lit(lo)) & (c < F.lit(hi)))


def filter_not_equals(df: DataFrame, column: str, value: object) -> DataFrame:
    """Drop rows whose column equals ``value``; nulls are kept."""
    return df.where(~F.col(column).eqNullSafe(F.lit(value)))


def natural_join(left: DataFrame, right: DataFrame) -> DataFrame:
    """Inner equi-join on every column name the two sides share."""
    shared = [c for c in left.columns if c in right.columns]
    if not shared:
        raise ValueError("natural_join needs at least one shared column")
    return left.join(right, on=shared, how="inner")


def rows_at_max(df: DataFrame, value: str, by: Sequence[str] = ()) -> DataFrame:
    """Keep every row whose ``value`` equals the maximum of its group; ties all stay.

    The maximum is a partial (map-side) aggregate, then a left-semi join on the
    group keys plus the value keeps the winning rows with their repeats.
    Joining on the value as well spreads a hot group over many partitions,
    and adaptive execution broadcasts the small side of maxima when it fits.
    Rows whose value is null never qualify.
    """
    best = df.where(F.col(value).isNotNull()).groupBy(*by).agg(F.max(value).alias("__best"))
    l, r = df.alias("__l"), best.alias("__r")
    cond = [F.col(f"__l.{k}").eqNullSafe(F.col(f"__r.{k}")) for k in by]
    cond.append(F.col(f"__l.{value}") == F.col("__r.__best"))
    return l.join(r, on=reduce(lambda a, b: a & b, cond), how="left_semi")


def bind_columns(df: DataFrame, keep: Sequence[str], exprs: Mapping[str, Column]) -> DataFrame:
    """Id columns beside columns derived from the same frame, in one select."""
    return df.select(*[F.col(k) for k in keep], *[e.alias(n) for n, e in exprs.items()])


def union_all(*frames: DataFrame) -> DataFrame:
    """Concatenate frames by column name, keeping duplicates."""
    if not frames:
        raise ValueError("union_all needs at least one frame")
    return reduce(lambda a, b: a.unionByName(b), frames)


def sort_desc(df: DataFrame, measure: str, tiebreak: Sequence[str] = ()) -> DataFrame:
    """Order by a falling measure, ties by ascending keys (nulls first)."""
    return df.orderBy(F.col(measure).desc(), *[F.col(t).asc_nulls_first() for t in tiebreak])


def top_k(df: DataFrame, measure: str, tiebreak: Sequence[str] = (), k: int = 1) -> DataFrame:
    """The ``k`` rows with the largest measure; Spark plans this as a bounded top-k."""
    return sort_desc(df, measure, tiebreak).limit(k)
