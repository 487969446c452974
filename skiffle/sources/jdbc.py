"""Parallel reads from a relational database over JDBC.

A table is split into ranges of a numeric column, one task per range.  The
ranges are built so that together they select every row exactly once: the
first range is open below, the last open above, and rows whose split column is
null get a range of their own.  Values outside the chosen bounds therefore
land in the first or last range instead of being lost.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession


def range_predicates(column: str, lower: int, upper: int, num_ranges: int) -> list[str]:
    """WHERE clauses that split ``column`` into ``num_ranges`` ranges plus a null range.

    Every row satisfies exactly one clause, whatever its value.
    """
    if num_ranges < 1:
        raise ValueError("num_ranges must be at least 1")
    if upper < lower:
        lower, upper = upper, lower
    span = upper - lower
    n = max(1, min(num_ranges, span if span > 0 else 1))
    cuts = [lower + (span * i) // n for i in range(1, n)]
    preds: list[str] = []
    prev = None
    for c in cuts:
        preds.append(f"{column} < {c}" if prev is None else f"{column} >= {prev} AND {column} < {c}")
        prev = c
    preds.append(f"{column} IS NOT NULL" if prev is None else f"{column} >= {prev}")
    preds.append(f"{column} IS NULL")
    return preds


def column_bounds(spark: SparkSession, url: str, table: str, column: str, properties: Mapping[str, str]) -> tuple[int, int]:
    """Minimum and maximum of ``column``, computed by the database."""
    q = f"(SELECT MIN({column}) AS lo, MAX({column}) AS hi FROM {table}) bounds"
    row = spark.read.jdbc(url, q, properties=dict(properties)).first()
    lo, hi = row[0], row[1]
    return (int(lo or 0), int(hi or 0))


def jdbc_extract(
    spark: SparkSession,
    url: str,
    table: str,
    column: str,
    num_partitions: int,
    properties: Mapping[str, str] | None = None,
    lower: int | None = None,
    upper: int | None = None,
) -> DataFrame:
    """Copy ``table`` (or a parenthesised query with an alias) into the cluster in parallel.

    Bounds default to the column's minimum and maximum; any bounds are safe,
    since values outside them fall into the open first or last range.
    """
    props = dict(properties or {})
    if lower is None or upper is None:
        lo, hi = column_bounds(spark, url, table, column, props)
        lower = lo if lower is None else lower
        upper = hi if upper is None else upper
    preds = range_predicates(column, lower, upper, num_partitions)
    return spark.read.jdbc(url, table, predicates=preds, properties=props)
