"""GDP panel jobs: a wide yearly table (one column per country) reshaped and standardised.

The panel's header ends in a comma, which gives an unnamed, all-null
trailing column; country columns are every column except ``YEAR`` and such
unnamed ones.  Per-country statistics are one grouped aggregate over the long
form, joined back on the country.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skiffle.operators.aggregates import series_stats
from skiffle.operators.reshape import melt, series_points, standardize_bounded
from skiffle.sources.csv import csv_inferred
from skiffle.sources.tables import read_table

YEAR = "YEAR"
_UNNAMED = re.compile(r"^_c\d+$")


def country_columns(panel: DataFrame) -> list[str]:
    """Every named column except the year."""
    return [c for c in panel.columns if c != YEAR and not _UNNAMED.match(c)]


def gdp_long_from(panel: DataFrame) -> DataFrame:
    """One row per year and country with a value; missing values give no row."""
    long = melt(panel, [YEAR], "country", "gdp", values=country_columns(panel))
    return long.select(F.col(YEAR).cast("int").alias("year"), "country", F.col("gdp").cast("double"))


def scaled_long(panel: DataFrame) -> DataFrame:
    """Each country's values z-scored across its years, in long form; undefined scores give no row.

    A series has one value per year, so its statistics are windows over the
    long form and the panel is read once.
    """
    z = standardize_bounded(gdp_long_from(panel), "country", "gdp", "scaled_gdp")
    return z.where(F.col("scaled_gdp").isNotNull()).select("year", "country", "scaled_gdp")


def column_stats_long(panel: DataFrame) -> DataFrame:
    """Count, mean, sample deviation and sum of each country, including countries with no values."""
    long = melt(panel, [YEAR], "country", "gdp", values=country_columns(panel), drop_null=False)
    stats = series_stats(long, "country", "gdp")
    return stats.select("country", "n", "mean", "sd", "total")


def series_points_of(panel: DataFrame) -> DataFrame:
    """Each country as an ordered series of (position, year, gdp) points."""
    pts = series_points(gdp_long_from(panel), "country", "year")
    return pts.select(F.col("country").alias("series"), "position", "year", "gdp")


def load_panel(spark: SparkSession, csv_path: str) -> DataFrame:
    """Read the headed panel CSV: years with their inferred type, every country as a double.

    The empty trailing column is dropped.
    """
    panel = csv_inferred(spark, csv_path)
    return panel.select(*[F.col(f"`{c}`") if c == YEAR else F.col(f"`{c}`").cast("double").alias(c) for c in panel.columns])


# ------------------------------------------------- runnable jobs (spark, tables_dir)
# Each runner reads the stored tables under ``tables_dir`` and applies the
# DataFrame function of the same job above.


def _panel(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "gdp_panel")


def gdp_long(spark: SparkSession, tables_dir: str) -> DataFrame:
    return gdp_long_from(_panel(spark, tables_dir))


def gdp_scaled_long(spark: SparkSession, tables_dir: str) -> DataFrame:
    return scaled_long(_panel(spark, tables_dir))


def gdp_column_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return column_stats_long(_panel(spark, tables_dir))


def gdp_series_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    return series_points_of(_panel(spark, tables_dir))


# ------------------------------------------------------------ reference SQL
# DuckDB statements over a view named gdp_panel.

GDP_LONG_SQL = """
SELECT CAST(YEAR AS INTEGER) AS year, country, CAST(gdp AS DOUBLE) AS gdp
FROM (UNPIVOT (SELECT * EXCLUDE (_c13) FROM gdp_panel) ON COLUMNS(* EXCLUDE (YEAR)) INTO NAME country VALUE gdp)
WHERE gdp IS NOT NULL
"""

GDP_SCALED_LONG_SQL = f"""
WITH l AS ({GDP_LONG_SQL}),
s AS (SELECT country, avg(gdp) AS m, CASE WHEN count(gdp) >= 2 THEN stddev_samp(gdp) END AS sd FROM l GROUP BY country)
SELECT year, country, (gdp - m) / sd AS scaled_gdp FROM l JOIN s USING (country)
WHERE sd IS NOT NULL AND sd <> 0
"""

GDP_COLUMN_STATS_SQL = """
WITH l AS (
  SELECT country, CAST(gdp AS DOUBLE) AS gdp
  FROM (SELECT * EXCLUDE (_c13) FROM gdp_panel) UNPIVOT INCLUDE NULLS (gdp FOR country IN (COLUMNS(* EXCLUDE (YEAR)))))
SELECT country, count(gdp) AS n, avg(gdp) AS mean, CASE WHEN count(gdp) >= 2 THEN stddev_samp(gdp) END AS sd,
       sum(gdp) AS total
FROM l GROUP BY country
"""

GDP_SERIES_POINTS_SQL = f"""
WITH l AS ({GDP_LONG_SQL})
SELECT country AS series, CAST(row_number() OVER (PARTITION BY country ORDER BY year) AS INTEGER) AS position, year, gdp
FROM l
"""
