"""Named readings tables that other jobs and SQL users read, and the history of corrected readings."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skiffle.functions.scalar import year_of
from skiffle.plans.air import latest_readings
from skiffle.session import fresh_path
from skiffle.sources.keyed import KeyedTable
from skiffle.sources.schemas import AIR_READINGS_SCHEMA, READING_KEY
from skiffle.sources.tables import named_table_replace, read_table, table_scan

WAREHOUSE = "air_warehouse"
RAW_TABLE, CORRECTED_TABLE, SUMMARY_TABLE = "readings_raw", "readings_corrected", "site_years"
SITE = ["state_code", "county_code", "site_num"]
VERSION = "date_of_last_change"


def corrected_readings(readings: DataFrame) -> DataFrame:
    """One row per reading, its latest version; a mean that is NaN counts as missing."""
    mean = F.col("arithmetic_mean")
    return latest_readings(readings.withColumn("arithmetic_mean", F.when(~F.isnan(mean), mean)))


def site_years(corrected: DataFrame) -> DataFrame:
    """Per site, pollutant code and year: the number of readings, their mean and the highest one."""
    x = F.col("arithmetic_mean").cast("double")
    return corrected.groupBy(*SITE, "parameter_code", year_of("date_local").alias("year")).agg(
        F.count(F.lit(1)).alias("readings"), F.avg(x).alias("mean"), F.max(x).alias("highest")
    )


def refresh_warehouse(readings: DataFrame, database: str = WAREHOUSE) -> DataFrame:
    """Replace the named tables of raw readings, corrected readings and site years, each made from the one before.

    Returns the summary read back by its name.  A step that fails can be run
    again: every table is replaced as a whole and depends on ``readings`` alone.
    """
    spark = readings.sparkSession
    named_table_replace(readings, database, RAW_TABLE)
    named_table_replace(corrected_readings(table_scan(spark, database, RAW_TABLE)), database, CORRECTED_TABLE)
    named_table_replace(site_years(table_scan(spark, database, CORRECTED_TABLE)), database, SUMMARY_TABLE)
    return table_scan(spark, database, SUMMARY_TABLE)


# ---------------------------------------------------------------- history


class ReadingsHistory:
    """Every version of each reading, with the dates between which it held.

    Loads are added in any order and may overlap.  Each is stored with the
    ``valid_to`` of its own versions; of several loads it is worked out anew when
    the table is read, so a version that arrives late takes its place between
    those already stored.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        mean = F.col("arithmetic_mean")
        versions = Window.partitionBy(*READING_KEY).orderBy(F.col(VERSION).asc_nulls_first())
        self._versions = KeyedTable(
            spark, path, [*READING_KEY, VERSION], ["arithmetic_mean"], AIR_READINGS_SCHEMA,
            rank=F.when(mean.isNull(), 0).when(F.isnan(mean), 1).otherwise(2), deal_by=READING_KEY,
            added={"valid_to": F.lead(VERSION).over(versions)},
        )

    def add(self, readings: DataFrame) -> None:
        """Add a load.  Of several rows of one version the one with the greatest mean stands for it."""
        self._versions.merge(readings)

    def read(self) -> DataFrame:
        """All versions with ``valid_to``: the change date of the next version, null for the latest."""
        return self._versions.read()

    def as_of(self, day: date) -> DataFrame:
        """The readings as they stood on ``day``, at most one row each."""
        begun = F.col(VERSION).isNull() | (F.col(VERSION) <= F.lit(day))
        held = F.col("valid_to").isNull() | (F.col("valid_to") > F.lit(day))
        return self.read().where(begun & held).drop("valid_to")


# ------------------------------------------------- runnable jobs (spark, tables_dir)


def air_warehouse_refresh(spark: SparkSession, tables_dir: str, database: str = WAREHOUSE) -> DataFrame:
    return refresh_warehouse(read_table(spark, tables_dir, "air_readings"), database)


def air_readings_history(spark: SparkSession, tables_dir: str, table_path: str | None = None) -> DataFrame:
    """Add all readings to the history at ``table_path``, or to a new one, and return it."""
    history = ReadingsHistory(spark, table_path or fresh_path(spark, "tables", "air_readings_history"))
    history.add(read_table(spark, tables_dir, "air_readings"))
    return history.read()


# ------------------------------------------------------------ reference SQL
# DuckDB statements over a view named air_readings.

_KEY = ", ".join(READING_KEY)

SITE_YEARS_SQL = f"""
WITH r AS (SELECT * EXCLUDE (arithmetic_mean), CASE WHEN isnan(arithmetic_mean) THEN NULL ELSE arithmetic_mean END AS m FROM air_readings),
latest AS (
  SELECT * FROM r
  QUALIFY row_number() OVER (PARTITION BY {_KEY} ORDER BY date_of_last_change DESC NULLS LAST, m DESC NULLS LAST) = 1)
SELECT state_code, county_code, site_num, parameter_code, CAST(year(date_local) AS INTEGER) AS year, count(*) AS readings,
       avg(CAST(m AS DOUBLE)) AS mean, CAST(max(m) AS DOUBLE) AS highest
FROM latest GROUP BY ALL
"""

# The columns that are fixed when several rows of one version tie.
HISTORY_SQL = f"""
WITH v AS (
  SELECT * FROM air_readings
  QUALIFY row_number() OVER (
    PARTITION BY {_KEY}, date_of_last_change
    ORDER BY CASE WHEN arithmetic_mean IS NULL THEN 0 WHEN isnan(arithmetic_mean) THEN 1 ELSE 2 END DESC, arithmetic_mean DESC) = 1)
SELECT {_KEY}, date_of_last_change, arithmetic_mean,
       lead(date_of_last_change) OVER (PARTITION BY {_KEY} ORDER BY date_of_last_change NULLS FIRST) AS valid_to
FROM v
"""
