"""Comparisons of cities with each other and with the nation, from yearly PM2.5 means."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skiffle.functions.names import canonical_key
from skiffle.functions.scalar import year_of
from skiffle.operators.labels import with_names
from skiffle.operators.relational import derived_table
from skiffle.plans.air import ALL_CITIES_TREND_SQL, CITIES_VS_NATION_SQL, DEFAULT_CITY, NATIONAL_TREND_SQL, cities_vs_nation, pm25_rows
from skiffle.sources.tables import read_table


def _finite(c: str) -> F.Column:
    return F.abs(c) < F.lit(float("inf"))


def trend_slopes(readings: DataFrame) -> DataFrame:
    """Per city and PM2.5 pollutant: how fast its yearly mean changes, beside the nation over the same years.

    Slopes are those of least-squares lines through yearly means, every year
    weighing the same.  The readings are summed once per city, year and
    pollutant; the national means add up those sums, rows without a city
    included.  Cities with fewer than two years that have both means are left out.
    """
    x = F.col("arithmetic_mean").cast("double")
    sums = pm25_rows(readings).groupBy(
        canonical_key("city_name").alias("_ck"), year_of("date_local").alias("year"), canonical_key("parameter_name").alias("_pk")
    ).agg(F.sum(x).alias("s"), F.count(x).alias("n"))
    national = sums.groupBy("year", "_pk").agg(F.try_divide(F.sum("s"), F.sum("n")).alias("national"))
    cities = sums.where(F.col("_ck").isNotNull()).withColumn("mean", F.try_divide("s", "n"))
    both = cities.join(national, ["year", "_pk"]).where(_finite("mean") & _finite("national"))
    slopes = both.groupBy("_ck", "_pk").agg(
        F.count(F.lit(1)).cast("int").alias("years"),
        F.min("year").alias("first_year"),
        F.max("year").alias("last_year"),
        F.regr_slope("mean", "year").alias("slope"),
        F.regr_slope("national", "year").alias("national_slope"),
    ).where(F.col("years") >= 2)
    named = with_names(with_names(slopes, "_ck", readings, "city_name", "city"), "_pk", readings, "parameter_name", "pollutant")
    return named.select("city", "pollutant", "years", "first_year", "last_year", "slope", "national_slope")


# The question as SQL: for each year of one city, how many other cities had cleaner air.
CITY_STANDING_QUERY = """
SELECT year, city_mean, other_cities, cleaner_cities, 2 * cleaner_cities > other_cities AS worse_than_most
FROM (
  SELECT own.year, own.city_mean, count(other.city_mean) AS other_cities,
         count_if(other.city_mean < own.city_mean) AS cleaner_cities
  FROM (SELECT year, city, city_mean FROM {means} WHERE lower(rtrim(city)) = lower(rtrim(:city))) AS own
  LEFT JOIN {means} AS other ON other.year = own.year AND other.city <> own.city
  GROUP BY own.year, own.city_mean)
"""


def city_standing(readings: DataFrame, city: str = DEFAULT_CITY) -> DataFrame:
    """Per year, whether the PM2.5 air of the named city is worse than in most other cities.

    ``city`` is bound as a value, so quotes or other signs in it are only ever
    compared as a name.  A city that does not occur gives no rows.
    """
    means = cities_vs_nation(readings).select("city", "year", "city_mean")
    known = means.where(F.col("city_mean").isNotNull() & ~F.isnan("city_mean"))
    return derived_table(readings.sparkSession, CITY_STANDING_QUERY, {"city": city}, means=known)


# ------------------------------------------------- runnable jobs (spark, tables_dir)


def air_trend_slopes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return trend_slopes(read_table(spark, tables_dir, "air_readings"))


def air_city_standing(spark: SparkSession, tables_dir: str, city: str = DEFAULT_CITY) -> DataFrame:
    return city_standing(read_table(spark, tables_dir, "air_readings"), city)


# ------------------------------------------------------------ reference SQL
# DuckDB statements over a view named air_readings.

TREND_SLOPES_SQL = f"""
WITH c AS ({ALL_CITIES_TREND_SQL}), n AS ({NATIONAL_TREND_SQL})
SELECT city, pollutant, CAST(count(*) AS INTEGER) AS years, min(year) AS first_year, max(year) AS last_year,
       regr_slope(c.mean, year) AS slope, regr_slope(n.mean, year) AS national_slope
FROM c JOIN n USING (year, pollutant)
WHERE isfinite(c.mean) AND isfinite(n.mean)
GROUP BY city, pollutant HAVING count(*) >= 2
"""

CITY_STANDING_SQL = f"""
WITH m AS (SELECT * FROM ({CITIES_VS_NATION_SQL}) WHERE city_mean IS NOT NULL AND NOT isnan(city_mean)),
own AS (SELECT * FROM m WHERE lower(city) = '{DEFAULT_CITY.lower()}'),
counted AS (
  SELECT own.year, own.city_mean, count(o.city) AS other_cities, count(*) FILTER (WHERE o.city_mean < own.city_mean) AS cleaner_cities
  FROM own LEFT JOIN m AS o ON o.year = own.year AND o.city <> own.city GROUP BY ALL)
SELECT *, cleaner_cities * 2 > other_cities AS worse_than_most FROM counted
"""
