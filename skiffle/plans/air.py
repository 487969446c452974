"""Air-quality jobs over daily pollutant summaries.

Readings arrive as one row per monitor, pollutant, day and sample duration.
Names are typed by hand, so pollutants and cities are matched ignoring case
and trailing spaces (see :mod:`skiffle.functions.names`); a pollutant or city
is shown as its smallest spelling.  "PM2.5" rows are those whose parameter
name contains ``pm2.5`` ignoring case, the dot being a literal dot.

Every job reads only the columns it needs (Parquet column pruning) and
reduces rows with partial aggregation before any shuffle; date windows are
half-open ranges on ``date_local`` so they reach the Parquet scan as pushed
filters.
"""

from __future__ import annotations

import hashlib
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skiffle.functions.names import canonical_key, contains_ignore_case, matches_ignore_case
from skiffle.functions.scalar import year_of
from skiffle.operators.labels import with_names
from skiffle.operators.relational import filter_year
from skiffle.operators.reshape import melt, series_points, stacked_shares, standardize_bounded
from skiffle.operators.versions import latest_version
from skiffle.session import fresh_path, storage_path
from skiffle.sources.keyed import KeyedTable
from skiffle.sources.schemas import AIR_READINGS_COLUMNS, AIR_READINGS_SCHEMA, READING_KEY
from skiffle.sources.tables import read_table, table_replace

PM25 = "PM2.5"
DEFAULT_CITY = "Norvale"
DEFAULT_YEAR = 2016
# Versions of one reading are ordered by change date, then by the reading itself.
VERSION_ORDER = ["date_of_last_change", "arithmetic_mean"]


def _mean(c: str = "arithmetic_mean") -> Column:
    return F.avg(F.col(c).cast("double"))


def pm25_rows(readings: DataFrame) -> DataFrame:
    """PM2.5 rows with a measurement day."""
    return readings.where(contains_ignore_case("parameter_name", PM25) & F.col("date_local").isNotNull())


def _name_pollutants(g: DataFrame, readings: DataFrame) -> DataFrame:
    return with_names(g, "_pk", readings, "parameter_name", "pollutant")


def _name_cities(g: DataFrame, readings: DataFrame) -> DataFrame:
    return with_names(g, "_ck", readings, "city_name", "city")


def _pollutant_means(rows: DataFrame, keys: list[Column], readings: DataFrame) -> DataFrame:
    """Means of ``rows`` per pollutant, which is named as in all ``readings``."""
    g = rows.groupBy(*keys, canonical_key("parameter_name").alias("_pk")).agg(_mean().alias("mean"))
    return _name_pollutants(g, readings)


# ---------------------------------------------------------------- trends


def city_trend(readings: DataFrame, city: str = DEFAULT_CITY) -> DataFrame:
    """Yearly mean reading of each PM2.5 pollutant in one city."""
    rows = pm25_rows(readings).where(matches_ignore_case("city_name", city))
    return _pollutant_means(rows, [year_of("date_local").alias("year")], readings).select("year", "pollutant", "mean")


def national_trend(readings: DataFrame) -> DataFrame:
    """Yearly mean reading of each PM2.5 pollutant over all rows, any city or none."""
    return _pollutant_means(pm25_rows(readings), [year_of("date_local").alias("year")], readings).select(
        "year", "pollutant", "mean"
    )


def city_vs_nation(readings: DataFrame, city: str = DEFAULT_CITY) -> DataFrame:
    """Per year, the city's PM2.5 mean beside the national one, pooled over pollutants.

    One scan and one aggregation: the city mean is a conditional average, and
    years without a city row are dropped afterwards.
    """
    is_city = matches_ignore_case("city_name", city)
    x = F.col("arithmetic_mean").cast("double")
    g = pm25_rows(readings).groupBy(year_of("date_local").alias("year")).agg(
        F.avg(F.when(is_city, x)).alias("city_mean"),
        F.avg(x).alias("national_mean"),
        F.count_if(is_city).alias("_city_rows"),
    )
    return g.where(F.col("_city_rows") > 0).select("year", "city_mean", "national_mean")


def city_vs_nation_long(readings: DataFrame, city: str = DEFAULT_CITY) -> DataFrame:
    """:func:`city_vs_nation` in long form; a null mean gives no row."""
    wide = city_vs_nation(readings, city)
    return melt(wide, ["year"], "series", "mean", values=["city_mean", "national_mean"])


def _with_shares(means: DataFrame) -> DataFrame:
    """Each pollutant's share of the sum of means; the window holds one row per pollutant."""
    return means.withColumn("share", F.try_divide("mean", F.sum("mean").over(Window.partitionBy())))


def year_composition(readings: DataFrame, city: str = DEFAULT_CITY, year: int = DEFAULT_YEAR) -> DataFrame:
    """One year's mean of each PM2.5 pollutant in a city and its share of the sum of means."""
    rows = pm25_rows(filter_year(readings, "date_local", year)).where(matches_ignore_case("city_name", city))
    means = _pollutant_means(rows, [], readings)
    return _with_shares(means).select("pollutant", "mean", "share")


def composition_slices(readings: DataFrame, city: str = DEFAULT_CITY, year: int = DEFAULT_YEAR) -> DataFrame:
    """The year's composition stacked into slices ordered by pollutant."""
    comp = year_composition(readings, city, year)
    return stacked_shares(comp, "pollutant", "share").select("pollutant", "mean", "share", "slice_start", "slice_end")


def city_trend_series(readings: DataFrame, city: str = DEFAULT_CITY) -> DataFrame:
    """The city trend as one ordered series of points per pollutant."""
    pts = series_points(city_trend(readings, city), "pollutant", "year")
    return pts.select(F.col("pollutant").alias("series"), "position", "year", "mean")


def all_cities_trend(readings: DataFrame, names: DataFrame | None = None) -> DataFrame:
    """Yearly mean of each PM2.5 pollutant for every city at once, with reading counts.

    ``names`` is the table that names are taken from, when ``readings`` is only a part of it.
    """
    rows = pm25_rows(readings).where(F.col("city_name").isNotNull())
    g = rows.groupBy(
        canonical_key("city_name").alias("_ck"),
        year_of("date_local").alias("year"),
        canonical_key("parameter_name").alias("_pk"),
    ).agg(
        F.count(F.lit(1)).alias("readings"),
        _mean().alias("mean"),
    )
    g = _name_pollutants(_name_cities(g, names or readings), names or readings)
    return g.select("city", "year", "pollutant", "readings", "mean")


def cities_vs_nation(readings: DataFrame) -> DataFrame:
    """Every city's yearly PM2.5 mean beside the national mean, and their ratio.

    The readings are summed once per city and year, rows without a city
    included; the national mean adds up those sums.
    """
    x = F.col("arithmetic_mean").cast("double")
    sums = pm25_rows(readings).groupBy(canonical_key("city_name").alias("_ck"), year_of("date_local").alias("year")).agg(
        F.sum(x).alias("_sum"), F.count(x).alias("_n")
    )
    national = sums.groupBy("year").agg(F.try_divide(F.sum("_sum"), F.sum("_n")).alias("national_mean"))
    cities = sums.where(F.col("_ck").isNotNull()).withColumn("city_mean", F.try_divide("_sum", "_n"))
    out = _name_cities(cities, readings).join(national, "year", "left")
    ratio = F.when(
        F.col("city_mean").isNotNull() & F.col("national_mean").isNotNull() & (F.col("national_mean") != 0),
        F.col("city_mean") / F.col("national_mean"),
    )
    return out.select("city", "year", "city_mean", "national_mean", ratio.alias("ratio"))


def top_cities_by_pollutant(readings: DataFrame, year: int = DEFAULT_YEAR, k: int = 10) -> DataFrame:
    """For one year, the ``k`` cities with the highest mean of each PM2.5 pollutant."""
    year_rows = filter_year(readings, "date_local", year)
    means = all_cities_trend(year_rows, readings).where(F.col("mean").isNotNull())
    w = Window.partitionBy("pollutant").orderBy(F.col("mean").desc(), F.col("city").asc())
    ranked = means.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= k)
    return ranked.select("pollutant", "rank", "city", "mean")


def pollutant_yearly_zscore(readings: DataFrame) -> DataFrame:
    """Each PM2.5 pollutant's national yearly means standardised across its years.

    The trend has one row per pollutant and year, so the statistics are
    windows over it and the readings are scanned once.
    """
    z = standardize_bounded(national_trend(readings), "pollutant", "mean", "zscore")
    return z.select("pollutant", "year", "mean", "zscore")


def pollutant_median_approx(readings: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median reading of each pollutant per year, with exact counts.

    ``percentile_approx`` keeps a bounded sketch per group (rank error about
    ``1 / accuracy`` of the group size), merged across partitions, so a hot
    pollutant never needs its readings in one place.
    """
    x = F.col("arithmetic_mean").cast("double")
    rows = readings.where(F.col("date_local").isNotNull() & x.isNotNull())
    g = rows.groupBy(canonical_key("parameter_name").alias("_pk"), year_of("date_local").alias("year")).agg(
        F.count(x).alias("readings"),
        F.percentile_approx(x, 0.5, accuracy).alias("median_approx"),
    )
    g = _name_pollutants(g, readings)
    return g.select("pollutant", "year", "readings", "median_approx")


def distinct_sites_approx(readings: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate number of distinct sites reporting each pollutant (HyperLogLog++).

    A site is the (state, county, site number) triple; a triple with a null
    part still counts as a site of its own.
    """
    site = F.struct("state_code", "county_code", "site_num")
    g = readings.groupBy(canonical_key("parameter_name").alias("_pk")).agg(
        F.approx_count_distinct(site, rsd).alias("sites_approx"),
    )
    g = _name_pollutants(g, readings)
    return g.select("pollutant", F.col("sites_approx").cast("bigint"))


def monthly_means(readings: DataFrame) -> DataFrame:
    """Monthly reading count and mean of every pollutant (the batch form of the stream job)."""
    rows = readings.where(F.col("date_local").isNotNull() & F.col("parameter_name").isNotNull())
    g = rows.groupBy(canonical_key("parameter_name").alias("_pk"), F.trunc("date_local", "month").alias("month")).agg(
        F.count(F.lit(1)).alias("readings"), _mean().alias("mean")
    )
    g = _name_pollutants(g, readings)
    return g.select("pollutant", "month", "readings", "mean")


def site_coverage(readings: DataFrame) -> DataFrame:
    """For each monitoring site and pollutant: first and last day, days with a reading, coverage.

    ``coverage`` is the share of calendar days from the first to the last day
    that have at least one reading.  Days are counted distinct through a
    two-level aggregation (site, pollutant, day first), so repeats never
    inflate them and a busy site is combined map-side.
    """
    rows = readings.where(F.col("date_local").isNotNull() & F.col("parameter_name").isNotNull())
    site = ["state_code", "county_code", "site_num"]
    days = rows.select(*site, canonical_key("parameter_name").alias("_pk"), "date_local").distinct()
    g = days.groupBy(*site, "_pk").agg(
        F.min("date_local").alias("first_day"),
        F.max("date_local").alias("last_day"),
        F.count(F.lit(1)).alias("days"),
    )
    g = _name_pollutants(g, readings)
    span = F.datediff("last_day", "first_day") + F.lit(1)
    return g.select(*site, "pollutant", "first_day", "last_day", "days", (F.col("days") / span).alias("coverage"))


def air_site_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    return site_coverage(_readings(spark, tables_dir))


# ------------------------------------------------------- quality and versions

VALIDATION_REASONS = ("missing_date", "missing_parameter", "missing_mean", "missing_city")


def _blank(c: str) -> Column:
    return F.col(c).isNull() | F.col(c).rlike(r"^\s*$")


def validation_reason(readings: DataFrame) -> Column:
    """The first failed check of a row, or null when it passes."""
    mean = F.col("arithmetic_mean")
    return (
        F.when(F.col("date_local").isNull(), F.lit("missing_date"))
        .when(_blank("parameter_name"), F.lit("missing_parameter"))
        .when(mean.isNull() | F.isnan(mean), F.lit("missing_mean"))
        .when(_blank("city_name"), F.lit("missing_city"))
    )


def split_valid(readings: DataFrame, out_dir: str) -> tuple[DataFrame, DataFrame]:
    """Write clean rows and quarantined rows (with their reason).

    They go to ``out_dir/table=clean`` and ``out_dir/table=quarantine``, each in
    a write of its own: a single write to both would sort all rows by
    destination.  Returns ``(clean, quarantine)`` read back from storage; each
    is a partition-pruned scan of one folder.
    """
    spark = readings.sparkSession
    reason = validation_reason(readings)
    tagged = readings.withColumn("reason", reason)
    for table, rows in (("clean", tagged.where("reason is null")), ("quarantine", tagged.where("reason is not null"))):
        rows.write.mode("overwrite").parquet(f"{out_dir}/table={table}")
    stored = spark.read.schema(tagged.withColumn("table", F.lit("")).schema).parquet(out_dir)
    clean = stored.where(F.col("table") == "clean").select(*readings.columns)
    quarantine = stored.where(F.col("table") == "quarantine").select(*readings.columns, "reason")
    return clean, quarantine


def latest_readings(readings: DataFrame) -> DataFrame:
    """One row per reading key: its latest version (see :func:`latest_version`)."""
    return latest_version(readings, READING_KEY, VERSION_ORDER)


def readings_table(spark: SparkSession, path: str) -> KeyedTable:
    """The keyed table of latest readings stored at ``path``."""
    return KeyedTable(spark, path, READING_KEY, VERSION_ORDER, AIR_READINGS_SCHEMA)


def _input_tag(*parts: str) -> str:
    return hashlib.sha1("|".join(parts).encode()).hexdigest()[:12]


# ------------------------------------------------------------ loading


def load_readings(spark: SparkSession, csv_path: str, table_path: str, strict: bool = False) -> DataFrame:
    """Load headed 29-column CSV readings into a typed table that a rerun replaces."""
    from skiffle.sources.csv import csv_typed

    table_replace(csv_typed(spark, csv_path, AIR_READINGS_SCHEMA, strict=strict), table_path)
    return spark.read.parquet(table_path)


# ------------------------------------------------- runnable jobs (spark, tables_dir)
# Each runner reads the stored tables under ``tables_dir`` and applies the
# DataFrame function of the same job above.


def _readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "air_readings")


def air_city_trend(spark: SparkSession, tables_dir: str, city: str = DEFAULT_CITY) -> DataFrame:
    return city_trend(_readings(spark, tables_dir), city)


def air_national_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    return national_trend(_readings(spark, tables_dir))


def air_city_vs_nation(spark: SparkSession, tables_dir: str, city: str = DEFAULT_CITY) -> DataFrame:
    return city_vs_nation(_readings(spark, tables_dir), city)


def air_city_vs_nation_long(spark: SparkSession, tables_dir: str, city: str = DEFAULT_CITY) -> DataFrame:
    return city_vs_nation_long(_readings(spark, tables_dir), city)


def air_year_composition(
    spark: SparkSession, tables_dir: str, city: str = DEFAULT_CITY, year: int = DEFAULT_YEAR
) -> DataFrame:
    return year_composition(_readings(spark, tables_dir), city, year)


def air_composition_slices(
    spark: SparkSession, tables_dir: str, city: str = DEFAULT_CITY, year: int = DEFAULT_YEAR
) -> DataFrame:
    return composition_slices(_readings(spark, tables_dir), city, year)


def air_city_trend_series(spark: SparkSession, tables_dir: str, city: str = DEFAULT_CITY) -> DataFrame:
    return city_trend_series(_readings(spark, tables_dir), city)


def air_all_cities_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    return all_cities_trend(_readings(spark, tables_dir))


def air_top_cities_by_pollutant(
    spark: SparkSession, tables_dir: str, year: int = DEFAULT_YEAR, k: int = 10
) -> DataFrame:
    return top_cities_by_pollutant(_readings(spark, tables_dir), year, k)


def air_pollutant_yearly_zscore(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pollutant_yearly_zscore(_readings(spark, tables_dir))


def air_pollutant_median_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pollutant_median_approx(_readings(spark, tables_dir))


def air_distinct_sites_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    return distinct_sites_approx(_readings(spark, tables_dir))


def air_cities_vs_nation(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cities_vs_nation(_readings(spark, tables_dir))


def air_readings_validate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Split readings into clean and quarantined tables; returns the quarantined rows."""
    out = storage_path(spark, "tables", f"air_readings_checked-{_input_tag(tables_dir)}")
    _, quarantine = split_valid(_readings(spark, tables_dir), out)
    return quarantine


def air_readings_latest(spark: SparkSession, tables_dir: str, table_path: str | None = None) -> DataFrame:
    """Upsert all readings into a keyed latest-version table and return it.

    With ``table_path`` the readings are merged into the lasting table there;
    otherwise a new table holds this input alone.
    """
    table = readings_table(spark, table_path or fresh_path(spark, "tables", "air_readings_latest"))
    table.merge(_readings(spark, tables_dir))
    return table.read()


def air_city_trend_latest(spark: SparkSession, tables_dir: str, city: str = DEFAULT_CITY) -> DataFrame:
    used = _readings(spark, tables_dir).select(*READING_KEY, *VERSION_ORDER, "parameter_name", "city_name")
    return city_trend(latest_readings(used), city)


def quality_report(readings: DataFrame, city: str = DEFAULT_CITY, year: int = DEFAULT_YEAR) -> DataFrame:
    """City trend, national trend, city against nation and one year's composition in one long frame.

    The readings are summed once per year, pollutant and "is this city"; all
    four sections come from those few sums.
    """
    x = F.col("arithmetic_mean").cast("double")
    in_city = F.coalesce(matches_ignore_case("city_name", city), F.lit(False))
    sums = pm25_rows(readings).groupBy(
        year_of("date_local").alias("year"), canonical_key("parameter_name").alias("_pk"), in_city.alias("in_city")
    ).agg(F.sum(x).alias("s"), F.count(x).alias("n"))
    sums = _name_pollutants(sums, readings)
    mean = F.try_divide(F.sum("s"), F.sum("n"))
    city_rows = sums.where("in_city").withColumn("mean", F.try_divide("s", "n"))
    pooled = sums.groupBy("year").agg(
        F.try_divide(F.sum(F.when(F.col("in_city"), F.col("s"))), F.sum(F.when(F.col("in_city"), F.col("n")))).alias("city_mean"),
        mean.alias("national_mean"),
        F.bool_or("in_city").alias("has_city"),
    )
    sections = {
        "city_trend": city_rows.withColumnRenamed("pollutant", "series"),
        "national_trend": sums.groupBy("year", F.col("pollutant").alias("series")).agg(mean.alias("mean")),
        "city_vs_nation": melt(pooled.where("has_city"), ["year"], "series", "mean", values=["city_mean", "national_mean"]),
        "year_composition": _with_shares(city_rows.where(F.col("year") == year)).withColumnRenamed("pollutant", "series"),
    }
    parts = []
    for name, part in sections.items():
        share = F.col("share") if "share" in part.columns else F.lit(None).cast("double").alias("share")
        parts.append(part.select(F.lit(name).alias("section"), "year", "series", F.col("mean").alias("value"), share))
    return reduce(DataFrame.unionByName, parts)


def air_quality_report(
    spark: SparkSession, tables_dir: str, city: str = DEFAULT_CITY, year: int = DEFAULT_YEAR
) -> DataFrame:
    """The whole air-quality job in one result: ``(section, year, series, value, share)``."""
    return quality_report(_readings(spark, tables_dir), city, year)


# ------------------------------------------------------------ reference SQL
# DuckDB statements over a view named air_readings, stating what each job
# returns for the default parameters (city 'Norvale', year 2016, k 10).

# Names come from all rows of the table.
_POLLUTANTS = """(SELECT lower(rtrim(parameter_name)) AS pk, min(rtrim(parameter_name)) AS pollutant
  FROM air_readings GROUP BY 1)"""
_CITIES = "(SELECT lower(rtrim(city_name)) AS ck, min(rtrim(city_name)) AS city FROM air_readings GROUP BY 1)"

_PM25_WHERE = "contains(lower(parameter_name), 'pm2.5') AND date_local IS NOT NULL"

CITY_TREND_SQL = f"""
WITH g AS (
  SELECT CAST(year(date_local) AS INTEGER) AS year, lower(rtrim(parameter_name)) AS pk,
         avg(CAST(arithmetic_mean AS DOUBLE)) AS mean
  FROM air_readings
  WHERE {_PM25_WHERE} AND lower(rtrim(city_name)) = 'norvale'
  GROUP BY 1, 2)
SELECT year, pollutant, mean FROM g JOIN {_POLLUTANTS} USING (pk)
"""

NATIONAL_TREND_SQL = f"""
WITH g AS (
  SELECT CAST(year(date_local) AS INTEGER) AS year, lower(rtrim(parameter_name)) AS pk,
         avg(CAST(arithmetic_mean AS DOUBLE)) AS mean
  FROM air_readings WHERE {_PM25_WHERE}
  GROUP BY 1, 2)
SELECT year, pollutant, mean FROM g JOIN {_POLLUTANTS} USING (pk)
"""

CITY_VS_NATION_SQL = f"""
SELECT CAST(year(date_local) AS INTEGER) AS year,
       avg(CASE WHEN lower(rtrim(city_name)) = 'norvale' THEN CAST(arithmetic_mean AS DOUBLE) END) AS city_mean,
       avg(CAST(arithmetic_mean AS DOUBLE)) AS national_mean
FROM air_readings WHERE {_PM25_WHERE}
GROUP BY 1
HAVING count(CASE WHEN lower(rtrim(city_name)) = 'norvale' THEN 1 END) > 0
"""

CITY_VS_NATION_LONG_SQL = f"""
WITH w AS ({CITY_VS_NATION_SQL})
SELECT year, 'city_mean' AS series, city_mean AS mean FROM w WHERE city_mean IS NOT NULL
UNION ALL
SELECT year, 'national_mean' AS series, national_mean AS mean FROM w WHERE national_mean IS NOT NULL
"""

YEAR_COMPOSITION_SQL = f"""
WITH g AS (
  SELECT any_value(pollutant) AS pollutant, avg(CAST(arithmetic_mean AS DOUBLE)) AS mean
  FROM air_readings JOIN {_POLLUTANTS} ON pk = lower(rtrim(parameter_name))
  WHERE {_PM25_WHERE} AND lower(rtrim(city_name)) = 'norvale'
    AND date_local >= DATE '2016-01-01' AND date_local < DATE '2017-01-01'
  GROUP BY lower(rtrim(parameter_name)))
SELECT pollutant, mean,
       CASE WHEN mean IS NOT NULL AND (SELECT sum(mean) FROM g) <> 0 THEN mean / (SELECT sum(mean) FROM g) END AS share
FROM g
"""

COMPOSITION_SLICES_SQL = f"""
WITH c AS ({YEAR_COMPOSITION_SQL}), k AS (SELECT * FROM c WHERE share IS NOT NULL)
SELECT pollutant, mean, share,
       coalesce(sum(share) OVER (ORDER BY pollutant ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0.0) AS slice_start,
       coalesce(sum(share) OVER (ORDER BY pollutant ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0.0) + share AS slice_end
FROM k
"""

CITY_TREND_SERIES_SQL = f"""
WITH t AS ({CITY_TREND_SQL})
SELECT pollutant AS series, CAST(row_number() OVER (PARTITION BY pollutant ORDER BY year) AS INTEGER) AS position,
       year, mean
FROM t
"""

ALL_CITIES_TREND_SQL = f"""
WITH g AS (
  SELECT lower(rtrim(city_name)) AS ck, CAST(year(date_local) AS INTEGER) AS year, lower(rtrim(parameter_name)) AS pk,
         count(*) AS readings, avg(CAST(arithmetic_mean AS DOUBLE)) AS mean
  FROM air_readings WHERE {_PM25_WHERE} AND city_name IS NOT NULL
  GROUP BY 1, 2, 3)
SELECT city, year, pollutant, readings, mean
FROM g JOIN {_CITIES} USING (ck) JOIN {_POLLUTANTS} USING (pk)
"""

CITIES_VS_NATION_SQL = f"""
WITH n AS (
  SELECT CAST(year(date_local) AS INTEGER) AS year, avg(CAST(arithmetic_mean AS DOUBLE)) AS national_mean
  FROM air_readings WHERE {_PM25_WHERE} GROUP BY 1),
c AS (
  SELECT lower(rtrim(city_name)) AS ck, CAST(year(date_local) AS INTEGER) AS year,
         avg(CAST(arithmetic_mean AS DOUBLE)) AS city_mean
  FROM air_readings WHERE {_PM25_WHERE} AND city_name IS NOT NULL GROUP BY 1, 2)
SELECT city, c.year, city_mean, national_mean,
       CASE WHEN city_mean IS NOT NULL AND national_mean IS NOT NULL AND national_mean <> 0
            THEN city_mean / national_mean END AS ratio
FROM c JOIN {_CITIES} USING (ck) LEFT JOIN n USING (year)
"""

TOP_CITIES_BY_POLLUTANT_SQL = f"""
WITH g AS (
  SELECT lower(rtrim(city_name)) AS ck, lower(rtrim(parameter_name)) AS pk,
         avg(CAST(arithmetic_mean AS DOUBLE)) AS mean
  FROM air_readings
  WHERE {_PM25_WHERE} AND city_name IS NOT NULL
    AND date_local >= DATE '2016-01-01' AND date_local < DATE '2017-01-01'
  GROUP BY 1, 2),
l AS (SELECT city, pollutant, mean FROM g JOIN {_CITIES} USING (ck) JOIN {_POLLUTANTS} USING (pk)),
r AS (SELECT pollutant, CAST(row_number() OVER (PARTITION BY pollutant ORDER BY mean DESC, city) AS INTEGER) AS rank,
             city, mean FROM l WHERE mean IS NOT NULL)
SELECT * FROM r WHERE rank <= 10
"""

POLLUTANT_YEARLY_ZSCORE_SQL = f"""
WITH t AS ({NATIONAL_TREND_SQL}),
s AS (SELECT pollutant, avg(mean) AS m, CASE WHEN count(mean) >= 2 THEN stddev_samp(mean) END AS sd
      FROM t GROUP BY pollutant)
SELECT t.pollutant, year, mean,
       CASE WHEN mean IS NOT NULL AND sd IS NOT NULL AND sd <> 0 THEN (mean - m) / sd END AS zscore
FROM t JOIN s USING (pollutant)
"""

READINGS_VALIDATE_SQL = """
SELECT * FROM (
  SELECT *, CASE
    WHEN date_local IS NULL THEN 'missing_date'
    WHEN parameter_name IS NULL OR regexp_matches(parameter_name, '^\\s*$') THEN 'missing_parameter'
    WHEN arithmetic_mean IS NULL OR isnan(arithmetic_mean) THEN 'missing_mean'
    WHEN city_name IS NULL OR regexp_matches(city_name, '^\\s*$') THEN 'missing_city'
  END AS reason
  FROM air_readings) WHERE reason IS NOT NULL
"""

# Versions that are equal in date and value are interchangeable; the other columns only settle which one is taken.
_VERSION_RANK = ", ".join(
    f"{c} DESC NULLS LAST" for c in VERSION_ORDER + [c for c in AIR_READINGS_COLUMNS if c not in READING_KEY + VERSION_ORDER]
)

READINGS_LATEST_SQL = f"""
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (
    PARTITION BY state_code, county_code, site_num, parameter_code, poc, date_local, sample_duration
    ORDER BY {_VERSION_RANK}) AS rn
  FROM air_readings) WHERE rn = 1
"""

CITY_TREND_LATEST_SQL = CITY_TREND_SQL.replace(
    "FROM air_readings",
    "FROM ("
    + READINGS_LATEST_SQL.replace(_VERSION_RANK, ", ".join(f"{c} DESC NULLS LAST" for c in [*VERSION_ORDER, "parameter_name", "city_name"]))
    + ")",
)

MONTHLY_MEANS_SQL = f"""
WITH g AS (
  SELECT lower(rtrim(parameter_name)) AS pk, CAST(date_trunc('month', date_local) AS DATE) AS month,
         count(*) AS readings, avg(CAST(arithmetic_mean AS DOUBLE)) AS mean
  FROM air_readings WHERE date_local IS NOT NULL AND parameter_name IS NOT NULL
  GROUP BY 1, 2)
SELECT pollutant, month, readings, mean FROM g JOIN {_POLLUTANTS} USING (pk)
"""

SITE_COVERAGE_SQL = f"""
WITH d AS (
  SELECT state_code, county_code, site_num, lower(rtrim(parameter_name)) AS pk, date_local
  FROM air_readings WHERE date_local IS NOT NULL AND parameter_name IS NOT NULL
  GROUP BY 1, 2, 3, 4, 5),
g AS (
  SELECT state_code, county_code, site_num, pk, min(date_local) AS first_day,
         max(date_local) AS last_day, count(*) AS days
  FROM d GROUP BY 1, 2, 3, 4)
SELECT state_code, county_code, site_num, pollutant, first_day, last_day, days,
       days / (datediff('day', first_day, last_day) + 1) AS coverage
FROM g JOIN {_POLLUTANTS} USING (pk)
"""
