"""Monitoring sites compared with the sites around them that measure the same pollutant."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skiffle.plans.warehouse import SITE, SITE_YEARS_SQL, VERSION, corrected_readings, site_years
from skiffle.sources.schemas import READING_KEY
from skiffle.sources.tables import read_table

EARTH_KM = 6371.0
RADIUS_KM = 50.0


def _finite(c: str) -> Column:
    return F.abs(c) < F.lit(float("inf"))


def site_positions(readings: DataFrame) -> DataFrame:
    """Average latitude and longitude of each site over its rows that have both."""
    known = readings.where(_finite("latitude") & _finite("longitude"))
    return known.groupBy(F.struct(*SITE).alias("site")).agg(F.avg("latitude").alias("lat"), F.avg("longitude").alias("lon"))


def _distance(a: str, b: str) -> Column:
    """Great-circle distance in km between two aliased positions."""
    lat_a, lat_b = F.radians(f"{a}.lat"), F.radians(f"{b}.lat")
    half = lambda x, y: F.pow(F.sin((x - y) / 2), 2)
    arc = half(lat_a, lat_b) + F.cos(lat_a) * F.cos(lat_b) * half(F.radians(f"{a}.lon"), F.radians(f"{b}.lon"))
    return 2 * EARTH_KM * F.asin(F.sqrt(F.least(arc, F.lit(1.0))))


def _cube(width_km: float) -> dict[str, Column]:
    """The cube of space that holds a position, by its number along each axis."""
    lat, lon = F.radians("lat"), F.radians("lon")
    axes = {"x": F.cos(lat) * F.cos(lon), "y": F.cos(lat) * F.sin(lon), "z": F.sin(lat)}
    return {n: F.floor(a * EARTH_KM / width_km) for n, a in axes.items()}


def neighbours(positions: DataFrame, radius_km: float = RADIUS_KM) -> DataFrame:
    """``site, neighbour`` for all pairs of different sites at most ``radius_km`` apart, both ways.

    Space is cut into cubes as wide as the radius, so sites that near lie in
    the same cube or in touching ones, at the poles and the date line too.
    """
    # Slightly wider than the radius, so that rounding never puts a pair two cubes apart.
    axes = _cube(radius_km * 1.001 + 1e-6)
    cells = positions.withColumns(axes)
    around = cells
    for n in axes:
        around = around.withColumn(n, F.explode(F.array(*[F.col(n) + d for d in (-1, 0, 1)])))
    pairs = around.alias("a").join(cells.alias("b"), [F.col(f"a.{n}") == F.col(f"b.{n}") for n in axes])
    near = pairs.where(~F.col("a.site").eqNullSafe(F.col("b.site")) & (_distance("a", "b") <= radius_km))
    return near.select("a.site", F.col("b.site").alias("neighbour"))


def neighbour_means(positions: DataFrame, means: DataFrame, radius_km: float = RADIUS_KM) -> DataFrame:
    """``means`` that have neighbours, with the neighbours' number and the average of their means.

    A mean is sent once to every cube in which a neighbour lies, not once to
    every neighbour.  All that a site is compared with then meets in one task,
    which holds one sum per mean of its own.
    """
    measured = ["parameter_code", "year"]
    homes = positions.select("site", "lat", "lon", F.struct(*_cube(radius_km + 1e-6).values()).alias("cube"))
    wanted = neighbours(positions, radius_km).join(homes.select("site", "cube"), "site").select(F.col("neighbour").alias("site"), "cube").distinct()
    others = means.join(wanted.join(positions, "site"), "site")
    pairs = means.join(homes, "site").alias("a").join(others.alias("b"), ["cube", *measured])
    near = pairs.where(~F.col("a.site").eqNullSafe(F.col("b.site")) & (_distance("a", "b") <= radius_km))
    return near.groupBy("cube", *measured, "a.site", "a.mean").agg(
        F.count(F.lit(1)).alias("neighbours"), F.avg("b.mean").alias("neighbour_mean")
    )


def neighbour_gap(readings: DataFrame, radius_km: float = RADIUS_KM) -> DataFrame:
    """Each site's yearly mean per pollutant code beside the average of its neighbours' means.

    Sites without a position or a mean are left out, and so are those without a
    neighbour that has a mean for the same code and year.
    """
    measured = ["parameter_code", "year"]
    values = readings.select(*READING_KEY, VERSION, "arithmetic_mean")
    means = site_years(corrected_readings(values)).where("mean is not null").select(F.struct(*SITE).alias("site"), *measured, "mean")
    found = neighbour_means(site_positions(readings), means, radius_km)
    return found.select("site.*", *measured, "mean", "neighbours", "neighbour_mean", F.try_divide("mean", "neighbour_mean").alias("ratio"))


def air_neighbour_gap(spark: SparkSession, tables_dir: str, radius_km: float = RADIUS_KM) -> DataFrame:
    return neighbour_gap(read_table(spark, tables_dir, "air_readings"), radius_km)


# DuckDB statement over a view named air_readings.
NEIGHBOUR_GAP_SQL = f"""
WITH m AS (SELECT * FROM ({SITE_YEARS_SQL}) WHERE mean IS NOT NULL),
p AS (
  SELECT state_code, county_code, site_num, radians(avg(latitude)) AS lat, radians(avg(longitude)) AS lon
  FROM air_readings WHERE isfinite(latitude) AND isfinite(longitude) GROUP BY ALL),
near AS (
  SELECT a.state_code, a.county_code, a.site_num, b.state_code AS s, b.county_code AS c, b.site_num AS n
  FROM p AS a, p AS b
  WHERE (a.state_code, a.county_code, a.site_num) <> (b.state_code, b.county_code, b.site_num)
    AND 2 * {EARTH_KM} * asin(sqrt(least(1.0, pow(sin((a.lat - b.lat) / 2), 2) + cos(a.lat) * cos(b.lat) * pow(sin((a.lon - b.lon) / 2), 2)))) <= {RADIUS_KM})
SELECT m.state_code, m.county_code, m.site_num, m.parameter_code, m.year, m.mean, count(*) AS neighbours,
       avg(o.mean) AS neighbour_mean, CASE WHEN avg(o.mean) <> 0 THEN m.mean / avg(o.mean) END AS ratio
FROM m JOIN near USING (state_code, county_code, site_num)
JOIN m AS o ON o.state_code = s AND o.county_code = c AND o.site_num = n AND o.parameter_code = m.parameter_code AND o.year = m.year
GROUP BY m.state_code, m.county_code, m.site_num, m.parameter_code, m.year, m.mean
"""
