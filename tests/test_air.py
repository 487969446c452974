"""Air-quality jobs against their reference SQL, on normal and on dirty tables."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from skiffle.plans import air
from tests.oracle import assert_matches

CASES = [
    (air.air_city_trend, air.CITY_TREND_SQL),
    (air.air_national_trend, air.NATIONAL_TREND_SQL),
    (air.air_city_vs_nation, air.CITY_VS_NATION_SQL),
    (air.air_city_vs_nation_long, air.CITY_VS_NATION_LONG_SQL),
    (air.air_year_composition, air.YEAR_COMPOSITION_SQL),
    (air.air_composition_slices, air.COMPOSITION_SLICES_SQL),
    (air.air_city_trend_series, air.CITY_TREND_SERIES_SQL),
    (air.air_all_cities_trend, air.ALL_CITIES_TREND_SQL),
    (air.air_cities_vs_nation, air.CITIES_VS_NATION_SQL),
    (air.air_top_cities_by_pollutant, air.TOP_CITIES_BY_POLLUTANT_SQL),
    (air.air_pollutant_yearly_zscore, air.POLLUTANT_YEARLY_ZSCORE_SQL),
    (air.air_readings_validate, air.READINGS_VALIDATE_SQL),
    (air.air_city_trend_latest, air.CITY_TREND_LATEST_SQL),
    (air.air_site_coverage, air.SITE_COVERAGE_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf_small", "odd_dir"])
def test_matches_reference_sql(spark, request, which, job, sql):
    tables = request.getfixturevalue(which)
    assert_matches(job(spark, tables), tables, sql)


def _readings(spark, rows):
    from skiffle.sources.schemas import AIR_READINGS_SCHEMA

    base = {f.name: None for f in AIR_READINGS_SCHEMA.fields}
    full = [{**base, **r} for r in rows]
    return spark.createDataFrame(full, AIR_READINGS_SCHEMA)


def test_city_and_pollutant_matching_ignores_case_and_trailing_spaces(spark):
    import datetime as dt

    d = dt.date(2016, 3, 1)
    rows = [
        dict(parameter_name="Lead PM2.5 LC", city_name="norvale ", date_local=d, arithmetic_mean=1.0),
        dict(parameter_name="lead pm2.5 lc ", city_name="NORVALE", date_local=d, arithmetic_mean=3.0),
        dict(parameter_name="Lead PM2x5 LC", city_name="Norvale", date_local=d, arithmetic_mean=100.0),
        dict(parameter_name="Lead PM25 LC", city_name="Norvale", date_local=d, arithmetic_mean=100.0),
        dict(parameter_name="Lead PM2.5 LC", city_name=" Norvale", date_local=d, arithmetic_mean=100.0),
        dict(parameter_name="Lead PM2.5 LC", city_name="Norvale Heights", date_local=d, arithmetic_mean=100.0),
        dict(parameter_name="Lead PM2.5 LC", city_name="Norvale", date_local=None, arithmetic_mean=100.0),
    ]
    out = air.city_trend(_readings(spark, rows)).collect()
    assert [(r.year, r.pollutant, r.mean) for r in out] == [(2016, "Lead PM2.5 LC", 2.0)]


def test_composition_shares_are_shares_of_means(spark):
    import datetime as dt

    d = dt.date(2016, 5, 5)
    rows = [dict(parameter_name="A PM2.5", city_name="Norvale", date_local=d, arithmetic_mean=1.0)] * 3 + [
        dict(parameter_name="B PM2.5", city_name="Norvale", date_local=d, arithmetic_mean=3.0)
    ]
    comp = {r.pollutant: r.share for r in air.year_composition(_readings(spark, rows)).collect()}
    assert comp == pytest.approx({"A PM2.5": 0.25, "B PM2.5": 0.75})
    slices = air.composition_slices(_readings(spark, rows)).orderBy("pollutant").collect()
    flat = [x for s in slices for x in (s.slice_start, s.slice_end)]
    assert flat == pytest.approx([0.0, 0.25, 0.25, 1.0])


def test_latest_version_independent_of_order(spark, odd_dir):
    readings = spark.read.parquet(f"{odd_dir}/air_readings.parquet")
    a = air.latest_readings(readings)
    b = air.latest_readings(readings.repartition(7).orderBy(F.rand(3)))
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_latest_table_rerun_changes_nothing(spark, odd_dir):
    first = air.air_readings_latest(spark, odd_dir).collect()
    second = air.air_readings_latest(spark, odd_dir)
    assert second.count() == len(first)
    fixed = ", ".join(air.READING_KEY + air.VERSION_ORDER)
    assert_matches(
        second.select(*air.READING_KEY, *air.VERSION_ORDER),
        odd_dir,
        air.READINGS_LATEST_SQL.replace("SELECT * EXCLUDE (rn)", f"SELECT {fixed}"),
    )
    keys = ["state_code", "county_code", "site_num", "parameter_code", "poc", "date_local", "sample_duration"]
    assert second.groupBy(*keys).count().where("count > 1").count() == 0


def test_median_within_rank_tolerance(spark, sf_small):
    readings = spark.read.parquet(f"{sf_small}/air_readings.parquet")
    approx = {(r.pollutant, r.year): (r.readings, r.median_approx) for r in air.pollutant_median_approx(readings).collect()}
    import duckdb

    con = duckdb.connect()
    exact = con.execute(
        f"""SELECT lower(rtrim(parameter_name)) k, CAST(year(date_local) AS INTEGER) y,
                   list(CAST(arithmetic_mean AS DOUBLE) ORDER BY arithmetic_mean) v, min(rtrim(parameter_name)) p
            FROM '{sf_small}/air_readings.parquet'
            WHERE arithmetic_mean IS NOT NULL AND date_local IS NOT NULL GROUP BY 1, 2"""
    ).fetchall()
    assert len(exact) == len(approx)
    by_key = {}
    for k, y, v, p in exact:
        by_key[(k, y)] = v
    for (pollutant, year), (n, med) in approx.items():
        v = by_key[(pollutant.lower(), year)]
        assert n == len(v)
        ranks = [i + 1 for i, x in enumerate(v) if x == med]
        assert ranks and min(abs(r - n / 2) for r in ranks) <= 0.01 * n + 1


def test_distinct_sites_within_five_percent(spark, sf_small):
    import duckdb

    readings = spark.read.parquet(f"{sf_small}/air_readings.parquet")
    got = {r.pollutant.lower(): r.sites_approx for r in air.distinct_sites_approx(readings).collect()}
    exact = duckdb.connect().execute(
        f"""SELECT lower(rtrim(parameter_name)), count(DISTINCT (state_code, county_code, site_num))
            FROM '{sf_small}/air_readings.parquet' GROUP BY 1"""
    ).fetchall()
    assert len(exact) == len(got)
    for k, d in exact:
        assert abs(got[k] - d) <= 0.05 * d


def test_quality_report_sections_equal_their_jobs(spark, odd_dir):
    rep = air.air_quality_report(spark, odd_dir)

    def section(name):
        return rep.where(F.col("section") == name)

    trend = air.air_city_trend(spark, odd_dir).select("year", F.col("pollutant").alias("series"), F.col("mean").alias("value"))
    got = section("city_trend").select("year", "series", "value")
    assert got.exceptAll(trend).count() == 0 and trend.exceptAll(got).count() == 0
    comp = air.air_year_composition(spark, odd_dir)
    assert section("year_composition").count() == comp.count()
    assert section("city_vs_nation").count() == air.air_city_vs_nation_long(spark, odd_dir).count()
    assert section("national_trend").count() == air.air_national_trend(spark, odd_dir).count()


def test_validation_split_is_complete(spark, odd_dir, tmp_path):
    readings = spark.read.parquet(f"{odd_dir}/air_readings.parquet")
    clean, quarantine = air.split_valid(readings, str(tmp_path / "checked"))
    both = clean.unionByName(quarantine.drop("reason"))
    assert both.count() == readings.count()
    assert both.exceptAll(readings).count() == 0 and readings.exceptAll(both).count() == 0
    assert quarantine.where(F.col("reason").isNull()).count() == 0
    assert {r.reason for r in quarantine.select("reason").distinct().collect()} <= set(air.VALIDATION_REASONS)


def test_names_come_from_the_whole_table(spark, sf_small):
    # Made-up readings for the test: another city spells the pollutant in capitals, another year the city.
    rows = [
        ("Lead PM2.5 LC", "Norvale", "2016-01-01", 1.0, "d"),
        ("LEAD PM2.5 LC", "Elsewhere", "2015-01-01", 2.0, "d"),
        ("Lead PM2.5 LC", "NORVALE ", "2014-01-01", 3.0, "d"),
    ]
    schema = "parameter_name string, city_name string, day string, arithmetic_mean double, sample_duration string"
    made = spark.createDataFrame(rows, schema).withColumn("date_local", F.col("day").cast("date"))
    assert {r.pollutant for r in air.city_trend(made).collect()} == {"LEAD PM2.5 LC"}
    assert {(r.city, r.pollutant) for r in air.top_cities_by_pollutant(made).collect()} == {("NORVALE", "LEAD PM2.5 LC")}
    named = {r.city for r in air.air_all_cities_trend(spark, sf_small).collect()}
    assert {r.city for r in air.air_top_cities_by_pollutant(spark, sf_small).collect()} <= named


def test_latest_readings_forget_removed_input(spark, odd_dir, tmp_path):
    stored = spark.read.parquet(f"{odd_dir}/air_readings.parquet")
    for tables, rows in (("t", stored), ("t", stored.where("state_code > 20"))):
        rows.write.mode("overwrite").parquet(str(tmp_path / tables / "air_readings.parquet"))
        got = air.air_readings_latest(spark, str(tmp_path / tables))
        assert got.count() == rows.select(*air.READING_KEY).distinct().count()


def test_keyed_table_batches(spark, odd_dir, tmp_path):
    stored = spark.read.parquet(f"{odd_dir}/air_readings.parquet")
    table = air.readings_table(spark, str(tmp_path / "table"))
    assert table.read().count() == 0
    halves = stored.where("day(date_local) < 15"), stored.where("day(date_local) >= 15 or date_local is null")
    table.merge(stored.limit(0), 0)
    table.merge(halves[0], 1)
    table.merge(halves[0], 1)  # a replayed batch
    table.merge(halves[1], 2)
    fixed = [*air.READING_KEY, *air.VERSION_ORDER]
    want = sorted(map(str, air.latest_readings(stored).select(*fixed).collect()))
    assert sorted(map(str, table.read().select(*fixed).collect())) == want


def test_two_inputs_are_merged_into_one_table(spark, odd_dir, tmp_path):
    stored = spark.read.parquet(f"{odd_dir}/air_readings.parquet")
    odd_days = F.coalesce(F.day("date_local") % 2 == 1, F.lit(False))
    inputs = {"first": stored.where(odd_days), "second": stored.where(~odd_days)}
    for name, rows in inputs.items():
        rows.write.parquet(str(tmp_path / name / "air_readings.parquet"))
    fixed = [*air.READING_KEY, *air.VERSION_ORDER]
    want = sorted(map(str, air.latest_readings(stored).select(*fixed).collect()))
    table = str(tmp_path / "table")
    for name in ("first", "second", "first"):  # the first input again changes nothing
        got = air.air_readings_latest(spark, str(tmp_path / name), table)
    assert sorted(map(str, got.select(*fixed).collect())) == want
