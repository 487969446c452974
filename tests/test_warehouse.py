"""Named readings tables and the history of corrected readings."""

from __future__ import annotations

from datetime import date

import pytest
from pyspark.sql import functions as F

from skiffle.plans import air, warehouse
from skiffle.sources.schemas import AIR_READINGS_SCHEMA, READING_KEY
from skiffle.sources.tables import table_scan
from tests.oracle import assert_matches


@pytest.fixture
def database(spark, tmp_path):
    spark.sql(f"CREATE DATABASE refreshed LOCATION '{tmp_path / 'refreshed'}'")
    yield "refreshed"
    spark.sql("DROP DATABASE refreshed CASCADE")


def test_refresh_leaves_the_same_tables_when_run_again(spark, odd_dir, database):
    readings = spark.read.parquet(f"{odd_dir}/air_readings.parquet")
    tables = (warehouse.RAW_TABLE, warehouse.CORRECTED_TABLE, warehouse.SUMMARY_TABLE)
    seen = []
    for _ in range(2):
        assert_matches(warehouse.air_warehouse_refresh(spark, odd_dir, database), odd_dir, warehouse.SITE_YEARS_SQL)
        seen.append([table_scan(spark, database, t).count() for t in tables])
        for t in tables:  # a session with a new catalog finds the files of the last run
            spark.sql(f"DROP TABLE {database}.{t}")
    keys = readings.select(*READING_KEY).distinct().count()
    assert seen[0] == seen[1] and seen[0][:2] == [readings.count(), keys]


@pytest.mark.parametrize("which", ["sf_tiny", "odd_dir"])
def test_history_matches_reference_sql(spark, request, which, tmp_path):
    tables = request.getfixturevalue(which)
    history = warehouse.air_readings_history(spark, tables, str(tmp_path / "history"))
    fixed = [*READING_KEY, "date_of_last_change", "arithmetic_mean", "valid_to"]
    assert_matches(history.select(*fixed), tables, warehouse.HISTORY_SQL)


def test_history_of_loads_in_any_order(spark, odd_dir, tmp_path):
    readings = spark.read.parquet(f"{odd_dir}/air_readings.parquet")
    late = F.coalesce(F.month("date_of_last_change") < 7, F.lit(True))
    history = warehouse.ReadingsHistory(spark, str(tmp_path / "loads"))
    assert history.read().count() == 0
    for load in (readings.where(~late), readings.where(late), readings.where(late)):
        history.add(load)
    once = warehouse.ReadingsHistory(spark, str(tmp_path / "once"))
    once.add(readings)
    fixed = [*READING_KEY, "date_of_last_change", "arithmetic_mean", "valid_to"]
    rows = [sorted(map(str, h.read().select(*fixed).collect())) for h in (history, once)]
    assert rows[0] == rows[1]
    assert history.read().where("valid_to is null").count() == readings.select(*READING_KEY).distinct().count()


def test_history_of_one_load_is_read_as_stored(spark, odd_dir, tmp_path):
    readings = spark.read.parquet(f"{odd_dir}/air_readings.parquet")
    plan = lambda rows: rows._jdf.queryExecution().executedPlan().toString()
    rows = lambda h: sorted(map(str, h.read().collect()))
    history = warehouse.ReadingsHistory(spark, str(tmp_path / "history"))
    history.add(readings)
    once = rows(history)
    assert "Exchange" not in plan(history.read())
    history.add(readings)
    assert "Exchange" in plan(history.read()) and rows(history) == once

    # A load stored without end dates, as tables of earlier versions hold it.
    bare = warehouse.ReadingsHistory(spark, str(tmp_path / "bare"))
    history.read().drop("valid_to").write.parquet(str(tmp_path / "bare/batches/batch=1"))
    assert rows(bare) == once


def test_readings_as_they_stood_on_a_day(spark, tmp_path):
    # Made-up versions of one reading for the test.
    versions = [(None, 1.0), (date(2001, 1, 1), float("nan")), (date(2001, 1, 1), 2.0), (date(2001, 3, 1), None), (date(2001, 3, 1), float("nan"))]
    columns = AIR_READINGS_SCHEMA.fieldNames()
    rows = [tuple({"state_code": 1, "date_of_last_change": d, "arithmetic_mean": m}.get(c) for c in columns) for d, m in versions]
    history = warehouse.ReadingsHistory(spark, str(tmp_path / "history"))
    history.add(spark.createDataFrame(rows, AIR_READINGS_SCHEMA))
    assert history.read().count() == 3
    stood = {day: [r.arithmetic_mean for r in history.as_of(day).collect()] for day in (date(2000, 1, 1), date(2001, 1, 1), date(2001, 2, 28), date(2001, 3, 1))}
    assert [str(v) for v in stood.values()] == ["[1.0]", "[2.0]", "[2.0]", "[nan]"]
    assert air.READING_KEY == READING_KEY
