"""Streaming jobs on small hand-made inputs, stopped and restarted from their checkpoints."""

from __future__ import annotations

import datetime as dt
import os
import tempfile
import time

from pyspark.sql import DataFrame

from skiffle.plans import air, loans, stocks
from skiffle.sources.schemas import AIR_READINGS_SCHEMA, LOAN_RAW_SCHEMA
from skiffle.streaming import jobs


def _tmp() -> str:
    return tempfile.mkdtemp(prefix="skiffle-stream-")


def _feed(df: DataFrame, folder: str, start: int) -> None:
    """Write one Parquet file into the stream folder, newer than the ones before it."""
    tmp = os.path.join(_tmp(), "chunk")
    df.coalesce(1).write.parquet(tmp)
    part = [f for f in os.listdir(tmp) if f.startswith("part-") and f.endswith(".parquet")][0]
    target = os.path.join(folder, f"chunk-{start:05d}.parquet")
    os.makedirs(folder, exist_ok=True)
    os.rename(os.path.join(tmp, part), target)
    stamp = time.time() + start
    os.utime(target, (stamp, stamp))


def _same(a: DataFrame, b: DataFrame) -> None:
    assert a.count() == b.count()
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def _readings(spark, rows):
    base = {f.name: None for f in AIR_READINGS_SCHEMA.fields}
    return spark.createDataFrame([{**base, **r} for r in rows], AIR_READINGS_SCHEMA)


def _reading(day, name, mean, changed, site=1, duration="24 HOUR"):
    return dict(
        state_code=1, county_code=2, site_num=site, parameter_code=88, poc=1, parameter_name=name,
        sample_duration=duration, date_local=day, arithmetic_mean=mean, date_of_last_change=changed,
    )


def test_upsert_stream_keeps_latest_across_restart(spark):
    d1, d2 = dt.date(2001, 1, 1), dt.date(2001, 1, 2)
    c1, c2, c3 = dt.date(2001, 2, 1), dt.date(2001, 3, 1), dt.date(2001, 4, 1)
    first = [
        _reading(d1, "Lead PM2.5 LC", 1.0, c1), _reading(d1, "Lead PM2.5 LC", 1.0, c1),
        _reading(d2, "Lead PM2.5 LC", 2.0, c2), _reading(d1, "Lead PM2.5 LC", 5.0, None, site=None),
    ]
    # A late correction of an old day, and an older version that must not win.
    second = [_reading(d1, "Lead PM2.5 LC", 7.0, c3), _reading(d2, "Lead PM2.5 LC", 9.0, c1)]
    src, ckpt = os.path.join(_tmp(), "src"), os.path.join(_tmp(), "ckpt")
    table = air.readings_table(spark, os.path.join(_tmp(), "table"))
    _feed(_readings(spark, first), src, 0)
    jobs.latest_readings_stream(jobs.read_stream(spark, src, AIR_READINGS_SCHEMA), table, ckpt)
    _feed(_readings(spark, second), src, 1)
    jobs.latest_readings_stream(jobs.read_stream(spark, src, AIR_READINGS_SCHEMA), table, ckpt)
    _same(table.read(), air.latest_readings(_readings(spark, first + second)))
    means = {(r.date_local, r.site_num): r.arithmetic_mean for r in table.read().collect()}
    assert means == {(d1, 1): 7.0, (d2, 1): 2.0, (d1, None): 5.0}


def test_monthly_means_stream_equals_batch(spark):
    rows = [
        _reading(dt.date(2010, 1, 5), "Benzene", 1.0, None),
        _reading(dt.date(2010, 1, 9), "benzene ", 3.0, None),
        _reading(dt.date(2010, 2, 1), "Benzene", None, None),
        _reading(None, "Benzene", 4.0, None),
    ]
    late = [_reading(dt.date(2010, 1, 20), "BENZENE", 5.0, None), _reading(dt.date(2010, 1, 5), "Benzene", 1.0, None)]
    src, ckpt, out = os.path.join(_tmp(), "src"), os.path.join(_tmp(), "ckpt"), os.path.join(_tmp(), "out")
    _feed(_readings(spark, rows), src, 0)
    jobs.monthly_means_stream(jobs.read_stream(spark, src, AIR_READINGS_SCHEMA), out, ckpt)
    _feed(_readings(spark, late), src, 1)
    jobs.monthly_means_stream(jobs.read_stream(spark, src, AIR_READINGS_SCHEMA), out, ckpt)
    got = {(r.pollutant, r.month): (r.readings, r.mean) for r in jobs.monthly_means_result(spark, out).collect()}
    assert got == {("BENZENE", dt.date(2010, 1, 1)): (4, 2.5), ("BENZENE", dt.date(2010, 2, 1)): (1, None)}
    _same(jobs.monthly_means_result(spark, out), air.monthly_means(_readings(spark, rows + late)))


def test_race_counts_stream_counts_nulls_and_repeats(spark):
    def loan(race):
        return {**{c: None for c in LOAN_RAW_SCHEMA.fieldNames()}, "c01": "1", "c43": race}

    a = [loan("White"), loan("White"), loan(None)]
    b = [loan("Asian"), loan(None)]
    src, ckpt, out = os.path.join(_tmp(), "src"), os.path.join(_tmp(), "ckpt"), os.path.join(_tmp(), "out")
    _feed(spark.createDataFrame(a, LOAN_RAW_SCHEMA), src, 0)
    jobs.race_counts_stream(jobs.read_stream(spark, src, LOAN_RAW_SCHEMA), out, ckpt)
    _feed(spark.createDataFrame(b, LOAN_RAW_SCHEMA), src, 1)
    jobs.race_counts_stream(jobs.read_stream(spark, src, LOAN_RAW_SCHEMA), out, ckpt)
    got = {r.race: r["count"] for r in jobs.race_counts_result(spark, out).collect()}
    assert got == {"White": 2, None: 2, "Asian": 1}
    batch = loans.race_counts(loans.named_columns(spark.createDataFrame(a + b, LOAN_RAW_SCHEMA)))
    _same(jobs.race_counts_result(spark, out), batch)


def test_largest_move_stream_replaces_and_adds_ties(spark):
    schema = "ticker string, date date, open double, high double, low double, close double, volume double, opint int"

    def bar(t, day, o, c):
        return (t, dt.date(2012, 1, day), o, None, None, c, None, 0)

    a = [bar("aa", 2, 10.0, 11.0), bar("aa", 3, 0.0, 5.0), bar("bb", 2, 4.0, 6.0)]
    b = [bar("aa", 4, 10.0, 15.0), bar("bb", 3, 4.0, 6.0), bar("bb", 3, 4.0, 6.0), bar("cc", 5, 2.0, None)]
    src, ckpt, out = os.path.join(_tmp(), "src"), os.path.join(_tmp(), "ckpt"), os.path.join(_tmp(), "out")
    _feed(spark.createDataFrame(a, schema), src, 0)
    jobs.largest_move_stream(jobs.read_stream(spark, src, spark.createDataFrame(a, schema).schema), out, ckpt)
    _feed(spark.createDataFrame(b, schema), src, 1)
    jobs.largest_move_stream(jobs.read_stream(spark, src, spark.createDataFrame(a, schema).schema), out, ckpt)
    got = sorted((r.ticker, r.date.day, r.change_pct) for r in jobs.largest_move_result(spark, out).collect())
    assert got == [("aa", 4, "50.00%"), ("bb", 2, "50.00%"), ("bb", 3, "50.00%"), ("bb", 3, "50.00%")]
    batch = stocks.largest_move(spark.createDataFrame(a + b, schema))
    _same(jobs.largest_move_result(spark, out).select("ticker", "date", "change_pct"), batch)


def test_names_of_undated_readings_count_in_the_stream(spark, tmp_path):
    # Made-up readings for the test: the smallest spelling stands on a row without a day.
    from datetime import date

    from skiffle.plans import air
    from skiffle.streaming import jobs

    rows = spark.createDataFrame([("Lead", date(2001, 2, 3), 1.0), ("LEAD ", None, 5.0)], "parameter_name string, date_local date, arithmetic_mean float")
    rows.write.parquet(str(tmp_path / "in"))
    stream = jobs.read_stream(spark, str(tmp_path / "in"), rows.schema)
    jobs.monthly_means_stream(stream, str(tmp_path / "out"), str(tmp_path / "checkpoint"))
    got = jobs.monthly_means_result(spark, str(tmp_path / "out")).collect()
    assert got == air.monthly_means(rows).collect() and got[0].pollutant == "LEAD"
