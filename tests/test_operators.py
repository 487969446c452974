"""Operators, functions and sources on small hand-made rows, including odd ones."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from skiffle.functions.scalar import percent_label, relative_move, signed_move_percent, truncate_places
from skiffle.operators.aggregates import group_percent, labelled_count
from skiffle.operators.ordered import prefix_sum
from skiffle.operators.relational import filter_year, rows_at_max, top_k
from skiffle.operators.reshape import melt, standardize
from skiffle.operators.versions import latest_version
from skiffle.plans import stocks
from skiffle.sources.jdbc import range_predicates
from skiffle.sources.tables import table_replace


def _tmp() -> str:
    return tempfile.mkdtemp(prefix="skiffle-test-")


def test_percent_label_truncates_toward_zero(spark):
    df = spark.createDataFrame([(45.139,), (50.0,), (None,), (0.29,), (-12.345,)], "x double")
    got = [r[0] for r in df.select(percent_label("x")).collect()]
    assert got == ["45.13%", "50.00%", None, "0.28%", "-12.34%"]
    assert [r[0] for r in df.select(truncate_places("x")).collect()][:2] == [45.13, 50.0]


def test_moves_ignore_zero_open_and_label_negative_open(spark):
    df = spark.createDataFrame(
        [(0.0, 5.0), (None, 1.0), (8.0, None), (-10.0, -12.0), (8.0, 12.0)], "open double, close double"
    )
    rows = df.select(relative_move("open", "close").alias("m"), percent_label(signed_move_percent("open", "close")).alias("l")).collect()
    assert [r.m for r in rows[:3]] == [None, None, None]
    assert rows[3].m == pytest.approx(0.2) and rows[3].l == "-20.00%"
    assert rows[4].m == pytest.approx(0.5) and rows[4].l == "50.00%"


def test_largest_move_keeps_ties_and_repeats(spark):
    d1, d2, d3 = dt.date(2010, 1, 4), dt.date(2010, 1, 5), dt.date(2010, 1, 6)
    rows = [
        ("aa", d1, 8.0, 12.0), ("aa", d2, 8.0, 4.0), ("aa", d3, 10.0, 11.0), ("aa", d1, 8.0, 12.0),
        ("bb", d1, 0.0, 3.0), ("bb", d2, 2.0, 2.0),
    ]
    df = spark.createDataFrame(rows, "ticker string, date date, open double, close double")
    got = sorted((r.ticker, str(r.date), r.change_pct) for r in stocks.largest_move(df).collect())
    assert got == [
        ("aa", "2010-01-04", "50.00%"), ("aa", "2010-01-04", "50.00%"), ("aa", "2010-01-05", "50.00%"),
        ("bb", "2010-01-05", "0.00%"),
    ]


def test_top_moves_count_repeats_once(spark):
    rows = [("t", dt.date(2000, 1, i + 1), 10.0, 10.0 + i, 0.0, 0.0, 0.0, 0) for i in range(5)]
    rows += [rows[-1]] * 30
    df = spark.createDataFrame(rows, "ticker string, date date, open double, high double, low double, close double, volume double, opint int")
    df = df.withColumn("close", F.col("high"))
    got = stocks.top_moves(df, 3).collect()
    assert [r["rank"] for r in got] == [1, 2, 3]
    assert [r.date.day for r in got] == [5, 4, 3]


def test_rows_at_max_with_null_keys(spark):
    df = spark.createDataFrame([(None, 1.0), (None, 3.0), ("a", 2.0), ("a", None)], "k string, v double")
    got = sorted(((r.k, r.v) for r in rows_at_max(df, "v", ["k"]).collect()), key=str)
    assert got == [("a", 2.0), (None, 3.0)]


def test_top_k_ties_go_to_smallest_key_null_first(spark):
    df = spark.createDataFrame([("b", 2), (None, 2), ("a", 2), ("c", 1)], "key string, count long")
    assert top_k(df, "count", ["key"]).first().key is None


def test_group_percent_uses_whole_table(spark):
    df = spark.createDataFrame([("x",), ("x",), ("x",), ("y",)], "v string")
    top = top_k(group_percent(df, "v", "v"), "count", ["v"]).first()
    assert top.percentage == 75.0


def test_labelled_count_of_nothing_is_no_row(spark):
    df = spark.createDataFrame([("x",)], "v string").where("v = 'nobody'")
    assert labelled_count(df, "label").count() == 0


def test_melt_drops_missing_cells(spark):
    df = spark.createDataFrame([(1, 1.0, None), (2, 2.0, 3.0)], "year int, a double, b double")
    assert melt(df, ["year"], "k", "v").count() == 3


def test_standardize_skips_nulls_and_constant_series(spark):
    df = spark.createDataFrame(
        [("s", 1.0), ("s", 2.0), ("s", 3.0), ("s", None), ("c", 5.0), ("c", 5.0)], "series string, x double"
    )
    got = sorted(((r.series, r.x, r.z) for r in standardize(df, "series", "x", "z").collect()), key=str)
    zs = {(s, x): z for s, x, z in got}
    assert zs[("s", 1.0)] == pytest.approx(-1.0) and zs[("s", 3.0)] == pytest.approx(1.0)
    assert zs[("s", None)] is None and zs[("c", 5.0)] is None


def test_prefix_sum_matches_running_sum(spark):
    rows = [(g, float(i), i % 7) for g in ("a", "b") for i in range(500)]
    df = spark.createDataFrame(rows, "g string, o double, v long")
    got = {(r.g, r.o): r.s for r in prefix_sum(df, "o", "v", "s", ["g"], buckets=8).collect()}
    for g in ("a", "b"):
        running = 0
        for i in range(500):
            assert got[(g, float(i))] == running
            running += i % 7


def test_latest_version_orders_nulls_lowest(spark):
    df = spark.createDataFrame(
        [(1, None, 9.0, "a"), (1, dt.date(2020, 1, 1), None, "b"), (1, dt.date(2020, 1, 1), 2.0, "c"), (2, None, None, "d")],
        "k int, changed date, value double, note string",
    )
    got = {r.k: r.note for r in latest_version(df, ["k"], ["changed", "value"]).collect()}
    assert got == {1: "c", 2: "d"}


def test_filter_year_is_pushed_to_the_scan(spark):
    path = os.path.join(_tmp(), "t")
    spark.createDataFrame([(dt.date(2016, 5, 1),), (dt.date(2015, 5, 1),)], "d date").write.parquet(path)
    df = filter_year(spark.read.parquet(path), "d", 2016)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters" in plan and "GreaterThanOrEqual(d,2016-01-01)" in plan
    assert df.count() == 1


def test_table_replace_is_idempotent(spark):
    path = os.path.join(_tmp(), "tbl")
    df = spark.createDataFrame([(1,), (1,), (2,)], "v int")
    table_replace(df, path)
    table_replace(df, path)
    assert spark.read.parquet(path).count() == 3


def test_partition_replace_keeps_other_partitions(spark):
    path = os.path.join(_tmp(), "prices")
    a = spark.createDataFrame([("aa", 1.0), ("bb", 2.0)], "ticker string, v double")
    table_replace(a, path, ["ticker"], partitions_only=True)
    b = spark.createDataFrame([("aa", 5.0)], "ticker string, v double")
    table_replace(b, path, ["ticker"], partitions_only=True)
    got = sorted((r.ticker, r.v) for r in spark.read.parquet(path).collect())
    assert got == [("aa", 5.0), ("bb", 2.0)]


@pytest.mark.parametrize("lo,hi,n", [(0, 100, 4), (10, 10, 3), (50, 20, 5), (0, 3, 8)])
def test_range_predicates_select_every_row_once(spark, lo, hi, n):
    vals = [None, -5, 0, 3, 10, 20, 49, 50, 99, 100, 1000]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(vals)], "id int, c int")
    seen = []
    for p in range_predicates("c", lo, hi, n):
        seen += [r.id for r in df.where(p).collect()]
    assert sorted(seen) == list(range(len(vals)))


def test_derived_table_and_filter_map(spark):
    from skiffle.operators.relational import derived_table, filter_map, holdout_by_key

    df = spark.createDataFrame([(1, "a", 2.0), (2, "b", 3.0), (None, "c", 4.0)], "id int, k string, x double")
    got = derived_table(spark, "SELECT k, x * 2 AS y FROM (SELECT * FROM {t} WHERE x > 2)", t=df).orderBy("k").collect()
    assert [(r.k, r.y) for r in got] == [("b", 6.0), ("c", 8.0)]
    fm = filter_map(df, F.col("x") < 3, {"kk": F.upper("k")}).collect()
    assert [r.kk for r in fm] == ["A"]
    test, train = holdout_by_key(df, "id", 1)
    assert test.count() == 1 and train.count() == 2


def test_cast_columns_lenient_and_strict(spark):
    from skiffle.functions.scalar import cast_columns

    df = spark.createDataFrame([("1.5", 7), ("x", 8)], "a string, b int")
    got = cast_columns(df, {"a": "double", "b": "string"}).collect()
    assert [(r.a, r.b) for r in got] == [(1.5, "7"), (None, "8")]
    with pytest.raises(Exception):
        cast_columns(df, {"a": "double"}, strict=True).collect()
