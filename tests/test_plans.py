"""Plan shape and properties: native expressions only, and laws that hold on any data."""

from __future__ import annotations

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from skiffle.models import validation as V
from skiffle.models.metrics import score_auc
from skiffle.operators.reshape import share_of_total, stacked_shares, standardize
from skiffle.plans import air, gdp, loans, passengers, stocks

NATIVE_JOBS = [
    air.air_city_trend, air.air_national_trend, air.air_city_vs_nation, air.air_all_cities_trend,
    air.air_cities_vs_nation, air.air_top_cities_by_pollutant, air.air_pollutant_yearly_zscore,
    air.air_pollutant_median_approx, air.air_distinct_sites_approx, air.air_city_trend_latest,
    loans.loan_race_shares, loans.loan_value_frequencies, loans.loan_state_race_counts, loans.loan_top_type,
    stocks.stock_daily_moves, stocks.stock_yearly_largest_move,
    gdp.gdp_scaled_long, gdp.gdp_column_stats, gdp.gdp_series_points,
    passengers.passenger_features, passengers.passenger_scores, passengers.loo_approx_one_step,
]


@pytest.mark.parametrize("job", NATIVE_JOBS, ids=[j.__name__ for j in NATIVE_JOBS])
def test_plans_have_no_python_evaluation(spark, sf_tiny, job):
    plan = job(spark, sf_tiny)._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "ArrowEval" not in plan and "BatchEval" not in plan


def test_scans_read_only_needed_columns(spark, sf_tiny):
    plan = air.air_city_trend(spark, sf_tiny)._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<parameter_name:string,date_local:date,arithmetic_mean:float,city_name:string>" in plan


def test_cohort_without_gender_test_counts_more(spark):
    rows = [
        ("TX", "White", "Female", "Manufactured housing"),
        ("TX", "White", "Male", "Manufactured housing"),
        ("TX", "White", "Female", "Site built"),
        ("TX ", "White", "Female", "Manufactured housing"),
    ]
    df = spark.createDataFrame(rows, "State_Abbr string, Race string, Gender string, Dwelling string")
    with_gender = loans.cohort_count(df).first()["count"]
    by_race = loans.cohort_by_race(df).first()["count"]
    assert (with_gender, by_race) == (1, 2)


def test_one_class_group_has_null_auc(spark):
    df = spark.createDataFrame([("a", 0.2, 1.0), ("a", 0.4, 1.0), ("b", 0.3, 0.0), ("b", 0.6, 1.0)], "g string, probability double, label double")
    got = {r.g: r.auc_probability for r in score_auc(df, ["g"]).collect()}
    assert got == {"a": None, "b": 1.0}


def test_loo_holds_out_every_line_once(spark, sf_tiny):
    feats = passengers.passenger_features(spark, sf_tiny)
    held = V.loo_heldout(feats)
    assert held.count() == feats.count()
    assert held.select("line_id").distinct().count() == feats.count()


values = st.lists(st.one_of(st.none(), st.floats(min_value=-1e6, max_value=1e6, allow_nan=False)), min_size=1, max_size=30)


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(xs=values)
def test_standardize_has_mean_zero_and_unit_deviation(spark, xs):
    df = spark.createDataFrame([("s", x) for x in xs], "series string, x double")
    zs = [r.z for r in standardize(df, "series", "x", "z").collect() if r.z is not None]
    present = [x for x in xs if x is not None]
    if len(set(present)) < 2:
        assert zs == []
        return
    n = len(zs)
    mean = sum(zs) / n
    sd = (sum((z - mean) ** 2 for z in zs) / (n - 1)) ** 0.5
    assert abs(mean) < 1e-6 and abs(sd - 1) < 1e-6


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(xs=st.lists(st.floats(min_value=0.001, max_value=1e6, allow_nan=False), min_size=1, max_size=20, unique=True))
def test_shares_stack_to_one(spark, xs):
    df = spark.createDataFrame([(f"k{i:03d}", x) for i, x in enumerate(xs)], "category string, mean double")
    slices = stacked_shares(share_of_total(df, "mean", "share"), "category", "share").orderBy("category").collect()
    assert slices[0].slice_start == 0.0
    assert slices[-1].slice_end == pytest.approx(1.0)
    for a, b in zip(slices, slices[1:]):
        assert a.slice_end == pytest.approx(b.slice_start)


def _hot(spark, n=3000):
    """Rows where one key holds a third of all rows and the rest are spread thin."""
    return spark.range(n).select(
        F.when(F.col("id") % 3 == 0, F.lit("hot")).otherwise(F.concat(F.lit("k"), (F.col("id") % 97).cast("string"))).alias("k"),
        (F.col("id") % 500).cast("double").alias("v"),
        F.col("id").alias("seq"),
    )


def test_hot_key_latest_version_combines_map_side(spark):
    from skiffle.operators.versions import latest_version

    df = _hot(spark)
    out = latest_version(df, ["k"], ["v", "seq"])
    plan = out._jdf.queryExecution().executedPlan().toString()
    assert "partial_max" in plan
    got = {r.k: (r.v, r.seq) for r in out.collect()}
    assert got["hot"] == (499.0, 2499) and len(got) == 98


def test_hot_key_rows_at_max_spreads_by_value(spark):
    from skiffle.operators.relational import rows_at_max

    df = _hot(spark)
    out = rows_at_max(df, "v", ["k"])
    plan = out._jdf.queryExecution().executedPlan().toString()
    assert "partial_max" in plan
    hot = sorted(r.seq for r in out.where(F.col("k") == "hot").collect())
    assert hot == [s for s in range(3000) if s % 3 == 0 and s % 500 == 499]


def test_hot_key_counts_are_partial_aggregates(spark):
    from skiffle.operators.aggregates import group_percent

    out = group_percent(_hot(spark), "k", "k")
    plan = out._jdf.queryExecution().executedPlan().toString()
    assert "partial_count" in plan
    assert {r.k: r["count"] for r in out.collect()}["hot"] == 1000


def test_rows_are_dealt_by_key_in_bounded_tasks(spark):
    from skiffle.operators.versions import dealt_by_key

    place = F.spark_partition_id().alias("task")
    even = dealt_by_key(spark.range(20_000).select((F.col("id") % 5_000).alias("k"), "id"), ["k"], 1_000)
    tasks = even.select("k", place).groupBy("k").agg(F.count("*").alias("n"), F.count_distinct("task").alias("tasks"))
    assert {(r["n"], r["tasks"]) for r in tasks.collect()} == {(4, 1)}
    assert max(r["count"] for r in even.groupBy(place).count().collect()) < 2_000
    hot = dealt_by_key(_hot(spark, 9_000).repartition(8), ["k"], 1_000)
    spread = hot.where("k = 'hot'").groupBy(place).count().collect()
    assert sum(r["count"] for r in spread) == 3_000 and len(spread) > 1


def test_few_rows_of_few_parts_are_reduced_without_a_shuffle(spark):
    from skiffle.operators.versions import dealt_by_key, latest_version

    rows = spark.createDataFrame([(k, v, n) for k, v, n in [(1, 1, "a"), (1, 3, "b"), (None, 2, "c"), (None, None, "d")] * 5], "k int, v int, n string")
    exchanges = lambda df: df._jdf.queryExecution().executedPlan().toString().count("Exchange")
    here, dealt = latest_version(rows, ["k"], ["v"], few_parts=True), latest_version(rows, ["k"], ["v"])
    assert exchanges(here) == 0 < exchanges(dealt)
    assert sorted(map(str, here.collect())) == sorted(map(str, dealt.collect())) and here.count() == 2
    assert dealt_by_key(rows, ["k"], 2, few_parts=True).rdd.getNumPartitions() == 10


def test_neighbour_gap_reads_no_unused_columns(spark, sf_tiny):
    from skiffle.plans.air_neighbours import air_neighbour_gap

    plan = air_neighbour_gap(spark, sf_tiny)._jdf.queryExecution().executedPlan().toString()
    assert "address" not in plan and "method_name" not in plan


def test_quarantine_is_a_table_without_failing_rows_too(spark, sf_tiny, tmp_path):
    stored = spark.read.parquet(f"{sf_tiny}/air_readings.parquet")
    readings = stored.where(air.validation_reason(stored).isNull())
    clean, quarantine = air.split_valid(readings, str(tmp_path / "checked"))
    assert clean.count() == readings.count() and quarantine.count() == 0
    assert (tmp_path / "checked" / "table=quarantine" / "_SUCCESS").exists()


def test_neighbours_are_added_up_where_they_meet(spark, sf_tiny):
    from skiffle.plans.air_neighbours import air_neighbour_gap

    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = air_neighbour_gap(spark, sf_tiny)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    after_joins = plan.split("SortMergeJoin")[0]
    assert "HashAggregate" in after_joins and "Exchange" not in after_joins


def test_neighbour_means_of_odd_rows(spark):
    from skiffle.plans.air_neighbours import neighbour_means

    # Made-up sites for the test: two at one place, one 40 km north of them, one far away, one without a county.
    site = "site struct<state_code:int, county_code:int, site_num:int>"
    a, b, c, far, bare = (1, 1, 1), (1, 1, 2), (2, 1, 1), (3, 1, 1), (1, None, 3)
    positions = spark.createDataFrame([(a, 40.0, -80.0), (b, 40.0, -80.0), (c, 40.36, -80.0), (far, 10.0, 10.0), (bare, 40.0, -80.0)], f"{site}, lat double, lon double")
    means = [(a, 7, 2001, 1.0), (b, 7, 2001, 3.0), (c, 7, 2001, 5.0), (bare, 7, 2001, 7.0), (far, 7, 2001, 9.0), ((9, 9, 9), 7, 2001, 9.0), (a, None, 2001, 1.0), (b, None, 2001, 1.0), (a, 7, 2002, 1.0)]
    found = neighbour_means(positions, spark.createDataFrame(means, f"{site}, parameter_code int, year int, mean double")).collect()
    got = {tuple(r.site): (r.parameter_code, r.year, r.mean, r.neighbours, r.neighbour_mean) for r in found}
    assert len(found) == 4 and got == {a: (7, 2001, 1.0, 3, 5.0), b: (7, 2001, 3.0, 3, 13 / 3), c: (7, 2001, 5.0, 3, 11 / 3), bare: (7, 2001, 7.0, 3, 3.0)}
