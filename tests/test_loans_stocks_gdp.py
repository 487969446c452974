"""Loan, price and GDP jobs against their reference SQL."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from skiffle.plans import gdp, loans, stocks
from tests.oracle import assert_matches

CASES = [
    (loans.loan_race_counts, loans.RACE_COUNTS_SQL),
    (loans.loan_race_shares, loans.RACE_SHARES_SQL),
    (loans.loan_state_shares, loans.STATE_SHARES_SQL),
    (loans.loan_gender_shares, loans.GENDER_SHARES_SQL),
    (loans.loan_ethnicity_by_state, loans.ETHNICITY_BY_STATE_SQL),
    (loans.loan_state_purchasers, loans.STATE_PURCHASERS_SQL),
    (loans.loan_cohort_count, loans.COHORT_COUNT_SQL),
    (loans.loan_top_type, loans.TOP_TYPE_SQL),
    (loans.loan_top_purpose, loans.TOP_PURPOSE_SQL),
    (loans.loan_races_in_state, loans.RACES_IN_STATE_SQL),
    (loans.loan_cohort_by_race, loans.COHORT_BY_RACE_SQL),
    (loans.loan_state_race_counts, loans.STATE_RACE_COUNTS_SQL),
    (loans.loan_purchasers_by_state, loans.PURCHASERS_BY_STATE_SQL),
    (loans.loan_value_frequencies, loans.VALUE_FREQUENCIES_SQL),
    (stocks.stock_daily_moves, stocks.DAILY_MOVES_SQL),
    (stocks.stock_largest_move, stocks.LARGEST_MOVE_SQL),
    (stocks.stock_yearly_largest_move, stocks.YEARLY_LARGEST_MOVE_SQL),
    (stocks.stock_top_moves, stocks.TOP_MOVES_SQL),
    (stocks.stock_yearly_volatility, stocks.YEARLY_VOLATILITY_SQL),
    (gdp.gdp_long, gdp.GDP_LONG_SQL),
    (gdp.gdp_scaled_long, gdp.GDP_SCALED_LONG_SQL),
    (gdp.gdp_column_stats, gdp.GDP_COLUMN_STATS_SQL),
    (gdp.gdp_series_points, gdp.GDP_SERIES_POINTS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf_small", "odd_dir"])
def test_matches_reference_sql(spark, request, which, job, sql):
    tables = request.getfixturevalue(which)
    assert_matches(job(spark, tables), tables, sql)


def test_top_moves_with_one_row_repeated_often(spark):
    # Made-up prices for the test: one row is there 20,000 times.
    often = spark.range(20000).select(F.lit(0).alias("id"))
    prices = often.unionByName(spark.range(1, 4).select(F.col("id").cast("int"))).selectExpr(
        "concat('t', id) ticker", "date'2020-01-01' date", "10d open", "1d high", "1d low", "double(id) close", "1L volume", "0L opint"
    )
    assert [(r.rank, r.ticker) for r in stocks.top_moves(prices, 3).orderBy("rank").collect()] == [(1, "t0"), (2, "t1"), (3, "t2")]


def test_largest_move_forgets_removed_tickers(spark, odd_dir, tmp_path):
    stored = spark.read.parquet(f"{odd_dir}/price_bars.parquet")
    gone = stored.select("file_name").first()[0]
    for rows in (stored, stored.where(F.col("file_name") != gone)):
        rows.write.mode("overwrite").parquet(str(tmp_path / "price_bars.parquet"))
        got = {r.ticker for r in stocks.stock_largest_move(spark, str(tmp_path)).collect()}
    assert got and gone.split(".")[0] not in got
