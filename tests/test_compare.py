"""Comparisons between cities, tickers and borrowers: reference SQL, plain loops and NumPy."""

from __future__ import annotations

import random
import statistics
from datetime import date, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from skiffle.operators.medians import group_medians
from skiffle.plans import air_compare, air_neighbours, loan_fairness, stock_peers, stock_risk
from tests.oracle import assert_matches

CASES = [
    (air_compare.air_trend_slopes, air_compare.TREND_SLOPES_SQL),
    (air_compare.air_city_standing, air_compare.CITY_STANDING_SQL),
    (stock_risk.stock_drawdown, stock_risk.DRAWDOWN_SQL),
    (stock_risk.stock_market_beta, stock_risk.MARKET_BETA_SQL),
    (loan_fairness.loan_denial_disparity, loan_fairness.DENIAL_DISPARITY_SQL),
    (loan_fairness.loan_amount_income_by_state, loan_fairness.AMOUNT_INCOME_BY_STATE_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf_small", "odd_dir"])
def test_matches_reference_sql(spark, request, which, job, sql):
    tables = request.getfixturevalue(which)
    assert_matches(job(spark, tables), tables, sql)


# ------------------------------------------------------------------ prices


def _bars(spark, rows):
    return spark.createDataFrame(rows, "ticker string, date date, open double, close double")


def _fall_by_loop(rows):
    """(peak date, trough date, fall) of one ticker's (date, close) rows."""
    best = None
    for day in sorted({d for d, _ in rows}):
        before = [(c, d) for d, c in rows if d < day]
        if not before:
            continue
        peak = max(c for c, _ in before)
        first = min(d for c, d in before if c == peak)
        for close in (c for d, c in rows if d == day):
            fall = (peak - close) / peak if peak > 0 else 0
            if fall > 0 and (best is None or fall > best[2]):
                best = (first, day, fall)
    return best


def test_drawdown_equals_a_plain_loop(spark):
    # Made-up closes for the test: few different values, so peaks, falls and dates tie across years.
    rng = random.Random(5)
    rows = []
    for ticker in ("a", "b", "c", "d"):
        days = [date(1999, 12, 1) + timedelta(days=rng.randrange(900)) for _ in range(60)]
        rows += [(ticker, d, 1.0, float(rng.choice([-2, 0, 3, 4, 5, 6]))) for d in days]
    rows += [("up", date(2000, 1, d), 1.0, float(d)) for d in range(1, 9)]
    rows += [("same day", date(2000, 1, 1), 1.0, 9.0), ("same day", date(2000, 1, 1), 1.0, 1.0)]
    noise = [("a", date(1999, 1, 1), 1.0, float("nan")), ("a", date(1999, 1, 1), 1.0, float("inf")), ("a", date(1999, 1, 2), 1.0, None)]
    got = {r.ticker: tuple(r)[1:] for r in stock_risk.drawdown(_bars(spark, rows + noise + rows[:50])).collect()}
    want = {t: _fall_by_loop([(d, c) for x, d, _, c in rows if x == t]) for t in {r[0] for r in rows}}
    assert got == {t: f for t, f in want.items() if f}
    assert "up" not in got and "same day" not in got


def test_beta_equals_numpy(spark):
    # Made-up prices for the test.
    rng = np.random.default_rng(3)
    days = [date(2001, 1, 1) + timedelta(days=i) for i in range(40)]
    moves = {t: rng.normal(0, 0.02, 40) for t in "abc"}
    rows = [(t, d, 10.0, float(10 * (1 + m))) for t in moves for d, m in zip(days, moves[t])]
    odd = [("once", days[0], 10.0, 11.0), ("flat", days[3], 5.0, 5.0), ("flat", days[4], 5.0, 5.0), ("none", days[0], 0.0, 5.0)]
    got = {r.ticker: r for r in stock_risk.market_beta(_bars(spark, rows + rows[:30] + odd)).collect()}
    by_day = {d: [(c - o) / o for _, x, o, c in rows + odd if x == d and o] for d in days}
    market = np.array([np.mean(by_day[d]) for d in days])
    for t in "abc":
        m = np.array([(c - o) / o for x, _, o, c in rows if x == t])
        assert got[t].days == 40
        assert got[t].beta == pytest.approx(np.cov(m, market, bias=True)[0, 1] / market.var(), abs=1e-12)
        assert got[t].correlation == pytest.approx(np.corrcoef(m, market)[0, 1], abs=1e-12)
    assert (got["once"].days, got["once"].beta, got["once"].correlation) == (1, None, None)
    assert got["flat"].beta == pytest.approx(0) and got["flat"].correlation is None
    assert "none" not in got


# -------------------------------------------------------------------- air


def _readings(spark, rows):
    """(city, year, mean) rows of one PM2.5 pollutant."""
    df = spark.createDataFrame(rows, "city_name string, year int, arithmetic_mean float")
    return df.select("city_name", "arithmetic_mean", F.make_date("year", F.lit(6), F.lit(1)).alias("date_local"), F.lit("PM2.5 x").alias("parameter_name"))


def test_slopes_with_missing_years_equal_numpy(spark):
    # Made-up yearly means for the test; Ulm has no 2002 and a year without a number.
    ulm, bonn = {2000: 4.0, 2001: 5.5, 2004: 9.0, 2005: None}, {2000: 1.0, 2001: 1.5, 2002: 0.5, 2003: 7.0, 2004: 2.0}
    rows = [("Ulm", y, m) for y, m in ulm.items()] + [("Bonn ", y, m) for y, m in bonn.items()] + [(None, 2001, 3.0), ("Once", 2001, 3.0)]
    got = {r.city: r for r in air_compare.trend_slopes(_readings(spark, rows)).collect()}
    assert set(got) == {"Ulm", "Bonn"}
    years = [2000, 2001, 2004]
    nation = [np.mean([m for _, y, m in rows if y == year and m is not None]) for year in years]
    assert (got["Ulm"].years, got["Ulm"].first_year, got["Ulm"].last_year) == (3, 2000, 2004)
    assert got["Ulm"].slope == pytest.approx(np.polyfit(years, [ulm[y] for y in years], 1)[0], abs=1e-9)
    assert got["Ulm"].national_slope == pytest.approx(np.polyfit(years, nation, 1)[0], abs=1e-9)


def test_city_names_are_only_compared(spark):
    # Made-up readings for the test; one name holds signs of the query language.
    name = "O'Neil\" -- :city {means}"
    rows = [(name, 2000, 5.0), ("A", 2000, 1.0), ("B", 2000, 5.0), ("C", 2000, 2.0), (name, 2001, 1.0)]
    readings = _readings(spark, rows)
    got = [tuple(r) for r in air_compare.city_standing(readings, name.upper() + "  ").orderBy("year").collect()]
    assert got == [(2000, 5.0, 3, 2, True), (2001, 1.0, 0, 0, False)]
    assert air_compare.city_standing(readings, "' OR 1 = 1 --").count() == 0
    assert air_compare.city_standing(readings, " A").count() == 0


# ------------------------------------------------------------------ loans


@pytest.mark.parametrize("sorted_values", [2, 7, 10**6])
def test_medians_equal_sorted_lists(spark, sorted_values):
    # Made-up values for the test: a large group, an even and an odd one, one of equal values, and two without values.
    rng = random.Random(8)
    groups = {
        "large": [rng.gauss(0, 1e6) for _ in range(3000)], "even": [1.0, 2.0, 4.0, 8.0], "odd": [5.0, 1.0, 9.0],
        "two": [3.0, 4.0], "equal": [7.0] * 40, None: [2.5, -1.0, 2.5, 3.0], "none": [None, None], "null": [None],
    }
    rows = [(k, v, None if v is None else -v) for k, vs in groups.items() for v in vs]
    df = spark.createDataFrame(rows, "k string, x double, y double")
    got = {r.k: (r.x, r.y) for r in group_medians(df, ["k"], ["x", "y"], 4, sorted_values).collect()}
    for k, vs in groups.items():
        known = [v for v in vs if v is not None]
        middle = statistics.median(known) if known else None
        assert got.pop(k) == (middle, None if middle is None else -middle)
    assert not got


def test_disparity_keeps_null_groups(spark):
    # Made-up applications for the test.
    denied, made = loan_fairness.DENIED, "Loan originated"
    rows = [("X", "White", denied), ("X", "White", made), ("X", None, denied), (None, "White", made), (None, "Other", denied), ("Y", "Other", made), ("X", "White", "Withdrawn")]
    got = {tuple(r.cohort): tuple(r)[1:] for r in loan_fairness.denial_disparity(spark.createDataFrame(rows, "c10 string, c43 string, c47 string")).collect()}
    assert got == {
        ("X", "White"): (2, 1, 0.5, 0.5, 1.0), ("X", None): (1, 1, 1.0, 0.5, 2.0), (None, "White"): (1, 0, 0.0, 0.0, None),
        (None, "Other"): (1, 1, 1.0, 0.0, None), ("Y", "Other"): (1, 0, 0.0, None, None),
    }


def test_disparity_aggregates_the_records_once(spark, sf_tiny):
    df = loan_fairness.loan_denial_disparity(spark, sf_tiny)
    assert df._jdf.queryExecution().optimizedPlan().toString().count("Relation") == 1


# ------------------------------------------------- neighbours, peers and adjusted odds


@pytest.mark.parametrize("which", ["sf_small", "odd_dir"])
def test_neighbour_gap_matches_reference_sql(spark, request, which):
    tables = request.getfixturevalue(which)
    assert_matches(air_neighbours.air_neighbour_gap(spark, tables), tables, air_neighbours.NEIGHBOUR_GAP_SQL)


def test_neighbours_at_poles_and_date_line(spark):
    # Made-up positions for the test, many of them close to a pole or the date line.
    rng = random.Random(2)
    places = [(rng.uniform(89.3, 90), rng.uniform(-180, 180)) for _ in range(40)] + [(rng.uniform(-1, 1), (179 + rng.uniform(0, 2) + 180) % 360 - 180) for _ in range(60)]
    df = spark.createDataFrame([((1, 1, k), *p) for k, p in enumerate(places)], "site struct<a:int,b:int,c:int>, lat double, lon double")
    got = {(r.site.c, r.neighbour.c) for r in air_neighbours.neighbours(df, 30.0).collect()}
    xyz = np.array([[np.cos(a) * np.cos(b), np.cos(a) * np.sin(b), np.sin(a)] for a, b in np.radians(places)])
    km = 6371 * np.arccos(np.clip(xyz @ xyz.T, -1, 1))
    want = {(i, j) for i, j in np.argwhere(km <= 30).tolist() if i != j}
    assert got == want and len(want) > 20


@pytest.mark.parametrize("block", [2, 300])
def test_closest_peers_equal_all_pairs(spark, block):
    # Made-up prices for the test: tickers with gaps, two that move alike, a flat one and one with few days.
    rng = np.random.default_rng(9)
    days = [date(2001, 1, 1) + timedelta(days=i) for i in range(50)]
    moves = {t: np.where(rng.random(50) < 0.7, rng.normal(0, 0.02, 50), np.nan) for t in "abcdefg"}
    moves |= {"twin1": moves["a"].copy(), "twin2": moves["a"].copy(), "flat": np.zeros(50), "few": np.append(rng.normal(0, 1, 9), [np.nan] * 41)}
    rows = [(t, d, 10.0, float(10 * (1 + x))) for t, m in moves.items() for d, x in zip(days, m) if not np.isnan(x)]
    got = {r.ticker: (r.peer, r.days, r.correlation) for r in stock_peers.closest_peers(_bars(spark, rows + rows[:20]), 15, block).collect()}
    want = {}
    for a in moves:
        found = []
        for b in moves:
            both = ~np.isnan(moves[a]) & ~np.isnan(moves[b])
            if a != b and both.sum() >= 15 and np.ptp(moves[a][both]) and np.ptp(moves[b][both]):
                found.append((np.corrcoef(moves[a][both], moves[b][both])[0, 1], b, int(both.sum())))
        if found:
            want[a] = min((b, n, r) for r, b, n in found if r >= max(found)[0] - 1e-9)
    assert {t: x[:2] for t, x in got.items()} == {t: x[:2] for t, x in want.items()}
    assert all(got[t][2] == pytest.approx(want[t][2], abs=1e-9) for t in want)
    assert got["a"][0] == "twin1" and "flat" not in got and "few" not in got


def test_adjusted_odds_equal_numpy(spark):
    # Made-up applications for the test; one race has denials only, and some amounts are not numbers.
    rng = np.random.default_rng(4)
    n = 600
    race = rng.integers(0, 3, n)
    amount, income = rng.integers(20, 900, n), rng.integers(10, 300, n)
    x = np.column_stack([np.log(amount), np.log(income), *(race == k for k in range(3))]).astype(float)
    denied = rng.random(n) < 1 / (1 + np.exp(-(x @ [0.4, -0.9, 0.5, 1.2, 0.1])))
    names = ["White", "Other", None]
    rows = [(str(a), str(i), names[r], loan_fairness.DENIED if d else "Loan originated") for a, i, r, d in zip(amount, income, race, denied)]
    rows += [("5", "5", "Denied", loan_fairness.DENIED), ("NA", "5", "White", loan_fairness.DENIED), ("0", "5", "White", loan_fairness.DENIED), ("5", "5", "White", "Withdrawn")]
    b = np.zeros(5)
    for _ in range(30):
        p = 1 / (1 + np.exp(-(x @ b)))
        b += np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x, x.T @ (denied - p))
    schema = "c05 string, c06 string, c43 string, c47 string"
    got = {r.race: r for r in loan_fairness.denial_adjusted(spark.createDataFrame(rows, schema)).collect()}
    for k, name in enumerate(names):
        assert got[name].odds_ratio == pytest.approx(np.exp(b[2 + k] - b[2]), rel=1e-8)
        assert (got[name].applications, got[name].denied) == ((race == k).sum(), denied[race == k].sum())
    assert (got["Denied"].applications, got["Denied"].odds_ratio) == (1, None)
    assert loan_fairness.denial_adjusted(spark.createDataFrame([], schema)).count() == 0
