"""Lending compared across states and races: denial rates, and the usual loan amount and income."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skiffle.functions.scalar import is_number_text
from skiffle.models.logistic import fit_models
from skiffle.operators.medians import group_medians
from skiffle.session import ensure_checkpoint_dir
from skiffle.sources.tables import read_table

COMPARISON_RACE = "White"
DENIED = "Application denied by financial institution"
# Loan statuses of applications that the lender decided on.
DECIDED = ("Loan originated", "Application approved but not accepted", DENIED)


def _number(c: str) -> Column:
    return F.when(is_number_text(c), F.col(c).try_cast("double"))


def denial_disparity(records: DataFrame, comparison_race: str = COMPARISON_RACE) -> DataFrame:
    """Per state and race, the share of decided applications that were denied, beside a comparison race's share.

    The records are aggregated once; the comparison is a window over the
    states' few rows.  ``ratio`` is null where the comparison race has no
    decided application in the state or none that was denied.
    """
    cohort = F.struct(F.col("c10").alias("state"), F.col("c43").alias("race"))
    counts = records.where(F.col("c47").isin(*DECIDED)).groupBy(cohort.alias("cohort")).agg(
        F.count(F.lit(1)).alias("decided"), F.count_if(F.col("c47") == DENIED).alias("denied")
    )
    rates = counts.withColumn("denial_rate", F.col("denied") / F.col("decided"))
    compared = F.max(F.when(F.col("cohort.race") == comparison_race, F.col("denial_rate")))
    rates = rates.withColumn("comparison_rate", compared.over(Window.partitionBy("cohort.state")))
    return rates.withColumn("ratio", F.try_divide("denial_rate", "comparison_rate"))


def amount_income_by_state(records: DataFrame) -> DataFrame:
    """Median loan amount and median applicant income per state; texts that are not numbers are left out."""
    numbers = records.select(F.col("c10").alias("state"), _number("c05").alias("median_amount"), _number("c06").alias("median_income"))
    return group_medians(numbers, ["state"], ["median_amount", "median_income"])


def denial_adjusted(records: DataFrame, comparison_race: str = COMPARISON_RACE) -> DataFrame:
    """Per race, the odds of a denial against those of a comparison race at the same loan amount and income.

    A logistic regression of denial on the logarithms of amount and income, with
    an intercept for each race.  Applications are first counted per race, amount
    and income.  Races whose applications all ended alike have no odds ratio;
    a race of null is a race of its own.
    """
    amount, income = _number("c05"), _number("c06")
    used = records.where(F.col("c47").isin(*DECIDED) & (amount > 0) & (income > 0))
    label = F.when(F.col("c47") == DENIED, 1.0).otherwise(0.0)
    patterns = used.groupBy(F.col("c43").alias("race"), F.log(amount).alias("amount"), F.log(income).alias("income"), label.alias("label")).agg(
        F.count(F.lit(1)).alias("w")
    )
    ensure_checkpoint_dir(records.sparkSession)
    patterns = patterns.checkpoint()
    denied = F.sum(F.when(F.col("label") == 1, F.col("w")).otherwise(0))
    totals = patterns.groupBy("race").agg(
        F.sum("w").alias("applications"), denied.alias("denied"), F.sum(F.col("w") * F.col("amount")).alias("amount"),
        F.sum(F.col("w") * F.col("income")).alias("income"),
    ).collect()  # a row per race
    mixed = [r for r in totals if 0 < r.denied < r.applications]
    odds = {}
    if mixed:
        n = sum(r.applications for r in mixed)
        # Around their means, amount and income leave the differences between races as they are and the sums well scaled.
        centred = [(F.col(c) - sum(r[c] for r in mixed) / n).alias(c) for c in ("amount", "income")]
        own = [F.when(F.col("race").eqNullSafe(F.lit(r.race)), 1.0).otherwise(0.0).alias(f"race{k}") for k, r in enumerate(mixed)]
        rows = patterns.select(F.lit(0).alias("model"), "label", "w", *centred, *own)
        rows = rows.where(" + ".join(f"race{k}" for k in range(len(mixed))) + " > 0").checkpoint()
        fit = fit_models(rows, ["amount", "income", *[f"race{k}" for k in range(len(mixed))]])[0]
        odds = {r.race: float(b) for r, b in zip(mixed, fit.coefficients[2:], strict=True)}
    base = odds.get(comparison_race)
    ratio = {race: math.exp(b - base) for race, b in odds.items() if base is not None}
    result = [(r.race, r.applications, r.denied, ratio.get(r.race)) for r in totals]
    return records.sparkSession.createDataFrame(result, "race string, applications bigint, denied bigint, odds_ratio double")


# ------------------------------------------------- runnable jobs (spark, tables_dir)


def loan_denial_disparity(spark: SparkSession, tables_dir: str, comparison_race: str = COMPARISON_RACE) -> DataFrame:
    return denial_disparity(read_table(spark, tables_dir, "loan_records"), comparison_race)


def loan_denial_adjusted(spark: SparkSession, tables_dir: str, comparison_race: str = COMPARISON_RACE) -> DataFrame:
    return denial_adjusted(read_table(spark, tables_dir, "loan_records"), comparison_race)


def loan_amount_income_by_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    return amount_income_by_state(read_table(spark, tables_dir, "loan_records"))


# ------------------------------------------------------------ reference SQL
# DuckDB statements over a view named loan_records.

DENIAL_DISPARITY_SQL = f"""
WITH d AS (
  SELECT c10 AS state, c43 AS race, count(*) AS decided, count(*) FILTER (WHERE c47 = '{DENIED}') AS denied
  FROM loan_records WHERE c47 IN {DECIDED} GROUP BY ALL),
r AS (SELECT *, denied / decided AS denial_rate FROM d)
SELECT struct_pack(state := r.state, race := r.race) AS cohort, r.decided, r.denied, r.denial_rate, c.denial_rate AS comparison_rate,
       CASE WHEN c.denial_rate <> 0 THEN r.denial_rate / c.denial_rate END AS ratio
FROM r LEFT JOIN r AS c ON c.state IS NOT DISTINCT FROM r.state AND c.race = '{COMPARISON_RACE}'
"""

AMOUNT_INCOME_BY_STATE_SQL = r"""
SELECT c10 AS state,
       median(CASE WHEN regexp_matches(c05, '\A-?[0-9]+(\.[0-9]+)?\z') THEN CAST(c05 AS DOUBLE) END) AS median_amount,
       median(CASE WHEN regexp_matches(c06, '\A-?[0-9]+(\.[0-9]+)?\z') THEN CAST(c06 AS DOUBLE) END) AS median_income
FROM loan_records GROUP BY c10
"""
