"""Loan-application jobs: column extraction, frequency counts, shares, cohorts and modes.

Raw records have 47 text columns named by position (``c01``..``c47``).  The
jobs work on the 23 named columns of :data:`LOAN_FEATURE_NAMES`; a raw table
is renamed by :func:`named_columns` (a projection, no data movement).
Matching and grouping are exact: case, spaces and Unicode count as written,
and null is a group of its own.  Every row counts, repeats included.

All counts are grouped aggregates with map-side combining, so a category that
holds most rows costs one partial row per task.  Percentages divide by the
table's row count taken as a scalar subquery, before any filter or limit.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skiffle.operators.aggregates import group_count, group_percent, labelled_count, row_count
from skiffle.operators.relational import filter_equals, rename_all, select_positions, top_k
from skiffle.operators.reshape import melt
from skiffle.sources.csv import csv_export, csv_headerless, csv_text
from skiffle.sources.schemas import LOAN_FEATURE_NAMES, LOAN_FEATURE_POSITIONS, LOAN_RAW_COLUMNS
from skiffle.sources.tables import named_table_replace, read_table, table_scan

# Default cohort and filter values of the published loan analyses.
HISPANIC = "Hispanic or Latino"
HOME_PURCHASE = "Home purchase"
PURCHASE_STATE = "CA"
COHORT_STATE = "TX"
COHORT_RACE = "White"
COHORT_GENDER = "Female"
COHORT_DWELLING = "Manufactured housing"
PURCHASER_LABEL = "Home purchaser"
COHORT_LABEL = "White female with manufactured housing"


def named_columns(raw: DataFrame) -> DataFrame:
    """Pick the 23 used raw positions and give them their names."""
    return rename_all(select_positions(raw, LOAN_FEATURE_POSITIONS), LOAN_FEATURE_NAMES)


# ------------------------------------------------------------ counts and shares


def race_counts(loans: DataFrame) -> DataFrame:
    """Applications per race."""
    return group_count(loans, "Race", "race")


def race_shares(loans: DataFrame) -> DataFrame:
    """Applications and percentage of all applications per race."""
    return group_percent(loans, "Race", "race")


def state_shares(loans: DataFrame) -> DataFrame:
    """Applications and percentage of all applications per state (full name)."""
    return group_percent(loans, "State", "state")


def gender_shares(loans: DataFrame) -> DataFrame:
    """Applications and percentage of all applications per gender."""
    return group_percent(loans, "Gender", "gender")


def ethnicity_by_state(loans: DataFrame, ethnicity: str = HISPANIC) -> DataFrame:
    """Applicants of one ethnicity per state."""
    return group_count(filter_equals(loans, {"SpaOrLat": ethnicity}), "State", "state")


def state_purchasers(loans: DataFrame, state_abbr: str = PURCHASE_STATE, purpose: str = HOME_PURCHASE) -> DataFrame:
    """Home-purchase applications in one state under a fixed label; no row when none match."""
    rows = filter_equals(loans, {"State_Abbr": state_abbr, "Loan_Purpose": purpose})
    return labelled_count(rows, PURCHASER_LABEL)


def cohort_count(
    loans: DataFrame,
    state_abbr: str = COHORT_STATE,
    race: str = COHORT_RACE,
    gender: str = COHORT_GENDER,
    dwelling: str = COHORT_DWELLING,
) -> DataFrame:
    """Applicants of one state, race, gender and dwelling under a fixed label."""
    rows = filter_equals(loans, {"State_Abbr": state_abbr, "Race": race, "Gender": gender, "Dwelling": dwelling})
    return labelled_count(rows, COHORT_LABEL)


def cohort_by_race(
    loans: DataFrame, state_abbr: str = COHORT_STATE, race: str = COHORT_RACE, dwelling: str = COHORT_DWELLING
) -> DataFrame:
    """The cohort without a gender test, counted per race."""
    rows = filter_equals(loans, {"State_Abbr": state_abbr, "Race": race, "Dwelling": dwelling})
    return group_count(rows, "Race", "race")


def _top(loans: DataFrame, column: str, alias: str) -> DataFrame:
    shares = group_percent(loans, column, alias)
    return top_k(shares, "count", [alias], k=1)


def top_type(loans: DataFrame) -> DataFrame:
    """The most common loan type, its count and percentage; ties to the smallest value."""
    return _top(loans, "Loan_Type", "loan_type")


def top_purpose(loans: DataFrame) -> DataFrame:
    """The most common loan purpose, its count and percentage; ties to the smallest value."""
    return _top(loans, "Loan_Purpose", "loan_purpose")


def races_in_state(loans: DataFrame, state_abbr: str = PURCHASE_STATE) -> DataFrame:
    """Applications per race within one state abbreviation."""
    return group_count(filter_equals(loans, {"State_Abbr": state_abbr}), "Race", "race")


def state_race_counts(loans: DataFrame) -> DataFrame:
    """Applications per state and race, with the race's percentage within its state.

    The state totals are a window over the aggregated (state, race) rows,
    partitioned by state, so no raw row moves twice.
    """
    g = loans.groupBy(F.col("State").alias("state"), F.col("Race").alias("race")).agg(
        F.count(F.lit(1)).alias("count")
    )
    state_total = F.sum("count").over(Window.partitionBy("state"))
    return g.withColumn("state_percentage", F.col("count") * F.lit(100.0) / state_total)


def purchasers_by_state(loans: DataFrame, purpose: str = HOME_PURCHASE) -> DataFrame:
    """Home-purchase applications in every state abbreviation at once."""
    return group_count(filter_equals(loans, {"Loan_Purpose": purpose}), "State_Abbr", "state_abbr")


def value_frequencies(loans: DataFrame) -> DataFrame:
    """Every value's count and percentage of all applications, for each of the 23 columns.

    The columns are unpivoted into (column, value) pairs and counted in one
    aggregation; nulls are kept as values of their own.
    """
    cols = [c for c in LOAN_FEATURE_NAMES if c in loans.columns]
    long = melt(loans.select(*cols), [], "column_name", "value", values=cols, drop_null=False)
    g = long.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("count"))
    return g.withColumn("percentage", F.col("count") * F.lit(100.0) / row_count(loans))


# ------------------------------------------------------- extract and import


LOANS_TABLE = "loans"


def extract_features(spark: SparkSession, raw_csv: str, export_dir: str, database: str) -> DataFrame:
    """Read the headerless raw file by position, export the 23 named columns as a
    headed CSV without row names, and import that export as the named table
    ``database.loans``, which a rerun replaces."""
    raw = csv_headerless(spark, raw_csv, LOAN_RAW_COLUMNS)
    csv_export(named_columns(raw), export_dir)
    named_table_replace(csv_text(spark, export_dir, header=True), database, LOANS_TABLE)
    return table_scan(spark, database, LOANS_TABLE)


REPORT_STEPS = (
    ("race_counts", race_counts, "race"),
    ("race_shares", race_shares, "race"),
    ("state_shares", state_shares, "state"),
    ("gender_shares", gender_shares, "gender"),
    ("ethnicity_by_state", ethnicity_by_state, "state"),
    ("state_purchasers", state_purchasers, "label"),
    ("cohort_count", cohort_count, "label"),
    ("top_type", top_type, "loan_type"),
    ("top_purpose", top_purpose, "loan_purpose"),
)


def loan_report_from(loans: DataFrame) -> DataFrame:
    """The nine counting and share results stacked as (step, position, key, count, percentage)."""
    parts = []
    for i, (name, fn, key) in enumerate(REPORT_STEPS, start=1):
        r = fn(loans)
        pct = F.col("percentage") if "percentage" in r.columns else F.lit(None).cast("double")
        parts.append(
            r.select(
                F.lit(name).alias("step"), F.lit(i).alias("position"), F.col(key).alias("key"), "count",
                pct.alias("percentage"),
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def loan_report(spark: SparkSession, raw_csv: str, export_dir: str, database: str) -> DataFrame:
    """The whole loan job: extract and import the 23 columns, then the nine counts of the named table in order."""
    extract_features(spark, raw_csv, export_dir, database)
    return loan_report_from(table_scan(spark, database, LOANS_TABLE))


# ------------------------------------------------- runnable jobs (spark, tables_dir)
# Each runner reads the stored tables under ``tables_dir`` and applies the
# DataFrame function of the same job above.


def _loans(spark: SparkSession, tables_dir: str) -> DataFrame:
    return named_columns(read_table(spark, tables_dir, "loan_records"))


def loan_race_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return race_counts(_loans(spark, tables_dir))


def loan_race_shares(spark: SparkSession, tables_dir: str) -> DataFrame:
    return race_shares(_loans(spark, tables_dir))


def loan_state_shares(spark: SparkSession, tables_dir: str) -> DataFrame:
    return state_shares(_loans(spark, tables_dir))


def loan_gender_shares(spark: SparkSession, tables_dir: str) -> DataFrame:
    return gender_shares(_loans(spark, tables_dir))


def loan_ethnicity_by_state(spark: SparkSession, tables_dir: str, ethnicity: str = HISPANIC) -> DataFrame:
    return ethnicity_by_state(_loans(spark, tables_dir), ethnicity)


def loan_state_purchasers(
    spark: SparkSession, tables_dir: str, state_abbr: str = PURCHASE_STATE, purpose: str = HOME_PURCHASE
) -> DataFrame:
    return state_purchasers(_loans(spark, tables_dir), state_abbr, purpose)


def loan_cohort_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cohort_count(_loans(spark, tables_dir))


def loan_top_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    return top_type(_loans(spark, tables_dir))


def loan_top_purpose(spark: SparkSession, tables_dir: str) -> DataFrame:
    return top_purpose(_loans(spark, tables_dir))


def loan_races_in_state(spark: SparkSession, tables_dir: str, state_abbr: str = PURCHASE_STATE) -> DataFrame:
    return races_in_state(_loans(spark, tables_dir), state_abbr)


def loan_cohort_by_race(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cohort_by_race(_loans(spark, tables_dir))


def loan_state_race_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return state_race_counts(_loans(spark, tables_dir))


def loan_purchasers_by_state(spark: SparkSession, tables_dir: str, purpose: str = HOME_PURCHASE) -> DataFrame:
    return purchasers_by_state(_loans(spark, tables_dir), purpose)


def loan_value_frequencies(spark: SparkSession, tables_dir: str) -> DataFrame:
    return value_frequencies(_loans(spark, tables_dir))


# ------------------------------------------------------------ reference SQL
# DuckDB statements over a view named loan_records (raw positional columns).

_PCT = "CAST(count(*) AS DOUBLE) * 100.0 / (SELECT count(*) FROM loan_records)"

RACE_COUNTS_SQL = "SELECT c43 AS race, count(*) AS count FROM loan_records GROUP BY c43"
RACE_SHARES_SQL = f"SELECT c43 AS race, count(*) AS count, {_PCT} AS percentage FROM loan_records GROUP BY c43"
STATE_SHARES_SQL = f"SELECT c10 AS state, count(*) AS count, {_PCT} AS percentage FROM loan_records GROUP BY c10"
GENDER_SHARES_SQL = f"SELECT c38 AS gender, count(*) AS count, {_PCT} AS percentage FROM loan_records GROUP BY c38"
ETHNICITY_BY_STATE_SQL = (
    "SELECT c10 AS state, count(*) AS count FROM loan_records WHERE c44 = 'Hispanic or Latino' GROUP BY c10"
)
STATE_PURCHASERS_SQL = """
SELECT 'Home purchaser' AS label, count(*) AS count FROM loan_records
WHERE c11 = 'CA' AND c20 = 'Home purchase' GROUP BY 1
"""
COHORT_COUNT_SQL = """
SELECT 'White female with manufactured housing' AS label, count(*) AS count FROM loan_records
WHERE c11 = 'TX' AND c43 = 'White' AND c38 = 'Female' AND c15 = 'Manufactured housing' GROUP BY 1
"""
TOP_TYPE_SQL = f"""
SELECT c19 AS loan_type, count(*) AS count, {_PCT} AS percentage FROM loan_records
GROUP BY c19 ORDER BY count DESC, loan_type ASC NULLS FIRST LIMIT 1
"""
TOP_PURPOSE_SQL = f"""
SELECT c20 AS loan_purpose, count(*) AS count, {_PCT} AS percentage FROM loan_records
GROUP BY c20 ORDER BY count DESC, loan_purpose ASC NULLS FIRST LIMIT 1
"""
RACES_IN_STATE_SQL = "SELECT c43 AS race, count(*) AS count FROM loan_records WHERE c11 = 'CA' GROUP BY c43"
COHORT_BY_RACE_SQL = """
SELECT c43 AS race, count(*) AS count FROM loan_records
WHERE c11 = 'TX' AND c43 = 'White' AND c15 = 'Manufactured housing' GROUP BY c43
"""
STATE_RACE_COUNTS_SQL = """
SELECT c10 AS state, c43 AS race, count(*) AS count,
       CAST(count(*) AS DOUBLE) * 100.0 / sum(count(*)) OVER (PARTITION BY c10) AS state_percentage
FROM loan_records GROUP BY c10, c43
"""
PURCHASERS_BY_STATE_SQL = (
    "SELECT c11 AS state_abbr, count(*) AS count FROM loan_records WHERE c20 = 'Home purchase' GROUP BY c11"
)
_NAMED = ", ".join(f"c{p:02d} AS {n}" for p, n in zip(LOAN_FEATURE_POSITIONS, LOAN_FEATURE_NAMES))
VALUE_FREQUENCIES_SQL = f"""
WITH feats AS (SELECT {_NAMED} FROM loan_records),
long AS (SELECT * FROM feats UNPIVOT INCLUDE NULLS (value FOR column_name IN ({", ".join(LOAN_FEATURE_NAMES)})))
SELECT column_name, value, count(*) AS count, {_PCT} AS percentage FROM long GROUP BY column_name, value
"""
