"""Risk figures per ticker: the deepest fall from a peak, and how closely its moves follow the market."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skiffle.functions.scalar import year_of
from skiffle.plans.stocks import with_ticker
from skiffle.sources.tables import read_table


def _finite(c: Column) -> Column:
    return F.abs(c) < F.lit(float("inf"))


def drawdown(prices: DataFrame) -> DataFrame:
    """Per ticker, the largest relative fall from a running peak close to a later close, with both dates.

    Rows are first reduced to the highest and lowest close of each day.  The
    running peak is taken within calendar years, and each year starts from the
    peak carried over from the years before it, so the days of one ticker are
    spread over many tasks.  Of equal falls the earliest counts, of equal peaks
    the first.
    """
    close = F.col("close").cast("double")
    days = prices.where(_finite(close) & F.col("date").isNotNull()).groupBy("ticker", year_of("date").alias("year"), "date").agg(
        F.max(close).alias("high"), F.min(close).alias("low")
    )
    # The greatest of these is the highest close, and among equals the earliest date.
    days = days.withColumn("close", F.struct("high", (-F.unix_date("date")).alias("before")))
    years = days.groupBy("ticker", "year").agg(F.max("close").alias("peak"))
    earlier = Window.partitionBy("ticker").orderBy("year").rowsBetween(Window.unboundedPreceding, -1)
    carried = years.select("ticker", "year", F.max("peak").over(earlier).alias("carried"))
    within = Window.partitionBy("ticker", "year").orderBy("date").rowsBetween(Window.unboundedPreceding, -1)
    peaks = days.join(carried, ["ticker", "year"]).withColumn("peak", F.greatest("carried", F.max("close").over(within)))
    fall = (F.col("peak.high") - F.col("low")) / F.col("peak.high")
    falls = peaks.where(F.col("peak.high") > 0).select(
        "ticker", F.struct(fall.alias("fall"), (-F.unix_date("date")).alias("trough"), F.col("peak.before").alias("peak")).alias("f")
    )
    worst = falls.where(F.col("f.fall") > 0).groupBy("ticker").agg(F.max("f").alias("f"))
    day = lambda c: F.date_from_unix_date(-F.col(c))
    return worst.select(
        "ticker", day("f.peak").alias("peak_date"), day("f.trough").alias("trough_date"), F.col("f.fall").alias("drawdown")
    )


def signed_daily_moves(prices: DataFrame) -> DataFrame:
    """Each ticker's relative move per day, falls negative: the average of its different moves of that day."""
    open_, close = F.col("open").cast("double"), F.col("close").cast("double")
    moves = prices.select("ticker", "date", F.try_divide(close - open_, open_).alias("move"))
    return moves.where(_finite(F.col("move")) & F.col("date").isNotNull()).distinct().groupBy("ticker", "date").agg(
        F.avg("move").alias("move")
    )


def market_beta(prices: DataFrame) -> DataFrame:
    """Per ticker, beta and correlation of its daily moves against the average move of all tickers.

    The market has one row per trading day, so it is small whatever the number
    of tickers.  ``beta`` is null where the market did not vary over the
    ticker's days, ``correlation`` also where the ticker did not.
    """
    moves = signed_daily_moves(prices)
    market = moves.groupBy("date").agg(F.avg("move").alias("market"))
    varies = {c: F.max(c) > F.min(c) for c in ("move", "market")}
    spread = F.stddev_pop("move") * F.stddev_pop("market")
    return moves.join(market, "date").groupBy("ticker").agg(
        F.count(F.lit(1)).alias("days"),
        F.when(varies["market"], F.regr_slope("move", "market")).alias("beta"),
        F.when(varies["market"] & varies["move"], F.try_divide(F.covar_pop("move", "market"), spread)).alias("correlation"),
    )


# ------------------------------------------------- runnable jobs (spark, tables_dir)


def _prices(spark: SparkSession, tables_dir: str) -> DataFrame:
    return with_ticker(read_table(spark, tables_dir, "price_bars"))


def stock_drawdown(spark: SparkSession, tables_dir: str) -> DataFrame:
    return drawdown(_prices(spark, tables_dir))


def stock_market_beta(spark: SparkSession, tables_dir: str) -> DataFrame:
    return market_beta(_prices(spark, tables_dir))


# ------------------------------------------------------------ reference SQL
# DuckDB statements over a view named price_bars.

DRAWDOWN_SQL = """
WITH p AS (SELECT split_part(file_name, '.', 1) AS ticker, date, close FROM price_bars WHERE isfinite(close)),
d AS (SELECT ticker, date, max(close) AS high, min(close) AS low FROM p GROUP BY ALL),
w AS (SELECT *, max(high) OVER (PARTITION BY ticker ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS peak FROM d),
f AS (
  SELECT *, (peak - low) / peak AS fall FROM w WHERE peak > 0 AND (peak - low) / peak > 0
  QUALIFY row_number() OVER (PARTITION BY ticker ORDER BY (peak - low) / peak DESC, date) = 1)
SELECT ticker, (SELECT min(date) FROM d WHERE d.ticker = f.ticker AND d.high = f.peak AND d.date < f.date) AS peak_date,
       date AS trough_date, fall AS drawdown
FROM f
"""

MARKET_BETA_SQL = """
WITH m AS (
  SELECT DISTINCT split_part(file_name, '.', 1) AS ticker, date, (close - open) / open AS move
  FROM price_bars WHERE open <> 0 AND isfinite((close - open) / open)),
t AS (SELECT ticker, date, avg(move) AS move FROM m GROUP BY ALL),
k AS (SELECT date, avg(move) AS market FROM t GROUP BY date)
SELECT ticker, count(*) AS days,
       CASE WHEN max(market) > min(market) THEN covar_pop(move, market) / var_pop(market) END AS beta,
       CASE WHEN max(market) > min(market) AND max(move) > min(move) THEN corr(move, market) END AS correlation
FROM t JOIN k USING (date) GROUP BY ticker
"""
