"""For each ticker, the other ticker whose daily moves run most alike."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skiffle.plans.stock_risk import signed_daily_moves
from skiffle.plans.stocks import with_ticker
from skiffle.sources.tables import read_table

MIN_DAYS = 60
#: Correlations this close to the highest count as equal to it.
EQUAL = 1e-9
TICKERS_PER_BLOCK = 300


def _correlations(a: np.ndarray, b: np.ndarray, min_days: int) -> tuple[np.ndarray, np.ndarray]:
    """Shared days and correlation of every row of ``a`` with every row of ``b``; NaN marks days without a move."""
    has_a, has_b = (~np.isnan(m) for m in (a, b))
    x, y = np.nan_to_num(a), np.nan_to_num(b)
    with np.errstate(invalid="ignore", divide="ignore"):
        days = has_a.astype(float) @ has_b.T.astype(float)
        sum_x, sum_y = x @ has_b.T, has_a @ y.T
        spread_x = (x * x) @ has_b.T - sum_x**2 / days
        spread_y = has_a @ (y * y).T - sum_y**2 / days
        found = (x @ y.T - sum_x * sum_y / days) / np.sqrt(spread_x * spread_y)
        # Where rounding could decide, the shared days are looked at one by one.
        doubtful = (spread_x <= 1e-9 * ((x * x) @ has_b.T)) | (spread_y <= 1e-9 * (has_a @ (y * y).T)) | ~np.isfinite(found)
    enough = days >= min_days
    for i, j in np.argwhere(doubtful & enough):
        both = has_a[i] & has_b[j]
        p, q = a[i, both], b[j, both]
        found[i, j] = np.nan if np.ptp(p) == 0 or np.ptp(q) == 0 else np.corrcoef(p, q)[0, 1]
    return days.astype(int), np.where(enough, found, np.nan)


def _best_in_blocks(min_days: int):
    """Each ticker's most alike peers among those of a pair of blocks."""

    def run(rows: pd.DataFrame) -> pd.DataFrame:
        first = min(day for days in rows["days"] for day in days)
        width = max(day for days in rows["days"] for day in days) - first + 1
        moves = np.full((len(rows), width), np.nan)
        for k, (days, values) in enumerate(zip(rows["days"], rows["moves"], strict=True)):
            moves[k, np.asarray(days) - first] = values
        moves = moves[:, ~np.isnan(moves).all(axis=0)]
        names, low = rows["ticker"].to_numpy(), (rows["block"] == rows["a"]).to_numpy()
        one_block = rows["a"].iloc[0] == rows["b"].iloc[0]
        left, right = (np.arange(len(rows)),) * 2 if one_block else (np.flatnonzero(low), np.flatnonzero(~low))
        out = []
        if len(left) and len(right):
            days, alike = _correlations(moves[left], moves[right], min_days)
            alike[names[left][:, None] == names[right]] = np.nan
            sides = [(left, right, days, alike)] if one_block else [(left, right, days, alike), (right, left, days.T, alike.T)]
            for own, others, shared, values in sides:
                best = np.max(np.nan_to_num(values, nan=-np.inf), axis=1)
                for i, j in np.argwhere(values >= best[:, None] - EQUAL):
                    out.append((names[own[i]], names[others[j]], shared[i, j], values[i, j]))
        return pd.DataFrame(out, columns=["ticker", "peer", "days", "correlation"])

    return run


def closest_peers(prices: DataFrame, min_days: int = MIN_DAYS, block: int = TICKERS_PER_BLOCK) -> DataFrame:
    """Per ticker, the peer with the highest correlation of daily moves over the days both have one.

    A ticker's moves are one row, at most a number per trading day.  Tickers are
    dealt into blocks, and every pair of blocks is compared by matrix products,
    so only each ticker's best peers of a pair leave a task.  Pairs with fewer
    than ``min_days`` shared days, or with equal moves throughout, have no
    correlation.  Among equally close peers the first name counts.
    """
    day = F.unix_date("date").alias("day")
    listed = signed_daily_moves(prices).where("ticker is not null").groupBy("ticker").agg(F.sort_array(F.collect_list(F.struct(day, "move"))).alias("m"))
    listed = listed.select("ticker", F.col("m.day").alias("days"), F.col("m.move").alias("moves"))
    blocks = max(1, -(-prices.select("ticker").distinct().count() // block))
    own = listed.withColumn("block", F.pmod(F.xxhash64("ticker"), F.lit(blocks)).cast("int"))
    met = own.withColumn("other", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
    pairs = met.select("*", F.least("block", "other").alias("a"), F.greatest("block", "other").alias("b")).drop("other")
    best = pairs.groupBy("a", "b").applyInPandas(_best_in_blocks(min_days), "ticker string, peer string, days long, correlation double")
    highest = best.groupBy("ticker").agg(F.max("correlation").alias("highest"))
    near = best.join(highest, "ticker").where(F.col("correlation") >= F.col("highest") - EQUAL)
    return near.groupBy("ticker").agg(F.min(F.struct("peer", "days", "correlation")).alias("p")).select("ticker", "p.*")


def stock_closest_peer(spark: SparkSession, tables_dir: str, min_days: int = MIN_DAYS) -> DataFrame:
    return closest_peers(with_ticker(read_table(spark, tables_dir, "price_bars")), min_days)


# DuckDB statement over a view named price_bars.
CLOSEST_PEER_SQL = f"""
WITH m AS (
  SELECT DISTINCT split_part(file_name, '.', 1) AS ticker, date, (close - open) / open AS move
  FROM price_bars WHERE open <> 0 AND isfinite((close - open) / open)),
t AS (SELECT ticker, date, avg(move) AS move FROM m GROUP BY ALL),
c AS (
  SELECT a.ticker, b.ticker AS peer, count(*) AS days, corr(a.move, b.move) AS correlation
  FROM t AS a JOIN t AS b ON a.date = b.date AND a.ticker <> b.ticker GROUP BY ALL
  HAVING count(*) >= {MIN_DAYS} AND max(a.move) > min(a.move) AND max(b.move) > min(b.move))
SELECT * FROM c AS x WHERE correlation >= (SELECT max(correlation) FROM c WHERE c.ticker = x.ticker) - {EQUAL}
QUALIFY row_number() OVER (PARTITION BY ticker ORDER BY peer) = 1
"""
