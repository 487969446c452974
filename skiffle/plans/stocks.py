"""Daily price jobs: relative open-to-close moves and the days they peak.

A row's move is ``|(open - close) / open|`` in double arithmetic; it is null
(and never ranks) when open is null or zero or close is null.  The percent
label uses ``|open - close| / open * 100`` truncated toward zero to two places,
so with a negative open the label is negative while the ranking is not.

Peak days are found with :func:`rows_at_max`: a partial max per group, then a
semi-join on (group, move), which keeps ties and repeats and spreads a hot
ticker's rows over many partitions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skiffle.functions.scalar import percent_label, relative_move, signed_move_percent, year_of
from skiffle.operators.relational import rows_at_max
from skiffle.session import fresh_path
from skiffle.sources.csv import csv_typed
from skiffle.sources.schemas import PRICE_FILE_SCHEMA
from skiffle.sources.tables import read_table, table_replace

PRICE_COLUMNS = ["ticker", "date", "open", "high", "low", "close", "volume", "opint"]


def ticker_of(file_name: F.Column | str) -> F.Column:
    """The text of a price file name before its first dot, case kept."""
    c = F.col(file_name) if isinstance(file_name, str) else file_name
    return F.substring_index(c, ".", 1)


def with_ticker(bars: DataFrame) -> DataFrame:
    """Price rows with the ticker taken from their file name."""
    return bars.select(ticker_of("file_name").alias("ticker"), *[c for c in PRICE_COLUMNS[1:]])


def with_moves(prices: DataFrame) -> DataFrame:
    """Add ``move`` (ranking value) and ``change_pct`` (truncated percent label)."""
    return prices.withColumn("move", relative_move("open", "close")).withColumn(
        "change_pct", percent_label(signed_move_percent("open", "close"))
    )


def daily_moves(prices: DataFrame) -> DataFrame:
    """Every row's move and percent label, repeats kept."""
    return with_moves(prices).select("ticker", "date", "move", "change_pct")


def largest_move(prices: DataFrame) -> DataFrame:
    """Per ticker, every row at its largest move (ties and repeats kept)."""
    best = rows_at_max(with_moves(prices), "move", ["ticker"])
    return best.select("ticker", "date", "change_pct")


def yearly_largest_move(prices: DataFrame) -> DataFrame:
    """Per ticker and calendar year, every row at that year's largest move."""
    moves = with_moves(prices).where(F.col("date").isNotNull()).withColumn("year", year_of("date"))
    best = rows_at_max(moves, "move", ["ticker", "year"])
    return best.select("ticker", "year", "date", "move", "change_pct")


def top_moves(prices: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` largest moves across all tickers; identical repeated rows count once.

    Ties are broken by ticker, date, open and close ascending.  The ``k``
    largest different moves belong to at least ``k`` different rows, so only
    rows that reach the smallest of them are compared; repeats are combined
    before they are shuffled.
    """
    cols = ["ticker", "date", "open", "high", "low", "close", "volume", "opint"]
    moves = with_moves(prices.select(*cols)).where(F.col("move").isNotNull())
    order = [F.col("move").desc(), F.col("ticker").asc(), F.col("date").asc(), F.col("open").asc(), F.col("close").asc()]
    # The remaining columns only make the order total, so repeated evaluations pick the same rows.
    order += [F.col(c).asc() for c in ("high", "low", "volume", "opint")]
    largest = moves.select("move").distinct().orderBy(F.col("move").desc()).limit(k)
    reached = moves.where(F.col("move") >= largest.agg(F.min("move")).scalar())
    top = reached.distinct().orderBy(*order).limit(k)
    w = Window.orderBy(*order)
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "ticker", "date", "move", "change_pct")


def yearly_volatility(prices: DataFrame) -> DataFrame:
    """Per ticker and calendar year: qualifying days, mean move and the sample deviation of moves.

    Rows with no move (zero or missing open, missing close) or no date are left
    out; repeated rows count each time.  ``sd_move`` is null below two days.
    """
    moves = with_moves(prices).where(F.col("move").isNotNull() & F.col("date").isNotNull())
    n = F.count(F.lit(1))
    return moves.groupBy("ticker", year_of("date").alias("year")).agg(
        n.alias("days"), F.avg("move").alias("mean_move"), F.when(n >= 2, F.stddev_samp("move")).alias("sd_move")
    )


def stock_yearly_volatility(spark: SparkSession, tables_dir: str) -> DataFrame:
    return yearly_volatility(_prices(spark, tables_dir))


# ------------------------------------------------------------- price table


def store_prices(prices: DataFrame, table_path: str) -> DataFrame:
    """Write prices into a table partitioned by ticker, replacing only the tickers present.

    Loading a ticker again drops and refills that ticker's partition; other
    tickers stay as they are.  Rows are brought together by ticker first, so a
    folder holds few files; a ticker with very many rows is split again.
    """
    rows = prices.select(*PRICE_COLUMNS)
    table_replace(rows.hint("rebalance", F.col("ticker")), table_path, partition_by=["ticker"], partitions_only=True)
    return prices.sparkSession.read.schema(rows.schema).parquet(table_path).select(*PRICE_COLUMNS)


def load_price_files(spark: SparkSession, paths: str | list[str], table_path: str) -> DataFrame:
    """Load headed per-ticker price files into the ticker-partitioned price table.

    Each file is read with the declared schema (a field that does not parse
    becomes null); the ticker comes from the file name.
    """
    raw = csv_typed(spark, paths, PRICE_FILE_SCHEMA)
    prices = raw.select(ticker_of(F.col("_metadata.file_name")).alias("ticker"), *PRICE_FILE_SCHEMA.fieldNames())
    return store_prices(prices, table_path)


# ------------------------------------------------- runnable jobs (spark, tables_dir)
# Each runner reads the stored tables under ``tables_dir`` and applies the
# DataFrame function of the same job above.


def _prices(spark: SparkSession, tables_dir: str) -> DataFrame:
    return with_ticker(read_table(spark, tables_dir, "price_bars"))


def stock_daily_moves(spark: SparkSession, tables_dir: str) -> DataFrame:
    return daily_moves(_prices(spark, tables_dir))


def stock_largest_move(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store the prices in a new table by ticker, then find each ticker's peak days there."""
    stored = store_prices(_prices(spark, tables_dir), fresh_path(spark, "tables", "prices"))
    return largest_move(stored)


def stock_top_moves(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    return top_moves(_prices(spark, tables_dir), k)


def stock_yearly_largest_move(spark: SparkSession, tables_dir: str) -> DataFrame:
    return yearly_largest_move(_prices(spark, tables_dir))


# ------------------------------------------------------------ reference SQL
# DuckDB statements over a view named price_bars.

_MOVES = """
WITH p AS (SELECT split_part(file_name, '.', 1) AS ticker, * EXCLUDE (file_name) FROM price_bars),
m AS (
  SELECT *,
    CASE WHEN open IS NOT NULL AND open <> 0 AND close IS NOT NULL THEN abs((open - close) / open) END AS move,
    CASE WHEN open IS NOT NULL AND open <> 0 AND close IS NOT NULL THEN abs(open - close) / open * 100 END AS x
  FROM p),
l AS (
  SELECT *, CAST(CAST(CASE WHEN x >= 0 THEN floor(x * 100) / 100 ELSE ceil(x * 100) / 100 END AS DECIMAL(38, 2)) AS VARCHAR) || '%' AS change_pct
  FROM m)
"""

DAILY_MOVES_SQL = _MOVES + "SELECT ticker, date, move, change_pct FROM l"

LARGEST_MOVE_SQL = (
    _MOVES
    + """SELECT ticker, date, change_pct FROM l
WHERE move IS NOT NULL AND move = (SELECT max(move) FROM l l2 WHERE l2.ticker = l.ticker)"""
)

YEARLY_LARGEST_MOVE_SQL = (
    _MOVES
    + """, y AS (SELECT *, CAST(year(date) AS INTEGER) AS year FROM l WHERE date IS NOT NULL)
SELECT ticker, year, date, move, change_pct FROM y
WHERE move IS NOT NULL AND move = (SELECT max(move) FROM y y2 WHERE y2.ticker = y.ticker AND y2.year = y.year)"""
)

TOP_MOVES_SQL = """
WITH d AS (SELECT DISTINCT split_part(file_name, '.', 1) AS ticker, date, open, high, low, close, volume, opint FROM price_bars),
m AS (
  SELECT *,
    CASE WHEN open IS NOT NULL AND open <> 0 AND close IS NOT NULL THEN abs((open - close) / open) END AS move,
    CASE WHEN open IS NOT NULL AND open <> 0 AND close IS NOT NULL THEN abs(open - close) / open * 100 END AS x
  FROM d)
SELECT CAST(row_number() OVER (ORDER BY move DESC, ticker, date, open, close) AS INTEGER) AS rank, ticker, date, move,
       CAST(CAST(CASE WHEN x >= 0 THEN floor(x * 100) / 100 ELSE ceil(x * 100) / 100 END AS DECIMAL(38, 2)) AS VARCHAR) || '%' AS change_pct
FROM m WHERE move IS NOT NULL
ORDER BY rank LIMIT 10
"""

YEARLY_VOLATILITY_SQL = (
    _MOVES
    + """SELECT ticker, CAST(year(date) AS INTEGER) AS year, count(*) AS days, avg(move) AS mean_move,
       CASE WHEN count(*) >= 2 THEN stddev_samp(move) END AS sd_move
FROM l WHERE move IS NOT NULL AND date IS NOT NULL GROUP BY 1, 2"""
)
