"""Structured Streaming versions of the incremental jobs.

Every job reads a folder of Parquet files as a stream, keeps its progress in a
checkpoint folder, and writes through ``foreachBatch`` in a way that is safe to
repeat: a micro-batch replayed after a failure rewrites exactly what it wrote
before.  Nothing is dropped for arriving late - no watermark is set - so the
final result equals the batch job over the whole input.

* :func:`monthly_means_stream` and :func:`race_counts_stream` keep streaming
  aggregation state (bounded by the number of groups) and rewrite the small
  complete result after each batch.
* :func:`latest_readings_stream` merges each batch into a keyed
  latest-version table (:class:`skiffle.sources.keyed.KeyedTable`); merging is
  idempotent.
* :func:`largest_move_stream` writes each batch's rows at its per-ticker
  maximum to a folder named after the batch; the final result keeps the rows
  at each ticker's overall maximum across those folders.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from skiffle.functions.names import canonical_key, trimmed
from skiffle.functions.scalar import percent_label, relative_move, signed_move_percent
from skiffle.operators.labels import entity_label
from skiffle.operators.relational import rows_at_max
from skiffle.session import path_exists
from skiffle.sources.keyed import KeyedTable

#: Parts of a micro-batch that one task may read one after another.
FEW_PARTS = 4


def read_stream(spark: SparkSession, folder: str, schema: T.StructType, files_per_batch: int = 1) -> DataFrame:
    """Read the Parquet files of ``folder`` as a stream, oldest first."""
    return (
        spark.readStream.schema(schema)
        .option("maxFilesPerTrigger", files_per_batch)
        .option("latestFirst", False)
        .parquet(folder)
    )


def _run(writer, checkpoint: str) -> StreamingQuery:
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return query


def _overwrite(path: str):
    def write(batch: DataFrame, _batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(path)

    return write


# ------------------------------------------------------------ monthly means


def monthly_means_stream(readings: DataFrame, result_path: str, checkpoint: str) -> StreamingQuery:
    """Running monthly count and mean of every pollutant, rewritten after each batch.

    Readings without a day form a month of null, which only lends its spellings to the pollutants' names.
    """
    rows = readings.where(F.col("parameter_name").isNotNull())
    agg = rows.groupBy(canonical_key("parameter_name").alias("_pk"), F.trunc("date_local", "month").alias("month")).agg(
        F.min(trimmed("parameter_name")).alias("_ps"),
        F.count(F.lit(1)).alias("readings"),
        F.sum(F.col("arithmetic_mean").cast("double")).alias("_sum"),
        F.count(F.col("arithmetic_mean")).alias("_n"),
    )
    return _run(agg.writeStream.outputMode("complete").foreachBatch(_overwrite(result_path)), checkpoint)


def monthly_means_result(spark: SparkSession, result_path: str) -> DataFrame:
    g = spark.read.parquet(result_path)
    g = entity_label(g, "_pk", "_ps", "pollutant").where(F.col("month").isNotNull())
    mean = F.when(F.col("_n") > 0, F.col("_sum") / F.col("_n"))
    return g.select("pollutant", "month", "readings", mean.alias("mean"))


# ------------------------------------------------------------- race counts


def race_counts_stream(loans: DataFrame, result_path: str, checkpoint: str, column: str = "c43") -> StreamingQuery:
    """Per-race application counts, rewritten after each batch."""
    agg = loans.groupBy(F.col(column).alias("race")).agg(F.count(F.lit(1)).alias("count"))
    return _run(agg.writeStream.outputMode("complete").foreachBatch(_overwrite(result_path)), checkpoint)


def race_counts_result(spark: SparkSession, result_path: str) -> DataFrame:
    return spark.read.parquet(result_path).select("race", "count")


# ---------------------------------------------------------- latest versions


def latest_readings_stream(readings: DataFrame, table: KeyedTable, checkpoint: str) -> StreamingQuery:
    """Merge every micro-batch of readings into the keyed latest-version table.

    A batch of few files, with no more rows than one task sorts, is reduced to
    its latest versions by the task that reads it, without a shuffle.
    """

    def merge(batch: DataFrame, batch_id: int) -> None:
        table.merge(batch, batch_id, few_parts=batch.rdd.getNumPartitions() <= FEW_PARTS)

    return _run(readings.writeStream.outputMode("append").foreachBatch(merge), checkpoint)


# ------------------------------------------------------------ largest move

_BEST_SCHEMA = "ticker string, date date, move double, change_pct string"


def largest_move_stream(prices: DataFrame, result_path: str, checkpoint: str) -> StreamingQuery:
    """Keep each ticker's largest-move rows current as price rows arrive.

    Every micro-batch writes only its own rows at each ticker's batch maximum
    (a partial max and a semi-join, see :func:`rows_at_max`) to a folder named
    after the batch, so a replayed batch rewrites the same folder.  The
    candidates are few per ticker and batch; :func:`largest_move_result`
    keeps those at each ticker's overall maximum.  A later larger move
    supersedes earlier days and an equal one adds its day.
    """
    moves = prices.select(
        "ticker", "date", relative_move("open", "close").alias("move"),
        percent_label(signed_move_percent("open", "close")).alias("change_pct"),
    ).where(F.col("move").isNotNull())

    def write(batch: DataFrame, batch_id: int) -> None:
        rows_at_max(batch, "move", ["ticker"]).write.mode("overwrite").parquet(f"{result_path}/batch={batch_id}")

    return _run(moves.writeStream.outputMode("append").foreachBatch(write), checkpoint)


def largest_move_result(spark: SparkSession, result_path: str) -> DataFrame:
    """Each ticker's rows at its largest move over all batches, repeats kept."""
    if not path_exists(spark, result_path):
        return spark.createDataFrame([], "ticker string, date date, change_pct string")
    rows = spark.read.schema(_BEST_SCHEMA + ", batch long").parquet(result_path)
    return rows_at_max(rows, "move", ["ticker"]).select("ticker", "date", "change_pct")
