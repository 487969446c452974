"""Named tables: reading the stored inputs, replacing and importing tables.

Stored tables are Parquet folders.  Replacing a table writes the new contents
in overwrite mode, so running a load twice leaves the same table rather than
doubling it.  Partitioned tables can replace single partitions (for example
one ticker) with dynamic partition overwrite.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read the stored table ``name`` from the folder ``tables_dir``."""
    return spark.read.parquet(table_path(tables_dir, name))


def table_scan(spark: SparkSession, database: str, name: str) -> DataFrame:
    """Read a table registered in the catalog under ``database.name``."""
    return spark.table(f"`{database}`.`{name}`")


def named_table_replace(df: DataFrame, database: str, name: str) -> None:
    """Drop and refill the catalog table ``database.name``, which :func:`table_scan` reads.

    The table lies in the database's own folder under its name, so a session
    whose catalog does not know the table yet replaces the earlier files too.
    """
    spark = df.sparkSession
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")
    home = spark.catalog.getDatabase(database).locationUri.rstrip("/")
    df.write.mode("overwrite").format("parquet").option("path", f"{home}/{name}").saveAsTable(f"`{database}`.`{name}`")


def table_replace(df: DataFrame, path: str, partition_by: Sequence[str] = (), partitions_only: bool = False) -> None:
    """Drop and refill the table stored at ``path``.

    With ``partitions_only`` only the partitions present in ``df`` are
    replaced (dynamic partition overwrite); the others stay untouched.
    """
    writer = df.write.mode("overwrite").format("parquet")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if partitions_only:
        writer = writer.option("partitionOverwriteMode", "dynamic")
    writer.save(path)


def table_import(spark: SparkSession, csv_path: str, table_path_: str) -> DataFrame:
    """Import a headed CSV file as a stored table, all columns kept as text."""
    from skiffle.sources.csv import csv_text

    df = csv_text(spark, csv_path, header=True)
    table_replace(df, table_path_)
    return spark.read.parquet(table_path_)
