"""A keyed Parquet table that keeps the latest version of each record.

Every merged batch is reduced to its latest versions and written to a folder of
its own, so no batch rewrites what earlier ones stored.  Reading reduces all
folders to the latest version of each key, so rows that are merged twice count
once.  A table of one batch holds its latest versions already and is read as it
is stored.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import types as T

from skiffle.operators.versions import latest_version
from skiffle.session import path_exists


class KeyedTable:
    """Latest-version table at ``path``, keyed by ``keys`` and ordered by ``rank``, then ``order``.

    ``added`` are further columns by name, worked out over all latest versions.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str],
        order: Sequence[str],
        schema: T.StructType,
        rank: Column | None = None,
        deal_by: Sequence[str] | None = None,
        added: dict[str, Column] | None = None,
    ) -> None:
        self.spark = spark
        self.path = path.rstrip("/")
        self.keys = list(keys)
        self.order = list(order)
        self.schema = schema
        self.rank = rank
        self.deal_by = deal_by
        self.added = added or {}

    def _latest(self, rows: DataFrame, few_parts: bool = False) -> DataFrame:
        rows = rows.select(*self.schema.fieldNames())
        latest = latest_version(rows, self.keys, self.order, self.rank, self.deal_by, few_parts)
        return latest.withColumns(self.added)

    def merge(self, updates: DataFrame, batch: int | None = None, few_parts: bool = False) -> None:
        """Upsert ``updates``.

        A stream passes the number of its micro-batch: a replay of it replaces
        what it stored before.  Without a number the updates are added beside
        everything merged so far, whatever input they come from.  ``few_parts``
        as in :func:`latest_version`.
        """
        name = uuid.uuid4().hex if batch is None else str(batch)
        self._latest(updates, few_parts).write.mode("overwrite").parquet(f"{self.path}/batches/batch={name}")

    def read(self) -> DataFrame:
        """The latest version of each key, with the table's columns and the added ones."""
        batches = f"{self.path}/batches"
        if not path_exists(self.spark, batches):
            return self.spark.createDataFrame([], self.schema).withColumns(self.added)
        rows = self.spark.read.schema(self.schema).parquet(batches)
        if len({file.rsplit("/", 1)[0] for file in rows.inputFiles()}) == 1:
            stored = self.spark.read.parquet(batches)
            columns = [*self.schema.fieldNames(), *self.added]
            if set(columns) <= set(stored.columns):  # a batch may have been stored without the added columns
                return stored.select(*columns)
        return self._latest(rows)
