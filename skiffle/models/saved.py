"""Fitted logistic models as small stored tables, to score other rows later.

A stored model is a Parquet table with one row per feature: its position, name
and coefficient, and the number of rows the model was fitted on.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skiffle.functions.scalar import round_half_up
from skiffle.models.logistic import margin, sigmoid
from skiffle.sources.tables import table_replace

_SCHEMA = "position int, feature string, coefficient double, fitted_rows bigint"


@dataclass(frozen=True)
class LogisticModel:
    """A logistic classifier without intercept: one coefficient per named feature column."""

    features: tuple[str, ...]
    coefficients: tuple[float, ...]
    fitted_rows: int

    def save(self, spark: SparkSession, path: str) -> None:
        """Store the model at ``path``, replacing an earlier one."""
        rows = [
            (i, name, float(b), self.fitted_rows)
            for i, (name, b) in enumerate(zip(self.features, self.coefficients, strict=True))
        ]
        table_replace(spark.createDataFrame(rows, _SCHEMA).coalesce(1), path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> LogisticModel:
        rows = spark.read.schema(_SCHEMA).parquet(path).orderBy("position").collect()
        if not rows:
            raise ValueError(f"no model is stored at {path}")
        return cls(tuple(r.feature for r in rows), tuple(r.coefficient for r in rows), rows[0].fitted_rows)

    def score(self, rows: DataFrame) -> DataFrame:
        """Add ``probability``, the chance of label 1, and ``predicted``, 1.0 from a half upwards."""
        scored = rows.withColumn("probability", sigmoid(margin(self.features, self.coefficients)))
        return scored.withColumn("predicted", round_half_up("probability"))
