"""Display names for entities whose names are grouped ignoring case and trailing spaces.

An entity is shown as the smallest of its spellings in binary order, trailing
spaces removed.  The spellings are taken from a whole table, not from the rows
that a query filters, so an entity has the same name in every result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skiffle.functions.names import canonical_key, trimmed


def with_names(df: DataFrame, key: str, source: DataFrame, spelling: str, out: str) -> DataFrame:
    """Add ``out``: the smallest ``spelling`` in ``source`` of the entity that ``key`` stands for.

    Meant for aggregated frames.  ``source`` is read for one column and reduced
    to its distinct spellings before any name is chosen; a null key has no name.
    """
    spellings = source.select(F.col(spelling).alias("__s")).where("__s is not null").distinct()
    names = spellings.groupBy(canonical_key("__s").alias(key)).agg(F.min(trimmed("__s")).alias(out))
    return df.join(names, key, "left")


def entity_label(df: DataFrame, key: str, spelling: str, out: str) -> DataFrame:
    """Add ``out``: the smallest ``spelling`` over all rows sharing ``key``.

    Meant for aggregated frames that already carry the per-group minimum
    spelling; the window is partitioned by the entity key.
    """
    return df.withColumn(out, F.min(spelling).over(Window.partitionBy(key)))
