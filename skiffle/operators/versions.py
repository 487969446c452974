"""Version merging: keep the latest version of each keyed record.

Records are corrected by sending a new version with the same key and a later
change date.  The winner per key is found with one ``max`` over a struct that
orders versions by (change date, value, every other column).  ``max`` is a
decomposable aggregate, so a key with millions of versions costs one partial
row per task.  Ordering on the remaining columns too makes the winner
independent of row order.

The aggregate sorts whole rows.  In a large table they are therefore dealt to
tasks by their key first: each row is sorted once, in a task that can hold its
rows, and not again after a shuffle.  Keys with very many rows are spread over
tasks and still collapse before they meet.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


#: Rows that a task sorts, about.
TASK_ROWS = 500_000
#: Groups of keys whose rows are counted to find keys with very many rows.
KEY_GROUPS = 1_024


def dealt_by_key(df: DataFrame, keys: Sequence[str], task_rows: int = TASK_ROWS, few_parts: bool = False) -> DataFrame:
    """The same rows, those with equal ``keys`` in one task unless they are very many.

    Counts the rows first.  Those of a few tasks stay where they are.  With
    ``few_parts``, which says that one task can well read all of ``df``, it also
    gets all rows if they are no more than ``task_rows``.
    """
    group = F.pmod(F.hash(*keys), F.lit(KEY_GROUPS))
    counts = dict(df.groupBy(group.alias("__group")).count().collect())
    total = sum(counts.values())
    tasks = -(-total // task_rows)
    if few_parts and tasks <= 1:
        return df.coalesce(1)
    if tasks <= 4:
        return df
    crowded = [k for k, n in counts.items() if n > total / KEY_GROUPS + task_rows]
    if not crowded:
        return df.repartition(tasks, *keys)
    spread = F.when(group.isin(crowded), F.spark_partition_id())
    return df.withColumn("__spread", spread).repartition(tasks, *keys, "__spread").drop("__spread")


def latest_version(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    rank: Column | None = None,
    deal_by: Sequence[str] | None = None,
    few_parts: bool = False,
) -> DataFrame:
    """One row per key: the version with the greatest ``order`` columns.

    Nulls in key columns compare equal (they form one group).  Within ``order``
    a null ranks lowest and NaN highest; ``rank``, if given, is compared first.
    Exact repeats collapse to one row.  Output columns keep the input order.
    ``deal_by`` names those of the keys by which the result is grouped further.
    ``few_parts`` says that ``df`` is read from few parts of its input: if it has
    few rows too, one task reduces them without a shuffle.
    """
    keys, order = list(keys), list(order)
    rest = [c for c in df.columns if c not in keys and c not in order]
    first = [] if rank is None else [rank.alias("__rank")]
    ranked = F.struct(*first, *[F.col(c) for c in order], *[F.col(c) for c in rest])
    best = dealt_by_key(df, deal_by or keys, few_parts=few_parts).groupBy(*keys).agg(F.max(ranked).alias("__v"))
    return best.select(*[F.col(k) for k in keys], *[F.col(f"__v.{c}").alias(c) for c in order + rest]).select(
        *df.columns
    )
