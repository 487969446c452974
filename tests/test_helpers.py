"""Building blocks that jobs combine freely, on a few rows each."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from skiffle import operators as ops


@pytest.fixture
def sales(spark):
    rows = [("a", "x.1", 1.0), ("a", "xx1", 3.0), ("b", None, 5.0), (None, "x.2", None)]
    return spark.createDataFrame(rows, "shop string, item string, price double")


def listed(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def test_filters_and_projection(sales):
    assert ops.filter_like(sales, "item", "x.%").count() == 2
    assert ops.filter_like(sales, "item", "X.%", case_sensitive=False).count() == 2
    assert listed(ops.filter_not_equals(sales, "shop", "a").select("shop")) == [("b",), (None,)]
    doubled = {"double": F.col("price") * 2}
    assert listed(ops.bind_columns(sales, ["shop"], doubled)) == listed(ops.project_alias(sales, "shop", **doubled))
    assert ops.union_all(sales, sales.select("price", "item", "shop")).count() == 8


def test_natural_join(spark, sales):
    towns = spark.createDataFrame([("a", "Ulm"), ("b", "Bonn"), (None, "Rome")], "shop string, town string")
    assert listed(ops.natural_join(sales, towns).select("shop", "town")) == [("a", "Ulm"), ("a", "Ulm"), ("b", "Bonn")]
    with pytest.raises(ValueError, match="shared column"):
        ops.natural_join(sales.select("price"), towns)


def test_aggregates(sales):
    assert listed(ops.group_mean(sales, ["shop"], "price")) == [("a", 2.0), ("b", 5.0), (None, None)]
    nested = ops.group_count_nested(sales, {"where": "shop"})
    assert listed(nested.select("_id.where", "count")) == [("a", 2), ("b", 1), (None, 1)]
    assert ops.global_max(sales, "price").first()[0] == 5.0
    assert tuple(ops.count_where(sales, dear=F.col("price") > 2, all=F.lit(True)).first()) == (2, 4)
    assert tuple(ops.column_stats(sales, ["price"]).first()) == (3, 3.0, 2.0, 9.0)


def test_columns_are_scaled_from_one_aggregate(sales):
    wide = sales.withColumn("same", F.lit(7))
    scaled = ops.zscore_columns(wide, ["price", "same"], keep=["item"])
    assert listed(scaled) == [("x.1", -1.0, None), ("x.2", None, None), ("xx1", 0.0, None), (None, 1.0, None)]
    shares = ops.apply_columns(sales, ["price"], lambda value, stats: value / stats["total"])
    assert listed(shares) == [(1 / 9,), (1 / 3,), (5 / 9,), (None,)]
