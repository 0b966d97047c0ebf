"""Dense surrogate keys that do not depend on partitioning."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from reelhouse.operators.keys import assign_keys


@pytest.mark.parametrize("partitions", [1, 3, 16])
def test_ordered_keys_are_dense_and_follow_the_order(spark, partitions):
    df = spark.range(0, 1000).select((F.col("id") * 7 % 1000).alias("v")).repartition(partitions)
    keyed = assign_keys(df, "k", ["v"], start=101, num_partitions=partitions)
    got = sorted((r.v, r.k) for r in keyed.frame.collect())
    assert keyed.rows == 1000 and keyed.last_key == 1100
    assert [k for _, k in got] == list(range(101, 1101))


@pytest.mark.parametrize("partitions", [1, 5])
def test_unordered_keys_are_dense_with_repeated_rows(spark, partitions):
    # One value holds a third of the rows, as a hot key would.
    df = spark.range(0, 900).select(F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id")).alias("v"))
    keyed = assign_keys(df.repartition(partitions), "k", start=1)
    keys = [r.k for r in keyed.frame.collect()]
    assert sorted(keys) == list(range(1, 901))


def test_empty_input_gives_no_keys(spark):
    keyed = assign_keys(spark.createDataFrame([], "v long"), "k", ["v"], start=5)
    assert keyed.rows == 0 and keyed.last_key == 4 and keyed.frame.count() == 0


def test_text_keys_follow_code_point_order(spark):
    texts = ["b", "B", "a", "é", "é", "Z", " a", "a "]
    df = spark.createDataFrame([(t,) for t in texts], "tag string")
    got = [r.tag for r in assign_keys(df, "k", ["tag"]).frame.orderBy("k").collect()]
    assert got == sorted(texts)
