"""The distributed equal-count buckets against the built-in single-task NTILE."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from orderlens.operators.ranking import LONG_MIN, ntile_window, with_equal_count_buckets


@pytest.mark.parametrize("n", [1, 2, 3, 4, 5, 7, 8, 13, 64, 101])
@pytest.mark.parametrize("partitions", [1, 3, 8])
def test_matches_ntile(spark, n, partitions):
    rng = random.Random(n * 31 + partitions)
    # Few distinct values, so most rows tie and only the id decides; some nulls.
    data = [(i, rng.randint(0, 3), rng.choice([None, 1, 2, 2, 5])) for i in range(n)]
    df = spark.createDataFrame(data, "id long, a long, b long")
    got = with_equal_count_buckets(df, "id", {
        "qa": F.col("a"),
        "qb": -F.coalesce(F.col("b"), F.lit(LONG_MIN + 1)),
    }, buckets=4, partitions=partitions)
    expected = df.select("id", ntile_window([F.col("a"), F.col("id")]).alias("qa"),
                         ntile_window([F.col("b").desc_nulls_last(), F.col("id")]).alias("qb"))
    assert sorted(tuple(r) for r in got.select("id", "qa", "qb").collect()) == \
        sorted(tuple(r) for r in expected.collect())


def test_bucket_sizes_differ_by_at_most_one(spark):
    df = spark.range(0, 1003).withColumn("v", F.col("id") % 7)
    got = with_equal_count_buckets(df, "id", {"q": F.col("v")}, buckets=4, partitions=5)
    sizes = sorted(r["count"] for r in got.groupBy("q").count().collect())
    assert sizes == [250, 251, 251, 251]


def test_few_buckets_move_no_row(spark):
    df = spark.range(0, 103).withColumn("v", F.col("id") % 7)
    plan = with_equal_count_buckets(df, "id", {"q": F.col("v")}, partitions=3)._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan and "Join" not in plan


def test_many_buckets_match_ntile(spark):
    df = spark.range(0, 203).withColumn("v", F.col("id") % 7)
    got = with_equal_count_buckets(df, "id", {"q": F.col("v")}, buckets=50, partitions=3)
    expected = df.select("id", "v", ntile_window([F.col("v"), F.col("id")], 50).alias("q"))
    assert sorted(tuple(r) for r in got.collect()) == sorted(tuple(r) for r in expected.collect())
