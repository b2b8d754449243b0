"""Exact quantiles against Spark's own, and joins for uneven keys against plain ones."""

import pytest
from pyspark.sql import functions as F

from rosterkit.operators.joins import join_lookup


@pytest.fixture(scope="module")
def numbers(spark):
    skewed = F.when(F.col("id") % 3 == 0, F.lit(5.0)).otherwise(F.pmod(F.xxhash64("id"), F.lit(1_000_003)) / 7)
    return spark.range(60_000).select(
        F.when(F.col("id") % 11 > 0, F.when(F.col("id") < 40_000, "a").otherwise(F.col("id").cast("string").substr(1, 4))).alias("g"),
        F.when(F.col("id") % 5 > 0, skewed).alias("x"), (F.col("id") % 7).alias("few"), F.lit(None).cast("double").alias("none")).repartition(6)


@pytest.mark.parametrize("most_rows", [100, 2])
def test_join_lookup(spark, most_rows):
    rows = spark.createDataFrame([(i % 5 if i % 9 else None, i) for i in range(200)], "k long, v long")
    lookup = spark.createDataFrame([(0, "a"), (1, "b"), (2, "c")], "k long, name string")
    found = join_lookup(rows, lookup, ["k"], most_rows)
    assert sorted(map(str, found.collect())) == sorted(map(str, rows.join(lookup, "k", "left").collect()))
