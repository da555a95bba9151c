"""Distributed row numbering equals a single window, with a hot group,
clustered keys, ties broken by id and NULL keys sorting last."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tollgate.operators.ranking import rank_rows


@pytest.mark.parametrize("pcols", [[], ["g"]])
@pytest.mark.parametrize("buckets", [64, 1024])
def test_rank_rows_matches_window(spark, pcols, buckets):
    df = spark.range(0, 20000).select(
        F.col("id"),
        F.when(F.col("id") % 3 == 0, F.lit(1)).otherwise(F.col("id") % 97).alias("g"),
        F.when(F.col("id") % 101 == 0, F.lit(None)).otherwise(F.pow(F.col("id") % 500, 2)).alias("k"))
    order = [F.col("k").asc_nulls_last(), F.col("id").asc()]
    got = rank_rows(df, order, F.col("k"), "pos", pcols, buckets=buckets)
    w = Window.partitionBy(*pcols).orderBy(*order) if pcols else Window.orderBy(*order)
    want = df.withColumn("want", F.row_number().over(w))
    assert got.count() == 20000
    assert got.join(want, "id").where(F.col("pos") != F.col("want")).count() == 0


def test_rank_rows_empty_input(spark):
    df = spark.createDataFrame([], "id long, k double")
    assert rank_rows(df, [F.col("k"), F.col("id")], F.col("k"), "pos", buckets=64).count() == 0
