"""Source helpers: checked broadcasts and trace numbering across file splits."""

from __future__ import annotations

import json
import os

from pyspark.sql import functions as F

from fleetlens.operators.joins import bounded_broadcast


def _broadcast_in_plan(df) -> bool:
    return "BroadcastHashJoin" in df._jdf.queryExecution().executedPlan().toString()


def test_bounded_broadcast_within_limit(spark):
    big = spark.range(0, 2000).withColumn("k", F.col("id") % 10)
    small = spark.range(0, 10).withColumnRenamed("id", "k")
    joined = big.join(bounded_broadcast(small, max_rows=10), "k")
    assert joined.count() == 2000
    assert _broadcast_in_plan(joined)


def test_bounded_broadcast_over_limit_is_a_shuffle_join(spark):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.autoBroadcastJoinThreshold", "-1")
    try:
        big = spark.range(0, 2000).withColumn("k", F.col("id") % 10)
        small = spark.range(0, 10).withColumnRenamed("id", "k")
        joined = big.join(bounded_broadcast(small, max_rows=9), "k")
        assert joined.count() == 2000
        assert not _broadcast_in_plan(joined)
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
        spark.conf.unset("spark.sql.adaptive.autoBroadcastJoinThreshold")
