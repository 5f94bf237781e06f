"""Longest gap between consecutive event times per group, split for skew.

A window over a whole group puts that group in one task. Instead, each group
is cut into fixed time buckets: within a bucket the consecutive gaps come
from a window over that bucket only; across buckets, the gap from one
non-empty bucket's last event to the next one's first is read off a small
table of bucket summaries. The maximum of both is the group's longest gap.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starfold.functions.trips import seconds_between


def max_gap_seconds(df: DataFrame, group_cols, ts: Column, bucket_seconds: int = 60) -> DataFrame:
    """Per group: ``events`` (row count) and ``max_gap_s`` (NULL for a single event)."""
    groups = list(group_cols)
    ev = df.select(*groups, ts.alias("__t")).where(F.col("__t").isNotNull())
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    ev = ev.withColumn("__b", F.floor(F.timestamp_diff("SECOND", epoch, F.col("__t"))
                                      / F.lit(bucket_seconds)))
    wb = Window.partitionBy(*groups, "__b").orderBy("__t")
    inner = ev.withColumn("__gap", seconds_between(F.lag("__t").over(wb), F.col("__t")))
    buckets = inner.groupBy(*groups, "__b").agg(
        F.count(F.lit(1)).alias("__n"), F.min("__t").alias("__first"),
        F.max("__t").alias("__last"), F.max("__gap").alias("__gap"))
    wg = Window.partitionBy(*groups).orderBy("__b")
    buckets = buckets.withColumn(
        "__cross", seconds_between(F.lag("__last").over(wg), F.col("__first")))
    return buckets.groupBy(*groups).agg(
        F.sum("__n").cast("bigint").alias("events"),
        F.greatest(F.max("__gap"), F.max("__cross")).alias("max_gap_s"))
