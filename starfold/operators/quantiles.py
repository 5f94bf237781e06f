"""Exact order statistics per group, without gathering a group in one task.

``percentile`` buffers every value of a group in one task, which fails for a
group holding a large share of all rows. Here the value at 1-based position
``ceil(q * n)`` is found in two aggregation passes:

1. count values per (group, coarse bucket) - partial aggregation keeps the
   shuffle to one row per bucket per task - and locate, with a running sum
   over the (small) bucket table, the bucket holding each target position;
2. count the distinct values inside only those buckets and pick the value at
   the remaining offset.

Work per task is bounded by the number of buckets and of distinct values in
one bucket, never by the size of a group.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starfold.operators.broadcast import small_local_copy
from starfold.operators.joins import join_null_safe


def exact_quantiles(df: DataFrame, group_cols, value: Column, quantiles: dict[str, float],
                    bucket_width: float = 1.0) -> DataFrame:
    """One row per group with ``n`` (non-NULL values) and one column per quantile.

    ``quantiles`` maps output names to q in (0, 1]; the value returned is the
    one at position ``ceil(q * n)`` of the group's values sorted ascending.
    """
    groups = list(group_cols)
    vals = df.select(*groups, value.alias("__v")).where(F.col("__v").isNotNull())
    vals = vals.withColumn("__b", F.floor(F.col("__v") / F.lit(bucket_width)))

    buckets = vals.groupBy(*groups, "__b").agg(F.count(F.lit(1)).alias("__c"))
    w = Window.partitionBy(*groups).orderBy("__b")
    buckets = (buckets
               .withColumn("__hi", F.sum("__c").over(w.rowsBetween(Window.unboundedPreceding, 0)))
               .withColumn("__n", F.sum("__c").over(Window.partitionBy(*groups))))
    targets = None
    for name, q in quantiles.items():
        pos = F.ceil(F.lit(q) * F.col("__n")).cast("bigint")
        t = (buckets.where((F.col("__hi") >= pos) & (F.col("__hi") - F.col("__c") < pos))
             .select(*groups, "__b", "__n", F.lit(name).alias("__q"),
                     (pos - (F.col("__hi") - F.col("__c"))).alias("__r")))
        targets = t if targets is None else targets.unionByName(t)

    # One row per group and quantile: computed once, then shipped to every task.
    local = small_local_copy(targets)
    targets = local if local is not None else targets
    inside = join_null_safe(vals, targets.select(*groups, "__b").distinct(), [*groups, "__b"],
                            "left_semi")
    per_value = inside.groupBy(*groups, "__b", "__v").agg(F.count(F.lit(1)).alias("__k"))
    wv = Window.partitionBy(*groups, "__b").orderBy("__v")
    per_value = per_value.withColumn(
        "__upto", F.sum("__k").over(wv.rowsBetween(Window.unboundedPreceding, 0)))
    picked = (join_null_safe(per_value, targets, [*groups, "__b"])
              .where((F.col("__upto") >= F.col("__r")) & (F.col("__upto") - F.col("__k") < F.col("__r")))
              .select(*groups, "__n", "__q", "__v"))
    result = (picked.groupBy(*groups).pivot("__q", list(quantiles))
              .agg(F.first("__v")))
    counts = targets.select(*groups, F.col("__n").alias("n")).distinct()
    return join_null_safe(counts, result, groups, "left").select(*groups, "n", *quantiles.keys())
