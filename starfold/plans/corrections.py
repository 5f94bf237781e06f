"""Trips that a rerun corrected: each removed row beside the row that replaced it."""

from __future__ import annotations

from functools import reduce
from itertools import combinations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starfold.operators.numbering import number_rows
from starfold.plans.landing_audit import rows_by_run
from starfold.session import scratch_path
from starfold.sources.files import read_table
from starfold.sources.landing import BATCH, RUN

MOST_CHANGES = 5


def _comparison_keys(rows: DataFrame, columns: list[str], most_changes: int) -> Column:
    """Keys of a row, of which two rows share one if they differ in few enough columns.

    The columns are dealt into two groups more than may change, those with the most
    distinct values first, so that each group has some. At least two groups are then
    free of changes, and there is a key for each two of them.
    """
    distinct = rows.agg(*[F.approx_count_distinct(F.col(f"`{c}`")).alias(c) for c in columns]).first()
    ranked = [c for _, c in sorted(zip(distinct, columns), key=lambda pair: (-pair[0], pair[1]))]
    groups = [ranked[n::most_changes + 2] for n in range(most_changes + 2)]
    # A NULL leaves a hash as it is, so its column's number is hashed with it.
    return F.array(*[
        F.xxhash64(F.lit(n), BATCH, *[part for c in first + second for part in
                                      (F.col(f"`{c}`"), F.col(f"`{c}`").isNull())])
        for n, (first, second) in enumerate(combinations(groups, 2))])


def _nearest_partners(pairs: DataFrame, folder: str) -> DataFrame:
    """Partners among ``pairs`` (before, after, removed, added, changes), with ``copies``.

    In each round, a pair that is the nearest for both of its rows becomes partners,
    as many copies as both have left. Equally near pairs are taken in the order of a
    hash, so that many are settled at once. The pairs left go on to the next round.
    """
    spark, number, found = pairs.sparkSession, 0, []
    before, after = Window.partitionBy("before"), Window.partitionBy("after")
    order = F.struct("changes", F.xxhash64("before", "after"), "before", "after")
    while True:
        copies = F.when((F.col("order") == F.min("order").over(before))
                        & (F.col("order") == F.min("order").over(after)), F.least("removed", "added"))
        (pairs.withColumn("order", order).withColumn("copies", copies)
         .withColumn("removed", F.col("removed") - F.coalesce(F.max("copies").over(before), F.lit(0)))
         .withColumn("added", F.col("added") - F.coalesce(F.max("copies").over(after), F.lit(0)))
         .drop("order").write.parquet(f"{folder}/round-{number}"))
        settled = spark.read.parquet(f"{folder}/round-{number}")
        found.append(settled.where("copies > 0").select("before", "after", "copies"))
        pairs = settled.where("removed > 0 AND added > 0").drop("copies")
        if pairs.isEmpty():
            return reduce(DataFrame.unionByName, found)
        number += 1


def row_corrections(df: DataFrame, most_changes: int = MOST_CHANGES) -> DataFrame:
    """The rows that the latest run of each load date removed and added, copy by copy.

    ``state`` is 'before' for a row of the first run that the latest lacks and 'after'
    for one that only the latest has. Two rows with one ``correction_id`` are a corrected
    trip: they differ in at most ``most_changes`` columns, and neither has a nearer row
    that would rather have it. Other rows were dropped or added. NULL equals NULL.
    Copies of a row are compared once, whatever their number.
    """
    spark, folder = df.sparkSession, scratch_path(df.sparkSession, "corrections")
    _, counted = rows_by_run(df)
    columns = [c for c in df.columns if c not in (BATCH, RUN)]
    surplus = F.col("__a") - F.col("__b")
    (counted.where(surplus != 0).withColumn("__surplus", surplus)
     .withColumn("__id", F.monotonically_increasing_id()).drop("__a", "__b")
     .write.parquet(f"{folder}/rows"))
    rows = spark.read.parquet(f"{folder}/rows")

    removed, added = rows.where("__surplus > 0"), rows.where("__surplus < 0")
    keys = F.explode(_comparison_keys(rows, columns, most_changes)).alias("key")
    near = (removed.select(F.col("__id").alias("before"), keys)
            .join(added.select(F.col("__id").alias("after"), keys), "key")
            .select("before", "after").distinct())
    values = F.struct(BATCH, *[F.col(f"`{c}`") for c in columns])
    both = (near.join(removed.select(F.col("__id").alias("before"), F.col("__surplus").alias("removed"),
                                     values.alias("x")), "before")
            .join(added.select(F.col("__id").alias("after"), (-F.col("__surplus")).alias("added"),
                               values.alias("y")), "after"))
    changes = reduce(Column.__add__, [
        (~F.col("x")[c].eqNullSafe(F.col("y")[c])).cast("int") for c in columns])
    pairs = (both.where(F.col("x")[BATCH].eqNullSafe(F.col("y")[BATCH]))
             .select("before", "after", "removed", "added", changes.alias("changes"))
             .where(F.col("changes") <= most_changes))
    partners = _nearest_partners(pairs, folder)

    matched = partners.select(F.explode(F.array("before", "after")).alias("__id"), "copies") \
        .groupBy("__id").agg(F.sum("copies").alias("matched"))
    alone = (rows.select("__id", "__surplus").join(matched, "__id", "left")
             .select(F.when(F.col("__surplus") > 0, F.col("__id")).alias("before"),
                     F.when(F.col("__surplus") < 0, F.col("__id")).alias("after"),
                     (F.abs("__surplus") - F.coalesce("matched", F.lit(0))).alias("copies"))
             .where("copies > 0"))
    each = partners.unionByName(alone).select(
        "before", "after", F.explode(F.sequence(F.lit(1).cast("long"), "copies")).alias("copy"))
    sides = number_rows(each, "before", "after", "copy", out_col="correction_id").select(
        "correction_id", F.inline(F.array(
            F.struct(F.lit("before").alias("state"), F.col("before").alias("__id")),
            F.struct(F.lit("after").alias("state"), F.col("after").alias("__id")))))
    return sides.join(rows, "__id").select("correction_id", "state", BATCH,
                                           *[F.col(f"`{c}`") for c in columns])


def rerun_row_corrections(spark: SparkSession, tables_dir: str) -> DataFrame:
    """High-volume trips that reruns corrected, dropped or added, before and after."""
    return row_corrections(read_table(spark, tables_dir, "hv_trips"))
