"""Connected components of a graph of links, as Spark joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starfold.session import scratch_path

# A key with more than one in HOT_SHARE of all rows is dealt over PARTS tasks.
HOT_SHARE = 1000
PARTS = 64


def join_hot_keys(rows: DataFrame, values: DataFrame, key: str) -> DataFrame:
    """``rows`` left-joined with ``values`` (one row per key), however often a key occurs.

    The rows of a hot key are dealt over many tasks, each with a copy of its values, and so
    are those without a key, which find none.
    There are fewer than HOT_SHARE hot keys, so their list is always small.
    """
    least = rows.count() / HOT_SHARE
    hot = F.broadcast(rows.groupBy(key).count().where(F.col("count") > least)
                      .select(key, F.lit(PARTS).alias("__parts")))
    parts = F.coalesce("__parts", F.when(F.col(key).isNull(), PARTS), F.lit(1))
    dealt = rows.join(hot, key, "left").withColumn(
        "__part", F.pmod(F.xxhash64(*rows.columns), parts).cast("int")).drop("__parts")
    copied = values.join(hot, key, "left").withColumn(
        "__part", F.explode(F.sequence(F.lit(0), parts - 1))).drop("__parts")
    return dealt.join(copied, [key, "__part"], "left").drop("__part")


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``root`` (the smallest node that links lead to) of linked nodes.

    ``links`` has the columns ``a`` and ``b``. In each round every root that has a
    link to a smaller root joins the smallest, and links then lead between the roots
    that are left, until there are none. A root that joined another may itself have been
    joined; such chains are followed twice as far in each step, so their length hardly
    matters. Every step is written to the shared folder, so a lost executor costs no
    more than the step at hand.
    """
    spark, folder = links.sparkSession, scratch_path(links.sparkSession, "components")

    def written(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    between, number = written(links.select("a", "b").distinct(), "links"), 0
    nodes = between.select(F.col("a").alias("node")).union(between.select("b")).distinct()
    roots = written(nodes.withColumn("root", F.col("node")), "nodes")
    while True:
        both = between.union(between.select("b", "a")).where("b < a")
        ends = written(both.groupBy(F.col("a").alias("root")).agg(F.min("b").alias("end")),
                       f"moves-{number}")
        step, moved = 0, True
        while moved:
            onward = ends.select(F.col("root").alias("end"), F.col("end").alias("last"))
            followed = written(join_hot_keys(ends, onward, "end"), f"ends-{number}-{step}")
            moved = not followed.where("last is not null").isEmpty()
            ends = followed.select("root", F.coalesce("last", "end").alias("end"))
            step += 1
        roots = written(join_hot_keys(roots, ends, "root").select(
            "node", F.coalesce("end", "root").alias("root")), f"roots-{number}")
        for side in ("a", "b"):
            moved = join_hot_keys(between, ends.withColumnRenamed("root", side), side)
            between = written(moved.withColumn(side, F.coalesce("end", side))
                              .select("a", "b").distinct(), f"between-{number}-{side}")
        between = between.where("a <> b")
        if between.isEmpty():
            return roots
        number += 1
