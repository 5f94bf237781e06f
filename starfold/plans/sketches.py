"""Approximate answers in one bounded-memory pass: mergeable sketches.

Each task builds a fixed-size sketch of its rows (HyperLogLog++ for distinct
counts, a KLL-style quantile summary for percentiles, a frequent-items
summary for heavy hitters); sketches are merged after a shuffle of one sketch
per task and group, so memory does not grow with the number of rows and a
hot group costs no more than a cold one.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType

from starfold.functions.trips import col
from starfold.sources.files import read_table
from starfold.sources.landing import read_current

# Relative standard deviation asked of HyperLogLog++ (about 1% error).
DISTINCT_RSD = 0.01


# Log2 of the number of HLL sketch buckets used for column profiles (about 0.8% error).
HLL_LG_K = 14


def by_value(c, data_type):
    """Floating values compared by value: -0.0 folded into 0.0 before hashing."""
    if isinstance(data_type, (DoubleType, FloatType)):
        return F.when(c == 0, F.lit(0.0).cast(data_type)).otherwise(c)
    return c


def approx_distinct_zone_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per licence code: exact trips and estimated distinct (pickup, drop-off) zone pairs."""
    hv = read_current(spark, tables_dir, "hv_trips")
    return hv.groupBy("hvfhs_license_num").agg(
        F.count(F.lit(1)).alias("trips"),
        F.approx_count_distinct(F.struct("PULocationID", "DOLocationID"), DISTINCT_RSD)
        .alias("approx_pairs"))


def approx_trip_time_quantiles(spark: SparkSession, tables_dir: str,
                               accuracy: int = 10_000) -> DataFrame:
    """Per pickup zone: exact count and approximate 50th, 90th and 99th percentile trip time."""
    hv = read_current(spark, tables_dir, "hv_trips").where(col("trip_time").isNotNull())
    q = F.percentile_approx("trip_time", [0.5, 0.9, 0.99], accuracy)
    out = hv.groupBy(col("PULocationID").alias("pu_location_id")).agg(
        F.count(F.lit(1)).alias("trips"), q.alias("q"))
    return out.select("pu_location_id", "trips", F.col("q")[0].cast("bigint").alias("p50"),
                      F.col("q")[1].cast("bigint").alias("p90"),
                      F.col("q")[2].cast("bigint").alias("p99"))


def heavy_hitter_pickup_zones(spark: SparkSession, tables_dir: str, share: float = 0.01,
                              tracked: int = 16_384) -> DataFrame:
    """Pickup zones with at least ``share`` of all current trips, with estimated counts.

    One pass computes the total and a frequent-items sketch tracking at most
    ``tracked`` items; its count error is a small fraction of the total, far
    below the reporting margin. At most 1/share zones can qualify; twice as many
    are taken from the sketch, so estimation errors can't push one out.
    """
    candidates = math.ceil(2 / share)
    tracked = max(tracked, 16 * candidates)
    hv = read_current(spark, tables_dir, "hv_trips")
    summary = hv.agg(F.count(F.lit(1)).alias("n"),
                     F.expr(f"approx_top_k(PULocationID, {candidates}, {tracked})").alias("top"))
    items = summary.select("n", F.explode("top").alias("t"))
    return items.where(F.col("t.count") >= F.lit(share) * F.col("n")).select(
        F.col("t.item").cast("bigint").alias("pu_location_id"),
        F.col("t.count").cast("bigint").alias("est_trips"))


def approx_column_distinct(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per hv_trips column: exact NULL count and estimated distinct non-NULL values.

    Rows are unpivoted to (column, value as text) pairs - floating values folded
    so -0.0 equals 0.0 - and one HLL sketch is built per column, so a single
    aggregation serves every column.
    """
    hv = read_table(spark, tables_dir, "hv_trips")
    pairs = F.explode(F.array(*[
        F.struct(F.lit(f.name).alias("column_name"),
                 by_value(col(f.name), f.dataType).cast("string").alias("value"))
        for f in hv.schema.fields])).alias("pair")
    long = hv.select(pairs).select("pair.column_name", "pair.value")
    return long.groupBy("column_name").agg(
        (F.count(F.lit(1)) - F.count("value")).cast("bigint").alias("null_count"),
        F.hll_sketch_estimate(F.hll_sketch_agg("value", HLL_LG_K)).cast("bigint")
        .alias("approx_distinct"))


def sampled_fare_audit(spark: SparkSession, tables_dir: str, fraction: float = 0.01,
                       seed: int = 20230101) -> DataFrame:
    """A random sample of current trips (each kept with probability ``fraction``).

    A trip is chosen by a hash of its values, the seed and, for equal rows, a
    copy number. So each licence is sampled at the same rate, and a seed gives
    the same sample however the input is split into files and tasks.
    """
    hv = read_current(spark, tables_dir, "hv_trips").select(
        "hvfhs_license_num", "pickup_datetime", "PULocationID", "DOLocationID", "trip_miles",
        "base_passenger_fare", "driver_pay")
    copies = hv.groupBy(*hv.columns).count().select(
        *hv.columns, F.explode(F.sequence(F.lit(1).cast("bigint"), "count")).alias("copy"))
    chance = F.pmod(F.xxhash64(*hv.columns, "copy", F.lit(seed)), F.lit(1_000_000))
    return copies.where(chance < round(fraction * 1_000_000)).drop("copy")
