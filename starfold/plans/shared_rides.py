"""How many car trips pooled passengers would have saved."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starfold.functions.trips import flag_is, ntz_to_instant
from starfold.operators.broadcast import sized_broadcast
from starfold.sources.files import read_table
from starfold.sources.landing import read_current

LONGEST_WAIT = 300  # seconds between the pickups of two trips that could be one


def pooled_pairs(trips: DataFrame, group_cols, pickup_col: str,
                 longest_wait: int = LONGEST_WAIT) -> DataFrame:
    """Per group: ``trips``, and ``saved_trips``, the most pairs that could share a car.

    Two trips can if their pickups (zone-less timestamps) are at most ``longest_wait``
    seconds apart, and a trip is in one pair at most. Where each pickup follows the
    one before within that time, neighbours pair up, so half of such a chain is saved.
    Trips are first summed in time buckets no longer than the wait, as those of a
    bucket always belong to one chain: only buckets are sorted, however busy a group.
    A trip without a pickup time is counted but never paired.
    """
    micros = F.unix_micros(ntz_to_instant(F.col(pickup_col)))
    buckets = trips.groupBy(*group_cols, F.floor(micros / (longest_wait * 1_000_000)).alias("bucket")).agg(
        F.count("*").alias("trips"), F.count(pickup_col).alias("timed"),
        F.min(micros).alias("first"), F.max(micros).alias("last"))
    in_time = Window.partitionBy(*group_cols).orderBy("bucket")
    breaks = F.coalesce(F.col("first") - F.lag("last").over(in_time) > longest_wait * 1_000_000,
                        F.lit(True))
    chains = (buckets.withColumn("breaks", breaks.cast("int"))
              .withColumn("chain", F.sum("breaks").over(in_time))
              .groupBy(*group_cols, "chain")
              .agg(F.sum("trips").alias("trips"), F.floor(F.sum("timed") / 2).alias("pairs")))
    return chains.groupBy(*group_cols).agg(F.sum("trips").alias("trips"),
                                           F.sum("pairs").alias("saved_trips"))


def shared_ride_potential(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trips that pooling would have saved, per pickup zone and borough of the drop-off.

    Only trips that weren't shared count, repeated rows once. Trips to places outside
    all boroughs are left out.
    """
    boroughs = (read_table(spark, tables_dir, "taxi_zones").groupBy("LocationID")
                .agg(F.min_by("Borough", "taxi_zone_key").alias("do_borough"))
                .where("do_borough IS NOT NULL").withColumnRenamed("LocationID", "DOLocationID"))
    trips = (read_current(spark, tables_dir, "hv_trips").distinct()
             .where(~flag_is(F.col("shared_match_flag")))
             .join(sized_broadcast(boroughs), "DOLocationID")
             .select(F.col("PULocationID").alias("pu_location_id"), "do_borough", "pickup_datetime"))
    return pooled_pairs(trips, ["pu_location_id", "do_borough"], "pickup_datetime")


# ---- reference SQL (DuckDB) -------------------------------------------------------

SHARED_RIDE_POTENTIAL_SQL = """
WITH trips AS (
  SELECT DISTINCT h.* FROM hv_trips h
  WHERE landed_at = (SELECT max(landed_at) FROM hv_trips l WHERE l.load_date = h.load_date)
    AND shared_match_flag IS DISTINCT FROM 'Y'),
zones AS (SELECT LocationID, arg_min(struct_pack(b := Borough), taxi_zone_key).b AS borough
          FROM taxi_zones GROUP BY LocationID),
placed AS (SELECT PULocationID, borough, pickup_datetime FROM trips
           JOIN zones ON DOLocationID = LocationID WHERE borough IS NOT NULL),
marked AS (SELECT *, coalesce(pickup_datetime - lag(pickup_datetime) OVER w > INTERVAL 5 MINUTE, true)
                  AS breaks FROM placed WINDOW w AS (PARTITION BY PULocationID, borough ORDER BY pickup_datetime)),
chained AS (SELECT *, sum(breaks::INT) OVER (PARTITION BY PULocationID, borough ORDER BY pickup_datetime
                                             ROWS UNBOUNDED PRECEDING) AS chain FROM marked)
SELECT PULocationID, borough, sum(n), sum(n // 2)
FROM (SELECT PULocationID, borough, chain, count(*) AS n FROM chained GROUP BY ALL) GROUP BY ALL"""
