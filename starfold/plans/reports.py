"""Operational reports over the current landed trips.

Every report reads the current rows of a landed trip table (each load date's
latest run, exact repeats kept) and aggregates them with built-in Spark
operators. Patterns used throughout, chosen for very large inputs:

* aggregate first, then join: trips are reduced to (zone, day, ...) counts by
  partial aggregation before any dimension is attached, so joins and
  windows run over small aggregated tables, never over trip rows;
* dimensions are made unique per natural id and broadcast after a size check;
* windows are only taken over aggregated tables, and the few per-trip
  computations that need an order (gaps, exact percentiles) are split so no
  group lands whole in one task.

Each report has a ``*_SQL`` constant stating the same result in SQL over the
raw tables, used by the tests as an independent check.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starfold.functions.trips import (calendar_day, col, count_if, days_between, flag_is,
                                      hour_start, known_licence, month_start, ratio,
                                      seconds_between)
from starfold.operators.broadcast import sized_broadcast
from starfold.operators.gaps import max_gap_seconds
from starfold.operators.joins import join_null_safe
from starfold.operators.quantiles import exact_quantiles
from starfold.sources.files import read_table
from starfold.sources.landing import read_current

PICKUP = {"green": "lpep_pickup_datetime", "fhvhv": "pickup_datetime"}
TABLE = {"green": "green_trips", "fhvhv": "hv_trips"}


def current_hv(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_current(spark, tables_dir, "hv_trips")


def current_green(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_current(spark, tables_dir, "green_trips")


def zone_attributes(zones: DataFrame) -> DataFrame:
    """One row per LocationID: Borough and Zone of its smallest taxi_zone_key, broadcast."""
    first = zones.groupBy("LocationID").agg(
        F.min(F.struct("taxi_zone_key", "Borough", "Zone")).alias("z"))
    return sized_broadcast(first.select("LocationID", F.col("z.Borough").alias("borough"),
                                        F.col("z.Zone").alias("zone")))


def _with_feed(df: DataFrame, feed: str) -> DataFrame:
    return df.withColumn("feed", F.lit(feed))


# ---- daily and hourly volumes -----------------------------------------------------

def daily_trip_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trips, fares and distance per feed and pickup day."""
    g = current_green(spark, tables_dir).select(
        F.lit("green").alias("feed"), calendar_day(col("lpep_pickup_datetime")).alias("pickup_date"),
        col("fare_amount").alias("fare"), col("trip_distance").alias("distance"))
    h = current_hv(spark, tables_dir).select(
        F.lit("fhvhv").alias("feed"), calendar_day(col("pickup_datetime")).alias("pickup_date"),
        col("base_passenger_fare").alias("fare"), col("trip_miles").alias("distance"))
    return g.unionByName(h).groupBy("feed", "pickup_date").agg(
        F.count(F.lit(1)).alias("trips"), F.sum("fare").alias("fare_total"),
        F.sum("distance").alias("distance_total"))


def hourly_zone_demand(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pickups per feed, zone and hour."""
    parts = []
    for feed in ("green", "fhvhv"):
        df = read_current(spark, tables_dir, TABLE[feed])
        parts.append(df.select(F.lit(feed).alias("feed"), col("PULocationID").alias("pu_location_id"),
                               hour_start(col(PICKUP[feed])).alias("pickup_hour")))
    return parts[0].unionByName(parts[1]).groupBy("feed", "pu_location_id", "pickup_hour").agg(
        F.count(F.lit(1)).alias("trips"))


def day_over_day_change(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily trips per feed against the previous calendar day."""
    parts = []
    for feed in ("green", "fhvhv"):
        df = read_current(spark, tables_dir, TABLE[feed])
        parts.append(df.select(F.lit(feed).alias("feed"),
                               calendar_day(col(PICKUP[feed])).alias("pickup_date")))
    daily = parts[0].unionByName(parts[1]).groupBy("feed", "pickup_date").agg(
        F.count(F.lit(1)).alias("trips"))
    day_no = F.datediff(F.col("pickup_date"), F.lit("1970-01-01").cast("date"))
    w = Window.partitionBy("feed").orderBy(day_no).rangeBetween(-1, -1)
    prev = F.coalesce(F.sum("trips").over(w), F.lit(0)).cast("bigint")
    return daily.select("feed", "pickup_date", "trips", prev.alias("prev_trips")).withColumn(
        "change", F.col("trips") - F.col("prev_trips"))


def cross_feed_zone_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily pickups per zone for both feeds side by side (0 where a feed has none)."""
    parts = []
    for feed in ("green", "fhvhv"):
        df = read_current(spark, tables_dir, TABLE[feed])
        parts.append(df.select(F.lit(feed).alias("feed"), col("PULocationID").alias("pu_location_id"),
                               calendar_day(col(PICKUP[feed])).alias("pickup_date")))
    return parts[0].unionByName(parts[1]).groupBy("pu_location_id", "pickup_date").agg(
        count_if(F.col("feed") == "green").alias("green_trips"),
        count_if(F.col("feed") == "fhvhv").alias("hv_trips"))


def rolling_7day_zone_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily pickups per zone with a trailing seven-calendar-day total."""
    hv = current_hv(spark, tables_dir)
    daily = hv.groupBy(col("PULocationID").alias("pu_location_id"),
                       calendar_day(col("pickup_datetime")).alias("pickup_date")).agg(
        F.count(F.lit(1)).alias("trips"))
    day_no = F.datediff(F.col("pickup_date"), F.lit("1970-01-01").cast("date"))
    w = Window.partitionBy("pu_location_id").orderBy(day_no).rangeBetween(-6, 0)
    return daily.withColumn("trips_7d", F.sum("trips").over(w).cast("bigint"))


def top_pickup_zones_daily(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    """The ``k`` busiest pickup zones of each day (ties broken by zone id)."""
    hv = current_hv(spark, tables_dir)
    daily = hv.groupBy(calendar_day(col("pickup_datetime")).alias("pickup_date"),
                       col("PULocationID").alias("pu_location_id")).agg(
        F.count(F.lit(1)).alias("trips"))
    w = Window.partitionBy("pickup_date").orderBy(F.desc("trips"), F.asc("pu_location_id"))
    ranked = daily.withColumn("rank", F.row_number().over(w))
    return ranked.where(F.col("rank") <= k).select("pickup_date", "rank", "pu_location_id", "trips")


def zone_daily_rank(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dense rank of each day's pickup zones within their borough."""
    hv = current_hv(spark, tables_dir)
    zones = zone_attributes(read_table(spark, tables_dir, "taxi_zones"))
    daily = hv.groupBy(calendar_day(col("pickup_datetime")).alias("pickup_date"),
                       col("PULocationID").alias("pu_location_id")).agg(
        F.count(F.lit(1)).alias("trips"))
    daily = daily.join(zones, daily.pu_location_id == zones.LocationID, "left")
    w = Window.partitionBy("pickup_date", "borough").orderBy(F.desc("trips"))
    return daily.select("pickup_date", "borough", "pu_location_id", "trips",
                        F.dense_rank().over(w).alias("rank"))


def pickup_gap_max(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Longest gap between consecutive pickups per zone and day."""
    hv = current_hv(spark, tables_dir).select(
        col("PULocationID").alias("pu_location_id"),
        calendar_day(col("pickup_datetime")).alias("pickup_date"), col("pickup_datetime"))
    gaps = max_gap_seconds(hv, ["pu_location_id", "pickup_date"], F.col("pickup_datetime"))
    return gaps.select("pu_location_id", "pickup_date", F.col("events").alias("pickups"),
                       "max_gap_s")


# ---- zones and flows --------------------------------------------------------------

def zone_pair_flows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trips, miles and fares per pickup and drop-off zone pair."""
    hv = current_hv(spark, tables_dir)
    return hv.groupBy(col("PULocationID").alias("pu_location_id"),
                      col("DOLocationID").alias("do_location_id")).agg(
        F.count(F.lit(1)).alias("trips"), F.sum("trip_miles").alias("miles_total"),
        F.sum("base_passenger_fare").alias("fare_total"))


def borough_flows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trips between pickup and drop-off boroughs."""
    hv = current_hv(spark, tables_dir)
    zones = zone_attributes(read_table(spark, tables_dir, "taxi_zones"))
    pairs = hv.groupBy("PULocationID", "DOLocationID").agg(F.count(F.lit(1)).alias("n"))
    pu = zones.select(F.col("LocationID").alias("pu_id"), F.col("borough").alias("pu_borough"))
    do = zones.select(F.col("LocationID").alias("do_id"), F.col("borough").alias("do_borough"))
    named = (pairs.join(pu, pairs.PULocationID == pu.pu_id, "left")
             .join(do, pairs.DOLocationID == do.do_id, "left"))
    return named.groupBy("pu_borough", "do_borough").agg(F.sum("n").cast("bigint").alias("trips"))


def zones_without_pickups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Zone rows whose LocationID no current trip of either feed starts in."""
    ids = (current_green(spark, tables_dir).select(col("PULocationID").alias("id"))
           .unionByName(current_hv(spark, tables_dir).select(col("PULocationID").alias("id")))
           .distinct())
    zones = read_table(spark, tables_dir, "taxi_zones").select("taxi_zone_key", "LocationID", "Zone")
    return zones.join(ids, zones.LocationID == ids.id, "left_anti")


def fare_per_mile_by_zone(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Average passenger fare per mile for trips starting in each zone."""
    hv = current_hv(spark, tables_dir).where(
        (col("trip_miles") > 0) & col("base_passenger_fare").isNotNull())
    out = hv.groupBy(col("PULocationID").alias("pu_location_id")).agg(
        F.count(F.lit(1)).alias("trips"), F.sum("trip_miles").alias("miles_total"),
        F.sum("base_passenger_fare").alias("fare_total"))
    return out.withColumn("fare_per_mile", F.col("fare_total") / F.col("miles_total"))


# ---- licences and companies -------------------------------------------------------

def wav_fulfilment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Wheelchair-accessible requests and how many were served, per licence code."""
    hv = current_hv(spark, tables_dir)
    req = flag_is(col("wav_request_flag"))
    out = hv.groupBy("hvfhs_license_num").agg(
        F.count(F.lit(1)).alias("trips"), count_if(req).alias("wav_requested"),
        count_if(req & flag_is(col("wav_match_flag"))).alias("wav_served"))
    return out.withColumn("fulfilment", ratio(F.col("wav_served"), F.col("wav_requested")))


def wait_time_percentiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact median and 90th percentile wait from request to pickup, per licence code."""
    hv = current_hv(spark, tables_dir)
    wait = seconds_between(col("request_datetime"), col("pickup_datetime"))
    q = exact_quantiles(hv, ["hvfhs_license_num"], wait, {"p50_wait_s": 0.5, "p90_wait_s": 0.9})
    return q.select("hvfhs_license_num", F.col("n").cast("bigint").alias("trips"),
                    F.col("p50_wait_s").cast("double"), F.col("p90_wait_s").cast("double"))


def licence_market_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily share of trips of each licensed company among the four."""
    hv = current_hv(spark, tables_dir).where(known_licence(col("hvfhs_license_num")))
    daily = hv.groupBy(calendar_day(col("pickup_datetime")).alias("pickup_date"),
                       col("hvfhs_license_num").alias("licence")).agg(
        F.count(F.lit(1)).alias("trips"))
    total = F.sum("trips").over(Window.partitionBy("pickup_date"))
    return daily.withColumn("share", F.col("trips") / total)


def driver_pay_ratio(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly share of passenger fares paid to drivers, per licensed company."""
    hv = current_hv(spark, tables_dir).where(known_licence(col("hvfhs_license_num")))
    out = hv.groupBy(col("hvfhs_license_num").alias("licence"),
                     month_start(col("pickup_datetime")).alias("month")).agg(
        F.sum("driver_pay").alias("pay_total"), F.sum("base_passenger_fare").alias("fare_total"))
    return out.withColumn("ratio", ratio(F.col("pay_total"), F.col("fare_total")))


def airport_trips_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily trips and airport trips (charged airport fee) per licence code."""
    hv = current_hv(spark, tables_dir)
    return hv.groupBy(calendar_day(col("pickup_datetime")).alias("pickup_date"),
                      "hvfhs_license_num").agg(
        F.count(F.lit(1)).alias("all_trips"), count_if(col("airport_fee") > 0).alias("airport_trips"))


def shared_ride_match_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly shared-ride requests and matches per licence code."""
    hv = current_hv(spark, tables_dir)
    req = flag_is(col("shared_request_flag"))
    out = hv.groupBy("hvfhs_license_num", month_start(col("pickup_datetime")).alias("month")).agg(
        count_if(req).alias("requested"),
        count_if(req & flag_is(col("shared_match_flag"))).alias("matched"))
    return out.withColumn("match_rate", ratio(F.col("matched"), F.col("requested")))


def base_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per dispatching base: trips, licences served, share also originating there."""
    hv = current_hv(spark, tables_dir)
    same = F.coalesce(col("originating_base_num") == col("dispatching_base_num"), F.lit(False))
    out = hv.groupBy("dispatching_base_num").agg(
        F.count(F.lit(1)).alias("trips"),
        F.count_distinct(col("hvfhs_license_num")).alias("licences"),
        count_if(same).alias("same"))
    return out.select("dispatching_base_num", "trips", "licences",
                      (F.col("same") / F.col("trips")).alias("same_origin_share"))


def daily_licence_kpis(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One daily scorecard per licensed company."""
    hv = current_hv(spark, tables_dir).where(known_licence(col("hvfhs_license_num")))
    wait = seconds_between(col("request_datetime"), col("pickup_datetime"))
    out = hv.groupBy(calendar_day(col("pickup_datetime")).alias("pickup_date"),
                     col("hvfhs_license_num").alias("licence")).agg(
        F.count(F.lit(1)).alias("trips"), F.avg(wait).alias("avg_wait_s"),
        F.avg("trip_miles").alias("avg_miles"), F.sum("driver_pay").alias("pay"),
        F.sum("base_passenger_fare").alias("fare"),
        count_if(col("airport_fee") > 0).alias("airport"))
    return out.select("pickup_date", "licence", "trips", "avg_wait_s", "avg_miles",
                      ratio(F.col("pay"), F.col("fare")).alias("pay_ratio"),
                      (F.col("airport") / F.col("trips")).alias("airport_share"))


def fare_outliers(spark: SparkSession, tables_dir: str, sigmas: float = 4.0) -> DataFrame:
    """Trips whose fare per mile is more than ``sigmas`` deviations from their licence's mean."""
    hv = current_hv(spark, tables_dir).where(
        known_licence(col("hvfhs_license_num")) & (col("trip_miles") > 0)
        & col("base_passenger_fare").isNotNull())
    hv = hv.withColumn("fpm", col("base_passenger_fare") / col("trip_miles"))
    stats = hv.groupBy("hvfhs_license_num").agg(F.avg("fpm").alias("mean"),
                                               F.stddev_pop("fpm").alias("sd"))
    scored = hv.join(sized_broadcast(stats), "hvfhs_license_num")
    out = scored.where(F.abs(F.col("fpm") - F.col("mean")) > F.lit(sigmas) * F.col("sd"))
    return out.select(F.col("hvfhs_license_num").alias("licence"), "pickup_datetime",
                      "PULocationID", "trip_miles", "base_passenger_fare", "fpm",
                      ((F.col("fpm") - F.col("mean")) / F.col("sd")).alias("z"))


# ---- distributions ----------------------------------------------------------------

def tip_rate_by_payment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Green tipping by payment type: tipped trips and mean tip percent of fare."""
    g = current_green(spark, tables_dir).where(col("fare_amount") > 0)
    return g.groupBy("payment_type").agg(
        F.count(F.lit(1)).alias("trips"), count_if(col("tip_amount") > 0).alias("tipped_trips"),
        F.avg(F.lit(100.0) * col("tip_amount") / col("fare_amount")).alias("avg_tip_pct"))


def passenger_count_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Green trips per recorded passenger count, with their share of all trips."""
    g = current_green(spark, tables_dir)
    counts = g.groupBy("passenger_count").agg(F.count(F.lit(1)).alias("trips"))
    total = F.sum("trips").over(Window.partitionBy())
    return counts.withColumn("share", F.col("trips") / total)


def trip_duration_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """High-volume trips per five-minute duration bucket (-1 negative, 24 two hours or more)."""
    hv = current_hv(spark, tables_dir).where(col("trip_time").isNotNull())
    t = col("trip_time")
    bucket = (F.when(t < 0, -1).when(t >= 7200, 24).otherwise(F.floor(t / 300))).cast("int")
    out = hv.groupBy(bucket.alias("bucket")).agg(F.count(F.lit(1)).alias("trips"))
    lower = F.when(F.col("bucket") >= 0, F.col("bucket").cast("bigint") * 300)
    return out.select("bucket", lower.alias("lower_s"), "trips")


def calendar_day_type_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Average daily trips on weekdays, weekends and holidays."""
    hv = current_hv(spark, tables_dir)
    days = hv.groupBy(calendar_day(col("pickup_datetime")).alias("d")).agg(
        F.count(F.lit(1)).alias("n"))
    cal = sized_broadcast(read_table(spark, tables_dir, "calendar_days").select(
        "full_date", "is_weekend", "is_holiday"))
    matched = days.join(cal, days.d == cal.full_date)
    out = matched.groupBy("is_weekend", "is_holiday").agg(
        F.count_distinct("full_date").alias("days"), F.sum("n").cast("bigint").alias("trips"))
    return out.withColumn("trips_per_day", F.col("trips") / F.col("days"))


# ---- rollups and cubes ------------------------------------------------------------

def monthly_revenue_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly trips and fares at zone, borough and all-zones level."""
    hv = current_hv(spark, tables_dir)
    zones = zone_attributes(read_table(spark, tables_dir, "taxi_zones"))
    per_zone = hv.groupBy(month_start(col("pickup_datetime")).alias("month"), "PULocationID").agg(
        F.count(F.lit(1)).alias("n"), F.sum("base_passenger_fare").alias("fare"))
    named = per_zone.join(zones, per_zone.PULocationID == zones.LocationID, "left")
    out = named.groupingSets([["month", "borough", "zone"], ["month", "borough"], ["month"]],
                             "month", "borough", "zone").agg(
        F.grouping_id().alias("gid"), F.sum("n").cast("bigint").alias("trips"),
        F.sum("fare").alias("fare_total"))
    level = F.when(F.col("gid") == 0, "zone").when(F.col("gid") == 1, "borough").otherwise("all")
    return out.select("month", level.alias("level"), "borough", "zone", "trips", "fare_total")


def revenue_cube(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trips and fares over every combination of licence, pickup borough and weekend flag."""
    hv = current_hv(spark, tables_dir)
    zones = zone_attributes(read_table(spark, tables_dir, "taxi_zones"))
    cal = sized_broadcast(read_table(spark, tables_dir, "calendar_days").select(
        "full_date", "is_weekend"))
    licence = F.when(known_licence(col("hvfhs_license_num")), col("hvfhs_license_num")).otherwise(
        F.lit("OTHER"))
    pre = hv.groupBy(licence.alias("licence"), "PULocationID",
                     calendar_day(col("pickup_datetime")).alias("d")).agg(
        F.count(F.lit(1)).alias("n"), F.sum("base_passenger_fare").alias("fare"))
    named = (pre.join(zones, pre.PULocationID == zones.LocationID, "left")
             .join(cal, pre.d == cal.full_date, "left")
             .select("licence", F.col("borough").alias("pu_borough"), "is_weekend", "n", "fare"))
    out = named.cube("licence", "pu_borough", "is_weekend").agg(
        F.grouping_id().cast("int").alias("grouping_id"), F.sum("n").cast("bigint").alias("trips"),
        F.sum("fare").alias("fare_total"))
    return out.select("grouping_id", "licence", "pu_borough", "is_weekend", "trips", "fare_total")


# ---- row-level flags ----------------------------------------------------------------

def trip_speed_outliers(spark: SparkSession, tables_dir: str, limit_mph: float = 90.0) -> DataFrame:
    """Trips with a non-positive duration or an implied speed above ``limit_mph``."""
    hv = read_table(spark, tables_dir, "hv_trips").where(
        col("trip_time").isNotNull() & col("trip_miles").isNotNull())
    mph = F.when(col("trip_time") > 0, col("trip_miles") / (col("trip_time") / F.lit(3600.0)))
    out = hv.select("pickup_datetime", "PULocationID", "DOLocationID", "trip_miles", "trip_time",
                    mph.alias("mph"), "load_date")
    return out.where((F.col("trip_time") <= 0) | (F.col("mph") > limit_mph))


# ---- reference SQL (DuckDB) -------------------------------------------------------

def _cur(table: str) -> str:
    return (f"(SELECT * FROM {table} t WHERE t.landed_at = (SELECT max(l.landed_at) "
            f"FROM {table} l WHERE l.load_date = t.load_date))")


CUR_HV = _cur("hv_trips")
CUR_GREEN = _cur("green_trips")
ZONE_ATTR = ("(SELECT LocationID, arg_min(Borough, taxi_zone_key) AS borough, "
             "arg_min(Zone, taxi_zone_key) AS zone FROM taxi_zones GROUP BY LocationID)")
KNOWN = "('HV0002', 'HV0003', 'HV0004', 'HV0005')"
WAIT = "date_diff('microsecond', request_datetime, pickup_datetime) / 1e6"

DAILY_TRIP_SUMMARY_SQL = f"""
SELECT feed, pickup_date, count(*) AS trips, sum(fare) AS fare_total, sum(dist) AS distance_total
FROM (SELECT 'green' AS feed, CAST(lpep_pickup_datetime AS DATE) AS pickup_date,
             fare_amount AS fare, trip_distance AS dist FROM {CUR_GREEN}
      UNION ALL
      SELECT 'fhvhv', CAST(pickup_datetime AS DATE), base_passenger_fare, trip_miles FROM {CUR_HV})
GROUP BY ALL"""

HOURLY_ZONE_DEMAND_SQL = f"""
SELECT feed, pu, h AS pickup_hour, count(*) AS trips
FROM (SELECT 'green' AS feed, PULocationID AS pu, date_trunc('hour', lpep_pickup_datetime) AS h
      FROM {CUR_GREEN}
      UNION ALL SELECT 'fhvhv', PULocationID, date_trunc('hour', pickup_datetime) FROM {CUR_HV})
GROUP BY ALL"""

DAY_OVER_DAY_CHANGE_SQL = f"""
WITH d AS (
  SELECT feed, pickup_date, count(*) AS trips
  FROM (SELECT 'green' AS feed, CAST(lpep_pickup_datetime AS DATE) AS pickup_date FROM {CUR_GREEN}
        UNION ALL SELECT 'fhvhv', CAST(pickup_datetime AS DATE) FROM {CUR_HV})
  GROUP BY ALL)
SELECT a.feed, a.pickup_date, a.trips, coalesce(b.trips, 0) AS prev_trips,
       a.trips - coalesce(b.trips, 0) AS change
FROM d a LEFT JOIN d b ON a.feed = b.feed AND b.pickup_date = a.pickup_date - INTERVAL 1 DAY"""

CROSS_FEED_ZONE_DAILY_SQL = f"""
SELECT pu, d, sum(CASE WHEN feed = 'green' THEN 1 ELSE 0 END) AS green_trips,
       sum(CASE WHEN feed = 'fhvhv' THEN 1 ELSE 0 END) AS hv_trips
FROM (SELECT 'green' AS feed, PULocationID AS pu, CAST(lpep_pickup_datetime AS DATE) AS d
      FROM {CUR_GREEN}
      UNION ALL SELECT 'fhvhv', PULocationID, CAST(pickup_datetime AS DATE) FROM {CUR_HV})
GROUP BY ALL"""

ROLLING_7DAY_ZONE_TRIPS_SQL = f"""
WITH d AS (SELECT PULocationID AS pu, CAST(pickup_datetime AS DATE) AS pickup_date, count(*) AS trips
           FROM {CUR_HV} GROUP BY ALL)
SELECT a.pu, a.pickup_date, a.trips, sum(b.trips) AS trips_7d
FROM d a JOIN d b ON a.pu = b.pu AND b.pickup_date BETWEEN a.pickup_date - INTERVAL 6 DAY
                                                        AND a.pickup_date
GROUP BY a.pu, a.pickup_date, a.trips"""

TOP_PICKUP_ZONES_DAILY_SQL = f"""
SELECT * FROM (
  SELECT pickup_date, row_number() OVER (PARTITION BY pickup_date ORDER BY trips DESC, pu) AS rank,
         pu, trips
  FROM (SELECT CAST(pickup_datetime AS DATE) AS pickup_date, PULocationID AS pu, count(*) AS trips
        FROM {CUR_HV} GROUP BY ALL))
WHERE rank <= 5"""

ZONE_DAILY_RANK_SQL = f"""
SELECT pickup_date, borough, pu, trips,
       dense_rank() OVER (PARTITION BY pickup_date, borough ORDER BY trips DESC) AS rank
FROM (SELECT CAST(pickup_datetime AS DATE) AS pickup_date, PULocationID AS pu, count(*) AS trips
      FROM {CUR_HV} GROUP BY ALL) d
LEFT JOIN {ZONE_ATTR} z ON d.pu = z.LocationID"""

PICKUP_GAP_MAX_SQL = f"""
SELECT pu, d, count(*) AS pickups, max(gap) AS max_gap_s
FROM (SELECT PULocationID AS pu, CAST(pickup_datetime AS DATE) AS d,
             date_diff('microsecond', lag(pickup_datetime) OVER (
                 PARTITION BY PULocationID, CAST(pickup_datetime AS DATE) ORDER BY pickup_datetime),
                 pickup_datetime) / 1e6 AS gap
      FROM {CUR_HV})
GROUP BY ALL"""

ZONE_PAIR_FLOWS_SQL = f"""
SELECT PULocationID, DOLocationID, count(*) AS trips, sum(trip_miles) AS miles_total,
       sum(base_passenger_fare) AS fare_total
FROM {CUR_HV} GROUP BY ALL"""

BOROUGH_FLOWS_SQL = f"""
SELECT p.borough AS pu_borough, d.borough AS do_borough, count(*) AS trips
FROM {CUR_HV} h LEFT JOIN {ZONE_ATTR} p ON h.PULocationID = p.LocationID
LEFT JOIN {ZONE_ATTR} d ON h.DOLocationID = d.LocationID
GROUP BY ALL"""

ZONES_WITHOUT_PICKUPS_SQL = f"""
SELECT taxi_zone_key, LocationID, Zone FROM taxi_zones
WHERE LocationID NOT IN (SELECT PULocationID FROM {CUR_GREEN}
                         UNION SELECT PULocationID FROM {CUR_HV})"""

FARE_PER_MILE_BY_ZONE_SQL = f"""
SELECT PULocationID, count(*) AS trips, sum(trip_miles) AS miles_total,
       sum(base_passenger_fare) AS fare_total, sum(base_passenger_fare) / sum(trip_miles)
FROM {CUR_HV} WHERE trip_miles > 0 AND base_passenger_fare IS NOT NULL GROUP BY ALL"""

WAV_FULFILMENT_SQL = f"""
SELECT hvfhs_license_num, count(*) AS trips,
       count(*) FILTER (WHERE wav_request_flag = 'Y') AS wav_requested,
       count(*) FILTER (WHERE wav_request_flag = 'Y' AND wav_match_flag = 'Y') AS wav_served,
       CAST(count(*) FILTER (WHERE wav_request_flag = 'Y' AND wav_match_flag = 'Y') AS DOUBLE)
         / nullif(count(*) FILTER (WHERE wav_request_flag = 'Y'), 0) AS fulfilment
FROM {CUR_HV} GROUP BY ALL"""

WAIT_TIME_PERCENTILES_SQL = f"""
WITH w AS (SELECT hvfhs_license_num AS lic, {WAIT} AS wait FROM {CUR_HV}
           WHERE request_datetime IS NOT NULL AND pickup_datetime IS NOT NULL),
r AS (SELECT lic, wait, row_number() OVER (PARTITION BY lic ORDER BY wait) AS pos,
             count(*) OVER (PARTITION BY lic) AS n FROM w)
SELECT lic, max(n) AS trips, max(wait) FILTER (WHERE pos = CAST(ceil(0.5 * n) AS BIGINT)),
       max(wait) FILTER (WHERE pos = CAST(ceil(0.9 * n) AS BIGINT))
FROM r GROUP BY lic"""

LICENCE_MARKET_SHARE_SQL = f"""
SELECT d, lic, trips, trips / sum(trips) OVER (PARTITION BY d) AS share
FROM (SELECT CAST(pickup_datetime AS DATE) AS d, hvfhs_license_num AS lic, count(*) AS trips
      FROM {CUR_HV} WHERE hvfhs_license_num IN {KNOWN} GROUP BY ALL)"""

DRIVER_PAY_RATIO_SQL = f"""
SELECT hvfhs_license_num, CAST(date_trunc('month', pickup_datetime) AS DATE) AS month,
       sum(driver_pay), sum(base_passenger_fare),
       sum(driver_pay) / nullif(sum(base_passenger_fare), 0)
FROM {CUR_HV} WHERE hvfhs_license_num IN {KNOWN} GROUP BY ALL"""

AIRPORT_TRIPS_DAILY_SQL = f"""
SELECT CAST(pickup_datetime AS DATE), hvfhs_license_num, count(*),
       count(*) FILTER (WHERE airport_fee > 0)
FROM {CUR_HV} GROUP BY ALL"""

SHARED_RIDE_MATCH_RATE_SQL = f"""
SELECT hvfhs_license_num, CAST(date_trunc('month', pickup_datetime) AS DATE) AS month,
       count(*) FILTER (WHERE shared_request_flag = 'Y') AS requested,
       count(*) FILTER (WHERE shared_request_flag = 'Y' AND shared_match_flag = 'Y') AS matched,
       CAST(count(*) FILTER (WHERE shared_request_flag = 'Y' AND shared_match_flag = 'Y') AS DOUBLE)
         / nullif(count(*) FILTER (WHERE shared_request_flag = 'Y'), 0)
FROM {CUR_HV} GROUP BY ALL"""

BASE_ACTIVITY_SQL = f"""
SELECT dispatching_base_num, count(*) AS trips, count(DISTINCT hvfhs_license_num) AS licences,
       count(*) FILTER (WHERE originating_base_num = dispatching_base_num) / count(*)
FROM {CUR_HV} GROUP BY ALL"""

DAILY_LICENCE_KPIS_SQL = f"""
SELECT CAST(pickup_datetime AS DATE), hvfhs_license_num, count(*), avg({WAIT}), avg(trip_miles),
       sum(driver_pay) / nullif(sum(base_passenger_fare), 0),
       count(*) FILTER (WHERE airport_fee > 0) / count(*)
FROM {CUR_HV} WHERE hvfhs_license_num IN {KNOWN} GROUP BY ALL"""

FARE_OUTLIERS_SQL = f"""
WITH f AS (SELECT *, base_passenger_fare / trip_miles AS fpm FROM {CUR_HV}
           WHERE hvfhs_license_num IN {KNOWN} AND trip_miles > 0
             AND base_passenger_fare IS NOT NULL),
s AS (SELECT hvfhs_license_num, avg(fpm) AS m, stddev_pop(fpm) AS sd FROM f GROUP BY ALL)
SELECT f.hvfhs_license_num, pickup_datetime, PULocationID, trip_miles, base_passenger_fare, fpm,
       (fpm - m) / sd
FROM f JOIN s USING (hvfhs_license_num) WHERE abs(fpm - m) > 4 * sd"""

TIP_RATE_BY_PAYMENT_SQL = f"""
SELECT payment_type, count(*), count(*) FILTER (WHERE tip_amount > 0),
       avg(100 * tip_amount / fare_amount)
FROM {CUR_GREEN} WHERE fare_amount > 0 GROUP BY ALL"""

PASSENGER_COUNT_DISTRIBUTION_SQL = f"""
SELECT passenger_count, count(*), count(*) / sum(count(*)) OVER ()
FROM {CUR_GREEN} GROUP BY ALL"""

TRIP_DURATION_HISTOGRAM_SQL = f"""
SELECT b, CASE WHEN b >= 0 THEN b * 300 END, count(*)
FROM (SELECT CASE WHEN trip_time < 0 THEN -1 WHEN trip_time >= 7200 THEN 24
                  ELSE CAST(floor(trip_time / 300) AS INT) END AS b
      FROM {CUR_HV} WHERE trip_time IS NOT NULL)
GROUP BY ALL"""

CALENDAR_DAY_TYPE_SUMMARY_SQL = f"""
SELECT is_weekend, is_holiday, count(DISTINCT full_date), count(*),
       count(*) / count(DISTINCT full_date)
FROM {CUR_HV} h JOIN calendar_days c ON CAST(h.pickup_datetime AS DATE) = c.full_date
GROUP BY ALL"""

MONTHLY_REVENUE_ROLLUP_SQL = f"""
WITH b AS (SELECT CAST(date_trunc('month', pickup_datetime) AS DATE) AS month, z.borough, z.zone,
                  base_passenger_fare AS fare
           FROM {CUR_HV} h LEFT JOIN {ZONE_ATTR} z ON h.PULocationID = z.LocationID)
SELECT month, 'zone', borough, zone, count(*), sum(fare) FROM b GROUP BY month, borough, zone
UNION ALL SELECT month, 'borough', borough, NULL, count(*), sum(fare) FROM b GROUP BY month, borough
UNION ALL SELECT month, 'all', NULL, NULL, count(*), sum(fare) FROM b GROUP BY month"""

REVENUE_CUBE_SQL = f"""
WITH b AS (SELECT CASE WHEN hvfhs_license_num IN {KNOWN} THEN hvfhs_license_num ELSE 'OTHER' END
                    AS licence, z.borough AS pu_borough, c.is_weekend, base_passenger_fare AS fare
           FROM {CUR_HV} h LEFT JOIN {ZONE_ATTR} z ON h.PULocationID = z.LocationID
           LEFT JOIN calendar_days c ON CAST(h.pickup_datetime AS DATE) = c.full_date)
SELECT CAST(grouping(licence, pu_borough, is_weekend) AS INT), licence, pu_borough, is_weekend,
       count(*), sum(fare)
FROM b GROUP BY CUBE (licence, pu_borough, is_weekend)"""

TRIP_SPEED_OUTLIERS_SQL = """
SELECT pickup_datetime, PULocationID, DOLocationID, trip_miles, trip_time,
       CASE WHEN trip_time > 0 THEN trip_miles / (trip_time / 3600.0) END AS mph, load_date
FROM hv_trips
WHERE trip_time IS NOT NULL AND trip_miles IS NOT NULL
  AND (trip_time <= 0 OR trip_miles / (trip_time / 3600.0) > 90)"""
