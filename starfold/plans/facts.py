"""Fact builds: raw trip rows to a star-schema fact.

For each feed: read the raw Parquet with its own schema, upper-case the column
names, look every code, zone and day up in its dimension (broadcast joins in
one pipelined stage), project the fact columns and write them as Parquet.
Rows that a required lookup cannot resolve are dropped from the fact; the
``*_rejects`` builds return exactly those rows with the reasons.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starfold.operators.broadcast import sized_broadcast
from starfold.operators.columns import normalize_columns, project_fact
from starfold.operators.lookups import (DimensionTable, failed_lookups, star_join,
                                        with_match_counts)
from starfold.operators.sinks import sink_parquet_overwrite
from starfold.plans.feeds import CALENDAR, FEEDS, FHVHV, GREEN, ZONES
from starfold.session import scratch_path
from starfold.sources.codes import code_dimension
from starfold.sources.files import read_table, scan_parquet
from starfold.spec import FeedSpec


def feed_dimensions(spark: SparkSession, spec: FeedSpec, zones: DataFrame,
                    calendar: DataFrame, cache: bool = False) -> dict[str, DimensionTable]:
    """Every dimension the feed's lookups use, size-checked and broadcast.

    ``cache`` keeps the two file dimensions in memory for reuse across roles
    and feeds; release them with ``unpersist()``.
    """
    zones_n = normalize_columns(zones).select(ZONES.id_column, ZONES.key_column)
    calendar_n = normalize_columns(calendar)
    if "DATE" in calendar_n.columns:  # the day's name in delivered calendar files
        calendar_n = calendar_n.withColumnRenamed("DATE", CALENDAR.id_column)
    calendar_n = calendar_n.select(CALENDAR.id_column, CALENDAR.key_column)
    if cache:
        zones_n, calendar_n = zones_n.cache(), calendar_n.cache()
    dims = {
        ZONES.name: DimensionTable(sized_broadcast(zones_n), ZONES.id_column, ZONES.key_column),
        CALENDAR.name: DimensionTable(sized_broadcast(calendar_n), CALENDAR.id_column,
                                      CALENDAR.key_column),
    }
    for code in spec.code_dimensions:
        df = normalize_columns(code_dimension(spark, code))
        dims[code.name] = DimensionTable(F.broadcast(df), code.id_column, code.key_column)
    return dims


def build_fact(raw: DataFrame, spec: FeedSpec, dims: dict[str, DimensionTable],
               keep=()) -> DataFrame:
    """The feed's fact from raw rows: lookups in spec order, then the fact projection.

    ``keep`` names further (upper-case) raw columns to carry after the fact
    columns, such as ``LOAD_DATE`` for a fact partitioned by landing batch.
    """
    fact = star_join(normalize_columns(raw), dims, spec.lookups)
    return project_fact(fact, tuple(spec.fact_order) + tuple(keep))


def fact_rejects(raw: DataFrame, spec: FeedSpec, dims: dict[str, DimensionTable]) -> DataFrame:
    """Raw rows (original names) that a required lookup drops, with ``reasons``.

    Together with the rows that reach the fact, these are all raw rows, each
    once: match counts are joined per id, so no row is duplicated here.
    """
    required = [lk for lk in spec.lookups if lk.required]
    raw_cols = raw.columns
    normal = normalize_columns(raw)
    checked = with_match_counts(normal, dims, required)
    reasons = failed_lookups(required)
    out = checked.withColumn("reasons", reasons).where(F.size("reasons") > 0)
    return out.select(*[F.col(f"`{n}`").alias(r) for n, r in zip(normal.columns, raw_cols)],
                      "reasons")


def write_fact(fact: DataFrame, output_path: str, files: int | None = None) -> str:
    """Write the fact, replacing the output folder; as ``files`` files if given."""
    return sink_parquet_overwrite(fact, output_path, files)


def run_fact(spark: SparkSession, spec: FeedSpec, raw_input_path: str, output_path: str,
             zones: DataFrame, calendar: DataFrame, rejects_path: str | None = None) -> str:
    """Read raw Parquet, build and write the fact (and optionally its rejects)."""
    raw = scan_parquet(spark, raw_input_path)
    # The fhvhv build reuses its dimensions across several roles; keep them in
    # memory for the build and release them afterwards.
    cache = spec.output_files is not None
    if cache:
        zones, calendar = zones.cache(), calendar.cache()
    try:
        dims = feed_dimensions(spark, spec, zones, calendar)
        write_fact(build_fact(raw, spec, dims), output_path, spec.output_files)
        if rejects_path:
            fact_rejects(raw, spec, dims).write.mode("overwrite").parquet(rejects_path)
    finally:
        if cache:
            zones.unpersist()
            calendar.unpersist()
    return output_path


def main(argv=None) -> int:
    """Command line: ``python -m starfold.plans.facts FEED RAW OUT --zones Z --calendar C``."""
    parser = argparse.ArgumentParser(description="Build a trip fact from raw Parquet.")
    parser.add_argument("feed", choices=sorted(FEEDS))
    parser.add_argument("raw_input_path")
    parser.add_argument("output_path")
    parser.add_argument("--zones", required=True, help="zone dimension (Parquet or CSV)")
    parser.add_argument("--calendar", required=True, help="calendar dimension (Parquet or CSV)")
    parser.add_argument("--rejects", default=None, help="where to write rejected rows")
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName(f"starfold-{args.feed}-fact").getOrCreate()
    try:
        zones = _read_dimension(spark, args.zones)
        calendar = _read_dimension(spark, args.calendar)
        run_fact(spark, FEEDS[args.feed], args.raw_input_path, args.output_path, zones,
                 calendar, args.rejects)
    finally:
        spark.stop()
    return 0


def _read_dimension(spark: SparkSession, path: str) -> DataFrame:
    from starfold.sources.files import scan_csv_dimension
    if path.lower().endswith(".csv"):
        return scan_csv_dimension(spark, path)
    return spark.read.parquet(path)


# ---- jobs over a folder of tables -------------------------------------------------

def _feed_fact_job(spark: SparkSession, tables_dir: str, spec: FeedSpec, table: str) -> DataFrame:
    zones = read_table(spark, tables_dir, "taxi_zones")
    calendar = read_table(spark, tables_dir, "calendar_days")
    out = scratch_path(spark, f"{spec.name}_fact")
    run_fact(spark, spec, f"{tables_dir.rstrip('/')}/{table}.parquet", out, zones, calendar)
    return spark.read.parquet(out)


def green_fact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Green fact over every green_trips row, written to Parquet and read back."""
    return _feed_fact_job(spark, tables_dir, GREEN, "green_trips")


def fhvhv_fact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """High-volume fact over every hv_trips row, written as 10 files and read back."""
    return _feed_fact_job(spark, tables_dir, FHVHV, "hv_trips")


def _rejects_job(spark: SparkSession, tables_dir: str, spec: FeedSpec, table: str,
                 columns=None) -> DataFrame:
    zones = read_table(spark, tables_dir, "taxi_zones")
    calendar = read_table(spark, tables_dir, "calendar_days")
    raw = read_table(spark, tables_dir, table)
    dims = feed_dimensions(spark, spec, zones, calendar)
    base = scratch_path(spark, f"{spec.name}_build")
    write_fact(build_fact(raw, spec, dims), f"{base}/fact")
    rejects_path = f"{base}/rejects"
    fact_rejects(raw, spec, dims).write.mode("overwrite").parquet(rejects_path)
    out = spark.read.parquet(rejects_path)
    return out.select(*(columns or out.columns))


def green_fact_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Green rows dropped by the fact's lookups, written beside the fact."""
    return _rejects_job(spark, tables_dir, GREEN, "green_trips")


def fhvhv_fact_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """High-volume rows dropped by the licence and zone lookups, written beside the fact."""
    cols = ["hvfhs_license_num", "dispatching_base_num", "pickup_datetime", "PULocationID",
            "DOLocationID", "base_passenger_fare", "load_date", "landed_at", "reasons"]
    return _rejects_job(spark, tables_dir, FHVHV, "hv_trips", cols)


if __name__ == "__main__":
    sys.exit(main())


# ---- reference SQL (DuckDB or Spark SQL over the tables as views) ------------------

GREEN_FACT_SQL = """
WITH vendor(id) AS (VALUES (1), (2)),
     trip_type(id) AS (VALUES (1), (2)),
     rate_code(id) AS (VALUES (1), (2), (3), (4), (5), (6)),
     payment_type(id) AS (VALUES (1), (2), (3), (4), (5), (6))
SELECT CAST(v.id AS INT) AS VENDOR_KEY,
       pd.date_key AS LPEP_PICKUP_DATE_KEY,
       dd.date_key AS LPEP_DROPOFF_DATE_KEY,
       pz.taxi_zone_key AS PICK_UP_LOCATION_KEY,
       dz.taxi_zone_key AS DROP_OFF_LOCATION_KEY,
       CAST(r.id AS INT) AS RATE_CODE_KEY,
       CAST(t.id AS INT) AS TRIP_TYPE_KEY,
       CAST(p.id AS INT) AS PAYMENT_TYPE_KEY,
       g.lpep_pickup_datetime AS LPEP_PICKUP_DATETIME,
       g.lpep_dropoff_datetime AS LPEP_DROPOFF_DATETIME,
       g.store_and_fwd_flag AS STORE_AND_FWD_FLAG,
       g.passenger_count AS PASSENGER_COUNT,
       g.trip_distance AS TRIP_DISTANCE,
       g.fare_amount AS FARE_AMOUNT,
       g.extra AS EXTRA,
       g.mta_tax AS MTA_TAX,
       g.ehail_fee AS EHAIL_FEE,
       g.improvement_surcharge AS IMPROVEMENT_SURCHARGE,
       g.tip_amount AS TIP_AMOUNT,
       g.tolls_amount AS TOLLS_AMOUNT,
       g.total_amount AS TOTAL_AMOUNT
FROM green_trips g
JOIN vendor v ON g.VendorID = v.id
JOIN trip_type t ON g.trip_type = t.id
JOIN rate_code r ON g.RatecodeID = r.id
JOIN payment_type p ON g.payment_type = p.id
JOIN taxi_zones pz ON g.PULocationID = pz.LocationID
JOIN taxi_zones dz ON g.DOLocationID = dz.LocationID
JOIN calendar_days pd ON CAST(g.lpep_pickup_datetime AS DATE) = pd.full_date
JOIN calendar_days dd ON CAST(g.lpep_dropoff_datetime AS DATE) = dd.full_date
"""

FHVHV_FACT_SQL = """
WITH licence(id, k) AS (VALUES ('HV0002', 1), ('HV0003', 2), ('HV0004', 3), ('HV0005', 4))
SELECT CAST(l.k AS INT) AS HVFHS_LICENSE_KEY,
       pz.taxi_zone_key AS PICK_UP_LOCATION_KEY,
       dz.taxi_zone_key AS DROP_OFF_LOCATION_KEY,
       rq.date_key AS REQUEST_DATE_KEY,
       os.date_key AS ON_SCENE_DATE_KEY,
       pu.date_key AS PICKUP_DATE_KEY,
       dr.date_key AS DROPOFF_DATE_KEY,
       h.pickup_datetime AS PICKUP_DATETIME,
       h.dropoff_datetime AS DROPOFF_DATETIME,
       h.request_datetime AS REQUEST_DATETIME,
       h.on_scene_datetime AS ON_SCENE_DATETIME,
       h.dispatching_base_num AS DISPATCHING_BASE_NUM,
       h.originating_base_num AS ORIGINATING_BASE_NUM,
       h.trip_miles AS TRIP_MILES,
       h.trip_time AS TRIP_TIME,
       h.base_passenger_fare AS BASE_PASSENGER_FARE,
       h.tolls AS TOLLS,
       h.bcf AS BCF,
       h.sales_tax AS SALES_TAX,
       h.congestion_surcharge AS CONGESTION_SURCHARGE,
       h.airport_fee AS AIRPORT_FEE,
       h.tips AS TIPS,
       h.driver_pay AS DRIVER_PAY,
       h.shared_request_flag AS SHARED_REQUEST_FLAG,
       h.shared_match_flag AS SHARED_MATCH_FLAG,
       h.access_a_ride_flag AS ACCESS_A_RIDE_FLAG,
       h.wav_request_flag AS WAV_REQUEST_FLAG,
       h.wav_match_flag AS WAV_MATCH_FLAG
FROM hv_trips h
JOIN licence l ON h.hvfhs_license_num = l.id
JOIN taxi_zones pz ON h.PULocationID = pz.LocationID
JOIN taxi_zones dz ON h.DOLocationID = dz.LocationID
LEFT JOIN calendar_days rq ON CAST(h.request_datetime AS DATE) = rq.full_date
LEFT JOIN calendar_days os ON CAST(h.on_scene_datetime AS DATE) = os.full_date
LEFT JOIN calendar_days pu ON CAST(h.pickup_datetime AS DATE) = pu.full_date
LEFT JOIN calendar_days dr ON CAST(h.dropoff_datetime AS DATE) = dr.full_date
"""

GREEN_FACT_REJECTS_SQL = """
SELECT * FROM (
  SELECT g.*, list_filter([
      CASE WHEN g.VendorID IS NULL OR g.VendorID NOT IN (1, 2) THEN 'VENDOR_KEY' END,
      CASE WHEN g.trip_type IS NULL OR g.trip_type NOT IN (1, 2) THEN 'TRIP_TYPE_KEY' END,
      CASE WHEN g.RatecodeID IS NULL OR g.RatecodeID NOT IN (1, 2, 3, 4, 5, 6) THEN 'RATE_CODE_KEY' END,
      CASE WHEN g.payment_type IS NULL OR g.payment_type NOT IN (1, 2, 3, 4, 5, 6)
           THEN 'PAYMENT_TYPE_KEY' END,
      CASE WHEN NOT EXISTS (SELECT 1 FROM taxi_zones z WHERE z.LocationID = g.PULocationID)
           THEN 'PICK_UP_LOCATION_KEY' END,
      CASE WHEN NOT EXISTS (SELECT 1 FROM taxi_zones z WHERE z.LocationID = g.DOLocationID)
           THEN 'DROP_OFF_LOCATION_KEY' END,
      CASE WHEN NOT EXISTS (SELECT 1 FROM calendar_days c
                            WHERE c.full_date = CAST(g.lpep_pickup_datetime AS DATE))
           THEN 'LPEP_PICKUP_DATE_KEY' END,
      CASE WHEN NOT EXISTS (SELECT 1 FROM calendar_days c
                            WHERE c.full_date = CAST(g.lpep_dropoff_datetime AS DATE))
           THEN 'LPEP_DROPOFF_DATE_KEY' END], lambda x: x IS NOT NULL) AS reasons
  FROM green_trips g)
WHERE len(reasons) > 0"""

FHVHV_FACT_REJECTS_SQL = """
SELECT * FROM (
  SELECT h.hvfhs_license_num, h.dispatching_base_num, h.pickup_datetime, h.PULocationID,
         h.DOLocationID, h.base_passenger_fare, h.load_date, h.landed_at, list_filter([
      CASE WHEN h.hvfhs_license_num IS NULL
                OR h.hvfhs_license_num NOT IN ('HV0002', 'HV0003', 'HV0004', 'HV0005')
           THEN 'HVFHS_LICENSE_KEY' END,
      CASE WHEN NOT EXISTS (SELECT 1 FROM taxi_zones z WHERE z.LocationID = h.PULocationID)
           THEN 'PICK_UP_LOCATION_KEY' END,
      CASE WHEN NOT EXISTS (SELECT 1 FROM taxi_zones z WHERE z.LocationID = h.DOLocationID)
           THEN 'DROP_OFF_LOCATION_KEY' END], lambda x: x IS NOT NULL) AS reasons
  FROM hv_trips h)
WHERE len(reasons) > 0"""
