"""Dimension tables: zones and days from delivered files, taxi bases from the trips."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starfold.operators.broadcast import sized_broadcast
from starfold.operators.numbering import number_rows
from starfold.operators.sinks import ensure_database, ensure_table, full_refresh, quote_table
from starfold.operators.versions import read_version, store_path, write_version
from starfold.session import scratch_path
from starfold.sources.files import read_table, scan_csv_dimension
from starfold.sources.landing import read_current

DIMENSION_DATABASE = "starfold_dimensions"

# Columns of the delivered files, the surrogate key first.
ZONE_COLUMNS = (("TAXI_ZONE_KEY", "int"), ("LOCATIONID", "int"), ("BOROUGH", "string"),
                ("ZONE", "string"), ("SERVICE_ZONE", "string"))
CALENDAR_COLUMNS = (("DATE_KEY", "int"), ("DATE", "date"), ("YEAR", "int"), ("QUARTER", "int"),
                    ("MONTH", "int"), ("DAY_OF_MONTH", "int"), ("DAY_OF_WEEK", "int"),
                    ("DAY_NAME", "string"), ("IS_WEEKEND", "boolean"), ("IS_HOLIDAY", "boolean"))


def load_dimension_file(spark: SparkSession, path: str, columns, table: str) -> DataFrame:
    """Replaces a typed table by the rows of a CSV file with a header; returns the table.

    The table stays as it was if the file lacks a column or holds a value of another type.
    """
    schema = ", ".join(f"`{name}` {kind}" for name, kind in columns)
    rows = scan_csv_dimension(spark, path, schema)
    ensure_table(spark, table, columns)
    full_refresh(spark, rows, table)
    return spark.table(quote_table(table))


def load_dimension_files(spark: SparkSession, zone_file: str, calendar_file: str,
                         database: str = DIMENSION_DATABASE) -> DataFrame:
    """Loads both dimensions from their CSV files, for the fact jobs to look keys up in.

    Returns the rows of both tables: ``dimension`` ('zone' or 'calendar'),
    ``dimension_key``, and the other columns, NULL where a dimension lacks them.
    """
    ensure_database(spark, database, scratch_path(spark, "dimensions"))
    loaded = None
    for name, path, columns in (("zone", zone_file, ZONE_COLUMNS),
                                ("calendar", calendar_file, CALENDAR_COLUMNS)):
        rows = load_dimension_file(spark, path, columns, f"{database}.{name}").select(
            F.lit(name).alias("dimension"), F.col(columns[0][0]).alias("dimension_key"),
            *[c for c, _ in columns[1:]])
        loaded = rows if loaded is None else loaded.unionByName(rows, allowMissingColumns=True)
    return loaded


# ---- taxi bases ------------------------------------------------------------------

BASE_SCHEMA = "base_key int, base_num string, first_load_date date, last_load_date date"


def base_number(value: Column) -> Column:
    """A base number as the dimension spells it; NULL if nothing is left of it."""
    return F.nullif(F.upper(F.trim(value)), F.lit(""))


def update_base_dimension(spark: SparkSession, trips: DataFrame, store: str) -> DataFrame:
    """Adds the bases that ``trips`` name to the stored dimension and returns it.

    A base keeps its key for good; new ones are numbered from the highest key on.
    """
    named = F.explode(F.array(base_number(F.col("dispatching_base_num")),
                              base_number(F.col("originating_base_num"))))
    seen = (trips.select("load_date", named.alias("base_num")).where("base_num is not null")
            .groupBy("base_num").agg(F.min("load_date").alias("first_load_date"),
                                     F.max("load_date").alias("last_load_date")))
    saved = read_version(spark, store, BASE_SCHEMA)
    highest = saved.agg(F.max("base_key")).first()[0] or 0
    new = number_rows(seen.join(saved, "base_num", "left_anti"), "base_num", out_col="base_key",
                      first=highest + 1)
    both = saved.unionByName(new.withColumn("base_key", F.col("base_key").cast("int")))
    again = seen.select("base_num", F.col("first_load_date").alias("first"),
                        F.col("last_load_date").alias("last"))
    return write_version(both.join(again, "base_num", "left").select(
        "base_key", "base_num", F.least("first_load_date", "first").alias("first_load_date"),
        F.greatest("last_load_date", "last").alias("last_load_date")), store)


def build_base_dimension(spark: SparkSession, tables_dir: str,
                         store: str | None = None) -> DataFrame:
    """The dimension of taxi bases named by high-volume trips, with keys that last.

    ``store`` defaults to that of the tables' folder, so a later run finds it again.
    """
    return update_base_dimension(spark, read_table(spark, tables_dir, "hv_trips"),
                                 store or store_path(spark, tables_dir, "base_dimension"))


# ---- active bases ----------------------------------------------------------------

def daily_base_bitmaps(trips: DataFrame, bases: DataFrame) -> DataFrame:
    """For each pickup day, the keys of its dispatching bases as bitmaps.

    A bitmap covers one ``bucket`` of base keys. Joining bitmaps by OR counts a base
    once, so the table answers any span of days exactly.
    """
    seen = trips.select(F.to_date("pickup_datetime").alias("day"),
                        base_number(F.col("dispatching_base_num")).alias("base_num")).distinct()
    key = F.col("base_key").cast("long")
    return (seen.join(sized_broadcast(bases.select("base_num", "base_key")), "base_num")
            .groupBy("day", F.bitmap_bucket_number(key).alias("bucket"))
            .agg(F.bitmap_construct_agg(F.bitmap_bit_position(key)).alias("bases")))


def count_active_bases(bitmaps: DataFrame, period_start: Column) -> DataFrame:
    """Different bases in each period: ``period_start`` and ``active_bases``."""
    return (bitmaps.groupBy(period_start.alias("period_start"), "bucket")
            .agg(F.bitmap_count(F.bitmap_or_agg("bases")).alias("n"))
            .groupBy("period_start").agg(F.sum("n").alias("active_bases")))


def active_bases_any_period(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Taxi bases active in each day, week (from Monday) and month, from one saved table.

    The table has a few kB per day, whatever the number of trips. Its bitmaps use the
    lasting keys of the base dimension, which is brought up to date first.
    """
    bitmaps = write_version(
        daily_base_bitmaps(read_current(spark, tables_dir, "hv_trips"),
                           build_base_dimension(spark, tables_dir)),
        store_path(spark, tables_dir, "active_bases"))
    counts = None
    for period in ("day", "week", "month"):
        start = F.col("day") if period == "day" else F.trunc("day", period)
        part = count_active_bases(bitmaps, start).select(F.lit(period).alias("period"), "*")
        counts = part if counts is None else counts.unionByName(part)
    return counts


ACTIVE_BASES_ANY_PERIOD_SQL = """
WITH days AS (SELECT DISTINCT CAST(pickup_datetime AS DATE) AS day,
                     upper(trim(dispatching_base_num)) AS base
              FROM hv_trips t
              WHERE trim(dispatching_base_num) <> '' AND t.landed_at = (
                SELECT max(l.landed_at) FROM hv_trips l WHERE l.load_date = t.load_date))
SELECT 'day', day, count(DISTINCT base) FROM days GROUP BY ALL
UNION ALL SELECT 'week', CAST(date_trunc('week', day) AS DATE), count(DISTINCT base)
FROM days GROUP BY ALL
UNION ALL SELECT 'month', CAST(date_trunc('month', day) AS DATE), count(DISTINCT base)
FROM days GROUP BY ALL"""

# All columns of the base dimension but the key, which is free to choose.
BASES_SQL = """
SELECT base_num, min(load_date) AS first_load_date, max(load_date) AS last_load_date
FROM (SELECT upper(trim(dispatching_base_num)) AS base_num, load_date FROM hv_trips
      UNION ALL SELECT upper(trim(originating_base_num)), load_date FROM hv_trips)
WHERE base_num <> '' GROUP BY base_num"""
