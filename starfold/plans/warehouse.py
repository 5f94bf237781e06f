"""Reports on what reached the warehouse and when, and on the fleet behind the trips."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starfold.functions.trips import calendar_day, col, known_licence
from starfold.operators.broadcast import small_local_copy
from starfold.operators.columns import normalize_columns
from starfold.operators.lookups import with_match_counts
from starfold.plans.facts import FHVHV_FACT_SQL, GREEN_FACT_SQL, feed_dimensions
from starfold.plans.feeds import FEED_TABLES, FEEDS
from starfold.sources.files import read_table
from starfold.sources.landing import BATCH, RUN, latest_runs, read_current

FARE = {"green": "fare_amount", "fhvhv": "base_passenger_fare"}


def load_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every landed row and its fare accounted for on the way into the fact.

    One row per feed and load date. A row's number of fact rows is the product
    of its lookups' match counts, so the fact itself isn't built.
    """
    zones = read_table(spark, tables_dir, "taxi_zones")
    calendar = read_table(spark, tables_dir, "calendar_days")
    parts = []
    for feed, spec in FEEDS.items():
        raw = read_table(spark, tables_dir, FEED_TABLES[feed])
        latest = latest_runs(raw).withColumnRenamed(RUN, "latest")
        local = small_local_copy(latest)  # one row per load date: the trips aren't shuffled
        rows = with_match_counts(normalize_columns(raw.join(latest if local is None else local, BATCH)),
                                 feed_dimensions(spark, spec, zones, calendar), spec.lookups)
        made = reduce(lambda a, b: a * b, [
            F.coalesce(F.col(f"{lk.output}__n"), F.lit(0 if lk.required else 1))
            for lk in spec.lookups])
        current, fare = F.col(RUN.upper()) == F.col("LATEST"), F.col(FARE[feed].upper())
        rows = rows.select(BATCH, fare.alias("fare"), current.alias("current"),
                           F.when(current, made).otherwise(0).alias("made"))
        parts.append(rows.groupBy(F.lit(feed).alias("feed"), F.col(BATCH).alias("load_date")).agg(
            F.count("*").alias("landed_rows"), F.count_if(~F.col("current")).alias("superseded_rows"),
            F.count_if(F.col("current") & (F.col("made") == 0)).alias("rejected_rows"),
            F.sum(F.greatest(F.col("made") - 1, F.lit(0))).alias("fanout_rows"),
            F.sum("made").alias("fact_rows"),
            F.sum(F.when(F.col("current"), F.col("fare"))).alias("current_fare"),
            F.sum(F.when(F.col("made") > 0, F.col("fare") * F.col("made"))).alias("fact_fare")))
    return parts[0].unionByName(parts[1])


def daily_totals_as_reported(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily trips and fares per feed as they stood on each earlier report date.

    Trips are first summed per landing run and pickup day. A run counts on the
    report dates from its landing until a later run of its load date lands.
    """
    parts = []
    for feed in FEEDS:
        raw = read_table(spark, tables_dir, FEED_TABLES[feed])
        totals = raw.groupBy(BATCH, RUN, calendar_day(col(FEEDS[feed].pickup_column)).alias("pickup_date")) \
            .agg(F.count("*").alias("trips"), F.sum(FARE[feed]).alias("fare_total"))
        runs = raw.select(BATCH, RUN).distinct()
        reports = runs.select(F.to_date(RUN).alias("report_date")).distinct()
        last = reports.agg(F.max("report_date")).first()[0]
        replaced = F.lead(F.to_date(RUN)).over(Window.partitionBy(BATCH).orderBy(RUN))
        known = (runs.withColumns({"since": F.to_date(RUN),
                                   "until": F.coalesce(F.date_sub(replaced, 1), F.lit(last))})
                 .where("since <= until")
                 .select(BATCH, RUN, F.explode(F.sequence("since", "until")).alias("report_date"))
                 .join(reports, "report_date", "left_semi"))
        parts.append(totals.join(known, [BATCH, RUN])
                     .groupBy(F.lit(feed).alias("feed"), "report_date", "pickup_date")
                     .agg(F.sum("trips").alias("trips"), F.sum("fare_total").alias("fare_total")))
    return parts[0].unionByName(parts[1])


def peak_trips_underway(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each licensed company's greatest number of simultaneous trips per day.

    Trips are cut at midnight and reduced to one change per instant, so the
    running sum of a company's day has at most one row per instant of it.
    """
    trips = (read_current(spark, tables_dir, "hv_trips").where(known_licence(col("hvfhs_license_num")))
             .distinct().where("dropoff_datetime > pickup_datetime")
             .select(F.col("hvfhs_license_num").alias("licence"), F.col("pickup_datetime").alias("since"),
                     F.col("dropoff_datetime").alias("until")))
    last = F.to_date(F.col("until") - F.expr("INTERVAL 1 MICROSECOND"))
    days = trips.withColumn("day", F.explode(F.sequence(F.to_date("since"), last)))
    midnight = F.col("day").cast("timestamp_ntz")
    begins = F.struct(F.greatest("since", midnight).alias("at"), F.lit(1).alias("change"))
    ends = F.struct(F.col("until").alias("at"), F.lit(-1).alias("change"))
    changes = (days.select("licence", "day", F.inline(F.array(begins, ends)))
               .where(F.to_date("at") == F.col("day"))
               .groupBy("licence", "day", "at").agg(F.sum("change").alias("change")))
    running = F.sum("change").over(Window.partitionBy("licence", "day").orderBy("at"))
    return (changes.withColumn("underway", running).groupBy("licence", "day")
            .agg(F.max("underway").alias("peak_trips"),
                 F.min_by("at", F.struct(F.negative("underway"), "at")).alias("peak_start")))


# ---- reference SQL (DuckDB) -------------------------------------------------------

def _reconciliation_sql(feed: str, table: str, fact_sql: str, alias: str, fare: str) -> str:
    head = f"SELECT {alias}.n AS n" + fact_sql[fact_sql.index(f"\nFROM {table}"):]
    with_codes = fact_sql[:fact_sql.index("\nSELECT")]
    return f"""
SELECT * FROM (
WITH cur AS (SELECT *, row_number() OVER () AS n FROM {table} t
             WHERE landed_at = (SELECT max(landed_at) FROM {table} l WHERE l.load_date = t.load_date)),
made AS (SELECT n, count(*) AS made FROM (
  {with_codes}
  {head.replace(f"FROM {table}", "FROM cur")}) GROUP BY n),
c AS (SELECT load_date, count(*) AS rows, count(*) FILTER (WHERE made IS NULL) AS rejected,
             coalesce(sum(made - 1), 0) AS fanout, coalesce(sum(made), 0) AS fact,
             sum({fare}) AS fare, sum({fare} * made) AS fact_fare
      FROM cur LEFT JOIN made USING (n) GROUP BY load_date)
SELECT '{feed}', load_date, r.rows, r.rows - c.rows, rejected, fanout, fact, fare, fact_fare
FROM c JOIN (SELECT load_date, count(*) AS rows FROM {table} GROUP BY ALL) r USING (load_date))"""


LOAD_RECONCILIATION_SQL = (
    _reconciliation_sql("green", "green_trips", GREEN_FACT_SQL, "g", FARE["green"]) + " UNION ALL "
    + _reconciliation_sql("fhvhv", "hv_trips", FHVHV_FACT_SQL, "h", FARE["fhvhv"]))


def _as_reported_sql(feed: str, table: str, pickup: str) -> str:
    return f"""
SELECT '{feed}', d, CAST({pickup} AS DATE), count(*), sum({FARE[feed]})
FROM (SELECT DISTINCT CAST(landed_at AS DATE) AS d FROM {table}) JOIN {table} t
  ON t.landed_at = (SELECT max(landed_at) FROM {table} l
                    WHERE l.load_date = t.load_date AND CAST(l.landed_at AS DATE) <= d)
GROUP BY ALL"""


DAILY_TOTALS_AS_REPORTED_SQL = (_as_reported_sql("green", "green_trips", "lpep_pickup_datetime")
                                + " UNION ALL " + _as_reported_sql("fhvhv", "hv_trips", "pickup_datetime"))

PEAK_TRIPS_UNDERWAY_SQL = """
WITH t AS (SELECT DISTINCT * FROM hv_trips t WHERE dropoff_datetime > pickup_datetime
             AND hvfhs_license_num IN ('HV0002', 'HV0003', 'HV0004', 'HV0005')
             AND landed_at = (SELECT max(landed_at) FROM hv_trips l WHERE l.load_date = t.load_date)),
d AS (SELECT hvfhs_license_num AS k, pickup_datetime AS a, dropoff_datetime AS b,
             unnest(generate_series(date_trunc('day', pickup_datetime),
                                    dropoff_datetime - INTERVAL 1 MICROSECOND, INTERVAL 1 DAY)) AS day
      FROM t),
s AS (SELECT DISTINCT k, day, greatest(a, day) AS moment FROM d),
n AS (SELECT s.k, s.day, moment, count(*) AS n FROM s JOIN d ON d.k = s.k AND d.day = s.day
        AND d.a <= moment AND d.b > moment GROUP BY ALL)
SELECT k, CAST(day AS DATE), max(n), min(moment) FILTER (WHERE n = m)
FROM (SELECT *, max(n) OVER (PARTITION BY k, day) AS m FROM n) GROUP BY ALL"""
