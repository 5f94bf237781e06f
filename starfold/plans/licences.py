"""Licences of high-volume trips: misspelt codes, and the licence a base worked under.

The fact's licence lookup drops trips whose code is misspelt or missing. These jobs
find the licence that was meant and build the fact rows that were lost.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starfold.functions.trips import known_licence
from starfold.operators.broadcast import sized_broadcast
from starfold.operators.versions import read_version, store_path, write_version
from starfold.plans.dimensions import base_number
from starfold.plans.facts import FHVHV_FACT_SQL, build_fact, feed_dimensions
from starfold.plans.feeds import FHVHV, LICENCE_CODES
from starfold.session import scratch_path
from starfold.sources.files import read_table
from starfold.sources.landing import read_current

LICENCE = "hvfhs_license_num"
MOST_EDITS = 2


def _write_recovered_fact(spark: SparkSession, tables_dir: str, trips: DataFrame, name: str,
                          keep=()) -> DataFrame:
    """Builds the fact rows of trips whose licence was put right; written and read back."""
    dims = feed_dimensions(spark, FHVHV, read_table(spark, tables_dir, "taxi_zones"),
                           read_table(spark, tables_dir, "calendar_days"))
    path = scratch_path(spark, name)
    build_fact(trips, FHVHV, dims, keep).write.parquet(path)
    return spark.read.parquet(path)


def nearest_licence(codes: DataFrame, most_edits: int = MOST_EDITS) -> DataFrame:
    """``codes`` (column ``code``) with ``distance`` and ``licence``.

    ``distance`` is the fewest single-character edits to a licence code, outer blanks
    and case aside. ``licence`` is NULL beyond ``most_edits`` or if several are as near.
    """
    plain = F.upper(F.trim("code"))
    near = F.array_sort(F.array(*[F.struct(F.levenshtein(plain, F.lit(code)).alias("edits"),
                                           F.lit(code).alias("licence"))
                                  for code in LICENCE_CODES]))
    best, second = near[0], near[1]
    clear = (best["edits"] <= most_edits) & (best["edits"] < second["edits"])
    return codes.withColumns({"distance": best["edits"], "licence": F.when(clear, best["licence"])})


def licence_code_repairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every code that is no licence, the licence it is nearest to, and the trips recovered.

    Only the few different codes are compared, not the trips. The fact rows that the
    repaired trips yield are written beside each other with their former code.
    """
    trips = read_current(spark, tables_dir, "hv_trips")
    wrong = trips.where(F.col(LICENCE).isNotNull() & ~known_licence(F.col(LICENCE)))
    codes = nearest_licence(wrong.groupBy(F.col(LICENCE).alias("code"))
                            .agg(F.count("*").alias("trips")))
    path = scratch_path(spark, "licence_codes")
    codes.write.parquet(path)
    codes = spark.read.parquet(path)
    known = codes.where("licence is not null").select(F.col("code").alias(LICENCE), "licence")
    repaired = (wrong.join(sized_broadcast(known), LICENCE)
                .withColumns({"landed_code": F.col(LICENCE), LICENCE: F.col("licence")})
                .drop("licence"))
    fact = _write_recovered_fact(spark, tables_dir, repaired, "repaired_trips", ("LANDED_CODE",))
    recovered = fact.groupBy(F.col("LANDED_CODE").alias("code")).agg(F.count("*").alias("n"))
    return codes.join(recovered, "code", "left").select(
        "code", "distance", "licence", "trips",
        F.coalesce("n", F.lit(0)).cast("long").alias("recovered_rows"))


HISTORY_SCHEMA = "base_num string, licence string, valid_from date, valid_to date, trips long"


def licence_periods(trips: DataFrame) -> DataFrame:
    """The licence of each base by period, from its trips with a known licence.

    A day's licence is that of most of the base's trips, in a tie the smallest; a
    period is a run of days with the same one. Trips are counted per base, day and
    licence first, so no window holds more rows than a base has days.
    """
    base, day = F.col("base_num"), F.to_date("pickup_datetime").alias("day")
    counts = (trips.where(known_licence(F.col(LICENCE)))
              .select(base_number(F.col("dispatching_base_num")).alias("base_num"), day, LICENCE)
              .where(base.isNotNull()).groupBy("base_num", "day", LICENCE)
              .agg(F.count("*").alias("n")))
    days = counts.groupBy("base_num", "day").agg(
        F.min(F.struct(-F.col("n"), F.col(LICENCE).alias("licence")))["licence"].alias("licence"),
        F.sum("n").alias("n"))
    by_day = Window.partitionBy("base_num").orderBy("day")
    changed = F.lag("licence").over(by_day).eqNullSafe(F.col("licence"))
    periods = (days.withColumn("changed", (~changed).cast("int"))
               .withColumn("period", F.sum("changed").over(by_day))
               .groupBy("base_num", "period", "licence")
               .agg(F.min("day").alias("valid_from"), F.sum("n").alias("trips")))
    following = F.lead("valid_from").over(Window.partitionBy("base_num").orderBy("valid_from"))
    return periods.select("base_num", "licence", "valid_from",
                          F.date_sub(following, 1).alias("valid_to"), "trips")


def base_licence_history(spark: SparkSession, tables_dir: str,
                         store: str | None = None) -> DataFrame:
    """Which company each taxi base worked for and when, saved as a dimension table."""
    return write_version(licence_periods(read_current(spark, tables_dir, "hv_trips")),
                         store or store_path(spark, tables_dir, "base_licence_history"))


def with_licence_as_of(trips: DataFrame, history: DataFrame) -> DataFrame:
    """``trips`` with the ``licence`` that the history has for its base on the pickup day.

    Every trip stays once, as a base's periods don't overlap.
    """
    periods = sized_broadcast(history.select(F.col("base_num").alias("__base"), "licence",
                                             "valid_from", "valid_to"))
    day = F.to_date("pickup_datetime")
    valid = ((F.col("__base") == base_number(F.col("dispatching_base_num")))
             & (day >= F.col("valid_from"))
             & (F.col("valid_to").isNull() | (day <= F.col("valid_to"))))
    return trips.join(periods, valid, "left").drop("__base", "valid_from", "valid_to")


def as_of_licence_lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trips that landed without a licence code, with the licence of their base that day.

    The saved history is brought up to date first. The fact rows that these trips
    yield with their licence are written too.
    """
    store = store_path(spark, tables_dir, "base_licence_history")
    base_licence_history(spark, tables_dir, store)
    trips = read_current(spark, tables_dir, "hv_trips")
    without = trips.where(F.trim(F.coalesce(F.col(LICENCE), F.lit(""))) == "")
    found = with_licence_as_of(without, read_version(spark, store, HISTORY_SCHEMA))
    _write_recovered_fact(spark, tables_dir, found.withColumn(LICENCE, F.col("licence"))
                          .drop("licence"), "recovered_trips")
    return found.select("dispatching_base_num", "pickup_datetime", "PULocationID", "DOLocationID",
                        "base_passenger_fare", "load_date", "licence")


# ---- reference SQL ---------------------------------------------------------------

_CURRENT = ("SELECT * FROM main.hv_trips t WHERE t.landed_at = (SELECT max(l.landed_at) "
            "FROM main.hv_trips l WHERE l.load_date = t.load_date)")
_KNOWN = "('HV0002', 'HV0003', 'HV0004', 'HV0005')"

LICENCE_CODE_REPAIRS_SQL = f"""
WITH trips AS ({_CURRENT}),
near AS (SELECT c.code, c.trips, levenshtein(upper(trim(c.code)), l.licence) AS edits, l.licence
         FROM (SELECT hvfhs_license_num AS code, count(*) AS trips FROM trips
               WHERE hvfhs_license_num NOT IN {_KNOWN} GROUP BY 1) c,
              (VALUES ('HV0002'), ('HV0003'), ('HV0004'), ('HV0005')) l(licence)),
best AS (SELECT code, trips, min(edits) AS distance,
                CASE WHEN min(edits) <= 2 AND count(*) FILTER (WHERE edits = least_edits) = 1
                     THEN arg_min(licence, edits) END AS licence
         FROM (SELECT *, min(edits) OVER (PARTITION BY code) AS least_edits FROM near)
         GROUP BY code, trips),
hv_trips AS (SELECT t.* REPLACE (b.licence AS hvfhs_license_num, b.code AS wav_match_flag)
             FROM trips t JOIN best b ON b.code = t.hvfhs_license_num)
SELECT code, distance, licence, trips,
       (SELECT count(*) FROM ({FHVHV_FACT_SQL}) f WHERE f.WAV_MATCH_FLAG = code) AS recovered_rows
FROM best"""

BASE_LICENCE_HISTORY_SQL = f"""
WITH counts AS (
  SELECT upper(trim(dispatching_base_num)) AS base_num, CAST(pickup_datetime AS DATE) AS day,
         hvfhs_license_num AS licence, count(*) AS n
  FROM ({_CURRENT}) WHERE hvfhs_license_num IN {_KNOWN} AND trim(dispatching_base_num) <> ''
  GROUP BY ALL),
days AS (SELECT base_num, day, first(licence ORDER BY n DESC, licence) AS licence, sum(n) AS n
         FROM counts GROUP BY ALL),
runs AS (SELECT *, row_number() OVER (PARTITION BY base_num ORDER BY day)
                   - row_number() OVER (PARTITION BY base_num, licence ORDER BY day) AS run
         FROM days),
periods AS (SELECT base_num, licence, min(day) AS valid_from, CAST(sum(n) AS BIGINT) AS trips
            FROM runs GROUP BY base_num, licence, run)
SELECT base_num, licence, valid_from,
       lead(valid_from) OVER (PARTITION BY base_num ORDER BY valid_from) - 1 AS valid_to, trips
FROM periods"""

AS_OF_LICENCE_LOOKUP_SQL = f"""
SELECT t.dispatching_base_num, t.pickup_datetime, t.PULocationID, t.DOLocationID,
       t.base_passenger_fare, t.load_date, h.licence
FROM ({_CURRENT}) t LEFT JOIN ({BASE_LICENCE_HISTORY_SQL}) h
  ON h.base_num = upper(trim(t.dispatching_base_num))
 AND CAST(t.pickup_datetime AS DATE) BETWEEN h.valid_from
     AND coalesce(h.valid_to, DATE '9999-12-31')
WHERE trim(coalesce(t.hvfhs_license_num, '')) = ''"""
