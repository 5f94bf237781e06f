"""Landing and incremental fact maintenance.

Landing runs arrive over time; each carries one or more load dates and
replaces those dates' batches. These jobs land runs into a folder partitioned
by load date, read one batch back by partition, keep the facts current per
load date with a durable run log so a stopped job resumes where it left off,
and refresh both feeds end to end.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from starfold.operators.broadcast import small_local_copy
from starfold.operators.sinks import land_raw_batch, quote_table, read_landing
from starfold.plans.facts import (FHVHV_FACT_SQL, GREEN_FACT_SQL, build_fact,
                                  feed_dimensions, write_fact)
from starfold.plans.feeds import FEED_TABLES, FEEDS
from starfold.plans.loads import STAGING_DATABASE, load_feed, staging_table
from starfold.session import scratch_path
from starfold.sources.files import read_if_written, read_table
from starfold.sources.landing import BATCH, RUN, latest_runs
from starfold.spec import FeedSpec


def land_table(spark: SparkSession, tables_dir: str, table: str, landing_path: str) -> str:
    """Land every run of a trip table; the landing then holds each date's latest run."""
    raw = read_table(spark, tables_dir, table)
    return land_raw_batch(raw, landing_path, cluster=True)


def land_raw_batch_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Land hv_trips by load date and read the landing area back."""
    raw = read_table(spark, tables_dir, "hv_trips")
    path = land_table(spark, tables_dir, "hv_trips", scratch_path(spark, "landing_fhvhv"))
    return read_landing(spark, path, raw.schema)


def read_landed_batch(spark: SparkSession, landing_path: str, load_date: str,
                      schema: StructType) -> DataFrame:
    """One load date's batch as it stands; only that date's partition is listed and read."""
    df = read_landing(spark, landing_path, schema)
    return df.where(F.col(BATCH) == F.lit(load_date).cast("date"))


def read_landed_batch_job(spark: SparkSession, tables_dir: str,
                          load_date: str = "2023-01-05") -> DataFrame:
    """Land green_trips, then read back the batch of one load date."""
    raw = read_table(spark, tables_dir, "green_trips")
    path = land_table(spark, tables_dir, "green_trips", scratch_path(spark, "landing_green"))
    return read_landed_batch(spark, path, load_date, raw.schema)


# ---- incremental facts ---------------------------------------------------------

# One row per completed run and load date that it carried.
_LOG_SCHEMA = "landed_at timestamp_ntz, load_date date"


def _run_name(run: Column) -> Column:
    return F.date_format(run, "yyyyMMdd-HHmmss-SSSSSS")


def apply_landing_runs(spark: SparkSession, raw: DataFrame, spec: FeedSpec, dims,
                       fact_path: str, log_path: str, max_runs: int | None = None) -> int:
    """Bring the fact at ``fact_path`` up to date with the runs in ``raw``.

    Each run newer than the last logged one gets fact partitions of its own, one per
    load date, so all of them are built in one job. The log then names the runs and
    the load dates they carried, also those without fact rows; it decides which
    partition of a date counts. A stop before the log is written changes nothing
    that readers see, and the next call builds the same partitions again.
    ``max_runs`` stops early, as an interruption would. Returns the number of runs
    applied.
    """
    done = read_if_written(spark, log_path, _LOG_SCHEMA).agg(F.max(RUN)).first()[0]
    pending = raw if done is None else raw.where(F.col(RUN) > F.lit(done))
    carried = pending.select(RUN, BATCH).distinct().orderBy(RUN, BATCH).collect()
    runs = sorted({r[RUN] for r in carried})[:max_runs]
    if not runs:
        return 0
    batch = pending.where(F.col(RUN) <= F.lit(runs[-1]))
    fact = build_fact(batch, spec, dims, keep=(BATCH.upper(), RUN.upper()))
    fact = fact.withColumn("RUN", _run_name(F.col(RUN.upper()))).drop(RUN.upper())
    row_hash = F.xxhash64(*[F.col(f"`{c}`") for c in spec.fact_order])
    (fact.repartitionByRange("LOAD_DATE", "RUN", row_hash).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("LOAD_DATE", "RUN")
     .parquet(fact_path))
    logged = [(r[RUN], r[BATCH]) for r in carried if r[RUN] <= runs[-1]]
    (spark.createDataFrame(logged, _LOG_SCHEMA).coalesce(1).write.mode("append")
     .parquet(log_path))
    return len(runs)


def read_partitioned_fact(spark: SparkSession, fact_path: str, log_path: str,
                          schema: StructType) -> DataFrame:
    """The fact as it stands: each load date's partition of the latest logged run.

    ``schema`` is that of the fact with its ``LOAD_DATE``.
    """
    log = read_if_written(spark, log_path, _LOG_SCHEMA)
    latest = latest_runs(log).select(F.col(BATCH).alias("LOAD_DATE"),
                                     _run_name(F.col(RUN)).alias("RUN"))
    local = small_local_copy(latest)
    stored = read_if_written(spark, fact_path, StructType([*schema, StructField(
        "RUN", StringType())]))
    return (stored.join(latest if local is None else local, ["LOAD_DATE", "RUN"], "left_semi")
            .select(*schema.fieldNames()))


def _incremental_job(spark: SparkSession, tables_dir: str, feed: str, folder: str | None,
                     max_runs: int | None) -> DataFrame:
    spec = FEEDS[feed]
    dims = feed_dimensions(spark, spec, read_table(spark, tables_dir, "taxi_zones"),
                           read_table(spark, tables_dir, "calendar_days"))
    raw = read_table(spark, tables_dir, FEED_TABLES[feed])
    folder = folder or scratch_path(spark, f"{feed}_incremental")
    apply_landing_runs(spark, raw, spec, dims, f"{folder}/fact", f"{folder}/_runs", max_runs)
    schema = build_fact(raw, spec, dims, keep=(BATCH.upper(),)).schema
    return read_partitioned_fact(spark, f"{folder}/fact", f"{folder}/_runs", schema)


def incremental_green_fact(spark: SparkSession, tables_dir: str, folder: str | None = None,
                           max_runs: int | None = None) -> DataFrame:
    """Green fact kept current per load date by applying landing runs in order.

    ``folder`` holds the fact and the run log: a later call with the same folder
    applies only newer runs. Without it, a new fact is built.
    """
    return _incremental_job(spark, tables_dir, "green", folder, max_runs)


def incremental_fhvhv_fact(spark: SparkSession, tables_dir: str, folder: str | None = None,
                           max_runs: int | None = None) -> DataFrame:
    """High-volume fact kept current by landing runs; see :func:`incremental_green_fact`."""
    return _incremental_job(spark, tables_dir, "fhvhv", folder, max_runs)


# ---- both feeds end to end -------------------------------------------------------

def refresh_feeds_at(spark: SparkSession, tables_dir: str, base: str,
                     database: str | None = None) -> DataFrame:
    """Land, build and load both feeds below ``base``; one row per feed with its table's rows.

    Each feed's stage points at that feed's own fact folder, so each staging
    table holds only its own feed. The landed batches are kept. A feed that fails
    doesn't keep the other from being refreshed; all failures are raised at the end.
    """
    zones = read_table(spark, tables_dir, "taxi_zones").cache()
    calendar = read_table(spark, tables_dir, "calendar_days").cache()
    counts, failures = [], []

    def refresh(feed: str) -> DataFrame:
        spec = FEEDS[feed]
        landing = land_table(spark, tables_dir, FEED_TABLES[feed], f"{base}/landing/{feed}")
        raw = spark.read.parquet(landing)
        fact_path = f"{base}/fact/{feed}"
        write_fact(build_fact(raw, spec, feed_dimensions(spark, spec, zones, calendar)),
                   fact_path)
        table = staging_table(spark, feed, database or STAGING_DATABASE)
        load_feed(spark, spec, fact_path, table)
        return (spark.table(quote_table(table)).agg(F.count(F.lit(1)).alias("loaded_rows"))
                .select(F.lit(feed).alias("feed"), "loaded_rows"))

    for feed in ("green", "fhvhv"):
        try:
            counts.append(refresh(feed))
        except Exception as failure:
            failures.append(failure)
    zones.unpersist()
    calendar.unpersist()
    if failures:
        raise ExceptionGroup("feeds that could not be refreshed", failures)
    return counts[0].unionByName(counts[1])


def refresh_feeds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Both feeds end to end in one session; the staging tables' row counts."""
    return refresh_feeds_at(spark, tables_dir, scratch_path(spark, "refresh"), "starfold_refresh")


# ---- reference SQL ---------------------------------------------------------------

def _current(table: str) -> str:
    return (f"SELECT * FROM {table} t WHERE t.landed_at = "
            f"(SELECT max(l.landed_at) FROM {table} l WHERE l.load_date = t.load_date)")


LANDED_HV_TRIPS_SQL = _current("hv_trips")

LANDED_GREEN_BATCH_SQL = f"SELECT * FROM ({_current('green_trips')}) WHERE load_date = DATE '2023-01-05'"

INCREMENTAL_GREEN_FACT_SQL = (
    "WITH green_trips AS (" + _current("green_trips") + ") "
    + GREEN_FACT_SQL.strip().replace("g.total_amount AS TOTAL_AMOUNT",
                                     "g.total_amount AS TOTAL_AMOUNT, g.load_date AS LOAD_DATE", 1)
    .replace("WITH vendor(id)", ", vendor(id)", 1))

INCREMENTAL_FHVHV_FACT_SQL = (
    "WITH hv_trips AS (" + _current("hv_trips") + ") "
    + FHVHV_FACT_SQL.strip().replace("h.wav_match_flag AS WAV_MATCH_FLAG",
                                     "h.wav_match_flag AS WAV_MATCH_FLAG, h.load_date AS LOAD_DATE", 1)
    .replace("WITH licence(id, k)", ", licence(id, k)", 1))

REFRESH_FEEDS_SQL = (
    "WITH green_trips AS (" + _current("green_trips") + "), hv_trips AS (" + _current("hv_trips")
    + ") SELECT 'green' AS feed, (SELECT count(*) FROM (" + GREEN_FACT_SQL + ")) AS loaded_rows "
    "UNION ALL SELECT 'fhvhv', (SELECT count(*) FROM (" + FHVHV_FACT_SQL + "))")


def main(argv=None) -> int:
    """Command line: ``python -m starfold.plans.landing TABLES_DIR BASE_DIR``.

    Lands both feeds from the trip tables in TABLES_DIR, builds their facts and
    reloads their staging tables below BASE_DIR, then prints the loaded row
    counts. The session is stopped even when a step fails.
    """
    import argparse

    parser = argparse.ArgumentParser(description="Land, build and load both trip feeds.")
    parser.add_argument("tables_dir", help="folder with green_trips, hv_trips, taxi_zones and "
                                           "calendar_days as <name>.parquet")
    parser.add_argument("base_dir", help="where landings and facts are written")
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName("starfold-refresh").getOrCreate()
    try:
        for row in refresh_feeds_at(spark, args.tables_dir, args.base_dir).collect():
            print(f"{row.feed}\t{row.loaded_rows}")
    finally:
        spark.stop()
    return 0


if __name__ == "__main__":
    import sys

    sys.exit(main())
