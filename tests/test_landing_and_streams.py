"""Landing, incremental facts and streams: reruns replace only their own date,
an interrupted job resumes to the same result as an uninterrupted one, and the
streams match the same rules computed in one batch."""

from __future__ import annotations

import datetime as dt
import os

import duckdb
import pytest
from pyspark.sql import functions as F

from compare import assert_same_rows
from starfold.operators.sinks import land_raw_batch, read_landing
from starfold.plans import landing
from starfold.sources.landing import current_rows

D = dt.datetime


def test_rerun_replaces_only_its_date(spark, tmp_dir):
    schema = "v int, load_date date, landed_at timestamp_ntz"
    first = spark.createDataFrame([(1, dt.date(2023, 1, 5), D(2023, 1, 5, 2, 10)),
                                   (2, dt.date(2023, 1, 6), D(2023, 1, 6, 2, 10))], schema)
    rerun = spark.createDataFrame([(3, dt.date(2023, 1, 5), D(2023, 1, 5, 14, 40)),
                                   (3, dt.date(2023, 1, 5), D(2023, 1, 5, 14, 40))], schema)
    path = os.path.join(tmp_dir, "landing")
    land_raw_batch(first, path)
    land_raw_batch(rerun, path)
    land_raw_batch(rerun, path)
    got = sorted((r.v, str(r.load_date)) for r in read_landing(spark, path, first.schema).collect())
    assert got == [(2, "2023-01-06"), (3, "2023-01-05"), (3, "2023-01-05")]


def test_current_rows_keep_latest_run_and_repeats(spark):
    schema = "v int, load_date date, landed_at timestamp_ntz"
    df = spark.createDataFrame([(1, dt.date(2023, 1, 5), D(2023, 1, 5, 2)),
                                (2, dt.date(2023, 1, 5), D(2023, 1, 5, 14)),
                                (2, dt.date(2023, 1, 5), D(2023, 1, 5, 14))], schema)
    assert sorted(r.v for r in current_rows(df).collect()) == [2, 2]
    assert current_rows(df).columns == df.columns


@pytest.mark.parametrize("job,table,sql", [
    (landing.incremental_green_fact, "green_trips", landing.INCREMENTAL_GREEN_FACT_SQL),
    (landing.incremental_fhvhv_fact, "hv_trips", landing.INCREMENTAL_FHVHV_FACT_SQL)])
def test_incremental_fact_resumes_after_a_stop(spark, odd, tmp_dir, job, table, sql):
    """Three load dates with reruns; the last rerun of one leaves it without fact rows."""
    trips = spark.read.parquet(f"{odd}/{table}.parquet")
    dates = [r[0] for r in trips.groupBy("load_date").agg(F.count_distinct("landed_at").alias("n"))
             .orderBy(F.desc("n"), "load_date").limit(3).collect()]
    trips = trips.where(F.col("load_date").isin(dates))
    rerun = trips.where(F.col("load_date") == dates[0]).withColumn(
        "landed_at", F.lit(D(2024, 1, 1))).withColumn("PULocationID", F.lit(-1).cast("bigint"))
    trips.unionByName(rerun).write.parquet(f"{tmp_dir}/in/{table}.parquet")
    for name in ("taxi_zones", "calendar_days"):
        spark.read.parquet(f"{odd}/{name}.parquet").write.parquet(f"{tmp_dir}/in/{name}.parquet")
    con = duckdb.connect()
    for name in (table, "taxi_zones", "calendar_days"):
        con.sql(f"CREATE VIEW {name} AS FROM '{tmp_dir}/in/{name}.parquet/*.parquet'")
    want = con.sql(sql).fetchall()
    job(spark, f"{tmp_dir}/in", f"{tmp_dir}/out", max_runs=2)
    for _ in range(2):  # applying again changes nothing
        got = job(spark, f"{tmp_dir}/in", f"{tmp_dir}/out")
        assert_same_rows(got, want)
    assert got.where(F.col("load_date") == dates[0]).isEmpty() and want


HV = ("hvfhs_license_num string, pickup_datetime timestamp_ntz, PULocationID bigint, "
      "base_passenger_fare double, load_date date, landed_at timestamp_ntz")


def small_stream_input(spark):
    """Four runs over two days with a rerun, a repeated trip, a late trip and a
    pickup clock after its landing time (rows made up for the test)."""
    rows = [
        ("HV0003", D(2023, 1, 1, 10, 0), 1, 10.0, dt.date(2023, 1, 2), D(2023, 1, 2, 2, 10)),
        ("HV0003", D(2023, 1, 1, 23, 50), 2, 12.0, dt.date(2023, 1, 2), D(2023, 1, 2, 2, 10)),
        (None, D(2023, 1, 1, 23, 55), 2, None, dt.date(2023, 1, 2), D(2023, 1, 2, 2, 10)),
        ("HV0003", D(2023, 1, 1, 23, 50), 2, 12.0, dt.date(2023, 1, 2), D(2023, 1, 2, 14, 40)),
        ("HV0005", D(2023, 1, 2, 9, 0), 1, 8.0, dt.date(2023, 1, 3), D(2023, 1, 3, 2, 10)),
        ("HV0005", D(2023, 1, 1, 21, 0), 3, 7.0, dt.date(2023, 1, 3), D(2023, 1, 3, 2, 10)),
        ("HV0005", D(2023, 1, 4, 9, 0), 1, 9.0, dt.date(2023, 1, 3), D(2023, 1, 3, 2, 10)),
        ("HV0002", D(2023, 1, 3, 22, 0), 1, 5.0, dt.date(2023, 1, 4), D(2023, 1, 4, 2, 10)),
        ("HV0002", D(2023, 1, 2, 10, 0), 2, 6.0, dt.date(2023, 1, 4), D(2023, 1, 4, 2, 10)),
    ]
    return spark.createDataFrame(rows, HV)
