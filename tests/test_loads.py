"""Typed loads: warehouse types and rounding, by-name binding, file selection,
idempotent reloads, and a failed check that leaves the old table intact."""

from __future__ import annotations

import datetime as dt
import os
import uuid
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from starfold.operators.sinks import ensure_database, full_refresh
from starfold.plans.feeds import FHVHV, GREEN
from starfold.plans.loads import LoadCheckError, conversion_failures, load_feed

T0 = dt.datetime(2023, 1, 10, 8, 30)


def green_fact_rows(spark, ehail=(2.5, -2.5, None), passengers=1.0):
    rows = []
    for i, e in enumerate(ehail):
        rows.append((1, 20230110, 20230110, 1001 + i, 1002, 1, 1, 1, T0, T0, "N", passengers,
                     1.0, 10.0, 0.5, 0.5, e, 1.0, 2.0, 0.0, 14.0))
    schema = ", ".join(f"{c} {t}" for c, t in zip(GREEN.fact_order, [
        "int"] * 8 + ["timestamp_ntz", "timestamp_ntz", "string"] + ["double"] * 10))
    return spark.createDataFrame(rows, schema)


def table_name():
    return f"starfold_test_db.t_{uuid.uuid4().hex[:8]}"


@pytest.fixture(scope="module")
def db(spark):
    ensure_database(spark, "starfold_test_db")
    return "starfold_test_db"


def test_types_order_and_rounding(spark, tmp_dir, db):
    path = os.path.join(tmp_dir, "fact")
    green_fact_rows(spark).write.parquet(path)
    t = load_feed(spark, GREEN, path, table_name())
    out = spark.table(t)
    assert out.columns == [c.name for c in GREEN.load_columns]
    types = dict(out.dtypes)
    assert types["EHAIL_FEE"] == "decimal(38,0)" and types["FARE_AMOUNT"] == "double"
    assert types["LPEP_PICKUP_DATETIME"] == "timestamp_ntz"
    fees = sorted((r.EHAIL_FEE for r in out.collect()), key=lambda x: (x is None, x))
    assert fees == [Decimal(-3), Decimal(3), None]
    assert {r.LPEP_PICKUP_DATETIME for r in out.collect()} == {T0}


def test_licence_key_loads_as_text(spark, tmp_dir, db):
    cols = {c: F.lit(None).cast("string") for c in FHVHV.fact_order}
    cols.update({"HVFHS_LICENSE_KEY": F.lit(2), "PICK_UP_LOCATION_KEY": F.lit(1001),
                 "DROP_OFF_LOCATION_KEY": F.lit(1002), "TRIP_TIME": F.lit(600).cast("bigint")})
    for k in ("REQUEST_DATE_KEY", "ON_SCENE_DATE_KEY", "PICKUP_DATE_KEY", "DROPOFF_DATE_KEY"):
        cols[k] = F.lit(20230110)
    df = spark.range(1).select(*[v.alias(k) for k, v in cols.items()])
    path = os.path.join(tmp_dir, "fact")
    df.write.parquet(path)
    out = spark.table(load_feed(spark, FHVHV, path, table_name())).first()
    assert out.HVFHS_LICENSE_KEY == "2" and out.TRIP_TIME == Decimal(600)


def test_only_parquet_named_visible_files_are_read(spark, tmp_dir, db):
    path = os.path.join(tmp_dir, "fact")
    green_fact_rows(spark).write.parquet(path)
    with open(os.path.join(path, "notes.txt"), "w") as fh:
        fh.write("not data\n")
    out = spark.table(load_feed(spark, GREEN, path, table_name()))
    assert out.count() == 3
    assert os.path.exists(os.path.join(path, "_SUCCESS"))


def test_absent_key_column_fails(spark, tmp_dir, db):
    path = os.path.join(tmp_dir, "fact")
    green_fact_rows(spark).drop("VENDOR_KEY").write.parquet(path)
    with pytest.raises(LoadCheckError, match="VENDOR_KEY"):
        load_feed(spark, GREEN, path, table_name())


def test_absent_measure_column_loads_as_null(spark, tmp_dir, db):
    path = os.path.join(tmp_dir, "fact")
    green_fact_rows(spark).drop("TIP_AMOUNT").write.parquet(path)
    out = spark.table(load_feed(spark, GREEN, path, table_name()))
    assert {r.TIP_AMOUNT for r in out.collect()} == {None}


def test_reload_is_idempotent_and_replaces(spark, tmp_dir, db):
    path = os.path.join(tmp_dir, "fact")
    green_fact_rows(spark).write.parquet(path)
    t = table_name()
    load_feed(spark, GREEN, path, t)
    load_feed(spark, GREEN, path, t)
    assert spark.table(t).count() == 3


def test_failed_check_keeps_previous_rows(spark, tmp_dir, db):
    good, bad = os.path.join(tmp_dir, "good"), os.path.join(tmp_dir, "bad")
    green_fact_rows(spark).write.parquet(good)
    green_fact_rows(spark, ehail=(float("nan"), 1.0)).write.parquet(bad)
    t = table_name()
    load_feed(spark, GREEN, good, t)
    with pytest.raises(LoadCheckError, match="EHAIL_FEE"):
        load_feed(spark, GREEN, bad, t)
    assert spark.table(t).count() == 3


def test_conversion_failures_count_nan_and_huge_values(spark):
    df = green_fact_rows(spark, ehail=(float("nan"), 1e40, float("inf"), 2.0))
    counts = {r.column_name: r.failed_values for r in conversion_failures(df, GREEN).collect()}
    assert counts["EHAIL_FEE"] == 3
    assert sum(counts.values()) == 3
    assert len(counts) == len(GREEN.load_columns)


def test_refresh_loads_each_feed_from_its_own_fact(spark, small, tmp_dir):
    from starfold.plans.landing import refresh_feeds_at
    first = {r.feed: r.loaded_rows for r in refresh_feeds_at(spark, small, tmp_dir).collect()}
    again = {r.feed: r.loaded_rows for r in refresh_feeds_at(spark, small, tmp_dir).collect()}
    assert first == again
    green = spark.table("starfold_staging.green_trip_staging")
    fhvhv = spark.table("starfold_staging.fhvhv_trip_staging")
    assert green.count() == first["green"] and fhvhv.count() == first["fhvhv"]
    assert "VENDOR_KEY" in green.columns and "HVFHS_LICENSE_KEY" in fhvhv.columns
    assert os.path.isdir(os.path.join(tmp_dir, "landing", "green"))


@pytest.mark.parametrize("tip", ["'not a number'", "raise_error('lost')"])
def test_failed_refresh_keeps_the_old_rows(spark, tip):
    table = f"refresh_{uuid.uuid4().hex[:8]}"
    spark.sql(f"CREATE TABLE {table} (trip BIGINT, tip DOUBLE) USING parquet")
    full_refresh(spark, spark.sql("SELECT id + 0.5D AS tip, id AS trip FROM range(3)"), table)
    with pytest.raises(Exception):
        full_refresh(spark, spark.sql(
            f"SELECT id AS trip, CAST({tip} AS DOUBLE) AS tip FROM range(3)"), table)
    assert spark.table(table).orderBy("trip").collect() == [(0, 0.5), (1, 1.5), (2, 2.5)]
