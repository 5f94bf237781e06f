"""Fact-build rules on small rows built here: lookups drop or keep rows as
specified, NULL never matches, repeated dimension ids multiply rows, codes
compare numerically, licences compare exactly, names are upper-cased."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from starfold.operators.columns import normalize_columns
from starfold.plans.facts import build_fact, fact_rejects, feed_dimensions
from starfold.plans.feeds import FHVHV, GREEN

T0 = dt.datetime(2023, 1, 10, 8, 30)


def zones(spark, duplicate=None):
    rows = [(1000 + i, i, "B", f"Zone {i}", "Core Zone") for i in range(1, 6)]
    if duplicate:
        rows.append((2000 + duplicate, duplicate, "B", "Again", "Core Zone"))
    return spark.createDataFrame(
        rows, "taxi_zone_key int, LocationID int, Borough string, Zone string, service_zone string")


def calendar(spark, days=("2023-01-09", "2023-01-10", "2023-01-11")):
    rows = []
    for d in days:
        day = dt.date.fromisoformat(d)
        rows.append((int(d.replace("-", "")), day))
    return spark.createDataFrame(rows, "date_key int, full_date date")


GREEN_SCHEMA = ("VendorID bigint, lpep_pickup_datetime timestamp_ntz, lpep_dropoff_datetime timestamp_ntz, "
                "store_and_fwd_flag string, RatecodeID double, PULocationID bigint, DOLocationID bigint, "
                "passenger_count double, trip_distance double, fare_amount double, extra double, "
                "mta_tax double, tip_amount double, tolls_amount double, ehail_fee double, "
                "improvement_surcharge double, total_amount double, payment_type double, "
                "trip_type double, congestion_surcharge double")


def green_row(**over):
    row = dict(VendorID=1, lpep_pickup_datetime=T0, lpep_dropoff_datetime=T0 + dt.timedelta(minutes=20),
               store_and_fwd_flag="N", RatecodeID=1.0, PULocationID=1, DOLocationID=2,
               passenger_count=1.0, trip_distance=2.0, fare_amount=10.0, extra=0.5, mta_tax=0.5,
               tip_amount=2.0, tolls_amount=0.0, ehail_fee=None, improvement_surcharge=1.0,
               total_amount=14.0, payment_type=1.0, trip_type=1.0, congestion_surcharge=0.0)
    row.update(over)
    return row


def green_df(spark, rows):
    names = [f.split(" ")[0] for f in GREEN_SCHEMA.split(", ")]
    return spark.createDataFrame([tuple(r[n] for n in names) for r in rows], GREEN_SCHEMA)


def green_fact_of(spark, rows, zone_dup=None, days=None):
    dims = feed_dimensions(spark, GREEN, zones(spark, zone_dup),
                           calendar(spark, days) if days else calendar(spark))
    raw = green_df(spark, rows)
    return build_fact(raw, GREEN, dims), fact_rejects(raw, GREEN, dims)


def test_valid_row_gets_every_key(spark):
    fact, rejects = green_fact_of(spark, [green_row()])
    (r,) = fact.collect()
    assert (r.VENDOR_KEY, r.PICK_UP_LOCATION_KEY, r.DROP_OFF_LOCATION_KEY) == (1, 1001, 1002)
    assert (r.LPEP_PICKUP_DATE_KEY, r.RATE_CODE_KEY, r.PAYMENT_TYPE_KEY, r.TRIP_TYPE_KEY) == (20230110, 1, 1, 1)
    assert r.LPEP_PICKUP_DATETIME == T0
    assert rejects.count() == 0
    assert fact.columns == list(GREEN.fact_order)


@pytest.mark.parametrize("change,reason", [
    ({"VendorID": None}, "VENDOR_KEY"),
    ({"VendorID": 6}, "VENDOR_KEY"),
    ({"trip_type": None}, "TRIP_TYPE_KEY"),
    ({"RatecodeID": 99.0}, "RATE_CODE_KEY"),
    ({"RatecodeID": 1.5}, "RATE_CODE_KEY"),
    ({"payment_type": 0.0}, "PAYMENT_TYPE_KEY"),
    ({"PULocationID": 265}, "PICK_UP_LOCATION_KEY"),
    ({"DOLocationID": 264}, "DROP_OFF_LOCATION_KEY"),
    ({"lpep_pickup_datetime": dt.datetime(2099, 1, 1)}, "LPEP_PICKUP_DATE_KEY"),
])
def test_unresolved_lookup_drops_the_row_and_names_the_reason(spark, change, reason):
    fact, rejects = green_fact_of(spark, [green_row(**change)])
    assert fact.count() == 0
    (r,) = rejects.collect()
    assert r.reasons == [reason]


def test_reasons_follow_lookup_order(spark):
    _, rejects = green_fact_of(spark, [green_row(VendorID=None, PULocationID=999, RatecodeID=None)])
    assert rejects.first().reasons == ["VENDOR_KEY", "RATE_CODE_KEY", "PICK_UP_LOCATION_KEY"]


def test_whole_number_code_as_double_matches(spark):
    fact, _ = green_fact_of(spark, [green_row(RatecodeID=2.0, payment_type=6.0)])
    r = fact.first()
    assert (r.RATE_CODE_KEY, r.PAYMENT_TYPE_KEY) == (2, 6)


def test_repeated_zone_id_multiplies_rows(spark):
    fact, rejects = green_fact_of(spark, [green_row(PULocationID=3, DOLocationID=3)], zone_dup=3)
    assert fact.count() == 4
    assert sorted({(r.PICK_UP_LOCATION_KEY, r.DROP_OFF_LOCATION_KEY) for r in fact.collect()}) == [
        (1003, 1003), (1003, 2003), (2003, 1003), (2003, 2003)]
    assert rejects.count() == 0


def test_repeats_and_negative_fares_are_kept(spark):
    rows = [green_row(fare_amount=-5.0), green_row(fare_amount=-5.0)]
    fact, _ = green_fact_of(spark, rows)
    assert fact.count() == 2


def test_trip_over_midnight_gets_two_day_keys(spark):
    row = green_row(lpep_pickup_datetime=dt.datetime(2023, 1, 10, 23, 50),
                    lpep_dropoff_datetime=dt.datetime(2023, 1, 11, 0, 10))
    r = green_fact_of(spark, [row])[0].first()
    assert (r.LPEP_PICKUP_DATE_KEY, r.LPEP_DROPOFF_DATE_KEY) == (20230110, 20230111)


def test_rejects_and_fact_partition_the_input(spark, odd):
    raw = spark.read.parquet(f"{odd}/green_trips.parquet")
    dims = feed_dimensions(spark, GREEN, spark.read.parquet(f"{odd}/taxi_zones.parquet"),
                           spark.read.parquet(f"{odd}/calendar_days.parquet"))
    # With ids made unique, every raw row is either in the fact once or rejected once.
    zones_unique = spark.read.parquet(f"{odd}/taxi_zones.parquet").dropDuplicates(["LocationID"])
    dims_u = feed_dimensions(spark, GREEN, zones_unique, spark.read.parquet(f"{odd}/calendar_days.parquet"))
    assert build_fact(raw, GREEN, dims_u).count() + fact_rejects(raw, GREEN, dims_u).count() == raw.count()
    assert fact_rejects(raw, GREEN, dims).count() == fact_rejects(raw, GREEN, dims_u).count()


HV_SCHEMA = ("hvfhs_license_num string, PULocationID bigint, DOLocationID bigint, "
             "request_datetime timestamp_ntz, on_scene_datetime timestamp_ntz, "
             "pickup_datetime timestamp_ntz, dropoff_datetime timestamp_ntz, trip_time bigint")


def hv_fact(spark, rows):
    dims = feed_dimensions(spark, FHVHV, zones(spark), calendar(spark))
    raw = spark.createDataFrame(rows, HV_SCHEMA)
    for c in FHVHV.carried:
        if c not in [n.upper() for n in raw.columns]:
            raw = raw.withColumn(c.lower(), F.lit(None).cast("string"))
    return build_fact(raw, FHVHV, dims)


def test_licence_matches_exactly(spark):
    rows = [("HV0003", 1, 2, T0, T0, T0, T0, 60), ("hv0003", 1, 2, T0, T0, T0, T0, 60),
            (" HV0003", 1, 2, T0, T0, T0, T0, 60), (None, 1, 2, T0, T0, T0, T0, 60),
            ("HV0006", 1, 2, T0, T0, T0, T0, 60)]
    fact = hv_fact(spark, rows)
    assert [r.HVFHS_LICENSE_KEY for r in fact.collect()] == [2]


def test_missing_or_null_day_keeps_row_with_null_key(spark):
    far = dt.datetime(2099, 5, 1)
    fact = hv_fact(spark, [("HV0002", 1, 2, T0, None, T0, far, 60)])
    (r,) = fact.collect()
    assert r.REQUEST_DATE_KEY == 20230110 and r.PICKUP_DATE_KEY == 20230110
    assert r.ON_SCENE_DATE_KEY is None and r.DROPOFF_DATE_KEY is None


def test_colliding_names_fail(spark):
    df = spark.createDataFrame([(1, 2)], "a int, b int").toDF("a", "A")
    with pytest.raises(ValueError, match="a, A"):
        normalize_columns(df)


def test_only_ascii_letters_are_upper_cased(spark):
    df = spark.createDataFrame([(1, 2)], "a int, b int").toDF("pu_zone_é", "x1")
    assert normalize_columns(df).columns == ["PU_ZONE_é", "X1"]
