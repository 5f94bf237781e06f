"""Dimensions with lasting keys, published versions, licence repairs and model scoring.

All rows are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import os
import subprocess
import sys

import duckdb
import pytest
from pyspark.ml import Pipeline
from pyspark.sql import functions as F

from compare import assert_same_rows
from starfold.operators.numbering import number_rows
from starfold.plans import dimensions, landing, licences, models, trips
from starfold.plans.facts import build_fact, feed_dimensions
from starfold.plans.feeds import FHVHV, GREEN
from starfold.sources.files import scan_csv_dimension

D = dt.date
REPOSITORY = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))


def test_rows_are_numbered_without_gaps(spark):
    df = spark.range(1000).select((F.col("id") * 7919 % 1009).alias("v")).repartition(7)
    got = number_rows(df, F.desc("v"), first=5).collect()
    assert [r.v for r in sorted(got, key=lambda r: r.row_number)] == sorted(
        (r.v for r in got), reverse=True)
    assert sorted(r.row_number for r in got) == list(range(5, 1005))
    assert number_rows(df.limit(0), "v").count() == 0


def test_bases_keep_their_keys(spark, tmp_dir):
    schema = "dispatching_base_num string, originating_base_num string, load_date date"
    first = spark.createDataFrame([("B2", " b1 ", D(2023, 1, 2)), ("b2 ", None, D(2023, 1, 5)),
                                   ("  ", "", D(2023, 1, 1))], schema)
    got = {r.base_num: r for r in dimensions.update_base_dimension(
        spark, first, f"{tmp_dir}/bases").collect()}
    assert {b: (r.first_load_date, r.last_load_date) for b, r in got.items()} == {
        "B1": (D(2023, 1, 2), D(2023, 1, 2)), "B2": (D(2023, 1, 2), D(2023, 1, 5))}
    more = first.union(spark.createDataFrame([("A0", "B1", D(2023, 2, 1))], schema))
    again = {r.base_num: r for r in dimensions.update_base_dimension(
        spark, more, f"{tmp_dir}/bases").collect()}
    assert {b: again[b].base_key for b in got} == {b: r.base_key for b, r in got.items()}
    assert sorted(r.base_key for r in again.values()) == [1, 2, 3]
    assert (again["B1"].first_load_date, again["B1"].last_load_date) == (
        D(2023, 1, 2), D(2023, 2, 1))


def test_base_dimension_covers_all_trips(spark, odd):
    got = dimensions.build_base_dimension(spark, odd)
    con = duckdb.connect()
    con.sql(f"CREATE VIEW hv_trips AS FROM '{odd}/hv_trips.parquet'")
    assert_same_rows(got.drop("base_key"), con.sql(dimensions.BASES_SQL).fetchall())


ZONES = '''BOROUGH,"TAXI_ZONE_KEY",ZONE,LOCATIONID,SERVICE_ZONE,NOTE
Núñez,1007,"Old ""Port"", east
quay ",7,,x
,1008,  Mill,7,Core Zone,y
'''
CALENDAR = '''DATE,DATE_KEY,YEAR,QUARTER,MONTH,DAY_OF_MONTH,DAY_OF_WEEK,DAY_NAME,IS_WEEKEND,IS_HOLIDAY
2023-01-01,20230101,2023,1,1,1,7,Sunday,true,true
'''


def _file(folder, name, text):
    path = os.path.join(folder, name)
    with open(path, "w", encoding="utf-8", newline="") as file:
        file.write(text)
    return path


def test_dimension_files_load_by_name_and_replace(spark, tmp_dir, small):
    files = _file(tmp_dir, "zones.csv", ZONES), _file(tmp_dir, "days.csv", CALENDAR)
    for _ in range(2):
        rows = {r.dimension_key: r for r in dimensions.load_dimension_files(
            spark, *files, database="dimension_test").collect()}
        assert sorted(rows) == [1007, 1008, 20230101]
        assert rows[1007][3:6] == ("Núñez", 'Old "Port", east\nquay ', None)
        assert rows[1008][2:6] == (7, None, "  Mill", "Core Zone")
        assert rows[20230101].DATE == D(2023, 1, 1) and rows[20230101].IS_HOLIDAY is True
    zones, calendar = spark.table("dimension_test.zone"), spark.table("dimension_test.calendar")
    for spec, table in ((GREEN, "green_trips"), (FHVHV, "hv_trips")):
        raw = spark.read.parquet(f"{small}/{table}.parquet")
        build_fact(raw, spec, feed_dimensions(spark, spec, zones, calendar)).count()
    broken = _file(tmp_dir, "broken.csv", ZONES.replace("1008", "many"))
    with pytest.raises(Exception, match="CAST_INVALID_INPUT"):
        dimensions.load_dimension_files(spark, broken, files[1], database="dimension_test")
    assert spark.table("dimension_test.zone").count() == 2
    with pytest.raises(ValueError, match="LOCATIONID"):
        scan_csv_dimension(spark, files[1], "LOCATIONID int")


def test_nearest_licence(spark):
    codes = [" hv0003 ", "HV0006", "HV003", "HV00033", "XX0005", "", "HV0002\t"]
    df = spark.createDataFrame([(c,) for c in codes], "code string")
    got = {r.code: (r.distance, r.licence) for r in licences.nearest_licence(df).collect()}
    assert got == {" hv0003 ": (0, "HV0003"), "HV0006": (1, None), "HV003": (1, "HV0003"),
                   "HV00033": (1, "HV0003"), "XX0005": (2, "HV0005"), "": (6, None),
                   "HV0002\t": (1, "HV0002")}


def test_licence_periods_and_lookups_on_their_edges(spark):
    schema = "dispatching_base_num string, hvfhs_license_num string, pickup_datetime timestamp_ntz"

    def trip(base, licence, day):
        return base, licence, dt.datetime(2023, 1, day, 23, 59)

    rows = [trip("b1", "HV0003", 2), trip("B1 ", "HV0003", 4), trip("B1", "HV0005", 4),
            trip("B1", "HV0005", 9), trip("B1", "hv0003", 10), trip("B1", "HV0003", 12)]
    history = licences.licence_periods(spark.createDataFrame(rows, schema))
    assert sorted(tuple(r) for r in history.collect()) == [
        ("B1", "HV0003", D(2023, 1, 2), D(2023, 1, 8), 3),
        ("B1", "HV0003", D(2023, 1, 12), None, 1),
        ("B1", "HV0005", D(2023, 1, 9), D(2023, 1, 11), 1)]
    asked = spark.createDataFrame([trip(" b1", None, day) for day in (1, 2, 8, 9, 11, 12, 30)]
                                  + [trip("B9", None, 2), trip(None, None, 2)], schema)
    found = licences.with_licence_as_of(asked, history).collect()
    assert len(found) == 9
    assert {r.pickup_datetime.day: r.licence for r in found
            if r.dispatching_base_num == " b1"} == {
        1: None, 2: "HV0003", 8: "HV0003", 9: "HV0005", 11: "HV0005", 12: "HV0003", 30: "HV0003"}


def test_saved_fare_model_scores_without_training(spark, odd, tmp_dir, monkeypatch):
    with pytest.raises(FileNotFoundError, match="fare_model"):
        models.load_model(spark, f"{tmp_dir}/elsewhere", "fare_model")
    (trained,) = models.fare_model(spark, odd).collect()
    monkeypatch.setattr(Pipeline, "fit", None)
    rows = models.fare_model_scoring(spark, odd).collect()
    scored = sum(r.scored_trips for r in rows)
    error = (sum(r.scored_trips * r.rmse ** 2 for r in rows if r.scored_trips) / scored) ** 0.5
    assert scored == trained.test_rows and error == pytest.approx(trained.rmse)
    assert error <= 0.5 * trained.baseline_rmse
    assert all(r.rmse is None for r in rows if not r.scored_trips)


def test_forecast_from_two_weeks(spark, tmp_dir):
    """A zone with 3 trips every hour is forecast as such, one stray clock year aside."""
    hours = F.explode(F.sequence(*[F.lit(t).cast("timestamp_ntz") for t in
                                   ("2023-03-04 00:00:00", "2023-03-17 23:00:00")],
                                 F.expr("INTERVAL 1 HOUR")))
    rows = spark.range(3).select(hours.alias("pickup_datetime")).union(spark.sql(
        "SELECT TIMESTAMP_NTZ '2002-01-01 05:00:00'"))
    rows.select("pickup_datetime", F.lit(7).cast("long").alias("PULocationID"),
                F.lit("2023-03-18").cast("date").alias("load_date"),
                F.lit("2023-03-18").cast("timestamp_ntz").alias("landed_at")
                ).write.parquet(f"{tmp_dir}/hv_trips.parquet")
    got = models.zone_demand_forecast(spark, tmp_dir).collect()
    assert {r.predicted_trips for r in got} == {3.0} and len(got) == 14 * 24


def test_nothing_new_writes_nothing(spark, small, tmp_dir):
    def files():
        return {os.path.join(f, n) for f, _, names in os.walk(tmp_dir) for n in names}

    rows = landing.incremental_green_fact(spark, small, tmp_dir).count()
    written = files()
    assert landing.incremental_green_fact(spark, small, tmp_dir).count() == rows > 0
    assert files() == written


def test_session_without_a_checkpoint_setting(tmp_dir):
    """A plain installation has no setting for the shared folder."""
    code = ("from starfold.session import build_session, scratch_path; s = build_session(cores=1);"
            "p = scratch_path(s, 'x'); s.range(3).write.parquet(p); print(s.read.parquet(p).count())")
    done = subprocess.run([sys.executable, "-c", code], capture_output=True, text=True, timeout=120,
                          env={**os.environ, "SPARK_CONF_DIR": tmp_dir, "PYTHONPATH": REPOSITORY})
    assert done.stdout.strip() == "3", done.stderr[-2000:]
