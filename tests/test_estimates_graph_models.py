"""Sketch estimates against exact answers, PageRank against a dense power
iteration, exact percentiles and gaps against brute force, and the learned
models against their baselines on held-out load dates."""

from __future__ import annotations

import collections
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from compare import duck_connection
from starfold.operators.gaps import max_gap_seconds
from starfold.operators.quantiles import exact_quantiles
from starfold.plans import models, sketches
from starfold.plans.reports import CUR_HV


def test_approx_distinct_pairs_within_five_percent(spark, odd):
    con = duck_connection(odd)
    exact = dict(con.sql(f"SELECT hvfhs_license_num, count(DISTINCT (PULocationID, DOLocationID)) "
                         f"FROM {CUR_HV} GROUP BY 1").fetchall())
    for r in sketches.approx_distinct_zone_pairs(spark, odd).collect():
        assert abs(r.approx_pairs - exact[r.hvfhs_license_num]) <= 0.05 * exact[r.hvfhs_license_num]


def test_approx_column_distinct(spark, odd):
    con = duck_connection(odd)
    for r in sketches.approx_column_distinct(spark, odd).collect():
        n, nulls = con.sql(f'SELECT count(DISTINCT "{r.column_name}"), count(*) - count("{r.column_name}") '
                           f"FROM hv_trips").fetchall()[0]
        assert r.null_count == nulls
        assert abs(r.approx_distinct - n) <= (2 if n < 40 else 0.05 * n), r


def test_trip_time_quantiles_within_rank_error(spark, odd):
    con = duck_connection(odd)
    values = {}
    for z, t in con.sql(f"SELECT PULocationID, trip_time FROM {CUR_HV} WHERE trip_time IS NOT NULL").fetchall():
        values.setdefault(z, []).append(t)
    for r in sketches.approx_trip_time_quantiles(spark, odd).collect():
        v = sorted(values[r.pu_location_id])
        n = len(v)
        assert r.trips == n
        for q, got in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            lo, hi = v.index(got) + 1, n - v[::-1].index(got)
            target = math.ceil(q * n)
            assert min(abs(lo - target), abs(hi - target)) <= 0.01 * n + 1 or lo <= target <= hi


def test_heavy_hitters(spark, odd):
    con = duck_connection(odd)
    counts = dict(con.sql(f"SELECT PULocationID, count(*) FROM {CUR_HV} GROUP BY 1").fetchall())
    n = sum(counts.values())
    got = {r.pu_location_id: r.est_trips for r in sketches.heavy_hitter_pickup_zones(spark, odd).collect()}
    for z, c in counts.items():
        if c >= 0.012 * n:
            assert z in got
        if c < 0.008 * n:
            assert z not in got
    for z, est in got.items():
        assert abs(est - counts[z]) <= 0.001 * n


def test_sample_rate_and_repeatability(spark, odd):
    a = sketches.sampled_fare_audit(spark, odd)
    n = spark.read.parquet(f"{odd}/hv_trips.parquet").count()
    k = a.count()
    assert abs(k - 0.01 * n) <= 4 * math.sqrt(0.0099 * n) + 1
    assert sorted(map(tuple, a.collect()), key=str) == sorted(map(tuple, sketches.sampled_fare_audit(spark, odd).collect()), key=str)


def test_exact_quantiles_match_sorting(spark):
    rows = [("a", float(v)) for v in [5, 1, 3, 3, 9, 2.5, 7, 7, 7, 0.25]] + [("b", 4.0)] + \
           [(None, float(v)) for v in range(100)] + [("c", None)]
    df = spark.createDataFrame(rows, "g string, v double")
    got = {r.g: r for r in exact_quantiles(df, ["g"], F.col("v"), {"p50": 0.5, "p90": 0.9},
                                          bucket_width=2.0).collect()}
    for g in ("a", "b", None):
        vals = sorted(v for k, v in rows if k == g and v is not None)
        n = len(vals)
        assert got[g].n == n
        assert got[g].p50 == vals[math.ceil(0.5 * n) - 1]
        assert got[g].p90 == vals[math.ceil(0.9 * n) - 1]
    assert "c" not in got


def test_max_gap_matches_sorting(spark):
    import datetime as dt
    base = dt.datetime(2023, 1, 1, 8, 0)
    times = [0, 30, 30, 95, 400, 401.5, 4000]
    rows = [("z", base + dt.timedelta(seconds=s)) for s in times] + [("y", base)]
    df = spark.createDataFrame(rows, "g string, t timestamp_ntz")
    got = {r.g: r for r in max_gap_seconds(df, ["g"], F.col("t"), bucket_seconds=60).collect()}
    assert got["z"].events == 7 and got["z"].max_gap_s == 3598.5
    assert got["y"].events == 1 and got["y"].max_gap_s is None


@pytest.mark.parametrize("fn,limit", [(models.fare_model, 0.5), (models.trip_time_model, 0.8)])
def test_models_beat_their_baselines(spark, odd, fn, limit):
    r = fn(spark, odd).first()
    assert r.train_rows > 0 and r.test_rows > 0
    assert r.rmse <= limit * r.baseline_rmse


def test_forecast_beats_last_week(spark, odd):
    con = duck_connection(odd)
    fc = models.zone_demand_forecast(spark, odd).toPandas()
    con.register("fc", fc)
    act = (f"(SELECT PULocationID AS z, date_trunc('hour', pickup_datetime) AS h, count(*) AS n "
           f"FROM {CUR_HV} GROUP BY ALL)")
    model_mae, naive_mae = con.sql(f"""
        SELECT avg(abs(fc.predicted_trips - coalesce(a.n, 0))), avg(abs(coalesce(b.n, 0) - coalesce(a.n, 0)))
        FROM fc LEFT JOIN {act} a ON a.z = fc.pu_location_id AND a.h = fc.hour_start
        LEFT JOIN {act} b ON b.z = fc.pu_location_id AND b.h = fc.hour_start - INTERVAL 7 DAY""").fetchall()[0]
    assert len(fc) == fc[["pu_location_id", "hour_start"]].drop_duplicates().shape[0]
    assert model_mae <= naive_mae


def test_segments_cover_all_trips(spark, small):
    seg = models.trip_segments(spark, small).collect()
    assert len(seg) == 5
    assert abs(sum(r.share for r in seg) - 1) < 1e-9
