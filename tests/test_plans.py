"""Physical plans of the fact builds: dimension lookups are broadcast hash
joins, the raw scan reads only the columns the fact needs, no Python runs in
the plan, and the fact rows are not shuffled unless output files are asked for."""

from __future__ import annotations

from starfold.plans.facts import build_fact, feed_dimensions
from starfold.plans.feeds import FHVHV, GREEN
from starfold.sources.landing import current_rows


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def dims(spark, tables):
    return (spark.read.parquet(f"{tables}/taxi_zones.parquet"),
            spark.read.parquet(f"{tables}/calendar_days.parquet"))


def test_green_fact_plan(spark, small):
    zones, cal = dims(spark, small)
    raw = spark.read.parquet(f"{small}/green_trips.parquet")
    plan = plan_text(build_fact(raw, GREEN, feed_dimensions(spark, GREEN, zones, cal)))
    assert plan.count("BroadcastHashJoin") == 8
    assert "SortMergeJoin" not in plan and "PythonUDF" not in plan and "BatchEvalPython" not in plan
    scan = [line for line in plan.splitlines() if "green_trips.parquet" in line or "ReadSchema" in line]
    assert scan and all("load_date" not in line and "congestion_surcharge" not in line for line in scan)


def test_fhvhv_fact_plan_has_no_fact_shuffle(spark, small):
    zones, cal = dims(spark, small)
    raw = spark.read.parquet(f"{small}/hv_trips.parquet")
    plan = plan_text(build_fact(raw, FHVHV, feed_dimensions(spark, FHVHV, zones, cal)))
    assert plan.count("BroadcastHashJoin") == 7
    assert "Exchange hashpartitioning" not in plan and "SortMergeJoin" not in plan


def test_current_rows_semi_join_is_broadcast(spark, small):
    raw = spark.read.parquet(f"{small}/hv_trips.parquet")
    plan = plan_text(current_rows(raw))
    assert "BroadcastHashJoin" in plan and "LeftSemi" in plan
    assert "Exchange hashpartitioning" not in plan
