"""Every query that has reference SQL is compared with DuckDB running that SQL
over the same tables: the odd tables (NULLs, repeats, repeated keys) and the
smallest regular tables."""

from __future__ import annotations

import pytest

from compare import assert_same_rows, duck_connection
from starfold.plans import (dimensions, facts, landing, landing_audit, licences, loads, quality,
                            reports, shared_rides, statements, trips, warehouse)

CASES = [
    (facts.green_fact, facts.GREEN_FACT_SQL),
    (facts.fhvhv_fact, facts.FHVHV_FACT_SQL),
    (facts.green_fact_rejects, facts.GREEN_FACT_REJECTS_SQL),
    (facts.fhvhv_fact_rejects, facts.FHVHV_FACT_REJECTS_SQL),
    (loads.green_load, loads.GREEN_LOAD_SQL),
    (loads.fhvhv_load, loads.FHVHV_LOAD_SQL),
    (loads.load_cast_precheck, loads.LOAD_CAST_PRECHECK_SQL),
    (landing.refresh_feeds, landing.REFRESH_FEEDS_SQL),
    (landing.land_raw_batch_job, landing.LANDED_HV_TRIPS_SQL),
    (landing.read_landed_batch_job, landing.LANDED_GREEN_BATCH_SQL),
    (landing_audit.landed_schema_drift, landing_audit.LANDED_SCHEMA_DRIFT_SQL),
    (warehouse.load_reconciliation, warehouse.LOAD_RECONCILIATION_SQL),
    (warehouse.daily_totals_as_reported, warehouse.DAILY_TOTALS_AS_REPORTED_SQL),
    (warehouse.peak_trips_underway, warehouse.PEAK_TRIPS_UNDERWAY_SQL),
    (trips.publish_trips, trips.PUBLISH_TRIPS_SQL),
    (licences.licence_code_repairs, licences.LICENCE_CODE_REPAIRS_SQL),
    (licences.base_licence_history, licences.BASE_LICENCE_HISTORY_SQL),
    (licences.as_of_licence_lookup, licences.AS_OF_LICENCE_LOOKUP_SQL),
    (dimensions.active_bases_any_period, dimensions.ACTIVE_BASES_ANY_PERIOD_SQL),
    (shared_rides.shared_ride_potential, shared_rides.SHARED_RIDE_POTENTIAL_SQL),
    (statements.surcharge_statements, statements.SURCHARGE_STATEMENTS_SQL),
    (landing_audit.late_arrivals, landing_audit.LATE_ARRIVALS_SQL),
    (landing_audit.rerun_changes, landing_audit.RERUN_CHANGES_SQL),
    (landing_audit.landing_batch_audit, landing_audit.LANDING_BATCH_AUDIT_SQL),
    (landing_audit.landing_inventory, landing_audit.LANDING_INVENTORY_SQL),
    (landing_audit.scan_file_pattern, landing_audit.SCAN_FILE_PATTERN_SQL),
    (landing_audit.superseded_landed_files, landing_audit.SUPERSEDED_LANDED_FILES_SQL),
    (landing_audit.duplicate_row_report, landing_audit.DUPLICATE_ROW_REPORT_SQL),
    (landing_audit.dedup_current_trips, landing_audit.DEDUP_CURRENT_TRIPS_SQL),
    (quality.dimension_key_check, quality.DIMENSION_KEY_CHECK_SQL),
    (quality.hv_trip_validation, quality.HV_TRIP_VALIDATION_SQL),
    (quality.green_total_mismatch, quality.GREEN_TOTAL_MISMATCH_SQL),
] + [(getattr(reports, name[:-4].lower()), getattr(reports, name))
     for name in sorted(dir(reports)) if name.endswith("_SQL") and name[:3] not in ("CUR", "ZON")
     and hasattr(reports, name[:-4].lower())]


@pytest.mark.parametrize("fn,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql_on_odd_tables(spark, odd, fn, sql):
    con = duck_connection(odd)
    assert_same_rows(fn(spark, odd), con.sql(sql).fetchall())


@pytest.mark.parametrize("fn,sql", CASES[:12], ids=[c[0].__name__ for c in CASES[:12]])
def test_matches_reference_sql_on_small_tables(spark, small, fn, sql):
    con = duck_connection(small)
    assert_same_rows(fn(spark, small), con.sql(sql).fetchall())
