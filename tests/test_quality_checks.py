"""Quality checks without reference SQL, against brute-force DuckDB counts."""

from __future__ import annotations

from compare import duck_connection
from starfold.plans import landing_audit, quality


def test_column_profile_is_exact(spark, odd):
    con = duck_connection(odd)
    rows = quality.column_profile(spark, odd).collect()
    assert len(rows) == sum(len(con.sql(f"DESCRIBE {t}").fetchall()) for t in quality.PROFILED_TABLES)
    for r in rows:
        want = con.sql(f'SELECT count(*), count(*) - count("{r.column_name}"), '
                       f'count(DISTINCT "{r.column_name}") FROM {r.table_name}').fetchall()[0]
        assert (r.rows, r.null_count, r.distinct_count) == want, r


def test_normalize_feed_columns(spark, odd):
    rows = quality.normalize_feed_columns(spark, odd).collect()
    hv = [r for r in rows if r.table_name == "hv_trips"]
    assert [r.position for r in hv] == list(range(1, len(hv) + 1))
    assert {r.name for r in hv if r.raw_name == "PULocationID"} == {"PULOCATIONID"}
    assert not any(r.collides for r in rows)


def test_lookup_miss_report(spark, odd):
    con = duck_connection(odd)
    got = {(r.feed, r.lookup): (r.null_rows, r.unmatched_rows, r.multi_rows)
           for r in quality.lookup_miss_report(spark, odd).collect()}
    assert len(got) == 15
    assert got[("green", "VENDOR_KEY")] == con.sql(
        "SELECT count(*) FILTER (WHERE VendorID IS NULL), "
        "count(*) FILTER (WHERE VendorID NOT IN (1, 2)), 0 FROM green_trips").fetchall()[0]
    assert got[("fhvhv", "PICK_UP_LOCATION_KEY")] == con.sql(
        "WITH z AS (SELECT LocationID, count(*) AS n FROM taxi_zones GROUP BY 1) "
        "SELECT count(*) FILTER (WHERE PULocationID IS NULL), count(*) FILTER (WHERE z.n IS NULL "
        "AND PULocationID IS NOT NULL), count(*) FILTER (WHERE z.n >= 2) "
        "FROM hv_trips h LEFT JOIN z ON h.PULocationID = z.LocationID").fetchall()[0]
    assert got[("fhvhv", "ON_SCENE_DATE_KEY")] == con.sql(
        "SELECT count(*) FILTER (WHERE on_scene_datetime IS NULL), count(*) FILTER (WHERE "
        "on_scene_datetime IS NOT NULL AND CAST(on_scene_datetime AS DATE) NOT IN "
        "(SELECT full_date FROM calendar_days)), 0 FROM hv_trips").fetchall()[0]


def test_schema_drift_reports_exactly_the_changed_column(spark):
    import datetime as dt

    first, second = dt.date(2023, 1, 5), dt.date(2023, 1, 6)
    rows = [(1, "green", first, 1, "VendorID", "bigint"), (1, "green", first, 1, "extra", "double"),
            (2, "green", second, 1, "old_run", "string"), (3, "green", second, 2, "EXTRA", "double"),
            (3, "green", second, 2, "vendorid", "double")]
    df = spark.createDataFrame(rows, "file_id long, feed string, load_date date, run int, "
                                     "column_name string, column_type string")
    assert [tuple(r) for r in landing_audit.schema_changes(df).collect()] == [
        ("green", second, "VENDORID", first, ["bigint"], ["double"])]
