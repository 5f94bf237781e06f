"""Data-quality checks: profiles, lookup coverage, dimension keys, trip rules.

These run before a fact build to expose what the build would silently do:
rows lost to unresolved lookups, rows multiplied by repeated dimension ids,
values that break basic trip rules, and columns whose names collide.
Each check is one or two aggregation passes; per-column results are unpivoted
from a single aggregated row rather than computed column by column.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (BooleanType, DoubleType, FloatType, IntegerType, StringType,
                               StructField, StructType)

from starfold.functions.trips import (calendar_day, col, count_if, days_between, known_licence,
                                      seconds_between)
from starfold.operators.columns import colliding_names, normalize_columns, upper_ascii
from starfold.operators.lookups import lookup_value, with_match_counts
from starfold.plans.facts import feed_dimensions
from starfold.plans.feeds import FHVHV, GREEN
from starfold.sources.files import read_table

PROFILED_TABLES = ("green_trips", "hv_trips", "taxi_zones", "calendar_days", "landed_files")


def unpivot_row(agg_row: DataFrame, names, fields) -> DataFrame:
    """Turn one aggregated row with columns ``<field>__<name>`` into one row per name."""
    structs = [F.struct(F.lit(n).alias("column_name"),
                        *[F.col(f"`{f}__{n}`").alias(f) for f in fields]) for n in names]
    return agg_row.select(F.inline(F.array(*structs)))


def value_text(c, data_type):
    """A column's value as text such that equal values give equal text: floating
    values have -0.0 folded into 0.0 (NaN is one text), timestamps keep microseconds."""
    if isinstance(data_type, (DoubleType, FloatType)):
        c = F.when(c == 0, F.lit(0.0).cast(data_type)).otherwise(c)
    return c.cast("string")


def profile_columns(df: DataFrame) -> DataFrame:
    """Per column: ``rows``, ``null_count``, ``distinct_count`` (exact, non-NULL values).

    Rows are unpivoted to (column, value) pairs and counted per pair - partial
    aggregation removes repeats within each task before the shuffle - then
    counted per column. One aggregation serves every column, unlike one
    distinct aggregate per column, which multiplies the rows once per column
    before any reduction.
    """
    pairs = F.explode(F.array(*[
        F.struct(F.lit(f.name).alias("column_name"), value_text(col(f.name), f.dataType).alias("v"))
        for f in df.schema.fields])).alias("p")
    per_value = df.select(pairs).select("p.column_name", "p.v").groupBy("column_name", "v").agg(
        F.count(F.lit(1)).alias("n"))
    out = per_value.groupBy("column_name").agg(
        F.sum("n").cast("bigint").alias("rows"),
        F.sum(F.when(F.col("v").isNull(), F.col("n")).otherwise(0)).cast("bigint").alias("null_count"),
        F.count("v").cast("bigint").alias("distinct_count"))
    return out


def column_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row count, NULLs and exact distinct values of every column of the source tables."""
    out = None
    for t in PROFILED_TABLES:
        part = profile_columns(read_table(spark, tables_dir, t)).select(
            F.lit(t).alias("table_name"), "column_name", "rows", "null_count", "distinct_count")
        out = part if out is None else out.unionByName(part)
    return out


def normalize_feed_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How each raw feed column is renamed, and whether two names collide."""
    rows = []
    for t in ("green_trips", "hv_trips"):
        names = read_table(spark, tables_dir, t).columns
        clashes = {n for group in colliding_names(names).values() for n in group}
        rows += [(t, i + 1, n, upper_ascii(n), n in clashes) for i, n in enumerate(names)]
    schema = StructType([StructField("table_name", StringType()), StructField("position", IntegerType()),
                         StructField("raw_name", StringType()), StructField("name", StringType()),
                         StructField("collides", BooleanType())])
    return spark.createDataFrame(rows, schema)


def lookup_coverage(raw: DataFrame, spec, dims) -> DataFrame:
    """Per lookup: rows with a NULL value, with no match, and with several matches."""
    checked = with_match_counts(normalize_columns(raw), dims, spec.lookups)
    aggs = []
    for lk in spec.lookups:
        value, n = lookup_value(lk), F.col(f"`{lk.output}__n`")
        aggs += [count_if(value.isNull()).alias(f"null_rows__{lk.output}"),
                 count_if(value.isNotNull() & n.isNull()).alias(f"unmatched_rows__{lk.output}"),
                 count_if(n >= 2).alias(f"multi_rows__{lk.output}")]
    return unpivot_row(checked.agg(*aggs), [lk.output for lk in spec.lookups],
                       ["null_rows", "unmatched_rows", "multi_rows"]).withColumnRenamed(
        "column_name", "lookup")


def lookup_miss_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows each fact lookup would drop or multiply, per feed and lookup."""
    zones = read_table(spark, tables_dir, "taxi_zones")
    calendar = read_table(spark, tables_dir, "calendar_days")
    out = None
    for spec, table in ((GREEN, "green_trips"), (FHVHV, "hv_trips")):
        dims = feed_dimensions(spark, spec, zones, calendar)
        part = lookup_coverage(read_table(spark, tables_dir, table), spec, dims).select(
            F.lit(spec.name).alias("feed"), "lookup", "null_rows", "unmatched_rows", "multi_rows")
        out = part if out is None else out.unionByName(part)
    return out


def repeated_ids(dim: DataFrame, id_col, key_col: str, name: str) -> DataFrame:
    """Natural ids listed in two or more rows, with their sorted surrogate keys."""
    grouped = dim.where(id_col.isNotNull()).groupBy(id_col.alias("natural_id")).agg(
        F.count(F.lit(1)).alias("occurrences"),
        F.sort_array(F.collect_list(F.col(key_col).cast("int"))).alias("keys"))
    return grouped.where(F.col("occurrences") >= 2).select(
        F.lit(name).alias("dimension"), "natural_id", "occurrences", "keys")


def dimension_key_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Zone and calendar natural ids that occur more than once."""
    zones = read_table(spark, tables_dir, "taxi_zones")
    cal = read_table(spark, tables_dir, "calendar_days")
    z = repeated_ids(zones, F.col("LocationID").cast("string"), "taxi_zone_key", "taxi_zones")
    c = repeated_ids(cal, F.date_format("full_date", "yyyy-MM-dd"), "date_key", "calendar_days")
    return z.unionByName(c)


HV_RULES = ("dropoff_before_pickup", "pickup_before_request", "on_scene_after_pickup",
            "negative_trip_time", "trip_time_mismatch", "negative_fare", "pickup_outside_span",
            "late_landing", "unknown_licence")


def hv_trip_validation(spark: SparkSession, tables_dir: str, span_start: str = "2023-01-01",
                       span_end: str = "2023-03-31") -> DataFrame:
    """Rows breaking each basic consistency rule (a NULL comparison never breaks one)."""
    hv = read_table(spark, tables_dir, "hv_trips")
    pickup_day = calendar_day(col("pickup_datetime"))
    rules = {
        "dropoff_before_pickup": col("dropoff_datetime") < col("pickup_datetime"),
        "pickup_before_request": col("pickup_datetime") < col("request_datetime"),
        "on_scene_after_pickup": col("on_scene_datetime") > col("pickup_datetime"),
        "negative_trip_time": col("trip_time") < 0,
        "trip_time_mismatch": F.abs(col("trip_time") - seconds_between(
            col("pickup_datetime"), col("dropoff_datetime"))) > 60,
        "negative_fare": col("base_passenger_fare") < 0,
        "pickup_outside_span": (pickup_day < F.lit(span_start).cast("date"))
        | (pickup_day > F.lit(span_end).cast("date")),
        "late_landing": days_between(col("load_date"), pickup_day) > 1,
        "unknown_licence": col("hvfhs_license_num").isNull()
        | ~known_licence(col("hvfhs_license_num")),
    }
    row = hv.agg(*[count_if(rules[r]).alias(f"violating_rows__{r}") for r in HV_RULES])
    return unpivot_row(row, HV_RULES, ["violating_rows"]).withColumnRenamed("column_name", "rule")


GREEN_COMPONENTS = ("fare_amount", "extra", "mta_tax", "tip_amount", "tolls_amount",
                    "improvement_surcharge", "ehail_fee", "congestion_surcharge")


def green_total_mismatch(spark: SparkSession, tables_dir: str, tolerance: float = 0.005) -> DataFrame:
    """Green trips whose total differs from the sum of its parts (NULL parts count 0)."""
    g = read_table(spark, tables_dir, "green_trips")
    parts = [F.coalesce(col(c), F.lit(0.0)) for c in GREEN_COMPONENTS]
    total = parts[0]
    for p in parts[1:]:
        total = total + p
    out = g.select("lpep_pickup_datetime", "PULocationID", "DOLocationID", "total_amount",
                   total.alias("component_sum"))
    out = out.withColumn("difference", F.col("total_amount") - F.col("component_sum"))
    return out.where(F.col("total_amount").isNull() | (F.abs(F.col("difference")) > tolerance))


# ---- reference SQL (DuckDB) -------------------------------------------------------

DIMENSION_KEY_CHECK_SQL = """
SELECT 'taxi_zones', CAST(LocationID AS VARCHAR), count(*), list_sort(list(taxi_zone_key))
FROM taxi_zones WHERE LocationID IS NOT NULL GROUP BY LocationID HAVING count(*) >= 2
UNION ALL
SELECT 'calendar_days', strftime(full_date, '%Y-%m-%d'), count(*), list_sort(list(date_key))
FROM calendar_days WHERE full_date IS NOT NULL GROUP BY full_date HAVING count(*) >= 2"""

HV_TRIP_VALIDATION_SQL = """
SELECT * FROM (SELECT
  count(*) FILTER (WHERE dropoff_datetime < pickup_datetime) AS dropoff_before_pickup,
  count(*) FILTER (WHERE pickup_datetime < request_datetime) AS pickup_before_request,
  count(*) FILTER (WHERE on_scene_datetime > pickup_datetime) AS on_scene_after_pickup,
  count(*) FILTER (WHERE trip_time < 0) AS negative_trip_time,
  count(*) FILTER (WHERE abs(trip_time - date_diff('microsecond', pickup_datetime,
                                                   dropoff_datetime) / 1e6) > 60)
    AS trip_time_mismatch,
  count(*) FILTER (WHERE base_passenger_fare < 0) AS negative_fare,
  count(*) FILTER (WHERE CAST(pickup_datetime AS DATE) < DATE '2023-01-01'
                      OR CAST(pickup_datetime AS DATE) > DATE '2023-03-31') AS pickup_outside_span,
  count(*) FILTER (WHERE load_date - CAST(pickup_datetime AS DATE) > 1) AS late_landing,
  count(*) FILTER (WHERE hvfhs_license_num IS NULL OR hvfhs_license_num NOT IN
                   ('HV0002', 'HV0003', 'HV0004', 'HV0005')) AS unknown_licence
FROM hv_trips) UNPIVOT (violating_rows FOR rule IN (COLUMNS(*)))"""

GREEN_TOTAL_MISMATCH_SQL = """
SELECT lpep_pickup_datetime, PULocationID, DOLocationID, total_amount, s, total_amount - s
FROM (SELECT *, coalesce(fare_amount, 0) + coalesce(extra, 0) + coalesce(mta_tax, 0)
               + coalesce(tip_amount, 0) + coalesce(tolls_amount, 0)
               + coalesce(improvement_surcharge, 0) + coalesce(ehail_fee, 0)
               + coalesce(congestion_surcharge, 0) AS s FROM green_trips)
WHERE total_amount IS NULL OR abs(total_amount - s) > 0.005"""
