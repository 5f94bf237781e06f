"""Typed staging loads: fact files to a typed catalog table.

A load names a stage over the feed's own fact folder, reads only files whose
names contain ``parquet`` (hidden and marker files never reach the scan),
picks the load columns by name (an absent column is a typed NULL; an absent
key column fails the load), checks that every value converts to its
warehouse type, and only then replaces the table's rows, binding by column
name. A failing check raises before the table is touched.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starfold.functions.casts import WHOLE, failed_conversion, to_load_type
from starfold.operators.sinks import ensure_database, ensure_table, full_refresh, quote_table
from starfold.plans.facts import (FHVHV_FACT_SQL, GREEN_FACT_SQL, build_fact,
                                  feed_dimensions, write_fact)
from starfold.plans.feeds import FHVHV, GREEN
from starfold.session import scratch_path
from starfold.sources.files import read_table, stage_view
from starfold.spec import FeedSpec

STAGING_DATABASE = "starfold_staging"
STAGING_TABLES = {"green": "green_trip_staging", "fhvhv": "fhvhv_trip_staging"}
FILE_PATTERN = "*parquet*"


class LoadCheckError(RuntimeError):
    """A load was stopped before touching the table."""


def extract_staged_fields(staged: DataFrame, spec: FeedSpec) -> DataFrame:
    """The load columns, by name, converted to their warehouse types."""
    present = {c.upper(): c for c in staged.columns}
    missing_keys = [lc.name for lc in spec.load_columns
                    if lc.name.endswith("_KEY") and lc.name not in present]
    if missing_keys:
        raise LoadCheckError(f"{spec.name}: staged files lack key columns {missing_keys}")
    types = {f.name: f.dataType for f in staged.schema.fields}
    cols = []
    for lc in spec.load_columns:
        if lc.name in present:
            src = present[lc.name]
            cols.append(to_load_type(F.col(f"`{src}`"), lc.type, types[src]).alias(lc.name))
        else:
            cols.append(F.lit(None).cast(lc.type).alias(lc.name))
    return staged.select(*cols)


def conversion_failures(staged: DataFrame, spec: FeedSpec) -> DataFrame:
    """One row per load column: ``column_name``, ``failed_values``.

    Counts non-NULL values that cannot take the column's type, in one
    aggregation pass. Only whole-number columns can fail from the fact's own
    types; the others are reported as 0 without being scanned.
    """
    present = {c.upper(): c for c in staged.columns}
    types = {f.name: f.dataType for f in staged.schema.fields}
    checked = [lc for lc in spec.load_columns if lc.name in present and lc.type == WHOLE]
    sums = [F.sum(F.when(failed_conversion(F.col(f"`{present[lc.name]}`"), lc.type,
                                           types[present[lc.name]]), 1).otherwise(0))
            .cast("bigint").alias(lc.name) for lc in checked]
    spark = staged.sparkSession
    names = [lc.name for lc in spec.load_columns]
    if sums:
        counts = staged.agg(*sums)
    else:
        counts = spark.range(1).select()
    pairs = [F.struct(F.lit(n).alias("column_name"),
                      (F.coalesce(F.col(f"`{n}`"), F.lit(0)) if n in {c.name for c in checked}
                       else F.lit(0)).cast("bigint").alias("failed_values"))
             for n in names]
    return counts.select(F.inline(F.array(*pairs)))


def check_conversions(staged: DataFrame, spec: FeedSpec) -> None:
    """Raise :class:`LoadCheckError` if any value would fail its conversion."""
    bad = [(r.column_name, r.failed_values)
           for r in conversion_failures(staged, spec).collect() if r.failed_values]
    if bad:
        raise LoadCheckError(f"{spec.name}: values that cannot be loaded: {bad}")


def load_feed(spark: SparkSession, spec: FeedSpec, fact_path: str, table: str) -> str:
    """Fully refresh ``table`` from the fact files at ``fact_path``; returns the table."""
    stage = stage_view(spark, f"{spec.name}_stage", fact_path, "parquet", FILE_PATTERN)
    staged = spark.table(stage)
    typed = extract_staged_fields(staged, spec)
    check_conversions(staged, spec)
    ensure_table(spark, table, [(lc.name, lc.type) for lc in spec.load_columns])
    full_refresh(spark, typed, table)
    return table


def staging_table(spark: SparkSession, feed: str, database: str = STAGING_DATABASE) -> str:
    """The feed's staging table name, creating its database below the shared folder if needed."""
    ensure_database(spark, database, scratch_path(spark, "warehouse"))
    return f"{database}.{STAGING_TABLES[feed]}"


def _load_job(spark: SparkSession, tables_dir: str, spec: FeedSpec, table: str) -> DataFrame:
    zones = read_table(spark, tables_dir, "taxi_zones")
    calendar = read_table(spark, tables_dir, "calendar_days")
    raw = read_table(spark, tables_dir, table)
    fact_path = scratch_path(spark, f"{spec.name}_fact")
    write_fact(build_fact(raw, spec, feed_dimensions(spark, spec, zones, calendar)), fact_path)
    target = load_feed(spark, spec, fact_path, staging_table(spark, spec.name))
    return spark.table(quote_table(target))


def green_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Green fact files loaded into the typed green staging table."""
    return _load_job(spark, tables_dir, GREEN, "green_trips")


def fhvhv_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """High-volume fact files loaded into the typed fhvhv staging table."""
    return _load_job(spark, tables_dir, FHVHV, "hv_trips")


def load_cast_precheck(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per feed and load column, the fact values that cannot take the load type."""
    zones = read_table(spark, tables_dir, "taxi_zones")
    calendar = read_table(spark, tables_dir, "calendar_days")
    out = None
    for spec, table in ((GREEN, "green_trips"), (FHVHV, "hv_trips")):
        fact = build_fact(read_table(spark, tables_dir, table), spec,
                          feed_dimensions(spark, spec, zones, calendar))
        part = conversion_failures(fact, spec).select(F.lit(spec.name).alias("feed"), "*")
        out = part if out is None else out.unionByName(part)
    return out


# ---- reference SQL (DuckDB) -------------------------------------------------------

def _load_sql(spec: FeedSpec, fact_sql: str) -> str:
    cols = ",\n       ".join(f"CAST({lc.name} AS {lc.type.upper().replace('TIMESTAMP_NTZ', 'TIMESTAMP')})"
                             f" AS {lc.name}" for lc in spec.load_columns)
    return f"SELECT {cols}\nFROM ({fact_sql})"


def _precheck_sql(spec: FeedSpec, fact_sql: str) -> str:
    parts = []
    for lc in spec.load_columns:
        if lc.type == WHOLE:
            cond = f"{lc.name} IS NOT NULL AND TRY_CAST({lc.name} AS DECIMAL(38,0)) IS NULL"
            parts.append(f"SELECT '{spec.name}', '{lc.name}', count(*) FILTER (WHERE {cond}) FROM f")
        else:
            parts.append(f"SELECT '{spec.name}', '{lc.name}', 0")
    return f"WITH f AS ({fact_sql})\n" + "\nUNION ALL ".join(parts)


GREEN_LOAD_SQL = _load_sql(GREEN, GREEN_FACT_SQL)
FHVHV_LOAD_SQL = _load_sql(FHVHV, FHVHV_FACT_SQL)
LOAD_CAST_PRECHECK_SQL = ("SELECT * FROM (" + _precheck_sql(GREEN, GREEN_FACT_SQL) + ")\nUNION ALL\n"
                          "SELECT * FROM (" + _precheck_sql(FHVHV, FHVHV_FACT_SQL) + ")")
