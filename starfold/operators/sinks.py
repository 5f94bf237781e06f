"""Sinks: Parquet overwrite, dated landing, and the typed catalog loads."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starfold.sources.landing import BATCH, current_rows


def quote_ident(name: str) -> str:
    """Back-quote one identifier part for Spark SQL."""
    return "`" + name.replace("`", "``") + "`"


def quote_table(name: str) -> str:
    """Back-quote a possibly qualified table name (``db.table``)."""
    return ".".join(quote_ident(p) for p in name.split("."))


def repartition_output(df: DataFrame, files: int | None) -> DataFrame:
    """Spread rows round-robin over ``files`` partitions (one file each); None keeps the plan."""
    return df if not files else df.repartition(files)


def sink_parquet_overwrite(df: DataFrame, path: str, files: int | None = None) -> str:
    """Replace the whole output folder with the rows of ``df``."""
    repartition_output(df, files).write.mode("overwrite").parquet(path)
    return path


def cluster_by_batch(df: DataFrame, partitions: int | None = None,
                     batch_col: str = BATCH) -> DataFrame:
    """Range-partition rows by (batch, row hash) so every output file holds one
    slice of one date and a large date is split over many tasks.

    Without ``partitions`` the count is left to adaptive execution, which sizes
    the partitions to the data.
    """
    row_hash = F.xxhash64(*[F.col(f"`{c}`") for c in df.columns])
    if partitions:
        return df.repartitionByRange(partitions, F.col(batch_col), row_hash)
    return df.repartitionByRange(F.col(batch_col), row_hash)


def land_raw_batch(df: DataFrame, landing_path: str, batch_col: str = BATCH,
                   partitions: int | None = None, cluster: bool = False) -> str:
    """Land raw rows under their load date; returns the landed location.

    Only the load dates present in ``df`` are replaced (dynamic partition
    overwrite); other dates stay as they are. When ``df`` holds several runs of
    a date, only the latest is kept, as if the runs had landed one after
    another. ``cluster`` (or a ``partitions`` count) clusters rows by date
    first, which keeps the file count proportional to the data when one write
    carries many dates.
    """
    rows = current_rows(df, batch_col)
    if cluster or partitions:
        rows = cluster_by_batch(rows, partitions, batch_col)
    (rows.write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic")
     .partitionBy(batch_col)
     .parquet(landing_path))
    return landing_path


def read_landing(spark: SparkSession, landing_path: str, schema, columns=None) -> DataFrame:
    """Read a landing folder back with its declared schema and column order."""
    df = spark.read.schema(schema).parquet(landing_path)
    return df.select(*[F.col(f"`{c}`") for c in (columns or schema.fieldNames())])


def ensure_database(spark: SparkSession, database: str, location: str | None = None) -> None:
    """Create ``database`` if this catalog lacks it, optionally at a location."""
    if spark.catalog.databaseExists(database):
        return
    where = f" LOCATION '{location}'" if location else ""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {quote_ident(database)}{where}")


def ensure_table(spark: SparkSession, table: str, columns) -> None:
    """Create a managed Parquet table with the given (name, type) columns if absent."""
    if spark.catalog.tableExists(table):
        return
    cols = ", ".join(f"{quote_ident(n)} {t}" for n, t in columns)
    spark.sql(f"CREATE TABLE IF NOT EXISTS {quote_table(table)} ({cols}) USING parquet")


def truncate_table(spark: SparkSession, table: str) -> None:
    """Remove every row and keep the schema (managed tables)."""
    spark.sql(f"TRUNCATE TABLE {quote_table(table)}")


def _temp_view(df: DataFrame) -> str:
    name = f"starfold_stage_{uuid.uuid4().hex[:12]}"
    df.createOrReplaceTempView(name)
    return name


def load_by_name(spark: SparkSession, df: DataFrame, table: str) -> None:
    """Append rows, binding each column to the table column of the same name."""
    view = _temp_view(df)
    try:
        spark.sql(f"INSERT INTO {quote_table(table)} BY NAME SELECT * FROM {quote_ident(view)}")
    finally:
        spark.catalog.dropTempView(view)


def full_refresh(spark: SparkSession, df: DataFrame, table: str) -> None:
    """Replace the table's rows with ``df``, binding by name.

    The rows are written completely to a new table first, which then takes the
    old one's name. If a conversion or a write fails, the old rows are untouched.
    """
    run = uuid.uuid4().hex[:12]
    incoming, replaced = f"{table}_in_{run}", f"{table}_out_{run}"
    spark.sql(f"CREATE TABLE {quote_table(incoming)} LIKE {quote_table(table)}")
    try:
        load_by_name(spark, df, incoming)
    except Exception:
        spark.sql(f"DROP TABLE {quote_table(incoming)}")
        raise
    _rename(spark, table, replaced)
    try:
        _rename(spark, incoming, table)
    except Exception:
        _rename(spark, replaced, table)
        raise
    truncate_table(spark, replaced)
    spark.sql(f"DROP TABLE {quote_table(replaced)}")


def _rename(spark: SparkSession, table: str, new_name: str) -> None:
    spark.sql(f"ALTER TABLE {quote_table(table)} RENAME TO {quote_table(new_name)}")
