"""File scans: raw feeds, file dimensions, named stages and pattern-filtered
stage reads. All scans are lazy; column pruning and filter pushdown reach the
Parquet reader through Catalyst."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructField, StructType


def table_path(tables_dir: str, name: str) -> str:
    """Location of a named table in a folder holding one ``<name>.parquet`` per table."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one named table from a folder of Parquet tables."""
    return spark.read.parquet(table_path(tables_dir, name))


def scan_parquet(spark: SparkSession, path: str, schema: StructType | str | None = None) -> DataFrame:
    """Read a raw feed with the files' own schema, or a declared one."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)


def read_if_written(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """The Parquet rows at ``path``; no rows if nothing was ever written there."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def scan_csv_dimension(spark: SparkSession, path: str, schema: StructType | str | None = None,
                       date_format: str | None = None) -> DataFrame:
    """Read a header CSV dimension. Quoted values may hold commas, quotes and line breaks.

    Without a schema the types are inferred, which costs one more pass over the
    file. With a schema, each of its columns is taken from the file's column of
    that name, in whatever order and case; further columns are left out, a missing
    one is an error, and so is a value that doesn't convert.
    """
    reader = (spark.read.option("header", "true").option("multiLine", "true")
              .option("escape", '"'))
    if schema is None:
        if date_format:
            reader = reader.option("dateFormat", date_format)
        return reader.option("inferSchema", "true").csv(path)
    wanted = spark.createDataFrame([], schema).schema
    texts = reader.csv(path)
    place = {c.upper(): c for c in texts.columns}
    if missing := [f.name for f in wanted if f.name.upper() not in place]:
        raise ValueError(f"{path} lacks the columns {missing}")

    def typed(field: StructField) -> Column:
        value = F.col(f"`{place[field.name.upper()]}`")
        if date_format and isinstance(field.dataType, DateType):
            return F.to_date(value, date_format)
        return value.cast(field.dataType)

    return texts.select(*[typed(f).alias(f.name) for f in wanted])


def stage_view(spark: SparkSession, name: str, path: str, file_format: str = "parquet",
               file_pattern: str | None = None) -> str:
    """Name a location and file format as ``name``; copies no data.

    Files whose names start with ``_`` or ``.`` (markers, checksums) are skipped
    by the file listing; ``file_pattern`` is a glob on file names.
    """
    reader = spark.read.format(file_format)
    if file_pattern:
        reader = reader.option("pathGlobFilter", file_pattern)
    reader.load(path).createOrReplaceTempView(name)
    return name


def scan_file_pattern(spark: SparkSession, path: str, pattern: str = ".*parquet.*",
                      file_format: str = "parquet",
                      schema: StructType | str | None = None) -> DataFrame:
    """Read the files below ``path`` whose names match the regular expression.

    Hidden files (``.``/``_`` prefixes) never reach the scan. The filter on the
    file-name metadata column is applied per file at scan time.
    """
    reader = spark.read.format(file_format)
    if schema is not None:
        reader = reader.schema(schema)
    df = reader.load(path)
    data_cols = df.columns
    name = F.col("_metadata.file_name")
    return df.where(name.rlike(f"^(?:{pattern})$")).select(*[F.col(f"`{c}`") for c in data_cols])
