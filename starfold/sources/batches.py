"""Landed batches whose columns changed over time, read as one table."""

from __future__ import annotations

from collections import defaultdict
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from starfold.operators.columns import normalize_columns, upper_ascii
from starfold.session import scratch_path


def batch_folders(spark: SparkSession, landing: str) -> list[str]:
    """The folders below ``landing`` that hold Parquet files: one per batch, a short list."""
    files = (spark.read.format("binaryFile").option("pathGlobFilter", "*.parquet")
             .option("recursiveFileLookup", "true").load(landing))
    folder = F.regexp_extract("path", "^(.*)/[^/]*$", 1).alias("folder")
    return sorted(row.folder for row in files.select(folder).distinct().collect())


def read_batches(spark: SparkSession, landing: str, schema: StructType | str) -> DataFrame:
    """All rows of all batches below ``landing`` under ``schema``, names in upper case.

    Columns are found by name, whatever their order and case. One that a batch lacks is
    NULL there, one that ``schema`` lacks is left out, and others are cast; a value that
    its type can't take fails the read. The files of one batch have the same columns.
    Batches with equal columns share one scan.
    """
    wanted = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    folders = batch_folders(spark, landing)
    with ThreadPoolExecutor(8) as pool:
        schemas = list(pool.map(lambda folder: spark.read.parquet(folder).schema, folders))
    alike = defaultdict(list)
    for folder, found in zip(folders, schemas):
        alike[found.json()].append((folder, found))

    def conformed(batches: list[tuple[str, StructType]]) -> DataFrame:
        rows = normalize_columns(spark.read.schema(batches[0][1]).parquet(*[f for f, _ in batches]))
        return rows.select(*[
            (F.col(f"`{name}`") if name in rows.columns else F.lit(None)).cast(field.dataType).alias(name)
            for field in wanted for name in [upper_ascii(field.name)]])

    none = normalize_columns(spark.createDataFrame([], wanted))
    return reduce(DataFrame.unionByName, map(conformed, alike.values())) if alike else none


def conform_landed_batches(spark: SparkSession, landing: str, schema: StructType | str) -> DataFrame:
    """Writes the batches below ``landing`` as one raw table in a new folder and reads it."""
    target = scratch_path(spark, "conformed")
    read_batches(spark, landing, schema).write.parquet(target)
    return spark.read.parquet(target)
