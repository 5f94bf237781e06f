"""Literal code dimensions as small local relations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import IntegerType, StringType, StructField, StructType

from starfold.spec import CodeDimension

_TYPES = {"int": IntegerType(), "string": StringType()}


def code_dimension(spark: SparkSession, dim: CodeDimension) -> DataFrame:
    """The dimension's (key, id, label) rows with declared, nullable types."""
    schema = StructType([
        StructField(dim.key_column, IntegerType(), True),
        StructField(dim.id_column, _TYPES[dim.id_type], True),
        StructField(dim.label_column, StringType(), True),
    ])
    return spark.createDataFrame(list(dim.members), schema)


def code_dimensions(spark: SparkSession, dims) -> dict[str, DataFrame]:
    """All code dimensions of a feed, by dimension name."""
    return {dim.name: code_dimension(spark, dim) for dim in dims}
