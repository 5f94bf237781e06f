"""Warehouse-type conversions for the typed loads.

Whole numbers load as ``decimal(38,0)``: halves round away from zero (2.5 to
3, -2.5 to -3), and NaN, infinities and values of 39 or more digits have no
such value. Money and distances stay ``double``; timestamps are zone-less.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StringType, TimestampNTZType, TimestampType

WHOLE = "decimal(38,0)"


def cast_whole_number(value: Column) -> Column:
    """To decimal(38,0), rounding halves away from zero."""
    return value.cast(WHOLE)


def cast_double(value: Column) -> Column:
    return value.cast("double")


def cast_string(value: Column) -> Column:
    """To text; an integer becomes its decimal digits."""
    return value.cast("string")


def cast_timestamp_ntz(value: Column, source_type: DataType | None = None) -> Column:
    """To a zone-less timestamp with the same wall-clock value.

    Text is parsed; timestamps are converted directly (no detour through text,
    which would depend on the session's formatting).
    """
    if isinstance(source_type, StringType):
        return F.to_timestamp_ntz(value)
    if isinstance(source_type, (TimestampType, TimestampNTZType)) or source_type is None:
        return value.cast("timestamp_ntz")
    return value.cast("timestamp_ntz")


def to_load_type(value: Column, load_type: str, source_type: DataType | None = None) -> Column:
    """Convert a value to one of the load types."""
    if load_type == WHOLE:
        return cast_whole_number(value)
    if load_type == "double":
        return cast_double(value)
    if load_type == "string":
        return cast_string(value)
    if load_type == "timestamp_ntz":
        return cast_timestamp_ntz(value, source_type)
    return value.cast(load_type)


def try_to_load_type(value: Column, load_type: str, source_type: DataType | None = None) -> Column:
    """Like :func:`to_load_type`, but NULL where the conversion fails."""
    if load_type == "timestamp_ntz" and isinstance(source_type, StringType):
        return F.try_to_timestamp(value).cast("timestamp_ntz")
    return value.try_cast(load_type)


def failed_conversion(value: Column, load_type: str, source_type: DataType | None = None) -> Column:
    """True for a non-NULL value that cannot take the load type."""
    return value.isNotNull() & try_to_load_type(value, load_type, source_type).isNull()
