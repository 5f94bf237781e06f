"""Consecutive numbers for the rows of a table of any size.

A single window over the whole table would sort it in one task. Here the rows are
range-partitioned and sorted, each partition counts its own, and the number of
rows in earlier partitions is added to each.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starfold.session import scratch_path

# A generated id holds the partition number above this many bits of row number.
_ROW_BITS = 33


def number_rows(df: DataFrame, *order: Column | str, out_col: str = "row_number",
                first: int = 1) -> DataFrame:
    """``df`` with a whole number per row, from ``first`` on without gaps, in the given order.

    The sorted rows are stored below the shared folder, so numbers stay the same
    however often the result is read. Rows that are equal in ``order`` are numbered
    in no particular order. One row per partition reaches the driver.
    """
    folder = scratch_path(df.sparkSession, "numbered")
    place = F.col("__place")
    (df.orderBy(*order).withColumn("__place", F.monotonically_increasing_id())
     .write.parquet(folder))
    rows = df.sparkSession.read.parquet(folder)
    partition = F.shiftright(place, _ROW_BITS)
    starts, total = [], first
    for number, count in (rows.groupBy(partition.alias("p")).count().orderBy("p").collect()):
        starts.append((number, total))
        total += count
    offsets = df.sparkSession.createDataFrame(starts, "__partition long, __start long")
    within = place.bitwiseAND(F.lit((1 << _ROW_BITS) - 1))
    return (rows.withColumn("__partition", partition)
            .join(F.broadcast(offsets), "__partition")
            .select(*[F.col(f"`{c}`") for c in df.columns if c != out_col],
                    (F.col("__start") + within).alias(out_col)))
