"""Broadcasts behind a size check.

A side is only broadcast after its row count is checked against a bound;
beyond the bound it is left to the planner, which shuffles both sides (and
adaptive execution can still split skewed partitions).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest dimension or key list that is shipped whole to every executor.
MAX_BROADCAST_ROWS = 200_000


def sized_broadcast(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """``broadcast(df)`` when ``df`` has at most ``max_rows`` rows, else ``df``."""
    rows = df.limit(max_rows + 1).count()
    return F.broadcast(df) if rows <= max_rows else df


def small_local_copy(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame | None:
    """Compute ``df`` once and return it as a broadcast local relation.

    Returns None when it has more than ``max_rows`` rows, so the caller takes a
    shuffle-based plan instead. Used for small derived key lists (such as the
    latest landing run of each load date) so they are not recomputed inside
    the broadcast.
    """
    rows = df.limit(max_rows + 1).collect()
    if len(rows) > max_rows:
        return None
    spark = df.sparkSession
    return F.broadcast(spark.createDataFrame(rows, df.schema))
