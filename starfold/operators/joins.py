"""Join helpers."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def join_null_safe(left: DataFrame, right: DataFrame, on, how: str = "inner") -> DataFrame:
    """Equi-join on columns ``on`` where NULL matches NULL (a group key of its own).

    The right side's copies of the key columns are dropped, as with ``join(on=[...])``.
    """
    on = list(on)
    r = right.select(*[F.col(f"`{c}`").alias(f"__r_{c}") if c in on else F.col(f"`{c}`")
                       for c in right.columns])
    cond = reduce(lambda a, b: a & b,
                  [F.col(f"`{c}`").eqNullSafe(F.col(f"`__r_{c}`")) for c in on])
    out = left.join(r, cond, how)
    if how in ("left_semi", "semi", "leftsemi", "left_anti", "anti", "leftanti"):
        return out
    return out.drop(*[f"__r_{c}" for c in on])
