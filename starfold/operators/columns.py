"""Column-name normalisation and fact projection."""

from __future__ import annotations

from collections import defaultdict

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def upper_ascii(name: str) -> str:
    """Upper-case ASCII letters only; every other character is kept as is."""
    return "".join(chr(ord(c) - 32) if "a" <= c <= "z" else c for c in name)


def colliding_names(names) -> dict[str, list[str]]:
    """Names that map to the same upper-case name, grouped by that name."""
    groups: dict[str, list[str]] = defaultdict(list)
    for name in names:
        groups[upper_ascii(name)].append(name)
    return {k: v for k, v in groups.items() if len(v) > 1}


def normalize_columns(df: DataFrame) -> DataFrame:
    """Upper-case every column name in one projection; values and order unchanged.

    Fails, naming them, when two columns would get the same name.
    """
    clashes = colliding_names(df.columns)
    if clashes:
        detail = "; ".join(f"{k}: {', '.join(v)}" for k, v in sorted(clashes.items()))
        raise ValueError(f"column names collide after upper-casing: {detail}")
    return df.toDF(*[upper_ascii(c) for c in df.columns])


def project_fact(df: DataFrame, columns) -> DataFrame:
    """Select the fact columns in output order (keys, then carried columns)."""
    return df.select(*[F.col(f"`{c}`") for c in columns])
