"""Dimension lookups: fact values swapped for surrogate keys by equi-joins.

Every lookup is a single-key equi-join from the fact to one role of a
dimension. Dimensions are small and broadcast (after a size check), so a star
join of any number of lookups runs in one pipelined stage with no shuffle of
the fact. NULL never matches, and an id listed twice in a dimension yields
one fact row per match, as an inner or left join does.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starfold.spec import Lookup


@dataclass(frozen=True)
class DimensionTable:
    """A dimension DataFrame with the names of its natural id and surrogate key."""

    df: DataFrame
    id_column: str
    key_column: str


def lookup_value(lookup: Lookup) -> Column:
    """The fact-side value a lookup compares: a column, or its calendar day."""
    value = F.col(f"`{lookup.source}`")
    return F.to_date(value) if lookup.by_day else value


def alias_dimension_role(dim: DimensionTable, role: str) -> DataFrame:
    """The dimension as one role: its id and key under names unique to the role."""
    return dim.df.select(
        F.col(f"`{dim.id_column}`").alias(f"{role}__id"),
        F.col(f"`{dim.key_column}`").alias(role),
    )


def lookup(fact: DataFrame, dim: DimensionTable, spec: Lookup) -> DataFrame:
    """Add ``spec.output``; required lookups drop misses, optional ones keep NULL."""
    role = alias_dimension_role(dim, spec.output)
    how = "inner" if spec.required else "left"
    joined = fact.join(role, lookup_value(spec) == role[f"{spec.output}__id"], how)
    return joined.drop(f"{spec.output}__id")


def star_join(fact: DataFrame, dims: dict[str, DimensionTable], lookups) -> DataFrame:
    """Apply the lookups in order, one join each."""
    for spec in lookups:
        fact = lookup(fact, dims[spec.dimension], spec)
    return fact


def match_counts(dim: DimensionTable, role: str) -> DataFrame:
    """Rows per natural id of a dimension, for one role (NULL ids never match)."""
    return (dim.df.where(F.col(f"`{dim.id_column}`").isNotNull())
            .groupBy(F.col(f"`{dim.id_column}`").alias(f"{role}__id"))
            .agg(F.count(F.lit(1)).alias(f"{role}__n")))


def with_match_counts(fact: DataFrame, dims: dict[str, DimensionTable], lookups) -> DataFrame:
    """Add ``<output>__n``, the number of dimension rows each lookup matches.

    The fact keeps every row: each count table holds one row per id, so the
    left joins never fan out. A NULL count means no match. Counts carry no
    broadcast hint: the planner broadcasts those below its size threshold.
    """
    for spec in lookups:
        counts = match_counts(dims[spec.dimension], spec.output)
        fact = fact.join(counts, lookup_value(spec) == counts[f"{spec.output}__id"], "left")
        fact = fact.drop(f"{spec.output}__id")
    return fact


def failed_lookups(lookups) -> Column:
    """Names of the lookups that found no match, in lookup order (after with_match_counts)."""
    flags = [F.when(F.col(f"`{spec.output}__n`").isNull(), F.lit(spec.output)) for spec in lookups]
    return F.filter(F.array(*flags), lambda x: x.isNotNull())
