"""Feed descriptions as data.

A feed is described once: which dimension lookups turn its codes, zones and
days into surrogate keys, which raw columns it carries into the fact, in which
order the fact is written, and which warehouse type each column takes when the
typed staging table is loaded. Every operator works from these descriptions,
so a new feed needs a new spec, not new code.
"""

from __future__ import annotations

from dataclasses import dataclass, field


@dataclass(frozen=True)
class CodeDimension:
    """A small fixed dimension of (surrogate key, natural id, label) rows."""

    name: str
    key_column: str
    id_column: str
    label_column: str
    id_type: str  # Spark SQL type name of the natural id, e.g. "int" or "string"
    members: tuple[tuple[int, object, str], ...]


@dataclass(frozen=True)
class FileDimension:
    """A dimension read from files: its natural id and surrogate key columns."""

    name: str
    id_column: str
    key_column: str


@dataclass(frozen=True)
class Lookup:
    """One dimension role: fact column -> dimension natural id -> output key.

    ``by_day`` compares the calendar day of a timestamp with a date id.
    ``required`` lookups drop fact rows that find no match (inner join);
    optional ones keep them with a NULL key (left join).
    """

    output: str
    source: str
    dimension: str
    by_day: bool = False
    required: bool = True


@dataclass(frozen=True)
class LoadColumn:
    """A staging-table column and the warehouse type it is loaded as."""

    name: str
    type: str  # "decimal(38,0)", "double", "string" or "timestamp_ntz"


@dataclass(frozen=True)
class FeedSpec:
    """Everything needed to build and load one feed's fact."""

    name: str
    raw_schema: str  # columns of the landed files, as a DDL string
    lookups: tuple[Lookup, ...]
    carried: tuple[str, ...]
    fact_order: tuple[str, ...]
    load_columns: tuple[LoadColumn, ...]
    pickup_column: str
    output_files: int | None = None
    code_dimensions: tuple[CodeDimension, ...] = field(default_factory=tuple)

    @property
    def key_columns(self) -> tuple[str, ...]:
        return tuple(lk.output for lk in self.lookups)

    def code_dimension(self, name: str) -> CodeDimension | None:
        for dim in self.code_dimensions:
            if dim.name == name:
                return dim
        return None
