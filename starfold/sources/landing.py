"""The landing area: raw trip rows as landing runs wrote them.

Each row carries the ``load_date`` of its batch and the ``landed_at`` of the
run that wrote it. A rerun of a load date supersedes the earlier run of that
date, so the *current* rows of a date are those of its latest run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starfold.operators.broadcast import small_local_copy
from starfold.sources.files import table_path

BATCH = "load_date"
RUN = "landed_at"


def latest_runs(df: DataFrame, batch_col: str = BATCH, run_col: str = RUN) -> DataFrame:
    """One row per load date with the ``landed_at`` of its latest run."""
    return df.groupBy(batch_col).agg(F.max(run_col).alias(run_col))


def current_rows(df: DataFrame, batch_col: str = BATCH, run_col: str = RUN) -> DataFrame:
    """Rows of the latest run of each load date; exact repeats kept.

    The (load date, latest run) list is tiny - one row per date - and is built
    by a partial aggregation over two columns, then broadcast into a
    semi-join, so the trip rows are never shuffled, whatever the skew of
    dates. Past the broadcast bound the semi-join shuffles instead.
    """
    latest = latest_runs(df, batch_col, run_col)
    local = small_local_copy(latest)
    kept = df.join(local if local is not None else latest, [batch_col, run_col], "left_semi")
    return kept.select(*[F.col(f"`{c}`") for c in df.columns])


def read_current(spark: SparkSession, tables_dir: str, table: str) -> DataFrame:
    """The current rows of a landed trip table."""
    return current_rows(spark.read.parquet(table_path(tables_dir, table)))


def landing_runs(df: DataFrame, run_col: str = RUN) -> list:
    """The distinct landing runs, oldest first (one value per run, a short list)."""
    return [r[0] for r in df.select(run_col).distinct().orderBy(run_col).collect()]
