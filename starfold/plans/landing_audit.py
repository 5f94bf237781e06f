"""Audits of the landing area: runs, reruns, late rows, duplicates and files.

Run-level questions (which run is current, what a rerun changed) are answered
from small per-run aggregates; row-level comparisons (exact copies, multiset
differences between runs) group on every column, which hash-distributes the
rows evenly, so no load date or run is gathered in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starfold.functions.trips import calendar_day, col, count_if, days_between
from starfold.operators.broadcast import small_local_copy
from starfold.plans.reports import PICKUP, TABLE
from starfold.sources.files import read_table
from starfold.sources.landing import BATCH, RUN, read_current

DATA_FILE_RE = r"^[^._].*\.parquet$"


# ---- landed trip rows ---------------------------------------------------------------

def late_arrivals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per feed and load date: current rows, rows landed over a day after pickup, max lag."""
    out = None
    for feed in ("green", "fhvhv"):
        df = read_current(spark, tables_dir, TABLE[feed])
        lag = days_between(col(BATCH), calendar_day(col(PICKUP[feed])))
        part = df.groupBy(col(BATCH).alias("load_date")).agg(
            F.count(F.lit(1)).alias("rows"), count_if(lag > 1).alias("late_rows"),
            F.max(lag).cast("int").alias("max_lag_days")).select(
            F.lit(feed).alias("feed"), "load_date", "rows", "late_rows", "max_lag_days")
        out = part if out is None else out.unionByName(part)
    return out


def rows_by_run(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The load dates landed more than once, and each distinct row of their first and
    latest run with its copies in either (``__a`` and ``__b``), ``landed_at`` aside."""
    runs = df.groupBy(BATCH).agg(F.count_distinct(RUN).alias("runs"),
                                 F.min(RUN).alias("__first"), F.max(RUN).alias("__last"))
    runs = runs.where(F.col("runs") >= 2)
    local = small_local_copy(runs)
    runs = local if local is not None else runs
    sides = df.join(runs, BATCH).where(F.col(RUN).isin(F.col("__first"), F.col("__last")))
    key = [c for c in df.columns if c != RUN]
    return runs, sides.groupBy(*[col(c) for c in key]).agg(
        count_if(F.col(RUN) == F.col("__first")).alias("__a"),
        count_if(F.col(RUN) == F.col("__last")).alias("__b"))


def run_differences(df: DataFrame) -> DataFrame:
    """Per load date landed more than once: runs, and rows the latest run removed and
    added relative to the first, as multisets over every column but ``landed_at``."""
    runs, per_row = rows_by_run(df)
    diff = per_row.groupBy(BATCH).agg(
        F.sum(F.greatest(F.col("__a") - F.col("__b"), F.lit(0))).cast("bigint").alias("removed_rows"),
        F.sum(F.greatest(F.col("__b") - F.col("__a"), F.lit(0))).cast("bigint").alias("added_rows"))
    return runs.select(BATCH, F.col("runs").cast("int").alias("runs")).join(diff, BATCH)


def rerun_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Restated load dates per feed: rows the latest run removed and added."""
    out = None
    for feed in ("green", "fhvhv"):
        part = run_differences(read_table(spark, tables_dir, TABLE[feed])).select(
            F.lit(feed).alias("feed"), "load_date", "runs", "removed_rows", "added_rows")
        out = part if out is None else out.unionByName(part)
    return out


def landing_batch_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every landing run per feed and load date: rows, pickup range, superseded or not."""
    out = None
    for feed in ("green", "fhvhv"):
        df = read_table(spark, tables_dir, TABLE[feed])
        part = df.groupBy(RUN, BATCH).agg(
            F.count(F.lit(1)).alias("rows"), F.min(PICKUP[feed]).alias("min_pickup"),
            F.max(PICKUP[feed]).alias("max_pickup")).withColumn("feed", F.lit(feed))
        out = part if out is None else out.unionByName(part)
    latest = F.max(RUN).over(Window.partitionBy("feed", BATCH))
    return out.select("feed", RUN, BATCH, "rows", "min_pickup", "max_pickup",
                      (F.col(RUN) < latest).alias("superseded"))


def duplicate_row_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per feed and load date with copies: rows, distinct rows and surplus copies."""
    out = None
    for feed in ("green", "fhvhv"):
        df = read_table(spark, tables_dir, TABLE[feed])
        copies = df.groupBy(*[col(c) for c in df.columns]).agg(F.count(F.lit(1)).alias("__n"))
        part = copies.groupBy(BATCH).agg(F.sum("__n").cast("bigint").alias("rows"),
                                         F.count(F.lit(1)).alias("distinct_rows"))
        part = part.select(F.lit(feed).alias("feed"), BATCH, "rows", "distinct_rows",
                           (F.col("rows") - F.col("distinct_rows")).alias("surplus_rows"))
        out = part if out is None else out.unionByName(part)
    return out.where(F.col("surplus_rows") > 0)


def collapse_copies(df: DataFrame) -> DataFrame:
    """One row per distinct row (NULL equal to NULL) with ``copies``, its multiplicity."""
    return df.groupBy(*[col(c) for c in df.columns]).agg(F.count(F.lit(1)).alias("copies"))


def dedup_current_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current high-volume landing with exact copies collapsed and counted."""
    return collapse_copies(read_current(spark, tables_dir, "hv_trips"))


def schema_changes(file_columns: DataFrame) -> DataFrame:
    """Columns whose types differ between a feed's batch and the one before it.

    ``file_columns`` lists the columns of every landed file. A batch is a load
    date; its files are those of its latest run. A column has every type that
    the batch's files give it, and ``absent`` if any file lacks it. Names are
    compared without case. A feed's first batch has nothing to differ from.
    """
    batch = ["feed", BATCH]
    latest = file_columns.groupBy(*batch).agg(F.max("run").alias("run"))
    files = file_columns.join(latest, [*batch, "run"], "left_semi")
    all_files = files.groupBy(*batch).agg(F.count_distinct("file_id").alias("files"))
    types = (files.groupBy(*batch, F.upper("column_name").alias("column_name"))
             .agg(F.collect_set("column_type").alias("types"),
                  F.count_distinct("file_id").alias("present")).join(all_files, batch)
             .select(*batch, "column_name", F.sort_array(F.when(
                 F.col("present") < F.col("files"), F.array_append("types", F.lit("absent")))
                 .otherwise(F.col("types"))).alias("types")))
    # One row per batch, so the window over a feed's dates is small.
    previous = F.lag(BATCH).over(Window.partitionBy("feed").orderBy(BATCH))
    steps = all_files.select(*batch, previous.alias("previous_load_date")) \
        .where("previous_load_date is not null")
    none = F.lit(None).cast("array<string>")
    new = types.join(steps, batch).select(*batch, "previous_load_date", "column_name",
                                          none.alias("old"), F.col("types").alias("new"))
    old = types.withColumnRenamed(BATCH, "previous_load_date").join(
        steps, ["feed", "previous_load_date"]).select(
        *batch, "previous_load_date", "column_name", F.col("types").alias("old"), none.alias("new"))
    absent = F.array(F.lit("absent"))
    return (new.unionByName(old).groupBy(*batch, "column_name", "previous_load_date")
            .agg(F.coalesce(F.max("old"), absent).alias("old_types"),
                 F.coalesce(F.max("new"), absent).alias("new_types"))
            .where(F.col("old_types") != F.col("new_types"))
            .select(*batch, "column_name", "previous_load_date", "old_types", "new_types"))


def landed_schema_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed batches whose file schemas differ from the feed's previous batch."""
    return schema_changes(read_table(spark, tables_dir, "landed_file_columns"))


# ---- the landing file listing ---------------------------------------------------------

def with_run_and_name(listing: DataFrame) -> DataFrame:
    """Add ``run`` (n of the ``run=n`` path segment) and ``file_name`` (last path part)."""
    run = F.regexp_extract(F.col("file_path"), r"(?:^|/)run=(\d+)(?:/|$)", 1)
    return listing.withColumn("run", F.when(run != "", run.cast("int"))).withColumn(
        "file_name", F.regexp_extract(F.col("file_path"), r"[^/]*$", 0))


def is_data_file(name) -> F.Column:
    """A finished Parquet data file: ends in ``.parquet``, not hidden (``.``/``_``)."""
    return name.rlike(DATA_FILE_RE)


def landing_inventory(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per feed and load date: current run, its data files and bytes, other and older files."""
    files = with_run_and_name(read_table(spark, tables_dir, "landed_files"))
    data = is_data_file(F.col("file_name"))
    per_run = files.groupBy("feed", "load_date", "run").agg(
        count_if(data).alias("data_files"),
        F.sum(F.when(data, F.col("size_bytes")).otherwise(0)).cast("bigint").alias("data_bytes"),
        F.count(F.lit(1)).alias("files"))
    latest = per_run.groupBy("feed", "load_date").agg(
        F.max("run").alias("latest_run"),
        F.max_by(F.struct("data_files", "data_bytes", "files"), "run").alias("cur"),
        F.sum(F.when(F.col("run").isNotNull(), F.col("files"))).alias("ranked_files"))
    return latest.select(
        "feed", "load_date", F.col("latest_run").cast("int"),
        F.coalesce(F.col("cur.data_files"), F.lit(0)).cast("bigint").alias("data_files"),
        F.coalesce(F.col("cur.data_bytes"), F.lit(0)).cast("bigint").alias("data_bytes"),
        F.coalesce(F.col("cur.files") - F.col("cur.data_files"), F.lit(0)).cast("bigint")
        .alias("other_files"),
        F.coalesce(F.col("ranked_files") - F.col("cur.files"), F.lit(0)).cast("bigint")
        .alias("older_files"))


def select_staged_files(listing: DataFrame, pattern: str = ".*parquet.*") -> DataFrame:
    """Listing rows a pattern-filtered load would read: the whole file name matches
    ``pattern`` and the file is not hidden."""
    named = with_run_and_name(listing)
    chosen = named.where(F.col("file_name").rlike(f"^(?:{pattern})$")
                         & ~F.col("file_name").rlike(r"^[._]"))
    return chosen.select("file_id", "feed", "load_date", "file_path")


def scan_file_pattern(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed files a typed load reads (names containing ``parquet``, hidden files excluded)."""
    return select_staged_files(read_table(spark, tables_dir, "landed_files"))


def superseded_landed_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleanup candidates: files of superseded runs and unfinished ``.tmp`` writes."""
    files = with_run_and_name(read_table(spark, tables_dir, "landed_files"))
    latest = files.groupBy("feed", "load_date").agg(F.max("run").alias("__latest"))
    local = small_local_copy(latest)
    files = files.join(local if local is not None else latest, ["feed", "load_date"], "left")
    reason = (F.when(F.col("run") < F.col("__latest"), "superseded")
              .when(F.col("file_path").endswith(".tmp"), "unfinished"))
    return files.select("file_id", "feed", "load_date", "file_path", reason.alias("reason")) \
        .where(F.col("reason").isNotNull())


# ---- reference SQL (DuckDB) -------------------------------------------------------

def _cur(table: str) -> str:
    return (f"(SELECT * FROM {table} t WHERE t.landed_at = (SELECT max(l.landed_at) "
            f"FROM {table} l WHERE l.load_date = t.load_date))")


LATE_ARRIVALS_SQL = f"""
SELECT 'green', load_date, count(*), count(*) FILTER (WHERE load_date - CAST(lpep_pickup_datetime AS DATE) > 1),
       max(load_date - CAST(lpep_pickup_datetime AS DATE))
FROM {_cur('green_trips')} GROUP BY load_date
UNION ALL
SELECT 'fhvhv', load_date, count(*), count(*) FILTER (WHERE load_date - CAST(pickup_datetime AS DATE) > 1),
       max(load_date - CAST(pickup_datetime AS DATE))
FROM {_cur('hv_trips')} GROUP BY load_date"""

LANDING_BATCH_AUDIT_SQL = """
SELECT feed, landed_at, load_date, rows, mn, mx,
       landed_at < max(landed_at) OVER (PARTITION BY feed, load_date)
FROM (SELECT 'green' AS feed, landed_at, load_date, count(*) AS rows,
             min(lpep_pickup_datetime) AS mn, max(lpep_pickup_datetime) AS mx
      FROM green_trips GROUP BY ALL
      UNION ALL
      SELECT 'fhvhv', landed_at, load_date, count(*), min(pickup_datetime), max(pickup_datetime)
      FROM hv_trips GROUP BY ALL)"""

DUPLICATE_ROW_REPORT_SQL = """
SELECT * FROM (
  SELECT 'green' AS feed, load_date, count(*) AS rows, count(DISTINCT g) AS d, count(*) - count(DISTINCT g)
  FROM green_trips g GROUP BY load_date
  UNION ALL
  SELECT 'fhvhv', load_date, count(*), count(DISTINCT h), count(*) - count(DISTINCT h)
  FROM hv_trips h GROUP BY load_date)
WHERE rows > d"""

SCAN_FILE_PATTERN_SQL = """
SELECT file_id, feed, load_date, file_path FROM landed_files
WHERE regexp_extract(file_path, '[^/]*$') LIKE '%parquet%'
  AND NOT regexp_matches(regexp_extract(file_path, '[^/]*$'), '^[._]')"""

SUPERSEDED_LANDED_FILES_SQL = """
WITH f AS (SELECT *, CAST(NULLIF(regexp_extract(file_path, '(^|/)run=([0-9]+)(/|$)', 2), '') AS INT)
                     AS run FROM landed_files),
m AS (SELECT feed, load_date, max(run) AS latest FROM f GROUP BY ALL)
SELECT file_id, f.feed, f.load_date, file_path,
       CASE WHEN run < latest THEN 'superseded' ELSE 'unfinished' END
FROM f JOIN m USING (feed, load_date)
WHERE run < latest OR file_path LIKE '%.tmp'"""

LANDING_INVENTORY_SQL = """
WITH f AS (SELECT *, CAST(NULLIF(regexp_extract(file_path, '(^|/)run=([0-9]+)(/|$)', 2), '') AS INT)
                     AS run, regexp_extract(file_path, '[^/]*$') AS name FROM landed_files),
m AS (SELECT feed, load_date, max(run) AS latest FROM f GROUP BY ALL)
SELECT feed, load_date, max(latest),
  count(*) FILTER (WHERE run = latest AND regexp_matches(name, '^[^._].*\\.parquet$')),
  coalesce(sum(size_bytes) FILTER (WHERE run = latest
                                   AND regexp_matches(name, '^[^._].*\\.parquet$')), 0),
  count(*) FILTER (WHERE run = latest AND NOT regexp_matches(name, '^[^._].*\\.parquet$')),
  count(*) FILTER (WHERE run < latest)
FROM f JOIN m USING (feed, load_date) GROUP BY feed, load_date"""

def _rerun_sql(feed: str, table: str) -> str:
    return f"""
SELECT '{feed}', load_date, max(runs), sum(greatest(a - b, 0)), sum(greatest(b - a, 0))
FROM (SELECT * EXCLUDE (landed_at, f, l, runs), max(runs) AS runs,
             count(*) FILTER (WHERE landed_at = f) AS a, count(*) FILTER (WHERE landed_at = l) AS b
      FROM {table} JOIN (SELECT load_date, count(DISTINCT landed_at) AS runs, min(landed_at) AS f,
                                max(landed_at) AS l
                         FROM {table} GROUP BY load_date HAVING count(DISTINCT landed_at) >= 2)
           USING (load_date)
      WHERE landed_at = f OR landed_at = l
      GROUP BY ALL)
GROUP BY load_date"""


LANDED_SCHEMA_DRIFT_SQL = """
WITH f AS (SELECT DISTINCT feed, load_date, file_id, upper(column_name) AS c, column_type AS t
           FROM landed_file_columns l
           WHERE run = (SELECT max(run) FROM landed_file_columns m
                        WHERE m.feed = l.feed AND m.load_date = l.load_date)),
d AS (SELECT feed, load_date, count(DISTINCT file_id) AS files,
             lag(load_date) OVER (PARTITION BY feed ORDER BY load_date) AS previous
      FROM f GROUP BY feed, load_date),
k AS (SELECT DISTINCT d.feed, d.load_date, d.previous, f.c
      FROM d JOIN f ON f.feed = d.feed AND f.load_date IN (d.load_date, d.previous)
      WHERE d.previous IS NOT NULL),
t AS (SELECT d.feed, d.load_date, c, list_sort(list_distinct(list(t) || CASE
             WHEN count(DISTINCT file_id) < any_value(files) THEN ['absent'] ELSE [] END)) AS types
      FROM d JOIN f USING (feed, load_date) GROUP BY ALL)
SELECT k.feed, k.load_date, k.c, k.previous, coalesce(o.types, ['absent']) AS old_types,
       coalesce(n.types, ['absent']) AS new_types
FROM k LEFT JOIN t o ON o.feed = k.feed AND o.load_date = k.previous AND o.c = k.c
       LEFT JOIN t n ON n.feed = k.feed AND n.load_date = k.load_date AND n.c = k.c
WHERE old_types <> new_types"""

RERUN_CHANGES_SQL = _rerun_sql("green", "green_trips") + " UNION ALL " + _rerun_sql("fhvhv", "hv_trips")

DEDUP_CURRENT_TRIPS_SQL = f"SELECT *, count(*) AS copies FROM {_cur('hv_trips')} GROUP BY ALL"
