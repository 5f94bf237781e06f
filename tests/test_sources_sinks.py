"""Scans and sinks: CSV dimensions, named stages, pattern-filtered scans,
by-name appends, truncation and the fact's output file count."""

from __future__ import annotations

import glob
import os
import shutil

from pyspark.sql import functions as F

from compare import normalized, spark_rows
from starfold.operators.sinks import (ensure_database, ensure_table, load_by_name, sink_parquet_overwrite,
                                      truncate_table)
from starfold.plans.facts import build_fact, feed_dimensions, write_fact
from starfold.plans.feeds import FHVHV, GREEN
from starfold.sources.files import scan_csv_dimension, scan_file_pattern, stage_view


def test_csv_dimensions_give_the_same_fact(spark, small, tmp_dir):
    zones = spark.read.parquet(f"{small}/taxi_zones.parquet")
    cal = spark.read.parquet(f"{small}/calendar_days.parquet").select("date_key", "full_date")
    zones.write.option("header", "true").csv(os.path.join(tmp_dir, "zones"))
    cal.write.option("header", "true").csv(os.path.join(tmp_dir, "cal"))
    inferred = (scan_csv_dimension(spark, os.path.join(tmp_dir, "zones")),
                scan_csv_dimension(spark, os.path.join(tmp_dir, "cal")))
    declared = (scan_csv_dimension(spark, os.path.join(tmp_dir, "zones"), zones.schema),
                scan_csv_dimension(spark, os.path.join(tmp_dir, "cal"), cal.schema))
    raw = spark.read.parquet(f"{small}/green_trips.parquet")
    want = normalized(spark_rows(build_fact(raw, GREEN, feed_dimensions(spark, GREEN, zones, cal))))
    for z, c in (inferred, declared):
        got = normalized(spark_rows(build_fact(raw, GREEN, feed_dimensions(spark, GREEN, z, c))))
        assert got == want


def test_pattern_scan_and_stage_skip_other_files(spark, tmp_dir):
    path = os.path.join(tmp_dir, "stage")
    spark.range(5).write.parquet(path)
    spark.range(100, 103).coalesce(1).write.parquet(os.path.join(tmp_dir, "other"))
    (part,) = glob.glob(os.path.join(tmp_dir, "other", "part-*.parquet"))
    # An unfinished write: its name still contains "parquet", so the pattern selects it.
    shutil.copy(part, os.path.join(path, "late.parquet.tmp"))
    with open(os.path.join(path, "notes.txt"), "w") as fh:
        fh.write("not data\n")
    got = sorted(r.id for r in scan_file_pattern(spark, path, schema="id long").collect())
    assert got == [0, 1, 2, 3, 4, 100, 101, 102]
    only = sorted(r.id for r in scan_file_pattern(spark, path, r".*\.parquet", schema="id long").collect())
    assert only == [0, 1, 2, 3, 4]
    name = stage_view(spark, "test_stage", path, "parquet", "*parquet*")
    assert spark.table(name).count() == 8


def test_load_by_name_and_truncate(spark, tmp_dir):
    ensure_database(spark, "starfold_test_db")
    table = "starfold_test_db.by_name"
    ensure_table(spark, table, [("a", "int"), ("b", "string")])
    load_by_name(spark, spark.createDataFrame([("x", 1)], "b string, a int"), table)
    assert [tuple(r) for r in spark.table(table).collect()] == [(1, "x")]
    truncate_table(spark, table)
    assert spark.table(table).count() == 0
    assert spark.table(table).columns == ["a", "b"]


def test_fhvhv_fact_is_written_as_ten_files(spark, small, tmp_dir):
    raw = spark.read.parquet(f"{small}/hv_trips.parquet")
    dims = feed_dimensions(spark, FHVHV, spark.read.parquet(f"{small}/taxi_zones.parquet"),
                           spark.read.parquet(f"{small}/calendar_days.parquet"))
    out = os.path.join(tmp_dir, "fact")
    write_fact(build_fact(raw, FHVHV, dims), out, FHVHV.output_files)
    assert len(glob.glob(os.path.join(out, "part-*.parquet"))) == 10
    write_fact(build_fact(raw, FHVHV, dims), out, FHVHV.output_files)
    assert spark.read.parquet(out).count() == build_fact(raw, FHVHV, dims).count()


def test_overwrite_replaces_the_folder(spark, tmp_dir):
    out = os.path.join(tmp_dir, "o")
    sink_parquet_overwrite(spark.range(3), out)
    sink_parquet_overwrite(spark.range(2).withColumn("id", F.col("id") + 10), out)
    assert sorted(r.id for r in spark.read.parquet(out).collect()) == [10, 11]
