"""Rows that reruns corrected, trips that could be pooled, and batches with differing columns."""

from __future__ import annotations

import datetime as dt
from collections import Counter, defaultdict

import pytest

from compare import assert_same_rows
from starfold.plans.corrections import row_corrections
from starfold.plans.landing_audit import run_differences
from starfold.plans.shared_rides import pooled_pairs
from starfold.sources.batches import read_batches

D = dt.datetime
DAY, FIRST, LAST = dt.date(2023, 1, 2), D(2023, 1, 2, 2), D(2023, 1, 3, 2)


def pairs_of(corrections):
    """Rows without their id, and (before, after) values of each correction."""
    sides = defaultdict(dict)
    for row in corrections.collect():
        assert row.state not in sides[row.correction_id]
        sides[row.correction_id][row.state] = tuple(row)[2:]
    return list(sides.values())


def changes(x, y):
    return 6 if x is None or y is None else sum(a != b for a, b in zip(x, y))


@pytest.mark.parametrize("table", ["hv_trips", "green_trips"])
def test_no_two_rows_would_rather_be_partners(spark, odd, table):
    raw = spark.read.parquet(f"{odd}/{table}.parquet")
    pairs = pairs_of(row_corrections(raw))
    removed, added = defaultdict(Counter), defaultdict(Counter)
    for pair in pairs:
        before, after = pair.get("before"), pair.get("after")
        if before and after:
            assert before[0] == after[0] and changes(before, after) <= 5
        if before:
            removed[before[0]][before, changes(before, after)] += 1
        if after:
            added[after[0]][after, changes(before, after)] += 1
    want = {r.load_date: (r.removed_rows, r.added_rows) for r in run_differences(raw).collect()
            if r.removed_rows or r.added_rows}
    assert want == {day: (removed[day].total(), added[day].total()) for day in {*removed, *added}}
    for day, rows in removed.items():
        for before, settled in rows:
            for after, other in added[day]:
                assert changes(before, after) >= min(settled, other)


def test_copies_find_partners_one_by_one(spark):
    """Made-up rows: three copies become two corrected ones, one row is dropped, one added."""
    old, new, far, extra = (1, "a", None), (1, "b", None), (2, "c", 3), (4, "d", 5)
    rows = [(*r, DAY, FIRST) for r in [old] * 3 + [far]] + [(*r, DAY, LAST) for r in [new] * 2 + [extra]]
    raw = spark.createDataFrame(rows, "x int, y string, z int, load_date date, landed_at timestamp_ntz")
    got = Counter((p.get("before"), p.get("after")) for p in pairs_of(row_corrections(raw, 1)))
    assert got == {((DAY, *old), (DAY, *new)): 2, ((DAY, *old), None): 1, ((DAY, *far), None): 1,
                   (None, (DAY, *extra)): 1}
    assert row_corrections(raw.limit(0)).count() == 0


def test_pooled_pairs_take_neighbours(spark):
    """Made-up pickups in seconds: a chain of five, a pair exactly in time, a second too late."""
    start = D(2023, 1, 1, 12)
    times = {"chain": [0, 299, 300, 600, 900], "edge": [10, 310], "late": [10, 311], "none": [None, 5]}
    rows = [(g, None if s is None else start + dt.timedelta(seconds=s)) for g, all_ in times.items() for s in all_]
    got = pooled_pairs(spark.createDataFrame(rows, "g string, at timestamp_ntz"), ["g"], "at")
    assert_same_rows(got, [("chain", 5, 2), ("edge", 2, 1), ("late", 2, 0), ("none", 2, 0)])


def test_batches_with_other_columns_read_as_one_table(spark, tmp_dir):
    """Made-up batches: other order, case and types, a missing and an unknown column."""
    for n, (rows, schema) in enumerate([
            ([(1, 2.5, "x"), (None, None, None)], "Zone bigint, fee double, flag string"),
            ([("y", "7")], "FLAG string, zone string"), ([(3.0, 1.5, 9)], "zone double, Fee double, other int")]):
        spark.createDataFrame(rows, schema).write.parquet(f"{tmp_dir}/batch={n}")
    schema = "Zone bigint, fee double, flag string"
    got = read_batches(spark, tmp_dir, schema)
    assert [(f.name, f.dataType.simpleString()) for f in got.schema] == [
        ("ZONE", "bigint"), ("FEE", "double"), ("FLAG", "string")]
    before = [(1, 2.5, "x"), (None, None, None), (7, None, "y"), (3, 1.5, None)]
    assert_same_rows(got, before)
    spark.createDataFrame([("none",)], "zone string").write.parquet(f"{tmp_dir}/batch=3")
    with pytest.raises(Exception, match="CAST_INVALID_INPUT"):
        read_batches(spark, tmp_dir, schema).collect()
