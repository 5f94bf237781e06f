"""Exact near-duplicate groups: documents whose shingle sets have a Jaccard index of 0.75.

Two sets that similar must share a token among the first quarter of their
tokens, whatever the global order of tokens. Three orders are used. The first
sorts tokens by rarity, so shared passages come last and hardly ever lead to
candidates; its first quarters are the index in which documents meet. Candidates
must then also share a token among the first quarter by ascending and by
descending hash, and only pairs that pass all three are verified on whole sets.

Groups of thousands of near copies would make millions of pairs. So the documents
of an index entry are first compared with one of them, the one that has the
entry's token earliest, which is the least altered copy. Documents joined that way
need no comparison with each other. Then every pair in an entry that is still in
different groups is compared, so no link between groups is missed.

Equal sets share one 64-bit key and are handled once, however many copies exist.
Rarity comes from one count over all documents in 2**20 hashed counters. It is a
few MB at any size and only steers the order: a wrong count costs time, not links.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starfold.llm.components import connected_components, join_hot_keys
from starfold.llm.shingles import mix, shingle_sets
from starfold.operators.broadcast import sized_broadcast
from starfold.session import scratch_path

_COUNTERS = 1 << 20


def _key(hashes: np.ndarray) -> int:
    """One hash for a whole set."""
    return int(mix(mix(hashes).sum(dtype=np.uint64, keepdims=True)
                   + np.uint64(len(hashes))).view(np.int64)[0])


def _quarter(n):
    """How many leading tokens two similar sets can't both have for themselves."""
    return n - (3 * n + 3) // 4 + 1


def _texts(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, Iterator]]:
    for batch in batches:
        yield batch, shingle_sets(batch.column("text").to_pylist())


def _sizes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch, sets in _texts(batches):
        keys = [(_key(s) if len(s) else None, len(s)) for s in sets]
        yield pa.RecordBatch.from_arrays(
            [batch.column("id"), pa.array([k for k, _ in keys], pa.int64()),
             pa.array([n for _, n in keys], pa.int64())], ["id", "key", "n"])


def _counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(_COUNTERS, dtype=np.int64)
    for _, sets in _texts(batches):
        for s in sets:
            np.add.at(counts, (s % np.uint64(_COUNTERS)).astype(np.int64), 1)
    used = np.flatnonzero(counts)
    yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(counts[used])],
                                     ["counter", "count"])


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for _, sets in _texts(batches):
        rows = [(_key(s), s.view(np.int64)) for s in sets]
        yield pa.RecordBatch.from_arrays(
            [pa.array([k for k, _ in rows], pa.int64()),
             pa.array([s for _, s in rows], pa.list_(pa.int64()))], ["key", "hashes"])


def _may_be_similar(a: str, b: str) -> Column:
    """Whether sets that first meet at these places can still share enough tokens."""
    n, m, i, j = (F.col(c) for c in (f"{a}n", f"{b}n", f"{a}place", f"{b}place"))
    return 7 * F.least(n - i, m - j) >= 3 * (n + m)


def _verified(pairs: DataFrame, sizes: DataFrame, texts: DataFrame) -> DataFrame:
    """The pairs that pass the other two orders and then the exact comparison.

    Only the sets that occur in a pair are built, each from one of its documents.
    """
    def quarter(s: str) -> Column:
        return F.size(s) - F.ceil(F.size(s) * 3 / 4).cast("int") + 1

    def first(s: str) -> Column:
        return F.slice(s, 1, quarter(s))

    def last(s: str) -> Column:
        return F.slice(s, -quarter(s), quarter(s))

    keys = pairs.select(F.explode(F.array("a", "b")).alias("key")).distinct()
    chosen = sized_broadcast(sizes.join(keys, "key", "left_semi").groupBy("key")
                             .agg(F.min("id").alias("chosen_id")).select("chosen_id"))
    sets = (texts.join(chosen, F.col("id").eqNullSafe(F.col("chosen_id")), "left_semi")
            .select("text").mapInArrow(_sets, "key long, hashes array<long>")
            .dropDuplicates(["key"]))
    a = sets.select(F.col("key").alias("a"), F.col("hashes").alias("x"))
    b = sets.select(F.col("key").alias("b"), F.col("hashes").alias("y"))
    common = F.size(F.array_intersect("x", "y"))
    return (pairs.join(a, "a").join(b, "b")
            .where(F.arrays_overlap(first("x"), first("y"))
                   & F.arrays_overlap(last("x"), last("y")))
            .where(100 * common >= 75 * (F.size("x") + F.size("y") - common))
            .select("a", "b"))


def near_duplicate_groups(df: DataFrame, id_col: str = "doc_id",
                          text_col: str = "text") -> DataFrame:
    """One row per row of ``df``: the id, ``n_shingles`` and ``component_id``.

    ``component_id`` is the smallest id that links lead to, itself included. A
    null text and one without words have no shingles and no links. Ids are whole
    numbers; rows with a null id are grouped like others but can't name a group.
    """
    spark = df.sparkSession
    folder = scratch_path(spark, "shingle-join")

    def written(part: DataFrame, name: str) -> DataFrame:
        part.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    texts = df.select(F.col(f"`{id_col}`").cast("long").alias("id"),
                      F.col(f"`{text_col}`").alias("text"))
    sizes = written(texts.mapInArrow(_sizes, "id long, key long, n long"), "sizes")

    counted = (texts.select("text").mapInArrow(_counts, "counter long, count long")
               .groupBy("counter").agg(F.sum("count").alias("count")).toArrow())
    rarity = np.zeros(_COUNTERS, dtype=np.int64)
    rarity[counted["counter"].to_numpy()] = counted["count"].to_numpy()
    rarity = spark.sparkContext.broadcast(rarity)

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        common, seen = rarity.value, set()
        for _, sets in _texts(batches):
            rows = []
            for s in sets:
                if len(s) and (key := _key(s)) not in seen:
                    seen.add(key)
                    order = np.lexsort((s, common[(s % np.uint64(_COUNTERS)).astype(np.int64)]))
                    rows.append((key, len(s), s[order[:_quarter(len(s))]].view(np.int64)))
            counts = [len(tokens) for _, _, tokens in rows]
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.concatenate([t for _, _, t in rows] or [np.empty(0, np.int64)])),
                 pa.array(np.repeat(np.array([k for k, _, _ in rows], np.int64), counts)),
                 pa.array(np.repeat(np.array([n for _, n, _ in rows], np.int32), counts)),
                 pa.array(np.concatenate([np.arange(c, dtype=np.int32) for c in counts]
                                         or [np.empty(0, np.int32)]))],
                ["token", "key", "n", "place"])

    entries = (texts.select("text")
               .mapInArrow(index, "token long, key long, n int, place int"))
    entry = Window.partitionBy("token")
    lead = F.min(F.struct("place", "key", "n")).over(entry)
    shared = written(
        entries.select("*", lead.alias("lead"), F.min("key").over(entry).alias("low"),
                       F.max("key").over(entry).alias("high"))
        .where("low < high").select(
            "token", "key", "n", "place", F.col("lead.key").alias("lead_key"),
            F.col("lead.n").alias("lead_n"), F.col("lead.place").alias("lead_place")), "shared")

    pairs = written(shared.where("key <> lead_key").where(_may_be_similar("", "lead_")).select(
        F.least("key", "lead_key").alias("a"), F.greatest("key", "lead_key").alias("b"))
        .distinct(), "pairs")
    links = written(_verified(pairs, sizes, texts), "links")
    roots = connected_components(links)

    # Pairs of an entry that are still in different groups, all of them.
    root = sized_broadcast(roots.select(F.col("node").alias("key"), "root"))
    lead_root = sized_broadcast(roots.select(F.col("node").alias("lead_key"),
                                             F.col("root").alias("lead_root")))
    grouped = (shared.join(root, "key", "left").join(lead_root, "lead_key", "left")
               .select("token", "key", "n", "place", F.coalesce("root", "key").alias("root"),
                       F.coalesce("lead_root", "lead_key").alias("lead_root")))
    apart = grouped.where("root <> lead_root").select(
        "token", *[F.col(c).alias(f"other_{c}") for c in ("key", "n", "place", "root")])
    pairs = written(grouped.drop("lead_root").join(apart, "token").where("root <> other_root")
                    .where(_may_be_similar("", "other_"))
                    .select(F.least("key", "other_key").alias("a"),
                            F.greatest("key", "other_key").alias("b"))
                    .distinct().join(pairs, ["a", "b"], "left_anti"), "more-pairs")
    more = written(_verified(pairs, sizes, texts), "more-links")
    if not more.isEmpty():
        roots = connected_components(links.union(more))

    # One row per distinct set finds its group's smallest id, then hands it to its copies.
    sets = (sizes.where("key is not null").groupBy("key").agg(F.min("id").alias("first_id"))
            .join(roots.withColumnRenamed("node", "key"), "key", "left")
            .withColumn("root", F.coalesce("root", "key")))
    sets = written(sets, "sets")
    smallest = sets.groupBy("root").agg(F.min("first_id").alias("component_id"))
    named = written(join_hot_keys(sets, smallest, "root").select("key", "component_id"), "named")
    return join_hot_keys(sizes, named, "key").select(
        F.col("id").alias(id_col), F.col("n").alias("n_shingles"),
        F.coalesce("component_id", "id").alias("component_id"))
