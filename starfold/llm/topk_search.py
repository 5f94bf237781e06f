"""Exact top-k inner-product search with one uniform threshold per query.

A vector is cut into segments, and a score is the sum of the segments' partial
scores. Three phases find the best k candidates of each query:

1. Each block of candidates lists its k best by each segment's partial score
   alone, and totals those. The k-th best total over all blocks is a cutoff
   that the query's true top k can't fall below.
2. The cutoff goes out to all blocks. A candidate that reaches it must reach
   cutoff / segments in at least one segment, so only such entries are
   collected.
3. Their totals are resolved exactly, and those at or above the cutoff are
   ranked, at most k from each block.

Queries and candidates meet in blocks of bounded size: every block of queries
with every block of candidates. No pair of rows leaves a task unless it is among
the k best of its block.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SEGMENTS = 4
QUERY_BLOCK = 2048
CANDIDATE_BLOCK = 8192
_PAIRS = 1 << 16  # pairs resolved at once


def _best(scores: np.ndarray, k: int) -> np.ndarray:
    """A mask of each row's k largest entries; ties go to the earlier column."""
    if scores.shape[1] <= k:
        return np.ones(scores.shape, dtype=bool)
    kth = -np.partition(-scores, k - 1, axis=1)[:, k - 1:k]
    above, equal = scores > kth, scores == kth
    return above | equal & (equal.cumsum(axis=1) <= k - above.sum(axis=1, keepdims=True))


def _matrix(vectors: pd.Series, width: int) -> np.ndarray:
    result = np.zeros((len(vectors), width))
    for row, vector in zip(result, vectors):
        row[:len(vector)] = vector
    return result


def _totals(left: np.ndarray, right: np.ndarray, chosen: np.ndarray) -> np.ndarray:
    """The inner products of the chosen pairs only, minus infinity for the others."""
    total = np.full(chosen.shape, -np.inf)
    rows, columns = np.nonzero(chosen)
    for low in range(0, len(rows), _PAIRS):
        at = rows[low:low + _PAIRS], columns[low:low + _PAIRS]
        total[at] = np.einsum("ij,ij->i", left[at[0]], right[at[1]])
    return total


def _search(pdf: pd.DataFrame, k: int, ranked: bool) -> pd.DataFrame:
    """One block of queries against one block of candidates.

    Without ``ranked`` it is the first phase, else the second and third.
    """
    pdf = pdf.sort_values("id")
    queries, candidates = pdf[pdf["is_query"]], pdf[~pdf["is_query"]]
    empty = pd.DataFrame({"query_id": [], "id": [], "score": []}).astype("int64")
    if queries.empty or candidates.empty:
        return empty
    ids, others = queries["id"].to_numpy(), candidates["id"].to_numpy()
    width = max(1, pdf["vector"].map(len).max())
    right = _matrix(candidates["vector"], width)
    found = []
    for low in range(0, len(queries), 256):
        left = _matrix(queries["vector"].iloc[low:low + 256], width)
        self_pair = ids[low:low + 256, None] == others
        chosen = np.zeros(self_pair.shape, dtype=bool)
        cutoff = queries["cutoff"].to_numpy(dtype=float)[low:low + 256, None]
        step = math.ceil(width / SEGMENTS)
        segments = range(0, width, step)
        for at in segments:
            partial = left[:, at:at + step] @ right[:, at:at + step].T
            partial[self_pair] = -np.inf
            chosen |= partial >= cutoff / len(segments) if ranked else _best(partial, k)
        total = _totals(left, right, chosen & ~self_pair)
        if ranked:
            total[total < cutoff] = -np.inf
        row, column = np.nonzero(_best(total, k) & np.isfinite(total))
        found.append(pd.DataFrame({"query_id": ids[low + row], "id": others[column],
                                   "score": total[row, column].astype("int64")}))
    return pd.concat(found)


def top_k(df: DataFrame, is_query: Column, k: int = 20, id_col: str = "vec_id",
          vector_col: str = "vector") -> DataFrame:
    """The k rows with the largest inner product with each row for which ``is_query`` holds.

    ``is_query`` is a condition on ``df``'s own columns, whatever their names.

    Vectors are arrays of whole numbers, with totals below 2**53 so that sums are
    exact; a shorter vector counts as ending in zeros. Rows with a null id or vector take no part; of
    repeated ids one row counts (the largest vector). A query never finds its
    own id. Ties go to the smaller id; a query with fewer than k candidates gets
    them all. Columns: query_id, rank (from 1), the id column, score.
    """
    rows = (df.withColumn("__is_query", is_query)
            .select(F.col(f"`{id_col}`").alias("id"), F.col(f"`{vector_col}`").alias("vector"),
                    F.col("__is_query").alias("is_query")).dropna(subset=["id", "vector"])
            .groupBy("id").agg(F.max("vector").alias("vector"), F.max("is_query").alias("query")))
    queries, total = rows.agg(F.count_if("query"), F.count("*")).first()
    query_blocks = max(1, math.ceil(queries / QUERY_BLOCK))
    candidate_blocks = max(1, math.ceil(total / CANDIDATE_BLOCK))

    def block(count: int) -> Column:
        return F.pmod(F.xxhash64("id"), F.lit(count)).cast("int")

    def every(count: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(count - 1)))

    none = F.lit(None).cast("long")
    asked = rows.where("query").select("id", "vector")
    candidates = rows.select(F.lit(False).alias("is_query"), "id", "vector", none.alias("cutoff"),
                             block(candidate_blocks).alias("c"), every(query_blocks).alias("q"))

    def met(cutoffs: DataFrame | None) -> DataFrame:
        known = asked.withColumn("cutoff", none) if cutoffs is None else \
            asked.join(cutoffs, "id", "left")
        second = cutoffs is not None
        both = candidates.unionByName(known.select(
            F.lit(True).alias("is_query"), "id", "vector",
            "cutoff", block(query_blocks).alias("q"), every(candidate_blocks).alias("c")))
        return both.groupBy("q", "c").applyInPandas(
            lambda pdf: _search(pdf.fillna({"cutoff": -np.inf}), k, second),
            "query_id long, id long, score long")

    def ranked(found: DataFrame) -> DataFrame:
        order = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
        return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)

    cutoffs = ranked(met(None)).groupBy("query_id").agg(
        F.when(F.count("*") == k, F.min("score")).alias("cutoff"))
    return ranked(met(cutoffs.withColumnRenamed("query_id", "id"))).select(
        "query_id", "rank", F.col("id").alias(id_col), "score")
