"""Exact ranked search for words, with bit-sliced Bloom signatures as a filter.

Documents are searched in blocks. A block has a matrix of bits with a row per hash
value and a column per document; a word sets two rows' bits in its document's
column. The rows of a query word, joined by AND, show the documents that may have
the word: always those that do, and a few more. Words that occur more often in a
document are entered again under a higher level, so the rows also bound how often.

Weighted sums of these rows bound every document's score from above. A document is
scored exactly unless its bound lies below the score that the block's task has
already found k times. What is left out can't be among the best k.

Documents of like size share a matrix whose height follows their number of words,
so long texts don't fill it up. Each task hands on k documents per query at most.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Runs of figures, letters and what lies beyond ASCII.
_WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
_LOWER = bytes(c + 32 if 65 <= c <= 90 else c for c in range(256))

# A word is entered once for each of these counts that it reaches in a document.
LEVELS = (1, 2, 4)
_BITS_PER_ENTRY = 16
_BLOCK_DOCUMENTS = 1024
_BLOCK_WORDS = 1 << 19
_QUERY_BLOCK = 2000

_PARTS = 1_000_000_000
_BASE, _SLOPE = 25, 75  # of a document's length factor, in percent


def words_of(text: str | None) -> list[str]:
    """The words of a text, with only A-Z lower-cased."""
    if not text:
        return []
    return _WORD.findall(text.encode().translate(_LOWER).decode())


def word_weight(documents: int, having: int) -> int:
    return math.floor(1000 * math.log((2 * documents + 2) / (2 * having + 1)))


class Signatures:
    """Bit slices of a group of documents, given as word counts."""

    def __init__(self, counts: list[Counter]):
        entries = [np.fromiter(chain.from_iterable(
            (hash(w) + level for level, least in enumerate(LEVELS) if n >= least)
            for w, n in c.items()), dtype=np.int64) for c in counts]
        largest = max(map(len, entries), default=0)
        self.height = 1 << max(6, (_BITS_PER_ENTRY * largest - 1).bit_length())
        columns = np.repeat(np.arange(len(counts)), list(map(len, entries)))
        bits = np.zeros((self.height, len(counts)), dtype=bool)
        for rows in self._rows(np.concatenate(entries)):
            bits[rows, columns] = True
        self.slices = np.packbits(bits, axis=1)
        self.documents = len(counts)

    def _rows(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        mixed = hashes.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
        mask = np.uint64(self.height - 1)
        return (mixed >> np.uint64(40)) & mask, (mixed >> np.uint64(16)) & mask

    def may_have(self, hashes: np.ndarray, level: int) -> np.ndarray:
        """For each word hash, which documents may have the word at this level."""
        first, second = self._rows(hashes + level)
        both = self.slices[first] & self.slices[second]
        return np.unpackbits(both, axis=1, count=self.documents)


class BlockSearch:
    """The best k documents of each query among the blocks given so far."""

    def __init__(self, queries: list[dict[str, int]], weights: dict[str, int],
                 documents: int, words: int, k: int):
        self.documents, self.words, self.k = documents, words, k
        self.terms = [[(w, weights[w] * n) for w, n in q.items() if weights.get(w)]
                      for q in queries]
        names = sorted({w for terms in self.terms for w, _ in terms})
        place = {w: i for i, w in enumerate(names)}
        self.hashes = np.fromiter(map(hash, names), dtype=np.int64, count=len(names))
        self.rows = [np.array([place[w] for w, _ in terms], dtype=np.int64)
                     for terms in self.terms]
        self.factors = [np.array([f for _, f in terms], dtype=np.float32)
                        for terms in self.terms]
        self.best: list[list[tuple]] = [[] for _ in queries]

    def length_factor(self, n_words: int) -> int:
        return _BASE + (_SLOPE * n_words * self.documents) // self.words

    def _score(self, query: int, counts: Counter, factor: int) -> int:
        return sum(weight * (_PARTS * n // (1000 * n + 8 * factor))
                   for word, weight in self.terms[query] if (n := counts.get(word)))

    def _bounds(self, signatures: Signatures, factors: np.ndarray) -> Iterator[np.ndarray]:
        """Per query, an upper bound of each document's score."""
        most = [_PARTS * n / (1000 * n + 8 * factors) for n in (t - 1 for t in LEVELS[1:])]
        most.append(np.full(len(factors), _PARTS / 1000))
        gains = np.diff(np.stack([np.zeros(len(factors)), *most]), axis=0)
        present = [signatures.may_have(self.hashes, level).astype(np.float32)
                   for level in range(len(LEVELS))]
        for rows, weights in zip(self.rows, self.factors):
            sums = np.stack([weights @ p[rows] for p in present])
            # A little more than the sum makes up for its rounding, which grows with the terms.
            yield (gains * sums).sum(axis=0) * (1 + 1e-5 + 1e-7 * len(rows))

    def add(self, ids: list, counts: list[Counter]) -> None:
        """Searches documents, given as word counts."""
        if not len(self.hashes):
            return
        lengths = [c.total() for c in counts]
        sizes = np.array([len(c).bit_length() for c in counts])
        for size in np.unique(sizes[sizes > 0]):
            group = np.flatnonzero(sizes == size)
            factors = np.array([self.length_factor(lengths[i]) for i in group])
            signatures = Signatures([counts[i] for i in group])
            for query, bounds in enumerate(self._bounds(signatures, factors)):
                self._resolve(query, bounds, group, factors, ids, counts)

    def _resolve(self, query: int, bounds: np.ndarray, group: np.ndarray, factors: np.ndarray,
                 ids: list, counts: list[Counter]) -> None:
        best, cutoff = self.best[query], self._cutoff(query)
        likely = np.flatnonzero(bounds >= cutoff)
        for at in likely[np.argsort(-bounds[likely], kind="stable")]:
            if bounds[at] < cutoff:
                break
            i = group[at]
            score = self._score(query, counts[i], int(factors[at]))
            if score >= cutoff:
                best.append((-score, ids[i] is None, ids[i] if ids[i] is not None else 0))
                best.sort()
                del best[self.k:]
                cutoff = self._cutoff(query)

    def _cutoff(self, query: int) -> int:
        best = self.best[query]
        return max(1, -best[-1][0]) if len(best) == self.k else 1


def _blocks(batches: Iterator[pd.DataFrame]) -> Iterator[tuple[list, list[Counter]]]:
    """Ids and word counts of documents, in blocks of bounded size."""
    ids, counts, held = [], [], 0
    for batch in batches:
        for key, text in zip(batch["id"].tolist(), batch["text"]):
            ids.append(None if pd.isna(key) else int(key))
            counts.append(Counter(words_of(text)))
            held += len(counts[-1])
            if len(ids) == _BLOCK_DOCUMENTS or held >= _BLOCK_WORDS:
                yield ids, counts
                ids, counts, held = [], [], 0
    yield ids, counts


def corpus_statistics(texts: DataFrame, words: set[str]) -> tuple[int, int, dict[str, int]]:
    """Documents with a word, all their words, and the documents that have each of ``words``.

    Only these sums reach the driver; ``text`` is the column read.
    """
    shared = texts.sparkSession.sparkContext.broadcast(words)

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        having, documents, total = Counter(), 0, 0
        for batch in batches:
            for text in batch["text"]:
                found = words_of(text)
                documents += bool(found)
                total += len(found)
                having.update(shared.value.intersection(found))
        # No word has a blank, so these two names are free.
        having[" documents"], having[" words"] = documents, total
        yield pd.DataFrame({"word": list(having), "n": list(having.values())})

    sums = (texts.select("text").mapInPandas(count, "word string, n long")
            .groupBy("word").agg(F.sum("n").alias("n")))
    found = {r["word"]: r["n"] for r in sums.collect()}
    return found.pop(" documents", 0), found.pop(" words", 0), found


def search(documents: DataFrame, items: DataFrame, k: int = 10, id_col: str = "doc_id",
           text_col: str = "text", item_col: str = "item_id",
           item_text_col: str = "text") -> DataFrame:
    """The ``k`` documents with the highest score above 0 for each item.

    Columns: the item's id, ``rank`` from 1, the document's id (a whole number),
    ``score``. Rarer words weigh more, and repeats within a document add less and
    less, the less so the longer the document is. Equal scores are ranked by
    ascending document id, null last.

    A null or empty text has no words: such documents are never found and such
    items find nothing. Each row counts as a document of its own, repeated ones
    too; of items with the same id one counts (the largest text), and items without
    an id are left out. Other columns are not used. Empty tables give no rows.
    Items are searched in blocks of bounded number, each against all documents.
    """
    spark = documents.sparkSession
    texts = documents.select(F.col(f"`{id_col}`").cast("long").alias("id"),
                             F.col(f"`{text_col}`").alias("text"))
    asked = (items.select(F.col(f"`{item_col}`").alias("item"),
                          F.col(f"`{item_text_col}`").alias("text")).dropna()
             .groupBy("item").agg(F.max("text").alias("text")))
    block = F.pmod(F.xxhash64("item"), F.lit(math.ceil(asked.count() / _QUERY_BLOCK) or 1))
    asked = asked.withColumn("block", block)
    found, item_type = None, items.schema[item_col].dataType
    for (number,) in asked.select("block").distinct().orderBy("block").collect():
        rows = asked.where(F.col("block") == number).orderBy("item").collect()
        names = spark.createDataFrame([(i, r["item"]) for i, r in enumerate(rows)],
                                      T.StructType([T.StructField("query", T.LongType()),
                                                    T.StructField("item", item_type)]))
        part = _search_block(texts, names, [Counter(words_of(r["text"])) for r in rows], k)
        found = part if found is None else found.unionByName(part)
    if found is None:
        found = asked.select("item", F.lit(0).cast("long").alias("id"),
                             F.lit(0).cast("long").alias("score")).limit(0)
    order = Window.partitionBy("item").orderBy(F.desc("score"), F.asc_nulls_last("id"))
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select(F.col("item").alias(item_col), "rank", F.col("id").alias(id_col), "score"))


def _search_block(texts: DataFrame, names: DataFrame, queries: list[Counter], k: int) -> DataFrame:
    spark = texts.sparkSession
    total, words, having = corpus_statistics(texts, set().union(*queries))
    weights = {w: word_weight(total, n) for w, n in having.items()}
    shared = spark.sparkContext.broadcast((queries, weights))

    def best(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        asked, weight_of = shared.value
        task = BlockSearch(asked, weight_of, total, words, k)
        for ids, counts in _blocks(batches):
            task.add(ids, counts)
        rows = [(query, None if missing else key, -score)
                for query, entries in enumerate(task.best) for score, missing, key in entries]
        frame = pd.DataFrame(rows, columns=["query", "id", "score"])
        yield frame.astype({"query": "int64", "id": "Int64", "score": "int64"})

    return (texts.mapInPandas(best, "query long, id long, score long")
            .join(F.broadcast(names), "query").select("item", "id", "score"))
