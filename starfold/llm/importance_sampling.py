"""A sample of documents that resembles a target text collection.

Word runs are hashed into buckets, and each bucket's share in the target is
compared with its share in all documents. A document's weight adds up the
logarithms of these ratios over its word runs; with a random number per document
added (Gumbel noise), the highest scores are a sample drawn by weight without
replacement.

Buckets come from an Aho-Corasick automaton. Its dictionary holds distinct words
with a delimiter on both sides; each carries the CRC-32 and the length of its
bytes. One scan of a text gives out these payloads word by word. The CRC of a run
of words follows from those of its neighbours, without reading the text again.
Words that the automaton doesn't know are found as gaps between its matches and
hashed at once; the usual ones among them are added to the dictionary now and then.
So each task learns the words of its own texts, in bounded memory, and what it
knows changes only its speed.
"""

from __future__ import annotations

import math
import string
import zlib
from collections import Counter
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starfold.operators.numbering import number_rows
from starfold.session import scratch_path

_WORD_BYTES = {*b"0123456789", *string.ascii_lowercase.encode(), *range(128, 256)}
# Maps A-Z to a-z, and every byte that is in no word to a blank.
_FOLD = bytes(b + 32 if 65 <= b <= 90 else b if b in _WORD_BYTES else 32 for b in range(256))
_BLOCK_BYTES = 1 << 19
# Words in the automaton, misses of a word before it gets there, and words whose hash is kept.
_MOST_WORDS, _USUAL, _MOST_REMEMBERED = 20_000, 4, 300_000


def _zero_byte_tables() -> np.ndarray:
    """Tables that append 1, 2, 4, ... zero bytes to data with a given CRC-32.

    A CRC is looked up byte by byte, so each table has 4 x 256 entries.
    """
    one = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        one = (one >> np.uint32(1)) ^ np.where(one & np.uint32(1), np.uint32(0xEDB88320),
                                               np.uint32(0))
    value = np.arange(256, dtype=np.uint32)
    tables = [np.stack([one, value, value << np.uint32(8), value << np.uint32(16)])]
    while len(tables) < 32:
        tables.append(_append_zeros(tables[-1], tables[-1]))
    return np.stack(tables)


def _append_zeros(table: np.ndarray, crc: np.ndarray) -> np.ndarray:
    parts = [table[i][(crc >> np.uint32(8 * i)) & np.uint32(255)] for i in range(4)]
    return parts[0] ^ parts[1] ^ parts[2] ^ parts[3]


_TABLES = _zero_byte_tables()


def joined_crc(left: np.ndarray, right: np.ndarray, right_bytes: np.ndarray) -> np.ndarray:
    """CRC-32 of joined byte strings, from those of both parts and the second's length."""
    for bit in range(int(right_bytes.max(initial=0)).bit_length()):
        left = np.where(right_bytes >> bit & 1, _append_zeros(_TABLES[bit], left), left)
    return left ^ right


class WordScanner:
    """Gives out the CRC-32 and length of each word of a text."""

    def __init__(self):
        self.payloads: dict[str, int] = {}
        self.missed: Counter[str] = Counter()
        self.automaton = ahocorasick.Automaton()
        self.scans, self.next_lesson = 0, 1
        self._learn(["a"])

    def _learn(self, words: list[str]) -> None:
        for word in words:
            self.automaton.add_word(f" {word} ", self._payload(word))
        self.automaton.make_automaton()

    def _payload(self, word: str) -> int:
        data = word.encode("latin-1")
        self.payloads[word] = payload = len(data) << 32 | zlib.crc32(data)
        return payload

    def _remember(self, words: list[str]) -> None:
        """Counts missed words; after 1, 2, 4, ... scans the usual ones are learnt."""
        self.missed.update(words)
        self.scans += 1
        if self.scans == self.next_lesson:
            self.next_lesson *= 2
            room = _MOST_WORDS - len(self.automaton)
            self._learn([w for w, n in self.missed.most_common(room) if n >= _USUAL])
            self.missed.clear()
        if len(self.payloads) > _MOST_REMEMBERED:
            self.payloads.clear()
            self.missed.clear()

    def scan(self, data: bytes) -> np.ndarray:
        """(``at``, ``crc``, ``bytes``) of each word, in order.

        ``data`` has only word bytes and blanks, and a blank at both ends.
        """
        text = data.decode("latin-1")  # one character per byte
        found = np.fromiter(self.automaton.iter(text), dtype=[("end", "i8"), ("payload", "i8")])
        size = found["payload"] >> 32
        # Each word ends before its closing blank. Gaps reach from blank to blank.
        opens = np.append(found["end"] - size - 1, len(data) - 1)
        closes = np.insert(found["end"], 0, 0)
        letters = np.concatenate([[0], np.cumsum(np.frombuffer(data, dtype=np.uint8) != 32)])
        gaps = np.flatnonzero(letters[opens] > letters[closes])
        places, words, payloads = [], [], self.payloads
        for at, end in zip(closes[gaps].tolist(), opens[gaps].tolist()):
            for word in text[at + 1:end].split(" "):
                at += 1
                if word:
                    places.append(at)
                    words.append(word)
                    at += len(word)
        missed = [payloads.get(word) or self._payload(word) for word in words]
        at = np.concatenate([found["end"] - size, np.array(places, dtype=np.int64)])
        payload = np.concatenate([found["payload"], np.array(missed, dtype=np.int64)])
        if places:
            order = np.argsort(at, kind="stable")
            at, payload = at[order], payload[order]
        self._remember(words)
        return np.rec.fromarrays([at, (payload & 0xFFFFFFFF).astype(np.uint32), payload >> 32],
                                 names="at,crc,bytes")


def buckets(texts: list[str | None], scanner: WordScanner, longest_run: int,
            count: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Blocks of texts: words of each text, and (text, bucket) of every word run."""
    block, size = [], 0
    for i, text in enumerate(texts):
        block.append((text or "").encode().translate(_FOLD))
        size += len(block[-1])
        if size >= _BLOCK_BYTES or i == len(texts) - 1:
            starts = np.cumsum([0, *(len(t) + 1 for t in block)])
            words = scanner.scan(b" " + b" ".join([*block, b""]))
            owner = np.searchsorted(starts, words["at"] - 1, side="right") - 1
            crc, owners, hashes = words["crc"], [owner], [words["crc"]]
            if longest_run > 1:
                after = joined_crc(np.full(len(words), zlib.crc32(b" "), dtype=np.uint32),
                                   words["crc"], words["bytes"])
            for run in range(1, longest_run):
                crc = joined_crc(crc[:-1], after[run:], words["bytes"][run:] + 1)
                inside = owner[:len(crc)] == owner[run:]
                owners.append(owner[:len(crc)][inside])
                hashes.append(crc[inside])
            yield (np.bincount(owner, minlength=len(block)), np.concatenate(owners),
                   np.concatenate(hashes).astype(np.int64) % count)
            block, size = [], 0


def bucket_counts(df: DataFrame, text_col: str, longest_run: int, count: int) -> np.ndarray:
    """How many word runs of all texts fall into each bucket."""
    def counted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        scanner, sums = WordScanner(), np.zeros(count, dtype=np.int64)
        for batch in batches:
            for _, _, found in buckets(list(batch["text"]), scanner, longest_run, count):
                sums += np.bincount(found, minlength=count)
        used = np.flatnonzero(sums)
        yield pd.DataFrame({"bucket": used, "n": sums[used]})

    sums = (df.select(F.col(f"`{text_col}`").alias("text"))
            .mapInPandas(counted, "bucket long, n long").groupBy("bucket").agg(F.sum("n")))
    result = np.zeros(count, dtype=np.int64)
    for bucket, n in sums.collect():
        result[bucket] = n
    return result


def bucket_gains(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Each bucket's log ratio of target to source share, times 1000 and rounded down."""
    count, all_source, all_target = len(source), int(source.sum()), int(target.sum())
    return np.array([math.floor(1000 * math.log(
        (t + 1) * (all_source + count) / ((s + 1) * (all_target + count))))
        for s, t in zip(source.tolist(), target.tolist())], dtype=np.int64)


def random_number(id_col: Column, seed: int) -> Column:
    """Gumbel noise times 1000, rounded down: the same for equal seeds and ids."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(id_col.cast("string"), F.lit(""))), 256)
    h = F.conv(F.substring(digest, 1, 8), 16, 10).cast("long")
    return F.floor(-1000 * F.log(-F.log((h + F.lit(0.5)) / F.lit(4294967296.0))))


def resample(df: DataFrame, target: DataFrame, share: int = 10, least_words: int = 20,
             longest_run: int = 1, bucket_count: int = 10_000, seed: int = 2024,
             id_col: str = "doc_id", text_col: str = "text",
             target_text_col: str = "text") -> DataFrame:
    """Draws ``share`` percent of the documents, so that they resemble ``target``.

    Only documents of at least ``least_words`` words are drawn. Returns every
    document's id, ``n_features`` (its runs of up to ``longest_run`` words),
    ``weight``, ``score``, and ``rank`` among the drawn ones, null for the others.
    Ties go to the smaller id.

    A null or empty text has no features and weight 0. Repeated rows are documents
    of their own. Texts of any length are read whole. An empty target is a target
    without words; an empty table gives an empty one. Other columns are not carried.
    """
    gains = bucket_gains(bucket_counts(df, text_col, longest_run, bucket_count),
                         bucket_counts(target, target_text_col, longest_run, bucket_count))
    shared = df.sparkSession.sparkContext.broadcast(gains)

    @F.pandas_udf("n_words long, n_features long, weight long")
    def weigh(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        scanner = WordScanner()
        for texts in batches:
            parts = [np.empty((0, 3), dtype=np.int64)]
            for words, owner, found in buckets(list(texts), scanner, longest_run, bucket_count):
                # Sums of doubles are exact here: they stay far below 2 ** 53.
                weight = np.bincount(owner, weights=shared.value[found], minlength=len(words))
                parts.append(np.stack([words, np.bincount(owner, minlength=len(words)),
                                       weight.astype(np.int64)], axis=1))
            yield pd.DataFrame(np.concatenate(parts), columns=["n_words", "n_features", "weight"])

    # Stored, as sorting by range reads its input twice.
    folder = scratch_path(df.sparkSession, "weighed")
    (df.select(F.col(f"`{id_col}`").alias("id"), weigh(F.col(f"`{text_col}`")).alias("m"))
     .select("id", (F.col("m.n_words") >= least_words).alias("eligible"), "m.n_features",
             "m.weight").write.parquet(folder))
    weighed = df.sparkSession.read.parquet(folder)
    drawn = weighed.agg(F.count_if("eligible")).first()[0] * share // 100
    scored = weighed.withColumn("score", F.col("weight") + random_number(F.col("id"), seed))
    ranked = number_rows(scored, F.desc("eligible"), F.desc("score"), F.asc_nulls_last("id"),
                         out_col="rank")
    return ranked.select(F.col("id").alias(id_col), "n_features", "weight", "score",
                         F.when(F.col("rank") <= drawn, F.col("rank")).alias("rank"))
