"""Packing of documents into training sequences of several context sizes.

Each document is routed by length. Whole windows of the largest context are cut
from its front; what is left goes to the smallest context that holds it. The
contexts are packed from the longest to the shortest: a piece opens a window of
its context, the gap behind it is filled with the largest pieces of shorter
contexts that fit, and the last bit of the gap with the head of one more piece.
So every window is full. The tokens that are left when a task's input ends are
cut at powers of two, so they need no padding either.

Windows are dealt to step groups of equal token budgets, longest first and each
to the emptiest group, so that every training step gets a like mix of contexts.

The documents are first dealt evenly over the tasks: a file with few row groups
would otherwise leave most cores without work. A task then packs its documents in
blocks of bounded size, so that no group grows with the data.
"""

from __future__ import annotations

import heapq
from bisect import bisect_right, insort
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from starfold.llm.vocabulary import encode, json_encoding, read_vocabulary

CONTEXTS = (256, 512, 1024, 2048)
STEP_TOKENS = 32 * 2048

# A piece is (length, document number, start in the document).
Piece = tuple[int, int, int]


class TierPacker:
    """Packs pieces of documents into full windows of the given context sizes."""

    def __init__(self, contexts: tuple[int, ...] = CONTEXTS):
        self.contexts = tuple(sorted(contexts))
        self.tiers: dict[int, list[Piece]] = {c: [] for c in self.contexts}

    def _route(self, piece: Piece) -> None:
        if piece[0]:
            insort(self.tiers[next(c for c in self.contexts if c >= piece[0])], piece)

    def add(self, document: int, length: int) -> Iterator[list[Piece]]:
        """Routes one document; yields the largest windows that it fills alone."""
        largest = self.contexts[-1]
        for start in range(0, length - largest + 1, largest):
            yield [(largest, document, start)]
        self._route((length % largest, document, length - length % largest))

    def _take(self, gap: int, context: int) -> Piece | None:
        """The largest piece up to ``gap``, else the head of a piece cut to fit."""
        shorter = [self.tiers[c] for c in self.contexts[::-1] if c <= context]
        for tier in shorter:
            if at := bisect_right(tier, (gap, float("inf"), 0)):
                return tier.pop(at - 1)
        for tier in shorter[::-1]:
            if tier:
                length, document, start = tier.pop(0)
                self._route((length - gap, document, start + gap))
                return gap, document, start
        return None

    def windows(self) -> Iterator[list[Piece]]:
        """Full windows, until what is left can't fill one of its context."""
        left: list[Piece] = []
        for context in self.contexts[::-1]:
            while self.tiers[context]:
                window, gap = [], context
                while gap and (piece := self._take(gap, context)):
                    window.append(piece)
                    gap -= piece[0]
                if gap:
                    left += window
                else:
                    yield window
        for piece in left:
            self._route(piece)

    def rest(self) -> Iterator[list[Piece]]:
        """What is left, cut into windows whose lengths are powers of two."""
        pieces = [p for c in self.contexts for p in self.tiers[c]]
        self.tiers = {c: [] for c in self.contexts}
        total = sum(p[0] for p in pieces)
        while total:
            gap = min(self.contexts[-1], 1 << (total.bit_length() - 1))
            total -= gap
            window = []
            while gap:
                length, document, start = pieces.pop()
                used = min(gap, length)
                window.append((used, document, start))
                gap -= used
                if used < length:
                    pieces.append((length - used, document, start + used))
            yield window


def step_groups(lengths: list[int], budget: int = STEP_TOKENS) -> list[int]:
    """The step group of each window: groups get about equal numbers of tokens."""
    groups = [(0, g) for g in range(max(1, round(sum(lengths) / budget)))]
    chosen = [0] * len(lengths)
    for i in sorted(range(len(lengths)), key=lambda i: -lengths[i]):
        tokens, group = groups[0]
        heapq.heapreplace(groups, (tokens + lengths[i], group))
        chosen[i] = group
    return chosen


def pack(df: DataFrame, vocabulary: str, end_token: int, id_col: str = "doc_id",
         text_col: str = "text", contexts: tuple[int, ...] = CONTEXTS,
         step_tokens: int = STEP_TOKENS, block_tokens: int = 1 << 21) -> DataFrame:
    """One row per piece of a document in a training sequence.

    A document is its text's tokens by the JSON vocabulary file, then
    ``end_token``; a null text is empty, so it is that token alone. Columns:
    the id column, ``start`` and ``length`` of the piece in its document,
    ``doc_tokens``, ``sequence_id``, ``offset`` in the sequence,
    ``sequence_tokens``, ``step_group``, and ``tokens`` (little-endian unsigned
    32-bit ids). Repeated rows are packed as often as they occur. Other columns
    of ``df`` are not carried. An empty table gives no rows.
    """
    shared = df.sparkSession.sparkContext.broadcast(read_vocabulary(vocabulary))
    schema = T.StructType([df.schema[id_col]]
                          + [T.StructField(c, T.LongType()) for c in _PIECE_COLUMNS]
                          + [T.StructField("tokens", T.BinaryType())])

    arrow_schema = to_arrow_schema(schema)

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = json_encoding(shared.value)
        packer = TierPacker(contexts)
        documents: dict[int, tuple[object, np.ndarray]] = {}
        full: list[list[Piece]] = []
        # Ids are unique over all tasks: the partition number above a count.
        first = TaskContext.get().partitionId() << 40
        sequence, group, held, number = first, first, 0, 0

        def block() -> pa.RecordBatch:
            nonlocal sequence, group, full
            rows = []
            lengths = [sum(p[0] for p in window) for window in full]
            steps = step_groups(lengths, step_tokens)
            for window, tokens, step in zip(full, lengths, steps):
                offset = 0
                for length, document, start in window:
                    key, ids = documents[document]
                    rows.append((key, start, length, len(ids), sequence, offset, tokens,
                                 group + step, ids[start:start + length].tobytes()))
                    offset += length
                sequence += 1
            group += max(steps, default=-1) + 1
            full = []
            columns = zip(*rows) if rows else [[]] * len(arrow_schema)
            return pa.RecordBatch.from_arrays(
                [pa.array(c, f.type) for c, f in zip(columns, arrow_schema)], schema=arrow_schema)

        for batch in batches:
            for key, text in zip(*(c.to_pylist() for c in batch.columns)):
                ids = np.append(encode(encoding, text or ""), end_token).astype("<u4")
                documents[number] = key, ids
                full += packer.add(number, len(ids))
                number += 1
                held += len(ids)
                if held >= block_tokens:
                    full += packer.windows()
                    yield block()
                    open_ = {p[1] for tier in packer.tiers.values() for p in tier}
                    documents = {d: documents[d] for d in open_}
                    held = 0
        full += packer.windows()
        full += packer.rest()
        yield block()

    texts = df.select(F.col(f"`{id_col}`"), F.col(f"`{text_col}`"))
    tasks = max(texts.rdd.getNumPartitions(), 4 * df.sparkSession.sparkContext.defaultParallelism)
    return texts.repartition(tasks).mapInArrow(packed, schema)


_PIECE_COLUMNS = ("start", "length", "doc_tokens", "sequence_id", "offset", "sequence_tokens",
                  "step_group")
