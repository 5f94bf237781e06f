"""Byte-level BPE as finite-state machines that are built while they run.

Encoding. Merging by rank has two properties: dropping the last token of an
encoding leaves the encoding of the remaining bytes, and a sequence of tokens
is an encoding if each neighbouring pair is one. So a machine can read a text
byte by byte with nothing but hypotheses "after token p, the bytes u of the
next token have been read". On each byte at most one hypothesis completes a
token that may follow its p. A deterministic state is a set of hypotheses;
states and transitions are made when a text first needs them. Tokens are given
out as soon as all live hypotheses share them, which the longest token bounds.

Decoding. A second machine reads tokens and keeps the bytes of a character
that isn't complete yet as its state, so text can be given out token by token.
"""

from __future__ import annotations

from array import array
from collections.abc import Iterator
from contextlib import suppress
from functools import lru_cache
from itertools import islice

import numpy as np
import pandas as pd
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starfold.llm.vocabulary import SPLIT_PATTERN, parse_ranks, read_vocabulary

_NEVER = 1 << 62
# Bounds of what a worker remembers; beyond them it starts afresh.
_MOST_TRANSITIONS = 400_000
_MOST_PAIRS = 400_000
_MOST_PIECES = 300_000
_TOKEN_BITS = 24
_SLICE = 100
_BYTES = [bytes((byte,)) for byte in range(256)]


class MergeEncoder:
    """Encodes byte strings by the ranks of a vocabulary.

    States are numbers. One table maps (state, byte) to the next state and the token
    that the byte completes, packed in one number.
    """

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.pieces = {i: token for token, i in ranks.items()}
        self.widths = {i: len(token) for token, i in ranks.items()}
        self.heads = {token[:n] for token in ranks for n in range(1, len(token) + 1)}
        self.longest = max(map(len, ranks))
        self.edges: dict[int, tuple | None] = {}
        self.follows: dict[int, bool] = {}  # neighbouring tokens, packed in one number
        self._clear()

    def _clear(self) -> None:
        self.table: dict[int, int] = {}
        self.live: list[tuple[tuple[int | None, bytes], ...]] = [((None, b""),)]
        self.numbers = {self.live[0]: 0}

    def _edges(self, token: int) -> tuple[list[tuple[bytes, int, int]], ...] | None:
        """The symbols at a token's left and at its right edge while it is merged.

        Each comes with the ranks from and until which it stands there. None if
        merging the token's bytes doesn't give the token.
        """
        if token not in self.edges:
            data, time = self.pieces[token], -1
            parts = [data[i:i + 1] for i in range(len(data))]
            left, right = [(parts[0], -1)], [(parts[-1], -1)]
            while len(parts) > 1:
                rank, at = min((self.ranks.get(a + b, _NEVER), i)
                               for i, (a, b) in enumerate(zip(parts, parts[1:])))
                if rank == _NEVER:
                    break
                parts[at:at + 2] = [parts[at] + parts[at + 1]]
                time = max(time, rank)
                if at == 0:
                    left.append((parts[0], time))
                if at == len(parts) - 1:
                    right.append((parts[-1], time))
            self.edges[token] = None if len(parts) > 1 else tuple(
                [(symbol, since, until) for (symbol, since), (_, until)
                 in zip(edge, [*edge[1:], (b"", _NEVER)])] for edge in (left, right))
        return self.edges[token]

    def _may_follow(self, last: int | None, token: int) -> bool:
        """Whether no merge ever joins the edges of two neighbouring tokens."""
        edges = self._edges(token)
        if last is None or edges is None:
            return edges is not None
        for a, a_since, a_until in self._edges(last)[1]:
            for b, b_since, b_until in edges[0]:
                rank = self.ranks.get(a + b)
                # Of equal merges the leftmost is done first.
                if rank is not None and (when := max(rank, a_since, b_since)) < a_until \
                        and when <= b_until and when < _NEVER:
                    return False
        return True

    def _completes(self, last: int | None, token: int) -> bool:
        """:meth:`_may_follow`, remembered: many states ask for the same two tokens."""
        pair = (-1 if last is None else last) << _TOKEN_BITS | token
        if (known := self.follows.get(pair)) is None:
            if len(self.follows) >= _MOST_PAIRS:
                self.follows.clear()
            known = self.follows[pair] = self._may_follow(last, token)
        return known

    def _step(self, state: int, byte: int) -> int:
        end, ranks, heads = _BYTES[byte], self.ranks, self.heads
        done, grown = None, []
        for last, head in self.live[state]:
            head += end
            if head in heads:  # every token is a head too
                grown.append((last, head))
                if done is None and (token := ranks.get(head)) is not None \
                        and self._completes(last, token):
                    done = token
        after = (*grown, (done, b""))
        number = self.numbers.setdefault(after, len(self.live))
        if number == len(self.live):
            self.live.append(after)
        self.table[state << 8 | byte] = step = number << _TOKEN_BITS | done
        return step

    def tokens(self, data: bytes) -> Iterator[int]:
        """The ids of one match of the split pattern, with bounded lookahead."""
        if len(self.table) > _MOST_TRANSITIONS:
            self._clear()
        if (whole := self.ranks.get(data)) is not None:
            yield whole
            return
        known, token = self.table.get, (1 << _TOKEN_BITS) - 1
        state, ends, block = 0, [], 16 * self.longest
        for low in range(0, len(data), block):
            for byte in data[low:low + block]:
                step = known(state << 8 | byte) or self._step(state, byte)
                state = step >> _TOKEN_BITS
                ends.append(step & token)
            sure = len(ends) if low + block >= len(data) else self._common(state, ends)
            at, ids = sure, []
            while at:
                ids.append(ends[at - 1])
                at -= self.widths[ids[-1]]
            yield from reversed(ids)
            del ends[:sure]

    def _common(self, state: int, ends: list[int]) -> int:
        """How many bytes have tokens that all live hypotheses share."""
        places = {len(ends) - len(head) for _, head in self.live[state]}
        while len(places) > 1:
            at = max(places)
            places.remove(at)
            places.add(at - self.widths[ends[at - 1]])
        return places.pop()


class StreamDecoder:
    """Decodes token ids to text; bytes that are no UTF-8 become U+FFFD.

    The state is what has been read of an incomplete character.
    """

    def __init__(self, pieces: dict[int, bytes]):
        self.pieces = pieces
        self.steps: dict[tuple[bytes, int], tuple[bytes, str]] = {}
        self.whole: dict[int, str] = {}  # tokens that are text by themselves
        for token, data in pieces.items():
            with suppress(UnicodeDecodeError):
                self.whole[token] = data.decode()

    def _step(self, pending: bytes, token: int) -> tuple[bytes, str]:
        data = pending + self.pieces[token]
        cut = len(data)
        for back in range(1, min(3, len(data)) + 1):
            lead = data[-back]
            if lead >= 0xC0:
                needed = 2 if lead < 0xE0 else 3 if lead < 0xF0 else 4
                cut -= back if needed > back else 0
            if lead < 0x80 or lead >= 0xC0:
                break
        if len(self.steps) >= _MOST_PIECES:
            self.steps.clear()
        self.steps[pending, token] = step = data[cut:], data[:cut].decode(errors="replace")
        return step

    def texts(self, ids: list[int]) -> Iterator[str]:
        pending, whole, steps = b"", self.whole, self.steps
        for token in ids:
            if not pending and (text := whole.get(token)) is not None:
                yield text
            else:
                pending, text = steps.get((pending, token)) or self._step(pending, token)
                yield text
        if pending:
            yield pending.decode(errors="replace")


class PieceEncoder(dict):
    """Maps a match of the split pattern to its ids, as 32-bit integers in a byte string.

    It remembers the latest; a byte string takes a third of the memory of a tuple.
    """

    def __init__(self, ranks: dict[bytes, int]):
        self.machine = MergeEncoder(ranks)

    def __missing__(self, piece: str) -> bytes:
        ids = array("i", self.machine.tokens(piece.encode())).tobytes()
        if len(self) >= _MOST_PIECES:
            self.clear()
        if len(piece) <= 64:
            self[piece] = ids
        return ids


@lru_cache(maxsize=1)
def _decoder(data: bytes) -> StreamDecoder:
    return StreamDecoder({i: token for token, i in parse_ranks(data).items()})


@lru_cache(maxsize=1)
def _encoder(data: bytes) -> PieceEncoder:
    return PieceEncoder(parse_ranks(data))


def encode_text(text: str, pieces: PieceEncoder, pattern: regex.Pattern) -> np.ndarray:
    """Splits and encodes a text, a bounded number of matches at a time."""
    if len(text) < 1 << 20:
        return np.frombuffer(b"".join(map(pieces.__getitem__, pattern.findall(text))), np.int32)
    matches, parts = (m[0] for m in pattern.finditer(text)), []
    while part := list(islice(matches, 1 << 16)):
        parts.append(b"".join(map(pieces.__getitem__, part)))
    return np.frombuffer(b"".join(parts), np.int32)


def with_round_trip(df: DataFrame, ranks: str, text_col: str = "text",
                    out_col: str = "round_trip", pattern: str = SPLIT_PATTERN) -> DataFrame:
    """``df`` with a struct of ``token_ids`` and the text ``decoded`` from them.

    The same as :func:`with_token_ids` and :func:`with_decoded_text` one after the
    other, but each task needs only one Python worker and one vocabulary.
    """
    shared = df.sparkSession.sparkContext.broadcast(read_vocabulary(ranks))

    @F.arrow_udf("token_ids array<int>, decoded string")
    def both(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        pieces, matcher = _encoder(shared.value), regex.compile(pattern)
        decoder = _decoder(shared.value)
        for texts in batches:
            for low in range(0, len(texts), _SLICE):  # few texts at once, to save memory
                part = texts.slice(low, _SLICE).to_pylist()
                ids = [encode_text(t or "", pieces, matcher) for t in part]
                decoded = ["".join(decoder.texts(i.tolist())) for i in ids]
                yield pa.StructArray.from_arrays(
                    [pa.array(ids, pa.list_(pa.int32())), pa.array(decoded, pa.string())],
                    names=["token_ids", "decoded"])

    return df.withColumn(out_col, both(F.col(f"`{text_col}`")))


def with_token_ids(df: DataFrame, ranks: str, text_col: str = "text",
                   out_col: str = "token_ids", pattern: str = SPLIT_PATTERN) -> DataFrame:
    """``df`` with the token ids of each text by the rank file, as an array.

    Each match of ``pattern`` is encoded on its own; there are no special
    tokens. A null text is empty and has no ids. Rows and other columns stay.
    """
    shared = df.sparkSession.sparkContext.broadcast(read_vocabulary(ranks))

    @F.pandas_udf("array<int>")
    def encode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        pieces, matcher = _encoder(shared.value), regex.compile(pattern)
        for texts in batches:
            yield pd.Series([encode_text(t or "", pieces, matcher) for t in texts], dtype=object)

    return df.withColumn(out_col, encode(F.col(f"`{text_col}`")))


def with_decoded_text(df: DataFrame, ranks: str, ids_col: str = "token_ids",
                      out_col: str = "decoded") -> DataFrame:
    """``df`` with the text that each array of token ids stands for (null: empty)."""
    shared = df.sparkSession.sparkContext.broadcast(read_vocabulary(ranks))

    @F.pandas_udf("string")
    def decode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        decoder = _decoder(shared.value)
        for arrays in batches:
            yield pd.Series(["" if ids is None else "".join(decoder.texts(ids.tolist()))
                             for ids in arrays], dtype=object)

    return df.withColumn(out_col, decode(F.col(f"`{ids_col}`")))
