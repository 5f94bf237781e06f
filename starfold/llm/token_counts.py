"""Exact token counts of whole texts, huge ones included.

Texts up to ``chunk_chars`` are encoded in one piece. A longer text is encoded
in chunks. The last ``overlap_chars`` of a chunk are encoded a second time as
the beginning of what follows, and the two encodings are spliced at a token
boundary that both have and that no other context can move: a white-space
character after a visible ASCII character. No token spans such a place, since
white space only ever begins a match of the split pattern or forms one, so the
counts left and right of it add up to that of the whole text. Where an overlap
has no such boundary, chunk and overlap are doubled and tried again, so a text
without any white space is still counted exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starfold.llm.vocabulary import encode, json_encoding, read_vocabulary, token_widths

_SPACES = frozenset(b" \t\n\r\x0b\x0c")


def _stable(data: bytes, at: int) -> bool:
    return 0 < at < len(data) and data[at] in _SPACES and 0x21 <= data[at - 1] <= 0x7E


def count_text(text: str, encode_text, widths: np.ndarray, chunk_chars: int,
               overlap_chars: int) -> int:
    """Tokens of one text; ``encode_text`` maps a string to an array of ids."""
    total, start, size, overlap = 0, 0, chunk_chars, overlap_chars
    while start + size < len(text):
        stop = start + size
        seam = max(start, stop - overlap)
        shared = text[seam:stop].encode()
        ends = np.cumsum(widths[encode_text(text[start:stop])])
        ends_again = np.cumsum(widths[encode_text(text[seam:stop])])
        before = int(ends[-1]) - len(shared)
        common = np.intersect1d(ends - before, ends_again)
        cut = next((int(at) for at in common[::-1] if _stable(shared, int(at))), None)
        if cut is None:
            size, overlap = 2 * size, 2 * overlap
            continue
        total += int(np.searchsorted(ends, before + cut, side="right"))
        start = seam + len(shared[:cut].decode())
        size, overlap = chunk_chars, overlap_chars
    return total + len(encode_text(text[start:]))


def with_token_counts(df: DataFrame, vocabulary: str, text_col: str = "text",
                      out_col: str = "n_tokens", chunk_chars: int = 1 << 16,
                      overlap_chars: int = 256) -> DataFrame:
    """``df`` with the number of tokens of each text by the JSON vocabulary file.

    All rows and columns stay (an earlier ``out_col`` is replaced). A null or
    empty text has 0 tokens.
    """
    shared = df.sparkSession.sparkContext.broadcast(read_vocabulary(vocabulary))

    @F.pandas_udf("long")
    def counts(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        encoding = json_encoding(shared.value)
        widths = token_widths(encoding)
        for texts in batches:
            yield pd.Series([count_text(t, lambda s: encode(encoding, s), widths,
                                        chunk_chars, overlap_chars) if t else 0
                             for t in texts], dtype="int64")

    return df.withColumn(out_col, counts(F.col(f"`{text_col}`")))
