"""Language identification with hyperdimensional n-gram profiles.

Every letter has a random vector of +1 and -1, derived from its code point. A
trigram's vector binds (multiplies) its three letters' vectors, each permuted
(rotated) by its place, so the order of letters counts. A text's profile
bundles (adds) the vectors of all its trigrams, and a language's prototype
bundles the profiles of its training texts. A text gets the language whose
prototype has the largest cosine with the text's profile.

Runs of anything but letters count as one blank. Training is one pass: tasks
send one partial prototype per language, whatever the number of texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starfold.llm.shingles import mix

DIMENSIONS = 1024
UNDETERMINED = "und"

_BLANK = 32
_SLICE = 4096  # trigram vectors held at once
_BLOCK_LETTERS = 1 << 19  # letters profiled at once


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    """For each code point, whether it is a letter."""
    return np.array([chr(c).isalpha() for c in range(0x110000)])


def letter_vectors(code_points: np.ndarray) -> np.ndarray:
    """One row of +1 and -1 per code point: bits of a seeded 64-bit mixing function."""
    word = np.arange(DIMENSIONS // 64, dtype=np.uint64)
    x = (code_points.astype(np.uint64)[:, None] << np.uint64(16)) + word + np.uint64(1)
    x = mix(x)
    bits = np.unpackbits(x.view(np.uint8), axis=1)
    return bits.astype(np.int8) * 2 - 1


def _letter_codes(text: str) -> np.ndarray:
    """Code points of the lower-cased text, with one blank for each run of other characters."""
    codes = np.frombuffer(text.lower().encode("utf-32-le"), dtype=np.uint32)
    letter = _letters()[codes]
    if not letter.any():
        return codes[:0]
    codes = np.where(letter, codes, np.uint32(_BLANK))[letter | np.r_[True, letter[:-1]]]
    return np.pad(codes, 1, constant_values=_BLANK)


def _trigrams(codes: np.ndarray) -> np.ndarray:
    """Trigrams as integers (21 bits per character)."""
    codes = codes.astype(np.int64)
    return codes[:-2] << 42 | codes[1:-1] << 21 | codes[2:]


def profiles(texts: list[str | None]) -> np.ndarray:
    """One profile per text; the profile of a text without letters is zero."""
    codes = [_letter_codes(t or "") for t in texts]
    if len(texts) > 1 or len(codes[0]) <= _BLOCK_LETTERS:
        return _profiles([_trigrams(c) for c in codes])
    return sum(_profiles([_trigrams(codes[0][at:at + _BLOCK_LETTERS + 2])])
               for at in range(0, len(codes[0]) - 2, _BLOCK_LETTERS))


def _profiles(grams: list[np.ndarray]) -> np.ndarray:
    texts = grams
    distinct, index = np.unique(np.concatenate(grams), return_inverse=True)
    row = np.repeat(np.arange(len(texts)), [len(g) for g in grams])
    order = np.argsort(index, kind="stable") if len(distinct) > _SLICE else slice(None)
    index, row = index[order], row[order]
    result = np.zeros((len(texts), DIMENSIONS), dtype=np.float32)
    for low in range(0, len(distinct), _SLICE):
        part = distinct[low:low + _SLICE]
        inside = slice(*np.searchsorted(index, (low, low + _SLICE))) \
            if len(distinct) > _SLICE else slice(None)
        counts = np.bincount(row[inside] * len(part) + index[inside] - low,
                             minlength=len(texts) * len(part)).reshape(len(texts), len(part))
        bound = np.ones((len(part), DIMENSIONS), dtype=np.int8)
        for place, shift in enumerate((42, 21, 0)):
            characters, which = np.unique(part >> shift & 0x1FFFFF, return_inverse=True)
            bound *= np.roll(letter_vectors(characters), place, axis=1)[which]
        result += counts.astype(np.float32) @ bound.astype(np.float32)
    return result


def _blocks(texts: pd.Series) -> Iterator[slice]:
    """Slices of at most 256 texts and, but for a single long text, of bounded size."""
    start = letters = 0
    for i, text in enumerate(texts):
        letters += len(text or "")
        if i - start == 256 or i > start and letters > _BLOCK_LETTERS:
            yield slice(start, i)
            start, letters = i, len(text or "")
    yield slice(start, len(texts))


def train_prototypes(df: DataFrame, text_col: str = "text",
                     label_col: str = "lang") -> dict[str, np.ndarray]:
    """The unit prototype of each label, from every row with a text and a label.

    Texts of any length count whole. Without any such row there is no prototype.

    The result has one vector per language; it is all that reaches the driver.
    """
    def bundle(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums: dict[str, np.ndarray] = {}
        for batch in batches:
            for part in _blocks(batch["text"]):
                rows = batch.iloc[part]
                vectors = profiles(list(rows["text"]))
                for label, at in rows.groupby("label").indices.items():
                    sums[label] = sums.get(label, 0) + vectors[at].sum(axis=0, dtype=np.float64)
        if sums:
            yield pd.DataFrame({"label": list(sums), "vector": list(sums.values())})

    labelled = df.select(F.col(f"`{text_col}`").alias("text"),
                         F.col(f"`{label_col}`").alias("label")).dropna()
    parts = (labelled.mapInPandas(bundle, "label string, vector array<double>")
             .select("label", F.posexplode("vector").alias("dimension", "value"))
             .groupBy("label", "dimension").agg(F.sum("value").alias("value"))
             .groupBy("label").agg(F.sort_array(F.collect_list(F.struct("dimension", "value")))
                                   .getField("value").alias("vector")))
    vectors = {r["label"]: np.array(r["vector"]) for r in parts.orderBy("label").collect()}
    return {k: (v / np.linalg.norm(v)).astype(np.float32) for k, v in vectors.items() if v.any()}


def with_language(df: DataFrame, prototypes: dict[str, np.ndarray], text_col: str = "text",
                  lang_col: str = "lang_pred", score_col: str = "score") -> DataFrame:
    """``df`` with the predicted language of each text and its cosine (0 to 1).

    A text that is null or has no letter gets ``und`` and 0, as do all texts
    when there is no prototype. Every row and other column stays.
    """
    names = np.array([*prototypes, UNDETERMINED])
    matrix = np.stack([*prototypes.values(), np.zeros(DIMENSIONS, dtype=np.float32)], axis=1)

    @F.pandas_udf("lang string, score double")
    def predict(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            found, scores = [], []
            for part in _blocks(texts):
                vectors = profiles(list(texts.iloc[part]))
                length = np.linalg.norm(vectors, axis=1)
                cosine = vectors @ matrix / np.maximum(length, 1e-9)[:, None]
                cosine[:, -1] = np.where(length > 0, -2, 2)
                best = cosine.argmax(axis=1)
                found.append(names[best])
                scores.append(np.where(length > 0, cosine.max(axis=1).clip(0, 1), 0))
            yield pd.DataFrame({"lang": np.concatenate(found), "score": np.concatenate(scores)})

    result = "__language"
    return (df.withColumn(result, predict(F.col(f"`{text_col}`")))
            .withColumns({lang_col: F.col(result)["lang"], score_col: F.col(result)["score"]})
            .drop(result))
