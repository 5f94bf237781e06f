"""Sets of word shingles as 64-bit hashes, computed with numpy for many texts at once."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np

WORDS = 5
_BLOCK_BYTES = 1 << 20

_SPACE = np.isin(np.arange(256), list(b" \t\n\x0b\f\r"))
_FOLD = np.arange(256, dtype=np.uint64) + 32 * ((np.arange(256) >= 65) & (np.arange(256) <= 90))


def mix(x: np.ndarray) -> np.ndarray:
    """Spreads 64-bit integers evenly; different ones stay different."""
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB), (31, 1)):
        x = (x ^ (x >> np.uint64(shift))) * np.uint64(factor)
    return x


_BYTE = mix(_FOLD.astype(np.uint64) + np.uint64(1))
_PLACE = mix(np.arange(1, WORDS + 1, dtype=np.uint64)) | np.uint64(1)


def _powers(count: int) -> np.ndarray:
    return np.multiply.accumulate(np.full(count, 0x9E3779B97F4A7C15, dtype=np.uint64))


def _block_sets(texts: list[bytes]) -> Iterator[np.ndarray]:
    data = np.frombuffer(b"\n".join([*texts, b""]), dtype=np.uint8)
    space = _SPACE[data]
    edge = np.diff(space.astype(np.int8), prepend=1)
    starts, ends = np.flatnonzero(edge == -1), np.flatnonzero(edge == 1)
    lengths = ends - starts
    first = np.cumsum(lengths) - lengths
    place = np.arange(lengths.sum()) - np.repeat(first, lengths)
    words = np.empty(0, dtype=np.uint64)
    if len(starts):
        powers = _powers(int(lengths.max()))
        words = mix(np.add.reduceat(_BYTE[data[~space]] * powers[place], first))
    padded = np.concatenate([words, np.zeros(WORDS, dtype=np.uint64)])
    full = mix(sum(padded[i:i + len(words)] * _PLACE[i] for i in range(WORDS)))
    bounds = np.searchsorted(starts, np.cumsum([0, *(len(t) + 1 for t in texts)]))
    for low, high in zip(bounds, bounds[1:]):
        if high - low >= WORDS:
            yield np.unique(full[low:high - WORDS + 1])
        else:
            short = (words[low:high] * _PLACE[:high - low]).sum(dtype=np.uint64, keepdims=True)
            yield mix(short + np.uint64(high - low)) if high > low else words[:0]


def shingle_sets(texts: Iterable[str | None]) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text.

    Words are runs of anything but ASCII white space, with A-Z lower-cased. A
    text of fewer than five words is one shingle; without words it has none.
    """
    block, size = [], 0
    for text in texts:
        block.append((text or "").encode())
        size += len(block[-1])
        if size > _BLOCK_BYTES:
            yield from _block_sets(block)
            block, size = [], 0
    if block:
        yield from _block_sets(block)
