"""Byte-level BPE vocabulary files, read once on the driver and broadcast to tasks.

A vocabulary file is a few MB whatever the corpus, so its bytes are broadcast;
each Python worker builds its encoder from them once.
"""

from __future__ import annotations

import base64
import json
import os
from functools import lru_cache

import numpy as np
import regex
import tiktoken

# The split pattern that byte-level vocabularies of this family are trained with.
SPLIT_PATTERN = (r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+""")


def vocabulary_path(name: str, folder: str | None = None) -> str:
    """The path of a vocabulary file; the folder defaults to ``TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def read_vocabulary(path: str) -> bytes:
    with open(path, "rb") as file:
        return file.read()


def parse_ranks(data: bytes) -> dict[bytes, int]:
    """Token bytes and ranks of a rank file (one base64 token and its rank per line)."""
    return {base64.b64decode(token): int(rank)
            for token, rank in (line.split() for line in data.splitlines() if line)}


def _byte_of_symbol() -> dict[str, int]:
    """JSON vocabularies write printable bytes as themselves and the rest from U+0100 on."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in set(printable)]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(hidden)}


@lru_cache(maxsize=2)
def json_encoding(data: bytes) -> tiktoken.Encoding:
    """The encoder of a JSON tokenizer file.

    It gives the ids that the file's own library gives without added begin or
    end tokens; strings of special tokens inside a text become those tokens.
    """
    spec = json.loads(data)
    special = {t["content"]: t["id"] for t in spec["added_tokens"]}
    byte_of = _byte_of_symbol()
    ranks = {bytes(byte_of[c] for c in token): i
             for token, i in spec["model"]["vocab"].items() if token not in special}
    return tiktoken.Encoding("json", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks,
                             special_tokens=special)


# The library's split fails on about a million white-space characters in a row.
_LONG_BLANK = regex.compile(r"[\t-\r \x85\xA0\u1680\u2000-\u200A\u2028\u2029\u202F\u205F\u3000]"
                            r"{100000,}+")


def encode(encoding: tiktoken.Encoding, text: str) -> np.ndarray:
    """The ids of a text, strings of special tokens included.

    Very long white space is cut out and encoded as the split pattern would have it:
    whole at the end of a text or before a special token, else without its last
    character, which may belong to what follows.
    """
    def ids(part: str) -> np.ndarray:
        return encoding.encode_to_numpy(part, allowed_special="all", disallowed_special=())

    if len(text) < 100_000 or not (blank := _LONG_BLANK.search(text)):
        return ids(text)
    parts, at = [], 0
    while blank:
        end, special = blank.end(), tuple(encoding.special_tokens_set)
        end -= end < len(text) and not text.startswith(special or ("\0\0",), end)
        parts += [ids(text[at:blank.start()]), np.array(encoding._core_bpe.encode_single_piece(
            text[blank.start():end].encode()), dtype=np.uint32)]
        at, blank = end, _LONG_BLANK.search(text, max(end, blank.end()))
    return np.concatenate([*parts, ids(text[at:])])


def token_widths(encoding: tiktoken.Encoding) -> np.ndarray:
    """Bytes that each token id stands for."""
    widths = np.zeros(encoding.max_token_value + 1, dtype=np.int64)
    for token, i in encoding._mergeable_ranks.items():
        widths[i] = len(token)
    for token, i in encoding._special_tokens.items():
        widths[i] = len(token.encode())
    return widths
