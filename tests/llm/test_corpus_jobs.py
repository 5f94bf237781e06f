"""The jobs over whole tables against the tokenizer libraries and brute force.

They run on tables with missing, empty and repeated values.
"""

from __future__ import annotations

import hashlib
import math
import re
import zlib
from collections import defaultdict

import numpy as np
import pytest
import tiktoken
from tokenizers import Tokenizer

from starfold.llm import jobs
from starfold.llm.vocabulary import SPLIT_PATTERN, parse_ranks, vocabulary_path


def sha256(data: bytes) -> str:
    return hashlib.sha256(data).hexdigest()


@pytest.fixture(scope="module")
def texts(spark, odd):
    rows = spark.read.parquet(f"{odd}/documents.parquet").select("doc_id", "text").collect()
    return [(r.doc_id, r.text or "") for r in rows]


def test_round_trip_digests(spark, odd, texts):
    with open(vocabulary_path("byte_bpe_multi_50k.tiktoken"), "rb") as file:
        library = tiktoken.Encoding("test", pat_str=SPLIT_PATTERN, special_tokens={},
                                    mergeable_ranks=parse_ranks(file.read()))
    want = []
    for doc_id, text in texts:
        ids = library.encode_ordinary(text)
        want.append((doc_id, len(ids), sha256(",".join(map(str, ids)).encode()), sha256(text.encode())))
    assert sorted(map(tuple, jobs.token_round_trip(spark, odd).collect())) == sorted(want)


def test_token_counts_and_packed_pieces(spark, odd, texts):
    library = Tokenizer.from_file(vocabulary_path("byte_bpe_50k.json"))
    ids = [library.encode(text, add_special_tokens=False).ids for _, text in texts]
    want = sorted((d, len(t.encode()), len(i), len(i) > 512) for (d, t), i in zip(texts, ids))
    assert sorted(map(tuple, jobs.document_token_counts(spark, odd).collect())) == want

    pieces, sequences = jobs.packed_sequences(spark, odd).collect(), defaultdict(list)
    known = {(d, len(i) + 1): np.array([*i, 1], "<u4") for (d, _), i in zip(texts, ids)}
    for p in pieces:
        part = known[p.doc_id, p.doc_tokens][p.start:p.start + p.length]
        assert len(part) == p.length and zlib.crc32(part.tobytes()) == p.ids_crc32
        sequences[p.sequence_id].append((p.offset, p.length))
    assert sum(p.length for p in pieces) == sum(len(i) + 1 for i in ids)
    for parts in sequences.values():
        ends = np.cumsum([0] + [length for _, length in sorted(parts)])
        assert [offset for offset, _ in sorted(parts)] == list(ends[:-1]) and ends[-1] <= 2048


def test_best_embeddings(spark, odd):
    vectors = {}
    for r in spark.read.parquet(f"{odd}/embeddings.parquet").select("vec_id", "embedding").collect():
        if r.embedding is not None and all(x is not None and math.isfinite(x) for x in r.embedding):
            vector = [math.floor(64 * x) for x in r.embedding]
            vectors[r.vec_id] = max(vector, vectors.get(r.vec_id, vector))
    want = []
    for query in (v for v in vectors if v % 20 == 0):
        scores = sorted((-sum(a * b for a, b in zip(vectors[query], other)), v)
                        for v, other in vectors.items() if v != query)[:20]
        want += [(query, rank, v, -score) for rank, (score, v) in enumerate(scores, 1)]
    assert sorted(map(tuple, jobs.nearest_embeddings(spark, odd).collect())) == sorted(want)


def test_archived_pages(spark, odd):
    pages = [(r.page_id, (r.html or "").encode()) for r in
             spark.read.parquet(f"{odd}/pages.parquet").select("page_id", "html").collect()]
    keeper = {}
    for page, payload in pages:
        keeper[payload] = max(page, keeper.get(payload, page))
    want = []
    for page, payload in pages:
        revisit = len(payload) >= 1000 and page != keeper[payload]
        want.append((page, len(payload), hashlib.sha1(payload).hexdigest(),
                     "revisit" if revisit else "response", keeper[payload] if revisit else None))
    got = jobs.page_archive(spark, odd).collect()
    assert all(r.verified for r in got)
    assert sorted((tuple(r)[:5] for r in got), key=str) == sorted(want, key=str)


def test_languages_and_near_duplicates_cover_every_document(spark, odd, texts):
    languages = jobs.document_languages(spark, odd).collect()
    assert sorted(r.doc_id for r in languages) == sorted(d for d, _ in texts)
    assert all(r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 5 == 0) and 0 <= r.score <= 1
               for r in languages)

    sizes = []
    for doc_id, text in texts:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text))
        runs = {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()
        sizes.append((doc_id, len(runs)))
    groups = jobs.near_duplicate_documents(spark, odd).collect()
    assert sorted((r.doc_id, r.n_shingles) for r in groups) == sorted(sizes)
    assert all(r.component_id <= r.doc_id for r in groups)
