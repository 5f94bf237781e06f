"""License scan, ranked search and resampling against brute force.

All texts are made up for the tests.
"""

from __future__ import annotations

import hashlib
import itertools
import math
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest

from starfold.llm import importance_sampling, lexical_search, licence_scan

MIT = dict(licence_scan.TEMPLATES)["mit"]
NOTICES = [
    None, "", " \n", "Released under the MIT License.", "The MIT licence",
    "cc-by-nc CC BY NC 4.0, under   the\nMIT license; cc by nc",
    "filler " * 500 + MIT.upper().replace(" ", "\n# ") + " filler" * 300,
    "Licensed under the GNU General Public License (GPL), version 3.",
    "Licensed under the GNU General Public License, version 2.",
    "É" * 10, "word " * 400_000 + "apache license version 2",
]


def test_licences_of_odd_texts(spark):
    rows = [(i, t, "mine") for i, t in enumerate([*NOTICES, NOTICES[3]])]
    df = spark.createDataFrame(rows, "doc_id long, text string, labels string")
    found = {r.doc_id: r for r in licence_scan.with_licences(df).collect()}
    assert len(found) == len(rows) and all(r.labels == "mine" for r in found.values())
    got = {i: r.licences for i, r in found.items()}
    assert [got[i].labels for i in range(12)] == [
        [], [], [], ["mit"], [], ["cc-by-nc", "mit"], ["mit"], ["gpl-3"], [], [], ["apache-2"],
        ["mit"]]
    assert (got[5].n_words, got[5].n_base, got[5].first_word, got[5].last_word) == (15, 4, 0, 12)
    assert got[6].base_labels == [] and got[6].score >= licence_scan.LEAST_SHARE
    assert (got[10].n_words, got[10].first_word, got[10].score) == (400_004, 400_000, 1)
    assert got[0].first_word is None and got[0].score == 0 and got[0].n_words == 0
    assert licence_scan.with_licences(df.limit(0)).count() == 0


def test_template_join_loses_no_block(spark):
    """Every text that holds enough of a template in one window is found, and no other."""
    chance = random.Random(3)
    vocabulary = [f"w{i}" for i in range(30)]
    templates = tuple((f"t{n}", " ".join(chance.sample(vocabulary, n))) for n in (5, 8, 12))
    texts = [" ".join(chance.choices(vocabulary, k=chance.randrange(1, 60))) for _ in range(200)]
    df = spark.createDataFrame(list(enumerate(texts)), "id long, text string")
    found = {r.id: r.licences for r in licence_scan.with_licences(
        df, phrases={}, templates=templates, least_share=0.75).collect()}
    for i, text in enumerate(texts):
        words = text.split()
        blocks = [set(words[at:at + 24]) for at in range(0, max(1, len(words)), 12)]
        shares = {label: max(len(set(t.split()) & b) / len(t.split()) for b in blocks)
                  for label, t in templates}
        assert found[i].labels == sorted(n for n, s in shares.items() if s >= 0.75)
        assert found[i].score == pytest.approx(max(s if s >= 0.75 else 0 for s in shares.values()))


def _words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", re.sub(
        "[A-Z]", lambda m: m[0].lower(), text or ""))


def test_search_equals_brute_force(spark):
    chance = random.Random(8)
    vocabulary = [f"w{i}" for i in range(80)] + ["É", "é", "x9"]
    texts = [" ".join(chance.choices(vocabulary, k=chance.randrange(1, 90))) for _ in range(300)]
    texts += [None, "", "!?", texts[0], texts[0], "W1, w1\tW1 " * 20_000]
    asked = ["w1 w2 w3 w3", "É w5", "nowhere", "", None, " ".join(vocabulary)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    items = spark.createDataFrame([*enumerate(asked), (0, "a"), (None, "w1")],
                                  "item_id int, text string").repartition(3)
    counts = [Counter(_words(t)) for t in texts]
    n_docs, n_words = sum(map(bool, counts)), sum(c.total() for c in counts)
    having = Counter(itertools.chain(*counts))
    want = set()
    for item, text in enumerate(asked):
        scores = []
        for doc, count in enumerate(counts):
            m = 25 + 75 * count.total() * n_docs // n_words
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * having[w] + 1)))
                        * (10**9 * count[w] // (1000 * count[w] + 8 * m))
                        for w in _words(text) if count[w])
            scores.append((-score, doc))
        want |= {(item, rank, doc, -s) for rank, (s, doc)
                 in enumerate(sorted(scores)[:6], 1) if s < 0}
    found = lexical_search.search(docs.repartition(4), items, k=6)
    assert {tuple(r) for r in found.collect()} == want
    assert lexical_search.search(docs.limit(0), items).count() == 0
    assert lexical_search.search(docs, items.limit(0)).count() == 0


def test_signatures_leave_out_documents_but_no_result():
    chance = random.Random(1)
    counts = [Counter(chance.choices([f"w{i}" for i in range(2000)], k=40)) for _ in range(1000)]
    having = Counter(itertools.chain(*counts))
    weights = {w: lexical_search.word_weight(1000, n) for w, n in having.items()}
    query = Counter(list(having)[:5])
    search = lexical_search.BlockSearch([query], weights, 1000, 40_000, k=3)
    scored, score = [], search._score
    search._score = lambda *args: scored.append(args) or score(*args)
    search.add(list(range(1000)), counts)
    full = sorted((-score(0, c, search.length_factor(40)), i) for i, c in enumerate(counts))[:3]
    assert [(s, i) for s, _, i in search.best[0]] == full
    assert len(scored) < 100


def test_joined_crc():
    parts = [(b"a", b" bc"), (b"", b"x"), (b"long " * 99, b"tail" * 1000)]
    got = importance_sampling.joined_crc(
        np.array([zlib.crc32(a) for a, _ in parts], dtype=np.uint32),
        np.array([zlib.crc32(b) for _, b in parts], dtype=np.uint32),
        np.array([len(b) for _, b in parts]))
    assert got.tolist() == [zlib.crc32(a + b) for a, b in parts]


@pytest.mark.parametrize("longest_run", [1, 3])
def test_resampling_equals_brute_force(spark, longest_run):
    chance = random.Random(5)
    vocabulary = [f"w{i}" for i in range(400)] + ["É", "a"]
    texts = [" ".join(chance.choices(vocabulary, k=chance.randrange(90))) for _ in range(200)]
    texts += [None, "", "...", "A-a " * 300_000, texts[7], texts[7]]
    target = [" ".join(chance.choices(vocabulary[:40], k=50)) for _ in range(20)] + [None]

    def features(text):
        words = _words(text)
        return [zlib.crc32(" ".join(words[i:i + n]).encode()) % 500
                for n in range(1, longest_run + 1) for i in range(len(words) - n + 1)]

    found = [features(t) for t in texts]
    s, t = Counter(itertools.chain(*found)), Counter(itertools.chain(*map(features, target)))
    gain = [math.floor(1000 * math.log((t[b] + 1) * (s.total() + 500)
                                       / ((s[b] + 1) * (t.total() + 500)))) for b in range(500)]
    want = {}
    for i, buckets in enumerate(found):
        h = int(hashlib.sha256(f"2024:{i}".encode()).hexdigest()[:8], 16)
        weight = sum(gain[b] for b in buckets)
        noise = math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32)))
        want[i] = (len(buckets), weight, weight + noise)
    order = sorted((-want[i][2], i) for i in want if len(_words(texts[i])) >= 20)
    rank = {i: n for n, (_, i) in enumerate(order[:len(order) * 10 // 100], 1)}
    df = spark.createDataFrame([(i, x, "r") for i, x in enumerate(texts)],
                               "doc_id long, text string, rank string")
    goal = spark.createDataFrame([(x,) for x in target], "text string")
    got = importance_sampling.resample(df.repartition(3), goal, longest_run=longest_run,
                                       bucket_count=500)
    assert {r.doc_id: (r.n_features, r.weight, r.score, r["rank"]) for r in got.collect()} == {
        i: (*want[i], rank.get(i)) for i in want}


def test_resampling_of_empty_tables(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert importance_sampling.resample(empty, empty).count() == 0
