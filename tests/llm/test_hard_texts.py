"""Every corpus operator and pipeline stage on very long, empty and missing texts.

All texts are made up for the tests, private values included.
"""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from starfold.llm import (importance_sampling, language_id, lexical_search, licence_scan,
                          merge_transducer, packing, pseudonyms, quality_rules, shingle_join,
                          token_counts, topk_search)
from starfold.llm.vocabulary import vocabulary_path

MILLIONS = 1_200_000
TEXTS = {
    0: None, 1: "", 2: " " * MILLIONS, 3: "x" * MILLIONS, 4: "someone@" + "b." * 600_000 + "org",
    5: "Some words of a text " * 20, 6: "a " * (MILLIONS // 2), 7: "\n" * MILLIONS + "end",
}


@pytest.fixture(scope="module")
def docs(spark):
    """One text per partition, most of them without a language; clashing extra columns."""
    rows = [(i, t, "en" if i == 5 else None, "own", i, True, 7, -i) for i, t in TEXTS.items()]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, "
                                 "n_words long, kept boolean, n_pseudonyms long, id long"
                                 ).repartition(8)


def test_token_operators(docs):
    path = vocabulary_path("byte_bpe_50k.json")
    library = Tokenizer.from_file(path)
    want = {i: len(library.encode(t or "", add_special_tokens=False)) for i, t in TEXTS.items()}
    counted = token_counts.with_token_counts(docs, path)
    assert {r.doc_id: r.n_tokens for r in counted.select("doc_id", "n_tokens").collect()} == want
    packed = packing.pack(docs, path, end_token=1).groupBy("doc_id").sum("length").collect()
    assert {r.doc_id: r[1] - 1 for r in packed} == want
    coded = merge_transducer.with_round_trip(docs, vocabulary_path("byte_bpe_multi_50k.tiktoken"))
    assert all(r.decoded == (TEXTS[r.doc_id] or "")
               for r in coded.select("doc_id", "round_trip.decoded").collect())


def test_languages(docs):
    prototypes = language_id.train_prototypes(docs)
    assert list(prototypes) == ["en"]
    judged = language_id.with_language(docs, prototypes).select("doc_id", "lang_pred").collect()
    assert {r.doc_id for r in judged if r.lang_pred == "und"} == {0, 1, 2}
    assert language_id.train_prototypes(docs.limit(0)) == {}


def test_a_long_text_has_the_profile_of_its_parts(monkeypatch):
    text = "".join(random.Random(2).choices("abcé .", k=5000))
    whole = language_id.profiles([text])
    monkeypatch.setattr(language_id, "_BLOCK_LETTERS", 700)
    assert np.array_equal(language_id.profiles([text]), whole)
    assert np.array_equal(language_id.profiles([text, text])[1], whole[0])


def test_profiles_equal_brute_force():
    """A profile adds up one bound vector per trigram."""
    text, want = "Ab, ba", 0
    for gram in (" ab", "ab ", "b b", " ba", "ba "):
        vectors = language_id.letter_vectors(np.array([ord(c) for c in gram])).astype(int)
        want = want + vectors[0] * np.roll(vectors[1], 1) * np.roll(vectors[2], 2)
    assert np.array_equal(language_id.profiles([text])[0], want)


def test_pseudonyms_of_other_alphabets(spark, docs):
    values = ["пароль123", "ПАРОЛЬ999", "señor7ß", "漢字漢字漢字", "ключ-αβγ", "пароль124"]
    df = spark.createDataFrame([(f"password: {v}",) for v in values * 2], "text string")
    got = [r.text.removeprefix("password: ") for r in pseudonyms.with_pseudonyms(df, "k").collect()]
    assert got[:6] == got[6:] and len(set(got)) == 6 and not set(got) & set(values)
    for value, new in zip(values, got):
        assert len(new) == len(value)
        for a, b in zip(value, new):
            assert a.isdigit() == b.isdigit() and a.isupper() == b.isupper()
            assert (a < "\x7f") == (b < "\x7f") and (a == b or a.isalnum())
    long = pseudonyms.with_pseudonyms(docs, "k").where("doc_id = 4").first().text
    assert long[7:] == TEXTS[4][7:] and long[:7] != "someone"


def test_no_two_values_meet(spark):
    """Over a whole small format, the pseudonyms are a permutation."""
    df = spark.range(1000).selectExpr("format_string('%03d', id) AS v")
    moved = df.select(pseudonyms.permute_text(df.v, "k").alias("v")).distinct()
    assert moved.where("v rlike '^[0-9]{3}$'").count() == 1000


def test_scans_and_searches(spark, docs):
    assert licence_scan.with_licences(docs).select("licences.n_words").count() == 8
    items = spark.createDataFrame([(1, "words x")], "item_id int, text string")
    assert {r.doc_id for r in lexical_search.search(docs, items).collect()} == {5}
    drawn = importance_sampling.resample(docs, items, share=100)
    assert {r.doc_id for r in drawn.where("rank is not null").collect()} == {4, 5, 6}
    groups = shingle_join.near_duplicate_groups(docs)
    assert all(r.doc_id == r.component_id for r in groups.collect())


def test_quality_measures_equal_brute_force(spark):
    chance = random.Random(6)
    texts = [None, "", "\n\n", "# a\n# a\n\n a", *(
        "".join(chance.choices(["a ", "b ", "é$ ", "\n", "|", "c\t"], k=80)) for _ in range(60))]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for r in quality_rules.with_base_measures(df, "text").collect():
        text = r.text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
        windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
        often = Counter(windows)
        repeated = {i + j for i, w in enumerate(windows) if often[w] > 1 for j in range(3)}
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == (
            len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)),
            len(lines) - len(set(lines)), len(repeated))


def test_only_likely_totals_are_resolved():
    chance = np.random.default_rng(2)
    left, right = chance.integers(-9, 9, (5, 8)), chance.integers(-9, 9, (30, 8))
    chosen = left @ right.T > 100
    total = topk_search._totals(left, right, chosen)
    assert np.array_equal(np.isfinite(total), chosen)
    assert np.array_equal(total[chosen], (left @ right.T)[chosen])


def test_pipeline_stages(spark, small, docs, tmp_dir):
    """Each stage keeps the documents' columns and values, whatever the columns' names."""
    spark.createDataFrame([(5, 1)], "doc_id long, quality int").write.parquet(
        f"{tmp_dir}/labels.parquet")
    kept = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        result = stage(spark, docs, tmp_dir)
        assert result.columns == docs.columns
        rows = result.drop("text").collect()
        assert all((r.n_words, r.kept, r.n_pseudonyms, r.id) == (r.doc_id, True, 7, -r.doc_id)
                   for r in rows)
        kept[name] = {r.doc_id for r in rows}
    assert kept["languages"] & {0, 1, 2, 5} == {5}
    assert kept["quality"] == set()  # few words or many repeated ones
    assert kept["near duplicates"] == kept["pseudonyms"] == set(TEXTS)
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, tmp_dir)
    assert packed.select("doc_id").distinct().count() == len(TEXTS)
