"""The corpus jobs: each applies one operator to a whole table of a folder."""

from __future__ import annotations

import os
import secrets

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starfold.llm import (importance_sampling, language_id, lexical_search, licence_scan,
                          merge_transducer, packing, pseudonyms, quality_rules, shingle_join,
                          token_counts, topk_search, url_filter, web_archive)
from starfold.llm.vocabulary import vocabulary_path
from starfold.session import scratch_path
from starfold.sources.files import table_path

# Set the variable to a secret of your own for pseudonyms that stay the same in later
# sessions. Without it, each session has a new random key.
PSEUDONYM_KEY = os.environ.get("PSEUDONYM_KEY") or secrets.token_hex(16)
URL_RULES = {"org/": "allow", "example.org/es/": "block", "example.org/en/1": "block",
             "com/fr/": "allow", "com/de/": "block"}


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def token_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Encodes and decodes every document; returns counts and digests of both."""
    ranks = vocabulary_path("byte_bpe_multi_50k.tiktoken")
    documents = _table(spark, tables_dir, "documents").select("doc_id", "text")
    coded = merge_transducer.with_round_trip(documents, ranks).select("doc_id", "round_trip.*")
    ids = F.concat_ws(",", F.col("token_ids").cast("array<string>"))
    return coded.select("doc_id", F.size("token_ids").cast("long").alias("n_tokens"),
                        F.sha2(ids, 256).alias("ids_sha256"),
                        F.sha2("decoded", 256).alias("decoded_sha256"))


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Packs every document into training sequences; one row per piece."""
    pieces = packing.pack(_table(spark, tables_dir, "documents"),
                          vocabulary_path("byte_bpe_50k.json"), end_token=1)
    return pieces.select("doc_id", "start", "length", F.crc32("tokens").alias("ids_crc32"),
                         "doc_tokens", "sequence_id", "offset", "sequence_tokens", "step_group")


def document_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it passes 512 tokens."""
    counted = token_counts.with_token_counts(
        _table(spark, tables_dir, "documents").select("doc_id", "text"),
        vocabulary_path("byte_bpe_50k.json"))
    return counted.select(
        "doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        "n_tokens", (F.col("n_tokens") > 512).alias("over_limit"))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, learnt from four fifths of the labelled ones."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    documents = _table(spark, tables_dir, "documents").select("doc_id", "text", "lang")
    prototypes = language_id.train_prototypes(documents.where(~held_out))
    return (language_id.with_language(documents.drop("lang"), prototypes)
            .select("doc_id", held_out.alias("held_out"), "lang_pred", "score"))


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 best matches, by whole-number inner product, of every 20th embedding."""
    x = F.col("embedding")
    usable = F.forall(x, lambda v: F.coalesce(F.abs(v) < float("inf"), F.lit(False)))
    vector = F.when(usable, F.transform(x, lambda v: F.floor(v.cast("double") * 64)))
    vectors = _table(spark, tables_dir, "embeddings").select("vec_id", vector.alias("vector"))
    return topk_search.top_k(vectors, F.col("vec_id") % 20 == 0)


def page_archive(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archives every page as a WARC record and reads the archive back."""
    folder = scratch_path(spark, "archive")
    web_archive.write_archive(_table(spark, tables_dir, "pages"), folder)
    return web_archive.read_index(spark, folder)


def page_url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Allows or blocks the url of every page, by listed rules and learnt models."""
    return url_filter.with_verdicts(_table(spark, tables_dir, "pages").select("page_id", "url"),
                                    URL_RULES).drop("url")


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measures every document and keeps those that no quality rule rejects."""
    documents = _table(spark, tables_dir, "documents").select("doc_id", "text", "lang")
    judged = quality_rules.with_quality_verdict(documents, _table(spark, tables_dir, "labels"))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines",
                         "n_repeat_words", "base_failed", "kept")


def document_pseudonyms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with its private values replaced by pseudonyms."""
    return pseudonyms.with_pseudonyms(_table(spark, tables_dir, "documents"), PSEUDONYM_KEY)


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The near-duplicate group of every document."""
    return shingle_join.near_duplicate_groups(_table(spark, tables_dir, "documents"))


def document_licences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The licences that every document names or quotes."""
    found = licence_scan.with_licences(
        _table(spark, tables_dir, "documents").select("doc_id", "text"))
    return found.select("doc_id", "licences.*").withColumns(
        {c: F.array_join(c, ",") for c in ("base_labels", "labels")})


def documents_like_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten best documents for each benchmark item, to find leaked items."""
    return lexical_search.search(_table(spark, tables_dir, "documents"),
                                 _table(spark, tables_dir, "benchmark"))


def target_like_sample(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Draws a tenth of the documents so that they resemble the benchmark's texts."""
    return importance_sampling.resample(_table(spark, tables_dir, "documents"),
                                        _table(spark, tables_dir, "benchmark"))
