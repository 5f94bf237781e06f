"""From raw documents to packed training sequences, in five stages.

Each stage takes (spark, documents, tables folder) and returns a DataFrame. It is
written as Parquet and read again as the next stage's documents, so a stage that
fails starts from its predecessor's result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starfold.llm import (language_id, packing, pseudonyms, quality_rules, shingle_join)
from starfold.llm.jobs import PSEUDONYM_KEY
from starfold.llm.vocabulary import vocabulary_path
from starfold.operators.broadcast import sized_broadcast
from starfold.session import scratch_path
from starfold.sources.files import table_path

# Texts less like any learnt language than this are rejected.
LEAST_LANGUAGE_SCORE = 0.1


def keep_known_languages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drops documents without letters and those that are like no learnt language."""
    judged = language_id.with_language(docs, language_id.train_prototypes(docs),
                                       lang_col="__lang", score_col="__score")
    known = (F.col("__lang") != language_id.UNDETERMINED) & (
        F.col("__score") >= LEAST_LANGUAGE_SCORE)
    return judged.where(known).select(*docs.columns)


def keep_good_quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drops documents that a quality rule rejects."""
    labels = spark.read.parquet(table_path(tables_dir, "labels"))
    # Other columns are set aside, as the measures could have their names.
    used = ["doc_id", "text", "lang"]
    rest = [c for c in docs.columns if c not in used]
    aside = F.struct(F.lit(True).alias("__"), *[F.col(f"`{c}`") for c in rest]).alias("__rest")
    judged = quality_rules.with_quality_verdict(docs.select(*used, aside), labels)
    return judged.where("kept").select(*[
        F.col("__rest")[c].alias(c) if c in rest else F.col(c) for c in docs.columns])


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keeps one document, that with the smallest id, of each group of near duplicates."""
    unclear = docs.groupBy("doc_id").count().where("count > 1 or doc_id is null")
    if unclear.isEmpty():
        groups = shingle_join.near_duplicate_groups(docs)
        copies = groups.where("doc_id <> component_id").select("doc_id")
        return docs.join(sized_broadcast(copies), "doc_id", "left_anti").select(*docs.columns)
    # Ids that are missing or repeated don't tell rows apart: number the rows, once.
    folder = scratch_path(spark, "numbered")
    docs.withColumn("__row", F.monotonically_increasing_id()).write.parquet(folder)
    rows = spark.read.parquet(folder)
    groups = shingle_join.near_duplicate_groups(rows, id_col="__row")
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "__row"))["__row"]
    kept = (rows.select("__row", "doc_id").join(groups, "__row")
            .groupBy("component_id").agg(first.alias("__row")).select("__row"))
    return rows.join(sized_broadcast(kept), "__row", "left_semi").select(*docs.columns)


def replace_private_values(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Replaces private values in the texts by pseudonyms."""
    return pseudonyms.with_pseudonyms(docs, PSEUDONYM_KEY, count_col="__count").select(*docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Packs the documents' tokens into training sequences."""
    return packing.pack(docs, vocabulary_path("byte_bpe_50k.json"), end_token=1)


STAGES = [
    ("languages", keep_known_languages),
    ("quality", keep_good_quality),
    ("near duplicates", keep_one_of_each_group),
    ("pseudonyms", replace_private_values),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Applies all stages to the documents of a folder of tables."""
    docs = spark.read.parquet(table_path(tables_dir, "documents"))
    folder = scratch_path(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, tables_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
