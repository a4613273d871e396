"""From raw documents to packed training sequences.

Each stage takes what the one before has kept. All but the last return the columns of the
documents table: doc_id, text, lang, source, n_chars. Other columns are ignored, whatever their
names. Rows that share a doc_id go through as documents of their own, until the n-gram Jaccard join
keeps one of them. Null and empty texts are rejected by the first stage that judges texts, and an
empty table gives an empty result.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.classifier import good_documents, learn_grades
from ledgerline.llm.mixing import mixed_documents
from ledgerline.llm.packing import pack_documents
from ledgerline.llm.quality_rules import judge_documents, without_lines
from ledgerline.llm.similar_texts import similar_texts
from ledgerline.session import work_dir

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def classify_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Rejects documents that the classifier, fitted on the rated ones, does not find good."""
    docs = docs.select(COLUMNS)
    return good_documents(docs, learn_grades(docs, spark.read.parquet(f"{sf_dir}/labels.parquet")))


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Rejects short, repetitive and boilerplate documents, and removes boilerplate at the head and tail of the others."""
    docs = docs.select("doc_id", "text", "lang", "source")
    kept = judge_documents(docs).where("kept").select(F.col("doc_id").alias("of"), "text_key", "common_lines").dropDuplicates(["of", "text_key"])
    same = (F.col("doc_id") == F.col("of")) & (F.xxhash64("source", "text") == F.col("text_key"))
    df = docs.join(kept, same).withColumn("text", without_lines(F.col("text"), F.col("common_lines")))
    return df.select("doc_id", "text", "lang", "source", F.length("text").cast("long").alias("n_chars"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one document, the one with the smallest id, of each group of similar ones."""
    docs = docs.select(COLUMNS)
    first = similar_texts(docs).where("component_id = doc_id").select(F.col("doc_id").alias("of"))
    return docs.join(first, F.col("doc_id") == F.col("of"), "left_semi").dropDuplicates(["doc_id"])


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeats and thins out sources to reach their target weights."""
    return mixed_documents(docs)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Packs the mix into sequences of token ids."""
    return pack_documents(docs)


STAGES = [
    ("quality classifier", classify_quality),
    ("quality rules", apply_quality_rules),
    ("n-gram Jaccard join", drop_near_duplicates),
    ("mixing sources", mix_sources),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies all stages to the documents table; each result is written and read again by the next."""
    folder = work_dir(spark, "corpus", uuid.uuid4().hex)
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
