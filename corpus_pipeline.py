"""From raw documents to token ids: filters, deduplication, decontamination, redaction and encoding.

Each stage takes the documents that the one before it kept, and returns them in the same columns; the
last returns their token ids. A null text is treated as an empty one. Documents without an id pass the
stages that drop documents by id; rows that repeat an id stay or go together.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from levyrecon.llm import queries
from levyrecon.llm.decontamination import benchmark_leaks
from levyrecon.llm.near_duplicates import near_duplicate_groups
from levyrecon.llm.personal_data import learn, personal_spans, redacted
from levyrecon.llm.quality import held_out, learn_quality, with_quality
from levyrecon.llm.sentencepieces import encode_texts, read_model


def good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that the quality classifier rejects."""
    labels = queries.table(spark, sf_dir, "labels").where(~held_out())
    return with_quality(docs, learn_quality(docs, labels), into="_score").where("_score >= 0.5").drop("_score")


def distinct_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps the document with the smallest id of each group of near duplicates."""
    repeats = near_duplicate_groups(docs).where("NOT kept").select("doc_id").distinct()
    return docs.join(repeats, "doc_id", "left_anti").select(docs.columns)


def unleaked_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that hold a passage of the benchmark."""
    leaks = benchmark_leaks(docs, queries.table(spark, sf_dir, "benchmark")).select("doc_id").distinct()
    return docs.join(leaks, "doc_id", "left_anti").select(docs.columns)


def redacted_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Puts a mark in place of each piece of personal data."""
    text = redacted(F.col("text"), personal_spans(F.col("text"), learn(docs.select("text"))))
    return docs.withColumn("text", text).withColumn("n_chars", F.char_length("text").cast("long")).select(docs.columns)


def encoded_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of each document, and the byte of its text at which each piece begins."""
    model = read_model(queries.tokenizer_file("piece_bpe_32k.model"))
    return encode_texts(docs.select("doc_id", "text"), model).select("doc_id", "pieces", "piece_starts")


STAGES = [
    ("quality", good_documents),
    ("near_duplicates", distinct_documents),
    ("decontamination", unleaked_documents),
    ("personal_data", redacted_documents),
    ("sentencepieces", encoded_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents; what each returns is written and read again."""
    docs = queries.table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        path = queries.new_folder(spark, f"pipeline-{name}")
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
