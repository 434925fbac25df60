"""Corpus jobs over a folder of tables: each reads its whole table and returns one row for each input row."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from levyrecon.llm import byte_pairs
from levyrecon.llm.decontamination import benchmark_leaks
from levyrecon.llm.fingerprints import edited_fingerprints
from levyrecon.llm.frames import sums_before
from levyrecon.llm.licences import SIGN, licensed_files
from levyrecon.llm.near_duplicates import near_duplicate_groups
from levyrecon.llm.personal_data import find_personal_data
from levyrecon.llm.quality import held_out, learn_quality, with_quality
from levyrecon.llm.ranked_search import build_index, ranked
from levyrecon.llm.sentencepieces import decode_pieces, encode_texts, read_model
from levyrecon.llm.sharding import sharded_documents
from levyrecon.llm.token_files import read_token_files, token_checksums, write_token_files
from levyrecon.llm.warc import read_archives, write_archives
from levyrecon.session import checkpoint_dir

OPENING = 100  # characters in which a licence file names its licence


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def new_folder(spark: SparkSession, purpose: str) -> str:
    """A path that no other run uses, in the folder that all executors share."""
    return f"{checkpoint_dir(spark).rstrip('/')}/{purpose}-{uuid.uuid4()}"


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups documents whose five-word shingles overlap by at least three quarters."""
    return near_duplicate_groups(table(spark, tables_dir, "documents"))


def sentencepiece_round_trip(spark: SparkSession, tables_dir: str, model: str = "piece_bpe_32k.model") -> DataFrame:
    """Encodes every document, decodes the ids again, and returns digests of both."""
    data = read_model(tokenizer_file(model))
    documents = table(spark, tables_dir, "documents").select("doc_id", "text")
    encoded = encode_texts(documents, data).drop("text")
    encoded = encoded.withColumn("last_piece_start", F.try_element_at("piece_starts", F.lit(-1))).drop("piece_starts")
    return decode_pieces(encoded, data).select(
        "doc_id",
        F.size("pieces").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("pieces").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
        "last_piece_start",
    )


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archives every page and returns what the archives say about each."""
    path = new_folder(spark, "archives")
    write_archives(table(spark, tables_dir, "pages"), path)
    return read_archives(spark, path, payloads=False).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def tokenized_documents(spark: SparkSession, tables_dir: str, tokenizer: str = "word_bpe_49k.json", end_id: int = 1) -> DataFrame:
    """Writes every document's token ids to files and returns where each document lies in the stream of ids."""
    path = new_folder(spark, "tokens")
    with open(tokenizer_file(tokenizer), encoding="utf-8") as file:
        write_token_files(table(spark, tables_dir, "documents"), file.read(), path, end_id)
    sums = token_checksums(read_token_files(spark, path))
    return sums_before(sums, ["doc_id"], "n_tokens", "start").select("doc_id", "start", "n_tokens", "ids_crc32")


def byte_pair_round_trip(spark: SparkSession, tables_dir: str, tokenizer: str = "word_bpe_49k.json") -> DataFrame:
    """Encodes every document, decodes the ids again, and returns digests of both."""
    with open(tokenizer_file(tokenizer), encoding="utf-8") as file:
        definition = file.read()
    documents = table(spark, tables_dir, "documents").select("doc_id", "text")
    return byte_pairs.encode_texts(documents, definition, decoded_into="decoded").select(
        "doc_id",
        (F.length("tokens") / 4).cast("long").alias("n_tokens"),
        F.sha2("tokens", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def best_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Indexes every document, and ranks them all for each benchmark item."""
    path = new_folder(spark, "index")
    build_index(table(spark, tables_dir, "documents")).write.parquet(path)
    return ranked(spark.read.parquet(path), table(spark, tables_dir, "benchmark"))


def document_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprints every document, and compares it with an edited form of itself and with its neighbour."""
    return edited_fingerprints(table(spark, tables_dir, "documents"))


def personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Finds e-mail and IP addresses, card and phone numbers in every document."""
    return find_personal_data(table(spark, tables_dir, "documents"))


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Deals all documents out to eight shards of near equal size."""
    rows = sharded_documents(table(spark, tables_dir, "documents"))
    return rows.withColumns({"law": F.lit("bytes"), "grown_shard": F.lit(None).cast("int")})


def leaked_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Finds the documents that hold a passage of the benchmark."""
    return benchmark_leaks(table(spark, tables_dir, "documents"), table(spark, tables_dir, "benchmark"))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scores every document for quality; a third of the labels is kept for judging the scores."""
    documents = table(spark, tables_dir, "documents").select("doc_id", "text")
    network = learn_quality(documents, table(spark, tables_dir, "labels").where(~held_out()))
    scored = with_quality(documents, network)
    return scored.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def document_licences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Finds the licence of every document, which lies in the directory of its source and language.

    A document that opens with a licence is that directory's licence file: the others without a
    notice of their own take what it declares.
    """
    documents = table(spark, tables_dir, "documents")
    opens = F.substring(F.ltrim("text"), 1, OPENING).rlike(SIGN)
    name = F.concat(F.when(opens, F.lit("LICENSE-")).otherwise(F.lit("")), F.col("doc_id").cast("string"))
    return licensed_files(documents.withColumn("path", F.concat_ws("/", "source", "lang", name)))
