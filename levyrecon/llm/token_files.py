"""Token ids of documents in Parquet files that can be read in part.

Each row holds a document's id, its number of tokens and its ids as a list column. Files follow each
other in ascending document id, so that row-group statistics and page indexes let a reader of a few
documents, or of the counts alone, skip the rest.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

WORDS_HELD, LONGEST_HELD = 800_000, 64
TAILS = b".,;:!?*#$%&|()"

# How the ids are stored: a dictionary suits vocabularies below a few 100,000 ids, deltas suit larger ones.
ENCODINGS = {
    "dictionary": {"parquet.enable.dictionary": "true", "parquet.dictionary.page.size": 1 << 20},
    "delta": {"parquet.enable.dictionary": "false", "parquet.writer.version": "PARQUET_2_0"},
}


class WordTokens(dict):
    """Token ids of texts, for tokenizers that drop blanks and never join what they part.

    Keeps the ids of words seen lately, as bytes. Where the tokenizer folds case and parts letters
    from the signs behind them, so does the lookup, which leaves fewer different words.
    """

    def __init__(self, tokenizer: str):
        super().__init__()
        self.tokenizer = Tokenizer.from_str(tokenizer)
        self.tokenizer.no_padding()
        self.tokenizer.no_truncation()
        normal, parts = self.tokenizer.normalizer, self.tokenizer.pre_tokenizer
        if self.ids_of("ab cd") != self.ids_of("ab") + self.ids_of("\ncd"):
            raise ValueError("the tokenizer must drop blanks")
        self.folds = normal is not None and normal.normalize_str("AbZ") == "abz"
        self.parts = parts is not None and all(len(parts.pre_tokenize_str(f"ab{chr(t)}")) == 2 for t in TAILS)
        # Lower-case letters then pass all steps before the model unchanged.
        self.plain = self.folds and self.parts and parts.pre_tokenize_str("abz") == [("abz", (0, 3))]

    def ids_of(self, text: str) -> list[int]:
        return self.tokenizer.encode(text, add_special_tokens=False).ids

    def __missing__(self, word: bytes) -> bytes:
        letters = word.rstrip(TAILS)
        if letters.isalpha() and (letters != word and self.parts or self.folds and not word.islower()):
            lower = letters.lower() if self.folds else letters
            tail = word[len(letters) :]
            ids = self[lower] + self[tail] if tail and self.parts else self[lower + tail]
        elif letters.isalpha() and self.plain:
            ids = b"".join(t.id.to_bytes(4, "little") for t in self.tokenizer.model.tokenize(word.decode()))
        else:
            ids = np.array(self.ids_of(word.decode()), "<u4").tobytes()
        if len(word) <= LONGEST_HELD:
            if len(self) >= WORDS_HELD:
                self.clear()
            self[word] = ids
        return ids

    def encode(self, text: str) -> bytes:
        """All ids of the text as little-endian unsigned 32-bit numbers."""
        return b"".join(map(self.__getitem__, text.encode().split()))


@lru_cache(maxsize=1)
def word_tokens(tokenizer: str) -> WordTokens:
    return WordTokens(tokenizer)


def write_token_files(
    df: DataFrame,
    tokenizer: str,
    path: str,
    end_id: int | None = None,
    id_col: str = "doc_id",
    text_col: str = "text",
    encoding: str = "dictionary",
    row_group_bytes: int = 32 << 20,
    page_rows: int = 500,
) -> None:
    """Writes the ids of every text, and `end_id` behind them, to a new folder.

    `tokenizer` is the tokenizer's JSON. A null or empty text has no ids of its own. Documents
    without an id come first; those that repeat an id stay next to each other.
    """
    end = b"" if end_id is None else np.array([end_id], "<u4").tobytes()

    def encoded(frames: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = word_tokens(tokenizer).encode
        for frame in frames:
            found = [encode(text or "") + end for text in frame.column("text").to_pylist()]
            counts = np.array([len(f) // 4 for f in found], np.int64)
            values = pa.array(np.frombuffer(b"".join(found), np.int32))
            tokens = pa.ListArray.from_arrays(np.concatenate([[0], np.cumsum(counts)]).astype(np.int32), values)
            yield pa.RecordBatch.from_arrays([frame.column("doc_id"), pa.array(counts), tokens], ["doc_id", "n_tokens", "tokens"])

    rows = df.select(df[id_col].cast("long").alias("doc_id"), df[text_col].cast("string").alias("text"))
    rows = rows.repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    rows = rows.mapInArrow(encoded, "doc_id long, n_tokens long, tokens array<int>")
    options = ENCODINGS[encoding] | {"parquet.block.size": row_group_bytes, "parquet.page.row.count.limit": page_rows}
    rows.write.options(**options).option("compression", "zstd").parquet(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """doc_id, n_tokens and tokens; Spark reads only the columns and row ranges that are asked for."""
    return spark.read.schema("doc_id long, n_tokens long, tokens array<int>").parquet(path)


def token_checksums(files: DataFrame) -> DataFrame:
    """doc_id, n_tokens and ids_crc32, the checksum of the ids as little-endian 32-bit numbers."""

    def summed(frames: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for frame in frames:
            tokens = frame.column("tokens")
            data, ends = memoryview(tokens.values.to_numpy().astype("<i4", copy=False)).cast("B"), tokens.offsets.to_pylist()
            sums = [zlib.crc32(data[4 * a : 4 * b]) for a, b in zip(ends, ends[1:], strict=False)]
            counts = pa.array(np.diff(ends), pa.int64())
            yield pa.RecordBatch.from_arrays([frame.column("doc_id"), counts, pa.array(sums, pa.int64())], ["doc_id", "n_tokens", "ids_crc32"])

    return files.select("doc_id", F.coalesce("tokens", F.array().cast("array<int>")).alias("tokens")).mapInArrow(
        summed, "doc_id long, n_tokens long, ids_crc32 long"
    )
