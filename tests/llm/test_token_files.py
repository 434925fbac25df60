import os
import random
import zlib

import numpy as np
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from levyrecon.llm.frames import sums_before
from levyrecon.llm.token_files import ENCODINGS, WordTokens, read_token_files, token_checksums, write_token_files

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


@pytest.fixture(scope="module")
def tokenizer():
    with open(PATH) as file:
        return file.read()


def test_ids_equal_the_library(tokenizer):
    own, library = WordTokens(tokenizer), Tokenizer.from_file(PATH)
    random.seed(11)
    signs = [*" \n\t.,'*#!9İßΣσé中🙂́AbZ", "<|endoftext|>", "'S", "it's", "The", "\xa0", "\x1c", "\x85", "thing!!", "x1.5"]
    for _ in range(6000):
        text = "".join(random.choice(signs) for _ in range(random.randint(0, 10)))
        ids = np.frombuffer(own.encode(text), "<u4").tolist()
        assert ids == library.encode(text, add_special_tokens=False).ids, text


@pytest.mark.parametrize("encoding", ENCODINGS)
def test_files_read_back(spark, scratch, tokenizer, encoding):
    rows = [(3, "The cat."), (1, None), (2, ""), (9, "word " * 40_000), (3, "again"), (None, "x"), *((k, f"text {k}") for k in range(10, 900))]
    df = spark.createDataFrame([(*r, 0) for r in rows], "doc_id long, text string, tokens int")
    write_token_files(df, tokenizer, f"{scratch}/t", end_id=1, encoding=encoding, page_rows=100)
    library = Tokenizer.from_file(PATH)
    want = sorted((k or -1, [*library.encode(t or "", add_special_tokens=False).ids, 1]) for k, t in rows)
    files = read_token_files(spark, f"{scratch}/t")
    assert sorted((r.doc_id or -1, r.tokens) for r in files.collect()) == want
    sums = sorted((r.doc_id or -1, r.n_tokens, r.ids_crc32) for r in token_checksums(files).collect())
    assert sums == sorted((k, len(t), zlib.crc32(np.array(t, "<u4").tobytes())) for k, t in want)
    parts = sorted(os.path.join(scratch, "t", f) for f in os.listdir(f"{scratch}/t") if f.endswith(".parquet"))
    ids = [k for p in parts for k in pq.read_table(p)["doc_id"].to_pylist() if k]
    assert ids == sorted(ids)
    column = pq.ParquetFile(parts[0]).metadata.row_group(0).column(2)
    assert any("DICTIONARY" in e for e in column.encodings) == (encoding == "dictionary")
    assert column.has_offset_index


def test_sums_before(spark):
    random.seed(2)
    rows = [(k, random.randint(0, 5), k % 3) for k in random.sample(range(10**6), 70_000)]
    df = spark.createDataFrame(rows, "k long, v long, g long")
    got = {r.k: r.before for r in sums_before(df, ["k"], "v", "before").collect()}
    total = 0
    for k, v, _ in sorted(rows):
        assert got[k] == total
        total += v
    got = sums_before(df, ["k"], "v", "before", ["g"]).where("g = 1").orderBy("k").collect()
    assert got[-1].before == sum(r.v for r in got[:-1]) and len(got) == sum(r[2] == 1 for r in rows)
    assert sums_before(df.limit(0), ["k"], "v", "before").count() == 0
