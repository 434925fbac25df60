import os
import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from levyrecon.llm.byte_pairs import BytePairs, PairMerges, decode_tokens, encode_texts

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


@pytest.fixture(scope="module")
def definition():
    with open(PATH) as file:
        return file.read()


def test_ids_and_texts_equal_the_library(definition):
    own, library = BytePairs(definition), Tokenizer.from_file(PATH)
    random.seed(12)
    signs = [*" \n\t.,'*#!9İßΣσé中🙂́AbZ", "<|endoftext|>", "'S", "it's", "The", "\xa0", "\x1c", "\x85", " ", "thing!!", "aaa", "ing", "\x00"]
    texts = ["".join(random.choice(signs) for _ in range(random.randint(0, 12))) for _ in range(8_000)]
    texts += ["".join(random.choice("aeinrst") for _ in range(random.randint(1, 40))) for _ in range(8_000)]
    own.learn(texts)
    for text in texts:
        ids = own.encode(text)
        want = library.encode(text, add_special_tokens=False).ids
        assert np.frombuffer(ids, "<u4").tolist() == want, text
        assert own.decode(ids) == library.decode(want, skip_special_tokens=False)


def test_a_new_pair_may_come_before_the_one_being_merged():
    """The merge of a and b makes a pair of lower rank, which is merged before the word's next a and b."""
    symbols = ["a", "b", "c", "ab", "aba", "ca"]
    ids = {s: k for k, s in enumerate(symbols)} | {"abaab": 9}
    merges = PairMerges(ids, [("ab", "a"), ("a", "b")])
    got = [np.frombuffer(i, "<u4").tolist() for i in merges.encode(["abab", "ab", "cabab"])]
    assert got == [[4, 1], [3], [2, 4, 1]]


def test_columns_and_odd_rows(spark, definition):
    long_text = "Word, " * 100_000 + "x" * 200_000
    rows = [(3, "The cat.", 1), (1, None, None), (2, "", 2), (2, " \n", 3), (9, long_text, 4), (3, "The cat.", 1), (None, "x", 5)]
    df = spark.createDataFrame(rows, "doc_id long, text string, tokens int")
    found = decode_tokens(encode_texts(df, definition), definition)
    assert found.columns == ["doc_id", "text", "tokens", "decoded"]
    assert sorted(found.collect(), key=str) == sorted(encode_texts(df, definition, decoded_into="decoded").collect(), key=str)
    library = Tokenizer.from_file(PATH)
    for row in found.collect():
        want = library.encode(row.text or "", add_special_tokens=False).ids
        assert np.frombuffer(bytes(row.tokens), "<u4").tolist() == want
        assert row.decoded == library.decode(want, skip_special_tokens=False)
    assert encode_texts(df.limit(0), definition).count() == 0
