import os
import random

import pytest
import sentencepiece
from pyspark.sql import functions as F
from sentencepiece import sentencepiece_model_pb2

from levyrecon.llm.sentencepieces import Encoder, decode_pieces, encode_texts, read_model

MODEL = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def with_character_map(model: bytes) -> bytes:
    """The model with the library's own compatibility normalisation and blank rules."""
    proto = sentencepiece_model_pb2.ModelProto.FromString(model)
    spec = sentencepiece.SentencePieceNormalizer(rule_name="nmt_nfkc").serialized_normalizer_spec()
    proto.normalizer_spec.ParseFromString(spec)
    proto.normalizer_spec.add_dummy_prefix = True
    proto.normalizer_spec.escape_whitespaces = True
    proto.normalizer_spec.remove_extra_whitespaces = True
    return proto.SerializeToString()


@pytest.mark.parametrize("change", [lambda model: model, with_character_map])
def test_ids_equal_the_library(change):
    model = change(read_model(MODEL))
    own, library = Encoder(model), sentencepiece.SentencePieceProcessor(model_proto=model)
    random.seed(7)
    for _ in range(4000):
        text = "".join(random.choice(" \n\t▁abthe é中🙂́ .<s>０Ａ①ﬁ㍍　") for _ in range(random.randint(0, 14)))
        ids, starts = own.encode(text)
        assert ids.tolist() == library.encode(text), text
        ends = [*starts.tolist(), len(text.encode())]
        assert ends == sorted(ends)


def test_pieces_name_their_source_bytes():
    text = "ﬁne  ①２ word"
    own = Encoder(with_character_map(read_model(MODEL)))
    ids, starts = own.encode(text)
    spans = [text.encode()[a:b] for a, b in zip(starts, [*starts[1:], None], strict=True)]
    assert b"".join(spans) == text.encode()
    assert "ﬁ".encode() in b"".join(spans[:2]) and spans[-1].strip() == b"word"


def test_round_trip_of_odd_rows(spark):
    rows = [(1, "Hello  wörld\n"), (2, None), (3, ""), (4, "a" * 50_000), (5, " "), (1, "x\x00y")]
    df = spark.createDataFrame(rows, "doc_id long, text string").withColumn("pieces", F.lit("x"))
    model = read_model(MODEL)
    found = decode_pieces(encode_texts(df, model), model).collect()
    assert [(r.doc_id, r.text) for r in found] == rows
    assert [r.decoded for r in found] == [text or "" for _, text in rows]
    assert encode_texts(df.limit(0), model).count() == 0
