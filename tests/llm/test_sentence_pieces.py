"""SentencePiece ids and byte places, compared with the library."""

import os
import random

import pytest
from sentencepiece import SentencePieceNormalizer, SentencePieceProcessor, sentencepiece_model_pb2

from tallyline.llm.sentence_pieces import PieceEncoder, decode_pieces, encode_pieces

ODD = "aeﬁ½Ａé́　 \t\n\x00か゛ｶﾞ①日​\xad…İ  ▁"


@pytest.fixture(scope="module")
def model_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def made_up_texts(count):
    rng = random.Random(4)
    return ["".join(rng.choice(ODD) for _ in range(rng.randrange(12))) for _ in range(count)]


@pytest.mark.parametrize("rule", ["identity", "nmt_nfkc", "nfkc_cf"])
@pytest.mark.parametrize("trim", [True, False])
def test_ids_and_places_match_the_library(model_file, rule, trim):
    with open(model_file, "rb") as file:
        model = sentencepiece_model_pb2.ModelProto.FromString(file.read())
    rules = SentencePieceNormalizer(rule_name=rule).serialized_model_proto()
    model.normalizer_spec.CopyFrom(sentencepiece_model_pb2.ModelProto.FromString(rules).normalizer_spec)
    model.normalizer_spec.remove_extra_whitespaces = trim
    model.normalizer_spec.add_dummy_prefix = not trim
    encoder, library = PieceEncoder(model.SerializeToString()), SentencePieceProcessor(model_proto=model.SerializeToString())
    for text in made_up_texts(600):
        ids, starts, ends = encoder.encode(text)
        pieces = library.encode(text, return_type="proto").pieces
        assert ids.tolist() == [p.id for p in pieces]
        assert (starts <= ends).all() and (starts[1:] == ends[:-1]).all()
        if trim and not any(p.piece.startswith("<0x") for p in pieces):  # the library gives byte pieces no places of their own
            assert starts.tolist() == [p.begin for p in pieces]


def test_round_trip_of_whole_documents(spark, model_file):
    texts = [None, "", " ", "</s> <s>", "word " * 100_000, "same", "same", *made_up_texts(50)]
    rows = [(k if k % 7 else None, t, "x") for k, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, ids string").coalesce(1)
    library = SentencePieceProcessor(model_file=model_file)
    found = decode_pieces(encode_pieces(docs, model_file, end_id=2), model_file).collect()
    for row, (doc_id, text, _) in zip(found, rows, strict=True):
        expected = [*library.encode(text or ""), 2]
        assert (row["doc_id"], row["ids"], row["decoded"]) == (doc_id, expected, library.decode(expected))
        data = (text or "").encode()
        assert b"".join(data[a:b] for a, b in zip(row["starts"], row["ends"], strict=True)) == data
        assert row["decoded"] == (text or "").replace("▁", " ")
    assert encode_pieces(docs.limit(0), model_file).count() == 0
