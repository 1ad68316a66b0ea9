import os
import random

import pytest
import sentencepiece
from sentencepiece.sentencepiece_model_pb2 import ModelProto

from recordflow.llm.pieces import PieceTokenizer, decode_pieces, encode_pieces, piece_model

pytestmark = pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="no tokenizer files")

# Made up: spellings that rewriting rules change, look-alikes, marks and white space.
PARTS = [" ", "  ", "\n", "\t", "▁", "a", "the", "é", "é", "ａ", "ﬁ", "Ⅷ", "日本", "　", "\xa0", "¨",
         "<s>", "<0x0A>", "\x00", "🙂", "word,"]


def texts(count, seed=5):
    chance = random.Random(seed)
    return ["".join(chance.choices(PARTS, k=chance.randrange(25))) for _ in range(count)]


def variant(rules, **spec):
    """The stored model with another way of rewriting texts."""
    proto = ModelProto.FromString(piece_model("piece_bpe_32k.model"))
    if rules:
        compiled = ModelProto.FromString(
            sentencepiece.SentencePieceNormalizer(rule_name=rules).serialized_model_proto())
        proto.normalizer_spec.precompiled_charsmap = compiled.normalizer_spec.precompiled_charsmap
    for name, value in spec.items():
        setattr(proto.normalizer_spec, name, value)
    return proto.SerializeToString()


@pytest.mark.parametrize("rules", [None, "nmt_nfkc", "nfkc_cf"])
@pytest.mark.parametrize("squeeze", [False, True])
@pytest.mark.parametrize("mark", [False, True])
def test_ids_are_those_of_the_library(rules, squeeze, mark):
    model = variant(rules, remove_extra_whitespaces=squeeze, add_dummy_prefix=mark)
    own, library = PieceTokenizer(model), sentencepiece.SentencePieceProcessor(model_proto=model)
    for text in texts(400):
        ids, bounds = own.encode(text)
        assert ids.tolist() == library.encode(text), text
        assert len(bounds) == len(ids) + 1 and (bounds[1:] >= bounds[:-1]).all()
        assert bounds[-1] <= len(text.encode())


def test_pieces_cover_their_own_bytes_of_the_source():
    text = "Ａ ﬁne  day"
    ids, bounds = PieceTokenizer(variant("nmt_nfkc", remove_extra_whitespaces=True)).encode(text)
    raw = text.encode()
    covered = [raw[a:b].decode() for a, b in zip(bounds, bounds[1:])]
    assert "".join(covered) == text
    assert covered[0] == "Ａ" and "ﬁ" in covered[1]


def test_whole_texts_are_encoded_and_decoded(spark, docs, odd_docs):
    model = piece_model("piece_bpe_32k.model")
    library = sentencepiece.SentencePieceProcessor(model_proto=model)
    made = docs([None, "", "again", "again", "long " * 200_000, *texts(50)], ids=[None, *range(1, 55)])
    for table in (made, odd_docs):
        encoded = encode_pieces(table, model)
        assert encoded.columns == ["doc_id", "ids", "bounds"]
        got = decode_pieces(encoded, model).collect()
        ids = encoded.collect()
        want = sorted((r.doc_id or -1, library.encode(r.text or ""),
                       library.decode(library.encode(r.text or ""))) for r in table.collect())
        assert sorted((i.doc_id or -1, i.ids, g.text) for i, g in zip(ids, got)) == want
    assert encode_pieces(made.limit(0), model).count() == 0


def test_decoding_keeps_other_columns(spark):
    model = piece_model("piece_bpe_32k.model")
    rows = spark.createDataFrame([(None, "x", 1), ([], "y", 2)], "ids array<int>, text string, n int")
    assert [tuple(r) for r in decode_pieces(rows, model).collect()] == [(1, None), (2, "")]
