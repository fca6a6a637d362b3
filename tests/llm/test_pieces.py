import random

import pytest
import sentencepiece

from kickstat.llm.pieces import Pieces, decode_pieces, default_model, encode_and_decode, encode_pieces

TEXTS = ["Hello world", "", None, " ", "  two  spaces ", "line\nbreak\ttab", "中文字符 and 😀 emoji", "\x00 control", "x" * 500, "naïve café ▁"[:-2], "a", "The quick brown fox jumps over the lazy dog. " * 20]


@pytest.fixture(scope="module")
def model():
    return default_model()


def test_segments_as_the_library_does_by_the_unigram_rule(model):
    # The model type stands in the trainer settings after the model name: 2 is pair merging, 1 the unigram rule.
    at = model.rindex(b"tok_v0\x18\x02") + 7
    library = sentencepiece.SentencePieceProcessor(model_proto=model[:at] + b"\x01" + model[at + 1 :])
    pieces, pick = Pieces(model), random.Random(2)
    words = ["".join(pick.choice("etaoinshrdluéß中.,1") for _ in range(pick.randrange(1, 14))) for _ in range(300)]
    for word in words + ["quick", "Hello", "tokenization"]:
        assert pieces.segment("▁" + word) == library.encode(word), word


def test_round_trip(spark, model):
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(TEXTS)] + [(None, TEXTS[0], None)] * 2, "doc_id long, text string, decoded string")
    rows = decode_pieces(encode_pieces(docs, model), model).collect()
    assert len(rows) == len(TEXTS) + 2
    assert all(r.decoded == (r.text or "") for r in rows)
    assert all(bool(r.token_ids) == bool(r.text) for r in rows)
    whole = Pieces(model)
    assert next(r.token_ids for r in rows if r.doc_id == 0) == whole.segment("▁Hello▁world")


def test_empty_table(spark, model):
    assert decode_pieces(encode_pieces(spark.createDataFrame([], "doc_id long, text string"), model), model).count() == 0


def test_long_text_without_spaces(spark, model):
    text = "".join(random.Random(1).choice("abcdeß中0123") for _ in range(1_000_000))
    [row] = encode_and_decode(spark.createDataFrame([(text, 1)], "text string, pieces int"), model).collect()
    assert row.pieces.decoded == text and 100_000 < len(row.pieces.token_ids) < 2_000_000
