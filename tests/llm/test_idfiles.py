import os

import numpy as np
import pytest
from tokenizers import Tokenizer

from kickstat.llm.idfiles import IdFile, pack, read_token_ids, to_file, unpack, write_token_ids


@pytest.mark.parametrize("bits", [1, 5, 8, 13, 16, 17, 31, 32])
def test_packing_round_trip(bits):
    ids = np.random.default_rng(bits).integers(0, 2**bits, 1003).astype(np.uint32)
    packed = pack(ids, bits)
    assert len(packed) == -(-len(ids) // 8) * bits
    assert (unpack(packed, bits)[: len(ids)] == ids).all()


def test_random_access_across_blocks():
    sizes = np.array([0, 9000, 1, 20000, 5])
    ids = np.random.default_rng(1).integers(0, 2**13, sizes.sum()).astype(np.uint32)
    file = IdFile(to_file([None, 1, 2, 3, 3], sizes, ids, 13))
    cuts = np.concatenate([[0], np.cumsum(sizes)])
    assert all((file.document(k) == ids[cuts[k] : cuts[k + 1]]).all() for k in range(5))
    with pytest.raises(ValueError):
        IdFile(bytes(64))


def test_files_hold_what_the_tokenizer_gives(spark, tmp_path):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        content = file.read()
    library = Tokenizer.from_str(content)
    texts = ["It's a Test, isn't it?", "", None, " \t\n", "ÉCOLE éa  x y 12345", "<|endoftext|> and a<|startoftext|>b", "中文 字　符 😀", "e ́x", "word " * 5000, "It's a Test, isn't it?", "x" * 3000]
    docs = spark.createDataFrame([(len(texts) - i, t, 0) for i, t in enumerate(texts)] + [(None, "null id", 0)], "doc_id long, text string, start int")
    write_token_ids(docs, str(tmp_path / "ids"), content, end_id=1)
    got = sorted(read_token_ids(spark, str(tmp_path / "ids")).collect(), key=lambda r: r.start)
    expected = [(None, "null id"), *((len(texts) - i, texts[i]) for i in reversed(range(len(texts))))]
    assert [r.doc_id for r in got] == [d for d, _ in expected]
    at = 0
    for row, (_, text) in zip(got, expected):
        ids = library.encode(text or "", add_special_tokens=False).ids + [1]
        assert (row.start, row.n_tokens, list(np.frombuffer(row.token_ids, np.uint32))) == (at, len(ids), ids)
        at += len(ids)


def test_empty_table(spark, tmp_path):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        write_token_ids(spark.createDataFrame([], "doc_id long, text string"), str(tmp_path / "ids"), file.read(), end_id=1)
    assert read_token_ids(spark, str(tmp_path / "ids")).count() == 0
