import random
from collections import Counter

import numpy as np
import pytest

from kickstat.llm import suffixdedup
from kickstat.llm.suffixdedup import drop_repeated_strings, suffix_array


def brute_force(texts, window):
    data = [(t or "").encode() for t in texts]
    seen = Counter(d[i : i + window] for d in data for i in range(len(d) - window + 1))
    out = []
    for d in data:
        gone = np.zeros(len(d), bool)
        for i in range(len(d) - window + 1):
            if seen[d[i : i + window]] > 1:
                gone[i : i + window] = True
        out.append((len(d), int(gone.sum()), int((gone & ~np.concatenate([[False], gone[:-1]])).sum()), bytes(np.frombuffer(d, np.uint8)[~gone])))
    return out


def made_up_texts(window):
    pick = random.Random(11)
    fresh = lambda n: "".join(pick.choice("abcdé ") for _ in range(n))
    shared, barely = fresh(3 * window), "x" + "".join(pick.choice("abcd") for _ in range(window - 1))
    texts = [fresh(pick.randrange(60)) + shared[pick.randrange(window) : pick.randrange(2 * window, 3 * window)] + fresh(pick.randrange(60)) for _ in range(25)]
    texts += [fresh(9) + barely + fresh(5), barely, fresh(7) + barely[:-1] + "!" + fresh(90)]
    return texts + ["a" * (window + 5), "ab" * window, "a" * (window - 1), "", None, fresh(5000), texts[3], texts[3] + "!"]


@pytest.mark.parametrize("shard_bytes", [1 << 20, 2000])
def test_equals_brute_force(spark, monkeypatch, shard_bytes):
    monkeypatch.setattr(suffixdedup, "SHARD_BYTES", shard_bytes)
    texts = made_up_texts(100)
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, kept string")
    rows = drop_repeated_strings(docs, 100).collect()
    got = {r.doc_id: (r.n_bytes, r.n_removed, len(r.removed_spans), bytes(r.kept)) for r in rows}
    assert [got[i] for i in range(len(texts))] == brute_force(texts, 100)


def test_suffixes_are_sorted():
    text = b"banana bandana " * 6 + b"ban"
    order, _ = suffix_array(np.frombuffer(text, np.uint8))
    assert [text[i:] for i in order] == sorted(text[i:] for i in range(len(text)))


def test_shards_of_one_anchor_are_merged(monkeypatch):
    monkeypatch.setattr(suffixdedup, "SHARD_BYTES", 300)
    body = bytes(range(97, 123)) * 5
    passages = [b"%d" % i * 20 + body + b"%d" % (i + 5) * 20 for i in range(5)]
    flags = suffixdedup._resolve(np.zeros(5, np.int64), np.ones(5, np.int64), passages, 120)
    assert [f.sum() for f in flags] == [len(body) - 119] * 5


def test_null_ids_repeated_rows_and_empty_table(spark):
    text = "".join(chr(200 + i) for i in range(250))
    docs = spark.createDataFrame([(None, text), (None, text), (1, "short")], "doc_id long, text string")
    assert sorted((r.n_bytes, r.n_removed) for r in drop_repeated_strings(docs).collect()) == [(5, 0), (500, 500), (500, 500)]
    assert drop_repeated_strings(docs.limit(0)).count() == 0
