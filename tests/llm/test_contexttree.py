import math
import os
import random
import re
from collections import Counter
from functools import cache

import numpy as np
import pytest
from pyspark.sql import functions as F

from kickstat.llm.contexttree import DEPTH, END, CrossingContexts, RangeTree, place_codes, score_texts, text_scores_job


def plain_score(train, text, depth):
    """Context-tree weighting by its definition: ratio of the weighted probabilities with and without each further choice."""
    def choices(byte):
        node = 1
        for k in range(7, -1, -1):
            bit = byte >> k & 1
            yield node, bit
            node = 2 * node + bit

    counts = Counter()
    for t in train:
        line = bytes([END] * depth) + t + bytes([END])
        for i in range(depth, len(line)):
            for node, bit in choices(line[i]):
                for d in range(depth + 1):
                    counts[line[i - d : i], node, bit] += 1

    def estimate(context, node):
        a, b = counts[context, node, 0], counts[context, node, 1]
        return math.lgamma(a + 0.5) + math.lgamma(b + 0.5) - math.lgamma(a + b + 1) - math.log(math.pi), (a + 0.5) / (a + b + 1)

    @cache
    def weighted(context, node):
        alone = estimate(context, node)[0]
        if len(context) == depth:
            return alone
        longer = sum(weighted(bytes([b]) + context, node) for b in range(256) if counts[bytes([b]) + context, node, 0] + counts[bytes([b]) + context, node, 1])
        return np.logaddexp(alone, longer) - math.log(2)

    def mixed(line, i, d, node):
        context = line[i - d : i]
        here, no = estimate(context, node)
        if d == depth:
            return no
        share = math.exp(here - math.log(2) - weighted(context, node))
        seen = any(counts[line[i - d - 1 : i], 1, bit] for bit in (0, 1))
        return share * no + (1 - share) * (mixed(line, i, d + 1, node) if seen else 0.5)

    total, line = 0.0, bytes([END] * depth) + text + bytes([END])
    for i in range(depth, len(line)):
        for node, bit in choices(line[i]):
            no = mixed(line, i, 0, node)
            total += math.log10(1 - no if bit else no)
    return total


@pytest.mark.parametrize("depth", [2, DEPTH])
def test_equals_the_definition(spark, depth):
    train, texts = ["abracadabra", "banana", "", "cab", None], ["", "banana", "abc", "zebra"]
    docs = spark.createDataFrame([(t, True) for t in train] + [(t, False) for t in texts], "text string, learn boolean")
    got = {r.text: r.score for r in score_texts(docs, F.col("learn"), depth=depth).filter("not learn").collect()}
    for text in texts:
        assert got[text] == pytest.approx(plain_score([(t or "").encode() for t in train], text.encode(), depth), rel=1e-4)


def test_next_byte_probabilities_add_up():
    learned = np.frombuffer(b"the cat sat on the mat " * 5, np.uint8)
    codes, counts = np.unique(place_codes(learned, np.array([0, len(learned)]), DEPTH)[0], return_counts=True)
    asked = np.unique(codes >> np.uint64(8))[:, None] << np.uint64(8) | np.arange(256, dtype=np.uint64)
    n = np.zeros(asked.size)
    n[np.searchsorted(asked.ravel(), codes)] = counts
    tree = RangeTree(asked.ravel(), n, CrossingContexts(np.zeros(0, np.uint64), DEPTH))
    assert np.allclose((10.0 ** tree.scores()).reshape(-1, 256).sum(1), 1, atol=1e-4)


def test_rare_contexts_count_beside_much_other_text(spark):
    # Made-up texts: a name that is seen twice, beside 400,000 bytes of other text.
    rows = [("Xylqua Vrombek", True)] * 2 + [("Xylqua Vrombek", False)] + [("lorem ipsum dolor sit " * 900, True)] * 20
    docs = spark.createDataFrame(rows, "text string, learn boolean")
    row = score_texts(docs, F.col("learn")).filter("not learn").first()
    assert row.bits_per_byte < 5


def test_word_scores_equal_their_formula(spark):
    rows = [(0, "The cat the CAT", True), (1, "dog É é", True), (2, "the bird", False), (3, None, False), (4, "", True), (None, "the", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, score boolean")
    words = lambda t: re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or "")) + [0]
    counts = Counter(w for _, t, learn in rows if learn for w in words(t))
    total, distinct = sum(counts.values()), len(counts)
    got = {r.doc_id: r for r in score_texts(docs.withColumnRenamed("score", "learn"), F.col("learn")).collect()}
    for i, text, _ in rows:
        own = words(text)
        base = sum(math.log10((counts[w] + 0.1) / (total + 0.1 * (distinct + 1))) for w in own)
        assert (got[i].n_tokens, got[i].n_known, got[i].train_tokens) == (len(own), sum(counts[w] > 0 for w in own), total)
        assert got[i].base_score == pytest.approx(base)


def test_without_training_rows_and_empty_table(spark):
    docs = spark.createDataFrame([(1, "some text"), (2, None)], "doc_id long, text string")
    assert all(np.isfinite(r.score) and r.n_known == 0 for r in score_texts(docs, F.lit(False)).collect())
    assert score_texts(docs.limit(0), F.lit(True)).count() == 0


def test_held_out_texts_are_coded_better_than_by_words(spark):
    rows = text_scores_job(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")).filter("held_out").collect()
    ours, base = sum(r.score for r in rows), sum(r.base_score for r in rows)
    print(f"held out: {ours:.0f} by contexts, {base:.0f} by words, {np.median([r.bits_per_byte for r in rows]):.2f} bits a byte")
    assert ours > base
