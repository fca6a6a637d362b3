import hashlib
import random

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from kickstat.llm.runs import collapse_runs, find_runs, run_digests


def runs_by_definition(words, shortest):
    """For each period, the longest stretches that keep it; a stretch belongs to its smallest period."""
    n, found = len(words), {}
    for period in range(1, n // 2 + 1):
        start = 0
        while start < n - period:
            end = start
            while end + period < n and words[end] == words[end + period]:
                end += 1
            if end - start >= period:
                found.setdefault((start, end + period), period)
            start = end + 1
    return sorted((s, e - s, p) for (s, e), p in found.items() if e - s >= max(shortest, 2 * p))


@settings(max_examples=300, deadline=None)
@given(st.lists(st.integers(0, 2), max_size=60), st.sampled_from([2, 5, 12]))
def test_runs_equal_the_definition(words, shortest):
    assert find_runs(np.array(words, np.int64), shortest) == runs_by_definition(words, shortest)


def test_long_periodic_texts():
    draw = random.Random(4)
    for period in (1, 3, 700, 9_000):
        root = [draw.randrange(50_000) for _ in range(period)]
        words = [-1, *(root * (20_000 // period)), -2]
        assert find_runs(np.array(words), 12)[0] == (1, len(words) - 2, period)


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_texts_are_collapsed(spark):
    phrase = "to be or not"
    texts = {1: f"he said {phrase} {phrase}\n{phrase} to be  and left", 2: None, 3: "", 4: "no\x0brun\x1chere", 5: "na " * 40 + "x", 6: "é ß " * 12}
    rows = spark.createDataFrame([(i, t, "kept") for i, t in texts.items()] + [(3, "", "kept")], "doc_id long, text string, runs string")
    got = {r.doc_id: r for r in collapse_runs(rows).collect()}
    assert [tuple(r) for r in got[1].found.runs] == [(2, 14, 4)] and got[1].runs == "kept"
    assert {i: r.found.collapsed for i, r in got.items()} == {1: f"he said {phrase} and left", 2: "", 3: "", 4: "no run\x1chere", 5: "na x", 6: "é ß"}
    digests = {r.doc_id: r for r in run_digests(rows).collect()}
    assert tuple(digests[1]) == (1, 1, 2, 14, 4, 3500, sha("2,14,4\n"), sha(f"he said {phrase} and left"))
    assert tuple(digests[2]) == (2, 0, None, None, None, None, sha(""), sha(""))
    assert run_digests(rows).count() == 7 and run_digests(rows.limit(0)).count() == 0
