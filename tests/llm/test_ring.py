import zlib
from collections import Counter

from kickstat.llm.ring import CELLS, assign_shards, overflow_plan


def test_counts_differ_by_one_at_most_and_slots_are_gapless(spark):
    rows = [(i, f"text {i % 50}" * (i % 7), 3) for i in range(1003)] + [(None, None, 1), (5, "text 5", 1), (5, "text 5", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, shard int")
    got = assign_shards(docs, 16).collect()
    shards = Counter(r.shard for r in got)
    assert len(got) == len(rows) and set(shards) == set(range(16)) and max(shards.values()) - min(shards.values()) <= 1
    assert all(sorted(r.slot for r in got if r.shard == s) == list(range(n)) for s, n in shards.items())
    texts = Counter((i, len((t or "").encode()) + 1, zlib.crc32((t or "").encode())) for i, t, _ in rows)
    assert Counter((r.doc_id, r.size, r.text_crc32) for r in got) == texts


def test_adding_a_shard_moves_few_documents():
    counts = {cell: 3 for cell in range(0, CELLS, 2)}

    def places(shards):
        return {(cell, k): shard for cell, first, last, shard, _ in overflow_plan(counts, shards) for k in range(first, last)}

    before, after = places(16), places(17)
    assert len(before) == len(after) == sum(counts.values())
    assert sum(before[k] != after[k] for k in before) < 0.3 * len(before)


def test_hot_cell_and_fewer_documents_than_shards(spark):
    plan = overflow_plan({7: 1000, 9: 1}, 4)
    assert Counter({s: sum(b - a for _, a, b, shard, _ in plan if shard == s) for s in range(4)}) == Counter({0: 251, 1: 250, 2: 250, 3: 250})
    docs = spark.createDataFrame([(1, "a"), (2, "")], "doc_id long, text string")
    assert sorted(r.shard for r in assign_shards(docs, 16).collect()) == [0, 1]
    assert assign_shards(docs.limit(0), 16).count() == 0
