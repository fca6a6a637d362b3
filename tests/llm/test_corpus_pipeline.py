import os
import random

from pyspark.sql import functions as F

import corpus_pipeline
from kickstat.llm.pieces import decode_pieces, default_model


def test_stages_drop_what_they_should_and_keep_the_rest(spark, tmp_path):
    pick = random.Random(6)
    fresh = lambda n: " ".join("".join(pick.choice("abcdefghilmnoprstu") for _ in range(pick.randrange(2, 9))) for _ in range(n))
    item, passage, copied = fresh(40), fresh(60), fresh(150)
    # Made-up texts: clean ones, noise, near copies, a shared passage and a leaked benchmark item.
    texts = {i: fresh(120) for i in range(200)}
    noise = {i: " ".join(w + "###" for w in fresh(120).split()) for i in range(200, 300)}
    special = {300: copied, 301: copied + " more", 302: fresh(50) + " " + passage, 303: passage + " " + fresh(50), 304: fresh(60) + " " + item + " " + fresh(9)}
    rows = [(i, t, "en", "web", len(t)) for i, t in (texts | noise | special).items()] + [(None, None, None, None, None), (300, copied, "en", "web", 1)]
    schema = "doc_id long, text string, lang string, source string, n_chars long"
    folder = str(tmp_path)
    spark.createDataFrame(rows, schema).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(i, int(i < 200), 0) for i in range(300)], "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    done = decode_pieces(corpus_pipeline.run(spark, folder), default_model()).collect()
    left = {r.doc_id: r.decoded for r in done if r.doc_id is not None}
    assert set(left) == set(texts) | {300, 302, 303} and len(done) - len(left) <= 1
    assert all(left[i] == t for i, t in texts.items()) and left[300] == copied
    assert left[302] + " " + passage == special[302] and passage + " " + left[303] == special[303]


def test_unrelated_texts_under_one_id_stay(spark):
    texts = ["one two three four five six seven", "red blue green white black grey pink", "red blue green white black grey pink", "", None]
    docs = spark.createDataFrame([(7, texts[0], "a"), (7, texts[1], "b"), (8, texts[2], "c"), (None, texts[1], "d"), (1, texts[3], "e"), (2, texts[4], "f"), (2, texts[4], "f")], "doc_id long, text string, row_hash string")
    got = corpus_pipeline.keep_one_of_each_group(spark, docs, "").collect()
    assert sorted(r.row_hash for r in got) == ["a", "b", "e", "f"]


def test_columns_named_like_added_ones_pass_all_stages_unchanged(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    names = ["score", "leaks", "_more", "_hash", "row_hash", "n_words", "n_removed", "kept_text", "removed_spans", "rest", "row", "bucket", "a b.c"]
    for name in names:
        docs = docs.withColumn(name, F.concat(F.lit(name), F.col("doc_id")))
    for _, stage in corpus_pipeline.STAGES:
        before, docs = docs, stage(spark, docs, folder)
        assert docs.columns[: len(before.columns)] == before.columns
    rows = docs.drop("text", "token_ids").collect()
    assert len(rows) > 100 and all(r[name] == f"{name}{r.doc_id}" for r in rows for name in names)


def test_stages_on_an_empty_table(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    docs = spark.read.parquet(f"{folder}/documents.parquet").limit(0)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, folder).count() == 0


def test_odd_rows_pass_all_stages(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    assert corpus_pipeline.run(spark, folder).count() > 0
