import os
import random

import numpy as np

from kickstat.llm.quality import WIDTH, AttentionModel, document_quality_job, fit_quality, passages, score_quality


def test_gradients_agree_with_differences():
    draw, model = np.random.default_rng(0), AttentionModel(hidden=5, gate=3)
    model.p = {k: v.astype(np.float64) for k, v in model.p.items()}
    x, first, label = draw.normal(size=(7, WIDTH)), np.array([0, 3, 4, 7]), np.array([1.0, 0.0, 1.0])

    def loss():
        score = model.forward(x, first)[0]
        return -np.mean(label * np.log(score) + (1 - label) * np.log(1 - score))

    for name, gradient in model.gradients(x, first, label).items():
        at = np.unravel_index(int(np.abs(gradient).argmax()), gradient.shape)
        kept = model.p[name][at]
        model.p[name][at] = kept + 1e-5
        above = loss()
        model.p[name][at] = kept - 1e-5
        assert np.isclose((above - loss()) / 2e-5, gradient[at], rtol=1e-3), name
        model.p[name][at] = kept


def test_one_bad_passage_decides(spark):
    pick = random.Random(1)
    clean = lambda n: " ".join("".join(pick.choice("abcdefgh") for _ in range(pick.randrange(2, 9))) for _ in range(n))
    rows = []
    for i in range(400):
        noise = " ".join(w + pick.choice(["###", "%%%"]) for w in clean(90).split()) if i % 3 == 0 else clean(90)
        rows.append((i, clean(pick.randrange(300)) + " " + noise + " " + clean(pick.randrange(300)), int(i % 3 != 0), 0.5))
    docs = spark.createDataFrame(rows, "doc_id long, text string, quality int, score double")
    model = fit_quality(docs, docs.filter("doc_id < 300").select("doc_id", "quality"))
    scored = score_quality(docs, model).filter("doc_id >= 300").collect()
    assert np.mean([(r.score > 0.5) == (r.quality == 1) for r in scored]) > 0.95


def test_odd_rows_and_empty_tables(spark):
    docs = spark.createDataFrame([(None, None), (1, ""), (1, ""), (2, "x" * 5000)], "doc_id long, text string")
    labels = spark.createDataFrame([(1, 1), (1, 0), (2, None), (None, 1)], "doc_id long, quality int")
    rows = score_quality(docs, fit_quality(docs, labels)).collect()
    assert len(rows) == 4 and all(0 <= r.score <= 1 for r in rows)
    assert score_quality(docs.limit(0), fit_quality(docs, labels.limit(0))).count() == 0


def test_held_out_documents_are_ranked_well(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    rows = document_quality_job(spark, folder).filter("held_out").join(labels, "doc_id").select("score", "quality", "predicted").collect()
    good, bad = (np.array([r.score for r in rows if r.quality == q]) for q in (1, 0))
    auc = np.mean(good[:, None] > bad[None, :]) + np.mean(good[:, None] == bad[None, :]) / 2
    right = np.mean([r.predicted == r.quality for r in rows])
    print(f"area under the curve {auc:.4f}, right {right:.4f} of {len(rows)}")
    assert auc > 0.95 and right > 0.95
