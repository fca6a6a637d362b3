import datetime as dt

from pyspark.sql import functions as F

from kickstat.plans.profiling import apply_minmax, minmax_stats, random_split, with_splits


def _rows(spark, n):
    base = dt.date(2020, 1, 1)
    # Several matches per date, ids out of order, so the (date, match_id) order matters.
    rows = [(1000 - i, base + dt.timedelta(days=i // 3), float(i)) for i in range(n)]
    return spark.createDataFrame(rows, "match_id long, date date, x double").repartition(5)


def test_tail_holdout_and_contiguous_folds(spark):
    out = with_splits(_rows(spark, 14), holdout=3).collect()
    ordered = sorted(out, key=lambda r: (r.date, r.match_id))
    assert [r.split for r in ordered] == ["train"] * 11 + ["holdout"] * 3
    folds = [r.fold for r in ordered if r.split == "train"]
    assert folds == [0, 0, 1, 1, 2, 2, 3, 3, 4, 4, 5]
    assert all(r.fold is None for r in ordered if r.split == "holdout")


def test_everything_is_holdout_when_table_is_small(spark):
    out = with_splits(_rows(spark, 4), holdout=10).collect()
    assert {r.split for r in out} == {"holdout"}


def test_random_split_ignores_partitioning(spark):
    df = _rows(spark, 3000)
    a = {r.match_id: r.split for r in random_split(df).collect()}
    b = {r.match_id: r.split for r in random_split(df.repartition(17)).collect()}
    assert a == b
    share = sum(v == "validation" for v in a.values()) / len(a)
    assert abs(share - 0.3) < 0.03


def test_minmax_uses_training_rows_and_does_not_clip(spark):
    df = spark.createDataFrame([(1, 0.0, "train"), (2, 10.0, "train"), (3, 20.0, "holdout"), (4, 5.0, "holdout")],
                               "match_id long, x double, split string")
    stats = minmax_stats(df, ["x"], F.col("split") == "train")
    got = {r.match_id: r.x for r in apply_minmax(df, stats, ["x"]).collect()}
    assert got == {1: 0.0, 2: 1.0, 3: 2.0, 4: 0.5}
