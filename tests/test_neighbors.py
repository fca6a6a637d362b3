import datetime as dt
import math
import random

from kickstat.operators.neighbors import nearest_earlier, sent_history
from kickstat.session import work_dir


def _data(seed=5, n_hist=400, n_fix=40):
    rng = random.Random(seed)
    base = dt.date(2020, 1, 1)
    hist = [(i, base + dt.timedelta(days=rng.randint(0, 30)), float(rng.randint(0, 40)), float(rng.randint(0, 40)))
            for i in range(n_hist)]
    # Integer coordinates make many equal distances, so the id tie-break matters.
    fix = [(10_000 + j, base + dt.timedelta(days=rng.randint(5, 35)), rng.uniform(0, 40), float(rng.randint(0, 40)))
           for j in range(n_fix)]
    return hist, fix


def _brute(hist, fix, k):
    out = {}
    for fid, day, x, y in fix:
        cands = sorted((math.sqrt((x - hx) ** 2 + (y - hy) ** 2), hid) for hid, hd, hx, hy in hist if hd < day)
        if len(cands) < k:
            continue
        for rank, (dist, hid) in enumerate(cands[:k], 1):
            out[(fid, hid)] = (rank, dist)
    return out


def test_grid_knn_equals_brute_force(spark):
    hist, fix = _data()
    h = spark.createDataFrame(hist, "match_id long, date date, x double, y double")
    f = spark.createDataFrame(fix, "match_id long, as_of date, x double, y double")
    got = {(r.match_id, r.neighbor_id): (r.rank, r.distance) for r in nearest_earlier(f, h, k=15).collect()}
    want = _brute(hist, fix, 15)
    assert set(got) == set(want)
    for key, (rank, dist) in want.items():
        assert got[key][0] == rank
        assert abs(got[key][1] - dist) < 1e-12


def test_dates_with_too_little_history_give_no_rows(spark):
    hist, fix = _data(n_hist=30)
    h = spark.createDataFrame(hist, "match_id long, date date, x double, y double")
    f = spark.createDataFrame(fix, "match_id long, as_of date, x double, y double")
    got = nearest_earlier(f, h, k=25).collect()
    assert {(r.match_id, r.neighbor_id) for r in got} == set(_brute(hist, fix, 25))


def test_approximate_search_recall(spark):
    hist, fix = _data(seed=9, n_hist=600)
    h = spark.createDataFrame(hist, "match_id long, date date, x double, y double")
    f = spark.createDataFrame(fix, "match_id long, as_of date, x double, y double")
    exact = _brute(hist, fix, 20)
    approx = {(r.match_id, r.neighbor_id): r.distance for r in nearest_earlier(f, h, k=20, exact=False).collect()}
    hits = sum(1 for key in exact if key in approx)
    assert hits / len(exact) >= 0.95
    pts = {i: (x, y) for i, _d, x, y in hist}
    fxy = {i: (x, y) for i, _d, x, y in fix}
    for (fid, hid), dist in approx.items():
        assert abs(dist - math.dist(fxy[fid], pts[hid])) < 1e-12


def test_hot_cell_with_ties(spark):
    base = dt.date(2020, 1, 1)
    # A third of the history sits on one point, so many neighbours are at equal distance.
    hist = [(i, base + dt.timedelta(days=i % 20), 10.0, 10.0) if i % 3 == 0 else
            (i, base + dt.timedelta(days=i % 20), float(i % 37), float((7 * i) % 41)) for i in range(900)]
    fix = [(5000 + j, base + dt.timedelta(days=21), 10.0 + (j % 3) * 0.5, 10.0) for j in range(12)]
    h = spark.createDataFrame(hist, "match_id long, date date, x double, y double")
    f = spark.createDataFrame(fix, "match_id long, as_of date, x double, y double")
    got = {(r.match_id, r.neighbor_id): r.rank for r in nearest_earlier(f, h, k=50).collect()}
    want = {key: rank for key, (rank, _d) in _brute(hist, fix, 50).items()}
    assert got == want


def test_pairs_are_not_written(spark):
    """The search writes the fixtures with their cells, not the pairs it finds."""
    hist, fix = _data()
    h = spark.createDataFrame(hist, "match_id long, date date, x double, y double")
    f = spark.createDataFrame(fix, "match_id long, as_of date, x double, y double")
    folder = spark._jvm.org.apache.hadoop.fs.Path(work_dir(spark))
    files = folder.getFileSystem(spark._jsc.hadoopConfiguration())

    def written():
        return {str(s.getPath()) for s in files.listStatus(folder)} if files.exists(folder) else set()

    before = written()
    assert nearest_earlier(f, h, k=15).count() > len(fix)
    assert sum(spark.read.parquet(path).count() for path in written() - before) <= len(fix)


def test_history_goes_only_where_it_is_needed(spark):
    """One fixture and one match in each of 16 x 16 cells: a match is sent to its own block and over an edge two cells away."""
    day = dt.date(2020, 1, 10)
    cells = [(i, day, 4, i % 16, i // 16, i % 16 >> 3, i // 16 >> 3) for i in range(256)]
    hist = [(i, day - dt.timedelta(days=i // 256 * -20 + 1), i % 16 + 0.5, i // 16 % 16 + 0.5) for i in range(512)]
    own = spark.createDataFrame(cells, "match_id long, as_of date, depth int, cx long, cy long, bx long, by long")
    blocks = own.select("depth", "bx", "by").distinct().selectExpr("*", "1 as parts")
    history = spark.createDataFrame(hist, "match_id long, date date, x double, y double")
    sent = sent_history(history, own, blocks, {"x0": 0.0, "y0": 0.0, "span": 16.0}, 4).collect()
    assert len(sent) == 20 * 20 and {r.match_id for r in sent} == set(range(256))
