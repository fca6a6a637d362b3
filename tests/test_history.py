import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from kickstat.operators import history as H

COLS = ("match_id long, date date, league_id long, team1 string, team2 string, score1 double, score2 double, "
        "xg1 double, xg2 double, nsxg1 double, nsxg2 double, home_team string, away_team string, "
        "shots1 double, shots2 double")


def matches(spark, rows):
    """rows: (id, date, team1, team2, xg1, xg2); every match is valid history, league 7."""
    full = [(i, d, 7, a, b, 1.0, 1.0, x1, x2, 0.5, 0.5, a, b, 10.0, 10.0) for i, d, a, b, x1, x2 in rows]
    return spark.createDataFrame(full, COLS)


def d(n):
    return dt.date(2020, 1, 1) + dt.timedelta(days=n)


def test_pooled_and_own_scope(spark):
    m = matches(spark, [
        (1, d(0), "A", "B", 9.0, 1.0), (2, d(7), "A", "C", 1.0, 1.0),
        (3, d(14), "A", "D", 2.0, 1.0), (4, d(21), "B", "C", 1.0, 1.0),
        (5, d(30), "A", "B", None, None),
    ])
    start = end = d(30)
    req = H.fixture_requests(m, start, end)
    windows = H.team_windows(m, 2, 1, requests=req)
    teams = req.select("as_of", "team").distinct()
    pooled = {r.team: r for r in H.pooled_team_form(m, windows, teams, ["xg1", "xg2"], decay=0.0).collect()}
    own = {r.team: r for r in H.own_team_form(m, windows, ["xg1", "xg2"], decay=0.0).collect()}
    assert pooled["A"].xg1 == pytest.approx(4.0)
    assert own["A"].xg1 == pytest.approx(1.5)
    assert pooled["B"].xg1 == pytest.approx(1.0) and own["B"].xg1 == pytest.approx(1.0)


def test_decay_weights(spark):
    m = matches(spark, [
        (1, d(0), "A", "X", 1.0, 0.0), (2, d(7), "A", "Y", 2.0, 0.0), (3, d(14), "A", "Z", 3.0, 0.0),
        (4, d(21), "A", "W", None, None),
    ])
    req = H.fixture_requests(m, d(21), d(21))
    windows = H.team_windows(m, 40, 1, requests=req)
    form = H.pooled_team_form(m, windows, req.select("as_of", "team").distinct(), ["xg1", "xg2"], decay=0.00325)
    a = [r for r in form.collect() if r.team == "A"][0]
    assert a.xg1 == pytest.approx(2.015165, abs=1e-6)


def test_gate_needs_more_than_min_matches(spark):
    rows = [(i, d(i), "A", f"O{i}", 1.0, 1.0) for i in range(8)]
    rows += [(100 + i, d(i), "B", f"P{i}", 1.0, 1.0) for i in range(9)]
    rows += [(200, d(50), "A", "B", None, None)]
    m = matches(spark, rows)
    w = H.team_windows(m, 40, 8, d(50), d(50))
    assert {r.team for r in w.select("team").distinct().collect()} == {"B"}


def test_windows_match_brute_force(spark):
    rng = random.Random(3)
    teams = [f"T{i}" for i in range(8)]
    rows, mid = [], 0
    for day in range(60):
        pair = rng.sample(teams, 4)
        for a, b in ((pair[0], pair[1]), (pair[2], pair[3])):
            mid += 1
            valid = rng.random() > 0.1
            rows.append((mid, d(day), 7, a, b, 1.0, 1.0, 1.0, 1.0, 0.5 if valid else None, 0.5, a, b, 10.0, 10.0))
    m = spark.createDataFrame(rows, COLS)
    got = {(r.as_of, r.team, r.match_id): r.rank for r in H.team_windows(m, 5, 2, d(0), d(59)).collect()}
    want = {}
    for as_of in sorted({r[1] for r in rows}):
        playing = {t for r in rows if r[1] == as_of for t in (r[3], r[4])}
        for t in playing:
            hist = [r for r in rows if r[1] < as_of and t in (r[3], r[4]) and r[9] is not None]
            hist.sort(key=lambda r: (r[1], r[0]))
            last = hist[-5:]
            if len(last) > 2:
                for rank, r in enumerate(reversed(last), 1):
                    want[(as_of, t, r[0])] = rank
    assert got == want


def test_league_averages_use_strictly_earlier_days(spark):
    m = matches(spark, [(1, d(0), "A", "B", 1.0, 3.0), (2, d(1), "C", "D", 3.0, 1.0), (3, d(1), "A", "C", 5.0, 5.0)])
    out = {r.as_of: r for r in H.league_averages(m, d(0), d(1)).collect()}
    assert d(0) not in out
    assert out[d(1)].xg1_league == pytest.approx(1.0) and out[d(1)].xg2_league == pytest.approx(3.0)


def test_valid_history_roles(spark):
    m = matches(spark, [(1, d(0), "A", "B", 1.0, 1.0), (2, d(5), "A", "C", 1.0, 1.0), (3, d(9), "A", "D", 1.0, 1.0)])
    m = m.withColumn("nsxg1", F.when(F.col("match_id") == 1, None).otherwise(F.col("nsxg1")))
    roles = {r.match_id: r.role for r in H.valid_history(m, d(5)).collect()}
    assert roles == {2: "fixture"}


def test_last_ten_windows_are_ranks_of_longer_window(spark):
    rng = random.Random(11)
    teams = [f"T{i}" for i in range(6)]
    rows, mid = [], 0
    for day in range(50):
        a, b, c, e = rng.sample(teams, 4)
        for x, y in ((a, b), (c, e)):
            mid += 1
            rows.append((mid, d(day), x, y, 1.0, 1.0))
    m = matches(spark, rows)
    req = H.fixture_requests(m, d(0), d(49))
    ten = {tuple(r) for r in H.team_windows(m, 10, 8, requests=req).collect()}
    forty = {tuple(r) for r in H.team_windows(m, 40, 8, requests=req).where(F.col("rank") <= 10).collect()}
    assert ten == forty and ten
