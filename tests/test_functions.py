import datetime as dt
import math

import numpy as np
import pytest
from pyspark.sql import functions as F
from kickstat.functions import metrics as M
from kickstat.functions.dates import parse_feed_date
from kickstat.functions.probability import (
    add_draw_inflated_probabilities,
    add_outcome_probabilities,
    add_over_under_probabilities,
    score_grid,
)


def test_feed_dates(spark):
    # The malformed and impossible date texts here are made up for the test.
    cases = {
        "13/08/16": dt.date(2016, 8, 13),
        "13.08.16": dt.date(2016, 8, 13),
        "13/08/2016": dt.date(2016, 8, 13),
        "2016-08-13": dt.date(2016, 8, 13),
        "1/8/2019": dt.date(2019, 8, 1),
        "01-02-68": dt.date(2068, 2, 1),
        "01-02-69": dt.date(1969, 2, 1),
        "2019-8-1": None,
        "31/02/16": None,
        "13/08.16": None,
        "20160813": None,
        " 1/8/2019": None,
        "1/8/2019 ": None,
        "1/8/19": None,
        "2016-08-1a": None,
        "00/08/2016": None,
        "29/02/2019": None,
        "29/02/2020": dt.date(2020, 2, 29),
    }
    df = spark.createDataFrame([(k,) for k in cases] + [(None,)], "t string")
    got = {r.t: r.d for r in df.select("t", parse_feed_date(F.col("t")).alias("d")).collect()}
    for text, want in cases.items():
        assert got[text] == want, text
    assert got[None] is None


RATES = [(0.0, 0.0), (1.0, 1.0), (1.5, 1.0), (2.0, 0.0), (5.0, 5.0)]
EXPECTED = {
    (0.0, 0.0): (0, 1, 0, 0, 1, 1),
    (1.0, 1.0): (0.345746, 0.308508, 0.345746, 0.323324, 0.676676, 1.345746),
    (1.5, 1.0): (0.487945, 0.259847, 0.252207, 0.456186, 0.543813, 1.723683),
    (2.0, 0.0): (0.864656, 0.135335, 0, 0.323315, 0.676676, 2.729305),
    (5.0, 5.0): (0.422523, 0.127752, 0.422523, 0.970028, 0.002769, 1.395320),
}


def _grid(r1, r2, g=10):
    p1 = np.array([math.exp(-r1) * r1 ** k / math.factorial(k) for k in range(g + 1)])
    p2 = np.array([math.exp(-r2) * r2 ** k / math.factorial(k) for k in range(g + 1)])
    return np.outer(p1, p2)


def test_outcome_and_totals_probabilities(spark):
    df = spark.createDataFrame(RATES, "r1 double, r2 double")
    out = add_over_under_probabilities(add_outcome_probabilities(df, "r1", "r2"), "r1", "r2")
    out = M.expected_points(out.withColumns({"xg1": F.col("r1"), "xg2": F.col("r2")}))
    for row in out.collect():
        h, d, a, o, u, x1 = EXPECTED[(row.r1, row.r2)]
        assert row.homewin == pytest.approx(h, abs=1e-6)
        assert row.draw == pytest.approx(d, abs=1e-6)
        assert row.awaywin == pytest.approx(a, abs=1e-6)
        assert row.over == pytest.approx(o, abs=1e-6)
        assert row.under == pytest.approx(u, abs=1e-6)
        assert row.xpts1 == pytest.approx(x1, abs=1e-6)
    five = [r for r in out.collect() if r.r1 == 5.0][0]
    assert five.homewin + five.draw + five.awaywin == pytest.approx(0.972797, abs=1e-6)
    assert five.over + five.under == pytest.approx(0.972797, abs=1e-6)


def test_swapping_rates_swaps_wins(spark):
    df = spark.createDataFrame([(1.7, 0.4), (0.4, 1.7)], "r1 double, r2 double")
    a, b = add_outcome_probabilities(df, "r1", "r2").orderBy(F.desc("r1")).collect()
    assert a.homewin == pytest.approx(b.awaywin, abs=1e-15)
    assert a.draw == pytest.approx(b.draw, abs=1e-15)


def test_score_grid_matches_outer_product(spark):
    df = spark.createDataFrame([(1, 1.3, 0.7), (2, 0.0, 2.0)], "match_id long, r1 double, r2 double")
    cells = score_grid(df, "r1", "r2").collect()
    assert len(cells) == 242
    ref = {1: _grid(1.3, 0.7), 2: _grid(0.0, 2.0)}
    for c in cells:
        assert c.prob == pytest.approx(ref[c.match_id][c.home_goals, c.away_goals], rel=1e-12, abs=1e-300)


def test_draw_inflated_grid(spark):
    p, teta = 0.1, 0.15
    df = spark.createDataFrame([(1.2, 0.9)], "r1 double, r2 double")
    row = add_draw_inflated_probabilities(df, "r1", "r2").first()
    grid = (1 - p) * _grid(1.2, 0.9, 9)
    for k in range(10):
        grid[k, k] += p * teta * (1 - teta) ** (k - 1)
    assert row.homewin == pytest.approx(np.tril(grid, -1).sum(), abs=1e-12)
    assert row.draw == pytest.approx(np.trace(grid), abs=1e-12)
    assert row.awaywin == pytest.approx(np.triu(grid, 1).sum(), abs=1e-12)
    assert row.xpts1 == pytest.approx(3 * row.homewin + row.draw, abs=1e-12)


def test_ratios_and_points(spark):
    rows = [(2.0, 1.5, 10.0, "H"), (1.0, 0.3, 0.0, "D"), (0.0, 0.0, 0.0, "A"), (1.0, 0.3, None, None)]
    df = spark.createDataFrame(rows, "score1 double, xg1 double, shots1 double, ftr string")
    df = df.withColumns({"score2": F.col("score1"), "xg2": F.col("xg1"), "shots2": F.col("shots1")})
    out = M.match_points(M.conversion_rate(M.xg_per_shot(df))).collect()
    assert [r.xgshot1 for r in out] == [pytest.approx(0.15), 0.0, None, None]
    assert [r.convrate1 for r in out] == [pytest.approx(0.2), math.inf, 0.0, 0.0]
    assert [(r.pts1, r.pts2) for r in out] == [(3, 0), (1, 1), (0, 3), (0, 3)]


def test_card_points_null(spark):
    df = spark.createDataFrame([(2.0, 1.0, None, 0.0)], "yellow1 double, red1 double, yellow2 double, red2 double")
    r = M.card_points(df).first()
    assert r.cards1 == 4.0 and r.cards2 is None


BET_CASES = [
    # prices h, d, a; result; expected bet, odds, return (stake 5; p = .5, .25, .25)
    (2.5, 3.0, 3.0, "H", "H", 2.5, 3.0),
    (2.5, 3.0, 3.0, "A", "H", 2.5, -2.0),
    (2.5, 5.0, 5.0, "D", "HD", 1.666667, 2.0),
    (2.5, 3.0, 5.0, "D", "HA", 1.666667, -3.0),
    (2.0, 3.0, 2.5, "A", "A", 2.5, 3.0),
    (1.8, 5.0, 5.0, "H", "AD", 2.5, -2.0),
    (1.8, 5.0, 2.0, "D", "D", 5.0, 4.0),
    (1.8, 3.0, 2.0, "H", "X", 1.0, 0.0),
]


def _bet_frame(spark, cases):
    rows = [(i, h, d, a, r, 0.5, 0.25, 0.25) for i, (h, d, a, r, *_rest) in enumerate(cases)]
    df = spark.createDataFrame(rows, "id int, max_h double, max_d double, max_a double, ftr string, "
                               "homewin_pred double, draw_pred double, awaywin_pred double")
    return df.withColumns({
        "score1": F.lit(2.0), "score2": F.lit(1.0), "over_pred": F.lit(0.5), "under_pred": F.lit(0.3),
        "max_over": F.lit(2.5), "max_under": F.lit(2.0), "avg_over": F.lit(2.2), "avg_under": F.lit(2.0),
        "avg_h": F.col("max_h"), "avg_d": F.col("max_d"), "avg_a": F.col("max_a"),
    })


def _strptime_rule(text):
    import re

    m = re.search("[./-]", text)
    if not m:
        return None
    sep, first = m[0], re.split("[./-]", text)[0]
    if len(first) == 2 and len(text) == 8:
        fmt = f"%d{sep}%m{sep}%y"
    elif len(first) == 4 and len(text) == 10:
        fmt = f"%Y{sep}%m{sep}%d"
    else:
        fmt = f"%d{sep}%m{sep}%Y"
    try:
        return dt.datetime.strptime(text, fmt).date()
    except ValueError:
        return None


def test_feed_dates_agree_with_strptime_on_real_texts(spark):
    import os

    from conftest import data_root
    from kickstat.sources.box_scores import normalize_dates
    from kickstat.session import read_table

    rows = normalize_dates(read_table(spark, os.path.join(data_root(), "sf0.01"), "box_scores")).collect()
    assert rows
    assert [r.date_text for r in rows if r.date != _strptime_rule(r.date_text)] == []
