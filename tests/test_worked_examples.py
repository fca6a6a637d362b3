"""Operators against values worked out by hand."""

import datetime as dt

import numpy as np
import pytest
from pyspark.ml.linalg import Vectors
from pyspark.sql import functions as F

from kickstat.functions.evaluation import clip_rate, goal_metrics
from kickstat.operators import history as H
from kickstat.operators.neighbors import nearest_earlier
from kickstat.plans.features import OUTCOMES, matchup_features, mean_impute, similar_means
from kickstat.plans.modeling import fold_returns
from kickstat.plans.search import best_trial, model_leaderboard

DAY = dt.date(2020, 5, 1)


def test_team_luck_is_mean_goals_minus_xg_over_the_pool(spark):
    m = spark.createDataFrame(
        [(1, "A", "B", 3.0, 0.0, 1.0, 0.5), (2, "B", "A", 1.0, 1.0, 2.0, 0.5)],
        "match_id long, team1 string, team2 string, score1 double, score2 double, xg1 double, xg2 double",
    )
    windows = spark.createDataFrame([(DAY, 1), (DAY, 2), (DAY, 2)], "as_of date, match_id long")
    teams = spark.createDataFrame([(DAY, "A"), (DAY, "B")], "as_of date, team string")
    got = {r.team: r.team_luck for r in H.team_luck(m, windows, teams).collect()}
    assert got == {"A": pytest.approx((2.0 + 0.5) / 2), "B": pytest.approx((-0.5 - 1.0) / 2)}


def test_similar_matches_carry_their_outcomes(spark):
    old = DAY - dt.timedelta(days=9)
    history = [(1, old, 0.0, 0.0, 2.0, 1.0, 1.5, 0.5, "H"), (2, old, 1.0, 0.0, 0.0, 1.0, 0.5, 1.5, "A"),
               (3, old, 2.0, 0.0, 4.0, 1.0, 2.5, None, "H"), (4, old, 9.0, 9.0, 9.0, 9.0, 9.0, 9.0, "D")]
    h = spark.createDataFrame(history, "match_id long, date date, x double, y double, score1 double, score2 double, xg1 double, xg2 double, ftr string")
    f = spark.createDataFrame([(10, DAY, 0.0, 0.0)], "match_id long, as_of date, x double, y double")
    r = similar_means(nearest_earlier(f, h, k=3, carry=OUTCOMES)).first()
    assert (r.score1_similar, r.score2_similar, r.xg1_similar, r.xg2_similar) == (2.0, 1.0, 1.5, 1.0)
    assert (r.H, r.D, r.A) == (pytest.approx(2 / 3), None, pytest.approx(1 / 3))


def test_imputation_and_matchup_features(spark):
    df = spark.createDataFrame([(1, 10.0, None), (2, None, 4.0), (3, 20.0, 8.0)], "match_id long, importance1 double, importance2 double")
    assert [tuple(r)[1:] for r in mean_impute(df).orderBy("match_id").collect()] == [(10.0, 6.0), (15.0, 4.0), (20.0, 8.0)]
    cols = {"spi1": 70.0, "spi2": 50.0, "convrate1_home": 0.1, "convrate2_away": 0.2, "avg_xg1_home": 2.0, "avg_xg2_home": 1.0,
            "avg_xg1_away": 1.5, "avg_xg2_away": 0.5}
    r = matchup_features(spark.createDataFrame([tuple(cols.values())], list(cols))).first()
    assert (r.spi_diff, r.avg_xg_diff, r.avg_xg_diff_home, r.avg_xg_diff_away) == (20.0, 2.5, 1.0, 1.0)
    assert r.convrate_diff == pytest.approx(0.3)


def test_fold_returns_and_trial_choice(spark):
    bets = spark.createDataFrame([(1, 5.0, -5.0), (2, -5.0, 0.0), (3, 2.0, 1.0)], "match_id long, bet_return double, bet_return_over double")
    folds = spark.createDataFrame([(1, 0), (2, 0), (3, 1)], "match_id long, fold int")
    got = {r.fold: (r.return_1x2, r.return_ou) for r in fold_returns(bets, folds).collect()}
    assert got == {0: (0.0, -5.0), 1: (2.0, 1.0), None: (1.0, -2.0)}
    rows = [("a", 0, None), ("a", 2, 1.0), ("a", 1, 1.0), ("b", 0, 0.5), ("c", 5, 1.0)]
    trials = spark.createDataFrame([(f, i, x, x, x, x, x, x) for f, i, x in rows],
                                   "family string, trial_id long, loss double, mae double, deviance double, rmse double, return_1x2 double, return_ou double")
    assert {r.family: r.trial_id for r in best_trial(trials).collect()} == {"a": 1, "b": 0, "c": 5}
    assert [(r.family, r["rank"]) for r in model_leaderboard(trials).collect()] == [("b", 1), ("a", 2), ("c", 2)]


def test_metrics_and_rate_floor(spark):
    df = spark.createDataFrame([(1.0, 2.0), (3.0, 3.0)], "y double, p double")
    r = goal_metrics(df, [("y", "p")]).first()
    assert (r.mae, r.mse) == (pytest.approx(0.5), pytest.approx(0.5)) and r.rmse == pytest.approx(0.5**0.5)
    assert spark.range(1).select(clip_rate(F.lit(-1.0))).first()[0] == 1e-4


def _line(spark, n=240):
    """Made-up rows whose goals follow the first of two features."""
    rng = np.random.default_rng(1)
    x = rng.uniform(size=(n, 2))
    rows = [(i, Vectors.dense(v), float(1 + 3 * v[0]), float(2 - v[0])) for i, v in enumerate(x)]
    return spark.createDataFrame(rows, ["idx", "features", "score1", "score2"])
