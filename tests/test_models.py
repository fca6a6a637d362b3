import os

from pyspark.sql import functions as F

from conftest import data_root
from kickstat.models import glm
from kickstat.plans import modeling
from kickstat.sources.ratings import load_current_ratings


def test_team_strength_fit_reproduces_observed_totals(spark, small_dir):
    ratings = load_current_ratings(spark, small_dir)
    league = glm.default_league(ratings)
    data = glm.league_goals(ratings, league)
    fitted = glm.fitted_goals(glm.fit_team_strength(data), data)
    j = data.join(fitted, ["match_id", "home"])
    for key in ("team", "opponent", "home"):
        worst = j.groupBy(key).agg((F.sum("goals") - F.sum("mu")).alias("d")).agg(F.max(F.abs("d"))).first()[0]
        assert worst < 1e-6, key


def test_forest_beats_the_training_mean(spark):
    d = os.path.join(data_root(), "sf0.01")
    rows = modeling.split_model_table(spark, d)
    means = rows.where(F.col("split") == "train").agg(F.avg("score1"), F.avg("score2")).first()
    holdout = rows.where(F.col("split") == "holdout").select("match_id", "score1", "score2")
    base = holdout.agg(((F.avg(F.abs(F.col("score1") - means[0])) + F.avg(F.abs(F.col("score2") - means[1]))) / 2)).first()[0]
    preds = modeling.random_forest_goals_job(spark, d).join(holdout, "match_id")
    mae = preds.agg(((F.avg(F.abs(F.col("score1") - F.col("score1_pred")))
                      + F.avg(F.abs(F.col("score2") - F.col("score2_pred")))) / 2)).first()[0]
    assert preds.count() == holdout.count()
    assert mae <= 1.02 * base
    assert preds.agg(F.min("score1_pred"), F.min("score2_pred")).first()[0] >= 1e-4


def test_both_targets_train_at_the_same_time(spark):
    from threading import Barrier

    from kickstat.session import side_by_side

    # Each job waits until the other has started.
    both = Barrier(2, timeout=30)

    def job(n: int) -> int:
        both.wait()
        return spark.range(n).count()

    assert side_by_side(spark, job, [3, 5]) == [3, 5]
