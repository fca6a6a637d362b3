"""Poisson team-strength model: log E[goals] = intercept + home * h + attack(team) + defence(opponent).

Fitted by maximum likelihood with Spark ML's iteratively reweighted least
squares on the long goals table of one league (each played match gives a
home row and an away row).  Team and opponent are one-hot encoded with the
alphabetically first name as the baseline level.  Because maximum-likelihood
Poisson fits with an intercept reproduce the observed totals of every
indicator, fitted goals summed per team, per opponent and per home value
equal the observed goals.

At cluster scale this is fitted per league: one league is a few dozen teams,
well inside the solver's feature limit, and leagues that never meet would
make a single joint design singular.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import RFormula
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kickstat.plans.reports import goals_long
from kickstat.sources.ratings import load_current_ratings

FIT_BEFORE = "2021-03-01"


def default_league(ratings: DataFrame, before: str = FIT_BEFORE) -> int:
    """The league (other than the friendlies, id 1) with most played matches; ties to the smaller id."""
    played = ratings.where(
        F.col("score1").isNotNull() & F.col("score2").isNotNull() & (F.col("league_id") != 1)
        & (F.col("date") < F.lit(before).cast("date"))
    )
    row = played.groupBy("league_id").count().orderBy(F.desc("count"), "league_id").first()
    return int(row["league_id"])


def league_goals(ratings: DataFrame, league_id: int, before: str = FIT_BEFORE) -> DataFrame:
    rows = ratings.where((F.col("league_id") == league_id) & (F.col("date") < F.lit(before).cast("date")))
    return goals_long(rows)


def fit_team_strength(data: DataFrame) -> PipelineModel:
    formula = RFormula(formula="goals ~ home + team + opponent", featuresCol="features", labelCol="label",
                       stringIndexerOrderType="alphabetDesc")
    glm = GeneralizedLinearRegression(family="poisson", link="log", solver="irls", maxIter=100, tol=1e-10,
                                      featuresCol="features", labelCol="label", predictionCol="mu")
    return Pipeline(stages=[formula, glm]).fit(data)


def fitted_goals(model: PipelineModel, data: DataFrame) -> DataFrame:
    return model.transform(data).select("match_id", F.col("home").cast("int"), "mu")


def coefficient_table(model: PipelineModel, data: DataFrame) -> DataFrame:
    """(term, estimate, std_error, p_value) per coefficient, plus a 'deviance' row."""
    glm = model.stages[-1]
    summary = glm.summary
    attrs = model.stages[0].transform(data.limit(1)).schema["features"].metadata["ml_attr"]["attrs"]
    names = {}
    for group in attrs.values():
        for a in group:
            names[a["idx"]] = a["name"]
    coefs = list(glm.coefficients)
    se = list(summary.coefficientStandardErrors)
    pv = list(summary.pValues)
    rows = [(names.get(i, f"x{i}"), float(coefs[i]), float(se[i]), float(pv[i])) for i in range(len(coefs))]
    rows.append(("intercept", float(glm.intercept), float(se[-1]), float(pv[-1])))
    rows.append(("deviance", float(summary.deviance), None, None))
    return data.sparkSession.createDataFrame(rows, "term string, estimate double, std_error double, p_value double")


def _fit(spark: SparkSession, data_dir: str, league_id: int | None):
    ratings = load_current_ratings(spark, data_dir)
    league = league_id if league_id is not None else default_league(ratings)
    data = league_goals(ratings, league).cache()
    return ratings, league, data, fit_team_strength(data)


def poisson_glm_fit_job(spark: SparkSession, data_dir: str, league_id: int | None = None) -> DataFrame:
    _, _, data, model = _fit(spark, data_dir, league_id)
    return fitted_goals(model, data)


def poisson_glm_summary_job(spark: SparkSession, data_dir: str, league_id: int | None = None) -> DataFrame:
    _, _, data, model = _fit(spark, data_dir, league_id)
    return coefficient_table(model, data)


def poisson_glm_predict_job(spark: SparkSession, data_dir: str, league_id: int | None = None) -> DataFrame:
    """Expected goals for the league's fixtures from the as-of date on, for teams seen in the fit."""
    ratings, league, data, model = _fit(spark, data_dir, league_id)
    known = data.select(F.col("team").alias("known")).distinct()
    fixtures = ratings.where((F.col("league_id") == league) & (F.col("date") >= F.lit(FIT_BEFORE).cast("date")))
    fixtures = fixtures.join(known, fixtures["team1"] == known["known"], "left_semi").join(
        known, fixtures["team2"] == known["known"], "left_semi"
    )
    home = fixtures.select("match_id", F.col("team1").alias("team"), F.col("team2").alias("opponent"),
                           F.lit(1).alias("home"), F.lit(0.0).alias("goals"))
    away = fixtures.select("match_id", F.col("team2").alias("team"), F.col("team1").alias("opponent"),
                           F.lit(0).alias("home"), F.lit(0.0).alias("goals"))
    scored = model.transform(home.unionByName(away))
    return scored.groupBy("match_id").agg(
        F.max(F.when(F.col("home") == 1, F.col("mu"))).alias("score1_pred"),
        F.max(F.when(F.col("home") == 0, F.col("mu"))).alias("score2_pred"),
    )
