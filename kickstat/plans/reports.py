"""Match metrics, probabilities, betting and league reports as jobs over the feeds.

Every job reads the tables from ``data_dir`` and returns a DataFrame.  None
of them needs more than one shuffle beyond building the match table: the
metrics and bets are projections, the reports single aggregations.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kickstat.functions import betting as B
from kickstat.functions import metrics as M
from kickstat.functions.evaluation import clip_rate, goal_metrics
from kickstat.functions.probability import (
    add_draw_inflated_probabilities,
    add_outcome_probabilities,
    add_over_under_probabilities,
    score_grid,
)
from kickstat.plans.match_table import load_match_table
from kickstat.sources.ratings import load_current_ratings

STAKE = 5.0


def _projected(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_current_ratings(spark, data_dir).where(
        F.col("proj_score1").isNotNull() & F.col("proj_score2").isNotNull()
    )


# --- probabilities -------------------------------------------------------------


def poisson_score_grid_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return score_grid(_projected(spark, data_dir), "proj_score1", "proj_score2")


def outcome_probabilities_job(spark: SparkSession, data_dir: str) -> DataFrame:
    out = add_outcome_probabilities(_projected(spark, data_dir), "proj_score1", "proj_score2")
    return out.select("match_id", "homewin", "draw", "awaywin")


def over_under_probabilities_job(spark: SparkSession, data_dir: str) -> DataFrame:
    out = add_over_under_probabilities(_projected(spark, data_dir), "proj_score1", "proj_score2")
    return out.select("match_id", "over", "under")


def draw_inflated_probabilities_job(spark: SparkSession, data_dir: str) -> DataFrame:
    out = add_draw_inflated_probabilities(_projected(spark, data_dir), "proj_score1", "proj_score2")
    return out.select("match_id", "homewin", "draw", "awaywin", "xpts1", "xpts2")


# --- match metrics --------------------------------------------------------------


def blended_xg_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.blended_xg(load_current_ratings(spark, data_dir)).select(
        "match_id", "avg_xg1", "avg_xg2", "adj_avg_xg1", "adj_avg_xg2"
    )


def expected_points_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.expected_points(load_current_ratings(spark, data_dir)).select(
        "match_id", "xwin1", "xdraw", "xwin2", "xpts1", "xpts2"
    )


def match_points_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_match_table(spark, data_dir).select("match_id", "pts1", "pts2")


def xg_per_shot_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_match_table(spark, data_dir).select("match_id", "xgshot1", "xgshot2")


def conversion_rate_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_match_table(spark, data_dir).select("match_id", "convrate1", "convrate2")


def card_points_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_match_table(spark, data_dir).select("match_id", "cards1", "cards2")


def clip_predictions_job(spark: SparkSession, data_dir: str) -> DataFrame:
    r = load_current_ratings(spark, data_dir)
    return r.select(
        "match_id",
        clip_rate(F.col("proj_score1")).alias("score1_pred"),
        clip_rate(F.col("proj_score2")).alias("score2_pred"),
    )


def goals_long(df: DataFrame) -> DataFrame:
    """(match_id, team, opponent, goals, home): one row per side of every played match."""
    played = df.where(F.col("score1").isNotNull() & F.col("score2").isNotNull())
    return played.select(
        "match_id",
        F.inline(
            F.array(
                F.struct(F.col("team1").alias("team"), F.col("team2").alias("opponent"),
                         F.col("score1").alias("goals"), F.lit(1).alias("home")),
                F.struct(F.col("team2").alias("team"), F.col("team1").alias("opponent"),
                         F.col("score2").alias("goals"), F.lit(0).alias("home")),
            )
        ),
    )


def goals_long_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return goals_long(load_current_ratings(spark, data_dir))


# --- betting ---------------------------------------------------------------------


def betting_rows(matches: DataFrame) -> DataFrame:
    """Match-table rows with a results partner, priced with the feed's own forecasts:
    ph, pd, pa from prob1, probtie, prob2; over/under from the projected goals."""
    partnered = matches.where(F.col("file_id").isNotNull())
    with_totals = add_over_under_probabilities(partnered, "proj_score1", "proj_score2", names=("over_pred", "under_pred"))
    return with_totals.withColumns(
        {"homewin_pred": F.col("prob1"), "draw_pred": F.col("probtie"), "awaywin_pred": F.col("prob2")}
    )


def feed_backtest(matches: DataFrame, odds: str = "max", corrected: bool = False) -> DataFrame:
    return B.backtest(betting_rows(matches), stake=STAKE, odds=odds, corrected=corrected)


def value_bet_1x2_job(spark: SparkSession, data_dir: str, odds: str = "max", corrected: bool = False) -> DataFrame:
    return feed_backtest(load_match_table(spark, data_dir), odds, corrected).select("match_id", "bet")


def combined_odds_job(spark: SparkSession, data_dir: str, odds: str = "max") -> DataFrame:
    return feed_backtest(load_match_table(spark, data_dir), odds).select("match_id", "bet", "prediction_odds")


def settle_1x2_job(spark: SparkSession, data_dir: str, odds: str = "max") -> DataFrame:
    return feed_backtest(load_match_table(spark, data_dir), odds).select(
        "match_id", "bet", "prediction_odds", "bet_return"
    )


def value_bet_totals_job(spark: SparkSession, data_dir: str, odds: str = "max", corrected: bool = False) -> DataFrame:
    return feed_backtest(load_match_table(spark, data_dir), odds, corrected).select(
        "match_id", "bet_over_under", "prediction_odds_over", "bet_return_over"
    )


def totals_outcome_job(spark: SparkSession, data_dir: str) -> DataFrame:
    r = load_current_ratings(spark, data_dir)
    return r.select("match_id", B.totals_outcome(F.col("score1"), F.col("score2")).alias("over_under"))


def backtest_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return feed_backtest(load_match_table(spark, data_dir)).select("match_id", *B.BET_COLUMNS)


def backtest_summary(bets: DataFrame, group: str) -> DataFrame:
    """Per group and over all (group null): bets placed and summed returns in both markets."""
    return bets.rollup(group).agg(
        F.count_if(F.col("bet") != "X").alias("n_bets_1x2"),
        F.sum("bet_return").alias("return_1x2"),
        F.count_if(F.col("bet_over_under") != "X").alias("n_bets_ou"),
        F.sum("bet_return_over").alias("return_ou"),
    )


def feed_forecast_backtest_job(spark: SparkSession, data_dir: str) -> DataFrame:
    bets = feed_backtest(load_match_table(spark, data_dir))
    return backtest_summary(bets, "season").select(
        F.col("season").cast("int"), "n_bets_1x2", "return_1x2", "n_bets_ou", "return_ou"
    )


# --- league reports ---------------------------------------------------------------


def season_standings(matches: DataFrame) -> DataFrame:
    """League tables per (league_id, season) from played league matches (friendlies excluded)."""
    played = matches.where(F.col("score1").isNotNull() & F.col("score2").isNotNull() & (F.col("league_id") != 1))

    def side(team, gf, ga, xpts):
        pts = F.when(F.col(gf) > F.col(ga), 3).when(F.col(gf) == F.col(ga), 1).otherwise(0)
        return F.struct(
            F.col(team).alias("team"), F.col(gf).alias("gf"), F.col(ga).alias("ga"),
            pts.alias("pts"), F.col(xpts).alias("xp"),
        )

    rows = played.select(
        "league_id", "season",
        F.inline(F.array(side("team1", "score1", "score2", "xpts1"), side("team2", "score2", "score1", "xpts2"))),
    )
    table = rows.groupBy("league_id", "season", "team").agg(
        F.count(F.lit(1)).alias("played"),
        F.sum("pts").cast("long").alias("points"),
        F.sum("gf").alias("goals_for"),
        F.sum("ga").alias("goals_against"),
        F.sum("xp").alias("xpts"),
    )
    # One league season is at most a few dozen teams, so this window is small.
    w = Window.partitionBy("league_id", "season").orderBy(
        F.desc("points"), F.desc(F.col("goals_for") - F.col("goals_against")), F.desc("goals_for")
    )
    return table.withColumn("position", F.rank().over(w).cast("int"))


def season_standings_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return season_standings(load_match_table(spark, data_dir))


def team_luck_table(ratings: DataFrame) -> DataFrame:
    """Per (season, team): matches and summed goals minus xG, for and against."""
    played = ratings.where(
        F.col("score1").isNotNull() & F.col("score2").isNotNull() & F.col("xg1").isNotNull() & F.col("xg2").isNotNull()
    )
    rows = played.select(
        "season",
        F.inline(
            F.array(
                F.struct(F.col("team1").alias("team"), (F.col("score1") - F.col("xg1")).alias("f"),
                         (F.col("score2") - F.col("xg2")).alias("a")),
                F.struct(F.col("team2").alias("team"), (F.col("score2") - F.col("xg2")).alias("f"),
                         (F.col("score1") - F.col("xg1")).alias("a")),
            )
        ),
    )
    return rows.groupBy("season", "team").agg(
        F.count(F.lit(1)).alias("matches"),
        F.sum("f").alias("goals_minus_xg_for"),
        F.sum("a").alias("goals_minus_xg_against"),
    )


def team_luck_table_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return team_luck_table(load_current_ratings(spark, data_dir))


def _projection_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    r = load_current_ratings(spark, data_dir)
    return r.where(
        F.col("proj_score1").isNotNull() & F.col("proj_score2").isNotNull()
        & F.col("score1").isNotNull() & F.col("score2").isNotNull()
    )


PROJECTION_PAIRS = [("score1", "proj_score1"), ("score2", "proj_score2")]


def feed_projection_metrics_job(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = _projection_rows(spark, data_dir)
    per_season = goal_metrics(rows, PROJECTION_PAIRS, ["season"])
    overall = goal_metrics(rows, PROJECTION_PAIRS).select(F.lit(None).cast("int").alias("season"), "*")
    return per_season.unionByName(overall).select("season", "n", "mse", "mae", "rmse", "deviance")


def regression_metrics_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return goal_metrics(_projection_rows(spark, data_dir), PROJECTION_PAIRS).select("n", "mse", "mae", "rmse", "deviance")
