"""Model jobs: fit goal models on the model table, save, score and evaluate them.

The model table is split by time: the last 3,000 rows are the holdout and
the rest train (six contiguous folds for cross-validation).  The search over
families and parameters is in ``search``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kickstat.functions import betting as B
from kickstat.functions.evaluation import goal_metrics
from kickstat.models.goals import GoalModel, assemble, fit_goal_model, price_predictions
from kickstat.plans.features import MODEL_TABLE_COLUMNS, materialize, model_table
from kickstat.plans.profiling import ORDER, apply_standard, random_split, with_splits
from kickstat.schema import MODEL_COLUMNS, MODEL_FEATURES, TARGETS
from kickstat.session import fresh_path

PRED_PAIRS = [("score1", "score1_pred"), ("score2", "score2_pred")]
STAKE = 5.0


#: What training and scoring read of the model table.
TRAINING_COLUMNS = [*ORDER, *MODEL_COLUMNS]


def split_model_table(spark: SparkSession, data_dir: str, columns: list[str] = MODEL_TABLE_COLUMNS) -> DataFrame:
    return with_splits(model_table(spark, data_dir, columns))


def holdout_predictions(spark: SparkSession, data_dir: str, family: str, params: dict | None = None) -> DataFrame:
    rows = split_model_table(spark, data_dir, TRAINING_COLUMNS)
    train = F.col("split") == "train"
    model, designed = fit_goal_model(rows, train, family, params)
    return model.predict(designed.where(F.col("split") == "holdout"), designed=True)


def _goal_job(family: str, params: dict | None = None):
    def job(spark: SparkSession, data_dir: str) -> DataFrame:
        return holdout_predictions(spark, data_dir, family, params).select("match_id", "score1_pred", "score2_pred")

    job.__name__ = f"{family}_goals_job"
    job.__doc__ = f"Holdout predictions of the {family.replace('_', ' ')} goal model trained on the earlier rows."
    return job


random_forest_goals_job = _goal_job("forest", {"num_trees": 100})
extra_trees_goals_job = _goal_job("extra_trees")
boosted_goals_job = _goal_job("boosted")
robust_boosted_goals_job = _goal_job("robust_boosted")
poisson_boosted_goals_job = _goal_job("poisson_boosted")
neural_goals_fit_job = _goal_job("network")


def batch_score_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Holdout rows scored by the forest, priced into outcome and totals probabilities."""
    preds = holdout_predictions(spark, data_dir, "forest", {"num_trees": 100})
    return price_predictions(preds).select(
        "match_id", "score1_pred", "score2_pred", "homewin_pred", "draw_pred", "awaywin_pred", "over_pred", "under_pred"
    )


def model_roundtrip_job(spark: SparkSession, data_dir: str, name: str = "forest_goals") -> DataFrame:
    """Save the forest under a name, reload it by name and compare holdout predictions."""
    rows = split_model_table(spark, data_dir, TRAINING_COLUMNS)
    model, _ = fit_goal_model(rows, F.col("split") == "train", "forest", {"num_trees": 100})
    root = fresh_path(spark, "models")
    model.save(root, name)
    again = GoalModel.load(spark, root, name)
    holdout = rows.where(F.col("split") == "holdout")
    a = model.predict(holdout).select("match_id", "score1_pred", "score2_pred")
    b = again.predict(holdout).select(
        "match_id", F.col("score1_pred").alias("score1_again"), F.col("score2_pred").alias("score2_again")
    )
    both = a.join(b, "match_id")
    return both.select(
        "match_id", "score1_pred", "score2_pred",
        (F.col("score1_pred") == F.col("score1_again")).alias("same_1"),
        (F.col("score2_pred") == F.col("score2_again")).alias("same_2"),
    )


def tree_feature_importance_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Built-in importances of a 100-tree forest and a boosted model per target (random split, z-scored)."""
    rows = materialize(random_split(model_table(spark, data_dir, TRAINING_COLUMNS)), "model_random_split")
    return feature_importances(rows, F.col("split") == "train")


def loss_change_importance_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rise in training squared loss of a boosted model when one feature is replaced by its mean."""
    rows = materialize(random_split(model_table(spark, data_dir, TRAINING_COLUMNS)), "model_random_split")
    train = F.col("split") == "train"
    gm, designed = fit_goal_model(rows, train, "boosted", scaling="standard")
    finite = rows.where(train).withColumns(
        {c: F.when(F.abs(F.col(c)) == float("inf"), F.lit(None)).otherwise(F.col(c)) for c in MODEL_FEATURES}
    )
    scaled = apply_standard(finite, gm.stats, MODEL_FEATURES).na.fill(0.0, MODEL_FEATURES)
    means = scaled.agg(*[F.avg(c).alias(c) for c in MODEL_FEATURES]).first()
    k = F.explode(F.sequence(F.lit(-1), F.lit(len(MODEL_FEATURES) - 1))).alias("k")
    replicated = scaled.select("*", k)
    ablated = replicated.withColumns(
        {c: F.when(F.col("k") == i, F.lit(means[c]).cast("double")).otherwise(F.col(c)) for i, c in enumerate(MODEL_FEATURES)}
    )
    vec = assemble(ablated.select("k", *TARGETS, *MODEL_FEATURES))
    out = []
    for t in TARGETS:
        scored = gm.models[t].transform(vec)
        # One loss per ablation (37 values) reaches the driver.
        loss = dict(scored.groupBy("k").agg(F.avg((F.col(t) - F.col(f"{t}_raw")) ** 2).alias("loss")).collect())
        out += [(t, f, float(loss[i] - loss[-1])) for i, f in enumerate(MODEL_FEATURES)]
    return spark.createDataFrame(out, "target string, feature string, loss_change double")


# --- cross-validation and search ---------------------------------------------------------


def evaluate_fold(scored: DataFrame) -> DataFrame:
    """Metrics and bet returns of one fold's predictions (max prices, stake 5)."""
    bets = B.backtest(price_predictions(scored), stake=STAKE, odds="max")
    returns = {"return_1x2": F.sum("bet_return"), "return_ou": F.sum("bet_return_over")}
    return goal_metrics(bets, PRED_PAIRS, extra=returns).select("mae", "deviance", "rmse", "mse", "return_1x2", "return_ou")


def cross_validate_rows(rows: DataFrame, family: str, params: dict | None = None, folds: int = 6) -> DataFrame:
    """Per fold: train on the other folds (scaled by them), predict the fold, price, backtest, score.
    A final row with fold null holds the unweighted means of the folds."""
    train_rows = rows.where(F.col("split") == "train")
    results = []
    for f in range(folds):
        fit_on = F.col("fold") != f
        model, designed = fit_goal_model(train_rows, fit_on, family, params)
        scored = model.predict(designed.where(F.col("fold") == f), designed=True)
        results.append(evaluate_fold(scored).select(F.lit(f).alias("fold"), "*"))
    per_fold = results[0]
    for r in results[1:]:
        per_fold = per_fold.unionByName(r)
    per_fold = materialize(per_fold, "cv_folds")
    metrics = ["mae", "deviance", "rmse", "mse", "return_1x2", "return_ou"]
    mean = per_fold.agg(*[F.avg(c).alias(c) for c in metrics]).select(F.lit(None).cast("int").alias("fold"), *metrics)
    return per_fold.select(F.col("fold").cast("int"), *metrics).unionByName(mean)


def cross_validate_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Six-fold contiguous cross-validation of a 50-tree forest."""
    rows = split_model_table(spark, data_dir)
    return cross_validate_rows(rows, "forest", {"num_trees": 50, "max_depth": 8})


FAMILIES = {"boosted_goals": "boosted", "robust_boosted_goals": "robust_boosted", "poisson_boosted_goals": "poisson_boosted",
            "extra_trees_goals": "extra_trees", "neural_goals_fit": "network"}


def save_goal_models(rows: DataFrame, root: str) -> DataFrame:
    """Train all five families on the training rows, save each under its name in ``root``, and score the holdout with
    the trained and the reloaded model.  Without training rows the result is empty."""
    spark = rows.sparkSession
    out = spark.createDataFrame([], "family string, match_id long, score1_pred double, score2_pred double, same boolean")
    if rows.where(F.col("split") == "train").isEmpty():
        return out
    holdout = rows.where(F.col("split") == "holdout")
    for name, family in FAMILIES.items():
        model, _ = fit_goal_model(rows, F.col("split") == "train", family)
        model.save(root, name)
        before = model.predict(holdout).select("match_id", F.struct("score1_pred", "score2_pred").alias("before"))
        again = GoalModel.load(spark, root, name).predict(holdout).join(before, "match_id")
        same = F.struct("score1_pred", "score2_pred") == F.col("before")
        out = out.union(again.select(F.lit(name), "match_id", "score1_pred", "score2_pred", same))
    return out


def save_goal_models_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return save_goal_models(split_model_table(spark, data_dir, TRAINING_COLUMNS), fresh_path(spark, "models"))


def feature_importances(rows: DataFrame, train: F.Column) -> DataFrame:
    """Built-in importances of a 100-tree forest and a boosted model per target, z-scored features."""
    spark = rows.sparkSession
    forest, _ = fit_goal_model(rows, train, "forest", {"num_trees": 100}, scaling="standard")
    boosted, _ = fit_goal_model(rows, train, "boosted", scaling="standard")
    out = []
    for label, gm in (("random_forest", forest), ("boosted", boosted)):
        for t in TARGETS:
            imp = gm.models[t].featureImportances.toArray()
            total = float(imp.sum()) or 1.0
            out += [(label, t, f, float(v) / total) for f, v in zip(MODEL_FEATURES, imp)]
    return spark.createDataFrame(out, "model string, target string, feature string, importance double")


def profiling_report(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Whole profiling job on one model table: flag and drop three-sigma outliers, audit the
    kept rows, correlate features with goals, pick straightening transforms and rank feature
    importance.  Each table is written under ``out_dir``; returns (report, path, rows)."""
    from kickstat.operators import stats as S

    out_dir = out_dir or fresh_path(spark, "profiling_report")
    model = model_table(spark, data_dir)
    flags = S.sigma_outlier_flags(model, MODEL_COLUMNS)
    kept = materialize(model.join(flags.where(F.col("kept")).select("match_id"), "match_id", "left_semi"), "profile_rows")
    long = S.long_values(kept, MODEL_COLUMNS)
    reports = {
        "outlier_flags": flags,
        "missing_values": S.missing_audit(kept.select(*MODEL_FEATURES), "kept"),
        "sigma_bounds": S.sigma_bounds(long),
        "pearson": S.pearson_matrix(kept, MODEL_COLUMNS),
        "kendall": S.kendall_tau_b(kept, MODEL_FEATURES, TARGETS),
        "spearman": S.spearman_rho(kept, MODEL_FEATURES, TARGETS),
        "variance": S.feature_variance(long),
        "straighten": S.straighten(long),
        "importance": feature_importances(random_split(kept), F.col("split") == "train"),
    }
    index = []
    for name, df in reports.items():
        path = f"{out_dir}/{name}"
        df.write.mode("overwrite").parquet(path)
        index.append((name, path, spark.read.parquet(path).count()))
    return spark.createDataFrame(index, "report string, path string, rows long")


def profiling_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling_report(spark, data_dir)


def fold_returns(bets: DataFrame, folds: DataFrame, n_folds: int = 6) -> DataFrame:
    """Per fold the summed returns of both markets, and a fold-null row with the mean of the fold sums."""
    per_fold = bets.join(folds, "match_id").groupBy("fold").agg(
        F.sum("bet_return").alias("return_1x2"), F.sum("bet_return_over").alias("return_ou")
    )
    mean = per_fold.agg(F.avg("return_1x2").alias("return_1x2"), F.avg("return_ou").alias("return_ou"))
    return per_fold.select(F.col("fold").cast("int"), "return_1x2", "return_ou").unionByName(
        mean.select(F.lit(None).cast("int").alias("fold"), "return_1x2", "return_ou")
    )


def backtest_returns_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Betting the feed's own forecasts on the model table's training rows, summed per contiguous fold."""
    from kickstat.plans.match_table import load_match_table
    from kickstat.plans.reports import feed_backtest

    folds = with_splits(model_table(spark, data_dir, ORDER)).where(F.col("split") == "train").select("match_id", "fold")
    bets = feed_backtest(load_match_table(spark, data_dir)).select("match_id", "bet_return", "bet_return_over")
    return fold_returns(bets, folds)
