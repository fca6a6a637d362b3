"""Model search: 50 trials for each of five model families, compared by cross-validated error.

A trial is a configuration and how long it is trained.  One fit is scored after several numbers of trees or epochs, so it
gives several trials.  Later configurations are proposed from what earlier ones scored.  All fits of a generation (families, configurations,
folds and targets) train side by side, see ``trees`` and ``neural``.
"""

from __future__ import annotations

import math
import time
import uuid
from dataclasses import asdict

import numpy as np
import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kickstat.functions import betting
from kickstat.functions.evaluation import goal_metrics
from kickstat.models.goals import fit_goal_model, price_predictions, scaled_design
from kickstat.models.neural import ACTIVATIONS, OPTIMISERS, NetworkFit, NetworkSettings, train_networks
from kickstat.models.trees import Fit, Trainer, TreeSettings
from kickstat.plans.features import materialize
from kickstat.plans.modeling import PRED_PAIRS, STAKE, split_model_table
from kickstat.schema import TARGETS
from kickstat.session import cut_lineage, work_dir

FOLDS, GENERATIONS, PER_GENERATION = 6, 2, 5
#: Numbers of trees, and of epochs, after which a fit is scored.
TREE_STAGES = {"extra_trees": (10, 20, 30, 40, 50)}
BOOST_STAGES, EPOCH_STAGES = (3, 6, 9, 12, 15), (5, 10, 15, 20, 30)
#: The range of each parameter: from, to, and whether it is an int, a float or a float on a log scale; or the values it can have.
SPACES = {
    "boosted": {"step": (0.025, 0.5, "log"), "max_depth": (2, 5, "int"), "min_leaf": (1, 60, "int"), "row_share": (0.5, 1.0, "float"), "tree_features": (0.5, 1.0, "float")},
    "robust_boosted": {"step": (0.05, 0.8, "log"), "max_depth": (1, 5, "int"), "level_features": (0.2, 1.0, "float"), "row_noise": (0.0, 2.0, "float"), "loss": ("absolute", "poisson", "squared")},
    "poisson_boosted": {"step": (0.01, 0.8, "log"), "max_leaves": (2, 16, "int"), "min_leaf": (1, 20, "int")},
    "extra_trees": {"max_depth": (2, 12, "int"), "min_leaf": (1, 20, "int"), "tree_features": (0.3, 1.0, "float")},
    "network": {"layers": (2, 4, "int"), "nodes": (4, 64, "log"), "activation": tuple(ACTIVATIONS), "loss": ("poisson", "mae", "logcosh", "huber"), "optimiser": tuple(OPTIMISERS), "learning_rate": (0.001, 0.1, "log"), "batch": (32, 2048, "log")},
}
FIXED = {"poisson_boosted": {"loss": "poisson", "max_depth": 5}, "extra_trees": {"boosted": False, "random_splits": True}}
TRIALS = "family string, trial_id bigint, loss double, params map<string,string>, mae double, deviance double, rmse double, return_1x2 double, return_ou double"


def configuration(family: str, point: np.ndarray) -> dict:
    """The parameters at a point of the unit cube."""
    out = {}
    for u, (name, values) in zip(point, SPACES[family].items()):
        if isinstance(values[0], str):
            out[name] = values[min(int(u * len(values)), len(values) - 1)]
            continue
        low, high, kind = values
        value = low * (high / low) ** u if kind == "log" else low + u * (high - low)
        out[name] = min(high, int(low + u * (high - low + 1))) if kind == "int" else round(value, 5)
    return out


def propose(family: str, earlier: list[tuple[np.ndarray, float]], n: int, draw: np.random.Generator) -> list[np.ndarray]:
    """Points to try next: random ones at first, then such as lie near good earlier points and far from bad ones."""
    size = len(SPACES[family])
    if not earlier:
        # One point in each n-th part of every range.
        return list((np.stack([draw.permutation(n) for _ in range(size)], 1) + draw.random((n, size))) / n)
    points, losses = np.array([p for p, _ in earlier]), np.array([loss for _, loss in earlier])
    order = np.argsort(losses)
    width = 0.5 / math.sqrt(len(order))  # the more is known, the closer to the good points
    good, bad = points[order[: max(1, len(order) // 3)]], points[order[max(1, len(order) // 3) :]]

    def near(x: np.ndarray, to: np.ndarray) -> np.ndarray:
        """How densely the points ``to`` lie around each point of ``x``, a parameter at a time."""
        return np.log(np.exp(-((x[:, None] - to) ** 2) / (2 * width**2)).mean(1) + 1e-3).sum(1)

    out = []
    for _ in range(n):
        tried = np.clip(good[draw.integers(len(good), size=64)] + draw.normal(0, width, (64, size)), 0, 1 - 1e-9)
        avoid = np.array([*bad, *out]).reshape(-1, size)
        worth = near(tried, good) - (near(tried, avoid) if len(avoid) else 0)
        out.append(tried[np.argmax(worth)])
    return out


def _tree_settings(family: str, params: dict, trees: int) -> TreeSettings:
    return TreeSettings(**FIXED.get(family, {}) | params, trees=trees, patience=None)


def _network_settings(params: dict, epochs: int) -> NetworkSettings:
    rest = {k: v for k, v in params.items() if k not in ("layers", "nodes", "batch")}
    return NetworkSettings(hidden=(round(params["nodes"]),) * params["layers"], batch=round(params["batch"]), epochs=epochs, patience=None, **rest)


def refit_parameters(family: str, params: dict[str, str]) -> dict:
    """A trial's parameters, as a trial table holds them, as ``fit_goal_model`` takes them."""
    kinds = {name: values[2] if not isinstance(values[0], str) else "text" for name, values in SPACES[family].items()}
    read = {name: params[name] if kind == "text" else int(params[name]) if kind == "int" else float(params[name]) for name, kind in kinds.items()}
    length = int(params["trained"])
    settings = asdict(_network_settings(read, length) if family == "network" else _tree_settings(family, read, length))
    return {"hidden": tuple(settings.pop("hidden")), **settings, "patience": length} if family == "network" else settings


def _scored_trees(trainer: Trainer, tried: list[tuple[str, int, dict]]) -> DataFrame:
    """Predictions of every tree configuration for the rows of each fold by the model that did not see them."""
    fits, about = [], []
    for family, trial, params in tried:
        stages = TREE_STAGES.get(family, BOOST_STAGES)
        settings = _tree_settings(family, params, stages[-1])
        for fold in range(FOLDS):
            about.append((family, trial, fold, stages))
            fits += [Fit(settings, t, fold, trainer.base(t, fold, settings.loss), trial) for t in range(len(TARGETS))]
    grown = [trainer.model(fit, trees) for fit, trees in zip(fits, trainer.train(fits))]
    return _predictions(trainer.rows, [(family, trial, fold, stages, pair) for (family, trial, fold, stages), *pair in zip(about, grown[::2], grown[1::2])],
                        lambda pair, stages, x: np.stack([m.staged(x, list(stages)) for m in pair], 2))


def _scored_networks(rows: DataFrame, tried: list[tuple[str, int, dict]]) -> DataFrame:
    about = [(family, trial, fold) for family, trial, _ in tried for fold in range(FOLDS)]
    fits = [NetworkFit(_network_settings(params, EPOCH_STAGES[-1]), fold, trial) for _, trial, params in tried for fold in range(FOLDS)]
    kept = train_networks(rows, fits, EPOCH_STAGES)
    return _predictions(rows, [(*a, EPOCH_STAGES, nets) for a, nets in zip(about, kept)], lambda nets, stages, x: np.stack([nets[s].predict(x) for s in stages]))


def _predictions(rows: DataFrame, models: list[tuple], predict) -> DataFrame:
    """(idx, family, trial_id, score1_pred, score2_pred) for each row and each trial."""
    schema = "idx long, family string, trial_id long, score1_pred double, score2_pred double"

    def score(batches):
        for batch in batches:
            part, idx = batch.column("part").to_numpy(), batch.column("idx").to_numpy()
            x = batch.column("x").flatten().to_numpy(zero_copy_only=False).reshape(len(part), -1)
            for family, trial, fold, stages, model in models:
                at = np.flatnonzero(part == fold)
                if len(at):
                    for k, found in enumerate(np.maximum(np.nan_to_num(predict(model, stages, x[at]), nan=1e-4, posinf=1e4), 1e-4)):
                        yield pa.RecordBatch.from_arrays([pa.array(idx[at]), pa.array([family] * len(at)), pa.array(np.full(len(at), trial + k)), *(pa.array(np.ascontiguousarray(c)) for c in found.T)],
                                                         ["idx", "family", "trial_id", "score1_pred", "score2_pred"])

    return rows.select("idx", "part", vector_to_array("features").alias("x")).mapInArrow(score, schema)


def trial_metrics(rows: DataFrame, predicted: DataFrame) -> DataFrame:
    """Per trial: error and bet returns of each fold, averaged over folds."""
    prices = rows.select("idx", "fold", *TARGETS, "ftr", *(f"{kind}_{side}" for kind in ("max", "avg") for side in ("h", "d", "a", "over", "under")))
    bets = betting.backtest(price_predictions(predicted.join(prices, "idx")), stake=STAKE, odds="max")
    returns = {"return_1x2": F.sum("bet_return"), "return_ou": F.sum("bet_return_over")}
    folds = goal_metrics(bets, PRED_PAIRS, group=["family", "trial_id", "fold"], extra=returns)
    return folds.groupBy("family", "trial_id").agg(*(F.avg(m).alias(m) for m in ("mae", "deviance", "rmse", "return_1x2", "return_ou")))


def hyperparameter_search(rows: DataFrame, seed: int = 0, generations: int = GENERATIONS, per_generation: int = PER_GENERATION) -> DataFrame:
    """The trial table: family, trial_id, loss (the cross-validated MAE), params and metrics.

    ``rows`` is a model table with splits; only its training rows are used.  ``params`` holds the configuration and, as ``trained``, the
    number of trees or epochs.  The defaults make 50 trials for each family.  Without training rows the table is empty.
    """
    spark = rows.sparkSession
    train = rows.where(F.col("split") == "train")
    if train.isEmpty():
        return spark.createDataFrame([], TRIALS)
    designed, _ = scaled_design(train, F.lit(True))
    designed = cut_lineage(designed.withColumn("part", F.col("fold")))
    trainer, draw = Trainer(designed), np.random.default_rng(seed)
    earlier: dict[str, list] = {family: [] for family in SPACES}
    about, tables = [], []
    for generation in range(generations):
        tried, points = [], {}
        for family in SPACES:
            stages = EPOCH_STAGES if family == "network" else TREE_STAGES.get(family, BOOST_STAGES)
            for k, point in enumerate(propose(family, earlier[family], per_generation, draw)):
                trial, params = (generation * per_generation + k) * len(stages), configuration(family, point)
                tried.append((family, trial, params))
                points[family, trial] = point
                about += [(family, trial + s, {name: str(v) for name, v in (params | {"trained": length}).items()}) for s, length in enumerate(stages)]
        trees, networks = [t for t in tried if t[0] != "network"], [t for t in tried if t[0] == "network"]
        scored = materialize(trial_metrics(train, _scored_trees(trainer, trees).union(_scored_networks(designed, networks))), "trial_metrics")
        tables.append(scored)
        losses = {(r["family"], r["trial_id"]): r["mae"] for r in scored.select("family", "trial_id", "mae").collect()}  # a row per trial
        for (family, trial), point in points.items():
            own = [loss for k in range(5) if (loss := losses.get((family, trial + k))) is not None and math.isfinite(loss)]
            if own:
                earlier[family].append((point, min(own)))
    metrics = tables[0]
    for table in tables[1:]:
        metrics = metrics.union(table)
    named = spark.createDataFrame(about, "family string, trial_id bigint, params map<string,string>")
    return named.join(metrics, ["family", "trial_id"]).select("family", "trial_id", F.col("mae").alias("loss"), "params", "mae", "deviance", "rmse", "return_1x2", "return_ou")


def _trials_path(spark: SparkSession, data_dir: str) -> str:
    return f"{work_dir(spark)}/trials_{uuid.uuid5(uuid.NAMESPACE_URL, data_dir).hex[:12]}"


def hyperparameter_search_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search all families and keep every trial; the table is saved beside those of earlier searches."""
    version, path = time.time_ns(), _trials_path(spark, data_dir)
    hyperparameter_search(split_model_table(spark, data_dir)).write.parquet(f"{path}/searched_at={version}")
    return spark.read.parquet(f"{path}/searched_at={version}")


def saved_trials(spark: SparkSession, data_dir: str) -> DataFrame:
    """The trial table of the last search over these feeds, so that the jobs that choose from it need none of their own;
    where there is none yet, the search is run.  After new results, run the search job again."""
    try:
        searches = spark.read.parquet(_trials_path(spark, data_dir))
    except AnalysisException:
        return hyperparameter_search_job(spark, data_dir)
    last = searches.agg(F.max("searched_at")).first()[0]
    return searches.where(F.col("searched_at") == last).drop("searched_at") if last else hyperparameter_search_job(spark, data_dir)


def best_trial(trials: DataFrame) -> DataFrame:
    """Per family the trial with the smallest loss; the smallest trial_id wins ties; null losses never win."""
    ranked = trials.where(F.col("loss").isNotNull() & ~F.isnan("loss"))
    best = ranked.groupBy("family").agg(F.min_by(F.struct(*trials.columns), F.struct("loss", "trial_id")).alias("b"))
    return best.select("b.*")


def best_trial_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return best_trial(saved_trials(spark, data_dir)).select("family", "trial_id", "loss")


def model_leaderboard(trials: DataFrame) -> DataFrame:
    """Best trial of each family with its metrics, ranked by MAE (ties by family name)."""
    best = best_trial(trials)
    # One row per family: a handful of rows, so the global window is small.
    rank = F.rank().over(Window.orderBy("mae"))
    return best.select("family", "mae", "deviance", "rmse", "return_1x2", "return_ou", rank.cast("int").alias("rank")).orderBy("mae", "family")


def model_leaderboard_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return model_leaderboard(saved_trials(spark, data_dir))


def model_search_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole selection job: search every family, refit the winner on all training rows, and
    return the leaderboard with the winner's error on the holdout."""
    trials = saved_trials(spark, data_dir)
    board = materialize(model_leaderboard(trials), "leaderboard")
    if (winner := board.orderBy("rank", "family").first()) is None:
        return board.withColumn("holdout_mae", F.lit(None).cast("double"))
    family = winner["family"]
    best = best_trial(trials).where(F.col("family") == family).first()
    rows = split_model_table(spark, data_dir)
    model, designed = fit_goal_model(rows, F.col("split") == "train", family, refit_parameters(family, best["params"]))
    scored = model.predict(designed.where(F.col("split") == "holdout"), designed=True)
    holdout = goal_metrics(scored, PRED_PAIRS).select(F.lit(family).alias("family"), F.col("mae").alias("holdout_mae"))
    return board.join(F.broadcast(holdout), "family", "left")
