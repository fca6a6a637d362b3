"""Splits, scaling and profiling of the model table.

The model table is ordered by (date, match_id).  The tail holdout and the
contiguous folds come from one global row index (range partitioning, never
a single-task window).  Scaling statistics are one-row aggregates broadcast
back to the rows.  Profiling statistics return the numbers behind the
charts an analyst would draw: bounds, box plots, correlations, variances and
skewness per column.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kickstat.operators import stats as S
from kickstat.operators.ordering import with_row_index
from kickstat.plans.features import (
    MODEL_TABLE_COLUMNS,
    UNMEASURED,
    feature_backfill,
    materialize,
    model_table,
    raw_model_rows,
)
from kickstat.plans.match_table import load_match_table, only_gaps
from kickstat.schema import MODEL_COLUMNS, MODEL_FEATURES, TARGETS

HOLDOUT_ROWS = 3000
FOLDS = 6
ORDER = ["date", "match_id"]
#: What statistics read of the model table.
KEYED = ["match_id", *MODEL_COLUMNS]


def with_splits(model: DataFrame, holdout: int = HOLDOUT_ROWS, folds: int = FOLDS) -> DataFrame:
    """Add ``idx`` (position by date, match_id), ``split`` ('train' or 'holdout': the last
    ``holdout`` rows) and ``fold`` (0..folds-1 over the training rows, contiguous; the
    first ``n_train mod folds`` folds get one extra row; null for holdout rows)."""
    indexed = with_row_index(model, ORDER)
    sized = indexed.withColumn("_n_train", F.lit(max(indexed.count() - holdout, 0)).cast("long"))
    base = F.floor(F.col("_n_train") / folds)
    extra = F.col("_n_train") - base * folds
    edge = extra * (base + 1)
    fold = (
        F.when(F.col("idx") >= F.col("_n_train"), F.lit(None))
        .when(F.col("idx") < edge, F.floor(F.col("idx") / (base + 1)))
        .otherwise(extra + F.floor(F.try_divide(F.col("idx") - edge, base)))
    )
    return sized.select(
        *model.columns,
        "idx",
        F.when(F.col("idx") >= F.col("_n_train"), F.lit("holdout")).otherwise(F.lit("train")).alias("split"),
        fold.cast("int").alias("fold"),
    )


def random_split(model: DataFrame, share: float = 0.3, seed: int = 0) -> DataFrame:
    """Add ``split``: 'validation' for about ``share`` of rows by a seeded hash of
    match_id alone (independent of partitioning and order), else 'train'."""
    h = F.xxhash64(F.lit(seed).cast("long"), F.col("match_id"))
    u = F.pmod(h, F.lit(1 << 30)).cast("double") / float(1 << 30)
    return model.withColumn("split", F.when(u < share, "validation").otherwise("train"))


def minmax_stats(df: DataFrame, cols: list[str], train: F.Column, finite: bool = False) -> DataFrame:
    def val(c):
        x = F.col(c)
        return F.when(train & ~F.isnan(x) & (F.abs(x) != float("inf")), x) if finite else F.when(train, x)

    return df.agg(*[F.min(val(c)).alias(f"__min_{c}") for c in cols], *[F.max(val(c)).alias(f"__max_{c}") for c in cols])


def apply_minmax(df: DataFrame, stats: DataFrame, cols: list[str], finite: bool = False) -> DataFrame:
    """(x - min) / (max - min), 0 when max = min; holdout values are not clipped.

    With ``finite``, infinite values are first mapped to the finite range's ends."""
    row = stats.first()
    out = {}
    for c in cols:
        lo = F.lit(row[f"__min_{c}"]).cast("double")
        hi = F.lit(row[f"__max_{c}"]).cast("double")
        x = F.col(c)
        if finite:
            x = F.when(x == float("inf"), hi).when(x == float("-inf"), lo).otherwise(x)
        out[c] = F.when(hi == lo, F.lit(0.0)).otherwise(F.try_divide(x - lo, hi - lo))
    return df.withColumns(out)


def standard_stats(df: DataFrame, cols: list[str], train: F.Column) -> DataFrame:
    return df.agg(
        *[F.avg(F.when(train, F.col(c))).alias(f"__mean_{c}") for c in cols],
        *[F.stddev_pop(F.when(train, F.col(c))).alias(f"__sd_{c}") for c in cols],
    )


def apply_standard(df: DataFrame, stats: DataFrame, cols: list[str]) -> DataFrame:
    """(x - mean) / sd with the population sd, 0 when sd is 0."""
    row = stats.first()
    out = {}
    for c in cols:
        mean, sd = F.lit(row[f"__mean_{c}"]).cast("double"), F.lit(row[f"__sd_{c}"]).cast("double")
        out[c] = F.when(sd == 0, F.lit(0.0)).otherwise(F.try_divide(F.col(c) - mean, sd))
    return df.withColumns(out)


def _long(df: DataFrame, cols: list[str]) -> DataFrame:
    return df.select("match_id", *cols).unpivot(["match_id"], cols, "feature", "value")


# --- jobs --------------------------------------------------------------------------------


def tail_holdout_job(spark: SparkSession, data_dir: str, holdout: int = HOLDOUT_ROWS) -> DataFrame:
    return with_splits(model_table(spark, data_dir, ORDER), holdout).select("match_id", "split")


def contiguous_kfold_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return with_splits(model_table(spark, data_dir, ORDER)).where(F.col("split") == "train").select("match_id", "fold")


def random_split_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return random_split(model_table(spark, data_dir, ["match_id"]))


def minmax_scale_job(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = with_splits(model_table(spark, data_dir, [*ORDER, *MODEL_FEATURES]))
    stats = minmax_stats(rows, MODEL_FEATURES, F.col("split") == "train")
    return _long(apply_minmax(rows, stats, MODEL_FEATURES), MODEL_FEATURES)


def standard_scale_job(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = random_split(model_table(spark, data_dir, ["match_id", *MODEL_FEATURES]))
    stats = standard_stats(rows, MODEL_FEATURES, F.col("split") == "train")
    return _long(apply_standard(rows, stats, MODEL_FEATURES), MODEL_FEATURES)


def _model_long(spark, data_dir):
    return S.long_values(model_table(spark, data_dir, KEYED), MODEL_COLUMNS)


def sigma_bounds_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.sigma_bounds(_model_long(spark, data_dir))


def sigma_outlier_filter_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.sigma_outlier_flags(model_table(spark, data_dir, KEYED), MODEL_COLUMNS)


def boxplot_stats_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.boxplot_stats(_model_long(spark, data_dir))


def approx_boxplot_stats_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.approx_boxplot_stats(_model_long(spark, data_dir))


def pearson_matrix_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.pearson_matrix(model_table(spark, data_dir, KEYED), MODEL_COLUMNS)


def feature_variance_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.feature_variance(_model_long(spark, data_dir))


def kendall_correlation_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.kendall_tau_b(model_table(spark, data_dir, KEYED), MODEL_FEATURES, TARGETS)


def spearman_correlation_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.spearman_rho(model_table(spark, data_dir, KEYED), MODEL_FEATURES, TARGETS)


def median_skewness_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.median_skewness(_model_long(spark, data_dir))


def straighten_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.straighten(_model_long(spark, data_dir))


def missing_value_audit_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shape, missing and missing-or-infinite cells before ('raw') and after ('clean') dropping.

    Only gaps are counted, so of all values but the ratings that find similar matches only the gaps are worked out."""
    table = load_match_table(spark, data_dir, unread=UNMEASURED)
    counted = [c for c, kind in table.dtypes if kind == "double" and c not in ("spi1", "spi2")]
    backfill = materialize(feature_backfill(materialize(only_gaps(table, counted), "match_table")), "backfill")
    raw = raw_model_rows(backfill)
    clean = raw.na.drop(how="any").select(*MODEL_TABLE_COLUMNS)
    return S.missing_audit(raw, "raw").unionByName(S.missing_audit(clean, "clean"))
