"""Error metrics for predicted goals, as aggregate expressions.

Per target: MSE, MAE, RMSE and the mean Poisson deviance
``2 * (y ln(y / mu) - y + mu)`` with ``y ln(y / mu) = 0`` at ``y = 0``.
Across the two targets each metric is the plain mean; RMSE is rooted per
target before averaging.  Everything is one aggregation, so metrics for any
number of groups (seasons, folds) cost one shuffle of partial sums.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def deviance_term(y: Column, mu: Column) -> Column:
    ylog = F.when(y == 0, F.lit(0.0)).otherwise(y * F.log(F.try_divide(y, mu)))
    return 2 * (ylog - y + mu)


def clip_rate(col: Column, floor: float = 1e-4) -> Column:
    """Floor a predicted rate; null stays null (``greatest`` would hide nulls)."""
    return F.when(col < floor, F.lit(floor)).otherwise(col)


def goal_metrics(df: DataFrame, pairs: list[tuple[str, str]], group: list[str] | None = None,
                 extra: dict[str, Column] | None = None) -> DataFrame:
    """n, mse, mae, rmse and deviance averaged over the (actual, predicted) pairs, plus any
    ``extra`` aggregate columns computed in the same pass."""
    extra = extra or {}
    aggs = [F.count(F.lit(1)).alias("n"), *[c.alias(name) for name, c in extra.items()]]
    for i, (y, p) in enumerate(pairs):
        err = F.col(y) - F.col(p)
        aggs += [
            F.avg(err * err).alias(f"_mse{i}"),
            F.avg(F.abs(err)).alias(f"_mae{i}"),
            F.avg(deviance_term(F.col(y), F.col(p))).alias(f"_dev{i}"),
        ]
    grouped = df.groupBy(*group) if group else df.groupBy()
    agg = grouped.agg(*aggs)
    k = float(len(pairs))

    def mean_of(prefix: str, fn=lambda c: c) -> Column:
        total = None
        for i in range(len(pairs)):
            term = fn(F.col(f"{prefix}{i}"))
            total = term if total is None else total + term
        return total / k

    return agg.select(
        *(group or []),
        "n",
        *extra.keys(),
        mean_of("_mse").alias("mse"),
        mean_of("_mae").alias("mae"),
        mean_of("_mse", F.sqrt).alias("rmse"),
        mean_of("_dev").alias("deviance"),
    )
