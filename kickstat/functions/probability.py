"""Score-grid probabilities from two Poisson goal rates.

With home rate ``r1`` and away rate ``r2``, the probability of a final score
``h``-``a`` is ``pois(h; r1) * pois(a; r2)`` on a grid truncated at
``max_goals`` each side and **not** renormalised, so the three outcome
probabilities sum to a little less than one for high rates.

The grid is unrolled into native expressions (a few dozen multiplications
per row), which keeps the whole computation inside whole-stage generated
code instead of interpreted array lambdas or Python.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _sum(terms: list[Column]) -> Column:
    if not terms:
        return F.lit(0.0)
    total = terms[0]
    for t in terms[1:]:
        total = total + t
    return total


def pmf_expressions(rate: Column, max_goals: int) -> list[Column]:
    """Poisson probabilities of 0..max_goals goals.  A rate of 0 puts all mass on 0."""
    e = F.exp(-rate)
    return [e * F.pow(rate, F.lit(float(k))) / F.lit(float(math.factorial(k))) for k in range(max_goals + 1)]


def _with_pmfs(df: DataFrame, r1: str | Column, r2: str | Column, max_goals: int, tag: str):
    r1c = F.col(r1) if isinstance(r1, str) else r1
    r2c = F.col(r2) if isinstance(r2, str) else r2
    names1 = [f"__{tag}_p1_{k}" for k in range(max_goals + 1)]
    names2 = [f"__{tag}_p2_{k}" for k in range(max_goals + 1)]
    pm = dict(zip(names1, pmf_expressions(r1c, max_goals)))
    pm.update(zip(names2, pmf_expressions(r2c, max_goals)))
    return df.withColumns(pm), [F.col(n) for n in names1], [F.col(n) for n in names2], names1 + names2


def outcome_sums(p1: list[Column], p2: list[Column]) -> tuple[Column, Column, Column]:
    """Grid mass with h > a, h = a and h < a."""
    g = len(p1)
    home = _sum([p1[h] * _sum(p2[:h]) for h in range(1, g)])
    draw = _sum([p1[k] * p2[k] for k in range(g)])
    away = _sum([p2[a] * _sum(p1[:a]) for a in range(1, g)])
    return home, draw, away


def add_outcome_probabilities(
    df: DataFrame,
    r1: str | Column,
    r2: str | Column,
    names: tuple[str, str, str] = ("homewin", "draw", "awaywin"),
    max_goals: int = 10,
) -> DataFrame:
    """Add home-win, draw and away-win probabilities from two goal rates."""
    out, p1, p2, tmp = _with_pmfs(df, r1, r2, max_goals, "o")
    home, draw, away = outcome_sums(p1, p2)
    return out.withColumns({names[0]: home, names[1]: draw, names[2]: away}).drop(*tmp)


def add_over_under_probabilities(
    df: DataFrame,
    r1: str | Column,
    r2: str | Column,
    names: tuple[str, str] = ("over", "under"),
    line: float = 2.5,
    max_goals: int = 10,
) -> DataFrame:
    """Add the grid mass with more and with fewer total goals than ``line``.

    Over is not ``1 - under``: the grid is truncated and not renormalised.
    """
    out, p1, p2, tmp = _with_pmfs(df, r1, r2, max_goals, "t")
    g = max_goals + 1
    over = _sum([p1[h] * p2[a] for h in range(g) for a in range(g) if h + a > line])
    under = _sum([p1[h] * p2[a] for h in range(g) for a in range(g) if h + a < line])
    return out.withColumns({names[0]: over, names[1]: under}).drop(*tmp)


def add_draw_inflated_probabilities(
    df: DataFrame,
    r1: str | Column,
    r2: str | Column,
    p: float = 0.1,
    teta: float = 0.15,
    max_goals: int = 9,
    names: tuple[str, str, str, str, str] = ("homewin", "draw", "awaywin", "xpts1", "xpts2"),
) -> DataFrame:
    """Outcome probabilities and expected points from a draw-inflated grid.

    Every cell is scaled by ``1 - p`` and diagonal cell ``k`` gains
    ``p * teta * (1 - teta) ** (k - 1)`` for k = 0..max_goals (so k = 0 adds
    ``p * teta / (1 - teta)``).  The grid is not renormalised.
    """
    out, p1, p2, tmp = _with_pmfs(df, r1, r2, max_goals, "d")
    home, draw, away = outcome_sums(p1, p2)
    extra = sum(p * teta * (1 - teta) ** (k - 1) for k in range(max_goals + 1))
    scale = F.lit(1.0 - p)
    h, d, a = scale * home, scale * draw + F.lit(extra), scale * away
    return out.withColumns(
        {names[0]: h, names[1]: d, names[2]: a, names[3]: 3 * h + d, names[4]: 3 * a + d}
    ).drop(*tmp)


def score_grid(df: DataFrame, r1: str, r2: str, max_goals: int = 10, key: str = "match_id") -> DataFrame:
    """One row per (key, home_goals, away_goals) with the grid probability ``prob``."""
    g = F.sequence(F.lit(0), F.lit(max_goals))

    def pmf_array(rate: Column) -> Column:
        return F.transform(
            g, lambda k: F.exp(-rate) * F.pow(rate, k.cast("double")) / F.aggregate(
                F.sequence(F.lit(1), F.greatest(k, F.lit(1))), F.lit(1.0), lambda acc, i: acc * i.cast("double")
            )
        )

    arrays = df.select(F.col(key), pmf_array(F.col(r1)).alias("p1"), pmf_array(F.col(r2)).alias("p2"))
    home = arrays.select(key, F.posexplode("p1").alias("home_goals", "ph"), "p2")
    cells = home.select(key, "home_goals", "ph", F.posexplode("p2").alias("away_goals", "pa"))
    return cells.select(
        key,
        F.col("home_goals").cast("int"),
        F.col("away_goals").cast("int"),
        (F.col("ph") * F.col("pa")).alias("prob"),
    )
