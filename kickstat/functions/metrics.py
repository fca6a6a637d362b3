"""Per-match metrics derived from the two feeds.

All are native column expressions with explicit branches for zero and
missing denominators, so they behave the same with ANSI arithmetic on or off.
Formulas are given for side 1; side 2 is symmetric.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kickstat.functions.probability import add_outcome_probabilities

INF = float("inf")


def blended_xg(df: DataFrame) -> DataFrame:
    """avg_xg = (xg + nsxg) / 2; adj_avg_xg = (xg + nsxg + adj_score) / 3.  Nulls propagate."""
    out = {}
    for s in ("1", "2"):
        xg, ns, adj = F.col(f"xg{s}"), F.col(f"nsxg{s}"), F.col(f"adj_score{s}")
        out[f"avg_xg{s}"] = (xg + ns) / 2
        out[f"adj_avg_xg{s}"] = (xg + ns + adj) / 3
    return df.withColumns(out)


def match_points(df: DataFrame, result: str = "ftr") -> DataFrame:
    """League points from the full-time result: D gives 1-1, H 3-0, anything else 0-3."""
    r = F.col(result)
    pts1 = F.when(r == "D", 1).when(r == "H", 3).otherwise(0)
    pts2 = F.when(r == "D", 1).when(r == "H", 0).otherwise(3)
    return df.withColumns({"pts1": pts1.cast("int"), "pts2": pts2.cast("int")})


def expected_points(df: DataFrame) -> DataFrame:
    """xwin1, xdraw, xwin2 from the xG rates (missing xG taken as 0), and xpts = 3 * win + draw."""
    out = add_outcome_probabilities(
        df, F.coalesce(F.col("xg1"), F.lit(0.0)), F.coalesce(F.col("xg2"), F.lit(0.0)),
        names=("xwin1", "xdraw", "xwin2"),
    )
    return out.withColumns(
        {"xpts1": 3 * F.col("xwin1") + F.col("xdraw"), "xpts2": 3 * F.col("xwin2") + F.col("xdraw")}
    )


def xg_per_shot_expr(xg: Column, shots: Column) -> Column:
    """xG per shot with xG zero-filled: positive xG over 0 shots gives 0, 0 over 0 and missing shots give null."""
    x = F.coalesce(xg, F.lit(0.0))
    return (
        F.when(shots.isNull(), F.lit(None).cast("double"))
        .when(shots == 0, F.when(x == 0, F.lit(None).cast("double")).otherwise(F.lit(0.0)))
        .otherwise(F.try_divide(x, shots))
    )


def conversion_rate_expr(score: Column, shots: Column) -> Column:
    """Goals per shot: missing inputs and 0 over 0 give 0; a goal over 0 shots gives infinity."""
    return (
        F.when(score.isNull() | shots.isNull(), F.lit(0.0))
        .when(shots == 0, F.when(score > 0, F.lit(INF)).when(score < 0, F.lit(-INF)).otherwise(F.lit(0.0)))
        .otherwise(F.try_divide(score, shots))
    )


def xg_per_shot(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {f"xgshot{s}": xg_per_shot_expr(F.col(f"xg{s}"), F.col(f"shots{s}")) for s in ("1", "2")}
    )


def conversion_rate(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {f"convrate{s}": conversion_rate_expr(F.col(f"score{s}"), F.col(f"shots{s}")) for s in ("1", "2")}
    )


def card_points(df: DataFrame) -> DataFrame:
    """cards = yellow + 2 * red; null if either is null."""
    return df.withColumns({f"cards{s}": F.col(f"yellow{s}") + 2 * F.col(f"red{s}") for s in ("1", "2")})


DERIVED_MATCH_COLUMNS = [
    "avg_xg1", "avg_xg2", "adj_avg_xg1", "adj_avg_xg2", "pts1", "pts2",
    "xwin1", "xdraw", "xwin2", "xpts1", "xpts2",
    "xgshot1", "xgshot2", "convrate1", "convrate2", "cards1", "cards2",
]


def enrich_matches(df: DataFrame) -> DataFrame:
    """All derived match columns, in one projection (no shuffle)."""
    return (
        df.transform(blended_xg)
        .transform(match_points)
        .transform(expected_points)
        .transform(xg_per_shot)
        .transform(conversion_rate)
        .transform(card_points)
    )
