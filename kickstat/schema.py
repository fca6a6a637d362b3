"""Declared schemas and the column lists the jobs share.

Suffix ``1`` is the home side and ``2`` the away side throughout.
"""

from pyspark.sql import types as T

RATINGS_SCHEMA = T.StructType(
    [
        T.StructField("match_id", T.LongType()),
        T.StructField("pulled_at", T.TimestampType()),
        T.StructField("date", T.StringType()),
        T.StructField("season", T.IntegerType()),
        T.StructField("league_id", T.LongType()),
        T.StructField("league", T.StringType()),
        T.StructField("team1", T.StringType()),
        T.StructField("team2", T.StringType()),
    ]
    + [
        T.StructField(c, T.DoubleType())
        for c in [
            "spi1", "spi2", "prob1", "prob2", "probtie", "proj_score1", "proj_score2",
            "importance1", "importance2", "score1", "score2", "xg1", "xg2",
            "nsxg1", "nsxg2", "adj_score1", "adj_score2",
        ]
    ]
)

# Shots, shots on target, fouls, corners, yellow and red cards, home then away.
COUNT_COLUMNS = [
    "shots1", "shots2", "shotsot1", "shotsot2", "fouls1", "fouls2",
    "corners1", "corners2", "yellow1", "yellow2", "red1", "red2",
]

# Best and average decimal prices: 1X2 market, then over/under 2.5 goals.
PRICE_COLUMNS = [
    "max_h", "max_d", "max_a", "avg_h", "avg_d", "avg_a",
    "max_over", "max_under", "avg_over", "avg_under",
]

# Older result files carry the prices under these legacy names.
LEGACY_PRICE_PREFIX = "bb_"

BOX_SCORES_SCHEMA = T.StructType(
    [
        T.StructField("file_id", T.LongType()),
        T.StructField("div", T.StringType()),
        T.StructField("date", T.StringType()),
        T.StructField("home_team", T.StringType()),
        T.StructField("away_team", T.StringType()),
        T.StructField("fthg", T.DoubleType()),
        T.StructField("ftag", T.DoubleType()),
        T.StructField("ftr", T.StringType()),
    ]
    + [T.StructField(c, T.DoubleType()) for c in COUNT_COLUMNS]
    + [T.StructField(c, T.DoubleType()) for c in PRICE_COLUMNS]
    + [T.StructField(LEGACY_PRICE_PREFIX + c, T.DoubleType()) for c in PRICE_COLUMNS]
)

BOX_FILES_SCHEMA = T.StructType(
    [
        T.StructField("file_id", T.LongType()),
        T.StructField("path", T.StringType()),
        T.StructField("season_code", T.StringType()),
        T.StructField("div", T.StringType()),
        T.StructField("landed_at", T.TimestampType()),
        T.StructField("header", T.ArrayType(T.StringType())),
    ]
)

TEAM_ALIASES_SCHEMA = T.StructType(
    [
        T.StructField("line_no", T.LongType()),
        T.StructField("replace", T.StringType()),
        T.StructField("replace_with", T.StringType()),
    ]
)

SCHEMAS = {
    "ratings": RATINGS_SCHEMA,
    "box_scores": BOX_SCORES_SCHEMA,
    "box_files": BOX_FILES_SCHEMA,
    "team_aliases": TEAM_ALIASES_SCHEMA,
}

RATINGS_COLUMNS = [f.name for f in RATINGS_SCHEMA.fields]

# Columns of the conformed results table, in order.
RESULT_COLUMNS = (
    ["file_id", "season_code", "div", "date", "home_team", "away_team", "ftr"]
    + COUNT_COLUMNS
    + PRICE_COLUMNS
)

# Columns a results file must carry to be usable (prices are checked apart,
# since each may come under its current or its legacy name).
REQUIRED_RESULT_COLUMNS = ["date", "home_team", "away_team", "ftr"] + COUNT_COLUMNS

# Match-history validity: a match can describe the past only when all of these are known.
HISTORY_REQUIRED = [
    "score1", "score2", "xg1", "xg2", "nsxg1", "nsxg2",
    "home_team", "away_team", "shots1", "shots2",
]

# The 36 model features, the two targets and the prices the backtest needs.
MODEL_FEATURES = [
    "adj_avg_xg1_home", "adj_avg_xg2_home", "adj_avg_xg1_away", "adj_avg_xg2_away",
    "xwin1_home", "xwin2_home", "xwin1_away", "xwin2_away",
    "xdraw_home", "xdraw_away",
    "shots1_home", "shots2_home", "shots1_away", "shots2_away",
    "shotsot1_home", "shotsot2_home", "shotsot1_away", "shotsot2_away",
    "corners1_home", "corners2_home", "corners1_away", "corners2_away",
    "xpts1_home", "xpts2_home", "xpts1_away", "xpts2_away",
    "xgshot1_home", "convrate1_home",
    "A", "H", "score1_similar", "score2_similar",
    "spi_diff", "avg_xg_diff", "avg_xg_diff_home", "avg_xg_diff_away",
]
TARGETS = ["score1", "score2"]
MODEL_COLUMNS = MODEL_FEATURES + TARGETS

# Measures left out of the averaged team form when building the training
# features: the feed's own forecasts, match importance and bookmaker prices.
BACKFILL_EXCLUDED_MEASURES = [
    "prob1", "prob2", "probtie", "proj_score1", "proj_score2",
    "importance1", "importance2",
    "max_h", "max_d", "max_a", "avg_h", "avg_d", "avg_a",
    "max_over", "max_under", "avg_over", "avg_under",
]

# Only the over/under prices are left out of the general team form.
FORM_EXCLUDED_MEASURES = ["max_over", "max_under", "avg_over", "avg_under"]
