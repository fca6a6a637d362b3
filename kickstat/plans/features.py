"""Point-in-time feature jobs and the training table.

``feature_backfill`` describes every fixture from 2017-01-01 to 2021-03-01
with what was known before its date: both teams' recency-weighted form
(pooled last-40 windows, decay 0.00325 per day, more than 8 matches
required), both teams' luck (pooled last-10 windows), the league's averages
and the outcomes of the 100 most similar earlier matches.  All dates are one
plan; the match table is written once to the shared work folder and read
back, so the six branches of the plan do not rebuild it.

``prepare_training_table`` turns that into the model table: importance
imputed with its mean, matchup features added, incomplete rows dropped and
the 36 model features, both targets, the result and the prices kept.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kickstat.operators import history as H
from kickstat.operators.neighbors import nearest_earlier
from kickstat.plans.match_table import load_match_table, only_gaps
from kickstat.schema import BACKFILL_EXCLUDED_MEASURES, FORM_EXCLUDED_MEASURES, HISTORY_REQUIRED, MODEL_FEATURES, PRICE_COLUMNS, TARGETS
from kickstat.session import fresh_path, work_dir

FORM_WINDOW = 40
LUCK_WINDOW = 10
MIN_MATCHES = 8
DECAY = 0.00325
NEIGHBOURS = 100
#: What windows, luck and neighbour searches read of the match table.
HISTORY_COLUMNS = ["match_id", "date", "league_id", "team1", "team2", "spi1", "spi2", "ftr", *HISTORY_REQUIRED]
#: Filled with their means in the model table, so that a gap drops no row.
IMPUTED = ["importance1", "importance2"]
#: What the matchup features are made of.
MATCHUP_INPUTS = ["spi1", "spi2", "convrate1_home", "convrate2_away", "avg_xg1_home", "avg_xg2_home", "avg_xg1_away", "avg_xg2_away"]
#: What is averaged over similar matches.
OUTCOMES = ("score1", "score2", "xg1", "xg2", "ftr")


def materialize(df: DataFrame, name: str) -> DataFrame:
    """Write to the shared work folder and read back: cuts lineage, survives executor loss."""
    path = fresh_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def saved_match_table(spark: SparkSession, data_dir: str, columns: list[str] | None = None, unread: list[str] = ()) -> DataFrame:
    return materialize(load_match_table(spark, data_dir, columns, unread), "match_table")


def check_windows(n_matches: int, min_matches: int) -> None:
    if min_matches >= n_matches:
        raise ValueError(f"min_matches ({min_matches}) must be below the window size ({n_matches}); no team could pass")


# --- single operators as jobs ---------------------------------------------------


def valid_history_job(spark: SparkSession, data_dir: str, as_of: str = "2020-02-15") -> DataFrame:
    return H.valid_history(load_match_table(spark, data_dir), as_of)


def matchday_teams_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return H.matchday_teams(load_match_table(spark, data_dir))


def mirror_sides_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each match from both teams' points of view (xG, goals and shots for and against)."""
    matches = load_match_table(spark, data_dir).select("match_id", "team1", "team2", "xg1", "xg2", "score1", "score2", "shots1", "shots2")
    views = H.mirror_views(matches, ["xg1", "xg2", "score1", "score2", "shots1", "shots2"], keep=["match_id"])
    return views.select(
        "match_id", "view", "team", "opponent",
        F.col("xg1").alias("xg_for"), F.col("xg2").alias("xg_against"),
        F.col("score1").alias("score_for"), F.col("score2").alias("score_against"),
        F.col("shots1").alias("shots_for"), F.col("shots2").alias("shots_against"),
    )


def last_n_matches_job(spark: SparkSession, data_dir: str, n_matches: int = FORM_WINDOW, min_matches: int = MIN_MATCHES) -> DataFrame:
    check_windows(n_matches, min_matches)
    matches = saved_match_table(spark, data_dir, HISTORY_COLUMNS)
    return H.team_windows(matches, n_matches, min_matches).select("as_of", "team", "match_id", "rank")


def _form_inputs(spark, data_dir, n_matches, min_matches, columns=None):
    check_windows(n_matches, min_matches)
    matches = saved_match_table(spark, data_dir, columns)
    requests = H.fixture_requests(matches)
    windows = H.match_windows(matches, n_matches, min_matches, requests=requests)
    teams = requests.select("as_of", "team").distinct()
    return matches, windows, teams


def decayed_team_form_job(spark: SparkSession, data_dir: str, decay: float = DECAY) -> DataFrame:
    """(as_of, team, measure, value): recency-weighted form over the pooled windows of the day."""
    matches, windows, teams = _form_inputs(spark, data_dir, FORM_WINDOW, MIN_MATCHES)
    measures = H.form_measures(matches, FORM_EXCLUDED_MEASURES)
    wide = H.pooled_team_form(matches, windows, teams, measures, decay)
    return H.form_long(wide, measures)


def own_team_form_job(spark: SparkSession, data_dir: str, decay: float = DECAY) -> DataFrame:
    """(as_of, team, measure, value): recency-weighted form over the team's own window only."""
    matches, windows, _ = _form_inputs(spark, data_dir, FORM_WINDOW, MIN_MATCHES)
    measures = H.form_measures(matches, FORM_EXCLUDED_MEASURES)
    wide = H.own_team_form(matches, windows, measures, decay)
    return H.form_long(wide, measures)


def team_luck_form_job(spark: SparkSession, data_dir: str) -> DataFrame:
    matches, windows, teams = _form_inputs(spark, data_dir, LUCK_WINDOW, MIN_MATCHES, HISTORY_COLUMNS)
    return H.team_luck(matches, windows, teams)


def league_averages_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return H.league_averages(load_match_table(spark, data_dir))


# --- similar matches ---------------------------------------------------------------


def knn_inputs(matches: DataFrame, start=H.DEFAULT_START, end=H.DEFAULT_END):
    fixtures = matches.where(F.col("date").between(F.lit(start).cast("date"), F.lit(end).cast("date"))).select(
        "match_id", F.col("date").alias("as_of"), F.col("spi1").alias("x"), F.col("spi2").alias("y")
    )
    history = H.valid_matches(matches).select("match_id", "date", F.col("spi1").alias("x"), F.col("spi2").alias("y"), *OUTCOMES)
    return fixtures, history


def similar_matches(matches: DataFrame, k: int = NEIGHBOURS, exact: bool = True, carry: tuple[str, ...] = ()) -> DataFrame:
    fixtures, history = knn_inputs(matches)
    return nearest_earlier(fixtures, history, k=k, exact=exact, carry=carry)


def similar_means(neighbours: DataFrame) -> DataFrame:
    """Means of goals and xG and shares of H, D and A among each fixture's neighbours.

    An outcome that no neighbour has gives null, not 0."""
    with_result = F.count("ftr")

    def share(v: str):
        hits = F.count_if(F.col("ftr") == v)
        return F.when(hits > 0, F.try_divide(hits.cast("double"), with_result.cast("double"))).alias(v)

    return neighbours.groupBy("match_id").agg(
        F.avg("score1").alias("score1_similar"),
        F.avg("score2").alias("score2_similar"),
        F.avg("xg1").alias("xg1_similar"),
        F.avg("xg2").alias("xg2_similar"),
        share("H"), share("D"), share("A"),
    )


def similar_matches_knn_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return similar_matches(saved_match_table(spark, data_dir, HISTORY_COLUMNS))


def approx_similar_matches_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """One search round per fixture, no widening: faster, a few neighbours may be missed."""
    return similar_matches(saved_match_table(spark, data_dir, HISTORY_COLUMNS), exact=False)


def similar_match_means_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return similar_means(similar_matches(saved_match_table(spark, data_dir, HISTORY_COLUMNS), carry=OUTCOMES))


# --- the feature table --------------------------------------------------------------


def _known(df: DataFrame, cols: list[str]) -> Column:
    """True where none of ``cols`` is null or NaN, null elsewhere."""
    gaps = [F.col(c).isNull() | (F.isnan(c) if df.schema[c].dataType.typeName() == "double" else F.lit(False)) for c in cols]
    return F.when(~reduce(Column.__or__, gaps, F.lit(False)), F.lit(True))


def _narrowed(df: DataFrame, keys: list[str], cols: list[str], wanted: set[str] | None, flag: str) -> DataFrame:
    """``keys`` and those of ``cols`` that are wanted; ``flag`` tells whether all others are known."""
    if wanted is None:
        return df.select(*keys, *cols)
    rest = [c for c in cols if c not in wanted and c not in IMPUTED]
    return df.select(*keys, *[c for c in cols if c in wanted], _known(df, rest).alias(flag))


def matchday_features(
    matches: DataFrame,
    start=H.DEFAULT_START,
    end=H.DEFAULT_END,
    decay: float = DECAY,
    n_matches: int = FORM_WINDOW,
    min_matches: int = MIN_MATCHES,
    exclude: list[str] = BACKFILL_EXCLUDED_MEASURES,
    k: int = NEIGHBOURS,
    columns: list[str] | None = None,
) -> DataFrame:
    """Feature rows for every fixture dated in [start, end].

    Fixture columns are the match-table row; ``<measure>_home`` and
    ``<measure>_away`` are the two teams' form (``weight_home``/``weight_away``
    the mean recency weight), ``team_luck_home``/``team_luck_away``,
    ``<m>_league`` the league averages and ``<m>_similar``, H, D, A the
    neighbour outcomes.  A fixture is kept only when every part exists.

    With ``columns``, only these are returned, and ``whole``: true where no other
    column but match importance is null or NaN, else null.
    """
    check_windows(n_matches, min_matches)
    check_windows(LUCK_WINDOW, min_matches)
    requests = H.fixture_requests(matches, start, end)
    teams = requests.select("as_of", "team").distinct()
    measures = H.form_measures(matches, exclude)
    windows = H.match_windows(matches, n_matches, min_matches, requests=requests)
    wanted = None if columns is None else set(columns)
    of_team = None if columns is None else {c.removesuffix("_home").removesuffix("_away") for c in columns if c.endswith(("_home", "_away"))}
    # The away side's values come from the column of the other side.
    of_luck = {"score1", "score2", "xg1", "xg2"} if of_team and "team_luck" in of_team else set()
    unread = [] if of_team is None else [m for m in measures if not {m, H.partner(m, measures)} & (of_team | of_luck)]
    read = only_gaps(matches, unread)
    if n_matches >= LUCK_WINDOW:
        form = H.pooled_team_form(read, windows, teams, measures, decay, LUCK_WINDOW)
    else:
        luck = H.team_luck(matches, H.match_windows(matches, LUCK_WINDOW, min_matches, requests=requests), teams)
        form = H.pooled_team_form(read, windows, teams, measures, decay).join(luck, ["as_of", "team"])
    league = H.league_averages(matches, start, end)
    fixtures_knn, history_knn = knn_inputs(matches, start, end)
    unread_outcomes = [] if wanted is None else [c for c in OUTCOMES if c != "ftr" and f"{c}_similar" not in wanted]
    similar = similar_means(nearest_earlier(fixtures_knn, only_gaps(history_knn, unread_outcomes), k=k, carry=OUTCOMES))

    form_cols = measures + ["weight"]
    described = _narrowed(form, ["as_of", "team"], [*form_cols, "team_luck"], of_team, "whole_team")
    fixtures = matches.where(F.col("date").between(F.lit(start).cast("date"), F.lit(end).cast("date")))
    # Fixtures go to their teams' partitions, so no team's row is computed twice or sent before it has found its match.
    sides = F.inline(F.array(*[F.struct(F.lit(s).alias("side"), F.col(t).alias("team")) for s, t in (("home", "team1"), ("away", "team2"))]))
    asking = fixtures.select("match_id", "date", sides).groupBy("team").agg(F.collect_list(F.struct("date", "match_id", "side")).alias("fixtures"))
    placed = described.join(asking, "team").select("*", F.inline(F.filter("fixtures", lambda f: f["date"] == F.col("as_of"))))
    described_cols = described.columns[2:]
    found = placed.groupBy("match_id").agg(
        *[F.first(F.when(F.col("side") == s, F.struct(*described_cols)), ignorenulls=True).alias(s) for s in ("home", "away")]
    ).where("home is not null and away is not null")
    both_sides = found.select("match_id", *[F.col(s)[c].alias(f"{c}_{s}") for s in ("home", "away") for c in described_cols])

    # Wide rows meet by match alone, so that each is shuffled once.
    leagues = fixtures.select("match_id", F.col("date").alias("as_of"), "league_id").join(league, ["as_of", "league_id"]).drop("as_of", "league_id")
    parts = [
        _narrowed(fixtures, ["match_id"], [c for c in fixtures.columns if c != "match_id"], wanted, "whole_fixture"),
        both_sides,
        _narrowed(leagues, ["match_id"], leagues.columns[1:], wanted, "whole_league"),
        _narrowed(similar, ["match_id"], similar.columns[1:], wanted, "whole_similar"),
    ]
    out = reduce(lambda left, right: left.join(right, "match_id"), parts)
    if columns is None:
        luck_cols = ["team_luck_home", "team_luck_away"]
        ends = [*luck_cols, *leagues.columns[1:], *similar.columns[1:]]
        return out.select(*[c for c in out.columns if c not in ends], *ends)
    flags = [c for c in out.columns if c.startswith("whole_")]
    return out.select(*columns, reduce(Column.__and__, [F.col(c) for c in flags]).alias("whole"))


def feature_backfill(matches: DataFrame, **kwargs) -> DataFrame:
    return matchday_features(matches, **kwargs)


def feature_backfill_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return feature_backfill(saved_match_table(spark, data_dir))


# --- model table -------------------------------------------------------------------------


def mean_impute(df: DataFrame, cols: list[str] = IMPUTED) -> DataFrame:
    """Fill nulls with each column's mean over the whole table (one aggregate row, applied as constants)."""
    means = df.agg(*[F.avg(c).alias(c) for c in cols]).first()
    return df.withColumns({c: F.coalesce(F.col(c), F.lit(means[c]).cast("double")) for c in cols})


def matchup_features(df: DataFrame) -> DataFrame:
    """spi_diff and the xG differences; avg_xg_diff and convrate_diff are sums by definition."""
    return df.withColumns(
        {
            "spi_diff": F.col("spi1") - F.col("spi2"),
            "convrate_diff": F.col("convrate1_home") + F.col("convrate2_away"),
            "avg_xg_diff": F.col("avg_xg1_home") + F.col("avg_xg2_away"),
            "avg_xg_diff_home": F.col("avg_xg1_home") - F.col("avg_xg2_home"),
            "avg_xg_diff_away": F.col("avg_xg1_away") - F.col("avg_xg2_away"),
        }
    )


MODEL_TABLE_COLUMNS = ["match_id", "date"] + MODEL_FEATURES + TARGETS + ["ftr"] + PRICE_COLUMNS
MATCHUP_FEATURES = ["spi_diff", "convrate_diff", "avg_xg_diff", "avg_xg_diff_home", "avg_xg_diff_away"]
#: Columns of the feeds that no model feature is made of.
UNMEASURED = BACKFILL_EXCLUDED_MEASURES + ["fouls1", "fouls2", "yellow1", "yellow2", "red1", "red2"]
#: The backfill columns behind the model table; the others only decide whether a row is complete.
MODEL_INPUTS = list(dict.fromkeys([c for c in MODEL_TABLE_COLUMNS if c not in MATCHUP_FEATURES] + MATCHUP_INPUTS + IMPUTED))


def raw_model_rows(backfill: DataFrame) -> DataFrame:
    """Backfill rows after mean imputation and matchup features, before dropping."""
    return matchup_features(mean_impute(backfill))


def prepare_training_table(backfill: DataFrame, columns: list[str] = MODEL_TABLE_COLUMNS) -> DataFrame:
    """The model table: every row with a missing value in any column is dropped."""
    return raw_model_rows(backfill).na.drop(how="any").select(*columns)


def model_table(spark: SparkSession, data_dir: str, columns: list[str] = MODEL_TABLE_COLUMNS) -> DataFrame:
    """The model table, or those ``columns`` of it: a selection from the backfill, which is written once to the work folder.

    All other columns still decide which rows are complete, but only their gaps are worked out.  Jobs may read the
    table as often as they need to, since that only scans the written rows."""
    inputs = [c for c in MODEL_INPUTS if c in {*columns, *MATCHUP_INPUTS, *IMPUTED}]
    matches = saved_match_table(spark, data_dir, unread=[c for c in UNMEASURED if c not in columns])
    return prepare_training_table(materialize(feature_backfill(matches, columns=inputs), "backfill"), columns)


def prepare_training_table_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return model_table(spark, data_dir).orderBy("date", "match_id")


def mean_impute_job(spark: SparkSession, data_dir: str) -> DataFrame:
    from kickstat.sources.ratings import load_current_ratings

    return mean_impute(load_current_ratings(spark, data_dir)).select("match_id", "importance1", "importance2")


def matchup_features_job(spark: SparkSession, data_dir: str) -> DataFrame:
    backfill = feature_backfill(saved_match_table(spark, data_dir), columns=["match_id", *MATCHUP_INPUTS])
    return matchup_features(backfill).select(
        "match_id", "spi_diff", "avg_xg_diff", "avg_xg_diff_home", "avg_xg_diff_away", "convrate_diff"
    )


def matchday_feature_export(spark: SparkSession, data_dir: str, out_dir: str, as_of: str = "2020-02-15") -> DataFrame:
    """Write one date's fixture feature rows as a single headed CSV file (no index column)."""
    rows = matchday_features(saved_match_table(spark, data_dir), start=as_of, end=as_of)
    rows = materialize(rows, "matchday_rows")
    # One date's fixtures: a bounded set of rows, written as the single file the forecasting step reads.
    (
        rows.coalesce(1)
        .write.mode("overwrite")
        .options(header=True, escape='"', ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False)
        .option("timestampFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX")
        .csv(out_dir)
    )
    return rows


def matchday_feature_export_job(spark: SparkSession, data_dir: str, as_of: str = "2020-02-15") -> DataFrame:
    """Export into one folder per date, so that a later export for it replaces the earlier one."""
    out_dir = f"{work_dir(spark)}/matchday_{as_of}"
    return matchday_feature_export(spark, data_dir, out_dir, as_of).select("match_id", "date", "team1", "team2")
