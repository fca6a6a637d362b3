"""The match table: current ratings left-joined to the conformed results.

A ratings row joins a results row when the date and both canonical team
names are equal (results-feed names are mapped through the alias file
first).  The match table keeps one results partner per match, the one from
the newest file, so that it is keyed by ``match_id``; the reconciliation
report keeps every pair.

The partner selection is an aggregate on the join key, so the join reuses
its hash partitioning: one shuffle of the results in total.  Repeated results
rows are copies, of which that selection keeps one.  Only the columns asked for
are shuffled.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kickstat.functions.metrics import enrich_matches
from kickstat.schema import COUNT_COLUMNS, PRICE_COLUMNS, RATINGS_COLUMNS
from kickstat.session import read_table, work_dir
from kickstat.sources.aliases import alias_map, map_names
from kickstat.sources.box_scores import conformed_results
from kickstat.sources.ratings import current_ratings

#: What finds a match's current pull and its results row.
MATCH_KEYS = ["match_id", "pulled_at", "date", "team1", "team2"]
PARTNER_COLUMNS = ["file_id", "season_code", "div", "home_team", "away_team", "ftr"] + COUNT_COLUMNS + PRICE_COLUMNS


def mapped_results(results: DataFrame, aliases: DataFrame) -> DataFrame:
    """Conformed results with ``home_key``/``away_key``: the canonical team names."""
    amap = alias_map(aliases)
    return map_names(map_names(results, amap, "home_team", "home_key"), amap, "away_team", "away_key")


def reconcile_pairs(ratings: DataFrame, mapped: DataFrame) -> DataFrame:
    """Every (ratings row, results row) pair, plus unmatched ratings rows with null partner columns."""
    r = mapped.withColumnRenamed("date", "r_date")
    cond = (
        (ratings["date"] == r["r_date"])
        & (ratings["team1"] == r["home_key"])
        & (ratings["team2"] == r["away_key"])
    )
    return ratings.join(r, cond, "left")


def newest_partner_per_key(mapped: DataFrame, columns: list[str] = PARTNER_COLUMNS) -> DataFrame:
    """One results row per (date, home_key, away_key): the one from the greatest file_id."""
    payload = F.struct(*[F.col(c) for c in columns])
    return (
        mapped.where(F.col("date").isNotNull())
        .groupBy(F.col("date").alias("r_date"), "home_key", "away_key")
        .agg(F.max_by(payload, F.col("file_id")).alias("p"))
        .select("r_date", "home_key", "away_key", "p.*")
    )


def build_match_table(ratings: DataFrame, results: DataFrame, aliases: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Current ratings + newest results partner + the derived match metrics; with ``columns``, those of the feeds named there."""
    partner_columns = [c for c in PARTNER_COLUMNS if columns is None or c in columns]
    partners = newest_partner_per_key(mapped_results(results, aliases), partner_columns or ["file_id"])
    cond = (
        (ratings["date"] == partners["r_date"])
        & (ratings["team1"] == partners["home_key"])
        & (ratings["team2"] == partners["away_key"])
    )
    joined = ratings.join(partners, cond, "left")
    return enrich_matches(joined.select(*RATINGS_COLUMNS, *PARTNER_COLUMNS)) if columns is None else joined.select(*columns)


def only_gaps(df: DataFrame, columns: list[str]) -> DataFrame:
    """Zero for every finite value of ``columns``, of which a job need only know whether a value is missing or infinite.

    Zeros take next to no room in a shuffle or a file."""
    return df.withColumns({c: F.when(F.abs(F.col(c)) < float("inf"), 0.0).otherwise(F.col(c)) for c in columns if c in df.columns})


def load_match_table(spark: SparkSession, data_dir: str, columns: list[str] | None = None, unread: list[str] = ()) -> DataFrame:
    """The match table, or those ``columns`` of it; derived metrics among them need the whole table.

    Of the feeds' columns in ``unread``, only the gaps are kept (see ``only_gaps``)."""
    feeds = None if columns is None or set(columns) - {*RATINGS_COLUMNS, *PARTNER_COLUMNS} else columns
    pulls = only_gaps(read_table(spark, data_dir, "ratings"), unread)
    if feeds is not None:
        pulls = pulls.select(*[c for c in RATINGS_COLUMNS if c in {*MATCH_KEYS, *feeds}])
    results = conformed_results(read_table(spark, data_dir, "box_scores"), read_table(spark, data_dir, "box_files"), distinct=False)
    table = build_match_table(current_ratings(pulls), only_gaps(results, unread), read_table(spark, data_dir, "team_aliases"), feeds)
    return table if columns is None else table.select(*columns)


def reconcile_feeds_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """(match_id, file_id) for every joined pair; null file_id for ratings rows without a partner."""
    ratings = current_ratings(read_table(spark, data_dir, "ratings"))
    results = conformed_results(read_table(spark, data_dir, "box_scores"), read_table(spark, data_dir, "box_files"))
    mapped = mapped_results(results, read_table(spark, data_dir, "team_aliases"))
    return reconcile_pairs(ratings, mapped).select("match_id", "file_id")


def unmatched_spellings(results: DataFrame, aliases: DataFrame, ratings: DataFrame) -> DataFrame:
    """Results-feed spellings whose mapped name is no ratings team, with the rows they appear in."""
    sides = results.select(F.explode(F.array("home_team", "away_team")).alias("box_name"))
    counts = sides.where(F.col("box_name").isNotNull()).groupBy("box_name").agg(F.count(F.lit(1)).alias("n_rows"))
    mapped = map_names(counts, alias_map(aliases), "box_name", "mapped_name")
    teams = ratings.select(F.explode(F.array("team1", "team2")).alias("team")).distinct()
    unmatched = mapped.join(teams, mapped["mapped_name"] == teams["team"], "left_anti")
    return unmatched.select("box_name", "mapped_name", F.col("n_rows").cast("long"))


def alias_coverage_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    results = conformed_results(read_table(spark, data_dir, "box_scores"), read_table(spark, data_dir, "box_files"))
    return unmatched_spellings(results, read_table(spark, data_dir, "team_aliases"), read_table(spark, data_dir, "ratings"))


def suggest_team_aliases(spellings: DataFrame, mapped: DataFrame, current: DataFrame) -> DataFrame:
    """(box_name, team, votes): the ratings team that most likely hides behind each unmatched spelling.

    Every results row with the spelling votes for the team that the ratings feed shows, on that date, against the same
    opponent on the same side.  Equal votes go to the name first in code-point order; without votes, team is null.
    """

    def sides(rows: DataFrame, names: tuple[str, str], keys: tuple[str, str], name: str) -> DataFrame:
        home = F.struct(F.lit("home").alias("side"), F.col(names[0]).alias(name), F.col(keys[1]).alias("opponent"))
        away = F.struct(F.lit("away").alias("side"), F.col(names[1]).alias(name), F.col(keys[0]).alias("opponent"))
        return rows.where("date is not null").select("date", F.inline(F.array(home, away)))

    evidence = sides(mapped, ("home_team", "away_team"), ("home_key", "away_key"), "box_name").join(spellings, "box_name", "left_semi")
    shown = sides(current, ("team1", "team2"), ("team1", "team2"), "team")
    votes = evidence.join(shown, ["date", "side", "opponent"]).groupBy("box_name", "team").agg(F.count(F.lit(1)).alias("votes"))
    best = votes.groupBy("box_name").agg(F.min(F.struct((-F.col("votes")).alias("order"), "team", "votes")).alias("best"))
    return spellings.join(best, "box_name", "left").select("box_name", "best.team", F.coalesce("best.votes", F.lit(0)).cast("long").alias("votes"))


def suggest_team_aliases_job(spark: SparkSession, data_dir: str) -> DataFrame:
    results = conformed_results(read_table(spark, data_dir, "box_scores"), read_table(spark, data_dir, "box_files"))
    aliases, ratings = read_table(spark, data_dir, "team_aliases"), read_table(spark, data_dir, "ratings")
    return suggest_team_aliases(unmatched_spellings(results, aliases, ratings), mapped_results(results, aliases), current_ratings(ratings))


def materialize_matches(spark: SparkSession, data_dir: str, table_path: str, as_of: str = "2021-03-01") -> DataFrame:
    """The saved match table at ``table_path``, rebuilt and saved again when it is missing
    or when the feeds are stale on ``as_of`` (see ``staleness``)."""
    from pyspark.errors import AnalysisException

    from kickstat.sources.freshness import feed_last_valid_dates, staleness

    try:
        saved = spark.read.parquet(table_path)
    except AnalysisException:
        saved = None
    stale = bool(staleness(feed_last_valid_dates(spark, data_dir), as_of).first()["stale"])
    if saved is not None and not stale:
        return saved
    load_match_table(spark, data_dir).write.mode("overwrite").parquet(table_path)
    return spark.read.parquet(table_path)


def materialize_matches_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The saved match table of these feeds, kept in the work folder from one run to the next."""
    feeds = uuid.uuid5(uuid.NAMESPACE_URL, data_dir).hex[:12]
    return materialize_matches(spark, data_dir, f"{work_dir(spark)}/saved_matches_{feeds}")
