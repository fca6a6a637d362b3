"""Feed freshness: the last valid date of each feed and the staleness decision.

A feed's *last valid date* is found per column: the last row (in the feed's
order) where that column is filled.  The earliest of those rows over all
columns gives the date, so a feed whose newest rows lack some measures
reports the date up to which every column has arrived.  It is neither the
greatest date nor the last complete row.  All of it is one aggregation with
partial aggregation per partition.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kickstat.sources.box_scores import load_conformed_results
from kickstat.sources.ratings import load_current_ratings

RATINGS_ORDER = ["date", "match_id"]
RESULTS_ORDER = ["date", "div", "home_team", "away_team"]


def last_valid_date(df: DataFrame, order: list[str]) -> DataFrame:
    """One row, ``last_valid_date``: see the module docstring.  Rows with a null date are ignored."""
    rows = df.filter(F.col("date").isNotNull())
    position = F.struct(*[F.col(c) for c in order])
    last_rows = [F.max(F.when(F.col(c).isNotNull(), position)) for c in rows.columns]
    earliest = F.least(*last_rows) if len(last_rows) > 1 else last_rows[0]
    return rows.agg(earliest.alias("row")).select(F.col("row.date").alias("last_valid_date"))


def feed_last_valid_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    ratings = last_valid_date(load_current_ratings(spark, data_dir), RATINGS_ORDER).select(
        F.lit("ratings").alias("feed"), "last_valid_date"
    )
    results = last_valid_date(load_conformed_results(spark, data_dir), RESULTS_ORDER).select(
        F.lit("box_scores").alias("feed"), "last_valid_date"
    )
    return ratings.unionByName(results)


def staleness(last_dates: DataFrame, as_of: str | dt.date) -> DataFrame:
    """One row: the as-of date, both feeds' last valid dates and whether the
    saved match table is stale (``as_of - 3 days`` after the smaller of the two)."""
    pivoted = last_dates.agg(
        F.max(F.when(F.col("feed") == "ratings", F.col("last_valid_date"))).alias("ratings_last"),
        F.max(F.when(F.col("feed") == "box_scores", F.col("last_valid_date"))).alias("box_last"),
    )
    as_of_col = F.lit(str(as_of)).cast("date")
    return pivoted.select(
        as_of_col.alias("as_of"),
        "ratings_last",
        "box_last",
        (F.date_sub(as_of_col, 3) > F.least("ratings_last", "box_last")).alias("stale"),
    )


def last_valid_date_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return feed_last_valid_dates(spark, data_dir)


def staleness_check_job(spark: SparkSession, data_dir: str, as_of: str = "2021-03-01") -> DataFrame:
    return staleness(feed_last_valid_dates(spark, data_dir), as_of)
