"""The match-ratings feed: every pull of every match, reduced to the current state.

A match is pulled many times (before kick-off, after it, and sometimes weeks
later).  Its current state is the pull with the greatest ``pulled_at``.  The
reduction is a hash aggregate with map-side partial aggregation, so a match
that is pulled very often costs one partial row per input partition, not a
sort of all its pulls in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kickstat.functions.dates import parse_iso_date
from kickstat.schema import RATINGS_COLUMNS
from kickstat.session import fresh_path, read_table


def latest_pulls(raw: DataFrame) -> DataFrame:
    """One row per match_id: the pull with the greatest pulled_at.

    Pulls equal in (match_id, pulled_at) are identical copies, so the
    result does not depend on input order or repeats.
    """
    others = [c for c in raw.columns if c != "match_id"]
    latest = F.max_by(F.struct(*others), F.col("pulled_at")).alias("latest")
    return raw.groupBy("match_id").agg(latest).select("match_id", "latest.*")


def current_ratings(raw: DataFrame) -> DataFrame:
    """Current ratings: latest pull per match, with ``date`` parsed to a date; those columns that ``raw`` has."""
    latest = latest_pulls(raw)
    return latest.withColumn("date", parse_iso_date(F.col("date"))).select(*[c for c in RATINGS_COLUMNS if c in raw.columns])


def unparsed_dates(raw: DataFrame) -> DataFrame:
    """Latest pulls whose date text does not parse, for the ingest report."""
    latest = latest_pulls(raw)
    return latest.filter(F.col("date").isNotNull() & parse_iso_date(F.col("date")).isNull()).select(
        "match_id", "pulled_at", F.col("date").alias("date_text")
    )


def load_current_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    return current_ratings(read_table(spark, data_dir, "ratings"))


def ingest_ratings_feed(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """Read the feed under its declared schema, keep each match's latest pull,
    write the current ratings table (and a report of unparseable dates beside it)
    and return the written table."""
    out_path = out_path or fresh_path(spark, "current_ratings")
    raw = read_table(spark, data_dir, "ratings")
    # Reduce the pulls once; the table and the date report both come from this copy.
    staged_path = fresh_path(spark, "latest_pulls")
    latest_pulls(raw).write.parquet(staged_path)
    latest = spark.read.parquet(staged_path)
    parsed = parse_iso_date(F.col("date"))
    latest.withColumn("date", parsed).select(*RATINGS_COLUMNS).write.mode("overwrite").parquet(out_path)
    latest.filter(F.col("date").isNotNull() & parsed.isNull()).select(
        "match_id", "pulled_at", F.col("date").alias("date_text")
    ).write.mode("overwrite").parquet(out_path + "_date_report")
    return spark.read.parquet(out_path).select(*RATINGS_COLUMNS)


def ingest_ratings_feed_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Query form of the ingest: current ratings, written and read back."""
    return ingest_ratings_feed(spark, data_dir)
