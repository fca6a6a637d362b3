"""Team-name mapping from the results feed's spellings to canonical names.

The alias file may list a spelling several times; the line with the greatest
``line_no`` wins.  Matching is exact (case, accents and white space count)
and applied once, never chained.  The alias map has one row per spelling, so
Spark broadcasts it when its measured size allows and shuffles otherwise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kickstat.session import read_table


def alias_map(aliases: DataFrame) -> DataFrame:
    """(replace, replace_with): one row per spelling, greatest line_no winning."""
    return aliases.groupBy("replace").agg(F.max_by("replace_with", "line_no").alias("replace_with"))


def map_names(df: DataFrame, amap: DataFrame, column: str, out: str) -> DataFrame:
    """Add ``out`` = the canonical name for ``column`` (unlisted names map to themselves)."""
    m = amap.select(F.col("replace").alias(f"_{out}_key"), F.col("replace_with").alias(f"_{out}_val"))
    joined = df.join(m, df[column] == m[f"_{out}_key"], "left")
    return joined.withColumn(out, F.coalesce(F.col(f"_{out}_val"), F.col(column))).drop(f"_{out}_key", f"_{out}_val")


def canonicalize_team_names(box_scores: DataFrame, aliases: DataFrame) -> DataFrame:
    """(box_name, team) for every distinct spelling on either side of the results feed."""
    names = box_scores.select(
        F.explode(F.array(F.col("home_team"), F.col("away_team"))).alias("box_name")
    ).where(F.col("box_name").isNotNull()).distinct()
    return map_names(names, alias_map(aliases), "box_name", "team").select("box_name", "team")


def canonicalize_team_names_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return canonicalize_team_names(read_table(spark, data_dir, "box_scores"), read_table(spark, data_dir, "team_aliases"))
