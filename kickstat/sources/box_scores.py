"""The results feed: landed files of every season and division.

Each landed file is described in ``box_files`` (its path, season, landing
time and header) and its rows are in ``box_scores``.  Headers drift: older
seasons carry the prices under legacy ``bb_`` names and some files lack
required columns altogether.  Conforming happens per row against the file's
own header, so one pass over all files reconciles every header at once and
never binds a value to the wrong column.

Only the newest landing of each path counts.  A file whose header misses a
required column is skipped whole and reported.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kickstat.functions.dates import parse_feed_date
from kickstat.schema import (
    COUNT_COLUMNS,
    LEGACY_PRICE_PREFIX,
    PRICE_COLUMNS,
    REQUIRED_RESULT_COLUMNS,
    RESULT_COLUMNS,
)
from kickstat.session import fresh_path, read_table


def latest_landings(box_files: DataFrame) -> DataFrame:
    """The newest landing of each path (ties broken by the greater file_id)."""
    newest = F.max_by(
        F.struct("file_id", "season_code", "div", "landed_at", "header"),
        F.struct("landed_at", "file_id"),
    )
    return box_files.groupBy("path").agg(newest.alias("f")).select("path", "f.*")


def with_missing_columns(files: DataFrame) -> DataFrame:
    """Add ``missing``: required columns the header lacks (a price counts as
    present under its current or its legacy name) and ``usable``."""
    plain = F.filter(
        F.array(*[F.lit(c) for c in REQUIRED_RESULT_COLUMNS]),
        lambda c: ~F.array_contains(F.col("header"), c),
    )
    prices = F.filter(
        F.array(*[F.lit(c) for c in PRICE_COLUMNS]),
        lambda c: ~F.array_contains(F.col("header"), c)
        & ~F.array_contains(F.col("header"), F.concat(F.lit(LEGACY_PRICE_PREFIX), c)),
    )
    return files.withColumn("missing", F.concat(plain, prices)).withColumn("usable", F.size("missing") == 0)


def skipped_files(box_files: DataFrame) -> DataFrame:
    """Newest landings that cannot be used, with the columns they miss."""
    return (
        with_missing_columns(latest_landings(box_files))
        .filter(~F.col("usable"))
        .select("file_id", "path", "season_code", "div", "landed_at", "missing")
    )


def conform_rows(box_scores: DataFrame, files: DataFrame, distinct: bool = True) -> DataFrame:
    """Rows of the given usable files in the conformed layout, date still as text.

    ``files`` holds (file_id, season_code, header).  Each price is taken from
    its current name when the file's header has it, else from the legacy name.
    Exact repeats within a file count once, or stay with ``distinct=False``, which needs no shuffle.
    """
    rows = box_scores.join(files.select("file_id", "season_code", "header"), "file_id")
    header = F.col("header")
    prices = [
        F.when(F.array_contains(header, p), F.col(p)).otherwise(F.col(LEGACY_PRICE_PREFIX + p)).alias(p)
        for p in PRICE_COLUMNS
    ]
    conformed = rows.select(
        "file_id", "season_code", "div", F.col("date").alias("date_text"),
        "home_team", "away_team", "ftr", *COUNT_COLUMNS, *prices,
    )
    # Rows equal in file, date text and both team names are copies of one another.
    return conformed.dropDuplicates(["file_id", "date_text", "home_team", "away_team"]) if distinct else conformed


def usable_latest_files(box_files: DataFrame) -> DataFrame:
    return with_missing_columns(latest_landings(box_files)).filter(F.col("usable"))


def conformed_results_with_text(box_scores: DataFrame, box_files: DataFrame, distinct: bool = True) -> DataFrame:
    """Conformed rows with both the parsed ``date`` and the original ``date_text``."""
    conformed = conform_rows(box_scores, usable_latest_files(box_files), distinct)
    return conformed.withColumn("date", parse_feed_date(F.col("date_text")))


def conformed_results(box_scores: DataFrame, box_files: DataFrame, distinct: bool = True) -> DataFrame:
    """The conformed results table (one row per distinct row of a usable newest file)."""
    return conformed_results_with_text(box_scores, box_files, distinct).select(*RESULT_COLUMNS)


def unparsed_result_dates(box_scores: DataFrame, box_files: DataFrame) -> DataFrame:
    """Conformed rows whose date text does not parse; they stay in the table with a null date."""
    rows = conformed_results_with_text(box_scores, box_files)
    return rows.filter(F.col("date").isNull()).select("file_id", "date_text", "home_team", "away_team")


def load_conformed_results(spark: SparkSession, data_dir: str) -> DataFrame:
    return conformed_results(read_table(spark, data_dir, "box_scores"), read_table(spark, data_dir, "box_files"))


def write_results_table(results: DataFrame, path: str, season: str | None = None) -> None:
    """Write a new version of the whole table, or of one season, and make it current.

    Versions lie side by side, partitioned by season.  A row added to the version log as the last
    step makes the new one current, so readers see the old rows until the new ones are complete, and a stopped
    run changes nothing.
    """
    version = uuid.uuid4().hex
    results.withColumn("version", F.lit(version)).write.mode("append").partitionBy("season_code", "version").parquet(f"{path}/data")
    entry = [(len(_versions(results.sparkSession, path)), season, version)]
    results.sparkSession.createDataFrame(entry, _LOG).coalesce(1).write.mode("append").parquet(f"{path}/log")


_LOG = "step long, season string, version string"


def _versions(spark: SparkSession, path: str) -> list[tuple[str | None, str]]:
    """(season or null for all, version) of every write, oldest first; one small row per write."""
    log = spark._jvm.org.apache.hadoop.fs.Path(f"{path}/log")
    if not log.getFileSystem(spark._jsc.hadoopConfiguration()).exists(log):
        return []
    return [(r.season, r.version) for r in spark.read.schema(_LOG).parquet(f"{path}/log").orderBy("step").collect()]


RESULTS_TABLE_SCHEMA = T.StructType(
    [T.StructField("file_id", T.LongType()), T.StructField("div", T.StringType()), T.StructField("date", T.DateType())]
    + [T.StructField(c, T.StringType()) for c in ("home_team", "away_team", "ftr")]
    + [T.StructField(c, T.DoubleType()) for c in COUNT_COLUMNS + PRICE_COLUMNS]
    + [T.StructField("season_code", T.StringType()), T.StructField("version", T.StringType())]
)


def read_results_table(spark: SparkSession, path: str) -> DataFrame:
    """The current version of each season; the declared schema keeps season codes as text."""
    whole, seasons = None, {}
    for season, version in _versions(spark, path):
        if season is None:
            whole, seasons = version, {}
        else:
            seasons[season] = version
    current = (F.col("version") == whole) & ~F.col("season_code").isin(*seasons) if seasons else F.col("version") == whole
    for season, version in seasons.items():
        current = current | ((F.col("season_code") == season) & (F.col("version") == version))
    return spark.read.schema(RESULTS_TABLE_SCHEMA).parquet(f"{path}/data").filter(current).select(*RESULT_COLUMNS)


def ingest_box_scores(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """Conform every landed file, report skipped files and unparseable dates,
    write the results table partitioned by season code and return it."""
    out_path = out_path or fresh_path(spark, "results")
    box_scores = read_table(spark, data_dir, "box_scores")
    box_files = read_table(spark, data_dir, "box_files")
    # Conform once; the table and the date report both come from this copy.
    staged_path = fresh_path(spark, "conformed_results")
    conformed_results_with_text(box_scores, box_files).write.parquet(staged_path)
    staged = spark.read.parquet(staged_path)
    write_results_table(staged.select(*RESULT_COLUMNS), out_path)
    skipped_files(box_files).write.mode("overwrite").parquet(out_path + "_skipped_files")
    staged.filter(F.col("date").isNull()).select("file_id", "date_text", "home_team", "away_team").write.mode(
        "overwrite"
    ).parquet(out_path + "_date_report")
    return read_results_table(spark, out_path)


def ingest_box_scores_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return ingest_box_scores(spark, data_dir)


def refresh_latest_season(spark: SparkSession, box_scores: DataFrame, box_files: DataFrame, table_path: str) -> DataFrame:
    """Rebuild only the latest season's partition from the newest landing of each of its paths.

    The rebuilt season becomes current in one last step (see ``write_results_table``).  Older seasons are not
    rewritten, a rerun gives the same table, and a season whose newest landings are all unusable ends empty.
    """
    latest_season = box_files.agg(F.max("season_code")).first()[0]
    files = usable_latest_files(box_files.filter(F.col("season_code") == latest_season))
    rebuilt = conform_rows(box_scores, files).withColumn("date", parse_feed_date(F.col("date_text")))
    write_results_table(rebuilt.select(*RESULT_COLUMNS), table_path, latest_season)
    return read_results_table(spark, table_path)


def refresh_latest_season_job(spark: SparkSession, data_dir: str, cutoff: str = "2020-12-31") -> DataFrame:
    """Write the results table as it stood at the cut-off, then refresh its latest season."""
    box_scores = read_table(spark, data_dir, "box_scores")
    box_files = read_table(spark, data_dir, "box_files")
    landed_by_cutoff = box_files.filter(F.col("landed_at") < F.to_timestamp(F.date_add(F.lit(cutoff).cast("date"), 1)))
    table_path = fresh_path(spark, "results")
    write_results_table(conformed_results(box_scores, landed_by_cutoff), table_path)
    return refresh_latest_season(spark, box_scores, box_files, table_path)


def normalize_dates(box_scores: DataFrame) -> DataFrame:
    """(date_text, date) for every distinct non-null date text of the results feed."""
    texts = box_scores.select(F.col("date").alias("date_text")).where(F.col("date_text").isNotNull()).distinct()
    return texts.withColumn("date", parse_feed_date(F.col("date_text")))


def normalize_dates_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return normalize_dates(read_table(spark, data_dir, "box_scores"))
