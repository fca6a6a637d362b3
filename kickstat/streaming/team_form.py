"""Team form kept current by the ratings stream.

Each micro-batch of pulls is upserted into the current ratings table (see ``ratings_upsert``).  Before the batch counts as done, the
match table is rebuilt from that table and the conformed results, and the decayed form for one as-of date is published under the batch's id.
Readers get the newest published form at any time.  A replayed batch replaces what it wrote before, so a
restart never counts a pull twice, and only matches dated before the as-of date feed the form.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kickstat.operators import history as H
from kickstat.plans.features import DECAY, FORM_WINDOW, MIN_MATCHES, materialize
from kickstat.plans.match_table import build_match_table
from kickstat.schema import FORM_EXCLUDED_MEASURES
from kickstat.session import read_table
from kickstat.sources.box_scores import conformed_results
from kickstat.streaming.ratings_upsert import read_current_table, run_ratings_upsert


def form_as_of(matches: DataFrame, as_of: str, decay: float = DECAY) -> DataFrame:
    requests = H.fixture_requests(matches, as_of, as_of)
    windows = H.match_windows(matches, FORM_WINDOW, MIN_MATCHES, requests=requests)
    measures = H.form_measures(matches, FORM_EXCLUDED_MEASURES)
    wide = H.pooled_team_form(matches, windows, requests.select("as_of", "team").distinct(), measures, decay)
    return H.form_long(wide, measures)


def publish_form(form: DataFrame, form_path: str, batch_id: int) -> None:
    """Write the form as it is after one batch; a row of nulls marks the batch even if no team has form."""
    mark = form.sparkSession.range(1).select(*[F.lit(None).cast(f.dataType).alias(f.name) for f in form.schema.fields])
    form.unionByName(mark).write.mode("overwrite").parquet(f"{form_path}/batch={batch_id}")


def current_form(spark: SparkSession, form_path: str) -> DataFrame:
    """The form published by the newest batch: ``as_of``, ``team``, ``measure``, ``value``."""
    published = spark.read.parquet(form_path)
    newest = published.agg(F.max("batch")).first()[0]
    return published.where((F.col("batch") == newest) & F.col("team").isNotNull()).drop("batch")


def run_team_form_stream(
    spark: SparkSession,
    data_dir: str,
    landing_dir: str,
    table_path: str,
    form_path: str,
    checkpoint_dir: str,
    as_of: str = "2021-03-01",
    files_per_batch: int = 4,
) -> DataFrame:
    """Consume the landed pulls, publishing the form after each batch, and return the newest form."""
    results = materialize(conformed_results(read_table(spark, data_dir, "box_scores"), read_table(spark, data_dir, "box_files")), "results")
    aliases = read_table(spark, data_dir, "team_aliases")

    def publish(batch_id: int) -> None:
        matches = materialize(build_match_table(read_current_table(spark, table_path), results, aliases), "match_table")
        publish_form(form_as_of(matches, as_of), form_path, batch_id)

    run_ratings_upsert(spark, landing_dir, table_path, checkpoint_dir, files_per_batch, publish)
    return current_form(spark, form_path)
