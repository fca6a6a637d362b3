"""Streaming upsert of ratings pulls into the current ratings table.

Pulls arrive as files in a landing folder, in any order and with late and repeated pulls.  Each micro-batch is reduced to
its newest pull per match and written to a folder of its own; the current table is the newest pull per
match over all batches.  No batch touches what another one wrote, so a stop at any point loses nothing: a batch
replayed from the checkpoint writes its own folder again, and an older pull never replaces a newer one.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from kickstat.schema import RATINGS_COLUMNS, RATINGS_SCHEMA
from kickstat.sources.ratings import current_ratings, latest_pulls


def merge_batch(batch: DataFrame, table_path: str, batch_id: int | str | None = None) -> None:
    """Add one batch of raw pulls to the table; a batch with a known id replaces itself only."""
    name = uuid.uuid4().hex if batch_id is None else batch_id
    current_ratings(batch).write.mode("overwrite").parquet(f"{table_path}/batch={name}")


def run_ratings_upsert(
    spark: SparkSession,
    landing_dir: str,
    table_path: str,
    checkpoint_dir: str,
    files_per_batch: int = 1,
    after_batch: Callable[[int], None] | None = None,
) -> DataFrame:
    """Consume every file in ``landing_dir`` (as micro-batches) and return the current table.

    ``after_batch`` is called with each batch's id once the table holds the batch, and again if the batch is replayed.
    """

    def take(batch: DataFrame, batch_id: int) -> None:
        merge_batch(batch, table_path, batch_id)
        if after_batch:
            after_batch(batch_id)

    stream = (
        spark.readStream.schema(RATINGS_SCHEMA)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(landing_dir)
    )
    query = (
        stream.writeStream.foreachBatch(take)
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return read_current_table(spark, table_path)


def read_current_table(spark: SparkSession, table_path: str) -> DataFrame:
    """The newest pull of every match over all batches."""
    return latest_pulls(spark.read.parquet(table_path).select(*RATINGS_COLUMNS)).select(*RATINGS_COLUMNS)
