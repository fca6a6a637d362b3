"""Session helpers: building a session, reading tables, and the shared work folder."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Sequence
from multiprocessing.pool import ThreadPool

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from kickstat.schema import SCHEMAS


def build_session(
    master: str = "local[*]", shuffle_partitions: int = 8, app: str = "kickstat", driver_memory: str = "16g"
) -> SparkSession:
    """A session with adaptive execution on; for scripts and tests."""
    spark = (
        SparkSession.builder.master(master)
        .appName(app)
        .config("spark.driver.memory", driver_memory)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .getOrCreate()
    )
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one input table, under its declared schema when it has one."""
    path = f"{data_dir.rstrip('/')}/{name}.parquet"
    schema = SCHEMAS.get(name)
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)


def work_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and written tables.

    Taken from ``spark.checkpoint.dir`` (which a cluster points at shared
    storage) or from a checkpoint folder already set on the context.  Only
    when neither is set, as in a local test, a fresh local folder is made and
    registered as the checkpoint folder.
    """
    sc = spark.sparkContext
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(configured)
        return configured.rstrip("/")
    existing = sc.getCheckpointDir()
    if existing:
        return existing.rstrip("/")
    if not sc.master.startswith("local"):
        raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="kickstat-"))
    return sc.getCheckpointDir().rstrip("/")


def fresh_path(spark: SparkSession, name: str) -> str:
    """A new, unused path under the work folder."""
    return f"{work_dir(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def side_by_side(spark: SparkSession, job: Callable, items: Sequence) -> list:
    """``job`` of every item, in order.  All run together, so that one's last tasks leave no core idle."""
    with ThreadPool(len(items)) as pool:
        return pool.map(inheritable_thread_target(spark)(job), items, chunksize=1)


def cut_lineage(df: DataFrame) -> DataFrame:
    """Reliable checkpoint to the shared work folder (survives executor loss)."""
    work_dir(df.sparkSession)
    return df.checkpoint(eager=True)
