"""Global row order without a single-partition window.

Positional operations (the last ``n`` rows, contiguous folds, exact order
statistics) need each row's position in a total order.  An unpartitioned
window would pull the whole table into one task.  Instead the table is
range-partitioned on the order key, sorted within partitions and written to the
work folder with each row's partition and its position there, which
``monotonically_increasing_id`` gives (partition index in the
upper bits, record number in the lower); per-partition counts (one row per
partition) are prefix-summed and broadcast back, and the index is the
partition's offset plus the record number.  Nothing but the range shuffle
moves the table, and a hot value of the leading key is split across
partitions by the trailing keys.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kickstat.session import fresh_path


def with_row_index(df: DataFrame, order: list[str], name: str = "idx") -> DataFrame:
    """Add ``name``: the 0-based position of each row in ``order`` (which must be a total order)."""
    pid = F.spark_partition_id().cast("long")
    ranged = df.repartitionByRange(*order).sortWithinPartitions(*order)
    path = fresh_path(df.sparkSession, "row_index")
    ranged.select("*", pid.alias("_pid"), (F.monotonically_increasing_id() - F.shiftleft(pid, 33)).alias("_local")).write.parquet(path)
    part = df.sparkSession.read.parquet(path)
    sizes = part.groupBy("_pid").agg(F.count(F.lit(1)).alias("_size"))
    # One row per partition: a bounded table, so the unpartitioned window and the broadcast are cheap.
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_pid", F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_offset"))
    indexed = part.join(F.broadcast(offsets), "_pid")
    return indexed.withColumn(name, (F.col("_offset") + F.col("_local")).cast("long")).drop("_pid", "_local", "_offset")
