"""Headed CSV feeds read under a declared schema.

Files may differ in the number and order of their columns: each file's values
are matched to the schema by the names in its own header line.  Every value is
read as text and cast with ``try_cast``, so one that does not fit becomes null
instead of failing the load.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kickstat.schema import BOX_SCORES_SCHEMA


def read_feed_csv(spark: SparkSession, path: str | list[str], schema: T.StructType, line_end: str | None = None) -> DataFrame:
    """All rows of the files at or below ``path``, with ``source_file`` added.

    Text comes back unchanged, line breaks in quotes included; empty fields and columns that a file lacks are
    null, and columns outside ``schema`` are ignored.  ``line_end`` is found out for each file unless given.
    """
    reader = spark.read.option("recursiveFileLookup", True)
    # No line has more fields than commas plus one.
    width = reader.text(path).agg(F.max(F.size(F.split("value", ",")))).first()[0] or 1
    reader = spark.read.options(recursiveFileLookup=True, multiLine=True, escape='"')
    reader = reader.option("lineSep", line_end) if line_end else reader
    raw = reader.schema(", ".join(f"field{i} string" for i in range(width))).csv(path)
    # A file with quoted line breaks is read by one task, in order, so its header has its lowest line number.
    lines = raw.select(
        F.array(*raw.columns).alias("fields"), F.col("_metadata.file_path").alias("source_file"), F.monotonically_increasing_id().alias("line")
    )
    headers = lines.groupBy("source_file").agg(F.min_by("fields", "line").alias("header"), F.min("line").alias("first"))
    rows = lines.join(headers, "source_file").where(F.col("line") > F.col("first"))

    def field(f: T.StructField) -> F.Column:
        text = F.get("fields", (F.array_position("header", f.name) - 1).cast("int"))
        text = F.when(text != "", text)
        return (text if isinstance(f.dataType, T.StringType) else text.try_cast(f.dataType)).alias(f.name)

    return rows.select(*[field(f) for f in schema.fields], "source_file")


def read_results_csv(spark: SparkSession, path: str) -> DataFrame:
    """Rows of landed results files; each file lies in a folder ``file_id=N`` that names it."""
    columns = T.StructType([f for f in BOX_SCORES_SCHEMA.fields if f.name != "file_id"])
    file_id = F.regexp_extract("source_file", r"/file_id=(\d+)/", 1).try_cast("long")
    return read_feed_csv(spark, path, columns, line_end="\n").select(file_id.alias("file_id"), *columns.names)


def write_feed_csv(df: DataFrame, path: str) -> None:
    """Write a table as headed CSV (no index column), replacing an earlier copy."""
    df.write.mode("overwrite").options(header=True, escape='"', ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False).csv(path)
