"""Raw documents to training tokens, in five stages.

Each stage takes the documents that the one before it kept, and is stored before the next one starts:
reject poor text, keep one of each group of near copies, cut passages that repeat across documents, drop
documents that hold benchmark items, and encode what is left.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kickstat.llm import leaks, passages, pieces, quality, shinglejoin
from kickstat.llm.textblocks import packed, unpacked
from kickstat.session import fresh_path

OWN = "doc_id", "text"


def reject_poor_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality classifier scores below 0.3; null texts are judged as empty ones, repeated rows alike."""
    model = quality.fit_quality(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return quality.score_quality(packed(docs, *OWN), model).filter("score >= 0.3").select(*unpacked(docs.columns, *OWN).values())


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of near copies, keep the document with the smallest id; a missing id counts as the largest.

    Unrelated texts stay, whether or not they have the same id, and so do documents without words.  Of rows with equal id and text, one stays.
    """
    members = shinglejoin.near_duplicates(docs).withColumn("row_hash", F.xxhash64("doc_id", "text_hash"))
    group = ["group_hash", F.when(F.col("group_hash").isNull(), F.col("row_hash"))]
    stay = members.groupBy(*group).agg(F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "row_hash")).alias("first")).select("first.row_hash")
    rows = packed(docs, *OWN).withColumn("row_hash", F.xxhash64(F.col("doc_id").cast("long"), F.xxhash64("text")))
    return rows.join(stay, "row_hash", "left_semi").dropDuplicates(["row_hash"]).select(*unpacked(docs.columns, *OWN).values())


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages of 35 words that repeat; documents without one (null and empty texts too) stay as they are, those with nothing left go."""
    cut = passages.drop_repeated_passages(packed(docs, *OWN), window=35).filter("n_removed = 0 or n_removed < n_words")
    columns, changed = unpacked(docs.columns, *OWN), F.col("n_removed") > 0
    columns["text"] = F.when(changed, F.col("kept_text")).otherwise(F.col("text")).alias("text")
    if "n_chars" in columns:
        columns["n_chars"] = F.when(changed, F.length("kept_text").cast("long")).otherwise(columns["n_chars"]).alias("n_chars")
    return cut.select(*columns.values())


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item, exact or edited; null and empty texts hold none."""
    found = leaks.find_leaks(packed(docs, *OWN), spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
    return found.filter(F.size("leaks") == 0).select(*unpacked(docs.columns, *OWN).values())


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add ``token_ids``, the SentencePiece ids of each text (none for null and empty texts), and ``n_tokens``, their number.

    Columns that had these names before are replaced.
    """
    return pieces.encode_pieces(docs, pieces.default_model()).withColumn("n_tokens", F.size("token_ids"))


STAGES = [
    ("quality classifier", reject_poor_text),
    ("near duplicates", keep_one_of_each_group),
    ("repeated passages", cut_repeated_passages),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("piece encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table; each stage's documents are stored in the shared work folder."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        path = fresh_path(spark, name.replace(" ", "-"))
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
