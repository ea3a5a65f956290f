"""Prepare a document corpus for training: filter, deduplicate, clean and pack it.

``python -c "import corpus_pipeline"`` has no effect; call ``run(spark, folder)`` with the folder that
holds ``documents.parquet`` and ``labels.parquet``.  Each stage is written to the shared checkpoint
folder and read again, so a lost executor repeats one stage's tasks at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm import lines, neardup, packing, quality, secrets
from tidemark.session import materialize


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the fixed or the learned quality rules."""
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet")
    judged = quality.judge(docs, quality.learn_from(docs, labels))
    return judged.where("kept").select(*docs.columns)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take out multi-line passages that stand earlier; a document left without text goes."""
    cut = lines.remove_repeated(docs).where((F.col("n_removed") == 0) | F.col("text").rlike(r"\S"))
    return with_length(cut).select(*docs.columns)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near copies, and one row of each document.

    Rows without an id are documents of their own, unless their texts are equal.
    """
    copies = neardup.group_copies(docs).where("not kept").select("doc_id").distinct()
    unnamed = F.when(F.col("doc_id").isNull(), F.sha2("text", 256)).alias("unnamed")
    left = docs.join(copies, "doc_id", "left_anti").select(*docs.columns, unnamed)
    return left.dropDuplicates(["doc_id", "unnamed"]).select(*docs.columns)


def blank_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Blank passwords, keys and tokens."""
    scanned = secrets.scan(docs, secrets.learn(secrets.labelled_samples(docs)))
    return with_length(secrets.blank(scanned)).select(*docs.columns)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Place every document in training sequences."""
    return packing.pack(docs)


def with_length(docs: DataFrame) -> DataFrame:
    """``n_chars`` as the changed text has it."""
    return docs.withColumn("n_chars", F.length("text").cast("long"))


STAGES = [
    ("quality rules", keep_good),
    ("line dedup", drop_repeated_lines),
    ("near-duplicates", keep_one_of_each),
    ("secrets", blank_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the stages to ``documents`` and return where each piece of text went."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
