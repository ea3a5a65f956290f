"""Corpus jobs over a folder of tables: ``(spark, folder) -> DataFrame``."""

from __future__ import annotations

from hashlib import sha256

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm import bpe, importance, lines, neardup, packing, passages, quality, secrets, topk, toxicity, urls

#: Sites whose pages are always or never taken; the longest rule that fits decides.
SITE_RULES = (("allow", "org/"), ("block", "example.org/es/"), ("block", "example.org/en/1"), ("allow", "com/fr/"), ("block", "com/de/"))


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def held_out(id: Column) -> Column:
    """A fifth of the documents, never learned from, to measure models on."""
    return F.crc32(id.cast("string")) % 5 == 0


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 best matches among all embeddings for every twentieth one."""
    return topk.top_k(table(spark, folder, "embeddings"), F.col("vec_id") % 20 == 0)


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """A toxicity score for every document, learned from the labels of those not held out."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    labels = table(spark, folder, "labels").where(~held_out(F.col("doc_id")))
    scored = toxicity.score(docs, toxicity.train(docs, labels))
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", "predicted")


def training_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where each document goes in training sequences of 4096 tokens."""
    return packing.pack(table(spark, folder, "documents"))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's group of near copies and whether it is the one to keep."""
    return neardup.group_copies(table(spark, folder, "documents"))


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Measures of every document and whether fixed and learned quality rules keep it."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    judged = quality.judge(docs, quality.learn_from(docs, table(spark, folder, "labels")))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "rule")


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """How many secrets of each kind every document holds, and where."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    found = secrets.scan(docs, secrets.learn(secrets.labelled_samples(docs)))

    def joined(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    announced = F.filter("secrets", lambda s: s["kind"] != secrets.TOKEN.kind)
    return found.select("doc_id", *[count(p.kind) for p in secrets.PATTERNS], F.sha2(joined(announced), 256).alias("base_sha256"),
                        joined(F.col("secrets")).alias("spans"))


def without_repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without passages of 20 words that stand earlier in the corpus."""
    cut = passages.remove_repeated(table(spark, folder, "documents").select("doc_id", "text"))
    return cut.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def _digests(ids: np.ndarray, decoded: str) -> tuple[int, str, str]:
    return len(ids), sha256(" ".join(map(str, ids.tolist())).encode()).hexdigest(), sha256(decoded.encode()).hexdigest()


def token_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of each document's token ids and of the text they decode to."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    return bpe.encode_each(docs, "n_tokens long, ids_sha256 string, decoded_sha256 string", _digests).drop("text")


def without_repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Documents without multi-line passages that stand earlier in the corpus."""
    return lines.remove_repeated(table(spark, folder, "documents").select("doc_id", "text"))


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Which pages to take, by the rules for their sites or else by patterns in their URLs."""
    return urls.judge(table(spark, folder, "pages").select("page_id", "url"), SITE_RULES).drop("url")


def target_like_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The twentieth of the longer documents that looks most like the benchmark's texts, drawn by importance."""
    return importance.resample(table(spark, folder, "documents"), table(spark, folder, "benchmark"))
