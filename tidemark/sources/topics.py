"""Topic sources: Kafka-shaped rows, from a broker or from landed tables.

Rows have Spark's Kafka schema: ``key binary, value binary, topic string,
partition int, offset bigint, timestamp timestamp, timestampType int``.
A message is identified by ``(topic, partition, offset)``; redeliveries
of the same message count once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.sources.tables import once_per, topic_messages

MESSAGE_ID = ["topic", "partition", "offset"]
CHANGE_TOPICS = r"^binlog\..+\.orders$"


def utf8_text(b: Column | str) -> Column:
    """Bytes as text, NULL when NULL or not valid UTF-8."""
    s = (F.col(b) if isinstance(b, str) else b).cast("string")
    return F.when(F.is_valid_utf8(s), s)


def read_kafka(spark: SparkSession, bootstrap: str, pattern: str = CHANGE_TOPICS, group_id: str | None = None,
               starting: str = "earliest", streaming: bool = True) -> DataFrame:
    """Subscribe to topics matching ``pattern`` on a Kafka cluster.

    Consumers join the group ``group_id``.  Progress is kept in the stream's
    checkpoint; Spark commits no offsets to the group.
    """
    reader = spark.readStream if streaming else spark.read
    r = (reader.format("kafka").option("kafka.bootstrap.servers", bootstrap)
         .option("subscribePattern", pattern).option("startingOffsets", starting))
    if group_id:
        r = r.option("kafka.group.id", group_id)
    return r.load()


def landed_messages(spark: SparkSession, source_dir: str, pattern: str = CHANGE_TOPICS) -> DataFrame:
    """Landed topic rows matching ``pattern``, each message once."""
    return once_per(topic_messages(spark, source_dir).where(F.col("topic").rlike(pattern)), *MESSAGE_ID)


def text_messages(messages: DataFrame) -> DataFrame:
    """Messages as text, each ``(topic, partition, offset)`` once; works on streams.

    On a stream the positions already seen are kept as state, without a
    watermark: one would drop the messages of a partition that lags behind
    the others.  Keep that state in RocksDB on long-running streams.
    """
    messages = once_per(messages, *MESSAGE_ID)
    return messages.where(F.col("topic").rlike(CHANGE_TOPICS)).select(
        "topic", "partition", "offset", "timestamp",
        utf8_text("key").alias("key_text"), utf8_text("value").alias("value_text"))
