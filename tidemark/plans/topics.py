"""Jobs over change topics: raw text, typed changes, compacted view, order replica."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions import jsonv
from tidemark.operators import replica
from tidemark.operators.joins import bounded_broadcast
from tidemark.sources import tables, topics
from tidemark.streaming.consumers import ConsumerGroup

# Typed fields of an order image.
ORDER_FIELDS = [("order_id", "bigint"), ("account_id", "bigint"), ("amount", "decimal(14,2)"),
                ("fx_rate", "decimal(30,9)"), ("state", "string"), ("qty", "int"), ("remark", "string")]


def topic_source(spark: SparkSession, source_dir: str) -> DataFrame:
    """Change-topic messages as text, each message once."""
    return topics.text_messages(tables.topic_messages(spark, source_dir))


def consumer_group_progress(spark: SparkSession, source_dir: str, stop_at: str = "2026-03-06 00:00:00+00:00",
                            group: ConsumerGroup | None = None) -> DataFrame:
    """How far a consumer group that stops at ``stop_at`` has read each partition, and what remains.

    The group (default: a new one) reads on from its offsets and is stopped in each partition before the
    first message of that time or later.
    """
    group = group or ConsumerGroup(spark, _scratch(spark, "groups"), "progress")
    messages = tables.topic_messages(spark, source_dir).select("topic", "partition", "offset", "timestamp")
    group.commit(read_until(group.unread(messages), stop_at))
    return group.progress(messages)


def read_until(messages: DataFrame, stop_at: str) -> DataFrame:
    """The messages of each partition before the first one at ``stop_at`` or later."""
    late = messages.where(F.col("timestamp") >= F.lit(stop_at).cast("timestamp"))
    stops = late.groupBy("topic", "partition").agg(F.min("offset").alias("stop"))
    known = messages.join(bounded_broadcast(stops), ["topic", "partition"], "left")
    return known.where("stop is null or offset < stop").drop("stop")


def parse_change_messages(messages: DataFrame) -> DataFrame:
    """Add ``rec``, ``op``, ``image`` and ``is_change`` to topic messages.

    A change is a UTF-8 JSON object with op c, r, u or d and an object
    image (after; before for d).
    """
    m = messages.withColumn("_text", topics.utf8_text("value"))
    m = m.withColumn("_whole", jsonv.sealed(F.when(F.col("_text").rlike(r"^\s*\{"), F.col("_text"))))
    m = m.withColumn("rec", jsonv.unsealed("_whole", "_text")).drop("_text", "_whole")
    m = m.withColumn("op", F.when(jsonv.is_text(jsonv.get("rec", "$.op")), jsonv.get("rec", "$.op", "string")))
    m = m.withColumn("image", F.when(F.col("op") == "d", jsonv.get("rec", "$.before"))
                     .when(F.col("op").isin("c", "r", "u"), jsonv.get("rec", "$.after")))
    return m.withColumn("is_change", jsonv.is_object("image"))


def _order_fields(image: str = "image", fields=ORDER_FIELDS) -> list[Column]:
    cols = [jsonv.get(image, f"$.{n}", t).alias(n) for n, t in fields]
    paid = F.try_to_timestamp(jsonv.get(image, "$.paid_at", "string"))
    return cols + [paid.alias("paid_at")]


def topic_json_source(spark: SparkSession, source_dir: str) -> DataFrame:
    """Typed order changes parsed from the change topics."""
    m = parse_change_messages(topics.landed_messages(spark, source_dir)).where("is_change")
    return m.select("topic", "partition", "offset", "op",
                    jsonv.get("rec", "$.source.db", "string").alias("db"),
                    jsonv.get("rec", "$.source.table", "string").alias("table_name"),
                    *_order_fields())


def _latest(df: DataFrame, keys: list[str], carry: list[str]) -> DataFrame:
    """Latest message per key: highest offset within a partition, then the
    latest timestamp and the higher partition across partitions."""
    per_part = replica.latest_per_key(df, [*keys, "partition"], order="offset", carry=["timestamp", *carry])
    per_part = per_part.withColumn("_order", F.struct("timestamp", "partition"))
    last = replica.latest_per_key(per_part, keys, order="_order", carry=["partition", "offset", *carry])
    return last.drop("_order")


def topic_latest_per_key(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compacted view: latest message per (topic, key), tombstoned keys removed."""
    m = topics.landed_messages(spark, source_dir, pattern=".*").where(F.col("key").isNotNull())
    last = _latest(m, ["topic", "key"], ["value"])
    return last.where(F.col("value").isNotNull()).select(
        "topic", topics.utf8_text("key").alias("key_text"), topics.utf8_text("value").alias("value_text"),
        "partition", "offset")


def topic_replica_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """Current row of each order from the change topics; deletes and tombstones remove it."""
    m = parse_change_messages(topics.landed_messages(spark, source_dir))
    key_id = jsonv.get(jsonv.parse(topics.utf8_text("key")), "$.order_id", "bigint")
    m = m.withColumn("order_id", F.coalesce(jsonv.get("image", "$.order_id", "bigint"), key_id))
    m = m.where((F.col("is_change") | F.col("value").isNull()) & F.col("order_id").isNotNull())
    m = m.withColumn("deletes", F.col("value").isNull() | (F.col("op") == "d"))
    last = _latest(m, ["topic", "order_id"], ["deletes", "image"])
    fields = [f for f in ORDER_FIELDS if f[0] != "order_id"]
    return last.where(~F.col("deletes")).select("topic", "order_id", *_order_fields("image", fields), "offset")


def _scratch(spark: SparkSession, name: str) -> str:
    import uuid

    from tidemark.session import checkpoint_dir
    return f"{checkpoint_dir(spark).rstrip('/')}/tidemark-{name}-{uuid.uuid4().hex}"


def publish_changes(spark: SparkSession, source_dir: str, topic_root: str, topic: str = "cdc_changes") -> None:
    """Publish valid row records' texts to ``topic`` (key NULL, seq as a header)."""
    from tidemark.plans.common import valid_rows
    from tidemark.streaming.sinks import DirectoryTopic
    rows = valid_rows(spark, source_dir, "value")
    msgs = rows.select(F.lit(None).cast("string").alias("key"), "value",
                       F.create_map(F.lit("seq"), F.col("seq").cast("string")).alias("headers"))
    DirectoryTopic(spark, topic_root).publish(msgs, topic)


def topic_sink(spark: SparkSession, source_dir: str, topic: str = "cdc_changes", topic_root: str | None = None) -> DataFrame:
    """Publish change records to a topic and read back the distinct messages written."""
    from tidemark.streaming.sinks import DirectoryTopic
    root = topic_root or _scratch(spark, "topics")
    publish_changes(spark, source_dir, root, topic)
    got = DirectoryTopic(spark, root).read(topic)
    return got.select("topic", F.col("headers")["seq"].cast("long").alias("seq"), "value").distinct()


DEFAULT_TOPIC = "CDC_DEFAULT_TOPIC"


def typed_change_messages(changes: DataFrame) -> DataFrame:
    """Serializer for typed changes: key is the seq, value the change as JSON."""
    from tidemark.operators import typed
    img = typed.image()
    value = F.to_json(F.struct(F.col("op"), F.col("db"), F.col("table_name").alias("table"), img.alias("after")),
                      typed.JSON_KEEP_NULLS)
    return changes.select(F.lit(DEFAULT_TOPIC).alias("topic"), F.col("seq").cast("string").alias("key"),
                          value.alias("value"))


def publish_exactly_once(messages: DataFrame, topic_root: str, write_id: str) -> bool:
    """Publish serialized messages once per ``write_id``; a retry adds nothing visible."""
    from tidemark.streaming.sinks import DirectoryTopic
    topic = DEFAULT_TOPIC
    return DirectoryTopic(messages.sparkSession, topic_root).publish(messages.select("key", "value"), topic, write_id)


def topic_sink_exactly_once(spark: SparkSession, source_dir: str, topic_root: str | None = None) -> DataFrame:
    """Publish typed changes exactly once (stable ids, atomic commit) and read back what a reader sees."""
    from tidemark.streaming.sinks import DirectoryTopic
    from tidemark.sources.tables import once_per, typed_changes
    root = topic_root or _scratch(spark, "topics")
    msgs = typed_change_messages(once_per(typed_changes(spark, source_dir), "seq"))
    publish_exactly_once(msgs, root, write_id="typed_changes")
    return DirectoryTopic(spark, root).read(DEFAULT_TOPIC).select("topic", "key", "value")


# DuckDB statement of topic_source, for cross-checks.
TOPIC_SOURCE_SQL = """
SELECT DISTINCT topic, "partition", "offset", "timestamp",
       try(decode(key)) AS key_text, try(decode(value)) AS value_text
FROM topic_messages WHERE regexp_matches(topic, '^binlog\\..+\\.orders$')
"""
