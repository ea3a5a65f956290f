"""Consumer groups: how far a job has read each partition of its topics.

A group's offsets are saved after the messages before them were processed, so a run that starts later continues
where the last one stopped, whatever became of its checkpoint.  Within a partition offsets rise, so one offset
tells all messages that were read: copies that are delivered again need no other memory.
"""

from __future__ import annotations

from collections.abc import Callable
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators.joins import bounded_broadcast
from tidemark.sources.tables import once_per
from tidemark.sources.topics import MESSAGE_ID
from tidemark.streaming import fs

PARTITION = ["topic", "partition"]


class ConsumerGroup:
    """The offsets of group ``name``, kept below the shared folder ``root``; groups know nothing of each other.

    Each commit writes the offsets of all partitions to a folder of its own, and the last complete one counts.
    """

    def __init__(self, spark: SparkSession, root: str, name: str):
        self.spark = spark
        self.folder = f"{root.rstrip('/')}/{quote(name, safe='')}"

    def _commits(self) -> list[int]:
        found = [int(c.split("-")[1]) for c in fs.children(self.spark, self.folder) if c.startswith("commit-")]
        return sorted(n for n in found if fs.exists(self.spark, f"{self.folder}/commit-{n}/_SUCCESS"))

    def committed(self) -> DataFrame:
        """``topic, partition, next_offset`` of the partitions that the group has read from."""
        schema = "topic string, partition int, next_offset bigint"
        done = self._commits()
        return self.spark.read.schema(schema).parquet(f"{self.folder}/commit-{done[-1]}") if done else self.spark.createDataFrame([], schema)

    def unread(self, messages: DataFrame) -> DataFrame:
        """The messages from the committed offsets on; all of a partition that the group has not read from."""
        known = messages.join(bounded_broadcast(self.committed()), PARTITION, "left")
        return known.where("next_offset is null or offset >= next_offset").select(*messages.columns)

    def commit(self, read: DataFrame) -> None:
        """Save that the group has read these messages and all before them."""
        new = read.groupBy(*PARTITION).agg((F.max("offset") + 1).alias("next_offset"))
        offsets = self.committed().unionByName(new).groupBy(*PARTITION).agg(F.max("next_offset").alias("next_offset"))
        number = max(self._commits(), default=0) + 1
        offsets.coalesce(1).write.mode("overwrite").parquet(f"{self.folder}/commit-{number}")

    def progress(self, messages: DataFrame) -> DataFrame:
        """``topic, partition, committed_offset, end_offset, remaining`` (messages, since offsets have gaps)."""
        known = once_per(messages.select(*MESSAGE_ID), *MESSAGE_ID).join(bounded_broadcast(self.committed()), PARTITION, "left")
        left = F.col("next_offset").isNull() | (F.col("offset") >= F.col("next_offset"))
        return known.groupBy(*PARTITION).agg(F.max("next_offset").alias("committed_offset"), (F.max("offset") + 1).alias("end_offset"),
                                             F.count_if(left).alias("remaining"))


def consume(messages: DataFrame, group: ConsumerGroup, process: Callable[[DataFrame, int], None], checkpoint: str,
            available_now: bool = True, processing_time: str = "1 second"):
    """Stream the topic rows ``messages`` to ``process(batch, batch_id)``, each message once, from the group's offsets on.

    Offsets are committed when ``process`` has returned.  If it fails, the batch comes again under its id.
    """
    def run(batch: DataFrame, batch_id: int) -> None:
        new = once_per(group.unread(batch), *MESSAGE_ID).persist()
        try:
            process(new, batch_id)
            group.commit(new)
        finally:
            new.unpersist()

    w = messages.writeStream.foreachBatch(run).option("checkpointLocation", checkpoint)
    return (w.trigger(availableNow=True) if available_now else w.trigger(processingTime=processing_time)).start()
