"""Sinks: topics, bulk loads and the console.

``DirectoryTopic`` keeps Kafka-shaped messages in a folder on shared
storage, one committed write per folder.  A write is staged and then
committed by an atomic rename under a caller-chosen write id, so a retried
write (same id) adds nothing a reader can see: this is the exactly-once
path.  Spark's Kafka sink (``write_kafka``) is at-least-once; consumers of
it drop repeated message ids.
"""

from __future__ import annotations

import base64
import json
import sys
import uuid
from urllib import request as urlrequest
from urllib.parse import urlsplit, urlunsplit

from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.streaming import fs

# Transports run on executors; ship them with the job.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

MESSAGE_COLUMNS = ["topic", "key", "value", "headers"]


class DirectoryTopic:
    """Topics as folders: ``<root>/<topic>/<write_id>/`` (committed writes)."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _committed(self, topic: str, write_id: str) -> str:
        return f"{self.root}/{topic}/{write_id}"

    def publish(self, messages: DataFrame, topic: str, write_id: str | None = None) -> bool:
        """Write ``key, value`` strings (and optional ``headers`` map) to ``topic``
        once per ``write_id``.

        Returns False when ``write_id`` was already committed (nothing written).
        """
        write_id = write_id or uuid.uuid4().hex
        final = self._committed(topic, write_id)
        if fs.exists(self.spark, final):
            return False
        staging = f"{self.root}/_staging/{topic}/{write_id}-{uuid.uuid4().hex}"
        headers = (F.col("headers") if "headers" in messages.columns
                   else F.lit(None).cast("map<string,string>")).alias("headers")
        (messages.select(F.lit(topic).alias("topic"), F.col("key").cast("string").alias("key"),
                         F.col("value").cast("string").alias("value"), headers)
         .write.mode("overwrite").parquet(staging))
        if not fs.rename(self.spark, staging, final) and not fs.exists(self.spark, final):
            raise RuntimeError(f"commit of {final} failed")
        return True

    def read(self, topic: str) -> DataFrame:
        """Messages of committed writes."""
        ids = [c for c in fs.children(self.spark, f"{self.root}/{topic}") if not c.startswith(("_", "."))]
        if not ids:
            return self.spark.createDataFrame([], "topic string, key string, value string, headers map<string,string>")
        return self.spark.read.parquet(*[self._committed(topic, i) for i in ids]).select(*MESSAGE_COLUMNS)


def write_kafka(messages: DataFrame, bootstrap: str, topic: str | None = None) -> None:
    """Publish ``key, value`` (and optional ``topic``) rows to Kafka (at-least-once)."""
    w = messages.write.format("kafka").option("kafka.bootstrap.servers", bootstrap)
    if topic:
        w = w.option("topic", topic)
    w.save()


class LoadRefused(RuntimeError):
    """The target refused a bulk load; the batch must fail and be retried."""


class LoadRedirect(urlrequest.HTTPRedirectHandler):
    """Sends a load again, body and headers included, to the node that the front end names.

    The standard handler follows redirects of reads only.  User details in the new address are left out:
    the request's own header carries them.
    """

    def redirect_request(self, req, fp, code, msg, headers, newurl):
        if code not in (307, 308):
            return super().redirect_request(req, fp, code, msg, headers, newurl)
        parts = urlsplit(newurl)
        address = urlunsplit(parts._replace(netloc=parts.netloc.rpartition("@")[2]))
        return urlrequest.Request(address, data=req.data, headers=req.headers, method=req.get_method())


def loaded(reply: dict) -> bool:
    """Whether the target holds the rows: loaded now, or by an earlier load of this label that finished."""
    status = reply.get("Status")
    if status == "Label Already Exists":
        return reply.get("ExistingJobStatus") == "FINISHED"
    return status in ("Success", "Publish Timeout")


class HttpLoadTransport:
    """Sends stream-load requests to a bulk-load HTTP endpoint.

    Each request is a PUT of the JSON array body with the label and merge
    type as headers.  A label whose earlier load finished counts as loaded,
    so a retried batch never loads a label twice.
    """

    def __init__(self, base_url: str, user: str, password: str, mem_limit: int = 6 * 1024 ** 3):
        self.base_url = base_url.rstrip("/")
        self.auth = "Basic " + base64.b64encode(f"{user}:{password}".encode()).decode()
        self.mem_limit = mem_limit

    def send(self, path: str, label: str, merge_type: str, body: str) -> None:
        req = urlrequest.Request(self.base_url + path, data=body.encode("utf-8"), method="PUT")
        for k, v in {"label": label, "merge_type": merge_type, "format": "json", "strip_outer_array": "true",
                     "column_separator": ",", "exec_mem_limit": str(self.mem_limit), "Expect": "100-continue",
                     "Authorization": self.auth, "Content-Type": "application/json; charset=UTF-8"}.items():
            req.add_header(k, v)
        with urlrequest.build_opener(LoadRedirect).open(req, timeout=600) as resp:
            reply = json.loads(resp.read().decode("utf-8") or "{}")
        if not loaded(reply):
            raise LoadRefused(f"{label}: {reply.get('Status', '')} {reply.get('Message', '')}")


class FileLoadTransport:
    """Writes each request as a JSON file named by its label (for dry runs and tests).

    An existing label file counts as already loaded.
    """

    def __init__(self, folder: str):
        self.folder = folder.rstrip("/")

    def send(self, path: str, label: str, merge_type: str, body: str) -> None:
        import os
        os.makedirs(self.folder, exist_ok=True)
        target = f"{self.folder}/{label}.json"
        if os.path.exists(target):
            return
        tmp = f"{target}.{uuid.uuid4().hex}.tmp"
        with open(tmp, "w", encoding="utf-8") as f:
            json.dump({"path": path, "label": label, "merge_type": merge_type, "body": body}, f)
        os.replace(tmp, target)


def send_loads(requests: DataFrame, transport) -> None:
    """Send every load request from the executors, one transport per partition.

    Any refused load raises, failing the Spark job (and the micro-batch),
    so progress is not committed and the batch is retried with the same
    labels.
    """
    def run(rows):
        for r in rows:
            transport.send(r.path, r.label, r.merge_type, r.body)
    requests.select("path", "label", "merge_type", "body").foreachPartition(run)


STATEMENT_REPORT = "db string, seq long, change_index int, statement string, ok boolean, message string"


def apply_statements_to_target(statements: DataFrame, connect) -> DataFrame:
    """Run target statements in log order against an external target and report each outcome.

    ``statements`` holds ``db, seq, change_index, statement`` (for example
    ``schema_sync`` output without dead letters).  Statements of one
    database run in seq order inside one task, databases in parallel;
    ``connect()`` is called once per task and returns an object with
    ``execute(sql)`` (a DB-API cursor or a thin wrapper around one).  A
    failing statement is reported with its error and the rest continue.
    The returned DataFrame is lazy: the statements run when it is written
    or collected, once per action, so persist or write it once.
    """
    import pandas as pd

    def run(batches):
        target = connect()
        for pdf in batches:
            ok, msg = [], []
            for sql in pdf["statement"]:
                try:
                    target.execute(sql)
                    ok.append(True)
                    msg.append(None)
                except Exception as err:
                    ok.append(False)
                    msg.append(str(err))
            yield pdf.assign(ok=ok, message=msg)[["db", "seq", "change_index", "statement", "ok", "message"]]
        close = getattr(target, "close", None)
        if close:
            close()
        yield pd.DataFrame(columns=["db", "seq", "change_index", "statement", "ok", "message"])

    todo = (statements.where(F.col("statement").isNotNull())
            .select("db", F.col("seq").cast("long"), F.col("change_index").cast("int"), "statement")
            .repartition("db").sortWithinPartitions("db", "seq", "change_index"))
    return todo.mapInPandas(run, STATEMENT_REPORT)
