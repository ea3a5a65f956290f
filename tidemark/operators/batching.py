"""Load batching: one-second windows of row changes per table and merge type.

Windows are event-time (``ts``) tumbling windows, so a late record falls
into the window of its own ``ts`` and a replay produces the same batches.
A window group holds one table's changes for one second; its size follows
the per-second change rate of one table, never the size of the log.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.functions import jsonv, temporal
from tidemark.operators import envelope, replica

DELIMITER = "=-=-="
GROUP = ["window_start", "merge_type", "db", "table_name"]


def load_records(rows: DataFrame, window_seconds: int = 1) -> DataFrame:
    """``window_start, merge_type`` added to valid row changes."""
    return (rows.withColumn("window_start", temporal.truncate_utc("ts", window_seconds))
            .withColumn("merge_type", envelope.merge_type("op")))


def window_summary(records: DataFrame) -> DataFrame:
    """Records, first and last seq per window group."""
    return records.groupBy(*GROUP).agg(F.count(F.lit(1)).alias("n_records"),
                                       F.min("seq").alias("first_seq"), F.max("seq").alias("last_seq"))


def _ordered_texts(text: Column) -> Column:
    """Texts of a group in seq order (each record once)."""
    return F.transform(F.array_sort(F.collect_list(F.struct(F.col("seq"), text.alias("t")))), lambda s: s["t"])


def concat_batches(records: DataFrame, group: list[str] = GROUP) -> DataFrame:
    """Each group's images as ``pieces`` in seq order and one delimited ``payload``."""
    g = records.groupBy(*group).agg(_ordered_texts(jsonv.to_text("image")).alias("pieces"))
    return g.withColumn("payload", F.array_join("pieces", DELIMITER))


def json_array_batches(records: DataFrame, group: list[str] = GROUP) -> DataFrame:
    """Each group's images as one JSON array body, in seq order."""
    g = records.groupBy(*group).agg(F.count(F.lit(1)).alias("n_rows"),
                                    _ordered_texts(jsonv.to_text("image")).alias("_rows"))
    return g.withColumn("body", F.concat(F.lit("["), F.array_join("_rows", ","), F.lit("]"))).drop("_rows")


def split_pieces(log: DataFrame, window_seconds: int = 1, hot_rows: int | None = None,
                 input_rows: int | None = None) -> DataFrame:
    """Pieces of per-window delimited payloads of raw record texts.

    The payload of a window is its records' texts in seq order joined by
    the delimiter; splitting it equals splitting each text and numbering
    the pieces through the window, which is what this computes without
    materialising the payload.  Numbering is skew-safe: a second holding a
    large share of the log is numbered in seq ranges.
    """
    from tidemark.operators import sequence
    w = log.withColumn("window_start", temporal.truncate_utc("ts", window_seconds))
    w = w.select("window_start", "seq", F.posexplode(F.split(F.coalesce("value", F.lit("")), DELIMITER, -1))
                 .alias("i", "piece"))
    w = sequence.position_within(w, ["window_start"], "seq", tie="i", out="piece_no",
                                 hot_rows=hot_rows or sequence.HOT_ROWS, input_rows=input_rows)
    whole = jsonv.sealed(F.when(F.col("piece").rlike(r"^\s*\{"), F.col("piece")))
    w = w.select("window_start", "piece_no", "piece", whole.alias("_whole"))
    return w.select("window_start", "piece_no", "piece", jsonv.is_object(jsonv.unsealed("_whole", "piece")).alias("valid"))


def load_requests(keyed: DataFrame, pipeline: str = "tidemark", window_seconds: int = 1) -> DataFrame:
    """One bulk-load request per (window, db, table, tag).

    Per window only the last change per key counts.  Upserts are sent as
    APPEND and deletes as DELETE.  The label is derived from the pipeline
    name and the request's identity, so a retried batch reuses its labels
    and the target can refuse a second load under the same label.
    """
    k = keyed.where(F.col("key_json").isNotNull()).withColumn(
        "window_start", temporal.truncate_utc("ts", window_seconds))
    last = replica.latest_per_key(k, ["window_start", "db", "table_name", "key_json"], carry=["op", "image"])
    last = last.withColumn("merge_type", F.when(F.col("op") == "d", F.lit("DELETE")).otherwise(F.lit("APPEND")))
    group = ["window_start", "db", "table_name", "merge_type"]
    g = last.groupBy(*group).agg(F.count(F.lit(1)).alias("row_count"),
                                 _ordered_texts(jsonv.to_text("image")).alias("_rows"))
    ident = F.concat_ws("|", F.lit(pipeline), F.unix_micros("window_start").cast("string"),
                        F.col("db"), F.col("table_name"), F.col("merge_type"))
    return g.select(*group, "row_count",
                    F.concat(F.lit("["), F.array_join("_rows", ","), F.lit("]")).alias("body"),
                    F.format_string("/api/%s/%s/_stream_load", F.col("db"), F.col("table_name")).alias("path"),
                    F.concat(F.lit(pipeline + "-"), F.sha2(ident, 256)).alias("label"))


def sync_notices(requests: DataFrame, topic: str = "sync_table") -> DataFrame:
    """``{db, table}`` notices, one per loaded window and table."""
    n = requests.select("window_start", "db", "table_name").distinct()
    return n.select("window_start", "db", "table_name", F.lit(topic).alias("topic"),
                    F.to_json(F.struct(F.col("db").alias("db"), F.col("table_name").alias("table"))).alias("value"))
