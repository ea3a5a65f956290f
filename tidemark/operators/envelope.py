"""Change-record envelopes: parse, route and tag.

A landed record is one JSON text per log position.  Row records carry
``op``, ``before``, ``after`` and ``source.db``/``source.table``; schema
records carry a ``historyRecord`` text.  Routing always uses parsed fields,
never substrings of the raw text, so a row whose values mention
``historyRecord`` or ``CHANGE COLUMN`` stays a row change.

``parse_records`` parses each record once into a Variant and derives every
field later steps need; it is a narrow (per-row) step with no shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.functions import jsonv

ROW_OPS = ("c", "r", "u", "d")

# Reasons a record is set aside, in the order they are tested.
REJECT_REASONS = ("not_json", "bad_history", "unknown_op", "no_source", "no_image")

# Load tags per operation: updates merge, inserts and snapshot reads append,
# deletes delete.
MERGE_TYPES = {"u": "MERGE", "c": "APPEND", "r": "APPEND", "d": "DELETE"}


def merge_type(op: Column | str, delete_tag: str = "DELETE") -> Column:
    o = F.col(op) if isinstance(op, str) else op
    return (F.when(o == "u", F.lit(MERGE_TYPES["u"]))
            .when(o.isin("c", "r"), F.lit(MERGE_TYPES["c"]))
            .when(o == "d", F.lit(delete_tag)))


def with_record(log: DataFrame) -> DataFrame:
    """Add ``rec``, the JSON object (as a Variant) that makes up the whole of ``value``, or NULL."""
    whole = jsonv.sealed(F.when(F.col("value").rlike(r"^\s*\{"), F.col("value")))
    return log.select("*", whole.alias("_whole")).select(*log.columns, jsonv.unsealed("_whole", "value").alias("rec"))


def parse_records(log: DataFrame) -> DataFrame:
    """Add parsed envelope fields to ``seq, ts, value`` records.

    Added columns: ``rec`` (Variant or NULL), ``is_obj``, ``has_history``,
    ``history_text`` (text historyRecord or NULL), ``op`` (text or NULL),
    ``op_is_text``, ``db``, ``table_name``, ``before``, ``after``, ``image``
    (after, before for d),
    ``image_is_obj`` (the image is a JSON object), ``kind``
    (row / schema / rejected) and ``reason`` (NULL unless rejected).
    """
    df = with_record(log)
    hist = jsonv.get("rec", "$.historyRecord")
    op_is_text = jsonv.is_text(jsonv.get("rec", "$.op"))
    op = F.when(op_is_text, jsonv.get("rec", "$.op", "string"))
    before, after = jsonv.get("rec", "$.before"), jsonv.get("rec", "$.after")
    image = F.when(op == "d", before).when(op.isin("c", "r", "u"), after)
    df = df.select(
        *log.columns, "rec",
        jsonv.is_object("rec").alias("is_obj"),
        hist.isNotNull().alias("has_history"),
        F.when(jsonv.is_text(hist), jsonv.get("rec", "$.historyRecord", "string")).alias("history_text"),
        op_is_text.alias("op_is_text"),
        op.alias("op"),
        jsonv.get("rec", "$.source.db", "string").alias("db"),
        jsonv.get("rec", "$.source.table", "string").alias("table_name"),
        before.alias("before"),
        after.alias("after"),
        image.alias("image"))
    df = df.withColumn("image_is_obj", jsonv.is_object("image"))
    reason = (F.when(~F.col("is_obj"), F.lit("not_json"))
              .when(F.col("has_history") & F.col("history_text").isNull(), F.lit("bad_history"))
              .when(F.col("has_history"), F.lit(None).cast("string"))
              .when(F.col("op").isNull() | ~F.col("op").isin(*ROW_OPS), F.lit("unknown_op"))
              .when(F.coalesce(F.col("db"), F.lit("")) == "", F.lit("no_source"))
              .when(F.coalesce(F.col("table_name"), F.lit("")) == "", F.lit("no_source"))
              .when(~F.col("image_is_obj"), F.lit("no_image")))
    kind = (F.when(reason.isNotNull(), F.lit("rejected"))
            .when(F.col("has_history"), F.lit("schema"))
            .otherwise(F.lit("row")))
    return parse_once(df.select("*", reason.alias("reason"), kind.alias("kind")))


def parse_once(df: DataFrame) -> DataFrame:
    """Evaluate ``df``'s projection once per row, below any later filter.

    The optimizer pushes filters below projections by substituting column
    definitions, which would re-run the JSON parse inside every predicate
    that mentions a parsed field.  Filters cannot move below a generator
    onto its generated columns, so a one-element ``inline`` fences the
    parsed row: the parse runs once and filters apply to its result.
    """
    return df.select(F.inline(F.array(F.struct(*[F.col(c) for c in df.columns]))))


def row_changes(parsed: DataFrame) -> DataFrame:
    """Valid row records only."""
    return parsed.where(F.col("kind") == "row")


def schema_records(parsed: DataFrame) -> DataFrame:
    """Schema records: JSON objects with a text ``historyRecord``."""
    return parsed.where(F.col("kind") == "schema")


def rejected(parsed: DataFrame) -> DataFrame:
    return parsed.where(F.col("kind") == "rejected").select("seq", "ts", "reason", "value")


def image_json(image: Column | str = "image") -> Column:
    return jsonv.to_text(F.col(image) if isinstance(image, str) else image)


def retract_pairs(rows: DataFrame) -> DataFrame:
    """(is_upsert, row_json): c/r/u upsert their after image, d retracts its before image.

    An update yields one pair only, with no retraction of its old image.
    """
    return rows.select("seq", (F.col("op") != "d").alias("is_upsert"), image_json().alias("row_json"))
