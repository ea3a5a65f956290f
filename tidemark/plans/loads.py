"""Load jobs: window batching, load bodies, load requests and sync notices."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators import batching, capture
from tidemark.plans.common import keyed_rows, valid_rows
from tidemark.sources import tables
from tidemark.sources.tables import once_per


def _records(spark, source_dir):
    return batching.load_records(valid_rows(spark, source_dir, "ts", "op", "db", "table_name", "image"))


def keyed_tumbling_window(spark: SparkSession, source_dir: str) -> DataFrame:
    """Record counts and seq range per one-second window, merge type, database and table."""
    return batching.window_summary(_records(spark, source_dir))


def batch_concat(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each window group's images as one delimited payload, in log order."""
    return batching.concat_batches(_records(spark, source_dir))


def batch_json_array(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each window group's images as one JSON array body."""
    return batching.json_array_batches(_records(spark, source_dir))


def batch_split_validate(spark: SparkSession, source_dir: str, hot_rows: int | None = None) -> DataFrame:
    """Pieces of per-second payloads, flagged valid when they are JSON objects."""
    return batching.split_pieces(once_per(tables.change_log(spark, source_dir), "seq"), hot_rows=hot_rows)


def load_requests(spark: SparkSession, source_dir: str, config: DataFrame | None = None) -> DataFrame:
    """Bulk-load requests for captured keyed tables, one per window, table and tag."""
    config = config if config is not None else tables.sync_config(spark, source_dir)
    # Only the last change per key and window counts, which redelivered
    # copies cannot change: no dedup shuffle is needed first.
    keyed = capture.keep_captured(keyed_rows(spark, source_dir, "ts", "op"), config)
    return batching.load_requests(keyed)


def table_sync_notify(spark: SparkSession, source_dir: str) -> DataFrame:
    """``{db, table}`` notices for topic sync_table, one per loaded window and table."""
    return batching.sync_notices(load_requests(spark, source_dir))


# DuckDB statement of the window summary (see ``plans.records.VALID_ROWS_SQL``).
def _window_summary_sql() -> str:
    from tidemark.plans.records import VALID_ROWS_SQL
    return VALID_ROWS_SQL + """
SELECT date_trunc('second', ts) AS window_start,
       CASE op WHEN 'u' THEN 'MERGE' WHEN 'd' THEN 'DELETE' ELSE 'APPEND' END AS merge_type,
       db, table_name, count(*) AS n_records, min(seq) AS first_seq, max(seq) AS last_seq
FROM valid GROUP BY ALL
"""


KEYED_TUMBLING_WINDOW_SQL = _window_summary_sql()


def load_request_sizes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Bulk-load volume per UTC day and table: requests, rows and body bytes.

    Sizes the one-second batching window and flags tables whose loads
    grow toward the target's per-request memory limit.
    """
    from tidemark.functions import temporal
    req = load_requests(spark, source_dir)
    return (req.groupBy(temporal.utc_date("window_start").alias("day"), "db", "table_name")
            .agg(F.count(F.lit(1)).alias("n_requests"), F.sum("row_count").alias("n_rows"),
                 F.sum(F.octet_length("body")).cast("long").alias("body_bytes"),
                 F.max(F.octet_length("body")).cast("long").alias("max_body_bytes")))
