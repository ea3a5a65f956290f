"""Replica jobs: live rows per key, history and consistency checks."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions import jsonv, temporal
from tidemark.operators import capture, lineage, replica, sequence
from tidemark.plans.common import history_rows, keyed_rows, log_stats, table_changes
from tidemark.session import materialize
from tidemark.sources import tables
from tidemark.sources.tables import once_per


#: A range of log positions is cut into at most so many slices to find the one that holds a given record.
SLICES = 10_000


def log_position(spark: SparkSession, source_dir: str, fraction: float, slices: int = SLICES) -> int | None:
    """The seq at ``fraction`` of the landed log (0.5 is the median); None if the log is empty.

    Records are counted per slice of the log's range, then the slice that holds the wanted record is cut again
    until one seq is left.  So the answer is exact, and no task holds more than a count per slice.
    """
    lo, hi, n = log_stats(spark, source_dir)
    if not n:
        return None
    seqs = tables.read_table(spark, source_dir, "change_log", ["seq"])
    rank = max(1, math.ceil(fraction * n))
    while lo < hi:
        width = (hi - lo) // slices + 1
        counts = (seqs.where(F.col("seq").between(lo, hi)).groupBy(F.expr(f"(seq - {lo}) div {width}"))
                  .agg(F.min("seq").alias("lo"), F.max("seq").alias("hi"), F.count(F.lit(1)).alias("n")))
        for lo, hi, n in sorted(counts.select("lo", "hi", "n").collect()):
            if rank <= n:
                break
            rank -= n
    return lo


def _captured(spark, source_dir, df, config=None):
    return capture.keep_captured(df, config if config is not None else tables.sync_config(spark, source_dir))


def replica_apply(spark: SparkSession, source_dir: str) -> DataFrame:
    """Latest row per primary key of every keyed source table, deletes removed."""
    # The latest change per key is idempotent under redelivered copies, so
    # the log is not deduplicated first (one shuffle fewer).
    keyed = keyed_rows(spark, source_dir, "op")
    return replica.apply_changes(keyed)


def replicate_rows(spark: SparkSession, source_dir: str, upto_seq=None, config: DataFrame | None = None) -> DataFrame:
    """Replica of captured keyed tables, renames followed, up to ``upto_seq``."""
    changes = table_changes(spark, source_dir, upto_seq=upto_seq)
    keyed = _captured(spark, source_dir, keyed_rows(spark, source_dir, "op", upto_seq=upto_seq,
                                                    changes=changes), config)
    return replica.apply_changes(keyed, changes, history_rows(changes))


def replica_as_of(spark: SparkSession, source_dir: str, as_of_seq: int | None = None) -> DataFrame:
    """The replica as it stood at ``as_of_seq`` (default: the log's median position)."""
    if as_of_seq is None:
        as_of_seq = log_position(spark, source_dir, 0.5)
    return replicate_rows(spark, source_dir, upto_seq=as_of_seq)


def replica_row_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Live rows per replicated table after the whole log."""
    return replicate_rows(spark, source_dir).groupBy("db", "table_name").agg(F.count(F.lit(1)).alias("live_rows"))


def snapshot_scan(spark: SparkSession, source_dir: str) -> DataFrame:
    """Snapshot reads (op r) of captured tables, each seq once."""
    rows = keyed_rows(spark, source_dir, "op").where(F.col("op") == "r")
    rows = _captured(spark, source_dir, rows)
    return once_per(rows.select("seq", "db", "table_name", "key_json", jsonv.to_text("image").alias("row_json")), "seq")


def changelog_initial(spark: SparkSession, source_dir: str) -> DataFrame:
    """Captured tables as snapshot rows followed by every later change."""
    rows = _captured(spark, source_dir, keyed_rows(spark, source_dir, "op"))
    return once_per(rows.select("seq", "db", "table_name", "op", (F.col("op") == "r").alias("is_snapshot"), "key_json"), "seq")


def changelog_latest(spark: SparkSession, source_dir: str, start_seq: int | None = None) -> DataFrame:
    """Changes after ``start_seq`` (default: median position), no snapshot rows."""
    if start_seq is None:
        start_seq = log_position(spark, source_dir, 0.5)
    rows = keyed_rows(spark, source_dir, "op", after_seq=start_seq).where(F.col("op") != "r")
    rows = _captured(spark, source_dir, rows)
    return once_per(rows.select("seq", "db", "table_name", "op", "key_json"), "seq")


def hot_keys_topk(spark: SparkSession, source_dir: str, k: int = 20) -> DataFrame:
    """The ``k`` source rows with the most changes."""
    rows = keyed_rows(spark, source_dir).where(F.col("key_json").isNotNull())
    counts = (once_per(rows.select("seq", "db", "table_name", "key_json"), "seq")
              .groupBy("db", "table_name", "key_json").agg(F.count(F.lit(1)).alias("n_changes")))
    top = counts.orderBy(F.col("n_changes").desc(), "db", "table_name", "key_json").limit(k)
    from pyspark.sql import Window
    w = Window.orderBy(F.col("n_changes").desc(), "db", "table_name", "key_json")
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "db", "table_name", "key_json", "n_changes")


def distinct_keys_changed_approx(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate distinct changed rows per table and UTC day (HyperLogLog++, 1% rsd)."""
    # A redelivered copy adds no new key to its day, so copies may stay.
    rows = keyed_rows(spark, source_dir, "ts").where(F.col("key_json").isNotNull())
    return (rows.groupBy(temporal.utc_date("ts").alias("day"), "db", "table_name")
            .agg(F.approx_count_distinct("key_json", 0.01).cast("double").alias("est_keys")))


def before_image_gaps(spark: SparkSession, source_dir: str, hot_rows: int = sequence.HOT_ROWS) -> DataFrame:
    """Updates and deletes whose before image is not the key's previous after image."""
    rows = keyed_rows(spark, source_dir, "op", "before", "after").where(F.col("key_json").isNotNull())
    # Images are only compared, so their digests travel.
    before, after = (F.unhex(F.sha2(jsonv.to_text(c), 256)).alias(f"{c}_digest") for c in ("before", "after"))
    rows = materialize(once_per(rows.select("seq", "db", "table_name", "key_json", "op", before, after), "seq"))
    n = sequence.neighbour(rows, ["db", "table_name", "key_json"], ["op", "after_digest"], hot_rows=hot_rows,
                           input_rows=log_stats(spark, source_dir)[2])
    gap = (F.when(F.col("prev_seq").isNull(), F.lit("no_previous"))
           .when(F.col("prev_op") == "d", F.lit("after_delete"))
           .when(~F.col("before_digest").eqNullSafe(F.col("prev_after_digest")), F.lit("mismatch")))
    return (n.where(F.col("op").isin("u", "d")).withColumn("gap", gap).where(F.col("gap").isNotNull())
            .select("seq", "db", "table_name", "key_json", "gap"))


def replay_consistency_check(spark: SparkSession, source_dir: str, hot_rows: int = sequence.HOT_ROWS) -> DataFrame:
    """Changes that contradict the key's replayed state (insert on live, change on missing)."""
    rows = _captured(spark, source_dir, keyed_rows(spark, source_dir, "op").where(F.col("key_json").isNotNull()))
    rows = materialize(once_per(rows.select("seq", "db", "table_name", "key_json", "op"), "seq"))
    n = sequence.neighbour(rows, ["db", "table_name", "key_json"], ["op"], hot_rows=hot_rows,
                           input_rows=log_stats(spark, source_dir)[2])
    live = F.col("prev_op").isNotNull() & (F.col("prev_op") != "d")
    issue = (F.when(F.col("op").isin("r", "c") & live, F.lit("insert_on_live"))
             .when(F.col("op").isin("u", "d") & ~live, F.lit("change_on_missing")))
    return (n.withColumn("issue", issue).where(F.col("issue").isNotNull())
            .select("seq", "db", "table_name", "key_json", "op", "issue"))


def scd2_history(spark: SparkSession, source_dir: str, hot_rows: int = sequence.HOT_ROWS) -> DataFrame:
    """Versioned history: one row per version of each key with its validity interval."""
    rows = _captured(spark, source_dir, keyed_rows(spark, source_dir, "op", "ts").where(F.col("key_json").isNotNull()))
    rows = materialize(once_per(rows.select("seq", "ts", "db", "table_name", "key_json", "op",
                                            jsonv.to_text("image").alias("row_json")), "seq"))
    n = sequence.neighbour(rows, ["db", "table_name", "key_json"], ["op"], direction="next",
                           hot_rows=hot_rows, input_rows=log_stats(spark, source_dir)[2])
    n = n.where(F.col("op") != "d")
    return n.select("db", "table_name", "key_json", "row_json",
                    F.col("seq").alias("valid_from_seq"), F.col("ts").alias("valid_from_ts"),
                    F.col("next_seq").alias("valid_to_seq"),
                    F.coalesce(F.col("next_op") == "d", F.lit(False)).alias("deleted_after"))


# Typed columns of the account and orders replicas: (field, Spark type).
ACCOUNT_FIELDS = [("id", "bigint"), ("nickname", "string"), ("id_card", "string"), ("balance", "decimal(12,2)"),
                  ("status", "string"), ("level", "tinyint"), ("points", "bigint")]
ORDER_FIELDS = [("order_id", "bigint"), ("account_id", "bigint"), ("amount", "decimal(14,2)"),
                ("fx_rate", "decimal(30,9)"), ("state", "string"), ("qty", "smallint"), ("remark", "string")]


def _typed_replica(spark, source_dir, table, fields, extra):
    live = replicate_rows(spark, source_dir).where(F.col("table_name") == table)
    img = jsonv.parse("row_json")
    live = live.withColumn("_img", img)
    cols = [jsonv.get("_img", f"$.{n}", t).alias(n) for n, t in fields]
    return live.select("db", *cols, *extra("_img"), "seq")


def typed_replica_account(spark: SparkSession, source_dir: str) -> DataFrame:
    """Captured account tables as one typed table of current rows."""
    def extra(v):
        return [F.date_from_unix_date(jsonv.get(v, "$.created_on", "int")).alias("created_on"),
                temporal.millis_wall_clock(jsonv.get(v, "$.updated_at", "bigint")).alias("updated_at")]
    return _typed_replica(spark, source_dir, "account", ACCOUNT_FIELDS, extra)


def typed_replica_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """Captured orders tables as one typed table of current rows, decimals exact."""
    def extra(v):
        return [F.try_to_timestamp(jsonv.get(v, "$.paid_at", "string")).alias("paid_at"),
                temporal.millis_wall_clock(jsonv.get(v, "$.created_at", "bigint")).alias("created_at")]
    return _typed_replica(spark, source_dir, "orders", ORDER_FIELDS, extra)


def net_changes_between(spark: SparkSession, source_dir: str, from_seq: int | None = None,
                        to_seq: int | None = None) -> DataFrame:
    """Net change of each captured row between two log positions.

    ``inserted`` (missing at ``from_seq``, live at ``to_seq``), ``deleted``,
    ``updated`` (live at both) or ``transient`` (missing at both), with
    the image live at ``to_seq``.  Defaults: the log's quartile positions.
    """
    if from_seq is None:
        from_seq = log_position(spark, source_dir, 0.25)
    if to_seq is None:
        to_seq = log_position(spark, source_dir, 0.75)
    changes = table_changes(spark, source_dir, upto_seq=to_seq)
    bound, stretches = history_rows(changes), lineage.name_stretches(changes)
    keyed = _captured(spark, source_dir, keyed_rows(spark, source_dir, "op", upto_seq=to_seq,
                                                    changes=changes)).where(F.col("key_json").isNotNull())
    keyed = replica.with_final_names(keyed, stretches, bound).withColumn("in_range", F.col("seq") > F.lit(from_seq))
    # The last change before and within the range, of each key and name; all of the below derives from it.
    key = replica.REPLICA_KEY
    last = replica.latest_per_key(keyed, [*key, "stretch", "in_range"], carry=["op", "image"])
    last = materialize(last.withColumn("row_json", jsonv.to_text("image")).drop("image"))
    live_from = replica.follow_renames(last.where("not in_range"), stretches, bound).select(*key, F.lit(True).alias("live_from"))
    newest = replica.latest_per_key(last, [*key, "stretch"], carry=["op", "row_json"])
    live_to = replica.follow_renames(newest, stretches, bound).select(*key, "row_json")
    touched = last.where("in_range").groupBy(*key).agg(F.max("seq").alias("last_seq"))
    before, after = F.col("live_from").isNotNull(), F.col("row_json").isNotNull()
    change = (F.when(~before & after, "inserted").when(before & ~after, "deleted")
              .when(before & after, "updated").otherwise("transient"))
    return (touched.join(live_from, key, "left").join(live_to, key, "left")
            .select(*key, change.alias("change"), "row_json", "last_seq"))


NEW_DATABASES = ("mbr_8", "mbr_10")


def new_table_backfill(spark: SparkSession, source_dir: str, added: tuple[str, ...] = NEW_DATABASES) -> DataFrame:
    """Replica rows of databases newly joining the capture list.

    Databases already captured keep their state and give no rows here;
    the newly captured ones are snapshotted and followed from the start.
    """
    config = tables.sync_config(spark, source_dir)
    known = capture.captured_databases(config).select(F.col("db").alias("member_id"))
    joining = spark.createDataFrame([(a, "*") for a in added], config.select("member_id", "sync_table").schema)
    return replicate_rows(spark, source_dir, config=joining.join(known, "member_id", "left_anti"))


def replica_freshness(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per replicated table: its last applied change and how far it trails the newest one.

    ``db, table_name`` (current name), ``last_seq`` and ``last_ts`` of the
    newest change applied to the table, and ``lag_s``, the seconds between
    that change and the newest change applied to any replicated table.  A
    table whose source went quiet or whose capture stalled shows a growing
    lag.  The head comes from the per-table summary, not a second pass.
    """
    from pyspark.sql import Window
    changes = table_changes(spark, source_dir)
    keyed = _captured(spark, source_dir, keyed_rows(spark, source_dir, "ts", changes=changes))
    keyed = replica.with_final_names(keyed.where(F.col("key_json").isNotNull()),
                                     lineage.name_stretches(changes), row_bound=history_rows(changes))
    per = keyed.groupBy("db", "table_name").agg(F.max("seq").alias("last_seq"), F.max_by("ts", "seq").alias("last_ts"),
                                                F.max("ts").alias("_newest"))
    head = F.max("_newest").over(Window.partitionBy())
    return per.select("db", "table_name", "last_seq", "last_ts",
                      ((F.unix_micros(head) - F.unix_micros("last_ts")) / F.lit(1e6)).alias("lag_s"))
