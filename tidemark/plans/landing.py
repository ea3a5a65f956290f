"""Jobs over change records as successive micro-batches received them.

Schema records travel another way than rows, so a table's description can land after its first rows, and older changes
can land after newer ones.  These jobs tell, over all batches at once, what a job that takes them one by
one has to wait for and what it loads.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.functions import jsonv, temporal
from tidemark.operators import capture, envelope, history, replica
from tidemark.operators.joins import bounded_broadcast
from tidemark.session import materialize
from tidemark.sources import tables

#: The batch of what was known before the first one.
BASELINE = -(1 << 62)


def descriptions(spark: SparkSession, source_dir: str) -> DataFrame:
    """``db, table_name, batch_id, seq, change_index, primary_key`` of each table description and the batch it came in."""
    landed = tables.landed_batches(spark, source_dir).unionByName(
        tables.schema_baseline(spark, source_dir).withColumn("batch_id", F.lit(BASELINE)))
    records = envelope.schema_records(envelope.parse_records(landed.where(F.col("value").contains("historyRecord"))))
    first = materialize(replica.latest_per_key(records.withColumn("_first", -F.col("batch_id")), ["batch_id", "seq"], order="_first",
                                               carry=["ts", "value", "history_text"]).drop("_first"))
    arrived = first.groupBy("seq").agg(F.min("batch_id").alias("batch_id"))
    changes = history.table_changes(first.dropDuplicates(["seq"])).where("parsed and described")
    return materialize(changes.join(arrived, "seq").select("db", "table_name", "batch_id", "seq", "change_index", "primary_key"))


def landed_rows(spark: SparkSession, source_dir: str, *cols: str, table: str | None = None) -> DataFrame:
    """Valid row changes of captured databases: ``seq, batch_id`` (the first that brought it), ``db, table_name, *cols``.

    With ``table``, only those of tables of that name.
    """
    rows = envelope.row_changes(envelope.parse_records(tables.landed_batches(spark, source_dir)))
    if table is not None:
        rows = rows.where(F.col("table_name") == table)
    rows = capture.keep_captured(rows, tables.sync_config(spark, source_dir))
    carried = ["db", "table_name", *cols]
    return (rows.groupBy("seq").agg(F.min("batch_id").alias("batch_id"), F.any_value(F.struct(*carried)).alias("row"))
            .select("seq", "batch_id", *[F.col(f"row.{c}") for c in carried]))


def pending_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per batch and table, the row changes that came before any description of their table."""
    known = descriptions(spark, source_dir).groupBy("db", "table_name").agg(F.min("batch_id").alias("described"))
    rows = landed_rows(spark, source_dir).join(bounded_broadcast(known), ["db", "table_name"], "left")
    return (rows.where("described is null or described > batch_id")
            .groupBy("batch_id", "db", "table_name").agg(F.count("*").alias("pending_rows")))


def key_history(found: DataFrame) -> DataFrame:
    """``db, table_name, keys``: the primary keys a table was known by, as an array of ``since, until, primary_key``.

    In each batch the description with the largest seq so far holds, whenever it came; times without a key are left out.
    """
    so_far = Window.partitionBy("db", "table_name").orderBy("batch_id").rangeBetween(Window.unboundedPreceding, 0)
    held = found.withColumn("held", F.max(F.struct("seq", "change_index", "primary_key")).over(so_far))
    each = held.dropDuplicates(["db", "table_name", "batch_id"])
    until = F.lead("batch_id").over(Window.partitionBy("db", "table_name").orderBy("batch_id"))
    spans = each.select("db", "table_name", F.struct(F.col("batch_id").alias("since"), until.alias("until"), "held.primary_key").alias("span"))
    return spans.where("size(span.primary_key) > 0").groupBy("db", "table_name").agg(F.array_sort(F.collect_list("span")).alias("keys"))


def incremental_bulk_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """What each batch loads: per row its newest change, unless a newer one was loaded before.

    Rows wait while their table's key is unknown and join the first batch that knows it.
    """
    known = bounded_broadcast(key_history(descriptions(spark, source_dir)))
    rows = landed_rows(spark, source_dir, "op", "image").join(known, ["db", "table_name"])
    rows = rows.withColumn("key", F.get(F.filter("keys", lambda k: k["until"].isNull() | (k["until"] > F.col("batch_id"))), F.lit(0)))
    rows = (rows.where("key is not null").withColumn("batch_id", F.greatest("batch_id", "key.since"))
            .withColumn("image_map", jsonv.as_object("image"))
            .withColumn("key_json", jsonv.key_json("image_map", F.col("key.primary_key"))))
    newest = replica.latest_per_key(rows, ["batch_id", *replica.REPLICA_KEY], carry=["op", "image"])
    # A row has one change per batch here, however often it changed.
    before = Window.partitionBy(*replica.REPLICA_KEY).orderBy("batch_id").rowsBetween(Window.unboundedPreceding, -1)
    loads = newest.withColumn("loaded", F.max("seq").over(before)).where("loaded is null or seq > loaded")
    return loads.select("batch_id", *replica.REPLICA_KEY, "seq", F.when(F.col("op") == "d", "DELETE").otherwise("APPEND").alias("merge_type"),
                        jsonv.to_text("image").alias("row_json"))


def _blocks(start: Column, end: Column, levels: int) -> Column:
    """The fewest aligned blocks of 2**level batches that make up ``start`` to ``end`` (exclusive): ``level, block`` each."""
    found = []
    for level in range(levels + 1):
        first, last = F.ceil(start / (1 << level)), F.floor(end / (1 << level))
        for block, odd in ((first, first), (last - 1, last)):
            found.append(F.when((first < last) & (odd % 2 == 1), F.struct(F.lit(level).alias("level"), block.alias("block"))))
    return F.array_compact(F.array(*found))


def account_totals_refresh(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per batch, the new order totals of the accounts whose totals it changed.

    An order's newest change gives it a stay with one account, from one batch until another.  Stays are added up per
    account and pair of batches first, so an account costs no task more than the number of batches.  Counts and
    amounts are running sums of what begins and ends; the latest order time, which can fall back when an order goes, is
    the greatest of the blocks of batches around a batch.  A change counts in the first batch that brought it, so a batch
    that is sent again changes nothing.
    """
    rows = landed_rows(spark, source_dir, "op", "image", table="orders")
    order = ["db", "order_id"]
    rows = rows.select("seq", "batch_id", "db", "op", *[jsonv.get("image", f"$.{name}", kind).alias(name) for name, kind in (
        ("order_id", "bigint"), ("account_id", "bigint"), ("amount", "decimal(18,2)"), ("created_at", "bigint"))])
    newest = replica.latest_per_key(rows, ["batch_id", *order], carry=["op", "account_id", "amount", "created_at"])
    by_batch = Window.partitionBy(*order).orderBy("batch_id")
    held = newest.withColumn("known", F.max("seq").over(by_batch.rowsBetween(Window.unboundedPreceding, -1)))
    held = held.where("known is null or seq > known").withColumn("until", F.lead("batch_id").over(by_batch)).where("op != 'd'")
    # One column for the account: a missing id then joins like any other.
    account = F.struct("db", "account_id").alias("account")
    stays = materialize(held.groupBy(account, F.col("batch_id").alias("since"), "until").agg(
        F.count("*").alias("n"), F.coalesce(F.sum("amount"), F.lit(0)).cast("decimal(38,2)").alias("amount"), F.max("created_at").alias("latest")))

    begun = stays.select("account", F.col("since").alias("batch_id"), "n", "amount")
    ended = stays.where("until is not null").select("account", F.col("until").alias("batch_id"), -F.col("n"), -F.col("amount"))
    so_far = Window.partitionBy("account").orderBy("batch_id")
    touched = begun.union(ended).groupBy("account", "batch_id").agg(F.sum("n").alias("n"), F.sum("amount").alias("amount"))
    touched = touched.select("account", "batch_id", F.sum("n").over(so_far).alias("n_orders"), F.sum("amount").over(so_far).cast("decimal(38,2)").alias("amount"))

    first, last = stays.agg(F.min("since"), F.max(F.greatest("since", "until"))).first()
    levels = ((last or 0) - (first or 0) + 1).bit_length()
    start, end = F.col("since") - F.lit(first or 0), F.coalesce(F.col("until") - F.lit(first or 0), F.lit(1 << levels))
    latest = (stays.where("latest is not null").select("account", "latest", F.inline(_blocks(start, end, levels)))
              .groupBy("account", "level", "block").agg(F.max("latest").alias("latest")))
    at = F.col("batch_id") - F.lit(first or 0)
    around = F.array(*[F.struct(F.lit(k).alias("level"), F.floor(at / (1 << k)).alias("block")) for k in range(levels + 1)])
    times = (touched.select("account", "batch_id", F.inline(around)).join(latest, ["account", "level", "block"])
             .groupBy("account", "batch_id").agg(F.max("latest").alias("latest")))

    totals = touched.join(times, ["account", "batch_id"], "left").select(
        "batch_id", "account", F.struct("n_orders", "amount", temporal.millis_wall_clock("latest").alias("last_order_at")).alias("totals"))
    before = F.lag("totals").over(so_far)
    none = F.struct(F.lit(0).cast("long").alias("n_orders"), F.lit(0).cast("decimal(38,2)").alias("amount"), F.lit(None).cast("timestamp_ntz").alias("last_order_at"))
    changed = totals.withColumn("before", F.coalesce(before, none)).where(~F.col("totals").eqNullSafe(F.col("before")))
    return changed.select("batch_id", "account.*", "totals.*")
