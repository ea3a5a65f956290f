"""Upkeep of a replication: shrink its log, and find values that the target would refuse."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions import jsonv
from tidemark.operators import capture, envelope, lineage, replica
from tidemark.operators.joins import bounded_broadcast
from tidemark.plans.common import history_rows, keyed_rows, parsed_log, table_changes
from tidemark.plans.replica import replicate_rows
from tidemark.plans.schema import schema_apply_report
from tidemark.session import materialize
from tidemark.sources import tables
from tidemark.sources.tables import once_per

#: Bits of the target's whole-number types.
WHOLE_BITS = {"TINYINT": 8, "SMALLINT": 16, "INT": 32, "BIGINT": 64}


def compact_change_log(spark: SparkSession, source_dir: str) -> DataFrame:
    """The records of the log that replication still needs, each once.

    These are schema records, the changes that live rows come from, and the last deletes of rows that are gone: without
    them a late copy of an older change would bring the row back.
    """
    changes = table_changes(spark, source_dir)
    bound = history_rows(changes)
    keyed = capture.keep_captured(keyed_rows(spark, source_dir, "op", changes=changes), tables.sync_config(spark, source_dir))
    stretches = lineage.name_stretches(changes)
    named = replica.with_final_names(keyed.where("key_json is not null").drop("image"), stretches, bound)
    last = replica.latest_per_key(named, [*replica.REPLICA_KEY, "stretch"], carry=["op"])
    last = materialize(last.withColumn("row_json", F.lit(None).cast("string")))
    described = envelope.schema_records(parsed_log(spark, source_dir)).select("seq")
    needed = described.union(replica.follow_renames(last, stretches, bound).select("seq")).union(
        replica.follow_renames(last, stretches, bound, deleted=True).select("seq"))
    return once_per(tables.change_log(spark, source_dir).join(needed, "seq", "left_semi"), "seq")


def write_compacted(spark: SparkSession, source_dir: str, target_dir: str) -> None:
    """Write the compacted log, with the capture list and schema baseline, as a folder that replication can start from.

    ``target_dir`` must hold none of these tables yet: the old log stays until its owner deletes it.
    """
    for name, df in (("change_log", compact_change_log(spark, source_dir)), ("sync_config", tables.sync_config(spark, source_dir)),
                     ("schema_baseline", tables.schema_baseline(spark, source_dir))):
        df.write.mode("error").parquet(f"{target_dir.rstrip('/')}/{name}.parquet")


def fits(text: Column, value: Column, target_type: Column) -> Column:
    """Whether a JSON value, given as ``text`` and as a Variant, can be stored in a column of ``target_type``."""
    name = F.regexp_extract(target_type, "^[A-Z]+", 0)
    size, scale = (F.regexp_extract(target_type, p, 1).try_cast("int") for p in (r"\((\d+)", r",(\d+)\)"))
    # A number is its digits and the place of the point among them, after the exponent has moved it.
    whole = F.regexp_extract(text, r"^-?(\d+)", 1)
    digits = F.concat(whole, F.regexp_extract(text, r"^-?\d+\.(\d+)", 1))
    point = F.length(whole) + F.coalesce(F.regexp_extract(text, r"[eE]\+?(-?\d+)$", 1).try_cast("int"), F.lit(0))
    zero = digits.rlike("^0*$")
    before = F.when(zero, 0).otherwise(point - F.length(F.regexp_extract(digits, "^0*", 0)))
    after = F.when(zero, 0).otherwise(F.length(F.regexp_replace(digits, "0+$", "")) - point)
    is_number = text.rlike(r"^-?\d")

    def within(bits: int) -> Column:
        number = text.try_cast("decimal(38,0)")
        return (after <= 0) & F.coalesce(number.between(F.lit(-(1 << bits - 1)).cast("decimal(38,0)"), F.lit((1 << bits - 1) - 1).cast("decimal(38,0)")), F.lit(False))

    found = F.when(name == "DECIMAL", is_number & (before <= size - scale) & (after <= scale))
    for kind, bits in WHOLE_BITS.items():
        found = found.when(name == kind, is_number & within(bits))
    found = found.when(name == "VARCHAR", ~text.startswith('"') | (F.octet_length(jsonv.get(value, "$", "string")) <= size))
    return found.otherwise(True)


def target_type_misfits(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per replicated column, how many live values do not fit the target column's type, and the first change with one."""
    columns = schema_apply_report(spark, source_dir).groupBy("db", "table_name").agg(
        F.collect_list(F.struct("column_name", "target_type")).alias("columns"))
    rows = replicate_rows(spark, source_dir).select("db", "table_name", "seq", jsonv.parse("row_json").alias("row"))
    rows = rows.join(bounded_broadcast(columns), ["db", "table_name"]).withColumn("row", jsonv.as_object("row"))
    values = rows.select("db", "table_name", "seq", F.inline(F.transform("columns", lambda c: F.struct(
        c["column_name"].alias("column_name"), c["target_type"].alias("target_type"), F.try_element_at("row", c["column_name"]).alias("value")))))
    values = values.withColumn("text", jsonv.to_text("value")).where("text is not null and text != 'null'")
    misfit = ~fits(F.col("text"), F.col("value"), F.col("target_type"))
    found = values.select("db", "table_name", "column_name", "target_type", "seq", misfit.alias("misfit")).groupBy(
        "db", "table_name", "column_name", "target_type").agg(
        F.count("*").alias("n_values"), F.count_if("misfit").alias("n_misfits"), F.min(F.when(F.col("misfit"), F.col("seq"))).alias("first_seq"))
    return found.where("n_misfits > 0")
