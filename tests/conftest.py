"""Shared fixtures: one local Spark session and helpers to land small tables."""

from __future__ import annotations

import json
import os
import sys
import tempfile

import pytest
from pyspark.sql import SparkSession

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="tidemark-tests-")
    s = (SparkSession.builder.master("local[4]").appName("tidemark-tests")
         .config("spark.sql.shuffle.partitions", "8")
         .config("spark.driver.memory", "6g")
         .config("spark.ui.enabled", "false")
         .config("spark.sql.session.timeZone", "UTC")
         .config("spark.checkpoint.dir", f"{scratch}/checkpoint")
         .getOrCreate())
    s.sparkContext.setLogLevel("ERROR")
    yield s


@pytest.fixture(scope="session")
def data_dir() -> str:
    """Folder holding sf0.001, sf0.01, sf0.1 and odd."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture()
def scratch():
    return tempfile.mkdtemp(prefix="tidemark-case-")


LOG_SCHEMA = "seq bigint, ts timestamp, value string"


def row_record(op, db, table, before=None, after=None, **extra) -> str:
    rec = {"before": before, "after": after, "source": {"db": db, "table": table}, "op": op}
    rec.update(extra)
    return json.dumps(rec)


def column(name, type_name, length=None, scale=None):
    c = {"name": name, "typeName": type_name}
    if length is not None:
        c["length"] = length
    if scale is not None:
        c["scale"] = scale
    return c


def schema_record(db, ddl, changes) -> str:
    """A schema record whose historyRecord text holds ``changes``."""
    hist = {"databaseName": db, "ddl": ddl, "tableChanges": changes}
    return json.dumps({"source": {"file": "bin.000001", "pos": 1}, "historyRecord": json.dumps(hist)})


def table_change(kind, db, table, pk=None, columns=None):
    ch = {"type": kind, "id": f'"{db}"."{table}"'}
    if pk is not None or columns is not None:
        ch["table"] = {"primaryKeyColumnNames": pk or [], "columns": columns or []}
    return ch


def land(spark, folder, log_rows, baseline_rows=(), config=(("shop_0", "*"),), typed=None):
    """Write small landed tables (``<name>.parquet``) into ``folder``."""
    import datetime as dt
    t0 = dt.datetime(2026, 3, 2)

    def with_ts(rows):
        return [(s, t0 + dt.timedelta(seconds=i), v) if len(r) == 2 else r
                for i, r in enumerate(rows) for s, v in [r[:2]]]
    spark.createDataFrame(with_ts(log_rows), LOG_SCHEMA).write.mode("overwrite").parquet(f"{folder}/change_log.parquet")
    spark.createDataFrame(with_ts(baseline_rows), LOG_SCHEMA).write.mode("overwrite").parquet(
        f"{folder}/schema_baseline.parquet")
    spark.createDataFrame(list(config), "member_id string, sync_table string").write.mode("overwrite").parquet(
        f"{folder}/sync_config.parquet")
    return folder
