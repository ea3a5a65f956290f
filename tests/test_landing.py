"""Waiting rows and loads per micro-batch, against a plain run through the batches one by one."""

import json
from collections import Counter, defaultdict

import duckdb
import pytest

from tests.replay import captured, classify, records
from tidemark.plans import landing


def run_batches(folder):
    """(pending, loads): rows that came before their table's description, and what each batch loads."""
    landed = duckdb.sql(f"SELECT DISTINCT batch_id, seq, value FROM read_parquet('{folder}/landed_batches.parquet') ORDER BY 1, 2").fetchall()
    batches = defaultdict(list)
    for batch, seq, value in landed:
        if known := classify(value):
            batches[batch].append((seq, *known))
    only_baseline = [r for r in records(folder) if r[0] in {s for s, in duckdb.sql(f"SELECT seq FROM read_parquet('{folder}/schema_baseline.parquet')").fetchall()}]
    keys, seen, waiting, loaded = {}, set(), defaultdict(list), {}
    pending, loads, members = Counter(), {}, captured(folder)

    def describe(seq, payload):
        for i, entry in enumerate(payload.get("tableChanges") or []):
            if isinstance(entry.get("table"), dict):
                table = tuple(entry["id"].strip('"').split('"."'))
                keys[table] = max(keys.get(table, (-1,)), (seq, i, entry["table"].get("primaryKeyColumnNames") or []))

    for seq, _, kind, payload in only_baseline:
        if kind == "schema":
            describe(seq, payload)
    for batch in sorted(batches):
        for seq, kind, payload in batches[batch]:
            if kind == "schema":
                describe(seq, payload)
        for seq, kind, payload in batches[batch]:
            if kind == "row" and seq not in seen and payload["source"]["db"] in members:
                seen.add(seq)
                table = payload["source"]["db"], payload["source"]["table"]
                pending[batch, *table] += table not in keys
                waiting[table].append((seq, payload))
        for table in [t for t in waiting if keys.get(t, (0, 0, []))[2]]:
            newest = {}
            for seq, r in sorted(waiting.pop(table), key=lambda w: w[0]):
                image = r["before"] if r["op"] == "d" else r["after"]
                newest[(*table, tuple(image.get(c) for c in keys[table][2]))] = seq, "DELETE" if r["op"] == "d" else "APPEND", image
            for key, load in newest.items():
                if load[0] > loaded.get(key, -1):
                    loaded[key] = load[0]
                    loads[batch, *key] = load
    return +pending, loads


@pytest.mark.parametrize("size", ["sf0.001", "odd"])
def test_batches_wait_and_load_as_one_by_one(spark, data_dir, size):
    folder = f"{data_dir}/{size}"
    pending, loads = run_batches(folder)
    assert {(r.batch_id, r.db, r.table_name): r.pending_rows for r in landing.pending_rows(spark, folder).collect()} == dict(pending)
    from decimal import Decimal
    got = {(r.batch_id, r.db, r.table_name, tuple(json.loads(r.key_json))): (r.seq, r.merge_type, json.loads(r.row_json, parse_float=Decimal))
           for r in landing.incremental_bulk_load(spark, folder).collect()}
    assert got == loads and len(loads) > 20
