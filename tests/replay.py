"""A sequential, single-process replay of a landed change log, for comparison in tests.

It walks the records in seq order and keeps the state in dictionaries:
the key of every table as of each change, and the live rows of every
table, with renames moving rows.  It is the plain definition the Spark jobs
must agree with.
"""

from __future__ import annotations

import json
import re
from decimal import Decimal

import duckdb

RENAME = re.compile(r"^\s*RENAME\s+TABLE\s", re.I)
PAIR = re.compile(r"([^\s,;]+)\s+TO\s+([^\s,;]+)", re.I)


def _load(folder, table):
    con = duckdb.connect()
    return con.sql(f"SELECT DISTINCT seq, ts, value FROM read_parquet('{folder}/{table}.parquet') ORDER BY seq").fetchall()


def _bare(name):
    return name.replace("`", "").split(".")[-1]


def classify(value):
    """(kind, payload) of a record: row, schema or None for anything else."""
    try:
        obj = json.loads(value, parse_float=Decimal)
        if isinstance(obj, dict) and "historyRecord" in obj:
            return ("schema", json.loads(obj["historyRecord"], parse_float=Decimal)) if isinstance(obj["historyRecord"], str) else None
    except ValueError:
        return None
    op, src = (obj.get("op"), obj.get("source")) if isinstance(obj, dict) else (None, None)
    if op not in ("c", "r", "u", "d") or not isinstance(src, dict):
        return None
    if not all(isinstance(src.get(name), str) and src[name] for name in ("db", "table")):
        return None
    return ("row", obj) if isinstance(obj.get("before") if op == "d" else obj.get("after"), dict) else None


def records(folder):
    """(seq, ts, kind, payload) in seq order; kind is row or schema."""
    found = [(seq, ts, classify(value)) for seq, ts, value in _load(folder, "schema_baseline") + _load(folder, "change_log")]
    return sorted(((seq, ts, *known) for seq, ts, known in found if known), key=lambda r: r[0])


def captured(folder):
    con = duckdb.connect()
    rows = con.sql(f"SELECT member_id FROM read_parquet('{folder}/sync_config.parquet')").fetchall()
    return {r[0] for r in rows if r[0] is not None}


def replay(folder, upto=None, capture_only=True, follow_renames=True):
    """Yield every keyed row change with its key, and return the final replica.

    Returns (changes, replica): changes is a list of dicts with seq, ts,
    db, table (source name), key (tuple), op, before, after; replica maps
    (db, table, key) to (after image, seq).
    """
    cap = captured(folder)
    keys, live, changes = {}, {}, []
    for seq, ts, kind, payload in records(folder):
        if upto is not None and seq > upto:
            break
        if kind == "schema":
            db = payload.get("databaseName")
            ddl = (payload.get("ddl") or "").replace("\r\n", " ")
            for entry in payload.get("tableChanges") or []:
                table = entry.get("table")
                ident = (entry.get("id") or "").replace('"', "")
                if table is not None and table.get("primaryKeyColumnNames") is not None:
                    keys[tuple(ident.split(".", 1))] = list(table["primaryKeyColumnNames"])
            alters = any(e.get("type") == "ALTER" for e in payload.get("tableChanges") or [])
            for old, new in PAIR.findall(ddl) if follow_renames and alters and RENAME.match(ddl) else []:
                for k in [k for k in live if k[:2] == (db, _bare(old))]:
                    live[(db, _bare(new), k[2])] = live.pop(k)
            continue
        db, tb, op = payload["source"]["db"], payload["source"]["table"], payload["op"]
        if capture_only and db not in cap:
            continue
        pk = keys.get((db, tb))
        if not pk:
            continue
        image = payload["before"] if op == "d" else payload["after"]
        key = tuple(image.get(c) for c in pk)
        changes.append({"seq": seq, "ts": ts, "db": db, "table": tb, "key": key, "op": op,
                        "before": payload.get("before"), "after": payload.get("after")})
        if op == "d":
            live.pop((db, tb, key), None)
        else:
            live[(db, tb, key)] = (payload["after"], seq)
    return changes, live
