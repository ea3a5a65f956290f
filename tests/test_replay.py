"""Spark jobs against a sequential replay of the sf0.01 and odd logs (see tests/replay.py)."""

import json
from decimal import Decimal

import pytest

from tests import replay
from tidemark.plans import replica, replicate


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def sf(request, data_dir):
    return f"{data_dir}/{request.param}"


def _key(text):
    return tuple(json.loads(text, parse_float=Decimal))


def _rows(df):
    return {(r.db, r.table_name, _key(r.key_json)): (json.loads(r.row_json, parse_float=Decimal), r.seq)
            for r in df.collect()}


def test_replicate_matches_replay(spark, sf):
    _, live = replay.replay(sf)
    assert _rows(replicate.replicate(spark, sf)) == live


def test_replica_as_of_matches_replay(spark, sf):
    at = replica.log_position(spark, sf, 0.5)
    _, live = replay.replay(sf, upto=at)
    assert _rows(replica.replica_as_of(spark, sf, at)) == live


def test_replica_apply_matches_replay(spark, sf):
    _, live = replay.replay(sf, capture_only=False, follow_renames=False)
    assert _rows(replica.replica_apply(spark, sf)) == live


def test_neighbour_reports_match_replay(spark, sf):
    changes, _ = replay.replay(sf, capture_only=False, follow_renames=False)
    prev, gaps = {}, {}
    for c in changes:
        k = (c["db"], c["table"], c["key"])
        p = prev.get(k)
        if c["op"] in ("u", "d"):
            if p is None:
                gaps[c["seq"]] = "no_previous"
            elif p["op"] == "d":
                gaps[c["seq"]] = "after_delete"
            elif c["before"] != p["after"]:
                gaps[c["seq"]] = "mismatch"
        prev[k] = c
    got = {r.seq: r.gap for r in replica.before_image_gaps(spark, sf, hot_rows=50).collect()}
    assert got == gaps

    captured_changes, _ = replay.replay(sf, follow_renames=False)
    state, issues, versions = {}, {}, {}
    for c in captured_changes:
        k = (c["db"], c["table"], c["key"])
        live = state.get(k, False)
        if c["op"] in ("r", "c") and live:
            issues[c["seq"]] = "insert_on_live"
        if c["op"] in ("u", "d") and not live:
            issues[c["seq"]] = "change_on_missing"
        state[k] = c["op"] != "d"
    got = {r.seq: r.issue for r in replica.replay_consistency_check(spark, sf, hot_rows=50).collect()}
    assert got == issues

    nxt = {}
    for c in reversed(captured_changes):
        k = (c["db"], c["table"], c["key"])
        if c["op"] != "d":
            n = nxt.get(k)
            versions[c["seq"]] = (None if n is None else n["seq"], n is not None and n["op"] == "d")
        nxt[k] = c
    got = {r.valid_from_seq: (r.valid_to_seq, r.deleted_after)
           for r in replica.scd2_history(spark, sf, hot_rows=50).collect()}
    assert got == versions


def test_hot_keys_match_replay(spark, sf):
    changes, _ = replay.replay(sf, capture_only=False, follow_renames=False)
    counts = {}
    for c in changes:
        k = (c["db"], c["table"], c["key"])
        counts[k] = counts.get(k, 0) + 1
    top = sorted(counts.values(), reverse=True)[:20]
    got = replica.hot_keys_topk(spark, sf).collect()
    assert [r.n_changes for r in got] == top and [r.rank for r in got] == list(range(1, 21))
