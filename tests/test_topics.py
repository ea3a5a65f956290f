"""Topic jobs: compaction across partitions, order replica, exactly-once publishing."""

import datetime as dt
import json

import pytest

from tidemark.plans import topics
from tidemark.streaming.sinks import DirectoryTopic

SCHEMA = ("key binary, value binary, topic string, partition int, offset bigint, "
          "timestamp timestamp, timestampType int")


def _msg(key, value, partition, offset, minute, topic="binlog.shop_0.orders"):
    def enc(x):
        return None if x is None else (x if isinstance(x, bytes) else x.encode())
    return (enc(key), enc(value), topic, partition, offset, dt.datetime(2026, 3, 2, 0, minute), 0)


def _change(op, order_id, state):
    img = {"order_id": order_id, "amount": 12.5, "fx_rate": "FX", "state": state,
           "paid_at": "2026-03-02T01:09:18Z"}
    text = json.dumps({"op": op, "before": img if op == "d" else None, "after": None if op == "d" else img,
                       "source": {"db": "shop_0", "table": "orders"}})
    # The decimal goes into the text verbatim: a Python float would round it.
    return text.replace('"FX"', "12345678901234567890.123456789")


@pytest.fixture()
def topic_dir(spark, tmp_path):
    def k(i):
        return json.dumps({"order_id": i})
    rows = [
        _msg(k(1), _change("c", 1, "new"), 0, 0, 1),
        _msg(k(1), _change("u", 1, "paid"), 0, 5, 2),
        _msg(k(1), _change("u", 1, "paid"), 0, 5, 2),          # redelivered copy
        _msg(k(2), _change("c", 2, "new"), 0, 7, 3),
        _msg(k(2), _change("d", 2, "new"), 1, 2, 4),           # other partition, later
        _msg(k(2), None, 1, 3, 5),                             # tombstone after delete
        _msg(k(3), _change("c", 3, "new"), 1, 4, 6),
        _msg(k(3), b"\xff\xfe not utf-8", 1, 9, 7),            # unreadable value, made up for the test
        _msg(None, _change("c", 4, "new"), 0, 8, 8),           # no key
    ]
    spark.createDataFrame(rows, SCHEMA).write.parquet(str(tmp_path / "topic_messages.parquet"))
    return str(tmp_path)


def test_latest_per_key(spark, topic_dir):
    got = {r.key_text: (r.partition, r.offset) for r in topics.topic_latest_per_key(spark, topic_dir).collect()}
    assert got == {'{"order_id": 1}': (0, 5), '{"order_id": 3}': (1, 9)}


def test_order_replica(spark, topic_dir):
    got = {r.order_id: r for r in topics.topic_replica_orders(spark, topic_dir).collect()}
    assert set(got) == {1, 3, 4}
    assert got[1].state == "paid" and got[1].offset == 5
    assert str(got[1].fx_rate) == "12345678901234567890.123456789"
    assert got[1].paid_at == dt.datetime(2026, 3, 2, 1, 9, 18)


def test_source_text(spark, topic_dir):
    got = topics.topic_source(spark, topic_dir).collect()
    assert len(got) == 8
    assert [r.value_text for r in got if r.offset == 9] == [None]


def test_exactly_once_retry(spark, tmp_path):
    root = str(tmp_path / "topics")
    msgs = spark.createDataFrame([("1", '{"a":1}'), ("2", '{"a":2}')], "key string, value string")
    assert topics.publish_exactly_once(msgs, root, "w1") is True
    assert topics.publish_exactly_once(msgs, root, "w1") is False
    # A write that fails after staging leaves nothing a reader can see.
    staged = DirectoryTopic(spark, root)
    staged_path = f"{root}/_staging/{topics.DEFAULT_TOPIC}/w2-crashed"
    msgs.write.parquet(staged_path)
    got = staged.read(topics.DEFAULT_TOPIC).collect()
    assert sorted(r.key for r in got) == ["1", "2"]
