"""Consumer groups continue where they stopped; schema records that do not parse or name no database are reported."""

import json

from tests.conftest import land, schema_record, table_change
from tidemark.plans import schema, topics
from tidemark.sources import tables
from tidemark.streaming.consumers import ConsumerGroup


def test_second_run_reads_what_remains(spark, data_dir, scratch):
    folder = f"{data_dir}/odd"
    messages = tables.topic_messages(spark, folder)
    every = {tuple(r) for r in messages.select("topic", "partition", "offset").collect()}
    group, other = (ConsumerGroup(spark, scratch, name) for name in ("a/b", "other"))
    first = topics.consumer_group_progress(spark, folder, group=group).collect()
    rest = {tuple(r) for r in group.unread(messages).select("topic", "partition", "offset").collect()}
    assert sum(r.remaining for r in first) == len(rest) and 0 < len(rest) < len(every)
    assert {tuple(r) for r in other.unread(messages).select("topic", "partition", "offset").collect()} == every
    group.commit(group.unread(messages))
    assert all(r.remaining == 0 and r.committed_offset == r.end_offset for r in group.progress(messages).collect())


def test_schema_records_without_database_or_with_text_behind_are_dead_letters(spark, tmp_path):
    good = schema_record("shop_0", "CREATE TABLE a (...)", [table_change("CREATE", "shop_0", "a", ["id"], [])])
    behind = json.loads(good)
    behind["historyRecord"] += " x"
    log = [(1, good), (2, json.dumps(behind)), (3, json.dumps({"source": {}, "historyRecord": "{cut"}))]
    got = {r.seq: (r.db, r.reason) for r in schema.schema_sync(spark, land(spark, str(tmp_path), log)).collect()}
    assert got == {1: ("shop_0", None), 2: ("shop_0", "malformed"), 3: (None, "malformed")}
