"""Consumers that start at committed positions or at a topic's end, and resume there."""

from __future__ import annotations

import datetime as dt

import pytest

from feedstream.__main__ import main
from feedstream.plans import jobs
from feedstream.schemas import CONSUMER_COMMITS
from feedstream.sources.lines import read_lines
from feedstream.sources.topics import Topic, in_send_order
from feedstream.streaming import await_all
from feedstream.streaming.consumers import start_record_tail
from feedstream.streaming.positions import committed_positions, read_commits, read_posts, start_post_reader
from tests import brute
from tests.conftest import data_dir

GROUP = "reddit-consumer-group"


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_report_starts_at_committed_positions(spark, dataset):
    latest = {}
    for c in sorted(brute.load(data_dir(dataset), "consumer_commits"), key=lambda c: c["commit_id"]):
        if c["group_id"] == GROUP:
            latest[c["partition"]] = c["position"]
    want = []
    for r in brute.distinct(brute.load(data_dir(dataset), "post_records")):
        position = latest.get(r["partition"])
        reason, doc = brute.post_value(brute.dec(r["value"]))
        if position is not None and r["offset"] >= position and reason is None:
            want.append((r["partition"], r["offset"], doc["title"], doc["subreddit"], doc["url"]))
    got = jobs.post_consumer_resume(spark, data_dir(dataset)).collect()
    assert sorted(map(tuple, got)) == sorted(want)


def land(topic, spark, *positions):
    """Made-up posts at these (partition, offset) places."""
    rows = [(p, o, "k", f'{{"title": "{p}/{o}", "subreddit": "s", "url": "u"}}') for p, o in positions]
    topic.write(spark.createDataFrame(rows, "partition int, offset long, key string, value string"))


def test_a_stop_loses_no_record(spark, scratch):
    topic = Topic("t", path=f"{scratch}/t")
    earlier = spark.createDataFrame([(7, GROUP, "t", 0, 11, dt.datetime(2026, 1, 1)), (8, GROUP, "t", 2, None, dt.datetime(2026, 1, 1))], CONSUMER_COMMITS)

    def read(checkpoint="ck"):
        await_all([start_post_reader(spark, topic, earlier, f"{scratch}/posts", f"{scratch}/commits", f"{scratch}/{checkpoint}", max_files_per_trigger=1)])
        posts = sorted((r.partition, r.offset) for r in read_posts(spark, f"{scratch}/posts").collect())
        return posts, committed_positions(read_commits(spark, f"{scratch}/commits"), GROUP, "t")

    land(topic, spark, (0, 10), (0, 11), (0, 12), (1, 5), (2, 3))
    # Partitions 1 and 2 start at their end.
    assert read() == ([(0, 11), (0, 12)], {0: 13, 1: 6, 2: 4})
    # Later files may hold smaller offsets than earlier ones, and new partitions.
    land(topic, spark, (0, 20), (1, 9), (3, 0))
    land(topic, spark, (0, 14), (1, 7))
    assert read() == ([(0, 11), (0, 12), (0, 14), (0, 20), (1, 7), (1, 9), (3, 0)], {0: 21, 1: 10, 3: 1, 2: 4})
    # Without its checkpoint, the group goes on where it committed.
    land(topic, spark, (2, 4), (1, 10))
    assert read("new")[0][-4:] == [(1, 9), (1, 10), (2, 4), (3, 0)]


def test_tail_from_the_end(spark, scratch):
    topic = Topic("t", path=f"{scratch}/t")
    for landed in ([(0, 1)], [(0, 2)], [(0, 3), (1, 0)]):
        land(topic, spark, *landed)
        await_all([start_record_tail(spark, topic, f"{scratch}/lines", f"{scratch}/ck", starting_offsets="latest")])
    assert sorted((r.partition, r.offset) for r in read_lines(spark, f"{scratch}/lines").collect()) == [(0, 2), (0, 3), (1, 0)]
    with pytest.raises(ValueError, match="latest"):
        topic.read_stream(spark, "latest")


def test_records_are_sent_in_order(spark):
    rows = [(i % 3, 100 - i, str(100 - i)) for i in range(60)]
    records = spark.createDataFrame(rows, "partition int, offset long, value string").withColumn("key", spark.range(1).selectExpr("'k'").scalar())
    tasks = in_send_order(records).rdd.glom().collect()
    for partition in range(3):
        sent = [[int(r.value) for r in task if r.partition == partition] for task in tasks]
        assert [s for s in sent if s] == [sorted(o for p, o, _ in rows if p == partition)]


def test_rekeyed_topic(spark):
    for dataset in ("sf0.01", "odd"):
        got = jobs.rekey_post_topic(spark, data_dir(dataset)).collect()
        source = {(r["partition"], r["offset"]): r for r in brute.distinct(brute.load(data_dir(dataset), "post_records"))}
        assert len(got) == len(source) == len({(r.partition, r.offset) for r in got})
        places, last = {}, {}
        for r in sorted(got, key=lambda r: (r.source_partition, r.source_offset)):
            record = source[r.source_partition, r.source_offset]
            reason, doc = brute.post_value(brute.dec(record["value"]))
            assert r.key == (doc["subreddit"].encode() if reason is None else record["key"]) and r.value == record["value"]
            assert 0 <= r.partition < 6
            if r.key is not None:
                assert places.setdefault(bytes(r.key), r.partition) == r.partition
                assert r.offset > last.get((bytes(r.key), r.source_partition), -1)
                last[bytes(r.key), r.source_partition] = r.offset


def test_lines_from_the_command_line(spark, scratch):
    main(["run", "counter_lines", "--tables", data_dir("sf0.001"), "--out", f"{scratch}/lines", "--lines"])
    lines = [r.value for r in spark.read.text(f"{scratch}/lines").collect()]
    assert len(lines) == len(brute.distinct(brute.load(data_dir("sf0.001"), "counter_records"))) and lines[0].startswith("Topic: ")
