"""Streaming jobs: stream equals batch, restarts resume, re-applied batches change nothing."""

from __future__ import annotations

import datetime as dt
import json
import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from feedstream.operators import changelog as C
from feedstream.operators import records as R
from feedstream.plans import jobs, listing_reports, post_topic_reports
from feedstream.session import PROVIDER, STATE_STORE, ensure_state_store
from feedstream.sources.lines import read_lines
from feedstream.sources.tables import read_table
from feedstream.sources.topics import Topic
from feedstream.streaming import await_all
from feedstream.streaming.consumers import read_rejected_records, start_dedupe, start_post_cards
from feedstream.streaming.counting import start_count_updates, start_post_count
from feedstream.streaming.ingest import read_quarantine, start_listing_ingest
from feedstream.streaming.tables import merge_into_table, read_table_version, start_count_table, table_versions
from tests import brute
from tests.conftest import data_dir

SMALL = "sf0.001"


def land(table: str, folder: str, parts: int, first: int = 0, last: int | None = None, repeat_last: bool = False):
    """Land a table as ``parts`` files split by row order; optionally repeat the last part."""
    t = pq.read_table(os.path.join(data_dir(SMALL), f"{table}.parquet"))
    if "offset" in t.column_names:
        t = t.sort_by([("offset", "ascending"), ("partition", "ascending")])
    else:
        t = t.sort_by([("poll_id", "ascending")])
    os.makedirs(folder, exist_ok=True)
    n = t.num_rows
    step = (n + parts - 1) // parts
    last = parts if last is None else last
    for i in range(first, last):
        pq.write_table(t.slice(i * step, step), os.path.join(folder, f"part-{i:03d}.parquet"))
    if repeat_last:
        pq.write_table(t.slice((last - 1) * step, step), os.path.join(folder, f"part-{last - 1:03d}-again.parquet"))


def test_count_stream_equals_batch_and_survives_restart(spark, scratch):
    src = f"{scratch}/posts"
    posts = Topic("reddit-posts", path=src)
    changelog = Topic("processed-reddit-posts", path=f"{scratch}/counts", partitions=3)
    land("post_records", src, parts=6, last=3)
    await_all(start_post_count(spark, posts, changelog, f"{scratch}/trace", f"{scratch}/ck", max_files_per_trigger=1))
    # Stopped; more records land, one part again (an at-least-once repeat), then resume.
    land("post_records", src, parts=6, first=3, repeat_last=True)
    await_all(start_post_count(spark, posts, changelog, f"{scratch}/trace", f"{scratch}/ck", max_files_per_trigger=1))

    expected = brute.count_by_key(data_dir(SMALL))
    latest = dict(C.latest_values(C.decode_changelog(changelog.read(spark))).collect())
    assert latest == dict(expected)
    # Each key's published totals rise with the changelog offset and end at its count.
    ch = C.decode_changelog(changelog.read(spark)).select("key", "offset", "value").collect()
    per_key = {}
    for r in sorted(ch, key=lambda r: r.offset):
        per_key.setdefault(r.key, []).append(r.value)
    for k, vals in per_key.items():
        assert vals == sorted(vals) and vals[-1] == expected[k]
    trace = read_lines(spark, f"{scratch}/trace")
    assert trace.count() == len(brute.distinct(brute.load(data_dir(SMALL), "post_records")))
    assert trace.select("partition", "offset").distinct().count() == trace.count()


def test_update_mode_emits_changed_totals(spark, scratch):
    src = f"{scratch}/posts"
    land("post_records", src, parts=3)
    await_all([start_count_updates(spark, Topic("reddit-posts", path=src), f"{scratch}/u", f"{scratch}/ck", max_files_per_trigger=1)])
    rows = spark.read.parquet(f"{scratch}/u").collect()
    assert {r.batch_id for r in rows} == {0, 1, 2}
    final = {}
    for r in sorted(rows, key=lambda r: r.batch_id):
        assert r["count"] > final.get(r.key, 0)
        final[r.key] = r["count"]
    assert final == dict(brute.count_by_key(data_dir(SMALL)))


def test_count_table_is_idempotent_and_resumes(spark, scratch):
    src = f"{scratch}/changes"
    topic = Topic("processed-reddit-posts", path=src)
    land("count_changelog", src, parts=4, last=2)
    await_all([start_count_table(spark, topic, f"{scratch}/table", f"{scratch}/ck", max_files_per_trigger=1)])
    land("count_changelog", src, parts=4, first=2, repeat_last=True)
    await_all([start_count_table(spark, topic, f"{scratch}/table", f"{scratch}/ck", max_files_per_trigger=1)])
    # Each run keeps its last two versions and removes only versions it wrote itself.
    assert len(table_versions(spark, f"{scratch}/table")) <= 4
    got = dict(read_table_version(spark, f"{scratch}/table").collect())
    assert got == dict(brute.r_count_table(data_dir(SMALL)))


def test_ingest_only_new_polls_after_restart(spark, scratch):
    src = f"{scratch}/polls"
    topic = Topic("reddit-posts", path=f"{scratch}/topic")
    land("listing_polls", src, parts=3, last=1)
    await_all([start_listing_ingest(spark, src, topic, f"{scratch}/q", f"{scratch}/ck")])
    land("listing_polls", src, parts=3, first=1)
    await_all([start_listing_ingest(spark, src, topic, f"{scratch}/q", f"{scratch}/ck")])
    got = jobs.post_records_with_position(topic.read(spark))
    want = brute.r_listing_ingest(data_dir(SMALL))
    rows = [(r.poll_id, r.pos, r.key, json.loads(r.value)) for r in got.collect()]
    assert brute.normalize_rows(rows) == brute.normalize_rows(want)
    q = read_quarantine(spark, f"{scratch}/q").count()
    assert q == len(brute.r_listing_rejects(data_dir(SMALL)))


def test_dedupe_drops_repeats_from_later_batches(spark, scratch):
    src = f"{scratch}/posts"
    land("post_records", src, parts=3, repeat_last=True)
    q = start_dedupe(spark, Topic("reddit-posts", path=src), f"{scratch}/out", f"{scratch}/ck", max_files_per_trigger=1)
    await_all([q])
    out = Topic("reddit-posts", path=f"{scratch}/out").read(spark)
    assert out.count() == out.select("partition", "offset").distinct().count()
    assert out.count() == len(brute.distinct(brute.load(data_dir(SMALL), "post_records")))


@pytest.mark.parametrize("dataset", [SMALL, "odd"])
def test_feed_end_to_end_equals_posts_per_subreddit(spark, dataset):
    d = data_dir(dataset)
    got = dict(jobs.feed_end_to_end(spark, d).collect())
    assert got == dict(listing_reports.posts_per_subreddit(spark, d).collect())


@pytest.mark.parametrize(
    "job,report",
    [
        (jobs.post_count_stream, post_topic_reports.count_by_key),
        (jobs.record_trace_lines, post_topic_reports.trace_lines),
    ],
)
def test_stream_jobs_equal_batch_reports(spark, job, report):
    d = data_dir("odd")
    got = brute.normalize_rows(tuple(r) for r in job(spark, d).collect())
    assert got == brute.normalize_rows(tuple(r) for r in report(spark, d).collect())


def test_post_cards_and_quarantine_partition_records(spark):
    d = data_dir("odd")
    cards = jobs.post_card_consumer(spark, d)
    decoded = post_topic_reports.decode_post_messages(spark, d)
    assert cards.count() == decoded.count()
    card = cards.join(decoded, ["partition", "offset"]).select("line", "title", "subreddit", "url").first()
    assert card.line.startswith(f"Received Reddit Post:\nTitle: {card.title}\nSubreddit: {card.subreddit}\n")


def test_post_cards_cache_nothing_and_leave_no_staged_rows(spark, scratch, monkeypatch):
    def persist(*_):
        raise AssertionError("a cached partition is as large as the part of a file that it came from")

    topic = Topic("reddit-posts", path=f"{data_dir('sf0.001')}/post_records.parquet")
    monkeypatch.setattr(type(spark.range(1)), "persist", persist)
    await_all([start_post_cards(spark, topic, f"{scratch}/cards", f"{scratch}/rejects", f"{scratch}/ck")])
    assert read_lines(spark, f"{scratch}/cards").count() > 0
    assert not os.listdir(f"{scratch}/ck/rendered")


def test_post_cards_quarantine_holds_each_reject_once(spark, scratch):
    src = f"{scratch}/posts"
    land("post_records", src, parts=2, repeat_last=True)
    q = start_post_cards(spark, Topic("reddit-posts", path=src), f"{scratch}/cards", f"{scratch}/rejects", f"{scratch}/ck")
    await_all([q])
    rejects = read_rejected_records(spark, f"{scratch}/rejects").collect()
    assert rejects
    assert brute.normalize_rows(tuple(r) for r in rejects) == brute.normalize_rows(brute.r_post_message_rejects(data_dir(SMALL)))


def test_listing_ingest_job_matches_posts(spark):
    d = data_dir("odd")
    got = [(r.poll_id, r.pos, r.key, json.loads(r.value)) for r in jobs.listing_ingest(spark, d).collect()]
    assert brute.normalize_rows(got) == brute.normalize_rows(brute.r_listing_ingest(d))


def test_strict_ingest_stops_on_bad_listing(spark):
    row = jobs.listing_ingest_strict(spark, data_dir("odd")).first()
    assert row.ingested is False and ("listing" in row.error or "child" in row.error)


def test_jobs_write_what_reports_compute(spark):
    d = data_dir("odd")
    enc = {bytes(r.key): bytes(r.value) for r in jobs.encode_count_records(spark, d).collect()}
    assert enc == dict(brute.r_encode_count_records(d))
    counts = R.count_by_key(spark.read.parquet(os.path.join(d, "post_records.parquet")))
    assert len(enc) == counts.count()
    compacted = brute.normalize_rows(tuple(r) for r in jobs.compact_changelog(spark, d).collect())
    assert compacted == brute.normalize_rows(brute.r_compact_changelog(d))
    hourly = jobs.hourly_key_counts_watermarked(spark, d)
    assert hourly.where(F.col("count") <= 0).count() == 0


def test_state_goes_to_disk_unless_the_session_chose_a_store(spark):
    plain, chosen = spark.newSession(), spark.newSession()
    chosen.conf.set(PROVIDER, "a.store.of.their.own")
    for session in (plain, chosen):
        ensure_state_store(session)
    assert plain.conf.get(PROVIDER) == STATE_STORE[PROVIDER]
    assert chosen.conf.get(PROVIDER) == "a.store.of.their.own"


def test_count_state_and_tap_metrics(spark, scratch):
    from feedstream.streaming.counting import read_count_state

    src = f"{scratch}/posts"
    land("post_records", src, parts=2)
    changelog = Topic("processed-reddit-posts", path=f"{scratch}/counts", partitions=3)
    qs = start_post_count(spark, Topic("reddit-posts", path=src), changelog, None, f"{scratch}/ck", max_files_per_trigger=1)
    await_all(qs)
    state = dict(read_count_state(spark, f"{scratch}/ck").collect())
    assert state == dict(brute.count_by_key(data_dir(SMALL)))
    seen = sum(p["observedMetrics"]["reddit-post-count"]["records"] for p in qs[0].recentProgress if p.get("observedMetrics"))
    assert seen == len(brute.distinct(brute.load(data_dir(SMALL), "post_records")))


def test_watermark_drops_records_behind_it(spark, scratch):
    from feedstream.streaming.consumers import read_hourly_counts, start_hourly_counts

    t = dt.datetime(2026, 3, 2, 10, 0, tzinfo=dt.timezone.utc)
    schema = "topic STRING, partition INT, offset BIGINT, timestamp TIMESTAMP, key BINARY, value BINARY"

    def rec(o, minutes, key):
        return ("reddit-posts", 0, o, t + dt.timedelta(minutes=minutes), bytearray(key.encode()), bytearray(b"{}"))

    # Late rows are judged against the watermark of the batch before, which
    # keeps chained stateful operators consistent: the watermark set after
    # the first batch (11:30) drops rows from the third batch on.
    batches = [
        [rec(0, 0, "a"), rec(1, 30, "a"), rec(2, 150, "b")],
        [rec(4, 100, "a")],
        [rec(3, -30, "late")],
        [rec(5, 300, "c")],
    ]
    src = f"{scratch}/posts"
    os.makedirs(src)
    for i, rows in enumerate(batches):
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("overwrite").parquet(f"{scratch}/stage{i}")
        part = [f for f in os.listdir(f"{scratch}/stage{i}") if f.endswith(".parquet")][0]
        os.rename(f"{scratch}/stage{i}/{part}", f"{src}/part-{i}.parquet")
    q = start_hourly_counts(spark, Topic("reddit-posts", path=src), f"{scratch}/out", f"{scratch}/ck", max_files_per_trigger=1)
    await_all([q])
    got = {(r.window_start.hour, r.key): r["count"] for r in read_hourly_counts(spark, f"{scratch}/out").collect()}
    # The last window is still open.
    assert got == {(10, "a"): 2, (11, "a"): 1, (12, "b"): 1, (15, "c"): 1}


def test_hourly_stream_without_late_records_equals_batch(spark, scratch):
    records = read_table(spark, data_dir(SMALL), "post_records")
    records.withColumn("timestamp", F.timestamp_micros(F.col("offset") * 1_000_000)).sort("offset").coalesce(1).write.parquet(f"{scratch}/post_records.parquet")
    stream = jobs.hourly_key_counts_watermarked(spark, scratch).collect()
    assert sorted(stream) == sorted(post_topic_reports.hourly_key_counts(spark, scratch).collect())


def test_continuous_feed_keeps_table_current(spark, scratch):
    from feedstream.streaming.feed import FeedLayout, drain, start_feed

    src = f"{scratch}/polls"
    layout = FeedLayout(f"{scratch}/feed")
    land("listing_polls", src, parts=2, last=1)
    queries = start_feed(spark, src, layout, trigger={"processingTime": "200 milliseconds"})
    try:
        drain(queries)
        drain(queries)
        land("listing_polls", src, parts=2, first=1)
        for _ in range(2):
            drain(queries)
        # The post topic may already hold the second landing before its file
        # listing is picked up: drain once more downstream after it appears.
        drain(queries)
    finally:
        for q in queries:
            q.stop()
    got = dict(read_table_version(spark, layout.table).collect())
    assert got == dict(listing_reports.posts_per_subreddit(spark, data_dir(SMALL)).collect())


class FailingOnceTopic(Topic):
    """A topic whose second batch write fails after landing half of it, once (a simulated crash)."""

    failures = {"left": 1}

    def write_batch(self, records, writer, batch_id):
        if batch_id == 1 and self.failures["left"]:
            self.failures["left"] -= 1
            super().write_batch(records.limit(3), writer, batch_id)
            raise RuntimeError("simulated crash while publishing")
        super().write_batch(records, writer, batch_id)


def test_count_job_recovers_from_a_crash_mid_batch(spark, scratch):
    src = f"{scratch}/posts"
    land("post_records", src, parts=3)
    posts = Topic("reddit-posts", path=src)
    path = f"{scratch}/counts"
    flaky = FailingOnceTopic("processed-reddit-posts", path=path, partitions=3)
    with pytest.raises(Exception, match="simulated crash"):
        await_all(start_post_count(spark, posts, flaky, None, f"{scratch}/ck", max_files_per_trigger=1))
    changelog = Topic("processed-reddit-posts", path=path, partitions=3)
    await_all(start_post_count(spark, posts, changelog, None, f"{scratch}/ck", max_files_per_trigger=1))
    latest = dict(C.latest_values(C.decode_changelog(changelog.read(spark))).collect())
    assert latest == dict(brute.count_by_key(data_dir(SMALL)))


@pytest.mark.parametrize("table", ["count_changelog", "counter_records", "post_records"])
def test_line_consumers_resume_and_equal_batch(spark, scratch, table):
    from feedstream.plans import changelog_reports, counter_reports
    from feedstream.streaming.consumers import start_change_feed, start_post_cards, start_record_tail

    src = f"{scratch}/topic"
    names = {"count_changelog": "processed-reddit-posts", "counter_records": "topic-test", "post_records": "reddit-posts"}
    topic = Topic(names[table], path=src)

    def run():
        if table == "count_changelog":
            return start_change_feed(spark, topic, f"{scratch}/lines", f"{scratch}/ck")
        if table == "counter_records":
            return start_record_tail(spark, topic, f"{scratch}/lines", f"{scratch}/ck")
        return start_post_cards(spark, topic, f"{scratch}/lines", f"{scratch}/q", f"{scratch}/ck")

    land(table, src, parts=4, last=2)
    await_all([run()])
    land(table, src, parts=4, first=2, repeat_last=True)
    await_all([run()])
    got = brute.normalize_rows(tuple(r) for r in read_lines(spark, f"{scratch}/lines").collect())
    d = data_dir(SMALL)
    if table == "count_changelog":
        want = changelog_reports.count_change_lines(spark, d)
    elif table == "counter_records":
        want = counter_reports.counter_lines(spark, d)
    else:
        want = jobs.post_card_consumer(spark, d)
    assert got == brute.normalize_rows(tuple(r) for r in want.collect())


def test_ingest_from_landed_json_files(spark, scratch):
    from feedstream.sources.listing_files import read_listing_files_stream

    src = f"{scratch}/landed"
    os.makedirs(src)
    polls = brute.load(data_dir(SMALL), "listing_polls")
    for p in polls:
        with open(f"{src}/{p['poll_id']}.json", "w", encoding="utf-8") as fh:
            fh.write(p["body"])
    topic = Topic("reddit-posts", path=f"{scratch}/topic")
    stream = read_listing_files_stream(spark, src, max_files_per_trigger=3)
    await_all([start_listing_ingest(spark, None, topic, f"{scratch}/q", f"{scratch}/ck", polls=stream)])
    got = [(r.poll_id, r.pos, r.key, json.loads(r.value)) for r in jobs.post_records_with_position(topic.read(spark)).collect()]
    assert brute.normalize_rows(got) == brute.normalize_rows(brute.r_listing_ingest(data_dir(SMALL)))


def test_update_mode_emits_each_batch_changed_totals(spark, scratch):
    from feedstream.streaming.counting import read_count_updates

    schema = "topic STRING, partition INT, offset BIGINT, timestamp TIMESTAMP, key BINARY, value BINARY"
    t = brute.UTC

    def rec(o, k, v):
        return ("reddit-posts", 0, o, dt.datetime(2026, 3, 2, tzinfo=t),
                None if k is None else bytearray(k.encode()), None if v is None else bytearray(v.encode()))

    # Batch 0 holds a record with broken JSON (still counted) and one without a key.
    batches = [[rec(0, "a", "{}"), rec(1, "b", "{}"), rec(2, "a", "not json"), rec(3, None, "{}")],
               [rec(4, "a", None), rec(5, "b", "{}"), rec(6, "c", "{}")]]
    src = f"{scratch}/posts"
    os.makedirs(src)
    for i, rows in enumerate(batches):
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{scratch}/stage{i}")
        part = [f for f in os.listdir(f"{scratch}/stage{i}") if f.endswith(".parquet")][0]
        os.rename(f"{scratch}/stage{i}/{part}", f"{src}/part-{i}.parquet")
    q = start_count_updates(spark, Topic("reddit-posts", path=src), f"{scratch}/u", f"{scratch}/ck", max_files_per_trigger=1)
    await_all([q])
    got = sorted((r.batch_id, r.key, r["count"]) for r in read_count_updates(spark, f"{scratch}/u").collect())
    assert got == [(0, "a", 2), (0, "b", 1), (1, "b", 2), (1, "c", 1)]


def test_strict_streaming_ingest_stops_on_bad_listing_and_passes_clean_ones(spark, scratch):
    import pyarrow as pa

    def clean(poll):
        status, children = brute.parse_poll(poll["body"])
        return status == "ok" and all(brute.is_post_child(c) for c in children)

    polls = brute.load(data_dir(SMALL), "listing_polls")
    good = [p for p in polls if clean(p)]
    bad = [p for p in polls if not clean(p)]
    assert good and bad

    def land_rows(rows, folder):
        os.makedirs(folder)
        pq.write_table(pa.Table.from_pylist(rows), f"{folder}/part-0.parquet")

    land_rows(good, f"{scratch}/good")
    topic = Topic("reddit-posts", path=f"{scratch}/topic")
    await_all([start_listing_ingest(spark, f"{scratch}/good", topic, f"{scratch}/q1", f"{scratch}/ck1", strict=True)])
    assert topic.read(spark).count() == sum(len(brute.parse_poll(p["body"])[1]) for p in good)

    land_rows(good + bad, f"{scratch}/mixed")
    with pytest.raises(Exception, match="(listing|child) .* (is|not a post)"):
        other = Topic("reddit-posts", path=f"{scratch}/t2")
        await_all([start_listing_ingest(spark, f"{scratch}/mixed", other, f"{scratch}/q2", f"{scratch}/ck2", strict=True)])


def test_a_small_batch_rewrites_only_its_part_of_the_table(spark, scratch):
    merge, table = merge_into_table(spark, f"{scratch}/table", parts=8), f"{scratch}/table"

    def files():
        return {os.path.join(root, f) for root, _, names in os.walk(table) for f in names if f.endswith(".parquet")}

    expected = {}
    for batch, changes in enumerate([{f"k{i}": i for i in range(500)}, {"k7": 70}, {"k7": None, "k8": 80}, {"k9": None}, {"new": 1}]):
        before = files()
        merge(spark.createDataFrame(list(changes.items()), "key string, value long"), batch)
        expected = {k: v for k, v in (expected | changes).items() if v is not None}
        assert dict(read_table_version(spark, table).collect()) == expected
        assert len(files() - before) <= min(8, len(changes))
    assert len(table_versions(spark, table)) == 2
    # A replay of the last batch starts from the version before it.
    merge_into_table(spark, table)(spark.createDataFrame([("new", 1)], "key string, value long"), 4)
    assert dict(read_table_version(spark, table).collect()) == expected
    assert dict(read_table_version(spark, table, 3).collect()) == {k: v for k, v in expected.items() if k != "new"}
