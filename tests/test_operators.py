"""Operators on small hand-built rows, odd rows included."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from feedstream.functions.codec import int64_from_bytes, int64_to_bytes, is_well_formed_utf8, utf8_text
from feedstream.functions.json import with_strict_json
from feedstream.functions.render import change_line, post_card, record_line, trace_line
from feedstream.operators import changelog as C
from feedstream.operators import listings as L
from feedstream.operators import posts as P
from feedstream.operators import records as R
from feedstream.operators.ordered import running_count, running_max_before, with_previous
from feedstream.sources.listing_files import read_listing_files
from tests import brute

T0 = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)

LISTINGS = [
    (0, '{"kind":"Listing","data":{"children":[{"data":{"title":"First","subreddit":"news","url":"https://example.com/1","score":9}},'
        '{"data":{"title":"Café \\"olé\\"","subreddit":"pics","url":"https://example.com/2"}},'
        '{"data":{"title":"Third","subreddit":"news","url":"https://example.com/3"}}]}}'),
    (1, '{"data":{"children":[{"data":{"title":"First","subreddit":"news","url":"https://example.com/1"}},'
        '{"data":{"title":"","subreddit":"News","url":"https://example.com/4"}}]}}'),
    (2, '{"data":{"children":[]}}'),
    (3, "<html>blocked</html>"),
    (4, '{"message":"Too Many Requests","error":429}'),
    (5, '{"data":{"children":{}}}'),
    (6, '{"data":{"children":[7,{"data":{"title":"t","subreddit":"s","url":"u"}}]}}'),
    (7, ""),
    (8, '{"data":{"children":[]}} trailing'),
    (9, '{"data":{"children":[]}}]'),
    (10, '{"data":{"children":[{"data":{"title":null,"subreddit":"s","url":"u"}},{"data":{"title":5,"subreddit":"s","url":"u"}},'
         '{"data":{"Title":"t","subreddit":"s","url":"u"}},{"data":[1]},"x",null,[]]}}'),
    (11, '{"data":{"children":[{"data":{"title":"a","title":"b","subreddit":"s","url":"u"}}]}}'),
    (12, '{"data":{"children":[{"data":{"title":"t","subreddit":"s","url":"u"}}'),
]


@pytest.fixture()
def polls(spark):
    rows = [(pid, T0 + dt.timedelta(minutes=10 * pid), body) for pid, body in LISTINGS]
    return spark.createDataFrame(rows, "poll_id BIGINT, fetched_at TIMESTAMP, body STRING")


def test_listing_statuses(polls):
    got = {r.poll_id: r.status for r in L.parse_listings(polls).collect()}
    assert got == {
        0: "ok", 1: "ok", 2: "ok", 3: "bad_json", 4: "bad_envelope", 5: "bad_envelope", 6: "ok",
        7: "bad_json", 8: "bad_json", 9: "bad_json", 10: "ok", 11: "bad_json", 12: "bad_json",
    }


def test_listing_posts_and_counts(polls):
    posts = L.listing_posts(polls).collect()
    assert [(p.poll_id, p.pos, p.title, p.subreddit) for p in sorted(posts, key=lambda p: (p.poll_id, p.pos))] == [
        (0, 0, "First", "news"), (0, 1, 'Café "olé"', "pics"), (0, 2, "Third", "news"),
        (1, 0, "First", "news"), (1, 1, "", "News"), (6, 1, "t", "s"),
    ]
    counts = dict(L.listing_posts(polls).groupBy("subreddit").count().collect())
    assert counts == {"news": 3, "pics": 1, "News": 1, "s": 1}


def test_listing_rejects_and_summary(polls):
    rejects = sorted((r.poll_id, r.pos if r.pos is not None else -1, r.reason) for r in L.listing_rejects(polls).collect())
    assert rejects == [
        (3, -1, "bad_json"), (4, -1, "bad_envelope"), (5, -1, "bad_envelope"), (6, 0, "bad_post"),
        (7, -1, "bad_json"), (8, -1, "bad_json"), (9, -1, "bad_json"),
        (10, 0, "bad_post"), (10, 1, "bad_post"), (10, 2, "bad_post"), (10, 3, "bad_post"),
        (10, 4, "bad_post"), (10, 5, "bad_post"), (10, 6, "bad_post"),
        (11, -1, "bad_json"), (12, -1, "bad_json"),
    ]
    raw = {(r.poll_id, r.pos): r.raw for r in L.listing_rejects(polls).collect()}
    assert json.loads(raw[(6, 0)]) == 7 and json.loads(raw[(10, 5)]) is None and raw[(3, None)] == "<html>blocked</html>"
    summary = {r.poll_id: (r.status, r.children, r.posts, r.bad_children) for r in L.poll_summary(polls).collect()}
    assert summary[6] == ("ok", 2, 1, 1) and summary[10] == ("ok", 7, 0, 7) and summary[3] == ("bad_json", 0, 0, 0)


# Post values, some deliberately malformed for the test.
VALUES = [
    ('{"title":"t","subreddit":"s","url":"u"}', None),
    ('{"url":"u","x":1,"subreddit":"s","title":""}', None),
    ('{"title":"a<\\/b> \\u2019","subreddit":"s","url":"u"}', None),
    ('{"title":"t","subreddit":"s"}', "bad_post"),
    ('{"title":null,"subreddit":"s","url":"u"}', "bad_post"),
    ('{"title":5,"subreddit":"s","url":"u"}', "bad_post"),
    ('{"Title":"t","subreddit":"s","url":"u"}', "bad_post"),
    ('[{"title":"t","subreddit":"s","url":"u"}]', "bad_post"),
    ('{"title":"a","title":"b","subreddit":"s","url":"u"}', "bad_json"),
    ('{"title":', "bad_json"),
    ("{'title':'t','subreddit':'s','url':'u'}", "bad_json"),
    ('{"title":"t","subreddit":"s","url":"u"} x', "bad_json"),
    ('{"title":"t","subreddit":"s","url":"u"}]', "bad_json"),
    ('{"title":"[t]","subreddit":"s","url":"u"}', None),
    ("", "bad_json"),
    (None, "bad_json"),
]


def test_post_value_classification(spark):
    df = spark.createDataFrame([(i, v) for i, (v, _) in enumerate(VALUES)], "offset BIGINT, value STRING")
    got = {r.offset: (r.reason, r.title) for r in P.classify_values(df).collect()}
    for i, (_, reason) in enumerate(VALUES):
        assert got[i][0] == reason, VALUES[i]
    assert got[2][1] == "a</b> ’"
    assert got[13][1] == "[t]"


def test_post_encoding_round_trips(spark):
    posts = spark.createDataFrame(
        [(1, 0, 'quote " back \\ nl \n tab \t', "News ", "https://x/é"), (1, 1, "", "", "")],
        "poll_id BIGINT, pos INT, title STRING, subreddit STRING, url STRING",
    )
    records = L.to_post_records(posts)
    decoded = P.decode_posts(records.withColumnRenamed("pos", "offset"), keep=("poll_id", "offset"))
    assert sorted(tuple(r) for r in decoded.collect()) == sorted(tuple(r) for r in posts.collect())
    assert dict(records.select("pos", "key").collect()) == {0: "News ", 1: ""}


def test_count_wire_format(spark):
    counts = [1, 256, -1, 9223372036854775807, -9223372036854775808, None]
    df = spark.createDataFrame([(c,) for c in counts], "c BIGINT")
    enc = df.select("c", int64_to_bytes("c").alias("b")).select("c", "b", int64_from_bytes("b").alias("back")).collect()
    for r in enc:
        assert r.back == r.c
        if r.c is not None:
            assert bytes(r.b) == r.c.to_bytes(8, "big", signed=True)
        else:
            assert r.b is None


def test_wrong_value_length_fails(spark):
    df = spark.createDataFrame([(bytearray(b"\x00\x01"),)], "b BINARY")
    with pytest.raises(Exception, match="not 8 bytes"):
        df.select(int64_from_bytes("b")).collect()


def test_utf8_decoding_and_validation(spark):
    raw = [b"abc", b"\xff", b"a\xc3", b"\xed\xa0\x80", b"\xc0\xaf", b"\xf0\x9f\x98\x80", b"", None]
    df = spark.createDataFrame([(i, None if b is None else bytearray(b)) for i, b in enumerate(raw)], "i INT, b BINARY")
    rows = df.select("i", utf8_text("b").alias("s"), is_well_formed_utf8("b").alias("ok")).collect()
    for r in rows:
        b = raw[r.i]
        assert r.s == (None if b is None else b.decode("utf-8", "replace"))
        assert r.ok == brute._well_formed(b)


def test_renderings(spark):
    df = spark.createDataFrame([("topic-test", 0, "testKey", "1", None, 3)], "t STRING, p INT, k STRING, v STRING, n STRING, c BIGINT")
    r = df.select(
        record_line(F.col("t"), F.col("p"), F.col("k"), F.col("v")).alias("r1"),
        post_card(F.lit("t"), F.lit("s"), F.lit("u")).alias("r2"),
        trace_line(F.col("n"), F.lit("{}")).alias("r3"),
        change_line("Reddit Post Count Table", F.lit("news"), F.col("c")).alias("r4"),
        change_line("Reddit Post Count Table", F.lit("gone"), F.lit(None).cast("bigint")).alias("r5"),
    ).first()
    assert r.r1 == "Topic: topic-test, Partition: 0,Key:testKey, Value: 1, "
    assert r.r2 == "Received Reddit Post:\nTitle: t\nSubreddit: s\nURL: u\n----------------------"
    assert r.r3 == "Received record: key=null, value={}"
    assert r.r4 == "[Reddit Post Count Table]: news, 3"
    assert r.r5 == "[Reddit Post Count Table]: gone, null"


def _records(spark, rows):
    return spark.createDataFrame(
        [("t", p, o, T0, None if k is None else bytearray(k.encode()), None if v is None else bytearray(v.encode())) for p, o, k, v in rows],
        "topic STRING, partition INT, offset BIGINT, timestamp TIMESTAMP, key BINARY, value BINARY",
    )


KEYED = [(0, 0, "a", "{}"), (0, 1, "b", "{}"), (0, 2, "a", "not json"), (0, 3, None, "{}"),
         (0, 4, "a", None), (0, 5, "b", "{}"), (0, 6, "c", "{}"), (0, 5, "b", "{}")]


def test_count_by_key_and_updates(spark):
    df = _records(spark, KEYED)
    assert dict(R.count_by_key(df).collect()) == {"a": 2, "b": 2, "c": 1}
    got = sorted((r.offset, r.key, r["count"]) for r in R.count_updates(df, bucket_width=2).collect())
    assert got == [(0, "a", 1), (1, "b", 1), (2, "a", 2), (5, "b", 2), (6, "c", 1)]


def test_running_aggregates_across_many_buckets(spark):
    # One hot key spread over many tiny buckets, ties across partitions.
    rows = [(p, o, "hot") for o in range(0, 60, 3) for p in (0, 1)] + [(0, 7, "cold"), (1, 61, "cold")]
    df = spark.createDataFrame(rows, "partition INT, offset BIGINT, key STRING")
    bucket = F.floor(F.col("offset") / 4)
    n = {(r.partition, r.offset): r.n for r in running_count(df, ["key"], ["offset", "partition"], bucket, "n").collect()}
    order = sorted(rows, key=lambda r: (r[2], r[1], r[0]))
    seen = {}
    for p, o, k in order:
        seen[k] = seen.get(k, 0) + 1
        assert n[(p, o)] == seen[k]
    prev = with_previous(df.withColumn("v", F.col("offset") * 10 + F.col("partition")), ["key"], ["offset", "partition"], bucket, ["v"])
    got = {(r.partition, r.offset): r.previous_v for r in prev.collect()}
    last = {}
    for p, o, k in order:
        assert got[(p, o)] == last.get(k)
        last[k] = o * 10 + p
    ts = df.withColumn("ts", -F.col("offset"))
    hw = {(r.partition, r.offset): r.hw for r in running_max_before(ts, ["partition"], "offset", bucket, "ts", "hw").collect()}
    for p, o, k in rows:
        earlier = [-o2 for p2, o2, _ in rows if p2 == p and o2 < o]
        assert hw[(p, o)] == (max(earlier) if earlier else None)


CHANGES = [(0, 0, "a", 5), (0, 1, "a", 2), (0, 2, "b", 1), (0, 3, "b", None), (0, 4, "c", None),
           (0, 5, "c", 7), (0, 6, "c", 7), (0, 7, None, 9), (1, 1, "a", 9), (0, 6, "c", 7)]


def _changelog(spark):
    rows = [("t", p, o, T0 + dt.timedelta(hours=o), None if k is None else bytearray(k.encode()),
             None if v is None else bytearray(v.to_bytes(8, "big", signed=True))) for p, o, k, v in CHANGES]
    df = spark.createDataFrame(rows, "topic STRING, partition INT, offset BIGINT, timestamp TIMESTAMP, key BINARY, value BINARY")
    return C.decode_changelog(df)


def test_latest_values_and_compaction(spark):
    ch = _changelog(spark)
    # offset 1 exists in partitions 0 and 1 for key a: the larger partition wins the tie.
    assert dict(C.latest_values(ch).collect()) == {"a": 9, "c": 7}
    compacted = {r.key: (r.partition, r.offset, r.value) for r in C.compact(ch).collect()}
    assert compacted == {"a": (1, 1, 9), "b": (0, 3, None), "c": (0, 6, 7)}
    tomb = [(r.key, r.offset, r.last_value) for r in C.tombstones(ch).collect()]
    assert tomb == [("b", 3, 1)]
    # Key a in order: (p0, o0, 5), (p0, o1, 2), (p1, o1, 9); only 5 -> 2 falls.
    regress = sorted(
        (r.partition, r.offset, r.key, r.previous_value, r.value) for r in C.regressions(ch, bucket_width=2).collect()
    )
    assert regress == [(0, 1, "a", 5, 2)]
    as_of = dict(C.latest_values_as_of(ch, T0 + dt.timedelta(hours=3)).collect())
    assert as_of == {"a": 9}


def test_strict_json_parses_once(spark):
    df = spark.createDataFrame([('{"a":1}',)], "s STRING")
    plan = with_strict_json(df, "s", "d").where(F.col("d").isNotNull())._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("parseJson") == 1


def test_listing_files(spark, scratch):
    with open(f"{scratch}/7100000000.json", "w") as fh:
        fh.write('{"data":{"children":[{"data":{"title":"line1\\nline2","subreddit":"s","url":"u"}}]}}\n')
    with open(f"{scratch}/notes.txt", "w") as fh:
        fh.write("not a poll")
    rows = read_listing_files(spark, scratch).collect()
    assert [(r.poll_id, r.body.startswith("{")) for r in rows] == [(7100000000, True)]
    assert [p.title for p in L.listing_posts(read_listing_files(spark, scratch)).collect()] == ["line1\nline2"]


def test_previous_without_a_group(spark):
    df = spark.createDataFrame([(i, (i * 37) % 101) for i in range(300)], "id INT, t INT")
    got = with_previous(df, [], ["t", "id"], F.expr("t div 9"), ["id"]).collect()
    order = [i for _, i in sorted((r.t, r.id) for r in got)]
    assert {r.id: (r.previous_id, r.previous_exists) for r in got} == {
        i: (before, before is not None) for before, i in zip([None, *order], order, strict=False)
    }


def test_changelog_records_keep_every_key(spark):
    """Many keys, spread over many ranges of each topic partition."""
    from feedstream.streaming.counting import changelog_records

    n = 500_000
    updates = spark.range(n).select(F.concat(F.lit("k"), "id").alias("key"), F.col("id").alias("count"))
    records = changelog_records(updates, 3, 3)
    found = records.agg(
        F.count("*"), F.count_distinct("key"), F.count_distinct("partition", "offset"), F.min("offset")
    ).first()
    assert tuple(found) == (n, n, n, 3 << 32)


def test_distant_times_keep_their_day_and_hour(spark):
    from feedstream.functions.time import hour_start, utc_date

    times = ["2300-01-01 23:59:59.999999", "1969-12-31 23:59:59.999999", "1960-01-01 00:00:00"]
    df = spark.createDataFrame([(t,) for t in times], "t STRING").withColumn("ts", F.to_timestamp("t"))
    for r in df.select("t", utc_date("ts").cast("string").alias("day"), hour_start("ts").cast("string").alias("hour")).collect():
        assert (r.day, r.hour) == (r.t[:10], r.t[:13] + ":00:00")


def test_sketches_count_the_empty_string(spark, scratch):
    from feedstream.plans.post_topic_reports import approx_distinct_keys

    rows = [("reddit-posts", 0, i, k, b"v") for i, k in enumerate([b"", b"a", b"", None])]
    df = spark.createDataFrame(rows, "topic STRING, partition INT, offset BIGINT, key BINARY, value BINARY")
    df.withColumn("timestamp", F.current_timestamp()).write.parquet(f"{scratch}/post_records.parquet")
    assert approx_distinct_keys(spark, scratch).first().approx_keys == 2


def test_validate_posts_modes(spark):
    from feedstream.operators.posts import validate_posts

    df = spark.createDataFrame([(i, v) for i, (v, _) in enumerate(VALUES)], "offset BIGINT, value STRING").withColumn(
        "partition", F.lit(0)
    )
    valid, rejects = validate_posts(df)
    assert valid.count() + rejects.count() == len(VALUES)
    good = df.where(F.col("offset").isin([0, 1, 2, 13]))
    assert validate_posts(good, on_error="fail")[0].count() == 4
    with pytest.raises(Exception, match="not a valid post"):
        validate_posts(df, on_error="fail")[0].collect()


def test_counter_record_pattern(spark):
    from feedstream.plans.counter_reports import is_counter_record

    # Values a counter writer could and could not have sent, made up for the test.
    rows = [("testKey", "1", True), ("testKey", "120", True), ("testKey", "0", True), ("testKey", "012", False),
            ("testKey", "12\n", False), ("testKey", " 1", False), ("testKey", "-1", False), ("testKey", "", False),
            ("testKey", None, False), (None, "1", False), ("testkey", "1", False), ("testKey", "١", False)]
    df = spark.createDataFrame(
        [(None if k is None else bytearray(k.encode()), None if v is None else bytearray(v.encode()), e) for k, v, e in rows],
        "key BINARY, value BINARY, expected BOOLEAN",
    )
    for r in df.select(is_counter_record().alias("got"), "expected").collect():
        assert r.got == r.expected


def test_catalog_and_command_line(spark, capsys):
    from feedstream.__main__ import main
    from feedstream.plans.catalog import reports

    names = set(reports())
    assert {"posts_per_subreddit", "count_by_key", "feed_end_to_end", "poll_gaps", "repeated_poll_bodies"} <= names
    assert main(["list"]) == 0
    assert "posts_per_subreddit" in capsys.readouterr().out
    import os

    assert main(["run", "posts_per_subreddit", "--tables", os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001"), "--show", "3"]) == 0


def test_topic_reads_from_start_positions(spark):
    import os

    from feedstream.sources.topics import Topic

    path = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001", "post_records.parquet")
    topic = Topic("reddit-posts", path=path)
    all_rows = brute.load(os.path.dirname(path), "post_records")
    starts = {0: 5_000_010_000, 3: 5_000_020_000}
    got = topic.read(spark, starting_offsets=starts).count()
    assert got == sum(1 for r in all_rows if r["offset"] >= starts.get(r["partition"], 0))
    assert Topic("t", kafka={"kafka.bootstrap.servers": "b:9092"})._kafka_start({1: 5}) == '{"t": {"1": 5}}'


def test_wrongly_sized_changelog_value_fails_the_report(spark):
    rows = [("t", 0, 0, T0, bytearray(b"k"), bytearray(b"\x00" * 7))]
    df = spark.createDataFrame(rows, "topic STRING, partition INT, offset BIGINT, timestamp TIMESTAMP, key BINARY, value BINARY")
    with pytest.raises(Exception, match="not 8 bytes"):
        C.distinct_changes(C.decode_changelog(df)).collect()


def test_distinctive_terms_count_a_retitled_post_once(spark):
    posts = spark.createDataFrame(
        [("a", "u1", "red fox"), ("a", "u1", "red fox"), ("a", "u1", "Red hen"), ("a", "u2", "red"), ("b", "u1", "hen"), ("b", "u3", "")],
        "subreddit string, url string, title string",
    )
    terms = P.distinctive_terms(posts)
    assert {(r.subreddit, r.term, r.posts, r.subreddits) for r in terms.collect()} == {
        ("a", "red", 2, 1), ("a", "fox", 1, 1), ("a", "hen", 1, 2), ("b", "hen", 1, 2)
    }
    # Terms are cut out of titles and counted once, not again for the spread over subreddits.
    assert "explode" not in terms._jdf.queryExecution().toString()
