"""Jobs that write topics, tables and line folders, as named reports.

Each runs its job over the landed tables to completion (``availableNow``) in
a fresh folder under the session's checkpoint folder and returns what the job
wrote, read back, so the result shows what a downstream reader would see.
"""

from __future__ import annotations

from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedstream.functions.codec import int64_to_bytes, utf8_text
from feedstream.operators import changelog as C
from feedstream.operators import records as R
from feedstream.operators.posts import classify_values
from feedstream.schemas import COUNT_TOPIC, COUNTER_TOPIC, POST_TOPIC
from feedstream.session import run_folder
from feedstream.sources.lines import read_lines
from feedstream.sources.tables import read_table, table_path
from feedstream.sources.topics import Topic, key_partition
from feedstream.streaming import await_all
from feedstream.streaming.consumers import (
    read_hourly_counts,
    start_change_feed,
    start_dedupe,
    start_hourly_counts,
    start_post_cards,
    start_record_tail,
)
from feedstream.streaming.counting import changelog_records, read_count_updates, start_count_updates, start_post_count
from feedstream.streaming.ingest import POS_BITS, ingest_frames, read_quarantine, start_listing_ingest
from feedstream.streaming.positions import read_posts, start_post_reader
from feedstream.streaming.tables import read_table_version, start_count_table


def landed_topic(tables_dir: str, table: str, name: str) -> Topic:
    """A landed topic table read as a topic on the Parquet transport."""
    return Topic(name, path=table_path(tables_dir, table))


def post_records_with_position(topic: DataFrame) -> DataFrame:
    """Post records written by the ingest, each once, with ``poll_id`` and
    ``pos`` recovered from the offset."""
    return topic.select(
        F.shiftright("offset", POS_BITS).alias("poll_id"),
        (F.col("offset").bitwiseAND(F.lit((1 << POS_BITS) - 1))).cast("int").alias("pos"),
        utf8_text("key").alias("key"),
        utf8_text("value").alias("value"),
    ).distinct()


def listing_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ingest every landed poll into keyed post records, quarantining bad
    listings and children; returns the post records written: ``poll_id``,
    ``pos``, ``key``, ``value``."""
    root = run_folder(spark, "listing_ingest")
    topic = Topic(POST_TOPIC, path=f"{root}/post_topic")
    q = start_listing_ingest(
        spark, table_path(tables_dir, "listing_polls"), topic, f"{root}/quarantine", f"{root}/checkpoint"
    )
    await_all([q])
    return post_records_with_position(topic.read(spark))


def listing_ingest_strict(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ingest in fail mode: the first bad listing or child stops the job.

    Returns one row, ``polls``, ``ingested`` (whether the job finished) and
    ``error`` (why it stopped, NULL when it finished).
    """
    root = run_folder(spark, "listing_ingest_strict")
    topic = Topic(POST_TOPIC, path=f"{root}/post_topic")
    polls = read_table(spark, tables_dir, "listing_polls")
    error = None
    try:
        records, _ = ingest_frames(polls, strict=True)
        topic.write(records.select("key", "value", "offset", "timestamp"))
    except PySparkException as exc:
        # A listing that fails validation is this report's result; other
        # failures are the cluster's.
        if "USER_RAISED_EXCEPTION" not in str(exc):
            raise
        error = str(exc).strip()
    n = polls.count()
    return spark.createDataFrame(
        [(n, error is None, error)], "polls BIGINT, ingested BOOLEAN, error STRING"
    )


def post_count_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the count job over the whole post topic and return the final total
    per key as published on the count changelog: ``key``, ``count``."""
    root = run_folder(spark, "post_count_stream")
    changelog = Topic(COUNT_TOPIC, path=f"{root}/count_topic", partitions=3)
    qs = start_post_count(
        spark, landed_topic(tables_dir, "post_records", POST_TOPIC), changelog, f"{root}/trace", f"{root}/checkpoint"
    )
    await_all(qs)
    latest = C.latest_values(C.decode_changelog(changelog.read(spark)))
    return latest.select("key", F.col("value").alias("count"))


def record_trace_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the count job and return its trace side output: one line per record."""
    root = run_folder(spark, "record_trace_lines")
    changelog = Topic(COUNT_TOPIC, path=f"{root}/count_topic", partitions=3)
    qs = start_post_count(
        spark, landed_topic(tables_dir, "post_records", POST_TOPIC), changelog, f"{root}/trace", f"{root}/checkpoint"
    )
    await_all(qs)
    return read_lines(spark, f"{root}/trace")


def stream_count_updates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each micro-batch's updated totals: ``batch_id``, ``key``, ``count``."""
    root = run_folder(spark, "stream_count_updates")
    q = start_count_updates(
        spark, landed_topic(tables_dir, "post_records", POST_TOPIC), f"{root}/updates", f"{root}/checkpoint"
    )
    await_all([q])
    return read_count_updates(spark, f"{root}/updates")


def count_table_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Maintain the stored latest-value table from the count changelog and
    return it: ``key``, ``value``."""
    root = run_folder(spark, "count_table_upsert")
    q = start_count_table(
        spark, landed_topic(tables_dir, "count_changelog", COUNT_TOPIC), f"{root}/table", f"{root}/checkpoint"
    )
    await_all([q])
    return read_table_version(spark, f"{root}/table")


def count_table_view(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Render the count table's change feed as labelled lines: ``partition``, ``offset``, ``line``."""
    root = run_folder(spark, "count_table_view")
    q = start_change_feed(
        spark, landed_topic(tables_dir, "count_changelog", COUNT_TOPIC), f"{root}/lines", f"{root}/checkpoint"
    )
    await_all([q])
    return read_lines(spark, f"{root}/lines")


def counter_tail(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Render every counter topic record as one metadata line."""
    root = run_folder(spark, "counter_tail")
    q = start_record_tail(
        spark, landed_topic(tables_dir, "counter_records", COUNTER_TOPIC), f"{root}/lines", f"{root}/checkpoint"
    )
    await_all([q])
    return read_lines(spark, f"{root}/lines")


def post_card_consumer(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Render every valid post record as a card; invalid ones go to quarantine."""
    root = run_folder(spark, "post_card_consumer")
    q = start_post_cards(
        spark,
        landed_topic(tables_dir, "post_records", POST_TOPIC),
        f"{root}/cards",
        f"{root}/quarantine",
        f"{root}/checkpoint",
    )
    await_all([q])
    return read_lines(spark, f"{root}/cards")


def dedupe_landed_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Copy the post topic with one row per (topic, partition, offset)."""
    root = run_folder(spark, "dedupe_landed_records")
    q = start_dedupe(
        spark, landed_topic(tables_dir, "post_records", POST_TOPIC), f"{root}/records", f"{root}/checkpoint"
    )
    await_all([q])
    return Topic(POST_TOPIC, path=f"{root}/records").read(spark)


def hourly_key_counts_watermarked(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly counts per key as a stream with a one-hour watermark."""
    root = run_folder(spark, "hourly_key_counts_watermarked")
    q = start_hourly_counts(
        spark, landed_topic(tables_dir, "post_records", POST_TOPIC), f"{root}/counts", f"{root}/checkpoint"
    )
    await_all([q])
    return read_hourly_counts(spark, f"{root}/counts")


def feed_end_to_end(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed listings -> post topic -> count changelog -> stored count table.

    Returns the stored table as ``key``, ``count``.
    """
    root = run_folder(spark, "feed_end_to_end")
    posts = Topic(POST_TOPIC, path=f"{root}/post_topic")
    changelog = Topic(COUNT_TOPIC, path=f"{root}/count_topic", partitions=3)
    await_all(
        [
            start_listing_ingest(
                spark, table_path(tables_dir, "listing_polls"), posts, f"{root}/quarantine", f"{root}/ck/ingest"
            )
        ]
    )
    await_all(start_post_count(spark, posts, changelog, f"{root}/trace", f"{root}/ck/count"))
    await_all([start_count_table(spark, changelog, f"{root}/table", f"{root}/ck/table")])
    return read_table_version(spark, f"{root}/table").select("key", F.col("value").alias("count"))


def compact_changelog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compact the count changelog to each key's last record (deletes kept),
    write it as a changelog topic, and return it decoded."""
    root = run_folder(spark, "compact_changelog")
    changes = C.decode_changelog(read_table(spark, tables_dir, "count_changelog"))
    compacted = Topic(COUNT_TOPIC, path=f"{root}/compacted", partitions=3)
    compacted.write(C.compact(changes).withColumn("value", int64_to_bytes("value")))
    written = C.decode_changelog(compacted.read(spark))
    return written.select("key", "partition", "offset", "value")


def encode_count_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish the all-time count per key as changelog wire records and return
    them as written: ``key`` (UTF-8 bytes), ``value`` (8 bytes)."""
    root = run_folder(spark, "encode_count_records")
    counts = R.count_by_key(read_table(spark, tables_dir, "post_records"))
    changelog = Topic(COUNT_TOPIC, path=f"{root}/count_topic", partitions=3)
    records = changelog_records(counts, 0, changelog.partitions)
    changelog.write(records)
    return changelog.read(spark).select("key", "value")


# Target offsets of republished records: source offset * 2^10 + source partition,
# so order within a source partition follows source offsets.
SOURCE_PARTITION_BITS = 10


def with_source_position(written: DataFrame) -> DataFrame:
    """Republished records with the position that their offsets came from."""
    return written.withColumns(
        {
            "source_partition": F.col("offset").bitwiseAND(F.lit((1 << SOURCE_PARTITION_BITS) - 1)).cast("int"),
            "source_offset": F.shiftright("offset", SOURCE_PARTITION_BITS),
        }
    )


def directed_partition_write(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Republish every counter record into partition 0 of a target topic and
    return the written records with their source position."""
    root = run_folder(spark, "directed_partition_write")
    source = R.distinct_records(read_table(spark, tables_dir, "counter_records"), "timestamp", "key", "value")
    target = Topic(COUNTER_TOPIC, path=f"{root}/target")
    target.write(
        source.select(
            "key", "value", "timestamp", F.lit(0).alias("partition"), target_offset().alias("offset")
        ),
        producer_options={"kafka.acks": "all", "kafka.retries": "0"},
    )
    return with_source_position(target.read(spark)).select("source_partition", "source_offset", "partition", "key", "value")


def target_offset(offset: str = "offset", partition: str = "partition"):
    """Offset of a republished record: larger source offsets of a partition give larger
    ones, and no two records of a topic share one."""
    fits = (F.col(partition) < F.lit(1 << SOURCE_PARTITION_BITS)) & (F.col(offset) < F.lit(1 << 52))
    return F.when(fits, F.shiftleft(offset, SOURCE_PARTITION_BITS) + F.col(partition)).otherwise(
        F.raise_error(F.lit("source position does not fit a target offset")).cast("bigint")
    )


def rekey_post_topic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Republish the post topic keyed by the subreddit in each value, so that every key lies
    in one partition, and return the written records with their source position.

    Records without a valid post keep their key; those without a key are spread by their
    position.  Offsets follow from source positions, so no key is sorted or numbered.
    """
    root = run_folder(spark, "rekey_post_topic")
    source = R.distinct_records(read_table(spark, tables_dir, "post_records"), "timestamp", "key", "value")
    target = Topic(POST_TOPIC, path=f"{root}/post_topic")
    key = F.coalesce(F.col("subreddit").cast("binary"), "key")
    spread = F.coalesce(key, F.concat_ws(":", "partition", "offset").cast("binary"))
    target.write(
        classify_values(source).select(
            key.alias("key"),
            "value",
            "timestamp",
            key_partition(spread, target.partitions).alias("partition"),
            target_offset().alias("offset"),
        )
    )
    return with_source_position(target.read(spark)).select(
        "source_partition", "source_offset", "partition", "offset", "key", "value"
    )


def post_consumer_resume(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Restart the post consumer at its committed positions, or at the topic's end where it
    has none, and return the posts it then reads."""
    root = run_folder(spark, "post_consumer_resume")
    topic = landed_topic(tables_dir, "post_records", POST_TOPIC)
    commits = read_table(spark, tables_dir, "consumer_commits")
    await_all([start_post_reader(spark, topic, commits, f"{root}/posts", f"{root}/commits", f"{root}/checkpoint")])
    return read_posts(spark, f"{root}/posts")


def read_ingest_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """The quarantine written by an ingest run under ``root``."""
    return read_quarantine(spark, f"{root}/quarantine")


__all__ = [
    "count_table_upsert",
    "count_table_view",
    "counter_tail",
    "compact_changelog",
    "dedupe_landed_records",
    "directed_partition_write",
    "encode_count_records",
    "feed_end_to_end",
    "hourly_key_counts_watermarked",
    "listing_ingest",
    "listing_ingest_strict",
    "post_card_consumer",
    "post_consumer_resume",
    "post_count_stream",
    "rekey_post_topic",
    "record_trace_lines",
    "stream_count_updates",
]
