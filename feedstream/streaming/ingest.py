"""Listing ingest: landed listing responses to keyed post records.

Each micro-batch of landed polls is parsed once and split three ways:

* posts, keyed by subreddit, appended to the post topic;
* bad listings and bad children, with poll, position, raw text and reason,
  appended to the quarantine table;
* in fail mode, a bad listing or child fails the batch instead.

On the Parquet transport a post record's position is derived from where the
post was found: offset = poll_id * 2^20 + pos, so a listing may hold up to
2^20 children and a replay lands the same offsets again.  The record
timestamp is the poll's fetch time.  The checkpoint remembers which landed
files were ingested, so a restart ingests only new polls.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedstream.operators import listings as L
from feedstream.schemas import LISTING_POLLS
from feedstream.sources.tables import stream_parquet
from feedstream.sources.topics import Topic
from feedstream.streaming.runner import start, write_batch

POS_BITS = 20

QUARANTINE_COLUMNS = ["poll_id", "pos", "reason", "raw"]


def post_offset(poll_id: str = "poll_id", pos: str = "pos"):
    """Offset of a post record: the poll id shifted left by 20 bits, plus the position."""
    return F.shiftleft(F.col(poll_id).cast("bigint"), POS_BITS) + F.col(pos)


def ingest_frames(polls: DataFrame, strict: bool = False, parsed: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """Split landed polls into post records (envelope fields) and quarantine rows.

    With ``strict``, the post records fail the job at the first bad listing
    or child (no promise about which rows were written before).  ``parsed``
    may pass ``parse_listings(polls)`` already computed (and cached).
    """
    parsed = L.parse_listings(polls) if parsed is None else parsed
    rejects = L.rejects_of(parsed)
    if strict:
        parsed = parsed.where(
            F.assert_true(
                F.col("status") == L.OK,
                F.concat(F.lit("listing "), F.col("poll_id").cast("string"), F.lit(" is "), F.col("status")),
            ).isNull()
        )
    children = L.explode_children(parsed, keep=("poll_id", "fetched_at"))
    if strict:
        children = children.where(
            F.assert_true(
                F.col("is_post"),
                F.format_string("child %d of listing %d is not a post", F.col("pos"), F.col("poll_id")),
            ).isNull()
        )
    # Positions must fit the offset layout: pos below 2^20, poll_id below 2^43.
    fits = (F.col("pos") < F.lit(1 << POS_BITS)) & (F.col("poll_id") < F.lit(1 << (63 - POS_BITS)))
    guard = F.when(fits, F.col("pos")).otherwise(
        F.raise_error(F.lit("poll id or child position does not fit a post record offset")).cast("int")
    )
    posts = L.project_posts(children.withColumn("pos", guard), keep=("poll_id", "pos", "fetched_at"))
    records = posts.select(
        "poll_id",
        "pos",
        F.col("subreddit").alias("key"),
        L.post_value().alias("value"),
        post_offset().alias("offset"),
        F.col("fetched_at").alias("timestamp"),
    )
    return records, rejects


def ingest_batch(post_topic: Topic, quarantine_path: str, writer: str, strict: bool = False):
    """A ``foreachBatch`` function that ingests one micro-batch of polls."""

    def run(polls: DataFrame, batch_id: int) -> None:
        # Parse the batch once; posts and rejects are both read from the cache.
        parsed = L.parse_listings(polls).persist()
        records, rejects = ingest_frames(polls, strict=strict, parsed=parsed)
        post_topic.write_batch(records.select("key", "value", "offset", "timestamp"), writer, batch_id)
        if not strict:
            write_batch(rejects.select(*QUARANTINE_COLUMNS), quarantine_path, writer, batch_id)
        parsed.unpersist()

    return run


def start_listing_ingest(
    spark: SparkSession,
    listings_path: str | None,
    post_topic: Topic,
    quarantine_path: str,
    checkpoint: str,
    name: str = "listing-ingest",
    strict: bool = False,
    trigger: dict | None = None,
    max_files_per_trigger: int | None = None,
    polls: DataFrame | None = None,
):
    """Start the ingest of landed polls.

    The polls are Parquet rows ``poll_id, fetched_at, body`` under
    ``listings_path``, or any streaming frame of those columns given as
    ``polls`` (for example ``read_listing_files_stream`` over ``<poll_id>.json``
    files).
    """
    if polls is None:
        polls = stream_parquet(spark, listings_path, LISTING_POLLS, max_files_per_trigger)
    writer = polls.writeStream.foreachBatch(ingest_batch(post_topic, quarantine_path, name, strict))
    return start(writer, name, checkpoint, {"availableNow": True} if trigger is None else trigger)


def read_quarantine(spark: SparkSession, quarantine_path: str) -> DataFrame:
    """Read the ingest quarantine: ``poll_id``, ``pos``, ``reason``, ``raw``,
    each rejected item once (a replayed batch lands exact repeats)."""
    schema = "poll_id BIGINT, pos INT, reason STRING, raw STRING"
    reader = spark.read.schema(schema).option("recursiveFileLookup", "true")
    return reader.parquet(quarantine_path).select(*QUARANTINE_COLUMNS).distinct()
