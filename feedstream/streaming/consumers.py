"""Consumer jobs: topic records rendered as lines, cleaned copies of a topic,
and windowed counts.

Every job reads its topic from the earliest record under a named checkpoint,
so a restart resumes at the consumer's committed position.  Landed copies of
a record give equal lines, which the readers of line folders and quarantines
return once, so the jobs that write them keep no state.  Copies of a topic and
windowed counts drop landed copies themselves.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedstream.functions.codec import utf8_text
from feedstream.functions.render import change_line, post_card, record_line
from feedstream.operators.changelog import decode_changelog
from feedstream.operators.posts import classify_values
from feedstream.schemas import COUNT_TABLE_LABEL
from feedstream.sources.topics import Topic
from feedstream.streaming.positions import start_offsets
from feedstream.streaming.runner import staged_batch, start, write_batch
from feedstream.streaming.seen import first_copies

HOUR = "1 hour"


def _trigger(trigger):
    return {"availableNow": True} if trigger is None else trigger


def _line_query(lines: DataFrame, path: str, name: str, checkpoint: str, trigger):
    writer = lines.select("partition", "offset", "line").writeStream.format("json").option("path", path)
    return start(writer, name, checkpoint, _trigger(trigger))


def start_post_cards(
    spark: SparkSession,
    post_topic: Topic,
    cards_path: str,
    quarantine_path: str,
    checkpoint: str,
    group: str = "reddit-consumer-group",
    trigger: dict | None = None,
    starting_offsets="earliest",
):
    """Render every valid post as a five-line card; quarantine the other records.

    Cards go to ``cards_path`` as lines; rejects (``partition``, ``offset``,
    ``reason``, ``raw``) to ``quarantine_path``.  ``group`` names the consumer
    position kept in ``checkpoint``.  With ``starting_offsets="latest"`` only records
    that land after the first start are read.
    """
    records = post_topic.read_stream(spark, start_offsets(spark, post_topic, starting_offsets, checkpoint)).select("partition", "offset", "value")

    def run(batch: DataFrame, batch_id: int) -> None:
        card = post_card(F.col("title"), F.col("subreddit"), F.col("url"))
        text = F.when(F.col("reason").isNull(), card).otherwise(F.col("raw"))
        rendered = classify_values(batch).select("partition", "offset", "reason", text.alias("text"))
        with staged_batch(rendered, f"{checkpoint}/rendered", group, batch_id) as rows:
            cards = rows.where(F.col("reason").isNull()).select("partition", "offset", F.col("text").alias("line"))
            write_batch(cards, cards_path, group, batch_id, fmt="json")
            rejects = rows.where(F.col("reason").isNotNull()).select("partition", "offset", "reason", F.col("text").alias("raw"))
            write_batch(rejects, quarantine_path, group, batch_id)

    return start(records.writeStream.foreachBatch(run), group, checkpoint, _trigger(trigger))


def read_rejected_records(spark: SparkSession, quarantine_path: str) -> DataFrame:
    """Records that ``start_post_cards`` put into quarantine, each once."""
    schema = "partition INT, offset BIGINT, reason STRING, raw STRING"
    rows = spark.read.schema(schema).option("recursiveFileLookup", "true").parquet(quarantine_path)
    return rows.select("partition", "offset", "reason", "raw").distinct()


def start_change_feed(
    spark: SparkSession,
    changelog: Topic,
    lines_path: str,
    checkpoint: str,
    label: str = COUNT_TABLE_LABEL,
    name: str = "reddit-post-count-consumer",
    trigger: dict | None = None,
):
    """Render every change of the count table as one labelled line.

    Values are decoded from 8 bytes; any other length fails the query.
    """
    changes = decode_changelog(changelog.read_stream(spark))
    lines = changes.select("partition", "offset", change_line(label, F.col("key"), F.col("value")).alias("line"))
    return _line_query(lines, lines_path, name, checkpoint, trigger)


def start_record_tail(
    spark: SparkSession,
    topic: Topic,
    lines_path: str,
    checkpoint: str,
    name: str = "group1",
    trigger: dict | None = None,
    starting_offsets="earliest",
):
    """Render every record of a topic as one metadata line, or with
    ``starting_offsets="latest"`` every record that lands after the first start."""
    records = topic.read_stream(spark, start_offsets(spark, topic, starting_offsets, checkpoint))
    lines = records.select(
        "partition",
        "offset",
        record_line(F.col("topic"), F.col("partition"), utf8_text("key"), utf8_text("value")).alias("line"),
    )
    return _line_query(lines, lines_path, name, checkpoint, trigger)


def start_dedupe(
    spark: SparkSession,
    topic: Topic,
    output_path: str,
    checkpoint: str,
    name: str = "dedupe-landed-records",
    trigger: dict | None = None,
    max_files_per_trigger: int | None = None,
):
    """Copy a landed topic to ``output_path`` with one row per record.

    Copies that arrive in later batches are dropped too: the positions seen
    so far are kept in the query's state.
    """
    records = first_copies(topic.read_stream(spark, max_files_per_trigger=max_files_per_trigger))
    writer = records.writeStream.format("parquet").option("path", output_path)
    return start(writer, name, checkpoint, _trigger(trigger))


def start_hourly_counts(
    spark: SparkSession,
    post_topic: Topic,
    output_path: str,
    checkpoint: str,
    watermark: str = HOUR,
    name: str = "hourly-key-counts",
    trigger: dict | None = None,
    max_files_per_trigger: int | None = None,
):
    """Count records per key in hourly windows of writer time, as a stream.

    Records arriving more than ``watermark`` behind the latest writer time
    seen are dropped.  Every batch writes the windows that it changed, open ones
    too; ``read_hourly_counts`` returns the newest count of each.
    Deduplication keys include the timestamp, so its state is evicted with
    the watermark too.
    """
    records = post_topic.read_stream(spark, max_files_per_trigger=max_files_per_trigger).withWatermark(
        "timestamp", watermark
    )
    records = records.dropDuplicates(["topic", "partition", "offset", "timestamp"])
    counted = records.where(F.col("key").isNotNull() & F.col("value").isNotNull())
    counts = counted.groupBy(F.window("timestamp", "1 hour"), utf8_text("key").alias("key")).agg(
        F.count(F.lit(1)).alias("count")
    )
    rows = counts.select(F.col("window.start").alias("window_start"), "key", "count")

    def run(changed: DataFrame, batch_id: int) -> None:
        write_batch(changed, output_path, name, batch_id)

    return start(rows.writeStream.outputMode("update").foreachBatch(run), name, checkpoint, _trigger(trigger))


def read_hourly_counts(spark: SparkSession, output_path: str) -> DataFrame:
    """Counts that ``start_hourly_counts`` wrote: ``window_start``, ``key``, ``count``.  A count
    only grows, so the largest is the newest."""
    reader = spark.read.schema("window_start TIMESTAMP, key STRING, count BIGINT").option("recursiveFileLookup", "true")
    return reader.parquet(output_path).groupBy("window_start", "key").agg(F.max("count").alias("count"))
