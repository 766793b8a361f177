"""The count job: all-time records per key of the post topic, as a changelog.

Two named queries read the post topic from its earliest record:

* the trace query writes one line per record, including the records the count
  skips (NULL key or value), to a line folder;
* the count query keeps the running count per key in checkpointed state and
  publishes each key's new total, once per micro-batch in which it changed,
  to the count changelog topic as an 8-byte big-endian value.

The count query drops landed copies of a record by (partition, offset) with
one bit of state each, so a record counts once however often it is landed and
whichever batch its copies arrive in.  A Kafka source delivers
each offset once, so ``dedupe=False`` saves that state there.  The trace query
keeps no state: copies give equal lines, which ``read_lines`` returns once.

On the Parquet transport the changelog offset of an update is
``batch_id * 2^32 + n``, n numbering the batch's updates within a partition,
so offsets grow with time and a replayed batch lands the same offsets.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedstream.functions.codec import int64_to_bytes, utf8_bytes, utf8_text
from feedstream.functions.render import trace_line
from feedstream.operators.ordered import running_count
from feedstream.sources.topics import Topic, key_partition
from feedstream.streaming.runner import start, write_batch
from feedstream.streaming.seen import first_copies

COUNT_STATE_NAME = "reddit-post-count"


def tap_metrics(records: DataFrame, name: str) -> DataFrame:
    """Observe every record that passes, without changing the data.

    Per micro-batch, the query's progress reports ``records`` and ``skipped``
    (NULL key or value, which the count ignores) under ``name``.
    """
    skipped = F.col("key").isNull() | F.col("value").isNull()
    return records.observe(name, F.count(F.lit(1)).alias("records"), F.count_if(skipped).alias("skipped"))


def read_count_state(spark: SparkSession, checkpoint: str) -> DataFrame:
    """The count job's running totals as kept in its checkpointed state: ``key``, ``count``.

    The aggregation's state operator is looked up by name in the checkpoint's
    state metadata, next to the deduplication state of the same query.
    """
    location = f"{checkpoint}/count"
    operators = spark.read.format("state-metadata").load(location)
    op = operators.where(F.col("operatorName") == "stateStoreSave").select("operatorId").first()
    if op is None:
        raise ValueError(f"no aggregation state under {location}")
    state = spark.read.format("statestore").option("operatorId", op[0]).load(location)
    return state.select(F.col("key.key").alias("key"), F.col("value.count").alias("count"))


def records_to_count(records: DataFrame) -> DataFrame:
    """One row for each landed record, with what the count looks at: its key, and whether
    it has a value, which is empty then."""
    value = F.when(F.col("value").isNotNull(), F.lit(b""))
    return first_copies(records.select("partition", "offset", "key", value.alias("value")))


def running_counts(records: DataFrame) -> DataFrame:
    """Count per decoded key of records with a non-NULL key and value (never parsed)."""
    counted = records.where(F.col("key").isNotNull() & F.col("value").isNotNull())
    return counted.select(utf8_text("key").alias("key")).groupBy("key").agg(F.count(F.lit(1)).alias("count"))


# Updates of one topic partition are numbered in so many separate tasks at most.
NUMBERING_BUCKETS = 1024


def changelog_records(updates: DataFrame, batch_id: int, partitions: int) -> DataFrame:
    """Changelog records of one batch of updated totals (``key``, ``count``).

    Updates are placed by key and numbered within each topic partition, in the
    order of a hash of the key, whose values are the buckets of the numbering.
    """
    placed = updates.withColumn("partition", key_partition(utf8_bytes("key"), partitions)).withColumn(
        "_hash", F.pmod(F.hash("key"), F.lit(NUMBERING_BUCKETS))
    )
    numbered = running_count(placed, ["partition"], ["_hash", "key"], F.col("_hash"), name="seq")
    return numbered.select(
        "key",
        int64_to_bytes("count").alias("value"),
        "partition",
        (F.lit(batch_id).cast("bigint") * F.lit(1 << 32) + F.col("seq") - 1).alias("offset"),
        F.current_timestamp().alias("timestamp"),
    )


def publish_counts(changelog: Topic, writer: str):
    """A ``foreachBatch`` function publishing a batch of updated totals."""

    def run(updates: DataFrame, batch_id: int) -> None:
        # Numbering reads the updates twice; keep them so the stateful
        # aggregation runs once per batch.
        updates = updates.persist()
        changelog.write_batch(changelog_records(updates, batch_id, changelog.partitions), writer, batch_id)
        updates.unpersist()

    return run


def start_post_count(
    spark: SparkSession,
    post_topic: Topic,
    changelog: Topic,
    trace_path: str | None,
    checkpoint: str,
    name: str = COUNT_STATE_NAME,
    dedupe: bool = True,
    trigger: dict | None = None,
    max_files_per_trigger: int | None = None,
):
    """Start the count query and, when ``trace_path`` is given, the trace query."""
    trigger = {"availableNow": True} if trigger is None else trigger
    queries = []
    if trace_path is not None:
        source = post_topic.read_stream(spark, max_files_per_trigger=max_files_per_trigger)
        lines = source.select(
            "partition", "offset", trace_line(utf8_text("key"), utf8_text("value")).alias("line")
        )
        writer = lines.writeStream.format("json").option("path", trace_path)
        queries.append(start(writer, f"{name}-trace", f"{checkpoint}/trace", trigger))
    source = post_topic.read_stream(spark, max_files_per_trigger=max_files_per_trigger)
    source = tap_metrics(records_to_count(source) if dedupe else source, name)
    writer = running_counts(source).writeStream.outputMode("update").foreachBatch(publish_counts(changelog, name))
    queries.append(start(writer, name, f"{checkpoint}/count", trigger))
    return queries


def start_count_updates(
    spark: SparkSession,
    post_topic: Topic,
    output_path: str,
    checkpoint: str,
    name: str = "count-updates",
    trigger: dict | None = None,
    max_files_per_trigger: int | None = None,
):
    """Start a query that records each batch's updated totals as ``batch_id``, ``key``, ``count``.

    Read the output with ``read_count_updates``.
    """

    def run(updates: DataFrame, batch_id: int) -> None:
        rows = updates.select(F.lit(batch_id).cast("bigint").alias("batch_id"), "key", "count")
        write_batch(rows, output_path, name, batch_id)

    source = records_to_count(post_topic.read_stream(spark, max_files_per_trigger=max_files_per_trigger))
    writer = running_counts(source).writeStream.outputMode("update").foreachBatch(run)
    return start(writer, name, checkpoint, {"availableNow": True} if trigger is None else trigger)


def read_count_updates(spark: SparkSession, output_path: str) -> DataFrame:
    """Updated totals recorded by ``start_count_updates``, each once."""
    reader = spark.read.schema("batch_id BIGINT, key STRING, count BIGINT").option("recursiveFileLookup", "true")
    return reader.parquet(output_path).select("batch_id", "key", "count").distinct()
