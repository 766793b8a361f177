"""Topic records: distinct records, decoded keys, counts per key.

Landed topics hold at-least-once copies: rows that agree in topic, partition
and offset are one record.  Counting needs each record once, so the counting
jobs deduplicate on the record's position.  That shuffle hashes on
(partition, offset, key), which spreads a hot key over all tasks; the count
per key that follows ships partial counts only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedstream.functions.codec import utf8_text
from feedstream.operators.ordered import DEFAULT_OFFSET_BUCKET, offset_bucket, running_count


def decode_records(records: DataFrame) -> DataFrame:
    """Typed rows with text key and value (UTF-8, U+FFFD for malformed bytes)."""
    return records.withColumn("key", utf8_text("key")).withColumn("value", utf8_text("value"))


def distinct_records(records: DataFrame, *cols: str) -> DataFrame:
    """One row per record position, keeping ``cols`` (copies agree in every column)."""
    keep = ["partition", "offset"] + [c for c in cols if c not in ("partition", "offset")]
    return records.select(*keep).distinct()


def counted_records(records: DataFrame, *cols: str) -> DataFrame:
    """Distinct records that the count sees: non-NULL key and value, key decoded.

    The value is never parsed: a record holding broken JSON still counts.
    """
    return distinct_records(
        records.where(F.col("key").isNotNull() & F.col("value").isNotNull()).withColumn("key", utf8_text("key")),
        "key",
        *cols,
    )


def count_by_key(records: DataFrame) -> DataFrame:
    """All-time number of counted records per decoded key: ``key``, ``count``."""
    return counted_records(records).groupBy("key").agg(F.count(F.lit(1)).alias("count"))


def count_updates(records: DataFrame, bucket_width: int = DEFAULT_OFFSET_BUCKET) -> DataFrame:
    """Every counted record with its key's running total at that record.

    Records of a key are ordered by offset, ties by partition.  Columns:
    ``partition``, ``offset``, ``key``, ``count``; each key's counts run 1..n.
    """
    counted = (
        records.where(F.col("key").isNotNull() & F.col("value").isNotNull() & F.col("offset").isNotNull())
        .select("partition", "offset", utf8_text("key").alias("key"))
        .withColumn("_b", offset_bucket("offset", bucket_width))
        # One shuffle places each (key, offset bucket) in one task; the
        # deduplication and the numbering both run inside it.
        .repartition("key", "_b")
        .distinct()
    )
    return running_count(counted, ["key"], ["offset", "partition"], F.col("_b")).select(
        "partition", "offset", "key", "count"
    )


def top_keys(counts: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` keys with the largest ``count``, ties by key in code point order.

    ``rank`` is 1..k without gaps.  Only the top k rows of each task are
    shuffled to the final ranking.
    """
    top = counts.orderBy(F.col("count").desc(), F.col("key").asc()).limit(k)
    w = Window.orderBy(F.col("count").desc(), F.col("key").asc())
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "key", "count")


def heavy_keys(counts: DataFrame, share: float = 0.01) -> DataFrame:
    """Keys carrying at least ``share`` of all counted records: ``key``, ``est_count``.

    Counts are exact: with map-side partial counts the per-key table costs
    one small shuffle, so there is no need to trade accuracy for memory.
    """
    total = counts.agg(F.sum("count")).scalar()
    return counts.where(F.col("count") >= F.lit(share) * total).select(
        "key", F.col("count").alias("est_count")
    )
