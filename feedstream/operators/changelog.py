"""The count changelog and the latest-value table it describes.

A changelog record says "the key's running count is now ``value``"; a NULL
value deletes the key.  The latest record of a key is the one with the
largest offset, ties across partitions going to the larger partition, never
the largest value or timestamp.

"Latest" aggregates are idempotent, so landed copies of a record need no
deduplication there; they are hash aggregates on a DECIMAL sort key and
combine map-side, so a hot key costs one partial row per task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedstream.functions.codec import int64_from_bytes, utf8_text
from feedstream.functions.order import order_key, order_offset, order_partition
from feedstream.operators.ordered import DEFAULT_OFFSET_BUCKET, offset_bucket, running_max_before, with_previous

# Width of the time ranges that an as-of join works in, in microseconds.
TEN_MINUTES = 600_000_000


def decode_changelog(records: DataFrame) -> DataFrame:
    """Typed changes: ``key`` text, ``value`` BIGINT (NULL = delete).

    Records with a NULL key are dropped.  A non-NULL value that is not 8 bytes
    fails the job wherever the value is used.
    """
    return (
        records.where(F.col("key").isNotNull())
        .withColumn("key", utf8_text("key"))
        .withColumn("value", int64_from_bytes("value"))
    )


def distinct_changes(changes: DataFrame) -> DataFrame:
    """One row per changelog record: ``partition``, ``offset``, ``key``, ``value``."""
    return changes.select("partition", "offset", "key", "value").distinct()


def compact(changes: DataFrame) -> DataFrame:
    """Each key's latest record, deletes kept: ``key``, ``partition``, ``offset``, ``value``.

    This is what a compacted topic retains; compacting the result again
    changes nothing.
    """
    latest = changes.groupBy("key").agg(
        F.max(order_key()).alias("_o"), F.max_by("value", order_key()).alias("value")
    )
    return latest.select(
        "key", order_partition("_o").alias("partition"), order_offset("_o").alias("offset"), "value"
    )


def latest_values(changes: DataFrame) -> DataFrame:
    """The latest-value table: ``key``, ``value`` for keys whose latest record is not a delete.

    Deletes are dropped only after the latest record is chosen; dropping them
    first would bring deleted keys back.
    """
    return compact(changes).where(F.col("value").isNotNull()).select("key", "value")


def latest_values_as_of(changes: DataFrame, cutoff) -> DataFrame:
    """The latest-value table built from records with ``timestamp`` at or before ``cutoff``."""
    return latest_values(changes.where(F.col("timestamp") <= F.lit(cutoff).cast("timestamp")))


def with_published_value(records: DataFrame, changes: DataFrame, bucket_us: int = TEN_MINUTES) -> DataFrame:
    """Add ``published``: what the latest-value table held for the record's ``key`` at its
    ``timestamp``; NULL for a key that was deleted or not there yet.

    Only changes written by then count, and of those the one with the largest
    offset decides, ties by partition.  So this is a running maximum over time, not
    a lookup of the last change before.  Records and changes of a key are merged
    in time order, and ranges of ``bucket_us`` spread a hot key over many tasks.
    """
    # Changes come before records of the same microsecond.
    at = 2 * F.unix_micros("timestamp")
    change = F.struct(order_key().alias("order"), "value")
    merged = records.select("key", (at + 1).alias("_at"), F.struct("*").alias("_record")).unionByName(
        changes.select("key", at.alias("_at"), change.alias("_change")), allowMissingColumns=True
    )
    seen = running_max_before(merged, ["key"], "_at", F.expr(f"_at div {2 * bucket_us}"), "_change", "_latest")
    return seen.where(F.col("_record").isNotNull()).select("_record.*", F.col("_latest.value").alias("published"))


def tombstones(changes: DataFrame) -> DataFrame:
    """Keys whose latest record deletes them: ``key``, ``partition``, ``offset`` of
    the delete and ``last_value``, the latest non-NULL value before it."""
    o = order_key()
    per_key = changes.groupBy("key").agg(
        F.max(o).alias("_o"),
        F.max_by("value", o).alias("_latest"),
        F.max_by("value", F.when(F.col("value").isNotNull(), o)).alias("last_value"),
    )
    return per_key.where(F.col("_latest").isNull()).select(
        "key", order_partition("_o").alias("partition"), order_offset("_o").alias("offset"), "last_value"
    )


def regressions(changes: DataFrame, bucket_width: int = DEFAULT_OFFSET_BUCKET) -> DataFrame:
    """Records whose count falls below the key's previous record's count.

    Deletes, and the record right after a delete, are never regressions.
    Columns: ``partition``, ``offset``, ``key``, ``previous_value``, ``value``.
    """
    # One shuffle places each (key, offset bucket) in one task; the
    # deduplication and the look-back both run inside it.
    rows = (
        changes.select("partition", "offset", "key", "value")
        .withColumn("_b", offset_bucket("offset", bucket_width))
        .repartition("key", "_b")
        .distinct()
    )
    prev = with_previous(rows, ["key"], ["offset", "partition"], F.col("_b"), ["value"])
    return prev.where(F.col("value") < F.col("previous_value")).select(
        "partition", "offset", "key", "previous_value", "value"
    )


def change_stats(changes: DataFrame) -> DataFrame:
    """Per key: changes, deletes, offset range and count range of its records."""
    return (
        distinct_changes(changes)
        .groupBy("key")
        .agg(
            F.count(F.lit(1)).alias("changes"),
            F.count_if(F.col("value").isNull()).alias("deletes"),
            F.min("offset").alias("first_offset"),
            F.max("offset").alias("last_offset"),
            F.min("value").alias("min_value"),
            F.max("value").alias("max_value"),
        )
    )


def recount_diff(recounted: DataFrame, published: DataFrame) -> DataFrame:
    """Keys where a recount (``key``, ``count``) and a published table (``key``,
    ``value``) disagree, a missing side being NULL: ``key``, ``recounted``, ``published``."""
    r = recounted.select("key", F.col("count").alias("recounted"))
    p = published.select("key", F.col("value").alias("published"))
    return r.join(p, "key", "full_outer").where(~F.col("recounted").eqNullSafe(F.col("published")))
