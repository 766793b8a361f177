"""Health reports over landed topic tables.

They answer operational questions about the topics themselves: where to
start reading, how records spread over partitions, which keys break per-key
order, which records arrived late or carry malformed bytes.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedstream.functions.codec import is_well_formed_utf8, utf8_text
from feedstream.functions.time import utc_date
from feedstream.operators.ordered import (
    DEFAULT_OFFSET_BUCKET,
    offset_bucket,
    running_max_before,
    running_sum_before,
    with_previous,
)
from feedstream.operators.posts import classify_values
from feedstream.operators.records import distinct_records

HOUR_US = 3_600_000_000


def _union_topics(topics: Sequence[DataFrame], cols: Sequence[str]) -> DataFrame:
    out = None
    for t in topics:
        part = t.select(*cols)
        out = part if out is None else out.unionByName(part)
    return out


def partition_offset_ranges(topics: Sequence[DataFrame]) -> DataFrame:
    """Per topic partition: offset range, distinct records and writer time span."""
    rows = _union_topics(topics, ["topic", "partition", "offset", "timestamp"]).distinct()
    return rows.groupBy("topic", "partition").agg(
        F.min("offset").alias("min_offset"),
        F.max("offset").alias("max_offset"),
        F.count(F.lit(1)).alias("records"),
        F.min("timestamp").alias("first_ts"),
        F.max("timestamp").alias("last_ts"),
    )


def daily_volume(topics: Sequence[DataFrame]) -> DataFrame:
    """Per topic and UTC writer date: records, NULL keys, NULL values and key + value bytes."""
    rows = (
        _union_topics(topics, ["topic", "partition", "offset", "timestamp", "key", "value"])
        .select(
            "topic",
            "partition",
            "offset",
            utc_date("timestamp").alias("day"),
            F.col("key").isNull().alias("_nk"),
            F.col("value").isNull().alias("_nv"),
            (F.coalesce(F.octet_length("key"), F.lit(0)) + F.coalesce(F.octet_length("value"), F.lit(0)))
            .cast("bigint")
            .alias("_bytes"),
        )
        .distinct()
    )
    return rows.groupBy("topic", "day").agg(
        F.count(F.lit(1)).alias("records"),
        F.count_if("_nk").alias("null_keys"),
        F.count_if("_nv").alias("null_values"),
        F.sum("_bytes").alias("bytes"),
    )


def key_partition_conflicts(topics: Sequence[DataFrame]) -> DataFrame:
    """Keys (raw bytes) found in two or more partitions of one topic, with the
    sorted partitions and the number of distinct records."""
    rows = (
        _union_topics(topics, ["topic", "partition", "offset", "key"]).where(F.col("key").isNotNull()).distinct()
    )
    per_partition = rows.groupBy("topic", "key", "partition").agg(F.count(F.lit(1)).alias("_n"))
    return (
        per_partition.groupBy("topic", "key")
        .agg(F.array_sort(F.collect_list("partition")).alias("partitions"), F.sum("_n").alias("records"))
        .where(F.size("partitions") >= 2)
    )


def partition_skew(records: DataFrame) -> DataFrame:
    """Per partition: records, distinct keys, the key with most records (ties by
    smallest key), its records and its share of the partition."""
    rows = distinct_records(records, "key").withColumn("key", utf8_text("key"))
    per_key = rows.groupBy("partition", "key").agg(F.count(F.lit(1)).alias("_n"))
    keyed = F.col("key").isNotNull()
    # The top key is the smallest (-records, key): most records, then smallest key.
    top = F.struct((-F.col("_n")).alias("neg"), F.col("key").alias("key"))
    per_partition = per_key.groupBy("partition").agg(
        F.sum("_n").alias("records"),
        F.count_if(keyed).alias("keys"),
        F.min(F.when(keyed, top)).alias("_top"),
    )
    return per_partition.select(
        "partition",
        "records",
        "keys",
        F.col("_top.key").alias("top_key"),
        (-F.col("_top.neg")).alias("top_key_records"),
        (-F.col("_top.neg") / F.col("records")).cast("double").alias("top_share"),
    )


def late_records(records: DataFrame, threshold_us: int = HOUR_US, bucket_width: int = DEFAULT_OFFSET_BUCKET) -> DataFrame:
    """Records whose timestamp lags the partition's high-water mark (the latest
    timestamp at a smaller offset) by more than ``threshold_us`` microseconds."""
    rows = (
        records.select("partition", "offset", "timestamp")
        .withColumn("_b", offset_bucket("offset", bucket_width))
        .repartition("partition", "_b")
        .distinct()
    )
    marked = running_max_before(rows, ["partition"], "offset", F.col("_b"), "timestamp", "high_water")
    lateness = F.unix_micros("high_water") - F.unix_micros("timestamp")
    return marked.where(lateness > F.lit(threshold_us)).select(
        "partition", "offset", "timestamp", "high_water", lateness.alias("lateness_us")
    )


def invalid_utf8(records: DataFrame) -> DataFrame:
    """Records whose key or value bytes are not well-formed UTF-8."""
    rows = records.select(
        "partition",
        "offset",
        (~is_well_formed_utf8("key")).alias("bad_key"),
        (~is_well_formed_utf8("value")).alias("bad_value"),
    ).where(F.col("bad_key") | F.col("bad_value"))
    return rows.distinct()


def key_value_mismatch(records: DataFrame) -> DataFrame:
    """Records holding a valid post whose ``subreddit`` differs from the record key."""
    posts = classify_values(records.where(F.col("key").isNotNull()).withColumn("key", utf8_text("key")))
    return (
        posts.where(F.col("reason").isNull() & (F.col("subreddit") != F.col("key")))
        .select("partition", "offset", "key", "subreddit")
        .distinct()
    )


def normalized_key(key: str = "key"):
    """Key without surrounding spaces, tabs and newlines, lower-cased."""
    return F.lower(F.expr(f"trim(BOTH ' \\t\\n' FROM `{key}`)"))


def case_variants(records: DataFrame) -> DataFrame:
    """Normalized keys that come from two or more distinct raw keys, with the
    sorted raw variants and the number of records carrying any of them."""
    rows = distinct_records(records.where(F.col("key").isNotNull()), "key").withColumn("key", utf8_text("key"))
    per_key = rows.groupBy("key").agg(F.count(F.lit(1)).alias("_n"))
    return (
        per_key.withColumn("normalized", normalized_key())
        .groupBy("normalized")
        .agg(F.array_sort(F.collect_list("key")).alias("variants"), F.sum("_n").alias("records"))
        .where(F.size("variants") >= 2)
    )


def times_read(records: DataFrame, commits: DataFrame, bucket_width: int = DEFAULT_OFFSET_BUCKET) -> DataFrame:
    """Add ``reads``: how often a consumer group read each record, judged by its ``commits``.

    Between two commits of a partition the group read all offsets from the earlier
    position up to the later one, and nothing if it was set back.  It began, and
    begins again after a NULL position, at the partition's start.  Where one read ends
    and the next begins, both cancel out, so only setbacks are left to add up.
    """
    start = F.lit(-1)
    steps = with_previous(
        commits.select("partition", "commit_id", "position").distinct(),
        ["partition"],
        ["commit_id"],
        offset_bucket("commit_id", bucket_width),
        ["position"],
    ).select("partition", F.coalesce("previous_position", start).alias("low"), F.coalesce("position", start).alias("high"))
    edges = F.inline(F.array(*[F.struct(F.col(at).alias("at"), F.lit(n).alias("reads")) for at, n in (("low", 1), ("high", -1))]))
    changes = steps.where("low < high").select("partition", edges).groupBy("partition", "at").agg(F.sum("reads").alias("_change"))
    # A change at an offset comes before the record there.
    merged = records.select("partition", (2 * F.col("offset") + 1).alias("_at"), F.struct("*").alias("_record")).unionByName(
        changes.where("_change <> 0").select("partition", (2 * F.col("at")).alias("_at"), "_change"), allowMissingColumns=True
    )
    read = running_sum_before(merged, ["partition"], "_at", offset_bucket("_at", 2 * bucket_width), "_change", "reads")
    return read.where(F.col("_record").isNotNull()).select("_record.*", "reads")


def trending_keys(hourly: DataFrame, k: int = 10, hours: int = 24) -> DataFrame:
    """For each hour, the ``k`` keys that rose most above their own level of the ``hours`` before.

    ``hourly`` holds counts as ``window_start``, ``key``, ``count``.  A key scores its count minus the
    earlier hourly mean, over the root of that mean plus one; only scores above 0 are ranked.
    """
    number = F.call_function("div", F.unix_micros("window_start"), F.lit(HOUR_US))
    day = Window.partitionBy("key").orderBy("_hour").rangeBetween(-hours, -1)
    level = F.col("before") / hours
    best = Window.partitionBy("window_start").orderBy(F.desc("score"), "key")
    return (
        hourly.withColumn("_hour", number)
        .withColumn("before", F.coalesce(F.sum("count").over(day), F.lit(0)))
        .withColumn("score", (F.col("count") - level) / F.sqrt(level + 1))
        .where("score > 0")
        .withColumn("rank", F.row_number().over(best))
        .where(F.col("rank") <= k)
        .select(F.col("window_start").alias("hour"), "rank", "key", "count", "before", "score")
    )


def key_first_last_seen(records: DataFrame) -> DataFrame:
    """Per key: earliest and latest writer timestamp and distinct records."""
    rows = distinct_records(records.where(F.col("key").isNotNull()), "key", "timestamp").withColumn(
        "key", utf8_text("key")
    )
    return rows.groupBy("key").agg(
        F.min("timestamp").alias("first_seen"),
        F.max("timestamp").alias("last_seen"),
        F.count(F.lit(1)).alias("records"),
    )


__all__ = [
    "case_variants",
    "daily_volume",
    "invalid_utf8",
    "key_first_last_seen",
    "key_partition_conflicts",
    "key_value_mismatch",
    "late_records",
    "partition_offset_ranges",
    "partition_skew",
    "times_read",
    "trending_keys",
]
