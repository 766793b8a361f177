"""Reports that span several landed topics or both quarantines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedstream.operators import listings as L
from feedstream.operators import posts as P
from feedstream.operators import topics as T
from feedstream.operators.records import distinct_records
from feedstream.sources.tables import read_table

TOPIC_TABLES = ("post_records", "count_changelog", "counter_records")
KEYED_TOPIC_TABLES = ("post_records", "count_changelog")


def daily_topic_volume(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per topic and UTC writer date: records, NULL keys, NULL values and bytes."""
    return T.daily_volume([read_table(spark, tables_dir, t) for t in TOPIC_TABLES])


def partition_offset_ranges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per topic partition: offset range, records and writer time span."""
    return T.partition_offset_ranges([read_table(spark, tables_dir, t) for t in TOPIC_TABLES])


def key_partition_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keys found in more than one partition of a keyed topic."""
    return T.key_partition_conflicts([read_table(spark, tables_dir, t) for t in KEYED_TOPIC_TABLES])


def reject_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quarantined items per source (listing, post_record) and reason."""
    listing = L.listing_rejects(read_table(spark, tables_dir, "listing_polls")).select(
        F.lit("listing").alias("source"), "reason"
    )
    records = read_table(spark, tables_dir, "post_records").select("partition", "offset", "value")
    post = (
        P.post_rejects(records)
        .select("partition", "offset", "reason")
        .distinct()
        .select(F.lit("post_record").alias("source"), "reason")
    )
    return listing.unionByName(post).groupBy("source", "reason").agg(F.count(F.lit(1)).alias("rejects"))


def undelivered_posts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Listed posts that the post topic holds fewer times than they were listed: ``title``,
    ``subreddit``, ``url``, ``listed``, ``delivered``."""
    listed = L.listing_posts(read_table(spark, tables_dir, "listing_polls"))
    records = distinct_records(read_table(spark, tables_dir, "post_records"), "value")
    return P.undelivered_posts(listed, P.decode_posts(records))


# Reference SQL (DuckDB dialect, the landed tables as views named after them).
_ALL_TOPICS = """
  SELECT topic, "partition", "offset", "timestamp", key, value FROM post_records
  UNION ALL SELECT topic, "partition", "offset", "timestamp", key, value FROM count_changelog
  UNION ALL SELECT topic, "partition", "offset", "timestamp", key, value FROM counter_records
"""

PARTITION_OFFSET_RANGES_SQL = f"""
WITH r AS (SELECT DISTINCT topic, "partition", "offset", "timestamp" FROM ({_ALL_TOPICS}))
SELECT topic, "partition", min("offset") AS min_offset, max("offset") AS max_offset,
       count(*) AS records, min("timestamp") AS first_ts, max("timestamp") AS last_ts
FROM r GROUP BY topic, "partition"
"""

DAILY_TOPIC_VOLUME_SQL = f"""
WITH r AS (SELECT DISTINCT * FROM ({_ALL_TOPICS}))
SELECT topic, ("timestamp" AT TIME ZONE 'UTC')::DATE AS day, count(*) AS records,
       count(*) FILTER (WHERE key IS NULL) AS null_keys,
       count(*) FILTER (WHERE value IS NULL) AS null_values,
       sum(coalesce(octet_length(key), 0) + coalesce(octet_length(value), 0))::BIGINT AS bytes
FROM r GROUP BY 1, 2
"""

KEY_PARTITION_CONFLICTS_SQL = """
WITH r AS (
  SELECT DISTINCT topic, "partition", "offset", key FROM (
    SELECT topic, "partition", "offset", key FROM post_records
    UNION ALL SELECT topic, "partition", "offset", key FROM count_changelog)
  WHERE key IS NOT NULL)
SELECT topic, key, list_sort(list(DISTINCT "partition")) AS partitions, count(*) AS records
FROM r GROUP BY topic, key HAVING count(DISTINCT "partition") >= 2
"""


def post_topic_lag(spark: SparkSession, tables_dir: str, group: str = "reddit-streams") -> DataFrame:
    """How far a consumer group's committed position is behind the post topic.

    A partition's position is that of the group's latest commit.  Without one, or
    if it was removed, the group reads from the smallest offset.  Columns:
    ``partition``, ``position``, ``newest_offset``, ``lag`` (offsets still to read) and
    ``records_behind`` (records at these offsets, each counted once).
    """
    commits = read_table(spark, tables_dir, "consumer_commits").where(
        (F.col("group_id") == group) & (F.col("topic") == "reddit-posts")
    )
    positions = commits.groupBy("partition").agg(F.max_by("position", "commit_id").alias("position"))
    records = read_table(spark, tables_dir, "post_records").select("partition", "offset").distinct()
    ranges = records.groupBy("partition").agg(F.min("offset").alias("first"), F.max("offset").alias("newest_offset"))
    # One row per topic partition.
    lag = ranges.join(positions, "partition", "left").withColumn("start", F.coalesce("position", "first"))
    behind = records.join(F.broadcast(lag.select("partition", "start")), "partition").groupBy("partition").agg(
        F.count_if(F.col("offset") >= F.col("start")).alias("records_behind")
    )
    return lag.join(behind, "partition").select(
        "partition",
        "position",
        "newest_offset",
        F.greatest(F.col("newest_offset") + 1 - F.col("start"), F.lit(0)).alias("lag"),
        "records_behind",
    )


# Reference SQL (DuckDB dialect): positions of the count job against the newest offsets.
POST_TOPIC_LAG_SQL = """
WITH r AS (SELECT DISTINCT "partition" AS p, "offset" AS o FROM post_records),
c AS (
  SELECT "partition" AS p, position FROM consumer_commits
  WHERE group_id = 'reddit-streams' AND topic = 'reddit-posts'
  QUALIFY row_number() OVER (PARTITION BY "partition" ORDER BY commit_id DESC) = 1),
s AS (
  SELECT r.p, any_value(c.position) AS position, max(o) AS newest, coalesce(any_value(c.position), min(o)) AS start
  FROM r LEFT JOIN c ON r.p = c.p GROUP BY r.p)
SELECT s.p AS "partition", position, newest AS newest_offset, greatest(newest + 1 - start, 0) AS lag,
       (SELECT count(*) FROM r WHERE r.p = s.p AND r.o >= s.start) AS records_behind
FROM s
"""
