"""Reports over the landed post topic (table ``post_records``).

A record is a distinct (partition, offset): landed copies count once.  Keys
are UTF-8 text with U+FFFD for malformed bytes and are never normalised.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedstream.functions.codec import utf8_text
from feedstream.functions.order import order_key, order_offset, order_partition
from feedstream.functions.render import trace_line
from feedstream.functions.time import hour_start
from feedstream.operators import changelog as C
from feedstream.operators import posts as P
from feedstream.operators import records as R
from feedstream.operators import topics as T
from feedstream.operators.stories import story_spread as spread_of_stories
from feedstream.operators.suggestions import learn_terms, suggest_subreddits
from feedstream.schemas import POST_TOPIC
from feedstream.session import kept
from feedstream.sources.tables import read_table, table_path
from feedstream.sources.topics import Topic

# Committed start position used by the replay report: every partition resumes here.
REPLAY_START_OFFSET = 5_000_010_000

# Posts written before this time teach the subreddit suggestions; later ones get them.
TEACH_UNTIL = "2026-03-23 00:00:00+00:00"


def _records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "post_records")


def count_by_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All-time records per key in one batch run, a backfill of the running counts.

    Records with a NULL key or value are skipped; the value is never parsed.
    """
    return R.count_by_key(_records(spark, tables_dir))


def count_updates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every counted record with its key's running total: the full count changelog."""
    return R.count_updates(_records(spark, tables_dir))


def top_subreddits(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` keys with the most counted records, ranked 1..k (ties by key)."""
    return R.top_keys(R.count_by_key(_records(spark, tables_dir)), k)


def approx_heavy_subreddits(spark: SparkSession, tables_dir: str, share: float = 0.01) -> DataFrame:
    """Keys that each carry at least ``share`` of all counted records, with their counts."""
    return R.heavy_keys(R.count_by_key(_records(spark, tables_dir)), share)


def approx_distinct_keys(spark: SparkSession, tables_dir: str, lg_k: int = 16) -> DataFrame:
    """Estimated number of distinct decoded keys from an HLL sketch.

    ``lg_k`` = 16 gives a relative standard error near 0.4% with at most
    2^16 four-bit registers per task; small key sets are counted exactly.  Sketches pass over
    empty strings, so each key goes in behind a fixed character.
    """
    keys = _records(spark, tables_dir).where(F.col("key").isNotNull()).select(utf8_text("key").alias("key"))
    return keys.agg(F.hll_sketch_estimate(F.hll_sketch_agg(F.concat(F.lit("="), "key"), lg_k)).cast("double").alias("approx_keys"))


def topic_replay_from_offsets(
    spark: SparkSession, tables_dir: str, start_offset: int | Mapping[int, int] = REPLAY_START_OFFSET
) -> DataFrame:
    """Counts per key of the records at or after the committed start positions.

    ``start_offset`` is one offset for every partition, or {partition: offset}.
    A single offset becomes a filter that reaches the Parquet scan, so earlier
    row groups are skipped.
    """
    if isinstance(start_offset, Mapping):
        records = Topic(POST_TOPIC, path=table_path(tables_dir, "post_records")).read(spark, start_offset)
    else:
        records = _records(spark, tables_dir).where(F.col("offset") >= F.lit(start_offset))
    return R.count_by_key(records)


def hourly_key_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counted records per key and UTC hour of writer time, late records in their own hour."""
    counted = R.counted_records(_records(spark, tables_dir), "timestamp")
    return counted.groupBy(hour_start("timestamp").alias("window_start"), "key").agg(
        F.count(F.lit(1)).alias("count")
    )


def trending_subreddits(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """For every hour, the ``k`` subreddits that rose most above their own level of the day before."""
    return T.trending_keys(hourly_key_counts(spark, tables_dir), k)


def overcounted_subreddits(spark: SparkSession, tables_dir: str, group: str = "reddit-streams") -> DataFrame:
    """By how much each running count is too high because the count job was set back and read
    records again: ``key``, ``records`` read more than once, ``surplus`` reads."""
    commits = read_table(spark, tables_dir, "consumer_commits").where(
        (F.col("group_id") == group) & (F.col("topic") == POST_TOPIC)
    )
    read = T.times_read(R.counted_records(_records(spark, tables_dir)), commits)
    return read.where("reads > 1").groupBy("key").agg(
        F.count(F.lit(1)).alias("records"), F.sum(F.col("reads") - 1).alias("surplus")
    )


def key_first_last_seen(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per key: first and last writer time and number of records."""
    return T.key_first_last_seen(_records(spark, tables_dir))


def decode_topic_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed rows with text keys and values, one per record."""
    rows = R.distinct_records(_records(spark, tables_dir), "timestamp", "key", "value")
    return R.decode_records(rows).select("partition", "offset", "timestamp", "key", "value")


def distinct_landed_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per (topic, partition, offset), every column unchanged (batch form)."""
    return _records(spark, tables_dir).distinct()


def decode_post_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Title, subreddit and url of every record holding a valid post.

    Nearly every record is a post, so copies are dropped before parsing: the
    raw values are shuffled once and no copy is parsed.
    """
    records = R.distinct_records(_records(spark, tables_dir), "value")
    return P.decode_posts(records)


def post_message_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records whose value is not a valid post, with reason and decoded raw text.

    Rejects are few, so they are deduplicated after parsing and only they are shuffled.
    """
    records = _records(spark, tables_dir).select("partition", "offset", "value")
    return P.post_rejects(records).select("partition", "offset", "reason", "raw").distinct()


def latest_post_by_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per key, the newest record holding a valid post (largest offset, then partition).

    The aggregate sees positions only; posts meet the chosen ones by position, where no
    key is hot.
    """
    records = _records(spark, tables_dir).where(F.col("key").isNotNull()).withColumn("key", utf8_text("key"))
    posts = kept(P.decode_posts(records, keep=("key", "partition", "offset")), "latest_post_by_key")
    latest = posts.groupBy("key").agg(F.max(order_key()).alias("_o"))
    places = latest.select(order_partition("_o").alias("partition"), order_offset("_o").alias("offset"))
    return posts.join(places, ["partition", "offset"], "left_semi").select(
        "key", "partition", "offset", "title", "subreddit", "url"
    ).distinct()


def posts_with_published_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every counted record with the count that was published for its key when it was
    written: ``partition``, ``offset``, ``key``, ``published_count``."""
    records = R.counted_records(_records(spark, tables_dir), "timestamp")
    changes = C.decode_changelog(read_table(spark, tables_dir, "count_changelog"))
    return C.with_published_value(records, changes).select(
        "partition", "offset", "key", F.col("published").alias("published_count")
    )


def subreddit_title_terms(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` terms that most set each subreddit's post titles apart from the others'."""
    records = _records(spark, tables_dir).select("partition", "offset", "value")
    return P.distinctive_terms(kept(P.decode_posts(records, keep=()), "subreddit_title_terms"), k)


def _timed_posts(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Every valid post with its position and writer time, parsed once and kept."""
    records = R.distinct_records(_records(spark, tables_dir), "timestamp", "value")
    return kept(P.decode_posts(records, keep=("partition", "offset", "timestamp")), name)


def story_spread(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How stories, posts that share a link or a title, went from subreddit to subreddit."""
    return spread_of_stories(_timed_posts(spark, tables_dir, "story_spread"))


def title_subreddit_suggestions(spark: SparkSession, tables_dir: str, teach_until: str = TEACH_UNTIL) -> DataFrame:
    """A subreddit for the title of every post written at or after ``teach_until``, learnt from all
    earlier ones: ``partition``, ``offset``, ``subreddit`` and ``suggested``."""
    posts = _timed_posts(spark, tables_dir, "title_subreddit_suggestions")
    earlier = F.col("timestamp") < F.lit(teach_until).cast("timestamp")
    return suggest_subreddits(posts.where(~earlier), *learn_terms(posts.where(earlier))).select(
        "partition", "offset", "subreddit", "suggested"
    )


def trace_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One trace line per record, NULL keys and values included (batch rendering)."""
    rows = R.decode_records(R.distinct_records(_records(spark, tables_dir), "key", "value"))
    return rows.select("partition", "offset", trace_line(F.col("key"), F.col("value")).alias("line"))


def key_value_mismatch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records whose key differs from the subreddit inside their valid post."""
    return T.key_value_mismatch(_records(spark, tables_dir))


def invalid_utf8_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records whose key or value bytes are not well-formed UTF-8."""
    return T.invalid_utf8(_records(spark, tables_dir))


def subreddit_case_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keys that differ only in letter case or surrounding blanks."""
    return T.case_variants(_records(spark, tables_dir))


def partition_skew(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How records and keys spread over partitions, and the top key's share of each."""
    return T.partition_skew(_records(spark, tables_dir))


def late_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records more than an hour behind their partition's high-water writer time."""
    return T.late_records(_records(spark, tables_dir))


# Reference SQL (DuckDB dialect, the landed tables as views named after them).
LATE_RECORDS_SQL = """
WITH r AS (SELECT DISTINCT "partition", "offset", "timestamp" FROM post_records),
w AS (
  SELECT *, max("timestamp") OVER (PARTITION BY "partition" ORDER BY "offset"
                                   RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS high_water
  FROM r)
SELECT "partition", "offset", "timestamp", high_water,
       epoch_us(high_water) - epoch_us("timestamp") AS lateness_us
FROM w WHERE epoch_us(high_water) - epoch_us("timestamp") > 3600000000
"""

DEDUPED_POST_RECORDS_SQL = "SELECT DISTINCT topic, \"partition\", \"offset\", \"timestamp\", key, value FROM post_records"
