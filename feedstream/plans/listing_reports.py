"""Reports over landed listing responses (table ``listing_polls``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedstream.functions.time import hour_start, utc_date
from feedstream.operators import listings as L
from feedstream.operators.ordered import with_previous
from feedstream.session import kept
from feedstream.sources.tables import read_table


def _polls(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "listing_polls")


def _posts(spark: SparkSession, tables_dir: str, keep=("poll_id", "pos")) -> DataFrame:
    return L.listing_posts(_polls(spark, tables_dir), keep=keep)


def _kept_posts(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Positions and urls of each usable poll, written down so that no listing is parsed twice."""
    return kept(L.posts_by_poll(_polls(spark, tables_dir)), name)


def posts_per_subreddit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sightings of valid posts per subreddit across all landed listings.

    Every sighting counts: a post seen in six polls counts six times.
    Subreddits are exact strings (case, blanks and Unicode form matter).
    Columns: ``key``, ``count``.
    """
    posts = _posts(spark, tables_dir)
    return posts.groupBy(F.col("subreddit").alias("key")).agg(F.count(F.lit(1)).alias("count"))


def listing_posts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One flat row per valid post: poll, position, fetch time, title, subreddit, url."""
    return _posts(spark, tables_dir, keep=("poll_id", "pos", "fetched_at")).select(
        "poll_id", "pos", "fetched_at", "title", "subreddit", "url"
    )


def listing_children(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per element of each good listing's children, flagged ``is_post``,
    with the element as JSON text."""
    children = L.explode_children(L.parse_listings(_polls(spark, tables_dir)))
    return children.select("poll_id", "pos", "is_post", F.to_json("child").alias("child"))


def listing_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ingest quarantine: every bad listing and every bad child, with reason and raw text."""
    return L.listing_rejects(_polls(spark, tables_dir)).select("poll_id", "pos", "reason", "raw")


def poll_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per poll: usable or not, and how many children, posts and bad children it held."""
    return L.poll_summary(_polls(spark, tables_dir))


def posts_per_poll_subreddit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per poll and subreddit: number of that poll's posts carrying the subreddit."""
    return _posts(spark, tables_dir).groupBy("poll_id", "subreddit").agg(F.count(F.lit(1)).alias("posts"))


def daily_subreddit_sightings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per UTC fetch day and subreddit: post sightings."""
    posts = _posts(spark, tables_dir, keep=("poll_id", "pos", "fetched_at"))
    return posts.groupBy(utc_date("fetched_at").alias("day"), "subreddit").agg(
        F.count(F.lit(1)).alias("sightings")
    )


def distinct_posts_per_subreddit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per subreddit: sightings and distinct posts (by url)."""
    return _posts(spark, tables_dir).groupBy("subreddit").agg(
        F.count(F.lit(1)).alias("sightings"), F.count_distinct("url").alias("distinct_posts")
    )


def approx_distinct_posts_per_subreddit(spark: SparkSession, tables_dir: str, lg_k: int = 14) -> DataFrame:
    """Per subreddit: estimated distinct posts (by url) from an HLL sketch.

    A sketch starts as a short list and grows to at most 2^``lg_k`` four-bit
    registers (8 KiB for 14), so small subreddits cost little; the relative
    standard error is near 0.8%.  Sketches merge across tasks and days.  They
    pass over empty strings, so each url goes in behind a fixed character.
    """
    return _posts(spark, tables_dir).groupBy("subreddit").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg(F.concat(F.lit("="), "url"), lg_k)).cast("double").alias("approx_distinct_posts")
    )


def post_sightings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per distinct url: sightings, distinct polls, first and last poll."""
    return _posts(spark, tables_dir).groupBy("url").agg(
        F.count(F.lit(1)).alias("sightings"),
        F.count_distinct("poll_id").alias("polls"),
        F.min("poll_id").alias("first_poll_id"),
        F.max("poll_id").alias("last_poll_id"),
    )


def post_rank_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per distinct url: sightings and best, worst and mean listing position."""
    return _posts(spark, tables_dir).groupBy("url").agg(
        F.count(F.lit(1)).alias("sightings"),
        F.min("pos").alias("best_pos"),
        F.max("pos").alias("worst_pos"),
        F.avg("pos").cast("double").alias("mean_pos"),
    )


def new_posts_per_poll(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per usable poll: posts, and posts whose url no earlier poll or position showed."""
    return L.new_posts(_kept_posts(spark, tables_dir, "new_posts_per_poll"))


def post_listing_stays(spark: SparkSession, tables_dir: str) -> DataFrame:
    """When each post entered the listings, when it was last there, how high it stood,
    and whether it came back: one row per url and stay."""
    return L.listing_stays(_kept_posts(spark, tables_dir, "post_listing_stays"))


def poll_gaps(spark: SparkSession, tables_dir: str, gap_us: int = 1_800_000_000) -> DataFrame:
    """Polls fetched more than ``gap_us`` microseconds after the poll before them.

    Polls are ordered by fetch time, ties by poll id.  The previous poll is
    found inside each hour, so no task holds the whole poll history.
    """
    polls = _polls(spark, tables_dir).select("poll_id", "fetched_at")
    prev = with_previous(
        polls, [], ["fetched_at", "poll_id"], hour_start("fetched_at"), ["poll_id", "fetched_at"]
    )
    gap = F.unix_micros("fetched_at") - F.unix_micros("previous_fetched_at")
    return prev.where(F.col("previous_exists") & (gap > F.lit(gap_us))).select(
        "poll_id", F.col("previous_poll_id"), "fetched_at", gap.alias("gap_us")
    )


# Reference SQL (DuckDB dialect): polls fetched more than 30 minutes after the one before.
POLL_GAPS_SQL = """
WITH p AS (
  SELECT poll_id, fetched_at,
         lag(poll_id) OVER w AS previous_poll_id, lag(fetched_at) OVER w AS previous_fetched_at
  FROM listing_polls WINDOW w AS (ORDER BY fetched_at, poll_id))
SELECT poll_id, previous_poll_id, fetched_at,
       epoch_us(fetched_at) - epoch_us(previous_fetched_at) AS gap_us
FROM p WHERE epoch_us(fetched_at) - epoch_us(previous_fetched_at) > 1800000000
"""


def repeated_poll_bodies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Polls whose body repeats the previous poll's body byte for byte.

    A repeated response re-counts every post in it, so these polls inflate
    sightings.  Polls are ordered by fetch time, ties by poll id.  Bodies are
    compared by their SHA-256, so none is shuffled.
    """
    polls = _polls(spark, tables_dir).select("poll_id", "fetched_at", F.unhex(F.sha2("body", 256)).alias("digest"))
    prev = with_previous(
        polls, [], ["fetched_at", "poll_id"], hour_start("fetched_at"), ["poll_id", "digest"]
    )
    return prev.where(F.col("digest") == F.col("previous_digest")).select("poll_id", "previous_poll_id", "fetched_at")
