"""Stories: posts that share a link or a title, and their way through the subreddits."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedstream.operators.components import components
from feedstream.session import kept


def stories(posts: DataFrame) -> DataFrame:
    """The story of every url: ``url`` and ``story``, the smallest url that it is connected with.

    Posts with one url belong together, and so do posts with one title, unless it holds only
    spaces, tabs and newlines.  Each title links its urls to the smallest of them, so a
    title costs as many links as it has urls, however many posts carry it.
    """
    titled = posts.where(F.expr(r"trim(BOTH ' \t\n' FROM title) <> ''")).select("title", "url").distinct()
    first = titled.groupBy("title").agg(F.min("url").alias("first"), F.count(F.lit(1)).alias("urls")).where("urls > 1")
    links = titled.join(first, "title").select(F.col("url").alias("a"), F.col("first").alias("b"))
    return posts.select("url").distinct().join(components(links).toDF("url", "root"), "url", "left").select(
        "url", F.coalesce("root", "url").alias("story")
    )


def story_spread(posts: DataFrame) -> DataFrame:
    """How each story went from subreddit to subreddit.

    ``posts`` has ``title``, ``subreddit``, ``url`` and ``timestamp``.  Returns one row for each
    story and subreddit: ``story``, ``subreddit``, ``reached_at`` (its earliest post there),
    ``step`` (1, 2, ... by that time, ties by subreddit) and ``posts``.
    """
    # Posts are added up by url before they meet their stories, so a link posted a million
    # times is one row for each subreddit.
    seen = kept(
        posts.groupBy("url", "subreddit").agg(F.min("timestamp").alias("reached_at"), F.count(F.lit(1)).alias("posts")),
        "story-urls",
    )
    way = Window.partitionBy("story").orderBy("reached_at", "subreddit")
    return (
        seen.join(stories(posts), "url")
        .groupBy("story", "subreddit")
        .agg(F.min("reached_at").alias("reached_at"), F.sum("posts").alias("posts"))
        .select("story", "subreddit", "reached_at", F.row_number().over(way).alias("step"), "posts")
    )
