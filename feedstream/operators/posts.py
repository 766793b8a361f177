"""Post records: decode a topic value into title, subreddit and url, or reject it.

A value is a valid post when, decoded as UTF-8, it is strict JSON forming an
object whose ``title``, ``subreddit`` and ``url`` members are JSON strings.
Member names are case-sensitive and other members are ignored.  A NULL value,
or text that is not strict JSON, is ``bad_json``; other invalid values are
``bad_post``.  All of it is row-local.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedstream.functions.codec import utf8_text
from feedstream.functions.json import is_json_string, string_at, with_strict_json
from feedstream.operators.listings import BAD_JSON, BAD_POST
from feedstream.schemas import POST_FIELDS
from feedstream.session import kept


def classify_values(records: DataFrame, value: str = "value", fields=POST_FIELDS) -> DataFrame:
    """Add ``raw`` (decoded text), the post ``fields`` and ``reason`` (NULL for a valid post).

    ``value`` may be BINARY (decoded as UTF-8 first) or STRING.
    """
    dtype = dict(records.dtypes)[value]
    raw = utf8_text(value) if dtype == "binary" else F.col(value)
    with_doc = with_strict_json(records.withColumn("raw", raw), "raw", "_doc")
    valid = F.lit(True)
    for name in fields:
        valid = valid & is_json_string(F.col("_doc"), f"$.{name}")
    return (
        with_doc.withColumn(
            "reason",
            F.when(F.col("_doc").isNull(), F.lit(BAD_JSON)).when(~valid, F.lit(BAD_POST)),
        )
        .select(
            "*",
            *[F.when(F.col("reason").isNull(), string_at(F.col("_doc"), f"$.{n}")).alias(n) for n in fields],
        )
        .drop("_doc")
    )


def decode_posts(records: DataFrame, keep=("partition", "offset"), fields=POST_FIELDS) -> DataFrame:
    """Records holding a valid post, as ``keep`` columns plus the post fields."""
    return classify_values(records, fields=fields).where(F.col("reason").isNull()).select(*keep, *fields)


def post_rejects(records: DataFrame, keep=("partition", "offset")) -> DataFrame:
    """Records whose value is not a valid post, with ``reason`` and the decoded ``raw`` text."""
    return classify_values(records).where(F.col("reason").isNotNull()).select(*keep, "reason", "raw")


def undelivered_posts(listed: DataFrame, delivered: DataFrame, fields=POST_FIELDS) -> DataFrame:
    """Posts that ``delivered`` holds fewer times than ``listed``: the post ``fields``, and how
    often each side has them.  Both sides go through one aggregate, without a join."""
    both = listed.select(*fields, F.lit(1).alias("_l"), F.lit(0).alias("_d")).unionByName(
        delivered.select(*fields, F.lit(0).alias("_l"), F.lit(1).alias("_d"))
    )
    counts = both.groupBy(*fields).agg(F.sum("_l").alias("listed"), F.sum("_d").alias("delivered"))
    return counts.where(F.col("delivered") < F.col("listed"))


def distinctive_terms(posts: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` terms that most set each subreddit's titles apart.

    A term is a run of letters, marks and numbers of the lower-cased title.  It scores the
    number of the subreddit's posts (distinct urls) with it, times the logarithm of all
    subreddits over those that use it.  Equal scores are ranked by term.  Columns:
    ``subreddit``, ``rank``, ``term``, ``posts``, ``subreddits``, ``score``.

    Nearly every post keeps its title, so its terms are counted as they are; only posts seen
    under several titles have their terms shuffled with the url, to count each once.
    """
    terms = F.array_distinct(F.regexp_extract_all(F.lower("title"), F.lit(r"[\p{L}\p{M}\p{N}]+"), 0))
    post = ["subreddit", "url"]
    titles = posts.groupBy(*post).agg(F.min("title").alias("title"), F.max("title").alias("other"))
    once = titles.where("title = other").select("subreddit", F.explode(terms).alias("term"))
    retitled = posts.join(titles.where("title < other").select(*post), post, "left_semi")
    several = retitled.select(*post, F.explode(terms).alias("term")).distinct().select("subreddit", "term")
    per_subreddit = kept(
        once.unionByName(several).groupBy("subreddit", "term").agg(F.count(F.lit(1)).alias("posts")), "subreddit-terms"
    )
    spread = per_subreddit.groupBy("term").agg(F.count(F.lit(1)).alias("subreddits"))
    total = posts.agg(F.count_distinct("subreddit")).scalar()
    score = F.col("posts") * F.ln(total / F.col("subreddits"))
    best = Window.partitionBy("subreddit").orderBy(F.desc("score"), "term")
    return (
        per_subreddit.join(spread, "term")
        .withColumn("score", score)
        .withColumn("rank", F.row_number().over(best))
        .where(F.col("rank") <= k)
        .select("subreddit", "rank", "term", "posts", "subreddits", "score")
    )


def validate_posts(records: DataFrame, on_error: str = "quarantine", keep=("partition", "offset")):
    """Split records into (valid posts, rejects).

    ``on_error="quarantine"`` returns both frames; ``"fail"`` returns the
    valid posts from a frame that fails the job at the first invalid value
    (the check sits in a filter, so it cannot be pruned away), and no rejects.
    """
    classified = classify_values(records)
    if on_error == "quarantine":
        valid = classified.where(F.col("reason").isNull()).select(*keep, *POST_FIELDS)
        rejects = classified.where(F.col("reason").isNotNull()).select(*keep, "reason", "raw")
        return valid, rejects
    if on_error == "fail":
        checked = classified.where(
            F.assert_true(
                F.col("reason").isNull(),
                F.concat(F.lit("record is not a valid post: "), F.coalesce(F.col("reason"), F.lit(""))),
            ).isNull()
        )
        return checked.select(*keep, *POST_FIELDS), None
    raise ValueError(f"on_error must be 'quarantine' or 'fail', not {on_error!r}")
