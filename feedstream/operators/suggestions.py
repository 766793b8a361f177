"""Suggest a subreddit for a title, learnt from earlier posts.

Every term of a title names the subreddit that it speaks for most, with a confidence, and the
most confident term decides.  So each term is one row at most, however many subreddits use it,
and a title costs as many rows as it has terms.

How far a term's own posts are to be believed, against the subreddits' shares of all posts, is
learnt too: from how often two posts with the same term are in the same subreddit, compared
with two posts picked blindly.  Where titles say nothing, every suggestion is the commonest
subreddit; where terms never leave their subreddit, one post is enough to trust a term.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedstream.session import kept


def title_terms(title: str = "title") -> Column:
    """The distinct terms of a title in lower case: runs of letters, marks and numbers, and what
    stands between white space if it holds any of these."""
    text = F.lower(title)
    words = F.regexp_extract_all(text, F.lit(r"[\p{L}\p{M}\p{N}]+"), 0)
    pieces = F.regexp_extract_all(text, F.lit(r"[^\s\p{Z}]+"), 0)
    return F.array_union(words, F.filter(pieces, lambda piece: piece.rlike(r"[\p{L}\p{M}\p{N}]")))


def _shares(posts: DataFrame) -> DataFrame:
    """Each subreddit's share of all posts."""
    total = posts.agg(F.count(F.lit(1))).scalar()
    return posts.groupBy("subreddit").agg((F.count(F.lit(1)) / total).alias("share"))


def _trust(uses: DataFrame, shares: DataFrame) -> float:
    """Between 0 and 1: how much more often than by chance two posts that have a term in common
    are in one subreddit.  1 if no term was used twice, as nothing speaks against terms then."""
    terms = uses.groupBy("term").agg(F.sum("posts").alias("n"), F.sum(F.col("posts") * (F.col("posts") - 1)).alias("same"))
    together = terms.where("n > 1").agg(F.avg(F.col("same") / (F.col("n") * (F.col("n") - 1)))).first()[0]
    by_chance = shares.agg(F.sum(F.col("share") * F.col("share"))).first()[0]
    if together is None or by_chance is None or by_chance >= 1:
        return 1.0
    return max(0.0, (together - by_chance) / (1 - by_chance))


def learn_terms(posts: DataFrame) -> tuple[DataFrame, DataFrame]:
    """What ``posts`` (``title``, ``subreddit``, ``url``) teach, as two tables.

    The first has a row for each term: ``term`` and ``vote``, a struct of ``confidence``, ``posts`` and
    ``subreddit``.  The second has the vote for the commonest subreddit, for titles without a
    known term; it is one row, or none if there are no posts.  A post seen again with the same
    url, title and subreddit teaches its terms once.
    """
    shares = kept(_shares(posts), "subreddit-shares")
    once = posts.select("subreddit", "url", "title").distinct()
    uses = kept(
        once.select("subreddit", F.explode(title_terms()).alias("term")).groupBy("term", "subreddit").agg(F.count(F.lit(1)).alias("posts")),
        "term-uses",
    )
    trust = _trust(uses, shares)
    total = uses.groupBy("term").agg(F.sum("posts").alias("n"))
    confidence = (trust * F.col("posts") + (1 - trust) * F.col("share")) / (trust * F.col("n") + (1 - trust))
    votes = (
        uses.join(total, "term")
        .join(shares, "subreddit")
        .groupBy("term")
        .agg(F.max(F.struct(confidence.alias("confidence"), "posts", "subreddit")).alias("vote"))
    )
    commonest = shares.agg(
        F.max(F.struct(F.col("share").alias("confidence"), F.lit(0).cast("bigint").alias("posts"), "subreddit")).alias("vote")
    ).where("vote IS NOT NULL")
    return kept(votes, "term-votes"), commonest


def suggest_subreddits(posts: DataFrame, votes: DataFrame, commonest: DataFrame) -> DataFrame:
    """``posts`` with ``suggested``, the subreddit that suits the title best; NULL only if nothing was taught.

    Equal titles get equal suggestions.  ``votes`` and ``commonest`` come from ``learn_terms``.
    """
    titles = posts.select("title").distinct()
    best = (
        titles.select("title", F.explode(title_terms()).alias("term"))
        .join(votes, "term")
        .groupBy("title")
        .agg(F.max("vote").alias("vote"))
    )
    fallback = commonest.select("vote").scalar()
    return posts.join(best, "title", "left").withColumn("suggested", F.greatest("vote", fallback)["subreddit"]).drop("vote")
