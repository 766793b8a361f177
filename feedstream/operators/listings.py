"""Listing responses: strict parsing, unnesting children, posts and rejects.

A listing body is good when it is strict JSON whose ``data.children`` is an
array.  Each element of that array is a post when it is an object whose
``data`` object holds JSON strings ``title``, ``subreddit`` and ``url``.
Everything else is quarantined with a reason:

* ``bad_json``     -- the body is not strict JSON (HTML, empty, cut off, trailing text)
* ``bad_envelope`` -- JSON, but ``data.children`` is missing or not an array
* ``bad_post``     -- an element of a good listing that is not a post

Parsing, validation and unnesting are row-local: nothing here shuffles.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedstream.functions.json import bind, is_json_string, string_at, with_strict_json
from feedstream.functions.time import hour_start
from feedstream.operators.ordered import offset_bucket, running_count
from feedstream.schemas import POST_FIELDS

OK = "ok"
BAD_JSON = "bad_json"
BAD_ENVELOPE = "bad_envelope"
BAD_POST = "bad_post"


def is_post(child: Column, fields=POST_FIELDS) -> Column:
    """True when a child is an object whose ``data`` object has string ``fields``."""
    cond = F.lit(True)
    for name in fields:
        cond = cond & is_json_string(child, f"$.data.{name}")
    return cond


def parse_listings(polls: DataFrame, body: str = "body") -> DataFrame:
    """Add ``status`` (ok, bad_json, bad_envelope) and ``children`` (ARRAY<VARIANT>).

    ``children`` is NULL unless the status is ok.  The body is parsed once per
    row and the children array is built once per row.
    """
    parsed = with_strict_json(polls, body, "_doc")
    parsed = bind(parsed, "children", F.try_variant_get(F.col("_doc"), "$.data.children", "array<variant>"))
    return (
        parsed.withColumn(
            "status",
            F.when(F.col("_doc").isNull(), F.lit(BAD_JSON))
            .when(F.col("children").isNull(), F.lit(BAD_ENVELOPE))
            .otherwise(F.lit(OK)),
        )
        .drop("_doc")
    )


def explode_children(parsed: DataFrame, keep=("poll_id",)) -> DataFrame:
    """One row per element of a good listing's children, in array order.

    Columns: ``keep``..., ``pos`` (0-based INT), ``child`` (VARIANT), ``is_post``.
    An empty array gives no rows; bad listings give none.
    """
    return (
        parsed.where(F.col("status") == OK)
        .select(*keep, F.posexplode("children").alias("pos", "child"))
        .withColumn("is_post", is_post(F.col("child")))
    )


def project_posts(children: DataFrame, fields=POST_FIELDS, keep=("poll_id", "pos")) -> DataFrame:
    """Keep the posts among children and extract their string fields, escapes resolved."""
    return children.where("is_post").select(
        *keep, *[string_at(F.col("child"), f"$.data.{name}").alias(name) for name in fields]
    )


def listing_posts(polls: DataFrame, keep=("poll_id", "pos")) -> DataFrame:
    """Landed polls to one row per valid post with ``keep`` columns and the post fields."""
    extra = [c for c in keep if c not in ("pos",)]
    children = explode_children(parse_listings(polls), keep=extra)
    return project_posts(children, keep=keep)


def posts_by_poll(polls: DataFrame) -> DataFrame:
    """Usable polls with ``posts``, an array of each post's ``pos`` and ``url``: ``poll_id``,
    ``fetched_at``, ``posts``.  A small table to keep when listings are needed twice."""
    children = F.transform("children", lambda c, i: F.struct(i.alias("pos"), c.alias("child")))
    posts = F.filter(children, lambda c: is_post(c["child"]))
    urls = F.transform(posts, lambda c: F.struct(c["pos"].alias("pos"), string_at(c["child"], "$.data.url").alias("url")))
    return parse_listings(polls).where(F.col("status") == OK).select("poll_id", "fetched_at", urls.alias("posts"))


def new_posts(polls: DataFrame) -> DataFrame:
    """Per poll of ``posts_by_poll``: its ``posts`` and ``new_posts``, those whose url no
    earlier poll or position showed."""
    slot = F.lit(2147483648)  # 2^31 positions for each poll
    order = F.col("poll_id").cast("decimal(20,0)") * slot.cast("decimal(11,0)") + F.col("pos")
    first = polls.select("poll_id", F.inline("posts")).groupBy("url").agg(F.min(order.cast("decimal(38,0)")).alias("_first"))
    # A row for each poll and one for each url, so that one aggregate counts both.
    counts = polls.select("poll_id", F.size("posts").cast("bigint").alias("posts"), F.lit(0).alias("_new")).unionByName(
        first.select(F.floor(F.col("_first") / slot).cast("bigint").alias("poll_id"), F.lit(0).alias("posts"), F.lit(1).alias("_new"))
    )
    return counts.groupBy("poll_id").agg(F.sum("posts").alias("posts"), F.sum("_new").alias("new_posts"))


def listing_stays(polls: DataFrame, bucket_width: int = 1 << 16) -> DataFrame:
    """Runs of consecutive polls that hold a url, from the polls of ``posts_by_poll``.

    Polls are ordered by fetch time, ties by id.  Columns: ``url``, ``stay`` (1, 2, ... in
    time order), ``first_poll_id``, ``last_poll_id``, ``entered_at``, ``last_seen_at``, ``polls`` and
    ``best_pos``.  Polls are numbered hour by hour and the polls of a url in ranges of
    ``bucket_width``, so neither all polls nor a url that never leaves fill one task.
    """
    poll = F.struct("_poll", "poll_id", "fetched_at")
    numbered = running_count(polls, [], ["fetched_at", "poll_id"], hour_start("fetched_at"), "_poll")
    held = numbered.select("_poll", poll.alias("_at"), F.inline("posts")).groupBy("url", "_poll").agg(
        F.min("_at").alias("_at"), F.min("pos").alias("pos")
    )
    # Consecutive polls are as far apart as their places among the url's polls.
    placed = running_count(held, ["url"], ["_poll"], offset_bucket("_poll", bucket_width), "_place")
    runs = placed.groupBy("url", F.col("_poll") - F.col("_place")).agg(
        F.min("_poll").alias("_first"),
        F.min("_at").alias("_entered"),
        F.max("_at").alias("_left"),
        F.count(F.lit(1)).alias("polls"),
        F.min("pos").alias("best_pos"),
    )
    return running_count(runs, ["url"], ["_first"], offset_bucket("_first", bucket_width), "stay").select(
        "url",
        F.col("stay").cast("int").alias("stay"),
        F.col("_entered.poll_id").alias("first_poll_id"),
        F.col("_left.poll_id").alias("last_poll_id"),
        F.col("_entered.fetched_at").alias("entered_at"),
        F.col("_left.fetched_at").alias("last_seen_at"),
        "polls",
        "best_pos",
    )


def rejects_of(parsed: DataFrame) -> DataFrame:
    """Quarantine rows of parsed listings in one pass over them.

    A bad listing unnests to one placeholder element, so bad listings and bad
    children come out of the same generator.
    """
    ok = F.col("status") == OK
    elements = F.when(ok, F.col("children")).otherwise(F.array(F.lit(None).cast("variant")))
    rows = parsed.select("poll_id", "status", "body", F.posexplode(elements).alias("pos", "child"))
    return rows.where((F.col("status") != OK) | ~is_post(F.col("child"))).select(
        "poll_id",
        F.when(F.col("status") == OK, F.col("pos")).alias("pos"),
        F.when(F.col("status") == OK, F.lit(BAD_POST)).otherwise(F.col("status")).alias("reason"),
        F.when(F.col("status") == OK, F.to_json("child")).otherwise(F.col("body")).alias("raw"),
    )


def listing_rejects(polls: DataFrame) -> DataFrame:
    """The ingest quarantine: bad listings (``pos`` NULL, ``raw`` = body) and
    bad children of good listings (``raw`` = the element as JSON text)."""
    return rejects_of(parse_listings(polls))


def poll_summary(polls: DataFrame) -> DataFrame:
    """Per poll: status and the number of children, posts and bad children.

    Counted inside each row with higher-order functions, so no unnesting.
    """
    parsed = parse_listings(polls)
    n_children = F.coalesce(F.size("children").cast("bigint"), F.lit(0).cast("bigint"))
    n_posts = F.coalesce(F.size(F.filter("children", lambda c: is_post(c))).cast("bigint"), F.lit(0).cast("bigint"))
    return parsed.select(
        "poll_id",
        "fetched_at",
        "status",
        n_children.alias("children"),
        n_posts.alias("posts"),
        (n_children - n_posts).alias("bad_children"),
    )


def post_value(fields=POST_FIELDS) -> Column:
    """JSON text of a post holding exactly ``fields``, in that member order."""
    return F.to_json(F.struct(*[F.col(name) for name in fields]))


def to_post_records(posts: DataFrame, key: str = "subreddit", keep=("poll_id", "pos")) -> DataFrame:
    """Key each post by ``key`` and encode it as a JSON object of the post fields."""
    return posts.select(*keep, F.col(key).alias("key"), post_value().alias("value"))
