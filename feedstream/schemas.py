"""Declared schemas of the landed tables and of the frames the jobs produce.

Everything is read with a declared schema: nothing is inferred, so a batch job
and a streaming job over the same folder see the same columns and types.
"""

from pyspark.sql import types as T

# One landed response of the listing endpoint per poll.
LISTING_POLLS = T.StructType(
    [
        T.StructField("poll_id", T.LongType()),
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("body", T.StringType()),
    ]
)

# The landed form of a topic record, a subset of Spark's Kafka source schema.
ENVELOPE = T.StructType(
    [
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
    ]
)

# Positions that consumer groups committed, one row per landed commit.
CONSUMER_COMMITS = T.StructType(
    [
        T.StructField("commit_id", T.LongType()),
        T.StructField("group_id", T.StringType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("position", T.LongType()),
        T.StructField("committed_at", T.TimestampType()),
    ]
)

TABLE_SCHEMAS = {
    "listing_polls": LISTING_POLLS,
    "post_records": ENVELOPE,
    "count_changelog": ENVELOPE,
    "counter_records": ENVELOPE,
    "consumer_commits": CONSUMER_COMMITS,
}

# Topic names used by the feed, as the writers of each topic name them.
POST_TOPIC = "reddit-posts"
COUNT_TOPIC = "processed-reddit-posts"
COUNTER_TOPIC = "topic-test"

# Label of the count table's change feed and the key the demo counter writes.
COUNT_TABLE_LABEL = "Reddit Post Count Table"
COUNTER_KEY = "testKey"

POST_FIELDS = ("title", "subreddit", "url")
