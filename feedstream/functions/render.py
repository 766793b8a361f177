"""Text renderings of records, posts and table changes.

Each returns one ``line`` per row.  ``format_string`` prints NULL arguments as
``null``, as string concatenation in Java does, where ``concat`` would make the
whole line NULL.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Separator line that closes a post card: 22 hyphens.
CARD_RULE = "-" * 22


def record_line(topic: Column, partition: Column, key: Column, value: Column) -> Column:
    """Metadata line of a record: ``Topic: t, Partition: 0,Key:k, Value: v, `` (trailing blank)."""
    return F.format_string("Topic: %s, Partition: %s,Key:%s, Value: %s, ", topic, partition, key, value)


def post_card(title: Column, subreddit: Column, url: Column) -> Column:
    """Five-line card of a post, closed by a rule of 22 hyphens."""
    return F.format_string(
        "Received Reddit Post:\nTitle: %s\nSubreddit: %s\nURL: %s\n" + CARD_RULE, title, subreddit, url
    )


def trace_line(key: Column, value: Column) -> Column:
    """Trace line of one consumed record: ``Received record: key=k, value=v``."""
    return F.format_string("Received record: key=%s, value=%s", key, value)


def change_line(label: str, key: Column, value: Column) -> Column:
    """Labelled line of one table change: ``[label]: key, value``."""
    return F.format_string("[%s]: %s, %s", F.lit(label), key, value)
