"""The whole feed as three long-running queries.

    landed polls --ingest--> post topic --count--> count changelog --upsert--> count table

Each stage reads the previous stage's output folder as a stream, under its
own checkpoint, so the stages run side by side, can be stopped and restarted
independently, and each resumes without losing or repeating work.  The
default trigger matches the listing poll interval of ten seconds.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery

from feedstream.schemas import COUNT_TOPIC, POST_TOPIC
from feedstream.sources.topics import Topic
from feedstream.streaming.counting import start_post_count
from feedstream.streaming.ingest import start_listing_ingest
from feedstream.streaming.tables import start_count_table


@dataclass(frozen=True)
class FeedLayout:
    """Where one deployment of the feed keeps its topics, tables and checkpoints."""

    root: str

    @property
    def post_topic(self) -> Topic:
        return Topic(POST_TOPIC, path=f"{self.root}/topics/{POST_TOPIC}")

    @property
    def count_topic(self) -> Topic:
        return Topic(COUNT_TOPIC, path=f"{self.root}/topics/{COUNT_TOPIC}", partitions=3)

    @property
    def quarantine(self) -> str:
        return f"{self.root}/quarantine/listings"

    @property
    def trace(self) -> str:
        return f"{self.root}/lines/trace"

    @property
    def table(self) -> str:
        return f"{self.root}/tables/post_counts"

    def checkpoint(self, stage: str) -> str:
        return f"{self.root}/checkpoints/{stage}"


def start_feed(
    spark: SparkSession, listings_path: str, layout: FeedLayout, trigger: dict | None = None
) -> list[StreamingQuery]:
    """Start ingest, count and table queries; returns them upstream first."""
    trigger = {"processingTime": "10 seconds"} if trigger is None else trigger
    ingest = start_listing_ingest(
        spark, listings_path, layout.post_topic, layout.quarantine, layout.checkpoint("ingest"), trigger=trigger
    )
    counts = start_post_count(
        spark, layout.post_topic, layout.count_topic, layout.trace, layout.checkpoint("count"), trigger=trigger
    )
    table = start_count_table(spark, layout.count_topic, layout.table, layout.checkpoint("table"), trigger=trigger)
    return [ingest, *counts, table]


def drain(queries: list[StreamingQuery]) -> None:
    """Process everything available, stage by stage, upstream first."""
    for q in queries:
        q.processAllAvailable()
