"""The demo counter: numbers that its writer sent and the topic never received."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedstream.operators.ordered import DEFAULT_OFFSET_BUCKET, offset_bucket, running_count, running_max_before, with_previous


def lost_numbers(received: DataFrame, bucket_width: int = DEFAULT_OFFSET_BUCKET) -> DataFrame:
    """Ranges of numbers that are missing from ``received`` (one ``number`` per message).

    Every run of the writer sends 1, 2, 3, ... once each, so a number was sent at least as
    often as any larger one arrived.  Columns: ``first_number``, ``last_number``, ``lost``, the least
    number of lost sends of each number in the range.  Work grows with the numbers that
    arrived: a gap is one row, however wide.
    """
    counts = received.groupBy("number").agg(F.count(F.lit(1)).alias("received")).withColumn("_down", -F.col("number"))
    # From the largest number down.
    sent = running_max_before(counts, [], "_down", offset_bucket("_down", bucket_width), "received", "_above").withColumn(
        "sent", F.greatest("received", "_above")
    )
    known = with_previous(sent, [], ["number"], offset_bucket("number", bucket_width), ["number"])
    before = F.coalesce("previous_number", F.lit(0))
    gaps = known.where(F.col("number") > before + 1).select(
        (before + 1).alias("first_number"), (F.col("number") - 1).alias("last_number"), F.col("sent").alias("lost")
    )
    # Neighbouring numbers that lost equally many are one range; a gap always lost more.
    short = sent.select("number", (F.col("sent") - F.col("received")).alias("lost")).where("lost > 0")
    placed = running_count(short, ["lost"], ["number"], offset_bucket("number", bucket_width), "_place")
    ranges = placed.groupBy("lost", F.col("number") - F.col("_place")).agg(
        F.min("number").alias("first_number"), F.max("number").alias("last_number")
    )
    return gaps.unionByName(ranges.select("first_number", "last_number", "lost"))
