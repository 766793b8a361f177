"""Exact copies of documents, with a Bloom filter that keeps unique rows from
being shuffled.

The first pass sets a bit for every text hash that was seen before; the second
tests each row's bit.  A row whose bit is clear is certainly unique and passes
straight through.  Only the rest, the copies and a few false alarms, are
shuffled and compared by their full SHA-256.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedstream.llm.bit_filter import bitmaps, cell, filter_bits, tested
from feedstream.llm.tables import saved

#: Characters that don't count when texts are compared.
IGNORED = " \t\n\x0b\x0c\r"


def exact_copies(docs: DataFrame) -> DataFrame:
    """One row for each row of ``docs`` (``doc_id``, ``text``; other columns are
    ignored) with the group of equal texts it belongs to.

    Texts are equal when they are identical without white space; a null text
    counts as empty.  Of equal texts the longest stays, then the smallest
    ``doc_id`` (null last); of rows that agree in both, one stays.  Returns
    ``doc_id``, ``keep_id`` (the id of the row that stays), ``group_size``,
    ``kept`` and ``digest`` (SHA-256 of the text without white space).
    """
    text = F.coalesce("text", F.lit(""))
    bare = reduce(lambda t, c: F.replace(t, F.lit(c), F.lit("")), IGNORED, text)
    digests = saved(
        docs.select(
            "doc_id",
            F.length(text).alias("length"),
            F.unhex(F.sha2(bare, 256)).alias("digest"),
            F.monotonically_increasing_id().alias("row"),
        ),
        "digests",
    )
    bits = filter_bits(digests.count())
    seen_again = digests.groupBy(cell(F.col("digest"), bits).alias("cell")).count().where("count > 1")
    rows = tested(digests, F.col("digest"), bitmaps(seen_again), bits)

    best = F.min(F.struct((-F.col("length")).alias("length"), F.col("doc_id").isNull().alias("no_id"), "doc_id", "row"))
    groups = saved(
        rows.where("maybe")
        .groupBy("digest")
        .agg(best.alias("best"), F.count("*").alias("group_size"))
        .select("digest", "group_size", F.col("best.doc_id").alias("keep_id"), F.col("best.row").alias("keep_row")),
        "copy-groups",
    )
    copies = (
        rows.where("maybe")
        .join(groups, "digest")
        .select("doc_id", "keep_id", "group_size", (F.col("row") == F.col("keep_row")).alias("kept"), "digest")
    )
    unique = rows.where("NOT maybe").select(
        "doc_id", F.col("doc_id").alias("keep_id"), F.lit(1).cast("long").alias("group_size"), F.lit(True).alias("kept"), "digest"
    )
    return unique.unionByName(copies)
