"""Benchmark passages inside training documents, found by winnowing.

Every text keeps the smallest hash of each window of consecutive word grams.
Two texts that share ``window`` consecutive words share a whole window of
grams, so they keep at least one hash in common: joining the kept hashes misses
no shared passage.  Documents with a common hash are then compared word for
word, which extends each hit to every benchmark window that really occurs.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedstream.llm.bit_filter import parted
from feedstream.llm.tables import saved
from feedstream.llm.text import ascii_lower, let, run_hashes, sliding, words

GRAM = 4


def _kept_hashes(word_array: Column, window: int, gram: int) -> Column:
    """The smallest gram hash of each span of ``window`` words."""
    grams = run_hashes(word_array, gram)
    return F.array_distinct(sliding(grams, window - gram + 1, lambda a, b: F.least(a, b)))


def _runs(word_array: Column, size: int) -> Column:
    """The runs of exactly ``size`` words as texts, in order."""
    return let(
        word_array,
        lambda ws: F.slice(
            F.transform(ws, lambda w, i: F.array_join(F.slice(ws, i + 1, size), " ")),
            1,
            F.greatest(F.size(ws) - (size - 1), F.lit(0)),
        ),
    )


def benchmark_overlap(docs: DataFrame, benchmark: DataFrame, window: int = 10, gram: int = GRAM) -> DataFrame:
    """How much of each document is benchmark text.

    ``docs`` needs ``doc_id`` and ``text``, ``benchmark`` needs ``item_id`` and
    ``text``; other columns are ignored.  An item's windows are its runs of
    ``window`` consecutive words; a shorter item is one window, and an item
    without words none.  Returns one row for each row of ``docs``: ``doc_id``,
    ``text_key`` (a hash of the text, to join on when ids repeat), ``n_words``,
    ``n_hit`` (words inside any occurrence of a window) and ``items`` (sorted ids,
    as strings, of items with occurring windows).  A null text has no words;
    windows of an item without an id count in ``n_hit`` alone.
    """
    item_words = saved(
        benchmark.select(F.col("item_id").cast("string").alias("item_id"), words(ascii_lower(F.col("text"))).alias("ws"))
        .where(F.size("ws") > 0)
        .withColumn("size", F.least(F.size("ws"), F.lit(window))),
        "benchmark-words",
    )
    # At most one length for each number of words up to ``window``.
    sizes = sorted(r["size"] for r in item_words.select("size").distinct().collect())
    short = [n for n in sizes if n < window]

    def hashes(ws: Column) -> Column:
        # Winnowing needs ``window`` words; the runs of shorter items are all kept.
        return let(ws, lambda a: F.concat(_kept_hashes(a, window, gram), *[run_hashes(a, n) for n in short]))

    item_hashes = saved(
        item_words.where(F.col("size") == window)
        .select(F.explode(_kept_hashes(F.col("ws"), window, gram)).alias("hash"))
        .unionByName(
            reduce(
                DataFrame.unionByName,
                [
                    item_words.where(F.col("size") == n).select(F.get(run_hashes(F.col("ws"), n), F.lit(0)).alias("hash"))
                    for n in short
                ],
                item_words.sparkSession.createDataFrame([], "hash long"),
            )
        )
        .distinct(),
        "benchmark-hashes",
    )
    item_windows = saved(
        reduce(
            DataFrame.unionByName,
            [
                item_words.where(F.col("size") == n).select("item_id", F.explode(_runs(F.col("ws"), n)).alias("run"))
                for n in sizes
            ],
            item_words.sparkSession.createDataFrame([], "item_id string, run string"),
        ).distinct(),
        "benchmark-windows",
    )

    texts = docs.select("doc_id", F.xxhash64("text").alias("text_key"), "text")
    # Lower-cased as the items are: a word that hashed differently here would hide its passage.
    prints = saved(
        texts.select(
            "doc_id",
            "text_key",
            let(
                words(ascii_lower(F.col("text"))),
                lambda ws: F.struct(F.size(ws).cast("long").alias("n_words"), hashes(ws).alias("hashes")),
            ).alias("p"),
        ).select("doc_id", "text_key", "p.*"),
        "document-hashes",
    )
    candidates = saved(
        prints.select("doc_id", "text_key", F.explode("hashes").alias("hash"))
        .join(item_hashes, "hash", "left_semi")
        .select("doc_id", "text_key")
        .distinct(),
        "candidates",
    )

    def same_text(a: DataFrame, b: DataFrame) -> Column:
        return a["doc_id"].eqNullSafe(b["doc_id"]) & (a["text_key"] == b["text_key"])

    suspects, _ = parted(texts, "text_key", candidates)
    suspects = suspects.join(candidates.hint("merge"), same_text(suspects, candidates), "left_semi").select(
        "doc_id", "text_key", words(ascii_lower(F.col("text"))).alias("ws")
    )
    hits = reduce(
        DataFrame.unionByName,
        [
            suspects.select("doc_id", "text_key", F.posexplode(_runs(F.col("ws"), n)).alias("start", "run")).withColumn(
                "stop", F.col("start") + n
            )
            for n in sizes
        ],
        item_words.sparkSession.createDataFrame([], docs.select("doc_id").schema)
        .select("doc_id", F.lit(0).cast("long").alias("text_key"), F.lit(0).alias("start"), F.lit("").alias("run"))
        .withColumn("stop", F.lit(0)),
    ).join(item_windows, "run")

    # Spans in order of their start: each adds the words past the furthest end so far.
    covered = F.aggregate(
        F.sort_array(F.collect_set(F.struct("start", "stop"))),
        F.struct(F.lit(0).alias("upto"), F.lit(0).cast("long").alias("n")),
        lambda acc, x: F.struct(
            F.greatest(acc["upto"], x["stop"]).alias("upto"),
            (acc["n"] + F.greatest(x["stop"] - F.greatest(acc["upto"], x["start"]), F.lit(0))).alias("n"),
        ),
        lambda acc: acc["n"],
    )
    found = hits.groupBy("doc_id", "text_key").agg(
        covered.alias("n_hit"), F.sort_array(F.collect_set("item_id")).alias("items")
    )
    return prints.join(found, same_text(prints, found), "left").select(
        prints["doc_id"],
        prints["text_key"],
        "n_words",
        F.coalesce("n_hit", F.lit(0)).alias("n_hit"),
        F.coalesce("items", F.array().cast("array<string>")).alias("items"),
    )


def without_benchmark_text(docs: DataFrame, benchmark: DataFrame, window: int = 10) -> DataFrame:
    """``docs`` without the rows that hold a benchmark window; columns stay as they are.

    Of equal texts all go or all stay.  Null and empty texts stay, and so does everything if
    ``benchmark`` is empty."""
    overlap = benchmark_overlap(docs, benchmark, window)
    hit = saved(overlap.where("n_hit > 0").select("text_key").distinct(), "contaminated")
    # Whether a text is hit depends on nothing but the text.
    table = docs.select(F.struct("*").alias("doc"), F.xxhash64("text").alias("text_key"))
    suspects, clean = parted(table, "text_key", hit)
    return clean.unionByName(suspects.join(hit.hint("merge"), "text_key", "left_anti")).select("doc.*")
