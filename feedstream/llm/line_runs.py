"""Runs of lines that repeat earlier text, found with a suffix array over line
ids and deleted.

Each line starts a suffix: the line and those after it in its document.  Prefix
doubling ranks suffixes by their first 1, 2, 4, ... lines: the rank by 2n lines
comes from the rank by n lines of the suffix and of the one n lines later.  A
rank is the first suffix, in the order of document ids, that begins alike, so suffixes of one
rank form an interval whose common prefix is at least that long, and all but the
first begin with a later copy.  Suffixes that are alone in their interval leave
the rounds, which end when nothing is repeated at that length.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedstream.llm.bit_filter import parted
from feedstream.llm.tables import numbered, saved

MIN_WORDS = 10
WHITE = "".join(c for c in map(chr, range(0x3001)) if c.isspace())


def _ranked(suffixes: DataFrame, by: list[str], keep: list[str], name: str) -> DataFrame:
    """``suffixes`` that share the columns ``by`` with another, with the first
    such suffix as ``rank``."""
    intervals = saved(
        suffixes.groupBy(*by).agg(F.min("suffix").alias("first"), F.count("*").alias("n")).where("n > 1").drop("n"),
        f"{name}-intervals",
    )
    if len(by) == 1:
        # Most lines occur once.
        suffixes, _ = parted(suffixes, by[0], intervals)
    return saved(suffixes.join(intervals, by).select(*keep, F.col("first").alias("rank")), f"{name}-ranks")


def _later_copies(first_ranks: DataFrame) -> DataFrame:
    """``suffix`` and ``length``: the longest power of two of lines with which
    the suffix repeats an earlier one."""
    ranks, length, levels = first_ranks.select("suffix", "left", "rank"), 1, []
    while True:
        copies = ranks.where("suffix <> rank").select("suffix", F.lit(length).alias("length"))
        if copies.isEmpty():
            break
        levels.append(copies)
        following = ranks.select((F.col("suffix") - length).alias("suffix"), F.col("rank").alias("next_rank"))
        pairs = ranks.where(F.col("left") >= 2 * length).join(following, "suffix")
        length *= 2
        ranks = _ranked(pairs, ["rank", "next_rank"], ["suffix", "left"], f"lines-{length}")
    if not levels:
        return copies
    return reduce(DataFrame.unionByName, levels).groupBy("suffix").agg(F.max("length").alias("length"))


def without_repeated_lines(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """``docs`` with later copies of repeated line runs cut from ``text``.

    A run is a stretch of lines that repeats earlier text, in the same or
    another document, without a break; runs of fewer than ``min_words`` words
    stay.  "Earlier" is the order of ``doc_id``, nulls last: the first copy stays whole, however
    the table is stored.  Only rows that repeat an id follow each other as they come.  Lines are
    compared without white space around them.  Blank lines are passed over: those
    inside a run go with it, others stay.  Returns ``row`` (a number unique to each row), ``doc`` (the row's
    columns as they were), ``text`` (what is left; null for null) and
    ``n_lines`` and ``n_deleted`` (lines that aren't blank).
    """
    table = numbered(docs)
    split = F.transform(
        F.split(F.col("doc.text"), "\n"), lambda line, i: F.struct(i.alias("at"), F.trim(line, F.lit(WHITE)).alias("line"))
    )
    found = saved(
        table.select("row", F.col("doc.doc_id").alias("id"), F.filter(split, lambda x: x["line"] != "").alias("lines"))
        .select("row", "id", F.size("lines").alias("n"), F.posexplode("lines").alias("place", "x"))
        .select(
            F.col("id").isNull().alias("no_id"),
            "id",
            "row",
            "place",
            F.col("x.at").alias("at"),
            (F.col("n") - F.col("place")).alias("left"),
            F.unhex(F.md5(F.col("x.line"))).alias("line"),
            F.size(F.split("x.line", r"\s+")).alias("words"),
        ),
        "lines",
    )
    # A document's lines follow each other in one task, so the suffix that starts n lines
    # later has a number larger by n.
    order = ["no_id", "id", "row"]
    lines = saved(
        found.repartitionByRange(*order)
        .sortWithinPartitions(*order, "place")
        .select(F.monotonically_increasing_id().alias("suffix"), "row", "at", "left", "line", "words"),
        "lines-in-order",
    )
    repeated = _ranked(lines, ["line"], ["suffix", "row", "at", "left", "words"], "lines-1")
    copies = saved(_later_copies(repeated), "copied-lines")

    # Copies that overlap form one run.  Every line of a run begins a copy
    # itself, so the run's words are those of its suffixes' first lines.
    in_order = Window.partitionBy("row").orderBy("suffix")
    reach = F.max(F.col("suffix") + F.col("length")).over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    runs = (
        repeated.select("suffix", "row", "at", "words")
        .join(copies, "suffix")
        .withColumn("starts", F.coalesce(F.col("suffix") >= reach, F.lit(True)).cast("int"))
        .withColumn("run", F.sum("starts").over(in_order))
        .groupBy("row", "run")
        .agg(F.min("at").alias("first"), F.max("at").alias("last"), F.count("*").alias("n"), F.sum("words").alias("words"))
        .where(F.col("words") >= min_words)
    )
    cuts = saved(
        runs.groupBy("row").agg(
            F.sort_array(F.collect_list(F.struct("first", "last"))).alias("cuts"), F.sum("n").alias("n_deleted")
        ),
        "cut-lines",
    )

    old = F.split(F.col("doc.text"), "\n")
    # What lies between one run and the next, joined again.
    gaps = F.zip_with(
        F.concat(F.array(F.lit(-1)), F.col("cuts.last")),
        F.concat(F.col("cuts.first"), F.array(F.size(old))),
        lambda last, first: F.struct(last.alias("last"), first.alias("first")),
    )
    left = F.transform(F.array(old), lambda o: F.array_join(
        F.flatten(F.transform(gaps, lambda g: F.slice(o, g["last"] + 2, g["first"] - g["last"] - 1))), "\n"
    )).getItem(0)
    n_lines = F.size(F.filter(old, lambda x: F.trim(x, F.lit(WHITE)) != ""))
    suspects, whole = parted(table, "row", cuts)
    nothing = [F.lit(None).cast(cuts.schema[c].dataType).alias(c) for c in ("cuts", "n_deleted")]
    return whole.select("*", *nothing).unionByName(suspects.join(cuts.hint("merge"), "row", "left")).select(
        "row",
        "doc",
        F.when(F.col("cuts").isNull(), F.col("doc.text")).otherwise(left).alias("text"),
        F.when(F.col("doc.text").isNull(), 0).otherwise(n_lines).cast("long").alias("n_lines"),
        F.coalesce("n_deleted", F.lit(0)).alias("n_deleted"),
    )
