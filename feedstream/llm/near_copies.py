"""Near copies of documents: similar sets of word shingles.

A document's sketch comes from one-permutation hashing: its shingle hashes are
dealt into bins and each bin keeps the smallest; an empty bin borrows from a bin
that a fixed random walk picks, the same walk for every document.  Bands of bins
put similar documents into common buckets.  In each bucket only the edges to one
hub are candidates, so their number follows the bucket's size, not its square.
The hub is the member with the fullest buckets overall, which in a family of
edited copies is the text they come from.  Every candidate is confirmed on the
full sets.  Where a bucket's members are still in different components after that,
an exact search among them by their rarest shingles finds the links that the choice
of hub lost.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedstream.llm.bit_filter import parted
from feedstream.llm.tables import numbered, saved
from feedstream.llm.tokens import hash_tokens, mix, texts_at_a_time
from feedstream.operators.components import components

#: 32 bands of 4 bins: two sets of similarity 0.8 share no bucket once in 10^7.
BINS, BAND = 128, 4
_BOUNDS = (np.arange(BINS, dtype=np.uint64) << np.uint64(57)).astype(np.uint64)
_MIXERS = mix(np.arange(1, 65, dtype=np.uint64)) | np.uint64(1)


def _walks() -> np.ndarray:
    rng = np.random.RandomState(7)
    return np.array([rng.permutation(BINS) for _ in range(BINS)])


_WALKS = _walks()


def shingle_sets(texts: pa.Array, size: int) -> Iterator[np.ndarray]:
    """Each text's sorted distinct shingle hashes: runs of ``size`` words, or all
    the words of a shorter text."""
    words, offsets = hash_tokens(texts)
    if len(words) >= size:
        sums = np.zeros(len(words) - size + 1, np.uint64)
        for i in range(size):
            sums += words[i : len(words) - size + 1 + i] * _MIXERS[i]
        runs = mix(sums)
    for start, stop in zip(offsets[:-1], offsets[1:], strict=True):
        if stop - start >= size:
            yield np.unique(runs[start : stop - size + 1])
        elif stop > start:
            yield mix((words[start:stop] * _MIXERS[: stop - start]).sum(keepdims=True) + np.uint64(stop - start))
        else:
            yield words[:0]


def sketch(shingles: np.ndarray) -> np.ndarray:
    """The bucket of a set in each band."""
    edges = np.append(np.searchsorted(shingles, _BOUNDS), len(shingles))
    full = edges[1:] > edges[:-1]
    values = np.zeros(BINS, np.uint64)
    values[full] = shingles[edges[:-1][full]]
    if not full.all():
        walks = _WALKS[~full]
        values[~full] = values[walks[np.arange(len(walks)), full[walks].argmax(axis=1)]]
    bands = values.reshape(-1, BAND)
    return mix((bands * _MIXERS[:BAND]).sum(axis=1) + _MIXERS[BAND : BAND + len(bands)])


def _int64(column: list) -> pa.Array:
    return pa.array(np.array(column, np.uint64).view(np.int64))


def _lists(arrays: list[np.ndarray]) -> pa.Array:
    ends = np.cumsum([0, *map(len, arrays)], dtype=np.int32)
    values = np.concatenate([np.zeros(0, np.uint64), *arrays]).view(np.int64)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(values))


def _sketches(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in texts_at_a_time(batches):
            n, a, b, bands = [], [], [], []
            for s in shingle_sets(batch.column(2), size):
                n.append(len(s))
                a.append(s.sum(dtype=np.uint64))
                b.append(mix(s ^ _MIXERS[-1]).sum(dtype=np.uint64))
                bands.append(sketch(s) if len(s) else s)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(n, pa.int64()), _int64(a), _int64(b), _lists(bands)],
                ["row", "doc_id", "n_shingles", "set_a", "set_b", "bands"],
            )

    return run


def _full_sets(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in texts_at_a_time(batches):
            sets = _lists(list(shingle_sets(batch.column(1), size)))
            yield pa.RecordBatch.from_arrays([batch.column(0), sets], ["node", "shingles"])

    return run


def _similar(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs ``a``, ``b`` whose shared shingles are ``percent`` of all theirs."""
    both = pairs.join(sets.toDF("a", "set_a"), "a").join(sets.toDF("b", "set_b"), "b")
    common = F.size(F.array_intersect("set_a", "set_b"))
    return both.where(100 * common >= percent * (F.size("set_a") + F.size("set_b") - common)).select("a", "b")


def _pairs_between(placed: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Pairs ``a``, ``b`` of nodes with different roots whose sets may be similar.

    All sets are put in one order, rarest shingle first.  Two similar sets then have
    a shingle in common near the start of both, so only the starts are joined.  The
    place of the first common shingle bounds how many can follow, so few pairs come
    out.  Nodes of one root, such as a large family of edited copies, never meet: the
    roots of a shingle are numbered, two numbers differ in some binary digit, and
    nodes are joined on having different values of a digit.  ``placed`` has ``node`` and
    ``root``, one row per node."""
    shingles = saved(placed.join(sets, "node").select("node", "root", F.explode("shingles").alias("shingle")), "apart-shingles")
    uses = shingles.groupBy("shingle").agg(F.count("*").alias("uses"), (F.min("root") < F.max("root")).alias("outside"))
    ordered = (
        shingles.join(uses, "shingle")
        .groupBy("node", "root")
        .agg(F.sort_array(F.collect_list(F.struct("uses", "shingle", "outside"))).alias("shingles"))
        .withColumn("n", F.size("shingles"))
        # No more than these can be shared with a node of another root.
        .withColumn("shared", F.size(F.filter("shingles", lambda s: s["outside"])))
        .where(100 * F.col("shared") >= percent * F.col("n"))
    )

    def start(least_shared):
        """How many shingles must be looked at to meet one of so many shared ones."""
        return (F.col("n") - F.ceil(least_shared) + 1).cast("int")

    starts = saved(
        ordered.withColumn("short", start(F.col("n") * 2 * percent / (100 + percent)))
        .select("node", "root", "n", "shared", "short", F.posexplode(F.slice("shingles", 1, start(F.col("n") * percent / 100))).alias("at", "s"))
        .where("s.outside")
        .select("node", "root", "n", "shared", "short", "at", "s.shingle"),
        "set-starts",
    )
    number = F.row_number().over(Window.partitionBy("shingle").orderBy("root")) - 1
    roots = starts.select("shingle", "root").distinct().withColumn("number", F.bin(number))
    widths = roots.groupBy("shingle").agg(F.max(F.length("number")).alias("width"), F.count("*").alias("roots")).where("roots > 1")
    digits = F.split(F.lpad("number", F.col("width"), F.lit("0")), "")
    numbered_roots = saved(
        roots.join(widths, "shingle")
        .select("shingle", "root", F.posexplode(digits).alias("digit", "value"))
        .withColumn("value", F.col("value").cast("int")),
        "root-digits",
    )
    starts = starts.join(numbered_roots, ["shingle", "root"])
    smaller = starts.where("at < short").drop("short")
    larger = starts.select(
        "shingle", "digit", (1 - F.col("value")).alias("value"), *[F.col(c).alias(f"other_{c}") for c in ("node", "n", "shared", "at")]
    )
    most = F.least("shared", "other_shared", F.col("n") - F.col("at"), F.col("other_n") - F.col("other_at"))
    return (
        smaller.join(larger, ["shingle", "digit", "value"])
        .where(
            (F.struct("n", "node") < F.struct("other_n", "other_node"))
            & ((100 + percent) * most >= percent * (F.col("n") + F.col("other_n")))
        )
        .select(F.greatest("node", "other_node").alias("a"), F.least("node", "other_node").alias("b"))
        .distinct()
    )


def near_copies(table: DataFrame, shingle: int = 5, percent: int = 80) -> DataFrame:
    """Groups of documents linked by similar shingle sets.

    ``table`` holds the documents as ``numbered`` gives them; they need ``doc_id``
    and ``text``.  Words are what lies between white
    space, A-Z counting as a-z; a text of fewer than ``shingle`` words is one
    shingle, and one without words, or a null, is linked with nothing.  Two documents are
    linked when the shingles they share are at least ``percent`` of those that
    either has.  Returns one row for each row of ``table``: ``row``, ``doc_id``,
    ``n_shingles``, ``component_id`` (the smallest ``doc_id`` it can reach) and
    ``stays``, true for one row of each group: that with the smallest id, null last.
    """
    id_type = table.select("doc.doc_id").schema["doc_id"].dataType.simpleString()
    sketches = saved(
        table.select("row", "doc.doc_id", "doc.text").mapInArrow(
            _sketches(shingle),
            f"row long, doc_id {id_type}, n_shingles long, set_a long, set_b long, bands array<long>",
        ),
        "sketches",
    )
    # Equal sets are one node, named by one of its rows.
    first = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "row")
    nodes = saved(
        sketches.where("n_shingles > 0").groupBy("set_a", "set_b").agg(F.min("row").alias("node"), F.min(first).alias("first")),
        "shingle-sets",
    )
    bands = sketches.join(nodes.select(F.col("node").alias("row")), "row", "left_semi").select(
        F.col("row").alias("node"), F.col("n_shingles").alias("n"), F.explode("bands").alias("bucket")
    )
    crowded = saved(bands.groupBy("bucket").agg(F.count("*").alias("members")).where("members > 1"), "buckets")
    members = saved(bands.join(crowded, "bucket"), "bucket-members")
    involved = saved(members.select(F.col("node").alias("row")).distinct(), "involved")
    sets = saved(
        parted(table, "row", involved)[0]
        .join(involved.hint("merge"), "row", "left_semi")
        .select("row", "doc.text")
        .mapInArrow(_full_sets(shingle), "node long, shingles array<long>"),
        "full-sets",
    )

    score = saved(members.groupBy("node").agg(F.sum("members").alias("score")), "scores")
    hubs = saved(
        members.join(score, "node")
        .groupBy("bucket")
        .agg(F.max(F.struct("score", (-F.col("node")).alias("node"), "n")).alias("hub"))
        .select("bucket", (-F.col("hub.node")).alias("hub"), F.col("hub.n").alias("hub_n")),
        "hubs",
    )

    def alike(n: str, m: str):
        """Sets whose sizes allow the similarity."""
        return 100 * F.least(n, m) >= percent * F.greatest(n, m)

    stars = (
        members.join(hubs, "bucket")
        .where((F.col("node") != F.col("hub")) & alike("n", "hub_n"))
        .select(F.greatest("node", "hub").alias("a"), F.least("node", "hub").alias("b"))
        .distinct()
    )
    links = saved(_similar(stars, sets, percent), "links")
    roots = components(links)

    placed = saved(members.join(roots, "node", "left").select("bucket", "node", F.coalesce("root", "node").alias("root")), "placed")
    mixed = placed.groupBy("bucket").agg(F.min("root").alias("low"), F.max("root").alias("high")).where("low < high")
    apart = saved(placed.join(mixed, "bucket", "left_semi").select("node", "root").distinct(), "apart")
    more = saved(_similar(_pairs_between(apart, sets, percent), sets, percent), "more-links")
    if not more.isEmpty():
        roots = components(links.unionByName(more))

    rooted = nodes.join(roots, "node", "left").select("set_a", "set_b", "first", F.coalesce("root", "node").alias("root"))
    groups = saved(
        rooted.join(rooted.groupBy("root").agg(F.min("first").alias("best")), "root").select(
            "set_a", "set_b", F.col("best.doc_id").alias("component_id"), F.col("best.row").alias("best_row")
        ),
        "near-copy-groups",
    )
    found = sketches.select("row", "n_shingles", "set_a", "set_b", "doc_id").join(groups, ["set_a", "set_b"], "left")
    alone = F.col("n_shingles") == 0
    return found.select(
        "row",
        "doc_id",
        "n_shingles",
        F.when(alone, F.col("doc_id")).otherwise(F.col("component_id")).alias("component_id"),
        (alone | (F.col("row") == F.col("best_row"))).alias("stays"),
    )


def without_near_copies(docs: DataFrame, shingle: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` with one row of each group of near copies, that with the smallest ``doc_id``;
    columns stay as they are.  Null texts and texts without words all stay."""
    table = numbered(docs)
    found = near_copies(table, shingle, percent)
    gone = saved(found.where("NOT stays").select("row"), "near-copies")
    suspects, clean = parted(table, "row", gone)
    return clean.unionByName(suspects.join(gone.hint("merge"), "row", "left_anti")).select("doc.*")
