"""Mines hard negatives: vectors of another label that are nearly as close to an anchor
as one of its own label.

Scores are exact integer inner products, several at a time.  Components are shifted
so that none is negative, and those of several candidates are packed into fields of one
wide integer.  One product with an anchor's component serves all of them, and no field
of the sum runs into the next, so each score can be read from its field.

Anchors meet all vectors in blocks.  A block keeps only the best few for each anchor,
which are ranked again over all blocks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedstream.llm.tables import saved

#: Components become whole numbers of this fraction of one.
SCALE = 256
#: About so many components are in a block of candidates; anchors come in smaller blocks.
BLOCK = 1 << 18
#: Anchors multiplied at a time.
AT_ONCE = 128
_LOWEST = np.iinfo(np.int64).min


def scores(anchors: np.ndarray, candidates: np.ndarray) -> np.ndarray:
    """Inner products of rows of whole numbers, each exact.  Those beyond 64 bits
    become the nearest number that fits."""
    size = anchors.shape[1]
    if not size or not len(anchors) or not len(candidates):
        return np.zeros((len(anchors), len(candidates)), np.int64)
    shift = int(max(np.abs(anchors).max(), np.abs(candidates).max()))
    width = (size * (2 * shift) ** 2).bit_length()
    # Larger numbers take Python's integers, which are as wide as they need to be.
    kind, fields = (np.uint64, max(1, 64 // max(1, width))) if width < 64 else (object, 16)

    def whole(values: np.ndarray) -> np.ndarray:
        return values.astype(np.int64) if kind is np.uint64 else np.array([[int(v) for v in row] for row in values], object)

    a, c = whole(anchors), whole(candidates)
    padded = np.zeros((-(-len(c) // fields) * fields, size), kind)
    padded[: len(c)] = (c + shift).astype(kind)
    packed = padded[::fields].copy()
    for i in range(1, fields):
        packed |= padded[i::fields] << kind(width * i) if kind is np.uint64 else padded[i::fields] << width * i
    sums = (a + shift).astype(kind) @ packed.T
    out = np.empty((len(a), len(padded)), np.int64 if kind is np.uint64 else object)
    for i in range(fields):
        out[:, i::fields] = (sums >> kind(width * i)) & kind((1 << width) - 1) if kind is np.uint64 else (sums >> width * i) & (1 << width) - 1
    # What the shift added.
    out = out[:, : len(c)] - shift * (a.sum(axis=1)[:, None] + c.sum(axis=1)[None, :] + size * shift)
    return out if kind is np.uint64 else np.clip(out, _LOWEST, np.iinfo(np.int64).max).astype(np.int64)


def _best(score: np.ndarray, allowed: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Places of each row's ``k`` highest allowed scores, of equal ones the first."""
    if score.shape[1] > k:
        cut = np.partition(np.where(allowed, score, _LOWEST), -k, axis=1)[:, -k]
        allowed = allowed & (score >= cut[:, None])
    row, column = np.nonzero(allowed)
    order = np.lexsort((column, ~score[row, column], row))
    row, column = row[order], column[order]
    first = np.searchsorted(row, row)
    kept = np.arange(len(row)) - first < k
    return row[kept], column[kept]


class _Vectors:
    """One block of vectors, ordered by id."""

    def __init__(self, block: pa.StructArray):
        order = pc.sort_indices(pa.table({"id": block.field("vec_id"), "row": block.field("row")}), [("id", "ascending"), ("row", "ascending")])
        self.block = block.take(order)
        self.row, self.id, self.label = (self.block.field(f).to_numpy() for f in ("row", "vec_id", "label"))
        vectors = self.block.field("vector")
        sizes = pc.list_value_length(vectors).to_numpy()
        self.components = np.zeros((len(sizes), sizes.max(initial=0)))
        self.components[np.arange(self.components.shape[1]) < sizes[:, None]] = np.floor(
            SCALE * vectors.flatten().to_numpy().astype(np.float64)
        )


def _pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[_Vectors, slice, _Vectors, np.ndarray]]:
    """Some anchors, all vectors of a block, and their scores."""
    for batch in batches:
        for i in range(batch.num_rows):
            anchors, others = (_Vectors(column.slice(i, 1).flatten()) for column in batch.columns)
            size = max(anchors.components.shape[1], others.components.shape[1])
            a, c = (np.pad(v.components, ((0, 0), (0, size - v.components.shape[1]))) for v in (anchors, others))
            for at in range(0, len(a), AT_ONCE):
                part = slice(at, at + AT_ONCE)
                yield anchors, part, others, scores(a[part], c)


def _positives(k: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for anchors, part, others, score in _pairs(batches):
            same = (anchors.label[part, None] == others.label) & (anchors.row[part, None] != others.row)
            a, c = _best(score, same, k)
            yield pa.RecordBatch.from_arrays(
                [pa.array(x) for x in (anchors.row[part][a], others.row[c], others.id[c], score[a, c])],
                ["anchor", "row", "id", "score"],
            )

    return run


def _negatives(k: int, percent: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for anchors, part, others, score in _pairs(batches):
            other = anchors.label[part, None] != others.label
            found = anchors.block.field("positives")[part]
            for rank in range(pc.max(pc.list_value_length(found)).as_py()):
                known = np.flatnonzero(pc.greater(pc.list_value_length(found), rank))
                high = pc.list_element(found.take(pa.array(known)), rank).to_numpy()
                # The least score that is percent of it, without leaving 64 bits.
                low = high - high // 100 * (100 - percent) - high % 100 * (100 - percent) // 100
                near = other[known] & (score[known] >= low[:, None]) & (score[known] <= high[:, None])
                a, c = _best(score[known], near, k)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(x) for x in (anchors.row[part][known[a]], np.full(len(a), rank + 1), others.row[c], others.id[c], score[known[a], c])],
                    ["anchor", "positive", "row", "id", "score"],
                )

    return run


def _in_blocks(vectors: DataFrame, components: int, name: str) -> DataFrame:
    """``vectors`` as lists of about ``BLOCK`` components, one for each row."""
    blocks = max(1, -(-vectors.count() * components // BLOCK))
    return (
        vectors.groupBy(F.pmod(F.xxhash64("row"), F.lit(blocks)).alias("block"))
        .agg(F.collect_list(F.struct(*vectors.columns)).alias(name))
        .select(name)
    )


def _first(found: DataFrame, by: list[str], k: int) -> DataFrame:
    """The ``k`` highest scores of each group, with their ``rank``."""
    order = Window.partitionBy(*by).orderBy(F.desc("score"), "id", "row")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def hard_negatives(vectors: DataFrame, anchor: Column, positives: int = 5, negatives: int = 5, percent: int = 80) -> DataFrame:
    """For each anchor and each of its positives, the negatives nearest to the positive.

    ``vectors`` needs ``vec_id``, ``embedding`` and a whole number ``label``; rows where one of
    them is null, or a component is null or not finite, take no part.  Components are
    taken as whole numbers of 1/256, rounded down; a shorter vector ends in zeros.
    ``anchor`` says which rows are anchors.  Higher scores come first, then smaller ids.
    An anchor's positives are its first other rows of its label, its negatives for a positive
    the first rows of other labels that score no more than the positive and at least
    ``percent`` of that.  Returns ``anchor_id``, ``positive_id``, ``rank`` (from 1),
    ``negative_id``, ``positive_score`` and ``negative_score``.  Rows that repeat an id are
    vectors of their own.
    """
    sound = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = saved(
        vectors.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.col("embedding").isNotNull() & sound).select(
            F.monotonically_increasing_id().alias("row"),
            F.col("vec_id").cast("long").alias("vec_id"),
            F.col("label").cast("long").alias("label"),
            F.col("embedding").alias("vector"),
            F.coalesce(anchor, F.lit(False)).alias("anchor"),
        ),
        "vectors",
    )
    components = rows.agg(F.coalesce(F.max(F.size("vector")), F.lit(1))).first()[0]
    blocks = saved(_in_blocks(rows.drop("anchor"), components, "others"), "vector-blocks")
    # Files of many blocks are dealt out, one block to a task while there are few.
    blocks = blocks.repartition(min(4096, max(1, blocks.count())))
    anchors = rows.where("anchor").drop("anchor")

    # The stated anchors against all rows, block by block.
    near = _in_blocks(anchors, 4 * components, "anchors").crossJoin(blocks)
    found = near.mapInArrow(_positives(positives), "anchor long, row long, id long, score long")
    best = saved(_first(found, ["anchor"], positives), "positives")
    limits = best.groupBy(F.col("anchor").alias("row")).agg(
        F.transform(F.sort_array(F.collect_list(F.struct("rank", "score"))), lambda p: p["score"]).alias("positives")
    )
    near = _in_blocks(anchors.join(limits, "row"), 4 * components, "anchors").crossJoin(blocks)
    found = near.mapInArrow(_negatives(negatives, percent), "anchor long, positive long, row long, id long, score long")
    chosen = _first(found, ["anchor", "positive"], negatives).select(
        "anchor", "positive", F.col("rank"), F.col("id").alias("negative_id"), F.col("score").alias("negative_score")
    )
    named = best.select("anchor", F.col("rank").alias("positive"), F.col("id").alias("positive_id"), F.col("score").alias("positive_score"))
    return (
        chosen.join(named, ["anchor", "positive"])
        .join(anchors.select(F.col("row").alias("anchor"), F.col("vec_id").alias("anchor_id")), "anchor")
        .select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
    )
