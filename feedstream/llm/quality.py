"""A quality classifier: logistic regression over hashed word n-grams.

Features are the words and punctuation marks of a text and their pairs, hashed
into a fixed number of weights; a pair of equal words is one feature whatever the
word.  Training follows the regularised leader (FTRL-proximal), which keeps the
weights of uninformative features at zero.  A score is a sparse dot product.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedstream.llm.tokens import WORDS_AND_MARKS, hash_tokens, mix, texts_at_a_time

#: Number of weights; the last is the bias.
WEIGHTS = 1 << 18
#: About so many labelled texts are enough to learn from.
SAMPLE = 12_000
REJECT_BELOW = 0.3


#: The features of a text and their values.
Sparse = tuple[np.ndarray, np.ndarray]


def features(texts: pa.Array) -> Iterator[Sparse]:
    """The features of each text, with their counts scaled to length 1."""
    tokens, offsets = hash_tokens(texts, WORDS_AND_MARKS)
    after = np.roll(tokens, -1)
    pairs = mix(np.where(tokens == after, np.uint64(0), tokens + np.uint64(3) * after))
    single, double = (x % np.uint64(WEIGHTS - 1) for x in (tokens, pairs))
    for start, stop in zip(offsets[:-1], offsets[1:], strict=True):
        found, n = np.unique(
            np.concatenate([single[start:stop], double[start : max(start, stop - 1)]]), return_counts=True
        )
        yield found.astype(np.int64), n / np.sqrt(max(1, n @ n))


def _score(weights: np.ndarray, text: Sparse) -> float:
    z = weights[-1] + weights[text[0]] @ text[1]
    return float(1 / (1 + np.exp(-np.clip(z, -30, 30))))


def train(examples: list[tuple[Sparse, int]], epochs: int = 4, alpha: float = 1.0, l1: float = 0.02, l2: float = 0.02) -> np.ndarray:
    """Weights learned from (features, label) pairs, in the order given."""
    z, n, weights = np.zeros(WEIGHTS), np.zeros(WEIGHTS), np.zeros(WEIGHTS)
    for _ in range(epochs):
        for text, label in examples:
            error = _score(weights, text) - label
            at, gradient = np.append(text[0], WEIGHTS - 1), np.append(text[1], 1) * error
            old = n[at]
            new = old + gradient * gradient
            z[at] += gradient - (np.sqrt(new) - np.sqrt(old)) / alpha * weights[at]
            n[at] = new
            pull = z[at]
            weights[at] = -np.sign(pull) * np.maximum(np.abs(pull) - l1, 0) / ((1 + np.sqrt(new)) / alpha + l2)
    return weights


def _train(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    examples = []
    for batch in texts_at_a_time(batches):
        examples += zip(features(batch.column(0)), batch.column(1).to_pylist(), strict=True)
    weights = train(examples).astype(np.float32)
    yield pa.RecordBatch.from_arrays([pa.array([weights.tobytes()], pa.binary())], ["weights"])


def learn_quality(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> np.ndarray:
    """Weights learned from about ``sample`` labelled texts.

    ``docs`` needs ``doc_id`` and ``text``, ``labels`` needs ``doc_id`` and ``quality``
    (1 good, 0 bad; other rows are ignored).  The sample is chosen by a hash of
    the id, so it is the same each time.  Without labels every text scores 0.5.
    """
    known = labels.where(F.col("doc_id").isNotNull() & F.col("quality").isin(0, 1)).select("doc_id", "quality")
    share = min(1.0, sample / max(1, known.count()))
    order = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30))
    chosen = known.where(order < int(share * (1 << 30)))
    rows = (
        docs.select("doc_id", "text")
        .join(F.broadcast(chosen), "doc_id")  # bounded by the size of the sample
        .select("text", F.col("quality").cast("long").alias("quality"), order.alias("order"))
        .repartition(1)
        .sortWithinPartitions("order", "quality", "text")
        .select("text", "quality")
        .mapInArrow(_train, "weights binary")
        .collect()
    )
    return np.frombuffer(rows[0]["weights"], np.float32) if rows else np.zeros(WEIGHTS, np.float32)


def quality_score(docs: DataFrame, weights: np.ndarray) -> DataFrame:
    """``docs`` as ``doc``, a struct of its columns, with ``score``: the probability
    that the text is good.  A null text counts as empty."""
    model = docs.sparkSession.sparkContext.broadcast(weights)

    # Only texts go to Python, and only scores come back.
    @F.arrow_udf("double")
    def score(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in columns:
            batch = pa.RecordBatch.from_arrays([column], ["text"])
            scores = [_score(model.value, text) for part in texts_at_a_time(iter([batch])) for text in features(part.column(0))]
            yield pa.array(scores, pa.float64())

    return docs.select(F.struct("*").alias("doc"), score("text").alias("score"))


def fold(doc_id: Column, folds: int) -> Column:
    """The CRC-32 of an id, as text, modulo ``folds``; null for a null id."""
    return F.crc32(doc_id.cast("string").cast("binary")) % folds
