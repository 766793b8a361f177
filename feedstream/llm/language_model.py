"""Scores texts with an n-gram language model learned from the corpus itself.

The next word is predicted by deleted interpolation: a bigram, a unigram and a
uniform estimate are mixed.  Contexts of similar frequency share one set of weights,
which expectation-maximisation fits on texts held out of the estimates.

All words and all pairs of neighbours are counted.  Texts are dealt into blocks.
A block sends its distinct words and pairs, each once, to the ranges of hashes they
fall into; there they are added up over all blocks, and each block gets the totals
back, in the order of the hashes.  So no task needs the whole model, and only the
weights and what they are fitted on pass through Spark's driver.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedstream.llm.tables import saved_without_shuffles
from feedstream.llm.tokens import hash_tokens, mix, release_memory

#: Bytes of text in a block, on average.
BLOCK = 12 << 20
END = mix(np.array([0], np.uint64) + np.uint64(12345))
LEARNED, TUNING, HELD_OUT = range(3)
#: Estimates are told apart by so many steps for each power of two when weights are fitted.
STEPS = 2
#: The step of an estimate of zero.
NEVER = -1000


def grams(texts: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all tokens, then of all pairs of a token and the one before it, and
    where each text starts among the tokens.  An end follows each text, and one comes
    before it.  Hashes of words are even, those of pairs odd."""
    hashes, offsets = hash_tokens(pa.concat_arrays(texts.chunks) if texts.num_chunks else pa.array([], pa.string()))
    token = np.insert(hashes, offsets[1:], END)
    pair = mix(np.roll(token, 1) * np.uint64(0x9E3779B97F4A7C15) + token)
    return np.concatenate([token & ~np.uint64(1), pair | np.uint64(1)]), offsets + np.arange(len(offsets))


def _lists(values: np.ndarray, sizes: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(sizes)), pa.int32()), pa.array(values))


def _values(column: pa.ChunkedArray, kind: type) -> np.ndarray:
    parts = [np.asarray(c.flatten()) for c in column.chunks]
    return np.concatenate(parts) if parts else np.zeros(0, kind)


def _block_grams(ranges: int) -> Callable[[pa.Table], pa.Table]:
    def run(texts: pa.Table) -> pa.Table:
        found, n = np.unique(grams(texts["text"])[0], return_counts=True)
        part = ((found >> np.uint64(32)) * np.uint64(ranges) >> np.uint64(32)).astype(np.int64)
        parts, sizes = np.unique(part, return_counts=True)
        block = np.full(len(parts), texts["block"][0].as_py())
        release_memory()
        return pa.table({
            "block": block, "part": parts, "grams": _lists(found.view(np.int64), sizes), "n": _lists(n.astype(np.int32), sizes),
        })

    return run


def _totals(sent: pa.Table) -> pa.Table:
    """Counts over all blocks, for each block's words and pairs of one range."""
    block, sizes = sent["block"].to_numpy(), np.concatenate([c.value_lengths() for c in sent["grams"].chunks])
    found, at = np.unique(_values(sent["grams"], np.int64), return_inverse=True)
    n, kind = _values(sent["n"], np.int32), np.repeat(block % 3, sizes)
    learned, tuning = (np.bincount(at, n * (kind == k), len(found)).astype(np.int64) for k in (LEARNED, TUNING))
    both, word = learned + tuning, found % 2 == 0
    first = np.arange(len(block)) == 0
    # Only texts that weights are fitted on need counts without such texts.
    fitted = block % 3 == TUNING
    result = pa.table({
        "block": block,
        "part": sent["part"],
        "n": _lists(both[at], sizes),
        "learned": _lists(learned[at][np.repeat(fitted, sizes)], sizes * fitted),
        "words": first * np.count_nonzero(both[word]),
        "tokens": first * both[word].sum(),
        "learned_tokens": first * learned[word].sum(),
    })
    release_memory()
    return result


def _estimates(texts: pa.Table, counts: pa.Table, column: str, tokens: int) -> tuple[np.ndarray, ...]:
    """For each token its count, that of the one before, the bigram and the unigram
    estimate; and where texts start."""
    gram, starts = grams(texts["text"])
    # Ranges in order hold the block's distinct hashes in order.
    total = _values(counts.sort_by("part")[column], np.int64)
    single, pair = total[np.unique(gram, return_inverse=True)[1]].reshape(2, -1)
    del gram
    before = np.roll(single, 1)
    unigram = single / max(tokens, 1)
    return single, before, np.where(before > 0, pair / np.maximum(before, 1), unigram), unigram, starts


def _steps(estimate: np.ndarray) -> np.ndarray:
    return np.where(estimate > 0, np.rint(STEPS * np.log2(np.maximum(estimate, 1e-100))), NEVER).astype(np.int64)


def _fitted_on(tokens: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    def run(texts: pa.Table, counts: pa.Table) -> pa.Table:
        _, before, bigram, unigram, _ = _estimates(texts, counts, "learned", tokens)
        cell = (np.frexp(before)[1] * 4096 + _steps(bigram) + 2048) * 4096 + _steps(unigram) + 2048
        cell, n = np.unique(cell, return_counts=True)
        release_memory()
        return pa.table({
            "bucket": cell >> 24, "bigram": (cell >> 12) % 4096 - 2048, "unigram": cell % 4096 - 2048, "n": n,
        })

    return run


def mixture_weights(estimates: np.ndarray, n: np.ndarray, rounds: int = 100) -> np.ndarray:
    """Weights, one for each column of ``estimates``, under which tokens with these
    estimates, seen ``n`` times, are likeliest; equal ones if there are none."""
    weights = np.full(estimates.shape[1], 1 / estimates.shape[1])
    for _ in range(rounds if len(n) else 0):
        joint = weights * estimates
        weights = (joint / joint.sum(axis=1, keepdims=True) * n[:, None]).sum(axis=0) / n.sum()
    # No estimate is ruled out: a corpus may hold what the held-out texts don't.
    return 0.999 * weights + 0.001 / len(weights)


def _scores(weights: np.ndarray, tokens: int, words: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    def run(texts: pa.Table, counts: pa.Table) -> pa.Table:
        single, before, bigram, unigram, starts = _estimates(texts, counts, "n", tokens)
        w = weights[np.frexp(before)[1]]
        score = np.log10(w[:, 0] * bigram + w[:, 1] * unigram + w[:, 2] / (words + 1))
        first = starts[:-1]
        result = pa.table({
            "doc_id": texts["doc_id"],
            "held_out": texts["block"].to_numpy() % 3 == HELD_OUT,
            "n_tokens": np.diff(starts),
            "n_known": np.add.reduceat((single > 0).astype(np.int64), first),
            "logs": np.add.reduceat(np.log10(single + 1.0), first),
            "score": np.add.reduceat(score, first),
        })
        release_memory()
        return result

    return run


def score_texts(docs: DataFrame, held_out: Column, tuning: Column) -> DataFrame:
    """The log10 probability of each text under a model of all other texts.

    ``docs`` needs ``doc_id`` and ``text``.  Tokens are what lies between white
    space, A-Z counting as a-z, and one end for each text; a null text has just
    the end.  The model learns from rows where ``held_out`` is false; those where
    ``tuning`` is true set the weights of its estimates, and count as well once these
    are set.  A null condition counts as false.  Returns ``doc_id``, ``held_out``,
    ``n_tokens``, ``n_known`` (tokens seen in learning), ``train_tokens``,
    ``base_score`` (of unigrams with one added to each count) and ``score``.
    """
    kind = F.when(held_out, HELD_OUT).when(tuning, TUNING).otherwise(LEARNED)
    texts = docs.select("doc_id", "text", kind.alias("kind"))
    sizes = {r["kind"]: r["bytes"] for r in texts.groupBy("kind").agg(F.sum(F.octet_length("text")).alias("bytes")).collect()}
    blocks = [(sizes.get(k) or 0) // BLOCK + 1 for k in (LEARNED, TUNING, HELD_OUT)]
    # A row's block follows from the row alone, so it is the same whenever it is worked out.
    dealt = F.pmod(F.xxhash64("doc_id", "text"), F.element_at(F.lit(blocks), F.col("kind") + 1).cast("long"))
    texts = texts.select((dealt * 3 + F.col("kind")).alias("block"), "doc_id", "text")

    counts = saved_without_shuffles(
        texts.select("block", "text")
        .groupBy("block")
        .applyInArrow(_block_grams(sum(blocks)), "block long, part long, grams array<long>, n array<int>")
        .groupBy("part")
        .applyInArrow(
            _totals,
            "block long, part long, n array<long>, learned array<long>, words long, tokens long, learned_tokens long",
        ),
        "gram-counts",
    )
    words, tokens, learned_tokens = counts.agg(
        *(F.coalesce(F.sum(c), F.lit(0)) for c in ("words", "tokens", "learned_tokens"))
    ).first()

    fitted = F.col("block") % 3 == TUNING
    # One row for each frequency bucket and pair of steps, whatever the size of the corpus.
    seen = (
        texts.where(fitted).groupBy("block")
        .cogroup(counts.where(fitted).select("block", "part", "learned").groupBy("block"))
        .applyInArrow(_fitted_on(learned_tokens), "bucket long, bigram long, unigram long, n long")
        .groupBy("bucket", "bigram", "unigram")
        .agg(F.sum("n").alias("n"))
        .toPandas()
    )
    steps = seen[["bigram", "unigram"]].to_numpy(float)
    estimates = np.column_stack([np.where(steps > NEVER, 2 ** (steps / STEPS), 0), np.full(len(seen), 1 / (words + 1))])
    bucket, n = seen["bucket"].to_numpy(int), seen["n"].to_numpy(float)
    # Contexts as frequent as none of the held-out texts' have the weights of all together.
    weights = np.tile(mixture_weights(estimates, n), (65, 1))
    for b in np.unique(bucket):
        weights[b] = mixture_weights(estimates[bucket == b], n[bucket == b])

    scored = (
        texts.groupBy("block")
        .cogroup(counts.select("block", "part", "n").groupBy("block"))
        .applyInArrow(
            _scores(weights, tokens, words),
            f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, held_out boolean, n_tokens long, n_known long,"
            " logs double, score double",
        )
    )
    return scored.select(
        "doc_id",
        "held_out",
        "n_tokens",
        "n_known",
        F.lit(tokens).cast("long").alias("train_tokens"),
        (F.col("logs") - F.col("n_tokens") * float(np.log10(tokens + words + 1))).alias("base_score"),
        "score",
    )
