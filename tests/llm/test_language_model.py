from __future__ import annotations

import math
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from feedstream.llm import language_model
from feedstream.llm.language_model import mixture_weights, score_texts
from feedstream.llm.quality import fold
from tests.llm.rows import documents, given_documents, prose


def tokens(text):
    lower = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    return [*("".join(" " if c in "\t\n\x0b\x0c\r" else c for c in lower).split(" ")), None]


def check(spark, docs):
    part = fold(F.col("doc_id"), 7)
    rows = [(r.doc_id, [t for t in tokens(r.text) if t != ""], r.held) for r in docs.select("doc_id", "text", F.coalesce(part == 2, F.lit(False)).alias("held")).collect()]
    counts = Counter(t for _, ts, held in rows if not held for t in ts)
    total = sum(counts.values())
    low = math.log10(total + len(counts) + 1)
    expected = sorted(
        ((doc, held, len(ts), sum(t in counts for t in ts), total, round(sum(math.log10(counts[t] + 1) - low for t in ts), 6)) for doc, ts, held in rows),
        key=repr,
    )
    found = score_texts(docs, part == 2, part == 3).collect()
    got = sorted(((r.doc_id, r.held_out, r.n_tokens, r.n_known, r.train_tokens, round(r.base_score, 6)) for r in found), key=repr)
    assert [g[:5] for g in got] == [e[:5] for e in expected]
    assert [g[5] for g in got] == pytest.approx([e[5] for e in expected], abs=1e-5)
    assert all(r.score <= 1e-9 for r in found)
    return found


def test_counts_equal_brute_force(spark, monkeypatch):
    texts = [*prose(1, 80, 60, vocabulary=300), None, "", "A a\tB", "x " * 60_000]
    whole = check(spark, documents(spark, [*texts, (3, "again"), (None, "no id")], extra=True))
    # Many small blocks give the same scores as one.
    monkeypatch.setattr(language_model, "BLOCK", 2_000)
    cut = check(spark, documents(spark, [*texts, (3, "again"), (None, "no id")], extra=True))
    scores = [sorted((repr(r.doc_id), r.n_tokens, r.score) for r in rows) for rows in (whole, cut)]
    assert [x[:2] for x in scores[0]] == [x[:2] for x in scores[1]]
    assert [x[2] for x in scores[0]] == pytest.approx([x[2] for x in scores[1]])


def test_scores_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(language_model, "BLOCK", 1_000)
    docs = documents(spark, [*prose(2, 60, 40, vocabulary=50), None, "", "new words", "w1 w1 w1", "W1 w1 w1"])
    texts = {r.doc_id: [t for t in tokens(r.text) if t != ""] for r in docs.collect()}
    learned = [ts for i, ts in texts.items() if i % 4]
    words = Counter(t for ts in learned for t in ts)
    pairs = Counter(p for ts in learned for p in zip([None, *ts], ts))
    total = sum(words.values())

    def score(ts):
        found = 0.0
        for before, t in zip([None, *ts], ts):
            single = words[t] / total
            pair = pairs[before, t] / words[before] if words[before] else single
            # Without texts to fit them on, the weights are equal.
            found += math.log10((pair + single + 1 / (len(words) + 1)) / 3)
        return found

    rows = score_texts(docs, F.col("doc_id") % 4 == 0, F.lit(None).cast("boolean")).collect()
    assert {r.doc_id: r.score for r in rows} == pytest.approx({i: score(ts) for i, ts in texts.items()})


def test_empty_table(spark):
    assert check(spark, documents(spark, [])) == []


def test_beats_unigrams_on_held_out_text(spark):
    held = [r for r in check(spark, given_documents(spark, "sf0.01")) if r.held_out]
    assert held and sum(r.score for r in held) > 0.9 * sum(r.base_score for r in held)


def test_probabilities_of_one_word_texts_add_up(spark):
    """Over all words and one unseen word the next token's probabilities make 1."""
    # The ids are chosen so that no text is held out.
    learned = documents(spark, [(i, t) for i, t in enumerate(prose(4, 40, 20, vocabulary=12))])
    none = F.lit(False)
    words = [f"w{i}" for i in range(12)]
    probes = documents(spark, [(1000 + i, w) for i, w in enumerate([*words, "new"])] + [(2000, "")])
    rows = score_texts(learned.unionByName(probes), F.col("doc_id") >= 1000, F.col("doc_id") % 3 == 0).where("doc_id >= 1000").collect()
    assert len(rows) == 14 and sum(10**r.score for r in rows) < 1


def test_weights_follow_the_held_out_texts():
    rng = np.random.default_rng(1)
    # Words are drawn from the first estimate three times in four, else from the second.
    sources = rng.dirichlet(np.full(50, 0.1), 2)
    n = rng.multinomial(200_000, np.array([0.75, 0.25]) @ sources)
    seen = n > 0
    assert mixture_weights(sources.T[seen], n[seen]) == pytest.approx([0.75, 0.25], abs=0.02)
    assert mixture_weights(np.zeros((0, 3)), np.zeros(0)) == pytest.approx([1 / 3] * 3)
