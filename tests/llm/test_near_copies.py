from __future__ import annotations

import random

import numpy as np
import pyarrow as pa

from feedstream.llm.near_copies import near_copies, without_near_copies
from feedstream.llm.tables import numbered
from feedstream.llm.tokens import hash_tokens
from feedstream.operators.components import components
from tests.llm.rows import documents, given_documents, prose

SPACE = " \t\n\x0b\x0c\r"


def shingles(text, size):
    lower = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    words = "".join(" " if c in SPACE else c for c in lower).split(" ")
    words = [w for w in words if w]
    runs = {tuple(words[i : i + size]) for i in range(len(words) - size + 1)}
    return runs or ({tuple(words)} if words else set())


def brute(rows, size):
    """Every pair is compared; ids of the components by union and find."""
    sets = [shingles(t, size) for _, t in rows]
    parent = list(range(len(rows)))

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for i, a in enumerate(sets):
        for j in range(i):
            if a and sets[j] and 100 * len(a & sets[j]) >= 80 * len(a | sets[j]):
                parent[root(i)] = root(j)
    best = {}
    for i, (doc, _) in enumerate(rows):
        if doc is not None:
            best[root(i)] = min(best.get(root(i), doc), doc)
    return sorted(((doc, len(sets[i]), best.get(root(i))) for i, (doc, _) in enumerate(rows)), key=repr)


def check(spark, docs, size=4):
    rows = [(r.doc_id, r.text) for r in docs.select("doc_id", "text").collect()]
    found = near_copies(numbered(docs), shingle=size).collect()
    expected = brute(rows, size)
    assert sorted(((r.doc_id, r.n_shingles, r.component_id) for r in found), key=repr) == expected
    groups = {r.component_id for r in found if r.n_shingles and r.component_id is not None}
    assert sum(r.stays for r in found if r.n_shingles and r.component_id is not None) == len(groups)
    return found


def edited(rng, text, n):
    words = text.split()
    for _ in range(n):
        words[rng.randrange(len(words))] = f"new{rng.randrange(10**6)}"
    return " ".join(words)


def test_families_of_edited_copies(spark):
    """Copies of one text are often less alike than 0.8 among themselves."""
    rng = random.Random(3)
    bases = [" ".join(f"b{i}w{rng.randrange(500)}" for _ in range(150)) for i in range(6)]
    texts = [edited(rng, b, rng.randrange(1, 8)) for b in bases for _ in range(25)] + bases
    rng.shuffle(texts)
    check(spark, documents(spark, texts, extra=True))


def test_links_between_copies_unlike_the_original(spark):
    """Copies too heavily edited to be linked with their original, some of them in pairs
    that are linked with each other."""
    rng = random.Random(5)
    base = " ".join(f"w{rng.randrange(900)}" for _ in range(150))
    far = [edited(rng, base, 8) for _ in range(40)]
    near = [edited(rng, text, 2) for text in far[:10]]
    check(spark, documents(spark, [base, *[edited(rng, base, 2) for _ in range(20)], *far, *near]))


def test_chains(spark):
    rng = random.Random(4)
    texts = [" ".join(f"w{rng.randrange(900)}" for _ in range(120))]
    for _ in range(30):
        texts.append(edited(rng, texts[-1], 3))
    found = check(spark, documents(spark, texts))
    assert len({r.component_id for r in found}) == 1


def test_odd_rows(spark):
    long = " ".join(f"w{i % 9_000}" for i in range(60_000))
    texts = [None, None, "", " \n", "One", "one", "one two", "a b c d", "A B\tC\nD", "a b c e", long, long + " end", (5, "one"), (None, "x y z"), (None, "x y z"), "é É", "é é"]
    docs = documents(spark, texts, extra=True)
    check(spark, docs)
    kept = without_near_copies(docs, shingle=4)
    assert kept.columns == docs.columns and kept.count() == 12


def test_empty_table(spark):
    assert check(spark, documents(spark, [])) == []


def test_given_documents(spark):
    check(spark, given_documents(spark))


def test_token_hashes_do_not_depend_on_batches():
    texts = [*prose(1, 30, 50), None, "", "x" * 600_000, "Tail ünd X" * 40_000]
    hashes, offsets = hash_tokens(pa.array(texts))
    for i, text in enumerate(texts):
        alone, (_, n) = hash_tokens(pa.array([None, text]).slice(1))
        assert n == len((text or "").split()) == offsets[i + 1] - offsets[i]
        assert np.array_equal(alone, hashes[offsets[i] : offsets[i + 1]])


def test_components(spark):
    rng = random.Random(1)
    edges = [(i, i + 1) for i in range(40)] + [(100, 100 + i) for i in range(50)] + [(rng.randrange(200, 300), rng.randrange(200, 300)) for _ in range(60)]
    got = {r.node: r.root for r in components(spark.createDataFrame(edges, "a long, b long")).collect()}
    label = {n: n for e in edges for n in e}
    for _ in label:
        for a, b in edges:
            label[a] = label[b] = min(label[a], label[b])
    assert got == {n: r for n, r in label.items() if n != r}
