from __future__ import annotations

import random
from collections import Counter
from hashlib import sha256

import pytest

from feedstream.llm import repeated_bytes
from feedstream.llm.reports import repeated_byte_cuts
from feedstream.llm.repeated_bytes import without_repeated_bytes
from tests.conftest import data_dir
from tests.llm.rows import documents, given_documents


def expected(texts: list, length: int) -> list[tuple[list, bytes]]:
    texts = [(t or "").encode() for t in texts]
    seen = Counter(t[i : i + length] for t in texts for i in range(len(t) - length + 1))
    out = []
    for t in texts:
        gone = bytearray(len(t))
        for i in range(len(t) - length + 1):
            if seen[t[i : i + length]] > 1:
                gone[i : i + length] = b"\1" * length
        edges = [i for i in range(len(t) + 1) if (i and gone[i - 1]) != (i < len(t) and gone[i])]
        out.append((list(zip(edges[::2], edges[1::2])), bytes(b for b, g in zip(t, gone) if not g)))
    return out


def check(docs, length):
    rows = without_repeated_bytes(docs, length).collect()
    assert len(rows) == docs.count()
    want = expected([r.doc.text for r in rows], length)
    assert [([(s.start, s.stop) for s in r.removed], bytes(r.kept)) for r in rows] == want
    return rows


def made_up(seed: int) -> list:
    """Texts with shared passages of lengths around the limit, edits, and runs that repeat themselves."""
    rng = random.Random(seed)

    def words(n):
        return " ".join(rng.choice(["la", "mirë", "so", "token", "x", "día", "zehn"]) + str(rng.randrange(90)) for _ in range(n))

    passages = [words(60) for _ in range(6)]
    texts = [None, "", "short", "a" * 199, "b" * 200, "c" * 201, "d" * 1000, "ab" * 300, "\0" * 250, "\0" * 249 + "\1", words(3000)]
    for _ in range(60):
        p = rng.choice(passages)
        a = rng.randrange(len(p))
        texts.append(words(rng.randrange(40)) + p[a : a + rng.choice([150, 195, 199, 200, 201, 230, 400])] + words(rng.randrange(40)))
    copy = words(300)
    for _ in range(12):
        at = rng.randrange(len(copy))
        texts.append(copy[:at] + rng.choice(["", "!", "Edited"]) + copy[at + 2 :])
    return texts + [texts[-1], texts[20]]


@pytest.mark.parametrize("group", [2048, 3])
def test_same_bytes_as_brute_force(spark, monkeypatch, group):
    monkeypatch.setattr(repeated_bytes, "GROUP", group)
    monkeypatch.setattr(repeated_bytes, "SORTED", 500)
    check(documents(spark, made_up(group), extra=True), 200)


def test_equal_parts_of_a_large_group_are_split_once(spark, monkeypatch):
    sizes, saved = [], repeated_bytes.saved

    def counted(df, name):
        table = saved(df, name)
        if name == "split-entries":
            sizes.append(table.count())
        return table

    monkeypatch.setattr(repeated_bytes, "GROUP", 20)
    monkeypatch.setattr(repeated_bytes, "saved", counted)
    rng = random.Random(8)
    # Made up: one long passage behind 60 different beginnings.
    passage = "".join(rng.choice("abcdefgh ") for _ in range(900))
    texts = ["".join(rng.choice("ijklmnop ") for _ in range(250)) + passage for _ in range(60)]
    check(documents(spark, texts), 200)
    # Each split makes at most two parts of an entry, and only one of them differs between texts.
    assert sizes and max(sizes) <= 2 * 60 + 20


def test_long_texts_are_parsed_in_parts(spark):
    rng = random.Random(5)
    long = "".join(rng.choice("abcdefgh ") for _ in range(300_000))
    rows = without_repeated_bytes(documents(spark, [long, "x" + long[130_000:132_000], long[299_000:]])).collect()
    found = {len(r.doc.text): [(s.start, s.stop) for s in r.removed] for r in rows}
    assert found == {300_000: [(130_000, 132_000), (299_000, 300_000)], 2001: [(1, 2001)], 1000: [(0, 1000)]}


def test_odd_tables(spark):
    assert without_repeated_bytes(documents(spark, [])).count() == 0
    check(documents(spark, [(None, "n" * 300), (1, None), (1, "m" * 150)]), 136)
    with pytest.raises(ValueError):
        without_repeated_bytes(documents(spark, ["a"]), 100)


def test_report(spark):
    rows = {r.doc_id: r for r in repeated_byte_cuts(spark, data_dir("odd")).collect()}
    docs = given_documents(spark, "odd").collect()
    for doc, (spans, kept) in zip(docs, expected([d.text for d in docs], 200), strict=True):
        size = len((doc.text or "").encode())
        assert rows[doc.doc_id][1:] == (size, size - len(kept), len(spans), sha256(kept).hexdigest())
