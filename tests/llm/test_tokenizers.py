from __future__ import annotations

import random
import tracemalloc

import pytest
from tokenizers import Tokenizer

from feedstream.llm.byte_pairs import Merges, decode, encode, encode_texts
from feedstream.llm.piece_counts import END, PieceCounter, piece_counts
from feedstream.llm.vocabulary import Vocabulary, tokenizer_file
from tests.llm.rows import documents, given_documents

ODD = [
    None,
    "",
    " \n\t ",
    "It's WE'LL don't 'S 'Re 12345 a1b2 x_y --- ...!!!",
    "<|endoftext|> a<|startoftext|><|endoftext|>b <|end of text|>",
    "É é é ΟΔΟΣ ς İstanbul ß ﬁ K ẞ Ǆ",
    "\x1c\x1d\x1e\x1f\x85 　 a b ​\u0000﻿",
    "日本語のテキスト 한국어 العربية हिन्दी 👩‍👩‍👧‍👦 \U0010ffff",
    "a" * 3_000 + "!" * 1_001 + "ab" * 2_000,
    "ha" * 40 + " " + "lala" * 30 + " nnnnn nnnnnn",
    "word " * 60_000,
]


@pytest.fixture(scope="module")
def source():
    with open(tokenizer_file(), encoding="utf-8") as f:
        return f.read()


def check(spark, docs, source):
    library = Tokenizer.from_str(source)
    rows = decode(encode(docs, source), source).collect()
    assert len(rows) == docs.count()
    for r in rows:
        ids = library.encode(r.doc.text or "", add_special_tokens=False).ids
        assert r.ids == ids, (r.doc.text or "")[:80]
        assert r.decoded == library.decode(ids, skip_special_tokens=False)


def test_equals_the_library(spark, source):
    check(spark, documents(spark, ODD, extra=True), source)
    check(spark, given_documents(spark), source)
    check(spark, documents(spark, []), source)


def test_random_words(source):
    rng = random.Random(2)
    letters = "aabcdeeehilnorst'é1."
    texts = ["".join(rng.choice(letters) for _ in range(rng.randrange(1, 30))) for _ in range(20_000)]
    library, known = Tokenizer.from_str(source), {}
    merges = Merges(Vocabulary(source))
    for half in (texts[:9_000], texts[8_000:]):
        got = encode_texts(merges, half, known)
        assert [e.ids for e in library.encode_batch(half, add_special_tokens=False)] == [
            [int.from_bytes(g[i : i + 4], "little") for i in range(0, len(g), 4)] for g in got
        ]


def greedy(word, pieces):
    n = 0
    while word:
        size = next((i for i in range(len(word), 0, -1) if word[:i] in pieces), 0)
        if not size:
            return 1
        word, n = word[size:], n + 1
    return n


def test_piece_counts_equal_greedy_cutting(spark, source):
    rng = random.Random(6)
    for _ in range(300):
        pieces = {"".join(rng.choice("abc") for _ in range(rng.randrange(1, 6))) for _ in range(rng.randrange(12))}
        pieces |= {p + END for p in pieces if rng.random() < 0.6}
        counter = PieceCounter(pieces)
        for _ in range(60):
            word = "".join(rng.choice("abc") for _ in range(rng.randrange(1, 12))) + END
            assert counter.count(word) == greedy(word, pieces)

    vocabulary = Vocabulary(source)
    pieces = {p.replace(vocabulary.end, END) for p in vocabulary.ids}
    for docs in (documents(spark, [*ODD, *ODD[:6], (3, "again"), (3, "again")], extra=True), given_documents(spark).limit(20), documents(spark, [])):
        for r in piece_counts(docs, source).collect():
            words = [w for s in vocabulary.stretches(r.doc.text or "") for w in vocabulary.words(s)]
            assert r.n_words == len(words)
            assert r.n_pieces == sum(1 if isinstance(w, int) else greedy(w + END, pieces) for w in words)


def test_many_new_words_take_little_memory(source):
    rng = random.Random(3)
    words = list({"".join(rng.choice("aabcdeeehilnorst") for _ in range(12)) for _ in range(60_000)})
    merges = Merges(Vocabulary(source))
    tracemalloc.start()
    merges.encode(words)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 48 * sum(map(len, words))
