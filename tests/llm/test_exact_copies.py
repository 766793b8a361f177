from __future__ import annotations

import hashlib
from collections import defaultdict

from feedstream.llm import bit_filter
from feedstream.llm.exact_copies import exact_copies
from tests.llm.rows import documents, given_documents

DELETED = {ord(c): None for c in " \t\n\x0b\x0c\r"}


def brute(rows):
    groups = defaultdict(list)
    for doc, text in rows:
        groups[(text or "").translate(DELETED)].append((-len(text or ""), doc is None, doc or 0, doc))
    out = []
    for bare, members in groups.items():
        members.sort(key=lambda m: m[:3])
        digest = hashlib.sha256(bare.encode()).hexdigest()
        out += [(m[3], members[0][3], len(members), i == 0, digest) for i, m in enumerate(members)]
    return sorted(out, key=repr)


def result(df):
    return sorted(((r.doc_id, r.keep_id, r.group_size, r.kept, bytes(r.digest).hex()) for r in df.collect()), key=repr)


def test_odd_rows(spark):
    texts = [None, "", " \n", "a b", "ab", "a b", "a\tb ", "AB", "b" * 100_000, "b" * 99_999 + " b", (3, "a b"), (3, "a b"), (None, "c"), (None, "c"), (7, "c")]
    docs = documents(spark, texts, extra=True)
    assert result(exact_copies(docs)) == brute([(r.doc_id, r.text) for r in docs.collect()])


def test_empty_table(spark):
    assert exact_copies(documents(spark, [])).collect() == []


def test_given_documents(spark):
    docs = given_documents(spark, "sf0.01")
    assert result(exact_copies(docs)) == brute([(r.doc_id, r.text) for r in docs.collect()])


def test_a_full_filter_only_costs_time(spark, monkeypatch):
    monkeypatch.setattr(bit_filter, "MAX_BITS", 64)
    monkeypatch.setattr(bit_filter, "BUCKET_BITS", 64)
    texts = [f"t{i % 700}" for i in range(1000)]
    assert result(exact_copies(documents(spark, texts))) == brute(list(enumerate(texts)))
