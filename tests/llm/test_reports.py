"""Each corpus report equals a brute-force version over a whole table with nulls and repeated texts."""

from __future__ import annotations

import zlib
from hashlib import sha256

import pytest
from tokenizers import Tokenizer

from feedstream.llm import reports
from feedstream.llm.vocabulary import tokenizer_file
from tests.conftest import data_dir
from tests.llm import test_decontamination, test_exact_copies, test_near_copies
from tests.llm.rows import given_documents


def digest(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def remainder(doc_id: int, n: int) -> int:
    return zlib.crc32(str(doc_id).encode()) % n


@pytest.fixture(scope="module")
def folder():
    return data_dir("odd")


@pytest.fixture(scope="module")
def texts(spark):
    return [(r.doc_id, r.text) for r in given_documents(spark, "odd").select("doc_id", "text").collect()]


def rows(df, *columns):
    return sorted((tuple(r) for r in df.select(*columns).collect()), key=repr)


def test_benchmark_contamination(spark, folder, texts):
    items = [tuple(r) for r in spark.read.parquet(f"{folder}/benchmark.parquet").select("item_id", "text").collect()]
    expected = [
        (doc, n, hit, len(found), digest(",".join(found)), hit > 0)
        for doc, n, hit, found in test_decontamination.brute(texts, items)
    ]
    got = rows(
        reports.benchmark_contamination(spark, folder), "doc_id", "n_words", "n_hit", "n_items", "items_sha256", "contaminated"
    )
    assert got == sorted(expected, key=repr) and any(r[-1] for r in got)


def test_byte_pair_tokens(spark, folder, texts):
    library = Tokenizer.from_file(tokenizer_file())
    library.no_truncation()
    library.no_padding()
    expected = []
    for doc, text in texts:
        ids = library.encode(text or "", add_special_tokens=False).ids
        decoded = library.decode(ids, skip_special_tokens=False)
        expected.append((doc, len(ids), digest(" ".join(map(str, ids))), digest(decoded)))
    got = rows(reports.byte_pair_tokens(spark, folder), "doc_id", "n_tokens", "ids_sha256", "decoded_sha256")
    assert got == sorted(expected, key=repr)


def test_exact_copy_groups(spark, folder, texts):
    got = rows(reports.exact_copy_groups(spark, folder), "doc_id", "keep_id", "group_size", "kept", "text_sha256")
    assert got == test_exact_copies.brute(texts)


def test_near_copy_groups(spark, folder, texts):
    expected = [(doc, n, root, doc == root) for doc, n, root in test_near_copies.brute(texts, 4)]
    got = rows(reports.near_copy_groups(spark, folder), "doc_id", "n_shingles", "component_id", "kept")
    assert got == sorted(expected, key=repr) and not all(r[-1] for r in got)


def test_held_out_rows(spark, folder, texts):
    model = rows(reports.language_model_scores(spark, folder), "doc_id", "held_out")
    assert model == sorted(((doc, remainder(doc, 7) == 2) for doc, _ in texts), key=repr)
    scored = reports.quality_scores(spark, folder).collect()
    assert sorted((r.doc_id, r.held_out) for r in scored) == sorted((doc, remainder(doc, 5) == 0) for doc, _ in texts)
    assert all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.3) for r in scored)
