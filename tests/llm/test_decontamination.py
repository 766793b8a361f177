from __future__ import annotations

import re

from pyspark.sql import functions as F

from feedstream.llm.decontamination import benchmark_overlap, without_benchmark_text
from tests.conftest import data_dir
from tests.llm.rows import documents, given_documents, prose

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
LOWER = {i: i + 32 for i in range(65, 91)}


def words(text):
    return WORD.findall((text or "").translate(LOWER))


def brute(docs, items, window=10):
    wanted = {}
    for item, text in items:
        w = words(text)
        n = min(len(w), window)
        for i in range(len(w) - n + 1) if n else ():
            wanted.setdefault(tuple(w[i : i + n]), set()).add(item)
    sizes = {len(k) for k in wanted}
    out = []
    for doc, text in docs:
        w, hit, found = words(text), set(), set()
        for n in sizes:
            for i in range(len(w) - n + 1):
                if ids := wanted.get(tuple(w[i : i + n])):
                    hit.update(range(i, i + n))
                    found |= ids
        out.append((doc, len(w), len(hit), sorted(str(x) for x in found if x is not None)))
    return sorted(out, key=repr)


def result(df):
    return sorted(((r.doc_id, r.n_words, r.n_hit, list(r["items"])) for r in df.collect()), key=repr)


def compare(spark, texts, items, **options):
    docs = documents(spark, texts, extra=True)
    bench = spark.createDataFrame(items, "item_id long, text string").withColumn("hash", F.lit("x"))
    pairs = [(r.doc_id, r.text) for r in docs.collect()]
    got = result(benchmark_overlap(docs, bench, **options))
    assert got == brute(pairs, items, **options)
    return got


def test_equals_brute_force_on_repetitive_text(spark):
    items = list(enumerate(prose(2, 20, 14, vocabulary=5)))
    got = compare(spark, prose(1, 60, 60, vocabulary=5), items, window=6)
    assert any(n_hit for _, _, n_hit, _ in got)


def test_odd_rows(spark):
    passage = "One two THREE four-five six, seven eight nine ten eleven twelve"
    texts = [
        None,
        "",
        "...",
        passage,
        passage.upper() + " " + passage,
        "Été " + passage + " Kelvin",
        "short ITEM",
        "only short",
        " ".join(["same"] * 40),
        "x " * 30_000 + passage,
        (3, passage),
        (3, "repeated id, other text"),
        (None, passage),
        (None, passage),
    ]
    items = [(1, passage), (1, passage), (2, "short item"), (3, None), (4, ""), (None, "only short"), (5, " ".join(["same"] * 12)), (10, passage + " thirteen")]
    compare(spark, texts, items)


def test_capitals_outside_ascii(spark):
    passages = ["one two three four five École seven eight nine ten", "ÜBER Ñandú", "a b c d ΟΔΟΣ f g h i j"]
    texts = [f"before {p} after" for p in passages] + [passages[2].replace("ΟΔΟΣ ", "ΟΔΟΣ.")]
    assert all(n_hit for _, _, n_hit, _ in compare(spark, texts, list(enumerate(passages))))


def test_empty_tables(spark):
    assert compare(spark, [], [(1, "a b")]) == []
    assert compare(spark, ["a b"], []) == [(0, 2, 0, [])]


def test_given_documents(spark):
    docs, bench = given_documents(spark), spark.read.parquet(data_dir("sf0.001/benchmark.parquet"))
    expected = brute([(r.doc_id, r.text) for r in docs.collect()], [(r.item_id, r.text) for r in bench.collect()])
    assert result(benchmark_overlap(docs, bench)) == expected
    kept = without_benchmark_text(docs, bench)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == {doc for doc, _, n_hit, _ in expected if not n_hit}


def test_runs_no_python(spark):
    bench = spark.createDataFrame([(1, "a b")], "item_id long, text string")
    plan = benchmark_overlap(documents(spark, ["a b"]), bench)._jdf.queryExecution().toString()
    assert "Python" not in plan and "Arrow" not in plan
