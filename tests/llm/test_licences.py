from __future__ import annotations

import random
import re

from feedstream.llm.licence_texts import LICENCE_TEXTS, read_licence_texts
from feedstream.llm.licences import NOTICES, licence_notices
from tests.llm.rows import documents, given_documents

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall((text or "").lower())


def whole_notices(text):
    """Licences with a notice that the text has word for word."""
    ws = f" {' '.join(words(text))} "
    return {k for k, notices in NOTICES.items() for n in notices if f" {' '.join(words(n))} " in ws}


def test_every_notice_is_found_where_it_is(spark):
    filler = [f"filler{i}" for i in range(400)]
    texts, expected = [], []
    for i, (licence, notices) in enumerate(NOTICES.items()):
        for notice in notices:
            at = 37 * i % 300
            texts.append(" ".join([*filler[:at], notice.upper(), *filler[at:]]))
            expected.append((licence, at, at + len(words(notice))))
    rows = licence_notices(documents(spark, texts, extra=True)).orderBy("doc_id").collect()
    for r, e in zip(rows, expected, strict=True):
        assert e in [(x.licence, x.start, x.end) for x in r.notices]
        assert {x.licence for x in r.notices} == {e[0]}


def test_changed_notices(spark):
    notice = words(NOTICES["BSD"][0])
    slightly, much = notice[:-2] + ["x", "y"], [w if i % 3 else "x" for i, w in enumerate(notice)]
    rows = licence_notices(documents(spark, [" ".join(slightly), " ".join(much)])).orderBy("doc_id").collect()
    assert [x.licence for x in rows[0].notices] == ["BSD"] and rows[1].notices == []


def runs(text):
    ws = words(text)
    return {tuple(ws[i : i + 5]) for i in range(len(ws) - 4)}


def held_licences(text):
    """Licences of which the text has enough runs, and one that each similar licence lacks."""
    found, known = runs(text), {k: runs(t) for k, t in LICENCE_TEXTS.items()}
    return {
        k for k, own in known.items()
        if len(own & found) >= 0.8 * len(own)
        and all((own - o) & found for other, o in known.items() if other != k and len(own & o) >= 0.8 * len(own) and own - o)
    }


def test_whole_licences_equal_brute_force(spark, tmp_path):
    for licence, text in LICENCE_TEXTS.items():
        (tmp_path / f"{licence}.txt").write_text(text)
    (tmp_path / "short.txt").write_text("too short")
    rng, texts = random.Random(5), []
    for text in LICENCE_TEXTS.values():
        for changed in (0, 1, 3, 6, 9, 12, 20):
            ws = text.split()
            for i in rng.sample(range(len(ws)), changed):
                ws[i] = f"changed{i}"
            texts.append(" ".join(ws))
    rows = licence_notices(documents(spark, texts), read_licence_texts(spark, str(tmp_path))).orderBy("doc_id").collect()
    expected = [held_licences(t) for t in texts]
    assert [{x.licence for x in r.notices} for r in rows] == expected
    assert set() in expected and all({k} in expected for k in LICENCE_TEXTS)


def test_whole_licences_come_with_the_library(spark):
    filler = "filler " * 3_000
    rows = licence_notices(documents(spark, [filler + t + filler for t in LICENCE_TEXTS.values()])).orderBy("doc_id").collect()
    for (licence, text), r in zip(LICENCE_TEXTS.items(), rows, strict=True):
        assert (licence, 3_000, 3_000 + len(words(text))) in [(x.licence, x.start, x.end) for x in r.notices]
        assert {x.licence for x in r.notices} <= {licence, "BSD"}


def test_odd_rows(spark):
    mit = "Released under the MIT License"
    texts = [None, "", "MIT", mit, f"{mit}. {mit}", "a b " * 40_000 + mit, (3, mit), (None, mit)]
    rows = licence_notices(documents(spark, texts)).collect()
    got = sorted((r.n_words, [(x.start, x.end) for x in r.notices]) for r in rows)
    one = (5, [(0, 5)])
    assert got == [(0, []), (0, []), (1, []), one, one, one, (10, [(0, 5), (5, 10)]), (80_005, [(80_000, 80_005)])]
    assert licence_notices(documents(spark, [])).collect() == []


def test_given_documents(spark):
    docs = given_documents(spark, "sf0.01")
    texts = {r.doc_id: r.text for r in docs.collect()}
    rows = licence_notices(docs).collect()
    assert len(rows) == len(texts) and any(r.notices for r in rows)
    for r in rows:
        assert whole_notices(texts[r.doc_id]) <= {x.licence for x in r.notices}
        assert r.n_words == len(words(texts[r.doc_id]))
    assert "Python" not in licence_notices(docs)._jdf.queryExecution().toString()
