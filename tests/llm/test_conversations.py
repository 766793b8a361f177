"""All turns here are made up for the tests."""

from __future__ import annotations

import random
import re
from hashlib import sha256
from itertools import groupby

import pytest

from feedstream.llm import conversations as C

WHITE = " \t\n\x0b\f\r"


def cheapest(rows):
    """Cost, audit and turns by a search over whole edit sequences, front to back."""
    after = {"": {"s": "s", "u": "u"}, "s": {"u": "u"}, "u": {"a": "a"}, "a": {"u": "u"}}
    best = {"": (0, "", [])}

    def better(table, state, option):
        if state not in table or option[:2] < table[state][:2]:
            table[state] = option

    def inserted(table):
        for _ in range(2):
            for state, (cost, audit, turns) in list(table.items()):
                for role in ("user", "assistant"):
                    if role[0] in after[state]:
                        better(table, role[0], (cost + 5, audit + "I", [*turns, (role, "")]))
        return table

    for fault, role, text in rows:
        new = {}
        for state, (cost, audit, turns) in inserted(best).items():
            better(new, state, (cost + 2, audit + "D", turns))
            if fault in ("blank", "duplicate"):
                continue
            extra = 5 if fault else 0
            if role[:1] in after[state]:
                better(new, role[0], (cost + extra, audit + "K", [*turns, (role, text)]))
            for other in ("user", "assistant"):
                if other[0] in after[state]:
                    better(new, other[0], (cost + extra + 1, audit + "R", [*turns, (other, text)]))
        best = new
    return min((v for k, v in inserted(best).items() if k in ("", "a")), key=lambda v: v[:2])


def expected(rows):
    rows = [(c, t, " " if r is None else r, " " if x is None else x) for c, t, r, x in rows]
    rows.sort(key=lambda r: (r[0] is not None, r[0], r[1] is not None, r[1] or 0))
    out = {}
    for conversation, group in groupby(rows, key=lambda r: r[0]):
        group, seen, faults = list(group), set(), []
        for _, _, role, text in group:
            end = text.rstrip(WHITE)
            faults.append("blank" if not end else "duplicate" if (role, text) in seen else "" if end[-1] in ".!?" else "truncated")
            seen.add((role, text))
        cost, audit, turns = cheapest([(f, r[2], r[3]) for f, r in zip(faults, group, strict=True)])
        numbers = {r[1] for r in group} - {None}
        initials = "".join(r[2][:1] or " " for r in group)
        out[conversation] = (
            max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0,
            *[faults.count(f) for f in ("blank", "duplicate", "truncated")],
            sum(initials[i : i + 2] not in ("su", "ua", "au") for i in range(len(initials) - 1)),
            cost,
            audit,
            sha256("\n".join(f"{r}:{x}" for r, x in turns).encode()).hexdigest() if turns else None,
        )
    return out


def run(spark, rows, **options):
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").selectExpr("*", "'x' AS row", "'x' AS place")
    reports, left = C.repair_conversations(turns, **options)
    digests = {r.conv_id: r.sha256 for r in C.conversation_digests(left).collect()}
    return {r.conv_id: (*r[1:], digests.get(r.conv_id)) for r in reports.collect()}


def conversation(rng, number, size):
    roles = ["system", "user", "assistant", "user", "assistant", "tool", None, ""]
    texts = ["", " \t", None, "Yes.", "No!", "cut of", "Really?\n", "é.", "so"]
    turns = list(range(size)) if rng.random() < 0.7 else sorted(rng.sample(range(3 * size), size))
    return [(number, t, rng.choice(roles), rng.choice(texts) if rng.random() < 0.4 else f"Turn {rng.randrange(size + 5)}{rng.choice(['.', '.', '!', ''])}") for t in turns]


@pytest.mark.parametrize("chunk", [C.CHUNK, 4])
def test_same_as_full_search(spark, monkeypatch, chunk):
    monkeypatch.setattr(C, "CHUNK", chunk)
    rng = random.Random(chunk)
    rows = [r for i in range(150) for r in conversation(rng, i, rng.randrange(1, 30))]
    # Long stretches of rows that have to go, and of sound ones.
    rows += [(900, i, "user", "Again.") for i in range(60)] + [(901, i, ["user", "assistant"][i % 2], f"{i}.") for i in range(1, 60)]
    rows += [(902, i, ["assistant", "user"][i % 2], f"{i}." if i in (0, 44) else " ") for i in range(70)]
    assert run(spark, rows) == expected(rows)


def test_odd_rows(spark):
    assert run(spark, []) == {}
    rows = [(None, None, "user", "Hi."), (None, 3, None, None), (1, None, "assistant", "Yes."), (1, None, "assistant", "Yes."), (2, 2**40, "user", "x" * 100_000)]
    assert run(spark, rows) == expected(rows)
    assert run(spark, [(1, 0, "assistant", "B."), (1, 0, "user", "A.")], ties=["text"])[1][6] == "KK"


def test_costs_forget_what_is_far_behind():
    symbols = "uauauaUaxu"
    ends = [C.AT_END, (0, 0, 0, 0), (7, 0, 3, 1)]
    assert len({C.backward(symbols, end)[0] for end in ends}) == 1
    assert re.fullmatch("[KRDI]+", "".join(C.trace(symbols, C.backward(symbols, C.AT_END), C.NOTHING)[0]))
