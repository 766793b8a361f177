"""Repairs the structure of conversations with the cheapest edits.

A sound conversation is an optional system turn and then user and assistant turns in
alternation, ending with the assistant; it may also be empty.  Rows can be kept, given
another role or deleted, and empty turns can be inserted.  The cheapest edits come from
Viterbi's algorithm: backward costs of the states a conversation can be in, then a
trace along them.

A long conversation is cut into chunks that are worked on in parallel.  Each chunk
starts from a guess of the costs behind it.  Passes then repeat the chunks whose guess
differs from what the next chunk found by more than a constant, which changes no
choice.  Costs forget what is far behind, so there are few passes.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import cache
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from feedstream.llm.tables import saved
from feedstream.llm.tokens import texts_at_a_time

#: Rows of a chunk at most, a power of two.
CHUNK = 1 << 16
WHITE = " \t\n\x0b\f\r"

# What has been said so far: nothing, the system turn, or last the user or the assistant.
NOTHING, SYSTEM, USER, ASSISTANT = range(4)
#: The state after the next turn that may be inserted in a state.
NEXT = (USER, USER, ASSISTANT, USER)
ROLES = {USER: "user", ASSISTANT: "assistant"}
REROLE, DELETE, INSERT, TRUNCATED = 1, 2, 5, 5
#: Costs of ending a conversation in each state.
AT_END = (0, 2 * INSERT, INSERT, 0)

#: Roles that may follow each other.
LEGAL = ("su", "ua", "au")

Costs = tuple[int, int, int, int]


def _kept(symbol: str, state: int) -> int | None:
    """The state after a row that is kept, if it may be."""
    if symbol == "s":
        return SYSTEM if state == NOTHING else None
    after = {"u": USER, "a": ASSISTANT}.get(symbol)
    return after if after == NEXT[state] else None


def _row_costs(symbol: str, after: Costs, state: int) -> dict[str, tuple[int, int]]:
    """The edits of a row: cost to the end and next state.  Symbols are the role's initial,
    as a capital if the text is truncated, or ``d`` for a row that has to go."""
    edits = {"D": (DELETE + after[state], state)}
    if symbol != "d":
        cost = TRUNCATED if symbol.isupper() else 0
        if (kept := _kept(symbol.lower(), state)) is not None:
            edits["K"] = cost + after[kept], kept
        edits["R"] = cost + REROLE + after[NEXT[state]], NEXT[state]
    return edits


@cache
def _before(symbol: str, after: Costs) -> Costs:
    """Costs in front of a row, from those behind it."""
    row = [min(cost for cost, _ in _row_costs(symbol, after, state).values()) for state in range(4)]
    # At most two turns are inserted in one place.
    user, assistant = min(row[USER], INSERT + row[ASSISTANT]), min(row[ASSISTANT], INSERT + row[USER])
    return min(row[NOTHING], INSERT + user), min(row[SYSTEM], INSERT + user), user, assistant


@cache
def _relative(costs: Costs) -> Costs:
    """Costs that lead to the same choices, with 0 for the least."""
    return tuple(c - min(costs) for c in costs)


@cache
def _choice(symbol: str, after: Costs, state: int) -> tuple[str, int]:
    """The edits at a row, inserted turns before it included, and the next state."""
    before, done = _before(symbol, after), ""
    while True:
        edits = _row_costs(symbol, after, state) | {"I": (INSERT + before[NEXT[state]], NEXT[state])}
        edit = min(e for e, (cost, _) in edits.items() if cost == before[state])
        done, state = done + edit, edits[edit][1]
        if edit != "I":
            return done, state


def backward(symbols: str, end: Costs) -> list[Costs]:
    """The costs before each row and behind the last one."""
    costs = [_relative(tuple(end))]
    for symbol in reversed(symbols):
        costs.append(_relative(_before(symbol, costs[-1])))
    return costs[::-1]


def trace(symbols: str, costs: list[Costs], state: int) -> tuple[list[str], int]:
    """The cheapest edits at each row, of equally cheap ones the first by letter."""
    edits = []
    for symbol, after in zip(symbols, costs[1:], strict=True):
        edit, state = _choice(symbol, after, state)
        edits.append(edit)
    return edits, state


def _passes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The costs in front of each chunk, and the state in which it ends from each state."""
    for batch in batches:
        starts, exits = [], []
        for symbols, end in zip(batch["symbols"].to_pylist(), batch["end"].to_pylist(), strict=True):
            costs = backward(symbols, end)
            starts.append(costs[0])
            exits.append([trace(symbols, costs, state)[1] for state in range(4)])
        states = [pa.array(x, pa.list_(pa.int32())) for x in (starts, exits)]
        yield pa.RecordBatch.from_arrays([batch["first"], batch["end"], *states], ["first", "end", "start", "exits"])


def _edits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each chunk's edits, what they cost, and the turns that they leave: the number of the
    row and its new role, if it gets one, or an inserted role without a row."""
    turn = pa.struct([("row", pa.int64()), ("role", pa.string())])
    for batch in batches:
        out = []
        for chunk in batch.to_pylist():
            state, symbols, turns = chunk["entry"], chunk["symbols"], []
            edits, end = trace(symbols, backward(symbols, chunk["end"]), state)
            if chunk["closes"]:
                edits.append("I" * (AT_END[end] // INSERT))
            for i, done in enumerate(edits):
                for edit in done:
                    if edit == "K":
                        state = _kept(symbols[i].lower(), state)
                        turns.append({"row": chunk["rows"][i], "role": None})
                    elif edit != "D":
                        state = NEXT[state]
                        turns.append({"row": chunk["rows"][i] if edit == "R" else None, "role": ROLES[state]})
            audit, initials = "".join(edits), chunk["initials"]
            cost = REROLE * audit.count("R") + DELETE * audit.count("D") + INSERT * audit.count("I")
            cost += TRUNCATED * sum(s.isupper() and e[-1] != "D" for s, e in zip(symbols, edits, strict=False))
            illegal = sum(initials[i : i + 2] not in LEGAL for i in range(len(initials) - 1))
            out.append((chunk["first"], audit, cost, illegal, turns))
        kinds = [pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.list_(turn)]
        columns = [pa.array(c, k) for c, k in zip(zip(*out, strict=True), kinds, strict=True)]
        yield pa.RecordBatch.from_arrays(columns, ["first", "audit", "cost", "illegal", "turns"])


def _in_order(turns: DataFrame, ties: Sequence[str]) -> DataFrame:
    """All rows with ``place``, a number that rises along each conversation, and what is
    wrong with them.  Texts stay behind."""
    trimmed = F.rtrim("text", F.lit(WHITE))
    facts = turns.select(
        "row",
        "conv_id",
        "turn",
        *ties,
        F.sha2(F.concat_ws(":", F.length("role"), "role", "text"), 256).alias("digest"),
        F.when(F.substring("role", 1, 1).isin("s", "u", "a"), F.substring("role", 1, 1)).otherwise("x").alias("initial"),
        (trimmed == "").alias("blank"),
        (~F.substring(trimmed, -1, 1).isin(".", "!", "?")).alias("truncated"),
    )
    order = ["conv_id", "turn", *ties, "digest", "row"]
    # A range of the order to each task, so that a long conversation has several.
    placed = saved(
        facts.repartitionByRange(*order).sortWithinPartitions(*order).drop(*ties).withColumn("place", F.monotonically_increasing_id()),
        "turns-in-order",
    )
    first = placed.groupBy("conv_id", "digest").agg(F.min("place").alias("place")).select("place", F.lit(True).alias("new"))
    return placed.join(first, "place", "left").withColumn("duplicate", F.col("new").isNull() & ~F.col("blank"))


def _in_chunks(rows: DataFrame) -> DataFrame:
    """Stretches of ``CHUNK`` rows at most, each of one conversation."""
    own = F.col("truncated") & ~F.col("blank") & ~F.col("duplicate")
    symbol = F.when(F.col("blank") | F.col("duplicate"), "d").when(own, F.upper("initial")).otherwise(F.col("initial"))
    chunks = rows.groupBy("conv_id", F.floor(F.col("place") / CHUNK).alias("chunk")).agg(
        F.sort_array(F.collect_list(F.struct("place", "row", symbol.alias("symbol"), "initial"))).alias("rows"),
        F.count_if("blank").alias("blank"),
        F.count_if("duplicate").alias("duplicate"),
        F.count_if(own).alias("truncated"),
        F.min("turn").alias("low"),
        F.max("turn").alias("high"),
        F.size(F.collect_set("turn")).cast("long").alias("distinct"),
    )
    along = Window.partitionBy("conv_id").orderBy("chunk")
    return chunks.select(
        "conv_id",
        F.col("rows")[0]["place"].alias("first"),
        F.lead("chunk").over(along).isNull().alias("closes"),
        F.col("rows.row").alias("rows"),
        F.array_join("rows.symbol", "").alias("symbols"),
        F.array_join("rows.initial", "").alias("initials"),
        *["blank", "duplicate", "truncated", "low", "high", "distinct"],
    )


def _converged(chunks: DataFrame) -> DataFrame:
    """The costs behind each chunk (``end``) and its ``exits``, by ``first``."""
    links = chunks.select("conv_id", "first", F.col("symbols").rlike("[^d]").alias("choices"))
    texts, result = chunks.select("first", "symbols"), "first long, end array<int>, start array<int>, exits array<int>"
    at_end, guess = (F.array(*map(F.lit, costs)) for costs in (AT_END, (0, 0, 0, 0)))
    ends = chunks.select("first", "symbols", F.when(F.col("closes"), at_end).otherwise(guess).alias("end"))
    known = saved(ends.mapInArrow(_passes, result), "chunk-costs")
    # Rows that all have to go change nothing, so the costs behind them hold in front of them.
    behind = Window.partitionBy("conv_id").orderBy("first").rowsBetween(1, Window.unboundedFollowing)
    found = F.first(F.when(F.col("choices"), F.col("start")), ignorenulls=True).over(behind)
    while True:
        now = saved(links.join(known, "first").select("first", "end", "start", "exits", F.coalesce(found, at_end).alias("behind")), "costs-behind")
        wrong = now.where("end != behind")
        if wrong.isEmpty():
            return now.select("first", "end", "exits")
        again = wrong.join(texts, "first").select("first", "symbols", F.col("behind").alias("end")).mapInArrow(_passes, result)
        known = saved(now.where("end = behind").drop("behind").unionByName(again), "chunk-costs")


def _entries(chunks: DataFrame, costs: DataFrame) -> DataFrame:
    """``costs`` with the state in which the trace enters each chunk (``entry``)."""

    def step(so_far, chunk):
        state = so_far["state"]
        entered = F.concat(so_far["entered"], F.array(F.struct(chunk["first"].alias("first"), state.alias("entry"))))
        return F.struct(F.element_at(chunk["exits"], state + 1).alias("state"), entered.alias("entered"))

    nothing = F.struct(F.lit(NOTHING).alias("state"), F.expr("cast(array() AS array<struct<first:bigint,entry:int>>)").alias("entered"))
    along = chunks.select("conv_id", "first").join(costs, "first").groupBy("conv_id")
    ordered = along.agg(F.sort_array(F.collect_list(F.struct("first", "exits"))).alias("chunks"))
    entries = ordered.select(F.inline(F.aggregate("chunks", nothing, step, lambda x: x["entered"])))
    return costs.join(entries, "first").select("first", "end", "entry")


def repair_conversations(turns: DataFrame, ties: Sequence[str] = ()) -> tuple[DataFrame, DataFrame]:
    """What is wrong with each conversation, and its turns after the cheapest repair.

    ``turns`` needs ``conv_id``, a whole number ``turn``, ``role`` and ``text``; null roles and texts
    count as one space, and rows with a null ``conv_id`` are one conversation.  Rows follow
    each other by ``turn``, nulls first, then by the columns ``ties``, then in an order that
    depends on their content only.  A row's first fault counts: its text is blank, its
    role and text came before, or its text doesn't end with ``.``, ``!`` or ``?``.

    Keeping a row costs nothing, another role 1, deleting it 2, an inserted turn 5, and a
    truncated row that stays 5.  Blank rows and duplicates have to go.  The first table has a row
    for each conversation: ``conv_id``, ``gaps`` (turn numbers missing between the first
    and the last), ``blank``, ``duplicate``, ``truncated``, ``illegal`` (neighbours whose roles may not
    follow each other), ``cost`` and ``audit``, the initials of the edits (Keep, Rerole,
    Delete, Insert), of equally cheap ones the first by letter.  The second has the turns
    that are left or new: ``conv_id``, ``part`` and ``place``, which order them, ``role`` and ``text``.
    """
    space = F.lit(" ")
    rows = saved(
        turns.select(
            F.monotonically_increasing_id().alias("row"),
            "conv_id",
            "turn",
            *[F.col(c).alias(f"tie_{i}") for i, c in enumerate(ties)],
            F.coalesce("role", space).alias("role"),
            F.coalesce("text", space).alias("text"),
        ),
        "turns",
    )
    chunks = saved(_in_chunks(_in_order(rows, [f"tie_{i}" for i in range(len(ties))])), "chunks")
    entries = _entries(chunks, _converged(chunks))
    edited = saved(
        chunks.join(entries, "first")
        .select("first", "rows", "symbols", "initials", "closes", "end", "entry")
        .mapInArrow(_edits, "first long, audit string, cost long, illegal long, turns array<struct<row:bigint,role:string>>"),
        "edits",
    )

    first, last = F.substring("initials", 1, 1).alias("left"), F.substring("initials", -1, 1).alias("right")
    parts = chunks.join(edited.drop("turns"), "first").groupBy("conv_id").agg(
        F.sort_array(F.collect_list(F.struct("first", "audit", first, last, "low", "high"))).alias("parts"),
        *[F.sum(c).alias(c) for c in ("blank", "duplicate", "truncated", "illegal", "cost", "distinct")],
        (F.max("high") - F.min("low") + 1).alias("span"),
    )

    def between(condition):
        """Neighbouring chunks of which ``condition`` is true."""
        n = F.size("parts") - 1
        return F.size(F.filter(F.zip_with(F.slice("parts", 1, n), F.slice("parts", 2, n), condition), lambda x: x)).cast("long")

    split_turns = between(lambda a, b: F.coalesce(a["high"] == b["low"], F.lit(False)))
    reports = parts.select(
        "conv_id",
        F.coalesce(F.col("span") - F.col("distinct") + split_turns, F.lit(0)).alias("gaps"),
        *["blank", "duplicate", "truncated"],
        (F.col("illegal") + between(lambda a, b: ~F.concat(a["right"], b["left"]).isin(*LEGAL))).alias("illegal"),
        "cost",
        F.array_join("parts.audit", "").alias("audit"),
    )

    left = chunks.select("conv_id", "first").join(edited.select("first", F.posexplode("turns").alias("place", "turn")), "first")
    repaired = left.select("conv_id", F.col("first").alias("part"), "place", "turn.row", F.col("turn.role").alias("new_role")).join(
        rows.select("row", "role", "text"), "row", "left"
    )
    return reports, repaired.select(
        "conv_id", "part", "place", F.coalesce("new_role", "role").alias("role"), F.coalesce("text", F.lit("")).alias("text")
    )


def conversation_digests(turns: DataFrame) -> DataFrame:
    """The SHA-256 of each conversation's turns, written ``role:text`` with line feeds between,
    as ``sha256``.  ``turns`` is the second table of ``repair_conversations``.  A digest needs its
    input in order, so a conversation passes through one task, but is never held there."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind, open_id, digest = None, None, None

        def closed() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array([open_id], kind), pa.array([digest.hexdigest()])], ["conv_id", "sha256"])

        for batch in batches:
            kind = batch.schema.field("conv_id").type
            for part in texts_at_a_time(iter([batch])):
                ids, roles, texts = (part[c].to_pylist() for c in ("conv_id", "role", "text"))
                done = []
                for conversation, role, text in zip(ids, roles, texts, strict=True):
                    if digest is None or conversation != open_id:
                        if digest is not None:
                            done.append(closed())
                        open_id, digest = conversation, sha256()
                    else:
                        digest.update(b"\n")
                    digest.update(f"{role}:{text}".encode())
                if done:
                    yield pa.Table.from_batches(done).combine_chunks().to_batches()[0]
        if digest is not None:
            yield closed()

    ordered = turns.repartition("conv_id").sortWithinPartitions("conv_id", "part", "place").select("conv_id", "role", "text")
    return ordered.mapInArrow(run, StructType([ordered.schema["conv_id"], StructField("sha256", StringType())]))
