"""Removes byte strings that occur more than once in a corpus.

The method is prefix-free parsing.  A rolling hash triggers phrases: of the hashes in
the first ``REACH`` places of a string, the smallest marks the string's trigger, so
equal strings have theirs at the same place.  Strings that follow each other and share
a trigger form one entry, cut out with all their bytes.  What follows the trigger names
the entry's group, and equal strings are always in entries of one group.

A group with one occurrence repeats nothing, and an entry that occurs twice repeats
whole; copies of a text settle here, without a look at their bytes.  What is left, the
surroundings of edits and of the ends of passages, goes into a dictionary of distinct
entries.  Its suffixes are sorted, group by group, and a string is repeated if its
neighbour in that order begins with the same bytes.  A group too large for one task is
split by longer names first; parts that are equal repeat whole, and only one of them is
split further.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StructField, StructType

from feedstream.llm.bit_filter import parted
from feedstream.llm.tables import numbered, saved
from feedstream.llm.tokens import mix, texts_at_a_time

#: Places in which a string's trigger is sought, a power of two.
REACH = 128
#: Bytes hashed to find triggers.
GRAM = 8
LONGEST = 1024
#: Bytes parsed at a time; longer texts are parsed in parts of this size.
PART = 1 << 17
#: Entries of a group that one task sorts.
GROUP = 2048
#: Suffixes sorted at a time, whole groups at least.
SORTED = 1 << 16

_BASES = (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F)
_VALUES = mix(np.arange(1, 257, dtype=np.uint64))


def _powers(base: int) -> np.ndarray:
    table = np.full(PART + LONGEST + 1, base & (1 << 64) - 1, np.uint64)
    table[0] = 1
    return np.multiply.accumulate(table)


_POWERS = [(_powers(b), _powers(pow(b, -1, 1 << 64))) for b in _BASES]


class Names:
    """Names of stretches of ``data``: equal stretches have equal names."""

    def __init__(self, data: np.ndarray, which: int):
        power, self.inverse = _POWERS[which]
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(_VALUES[data] * power[: len(data)], out=self.sums[1:])

    def of(self, start: np.ndarray, stop: np.ndarray) -> np.ndarray:
        return mix((self.sums[stop] - self.sums[start]) * self.inverse[start])


def _triggers(data: np.ndarray, places: int) -> np.ndarray:
    """For each of the first ``places`` strings of ``data``, where its trigger is."""
    n = places + REACH - 1
    grams = np.ndarray(n, np.uint64, data, strides=(1,)) * np.uint64(_BASES[0])
    bits = np.uint64(20)  # more than PART needs
    # The last of equal hashes wins.
    value = (grams >> bits << bits) | (np.uint64(n) - np.arange(n, dtype=np.uint64))
    span = 1
    while span < REACH:
        value = np.minimum(value[:-span], value[span:])
        span *= 2
    return n - (value & np.uint64((1 << 20) - 1)).astype(np.int64)


def entries(texts: list[bytes], length: int) -> Iterator[tuple[np.ndarray, ...]]:
    """The entries of texts: number of the text, first start in it, number of starts,
    distance from the first start to the trigger, group and name."""

    def parse(batch: list[tuple[int, int, bytes]]):
        data = np.frombuffer(b"".join(part for _, _, part in batch), np.uint8)
        sizes = np.array([len(part) for _, _, part in batch])
        ends = np.cumsum(sizes)
        places = len(data) - length + 1
        trigger = _triggers(data, places)
        # A string may not run on into the next text.
        inside = np.zeros(len(data) + 1, np.int8)
        inside[ends - sizes] += 1
        inside[ends - length + 1] -= 1
        start = np.flatnonzero(np.cumsum(inside[:places]))
        trigger = trigger[start]
        new = np.flatnonzero(np.append(True, (np.diff(trigger) != 0) | (np.diff(start) != 1)))
        n = np.diff(np.append(new, len(start)))
        start, trigger = start[new], trigger[new]
        text = np.searchsorted(ends, start, "right")
        group = Names(data, 0).of(trigger, trigger + length - REACH + 1)
        name = mix(Names(data, 1).of(start, start + n - 1 + length) + (trigger - start).astype(np.uint64))
        numbers, offsets = (np.array([b[i] for b in batch]) for i in (0, 1))
        return numbers[text], start - (ends - sizes)[text] + offsets[text], n, trigger - start, group, name

    waiting, size = [], 0
    for number, text in enumerate(texts):
        for at in range(0, len(text) - length + 1, PART):
            part = text[at : at + PART + length - 1]
            if size + len(part) > PART and waiting:
                yield parse(waiting)
                waiting, size = [], 0
            waiting.append((number, at, part))
            size += len(part)
    if waiting:
        yield parse(waiting)


def _bytes(column: pa.Array) -> list[bytes]:
    return pc.fill_null(column.cast(pa.binary()), b"").to_pylist()


def _int64(values: np.ndarray) -> pa.Array:
    return pa.array(values.view(np.int64) if values.dtype == np.uint64 else values.astype(np.int64))


def _occurrences(length: int):
    """The groups and names of all entries, counted."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in texts_at_a_time(batches):
            for *_, group, name in entries(_bytes(batch.column(0)), length):
                yield pa.RecordBatch.from_arrays([_int64(group), _int64(name)], ["group", "name"])

    return run


def _placed(length: int):
    """All entries with their places."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in texts_at_a_time(batches):
            row = batch.column(0).to_numpy()
            for text, start, n, ahead, group, name in entries(_bytes(batch.column(1)), length):
                yield pa.RecordBatch.from_arrays(
                    [_int64(x) for x in (row[text], start, n, ahead, group, name)],
                    ["row", "start", "n", "ahead", "group", "name"],
                )

    return run


def _cut_out(length: int):
    """The bytes of dictionary entries, from the texts where they first occur."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in texts_at_a_time(batches):
            lists, texts = batch.column(1), _bytes(batch.column(0))
            found = lists.flatten()
            text = np.repeat(np.arange(len(texts)), pc.list_value_length(lists).to_numpy())
            start, n = (found.field(f).to_numpy() for f in ("start", "n"))
            cut = [texts[t][s : s + k + length - 1] for t, s, k in zip(text.tolist(), start.tolist(), n.tolist(), strict=True)]
            rest = [found.field(f) for f in ("group", "name", "ahead", "copies")]
            yield pa.RecordBatch.from_arrays(
                [*rest, pa.array(np.zeros(len(cut), np.int64)), pa.array(n), pa.array(cut, pa.binary())],
                ["group", "name", "ahead", "copies", "skipped", "n", "bytes"],
            )

    return run


def _split(length: int, reach: int):
    """Each entry as one or two whose triggers are sought in ``reach`` places, half as
    many as before, with longer names of their groups."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for e in batch.to_pylist():
                # Starts lie between these distances before the trigger.
                far, near = e["ahead"], e["ahead"] - e["n"] + 1
                for block in range(near // reach, far // reach + 1):
                    low, high = block * reach, block * reach + reach - 1
                    first, last = min(far, high), max(near, low)
                    skip = far - first
                    core = e["bytes"][far - low : far + length - high]
                    name = Names(np.frombuffer(core, np.uint8), 0).of(np.array([0]), np.array([len(core)]))
                    group = mix(name + np.uint64(block)).view(np.int64)[0]
                    cut = e["bytes"][skip : skip + first - last + length]
                    out.append(e | {"group": int(group), "ahead": first, "skipped": e["skipped"] + skip, "n": first - last + 1, "bytes": cut})
            yield pa.RecordBatch.from_pylist(out, batch.schema)

    return run


def repeated_starts(texts: list[bytes], copies: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """For each text, the first and last start of a string of ``length`` bytes that
    others hold too, or that it holds twice, or -1 and -1.  Suffixes are sorted by
    their first ``length`` bytes."""
    data = np.frombuffer(b"".join(texts), np.uint8)
    sizes = np.array([len(t) for t in texts])
    n = sizes - length + 1
    text = np.repeat(np.arange(len(texts)), n)
    start = np.arange(len(text)) - np.repeat(np.cumsum(n) - n, n)
    suffixes = np.lib.stride_tricks.sliding_window_view(data, length)[start + (np.cumsum(sizes) - sizes)[text]]
    suffixes = np.ascontiguousarray(suffixes).view(f"S{length}").ravel()
    order = np.argsort(suffixes, kind="stable")
    suffixes = suffixes[order]
    same = suffixes[1:] == suffixes[:-1]
    repeated = copies[text] > 1
    repeated[order[1:][same]] = repeated[order[:-1][same]] = True
    first, last = np.full(len(texts), -1), np.full(len(texts), -1)
    at = np.flatnonzero(repeated)
    last[text[at]] = start[at]
    first[text[at[::-1]]] = start[at[::-1]]
    return first, last


def _sorted(length: int):
    """The first and last repeated start of each entry.  Rows come group by group."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def result(table: pa.Table) -> pa.RecordBatch:
            first, last = repeated_starts(table["bytes"].to_pylist(), table["copies"].to_numpy(), length)
            skipped, kept = table["skipped"].to_numpy(), first >= 0
            columns = [table["name"].to_numpy(), first + skipped, last + skipped]
            return pa.RecordBatch.from_arrays([pa.array(c[kept]) for c in columns], ["name", "first", "last"])

        waiting: pa.Table | None = None
        for batch in batches:
            table = pa.Table.from_batches([batch])
            waiting = table if waiting is None else pa.concat_tables([waiting, table])
            while waiting.num_rows:
                group, starts = waiting["group"].to_numpy(), np.cumsum(waiting["n"].to_numpy())
                ends = np.flatnonzero(np.diff(group)) + 1
                full = ends[starts[ends - 1] >= SORTED]
                if not len(full):
                    break
                yield result(waiting.slice(0, full[0]))
                waiting = waiting.slice(full[0])
        if waiting is not None and waiting.num_rows:
            yield result(waiting)

    return run


_ENTRY = "group long, name long, ahead long, copies long, skipped long, n long, bytes binary"


def _within_dictionary(dictionary: DataFrame, length: int) -> DataFrame:
    """The first and last repeated start (``first``, ``last``) of entries, by ``name``."""
    found, reach = [], REACH
    while True:
        sizes = dictionary.groupBy("group").agg(F.count("*").alias("members"), F.sum("copies").alias("all_copies"))
        if reach == 1:
            # The strings of a group are now equal.
            repeated = dictionary.join(sizes.where("all_copies > 1"), "group")
            found.append(repeated.select("name", F.col("skipped").alias("first"), F.col("skipped").alias("last")))
            break
        large = saved(sizes.where(F.col("members") > GROUP).select("group"), "large-groups")
        some = not large.isEmpty()
        small = dictionary.join(large, "group", "left_anti") if some else dictionary
        found.append(
            small.repartition("group").sortWithinPartitions("group").mapInArrow(_sorted(length), "name long, first long, last long")
        )
        if not some:
            break
        reach //= 2
        parts = saved(
            dictionary.join(large, "group", "left_semi").mapInArrow(_split(length, reach), _ENTRY).withColumn("part", F.xxhash64("bytes")),
            "split-entries",
        )
        equal = parts.groupBy("group", "part").agg(F.count("*").alias("parts")).where("parts > 1")
        found.append(
            parts.join(equal, ["group", "part"], "left_semi").select(
                "name", F.col("skipped").alias("first"), (F.col("skipped") + F.col("n") - 1).alias("last")
            )
        )
        # One of equal parts stays, for others to be compared with.
        dictionary = saved(parts.dropDuplicates(["group", "part"]).drop("part"), "distinct-parts")
    starts = found[0]
    for more in found[1:]:
        starts = starts.unionByName(more)
    return starts.groupBy("name").agg(F.min("first").alias("first"), F.max("last").alias("last"))


def _keep_rest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in texts_at_a_time(batches):
        texts, kept, spans = _bytes(batch.column(0).field("text")), [], []
        for text, found in zip(texts, batch.column(1).to_pylist(), strict=True):
            runs: list[list[int]] = []
            for start, stop in sorted((f["start"], f["stop"]) for f in found or []):
                if runs and start <= runs[-1][1]:
                    runs[-1][1] = max(runs[-1][1], stop)
                else:
                    runs.append([start, stop])
            edges = [0, *(edge for run in runs for edge in run), len(text)]
            kept.append(b"".join(text[a:b] for a, b in zip(edges[::2], edges[1::2], strict=True)))
            spans.append([{"start": a, "stop": b} for a, b in runs])
        kind = pa.list_(pa.struct([("start", pa.int64()), ("stop", pa.int64())]))
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(spans, kind), pa.array(kept, pa.binary())], ["doc", "removed", "kept"])


def without_repeated_bytes(docs: DataFrame, length: int = 200) -> DataFrame:
    """Each row of ``docs`` as ``doc``, a struct of its columns, with ``removed`` and ``kept``.

    A string is ``length`` bytes (136 to 1,024) of one ``text`` in UTF-8.  Every byte
    of a string that also starts anywhere else, in the same text or another, is removed,
    all copies included.  ``removed`` lists the runs of removed bytes (``start``, and
    ``stop``, exclusive); ``kept`` holds the other bytes, which need not be valid UTF-8.
    A null text counts as empty, and texts shorter than ``length`` stay whole.  Rows that
    repeat an id or a whole row are texts of their own.
    """
    if not REACH + GRAM <= length <= LONGEST:
        raise ValueError(f"strings have {REACH + GRAM} to {LONGEST} bytes")
    table = numbered(docs)
    groups = saved(
        table.select("doc.text")
        .mapInArrow(_occurrences(length), "group long, name long")
        .groupBy("group")
        .agg(F.count("*").alias("occurrences"), (F.min("name") < F.max("name")).alias("mixed"))
        .where("occurrences > 1")
        .select("group", "mixed"),
        "repeated-groups",
    )
    placed = table.select("row", "doc.text").mapInArrow(
        _placed(length), "row long, start long, n long, ahead long, group long, name long"
    )
    candidates = saved(parted(placed, "group", groups)[0].join(groups, "group"), "repeat-candidates")

    mixed = (
        candidates.where("mixed")
        .groupBy("group", "name")
        .agg(F.count("*").alias("copies"), F.min(F.struct("row", "start", "n", "ahead")).alias("at"))
        .groupBy("at.row")
        .agg(F.collect_list(F.struct("group", "name", "copies", "at.start", "at.n", "at.ahead")).alias("entries"))
    )
    mixed = saved(mixed, "dictionary-places")
    dictionary = saved(
        parted(table, "row", mixed)[0].join(mixed.hint("merge"), "row").select("doc.text", "entries").mapInArrow(_cut_out(length), _ENTRY),
        "dictionary",
    )
    starts = saved(_within_dictionary(dictionary, length), "repeated-starts")

    whole = candidates.where("NOT mixed").select("row", "start", (F.col("start") + F.col("n") - 1 + length).alias("stop"))
    partly = (
        candidates.where("mixed")
        .join(starts, "name")
        .select("row", (F.col("start") + F.col("first")).alias("start"), (F.col("start") + F.col("last") + length).alias("stop"))
    )
    runs = saved(
        whole.unionByName(partly).groupBy("row").agg(F.collect_list(F.struct("start", "stop")).alias("runs")), "repeated-runs"
    )
    kind = runs.schema["runs"].dataType
    suspects, clean = parted(table, "row", runs)
    cut = suspects.join(runs.hint("merge"), "row", "left").select("doc", "runs")
    rest = clean.select("doc", F.lit(None).cast(kind).alias("runs"))
    result = StructType([table.schema["doc"], StructField("removed", kind), StructField("kept", BinaryType())])
    return cut.unionByName(rest).mapInArrow(_keep_rest, result)
