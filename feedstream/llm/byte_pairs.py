"""Byte-pair encoding and decoding of whole texts.

A task encodes the distinct words of many texts at once.  An index maps each
mergeable pair to all the places where it occurs; the pair of the lowest rank is
merged everywhere, the pairs this makes are added to the index, and so on until
no mergeable pair is left.  Only places that a merge touches are looked at again.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, IntegerType, StringType, StructField, StructType
from pyspark.sql import functions as F

from feedstream.llm.tokens import texts_at_a_time
from feedstream.llm.vocabulary import Vocabulary

#: Distinct stretches that a task remembers between batches.
REMEMBERED = 300_000
#: Places whose pairs are looked up at a time when words come in.
LOOKED_UP = 1 << 18


class Merges:
    """The merge table as arrays that are searched for many pairs at once."""

    def __init__(self, vocabulary: Vocabulary):
        self.vocabulary, ids = vocabulary, vocabulary.ids
        self.size = max(ids.values()) + 1
        self.left, self.right, self.merged = np.array(
            [(ids[a], ids[b], ids[a + b]) for a, b in vocabulary.merges], np.int64
        ).reshape(-1, 3).T
        keys = self.left * self.size + self.right
        self.by_key = np.argsort(keys, kind="stable")
        self.keys = keys[self.by_key]

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The rank of each pair; -1 where it can't be merged."""
        key = left.astype(np.int64) * self.size + right
        at = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
        return np.where((self.keys[at] == key) & (left >= 0) & (right >= 0), self.by_key[at], -1)

    def encode(self, words: list[str]) -> list[bytes]:
        """The token ids of each word, as the bytes of 32-bit numbers."""
        ids, end = self.vocabulary.ids, self.vocabulary.end
        start = np.cumsum([0, *map(len, words)])
        # One more place at the end stands for "no neighbour".
        symbol = np.full(start[-1] + 1, -1, np.int32)
        symbol[:-1] = [ids[c] for w in words for c in (*w[:-1], w[-1] + end)]
        word = np.repeat(np.arange(len(words) + 1, dtype=np.int32), np.append(np.diff(start), 1))
        after, before = (np.arange(i, len(symbol) + i, dtype=np.int32) for i in (1, -1))
        after[start[1:] - 1] = before[start[:-1]] = after[-1] = before[-1] = len(symbol) - 1
        index: dict[int, list[np.ndarray]] = {}
        active: list[int] = []

        def add(places: np.ndarray) -> None:
            """Puts pairs that start at ``places`` into the index."""
            ranks = self.ranks(symbol[places], symbol[after[places]])
            places, ranks = places[ranks >= 0], ranks[ranks >= 0]
            if len(ranks):
                order = np.argsort(ranks, kind="stable")
                places, ranks = places[order], ranks[order]
                cuts = np.flatnonzero(np.diff(ranks)) + 1
                for rank, part in zip(ranks[np.append(0, cuts)].tolist(), np.split(places, cuts), strict=True):
                    if rank not in index:
                        index[rank] = []
                        heapq.heappush(active, rank)
                    index[rank].append(part)

        for at in range(0, len(symbol) - 1, LOOKED_UP):
            add(np.arange(at, min(at + LOOKED_UP, len(symbol) - 1), dtype=np.int32))
        while active:
            rank = heapq.heappop(active)
            places = np.unique(np.concatenate(index.pop(rank)))
            # Earlier merges may have taken either half.
            places = places[(symbol[places] == self.left[rank]) & (symbol[after[places]] == self.right[rank])]
            if not len(places):
                continue
            # The first in each word; it may make a pair that comes before the next.
            first = np.append(True, np.diff(word[places]) > 0)
            later, places = places[~first], places[first]
            gone = after[places]
            symbol[places], symbol[gone] = self.merged[rank], -2
            after[places] = after[gone]
            before[after[places]] = places
            after[-1] = before[-1] = len(symbol) - 1
            if len(later):
                index[rank] = [later]
                heapq.heappush(active, rank)
            add(np.concatenate([places, before[places]]))
        kept = symbol[:-1] >= 0
        ids_of_all = symbol[:-1][kept].tobytes()
        ends = np.append(0, np.cumsum(kept))[start] * symbol.itemsize
        return [ids_of_all[a:b] for a, b in pairwise(ends.tolist())]


def encode_texts(merges: Merges, texts: list[str], known: dict[str, bytes]) -> list[bytes]:
    """Each text's token ids, as the bytes of 32-bit numbers.  ``known`` holds
    stretches that were encoded before and takes new ones."""
    stretches = merges.vocabulary.stretches
    new = {s: merges.vocabulary.words(s) for s in {s for t in texts for s in stretches(t) if s not in known}}
    words = list({w for ws in new.values() for w in ws if isinstance(w, str)})
    ids = dict(zip(words, merges.encode(words), strict=True))
    for stretch, ws in new.items():
        known[stretch] = b"".join(ids[w] if isinstance(w, str) else np.int32(w).tobytes() for w in ws)
    return [b"".join(map(known.__getitem__, stretches(t))) for t in texts]


def encode(docs: DataFrame, tokenizer: str) -> DataFrame:
    """``docs`` as ``doc``, a struct of its columns, with ``ids``: the tokens of its
    ``text``.

    ``tokenizer`` is the content of a tokenizer file.  The ids are those that the
    ``tokenizers`` library gives without added special tokens; the strings of
    special tokens in a text become these tokens.  A null text counts as empty.
    """
    source = docs.sparkSession.sparkContext.broadcast(tokenizer)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        merges, known = Merges(Vocabulary(source.value)), {}
        for batch in texts_at_a_time(batches):
            if len(known) > REMEMBERED:
                known.clear()
            texts = pc.fill_null(batch.column(0).field("text"), "").to_pylist()
            ids = encode_texts(merges, texts, known)
            ends = np.cumsum([0, *map(len, ids)]) // 4
            lists = pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), pa.array(np.frombuffer(b"".join(ids), np.int32)))
            yield pa.RecordBatch.from_arrays([batch.column(0), lists], ["doc", "ids"])

    struct = docs.select(F.struct("*").alias("doc"))
    return struct.mapInArrow(run, StructType([*struct.schema, StructField("ids", ArrayType(IntegerType()))]))


def decode(encoded: DataFrame, tokenizer: str) -> DataFrame:
    """``encoded`` (any columns, with ``ids``) with ``decoded``: the pieces of its tokens
    with a space between them, special tokens included.  Ids that the file doesn't
    have are passed over; null ids give an empty text."""
    source = encoded.sparkSession.sparkContext.broadcast(tokenizer)
    at = encoded.columns.index("ids")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids = Vocabulary(source.value).ids
        pieces, exists = np.empty(max(ids.values()) + 1, object), np.zeros(max(ids.values()) + 1, bool)
        pieces[list(ids.values())], exists[list(ids.values())] = list(ids), True
        for batch in texts_at_a_time(batches):
            texts = []
            for numbers in batch.column(at):
                numbers = numbers.values.to_numpy() if numbers.is_valid else np.zeros(0, np.int32)
                known = (numbers >= 0) & (numbers < len(pieces))
                known[known] = exists[numbers[known]]
                texts.append(" ".join(pieces[numbers[known]]))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.string())], [*batch.schema.names, "decoded"])

    return encoded.mapInArrow(run, StructType([*encoded.schema, StructField("decoded", StringType())]))
