"""Numbers of greedy word pieces, without building the pieces.

An automaton reads each word once.  Its states are the prefixes of the vocabulary's
pieces.  Where no piece goes on, the state's failure link leads to what is left
after the longest pieces are taken off the front, and a number stored with the
link says how many those are.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from feedstream.llm.tokens import texts_at_a_time
from feedstream.llm.vocabulary import Vocabulary

REMEMBERED = 400_000
#: Stands for the end of a word, as one character.
END = "\n"


class PieceCounter:
    """Counts the pieces of words that end with a marker of one character."""

    def __init__(self, pieces: Iterable[str]):
        # A state's links: next states by character.
        self.next: list[dict[str, int]] = [{}]
        whole = [False]
        for piece in pieces:
            state = 0
            for c in piece:
                if c not in self.next[state]:
                    self.next[state][c] = len(self.next)
                    self.next.append({})
                    whole.append(False)
                state = self.next[state][c]
            whole[state] = state > 0
        self.fail, self.popped = [-1] * len(self.next), [0] * len(self.next)
        level = [0]
        while level:
            following = []
            for parent in level:
                for c, state in self.next[parent].items():
                    following.append(state)
                    if whole[state]:
                        self.fail[state], self.popped[state] = 0, 1
                        continue
                    at, n = self.fail[parent], self.popped[parent]
                    while at >= 0 and c not in self.next[at]:
                        at, n = self.fail[at], n + self.popped[at]
                    if at >= 0:
                        self.fail[state], self.popped[state] = self.next[at][c], n
            level = following

    def count(self, word: str) -> int:
        """Pieces of the word; 1 if pieces can't make it up."""
        state = n = 0
        for c in word:
            while c not in self.next[state]:
                if self.fail[state] < 0:
                    return 1
                state, n = self.fail[state], n + self.popped[state]
            state = self.next[state][c]
        while state:
            if self.fail[state] < 0:
                return 1
            state, n = self.fail[state], n + self.popped[state]
        return n


def piece_counts(docs: DataFrame, tokenizer: str) -> DataFrame:
    """``docs`` as ``doc``, a struct of its columns, with ``n_words`` and ``n_pieces`` of
    its ``text``.

    ``tokenizer`` is the content of a tokenizer file, which says what a word is and
    has the pieces.  From the front of a word the longest piece is taken again and
    again; a word that can't be made up so counts as one, and so does the string of
    a special token.  A null text has none.
    """
    source = docs.sparkSession.sparkContext.broadcast(tokenizer)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = Vocabulary(source.value)
        counter = PieceCounter(
            p.removesuffix(vocabulary.end) + END * p.endswith(vocabulary.end)
            for p in vocabulary.ids
            if p not in vocabulary.special
        )
        known: dict[str, complex] = {}  # words and pieces of a stretch, added up as one number
        for batch in texts_at_a_time(batches):
            if len(known) > REMEMBERED:
                known.clear()
            totals = []
            for text in pc.fill_null(batch.column(0).field("text"), "").to_pylist():
                stretches = vocabulary.stretches(text)
                for s in {s for s in stretches if s not in known}:
                    words = vocabulary.words(s)
                    known[s] = complex(len(words), sum(1 if isinstance(w, int) else counter.count(w + END) for w in words))
                totals.append(sum(map(known.__getitem__, stretches)))
            both = np.array(totals, complex)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(both.real.astype(np.int64)), pa.array(both.imag.astype(np.int64))],
                ["doc", "n_words", "n_pieces"],
            )

    struct = docs.select(F.struct("*").alias("doc"))
    return struct.mapInArrow(
        run, StructType([*struct.schema, StructField("n_words", LongType()), StructField("n_pieces", LongType())])
    )
