"""Drops landed copies from a stream of topic records with little state.

What has been seen is one bit for each offset, kept in ranges of offsets and packed: a
range without gaps takes a few bytes, and state grows with the gaps and the number of
ranges, not with the records.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from feedstream.operators.ordered import DEFAULT_OFFSET_BUCKET, offset_bucket

_RANGE = "_range"


def _unseen(width: int, columns: list[str]):
    def run(key: tuple, frames: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        packed = zlib.decompress(state.get[0]) if state.exists else bytes(width // 8)
        seen = np.unpackbits(np.frombuffer(packed, np.uint8)).astype(bool)
        for frame in frames:
            at = frame["offset"].to_numpy() % width
            new = ~seen[at] & ~frame["offset"].duplicated().to_numpy()
            seen[at] = True
            yield frame.loc[new, columns]
        state.update((zlib.compress(np.packbits(seen).tobytes()),))

    return run


def first_copies(records: DataFrame, width: int = DEFAULT_OFFSET_BUCKET) -> DataFrame:
    """A streaming topic with one row for each (partition, offset), whichever batch its
    copies arrive in.  ``width`` offsets are one range; a checkpoint fixes it."""
    ranged = records.withColumn(_RANGE, offset_bucket("offset", width))
    return ranged.groupBy("partition", _RANGE).applyInPandasWithState(
        _unseen(width, records.columns), records.schema, "seen binary", "append", GroupStateTimeout.NoTimeout
    )
