"""Starting and waiting for streaming queries; per-batch folder writes.

Micro-batch outputs are appended, never overwritten: every attempt at a batch
writes a new folder.  Replays therefore land exact repeats, which the readers
of topics, quarantines and line folders drop.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from feedstream.session import ensure_state_store


def trigger_options(available_now: bool = True, processing_time: str | None = None) -> dict:
    """Trigger keyword arguments: drain what is available and stop, or run on a timer."""
    if processing_time:
        return {"processingTime": processing_time}
    return {"availableNow": True} if available_now else {}


def start(writer: DataStreamWriter, name: str, checkpoint: str, trigger: dict) -> StreamingQuery:
    """Start a named query whose state and positions live in ``checkpoint``."""
    ensure_state_store(SparkSession.active())
    w = writer.queryName(name).option("checkpointLocation", checkpoint)
    if trigger:
        w = w.trigger(**trigger)
    return w.start()


def await_all(queries: Iterable[StreamingQuery]) -> None:
    """Wait for every query to stop; re-raise the first failure."""
    for q in queries:
        q.awaitTermination()
        err = q.exception()
        if err is not None:
            raise err


def batch_folder(root: str, writer: str, batch_id: int) -> str:
    """A new sub-folder of ``root`` for one attempt of ``writer`` at micro-batch ``batch_id``."""
    return f"{root.rstrip('/')}/landing={writer}-{batch_id:010d}-{uuid.uuid4().hex[:12]}"


def write_batch(df: DataFrame, root: str, writer: str, batch_id: int, fmt: str = "parquet") -> None:
    """Write one micro-batch's rows to a folder of their own.

    Nothing is replaced: a replayed batch lands the same rows again in a new
    folder, and readers count each record once.
    """
    df.write.mode("errorifexists").format(fmt).save(batch_folder(root, writer, batch_id))


@contextmanager
def staged_batch(df: DataFrame, root: str, writer: str, batch_id: int) -> Iterator[DataFrame]:
    """One micro-batch's rows written to a new folder and read back, for rows that go to
    several places.  Tasks read them in pieces of limited size, where a cached partition
    is as large as the part of a file that it came from.  The folder is removed afterwards.
    """
    spark, path = df.sparkSession, batch_folder(root, writer, batch_id)
    try:
        df.write.mode("errorifexists").parquet(path)
        yield spark.read.schema(df.schema).parquet(path)
    finally:
        folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
        folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)
