"""Tables that an operator writes and reads again between its steps.

They lie in the shared checkpoint folder (``spark.checkpoint.dir``), so a lost
executor costs only the tasks it was running, plans stay short, and Spark knows
each table's size when it chooses how to join it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedstream.session import run_folder


SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def saved(df: DataFrame, name: str) -> DataFrame:
    """``df`` written as Parquet to a new folder and read back."""
    path = run_folder(df.sparkSession, f"llm-{name}")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def saved_without_shuffles(df: DataFrame, name: str) -> DataFrame:
    """``saved``, for steps that shuffle much: executors delete the shuffled files once
    the table is written, instead of at some later time."""
    conf = df.sparkSession.conf
    before = conf.get(SHUFFLE_CLEANUP)
    conf.set(SHUFFLE_CLEANUP, "true")
    try:
        return saved(df, name)
    finally:
        conf.set(SHUFFLE_CLEANUP, before)


def numbered(docs: DataFrame) -> DataFrame:
    """``docs`` as a saved table of ``row``, a number unique to each row, and
    ``doc``, the row's columns as a struct.  Rows that repeat an id or a whole
    row stay apart, and no column name can clash with an operator's own."""
    return saved(docs.select(F.monotonically_increasing_id().alias("row"), F.struct("*").alias("doc")), "numbered")
