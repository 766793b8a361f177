"""Rendered lines on disk.

Jobs store each line as one JSON object ``{"partition", "offset", "line"}`` per
text line.  JSON escaping keeps multi-line cards and values that hold newlines
in one record, so any line-based reader gets them back whole.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

LINES = T.StructType(
    [
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("line", T.StringType()),
    ]
)


def write_lines(lines: DataFrame, path: str) -> None:
    """Batch write of the bare text of ``line`` to a new folder, for people and text tools.
    A line that holds line feeds becomes several."""
    lines.select("line").write.text(path)


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read lines written by this module or by a streaming line sink.

    A line folder may hold exact repeats from a replayed micro-batch; each
    (partition, offset, line) is returned once.
    """
    rows = spark.read.schema(LINES).option("recursiveFileLookup", "true").json(path)
    return rows.select("partition", "offset", "line").distinct()
