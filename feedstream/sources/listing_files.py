"""Landed listing responses as files: one whole response per file, ``<poll_id>.json``.

Each file becomes one row ``poll_id, fetched_at, body``: the poll id from the
file name, the fetch time from the file's modification time and the body as
the whole text.  A folder can be read once or watched as a stream.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

POLL_FILE_PATTERN = r"^([0-9]+)\.json$"


def _rows(df: DataFrame) -> DataFrame:
    name = F.col("_metadata.file_name")
    return df.select(
        F.regexp_extract(name, POLL_FILE_PATTERN, 1).try_cast("bigint").alias("poll_id"),
        F.col("_metadata.file_modification_time").alias("fetched_at"),
        F.col("value").alias("body"),
    ).where(F.col("poll_id").isNotNull())


def read_listing_files(spark: SparkSession, path: str) -> DataFrame:
    """Batch read of every ``<poll_id>.json`` file under ``path``."""
    return _rows(spark.read.option("wholetext", "true").option("pathGlobFilter", "*.json").text(path))


def read_listing_files_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream of new ``<poll_id>.json`` files landing under ``path``."""
    reader = spark.readStream.option("wholetext", "true").option("pathGlobFilter", "*.json")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return _rows(reader.text(path))
