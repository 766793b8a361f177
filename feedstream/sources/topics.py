"""Topics: named, partitioned logs of keyed records.

A ``Topic`` has one of two transports that share the envelope columns
(``topic``, ``partition``, ``offset``, ``timestamp``, ``key``, ``value``):

* Parquet: a folder of landed envelope rows, read recursively (sub-folders
  only organise files, they add no columns).  The writer supplies partition
  and offset; rows are appended, so a replayed write lands copies, which every
  reader treats as one record.
* Kafka: Spark's ``kafka`` source and sink, configured with ``kafka.*``
  options.  The broker assigns offsets; the default partitioner places equal
  keys in one partition.

Readers start at the earliest record, so a new job sees the whole topic.
"""

from __future__ import annotations

import json
from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedstream.functions.codec import utf8_bytes
from feedstream.schemas import ENVELOPE
from feedstream.sources.tables import stream_parquet
from feedstream.streaming.runner import write_batch

ENVELOPE_COLUMNS = [f.name for f in ENVELOPE.fields]


def key_partition(key: Column, partitions: int) -> Column:
    """Partition of a keyed record on the Parquet transport: equal keys share one."""
    return F.pmod(F.xxhash64(key), F.lit(partitions)).cast("int")


def as_bytes(c: Column, dtype: str) -> Column:
    """Key or value column as BINARY (text is encoded as UTF-8)."""
    return c if dtype == "binary" else utf8_bytes(c.cast("string"))


def in_send_order(records: DataFrame) -> DataFrame:
    """Records as the Kafka sink takes them.  With an ``offset``, all records of a target
    partition, or of a key, are sent by one task and in order: the broker numbers
    records as they come."""
    cols = [c for c in ("key", "value", "partition") if c in records.columns]
    if "offset" in records.columns:
        together = "partition" if "partition" in records.columns else "key"
        records = records.repartition(together).sortWithinPartitions(together, "offset")
    return records.select(*cols)


@dataclass(frozen=True)
class Topic:
    """A topic by name, on the Parquet transport (``path``) or on Kafka (``kafka`` options)."""

    name: str
    path: str | None = None
    kafka: Mapping[str, str] = field(default_factory=dict)
    partitions: int = 6

    def __post_init__(self):
        if (self.path is None) == (not self.kafka):
            raise ValueError("a topic needs exactly one transport: a path or kafka options")

    def create(self, spark: SparkSession) -> None:
        """Make sure the topic's folder exists (Parquet transport), so that a
        stream can watch it before the first record lands."""
        if self.path is None:
            return
        jvm = spark.sparkContext._jvm
        hpath = jvm.org.apache.hadoop.fs.Path(self.path)
        fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
        if not fs.exists(hpath):
            fs.mkdirs(hpath)

    # -- reading ---------------------------------------------------------
    def _kafka_start(self, starting_offsets) -> str:
        if isinstance(starting_offsets, Mapping):
            return json.dumps({self.name: {str(p): int(o) for p, o in starting_offsets.items()}})
        return starting_offsets

    def _from_positions(self, rows: DataFrame, starting_offsets) -> DataFrame:
        """Keep records at or after a start offset per partition (Parquet transport).

        Partitions without a start position are read from the earliest record.
        """
        if starting_offsets == "earliest":
            return rows
        if not isinstance(starting_offsets, Mapping):
            raise ValueError(f"{starting_offsets!r} needs positions here: those of end(), kept for restarts")
        start = F.lit(None).cast("bigint")
        for p, o in starting_offsets.items():
            start = F.when(F.col("partition") == F.lit(int(p)), F.lit(int(o))).otherwise(start)
        return rows.where(start.isNull() | (F.col("offset") >= start))

    def end(self, spark: SparkSession) -> dict[int, int]:
        """The position behind the newest record of each partition."""
        if self.path is None:
            return dict.fromkeys(range(self.partitions), -1)  # Kafka's sign for its end
        self.create(spark)
        newest = self.read(spark).groupBy("partition").agg(F.max("offset") + 1)
        return dict(newest.collect())  # one row for each partition

    def read(self, spark: SparkSession, starting_offsets="earliest") -> DataFrame:
        """Batch read of the topic as envelope rows, from the earliest record or
        from ``starting_offsets`` = {partition: offset}."""
        if self.path is not None:
            rows = spark.read.schema(ENVELOPE).option("recursiveFileLookup", "true").parquet(self.path)
            rows = rows.where(F.col("topic") == self.name).select(*ENVELOPE_COLUMNS)
            return self._from_positions(rows, starting_offsets)
        reader = (
            spark.read.format("kafka")
            .option("subscribe", self.name)
            .option("startingOffsets", self._kafka_start(starting_offsets))
            .options(**self.kafka)
        )
        return reader.load().select(*ENVELOPE_COLUMNS)

    def read_stream(
        self, spark: SparkSession, starting_offsets="earliest", max_files_per_trigger: int | None = None
    ) -> DataFrame:
        """Streaming read from the earliest record (Kafka's Spark source defaults to
        the latest) or from ``starting_offsets`` = {partition: offset}; a restart
        resumes from the checkpoint instead."""
        if self.path is not None:
            self.create(spark)
            rows = stream_parquet(spark, self.path, ENVELOPE, max_files_per_trigger, recursive=True)
            rows = rows.where(F.col("topic") == self.name).select(*ENVELOPE_COLUMNS)
            return self._from_positions(rows, starting_offsets)
        reader = (
            spark.readStream.format("kafka")
            .option("subscribe", self.name)
            .option("startingOffsets", self._kafka_start(starting_offsets))
            .options(**self.kafka)
        )
        return reader.load().select(*ENVELOPE_COLUMNS)

    # -- writing ---------------------------------------------------------
    def envelope(self, records: DataFrame) -> DataFrame:
        """Shape ``records`` (``key``, ``value`` and optional ``partition``,
        ``offset``, ``timestamp``) as envelope rows of this topic."""
        dtypes = dict(records.dtypes)
        key = as_bytes(F.col("key"), dtypes["key"])
        value = as_bytes(F.col("value"), dtypes["value"])
        partition = F.col("partition").cast("int") if "partition" in dtypes else key_partition(key, self.partitions)
        if "offset" not in dtypes:
            raise ValueError("records for the Parquet transport need an explicit offset column")
        timestamp = F.col("timestamp") if "timestamp" in dtypes else F.current_timestamp()
        return records.select(
            F.lit(self.name).alias("topic"),
            partition.alias("partition"),
            F.col("offset").cast("bigint").alias("offset"),
            timestamp.cast("timestamp").alias("timestamp"),
            key.alias("key"),
            value.alias("value"),
        )

    def write(self, records: DataFrame, producer_options: Mapping[str, str] | None = None) -> None:
        """Append ``records`` to the topic (batch).

        On Kafka, ``producer_options`` pass through as ``kafka.*`` settings
        (for example ``{"kafka.acks": "all"}``); a failed send fails the task.
        Records with an ``offset`` are sent in its order within each partition.
        """
        if self.path is not None:
            rows = self.envelope(records)
            rows.sortWithinPartitions("partition", "offset").write.mode("append").parquet(self.path)
            return
        (
            in_send_order(records)
            .write.format("kafka")
            .option("topic", self.name)
            .options(**self.kafka)
            .options(**(producer_options or {}))
            .save()
        )

    def write_batch(self, records: DataFrame, writer: str, batch_id: int) -> None:
        """Append one micro-batch of ``records`` from ``writer``.

        On Parquet each attempt lands in a folder of its own; a replay lands
        the same records again, as Kafka does on a retried send.  Readers
        count each (partition, offset) once either way.
        """
        if self.path is None:
            self.write(records)
            return
        rows = self.envelope(records).sortWithinPartitions("partition", "offset")
        write_batch(rows, self.path, writer, batch_id)
