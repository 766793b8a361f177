"""A stored latest-value table maintained from a changelog stream.

The query keeps each key's latest change (largest offset, then partition) in
checkpointed aggregation state and, in update mode, hands every micro-batch's
changed keys to a merge:

    new table = previous table without the changed keys
                + changed keys whose latest value is not a delete

The table is split into parts by a hash of the key, and a merge reads and writes only
the parts that hold changed keys.  Their files go to a new folder,
``<table>/version=<batch_id>-<attempt>``, and a list there names the current folder of every
part, old or new.  The list is written last, and readers take the newest one, so a
reader never sees a half-merged table.  A replayed batch starts from the version before
it, and a re-applied changelog leaves the latest changes, hence the table, unchanged.
The table folder belongs to its checkpoint: a new checkpoint needs a new folder.
"""

from __future__ import annotations

import json
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedstream.functions.order import order_key
from feedstream.operators.changelog import decode_changelog
from feedstream.session import write_new_file
from feedstream.sources.topics import Topic
from feedstream.streaming.runner import start

TABLE_SCHEMA = "key STRING, value BIGINT"
PARTS = 64


@dataclass(frozen=True)
class Version:
    """One state of a stored table."""

    batch: int
    folder: str
    size: int  # parts that keys are dealt to
    parts: dict[int, str]  # the folder of each part that has keys


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return jvm, hpath, hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def table_versions(spark: SparkSession, table_path: str) -> list[tuple[int, str]]:
    """Finished versions of a stored table as (batch id, folder), ascending.

    A replayed batch may leave two finished folders for one batch id; both
    hold the same rows.
    """
    jvm, root, fs = _fs(spark, table_path)
    if not fs.exists(root):
        return []
    out = []
    for status in fs.listStatus(root):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith("version="):
            if fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "parts.json")):
                batch = int(name.split("=", 1)[1].split("-", 1)[0])
                out.append((batch, f"{table_path.rstrip('/')}/{name}"))
    return sorted(out)


def _version(spark: SparkSession, batch: int, folder: str) -> Version:
    known = json.loads(spark.read.text(f"{folder}/parts.json", wholetext=True).first()[0])
    return Version(batch, folder, known["size"], {int(p): f for p, f in known["parts"].items()})


def _read_parts(spark: SparkSession, folders: list[str]) -> DataFrame:
    return spark.read.schema(TABLE_SCHEMA).parquet(*folders) if folders else spark.createDataFrame([], TABLE_SCHEMA)


def read_table_version(spark: SparkSession, table_path: str, version: int | None = None) -> DataFrame:
    """The stored table as of batch ``version`` (default: the newest finished one)."""
    versions = table_versions(spark, table_path)
    if version is not None:
        versions = [v for v in versions if v[0] <= version]
    return _read_parts(spark, list(_version(spark, *versions[-1]).parts.values()) if versions else [])


def latest_changes(changes: DataFrame) -> DataFrame:
    """Per key, the latest change so far: ``key``, ``value`` (NULL = deleted), ``order``."""
    return changes.groupBy("key").agg(
        F.max(order_key()).alias("order"), F.max_by("value", order_key()).alias("value")
    )


def merge_into_table(spark: SparkSession, table_path: str, keep_versions: int = 2, parts: int = PARTS):
    """A ``foreachBatch`` function merging each batch of latest changes into the table.

    A new table gets ``parts`` parts.  Versions that this run wrote are removed when
    ``keep_versions`` newer ones exist, except for parts that these still use; nothing
    else is.
    """
    written: list[Version] = []
    own_parts: set[str] = set()

    def forget(old: Version) -> None:
        jvm, _, fs = _fs(spark, table_path)
        fs.delete(jvm.org.apache.hadoop.fs.Path(old.folder, "parts.json"), False)
        unused = own_parts & set(old.parts.values()) - {folder for v in written for folder in v.parts.values()}
        for folder in unused:
            fs.delete(jvm.org.apache.hadoop.fs.Path(folder), True)
        own_parts.difference_update(unused)

    def run(updates: DataFrame, batch_id: int) -> None:
        earlier = [v for v in table_versions(spark, table_path) if v[0] < batch_id]
        before = _version(spark, *earlier[-1]) if earlier else Version(-1, "", parts, {})
        part = F.pmod(F.xxhash64("key"), F.lit(before.size)).cast("int").alias("part")
        changed = updates.select("key", "value", part).persist()
        touched = {row[0] for row in changed.select("part").distinct().collect()}  # at most all parts
        previous = _read_parts(spark, [folder for p, folder in before.parts.items() if p in touched])
        merged = (
            previous.join(changed.select("key"), "key", "left_anti")
            .select("key", "value", part)
            .unionByName(changed.where(F.col("value").isNotNull()))
        )
        folder = f"{table_path.rstrip('/')}/version={batch_id:010d}-{uuid.uuid4().hex[:12]}"
        merged.repartition("part").write.mode("errorifexists").partitionBy("part").parquet(folder)
        changed.unpersist()

        _, hpath, fs = _fs(spark, folder)
        names = [status.getPath().getName() for status in fs.listStatus(hpath) if status.isDirectory()]
        new = {int(name.split("=", 1)[1]): f"{folder}/{name}" for name in names if name.startswith("part=")}
        now = {p: f for p, f in before.parts.items() if p not in touched} | new
        write_new_file(spark, f"{folder}/parts.json", json.dumps({"size": before.size, "parts": now}))
        own_parts.update(new.values())
        written.append(Version(batch_id, folder, before.size, now))
        while len(written) > keep_versions:
            forget(written.pop(0))

    return run


def start_count_table(
    spark: SparkSession,
    changelog: Topic,
    table_path: str,
    checkpoint: str,
    name: str = "reddit-post-count-table",
    trigger: dict | None = None,
    max_files_per_trigger: int | None = None,
):
    """Start the query that keeps ``table_path`` equal to the changelog's latest values."""
    changes = decode_changelog(changelog.read_stream(spark, max_files_per_trigger=max_files_per_trigger))
    writer = latest_changes(changes).writeStream.outputMode("update").foreachBatch(
        merge_into_table(spark, table_path)
    )
    return start(writer, name, checkpoint, {"availableNow": True} if trigger is None else trigger)
