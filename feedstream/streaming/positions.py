"""Where a consumer group reads a topic from, and how far it has come.

Positions are committed as rows ``commit_id``, ``group_id``, ``topic``, ``partition``, ``position``,
``committed_at``; a group's latest commit for a partition replaces its earlier ones.  A new
consumer starts at these positions, or at the topic's end where there is none.  From then
on its checkpoint knows what it has read, so the positions that it first started at are
remembered beside the checkpoint and hold after every restart.
"""

from __future__ import annotations

import datetime as dt
import json
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedstream.operators.posts import decode_posts
from feedstream.schemas import CONSUMER_COMMITS
from feedstream.session import write_new_file
from feedstream.sources.topics import Topic
from feedstream.streaming.runner import start, write_batch

Positions = dict[int, int]


def committed_positions(commits: DataFrame, group: str, topic: str) -> Positions:
    """A group's position in each partition, without those that were removed.  One
    entry for each partition of the topic at most."""
    own = commits.where((F.col("group_id") == group) & (F.col("topic") == topic))
    latest = own.groupBy("partition").agg(F.max_by("position", "commit_id").alias("position"))
    return dict(latest.where("position IS NOT NULL").collect())


def read_commits(spark: SparkSession, path: str) -> DataFrame:
    """Commits that consumers wrote below ``path``, which may not exist yet."""
    Topic("commits", path=path).create(spark)
    return spark.read.schema(CONSUMER_COMMITS).option("recursiveFileLookup", "true").parquet(path)


def first_positions(spark: SparkSession, checkpoint: str, find: Callable[[], Positions]) -> Positions:
    """The positions that ``find`` gave when the query of ``checkpoint`` first started."""
    file = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(checkpoint, "start-positions.json")
    if not file.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(file):
        write_new_file(spark, file.toString(), json.dumps(find()))
    text = spark.read.text(file.toString(), wholetext=True).first()[0]
    return {int(p): o for p, o in json.loads(text).items()}


def start_offsets(spark: SparkSession, topic: Topic, starting_offsets, checkpoint: str):
    """``starting_offsets`` for a query with this checkpoint: "latest" on a Parquet topic
    becomes the topic's end when the query first started."""
    if starting_offsets != "latest" or topic.path is None:
        return starting_offsets
    return first_positions(spark, checkpoint, lambda: topic.end(spark))


def start_post_reader(
    spark: SparkSession,
    topic: Topic,
    commits: DataFrame,
    posts_path: str,
    commits_path: str,
    checkpoint: str,
    group: str = "reddit-consumer-group",
    trigger: dict | None = None,
    max_files_per_trigger: int | None = None,
):
    """Decode the post topic from the group's positions on, and commit new ones.

    ``commits`` are the group's earlier commits; its own go to ``commits_path``.  Each batch
    writes its posts (``partition``, ``offset``, ``title``, ``subreddit``, ``url``) to ``posts_path`` and
    then commits, so a stop between the two repeats posts and loses none; read them with
    ``read_posts``.
    """
    known = commits.unionByName(read_commits(spark, commits_path)).select("commit_id", "group_id", "topic", "partition", "position")
    now = committed_positions(known, group, topic.name)
    started = first_positions(spark, checkpoint, lambda: topic.end(spark) | now)
    last_id = known.agg(F.max("commit_id")).first()[0] or 0

    def commit(positions: Positions, batch_id: int) -> None:
        nonlocal last_id
        at = dt.datetime.now(dt.timezone.utc)
        rows = [(last_id + i, group, topic.name, p, o, at) for i, (p, o) in enumerate(sorted(positions.items()), 1)]
        write_batch(spark.createDataFrame(rows, CONSUMER_COMMITS).coalesce(1), commits_path, group, batch_id)
        last_id += len(rows)
        now.update(positions)

    def run(batch: DataFrame, batch_id: int) -> None:
        write_batch(decode_posts(batch), posts_path, group, batch_id)
        # One row for each partition of the topic.
        ends = batch.groupBy("partition").agg((F.max("offset") + 1).alias("position")).collect()
        if further := {p: o for p, o in ends if o > now.get(p, -1)}:
            commit(further, batch_id)

    # A partition that was at its end has a position from now on, also if nothing arrives.
    if new := {p: o for p, o in started.items() if p not in now}:
        commit(new, 0)
    records = topic.read_stream(spark, started, max_files_per_trigger).select("partition", "offset", "value")
    return start(records.writeStream.foreachBatch(run), group, checkpoint, {"availableNow": True} if trigger is None else trigger)


def read_posts(spark: SparkSession, posts_path: str) -> DataFrame:
    """Posts that ``start_post_reader`` wrote, each once."""
    schema = "partition INT, offset BIGINT, title STRING, subreddit STRING, url STRING"
    return spark.read.schema(schema).option("recursiveFileLookup", "true").parquet(posts_path).distinct()
