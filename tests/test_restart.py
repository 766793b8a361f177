"""The count job, stopped and resumed between landings, ends at the batch recount."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from feedstream.operators import changelog as C
from feedstream.operators.records import count_by_key
from feedstream.schemas import COUNT_TOPIC, POST_TOPIC
from feedstream.sources.tables import read_table
from feedstream.sources.topics import Topic
from feedstream.streaming import await_all
from feedstream.streaming.counting import start_post_count
from tests.conftest import data_dir


@pytest.mark.parametrize("dataset", ["sf0.001", "odd"])
def test_restarted_counts_equal_recount(spark, scratch, dataset):
    records = read_table(spark, data_dir(dataset), "post_records")
    repeat_from, middle = records.approxQuantile("offset", [0.4, 0.5], 0.001)
    offset = F.col("offset")
    # The second landing repeats the end of the first, as landing at least once does.
    landings = [offset < middle, offset >= repeat_from]
    posts, changelog = Topic(POST_TOPIC, path=f"{scratch}/landing"), Topic(COUNT_TOPIC, path=f"{scratch}/counts", partitions=3)
    for i, landed in enumerate(landings):
        records.where(landed).repartition(4).write.parquet(f"{scratch}/landing/{i}")
        await_all(start_post_count(spark, posts, changelog, None, f"{scratch}/checkpoint", max_files_per_trigger=2))
    latest = C.latest_values(C.decode_changelog(changelog.read(spark)))
    assert dict(latest.collect()) == dict(count_by_key(records).collect())
