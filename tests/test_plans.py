"""Physical plans have the shape the jobs are designed for."""

from __future__ import annotations

import inspect
import re

import pytest

from feedstream.operators import listings
from feedstream.plans import changelog_reports, counter_reports, listing_reports, post_topic_reports, topic_health
from feedstream.sources.topics import Topic
from tests.conftest import data_dir

REPORTS = [
    fn
    for mod in (listing_reports, post_topic_reports, changelog_reports, counter_reports, topic_health)
    for name, fn in inspect.getmembers(mod, inspect.isfunction)
    if fn.__module__ == mod.__name__ and not name.startswith(("_", "is_"))
]


def final_plan(df) -> str:
    df.collect()
    plan = df._jdf.queryExecution().executedPlan().toString()
    # Adaptive plans print the final plan first, then the initial plan.
    return plan.split("== Initial Plan ==")[0]


def exchanges(plan: str) -> int:
    return len(re.findall(r"Exchange (hashpartitioning|rangepartitioning|SinglePartition|RoundRobin)", plan))


@pytest.mark.parametrize("report", REPORTS, ids=[f.__name__ for f in REPORTS])
def test_no_python_in_plans(spark, report):
    plan = final_plan(report(spark, data_dir("sf0.001")))
    assert not re.search(r"EvalPython|PythonUDF|FlatMapGroupsInPandas|MapInPandas", plan)


def test_listing_unnesting_does_not_shuffle(spark):
    for report in (listing_reports.listing_posts, listing_reports.listing_children, listing_reports.poll_summary):
        assert exchanges(final_plan(report(spark, data_dir("sf0.001")))) == 0


def test_counting_ships_positions_then_partial_counts(spark):
    plan = final_plan(post_topic_reports.count_by_key(spark, data_dir("sf0.001")))
    assert exchanges(plan) == 2
    assert "partial_count" in plan


def test_latest_values_use_hash_aggregates(spark):
    for report in (changelog_reports.count_table, changelog_reports.compact_changelog, changelog_reports.tombstoned_keys):
        plan = final_plan(report(spark, data_dir("sf0.001")))
        assert "SortAggregate" not in plan and "HashAggregate" in plan


def test_posts_are_not_carried_through_aggregates(spark):
    plan = final_plan(post_topic_reports.latest_post_by_key(spark, data_dir("sf0.001")))
    assert "SortAggregate" not in plan and "parse_json" not in plan


def test_listings_are_parsed_once(spark):
    for report in (listing_reports.new_posts_per_poll, listing_reports.post_listing_stays):
        assert "parse_json" not in final_plan(report(spark, data_dir("sf0.001")))
    parsed = final_plan(listings.posts_by_poll(listing_reports._polls(spark, data_dir("sf0.001"))))
    assert parsed.count("Scan parquet") == 1


def test_offset_filter_reaches_the_scan(spark):
    df = post_topic_reports.topic_replay_from_offsets(spark, data_dir("sf0.001"))
    assert re.search(r"PushedFilters: \[[^\]]*GreaterThanOrEqual\(offset,5000010000\)", final_plan(df))


def test_kafka_transport_uses_the_kafka_source(spark):
    topic = Topic("reddit-posts", kafka={"kafka.bootstrap.servers": "broker:9092"})
    with pytest.raises(Exception, match="(?i)kafka"):
        topic.read(spark).collect()
    with pytest.raises(ValueError):
        Topic("reddit-posts")


def test_ingest_does_not_shuffle(spark):
    from feedstream.sources.tables import read_table
    from feedstream.streaming.ingest import ingest_frames

    records, rejects = ingest_frames(read_table(spark, data_dir("sf0.001"), "listing_polls"))
    assert exchanges(final_plan(records)) == 0
    assert exchanges(final_plan(rejects)) == 0


def test_cutoff_reaches_the_scan_and_only_needed_columns_are_read(spark):
    plan = final_plan(changelog_reports.counts_as_of(spark, data_dir("sf0.001")))
    assert re.search(r"PushedFilters: \[[^\]]*LessThanOrEqual\(timestamp,", plan)
    plan = final_plan(post_topic_reports.count_by_key(spark, data_dir("sf0.001")))
    read = re.search(r"ReadSchema: struct<([^>]*)>", plan).group(1)
    assert "timestamp" not in read and "topic" not in read
