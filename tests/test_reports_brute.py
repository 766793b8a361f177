"""Every batch report equals its brute-force Python version on real and odd tables."""

from __future__ import annotations

import json

import pytest

from feedstream.plans import changelog_reports, counter_reports, listing_reports, post_topic_reports, topic_health
from tests import brute
from tests.conftest import data_dir

CASES = [
    (listing_reports.posts_per_subreddit, brute.r_posts_per_subreddit),
    (listing_reports.listing_posts, brute.r_listing_posts),
    (listing_reports.poll_summary, brute.r_poll_summary),
    (listing_reports.posts_per_poll_subreddit, brute.r_posts_per_poll_subreddit),
    (listing_reports.daily_subreddit_sightings, brute.r_daily_subreddit_sightings),
    (listing_reports.distinct_posts_per_subreddit, brute.r_distinct_posts_per_subreddit),
    (listing_reports.post_sightings, brute.r_post_sightings),
    (listing_reports.post_rank_stats, brute.r_post_rank_stats),
    (listing_reports.new_posts_per_poll, brute.r_new_posts_per_poll),
    (listing_reports.poll_gaps, brute.r_poll_gaps),
    (listing_reports.repeated_poll_bodies, brute.r_repeated_poll_bodies),
    (post_topic_reports.count_by_key, brute.r_count_by_key),
    (post_topic_reports.count_updates, brute.r_count_updates),
    (post_topic_reports.top_subreddits, brute.r_top_subreddits),
    (post_topic_reports.topic_replay_from_offsets, brute.r_topic_replay_from_offsets),
    (post_topic_reports.hourly_key_counts, brute.r_hourly_key_counts),
    (post_topic_reports.key_first_last_seen, brute.r_key_first_last_seen),
    (post_topic_reports.decode_topic_records, brute.r_decode_topic_records),
    (post_topic_reports.distinct_landed_records, brute.r_dedupe_landed_records),
    (post_topic_reports.decode_post_messages, brute.r_decode_post_messages),
    (post_topic_reports.post_message_rejects, brute.r_post_message_rejects),
    (post_topic_reports.latest_post_by_key, brute.r_latest_post_by_key),
    (post_topic_reports.trace_lines, brute.r_record_trace_lines),
    (post_topic_reports.key_value_mismatch, brute.r_key_value_mismatch),
    (post_topic_reports.invalid_utf8_records, brute.r_invalid_utf8_records),
    (post_topic_reports.subreddit_case_variants, brute.r_subreddit_case_variants),
    (post_topic_reports.partition_skew, brute.r_partition_skew),
    (post_topic_reports.late_records, brute.r_late_records),
    (changelog_reports.count_changes, brute.r_count_changes),
    (changelog_reports.compact_changelog, brute.r_compact_changelog),
    (changelog_reports.count_table, brute.r_count_table),
    (changelog_reports.tombstoned_keys, brute.r_tombstoned_keys),
    (changelog_reports.count_regressions, brute.r_count_regressions),
    (changelog_reports.counts_as_of, brute.r_counts_as_of),
    (changelog_reports.count_change_stats, brute.r_count_change_stats),
    (changelog_reports.changelog_recount_diff, brute.r_changelog_recount_diff),
    (changelog_reports.count_change_lines, brute.r_count_change_lines),
    (listing_reports.post_listing_stays, brute.r_post_listing_stays),
    (post_topic_reports.posts_with_published_count, brute.r_posts_with_published_count),
    (post_topic_reports.subreddit_title_terms, brute.r_subreddit_title_terms),
    (post_topic_reports.trending_subreddits, brute.r_trending_subreddits),
    (post_topic_reports.overcounted_subreddits, brute.r_overcounted_subreddits),
    (post_topic_reports.story_spread, brute.r_story_spread),
    (topic_health.undelivered_posts, brute.r_undelivered_posts),
    (counter_reports.counter_lines, brute.r_counter_lines),
    (counter_reports.counter_stray_records, brute.r_counter_stray_records),
]

DATASETS = ["sf0.01", "odd"]


@pytest.mark.parametrize("dataset", DATASETS)
@pytest.mark.parametrize("plan,expected", CASES, ids=[c[0].__name__ for c in CASES])
def test_report_matches_brute_force(spark, dataset, plan, expected):
    d = data_dir(dataset)
    got = brute.normalize_rows(tuple(r) for r in plan(spark, d).collect())
    want = brute.normalize_rows(expected(d))
    assert len(got) == len(want)
    assert got == want


def _json_rows(rows, json_index):
    out = []
    for r in rows:
        r = list(r)
        r[json_index] = json.loads(r[json_index])
        out.append(r)
    return out


@pytest.mark.parametrize("dataset", DATASETS)
def test_listing_children_match(spark, dataset):
    d = data_dir(dataset)
    got = _json_rows(listing_reports.listing_children(spark, d).collect(), 3)
    assert brute.normalize_rows(got) == brute.normalize_rows(brute.r_listing_children(d))


@pytest.mark.parametrize("dataset", DATASETS)
def test_listing_rejects_match(spark, dataset):
    d = data_dir(dataset)
    got = []
    for r in listing_reports.listing_rejects(spark, d).collect():
        r = list(r)
        if r[2] == "bad_post":
            r[3] = json.loads(r[3])
        got.append(r)
    assert brute.normalize_rows(got) == brute.normalize_rows(brute.r_listing_rejects(d))


@pytest.mark.parametrize("dataset", DATASETS)
def test_approximate_reports_within_bounds(spark, dataset):
    d = data_dir(dataset)
    exact_keys = brute.r_approx_distinct_keys_exact(d)
    est = post_topic_reports.approx_distinct_keys(spark, d).collect()[0][0]
    assert abs(est - exact_keys) <= 0.02 * exact_keys

    exact = {k: u for k, _, u in brute.r_distinct_posts_per_subreddit(d)}
    got = dict(listing_reports.approx_distinct_posts_per_subreddit(spark, d).collect())
    assert set(got) == set(exact)
    for k, n in exact.items():
        assert abs(got[k] - n) <= 0.05 * n

    counts = brute.count_by_key(d)
    n = sum(counts.values())
    heavy = dict(post_topic_reports.approx_heavy_subreddits(spark, d).collect())
    for k, c in counts.items():
        if c >= 0.01 * n:
            assert k in heavy
        if c < 0.005 * n:
            assert k not in heavy
    for k, est in heavy.items():
        assert abs(est - counts[k]) <= 0.001 * n


@pytest.mark.parametrize("dataset", DATASETS)
@pytest.mark.parametrize(
    "plan,expected",
    [
        ("daily_topic_volume", brute.r_daily_topic_volume),
        ("partition_offset_ranges", brute.r_partition_offset_ranges),
        ("key_partition_conflicts", brute.r_key_partition_conflicts),
        ("reject_summary", brute.r_reject_summary),
    ],
)
def test_topic_health_matches_brute_force(spark, dataset, plan, expected):
    from feedstream.plans import topic_health

    d = data_dir(dataset)
    got = brute.normalize_rows(tuple(r) for r in getattr(topic_health, plan)(spark, d).collect())
    assert got == brute.normalize_rows(expected(d))


def test_repeated_poll_bodies_where_they_occur(spark):
    d = data_dir("sf0.1")
    got = brute.normalize_rows(tuple(r) for r in listing_reports.repeated_poll_bodies(spark, d).collect())
    want = brute.normalize_rows(brute.r_repeated_poll_bodies(d))
    assert want and got == want


def test_replay_from_per_partition_positions(spark):
    from collections import Counter

    d = data_dir("sf0.01")
    starts = {p: 5_000_010_000 + 1000 * p for p in range(6)}
    got = dict(post_topic_reports.topic_replay_from_offsets(spark, d, starts).collect())
    want = Counter(brute.dec(r["key"]) for r in brute.counted(d) if r["offset"] >= starts[r["partition"]])
    assert got == dict(want)
