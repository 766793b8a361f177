"""Numbers that the counter topic never received."""

from __future__ import annotations

import random

import duckdb
import pytest

from feedstream.operators.counter import lost_numbers
from feedstream.plans import counter_reports
from tests import brute
from tests.conftest import data_dir


def found(spark, numbers, **options):
    rows = spark.createDataFrame([(n,) for n in numbers], "number long")
    return sorted(map(tuple, lost_numbers(rows, **options).collect()))


@pytest.mark.parametrize("seed", range(3))
def test_same_as_counting_every_number(spark, seed):
    rng = random.Random(seed)
    numbers = [n for _ in range(4) for n in range(1, rng.randrange(2, 90)) if rng.random() < 0.8]
    assert found(spark, numbers, bucket_width=16) == sorted(brute.lost_numbers(numbers))


def test_a_huge_number_is_one_range(spark):
    assert found(spark, [1, 2, 2, 4, 2147483647]) == [(1, 1, 1), (3, 3, 1), (5, 2147483646, 1)]
    assert found(spark, [3]) == [(1, 2, 1)] and found(spark, []) == []


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_report_matches_reference_sql(spark, dataset):
    con = duckdb.connect()
    con.execute(f"CREATE VIEW counter_records AS SELECT * FROM read_parquet('{data_dir(dataset)}/counter_records.parquet')")
    want = con.execute(counter_reports.COUNTER_LOSSES_SQL).fetchall()
    got = counter_reports.counter_losses(spark, data_dir(dataset)).collect()
    assert sorted(map(tuple, got)) == sorted(want)
