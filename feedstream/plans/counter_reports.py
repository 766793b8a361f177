"""Reports over the landed demo counter topic (table ``counter_records``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedstream.functions.codec import utf8_bytes
from feedstream.functions.render import record_line
from feedstream.operators import records as R
from feedstream.operators.counter import lost_numbers
from feedstream.schemas import COUNTER_KEY
from feedstream.sources.tables import read_table

# A counter value: ASCII digits, no sign, blanks or leading zero (anchored with \A and \z,
# because "$" also matches before a final newline).
COUNTER_VALUE_PATTERN = r"\A(0|[1-9][0-9]*)\z"


def _records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "counter_records")


def counter_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One metadata line per record (batch rendering)."""
    rows = R.decode_records(R.distinct_records(_records(spark, tables_dir), "topic", "key", "value"))
    return rows.select(
        "partition", "offset", record_line(F.col("topic"), F.col("partition"), F.col("key"), F.col("value")).alias("line")
    )


def is_counter_record(key: str = "key", value: str = "value"):
    """True for a record the counter writer sent: key ``testKey`` and a decimal count."""
    text = F.col(value).cast("string")
    return (
        F.coalesce(F.col(key) == utf8_bytes(F.lit(COUNTER_KEY)), F.lit(False))
        & F.coalesce(F.is_valid_utf8(text) & text.rlike(COUNTER_VALUE_PATTERN), F.lit(False))
    )


def counter_stray_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records on the counter topic that the counter writer did not send."""
    rows = R.distinct_records(_records(spark, tables_dir), "key", "value").where(~is_counter_record())
    return R.decode_records(rows).select("partition", "offset", "key", "value")


def counter_losses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ranges of numbers that the counter writer must have sent but the topic never
    received, with the least number of lost sends of each."""
    rows = R.distinct_records(_records(spark, tables_dir), "key", "value").where(is_counter_record())
    numbers = rows.select(F.expr("try_cast(CAST(value AS STRING) AS INT)").cast("bigint").alias("number"))
    return lost_numbers(numbers.where("number > 0")).select(
        F.col("first_number").cast("int"), F.col("last_number").cast("int"), "lost"
    )


# Reference SQL (DuckDB dialect): numbers that fewer messages hold than some larger number,
# in ranges.  Writes out every number up to the largest.
COUNTER_LOSSES_SQL = """
WITH m AS (
  SELECT decode(value)::BIGINT AS n
  FROM (SELECT DISTINCT "partition", "offset", key, value FROM counter_records)
  WHERE decode(key) = 'testKey' AND regexp_full_match(decode(value), '[1-9][0-9]{0,8}')),
r AS (SELECT n, count(m.n) AS received FROM (SELECT unnest(range(1, (SELECT max(n) + 1 FROM m))) AS n) LEFT JOIN m USING (n) GROUP BY n),
l AS (SELECT n, max(received) OVER (ORDER BY n DESC) - received AS lost FROM r),
g AS (SELECT n, lost, n - row_number() OVER (PARTITION BY lost ORDER BY n) AS run FROM l WHERE lost > 0)
SELECT min(n)::INT AS first_number, max(n)::INT AS last_number, lost FROM g GROUP BY lost, run
"""

# Reference SQL (DuckDB dialect): one metadata line per distinct counter record.
COUNTER_LINES_SQL = """
SELECT "partition", "offset",
       'Topic: ' || topic || ', Partition: ' || "partition" || ',Key:' || coalesce(decode(key), 'null')
       || ', Value: ' || coalesce(decode(value), 'null') || ', ' AS line
FROM (SELECT DISTINCT topic, "partition", "offset", key, value FROM counter_records)
"""

# Reference SQL (DuckDB dialect): every distinct counter record republished to partition 0.
REPUBLISHED_COUNTER_RECORDS_SQL = """
SELECT DISTINCT "partition" AS source_partition, "offset" AS source_offset, 0 AS "partition", key, value
FROM counter_records
"""
