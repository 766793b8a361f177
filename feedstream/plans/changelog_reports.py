"""Reports over the landed count changelog (table ``count_changelog``)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedstream.functions.render import change_line
from feedstream.operators import changelog as C
from feedstream.operators import records as R
from feedstream.schemas import COUNT_TABLE_LABEL
from feedstream.sources.tables import read_table

# Writer time at which ``counts_as_of`` rebuilds the table.
AS_OF_CUTOFF = dt.datetime(2026, 3, 16, 0, 0, 0, tzinfo=dt.timezone.utc)


def _changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return C.decode_changelog(read_table(spark, tables_dir, "count_changelog"))


def count_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed change rows: every upsert and delete, one per record."""
    return C.distinct_changes(_changes(spark, tables_dir)).select("partition", "offset", "key", "value")


def compact_changelog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each key's last record, deletes kept (batch form; the job writes it as a table)."""
    return C.compact(_changes(spark, tables_dir)).select("key", "partition", "offset", "value")


def count_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The latest-value count table: keys whose latest record is not a delete."""
    return C.latest_values(_changes(spark, tables_dir))


def tombstoned_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keys whose latest record deletes them, with the last count they held."""
    return C.tombstones(_changes(spark, tables_dir))


def count_regressions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records where a key's count falls below its previous record's count."""
    return C.regressions(_changes(spark, tables_dir))


def counts_as_of(spark: SparkSession, tables_dir: str, cutoff: dt.datetime = AS_OF_CUTOFF) -> DataFrame:
    """The latest-value table as it stood at writer time ``cutoff``."""
    return C.latest_values_as_of(_changes(spark, tables_dir), cutoff)


def count_change_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per key: changes, deletes, offset range and count range."""
    return C.change_stats(_changes(spark, tables_dir))


def changelog_recount_diff(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keys where the published count table and a recount of the post topic differ."""
    recounted = R.count_by_key(read_table(spark, tables_dir, "post_records"))
    published = C.latest_values(_changes(spark, tables_dir))
    return C.recount_diff(recounted, published).select("key", "recounted", "published")


def count_change_lines(spark: SparkSession, tables_dir: str, label: str = COUNT_TABLE_LABEL) -> DataFrame:
    """One labelled line per change of the count table (batch rendering)."""
    rows = C.distinct_changes(_changes(spark, tables_dir))
    return rows.select("partition", "offset", change_line(label, F.col("key"), F.col("value")).alias("line"))


# Reference SQL (DuckDB dialect, the landed tables as views named after them)
# stating what the changelog reports return.  ``changes`` is one row per
# changelog record with a non-NULL key, the value decoded from 8 big-endian bytes.
CHANGES_CTE = """
WITH changes AS (
  SELECT DISTINCT "partition", "offset", "timestamp", decode(key) AS key,
         (CASE WHEN u >= 9223372036854775808 THEN u::HUGEINT - 18446744073709551616
               ELSE u::HUGEINT END)::BIGINT AS value
  FROM (SELECT *, ('0x' || hex(value))::UBIGINT AS u FROM count_changelog)
  WHERE key IS NOT NULL
),
ordered AS (
  SELECT *, row_number() OVER (PARTITION BY key ORDER BY "offset" DESC, "partition" DESC) AS from_last
  FROM changes
)
"""

COUNT_CHANGES_SQL = CHANGES_CTE + 'SELECT "partition", "offset", key, value FROM changes'

COMPACTED_CHANGELOG_SQL = CHANGES_CTE + 'SELECT key, "partition", "offset", value FROM ordered WHERE from_last = 1'

LATEST_COUNTS_SQL = CHANGES_CTE + "SELECT key, value FROM ordered WHERE from_last = 1 AND value IS NOT NULL"

COUNTS_AS_OF_SQL = (
    CHANGES_CTE.replace(
        "WHERE key IS NOT NULL", "WHERE key IS NOT NULL AND \"timestamp\" <= TIMESTAMPTZ '2026-03-16 00:00:00+00'"
    )
    + "SELECT key, value FROM ordered WHERE from_last = 1 AND value IS NOT NULL"
)

TOMBSTONED_KEYS_SQL = (
    CHANGES_CTE
    + """
, kept AS (
  SELECT key, value AS last_value,
         row_number() OVER (PARTITION BY key ORDER BY "offset" DESC, "partition" DESC) AS from_last
  FROM changes WHERE value IS NOT NULL
)
SELECT o.key, o."partition", o."offset", k.last_value
FROM ordered o LEFT JOIN kept k ON k.key = o.key AND k.from_last = 1
WHERE o.from_last = 1 AND o.value IS NULL
"""
)

COUNT_REGRESSIONS_SQL = (
    CHANGES_CTE
    + """
, lagged AS (
  SELECT *, lag(value) OVER (PARTITION BY key ORDER BY "offset", "partition") AS previous_value FROM changes
)
SELECT "partition", "offset", key, previous_value, value FROM lagged WHERE value < previous_value
"""
)

COUNT_CHANGE_STATS_SQL = (
    CHANGES_CTE
    + """
SELECT key, count(*) AS changes, count(*) FILTER (WHERE value IS NULL) AS deletes,
       min("offset") AS first_offset, max("offset") AS last_offset,
       min(value) AS min_value, max(value) AS max_value
FROM changes GROUP BY key
"""
)

COUNT_CHANGE_LINES_SQL = (
    CHANGES_CTE
    + """
SELECT "partition", "offset",
       '[Reddit Post Count Table]: ' || key || ', ' || coalesce(value::VARCHAR, 'null') AS line
FROM changes
"""
)
