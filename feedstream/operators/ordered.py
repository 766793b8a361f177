"""Order-dependent aggregates that never put a whole key into one task.

A plain window partitioned by key sends every record of a key to one task.
One key may hold a third of a topic, so the functions here split each group
into buckets that are contiguous in the order (offset ranges), work inside
each bucket, and carry what a bucket needs from the buckets before it through
a small per-bucket table:

* running count:   row number in the bucket + records in earlier buckets
* running maximum: maximum earlier in the bucket, or in earlier buckets
* running sum:     sum earlier in the bucket + sums of earlier buckets
* previous record: the row before in the bucket, or the last row of the
  nearest earlier bucket

The per-bucket table has one row per (group, bucket), so its size grows with
the key space and the order range, not with the records.  An order without a
group key, such as all polls by fetch time, is one group.  Buckets depend on a
row's own values alone, so every part of a plan agrees on them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Width of an offset bucket.  A (key, bucket) holds at most this many offsets
# per topic partition, which bounds the rows one window task sorts.
DEFAULT_OFFSET_BUCKET = 1 << 16

_BUCKET = "_bucket"


def offset_bucket(offset: str = "offset", width: int = DEFAULT_OFFSET_BUCKET) -> Column:
    """Bucket number of an offset: offsets [b * width, (b + 1) * width) share bucket b."""
    return F.expr(f"`{offset}` div {int(width)}")


def _group_window(by: Sequence[str]):
    return Window.partitionBy(*by) if by else Window.partitionBy()


def running_count(
    df: DataFrame, by: Sequence[str], order: Sequence[str], bucket: Column, name: str = "count"
) -> DataFrame:
    """Add ``name`` = 1-based position of each row within its ``by`` group in ``order``.

    ``bucket`` must be non-decreasing in ``order`` within a group.
    """
    rows = df.withColumn(_BUCKET, bucket).where(F.col(_BUCKET).isNotNull())
    in_bucket = Window.partitionBy(*by, _BUCKET).orderBy(*order)
    numbered = rows.withColumn("_n", F.row_number().over(in_bucket))
    sizes = rows.groupBy(*by, _BUCKET).agg(F.count(F.lit(1)).alias("_size"))
    before = sizes.select(
        *by,
        _BUCKET,
        F.coalesce(
            F.sum("_size").over(
                _group_window(by).orderBy(_BUCKET).rowsBetween(Window.unboundedPreceding, -1)
            ),
            F.lit(0),
        ).alias("_before"),
    )
    return (
        numbered.join(before, [*by, _BUCKET], "inner")
        .withColumn(name, (F.col("_n") + F.col("_before")).cast("bigint"))
        .drop("_n", "_before", _BUCKET)
    )


def running_max_before(
    df: DataFrame, by: Sequence[str], order_col: str, bucket: Column, value: str, name: str
) -> DataFrame:
    """Add ``name`` = maximum of ``value`` over rows of the group with a smaller ``order_col``.

    Rows sharing ``order_col`` do not see each other.  NULL when there is none.
    """
    rows = df.withColumn(_BUCKET, bucket).where(F.col(_BUCKET).isNotNull())
    in_bucket = (
        Window.partitionBy(*by, _BUCKET).orderBy(order_col).rangeBetween(Window.unboundedPreceding, -1)
    )
    within = rows.withColumn("_within", F.max(value).over(in_bucket))
    bucket_max = within.groupBy(*by, _BUCKET).agg(F.max(value).alias("_bmax"))
    earlier = bucket_max.select(
        *by,
        _BUCKET,
        F.max("_bmax")
        .over(_group_window(by).orderBy(_BUCKET).rowsBetween(Window.unboundedPreceding, -1))
        .alias("_earlier"),
    )
    return (
        within.join(earlier, [*by, _BUCKET], "inner")
        .withColumn(name, F.greatest("_within", "_earlier"))
        .drop("_within", "_earlier", _BUCKET)
    )


def running_sum_before(
    df: DataFrame, by: Sequence[str], order_col: str, bucket: Column, value: str, name: str
) -> DataFrame:
    """Add ``name`` = sum of ``value`` over rows of the group with a smaller ``order_col``, 0 for none."""
    rows = df.withColumn(_BUCKET, bucket).where(F.col(_BUCKET).isNotNull())
    in_bucket = (
        Window.partitionBy(*by, _BUCKET).orderBy(order_col).rangeBetween(Window.unboundedPreceding, -1)
    )
    earlier = rows.groupBy(*by, _BUCKET).agg(F.sum(value).alias("_bsum")).select(
        *by,
        _BUCKET,
        F.sum("_bsum")
        .over(_group_window(by).orderBy(_BUCKET).rowsBetween(Window.unboundedPreceding, -1))
        .alias("_earlier"),
    )
    nothing = F.lit(0).cast("bigint")
    return (
        rows.withColumn("_within", F.sum(value).over(in_bucket))
        .join(earlier, [*by, _BUCKET], "inner")
        .withColumn(name, F.coalesce("_within", nothing) + F.coalesce("_earlier", nothing))
        .drop("_within", "_earlier", _BUCKET)
    )


def with_previous(
    df: DataFrame,
    by: Sequence[str],
    order: Sequence[str],
    bucket: Column,
    carry: Sequence[str],
    prefix: str = "previous_",
) -> DataFrame:
    """Add ``prefix + c`` for each ``c`` in ``carry``: its value on the row just
    before in ``order`` within the ``by`` group (NULL for the first row), and
    ``prefix + "exists"``, whether there is such a row."""
    rows = df.withColumn(_BUCKET, bucket).where(F.col(_BUCKET).isNotNull())
    in_bucket = Window.partitionBy(*by, _BUCKET).orderBy(*order)
    lagged = rows.select(
        "*",
        F.row_number().over(in_bucket).alias("_rn"),
        *[F.lag(c).over(in_bucket).alias(f"_lag_{c}") for c in carry],
    )
    last = lagged.groupBy(*by, _BUCKET).agg(
        F.max_by(F.struct(*carry), F.struct(*order)).alias("_last")
    )
    carried = last.select(
        *by, _BUCKET, F.lag("_last").over(_group_window(by).orderBy(_BUCKET)).alias("_prev_last")
    )
    out = lagged.join(carried, [*by, _BUCKET], "inner")
    first = F.col("_rn") == 1
    for c in carry:
        out = out.withColumn(prefix + c, F.when(first, F.col("_prev_last").getField(c)).otherwise(F.col(f"_lag_{c}")))
    out = out.withColumn(prefix + "exists", ~first | F.col("_prev_last").isNotNull())
    return out.drop("_rn", "_prev_last", _BUCKET, *[f"_lag_{c}" for c in carry])
