"""Bloom filters as tables of bitmaps, made and read with built-in functions.

A filter is broadcast, so its size is bounded; past about 10^8 keys more rows than
necessary pass it, and what follows still decides exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BITS_PER_KEY = 16
BUCKET_BITS = 1 << 15
#: 32 MB.
MAX_BITS = 1 << 28


def filter_bits(keys: int) -> int:
    """The number of bits for so many keys, a power of two."""
    bits = BUCKET_BITS
    while bits < min(MAX_BITS, BITS_PER_KEY * keys):
        bits *= 2
    return bits


def cell(key: Column, bits: int) -> Column:
    """The bit that stands for a key."""
    return F.pmod(F.xxhash64(key), F.lit(bits))


def bitmaps(cells: DataFrame) -> DataFrame:
    """The filter in which the bits in the column ``cell`` are set."""
    return cells.groupBy(F.bitmap_bucket_number("cell").alias("bucket")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position("cell")).alias("bitmap")
    )


def tested(df: DataFrame, key: Column, filter_table: DataFrame, bits: int) -> DataFrame:
    """``df`` with ``maybe``: false where the filter certainly lacks the key."""
    position = F.bitmap_bit_position(cell(key, bits))
    byte = F.conv(F.hex(F.substring("bitmap", F.floor(position / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    is_set = F.call_function("getbit", byte, (position % 8).cast("int")) == 1
    return (
        df.withColumn("bucket", F.bitmap_bucket_number(cell(key, bits)))
        .join(F.broadcast(filter_table), "bucket", "left")
        .withColumn("maybe", F.coalesce(is_set, F.lit(False)))
        .drop("bucket", "bitmap")
    )


def parted(df: DataFrame, key: str, keys: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The rows of ``df`` whose ``key`` may be in the same column of ``keys``, and those
    where it certainly isn't.  Only the first need a join, so the texts of the
    others are never shuffled.  ``keys`` is a saved table."""
    bits = filter_bits(keys.count())
    both = tested(df, F.col(key), bitmaps(keys.select(cell(F.col(key), bits).alias("cell"))), bits)
    return both.where("maybe").drop("maybe"), both.where("NOT maybe").drop("maybe")
