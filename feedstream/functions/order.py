"""Record order within a keyed topic.

Records of a key are ordered by offset, ties across partitions by partition.
Both fit one DECIMAL(38,0) sort key, so "latest record" aggregates stay
fixed-width hash aggregates instead of sorting by a struct.  Topic partitions
are numbered below 2^31.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_SHIFT = 2147483648  # 2^31: one slot per possible partition number


def order_key(offset: str = "offset", partition: str = "partition") -> Column:
    """Sort key of a record: offset first, then partition."""
    return (
        F.col(offset).cast("decimal(20,0)") * F.lit(_SHIFT).cast("decimal(11,0)")
        + F.col(partition).cast("decimal(11,0)")
    ).cast("decimal(38,0)")


def order_offset(o: Column | str) -> Column:
    """Offset part of an ``order_key``."""
    c = F.col(o) if isinstance(o, str) else o
    return F.floor(c / F.lit(_SHIFT)).cast("bigint")


def order_partition(o: Column | str) -> Column:
    """Partition part of an ``order_key``."""
    c = F.col(o) if isinstance(o, str) else o
    return (c - F.floor(c / F.lit(_SHIFT)) * F.lit(_SHIFT)).cast("int")
