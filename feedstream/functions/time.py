"""UTC calendar arithmetic that does not depend on the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_US_PER_DAY = 86_400_000_000
_US_PER_HOUR = 3_600_000_000


def _whole(ts: Column, unit: int) -> Column:
    """Microseconds since 1970 up to the start of the unit that holds a timestamp."""
    micros = F.unix_micros(ts)
    return micros - F.pmod(micros, F.lit(unit))


def utc_date(ts: Column | str) -> Column:
    """The UTC calendar date of a timestamp."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.date_from_unix_date(F.call_function("div", _whole(c, _US_PER_DAY), F.lit(_US_PER_DAY)).cast("int"))


def hour_start(ts: Column | str) -> Column:
    """Start of the UTC hour [start, start + 1 hour) holding a timestamp."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.timestamp_micros(_whole(c, _US_PER_HOUR))
