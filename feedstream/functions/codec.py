"""Wire codecs for topic keys and values.

Keys and values travel as bytes.  Text is UTF-8; a malformed byte sequence is
replaced by U+FFFD, as a Java or Python string decoder does, and never makes
the row disappear.  Counts travel as 8 bytes, big-endian two's complement.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utf8_text(c: Column | str) -> Column:
    """Decode bytes as UTF-8, each malformed sequence becoming U+FFFD; NULL stays NULL."""
    return F.make_valid_utf8(_col(c).cast("string"))


def utf8_bytes(c: Column | str) -> Column:
    """Encode text as its UTF-8 bytes."""
    return _col(c).cast("binary")


def is_well_formed_utf8(c: Column | str) -> Column:
    """True when the bytes are well-formed UTF-8 (no overlong forms, surrogates,
    code points above U+10FFFF or cut-off sequences).  NULL counts as well-formed."""
    return F.coalesce(F.is_valid_utf8(_col(c).cast("string")), F.lit(True))


def int64_from_bytes(c: Column | str, what: str = "count value") -> Column:
    """Decode an 8-byte big-endian signed count.

    NULL stays NULL (a delete).  Any other length fails the job: a wrongly
    sized value must never be read as a delete.
    """
    b = _col(c)
    return (
        F.when(b.isNull(), F.lit(None).cast("bigint"))
        .when(F.octet_length(b) == 8, F.conv(F.hex(b), 16, -10).cast("bigint"))
        .otherwise(F.raise_error(F.concat(F.lit(f"{what} is not 8 bytes: "), F.hex(b))).cast("bigint"))
    )


def int64_to_bytes(c: Column | str) -> Column:
    """Encode a BIGINT as 8 bytes, big-endian two's complement; NULL stays NULL."""
    return F.unhex(F.lpad(F.hex(_col(c).cast("bigint")), 16, "0"))
