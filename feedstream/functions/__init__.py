"""Column expressions shared by the jobs.  All are built-in Spark expressions."""

from feedstream.functions.codec import (
    int64_from_bytes,
    int64_to_bytes,
    is_well_formed_utf8,
    utf8_bytes,
    utf8_text,
)
from feedstream.functions.json import is_json_string, parse_strict_json
from feedstream.functions.order import order_key, order_offset, order_partition
from feedstream.functions.render import change_line, post_card, record_line, trace_line
from feedstream.functions.time import hour_start, utc_date

__all__ = [
    "change_line",
    "hour_start",
    "int64_from_bytes",
    "int64_to_bytes",
    "is_json_string",
    "is_well_formed_utf8",
    "order_key",
    "order_offset",
    "order_partition",
    "parse_strict_json",
    "post_card",
    "record_line",
    "trace_line",
    "utc_date",
    "utf8_bytes",
    "utf8_text",
]
