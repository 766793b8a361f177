"""Strict JSON over Spark's VARIANT type.

``try_parse_json`` already rejects duplicate member names, single quotes,
comments, bare words and unescaped control characters, but it stops at the
end of the first value and ignores whatever follows.  Strict parsing wraps the
text in an array: ``[text]`` must parse to exactly one element, which rejects
any trailing text except one that starts by closing the wrapper; that case is
caught by scanning ``[text`` without the closing bracket, which is only
complete when the text itself closes early.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _wrapped(text: Column) -> Column:
    return F.try_parse_json(F.concat(F.lit("["), text, F.lit("]")))


def _closes_early(text: Column) -> Column:
    # Only text holding a "]" can close the wrapper early, so the second scan
    # runs on few rows.
    scan = F.json_array_length(F.concat(F.lit("["), text)).isNotNull()
    return F.when(F.instr(text, "]") > 0, scan).otherwise(F.lit(False))


def _strict(wrapped: Column, closes_early: Column) -> Column:
    first = F.try_variant_get(wrapped, "$[0]", "variant")
    single = F.try_variant_get(wrapped, "$[1]", "variant").isNull()
    return F.when(first.isNotNull() & single & ~closes_early, first)


def parse_strict_json(text: Column) -> Column:
    """Parse strict JSON text to VARIANT; NULL for NULL, invalid or trailing text.

    As one expression the parse may be evaluated more than once per row when
    the optimizer inlines it; ``with_strict_json`` parses exactly once.
    """
    return _strict(_wrapped(text), _closes_early(text))


def with_strict_json(df: DataFrame, text: str, out: str) -> DataFrame:
    """Add ``out``: the strict JSON value of column ``text`` (VARIANT, NULL when invalid).

    The parse runs inside a one-row generator, so it is evaluated once per row:
    filters on the result cannot be pushed below it and projections cannot
    copy the parse into several expressions.
    """
    staged = df.select(
        "*",
        F.inline(
            F.array(F.struct(_wrapped(F.col(text)).alias("_wrapped"), _closes_early(F.col(text)).alias("_closes")))
        ),
    )
    # The document is bound the same way, so later expressions read it
    # instead of cutting it out of the wrapper again.
    return bind(staged, out, _strict(F.col("_wrapped"), F.col("_closes"))).drop("_wrapped", "_closes")


def bind(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Add column ``name`` evaluated once per row (behind a one-row generator)."""
    return df.select("*", F.explode(F.array(value)).alias(name))


def is_json_string(doc: Column, path: str) -> Column:
    """True when ``path`` exists in ``doc`` and holds a JSON string; never NULL."""
    member = F.try_variant_get(doc, path, "variant")
    return F.coalesce(F.schema_of_variant(member) == F.lit("STRING"), F.lit(False))


def string_at(doc: Column, path: str) -> Column:
    """The string at ``path`` with escapes resolved (use after ``is_json_string``)."""
    return F.try_variant_get(doc, path, "string")
