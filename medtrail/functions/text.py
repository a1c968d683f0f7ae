"""Text column helpers: whole-string regex matching, positional splitting and
integer code normalisation. All are built-in Spark expressions, so they stay
inside whole-stage code generation."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

INT32_MIN = -(2**31)
INT32_MAX = 2**31 - 1


def has_value(c: Column) -> Column:
    """True when a field holds a value: neither NULL nor empty text."""
    return c.isNotNull() & (c != F.lit(""))


def full_match(c: Column, pattern: str) -> Column:
    """True when the whole text matches `pattern`.

    Anchored with \\A and \\z so that alternations must cover the whole
    value and a trailing newline is not accepted.
    """
    return c.rlike(r"\A(?:" + pattern + r")\z")


def literal_pattern(pattern: str) -> str | None:
    """The literal a pattern stands for, when it has no regex syntax.

    Lets callers turn a full-match on a plain id into an equality that Parquet
    can push down.
    """
    special = set(".^$*+?()[]{}|\\")
    if pattern and not any(ch in special for ch in pattern):
        return pattern
    return None


def split_fields(line: Column, sep: str, drop_trailing_empty: bool) -> Column:
    """Split a line on a one-character separator, quotes giving no protection.

    With `drop_trailing_empty`, empty fields at the end of the line do not
    count, as with Java's String.split: a line of separators only has no fields.
    """
    sep_re = "\\" + sep if sep in "|.^$*+?()[]{}\\" else sep
    if not drop_trailing_empty:
        return F.split(line, sep_re, -1)
    trimmed = F.regexp_replace(line, "(?:" + sep_re + r")+\z", "")
    return F.when(trimmed == F.lit(""), F.array().cast("array<string>")).otherwise(
        F.split(trimmed, sep_re, -1)
    )


def field(fields: Column, i: int) -> Column:
    """Field i (0-based) of a split line, NULL when the line is shorter."""
    return F.get(fields, i)


def unquote(c: Column) -> Column:
    """Delete every double quote from a field."""
    return F.regexp_replace(c, '"', "")


def int32_text(c: Column) -> Column:
    """Plain decimal text of a signed 32-bit integer code, else NULL.

    The whole field must match [+-]?[0-9]+; leading zeros and '+' are removed
    ('0001234' gives '1234'), and values outside the 32-bit range give NULL.
    Spaces, decimals and other text give NULL.
    """
    digits = F.regexp_extract(c, r"\A[+-]?0*([0-9]+)\z", 1)
    sign = F.regexp_extract(c, r"\A([+-]?)[0-9]+\z", 1)
    ok = c.rlike(r"\A[+-]?[0-9]+\z") & (F.length(digits) <= 10)
    value = F.when(ok, F.concat(sign, digits).cast("bigint"))
    return F.when(
        value.between(INT32_MIN, INT32_MAX), value.cast("string")
    )


def year_of(day: Column) -> Column:
    """Calendar year of a service day: its first four characters, as text."""
    return F.substring(day, 1, 4)


def calendar_day(day: Column) -> Column:
    """The service day as a date when it is a real yyyyMMdd day, else NULL."""
    parsed = F.try_to_date(day, "yyyyMMdd")
    real = day.rlike(r"\A[0-9]{8}\z") & (F.date_format(parsed, "yyyyMMdd") == day)
    return F.when(real, parsed)
