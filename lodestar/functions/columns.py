"""Column expressions shared by the jobs.

All of them are built-in Spark expressions, so they run inside whole-stage code
generation on the executors; no Python runs per row.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

# A word is a maximal run of ASCII letters, digits and underscore; every other
# character, accented letters and apostrophes included, separates words.
WORD_PATTERN = r"[A-Za-z0-9_]+"
# Tokens of graph lines are maximal runs of characters other than blank and tab.
TOKEN_PATTERN = r"[^ \t]+"
# An integer field: optional sign, then digits only (no blanks, no decimal point).
INTEGER_PATTERN = r"^[+-]?[0-9]+$"


def col_(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def raw_words(text: str | Column) -> Column:
    """Words of a text in their original case; null for null text.

    Lower-case them after exploding (``F.lower`` on the exploded column): a plain
    column expression is compiled into the generated code, where a lambda over
    the array would be interpreted row by row.
    """
    return F.regexp_extract_all(col_(text), F.lit(WORD_PATTERN), 0)


def tokens(text: str | Column) -> Column:
    """Blank- or tab-separated tokens; leading, trailing and doubled blanks add none."""
    return F.regexp_extract_all(col_(text), F.lit(TOKEN_PATTERN), 0)


def parse_integer(text: str | Column) -> Column:
    """A strict integer: null unless the whole text is a signed digit run that fits a long."""
    c = col_(text)
    return F.when(c.rlike(INTEGER_PATTERN), c.try_cast("bigint"))


def integer_list(token_array: Column) -> Column:
    """Tokens as longs, null where a token is not an integer."""
    return F.transform(token_array, lambda t: F.when(t.rlike(INTEGER_PATTERN), t.try_cast("bigint")))


def all_integers(int_array: Column) -> Column:
    return ~F.exists(int_array, lambda x: x.isNull())


def clean_currency(text: str | Column, scale: str = "decimal(18,2)") -> Column:
    """Drops every ``$`` and reads the rest as money; empty text gives null."""
    stripped = F.replace(col_(text), F.lit("$"), F.lit(""))
    return F.nullif(stripped, F.lit("")).try_cast(scale)


# Valid UTF-8 sequences, with one character for each byte.
_UTF8 = (r"[\x00-\x7F]++|[\xC2-\xDF][\x80-\xBF]|\xE0[\xA0-\xBF][\x80-\xBF]|[\xE1-\xEC\xEE\xEF][\x80-\xBF]{2}"
         r"|\xED[\x80-\x9F][\x80-\xBF]|\xF0[\x90-\xBF][\x80-\xBF]{2}|[\xF1-\xF3][\x80-\xBF]{3}|\xF4[\x80-\x8F][\x80-\xBF]{2}")


def decode_utf8(raw: str | Column) -> Column:
    """Bytes as text, with one U+FFFD for each byte that belongs to no valid character.

    Spark's own repair gives one for all bytes of a cut-off character. Here the bytes of a damaged
    text are read as Latin-1, so that a pattern can step over valid sequences and replace what is between them.
    """
    c = col_(raw)
    single = F.regexp_replace(F.decode(c, "ISO-8859-1"), rf"\G((?:{_UTF8})*+)[\x80-\xFF]", "$1\u00EF\u00BF\u00BD")
    return F.when(F.is_valid_utf8(c.cast("string")), c.cast("string")).otherwise(F.decode(F.encode(single, "ISO-8859-1"), "UTF-8"))


SALE_TIME_FORMAT = "MM/dd/yyyy HH:mm:ss"


def time_of(text: str | Column, ts_format: str = SALE_TIME_FORMAT) -> Column:
    """A time written as text, without a time zone; null where it does not parse."""
    raw = col_(text)
    return F.when(F.try_to_timestamp(raw, F.lit(ts_format)).isNotNull(), F.to_timestamp_ntz(raw, F.lit(ts_format)))


def day_of(ts: str | Column, ts_format: str | None = None) -> Column:
    """Calendar date of a timestamp, or with ``ts_format`` of a time written as text."""
    return F.to_date(time_of(ts, ts_format) if ts_format else col_(ts))


def month_of(ts: str | Column) -> Column:
    """First day of the calendar month of a timestamp."""
    return F.trunc(F.to_date(col_(ts)), "month")


def in_year(ts: str | Column, year: int, ts_format: str | None = None) -> Column:
    """``ts`` within a calendar year, written as a half-open range; with ``ts_format``, ``ts`` is text.

    A range on the raw column is offered to the Parquet reader as a pushed filter
    (row-group statistics skip whole groups); ``year(ts) = y`` would not be.
    """
    c = time_of(ts, ts_format) if ts_format else col_(ts)
    lo = F.lit(f"{int(year):04d}-01-01 00:00:00").cast("timestamp_ntz")
    hi = F.lit(f"{int(year) + 1:04d}-01-01 00:00:00").cast("timestamp_ntz")
    return (c >= lo) & (c < hi)


def in_period(ts: str | Column, start=None, end=None) -> Column:
    """``start <= ts < end``; either bound may be omitted. Null ``ts`` never qualifies."""
    c = col_(ts)
    cond = c.isNotNull()
    if start is not None:
        cond = cond & (c >= F.lit(str(start)).cast("timestamp_ntz"))
    if end is not None:
        cond = cond & (c < F.lit(str(end)).cast("timestamp_ntz"))
    return cond


def to_fahrenheit(tenths_celsius: str | Column) -> Column:
    """Tenths of a degree Celsius to degrees Fahrenheit, exact at two decimals.

    The factor is a decimal literal, so the arithmetic stays in decimal; a float
    literal would turn the result into a double.
    """
    return (col_(tenths_celsius).cast("decimal(20,0)") * F.lit(Decimal("0.18"))
            + F.lit(Decimal("32"))).cast("decimal(10,2)")


def truncated_mean(total: Column, count: Column) -> Column:
    """``total / count`` truncated toward zero as a long; null when ``count`` is 0.

    SQL ``div`` truncates toward zero (-7 div 2 = -3), where floor division would
    give -4.
    """
    return F.when(count > 0, F.call_function("div", total, count))


def int_divide(a: Column, b: Column) -> Column:
    """``a / b`` truncated toward zero as a long; null when ``b`` is 0."""
    return F.when(b != 0, F.call_function("div", a, b))
