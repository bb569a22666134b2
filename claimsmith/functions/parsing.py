"""Parsing of raw feed text into typed values.

The feeds deliver every value as text.  Parsing never raises: text that
does not have the accepted shape becomes null, so one bad row cannot fail
a run (Spark 4 runs with ANSI mode on, so every cast here is a ``try_``
form guarded by a regular expression that states the accepted shape).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted shapes of raw text; unlike $, \z does not also match before a final line break.
INT_PATTERN = r"^[+-]?[0-9]+\z"
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
DATETIME_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"
DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"

# Formats tried in order when a claim or adjudication time is parsed.
TIMESTAMP_FORMATS = ("yyyy-MM-dd HH:mm:ss", "yyyy-MM-dd")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_spaces(c: Column | str) -> Column:
    """Strip leading and trailing U+0020 only; tabs and other white space stay."""
    return F.trim(_col(c))


def upper_code(c: Column | str) -> Column:
    """Trim spaces and upper-case with full Unicode case mapping."""
    return F.upper(trim_spaces(c))


def parse_int(c: Column | str) -> Column:
    """Trimmed text of an optional sign and decimal digits in 32-bit range, else null."""
    t = trim_spaces(c)
    return F.when(t.rlike(INT_PATTERN), t.try_cast("int")).cast("int")


def parse_amount(c: Column | str) -> Column:
    """Trimmed decimal text rounded to cents, halves away from zero, as a double.

    The rounding happens on the written decimal (through a decimal type),
    so ``50000.005`` gives ``50000.01``.  Values too large for the decimal
    type fall back to rounding the double.  Thousands separators, currency
    signs, words and empty text give null.
    """
    t = trim_spaces(c)
    exact = F.round(t.try_cast("decimal(38,18)"), 2).cast("double")
    wide = F.round(t.try_cast("double"), 2)
    value = F.coalesce(exact, wide)
    return F.when(t.rlike(DECIMAL_PATTERN) & ~F.isnan(value) & (F.abs(value) != F.lit(float("inf"))), value).cast(
        "double"
    )


def parse_timestamp(c: Column | str) -> Column:
    """First of ``yyyy-MM-dd HH:mm:ss`` then ``yyyy-MM-dd``; anything else is null.

    The whole text must have the shape (no surrounding spaces, no ``T``,
    no fractional seconds) and name a valid calendar date and time.  The
    result is read in the session time zone, which the jobs pin to UTC.
    """
    t = _col(c)
    full = F.when(t.rlike(DATETIME_PATTERN), F.try_to_timestamp(t, F.lit(TIMESTAMP_FORMATS[0])))
    day = F.when(t.rlike(DATE_PATTERN), F.try_to_timestamp(t, F.lit(TIMESTAMP_FORMATS[1])))
    return F.coalesce(full, day).cast("timestamp")


def parse_date_midnight(c: Column | str) -> Column:
    """Midnight of a whole-text ``yyyy-MM-dd`` date, else null (texts with a time are null)."""
    t = _col(c)
    return F.when(t.rlike(DATE_PATTERN), F.try_to_timestamp(t, F.lit("yyyy-MM-dd"))).cast("timestamp")


def title_case(c: Column | str) -> Column:
    """Trim, lower-case, then upper-case the first character and each one after a space.

    ``'ANNA-LEE o'`` gives ``'Anna-lee O'`` and ``'OB-GYN'`` gives ``'Ob-gyn'``:
    only spaces start a word.  Runs of spaces are kept as they are.
    """
    t = F.lower(trim_spaces(c))
    words = F.split(t, " ", -1)
    capped = F.transform(words, lambda w: F.concat(F.upper(F.substring(w, 1, 1)), F.substring(w, 2, 1 << 30)))
    return F.when(t.isNotNull(), F.array_join(capped, " "))


def ts_literal(value: object) -> Column:
    """A timestamp literal from UTC text or a ``datetime`` (naive ones are taken as UTC); None gives null."""
    import datetime as _dt

    if value is None:
        return F.lit(None).cast("timestamp")
    if isinstance(value, Column):
        return value.cast("timestamp")
    if isinstance(value, _dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(_dt.timezone.utc).replace(tzinfo=None)
        value = value.strftime("%Y-%m-%d %H:%M:%S.%f")
    elif isinstance(value, _dt.date):
        value = value.strftime("%Y-%m-%d")
    return F.to_timestamp(F.lit(str(value)))


def date_literal(value: object) -> Column:
    """A date literal from ``yyyy-MM-dd`` text, a ``date`` or a ``datetime``."""
    import datetime as _dt

    if isinstance(value, Column):
        return F.to_date(value)
    if isinstance(value, _dt.datetime):
        return F.to_date(ts_literal(value))
    if isinstance(value, _dt.date):
        value = value.strftime("%Y-%m-%d")
    return F.to_date(F.lit(str(value)))
