"""Claim measures, flags and keys as Column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Business thresholds: a claim billed at or above this amount is high value;
# a provider whose mean turnaround exceeds this many days is high risk.
HIGH_VALUE_THRESHOLD = 50000
RISK_TURNAROUND_DAYS = 15


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def clean_ratio(paid: Column | str, amount: Column | str) -> Column:
    """Unrounded ``paid / amount``, only when amount is positive; else null."""
    p, a = _col(paid), _col(amount)
    return F.when((a > 0) & p.isNotNull(), p / a).cast("double")


def fact_ratio(paid: Column | str, amount: Column | str) -> Column:
    """``paid / amount`` rounded to 2 places; null at a zero or null amount.

    Unlike :func:`clean_ratio` a negative amount still gives a ratio.
    """
    p, a = _col(paid), _col(amount)
    return F.round(F.try_divide(p, F.when(a != 0, a)), 2).cast("double")


def high_value_flag(amount: Column | str, threshold: float = HIGH_VALUE_THRESHOLD) -> Column:
    """Int 1 at or above the threshold, else 0 (a null amount gives 0)."""
    return F.when(_col(amount) >= threshold, F.lit(1)).otherwise(F.lit(0)).cast("int")


def high_value_text_flag(amount: Column | str, threshold: float = HIGH_VALUE_THRESHOLD) -> Column:
    """Text ``'1'`` at or above the threshold, else ``'0'``, as the fact stores it."""
    return F.when(_col(amount) >= threshold, F.lit("1")).otherwise(F.lit("0"))


def value_bucket(amount: Column | str, threshold: float = HIGH_VALUE_THRESHOLD) -> Column:
    """``'HIGH'`` at or above the threshold, else ``'NORMAL'`` (null gives NORMAL)."""
    return F.when(_col(amount) >= threshold, F.lit("HIGH")).otherwise(F.lit("NORMAL"))


def turnaround_days(end: Column | str, start: Column | str) -> Column:
    """Calendar days between the UTC dates of two times; null when either is null."""
    return F.datediff(_col(end), _col(start)).cast("int")


def days_between(end: Column | str, start: Column | str) -> Column:
    """Calendar days from ``start`` to ``end`` (dates or times), may be negative."""
    return F.datediff(_col(end), _col(start)).cast("int")


def risk_flag(avg_days: Column | str, threshold: float = RISK_TURNAROUND_DAYS) -> Column:
    """``'HIGH_RISK'`` when strictly above the threshold, else ``'LOW_RISK'`` (null too)."""
    return F.when(_col(avg_days) > threshold, F.lit("HIGH_RISK")).otherwise(F.lit("LOW_RISK"))


def month_start(ts: Column | str) -> Column:
    """First day of the UTC calendar month of a time, as a date."""
    return F.trunc(F.to_date(_col(ts)), "month")


def to_cents(amount: Column | str) -> Column:
    """A cent-rounded double as an exact decimal; null for amounts too large for one."""
    return _col(amount).try_cast("decimal(28,2)")


def sum_of_money(amount: Column | str) -> Column:
    """The sum of cent-rounded doubles, exact and so independent of row order.

    Amounts of 1e26 and more, where a double has no cents, are summed apart as doubles.
    """
    cents = to_cents(amount)
    large = F.sum(F.when(cents.isNull(), _col(amount)))
    exact = F.sum(cents).cast("double")
    return F.when(large.isNull(), exact).otherwise(large + F.coalesce(exact, F.lit(0.0)))


def version_key(key: Column | str, valid_from: Column | str) -> Column:
    """Stable version surrogate: SHA-256 hex of ``key|yyyy-MM-dd HH:mm:ss.SSSSSS`` (UTC)."""
    text = F.concat(
        _col(key).cast("string"),
        F.lit("|"),
        F.date_format(_col(valid_from), "yyyy-MM-dd HH:mm:ss.SSSSSS"),
    )
    return F.sha2(text, 256)
