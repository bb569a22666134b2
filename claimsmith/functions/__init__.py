"""Column builders.  All of them compile to built-in Spark expressions."""

from claimsmith.functions.parsing import (
    parse_amount,
    parse_date_midnight,
    parse_int,
    parse_timestamp,
    ts_literal,
    date_literal,
    title_case,
    trim_spaces,
    upper_code,
)
from claimsmith.functions.measures import (
    clean_ratio,
    days_between,
    fact_ratio,
    high_value_flag,
    high_value_text_flag,
    month_start,
    risk_flag,
    sum_of_money,
    to_cents,
    turnaround_days,
    value_bucket,
    version_key,
)

__all__ = [
    "clean_ratio",
    "days_between",
    "fact_ratio",
    "high_value_flag",
    "high_value_text_flag",
    "month_start",
    "parse_amount",
    "parse_date_midnight",
    "parse_int",
    "parse_timestamp",
    "ts_literal",
    "date_literal",
    "risk_flag",
    "title_case",
    "sum_of_money",
    "to_cents",
    "trim_spaces",
    "turnaround_days",
    "upper_code",
    "value_bucket",
    "version_key",
]
