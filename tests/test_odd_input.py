"""Input at the edge of what the feeds promise: empty feeds, line breaks, huge amounts, white space."""

from __future__ import annotations

import tempfile

from claimsmith.functions.measures import sum_of_money
from claimsmith.functions.parsing import parse_amount, parse_int, parse_timestamp
from claimsmith.plans import runs


def test_text_ending_in_a_line_break_is_no_number_or_date(spark):
    row = spark.createDataFrame([("12\n", "2024-01-01\n")], "n string, t string")
    assert row.select(parse_int("n"), parse_amount("n"), parse_timestamp("t")).first() == (None, None, None)


def test_huge_amounts_are_summed(spark):
    rows = spark.createDataFrame([("a", 1e40), ("a", 0.5), ("b", 0.1), ("b", 0.2), ("c", None)], "k string, v double")
    got = {r.k: r.s for r in rows.groupBy("k").agg(sum_of_money("v").alias("s")).collect()}
    assert got == {"a": 1e40, "b": 0.3, "c": None}


def test_daily_run_before_anything_landed_reports_no_rows(spark, sf001):
    counts = runs.daily_claims_run(spark, sf001, "2000-01-01 00:00:00").collect()
    assert counts and all(r["rows"] == 0 for r in counts)
