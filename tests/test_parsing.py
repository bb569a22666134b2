"""Parsing and measures on small hand-built rows, including odd ones."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from claimsmith.functions import parse_amount, parse_int, parse_timestamp, title_case
from claimsmith.functions.measures import fact_ratio, turnaround_days, value_bucket


def _one(spark, expr, values, typ="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {typ}")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_parse_int(spark):
    got = _one(spark, parse_int, ["12", " 7 ", "+5", "-3", "12.7", "x", "", None, "2147483648", "\t7", "007"])
    assert got == [12, 7, 5, -3, None, None, None, None, None, None, 7]


def test_parse_amount(spark):
    got = _one(
        spark,
        parse_amount,
        ["304.84", " 866.54 ", "50000.005", "2.675", "1,204.50", "$310.00", "N/A", "", None, "-977.90", "1e5", "-0.005"],
    )
    assert got == [304.84, 866.54, 50000.01, 2.68, None, None, None, None, None, -977.9, 100000.0, -0.01]


def test_parse_timestamp(spark):
    got = _one(
        spark,
        parse_timestamp,
        ["2024-01-05 10:11:12", "2024-01-05", "2024-02-30", "2024-01-05T10:11:12", " 2024-01-05", "01/03/2024",
         "2024-01-05 24:00:00", "2024-01-05 10:11:12.5", "", None],
    )
    assert got[:2] == [dt.datetime(2024, 1, 5, 10, 11, 12), dt.datetime(2024, 1, 5)]
    assert got[2:] == [None] * 8


def test_title_case(spark):
    got = _one(spark, title_case, ["ANNA-LEE o", "OB-GYN", "halvel MD", "  family  medicine ", None, ""])
    assert got == ["Anna-lee O", "Ob-gyn", "Halvel Md", "Family  Medicine", None, ""]


def test_turnaround_counts_midnights(spark):
    df = spark.createDataFrame(
        [(dt.datetime(2024, 1, 1, 23, 59), dt.datetime(2024, 1, 2, 0, 1)), (dt.datetime(2024, 1, 5), None)],
        "s timestamp, e timestamp",
    )
    assert [r[0] for r in df.select(turnaround_days("e", "s")).collect()] == [1, None]


def test_fact_ratio_and_bucket(spark):
    df = spark.createDataFrame([(100.0, 300.0), (5.0, -10.0), (0.0, 0.0), (1.0, None), (40000.0, 50000.0)],
                               "p double, a double")
    rows = df.select(fact_ratio("p", "a"), value_bucket("a")).collect()
    assert [r[0] for r in rows] == [0.33, -0.5, None, None, 0.8]
    assert [r[1] for r in rows] == ["NORMAL", "NORMAL", "NORMAL", "NORMAL", "HIGH"]
