"""Jobs that follow landed rows, over small made-up feeds and against plain computations on the test tables."""

from __future__ import annotations

import datetime as dt
import tempfile
from collections import Counter

import pytest
from pyspark.sql import functions as F

from claimsmith.operators import quality, reports, tracking
from claimsmith.sources.feeds import CLAIM_FEED_SCHEMA


def time(month: int, day: int = 1, hour: int = 0, year: int = 2024) -> dt.datetime:
    return dt.datetime(year, month, day, hour)


def claim(claim_id, landed, source=None, member="1", provider="7", diagnosis="e78", date="2024-01-05", amount="100", paid="50",
          status="PAID", adjudicated=None, file=None):
    """One made-up feed row."""
    return (claim_id, member, provider, diagnosis, date, amount, paid, status, adjudicated, source or landed, file or f"f{landed:%m%d}", landed)


@pytest.fixture(scope="module")
def feed(spark):
    rows = [
        claim("A", time(1, 5), status="PENDING", paid="0"),
        claim("A", time(1, 5), status="PENDING", paid="0"),  # sent twice in one file
        claim(" A", time(3, 2), status=" paid ", paid="80.00"),
        claim("A", time(3, 9), status="PAID", paid="80", date="2024-01-05 11:00:00"),  # nothing really changes
        claim("A", time(5, 9), source=time(2), status="VOID", date="2024-02-01"),  # lands last, but was emitted earlier
        claim("B", time(1, 6), amount="x", paid=None, date="05/01/2024"),
        claim("B", time(5, 1), amount="0.10", paid=None, date="05/01/2024"),
        claim("b", time(3, 2), member="no"),
        claim(None, time(3, 2)), claim(None, time(3, 2)),
        claim("", time(3, 2), amount="0.20", paid=None, date=None),
    ]
    return spark.createDataFrame(rows, CLAIM_FEED_SCHEMA).repartition(3)


def test_version_changes(feed):
    got = {(r.claim_id, r.version): tuple(r)[4:] for r in tracking.version_changes(feed).collect()}
    first, second = dt.date(2024, 1, 5), dt.date(2024, 2, 1)
    assert got == {
        ("A", 2): ("PENDING", "VOID", 0.0, 50.0, first, second, True, True, True),
        ("A", 3): ("VOID", "PAID", 50.0, 80.0, second, first, True, True, True),
    }


def test_repeated_billing(spark):
    rows = [("b", 1, 2, "X", time(1, 1, 9), 0.1, None), ("a", 1, 2, "X", time(1, 1, 23), 0.2, None), ("c", 1, 2, "X", time(1, 2), 5.0, 1.0),
            ("d", 1, None, "X", time(1, 1), 5.0, 1.0), ("e", 1, None, "X", time(1, 1), 5.0, 1.0)]
    staged = spark.createDataFrame(rows, "claim_id string, member_id int, provider_id int, diagnosis string, claim_ts timestamp, amount double, paid_amt double")
    assert [tuple(r) for r in reports.repeated_billing(staged).collect()] == [(1, 2, "X", dt.date(2024, 1, 1), 2, ["a", "b"], 0.3, None)]


def test_column_quality(spark):
    rows = [("1", time(1, 3)), (" ", time(1, 4)), (None, time(1, 5)), ("x", time(2)), ("+3 ", time(2))]
    feed = spark.createDataFrame(rows, "id string, at timestamp").withColumn("name", F.col("id"))
    got = {tuple(r) for r in quality.column_quality(feed, "t", "at", {"id": F.expr("try_cast(trim(id) as int)"), "name": None}).collect()}
    jan, feb = dt.date(2024, 1, 1), dt.date(2024, 2, 1)
    assert got == {("t", "id", jan, 3, 2, 0), ("t", "id", feb, 2, 0, 1), ("t", "name", jan, 3, 2, 0), ("t", "name", feb, 2, 0, 0)}


def same(a, b) -> bool:
    columns = sorted(a.columns)
    return Counter(map(tuple, a.select(columns).collect())) == Counter(map(tuple, b.select(columns).collect()))
