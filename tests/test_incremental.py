"""Multi-run behaviour: batch merges, upserts, type-2 history and the append job."""

from __future__ import annotations

import datetime as dt
import tempfile

import pytest
from pyspark.sql import functions as F

from claimsmith.operators.incremental import newer_than, scd2_history, upsert
from claimsmith.plans import clean_zone
from claimsmith.plans.inputs import (
    clean_claims_df,
)
from claimsmith.operators.marts import member_claims_daily
from claimsmith.streaming.claims import ingest_claim_files, streamed_fact, streamed_rollup
from tests.compare import normalized


def _same(a, b):
    assert a.columns == b.columns or sorted(a.columns) == sorted(b.columns)
    cols = a.columns
    assert normalized(a.toPandas(), cols) == normalized(b.select(*cols).toPandas(), cols)


def test_upsert_rules(spark):
    t0, t1, t2 = (dt.datetime(2024, 1, d) for d in (1, 2, 3))
    target = spark.createDataFrame([("a", "PAID", t1), ("b", "PAID", t1)], "claim_id string, status string, ingestion_ts timestamp")
    incoming = spark.createDataFrame(
        [("a", "DENIED", t2), ("c", "PAID", t2), ("d", "PAID", t1), ("e", "PAID", t0)],
        "claim_id string, status string, ingestion_ts timestamp",
    )
    merged = upsert(target, newer_than(incoming, target))
    got = sorted((r.claim_id, r.status) for r in merged.collect())
    assert got == [("a", "DENIED"), ("b", "PAID"), ("c", "PAID")]
    again = upsert(merged, newer_than(incoming, merged))
    assert sorted((r.claim_id, r.status) for r in again.collect()) == got


def test_scd2_scenarios(spark):
    t1, t2, t3 = (dt.datetime(2024, m, 1, 6) for m in (1, 4, 7))
    # Made-up extract rows: member 1 ages, 2 loses its state, 3 renames only, 4 vanishes, 5 is new, 6 conflicts.
    rows = [
        (1, "A", 30, "CA", t1), (2, "B", 40, "NY", t1), (3, "C", 50, "TX", t1), (4, "D", 60, "WA", t1),
        (1, "A", 31, "CA", t2), (2, "B", 40, None, t2), (3, "Cc", 50, "TX", t2), (5, "E", 20, "OR", t2),
        (6, "F", 20, "OR", t2), (6, "F", 21, "OR", t2),
        (2, "B", 40, None, t3),
    ]
    df = spark.createDataFrame(rows, "member_id int, member_name string, age int, state string, extract_ts timestamp")
    hist = scd2_history(df, "member_id", ("state", "age"))
    got = sorted(((r.member_id, r.member_name, r.age, r.state, r.valid_from, r.valid_to) for r in hist.collect()),
                 key=lambda t: (t[0], t[4]))
    assert got == [
        (1, "A", 30, "CA", t1, t2), (1, "A", 31, "CA", t2, None),
        (2, "B", 40, "NY", t1, t2), (2, "B", 40, None, t2, None),
        (3, "C", 50, "TX", t1, None), (4, "D", 60, "WA", t1, None), (5, "E", 20, "OR", t2, None),
    ]


def test_append_equals_full_clean(spark, sf001):
    root = tempfile.mkdtemp(prefix="append-")
    runs = clean_zone.run_times_between(spark, sf001, 3)
    out = clean_zone.clean_claims_append(spark, sf001, runs, root)
    full = clean_claims_df(spark, sf001, runs[-1]).drop("ingestion_ts")
    _same(out.drop("ingestion_ts"), full)
    stamps = {r[0] for r in out.select(F.date_format("ingestion_ts", "yyyy-MM-dd HH:mm:ss.SSSSSS")).distinct().collect()}
    assert stamps <= set(runs)


def test_append_repeats_a_run_that_stopped_before_its_commit(spark, sf001, monkeypatch):
    runs = clean_zone.run_times_between(spark, sf001, 2)
    root = tempfile.mkdtemp(prefix="append-")
    whole = clean_zone.clean_claims_append(spark, sf001, runs, tempfile.mkdtemp(prefix="append-"))
    clean_zone.clean_claims_append(spark, sf001, runs[:1], root)
    with monkeypatch.context() as m:
        m.setattr(clean_zone.versions, "publish", lambda *a: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            clean_zone.clean_claims_append(spark, sf001, runs, root)
    _same(clean_zone.clean_claims_append(spark, sf001, runs, root), whole)
