"""The clean claim chain and the provider dimension on hand-built feed rows."""

from __future__ import annotations

import datetime as dt

from claimsmith.operators.cleaning import SOURCE_ORDER, choose_versions, clean_claims, clean_providers, quarantine_missing_keys
from claimsmith.operators.marts import dim_providers, fact_claims, providers_with_claims, stage_claims
from claimsmith.operators import quality
from claimsmith.sources.feeds import CLAIM_FEED_SCHEMA, PROVIDER_FEED_SCHEMA, read_claim_feed

T0 = dt.datetime(2024, 4, 1, 5, 0)
T1 = dt.datetime(2024, 4, 2, 5, 0)

# Made-up claim rows: padded ids, lower-case codes, bad amounts and dates, a repeat and a newer version.
CLAIMS = [
    ("c1", "1", "1", "J20", "2024-01-01 23:59:00", "50000", "40000", "PAID", "2024-01-02 00:01:00", T0, "f0", T0),
    (" c2 ", " 1 ", "1", " i10 ", "2024-01-01", "49999.99", "0", " denied ", "2024-01-30", T0, "f0", T0),
    ("c3", "2", "2", "E11", "2024-02-01", "300", "100", "PAID", "2024-02-17", T0, "f0", T0),
    ("c4", "2", "2", "E11", "2024-02-01", "0", "0", "PENDING", None, T0, "f0", T0),
    ("c5", "3", None, "M54", "01/03/2024", "-10", "5", "PAID", "2024-03-05", T0, "f0", T0),
    ("c6", "3", "99", "K21", "2024-03-01", "abc", "1", "PENDING", "", T0, "f0", T0),
    ("c7", "x", "1", "N39", "2024-03-01", "100", "50", "PAID", "2024-03-02", T0, "f0", T0),
    (None, "4", "1", "R07", "2024-03-01", "100", "50", "PAID", "2024-03-02", T0, "f0", T0),
    ("c3", "2", "2", "E11", "2024-02-01", "300", "100", "PAID", "2024-02-17", T0, "f0", T0),
    ("c4", "2", "2", "E11", "2024-02-01", "0", "0", "PENDING", None, T0 - dt.timedelta(days=1), "f1", T1),
]
# Made-up provider extract rows; provider 3 has no claims.
PROVIDERS = [
    ("1", "halvel MD", "OB-GYN", "Briburg", "ga", "2020-01-01", T0),
    ("2", "Torlumgor Clinic", "psychiatry", "kelrosport", "WV", "01/02/2020", T0),
    ("3", "Bririgor Center", None, "Neithford", "OR", None, T0),
]


def _fact(spark):
    raw = spark.createDataFrame(CLAIMS, CLAIM_FEED_SCHEMA)
    return raw, fact_claims(stage_claims(clean_claims(raw, "2024-05-01 06:00:00")))


def test_clean_claims_values(spark):
    raw, _ = _fact(spark)
    clean = {r.claim_id: r for r in clean_claims(raw, "2024-05-01 06:00:00").collect()}
    assert sorted(clean) == ["c1", "c2", "c3", "c4", "c5", "c6"]
    assert clean["c1"].turnaround_days == 1 and clean["c1"].high_value_flag == 1
    assert clean["c2"].status == "DENIED" and clean["c2"].diagnosis == "I10" and clean["c2"].turnaround_days == 29
    assert abs(clean["c3"].reimbursement_ratio - 1 / 3) < 1e-12
    assert clean["c4"].reimbursement_ratio is None and clean["c4"].turnaround_days is None
    assert clean["c5"].claim_ts is None and clean["c5"].year is None and clean["c5"].provider_id is None
    assert clean["c6"].amount is None


def test_quarantine_reasons(spark):
    raw, _ = _fact(spark)
    reasons = sorted(((r.claim_id, r.reason) for r in quarantine_missing_keys(raw).collect()),
                     key=lambda t: (t[0] is not None, t[0] or ""))
    assert reasons == [(None, "missing_claim_id"), ("c7", "missing_member_id")]


def test_fact_ratio_and_checks(spark):
    _, fact = _fact(spark)
    ratio = {r.claim_id: r.reimbursement_ratio for r in fact.collect()}
    assert ratio["c3"] == 0.33 and ratio["c5"] == -0.5 and ratio["c4"] is None
    report = {r.check_name: r.failures for r in quality.quality_report(fact).collect()}
    assert report["not_null_amount"] == 1 and report["paid_within_amount"] == 1
    assert report["unique_claim_id"] == 0 and report["high_value_flagged"] == 0
    assert [r.claim_id for r in quality.check_paid_within_amount(fact).collect()] == ["c5"]
    assert sorted(r.claim_id for r in quality.bad_amount_sample(clean_claims(
        spark.createDataFrame(CLAIMS, CLAIM_FEED_SCHEMA), "2024-05-01 06:00:00")).collect()) == ["c4", "c5"]


def test_checks_fail_on_a_bad_fact(spark):
    _, fact = _fact(spark)
    bad = fact.unionByName(fact.filter("claim_id = 'c1'").withColumn("high_value_flag", fact.high_value_flag.substr(0, 0)))
    report = {r.check_name: (r.failures, r.passed) for r in quality.quality_report(bad).collect()}
    assert report["unique_claim_id"] == (1, False) and report["high_value_flagged"] == (1, False)
    assert [(r.claim_id, r.occurrences) for r in quality.check_unique(bad).collect()] == [("c1", 2)]


def test_dim_providers(spark):
    _, fact = _fact(spark)
    providers = clean_providers(spark.createDataFrame(PROVIDERS, PROVIDER_FEED_SCHEMA), T0)
    dim = {r.provider_id: r for r in dim_providers(providers, fact).collect()}
    assert (dim[1].total_claims, dim[1].avg_turnaround_days, dim[1].provider_risk_flag) == (2, 15.0, "LOW_RISK")
    assert (dim[2].total_claims, dim[2].avg_turnaround_days, dim[2].provider_risk_flag) == (2, 16.0, "HIGH_RISK")
    assert (dim[3].total_claims, dim[3].avg_turnaround_days, dim[3].provider_risk_flag) == (0, None, "LOW_RISK")
    assert dim[1].provider_name == "Halvel Md" and dim[1].speciality == "Ob-gyn" and dim[1].state == "GA"
    pairs = providers_with_claims(providers, fact).collect()
    assert len(pairs) == 5 and [r.claim_id for r in pairs if r.provider_id == 3] == [None]


def test_repeated_provider_row_counts_twice(spark):
    _, fact = _fact(spark)
    rows = PROVIDERS + [PROVIDERS[0]]
    providers = clean_providers(spark.createDataFrame(rows, PROVIDER_FEED_SCHEMA), T0)
    dim = {r.provider_id: r for r in dim_providers(providers, fact).collect()}
    assert dim[1].total_claims == 4 and dim[1].avg_turnaround_days == 15.0


def _steps(df, capsys) -> list[str]:
    """The steps of a plan, the last one first."""
    capsys.readouterr()
    df.explain()
    return [line.strip(" +-:*()0123456789").split(" ")[0] for line in capsys.readouterr().out.splitlines()]


def test_claims_are_dealt_by_key_before_they_are_sorted(spark, sf001, capsys):
    steps = _steps(choose_versions(read_claim_feed(spark, sf001), SOURCE_ORDER), capsys)
    assert "Sort" in steps and "Sort" not in steps[steps.index("Exchange") :]


def test_claims_delivered_once_go_before_distinct_values_are_counted(spark, sf001, capsys):
    raw = spark.createDataFrame(CLAIMS, CLAIM_FEED_SCHEMA)
    rows = {tuple(r) for r in quality.raw_duplicate_claims(raw).collect()}
    assert rows == {("c3", 2, 1, 1, T0, T0), ("c4", 2, 2, 2, T0, T1)}
    steps = _steps(quality.raw_duplicate_claims(read_claim_feed(spark, sf001)), capsys)
    assert "Window" in steps[steps.index("Expand") :]
