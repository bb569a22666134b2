"""Shared inputs of the jobs: cleaned feeds, the claim fact and the histories.

Each builder returns a lazy DataFrame so a job's whole chain, from the
Parquet scan to its result, is one Catalyst plan: filters and column
pruning reach the scan, and only what the result needs is shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimsmith.operators.cleaning import (
    LANDING_ORDER,
    choose_versions,
    clean_claims,
    clean_members,
    clean_providers,
    latest_extract,
    shape_clean_claims,
)
from claimsmith.operators.incremental import scd2_history
from claimsmith.operators.marts import fact_claims, stage_claims
from claimsmith.session import ensure_utc
from claimsmith.sources.feeds import (
    CLAIM_FEED,
    MEMBER_FEED,
    PROVIDER_FEED,
    latest_load_time,
    read_claim_feed,
    read_member_feed,
    read_provider_feed,
)

# Columns the claim fact's version tables keep for tracked history.
MEMBER_TRACKED = ("state", "age")
PROVIDER_TRACKED = ("speciality", "city", "state")
MEMBER_HISTORY_COLUMNS = (
    "member_id",
    "member_name",
    "age",
    "gender",
    "state",
    "join_ts",
    "ingestion_ts",
    "join_year",
    "join_month",
    "valid_from",
    "valid_to",
)
PROVIDER_HISTORY_COLUMNS = (
    "provider_id",
    "provider_name",
    "speciality",
    "city",
    "state",
    "join_ts",
    "ingestion_ts",
    "join_year",
    "join_month",
    "valid_from",
    "valid_to",
)


def default_run_ts(spark: SparkSession, data_dir: str, feeds=(CLAIM_FEED,)) -> str:
    """The run time used when none is given: when the last input row landed (UTC text)."""
    return latest_load_time(spark, data_dir, tuple(feeds))


def landed_by(feed: DataFrame, until: object | None, col: str) -> DataFrame:
    """Feed rows loaded at or before ``until`` (all rows when it is None)."""
    from claimsmith.functions.parsing import ts_literal

    return feed if until is None else feed.filter(F.col(col) <= ts_literal(until))


def clean_claims_df(spark: SparkSession, data_dir: str, run_ts: object | None = None,
                    until: object | None = None) -> DataFrame:
    ensure_utc(spark)
    run_ts = run_ts if run_ts is not None else default_run_ts(spark, data_dir)
    return clean_claims(landed_by(read_claim_feed(spark, data_dir), until, "landed_ts"), run_ts)


def staged_claims_df(spark: SparkSession, data_dir: str, run_ts: object | None = None) -> DataFrame:
    return stage_claims(clean_claims_df(spark, data_dir, run_ts))


def fct_claims_df(spark: SparkSession, data_dir: str, run_ts: object | None = None) -> DataFrame:
    """The claim fact as a first, full build from the clean zone."""
    return fact_claims(staged_claims_df(spark, data_dir, run_ts))


def fact_from_prepared(prepared: DataFrame) -> DataFrame:
    """Shape chosen prepared claim rows as fact rows stamped with their landing time."""
    return fact_claims(stage_claims(shape_clean_claims(prepared, F.col("landed_ts"))))


def incremental_fact_df(spark: SparkSession, data_dir: str, landed_until: object | None = None) -> DataFrame:
    """The batch-merged fact in closed form, over rows landed at or before ``landed_until``.

    Merging landing batches in order keeps, per claim, the key-passing row
    with the greatest landing time (then source time, then raw columns),
    stamped with that landing time; one ranking window computes the same
    rows without a loop over batches.
    """
    ensure_utc(spark)
    raw = landed_by(read_claim_feed(spark, data_dir), landed_until, "landed_ts")
    return fact_from_prepared(choose_versions(raw, LANDING_ORDER))


def clean_members_df(spark: SparkSession, data_dir: str, run_ts: object | None = None,
                     until: object | None = None) -> DataFrame:
    ensure_utc(spark)
    run_ts = run_ts if run_ts is not None else default_run_ts(spark, data_dir, (MEMBER_FEED,))
    return clean_members(landed_by(read_member_feed(spark, data_dir), until, "extract_ts"), run_ts)


def clean_providers_df(spark: SparkSession, data_dir: str, run_ts: object | None = None,
                       until: object | None = None) -> DataFrame:
    ensure_utc(spark)
    run_ts = run_ts if run_ts is not None else default_run_ts(spark, data_dir, (PROVIDER_FEED,))
    return clean_providers(landed_by(read_provider_feed(spark, data_dir), until, "extract_ts"), run_ts)


def current_providers_df(spark: SparkSession, data_dir: str) -> DataFrame:
    """Provider rows of the latest extract, cleaned, not deduplicated."""
    ensure_utc(spark)
    feed = latest_extract(read_provider_feed(spark, data_dir))
    return clean_providers(feed, F.col("extract_ts"))


def extract_rows(cleaned: DataFrame) -> DataFrame:
    """Cleaned extract rows stamped with their own extract time, as history applies them.

    The raw join date goes: copies that spell it differently hold the same values.
    """
    return cleaned.drop("join_date").withColumn("ingestion_ts", F.col("extract_ts"))


def member_history_df(spark: SparkSession, data_dir: str) -> DataFrame:
    """Type-2 member history over every extract, tracking state and age."""
    ensure_utc(spark)
    rows = extract_rows(clean_members(read_member_feed(spark, data_dir), F.col("extract_ts")))
    return scd2_history(rows, "member_id", MEMBER_TRACKED).select(
        *MEMBER_HISTORY_COLUMNS
    )


def provider_history_df(spark: SparkSession, data_dir: str) -> DataFrame:
    """Type-2 provider history over every extract, tracking speciality, city and state."""
    ensure_utc(spark)
    rows = extract_rows(clean_providers(read_provider_feed(spark, data_dir), F.col("extract_ts")))
    return scd2_history(rows, "provider_id", PROVIDER_TRACKED).select(
        *PROVIDER_HISTORY_COLUMNS
    )


__all__ = [
    "clean_claims_df",
    "clean_members_df",
    "clean_providers_df",
    "current_providers_df",
    "default_run_ts",
    "fct_claims_df",
    "incremental_fact_df",
    "member_history_df",
    "provider_history_df",
    "staged_claims_df",
]
