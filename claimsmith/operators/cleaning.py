"""Cleaning of the raw feeds.

Claims: normalize ids, codes and amounts, parse the two date texts, move
rows without a claim id or usable member id to quarantine, keep one
version per claim, then derive the claim measures.  Members and
providers: type and case-normalize every extract row, with no filter and
no dedupe (repeats are reported by checks instead).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from claimsmith.functions.measures import clean_ratio, high_value_flag, turnaround_days
from claimsmith.functions.parsing import (
    parse_amount,
    parse_date_midnight,
    parse_int,
    parse_timestamp,
    title_case,
    trim_spaces,
    upper_code,
    ts_literal,
)
from claimsmith.sources.feeds import CLAIM_FEED_COLUMNS

# Column order of the clean claim dataset.
CLEAN_CLAIM_COLUMNS = (
    "claim_id",
    "member_id",
    "provider_id",
    "diagnosis",
    "claim_ts",
    "amount",
    "paid_amt",
    "status",
    "adjudicated_ts",
    "reimbursement_ratio",
    "turnaround_days",
    "high_value_flag",
    "ingestion_ts",
    "year",
    "month",
    "claim_date",
    "adjudicated_date",
)
CLEAN_MEMBER_COLUMNS = (
    "member_id",
    "member_name",
    "age",
    "gender",
    "state",
    "join_date",
    "join_ts",
    "ingestion_ts",
    "join_year",
    "join_month",
    "extract_ts",
)
CLEAN_PROVIDER_COLUMNS = (
    "provider_id",
    "provider_name",
    "speciality",
    "city",
    "state",
    "join_date",
    "join_ts",
    "ingestion_ts",
    "join_year",
    "join_month",
    "extract_ts",
)


def normalize_claims(raw: DataFrame) -> DataFrame:
    """Trim ids, type member/provider ids, upper-case codes and statuses, parse amounts to cents."""
    return raw.withColumns(
        {
            "claim_id": trim_spaces("claim_id"),
            "member_id": parse_int("member_id"),
            "provider_id": parse_int("provider_id"),
            "diagnosis": upper_code("diagnosis"),
            "amount": parse_amount("amount"),
            "paid_amt": parse_amount("paid_amt"),
            "status": upper_code("status"),
        }
    )


def parse_claim_dates(df: DataFrame) -> DataFrame:
    """Add ``claim_ts`` and ``adjudicated_ts`` parsed from the raw date texts."""
    return df.withColumns(
        {
            "claim_ts": parse_timestamp("claim_date"),
            "adjudicated_ts": parse_timestamp("adjudicated_date"),
        }
    )


def quarantine_missing_keys(raw: DataFrame) -> DataFrame:
    """Raw rows that lack a claim id or a usable member id, with the reason."""
    reason = (
        F.when(trim_spaces("claim_id").isNull(), F.lit("missing_claim_id"))
        .when(parse_int("member_id").isNull(), F.lit("missing_member_id"))
    )
    return raw.withColumn("reason", reason).filter(F.col("reason").isNotNull())


def keep_latest(df: DataFrame, key: str | Sequence[str | Column], order: Sequence[Column]) -> DataFrame:
    """One row per key: the first by ``order``.

    Rows are dealt out by key before they are sorted.  Few keys repeat, so
    sorting each input split first would drop little and hold a whole split
    in memory.
    """
    keys = {f"_key{i}": F.col(k) if isinstance(k, str) else k for i, k in enumerate([key] if isinstance(key, str) else key)}
    w = Window.partitionBy(*keys).orderBy(*order)
    dealt = df.withColumns(keys).repartition(*keys)
    return dealt.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") == 1).drop("_rn", *keys)


def has_keys() -> Column:
    """Whether a raw row has a claim id and a usable member id."""
    return trim_spaces("claim_id").isNotNull() & parse_int("member_id").isNotNull()


def version_order(*times: str) -> list[Column]:
    """Raw rows from the greatest to the least by the given times, then by every raw column; nulls are lowest."""
    return [F.col(c).desc_nulls_last() for c in dict.fromkeys((*times, *CLAIM_FEED_COLUMNS))]


#: Version orders over raw rows: of the clean zone, and of the fact that is merged landing by landing.
SOURCE_ORDER = ("source_ts", "landed_ts")
LANDING_ORDER = ("landed_ts", "source_ts")


def newest_raw_rows(raw: DataFrame, order: Sequence[str], per: Sequence[Column | str] = ()) -> DataFrame:
    """The greatest raw row of each claim, and of each value of ``per``; rows without keys take no part."""
    return keep_latest(raw.filter(has_keys()), [trim_spaces("claim_id"), *per], version_order(*order))


def choose_versions(raw: DataFrame, order: Sequence[str], per: Sequence[Column | str] = ()) -> DataFrame:
    """The greatest raw row of each claim, and of each value of ``per``, parsed only after the choice.

    Only the raw columns are shuffled and sorted.
    """
    return parse_claim_dates(normalize_claims(newest_raw_rows(raw, order, per)))


def add_claim_measures(df: DataFrame) -> DataFrame:
    """Unrounded reimbursement ratio, int high-value flag and turnaround days."""
    return df.withColumns(
        {
            "reimbursement_ratio": clean_ratio("paid_amt", "amount"),
            "high_value_flag": high_value_flag("amount"),
            "turnaround_days": turnaround_days("adjudicated_ts", "claim_ts"),
        }
    )


def shape_clean_claims(df: DataFrame, run_ts: object) -> DataFrame:
    """Derive measures, stamp the run and add the year/month partition columns."""
    return (
        add_claim_measures(df)
        .withColumns(
            {
                "ingestion_ts": ts_literal(run_ts),
                "year": F.year("claim_ts").cast("int"),
                "month": F.month("claim_ts").cast("int"),
            }
        )
        .select(*CLEAN_CLAIM_COLUMNS)
    )


def clean_claims(raw: DataFrame, run_ts: object) -> DataFrame:
    """The clean claim zone's rows: one version per claim, stamped with ``run_ts``."""
    return shape_clean_claims(choose_versions(raw, SOURCE_ORDER), run_ts)


def clean_members(raw: DataFrame, run_ts: object) -> DataFrame:
    """Type and normalize every member extract row; no filter, no dedupe."""
    return (
        raw.withColumns(
            {
                "member_id": parse_int("member_id"),
                "member_name": title_case("member_name"),
                "age": parse_int("age"),
                "gender": upper_code("gender"),
                "state": upper_code("state"),
                "join_ts": parse_date_midnight("join_date"),
                "ingestion_ts": ts_literal(run_ts),
            }
        )
        .withColumns({"join_year": F.year("join_ts").cast("int"), "join_month": F.month("join_ts").cast("int")})
        .select(*CLEAN_MEMBER_COLUMNS)
    )


def clean_providers(raw: DataFrame, run_ts: object) -> DataFrame:
    """Type and normalize every provider extract row; no filter, no dedupe."""
    return (
        raw.withColumns(
            {
                "provider_id": parse_int("provider_id"),
                "provider_name": title_case("provider_name"),
                "speciality": title_case("speciality"),
                "city": upper_code("city"),
                "state": upper_code("state"),
                "join_ts": parse_date_midnight("join_date"),
                "ingestion_ts": ts_literal(run_ts),
            }
        )
        .withColumns({"join_year": F.year("join_ts").cast("int"), "join_month": F.month("join_ts").cast("int")})
        .select(*CLEAN_PROVIDER_COLUMNS)
    )


def latest_extract(feed: DataFrame, ts_col: str = "extract_ts") -> DataFrame:
    """Rows of the newest extract: a semi join to the single greatest extract time.

    The one-row side is broadcast, so the feed is scanned without a shuffle.
    """
    newest = feed.agg(F.max(ts_col).alias("_newest"))
    return feed.join(F.broadcast(newest), F.col(ts_col) == F.col("_newest"), "left_semi")
