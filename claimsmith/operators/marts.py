"""Staging, the claim fact, and the dimensional and daily marts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimsmith.functions.measures import (
    fact_ratio,
    high_value_text_flag,
    risk_flag,
    sum_of_money,
    value_bucket,
)

STAGED_CLAIM_COLUMNS = (
    "claim_id",
    "member_id",
    "provider_id",
    "diagnosis",
    "claim_ts",
    "amount",
    "paid_amt",
    "status",
    "reimbursement_ratio",
    "turnaround_days",
    "claim_value_bucket",
    "high_value_flag",
    "ingestion_ts",
    "year",
    "month",
)
FACT_COLUMNS = (
    "claim_id",
    "member_id",
    "provider_id",
    "claim_ts",
    "amount",
    "paid_amt",
    "reimbursement_ratio",
    "turnaround_days",
    "claim_value_bucket",
    "high_value_flag",
    "status",
    "ingestion_ts",
)
STAGED_MEMBER_COLUMNS = (
    "member_id",
    "member_name",
    "age",
    "gender",
    "state",
    "join_ts",
    "ingestion_ts",
    "join_year",
    "join_month",
)
STAGED_PROVIDER_COLUMNS = (
    "provider_id",
    "provider_name",
    "speciality",
    "city",
    "state",
    "join_ts",
    "ingestion_ts",
    "join_year",
    "join_month",
)
PROVIDER_ATTRIBUTES = ("provider_id", "provider_name", "speciality", "city", "state")


def stage_claims(clean: DataFrame) -> DataFrame:
    """Staged claim shape: drop the adjudication time and raw texts, add the value bucket."""
    return clean.withColumn("claim_value_bucket", value_bucket("amount")).select(*STAGED_CLAIM_COLUMNS)


def stage_members(clean: DataFrame) -> DataFrame:
    return clean.select(*STAGED_MEMBER_COLUMNS)


def stage_providers(clean: DataFrame) -> DataFrame:
    return clean.select(*STAGED_PROVIDER_COLUMNS)


def fact_claims(staged: DataFrame) -> DataFrame:
    """Claim fact: rounded per-claim ratio, value bucket and text high-value flag."""
    return staged.withColumns(
        {
            "reimbursement_ratio": fact_ratio("paid_amt", "amount"),
            "claim_value_bucket": value_bucket("amount"),
            "high_value_flag": high_value_text_flag("amount"),
        }
    ).select(*FACT_COLUMNS)


def exact_sum(col: str) -> F.Column:
    """Sum of a cent-rounded double, exact (decimal) and so independent of row order."""
    return sum_of_money(col)


def exact_mean_of_cents(col: str) -> F.Column:
    """Mean of a cent-rounded double over non-null values: exact sum / count."""
    return (sum_of_money(col) / F.count(col)).cast("double")


def member_claims_daily(fact: DataFrame) -> DataFrame:
    """Per member and UTC claim day: count, billed and paid sums, mean rounded ratio."""
    return (
        fact.groupBy("member_id", F.to_date("claim_ts").alias("claim_date"))
        .agg(
            F.count(F.lit(1)).alias("total_claims"),
            exact_sum("amount").alias("total_claimed_amount"),
            exact_sum("paid_amt").alias("total_paid_amount"),
            exact_mean_of_cents("reimbursement_ratio").alias("avg_reimbursement_ratio"),
        )
    )


def providers_with_claims(providers: DataFrame, fact: DataFrame) -> DataFrame:
    """Each provider row paired with its fact claims; idle providers once with null claims.

    Written as an inner join plus the providers without claims, rather than
    one left outer join, so the claim side (where a hospital system can
    hold a third of all rows) can be split by adaptive skew handling or
    left unshuffled when the provider side is broadcast.
    """
    prov = providers.select(*PROVIDER_ATTRIBUTES)
    claims = fact.select("provider_id", "claim_id", "amount", "status", "turnaround_days").filter(
        F.col("provider_id").isNotNull()
    )
    matched = claims.join(prov, "provider_id")
    with_claims = claims.select("provider_id").distinct()
    idle = prov.join(with_claims, "provider_id", "left_anti").withColumns(
        {
            "claim_id": F.lit(None).cast("string"),
            "amount": F.lit(None).cast("double"),
            "status": F.lit(None).cast("string"),
            "turnaround_days": F.lit(None).cast("int"),
        }
    )
    cols = [*PROVIDER_ATTRIBUTES, "claim_id", "amount", "status", "turnaround_days"]
    return matched.select(*cols).unionByName(idle.select(*cols))


def dim_providers(providers: DataFrame, fact: DataFrame) -> DataFrame:
    """Provider dimension: claim count, mean turnaround days, risk flag; idle providers kept.

    Claims are aggregated per provider before the join (partial
    aggregation absorbs the hot provider map-side), so the join sees one
    row per provider.  A provider row repeated in the extract still counts
    its claims once per copy, as a row-level join would.
    """
    per_provider = (
        fact.filter(F.col("provider_id").isNotNull())
        .groupBy("provider_id")
        .agg(
            F.count(F.lit(1)).alias("_claims"),
            F.sum("turnaround_days").alias("_days"),
            F.count("turnaround_days").alias("_days_n"),
        )
    )
    joined = providers.select(*PROVIDER_ATTRIBUTES).join(per_provider, "provider_id", "left")
    return (
        joined.groupBy(*PROVIDER_ATTRIBUTES)
        .agg(
            F.coalesce(F.sum("_claims"), F.lit(0)).cast("long").alias("total_claims"),
            (F.sum("_days").cast("double") / F.sum("_days_n")).alias("avg_turnaround_days"),
        )
        .withColumn("provider_risk_flag", risk_flag("avg_turnaround_days"))
    )


def with_current_flag(history: DataFrame) -> DataFrame:
    return history.withColumn("is_current", F.when(F.col("valid_to").isNull(), "Y").otherwise("N"))


def dim_members(snapshot: DataFrame) -> DataFrame:
    """Every member version with its validity interval and a Y/N current flag."""
    return with_current_flag(snapshot).select(
        "member_id", "member_name", "age", "state", "valid_from", "valid_to", "is_current"
    )


def dim_provider_history(snapshot: DataFrame) -> DataFrame:
    """Every provider version with its validity interval and a Y/N current flag."""
    return with_current_flag(snapshot).select(
        "provider_id", "provider_name", "speciality", "city", "state", "valid_from", "valid_to", "is_current"
    )


def current_members(snapshot: DataFrame) -> DataFrame:
    """One row per member: the values of its open version."""
    return snapshot.filter(F.col("valid_to").isNull()).select(
        "member_id", "member_name", "age", "gender", "state", "join_ts", "valid_from"
    )
