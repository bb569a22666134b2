"""Analytical reports over the claim fact, staged claims and the histories.

Money sums go through ``decimal(38,2)`` so totals are exact to the cent
and do not depend on row order; ratios are taken last, on the totals.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from claimsmith.functions.measures import days_between, month_start
from claimsmith.functions.parsing import date_literal
from claimsmith.operators.joins import as_of_join, join_valid_version
from claimsmith.operators.marts import exact_sum

DENIED_STATUSES = ("DENIED", "REJECTED")


def _safe_ratio(num: str, den: str) -> F.Column:
    return F.when(F.col(den) != 0, F.col(num) / F.col(den)).cast("double")


def cost_summary(fact: DataFrame, by: str) -> DataFrame:
    """Claims, billed and paid totals and payment ratio per value of ``by`` (null is a group)."""
    return (
        fact.groupBy(by)
        .agg(
            F.count(F.lit(1)).alias("claims"),
            exact_sum("amount").alias("billed"),
            exact_sum("paid_amt").alias("paid"),
        )
        .withColumn("payment_ratio", _safe_ratio("paid", "billed"))
    )


def monthly_trend(fact: DataFrame) -> DataFrame:
    """Monthly totals with the billed change against the previous calendar month.

    The months form a small result (one row per calendar month), so the
    ``lag`` window over all of them runs on one partition by design; the
    previous-month check keeps gaps from pairing non-adjacent months.
    """
    monthly = (
        fact.filter(F.col("claim_ts").isNotNull())
        .groupBy(month_start("claim_ts").alias("month"))
        .agg(
            F.count(F.lit(1)).alias("claims"),
            exact_sum("amount").alias("billed"),
            exact_sum("paid_amt").alias("paid"),
        )
    )
    w = Window.orderBy("month")
    prev_month = F.lag("month").over(w)
    prev_billed = F.lag("billed").over(w)
    return monthly.withColumn(
        "prev_billed", F.when(prev_month == F.add_months("month", -1), prev_billed).cast("double")
    ).withColumn("billed_change", _safe_ratio_expr(F.col("billed"), F.col("prev_billed")))


def _safe_ratio_expr(billed: F.Column, prev: F.Column) -> F.Column:
    return F.when(prev.isNotNull() & (prev != 0), (billed - prev) / prev).cast("double")


def utilization_as_of(fact: DataFrame, history: DataFrame, attribute: str, key: str = "member_id",
                      counted: str = "members") -> DataFrame:
    """Claims, distinct members (or providers) and totals per attribute of the version valid at claim time."""
    versions = history.select(key, "valid_from", "valid_to", F.col(attribute).alias("_attr"))
    joined = as_of_join(fact.select(key, "claim_ts", "amount", "paid_amt"), versions, key, "claim_ts")
    return (
        joined.groupBy(F.col("_attr").alias(attribute))
        .agg(
            F.count(F.lit(1)).alias("claims"),
            F.countDistinct(key).alias(counted),
            exact_sum("amount").alias("billed"),
            exact_sum("paid_amt").alias("paid"),
        )
    )


def speciality_claims_as_of(fact: DataFrame, provider_history: DataFrame) -> DataFrame:
    """Claims, providers, billed and mean turnaround per speciality valid at claim time."""
    versions = provider_history.select("provider_id", "valid_from", "valid_to", "speciality")
    joined = as_of_join(
        fact.select("provider_id", "claim_ts", "amount", "turnaround_days"),
        versions,
        "provider_id",
        "claim_ts",
    )
    return joined.groupBy("speciality").agg(
        F.count(F.lit(1)).alias("claims"),
        F.countDistinct("provider_id").alias("providers"),
        exact_sum("amount").alias("billed"),
        F.avg("turnaround_days").cast("double").alias("avg_turnaround_days"),
    )


def speciality_performance(dim: DataFrame) -> DataFrame:
    """Provider dimension rolled up by speciality."""
    return dim.groupBy("speciality").agg(
        F.count(F.lit(1)).alias("providers"),
        F.sum("total_claims").cast("long").alias("total_claims"),
        F.count(F.when(F.col("provider_risk_flag") == "HIGH_RISK", 1)).alias("high_risk_providers"),
        F.count(F.when(F.col("total_claims") == 0, 1)).alias("idle_providers"),
    )


def diagnosis_cost_summary(staged: DataFrame) -> DataFrame:
    """Claims, totals, mean turnaround and high-value count per diagnosis code."""
    return staged.groupBy("diagnosis").agg(
        F.count(F.lit(1)).alias("claims"),
        exact_sum("amount").alias("billed"),
        exact_sum("paid_amt").alias("paid"),
        F.avg("turnaround_days").cast("double").alias("avg_turnaround_days"),
        F.count(F.when(F.col("claim_value_bucket") == "HIGH", 1)).alias("high_value_claims"),
    )


def provider_denial_rates(fact: DataFrame) -> DataFrame:
    """Share of each provider's claims denied or rejected."""
    return (
        fact.filter(F.col("provider_id").isNotNull())
        .groupBy("provider_id")
        .agg(
            F.count(F.lit(1)).alias("claims"),
            F.count(F.when(F.col("status").isin(*DENIED_STATUSES), 1)).alias("denied"),
        )
        .withColumn("denial_rate", (F.col("denied") / F.col("claims")).cast("double"))
    )


def member_monthly_utilization(fact: DataFrame) -> DataFrame:
    """Claims, totals and distinct providers per member and calendar month."""
    return (
        fact.filter(F.col("claim_ts").isNotNull())
        .groupBy("member_id", month_start("claim_ts").alias("month"))
        .agg(
            F.count(F.lit(1)).alias("claims"),
            exact_sum("amount").alias("billed"),
            exact_sum("paid_amt").alias("paid"),
            F.countDistinct("provider_id").alias("providers"),
        )
    )


def high_value_claims(fact: DataFrame) -> DataFrame:
    """Fact claims in the HIGH bucket (billed at 50,000 or more)."""
    return fact.filter(F.col("claim_value_bucket") == "HIGH").select(
        "claim_id", "member_id", "provider_id", "claim_ts", "amount", "paid_amt", "status"
    )


def pending_claims_aging(fact: DataFrame, as_of: object) -> DataFrame:
    """Days from each pending claim's date to ``as_of``."""
    return fact.filter(F.col("status") == "PENDING").select(
        "claim_id",
        "member_id",
        "provider_id",
        "claim_ts",
        "amount",
        days_between(date_literal(as_of), F.to_date("claim_ts")).alias("age_days"),
    )


def provider_monthly_turnaround(fact: DataFrame) -> DataFrame:
    """Claims, adjudicated claims and mean turnaround per provider and month."""
    return (
        fact.filter(F.col("provider_id").isNotNull() & F.col("claim_ts").isNotNull())
        .groupBy("provider_id", month_start("claim_ts").alias("month"))
        .agg(
            F.count(F.lit(1)).alias("claims"),
            F.count("turnaround_days").alias("adjudicated"),
            F.avg("turnaround_days").cast("double").alias("avg_turnaround_days"),
        )
    )


def late_arriving_claims(fact: DataFrame, lag_days: int) -> DataFrame:
    """Fact claims whose version landed more than ``lag_days`` days after the service date."""
    lag = days_between(F.to_date("ingestion_ts"), F.to_date("claim_ts"))
    return (
        fact.filter(F.col("claim_ts").isNotNull())
        .withColumn("lag", lag)
        .filter(F.col("lag") > lag_days)
        .select("claim_id", "claim_ts", "ingestion_ts", "lag", "status")
    )


def fact_totals(fact: DataFrame) -> DataFrame:
    """Claims and totals by status, value bucket, month and provider, all from one scan of the fact."""
    reports = {
        "status": F.col("status"),
        "bucket": F.col("claim_value_bucket"),
        "month": F.date_format("claim_ts", "yyyy-MM"),
        "provider": F.col("provider_id").cast("string"),
    }
    groups = fact.select(*[c.alias(n) for n, c in reports.items()], "amount", "paid_amt")
    sets = groups.groupingSets([[F.col(n)] for n in reports], *[F.col(n) for n in reports])
    # A null in a grouped column is a value; the other columns are null because they aren't grouped.
    report = F.coalesce(*[F.when(F.grouping(n) == 0, n) for n in reports])
    return sets.agg(
        report.alias("report"),
        F.count(F.lit(1)).alias("claims"),
        exact_sum("amount").alias("billed"),
        exact_sum("paid_amt").alias("paid"),
    ).select("report", F.coalesce(*reports).alias("group_value"), "claims", "billed", "paid")


def repeated_billing(staged: DataFrame) -> DataFrame:
    """Visits (member, provider, diagnosis and day) that were billed under two or more claim ids."""
    visit = ["member_id", "provider_id", "diagnosis", "service_date"]
    rows = staged.withColumn("service_date", F.to_date("claim_ts")).dropna(subset=visit)
    return (
        rows.groupBy(*visit)
        .agg(
            F.count(F.lit(1)).alias("claims"),
            F.sort_array(F.collect_list("claim_id")).alias("claim_ids"),
            exact_sum("amount").alias("billed"),
            exact_sum("paid_amt").alias("paid"),
        )
        .filter("claims > 1")
    )


WIDE_COLUMNS = (
    "claim_id", "member_id", "provider_id", "claim_ts", "amount", "paid_amt", "reimbursement_ratio", "turnaround_days",
    "claim_value_bucket", "status", "member_name", "age", "gender", "member_state", "provider_name", "speciality", "city",
    "provider_state",
)


def claims_wide(fact: DataFrame, members: DataFrame, providers: DataFrame, extracts: list[str]) -> DataFrame:
    """Each fact claim with the member and provider attributes valid at claim time; null where no version was."""
    members = members.select("member_id", "valid_from", "valid_to", "member_name", "age", "gender", F.col("state").alias("member_state"))
    providers = providers.select(
        "provider_id", "valid_from", "valid_to", "provider_name", "speciality", "city", F.col("state").alias("provider_state")
    )
    wide = join_valid_version(fact, members, "member_id", "claim_ts", extracts)
    return join_valid_version(wide, providers, "provider_id", "claim_ts", extracts).select(*WIDE_COLUMNS)
