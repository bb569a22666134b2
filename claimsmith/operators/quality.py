"""Data-quality checks.  Each returns its violating rows: an empty result passes."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from claimsmith.functions.measures import HIGH_VALUE_THRESHOLD, month_start
from claimsmith.functions.parsing import parse_timestamp, trim_spaces, ts_literal

# Claim statuses the fact accepts.
ACCEPTED_STATUSES = ("PAID", "DENIED", "PENDING", "REJECTED")
# Columns of the fact that must never be null.
FACT_REQUIRED = ("claim_id", "member_id", "amount")
# Number of bad-amount claim ids the clean job reports.
BAD_AMOUNT_SAMPLE = 10


def check_not_null(df: DataFrame, columns: Sequence[str] = FACT_REQUIRED, id_col: str = "claim_id") -> DataFrame:
    """One row per null value: ``column_name`` and the row's id (one scan, exploded)."""
    failing = F.array(*[F.when(F.col(c).isNull(), F.lit(c)) for c in columns])
    return (
        df.select(F.col(id_col).alias("_id"), F.explode(F.array_compact(failing)).alias("column_name"))
        .select("column_name", F.col("_id").alias(id_col))
    )


def check_unique(df: DataFrame, col: str = "claim_id") -> DataFrame:
    """Non-null values seen more than once, with their occurrence count."""
    return (
        df.filter(F.col(col).isNotNull())
        .groupBy(col)
        .agg(F.count(F.lit(1)).alias("occurrences"))
        .filter(F.col("occurrences") > 1)
    )


def check_paid_within_amount(fact: DataFrame) -> DataFrame:
    """Rows where ``paid_amt <= amount`` is false (nulls pass)."""
    return fact.filter(F.col("paid_amt") > F.col("amount")).select("claim_id", "amount", "paid_amt")


def check_high_value_flag(fact: DataFrame, threshold: float = HIGH_VALUE_THRESHOLD) -> DataFrame:
    """Rows billed at or above the threshold whose text flag is not ``'1'`` (null fails)."""
    flagged = F.coalesce(F.col("high_value_flag") == "1", F.lit(False))
    return fact.filter((F.col("amount") >= threshold) & ~flagged).select("claim_id", "amount", "high_value_flag")


def quality_report(fact: DataFrame) -> DataFrame:
    """The six fact checks as one unit: ``(check_name, failures, passed)``.

    Failures are counted per claim id first, which also tells repeated ids,
    so the fact is built and read once.
    """
    high = F.coalesce(F.col("high_value_flag") == "1", F.lit(False))
    failing = {
        "not_null_claim_id": F.col("claim_id").isNull(),
        "not_null_member_id": F.col("member_id").isNull(),
        "not_null_amount": F.col("amount").isNull(),
        "paid_within_amount": F.col("paid_amt") > F.col("amount"),
        "high_value_flagged": (F.col("amount") >= HIGH_VALUE_THRESHOLD) & ~high,
    }
    per_claim = fact.groupBy("claim_id").agg(F.count(F.lit(1)).alias("_rows"), *[F.count_if(c).alias(n) for n, c in failing.items()])
    repeated = F.count_if(F.col("claim_id").isNotNull() & (F.col("_rows") > 1)).alias("unique_claim_id")
    counts = per_claim.agg(*[F.coalesce(F.sum(n), F.lit(0)).alias(n) for n in failing], repeated)
    return named_counts(counts, "check_name", "failures").withColumn("passed", F.col("failures") == 0)


def named_counts(counts: DataFrame, name: str, value: str) -> DataFrame:
    """The columns of a one-row table of counts as rows."""
    rows = [F.struct(F.lit(c).alias(name), F.col(c).cast("long").alias(value)) for c in counts.columns]
    return counts.select(F.inline(F.array(*rows)))


def check_relationship(child: DataFrame, col: str, parent: DataFrame, parent_key: str,
                       keep: Sequence[str] = ("claim_id",)) -> DataFrame:
    """Child rows whose non-null foreign key has no parent (an anti join on distinct keys)."""
    parents = parent.select(F.col(parent_key).alias(col)).filter(F.col(col).isNotNull()).distinct()
    return child.filter(F.col(col).isNotNull()).join(parents, col, "left_anti").select(*keep, col)


def check_accepted_values(df: DataFrame, col: str, values: Sequence[str] = ACCEPTED_STATUSES) -> DataFrame:
    """Row count per non-null value outside the accepted domain."""
    return (
        df.filter(F.col(col).isNotNull() & ~F.col(col).isin(*values))
        .groupBy(col)
        .agg(F.count(F.lit(1)).alias("rows"))
    )


def check_history(history: DataFrame, key: str) -> DataFrame:
    """Problems of a type-2 history per key: several_open, no_open, overlap, empty_interval.

    Intervals are half-open ``[valid_from, valid_to)``; an empty one
    (``valid_to <= valid_from``) holds no instant and so overlaps nothing.
    In start order a non-empty version overlaps an earlier one exactly when
    it starts before the latest end seen so far (an open version never
    ends), which one running-max window per key finds.
    """
    far_future = ts_literal("9999-12-31 23:59:59")
    empty = F.col("valid_to").isNotNull() & (F.col("valid_to") <= F.col("valid_from"))
    end = F.when(~empty, F.coalesce(F.col("valid_to"), far_future))
    w = Window.partitionBy(key).orderBy("valid_from", "valid_to").rowsBetween(Window.unboundedPreceding, -1)
    flagged = history.select(
        key,
        F.col("valid_to").isNull().alias("_open"),
        empty.alias("_empty"),
        (~empty & (F.col("valid_from") < F.max(end).over(w))).alias("_overlap"),
    )
    per_key = flagged.groupBy(key).agg(
        F.count(F.lit(1)).alias("versions"),
        F.count_if("_open").alias("_opens"),
        F.max(F.col("_empty").cast("int")).alias("_any_empty"),
        F.max(F.coalesce(F.col("_overlap"), F.lit(False)).cast("int")).alias("_any_overlap"),
    )
    problems = F.array_compact(
        F.array(
            F.when(F.col("_opens") > 1, F.lit("several_open")),
            F.when(F.col("_opens") == 0, F.lit("no_open")),
            F.when(F.col("_any_overlap") == 1, F.lit("overlap")),
            F.when(F.col("_any_empty") == 1, F.lit("empty_interval")),
        )
    )
    return per_key.select(key, F.explode(problems).alias("problem"), "versions")


def check_freshness(df: DataFrame, col: str, as_of: object, max_age_hours: float) -> DataFrame:
    """Age in hours of the newest ``col`` at ``as_of`` and whether it is within the limit."""
    as_of_ts = ts_literal(as_of)
    newest = df.agg(F.max(col).alias("newest_landed_ts"))
    age = (F.unix_micros(as_of_ts) - F.unix_micros(F.col("newest_landed_ts"))) / F.lit(3_600_000_000.0)
    return newest.select(
        "newest_landed_ts",
        as_of_ts.alias("as_of"),
        age.cast("double").alias("age_hours"),
    ).withColumn("fresh", F.coalesce(F.col("age_hours") <= F.lit(float(max_age_hours)), F.lit(False)))


def bad_amount_sample(clean: DataFrame, n: int = BAD_AMOUNT_SAMPLE) -> DataFrame:
    """The ``n`` smallest claim ids (code-point order) with a non-positive amount.

    A top-n report: Spark keeps ``n`` rows per task and merges them, so no
    full sort happens.  The rows stay in the data.
    """
    return clean.filter(F.col("amount") <= 0).select("claim_id").distinct().orderBy("claim_id").limit(n)


def raw_duplicate_claims(raw: DataFrame) -> DataFrame:
    """Claim ids delivered more than once: rows, versions, files and landing span."""
    return (
        raw.withColumn("claim_id", trim_spaces("claim_id"))
        .filter(F.col("claim_id").isNotNull())
        # Most ids occur once; they go before distinct values are counted, which takes several rows in memory for each row.
        .select("claim_id", "source_ts", "src_file", "landed_ts", F.count(F.lit(1)).over(Window.partitionBy("claim_id")).alias("delivered"))
        .filter(F.col("delivered") >= 2)
        .groupBy("claim_id")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.countDistinct("source_ts").alias("versions"),
            F.countDistinct("src_file").alias("files"),
            F.min("landed_ts").alias("first_landed_ts"),
            F.max("landed_ts").alias("last_landed_ts"),
        )
    )


def unparsed_claim_dates(raw: DataFrame) -> DataFrame:
    """Raw rows whose claim date text is present but gives no claim time."""
    return raw.filter(
        F.col("claim_date").isNotNull() & (F.col("claim_date") != "") & parse_timestamp("claim_date").isNull()
    ).select(trim_spaces("claim_id").alias("claim_id"), "claim_date", "src_file", "landed_ts")


def check_repeated_dimension_rows(rows: DataFrame, key: str, attributes: Sequence[str]) -> DataFrame:
    """Keys listed more than once, with row count and distinct attribute tuples (nulls equal)."""
    return (
        rows.filter(F.col(key).isNotNull())
        .groupBy(key)
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_distinct(F.struct(*attributes)).alias("variants"),
        )
        .filter(F.col("rows") >= 2)
    )


def column_quality(feed: DataFrame, name: str, loaded: str, parsed: dict[str, Column | None]) -> DataFrame:
    """Per text column and month of ``loaded``: rows, missing values, and values that cleaning can't use.

    ``parsed`` gives each column's cleaned value, or None for plain text, which
    is always usable.  One scan counts all columns side by side; the few
    resulting rows are then turned from columns into rows.
    """
    counts = []
    for c, value in parsed.items():
        missing = F.coalesce(trim_spaces(c) == "", F.lit(True))
        unusable = F.lit(0).cast("long") if value is None else F.count_if(~missing & value.isNull())
        counts.append(F.struct(F.lit(c).alias("column_name"), F.count_if(missing).alias("missing"), unusable.alias("unusable")))
    monthly = feed.groupBy(month_start(loaded).alias("month")).agg(F.count(F.lit(1)).alias("rows"), F.array(*counts).alias("columns"))
    return monthly.select("month", "rows", F.inline("columns")).select(
        F.lit(name).alias("feed"), "column_name", "month", "rows", "missing", "unusable"
    )


MEMBER_VALUES = ("member_name", "age", "gender", "state", "join_ts")


def conflicting_members(cleaned: DataFrame) -> DataFrame:
    """All rows of members that an extract lists with two or more different sets of values, repeats included."""
    extract = Window.partitionBy("member_id", "extract_ts")
    ranked = cleaned.filter(F.col("member_id").isNotNull()).withColumn("_variant", F.dense_rank().over(extract.orderBy(*MEMBER_VALUES)))
    counted = ranked.withColumn("variants", F.max("_variant").over(extract).cast("long"))
    return counted.filter("variants > 1").select("member_id", "extract_ts", *MEMBER_VALUES, "variants")
