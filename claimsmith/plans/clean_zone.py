"""Clean-zone jobs: from raw feeds to typed, partitioned Parquet datasets.

Each job writes its dataset, a single-file ``_latest`` copy inside it and
returns the rows read back from what it wrote.  Output folders default to
a fresh folder under the session's checkpoint root.
"""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from claimsmith.operators import quality
from claimsmith.operators.cleaning import (
    CLEAN_CLAIM_COLUMNS,
    CLEAN_MEMBER_COLUMNS,
    CLEAN_PROVIDER_COLUMNS,
    SOURCE_ORDER,
    add_claim_measures,
    choose_versions,
    clean_claims,
    clean_members,
    clean_providers,
    newest_raw_rows,
    normalize_claims,
    parse_claim_dates,
    quarantine_missing_keys,
)
from claimsmith.plans.inputs import clean_claims_df, clean_members_df, clean_providers_df, default_run_ts, landed_by
from claimsmith.session import ensure_utc, work_dir
from claimsmith.sources import versions
from claimsmith.sources.datasets import (
    default_salt_buckets,
    observed_rows,
    read_clean,
    salted_partitioning,
    write_latest,
    write_partitioned,
)
from claimsmith.sources.feeds import (
    CLAIM_FEED,
    CLAIM_FEED_COLUMNS,
    MEMBER_FEED,
    PROVIDER_FEED,
    newest_time,
    read_claim_feed,
    read_claims_csv,
    read_members_csv,
    read_providers_csv,
)

log = logging.getLogger(__name__)

CLAIM_PARTITIONS = ("year", "month")
DIMENSION_PARTITIONS = ("join_year", "join_month")
QUARANTINE_DIR = "claims_quarantine"


def normalized_claims(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every raw claim row with trimmed keys, typed ids, upper-cased codes and cent amounts."""
    ensure_utc(spark)
    return normalize_claims(read_claim_feed(spark, data_dir))


def claim_timestamps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Claim and adjudication times parsed with the two accepted formats."""
    ensure_utc(spark)
    raw = read_claim_feed(spark, data_dir)
    return parse_claim_dates(raw.withColumn("claim_id", F.trim("claim_id"))).select(
        "claim_id", "claim_date", "claim_ts", "adjudicated_date", "adjudicated_ts", "source_ts", "landed_ts"
    )


def claims_missing_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw rows without a claim id or a usable member id, with the reason."""
    ensure_utc(spark)
    return quarantine_missing_keys(read_claim_feed(spark, data_dir))


def claim_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unrounded ratio, high-value flag and turnaround days of every raw claim row."""
    ensure_utc(spark)
    rows = parse_claim_dates(normalize_claims(read_claim_feed(spark, data_dir)))
    return add_claim_measures(rows).select(
        "claim_id",
        "amount",
        "paid_amt",
        "claim_ts",
        "adjudicated_ts",
        "reimbursement_ratio",
        "high_value_flag",
        "turnaround_days",
    )


def latest_claim_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per claim id: the newest key-passing version by source time."""
    ensure_utc(spark)
    return choose_versions(read_claim_feed(spark, data_dir), SOURCE_ORDER).select(
        "claim_id",
        "member_id",
        "provider_id",
        "diagnosis",
        "claim_ts",
        "amount",
        "paid_amt",
        "status",
        "adjudicated_ts",
        "claim_date",
        "adjudicated_date",
        "source_ts",
        "src_file",
        "landed_ts",
    )


def claim_partition_counts(spark: SparkSession, data_dir: str, run_ts: object | None = None) -> DataFrame:
    """Clean claims per year/month partition, null dates as their own partition."""
    return clean_claims_df(spark, data_dir, run_ts).groupBy(*CLAIM_PARTITIONS).agg(F.count(F.lit(1)).alias("claims"))


def publish_claims(raw: DataFrame, zone_dir: str, run_ts: object) -> int:
    """Write the clean claim dataset, its ``_latest`` copy and the quarantine side output."""
    spark = raw.sparkSession
    claims_path = f"{zone_dir}/claims"
    rows = write_partitioned(clean_claims(raw, run_ts), claims_path, CLAIM_PARTITIONS, salt_col="claim_id")
    write_latest(spark, claims_path)
    quarantined = quarantine_missing_keys(raw)
    quarantined.write.mode("overwrite").parquet(f"{zone_dir}/{QUARANTINE_DIR}")
    sample = [r.claim_id for r in quality.bad_amount_sample(read_clean(spark, claims_path)).collect()]
    log.info("clean claims: %d rows written to %s; non-positive amounts, first ids: %s", rows, claims_path, sample)
    return rows


def publish_dimension(df: DataFrame, path: str, key: str) -> int:
    spark = df.sparkSession
    rows = write_partitioned(df, path, DIMENSION_PARTITIONS, salt_col=key)
    write_latest(spark, path)
    log.info("clean dimension: %d rows written to %s", rows, path)
    return rows


def _claims_readback(spark: SparkSession, path: str) -> DataFrame:
    return read_clean(spark, path).select(*CLEAN_CLAIM_COLUMNS)


def clean_claims_zone(spark: SparkSession, data_dir: str, run_ts: object | None = None,
                      zone_dir: str | None = None) -> DataFrame:
    """Clean the claim feed into one row per claim and publish it by year/month."""
    ensure_utc(spark)
    zone_dir = zone_dir or work_dir(spark, "clean-zone")
    run_ts = run_ts if run_ts is not None else default_run_ts(spark, data_dir)
    publish_claims(read_claim_feed(spark, data_dir), zone_dir, run_ts)
    return _claims_readback(spark, f"{zone_dir}/claims")


def clean_members_zone(spark: SparkSession, data_dir: str, run_ts: object | None = None,
                       zone_dir: str | None = None) -> DataFrame:
    """Clean every member extract row and publish it by join year/month."""
    ensure_utc(spark)
    zone_dir = zone_dir or work_dir(spark, "clean-zone")
    publish_dimension(clean_members_df(spark, data_dir, run_ts), f"{zone_dir}/members", "member_id")
    return read_clean(spark, f"{zone_dir}/members").select(*CLEAN_MEMBER_COLUMNS)


def clean_providers_zone(spark: SparkSession, data_dir: str, run_ts: object | None = None,
                         zone_dir: str | None = None) -> DataFrame:
    """Clean every provider extract row and publish it by join year/month."""
    ensure_utc(spark)
    zone_dir = zone_dir or work_dir(spark, "clean-zone")
    publish_dimension(clean_providers_df(spark, data_dir, run_ts), f"{zone_dir}/providers", "provider_id")
    return read_clean(spark, f"{zone_dir}/providers").select(*CLEAN_PROVIDER_COLUMNS)


def clean_zone_from_csv(spark: SparkSession, feeds_dir: str, run_ts: object | None = None,
                        zone_dir: str | None = None) -> DataFrame:
    """Build the clean claim, member and provider datasets from landed header CSV files; returns the clean claims.

    ``feeds_dir`` holds a folder of files for each feed, named like the feed.
    How rows are spread over files, their order and the header names don't
    matter.  ``run_ts`` defaults to the newest landing time of the claims.
    """
    ensure_utc(spark)
    zone_dir = zone_dir or work_dir(spark, "clean-zone")
    claims = read_claims_csv(spark, f"{feeds_dir}/{CLAIM_FEED}")
    members = read_members_csv(spark, f"{feeds_dir}/{MEMBER_FEED}")
    providers = read_providers_csv(spark, f"{feeds_dir}/{PROVIDER_FEED}")
    run_ts = run_ts if run_ts is not None else newest_time(claims.select("landed_ts"))
    publish_claims(claims, zone_dir, run_ts)
    publish_dimension(clean_members(members, run_ts), f"{zone_dir}/members", "member_id")
    publish_dimension(clean_providers(providers, run_ts), f"{zone_dir}/providers", "provider_id")
    return _claims_readback(spark, f"{zone_dir}/claims")


OUTCOME_SCHEMA = StructType(
    [
        StructField("dataset", StringType()),
        StructField("rows", LongType()),
        StructField("status", StringType()),
        StructField("error", StringType()),
    ]
)


class RunFailed(RuntimeError):
    """Raised after a multi-dataset run reported at least one failed dataset."""

    def __init__(self, message: str, outcomes: list[tuple]):
        super().__init__(message)
        self.outcomes = outcomes


def run_clean_zone(spark: SparkSession, data_dir: str, zone_dir: str, run_ts: object,
                   until: object | None = None) -> list[tuple]:
    """Attempt all three clean datasets with one run stamp; returns ``(dataset, rows, status, error)``.

    ``until`` restricts every feed to rows loaded at or before it.
    """
    jobs = {
        "claims": lambda: publish_claims(landed_by(read_claim_feed(spark, data_dir), until, "landed_ts"), zone_dir, run_ts),
        "members": lambda: publish_dimension(
            clean_members_df(spark, data_dir, run_ts, until), f"{zone_dir}/members", "member_id"
        ),
        "providers": lambda: publish_dimension(
            clean_providers_df(spark, data_dir, run_ts, until), f"{zone_dir}/providers", "provider_id"
        ),
    }
    outcomes = []
    for name, job in jobs.items():
        try:
            outcomes.append((name, job(), "ok", None))
        except Exception as exc:  # every dataset is attempted; the failure is reported
            outcomes.append((name, None, "failed", f"{type(exc).__name__}: {exc}" or "failed"))
    return outcomes


def clean_zone_run(spark: SparkSession, data_dir: str, run_ts: object | None = None,
                   zone_dir: str | None = None) -> DataFrame:
    """Run the three clean-zone jobs as one unit and report each outcome.

    Raises :class:`RunFailed` after all three were attempted if any failed.
    """
    ensure_utc(spark)
    zone_dir = zone_dir or work_dir(spark, "clean-zone")
    run_ts = run_ts if run_ts is not None else default_run_ts(spark, data_dir, (CLAIM_FEED, MEMBER_FEED, PROVIDER_FEED))
    outcomes = run_clean_zone(spark, data_dir, zone_dir, run_ts)
    failed = [o for o in outcomes if o[2] == "failed"]
    if failed:
        raise RunFailed(f"clean zone run failed for {[o[0] for o in failed]}: {failed}", outcomes)
    return spark.createDataFrame(outcomes, OUTCOME_SCHEMA)


def clean_claims_roundtrip(spark: SparkSession, data_dir: str, run_ts: object | None = None,
                           zone_dir: str | None = None) -> DataFrame:
    """The clean claim dataset read back from its root, partition columns from directories."""
    return clean_claims_zone(spark, data_dir, run_ts, zone_dir)


def _partition_dir(year, month) -> str:
    y = "__HIVE_DEFAULT_PARTITION__" if year is None else int(year)
    m = "__HIVE_DEFAULT_PARTITION__" if month is None else int(month)
    return f"year={y}/month={m}"


def _utc(time: object) -> dt.datetime:
    """A run time given as text or as a datetime; one without a zone is UTC."""
    time = time if isinstance(time, dt.datetime) else dt.datetime.fromisoformat(str(time))
    return time.astimezone(dt.timezone.utc) if time.tzinfo else time.replace(tzinfo=dt.timezone.utc)


def append_clean_claims(spark: SparkSession, raw: DataFrame, run_ts: object, dataset_dir: str,
                        state_root: str) -> int:
    """Apply one run's newly landed claim rows to the clean claim dataset.

    The chosen version per claim (with the columns its choice depends on)
    is kept in a versioned state table.  Only the year/month partitions
    that gain or lose a claim are rewritten, with dynamic partition
    overwrite; a partition left without rows is removed; all other
    partitions keep their files.  Returns the number of rows rewritten.
    """
    from claimsmith.functions.parsing import ts_literal
    from claimsmith.operators.cleaning import shape_clean_claims

    last = versions.latest_commit(spark, state_root)
    if last is not None and _utc(last["run_ts"]) >= _utc(run_ts):
        return 0
    # The state holds raw rows, which are parsed when they are read, so it is no larger than the feed.
    state = None if last is None else spark.read.parquet(last["data"])
    incoming = raw.select(*CLAIM_FEED_COLUMNS).withColumn("ingestion_ts", ts_literal(run_ts))
    chosen = newest_raw_rows(incoming if state is None else state.unionByName(incoming), SOURCE_ORDER)
    # The state is committed last: after a stop before that, the run is repeated from the old state.
    data = versions.write_data(state_root, chosen)
    new_state = parse_claim_dates(normalize_claims(spark.read.parquet(data)))

    def parts(df: DataFrame) -> DataFrame:
        return df.select(F.year("claim_ts").cast("int").alias("year"), F.month("claim_ts").cast("int").alias("month"))

    changed = new_state.filter(F.col("ingestion_ts") == ts_literal(run_ts))
    touched = parts(changed)
    if state is not None:
        before = parse_claim_dates(normalize_claims(state))
        touched = touched.unionByName(parts(before.join(changed.select("claim_id"), "claim_id", "left_semi")))
    touched = [(r.year, r.month) for r in touched.distinct().collect()]
    rows = shape_clean_claims(new_state, F.col("ingestion_ts"))
    if not touched:
        if last is None:
            write_partitioned(rows, dataset_dir, CLAIM_PARTITIONS)
        versions.publish(spark, state_root, last, data, {"run_ts": str(run_ts)})
        return 0
    keep = F.lit(False)
    for y, m in touched:
        keep = keep | (F.col("year").eqNullSafe(F.lit(y)) & F.col("month").eqNullSafe(F.lit(m)))
    rewrite = rows.filter(keep)
    written = rewrite.select("year", "month").distinct().collect()
    n = _overwrite_partitions(rewrite, dataset_dir)
    emptied = set(touched) - {(r.year, r.month) for r in written}
    for y, m in emptied:
        versions.remove_own_dir(spark, f"{dataset_dir}/{_partition_dir(y, m)}")
    versions.publish(spark, state_root, last, data, {"run_ts": str(run_ts)})
    return n


def _overwrite_partitions(df: DataFrame, dataset_dir: str) -> int:
    from pyspark.sql import Observation

    obs = Observation("partition_rows")
    observed = df.observe(obs, F.count(F.lit(1)).alias("rows"))
    (
        salted_partitioning(observed, CLAIM_PARTITIONS, "claim_id", default_salt_buckets(df.sparkSession))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*CLAIM_PARTITIONS)
        .parquet(dataset_dir)
    )
    return observed_rows(obs)


def run_times_between(spark: SparkSession, data_dir: str, runs: int) -> list[str]:
    """``runs`` run times spread evenly over the landing window, the last at the newest landing."""
    from claimsmith.plans.facts import landing_midpoint

    return [landing_midpoint(spark, data_dir, (i + 1) / runs) for i in range(runs)]


def clean_claims_append(spark: SparkSession, data_dir: str, run_times: list | None = None,
                        dataset_dir: str | None = None, runs: int = 4) -> DataFrame:
    """Update the clean claim dataset run by run, rewriting only touched partitions."""
    from claimsmith.functions.parsing import ts_literal

    ensure_utc(spark)
    root = dataset_dir or work_dir(spark, "clean-claims-append")
    run_times = run_times or run_times_between(spark, data_dir, runs)
    raw = read_claim_feed(spark, data_dir)
    previous = None
    for r in run_times:
        window = raw.filter(F.col("landed_ts") <= ts_literal(r))
        if previous is not None:
            window = window.filter(F.col("landed_ts") > ts_literal(previous))
        append_clean_claims(spark, window, r, f"{root}/claims", f"{root}/_state")
        previous = r
    return _claims_readback(spark, f"{root}/claims")
