"""Stream landed claim files into the claim fact and the daily member roll-up.

The file source's checkpoint records which files were read, so each
landed file is processed once across restarts (``trigger(availableNow)``
processes what has landed and stops).  Every micro-batch is merged into
a versioned state table of the winning claim versions: per claim, the
key-passing row with the greatest landing time, then source time, then
raw columns.  That rule is a maximum, so the result does not depend on
how files are grouped into micro-batches or in which order they arrive,
and a replayed micro-batch (same epoch) is skipped by its commit record.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimsmith.operators.cleaning import LANDING_ORDER, newest_raw_rows, normalize_claims, parse_claim_dates
from claimsmith.operators.marts import FACT_COLUMNS, member_claims_daily
from claimsmith.plans.inputs import fact_from_prepared
from claimsmith.session import ensure_utc
from claimsmith.sources import versions
from claimsmith.sources.feeds import CLAIM_FEED_COLUMNS, CLAIM_FEED_SCHEMA

ROLLUP_KEYS = ("member_id", "claim_date")
ROLLUP_VALUES = ("amount", "paid_amt", "reimbursement_ratio")


def read_landed_files(spark: SparkSession, landing_dir: str, fmt: str = "parquet",
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """A file stream of landed claim files (all feed columns), searched recursively."""
    reader = spark.readStream.format(fmt).schema(CLAIM_FEED_SCHEMA).option("recursiveFileLookup", "true")
    if fmt == "csv":
        reader = reader.option("header", "true")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    return reader.load(landing_dir)


def merge_versions(state: DataFrame | None, raw_batch: DataFrame) -> DataFrame:
    """Winning raw claim rows after adding a micro-batch; they are parsed when they are read, so the state stays small."""
    incoming = raw_batch.select(*CLAIM_FEED_COLUMNS)
    return newest_raw_rows(incoming if state is None else state.unionByName(incoming), LANDING_ORDER)


def fact_of(state: DataFrame) -> DataFrame:
    return fact_from_prepared(parse_claim_dates(normalize_claims(state))).select(*FACT_COLUMNS)


def _already_applied(record: dict | None, epoch: int, stream_id: str) -> bool:
    return record is not None and record.get("stream") == stream_id and record.get("epoch", -1) >= epoch


def merge_into_fact(spark: SparkSession, state_root: str, raw_batch: DataFrame, epoch: int, stream_id: str) -> dict:
    """Merge one micro-batch into the claim-version state; a replayed epoch is skipped."""
    last = versions.latest_commit(spark, state_root)
    if _already_applied(last, epoch, stream_id):
        return last
    state = None if last is None else spark.read.parquet(last["data"])
    merged = merge_versions(state, raw_batch)
    return versions.commit(spark, state_root, merged, {"epoch": epoch, "stream": stream_id})


def update_rollup(spark: SparkSession, rollup_root: str, old_state: DataFrame | None, new_state: DataFrame,
                  meta: dict) -> dict:
    """Recompute the daily member roll-up for the (member, day) groups a micro-batch touched.

    Touched groups are those of the claims whose winning version changed,
    under both their old and their new member and day, so a moved claim
    leaves its old group.  Untouched groups are carried over unchanged.
    """
    spark = new_state.sparkSession
    new_fact = fact_of(new_state)
    group = [F.col("member_id").alias("_t_member_id"), F.to_date("claim_ts").alias("_t_claim_date")]
    if old_state is None:
        rollup = member_claims_daily(new_fact)
        return versions.commit(spark, rollup_root, rollup, meta)
    # Merging only adds claims or replaces them by later rows, so a claim's own rows tell where it counted and counts.
    rows = new_fact.select("claim_id", *group, *ROLLUP_VALUES, F.lit(1).alias("_new"))
    rows = rows.unionByName(fact_of(old_state).select("claim_id", *group, *ROLLUP_VALUES, F.lit(0).alias("_new")))
    counted = F.struct("_t_member_id", "_t_claim_date", *ROLLUP_VALUES)
    claims = rows.groupBy("claim_id").agg(*[F.max(F.when(F.col("_new") == i, counted)).alias(n) for i, n in enumerate(("old", "new"))])
    changed = claims.filter(~F.col("old").eqNullSafe(F.col("new"))).select(F.explode(F.array_compact(F.array("old", "new"))).alias("at"))
    # Written once, as both the rows that stay and those counted again depend on it.
    touched = spark.read.parquet(versions.write_data(rollup_root, changed.select("at._t_member_id", "at._t_claim_date").distinct()))
    previous = versions.read_latest(spark, rollup_root)
    kept = previous.join(touched, [F.col(k).eqNullSafe(F.col(f"_t_{k}")) for k in ROLLUP_KEYS], "left_anti")
    affected_fact = (
        new_fact.withColumn("claim_date", F.to_date("claim_ts"))
        .join(touched, [F.col(k).eqNullSafe(F.col(f"_t_{k}")) for k in ROLLUP_KEYS], "left_semi")
        .drop("claim_date")
    )
    recomputed = member_claims_daily(affected_fact)
    return versions.commit(spark, rollup_root, kept.unionByName(recomputed.select(*previous.columns)), meta)


def ingest_claim_files(
    spark: SparkSession,
    landing_dir: str,
    state_root: str,
    checkpoint_dir: str,
    rollup_root: str | None = None,
    fmt: str = "parquet",
    max_files_per_trigger: int | None = None,
) -> dict | None:
    """Process every landed file not yet seen, merge it into the fact (and roll-up), then stop.

    Returns the latest state commit.  Restarting with the same
    ``checkpoint_dir`` resumes after the last processed files.  A new
    checkpoint counts its micro-batches anew, so they are told apart by it;
    files that it reads again change nothing.
    """
    ensure_utc(spark)
    stream_id = checkpoint_dir

    def apply(batch: DataFrame, epoch: int) -> None:
        record = merge_into_fact(spark, state_root, batch, epoch, stream_id)
        if rollup_root is None:
            return
        roll_last = versions.latest_commit(spark, rollup_root)
        if _already_applied(roll_last, epoch, stream_id):
            return
        # Compare with the state that the roll-up was made from, also after a stop between the two commits.
        old_state = None
        if roll_last is not None:
            old_state = spark.read.parquet(versions.commit_record(spark, state_root, roll_last["state_version"])["data"])
        new_state = spark.read.parquet(record["data"])
        update_rollup(spark, rollup_root, old_state, new_state,
                      {"epoch": epoch, "stream": stream_id, "state_version": record["version"]})

    query = (
        read_landed_files(spark, landing_dir, fmt, max_files_per_trigger)
        .writeStream.foreachBatch(apply)
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return versions.latest_commit(spark, state_root)


def streamed_fact(spark: SparkSession, state_root: str) -> DataFrame:
    """The claim fact as the stream left it."""
    state = versions.read_latest(spark, state_root)
    return fact_of(state)


def streamed_rollup(spark: SparkSession, rollup_root: str) -> DataFrame:
    return versions.read_latest(spark, rollup_root)
