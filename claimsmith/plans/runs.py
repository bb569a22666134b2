"""Multi-step runs: the model build over the clean zone and the daily chain.

State that survives runs (the claim fact, member history) lives in
versioned tables under a state folder; marts are rebuilt from it.
"""

from __future__ import annotations

import hashlib
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import LongType, StringType, StructField, StructType

from claimsmith.operators import marts, quality
from claimsmith.operators.cleaning import CLEAN_MEMBER_COLUMNS, latest_extract
from claimsmith.operators.incremental import newer_than, upsert
from claimsmith.operators.marts import FACT_COLUMNS
from claimsmith.plans.clean_zone import RunFailed, run_clean_zone
from claimsmith.plans.history import build_history, read_history
from claimsmith.plans.inputs import MEMBER_HISTORY_COLUMNS, MEMBER_TRACKED, default_run_ts, extract_rows
from claimsmith.plans.warehouse import load_zone
from claimsmith.session import ensure_utc, work_dir
from claimsmith.sources import versions
from claimsmith.sources.datasets import read_clean
from claimsmith.sources.feeds import CLAIM_FEED, MEMBER_FEED, PROVIDER_FEED

log = logging.getLogger(__name__)

TABLE_COUNTS_SCHEMA = StructType([StructField("table_name", StringType()), StructField("rows", LongType())])


def build_models(spark: SparkSession, zone_dir: str, state_dir: str) -> dict[str, DataFrame]:
    """Staging, fact merge, member history, marts and checks from a clean zone.

    Returns the published tables by name.  The fact is created on the
    first build and afterwards merged with staged rows stamped strictly
    after its high-water mark, so a second build with the same zone
    changes nothing.
    """
    staged_claims = marts.stage_claims(read_clean(spark, f"{zone_dir}/claims"))
    clean_members = read_clean(spark, f"{zone_dir}/members")
    clean_providers = read_clean(spark, f"{zone_dir}/providers")
    staged_claims.createOrReplaceTempView("stg_claims")
    marts.stage_members(clean_members).createOrReplaceTempView("stg_members")
    marts.stage_providers(clean_providers).createOrReplaceTempView("stg_providers")

    fact_root = f"{state_dir}/fct_claims"
    current = versions.read_latest(spark, fact_root)
    fresh = marts.fact_claims(staged_claims)
    if current is None:
        record = versions.commit(spark, fact_root, fresh)
    else:
        updates = newer_than(fresh, current)
        if updates.limit(1).count() == 0:
            record = versions.latest_commit(spark, fact_root)
        else:
            record = versions.commit(spark, fact_root, upsert(current, updates).select(*FACT_COLUMNS))
    fact = spark.read.parquet(record["data"])

    rows = extract_rows(clean_members.select(*CLEAN_MEMBER_COLUMNS))
    hist = build_history(spark, rows, f"{state_dir}/members_snapshot", "member_id", MEMBER_TRACKED,
                         MEMBER_HISTORY_COLUMNS)
    snapshot = read_history(rows, hist, MEMBER_HISTORY_COLUMNS)

    current_providers = latest_extract(clean_providers)
    tables = {
        "fct_claims": fact,
        "members_snapshot": snapshot,
        "dim_members": marts.dim_members(snapshot),
        "fct_member_claims_daily": marts.member_claims_daily(fact),
        "dim_providers": marts.dim_providers(current_providers, fact),
    }
    for name in ("dim_members", "fct_member_claims_daily", "dim_providers"):
        rec = versions.commit(spark, f"{state_dir}/{name}", tables[name])
        tables[name] = spark.read.parquet(rec["data"])
    tables["quality_report"] = quality.quality_report(fact)
    return tables


def marts_build(spark: SparkSession, data_dir: str, run_ts: object | None = None, zone_dir: str | None = None,
                state_dir: str | None = None) -> DataFrame:
    """Clean zone, then staging, fact, history, marts and the six fact checks; returns the checks."""
    ensure_utc(spark)
    zone_dir = zone_dir or work_dir(spark, "clean-zone")
    state_dir = state_dir or work_dir(spark, "models")
    run_ts = run_ts if run_ts is not None else default_run_ts(spark, data_dir, (CLAIM_FEED, MEMBER_FEED, PROVIDER_FEED))
    outcomes = run_clean_zone(spark, data_dir, zone_dir, run_ts)
    if any(o[2] == "failed" for o in outcomes):
        raise RunFailed(f"clean zone run failed: {outcomes}", outcomes)
    return build_models(spark, zone_dir, state_dir)["quality_report"]


def daily_run(spark: SparkSession, data_dir: str, run_ts: object, root: str) -> list[tuple]:
    """Clean, load and build over inputs loaded by ``run_ts``; ``(table_name, rows)`` per table.

    Every step writes under ``root``, keyed by the run time, so re-running
    the same ``run_ts`` (also after a stop midway) rewrites the same clean
    zone and finds the fact and history already up to date.
    """
    key = str(run_ts).replace(" ", "T").replace(":", "")
    zone_dir = f"{root}/zone/{key}"
    outcomes = run_clean_zone(spark, data_dir, zone_dir, run_ts, until=run_ts)
    if any(o[2] == "failed" for o in outcomes):
        raise RunFailed(f"clean zone failed: {outcomes}", outcomes)
    database = "daily_" + hashlib.sha1(root.encode("utf-8")).hexdigest()[:12]
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database} LOCATION '{root}/warehouse'")
    loads = load_zone(spark, zone_dir, database)
    if any(o[2] == "failed" for o in loads):
        raise RunFailed(f"warehouse load failed: {loads}", loads)
    tables = build_models(spark, zone_dir, f"{root}/models")
    counts = [(f"clean_{o[0]}", o[1]) for o in outcomes]
    for name in ("fct_claims", "members_snapshot", "dim_members", "fct_member_claims_daily", "dim_providers"):
        counts.append((name, tables[name].count()))
    return counts


def daily_claims_run(spark: SparkSession, data_dir: str, run_ts: object | None = None,
                     root: str | None = None) -> DataFrame:
    """The daily chain at ``run_ts`` over everything landed so far; row count per table."""
    ensure_utc(spark)
    root = root or work_dir(spark, "daily")
    run_ts = run_ts if run_ts is not None else default_run_ts(spark, data_dir, (CLAIM_FEED, MEMBER_FEED, PROVIDER_FEED))
    return spark.createDataFrame(daily_run(spark, data_dir, run_ts, root), TABLE_COUNTS_SCHEMA)


__all__ = ["build_models", "daily_claims_run", "marts_build"]
