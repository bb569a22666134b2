"""Warehouse jobs: conform the clean datasets and load them as tables."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import IntegerType, LongType, StringType, StructField, StructType

from claimsmith.plans.clean_zone import OUTCOME_SCHEMA, RunFailed, run_clean_zone
from claimsmith.plans.inputs import default_run_ts
from claimsmith.session import ensure_utc, work_dir
from claimsmith.sources.datasets import conform_for_warehouse, load_table, read_clean
from claimsmith.sources.feeds import CLAIM_FEED, MEMBER_FEED, PROVIDER_FEED

# Clean dataset -> warehouse table.
WAREHOUSE_TABLES = {"claims": "CLAIMS", "members": "MEMBERS", "providers": "PROVIDERS"}

CONFORM_SCHEMA = StructType(
    [
        StructField("dataset", StringType()),
        StructField("column_name", StringType()),
        StructField("data_type", StringType()),
        StructField("position", IntegerType()),
    ]
)
LOAD_SCHEMA = StructType(
    [
        StructField("table_name", StringType()),
        StructField("rows", LongType()),
        StructField("status", StringType()),
        StructField("error", StringType()),
    ]
)


def _build_zone(spark: SparkSession, data_dir: str, run_ts: object | None, zone_dir: str | None) -> str:
    ensure_utc(spark)
    zone_dir = zone_dir or work_dir(spark, "clean-zone")
    run_ts = run_ts if run_ts is not None else default_run_ts(spark, data_dir, (CLAIM_FEED, MEMBER_FEED, PROVIDER_FEED))
    outcomes = run_clean_zone(spark, data_dir, zone_dir, run_ts)
    if any(o[2] == "failed" for o in outcomes):
        raise RunFailed(f"clean zone run failed: {outcomes}", outcomes)
    return zone_dir


def conformed_schemas(spark: SparkSession, zone_dir: str) -> list[tuple]:
    """``(dataset, column_name, data_type, position)`` of each conformed clean dataset."""
    rows = []
    for dataset in WAREHOUSE_TABLES:
        df = conform_for_warehouse(read_clean(spark, f"{zone_dir}/{dataset}"))
        for i, field in enumerate(df.schema.fields, start=1):
            rows.append((dataset, field.name, field.dataType.simpleString(), i))
    return rows


def warehouse_conform(spark: SparkSession, data_dir: str, run_ts: object | None = None,
                      zone_dir: str | None = None) -> DataFrame:
    """Column names and types each clean dataset gets for warehouse loading."""
    zone_dir = _build_zone(spark, data_dir, run_ts, zone_dir)
    return spark.createDataFrame(conformed_schemas(spark, zone_dir), CONFORM_SCHEMA)


def load_zone(spark: SparkSession, zone_dir: str, database: str, fmt: str | None = None,
              options: dict | None = None) -> list[tuple]:
    """Load each clean dataset into its warehouse table; every table is attempted."""
    outcomes = []
    for dataset, table in WAREHOUSE_TABLES.items():
        try:
            df = conform_for_warehouse(read_clean(spark, f"{zone_dir}/{dataset}"))
            name = f"{database}.{table}" if database else table
            outcomes.append((table, load_table(df, name, fmt, options), "ok", None))
        except Exception as exc:  # every table is attempted; the failure is reported
            outcomes.append((table, None, "failed", f"{type(exc).__name__}: {exc}"))
    return outcomes


def warehouse_load(spark: SparkSession, data_dir: str, run_ts: object | None = None, database: str | None = None,
                   zone_dir: str | None = None, fmt: str | None = None, options: dict | None = None) -> DataFrame:
    """Load CLAIMS, MEMBERS and PROVIDERS from the clean zone and report each outcome.

    ``database`` names the target catalog database; by default a new one
    is created under the job's work folder.  Raises :class:`RunFailed`
    after reporting if any table failed.
    """
    zone_dir = _build_zone(spark, data_dir, run_ts, zone_dir)
    if database is None and fmt is None:
        database = f"warehouse_{uuid.uuid4().hex[:10]}"
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {database} LOCATION '{zone_dir}/warehouse'")
    outcomes = load_zone(spark, zone_dir, database, fmt, options)
    if any(o[2] == "failed" for o in outcomes):
        raise RunFailed(f"warehouse load failed: {outcomes}", outcomes)
    return spark.createDataFrame(outcomes, LOAD_SCHEMA)


__all__ = ["OUTCOME_SCHEMA", "warehouse_conform", "warehouse_load"]
