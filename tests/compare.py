"""Order-insensitive comparison of Spark results with DuckDB results."""

from __future__ import annotations

import math

import duckdb
import pandas as pd

FEEDS = ("claim_feed", "member_feed", "provider_feed")


def duck_rows(data_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in FEEDS:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con.execute(sql).df()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return float(f"{v:.12g}")
    if isinstance(v, pd.Timestamp):
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        return v.isoformat()
    if hasattr(v, "isoformat"):
        return pd.Timestamp(v).isoformat()
    if hasattr(v, "item"):
        return _norm(v.item())
    return v


def normalized(df: pd.DataFrame, columns: list[str]) -> list[tuple]:
    rows = []
    for rec in df[columns].astype(object).itertuples(index=False, name=None):
        rows.append(tuple(_norm(None if (not isinstance(x, str) and pd.isna(x)) else x) for x in rec))
    return sorted(rows, key=lambda r: tuple((x is None, str(x)) for x in r))


def assert_same_rows(spark_df, expected: pd.DataFrame) -> None:
    columns = spark_df.columns
    assert list(expected.columns) == columns, (list(expected.columns), columns)
    got = normalized(spark_df.toPandas(), columns)
    want = normalized(expected, columns)
    assert len(got) == len(want), (len(got), len(want))
    diffs = [(g, w) for g, w in zip(got, want) if g != w]
    assert not diffs, diffs[:5]
