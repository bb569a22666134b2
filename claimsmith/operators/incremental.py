"""Incremental maintenance: high-water marks, upserts and type-2 history.

All transforms are pure: they take the current state and the new rows
and return the next state.  Persisting that state is the caller's job
(see :mod:`claimsmith.sources.versions`).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from claimsmith.functions.parsing import ts_literal

# Mark used when the target is empty.
EMPTY_MARK = "1900-01-01 00:00:00"


def high_water_mark(target: DataFrame, col: str = "ingestion_ts", floor: str = EMPTY_MARK) -> DataFrame:
    """One row, one column ``mark``: the greatest ``col`` of the target, or the floor."""
    return target.agg(F.coalesce(F.max(col), ts_literal(floor)).alias("mark"))


def newer_than(source: DataFrame, target: DataFrame | None, col: str = "ingestion_ts",
               floor: str = EMPTY_MARK) -> DataFrame:
    """Rows of ``source`` stamped strictly after the target's high-water mark.

    The mark is a one-row aggregate joined by broadcast, so it stays in the
    plan (no driver round trip) and the source is filtered without a shuffle.
    """
    if target is None:
        return source.filter(F.col(col) > ts_literal(floor))
    mark = high_water_mark(target, col, floor)
    return source.join(F.broadcast(mark), F.col(col) > F.col("mark"), "left_semi")


def upsert(target: DataFrame, updates: DataFrame, key: str | Sequence[str] = "claim_id") -> DataFrame:
    """Replace matched rows whole, insert new keys, delete nothing.

    ``updates`` must hold one row per key.  The anti join shuffles both
    sides on the key once; keys are claim ids, which carry no skew.
    """
    keys = [key] if isinstance(key, str) else list(key)
    kept = target.join(updates.select(*keys), keys, "left_anti")
    return kept.unionByName(updates.select(*target.columns))


def _differs(tracked: Sequence[str], left: str, right: str) -> Column:
    cond = F.lit(False)
    for c in tracked:
        cond = cond | ~F.col(f"{left}.{c}").eqNullSafe(F.col(f"{right}.{c}"))
    return cond


def split_conflicts(rows: DataFrame, key: str, ts_col: str) -> tuple[DataFrame, DataFrame]:
    """Per key and extract: accept the one distinct row, or quarantine keys whose rows differ.

    Equal rows count once (nulls equal).  Returns ``(accepted, conflicts)``;
    conflicts keep every distinct row of the key for that extract.
    """
    distinct = rows.filter(F.col(key).isNotNull()).distinct()
    counted = distinct.withColumn("_variants", F.count(F.lit(1)).over(Window.partitionBy(key, ts_col)))
    accepted = counted.filter(F.col("_variants") == 1).drop("_variants")
    conflicts = counted.filter(F.col("_variants") > 1)
    return accepted, conflicts


def scd2_history(
    rows: DataFrame,
    key: str,
    tracked: Sequence[str],
    ts_col: str = "extract_ts",
) -> DataFrame:
    """Type-2 history over every extract at once (extracts apply in ``ts_col`` order).

    After conflicts are set aside, a version opens at an extract when the
    key has no earlier accepted row or when a tracked column differs
    null-safely from the key's previous accepted row: the open version
    always carries the tracked values of the last row applied, so the
    sequential rule reduces to a comparison with the previous row.  The
    version closes when the key's next version opens.  One window over
    the key (a handful of rows per key, one per extract) replaces a loop
    over extracts.  ``rows`` are cleaned rows with ``ingestion_ts`` equal
    to their extract time.
    """
    accepted, _ = split_conflicts(rows, key, ts_col)
    by_key = Window.partitionBy(key).orderBy(ts_col)
    prev = accepted
    for c in tracked:
        prev = prev.withColumn(f"_prev_{c}", F.lag(c).over(by_key))
    first = F.row_number().over(by_key) == 1
    changed = F.lit(False)
    for c in tracked:
        changed = changed | ~F.col(c).eqNullSafe(F.col(f"_prev_{c}"))
    opened = prev.withColumn("_opens", first | changed).filter("_opens")
    return (
        opened.withColumn("valid_from", F.col(ts_col))
        .withColumn("valid_to", F.lead("valid_from").over(Window.partitionBy(key).orderBy("valid_from")))
        .drop("_opens", *[f"_prev_{c}" for c in tracked])
    )


def scd2_apply(
    history: DataFrame | None,
    rows: DataFrame,
    run_ts: object,
    key: str,
    tracked: Sequence[str],
    columns: Sequence[str],
) -> DataFrame:
    """Apply one extract's accepted rows (one per key) to a type-2 history at ``run_ts``.

    A key without an open version opens one; a null-safe change in a
    tracked column closes the open version at ``run_ts`` and opens another.
    Other changes and missing keys change nothing.  ``columns`` are the
    version columns kept from the row that opens a version.
    """
    ts = ts_literal(run_ts)
    new_rows = rows.select(*columns).withColumns({"valid_from": ts, "valid_to": F.lit(None).cast("timestamp")})
    if history is None:
        return new_rows
    open_v = history.filter(F.col("valid_to").isNull()).alias("o")
    r = rows.alias("r")
    joined = r.join(open_v, F.col(f"r.{key}") == F.col(f"o.{key}"), "left")
    opens = joined.filter(F.col(f"o.{key}").isNull() | _differs(tracked, "r", "o")).select(
        *[F.col(f"r.{c}") for c in columns]
    )
    closes = joined.filter(F.col(f"o.{key}").isNotNull() & _differs(tracked, "r", "o")).select(
        F.col(f"r.{key}").alias("_close_key")
    )
    closed_history = (
        history.join(closes, (F.col(key) == F.col("_close_key")) & F.col("valid_to").isNull(), "left")
        .withColumn("valid_to", F.when(F.col("_close_key").isNotNull(), ts).otherwise(F.col("valid_to")))
        .drop("_close_key")
    )
    opened = opens.withColumns({"valid_from": ts, "valid_to": F.lit(None).cast("timestamp")})
    return closed_history.unionByName(opened.select(*closed_history.columns))
