"""What happened to landed claim rows: their fate per file, the changes between versions, and totals as they developed."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from claimsmith.functions.measures import month_start, to_cents
from claimsmith.functions.parsing import parse_amount, parse_timestamp, trim_spaces, upper_code
from claimsmith.operators.cleaning import LANDING_ORDER, choose_versions, has_keys, version_order
from claimsmith.sources.feeds import CLAIM_FEED_COLUMNS


def file_outcomes(raw: DataFrame) -> DataFrame:
    """Rows per landed file by outcome: quarantined, repeated, superseded or in the claim fact.

    One window per claim settles all of them.  Rows without keys belong to no
    claim, so they are spread by their content instead of meeting in one group.
    """
    claim = F.when(has_keys(), trim_spaces("claim_id"))
    apart = F.when(~has_keys(), F.xxhash64(*CLAIM_FEED_COLUMNS))
    newest = Window.partitionBy(claim, apart).orderBy(*version_order(*LANDING_ORDER))
    row = F.struct(*CLAIM_FEED_COLUMNS)
    outcome = (
        F.when(~has_keys(), "quarantined")
        .when(F.row_number().over(newest) == 1, "in_fact")
        .when(row.eqNullSafe(F.lag(row).over(newest)), "repeated")
        .otherwise("superseded")
    )
    return (
        raw.withColumn("outcome", outcome)
        .groupBy("src_file", "landed_ts")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            *[F.count_if(F.col("outcome") == o).alias(o) for o in ("quarantined", "repeated", "superseded", "in_fact")],
        )
    )


def version_changes(raw: DataFrame) -> DataFrame:
    """Each version of a claim whose status, paid amount or service date differs from the version before.

    Repeats of a row share its rank and differ from nothing, so they need no
    step of their own.  Values are parsed after the window.
    """
    oldest = Window.partitionBy(trim_spaces("claim_id")).orderBy(
        *[F.col(c).asc_nulls_first() for c in dict.fromkeys(("source_ts", "landed_ts", *CLAIM_FEED_COLUMNS))]
    )
    tracked = F.struct("status", "paid_amt", "claim_date")
    rows = raw.filter(has_keys()).withColumns({"version": F.dense_rank().over(oldest), "old": F.lag(tracked).over(oldest)})

    def values(prefix: str) -> list[Column]:
        status, paid, date = (F.col(f"{prefix}{c}") for c in ("status", "paid_amt", "claim_date"))
        return [upper_code(status), parse_amount(paid), F.to_date(parse_timestamp(date))]

    rows = rows.filter(F.col("version") > 1)
    names = ("status", "paid_amt", "service_date")
    pairs = {f"old_{n}": v for n, v in zip(names, values("old."))} | {f"new_{n}": v for n, v in zip(names, values(""))}
    flags = {f"{flag}_changed": ~F.col(f"old_{n}").eqNullSafe(F.col(f"new_{n}")) for flag, n in zip(("status", "paid", "date"), names)}
    columns = [c for n in names for c in (f"old_{n}", f"new_{n}")]
    return (
        rows.withColumns(pairs).withColumns(flags)
        .filter(F.col("status_changed") | F.col("paid_changed") | F.col("date_changed"))
        .select(trim_spaces("claim_id").alias("claim_id"), "version", "source_ts", "landed_ts", *columns, *flags)
    )


def claims_development(raw: DataFrame) -> DataFrame:
    """Claims, billed and paid totals per service month, as they stood at the end of every month of landings.

    A claim's last row of a landing month is its state until its next such
    row.  It counts as a plus in its own month and as a minus in that next
    month, so running sums over a small table of months give every state
    without rebuilding any.
    """
    landed = month_start("landed_ts")
    states = choose_versions(raw.withColumn("_landed", landed), LANDING_ORDER, per=["_landed"])
    following = F.lead("_landed").over(Window.partitionBy("claim_id").orderBy("_landed"))
    states = states.select("claim_id", "_landed", month_start("claim_ts").alias("service_month"), "amount", "paid_amt")
    states = states.withColumn("_until", following)
    steps = F.array(F.struct(F.col("_landed").alias("month"), F.lit(1).alias("sign")), F.struct(F.col("_until").alias("month"), F.lit(-1).alias("sign")))
    moved = states.select("service_month", "amount", "paid_amt", F.inline(steps)).filter("month is not null")
    # Amounts too large for exact cents are carried as doubles.
    sums = {"claims": F.sum("sign")}
    for name, col in (("billed", "amount"), ("paid", "paid_amt")):
        cents = to_cents(col)
        sums |= {
            f"{name}_n": F.sum(F.when(F.col(col).isNotNull(), F.col("sign"))),
            f"{name}_cents": F.sum(cents * F.col("sign")),
            f"{name}_n_large": F.sum(F.when(cents.isNull() & F.col(col).isNotNull(), F.col("sign"))),
            f"{name}_large": F.sum(F.when(cents.isNull(), F.col(col) * F.col("sign"))),
        }
    changes = moved.groupBy("service_month", "month").agg(*[c.alias(n) for n, c in sums.items()])
    span = raw.agg(F.min(landed).alias("first"), F.max(landed).alias("last")).filter("first is not null")
    months = span.select(F.explode(F.expr("sequence(first, last, interval 1 month)")).alias("as_of_month"))
    # Both sides hold one row per month or pair of months, however many claims there are.
    grid = changes.select("service_month").distinct().join(F.broadcast(months))
    same = F.col("c.service_month").eqNullSafe(F.col("g.service_month")) & (F.col("month") == F.col("as_of_month"))
    table = grid.alias("g").join(changes.alias("c"), same, "left").select("as_of_month", "g.service_month", *sums)
    so_far = Window.partitionBy("service_month").orderBy("as_of_month").rowsBetween(Window.unboundedPreceding, 0)
    table = table.select("as_of_month", "service_month", *[F.coalesce(F.sum(n).over(so_far), F.lit(0)).alias(n) for n in sums])

    def total(name: str) -> Column:
        exact = F.col(f"{name}_cents").cast("double")
        large = F.when(F.col(f"{name}_n_large") > 0, exact + F.col(f"{name}_large")).otherwise(exact)
        return F.when(F.col(f"{name}_n") > 0, large).alias(name)

    lag = F.months_between("as_of_month", "service_month").cast("int")
    return table.filter("claims > 0").select(
        "as_of_month", "service_month", lag.alias("lag_months"), F.col("claims").cast("long").alias("claims"), total("billed"), total("paid")
    )
