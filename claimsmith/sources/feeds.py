"""Raw feed readers.

The feeds arrive either as Parquet tables of text columns (one table per
feed) or as header CSV files.  CSV is read with a fixed schema and no
inference; by default columns bind by position, as the landing files
carry no reliable header, and extra columns are ignored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType, TimestampType

from claimsmith.sources.datasets import read_csv

CLAIM_FEED = "claim_feed"
MEMBER_FEED = "member_feed"
PROVIDER_FEED = "provider_feed"

# Raw column order of each feed, all text except the load-side times.
CLAIM_FEED_COLUMNS = (
    "claim_id",
    "member_id",
    "provider_id",
    "diagnosis",
    "claim_date",
    "amount",
    "paid_amt",
    "status",
    "adjudicated_date",
    "source_ts",
    "src_file",
    "landed_ts",
)
MEMBER_FEED_COLUMNS = ("member_id", "member_name", "age", "gender", "state", "join_date", "extract_ts")
PROVIDER_FEED_COLUMNS = ("provider_id", "provider_name", "speciality", "city", "state", "join_date", "extract_ts")

_TIMESTAMP_COLUMNS = {"source_ts", "landed_ts", "extract_ts"}


def feed_schema(columns: tuple[str, ...]) -> StructType:
    return StructType(
        [StructField(c, TimestampType() if c in _TIMESTAMP_COLUMNS else StringType(), True) for c in columns]
    )


CLAIM_FEED_SCHEMA = feed_schema(CLAIM_FEED_COLUMNS)
MEMBER_FEED_SCHEMA = feed_schema(MEMBER_FEED_COLUMNS)
PROVIDER_FEED_SCHEMA = feed_schema(PROVIDER_FEED_COLUMNS)


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """A Parquet table ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(table_path(data_dir, name))


def read_claim_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, CLAIM_FEED).select(*CLAIM_FEED_COLUMNS)


def read_member_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, MEMBER_FEED).select(*MEMBER_FEED_COLUMNS)


def read_provider_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, PROVIDER_FEED).select(*PROVIDER_FEED_COLUMNS)


def read_feed_csv(spark: SparkSession, path: str, schema: StructType, by_header: bool = False) -> DataFrame:
    """Read header CSV files with a fixed schema, exactly as ``export_csv`` writes them.

    Commas, quotes, line breaks and outer white space within a field survive,
    and a quoted empty field is empty text where an unquoted one is null.
    ``by_header=False`` binds columns by position (missing trailing columns
    become null, extra ones are ignored); ``True`` makes Spark check the
    header names against the schema.  Malformed values become null.  A file
    is read by one task, as its line breaks may stand within fields, so large
    feeds should land as many files.
    """
    return read_csv(spark, path, schema, by_header)


def read_claims_csv(spark: SparkSession, path: str, by_header: bool = False) -> DataFrame:
    return read_feed_csv(spark, path, CLAIM_FEED_SCHEMA, by_header)


def read_members_csv(spark: SparkSession, path: str, by_header: bool = False) -> DataFrame:
    return read_feed_csv(spark, path, MEMBER_FEED_SCHEMA, by_header)


def read_providers_csv(spark: SparkSession, path: str, by_header: bool = False) -> DataFrame:
    return read_feed_csv(spark, path, PROVIDER_FEED_SCHEMA, by_header)


def newest_time(times: DataFrame) -> str | None:
    """The greatest value of the only column of ``times``, as UTC text; None without rows.

    The value travels as text so no Python-side time zone can shift it.
    """
    return times.toDF("t").agg(F.date_format(F.max("t"), "yyyy-MM-dd HH:mm:ss.SSSSSS")).first()[0]


def latest_load_time(spark: SparkSession, data_dir: str, feeds: tuple[str, ...]) -> str | None:
    """Greatest load time (``landed_ts`` or ``extract_ts``) over the given feeds, as UTC text.

    Used as the default run time: the run happens once the last input landed.
    """
    parts = []
    for feed in feeds:
        col = "landed_ts" if feed == CLAIM_FEED else "extract_ts"
        parts.append(read_table(spark, data_dir, feed).select(F.max(col).alias("t")))
    df = parts[0]
    for p in parts[1:]:
        df = df.unionByName(p)
    return newest_time(df)
