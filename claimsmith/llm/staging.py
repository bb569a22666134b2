"""Written intermediate tables and stable row ids."""

from __future__ import annotations

import shutil
import tempfile
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimsmith.session import work_dir

#: Spark's setting for the bytes that are handed to a Python worker at once, and its value here unless the session has one.
BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch", str(4 << 20)
#: The archive sent to each application's executors; its folder goes when this process ends.
_shipped: dict[str, tempfile.TemporaryDirectory] = {}


def ship_package(spark: SparkSession) -> None:
    """Let the Python workers import this package, installed on their machines or not; once per application.

    Workers also get long texts in small batches, as a batch is held in memory several times.
    """
    sc = spark.sparkContext
    if spark.conf.get(BATCH_BYTES[0], None) is None:
        spark.conf.set(*BATCH_BYTES)
    if sc.applicationId not in _shipped:
        package = Path(__file__).resolve().parents[1]
        folder = _shipped[sc.applicationId] = tempfile.TemporaryDirectory()
        tree = shutil.copytree(package, Path(folder.name, "tree", package.name), ignore=shutil.ignore_patterns("__pycache__"))
        sc.addPyFile(shutil.make_archive(str(Path(folder.name, package.name)), "zip", tree.parent))


def staged(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to shared storage and read it back.

    Cuts the lineage, so a lost executor costs no more than the tasks it was
    running, and lets adaptive execution split a hot key on both sides of a
    later join, which it only does for sides read straight from a shuffle.
    """
    spark = df.sparkSession
    path = work_dir(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def with_row_ids(df: DataFrame, id_col: str, name: str) -> DataFrame:
    """``df`` plus ``__row_id``, a long that is different in every row.

    An id column without nulls and repeats serves as it is.  Otherwise the
    rows are written once with generated ids, which then stay the same
    however often a task is repeated.
    """
    if dict(df.dtypes)[id_col] in ("bigint", "int"):
        odd = df.groupBy(id_col).count().where(F.col(id_col).isNull() | (F.col("count") > 1))
        if odd.isEmpty():
            return df.withColumn("__row_id", F.col(id_col).cast("long"))
    return staged(df.withColumn("__row_id", F.monotonically_increasing_id()), name)


def join_by_row(df: DataFrame, found: DataFrame, column: str) -> DataFrame:
    """``df`` plus the column that ``found`` has for its ``row_id``, named with two underscores in front; null where it has none."""
    return df.join(found.select(F.col("row_id").alias("__row_id"), F.col(column).alias(f"__{column}")), "__row_id", "left")


def read_table(spark: SparkSession, folder: str, name: str, *columns: str) -> DataFrame:
    """The named columns of the Parquet table ``name`` in ``folder``."""
    return spark.read.parquet(f"{folder}/{name}.parquet").select(*columns)
