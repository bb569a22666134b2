"""The preparation of a document table for training, from raw rows to token ids.

``STAGES`` lists the stages in order.  Each takes (spark, docs, folder) and
returns a DataFrame, which is written and read again as the next stage's
``docs``.  All but the last return the columns of ``documents``; ``folder``
holds the tables ``labels`` and ``benchmark``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimsmith.llm import decontamination, jobs, lines, near_documents, tokens, toxicity
from claimsmith.llm.staging import read_table, staged, with_row_ids


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents whose worst passage is toxic by the model's score."""
    labels = read_table(spark, folder, "labels", "doc_id", "toxic").where(~jobs.held_out("doc_id"))
    scored = toxicity.score(docs, toxicity.train(docs, labels), to="__score")
    return scored.where(F.col("__score") < jobs.TOXIC).select(docs.columns)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop lines that nearly repeat an earlier one, and documents that had no other line."""
    cleaned = lines.remove_repeated_lines(docs, to="__kept")
    changed = F.col("__kept.n_removed") > 0
    text = F.when(changed, F.col("__kept.text")).otherwise(F.col("text"))
    length = F.when(changed, F.char_length("__kept.text").cast("long")).otherwise(F.col("n_chars"))
    left = ~changed | F.col("__kept.text").rlike(r"[^\x20\x09-\x0D]")
    return cleaned.where(left).withColumns({"text": text, "n_chars": length}).select(docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the first document of each group of near duplicates, and all without one."""
    rows = with_row_ids(docs, "doc_id", "documents-with-ids")
    groups = near_documents.near_duplicate_groups(rows.select(F.col("__row_id").alias("id"), "text"), "id")
    later = groups.where("component_id <> id").select(F.col("id").alias("__row_id"))
    return rows.join(later, "__row_id", "left_anti").select(docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents of which benchmark items hold a twentieth of the words or more."""
    found = decontamination.find_benchmark_passages(docs, read_table(spark, folder, "benchmark", "item_id", "text"), to="__found")
    return found.where(~jobs.contaminated("__found")).select(docs.columns)


def encode_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Add each document's token ids, their number, and whether they decode to the very same text."""
    pieces = tokens.Pieces(tokens.read_model())
    encoded = tokens.encode(docs, pieces, decoded="__decoded")
    same = F.col("__decoded") == F.coalesce("text", F.lit(""))
    return encoded.withColumns({"n_tokens": F.size("token_ids").cast("long"), "decodes": same}).drop("__decoded")


STAGES = [
    ("toxicity", drop_toxic),
    ("repeated_lines", drop_repeated_lines),
    ("near_duplicates", keep_one_of_each_group),
    ("benchmark_passages", drop_contaminated),
    ("tokens", encode_texts),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents`` of a folder."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, sf_dir), f"corpus-{name}")
    return docs
