"""The operators applied to the tables of a folder; each job returns one row per document, page or vector."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from claimsmith.llm import archives, decontamination, languages, lines, main_text, negatives, passages, phrases, substrings, tokens, toxicity
from claimsmith.llm.embeddings import near_duplicate_vectors
from claimsmith.llm.near_documents import near_duplicate_groups
from claimsmith.llm.staging import read_table, staged


#: Documents of this score or more are toxic.
TOXIC = 0.3


def held_out(id_col: str) -> Column:
    """Whether a document belongs to the quarter whose labels no model learns from."""
    return F.crc32(F.col(id_col).cast("string")) % 4 == 2


def words_hit(found: str) -> Column:
    """The number of words that a result of ``find_benchmark_passages`` found in the benchmark."""
    return F.aggregate(f"{found}.spans", F.lit(0).cast("long"), lambda n, s: n + s["stop"] - s["first"])


def contaminated(found: str) -> Column:
    """Whether a twentieth of a document's words or more stand in the benchmark."""
    hit = words_hit(found)
    return (hit > 0) & (20 * hit >= F.col(f"{found}.n_words"))


def token_round_trip(spark: SparkSession, folder: str, model: str | None = None) -> DataFrame:
    """Encode every document and decode it again: token count and digests of the ids and of the decoded text."""
    pieces = tokens.Pieces(tokens.read_model(model))
    docs = tokens.encode(read_table(spark, folder, "documents", "doc_id", "text"), pieces, decoded="decoded")
    return docs.select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document stands in benchmark items; a twentieth of its words makes it contaminated."""
    docs = read_table(spark, folder, "documents", "doc_id", "text")
    found = decontamination.find_benchmark_passages(docs, read_table(spark, folder, "benchmark", "item_id", "text"))
    return found.select(
        "doc_id", "found.n_words", words_hit("found").alias("n_hit"),
        F.size("found.items").cast("long").alias("n_items"),
        F.sha2(F.array_join("found.items", ","), 256).alias("items_sha256"),
        contaminated("found").alias("contaminated"),
    )


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, by a model that never sees the labels of the held-out quarter."""
    docs = read_table(spark, folder, "documents", "doc_id", "text")
    model = toxicity.train(docs, read_table(spark, folder, "labels", "doc_id", "toxic").where(~held_out("doc_id")))
    return toxicity.score(docs, model, to="score").select(
        "doc_id", held_out("doc_id").alias("held_out"), "score", (F.col("score") >= TOXIC).cast("int").alias("predicted")
    )


def page_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Archive every page, storing equal payloads once, then describe each record as read back from the archives."""
    pages = archives.first_copies(read_table(spark, folder, "pages", "page_id", "url", "html"))
    records = archives.read_records(archives.write_archives(pages))
    own = F.octet_length("payload").cast("long")
    found = staged(records.select("page_id", own.alias("payload_bytes"), "payload_digest", "record_type", "refers_to"), "records-read")
    # A revisit holds no payload of its own; its size is that of the record it refers to.
    full = found.where("refers_to is null").groupBy(F.col("page_id").alias("refers_to"), "payload_digest").agg(F.max("payload_bytes").alias("full_bytes"))
    revisits = found.where("refers_to is not null").join(staged(full, "full-sizes"), ["refers_to", "payload_digest"])
    revisits = revisits.withColumn("payload_bytes", F.col("full_bytes"))
    return found.where("refers_to is null").unionByName(revisits.select(found.columns))


def page_main_text(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page, without menus, adverts and other template parts."""
    pages = main_text.extract_main_text(read_table(spark, folder, "pages", "page_id", "url", "html"))
    return pages.select("page_id", "url", "text", F.char_length("text").cast("long").alias("n_chars"))


def passage_removal(spark: SparkSession, folder: str) -> DataFrame:
    """Remove passages of 50 words and more that an earlier document also holds."""
    docs = passages.remove_repeated_passages(read_table(spark, folder, "documents", "doc_id", "text"))
    return docs.select("doc_id", "kept.n_words", "kept.n_removed", F.sha2("kept.text", 256).alias("kept_sha256"))


def substring_removal(spark: SparkSession, folder: str) -> DataFrame:
    """Remove every byte covered by a 200-byte string that also starts elsewhere."""
    docs = substrings.remove_repeated_substrings(read_table(spark, folder, "documents", "doc_id", "text"))
    return docs.select("doc_id", "kept.n_bytes", "kept.n_removed", "kept.n_spans", F.sha2("kept.data", 256).alias("kept_sha256"))


def near_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Group documents whose sets of 5-word shingles have a Jaccard similarity of 0.8 or more."""
    return near_duplicate_groups(read_table(spark, folder, "documents", "doc_id", "text"))


def line_removal(spark: SparkSession, folder: str) -> DataFrame:
    """Remove lines that nearly repeat an earlier line of any document."""
    docs = lines.remove_repeated_lines(read_table(spark, folder, "documents", "doc_id", "text"))
    return docs.select("doc_id", "kept.n_lines", "kept.n_removed", F.sha2("kept.text", 256).alias("kept_sha256"))


def near_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Link all embeddings with a cosine of 0.95 or more."""
    return near_duplicate_vectors(read_table(spark, folder, "embeddings", "vec_id", "embedding"))


def hard_negatives(spark: SparkSession, folder: str) -> DataFrame:
    """Hard negatives for every hundredth embedding, among all embeddings; labels of every seventh are shifted as noise."""
    label = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    rows = read_table(spark, folder, "embeddings", "vec_id", "label", "embedding").withColumn("label", label)
    return negatives.mine_hard_negatives(rows, F.col("vec_id") % 100 == 0, "vec_id", "label", "embedding")


def collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The phrases of two and three words that hold together best in each language."""
    return phrases.mine_phrases(read_table(spark, folder, "documents", "text", "lang"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, by models that never see the held-out quarter."""
    docs = read_table(spark, folder, "documents", "doc_id", "text", "lang")
    models = languages.train(docs.where(~held_out("doc_id")))
    found = languages.identify(docs.drop("lang"), models, to="found")
    return found.select("doc_id", held_out("doc_id").alias("held_out"), F.col("found.lang").alias("lang_pred"), "found.score", "found.bits", "found.known")
