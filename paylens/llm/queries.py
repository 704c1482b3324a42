"""Corpus jobs over the tables of a data folder, each ``job(spark, data_dir) -> DataFrame``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paylens.llm import (
    alignment, archive, boilerplate, bpe, decontaminate, filter_audit, jaccard, language_model, line_runs, quality, repeats, secrets, token_store,
)
from paylens.llm.texts import read_table
from paylens.session import scratch_path


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode every document with the byte-level BPE ranks, decode the ids, and give digests of both."""
    vocabulary = bpe.read_vocabulary()
    encoded = bpe.encode_texts(read_table(spark, data_dir, "documents"), vocabulary)
    return bpe.decode_ids(encoded, vocabulary).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(" ", F.col("ids").cast("array<string>")).cast("binary"), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measurements, failed rules and verdict of the standard policy for every document."""
    rated = quality.ledger(quality.measure(read_table(spark, data_dir, "documents")))
    return rated.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        (~quality.passes(quality.BASE)).alias("base_failed"),
        quality.passes(quality.STANDARD).alias("kept"),
        "failed_rules",
    )


def page_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive every page, put every record together again from the archive and list them."""
    path = scratch_path(spark, "archive")
    pages = read_table(spark, data_dir, "pages")
    archive.write_archive(pages, path)
    id_type = pages.schema["page_id"].dataType
    return archive.rebuild_records(archive.read_archive(spark, path)).select(
        F.col("record_id").cast(id_type).alias("page_id"),
        "payload_bytes", "payload_digest", "record_type",
        F.col("refers_to").cast(id_type).alias("refers_to"),
        "url",
    )


def page_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every page, without menus, adverts and other boilerplate."""
    texts = boilerplate.extract_main_text(read_table(spark, data_dir, "pages"))
    return texts.withColumn("n_chars", F.length("text").cast("long"))


def stored_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the token ids of all documents as wavelet matrices and list them as read back."""
    path = scratch_path(spark, "tokens")
    token_store.write_tokens(read_table(spark, data_dir, "documents"), path)
    return token_store.read_tokens(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets of every document, and how many of them look live."""
    found = secrets.find_secrets(read_table(spark, data_dir, "documents"))
    base = F.filter("spans", lambda x: x["rank"] < len(secrets.BASE_KINDS))
    count = lambda kind: F.size(F.filter("spans", lambda x: x["kind"] == kind)).cast("long")
    return found.select(
        "doc_id",
        count("assign").alias("n_assign"), count("access").alias("n_access"), count("hex").alias("n_hex"),
        F.sha2(secrets.span_list(base).cast("binary"), 256).alias("base_sha256"),
        secrets.span_list(F.col("spans")).alias("spans"),
        F.size(F.filter("spans", lambda x: x["live"])).cast("long").alias("n_live"),
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words of every document that lie in passages of benchmark items."""
    found = decontaminate.find_passages(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "items").cast("binary"), 256).alias("items_sha256"),
        decontaminate.is_contaminated(F.col("n_hit"), F.col("n_words")).alias("contaminated"),
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that are linked by near-identical texts."""
    return jaccard.group_similar(read_table(spark, data_dir, "documents"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document once long repeats of earlier text are removed."""
    found = repeats.remove_repeats(read_table(spark, data_dir, "documents"))
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log probability of every document; a seventh of the documents, chosen by id, is held out from training."""
    docs = read_table(spark, data_dir, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 2, F.lit(False))
    return language_model.score_texts(docs, ~held_out).withColumn("held_out", held_out)


def filter_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """What five quality filters remove at each step of every order, for each source, and their fair shares."""
    counts = filter_audit.count_failures(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))
    return filter_audit.audit_filters(counts)


def common_line_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without the lines that ten or more documents hold."""
    found = line_runs.drop_common_lines(read_table(spark, data_dir, "documents"), min_docs=10)
    return found.select("doc_id", "n_lines", "n_dropped", F.sha2("kept", 256).alias("kept_sha256"))


def token_alignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the tokens of two tokenizers cover the same bytes of every document, and how usual their pairs are."""
    aligned = alignment.align_texts(read_table(spark, data_dir, "documents"))
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    return alignment.rate_links(aligned.withColumn("groups_sha256", digest).drop("groups")).select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"
    )
