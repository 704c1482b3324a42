"""Corpus preparation from raw documents to token ids, one stage after another.

Every stage takes what the one before it kept. All but the last return the columns of
``documents``; the last returns the token ids of each document.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paylens.llm import bpe, decontaminate, jaccard, quality, secrets
from paylens.llm.texts import read_table, row_key
from paylens.session import materialize


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the standard quality policy, whole texts judged; null and blank texts fail it.

    Repeated rows are judged alike, an empty table stays empty, and columns may have any name.
    """
    rows = docs.select(F.struct(*docs.columns).alias("document"), "text")
    rated = quality.ledger(quality.measure(rows, keep=["document"]))
    return rated.where(quality.passes(quality.STANDARD)).select("document.*")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One row of each group of near duplicates, one with the least id.

    Rows without words, null texts among them, stay as they are; repeated rows are near duplicates. An empty
    table stays empty, and columns may have any name.
    """
    rows = jaccard.similar_rows(docs).groupBy("component", "row").agg(F.count("*").alias("copies"))
    rows = materialize(rows, "near-rows")
    least = F.struct(F.col("row.id").isNull(), "row")  # a null id comes last
    first = rows.where("component is not null").groupBy("component").agg(F.min_by(F.struct("row", "copies"), least).alias("first"))
    first = materialize(first.select("first.*"), "near-first")

    key = row_key("doc_id", F.coalesce("text", F.lit("")))
    keyed = docs.select(key.alias("row"), F.struct(*docs.columns).alias("document"))
    whole = first.where("copies = 1").select("row").union(rows.where("component is null").select("row"))
    repeated = keyed.join(first.where("copies > 1"), "row", "left_semi").dropDuplicates(["row"])
    return keyed.join(whole, "row", "left_semi").union(repeated).select("document.*")


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents of which benchmark passages make up less than a twentieth; null and empty texts have none.

    Repeated rows share their fate, an empty table stays empty, and columns may have any name.
    """
    found = decontaminate.find_passages(docs, read_table(spark, sf_dir, "benchmark"))
    bad = found.where(decontaminate.is_contaminated(F.col("n_hit"), F.col("n_words"))).select("row")
    return docs.join(bad, row_key("doc_id", "text") == bad["row"], "left_anti")


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, their secrets replaced by a mark; null texts stay null, and columns may have any name."""
    return secrets.redact(docs, secrets.find_secrets(docs))


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document, repeated rows included; null and empty texts have none."""
    return bpe.encode_texts(docs, bpe.read_vocabulary())


STAGES = [
    ("quality rules", keep_good_quality),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_contaminated),
    ("secrets", redact_secrets),
    ("token ids", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over ``documents``, each written as Parquet and read again by the next."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES[:-1]:
        docs = materialize(stage(spark, docs, sf_dir), "corpus")
    return STAGES[-1][1](spark, docs, sf_dir)
