"""From raw documents to token ids: five stages, each over all that the one before kept.

``run`` writes every stage's documents to the shared working folder and reads
them again, so a later failure doesn't repeat earlier stages' work.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from freedocks.llm import chunk_codec, decontaminate, near_duplicates, personal_data, quality
from freedocks.llm.queries import held_out, tokenizer_path
from freedocks.llm.stored import stored


def good_documents(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents that the quality classifier doesn't reject."""
    labels = spark.read.parquet(f"{tables}/labels.parquet").where(~held_out("doc_id"))
    scored = quality.score_documents(docs, quality.train(docs, labels))
    return scored.where("quality_score >= 0.5").select(docs.columns)


def distinct_documents(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """One document of each group of near duplicates: the one with the smallest id.

    Rows that repeat this id all stay, as do rows without an id.
    """
    found = near_duplicates.near_duplicates(docs.select("doc_id", "text"))
    return docs.join(found.where("doc_id != component_id").select("doc_id").distinct(), "doc_id", "left_anti").select(docs.columns)


def documents_without_benchmarks(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents with benchmark passages cut out of their texts."""
    cut = decontaminate.find_benchmark_text(docs, spark.read.parquet(f"{tables}/benchmark.parquet"), cut=True)
    return with_length(cut).select(docs.columns)


def documents_without_personal_data(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents with personal data, and what would disclose it, replaced by its kind."""
    return with_length(personal_data.redact_personal_data(docs)).select(docs.columns)


def encoded_documents(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents with their token ids."""
    return chunk_codec.encode_documents(docs, tokenizer_path("word_bpe_49k.json"))


def with_length(docs: DataFrame) -> DataFrame:
    """``n_chars`` brought up to date with the text, where there is such a column."""
    return docs.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else docs


STAGES = [
    ("quality classifier", good_documents),
    ("near-duplicate removal", distinct_documents),
    ("benchmark decontamination", documents_without_benchmarks),
    ("personal data removal", documents_without_personal_data),
    ("token encoding", encoded_documents),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """The stages applied to the ``documents`` table in the folder ``tables``."""
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables), name.replace(" ", "-"))
    return docs
