"""The corpus operators applied to a folder of Parquet tables.

Each function takes the session and the folder, works on whole tables and whole
texts, and returns one row per document (or conversation, or match). Tokenizer
files come from the folder that the environment variable TOKENIZER_DIR names.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from freedocks.llm import chat, chunk_codec, decontaminate, near_duplicates, personal_data, phrases, quality, quality_rules, repeats, shards, token_store, vector_search, whitening
from freedocks.session import new_work_path

#: The id written after every document, and the number of shards documents are spread over.
END_ID, SHARDS = 1, 40


def tokenizer_path(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _table(spark: SparkSession, tables: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables}/{name}.parquet")


def stored_token_ids(spark: SparkSession, tables: str) -> DataFrame:
    """Every document's ids in an indexed token store, read back by key: place, length and checksum."""
    documents = _table(spark, tables, "documents")
    path = new_work_path(spark, "token-store")
    token_store.write_token_store(documents, path, tokenizer_path("word_bpe_49k.json"), END_ID)
    found = token_store.read_token_store(spark, path, documents.select(F.col("doc_id").alias("key")))
    return found.select(F.col("key").alias("doc_id"), "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def repeated_passages(spark: SparkSession, tables: str) -> DataFrame:
    """What is left of every document without the 50-byte passages that earlier documents hold."""
    kept = repeats.without_repeats(_table(spark, tables, "documents"))
    return kept.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def personal_data_spans(spark: SparkSession, tables: str) -> DataFrame:
    """Counts and places of personal data in every document, with the terms that would disclose it."""
    found = personal_data.find_personal_data(_table(spark, tables, "documents"))
    base = F.filter("spans", lambda s: s["kind"] != "term")
    listed = [F.concat_ws(",", F.transform(x, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string")))) for x in (base, F.col("spans"))]
    kinds = F.transform("spans", lambda s: s["kind"])
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, kind))).cast("long").alias(f"n_{kind}") for kind in personal_data.KINDS[:4]]
    return found.select("doc_id", *counts, F.sha2(listed[0], 256).alias("base_sha256"), listed[1].alias("spans"))


def formatted_conversations(turns: DataFrame) -> DataFrame:
    """Digests of the turns and of the text under the loss mask, read back from the rendered conversations."""

    def digest(text: str) -> str:
        return hashlib.sha256(text.encode()).hexdigest()

    def read_back(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for rendered, spans in zip(batch.column("rendered"), batch.column("loss_spans"), strict=True):
                text = rendered.as_py()
                said = chat.read_turns(text)
                loss = chat.loss_text(text, [(s["start"], s["end"]) for s in spans.as_py()])
                rows.append((len(said), digest("".join(f"{role}\n{words}\n" for role, words in said)), len(loss), digest(loss), len(text)))
            columns = [pa.array(c) for c in zip(*rows, strict=True)]
            if rows:
                yield pa.RecordBatch.from_arrays([batch.column("conv_id"), *columns], names=names)

    schema = "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"
    names = [field.split()[0] for field in schema.split(", ")]
    made = chat.format_conversations(turns, tokenizer_path("byte_bpe_50k.json"))
    return made.select(F.col("conv_id").cast("long"), "rendered", "loss_spans").mapInArrow(read_back, schema)


def document_shards(spark: SparkSession, tables: str) -> DataFrame:
    """Documents in shards of equal row counts, with equal texts together where they fit."""
    text = F.coalesce("text", F.lit(""))
    documents = _table(spark, tables, "documents").select("doc_id", (F.octet_length(text) + 16).cast("long").alias("size"), F.crc32(text).alias("text_crc32"), F.xxhash64("text", F.octet_length(text)).alias("text_hash"))
    placed = shards.balanced_shards(documents, "text_hash", SHARDS)
    return placed.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def benchmark_overlap(spark: SparkSession, tables: str) -> DataFrame:
    """Words of every document that stand in a ten-word window of a benchmark item."""
    found = decontaminate.find_benchmark_text(_table(spark, tables, "documents").select("doc_id", "text"), _table(spark, tables, "benchmark"))
    hits = F.aggregate("benchmark_spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    items = F.col("benchmark_items")
    return found.select("doc_id", "n_words", hits.alias("n_hit"), F.size(items).cast("long").alias("n_items"), F.sha2(F.concat_ws(",", items), 256).alias("items_sha256"), (hits > 0).alias("contaminated"))


def near_duplicate_documents(spark: SparkSession, tables: str) -> DataFrame:
    """The near-duplicate component of every document, and whether the document stands for it."""
    found = near_duplicates.near_duplicates(_table(spark, tables, "documents"))
    return found.withColumn("kept", F.col("doc_id") == F.col("component_id"))


def held_out(doc_id):
    """Whether a document's label is kept from training: one in three, by a checksum of its id."""
    return F.crc32(F.col(doc_id).cast("string")) % 3 == 1


def document_quality(spark: SparkSession, tables: str) -> DataFrame:
    """A quality score for every document, learnt from the labels that aren't held out."""
    documents = _table(spark, tables, "documents").select("doc_id", "text")
    model = quality.train(documents, _table(spark, tables, "labels").where(~held_out("doc_id")))
    scored = quality.score_documents(documents, model).withColumnRenamed("quality_score", "score")
    return scored.select("doc_id", held_out("doc_id").alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def nearest_vectors(spark: SparkSession, tables: str) -> DataFrame:
    """The five vectors with the largest inner product for every fiftieth vector, in whole 256ths."""
    vectors = _table(spark, tables, "embeddings")
    whole = F.transform("embedding", lambda x: F.when(F.isnan(x) | (F.abs(x) == float("inf")), x).otherwise(F.floor(x.cast("double") * 256)).cast("double"))
    return vector_search.top_products(vectors.select("vec_id", whole.alias("vector")), F.col("vec_id") % 50 == 0, 5)


def encoded_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Digests of every document's ids and of the text decoded from them."""
    made = chunk_codec.encode_documents(_table(spark, tables, "documents").select("doc_id", "text"), tokenizer_path("word_bpe_49k.json"), decode=True)
    return made.select("doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def judged_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Counts of every document, and whether it is kept: not too short, repetitive or unlike its language and source."""
    return quality_rules.judge_documents(_table(spark, tables, "documents"))


def language_phrases(spark: SparkSession, tables: str) -> DataFrame:
    """The 2,000 phrases of each language whose two or three words belong together most."""
    return phrases.collocations(_table(spark, tables, "documents"))


def whitened_vectors(spark: SparkSession, tables: str) -> DataFrame:
    """Every usable vector, in whole 64ths, on the 16 components of largest variance, each scaled to a variance of one."""
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    vectors = _table(spark, tables, "embeddings").where(finite)
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * 64) + 1_000_000)
    made = whitening.whiten(vectors.select("vec_id", whole.alias("vector")))
    entries = made.select("vec_id", "n", "deviation", F.posexplode("whitened").alias("at", "whitened"), "explained", "identity_error")
    return entries.select("vec_id", (F.col("at") + 1).alias("component"), "n", "deviation", "whitened", F.get("explained", "at").alias("explained"), "identity_error")
