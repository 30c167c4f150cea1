"""Runnable corpus jobs: each takes a session and a folder of Parquet tables.

Texts come from ``documents``; tokenizer files from the folder that the
environment variable TOKENIZER_DIR names, unless another is given.
"""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession, functions as F

from starloom.config import configure, new_run_dir, table_path
from starloom.llm import (
    decontamination, digest_index, fill_in_middle, filter_audit, language_models, license_scan,
    quality_model, repeated_passages, shingle_join, source_mix, token_counts, token_store, toxicity,
)


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return configure(spark).read.parquet(table_path(data_dir, name))


def _tokenizer_file(name: str, folder: str | None) -> Path:
    return Path(folder or os.environ["TOKENIZER_DIR"], name)


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document the one that stays of all with the same text, ignoring
    the case of A-Z: the largest doc_id."""
    docs = _table(spark, data_dir, "documents")
    return digest_index.deduplicate(docs, docs)


def token_counts_per_document(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Exact token counts of every document and whether they exceed a context of 4,096."""
    model = _tokenizer_file("piece_bpe_32k.model", tokenizer_dir).read_bytes()
    counts = token_counts.count_tokens(_table(spark, data_dir, "documents"), model, limit=4096)
    return counts.select("doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > 4096).alias("over_limit"), "fitting_chars")


def token_shards(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Encode the corpus into token shards, read them back and list each
    document's place, length and checksum."""
    return store_documents(spark, _table(spark, data_dir, "documents"), tokenizer_dir)


def store_documents(spark: SparkSession, docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Write the documents' token ids to a new folder of shards and read them back."""
    path = new_run_dir(spark, "token-shards")
    definition = _tokenizer_file("byte_bpe_50k.json", tokenizer_dir).read_text(encoding="utf-8")
    token_store.write_tokens(docs, definition, path)
    return token_store.read_token_documents(spark, path)


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that the training mix takes from each document, so that sources
    come near their target weights."""
    mixed = source_mix.mix_sources(_table(spark, data_dir, "documents"))
    return mixed.select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "source", "copies")


def _id_remainder(divisor: int):
    return F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(divisor))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, by models learned from two thirds of the
    documents; the others, marked held_out, show how well they do."""
    docs = _table(spark, data_dir, "documents")
    found = language_models.identify_languages(docs, docs.where(_id_remainder(3) != 1))
    return found.select(
        "doc_id", (_id_remainder(3) == 1).alias("held_out"), F.coalesce("lang_pred", F.lit("und")).alias("lang_pred"),
        "score", "bits", "rejected")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document, learned from four fifths of the labels."""
    return judge_quality(_table(spark, data_dir, "documents"), _table(spark, data_dir, "labels"))


def judge_quality(docs: DataFrame, labels: DataFrame, unfitted: float = 0.0) -> DataFrame:
    """Scores and decisions by a model that learns from four fifths of the
    labels; all scores are ``unfitted`` if these are too few."""
    taught = labels.where(_id_remainder(5) != 0).select("doc_id", F.col("quality").alias("label"))
    return quality_model.score_quality(docs, taught, unfitted).select(
        "doc_id", (_id_remainder(5) == 0).alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity score of every document, learned from four fifths of the labels."""
    taught = _table(spark, data_dir, "labels").where(_id_remainder(5) != 0).select("doc_id", F.col("toxic").alias("label"))
    return toxicity.score_toxicity(_table(spark, data_dir, "documents"), taught).select(
        "doc_id", (_id_remainder(5) == 0).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"),
        "insults")


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words of every document that repeat a passage of the benchmark, and whose."""
    found = decontamination.find_benchmark_passages(
        _table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "items").cast("binary"), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"), "spans")


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents whose five-word shingles overlap by 80% or more."""
    return shingle_join.near_duplicates(_table(spark, data_dir, "documents"))


def shared_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stretches of 50 words or more that documents share."""
    return repeated_passages.repeated_passages(_table(spark, data_dir, "documents"))


def license_statements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Known licence statements and notices in documents."""
    return license_scan.find_licenses(_table(spark, data_dir, "documents"))


def middle_filling_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents rearranged for training to fill in their middle, as checksums of
    the new texts and of the originals rebuilt from them."""
    made = fill_in_middle.fill_in_middle(_table(spark, data_dir, "documents"))
    return made.select(
        "doc_id", "n", "form", "prefix_chars", "middle_chars",
        F.sha2(F.col("text").cast("binary"), 256).alias("output_sha256"),
        F.sha2(fill_in_middle.restored_text().cast("binary"), 256).alias("restored_sha256"))


def filter_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """What five text filters remove from each language in every order."""
    return filter_audit.audit_filters(*filter_audit.judge_texts(
        _table(spark, data_dir, "documents"), _table(spark, data_dir, "labels")))
