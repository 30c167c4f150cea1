"""From raw documents to token shards for training.

Each stage takes the documents that the one before kept and returns its own;
the last returns the stored documents.  ``run`` writes every stage's result as
Parquet and reads it again, so a failed run can go on from the last full stage.

The first stage gives each row a number, by which all stages decide: doc_id may be
null or repeated.  Other columns of the documents pass through, whatever their names.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from starloom.config import configure, new_run_dir, table_path
from starloom.llm import decontamination, jobs, shingle_join, source_mix
from starloom.llm.tables import stored

ROW = "_corpus_row"


def _by_row(docs: DataFrame) -> DataFrame:
    """The documents under their row numbers instead of their doc_ids."""
    return docs.withColumn("doc_id", F.col(ROW))


def _only(docs: DataFrame, kept: DataFrame) -> DataFrame:
    """The rows whose numbers ``kept`` has as doc_id."""
    return docs.join(kept.select(F.col("doc_id").alias(ROW)), ROW, "left_semi").select(docs.columns)


def keep_good_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects; without enough
    labels for a classifier, none."""
    numbered = stored(docs.withColumn(ROW, F.monotonically_increasing_id()), "numbered-documents")
    labels = spark.read.parquet(table_path(sf_dir, "labels")).join(numbered.select("doc_id", ROW), "doc_id")
    scores = jobs.judge_quality(_by_row(numbered), _by_row(labels), unfitted=1.0)
    return _only(numbered, scores.where("predicted = 1"))


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest doc_id of each group of near-duplicates."""
    groups = shingle_join.near_duplicates(_by_row(docs)).select(F.col("doc_id").alias(ROW), "component_id")
    first = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", ROW))
    firsts = groups.join(docs.select(ROW, "doc_id"), ROW).groupBy("component_id").agg(first.alias("first"))
    return _only(docs, firsts.select(F.col(f"first.{ROW}").alias("doc_id")))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that hold a passage of the benchmark."""
    benchmark = spark.read.parquet(table_path(sf_dir, "benchmark"))
    return _only(docs, decontamination.find_benchmark_passages(_by_row(docs), benchmark).where("n_hit = 0"))


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take documents so that sources come near their target weights; a
    document that the mix takes twice has two rows."""
    mixed = source_mix.mix_sources(_by_row(docs)).where("copies > 0")
    taken = mixed.select(F.col("doc_id").alias(ROW), F.explode(F.sequence(F.lit(1).cast("long"), "copies"))).select(ROW)
    return docs.join(taken, ROW).select(docs.columns)


def store_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write token shards and list the stored documents."""
    found = jobs.store_documents(spark, _by_row(docs)).withColumnRenamed("doc_id", ROW)
    names = docs.select(ROW, "doc_id").distinct()
    return found.join(names, ROW).select("doc_id", *found.drop(ROW).columns)


STAGES = [
    ("quality classifier", keep_good_texts),
    ("near-duplicate join", keep_one_of_each),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("source mixture", mix_to_weights),
    ("token shards", store_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages over ``documents`` and return the last one's result."""
    root = new_run_dir(configure(spark), "corpus-pipeline")
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    for number, (_, stage) in enumerate(STAGES):
        path = f"{root}/{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
