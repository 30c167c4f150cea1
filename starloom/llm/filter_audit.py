"""How filters act on one another when documents pass them in some order.

Each filter has a stored table of the documents that fail it.  What a filter
removes after a set of others are the failing documents that no filter of the
set has removed: a left anti join with what the set removes.  The left semi join
has those that the filter would have removed too.  Both joins run over all sets
at once, as a document's failures are few; orders then are sums over sets.

Tables with rows per document are joined by sorting.  Left to itself, Spark would
broadcast the failures by the size of their small files, though each row becomes 32.
"""

from __future__ import annotations

from itertools import permutations
from math import factorial

from pyspark.sql import Column, DataFrame, Window, functions as F

from starloom.config import new_run_dir
from starloom.llm.tables import stored

FILTERS = "ABCDE"


def text_failures(text: Column) -> dict[str, Column]:
    """Conditions on a text alone: fewer than 100 words; under 80% of words
    distinct; over 10% capitals; marks of markup and tables."""
    words = F.array_remove(F.split(text, r"[\x20\x09-\x0D]+"), "")
    return {
        "A": F.size(words) < 100,
        "B": 100 * F.size(F.array_distinct(words)) < 80 * F.size(words),
        "C": 100 * F.regexp_count(text, F.lit("[A-Z]")) > 10 * F.length(text),
        "D": text.rlike("[#$%&*|]"),
    }


def judge_texts(docs: DataFrame, labels: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Documents (document, part, good, toxic) and their failures (document,
    filter), both stored, with one folder of failing documents per filter.

    E fails a text that a document with a smaller doc_id has too.  Documents are
    numbered, as doc_ids may repeat; a null doc_id counts as the largest.  Labels
    that are null or missing count as neither good nor toxic, and of repeated
    ones the largest does.
    """
    text = F.coalesce("text", F.lit(""))
    failed = [F.when(condition, name) for name, condition in text_failures(F.col("text")).items()]
    read = docs.select("doc_id", F.coalesce("lang", F.lit("")).alias("part"), text.alias("text"))
    judged = stored(read.select(
        F.monotonically_increasing_id().alias("document"), "doc_id", "part",
        F.coalesce("doc_id", F.lit(2**63 - 1)).alias("rank"), F.unhex(F.sha2(F.col("text").cast("binary"), 256)).alias("digest"),
        F.array_compact(F.array(*failed)).alias("failed")), "judged-documents")
    firsts = judged.groupBy("digest").agg(F.min("rank").alias("rank"))
    repeats = judged.join(firsts.hint("merge"), ["digest", "rank"], "left_anti").select("document", F.lit("E").alias("filter"))
    path = new_run_dir(docs.sparkSession, "failing-documents")
    judged.select("document", F.explode("failed").alias("filter")).unionByName(repeats).write.partitionBy("filter").parquet(path)
    failures = docs.sparkSession.read.schema("document long, filter string").parquet(path)
    known = labels.groupBy("doc_id").agg(F.max("quality").alias("quality"), F.max("toxic").alias("toxic"))
    documents = judged.select("document", "doc_id", "part").join(known.hint("merge"), "doc_id", "left").select(
        "document", "part", F.coalesce(F.col("quality") == 1, F.lit(False)).alias("good"),
        F.coalesce(F.col("toxic") == 1, F.lit(False)).alias("toxic"))
    return stored(documents, "documents-by-part"), failures


def _filter_bit() -> Column:
    """The filter's place in a set of filters, which is written as a number."""
    return F.expr(f"shiftleft(1, instr('{FILTERS}', filter) - 1)")


def _each_order(documents: DataFrame) -> DataFrame:
    """One row per part, order of the filters and step, with the filters before."""
    steps = [
        ("".join(order), step + 1, name, sum(1 << FILTERS.index(earlier) for earlier in order[:step]))
        for order in permutations(FILTERS) for step, name in enumerate(order)]
    orders = documents.sparkSession.createDataFrame(
        [(place, *step) for place, step in enumerate(steps)], "place int, filter_order string, step int, filter string, before int")
    parts = documents.groupBy("part").agg(F.count("*").alias("documents"))
    return parts.withColumn("place", F.explode(F.sequence(F.lit(0), F.lit(len(steps) - 1)))).join(F.broadcast(orders), "place")


def audit_filters(documents: DataFrame, failures: DataFrame) -> DataFrame:
    """Counts for each part, order of the filters and step.

    ``documents`` has document (unique), part, good and toxic, ``failures``
    document and filter.  A row says how many documents of the part are kept
    after the step and removed by it, how many of the filter's failing documents
    were removed earlier (redundant) or fail no other filter (unique_fails), how
    many good and toxic documents the step removes, and what the filter removes
    over all orders (shapley).  Parts without failures have rows of zeros; without
    documents there are no rows.
    """
    everything, bit = (1 << len(FILTERS)) - 1, _filter_bit()
    sets = failures.withColumn("before", F.explode(F.sequence(F.lit(0), F.lit(everything))))
    hit = F.col("before").bitwiseAND(bit) != 0
    removed_before = sets.where(hit).select("document", "before").hint("merge")
    tried = sets.where(~hit).join(documents.hint("merge"), "document")
    totals = tried.join(removed_before, ["document", "before"], "left_anti").groupBy("part", "filter", "before").agg(
        F.count("*").alias("removed"), F.count_if("good").alias("good_lost"), F.count_if("toxic").alias("toxic_lost"))
    late = tried.join(removed_before, ["document", "before"], "left_semi").groupBy("part", "filter", "before").agg(
        F.count("*").alias("redundant"))
    # As many orders have exactly these filters before this one.
    size = F.bit_count("before")
    orders = F.element_at(F.array(*(
        F.lit(factorial(others) * factorial(len(FILTERS) - 1 - others)) for others in range(len(FILTERS)))), size + 1)
    totals = stored(totals, "removed-by-filters")
    whole = totals.groupBy("part", "filter").agg(
        F.sum(F.col("removed") * orders).alias("shapley"),
        F.sum(F.when(size == len(FILTERS) - 1, F.col("removed"))).alias("unique_fails"))
    counts = ("removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley")
    steps = (
        _each_order(documents).join(totals, ["part", "filter", "before"], "left").join(late, ["part", "filter", "before"], "left")
        .join(whole, ["part", "filter"], "left").fillna(0, list(counts)))
    order = Window.partitionBy("part", "filter_order").orderBy("step")
    return steps.withColumn("kept", F.col("documents") - F.sum("removed").over(order)).select(
        "part", "filter_order", "step", "kept", *counts)
