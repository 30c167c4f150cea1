"""Mix sources to target weights without sorting documents.

Each source gets a word budget.  Whole passes over the source are taken first;
the rest of the budget goes to the documents whose hash lies below a threshold.
The threshold comes from histograms of words by source and hash bucket: a first
histogram finds the bucket in which the budget runs out, and finer ones refine
only that bucket.  Thresholds are nested: a larger budget keeps every document
that a smaller one takes.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, functions as F

from starloom.config import materialize

#: Bits of each histogram; their sum is the resolution of the threshold.
LEVELS = (10, 10, 10)


def word_count(text: str | Column) -> Column:
    """Runs of anything but ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: Sequence[int], share: float, most_repeats: int) -> DataFrame:
    """Per source: source_size, target, passes (whole copies) and rest (words
    of the last, partial pass).

    Sources in code-point order, null last, weigh ``weights`` in turn.  Together
    they get ``share`` of all words, in proportion to their weights, but none
    more than ``most_repeats`` times its size; what is above goes to the others.
    That is a common rate per weight, found among the sources ordered by the
    rate at which each reaches its limit.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    weight = F.element_at(
        F.array(*map(F.lit, weights)), (F.pmod(F.row_number().over(by_name) - 1, F.lit(len(weights))) + 1).cast("int"))
    weighed = totals.withColumn("weight", weight).withColumn("most", F.col("source_size") * float(most_repeats))
    by_limit = Window.orderBy(F.col("most") / F.col("weight"), F.col("source").asc_nulls_last())
    before = by_limit.rowsBetween(Window.unboundedPreceding, -1)
    onwards = by_limit.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.partitionBy()
    left = F.sum("source_size").over(everything) * F.lit(share) - F.coalesce(F.sum("most").over(before), F.lit(0.0))
    rated = weighed.withColumn("rate", left / F.sum("weight").over(onwards))
    open_rate = F.min(F.when(F.col("rate") * F.col("weight") <= F.col("most"), F.struct(F.col("most") / F.col("weight"), "rate")))
    target = F.least("most", F.coalesce(open_rate.over(everything)["rate"] * F.col("weight"), F.col("most")))
    passes = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    return (
        rated.withColumn("target", target).withColumn("passes", passes.cast("long"))
        .withColumn("rest", F.col("target") - F.col("passes") * F.col("source_size"))
        .select("source", "source_size", "target", "passes", "rest")
    )


def hash_thresholds(sizes: DataFrame, targets: DataFrame) -> DataFrame:
    """Per source the hash value below which a document joins the partial pass."""
    left = sum(LEVELS)
    state = targets.select("source", "rest", F.lit(0).cast("long").alias("threshold"))
    for bits in LEVELS:
        left -= bits
        inside = F.shiftright(F.col("place"), left + bits) == F.shiftright(F.col("threshold"), left + bits)
        boundary = sizes.alias("d").join(
            state.alias("t"), F.col("d.source").eqNullSafe(F.col("t.source")) & inside)
        histogram = boundary.groupBy(
            F.col("t.source").alias("source"), "rest", "threshold", F.shiftright("place", left).alias("bucket"),
        ).agg(F.sum("size").alias("words"))
        so_far = F.sum("words").over(
            Window.partitionBy("source").orderBy("bucket").rowsBetween(Window.unboundedPreceding, 0))
        # The last level keeps its boundary bucket when that comes nearer to the budget.
        taken = so_far - (F.col("words") / 2 if left == 0 else F.lit(0))
        below = histogram.withColumn("fits", taken <= F.col("rest")).groupBy("source").agg(
            F.sum(F.when(F.col("fits"), F.col("words")).otherwise(0)).alias("used"),
            F.max(F.when(F.col("fits"), F.col("bucket"))).alias("last_full"),
            F.min(F.when(~F.col("fits"), F.col("bucket"))).alias("next"))
        edge = F.coalesce("next", F.col("last_full") + 1)
        state = materialize(
            state.alias("t").join(below.alias("b"), F.col("t.source").eqNullSafe(F.col("b.source")), "left")
            .select(
                "t.source", (F.col("rest") - F.coalesce("used", F.lit(0))).alias("rest"),
                F.coalesce(F.shiftleft(edge, left), "threshold").alias("threshold")))
    return state.select("source", "threshold")


def mix_sources(
    docs: DataFrame, weights: Sequence[int] = (5, 2, 1), share: float = 1.5, most_repeats: int = 2
) -> DataFrame:
    """Per row of ``docs``: doc_id, size (words), source, source_size, target
    and copies, the number of times the mix takes the document.

    The choice depends on a hash of doc_id alone, so reruns and retried tasks
    agree.  A null source is a source of its own; null, empty and blank texts
    have size 0 and are copied as often as others; rows with the same doc_id
    are taken together.  An empty table gives no rows.
    """
    place = F.shiftrightunsigned(F.xxhash64(F.col("doc_id"), F.lit("mix")), 64 - sum(LEVELS))
    sizes = materialize(docs.select(
        "doc_id", "source", word_count("text").alias("size"), place.alias("place")))
    targets = materialize(source_targets(sizes, weights, share, most_repeats))
    limits = targets.join(
        hash_thresholds(sizes, targets).withColumnRenamed("source", "named"),
        F.col("source").eqNullSafe(F.col("named"))).drop("named")
    copies = F.col("passes") + (F.col("place") < F.col("threshold")).cast("long")
    return sizes.alias("d").join(
        limits.alias("t"), F.col("d.source").eqNullSafe(F.col("t.source"))
    ).select(
        "doc_id", "size", "d.source", "source_size", "target",
        F.least(copies, F.lit(most_repeats)).cast("long").alias("copies"))
