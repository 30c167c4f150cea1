"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from starloom.config import materialize


def _fingerprint(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("node", "root").cast("decimal(20,0)"))).first())


def connected_components(links: DataFrame) -> DataFrame:
    """node and root (the component's smallest node) for every node that is
    linked to a smaller one.

    ``links`` has two columns of node numbers.  Each round first moves larger
    neighbours, then smaller ones, to the smallest node next to them, until
    every component is a star.  Rounds grow with the logarithm of the longest path.
    """
    one, other = links.columns
    stars = materialize(
        links.where(F.col(one) != F.col(other))
        .select(F.greatest(one, other).alias("node"), F.least(one, other).alias("root")).distinct())
    state = _fingerprint(stars)
    while state[0]:
        both = stars.select("node", "root").union(stars.select("root", "node"))
        least = both.groupBy("node").agg(F.least("node", F.min("root")).alias("least"))
        larger = both.join(least, "node").where("root > node").select(F.col("root").alias("node"), F.col("least").alias("root"))
        smallest = larger.groupBy("node").agg(F.min("root").alias("least"))
        moved = larger.join(smallest, "node")
        stars = materialize(
            moved.select(F.col("root").alias("node"), F.col("least").alias("root")).where("node != root")
            .union(smallest.select("node", "least")).distinct())
        before, state = state, _fingerprint(stars)
        if state == before:
            break
    return stars
