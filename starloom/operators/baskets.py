"""Products that customers buy in the same order."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.config import materialize

#: An order with more products than this is compared in several tasks.
PRODUCTS_PER_TASK = 500


def products_bought_together(lines: DataFrame) -> DataFrame:
    """Pairs of products that any order holds together, with how much more often
    than chance (``lift``).

    A product counts once per order.  The products of a very large order are
    dealt out to parts, each of which meets all of the order's products.
    """
    held = materialize(lines.where(F.col("product_item_id").isNotNull()).select("order_key", "product_item_id").distinct())
    orders = lines.select("order_key").distinct().count()
    parts = held.groupBy("order_key").agg(F.ceil(F.count("*") / PRODUCTS_PER_TASK).cast("int").alias("parts"))
    sized = held.join(parts.where("parts > 1"), "order_key", "left").withColumn("parts", F.coalesce("parts", F.lit(1)))
    one = sized.select("order_key", F.col("product_item_id").alias("item_a"),
                       F.pmod(F.hash("product_item_id"), "parts").alias("part"))
    other = sized.select("order_key", F.col("product_item_id").alias("item_b"),
                         F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"))
    pairs = one.join(other, ["order_key", "part"]).where("item_a < item_b").groupBy("item_a", "item_b").agg(
        F.count("*").alias("orders_together"))
    counts = held.groupBy("product_item_id").agg(F.count("*").alias("orders"))
    first = counts.select(F.col("product_item_id").alias("item_a"), F.col("orders").alias("orders_a"))
    second = counts.select(F.col("product_item_id").alias("item_b"), F.col("orders").alias("orders_b"))
    return pairs.join(first, "item_a").join(second, "item_b").select(
        "item_a", "item_b", "orders_together", "orders_a", "orders_b",
        (F.col("orders_together") * F.lit(float(orders)) / (F.col("orders_a") * F.col("orders_b"))).alias("lift"))
