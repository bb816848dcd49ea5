"""Products bought together in one order."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplytics.sources import sinks


def product_pairs_bought_together(staged: DataFrame) -> DataFrame:
    """Orders holding both products of each pair, and orders holding either.

    Repeated lines cannot change the set of products in an order, so plain
    staged lines do. Orders are first reduced to their sorted set of products
    and equal sets are counted; only distinct sets are expanded into pairs.
    That keeps the expansion small and a set is never larger than the
    catalogue, however many lines carry one order id. Each product is also
    paired with itself, which counts the orders that hold it.
    """
    baskets = (
        staged.filter(F.col("order_id") != "")
        .groupBy("order_id").agg(F.sort_array(F.collect_set("product")).alias("products"))
        .groupBy("products").agg(F.count(F.lit(1)).alias("orders"))
    )
    pairs = (
        baskets.select("orders", "products", F.posexplode("products").alias("at", "product_a"))
        .select("orders", "product_a", F.explode(F.expr("slice(products, at + 1, size(products))")).alias("product_b"))
        .groupBy("product_a", "product_b").agg(F.sum("orders").alias("orders"))
    )
    pairs = sinks.checkpoint_table(pairs, "orders per product pair")
    held = pairs.filter(F.col("product_a") == F.col("product_b"))
    orders_a = held.select("product_a", F.col("orders").alias("orders_a"))
    orders_b = held.select("product_b", F.col("orders").alias("orders_b"))
    return (
        pairs.filter(F.col("product_a") != F.col("product_b"))
        .join(orders_a, "product_a").join(orders_b, "product_b")
        .select("product_a", "product_b", "orders", "orders_a", "orders_b")
    )
