"""Which products are bought together."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.session import materialize
from marketlens.sources.tables import MarketTables


def products_bought_together(t: MarketTables) -> DataFrame:
    """Every pair of products that share an order, with confidences and lift.

    A basket is the distinct products of one order. ``lift`` above 1 means that the two meet more often than chance would
    have it. Both sides of the pairing are partitioned by order, and pairs are counted before they are shuffled.
    """
    lines = t.order_items.select("order_id", "product_id").where(F.col("order_id").isNotNull() & F.col("product_id").isNotNull())
    lines = materialize(lines.distinct(), "basket_lines")
    pairs = (
        lines.withColumnRenamed("product_id", "product_a")
        .join(lines.withColumnRenamed("product_id", "product_b"), "order_id")
        .where(F.col("product_a") < F.col("product_b"))
        .groupBy("product_a", "product_b")
        .agg(F.count(F.lit(1)).alias("baskets"))
    )
    sold = materialize(lines.groupBy("product_id").agg(F.count(F.lit(1)).alias("n")), "product_baskets")
    orders = lines.agg(F.count_distinct("order_id").alias("orders"))
    both, a, b = (F.col(c).cast("double") for c in ("baskets", "n_a", "n_b"))
    return (
        pairs.join(sold.select(F.col("product_id").alias("product_a"), F.col("n").alias("n_a")), "product_a")
        .join(sold.select(F.col("product_id").alias("product_b"), F.col("n").alias("n_b")), "product_b")
        .crossJoin(orders)  # one row
        .select(
            "product_a",
            "product_b",
            "baskets",
            (both / a).alias("confidence_a_to_b"),
            (both / b).alias("confidence_b_to_a"),
            (both * F.col("orders") / (a * b)).alias("lift"),
        )
    )
