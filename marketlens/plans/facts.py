"""One wide table of order lines for ad-hoc queries."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.functions.dates import day_diff, month_start
from marketlens.operators.joins import left_lookup
from marketlens.plans.sales import _english_categories
from marketlens.sources.files import publish_folder
from marketlens.sources.tables import MarketTables

FACT_COLUMNS = [
    "order_id",
    "order_item_id",
    "product_id",
    "seller_id",
    "price",
    "freight_value",
    "order_status",
    "order_purchase_timestamp",
    "customer_unique_id",
    "customer_state",
    "seller_state",
    "category",
    "days_early_late",
    "review_score",
]


def order_line_facts(t: MarketTables, output_root: str | None = None) -> DataFrame:
    """Every order line with facts of its order, buyer, seller, product and reviews; unknown ones are NULL.

    No line is dropped or multiplied. With ``output_root`` the table is published as ``order_line_facts``, in folders by
    purchase month (lines without a purchase time have their own), and a new run replaces the last version.
    """
    early = day_diff(F.col("order_estimated_delivery_date"), F.col("order_delivered_customer_date"))
    orders = t.orders.select(
        "order_id", "customer_id", "order_status", "order_purchase_timestamp", early.alias("days_early_late")
    ).dropDuplicates(["order_id"])
    buyers = t.customers.select("customer_id", "customer_unique_id", "customer_state")
    scores = t.order_reviews.groupBy("order_id").agg(F.avg("review_score").alias("review_score"))
    # scores meet the orders where these are already grouped by order, before the buyers move them
    per_order = left_lookup(orders.join(scores, "order_id", "full"), buyers, "customer_id")
    # lines are moved by product and seller while they are narrow
    facts = t.order_items.select(FACT_COLUMNS[:6])
    facts = left_lookup(facts, _english_categories(t).dropDuplicates(["product_id"]), "product_id")
    facts = left_lookup(facts, t.sellers.select("seller_id", "seller_state"), "seller_id")
    facts = left_lookup(facts, per_order, "order_id").select(FACT_COLUMNS)
    if output_root is None:
        return facts
    month = F.col("purchase_month")
    split = facts.withColumn("purchase_month", month_start(F.col("order_purchase_timestamp"))).hint("rebalance", month)
    version = publish_folder(split.write.partitionBy("purchase_month"), t.spark, f"{output_root}/order_line_facts", "parquet")
    return t.spark.read.parquet(version).select(FACT_COLUMNS)
