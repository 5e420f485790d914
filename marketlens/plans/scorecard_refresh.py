"""The seller scorecard kept up to date from the orders that changed, not from all orders.

The first run sums up every order once and stores, per seller, the totals from which the scorecard's metrics follow. Totals of
separate orders add up, so a later run takes what the changed orders added before, subtracts it, and adds what they are worth now.
It reads the lines of changed orders only; scaling and ranking work on one row per seller.

The scorecard, the totals and the state of the orders are published together, so a run that stops part-way leaves all three as they
were. An update that was seen before, or is older than the last one of its order, changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.plans.curation import LAST_UPDATE, UPSERT_COLUMNS, merge_order_updates
from marketlens.plans.scorecard import SCORECARD_COLUMNS, rates, score_and_rank, seller_order_pairs, seller_totals, with_metrics
from marketlens.session import materialize
from marketlens.sources.files import has_version, latest_version, publish_set
from marketlens.sources.tables import MarketTables

#: What an update can change about an order that matters to the scorecard.
FACTS = ("order_status", "order_delivered_customer_date", "order_estimated_delivery_date")
FOLDER = "seller_scorecard"


def _ranked(t: MarketTables, totals: DataFrame) -> DataFrame:
    sellers = t.sellers.select("seller_id", "seller_city", "seller_state")
    return score_and_rank(materialize(with_metrics(sellers, rates(totals)), "seller_metrics"))


def _totals(t: MarketTables, orders: DataFrame, lines: DataFrame, with_reviews: bool) -> DataFrame:
    pairs = seller_order_pairs(t.with_frames(order_headers=orders, order_items=lines), with_reviews=with_reviews)
    if not with_reviews:
        pairs = pairs.withColumns({"review_sum": F.lit(0).cast("long"), "review_n": F.lit(0).cast("long")})
    return seller_totals(pairs)


def _first_state(t: MarketTables) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Orders as they are before any update, each seller's totals over them, and the ranks that follow."""
    orders = t.orders.select(UPSERT_COLUMNS[:-1]).distinct()
    orders = orders.withColumn("status_updated_at", F.lit(None).cast("timestamp_ntz")).withColumn(LAST_UPDATE, F.lit(None).cast("bigint"))
    orders = orders.withColumn("first_facts", F.struct(*FACTS))
    totals = _totals(t, orders, t.order_items, with_reviews=True).withColumn("changed_orders", F.lit(0).cast("long"))
    totals = materialize(totals, "seller_totals")
    ranks = _ranked(t, totals).select("seller_id", F.col("seller_rank").alias("previous_rank")).distinct()
    return orders, totals, materialize(ranks, "seller_first_ranks")


def _updated(t: MarketTables, orders: DataFrame, totals: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The orders and the sellers' totals after ``order_updates``."""
    fed = t.order_updates.select("order_id").distinct().hint("merge")
    touched = materialize(orders.join(fed, "order_id", "left_semi"), "updated_orders_before")
    before = touched.select("order_id", "first_facts", F.struct(*FACTS).alias("facts_before"), F.lit(True).alias("known"))
    now = merge_order_updates(touched.drop("first_facts"), t.order_updates).join(before, "order_id", "left")
    now = materialize(now.withColumn("facts", F.struct(*FACTS)), "updated_orders")
    changed = now.where(F.col("known").isNull() | ~F.col("facts").eqNullSafe(F.col("facts_before")))
    lines = t.order_items.select("order_id", "seller_id", "price", "freight_value")
    lines = materialize(lines.join(changed.select("order_id").hint("merge"), "order_id", "left_semi"), "changed_order_lines")

    sums = [c for c in totals.columns if c != "seller_id"]
    new = _totals(t, changed.select("order_id", "facts.*"), lines, with_reviews=False)
    old = _totals(t, changed.where("known").select("order_id", "facts_before.*"), lines, with_reviews=False)
    # an order counts as changed while it differs from what it was at first
    differs = F.when(F.col("first_facts").isNull() | ~F.col("facts").eqNullSafe(F.col("first_facts")), 1).otherwise(0)
    differed = F.when(F.col("known") & (F.col("first_facts").isNull() | ~F.col("facts_before").eqNullSafe(F.col("first_facts"))), 1).otherwise(0)
    moves = changed.select("order_id", (differs - differed).alias("move")).where("move != 0")
    moved = lines.select("order_id", "seller_id").distinct().join(moves, "order_id").groupBy("seller_id").agg(F.sum("move").alias("changed_orders"))
    parts = [totals, new, old.select("seller_id", *(F.negative(c).alias(c) for c in old.columns if c != "seller_id")), moved]
    every = parts[0]
    for part in parts[1:]:
        every = every.unionByName(part, allowMissingColumns=True)
    merged = every.groupBy("seller_id").agg(*(F.coalesce(F.sum(c), F.lit(0)).cast(totals.schema[c].dataType).alias(c) for c in sums))
    rest = orders.join(fed, "order_id", "left_anti")
    return rest.unionByName(now.select(orders.columns)), materialize(merged, "seller_totals")


def seller_scorecard_refresh(t: MarketTables, output_root: str) -> DataFrame:
    """Apply ``order_updates`` to the scorecard published last under ``output_root`` and publish it anew.

    Returns the scorecard's columns, changed_orders (the seller's orders whose status or dates differ from what they were at the first
    run, or that the feed added) and previous_rank, the rank of the first run. The rows equal those of a full computation over the merged order table. The first
    run takes orders, lines and reviews as they are; later runs take only updates, so start a new ``output_root`` when those tables are
    loaded anew. Repeated order rows count once. A seller who came after the first run has no previous rank.
    """
    folder = f"{output_root}/{FOLDER}"
    if has_version(t.spark, folder):
        last = latest_version(t.spark, folder)
        orders, totals, ranks = (t.spark.read.parquet(f"{last}/{name}.parquet") for name in ("orders", "totals", "first_ranks"))
    else:
        orders, totals, ranks = _first_state(t)
    orders, totals = _updated(t, orders, totals)
    card = _ranked(t, totals).withColumn("total_revenue", F.col("total_revenue").cast("double"))
    card = card.join(totals.select("seller_id", "changed_orders"), "seller_id", "left").join(ranks, "seller_id", "left")
    card = card.select(*SCORECARD_COLUMNS, F.coalesce("changed_orders", F.lit(0)).cast("long").alias("changed_orders"), "previous_rank")
    version = publish_set({"scorecard": card, "totals": totals, "orders": orders, "first_ranks": ranks}, t.spark, folder)
    return t.spark.read.parquet(f"{version}/scorecard.parquet")
