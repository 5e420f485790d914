"""Revenue, payment and buyer-value views of the order lines.

All of them start from order lines joined to order rows on ``order_id``;
lines are reduced per order (or per order and product/seller) before meeting
the product, seller or buyer tables, so those joins handle one row per order
instead of one per line and a hot product or seller is pre-combined.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlens.functions.dates import day_diff, month_start
from marketlens.functions.numeric import percent
from marketlens.operators.filters import is_billable, is_measurable_delivery
from marketlens.operators.joins import left_lookup
from marketlens.plans.abc import billable_lines
from marketlens.session import materialize
from marketlens.sources.tables import MarketTables


def _english_categories(t: MarketTables) -> DataFrame:
    """product_id → English category, one row per product (copies collapse)."""
    translation = t.category_translation.select("product_category_name", "product_category_name_english")
    return (
        t.products.select("product_id", "product_category_name")
        .distinct()
        .join(translation, "product_category_name", "left")
        .select("product_id", F.col("product_category_name_english").alias("category"))
    )


def monthly_revenue_by_category(t: MarketTables) -> DataFrame:
    """Billable lines, orders and revenue per purchase month and English category."""
    lines = billable_lines(t, order_columns=("order_purchase_timestamp",)).withColumn(
        "purchase_month", month_start(F.col("order_purchase_timestamp"))
    )
    per_product = lines.groupBy("purchase_month", "product_id", "order_id").agg(
        F.count(F.lit(1)).alias("n"), F.sum("amount").alias("revenue")
    )
    joined = left_lookup(per_product, _english_categories(t), "product_id")
    return joined.groupBy("purchase_month", "category").agg(
        F.sum("n").cast("bigint").alias("lines"),
        F.count_distinct("order_id").cast("bigint").alias("orders"),
        F.sum("revenue").cast("double").alias("revenue"),
    )


def state_revenue_flows(t: MarketTables) -> DataFrame:
    """Billable revenue from each seller state to each buyer state, with its share of the total."""
    lines = billable_lines(t, order_columns=("customer_id",))
    customers = t.customers.select("customer_id", "customer_state")
    per_order = (
        lines.groupBy("order_id", "seller_id", "customer_id")
        .agg(F.count(F.lit(1)).alias("n"), F.sum("amount").alias("revenue"))
        .join(customers, "customer_id", "inner")
        .join(t.sellers.select("seller_id", "seller_state"), "seller_id", "inner")
    )
    flows = per_order.groupBy("seller_state", "customer_state").agg(
        F.sum("n").cast("bigint").alias("lines"),
        F.count_distinct("order_id").cast("bigint").alias("orders"),
        F.sum("revenue").alias("revenue"),
    )
    # At most (seller states × buyer states) rows: a plain window gives the total.
    total = F.sum("revenue").over(Window.partitionBy())
    return flows.select(
        "seller_state",
        "customer_state",
        "lines",
        "orders",
        F.col("revenue").cast("double").alias("revenue"),
        percent(F.col("revenue"), total).alias("revenue_share_pct"),
    )


def customer_lifetime_revenue(t: MarketTables) -> DataFrame:
    """Per person: billable orders, revenue, first and last purchase and average order value."""
    orders = (
        t.orders.select("order_id", "customer_id", "order_status", "order_purchase_timestamp")
        .distinct()
        .where(is_billable(F.col("order_status")))
    )
    people = orders.join(t.customers.select("customer_id", "customer_unique_id"), "customer_id", "inner")
    order_revenue = (
        t.order_items.where(F.col("order_id").isNotNull())
        .groupBy("order_id")
        .agg(F.sum(F.col("price") + F.col("freight_value")).alias("revenue"))
    )
    joined = people.join(order_revenue, "order_id", "left")
    agg = joined.groupBy("customer_unique_id").agg(
        F.count_distinct("order_id").cast("bigint").alias("orders"),
        F.coalesce(F.sum("revenue"), F.lit(0)).alias("revenue"),
        F.min("order_purchase_timestamp").alias("first_purchase"),
        F.max("order_purchase_timestamp").alias("last_purchase"),
    )
    return agg.select(
        "customer_unique_id",
        "orders",
        F.col("revenue").cast("double").alias("revenue"),
        "first_purchase",
        "last_purchase",
        (F.col("revenue").cast("double") / F.col("orders")).alias("avg_order_value"),
    )


def payment_type_mix(t: MarketTables) -> DataFrame:
    """Payments, orders, value and mean installments per purchase month and payment type."""
    orders = t.orders.select("order_id", "order_purchase_timestamp").distinct()
    pays = t.order_payments.join(orders, "order_id", "inner")
    return pays.groupBy(
        month_start(F.col("order_purchase_timestamp")).alias("purchase_month"), "payment_type"
    ).agg(
        F.count(F.lit(1)).cast("bigint").alias("payments"),
        F.count_distinct("order_id").cast("bigint").alias("orders"),
        F.sum("payment_value").cast("double").alias("total_value"),
        F.avg("payment_installments").alias("avg_installments"),
    )


def payment_reconciliation(t: MarketTables) -> DataFrame:
    """Orders whose payments differ from the value of their lines, exact to the cent.

    Lines, payments and order ids are each reduced per order first; the three
    per-order tables are all hash-partitioned on ``order_id``, so the joins
    between them reuse that partitioning.
    """
    ids = t.orders.select("order_id").distinct()
    items = (
        t.order_items.where(F.col("order_id").isNotNull())
        .groupBy("order_id")
        .agg(F.sum(F.coalesce(F.col("price"), F.lit(0)) + F.coalesce(F.col("freight_value"), F.lit(0))).alias("it"))
    )
    pays = t.order_payments.groupBy("order_id").agg(F.sum("payment_value").alias("pt"))
    joined = ids.join(items, "order_id", "left").join(pays, "order_id", "left")
    it = F.coalesce(F.col("it"), F.lit(0)).cast("decimal(18,2)")
    pt = F.coalesce(F.col("pt"), F.lit(0)).cast("decimal(18,2)")
    out = joined.select(
        "order_id",
        it.alias("items_total"),
        pt.alias("paid_total"),
        (pt - it).cast("decimal(18,2)").alias("difference"),
    )
    return out.where(F.col("difference") != 0)


def review_score_by_lateness(t: MarketTables, clip: int = 15) -> DataFrame:
    """Mean review score by days early (+) or late (−) against the estimate, clipped to ±clip."""
    status = F.col("order_status")
    delivered, estimated = F.col("order_delivered_customer_date"), F.col("order_estimated_delivery_date")
    orders = (
        t.orders.where(is_measurable_delivery(status, delivered, estimated))
        .select(
            "order_id",
            F.greatest(F.least(day_diff(estimated, delivered), F.lit(clip)), F.lit(-clip))
            .cast("bigint")
            .alias("days_early_late"),
        )
        .distinct()
    )
    reviews = t.order_reviews.select("order_id", "review_score")
    return (
        orders.join(reviews, "order_id", "inner")
        .groupBy("days_early_late")
        .agg(
            F.count_distinct("order_id").cast("bigint").alias("orders"),
            F.count(F.lit(1)).cast("bigint").alias("reviews"),
            F.avg("review_score").alias("avg_review_score"),
        )
    )


def repeat_purchase_gaps(t: MarketTables) -> DataFrame:
    """Distribution of calendar days between a person's consecutive orders.

    Consecutive orders on the same day always give gap 0, so a person's
    n orders of one day contribute n − 1 zero gaps without any sorting. Only
    the person's distinct purchase days are then ordered (``lag`` over days),
    which bounds each window partition by the calendar span even for a person
    holding a large share of all orders.
    """
    orders = t.orders.where(F.col("order_purchase_timestamp").isNotNull()).select(
        "order_id", "customer_id", F.to_date("order_purchase_timestamp").alias("day")
    )
    people = orders.join(t.customers.select("customer_id", "customer_unique_id"), "customer_id", "inner")
    per_day = people.groupBy("customer_unique_id", "day").agg(F.count_distinct("order_id").alias("n"))
    same_day = per_day.where(F.col("n") > 1).select(
        "customer_unique_id", F.lit(0).cast("bigint").alias("gap_days"), (F.col("n") - 1).alias("pairs")
    )
    prev = F.lag("day").over(Window.partitionBy("customer_unique_id").orderBy("day"))
    across = (
        per_day.select("customer_unique_id", F.datediff(F.col("day"), prev).cast("bigint").alias("gap_days"))
        .where(F.col("gap_days").isNotNull())
        .withColumn("pairs", F.lit(1).cast("bigint"))
    )
    return (
        same_day.unionByName(across)
        .groupBy("gap_days")
        .agg(
            F.sum("pairs").cast("bigint").alias("pairs"),
            F.count_distinct("customer_unique_id").cast("bigint").alias("persons"),
        )
    )



DIMENSIONS = {"purchase_month": "all_months", "seller_state": "all_states", "category": "all_categories"}


def revenue_subtotals(t: MarketTables) -> DataFrame:
    """Billable orders and revenue by purchase month, seller state and English category, with every subtotal and the grand total.

    A flag per dimension tells rows that sum over it from groups whose value is NULL. Orders are counted anew for every
    subtotal, as one order may fall into several groups. Revenue is NULL where no line of a group has both amounts.
    """
    lines = billable_lines(t, order_columns=("order_purchase_timestamp",))
    lines = lines.withColumn("purchase_month", month_start(F.col("order_purchase_timestamp")))
    # lines of one order, product and seller are combined before the lookups
    sold = lines.groupBy("purchase_month", "seller_id", "product_id", "order_id").agg(F.sum("amount").alias("revenue"))
    sold = left_lookup(left_lookup(sold, _english_categories(t), "product_id"), t.sellers.select("seller_id", "seller_state"), "seller_id")
    marked = sold.select(*DIMENSIONS, "revenue", *(new.cast("int").alias(f"new_{i}") for i, new in enumerate(_new_in_order())))
    # the eight groupings multiply these few groups, not the orders
    groups = marked.groupBy(*DIMENSIONS).agg(F.sum("revenue").alias("revenue"), *(F.sum(f"new_{i}").alias(f"new_{i}") for i in range(8)))
    return (
        groups.cube(*DIMENSIONS)
        .agg(
            *((F.grouping(name) == 1).alias(flag) for name, flag in DIMENSIONS.items()),
            F.array(*(F.sum(f"new_{i}") for i in range(8)))[F.grouping_id()].alias("orders"),
            F.sum("revenue").cast("decimal(18,2)").alias("revenue"),
        )
        .select(*DIMENSIONS, *DIMENSIONS.values(), "orders", "revenue")
    )


def _new_in_order() -> list[Column]:
    """For each ``grouping_id`` of a cube over ``DIMENSIONS``: whether a row is the first of its order in its group.

    Adding these up counts the distinct orders of a group. Such counts can be added up again for subtotals by the same
    dimensions. Sorting an order's rows in three ways is enough: every choice of dimensions leads one of the sort orders.
    """
    names, bits, new = [*DIMENSIONS], dict(zip(DIMENSIONS, (4, 2, 1), strict=True)), {}
    for start in range(len(names)):
        leading = names[start:] + names[:start]
        in_order = Window.partitionBy("order_id").orderBy(*leading)
        summed_over, first = sum(bits.values()), F.row_number().over(in_order) == 1
        new[summed_over] = first
        for name in leading:
            summed_over -= bits[name]
            first = first | ~F.lag(name).over(in_order).eqNullSafe(F.col(name))
            new[summed_over] = first
    return [new[i] for i in range(len(new))]


def repeat_purchase_survival(t: MarketTables) -> DataFrame:
    """How likely a person is to have ordered again after so many days, unfinished waits included (Kaplan–Meier).

    Every order starts a wait for the person's next one. The wait after the last order is unfinished and lasts until the
    newest purchase of all. One row per number of days after which someone came back: waits of at least that length, those that ended there, and the
    estimated share of waits ended by then.
    """
    ended = repeat_purchase_gaps(t).select(F.col("gap_days").alias("days"), F.col("pairs").alias("returned"))
    orders = t.orders.where(F.col("order_purchase_timestamp").isNotNull())
    days = orders.select("customer_id", F.to_date("order_purchase_timestamp").alias("day"))
    last = days.join(t.customers.select("customer_id", "customer_unique_id"), "customer_id").groupBy("customer_unique_id").agg(F.max("day").alias("day"))
    per_day = materialize(last.groupBy("day").agg(F.count(F.lit(1)).alias("open")), "last_purchase_days")
    newest = per_day.agg(F.max("day").alias("newest"))
    still = per_day.crossJoin(F.broadcast(newest)).select(F.datediff("newest", "day").cast("bigint").alias("days"), "open")
    # at most one row per day of the calendar span from here on
    lengths = ended.unionByName(still, allowMissingColumns=True).groupBy("days").agg(
        F.coalesce(F.sum("returned"), F.lit(0)).alias("returned"), (F.coalesce(F.sum("returned"), F.lit(0)) + F.coalesce(F.sum("open"), F.lit(0))).alias("waits")
    )
    longer = Window.orderBy(F.desc("days")).rowsBetween(Window.unboundedPreceding, 0)
    so_far = Window.orderBy("days").rowsBetween(Window.unboundedPreceding, 0)
    table = lengths.withColumn("at_risk", F.sum("waits").over(longer)).where("returned > 0")
    stayed = F.product(1 - F.col("returned") / F.col("at_risk")).over(so_far)
    return table.select("days", "at_risk", "returned", (1 - stayed).alias("returned_share"))
