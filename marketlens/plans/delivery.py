"""Delivery speed and punctuality per shipping corridor (seller state → buyer state).

Day counts are differences of calendar dates. Every joined line is one delivery
by default (``grain="item"``); ``grain="order"`` counts each (order, seller)
pair once.

Plan shape: measurable orders join their buyers and lines on the order and
buyer keys, lines are reduced to (seller_id, buyer state) with map-side
combine — sums and counts, not means — and only then meet the sellers table.
The seller join therefore handles one row per seller and state instead of one
per line, so a seller carrying a tenth of all lines is no hot join key. The
final corridor table is bounded by the number of distinct state pairs, and its
ranks use a plain window over that small table.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlens.functions.dates import day_diff, month_start
from marketlens.functions.numeric import percent, round_half_away
from marketlens.functions.text import normalized_prefix
from marketlens.operators.filters import filter_purchase_dates, filter_seller_state, lines_of_state, is_measurable_delivery
from marketlens.operators.joins import left_lookup
from marketlens.operators.ranking import exact_median
from marketlens.plans.sales import _english_categories
from marketlens.session import materialize
from marketlens.sources.tables import MarketTables

CORRIDOR_COLUMNS = [
    "corridor",
    "total_deliveries",
    "avg_actual_days",
    "avg_estimated_days",
    "avg_days_early_late",
    "on_time_rate_pct",
    "late_rate_pct",
    "rank_best_corridors",
    "rank_worst_corridors",
]


def measurable_orders(
    t: MarketTables, start_date: dt.date | str | None = None, end_date: dt.date | str | None = None
) -> DataFrame:
    """Delivered orders with both dates, their buyer state and their three day counts."""
    o = filter_purchase_dates(t.orders, start_date, end_date)
    status = F.col("order_status")
    delivered, estimated = F.col("order_delivered_customer_date"), F.col("order_estimated_delivery_date")
    purchased = F.col("order_purchase_timestamp")
    o = o.where(is_measurable_delivery(status, delivered, estimated)).select(
        "order_id",
        "customer_id",
        purchased.alias("purchased_at"),
        day_diff(delivered, purchased).alias("actual_days"),
        day_diff(estimated, purchased).alias("estimated_days"),
        day_diff(estimated, delivered).alias("days_early_late"),
    )
    customers = t.customers.select("customer_id", "customer_state")
    return o.join(customers, "customer_id", "inner").drop("customer_id")


def item_delivery_times(t: MarketTables) -> DataFrame:
    """One row per delivered line with seller and buyer states and its three day counts."""
    orders = measurable_orders(t)
    lines = t.order_items.select("order_id", "seller_id")
    sellers = t.sellers.select("seller_id", "seller_state")
    return (
        orders.join(lines, "order_id", "inner")
        .join(sellers, "seller_id", "inner")
        .select(
            "order_id",
            "seller_id",
            "seller_state",
            "customer_state",
            "actual_days",
            "estimated_days",
            "days_early_late",
        )
    )


def _deliveries(t: MarketTables, start_date, end_date, grain: str) -> DataFrame:
    orders = measurable_orders(t, start_date, end_date)
    lines = t.order_items.select("order_id", "seller_id").where(F.col("seller_id").isNotNull())
    joined = orders.join(lines, "order_id", "inner")
    if grain == "order":
        # Order rows equal in order_id are copies, so the pair's values agree.
        joined = joined.groupBy("order_id", "seller_id").agg(
            *[F.first(c).alias(c) for c in joined.columns if c not in ("order_id", "seller_id")]
        )
    elif grain != "item":
        raise ValueError("grain must be 'item' or 'order'")
    return joined


def _partial_sums(deliveries: DataFrame, keys: list[str]) -> DataFrame:
    el = F.col("days_early_late")
    return deliveries.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n"),
        F.sum("actual_days").alias("sum_actual"),
        F.count("actual_days").alias("n_actual"),
        F.sum("estimated_days").alias("sum_estimated"),
        F.count("estimated_days").alias("n_estimated"),
        F.sum(el).alias("sum_early_late"),
        F.count(el).alias("n_early_late"),
        F.count_if(el >= 0).alias("on_time"),
        F.count_if(el < 0).alias("late"),
    )


def corridor_metrics(
    t: MarketTables,
    seller_state: str | None = None,
    start_date: dt.date | str | None = None,
    end_date: dt.date | str | None = None,
    grain: str = "item",
) -> DataFrame:
    """Per (seller_state, customer_state): the corridor label, counts and rounded means."""
    t = t.with_frames(order_items=lines_of_state(t.order_items, t.sellers, seller_state))
    per_seller = _partial_sums(_deliveries(t, start_date, end_date, grain), ["seller_id", "customer_state"])
    sellers = filter_seller_state(t.sellers.select("seller_id", "seller_state"), seller_state)
    sums = [c for c in per_seller.columns if c not in ("seller_id", "customer_state")]
    g = (
        per_seller.join(sellers, "seller_id", "inner")
        .groupBy("seller_state", "customer_state")
        .agg(*[F.sum(c).alias(c) for c in sums])
    )

    def mean(total, count):
        return round_half_away(F.try_divide(F.col(total).cast("double"), F.col(count).cast("double")), 1)

    return g.select(
        F.concat(F.col("seller_state"), F.lit(" → "), F.col("customer_state")).alias("corridor"),
        F.col("n").cast("bigint").alias("total_deliveries"),
        mean("sum_actual", "n_actual").alias("avg_actual_days"),
        mean("sum_estimated", "n_estimated").alias("avg_estimated_days"),
        mean("sum_early_late", "n_early_late").alias("avg_days_early_late"),
        round_half_away(percent(F.col("on_time"), F.col("n")), 2).alias("on_time_rate_pct"),
        round_half_away(percent(F.col("late"), F.col("n")), 2).alias("late_rate_pct"),
    )


def delivery_corridors(
    t: MarketTables,
    seller_state: str | None = None,
    start_date: dt.date | str | None = None,
    end_date: dt.date | str | None = None,
    grain: str = "item",
) -> DataFrame:
    """Corridors ranked best (earliest on average) and worst, with gaps, on the rounded mean.

    The corridor table has at most (distinct seller states × distinct buyer
    states) rows, so the two ranks use a plain window.
    """
    m = corridor_metrics(t, seller_state, start_date, end_date, grain)
    best = Window.orderBy(F.col("avg_days_early_late").desc_nulls_last())
    worst = Window.orderBy(F.col("avg_days_early_late").asc_nulls_last())
    return m.select(
        *CORRIDOR_COLUMNS[:-2],
        F.rank().over(best).cast("bigint").alias("rank_best_corridors"),
        F.rank().over(worst).cast("bigint").alias("rank_worst_corridors"),
    ).orderBy(F.col("avg_days_early_late").desc_nulls_last(), F.col("corridor").asc_nulls_last())


def corridor_monthly_on_time(t: MarketTables) -> DataFrame:
    """On-time share and mean earliness per corridor and purchase month."""
    d = _deliveries(t, None, None, "item").withColumn("purchase_month", month_start(F.col("purchased_at")))
    per_seller = _partial_sums(d, ["seller_id", "customer_state", "purchase_month"])
    sellers = t.sellers.select("seller_id", "seller_state")
    g = (
        per_seller.join(sellers, "seller_id", "inner")
        .groupBy("seller_state", "customer_state", "purchase_month")
        .agg(F.sum("n").alias("n"), F.sum("on_time").alias("on_time"),
             F.sum("sum_early_late").alias("s"), F.sum("n_early_late").alias("c"))
    )
    return g.select(
        F.concat(F.col("seller_state"), F.lit(" → "), F.col("customer_state")).alias("corridor"),
        "purchase_month",
        F.col("n").cast("bigint").alias("total_deliveries"),
        round_half_away(percent(F.col("on_time"), F.col("n")), 2).alias("on_time_rate_pct"),
        F.try_divide(F.col("s").cast("double"), F.col("c").cast("double")).alias("avg_days_early_late"),
    )


def corridor_lateness_by_category(t: MarketTables) -> DataFrame:
    """Late-delivery share per corridor and English product category.

    Deliveries are the joined lines of :func:`delivery_corridors`; a line is
    late when it arrived after its estimated calendar day. Lines are reduced
    to (seller, buyer state, category) with map-side combine before the
    sellers join, so a hot seller or category is pre-combined.
    """
    orders = measurable_orders(t)
    lines = t.order_items.select("order_id", "seller_id", "product_id").where(F.col("seller_id").isNotNull())
    joined = left_lookup(orders.join(lines, "order_id", "inner"), _english_categories(t), "product_id")
    per_seller = joined.groupBy("seller_id", "customer_state", "category").agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.col("days_early_late") < 0).alias("late")
    )
    g = (
        per_seller.join(t.sellers.select("seller_id", "seller_state"), "seller_id", "inner")
        .groupBy("seller_state", "customer_state", "category")
        .agg(F.sum("n").alias("n"), F.sum("late").alias("late"))
    )
    return g.select(
        F.concat(F.col("seller_state"), F.lit(" → "), F.col("customer_state")).alias("corridor"),
        "category",
        F.col("n").cast("bigint").alias("deliveries"),
        F.col("late").cast("bigint").alias("late_deliveries"),
        round_half_away(percent(F.col("late"), F.col("n")), 2).alias("late_rate_pct"),
    )


def late_delivery_causes(t: MarketTables) -> DataFrame:
    """Per seller, whether late deliveries were handed over late or delayed by the carrier.

    A delivery is one seller's part of a delivered order with both dates; it is late after the estimated day. Its
    handover is late after the earliest shipping limit of its lines. Deliveries lacking either time stay unexplained.
    """
    pairs = (
        t.order_items.where(F.col("order_id").isNotNull() & F.col("seller_id").isNotNull())
        .groupBy("order_id", "seller_id")
        .agg(F.min("shipping_limit_date").alias("limit"))
    )
    delivered, estimated = F.col("order_delivered_customer_date"), F.col("order_estimated_delivery_date")
    orders = (
        t.orders.where((F.col("order_status") == "delivered") & delivered.isNotNull() & estimated.isNotNull())
        .select(
            "order_id",
            (F.to_date(delivered) > F.to_date(estimated)).alias("late"),
            F.col("order_delivered_carrier_date").alias("handover"),
        )
        .distinct()
    )
    late, by_seller = F.col("late"), F.col("handover") > F.col("limit")
    return (
        pairs.join(orders, "order_id")
        .groupBy("seller_id")
        .agg(
            F.count(F.lit(1)).alias("deliveries"),
            F.count_if(late).alias("late_deliveries"),
            F.count_if(late & by_seller).alias("late_by_seller"),
            F.count_if(late & ~by_seller).alias("late_by_carrier"),
            F.count_if(late & by_seller.isNull()).alias("late_unexplained"),
        )
    )


EARTH_RADIUS_KM = 6371.0


def postcode_points(t: MarketTables) -> DataFrame:
    """Per postcode prefix the median latitude and longitude of its distinct readings, so swapped readings don't move it."""
    readings = t.geolocation.select(
        normalized_prefix(F.col("geolocation_zip_code_prefix")).alias("prefix"),
        F.col("geolocation_lat").alias("lat"),
        F.col("geolocation_lng").alias("lng"),
    )
    readings = readings.where(F.col("prefix").isNotNull()).distinct()

    def hundredths(degrees):
        return F.floor(degrees * 100).cast("int")

    return exact_median(readings, "prefix", "lat", hundredths).join(exact_median(readings, "prefix", "lng", hundredths), "prefix")


def _distance_km(lat_a, lng_a, lat_b, lng_b):
    """Great-circle distance by the haversine formula."""
    half_lat, half_lng = F.radians(lat_b - lat_a) / 2, F.radians(lng_b - lng_a) / 2
    h = F.pow(F.sin(half_lat), 2) + F.cos(F.radians(lat_a)) * F.cos(F.radians(lat_b)) * F.pow(F.sin(half_lng), 2)
    return 2 * EARTH_RADIUS_KM * F.asin(F.sqrt(F.when(h > 1, 1.0).otherwise(h)))


def delivery_by_distance(t: MarketTables) -> DataFrame:
    """Freight, delivery days and late share per 100 km between seller and buyer.

    A delivery is one seller's part of a delivered order with both dates. ``distance_km`` is the lower end of its step,
    NULL where a postcode is unknown. Lines sent twice count once.
    """
    delivered, estimated = F.col("order_delivered_customer_date"), F.col("order_estimated_delivery_date")
    orders = (
        t.orders.where((F.col("order_status") == "delivered") & delivered.isNotNull() & estimated.isNotNull())
        .select(
            "order_id",
            "customer_id",
            day_diff(delivered, F.col("order_purchase_timestamp")).alias("actual_days"),
            (day_diff(estimated, delivered) < 0).alias("late"),
        )
        .distinct()
    )
    parts = (
        t.order_items.where(F.col("order_id").isNotNull() & F.col("seller_id").isNotNull())
        .distinct()
        .groupBy("order_id", "seller_id")
        .agg(F.sum("freight_value").alias("freight"))
    )
    points = materialize(postcode_points(t), "postcode_points")

    def places(people: DataFrame, key: str, prefix: str, side: str) -> DataFrame:
        keyed = people.select(key, normalized_prefix(F.col(prefix)).alias("prefix"))
        return keyed.join(points, "prefix").select(key, F.col("lat").alias(f"{side}_lat"), F.col("lng").alias(f"{side}_lng"))

    located = left_lookup(
        left_lookup(parts.join(orders, "order_id"), places(t.customers, "customer_id", "customer_zip_code_prefix", "buyer"), "customer_id"),
        places(t.sellers, "seller_id", "seller_zip_code_prefix", "seller"),
        "seller_id",
    )
    km = _distance_km(F.col("seller_lat"), F.col("seller_lng"), F.col("buyer_lat"), F.col("buyer_lng"))
    return (
        located.groupBy((F.floor(km / 100) * 100).cast("bigint").alias("distance_km"))
        .agg(
            F.count(F.lit(1)).alias("deliveries"),
            F.try_divide(F.sum("freight").cast("double"), F.count("freight").cast("double")).alias("avg_freight"),
            F.avg("actual_days").alias("avg_actual_days"),
            F.count_if("late").alias("late"),
        )
        .select(
            "distance_km", "deliveries", "avg_freight", "avg_actual_days", percent(F.col("late"), F.col("deliveries")).alias("late_rate_pct")
        )
    )
