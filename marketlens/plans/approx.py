"""Approximate aggregates: distinct buyers and products, delivery-day quantiles, heavy sellers.

HyperLogLog++ (``approx_count_distinct``) and the Greenwald–Khanna quantile
sketch (``percentile_approx``) are mergeable, so every group is summarised on
the map side and only sketches cross the shuffle, however skewed the groups.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlens.functions.dates import day_diff, month_start
from marketlens.functions.numeric import percent
from marketlens.operators.filters import DELIVERED
from marketlens.operators.joins import left_lookup
from marketlens.plans.abc import billable_lines
from marketlens.plans.sales import _english_categories
from marketlens.session import materialize
from marketlens.sources.files import has_version, latest_version, publish_folder
from marketlens.sources.tables import MarketTables

# Relative standard deviation of the distinct-count sketches (about 1%).
DISTINCT_RSD = 0.01
# Rank accuracy of the quantile sketch: rank error at most n / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000
# Heavy-hitter cut: sellers at or above this share of all lines (percent) are reported.
HEAVY_SHARE_PCT = 1.5


def approx_distinct_buyers_monthly(t: MarketTables, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Approximate distinct persons (customer_unique_id) per purchase month, any status."""
    orders = t.orders.where(F.col("order_purchase_timestamp").isNotNull()).select(
        "customer_id", month_start(F.col("order_purchase_timestamp")).alias("purchase_month")
    )
    people = orders.join(t.customers.select("customer_id", "customer_unique_id"), "customer_id", "inner")
    return people.groupBy("purchase_month").agg(
        F.approx_count_distinct("customer_unique_id", rsd).cast("double").alias("approx_buyers")
    )


def approx_distinct_products_by_category(t: MarketTables, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Approximate distinct sold products per English category over billable lines."""
    lines = billable_lines(t).select("product_id").distinct()
    joined = left_lookup(lines, _english_categories(t), "product_id")
    return joined.groupBy("category").agg(
        F.approx_count_distinct("product_id", rsd).cast("double").alias("approx_products")
    )


def approx_delivery_quantiles(t: MarketTables, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Exact order counts and approximate median and 90th-percentile delivery days per buyer state."""
    orders = (
        t.orders.where(
            (F.col("order_status") == DELIVERED)
            & F.col("order_purchase_timestamp").isNotNull()
            & F.col("order_delivered_customer_date").isNotNull()
        )
        .select(
            "order_id",
            "customer_id",
            day_diff(F.col("order_delivered_customer_date"), F.col("order_purchase_timestamp")).alias("actual_days"),
        )
        .distinct()
    )
    joined = orders.join(t.customers.select("customer_id", "customer_state"), "customer_id", "inner")
    q = F.percentile_approx("actual_days", [0.5, 0.9], accuracy)
    return joined.groupBy("customer_state").agg(
        F.count(F.lit(1)).cast("bigint").alias("orders"), q.alias("q")
    ).select(
        "customer_state",
        "orders",
        F.col("q")[0].cast("bigint").alias("median_days"),
        F.col("q")[1].cast("bigint").alias("p90_days"),
    )


def approx_heavy_sellers(t: MarketTables, min_share_pct: float = HEAVY_SHARE_PCT) -> DataFrame:
    """Sellers (NULL included) holding at least ``min_share_pct`` percent of all order lines.

    Line counts per seller are exact and cheap: a combinable count per seller,
    one row per seller and task before the shuffle. The share is therefore
    exact, well inside the allowed half-point error.
    """
    counts = t.order_items.groupBy("seller_id").agg(F.count(F.lit(1)).alias("n"))
    total = t.order_items.agg(F.count(F.lit(1)).alias("total"))
    shares = counts.crossJoin(F.broadcast(total)).select(
        "seller_id", percent(F.col("n"), F.col("total")).alias("line_share")
    )
    return shares.where(F.col("line_share") >= min_share_pct)


#: Size of the daily buyer sketches, as a power of two: estimates are within about 1.2 % in two of three cases.
BUYER_SKETCH_SIZE = 13
DAILY_BUYERS = "daily_buyers"


def daily_buyer_sketches(t: MarketTables, known: DataFrame | None = None) -> DataFrame:
    """One mergeable sketch of the persons who ordered per purchase date: (day, buyers).

    With ``known``, an earlier result, only its last day and later ones are read again.
    """
    orders = t.orders.where(F.col("order_purchase_timestamp").isNotNull())
    last = known.agg(F.max("day")).first()[0] if known is not None else None
    if last is not None:
        orders = orders.where(F.col("order_purchase_timestamp") >= F.lit(last).cast("timestamp_ntz"))
    days = orders.select("customer_id", F.to_date("order_purchase_timestamp").alias("day"))
    people = days.join(t.customers.select("customer_id", "customer_unique_id"), "customer_id")
    new = people.groupBy("day").agg(F.hll_sketch_agg("customer_unique_id", BUYER_SKETCH_SIZE).alias("buyers"))
    return new if last is None else known.where(F.col("day") < F.lit(last)).unionByName(new)


def distinct_buyers(sketches: DataFrame, start_date: dt.date, end_date: dt.date) -> DataFrame:
    """One row: the estimated number of distinct buyers between two dates, both included, from stored sketches."""
    chosen = sketches.where(F.col("day").between(F.lit(start_date), F.lit(end_date)))
    return chosen.agg(F.coalesce(F.hll_sketch_estimate(F.hll_union_agg("buyers")), F.lit(0)).cast("double").alias("buyers"))


def rolling_active_buyers(t: MarketTables, output_root: str | None = None, windows=(7, 30, 90)) -> DataFrame:
    """Estimated distinct buyers of the last 7, 30 and 90 days for every calendar day from the first purchase to the last.

    With ``output_root`` the daily sketches are stored there, and later runs add new days to them instead of reading all orders again; orders
    that arrive for a day before the last stored one are then left out. Any other range of dates can be asked of the stored sketches (``distinct_buyers``).
    """
    known = None
    if output_root and has_version(t.spark, f"{output_root}/{DAILY_BUYERS}"):
        known = t.spark.read.parquet(latest_version(t.spark, f"{output_root}/{DAILY_BUYERS}"))
    sketches = daily_buyer_sketches(t, known)
    if output_root:
        sketches = t.spark.read.parquet(publish_folder(sketches.write, t.spark, f"{output_root}/{DAILY_BUYERS}", "parquet"))
    else:
        sketches = materialize(sketches, DAILY_BUYERS)
    span = sketches.agg(F.min("day").alias("first"), F.max("day").alias("last")).where("first IS NOT NULL")
    days = span.select(F.explode(F.sequence("first", "last")).alias("day")).join(sketches, "day", "left")

    def buyers(n: int) -> Column:
        # one small row per day of the calendar span, so a single ordered window is bounded
        past = Window.orderBy(F.unix_date("day")).rangeBetween(1 - n, 0)
        return F.coalesce(F.hll_sketch_estimate(F.hll_union_agg("buyers").over(past)), F.lit(0)).cast("double").alias(f"buyers_{n}d")

    return days.select("day", *(buyers(n) for n in windows))
