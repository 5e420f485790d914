"""Seller scorecard: revenue, punctuality, reviews and cancellations, scaled and ranked.

Plan shape. Order lines are joined to their order rows once (left join, so lines
whose order is outside the window or unknown still carry their reviews), and
review scores are pre-aggregated per order and joined on the same key. Both
joins hash on ``order_id``, so the following reduction to (order, seller) pairs
needs no further shuffle. Pairs then reduce to sellers with map-side combine, so
a seller holding a large share of all lines costs one partial row per task.

Metric rules:

* total_orders / total_revenue: distinct billable orders and Σ(price + freight)
  over billable line–order pairs (a repeated order row joins its lines twice).
* on_time_rate_pct (line grain): on-time pairs × 100 / distinct measurable
  orders; may exceed 100. ``grain="order"`` counts on-time orders instead.
* cancellation_rate_pct (line grain): cancelled pairs × 100 / distinct orders
  of any status. ``grain="order"`` counts cancelled orders instead.
* avg_review_score: mean score over every review of each distinct
  (seller, order) pair; ignores dates and status.

Absent metrics become 0, each metric is min–max scaled over the scored sellers
(cancellation inverted), the weighted sum gives ``composite_score`` and sellers
are dense-ranked on the unrounded score.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.functions.dates import month_start
from marketlens.functions.numeric import percent, round_half_away
from marketlens.operators.filters import (
    filter_purchase_dates,
    filter_seller_state,
    lines_of_state,
    is_billable,
    is_cancelled,
    is_measurable_delivery,
    is_on_time,
)
from marketlens.operators.ranking import global_dense_rank
from marketlens.operators.scaling import minmax_normalize
from marketlens.session import materialize
from marketlens.sources.tables import MarketTables

# Weights of the composite score, in the order they are added.
WEIGHTS = (
    ("norm_revenue", 0.30),
    ("norm_on_time", 0.30),
    ("norm_review", 0.25),
    ("norm_cancellation", 0.15),
)

SCORECARD_COLUMNS = [
    "seller_id",
    "seller_city",
    "seller_state",
    "total_orders",
    "total_revenue",
    "on_time_rate_pct",
    "avg_review_score",
    "cancellation_rate_pct",
    "composite_score",
    "seller_rank",
]


def order_flags(
    t: MarketTables, start_date: dt.date | str | None = None, end_date: dt.date | str | None = None
) -> DataFrame:
    """Order rows in the purchase window with the status flags the metrics need."""
    o = filter_purchase_dates(t.orders, start_date, end_date)
    status = F.col("order_status")
    delivered, estimated = F.col("order_delivered_customer_date"), F.col("order_estimated_delivery_date")
    measurable = is_measurable_delivery(status, delivered, estimated)
    return o.select(
        "order_id",
        is_billable(status).alias("billable"),
        measurable.alias("measurable"),
        (measurable & is_on_time(delivered, estimated)).alias("on_time"),
        F.coalesce(is_cancelled(status), F.lit(False)).alias("cancelled"),
    ).where(F.col("order_id").isNotNull())


def seller_order_pairs(
    t: MarketTables,
    start_date: dt.date | str | None = None,
    end_date: dt.date | str | None = None,
    with_reviews: bool = True,
) -> DataFrame:
    """One row per (order_id, seller_id) of the order lines with pair-level counts.

    Columns: ``in_window`` (the order has a row in the window), ``billable``,
    ``measurable``, ``on_time``, ``cancelled`` (order-level flags), the
    line–order pair counts ``billable_pairs``, ``on_time_pairs``,
    ``cancelled_pairs``, the billable ``revenue`` (decimal, NULL when every
    amount is NULL) and, with reviews, the order's ``review_sum`` and ``review_n``.
    """
    items = t.order_items.select("order_id", "seller_id", "price", "freight_value").where(
        F.col("order_id").isNotNull()
    )
    joined = items.join(order_flags(t, start_date, end_date).withColumn("in_window", F.lit(True)), "order_id", "left")
    aggs = [
        F.coalesce(F.max("in_window"), F.lit(False)).alias("in_window"),
        F.coalesce(F.max("billable"), F.lit(False)).alias("billable"),
        F.coalesce(F.max("measurable"), F.lit(False)).alias("measurable"),
        F.coalesce(F.max("on_time"), F.lit(False)).alias("on_time"),
        F.coalesce(F.max("cancelled"), F.lit(False)).alias("cancelled"),
        F.count_if(F.col("billable")).alias("billable_pairs"),
        F.count_if(F.col("on_time")).alias("on_time_pairs"),
        F.count_if(F.col("cancelled")).alias("cancelled_pairs"),
        F.sum(F.when(F.col("billable"), F.col("price") + F.col("freight_value"))).alias("revenue"),
    ]
    if with_reviews:
        reviews = (
            t.order_reviews.where(F.col("order_id").isNotNull())
            .groupBy("order_id")
            .agg(F.sum("review_score").alias("review_sum"), F.count("review_score").alias("review_n"))
        )
        joined = joined.join(reviews, "order_id", "left")
        aggs += [F.max("review_sum").alias("review_sum"), F.max("review_n").alias("review_n")]
    return joined.groupBy("order_id", "seller_id").agg(*aggs)


def seller_metrics_raw(
    t: MarketTables,
    start_date: dt.date | str | None = None,
    end_date: dt.date | str | None = None,
    grain: str = "item",
) -> DataFrame:
    """Per seller_id (NULL included) the four metrics before zero-filling.

    NULL means absent: no billable order, no measurable order, no review or no
    order in the window.
    """
    return rates(seller_totals(seller_order_pairs(t, start_date, end_date), grain))


def seller_totals(pairs: DataFrame, grain: str = "item") -> DataFrame:
    """Sums per seller_id from which all four metrics follow; those of separate orders add up."""
    if grain not in ("item", "order"):
        raise ValueError("grain must be 'item' or 'order'")
    if grain == "item":
        on_time_n, cancel_n = F.sum("on_time_pairs"), F.sum("cancelled_pairs")
    else:
        on_time_n, cancel_n = F.count_if(F.col("on_time")), F.count_if(F.col("cancelled"))
    return pairs.groupBy("seller_id").agg(
        F.count_if(F.col("billable")).alias("total_orders"),
        F.sum("revenue").alias("revenue"),
        on_time_n.alias("on_time_n"),
        F.count_if(F.col("measurable")).alias("measurable_orders"),
        cancel_n.alias("cancel_n"),
        F.count_if(F.col("in_window")).alias("window_orders"),
        F.sum("review_sum").alias("review_sum"),
        F.sum("review_n").alias("review_n"),
    )


def rates(totals: DataFrame) -> DataFrame:
    """The four metrics of each seller from its totals."""
    return totals.select(
        "seller_id",
        F.when(F.col("total_orders") > 0, F.col("total_orders")).alias("total_orders"),
        F.when(F.col("total_orders") > 0, F.col("revenue")).alias("total_revenue"),
        round_half_away(percent(F.col("on_time_n"), F.col("measurable_orders")), 2).alias("on_time_rate_pct"),
        round_half_away(F.try_divide(F.col("review_sum").cast("double"), F.col("review_n").cast("double")), 2).alias(
            "avg_review_score"
        ),
        round_half_away(percent(F.col("cancel_n"), F.col("window_orders")), 2).alias("cancellation_rate_pct"),
    )


def seller_revenue(
    t: MarketTables, start_date: dt.date | str | None = None, end_date: dt.date | str | None = None
) -> DataFrame:
    """Billable orders and revenue per seller_id (NULL and unknown ids included)."""
    m = seller_metrics_raw(t, start_date, end_date)
    return m.where(F.col("total_orders").isNotNull()).select(
        "seller_id", "total_orders", F.col("total_revenue").cast("double").alias("total_revenue")
    )


def seller_on_time_rate(
    t: MarketTables,
    start_date: dt.date | str | None = None,
    end_date: dt.date | str | None = None,
    grain: str = "item",
) -> DataFrame:
    """On-time rate per seller_id over measurable deliveries (line grain may pass 100)."""
    m = seller_metrics_raw(t, start_date, end_date, grain)
    return m.where(F.col("on_time_rate_pct").isNotNull()).select("seller_id", "on_time_rate_pct")


def seller_review_score(t: MarketTables) -> DataFrame:
    """Mean review score per seller_id over its distinct (seller, order) pairs; ignores dates and status."""
    pairs = t.order_items.where(F.col("order_id").isNotNull()).select("order_id", "seller_id").distinct()
    scores = pairs.join(t.order_reviews.select("order_id", "review_score"), "order_id").groupBy("seller_id")
    mean = F.try_divide(F.sum("review_score").cast("double"), F.count("review_score").cast("double"))
    return scores.agg(round_half_away(mean, 2).alias("avg_review_score")).where(F.col("avg_review_score").isNotNull())


def seller_cancellation_rate(
    t: MarketTables,
    start_date: dt.date | str | None = None,
    end_date: dt.date | str | None = None,
    grain: str = "item",
) -> DataFrame:
    """Cancelled lines (or orders) per distinct order of any status, per seller_id."""
    m = seller_metrics_raw(t, start_date, end_date, grain)
    return m.where(F.col("cancellation_rate_pct").isNotNull()).select("seller_id", "cancellation_rate_pct")


def seller_metrics(
    t: MarketTables,
    seller_state: str | None = None,
    start_date: dt.date | str | None = None,
    end_date: dt.date | str | None = None,
    grain: str = "item",
) -> DataFrame:
    """Every sellers row (of the state, if given) with its metrics, absent ones 0."""
    sellers = filter_seller_state(t.sellers.select("seller_id", "seller_city", "seller_state"), seller_state)
    t = t.with_frames(order_items=lines_of_state(t.order_items, t.sellers, seller_state))
    return with_metrics(sellers, seller_metrics_raw(t, start_date, end_date, grain))


def with_metrics(sellers: DataFrame, metrics: DataFrame) -> DataFrame:
    """Every row of ``sellers`` with its metrics, absent ones 0."""
    joined = sellers.join(metrics.where(F.col("seller_id").isNotNull()), "seller_id", "left")
    return joined.select(
        "seller_id",
        "seller_city",
        "seller_state",
        F.coalesce(F.col("total_orders"), F.lit(0)).cast("bigint").alias("total_orders"),
        F.coalesce(F.col("total_revenue"), F.lit(0)).cast("decimal(38,2)").alias("total_revenue"),
        F.coalesce(F.col("on_time_rate_pct"), F.lit(0.0)).alias("on_time_rate_pct"),
        F.coalesce(F.col("avg_review_score"), F.lit(0.0)).alias("avg_review_score"),
        F.coalesce(F.col("cancellation_rate_pct"), F.lit(0.0)).alias("cancellation_rate_pct"),
    )


def normalized_metrics(metrics: DataFrame, partition_by=()) -> DataFrame:
    """Add the four min–max scaled metrics (cancellation inverted)."""
    return minmax_normalize(
        metrics,
        {
            "total_revenue": "norm_revenue",
            "on_time_rate_pct": "norm_on_time",
            "avg_review_score": "norm_review",
            "cancellation_rate_pct": "norm_cancellation",
        },
        invert=("norm_cancellation",),
        partition_by=partition_by,
    )


def weighted_score(df: DataFrame, weights=WEIGHTS, out: str = "score") -> DataFrame:
    """Σ weight × scaled metric, NULL terms as 0, added left to right."""
    total = None
    for col, w in weights:
        term = F.coalesce(F.col(col), F.lit(0.0)) * F.lit(w)
        total = term if total is None else total + term
    return df.withColumn(out, total)


def score_and_rank(metrics: DataFrame, partition_by=(), weights=WEIGHTS) -> DataFrame:
    """Scale, weight, round and dense-rank a table of seller metrics."""
    keys = list(partition_by)
    scored = weighted_score(normalized_metrics(metrics, keys), weights)
    ranked = global_dense_rank(scored, "score", "seller_rank", descending=True, partition_by=keys)
    return ranked.withColumn("composite_score", round_half_away(F.col("score"), 4))


def _finish(ranked: DataFrame, extra=()) -> DataFrame:
    return _finish_with(ranked, first=extra)


def _finish_with(ranked: DataFrame, *last, first=()) -> DataFrame:
    return ranked.select(
        *first,
        "seller_id",
        "seller_city",
        "seller_state",
        "total_orders",
        F.col("total_revenue").cast("double").alias("total_revenue"),
        "on_time_rate_pct",
        "avg_review_score",
        "cancellation_rate_pct",
        "composite_score",
        "seller_rank",
        *last,
    )


def seller_scorecard(
    t: MarketTables,
    seller_state: str | None = None,
    start_date: dt.date | str | None = None,
    end_date: dt.date | str | None = None,
    grain: str = "item",
    weights=WEIGHTS,
) -> DataFrame:
    """The ranked seller scorecard, one row per sellers row of the state (all when None).

    The state filter comes before scaling, so scores are relative to the
    sellers shown. ``weights`` pairs each scaled metric with its weight (the
    report's 0.30 / 0.30 / 0.25 / 0.15 by default). Rows are ordered by rank,
    then seller_id.
    """
    metrics = materialize(seller_metrics(t, seller_state, start_date, end_date, grain), "seller_metrics")
    return _finish(score_and_rank(metrics, weights=weights)).orderBy("seller_rank", "seller_id")


def seller_scorecard_weights(t: MarketTables, revenue: float, on_time: float, review: float, cancellation: float) -> DataFrame:
    """The scorecard under other weights, with each seller's standard rank and how far the new weights lift it.

    Weights are used as given. One row per sellers row.
    """
    weights = [(metric, w) for (metric, _), w in zip(WEIGHTS, (revenue, on_time, review, cancellation), strict=True)]
    metrics = materialize(seller_metrics(t), "seller_metrics")
    ranked = weighted_score(score_and_rank(metrics, weights=weights), WEIGHTS, out="standard_score")
    ranked = materialize(ranked, "weighted_sellers")
    return _finish_with(
        global_dense_rank(ranked, "standard_score", "standard_rank"),
        "standard_rank",
        (F.col("standard_rank") - F.col("seller_rank")).alias("rank_change"),
    )


def seller_normalized_metrics(t: MarketTables) -> DataFrame:
    """Raw metrics with their scaled values, for inspecting how scores arise."""
    m = normalized_metrics(materialize(seller_metrics(t), "seller_metrics"))
    return m.select(
        "seller_id",
        F.col("total_revenue").cast("double").alias("total_revenue"),
        "on_time_rate_pct",
        "avg_review_score",
        "cancellation_rate_pct",
        "norm_revenue",
        "norm_on_time",
        "norm_review",
        "norm_cancellation",
    )


def all_state_scorecards(t: MarketTables) -> DataFrame:
    """Scorecards computed separately within every non-NULL seller state, in one job.

    Scaling and ranking are partitioned by state, so this is one pass over the
    lines rather than one run per state.
    """
    metrics = materialize(seller_metrics(t).where(F.col("seller_state").isNotNull()), "seller_metrics")
    return _finish(score_and_rank(metrics, partition_by=["seller_state"]))


def seller_scorecard_monthly(t: MarketTables) -> DataFrame:
    """Scorecards for every calendar month with a purchase, scaled and ranked within the month.

    Pair metrics are computed once per (month, order, seller) — an order belongs
    to the month of its purchase — then crossed with the sellers for the month
    grid. Reviews ignore the month, as they ignore any window.
    """
    o = t.orders.where(F.col("order_id").isNotNull())
    months = o.select(month_start(F.col("order_purchase_timestamp")).alias("month")).where(
        F.col("month").isNotNull()
    ).distinct()
    status = F.col("order_status")
    delivered, estimated = F.col("order_delivered_customer_date"), F.col("order_estimated_delivery_date")
    measurable = is_measurable_delivery(status, delivered, estimated)
    flags = o.where(F.col("order_purchase_timestamp").isNotNull()).select(
        "order_id",
        month_start(F.col("order_purchase_timestamp")).alias("month"),
        is_billable(status).alias("billable"),
        measurable.alias("measurable"),
        (measurable & is_on_time(delivered, estimated)).alias("on_time"),
        F.coalesce(is_cancelled(status), F.lit(False)).alias("cancelled"),
    )
    items = t.order_items.select("order_id", "seller_id", "price", "freight_value").where(
        F.col("order_id").isNotNull() & F.col("seller_id").isNotNull()
    )
    pairs = (
        items.join(flags, "order_id", "inner")
        .groupBy("order_id", "seller_id", "month")
        .agg(
            F.max("billable").alias("billable"),
            F.max("measurable").alias("measurable"),
            F.count_if(F.col("on_time")).alias("on_time_pairs"),
            F.count_if(F.col("cancelled")).alias("cancelled_pairs"),
            F.sum(F.when(F.col("billable"), F.col("price") + F.col("freight_value"))).alias("revenue"),
        )
    )
    monthly = pairs.groupBy("month", "seller_id").agg(
        F.count_if(F.col("billable")).alias("total_orders"),
        F.sum("revenue").alias("revenue"),
        F.sum("on_time_pairs").alias("on_time_n"),
        F.count_if(F.col("measurable")).alias("measurable_orders"),
        F.sum("cancelled_pairs").alias("cancel_n"),
        F.count(F.lit(1)).alias("window_orders"),
    )
    monthly = monthly.select(
        "month",
        "seller_id",
        "total_orders",
        F.when(F.col("total_orders") > 0, F.col("revenue")).alias("total_revenue"),
        round_half_away(percent(F.col("on_time_n"), F.col("measurable_orders")), 2).alias("on_time_rate_pct"),
        round_half_away(percent(F.col("cancel_n"), F.col("window_orders")), 2).alias("cancellation_rate_pct"),
    )
    reviews = seller_review_score(t).where(F.col("seller_id").isNotNull())
    sellers = t.sellers.select("seller_id", "seller_city", "seller_state").join(reviews, "seller_id", "left")
    # Months are bounded by the calendar span, so the month list is broadcast.
    grid = sellers.crossJoin(F.broadcast(months))
    metrics = grid.join(monthly, ["month", "seller_id"], "left").select(
        "month",
        "seller_id",
        "seller_city",
        "seller_state",
        F.coalesce(F.col("total_orders"), F.lit(0)).cast("bigint").alias("total_orders"),
        F.coalesce(F.col("total_revenue"), F.lit(0)).cast("decimal(38,2)").alias("total_revenue"),
        F.coalesce(F.col("on_time_rate_pct"), F.lit(0.0)).alias("on_time_rate_pct"),
        F.coalesce(F.col("avg_review_score"), F.lit(0.0)).alias("avg_review_score"),
        F.coalesce(F.col("cancellation_rate_pct"), F.lit(0.0)).alias("cancellation_rate_pct"),
    )
    ranked = score_and_rank(materialize(metrics, "seller_month_metrics"), partition_by=["month"])
    return ranked.select(
        "month",
        "seller_id",
        "total_orders",
        F.col("total_revenue").cast("double").alias("total_revenue"),
        "composite_score",
        "seller_rank",
    )
