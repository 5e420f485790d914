"""Row filters and status flags shared by the analyses.

Status tests are exact and case-sensitive: only ``delivered``, ``canceled`` and
``unavailable`` carry meaning, and a NULL status is neither billable nor
cancelled.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.functions.dates import purchase_date_bounds

CANCELLED_STATUSES = ("canceled", "unavailable")
DELIVERED = "delivered"


def is_billable(status: Column) -> Column:
    """Status set and not one of the cancelled statuses."""
    return status.isNotNull() & ~status.isin(*CANCELLED_STATUSES)


def is_cancelled(status: Column) -> Column:
    return status.isin(*CANCELLED_STATUSES)


def is_measurable_delivery(status: Column, delivered: Column, estimated: Column) -> Column:
    """Delivered orders that carry both an actual and an estimated delivery time."""
    return (status == DELIVERED) & delivered.isNotNull() & estimated.isNotNull()


def is_on_time(delivered: Column, estimated: Column) -> Column:
    """Delivered on or before the estimated calendar date."""
    return F.to_date(delivered) <= F.to_date(estimated)


def filter_purchase_dates(
    orders: DataFrame,
    start_date: dt.date | str | None = None,
    end_date: dt.date | str | None = None,
    ts: str = "order_purchase_timestamp",
) -> DataFrame:
    """Keep orders purchased between the two calendar dates, both inclusive.

    A None bound is open; an order without a purchase time fails any set bound.
    The bounds reach the Parquet scan as pushed filters.
    """
    cond = purchase_date_bounds(F.col(ts), start_date, end_date)
    return orders if cond is None else orders.where(cond)


def filter_seller_state(sellers: DataFrame, seller_state: str | None = None) -> DataFrame:
    """Exact, case-sensitive match on ``seller_state``; None keeps every seller."""
    if seller_state is None:
        return sellers
    return sellers.where(F.col("seller_state") == F.lit(seller_state))


def lines_of_state(order_items: DataFrame, sellers: DataFrame, state: str | None) -> DataFrame:
    """Order lines of the sellers of one state (all lines when None), before anything is joined to them."""
    if state is None:
        return order_items
    return order_items.join(filter_seller_state(sellers, state).select("seller_id"), "seller_id", "left_semi")


def filter_order_status(orders: DataFrame, scope: str) -> DataFrame:
    """Keep orders by status scope: 'billable', 'cancelled' or 'delivered' (exact, case-sensitive)."""
    status = F.col("order_status")
    conditions = {
        "billable": is_billable(status),
        "cancelled": is_cancelled(status),
        "delivered": status == DELIVERED,
    }
    if scope not in conditions:
        raise ValueError(f"scope must be one of {sorted(conditions)}")
    return orders.where(conditions[scope])


def filter_measurable_deliveries(orders: DataFrame) -> DataFrame:
    """Delivered orders that have both an actual and an estimated delivery time."""
    return orders.where(
        is_measurable_delivery(
            F.col("order_status"), F.col("order_delivered_customer_date"), F.col("order_estimated_delivery_date")
        )
    )
