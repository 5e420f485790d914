"""Data-quality profiles: row counts, purchase span, NULL keys, duplicates, orphans, gaps.

Each profile is one aggregate per table (never one pass per column). Key
audits pre-aggregate the child keys with map-side combine before any join, so
a key carried by a third of the rows costs one row per task.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlens.functions.numeric import percent, round_half_away
from marketlens.sources.tables import REPORT_TABLES, TABLE_LABELS, MarketTables

PURCHASE_TS = "order_purchase_timestamp"


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, frames)


def row_counts(t: MarketTables) -> DataFrame:
    """All rows of each of the nine report tables, repeats included, under their labels."""
    frames = [
        t[name].agg(F.count(F.lit(1)).alias("rowCount")).select(
            F.lit(TABLE_LABELS[name]).alias("tableName"), F.col("rowCount").cast("bigint")
        )
        for name in REPORT_TABLES
    ]
    return _union(frames)


def date_range(t: MarketTables, ts: str = PURCHASE_TS) -> DataFrame:
    """First and last purchase time, days with purchases, and last − first date in days."""
    o = t.orders
    return o.agg(
        F.min(ts).alias("firstOrderDate"),
        F.max(ts).alias("lastOrderDate"),
        F.count_distinct(F.to_date(F.col(ts))).cast("bigint").alias("PurchaseDays"),
    ).select(
        "firstOrderDate",
        "lastOrderDate",
        "PurchaseDays",
        F.datediff(F.to_date("lastOrderDate"), F.to_date("firstOrderDate")).cast("bigint").alias("calendarDays"),
    )


# Key columns profiled per table, in the four report slots
# (customer id, order id, product id, seller id).
NULL_SLOTS = ("nullCustomerIdPercent", "nullOrderIdPercent", "nullProductIdPercent", "nullSellerIdPercent")

# The historical layout: keys listed by position, so most land under another heading.
NULL_LAYOUT_HISTORICAL = {
    "order_headers": ("customer_id", "order_id"),
    "order_items": ("order_id", "product_id", "seller_id"),
    "order_payments": ("order_id",),
    "order_reviews": ("order_id",),
    "customers": ("customer_id",),
    "products": ("product_id",),
    "sellers": ("seller_id",),
}

# Each key under its own heading.
NULL_LAYOUT_NAMED = {
    "order_headers": {"nullCustomerIdPercent": "customer_id", "nullOrderIdPercent": "order_id"},
    "order_items": {
        "nullOrderIdPercent": "order_id",
        "nullProductIdPercent": "product_id",
        "nullSellerIdPercent": "seller_id",
    },
    "order_payments": {"nullOrderIdPercent": "order_id"},
    "order_reviews": {"nullOrderIdPercent": "order_id"},
    "customers": {"nullCustomerIdPercent": "customer_id"},
    "products": {"nullProductIdPercent": "product_id"},
    "sellers": {"nullSellerIdPercent": "seller_id"},
}


def null_check(t: MarketTables, layout: str = "historical") -> DataFrame:
    """Per table: total rows and r2(100 × NULL count / rows) of its key columns.

    ``layout="historical"`` fills the four slots by position, as the original
    report did; ``layout="named"`` puts each key under its own heading. Unused
    slots are 0; every percentage is NULL for an empty table.
    """
    frames = []
    for name in NULL_LAYOUT_HISTORICAL:
        if layout == "historical":
            slots = dict(zip(NULL_SLOTS, NULL_LAYOUT_HISTORICAL[name]))
        elif layout == "named":
            slots = NULL_LAYOUT_NAMED[name]
        else:
            raise ValueError("layout must be 'historical' or 'named'")
        df = t[name]
        agg = df.agg(
            F.count(F.lit(1)).alias("totalRows"),
            *[F.count_if(F.col(c).isNull()).alias(f"__n{i}") for i, c in enumerate(slots.values())],
        )
        cols: list[Column] = [F.lit(TABLE_LABELS[name]).alias("tableName"), F.col("totalRows").cast("bigint")]
        index = {slot: i for i, slot in enumerate(slots)}
        for slot in NULL_SLOTS:
            if slot in index:
                value = round_half_away(percent(F.col(f"__n{index[slot]}"), F.col("totalRows")), 2)
            else:
                value = F.lit(0.0)
            cols.append(value.alias(slot))
        frames.append(agg.select(*cols))
    return _union(frames)


# Keys audited for repeats: report label, table, key column.
DUPLICATE_KEYS = (
    ("orders", "order_headers", "order_id"),
    ("customers", "customers", "customer_unique_id"),
    ("products", "products", "product_id"),
)


def duplicated_keys(t: MarketTables) -> DataFrame:
    """Each key value found on more than one row (NULL is a value), with its row count ``cnt``."""
    frames = [
        t[table]
        .groupBy(F.col(key).alias("key_value"))
        .agg(F.count(F.lit(1)).alias("cnt"))
        .where(F.col("cnt") > 1)
        .select(F.lit(label).alias("tableName"), F.col("key_value").cast("bigint"), "cnt")
        for label, table, key in DUPLICATE_KEYS
    ]
    return _union(frames)


def duplicate_check(t: MarketTables) -> DataFrame:
    """Per audited key: number of repeated values and rows carrying them (0 when none)."""
    frames = [
        t[table]
        .groupBy(key)
        .agg(F.count(F.lit(1)).alias("cnt"))
        .where(F.col("cnt") > 1)
        .agg(
            F.count(F.lit(1)).cast("bigint").alias("duplicateKeys"),
            F.coalesce(F.sum("cnt"), F.lit(0)).cast("bigint").alias("totalDuplicateRows"),
        )
        .select(F.lit(label).alias("tableName"), "duplicateKeys", "totalDuplicateRows")
        for label, table, key in DUPLICATE_KEYS
    ]
    return _union(frames)


# Audited foreign keys: label, child table, parent table, key column.
FOREIGN_KEYS = (
    ("orphanedCustomerId", "order_headers", "customers", "customer_id"),
    ("orphanedOrderId", "order_items", "order_headers", "order_id"),
    ("orphanedProductId", "order_items", "products", "product_id"),
    ("orphanedSellerId", "order_items", "sellers", "seller_id"),
)


def orphan_rows(child: DataFrame, parent: DataFrame, key: str) -> DataFrame:
    """One-row count of child rows whose ``key`` is NULL or absent from ``parent``.

    Child keys are first reduced to (key, rows) with map-side combine, so the
    anti join moves one row per distinct key; NULL keys never join and count as
    orphans.
    """
    keys = child.groupBy(key).agg(F.count(F.lit(1)).alias("rows"))
    orphans = keys.join(parent.select(key), key, "left_anti")
    return orphans.agg(F.coalesce(F.sum("rows"), F.lit(0)).cast("bigint").alias("orphan_count"))


def orphaned_keys(t: MarketTables) -> DataFrame:
    """Child rows with a NULL or unknown parent, for the four audited relations."""
    frames = [
        orphan_rows(t[child], t[parent], key).select(F.lit(label).alias("foreignKeys"), "orphan_count")
        for label, child, parent, key in FOREIGN_KEYS
    ]
    return _union(frames)


def daily_orders(t: MarketTables, ts: str = PURCHASE_TS) -> DataFrame:
    """Order rows per purchase date (any status, repeats counted, NULL times left out)."""
    o = t.orders.where(F.col(ts).isNotNull())
    return o.groupBy(F.to_date(F.col(ts)).alias("order_date")).agg(F.count(F.lit(1)).alias("orders"))


def calendar_spine(t: MarketTables, ts: str = PURCHASE_TS) -> DataFrame:
    """Every date from the first to the last purchase date, inclusive (bounded by the span)."""
    bounds = t.orders.agg(F.min(F.to_date(F.col(ts))).alias("lo"), F.max(F.to_date(F.col(ts))).alias("hi"))
    return bounds.where(F.col("lo").isNotNull()).select(
        F.explode(F.sequence("lo", "hi", F.expr("INTERVAL 1 DAY"))).alias("day")
    )


def missing_days(t: MarketTables, ts: str = PURCHASE_TS) -> DataFrame:
    """Calendar dates between the first and last purchase with no order of any status."""
    days = daily_orders(t, ts).select(F.col("order_date").alias("day"))
    return calendar_spine(t, ts).join(days, "day", "left_anti").select(F.col("day").alias("missing_date"))


# Severity labels of a run of missing days, by length.
GAP_SEVERITY = (
    (1, "single day"),
    (3, "short gap (≤ 3 days)"),
    (7, "week-level gap"),
)
GAP_SEVERITY_LONGEST = "!!!Extended gap!!! (> 7 days)"


def order_gaps(t: MarketTables, ts: str = PURCHASE_TS) -> DataFrame:
    """Maximal runs of consecutive missing dates, graded by length, ordered by start.

    Consecutive dates share ``date − row number``. The missing dates are
    bounded by the calendar span (thousands of rows), so a plain window over
    them is cheap.
    """
    missing = missing_days(t, ts)
    island = F.date_sub(F.col("missing_date"), F.row_number().over(Window.orderBy("missing_date")))
    runs = (
        missing.withColumn("island", island)
        .groupBy("island")
        .agg(
            F.min("missing_date").alias("gapStart"),
            F.max("missing_date").alias("gapEnd"),
            F.count(F.lit(1)).cast("bigint").alias("missingDays"),
        )
    )
    severity = None
    for limit, label in GAP_SEVERITY:
        cond = F.col("missingDays") <= limit
        severity = F.when(cond, F.lit(label)) if severity is None else severity.when(cond, F.lit(label))
    severity = severity.otherwise(F.lit(GAP_SEVERITY_LONGEST))
    return runs.select("gapStart", "gapEnd", "missingDays", severity.alias("Severity")).orderBy("gapStart")


# Order-row anomalies profiled by ``order_anomalies``: label and condition text.
KNOWN_STATUSES = (
    "created", "approved", "invoiced", "processing", "shipped", "delivered", "canceled", "unavailable",
)


def order_anomalies(t: MarketTables) -> DataFrame:
    """Order rows per kind of timeline or status anomaly, in one pass over the order table.

    Kinds: NULL status; a status outside the known lower-case values (e.g.
    'DELIVERED'); no purchase time; delivered without a delivery time; a
    delivery time before the purchase; no estimated date. Each kind counts
    rows (repeats included) and the share of all rows (r2, half away from zero).
    """
    status = F.col("order_status")
    purchased = F.col("order_purchase_timestamp")
    delivered = F.col("order_delivered_customer_date")
    kinds = [
        ("status_missing", status.isNull()),
        ("status_unknown", status.isNotNull() & ~status.isin(*KNOWN_STATUSES)),
        ("purchase_time_missing", purchased.isNull()),
        ("delivered_without_time", (status == "delivered") & delivered.isNull()),
        ("delivered_before_purchase", delivered < purchased),
        ("estimate_missing", F.col("order_estimated_delivery_date").isNull()),
    ]
    agg = t.orders.agg(F.count(F.lit(1)).alias("total"), *[F.count_if(c).alias(k) for k, c in kinds])
    stack = F.explode(F.array(*[F.struct(F.lit(k).alias("anomaly"), F.col(k).alias("rows")) for k, _ in kinds]))
    return agg.select("total", stack.alias("s")).select(
        "s.anomaly",
        F.col("s.rows").cast("bigint").alias("rows"),
        round_half_away(percent(F.col("s.rows"), F.col("total")), 2).alias("share_pct"),
    )
