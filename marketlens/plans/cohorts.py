"""Monthly buyer cohorts by first delivered order and their 30/60/90-day returns.

A buyer identity is, by default, postcode prefix + '_' + city as stored (so
neighbours merge); ``identity="person"`` uses ``customer_unique_id`` instead.

Plan shape, built to survive an identity holding a large share of all orders:
order copies collapse per (identity, order_id), then a top-2 per identity
(``row_number() <= 2``) yields the first order and the return. Spark runs that
limit partially before the shuffle, so a hot identity costs at most two rows
per task, and the resolved orders are read once.

The NULL identity (postcode or city missing) is one group that never returns.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlens.functions.dates import day_diff, month_start
from marketlens.functions.numeric import percent, round_half_away
from marketlens.operators.filters import DELIVERED, filter_purchase_dates
from marketlens.sources.tables import MarketTables

HORIZONS = (30, 60, 90)

COHORT_COLUMNS = [
    "cohort_month",
    "cohort_size",
    "returned_30d",
    "retention_rate_30d",
    "returned_60d",
    "retention_rate_60d",
    "returned_90d",
    "retention_rate_90d",
]


def identity_column(identity: str = "postcode_city") -> Column:
    """The buyer identity expression over ``customers`` columns."""
    if identity == "postcode_city":
        return F.concat(F.col("customer_zip_code_prefix"), F.lit("_"), F.col("customer_city"))
    if identity == "person":
        return F.col("customer_unique_id")
    raise ValueError("identity must be 'postcode_city' or 'person'")


def resolve_customers(
    t: MarketTables,
    start_date: dt.date | str | None = None,
    end_date: dt.date | str | None = None,
    identity: str = "postcode_city",
) -> DataFrame:
    """Delivered orders in the window labelled with their buyer identity and state.

    Inner join on customer_id: NULL or unknown buyer ids drop out; repeated
    order rows stay.
    """
    orders = filter_purchase_dates(t.orders, start_date, end_date).where(F.col("order_status") == DELIVERED)
    orders = orders.select("order_id", "customer_id", F.col("order_purchase_timestamp").alias("ts"))
    customers = t.customers.select(
        "customer_id", identity_column(identity).alias("customer_unique"), "customer_state"
    )
    return orders.join(customers, "customer_id", "inner").drop("customer_id")


def first_orders(resolved: DataFrame) -> DataFrame:
    """Earliest order per identity (NULL times last, ties to the lowest order_id)."""
    first = F.min(
        F.struct(
            F.col("ts").isNull().alias("ts_missing"),
            F.col("ts"),
            F.col("order_id"),
            F.col("customer_state"),
        )
    )
    return resolved.groupBy("customer_unique").agg(first.alias("f")).select(
        "customer_unique",
        F.col("f.order_id").alias("first_order_id"),
        F.col("f.ts").alias("first_order_ts"),
        month_start(F.col("f.ts")).alias("cohort_month"),
        F.col("f.customer_state").alias("customer_state"),
    )


def cohort_activity(resolved: DataFrame, horizons=HORIZONS) -> DataFrame:
    """Per identity: first order, next order time, days to return and retained flags.

    Order copies collapse per (identity, order_id) first; then the two earliest
    orders of each identity (NULL times last, ties to the lowest order_id) come
    from ``row_number() <= 2``, which Spark plans as a partial top-2 before the
    shuffle, so an identity with a huge number of orders sends at most two rows
    per task. The second of them is the earliest other order (the return).
    The NULL identity never returns.
    """
    orders = resolved.groupBy("customer_unique", "order_id").agg(
        F.min("ts").alias("ts"), F.first("customer_state", ignorenulls=False).alias("customer_state")
    )
    w = Window.partitionBy("customer_unique").orderBy(F.col("ts").asc_nulls_last(), F.col("order_id").asc())
    top2 = orders.withColumn("__rn", F.row_number().over(w)).where(F.col("__rn") <= 2)
    act = top2.groupBy("customer_unique").agg(
        F.max(F.when(F.col("__rn") == 1, F.struct("order_id", "ts", "customer_state"))).alias("f"),
        F.max(F.when(F.col("__rn") == 2, F.col("ts"))).alias("second_order_ts"),
    )
    act = act.select(
        "customer_unique",
        F.col("f.order_id").alias("first_order_id"),
        F.col("f.ts").alias("first_order_ts"),
        month_start(F.col("f.ts")).alias("cohort_month"),
        F.col("f.customer_state").alias("customer_state"),
        F.when(F.col("customer_unique").isNotNull(), F.col("second_order_ts")).alias("second_order_ts"),
    )
    act = act.withColumn("days_to_return", day_diff(F.col("second_order_ts"), F.col("first_order_ts")))
    for n in horizons:
        act = act.withColumn(
            f"retained_{n}d",
            F.when(F.col("days_to_return") <= n, F.lit(1)).otherwise(F.lit(0)).cast("bigint"),
        )
    return act


def cohort_retention(
    t: MarketTables,
    start_date: dt.date | str | None = None,
    end_date: dt.date | str | None = None,
    identity: str = "postcode_city",
    horizons=HORIZONS,
) -> DataFrame:
    """Per cohort month: size, returners within each horizon and their share (r2), by month."""
    act = cohort_activity(resolve_customers(t, start_date, end_date, identity), horizons)
    return _retention(act, ["cohort_month"], horizons).orderBy(F.col("cohort_month").asc_nulls_first())


def _retention(act: DataFrame, keys: list[str], horizons) -> DataFrame:
    agg = act.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("cohort_size"),
        *[F.sum(f"retained_{n}d").cast("bigint").alias(f"returned_{n}d") for n in horizons],
    )
    cols = [*keys, "cohort_size"]
    for n in horizons:
        cols += [
            f"returned_{n}d",
            round_half_away(percent(F.col(f"returned_{n}d"), F.col("cohort_size")), 2).alias(
                f"retention_rate_{n}d"
            ),
        ]
    return agg.select(*cols)


def cohort_retention_by_state(t: MarketTables) -> DataFrame:
    """Cohort retention split by the buyer state of each identity's first order."""
    act = cohort_activity(resolve_customers(t))
    return _retention(act, ["customer_state", "cohort_month"], (30, 90))


def first_orders_report(t: MarketTables) -> DataFrame:
    """First delivered order and cohort month of every buyer identity."""
    return first_orders(resolve_customers(t)).select(
        "customer_unique", "first_order_id", "first_order_ts", "cohort_month"
    )


def customer_return_activity(t: MarketTables) -> DataFrame:
    """Per identity: first order, next order, delay and 30/60/90-day return flags."""
    return cohort_activity(resolve_customers(t)).select(
        "customer_unique",
        "cohort_month",
        "first_order_ts",
        "second_order_ts",
        "days_to_return",
        "retained_30d",
        "retained_60d",
        "retained_90d",
    )
