"""Named jobs over a folder of marketplace tables: ``job(spark, location) -> DataFrame``.

Each function opens the tables under ``location`` and returns the lazy result
of one analysis, profile or check. Parameterised jobs carry example filters
(seller state 'CB' and the 2022 purchase year); call the functions in
:mod:`marketlens.plans` directly for other values.
"""

from __future__ import annotations

import datetime as dt
from hashlib import sha256

from pyspark.sql import DataFrame, SparkSession

from marketlens.plans import (
    approx,
    baskets,
    cohorts,
    complaints,
    curation,
    delivery,
    facts,
    graphs,
    history,
    places,
    quality,
    run,
    sales,
    scorecard,
    scorecard_refresh,
    sequences,
    validation,
)
from marketlens.session import output_root
from marketlens.sources.tables import MarketTables
from marketlens.streaming import feeds

# Example filters of the parameterised jobs.
EXAMPLE_STATE = "CB"
EXAMPLE_START = dt.date(2022, 1, 1)
EXAMPLE_END = dt.date(2022, 12, 31)


def _t(spark: SparkSession, location: str) -> MarketTables:
    return MarketTables(spark, location)


def _own_folder(spark: SparkSession, location: str) -> str:
    """A folder for what is kept of one location: feeds of different places never mix."""
    return f"{output_root(spark)}/curated/{sha256(location.rstrip('/').encode()).hexdigest()[:16]}"


# Seller scorecard family.
def seller_scorecard(spark: SparkSession, location: str) -> DataFrame:
    return scorecard.seller_scorecard(_t(spark, location))


def seller_scorecard_for_state(spark: SparkSession, location: str) -> DataFrame:
    return scorecard.seller_scorecard(_t(spark, location), EXAMPLE_STATE, EXAMPLE_START, EXAMPLE_END)


def seller_scorecard_order_grain(spark: SparkSession, location: str) -> DataFrame:
    return scorecard.seller_scorecard(_t(spark, location), grain="order")


def all_state_scorecards(spark: SparkSession, location: str) -> DataFrame:
    return scorecard.all_state_scorecards(_t(spark, location))


def seller_scorecard_monthly(spark: SparkSession, location: str) -> DataFrame:
    return scorecard.seller_scorecard_monthly(_t(spark, location))


def seller_normalized_metrics(spark: SparkSession, location: str) -> DataFrame:
    return scorecard.seller_normalized_metrics(_t(spark, location))


def seller_revenue(spark: SparkSession, location: str) -> DataFrame:
    return scorecard.seller_revenue(_t(spark, location))


def seller_on_time_rate(spark: SparkSession, location: str) -> DataFrame:
    return scorecard.seller_on_time_rate(_t(spark, location))


def seller_review_score(spark: SparkSession, location: str) -> DataFrame:
    return scorecard.seller_review_score(_t(spark, location))


def seller_cancellation_rate(spark: SparkSession, location: str) -> DataFrame:
    return scorecard.seller_cancellation_rate(_t(spark, location))


# Cohorts.
def cohort_retention(spark: SparkSession, location: str) -> DataFrame:
    return cohorts.cohort_retention(_t(spark, location))


def cohort_retention_window(spark: SparkSession, location: str) -> DataFrame:
    return cohorts.cohort_retention(_t(spark, location), EXAMPLE_START, EXAMPLE_END)


def cohort_retention_unique_id(spark: SparkSession, location: str) -> DataFrame:
    return cohorts.cohort_retention(_t(spark, location), identity="person")


def cohort_retention_by_state(spark: SparkSession, location: str) -> DataFrame:
    return cohorts.cohort_retention_by_state(_t(spark, location))


def first_orders(spark: SparkSession, location: str) -> DataFrame:
    return cohorts.first_orders_report(_t(spark, location))


def customer_return_activity(spark: SparkSession, location: str) -> DataFrame:
    return cohorts.customer_return_activity(_t(spark, location))


# Delivery.
def delivery_corridors(spark: SparkSession, location: str) -> DataFrame:
    return delivery.delivery_corridors(_t(spark, location))


def delivery_corridors_for_state(spark: SparkSession, location: str) -> DataFrame:
    return delivery.delivery_corridors(_t(spark, location), EXAMPLE_STATE, EXAMPLE_START, EXAMPLE_END)


def delivery_corridors_order_grain(spark: SparkSession, location: str) -> DataFrame:
    return delivery.delivery_corridors(_t(spark, location), grain="order")


def item_delivery_times(spark: SparkSession, location: str) -> DataFrame:
    return delivery.item_delivery_times(_t(spark, location))


def corridor_monthly_on_time(spark: SparkSession, location: str) -> DataFrame:
    return delivery.corridor_monthly_on_time(_t(spark, location))


def validation_gate(spark: SparkSession, location: str) -> DataFrame:
    return validation.validation_gate(_t(spark, location))


# Profiles.
def row_counts(spark: SparkSession, location: str) -> DataFrame:
    return quality.row_counts(_t(spark, location))


def date_range(spark: SparkSession, location: str) -> DataFrame:
    return quality.date_range(_t(spark, location))


def null_check(spark: SparkSession, location: str) -> DataFrame:
    return quality.null_check(_t(spark, location))


def null_check_named(spark: SparkSession, location: str) -> DataFrame:
    return quality.null_check(_t(spark, location), layout="named")


def duplicate_check(spark: SparkSession, location: str) -> DataFrame:
    return quality.duplicate_check(_t(spark, location))


def duplicated_keys(spark: SparkSession, location: str) -> DataFrame:
    return quality.duplicated_keys(_t(spark, location))


def orphaned_keys(spark: SparkSession, location: str) -> DataFrame:
    return quality.orphaned_keys(_t(spark, location))


def daily_orders(spark: SparkSession, location: str) -> DataFrame:
    return quality.daily_orders(_t(spark, location))


def missing_days(spark: SparkSession, location: str) -> DataFrame:
    return quality.missing_days(_t(spark, location))


def order_gaps(spark: SparkSession, location: str) -> DataFrame:
    return quality.order_gaps(_t(spark, location))


# Sales, payments and buyer behaviour.
def monthly_revenue_by_category(spark: SparkSession, location: str) -> DataFrame:
    return sales.monthly_revenue_by_category(_t(spark, location))


def state_revenue_flows(spark: SparkSession, location: str) -> DataFrame:
    return sales.state_revenue_flows(_t(spark, location))


def customer_lifetime_revenue(spark: SparkSession, location: str) -> DataFrame:
    return sales.customer_lifetime_revenue(_t(spark, location))


def payment_type_mix(spark: SparkSession, location: str) -> DataFrame:
    return sales.payment_type_mix(_t(spark, location))


def payment_reconciliation(spark: SparkSession, location: str) -> DataFrame:
    return sales.payment_reconciliation(_t(spark, location))


def review_score_by_lateness(spark: SparkSession, location: str) -> DataFrame:
    return sales.review_score_by_lateness(_t(spark, location))


def repeat_purchase_gaps(spark: SparkSession, location: str) -> DataFrame:
    return sales.repeat_purchase_gaps(_t(spark, location))


# Curation. Outputs go under the session's output folder (see marketlens.session).
def ingest_raw_tables(spark: SparkSession, location: str) -> DataFrame:
    return curation.ingest_raw_tables(_t(spark, location), output_root(spark) + "/curated")


def dedup_raw_tables(spark: SparkSession, location: str) -> DataFrame:
    return curation.dedup_raw_tables(_t(spark, location), output_root(spark) + "/deduplicated")


def quarantine_order_items(spark: SparkSession, location: str) -> DataFrame:
    return curation.quarantine_order_items(_t(spark, location), output_root(spark) + "/curated")


def order_status_upsert(spark: SparkSession, location: str) -> DataFrame:
    """The order table published before for this location, brought up to date with its feed."""
    t, root = _t(spark, location), _own_folder(spark, location)
    return curation.order_status_upsert(t, root, curation.published_orders(t, root))


# Approximate aggregates.
def approx_distinct_buyers_monthly(spark: SparkSession, location: str) -> DataFrame:
    return approx.approx_distinct_buyers_monthly(_t(spark, location))


def approx_distinct_products_by_category(spark: SparkSession, location: str) -> DataFrame:
    return approx.approx_distinct_products_by_category(_t(spark, location))


def approx_delivery_quantiles(spark: SparkSession, location: str) -> DataFrame:
    return approx.approx_delivery_quantiles(_t(spark, location))


def approx_heavy_sellers(spark: SparkSession, location: str) -> DataFrame:
    return approx.approx_heavy_sellers(_t(spark, location))


# Graphs.
def seller_buyer_components(spark: SparkSession, location: str) -> DataFrame:
    return graphs.seller_buyer_components(_t(spark, location))


def customer_identity_resolution(spark: SparkSession, location: str) -> DataFrame:
    return graphs.customer_identity_resolution(_t(spark, location))


# Streaming jobs over the order-status feed (run to the end of the available feed).
def order_updates_stream_state(spark: SparkSession, location: str) -> DataFrame:
    return feeds.order_updates_stream_state(_t(spark, location))


def stream_daily_created_orders(spark: SparkSession, location: str) -> DataFrame:
    return feeds.stream_daily_created_orders(_t(spark, location))


def stream_hourly_status_counts(spark: SparkSession, location: str) -> DataFrame:
    return feeds.stream_hourly_status_counts(_t(spark, location))


def stream_delivery_lead_times(spark: SparkSession, location: str) -> DataFrame:
    return feeds.stream_delivery_lead_times(_t(spark, location))


def stream_late_arrivals(spark: SparkSession, location: str) -> DataFrame:
    return feeds.stream_late_arrivals(_t(spark, location))


def stream_seller_delivered_revenue(spark: SparkSession, location: str) -> DataFrame:
    return feeds.stream_seller_delivered_revenue(_t(spark, location))


# The whole report run over all states and dates; files go under <output folder>/report.
def marketplace_report_run(spark: SparkSession, location: str) -> DataFrame:
    result = run.run_report(
        _t(spark, location),
        output_root(spark) + "/report",
    )
    return result.summary


def order_anomalies(spark: SparkSession, location: str) -> DataFrame:
    return quality.order_anomalies(_t(spark, location))


def corridor_lateness_by_category(spark: SparkSession, location: str) -> DataFrame:
    return delivery.corridor_lateness_by_category(_t(spark, location))


def seller_scorecard_weights(spark: SparkSession, location: str) -> DataFrame:
    return scorecard.seller_scorecard_weights(_t(spark, location), 0.25, 0.25, 0.25, 0.25)


def late_delivery_causes(spark: SparkSession, location: str) -> DataFrame:
    return delivery.late_delivery_causes(_t(spark, location))


def delivery_by_distance(spark: SparkSession, location: str) -> DataFrame:
    return delivery.delivery_by_distance(_t(spark, location))


def products_bought_together(spark: SparkSession, location: str) -> DataFrame:
    return baskets.products_bought_together(_t(spark, location))


def complaint_words_by_category(spark: SparkSession, location: str) -> DataFrame:
    return complaints.complaint_words_by_category(_t(spark, location))


def order_line_facts(spark: SparkSession, location: str) -> DataFrame:
    return facts.order_line_facts(_t(spark, location), output_root(spark) + "/curated")


def seller_scorecard_refresh(spark: SparkSession, location: str) -> DataFrame:
    """The scorecard published before for this location, brought up to date with its feed."""
    return scorecard_refresh.seller_scorecard_refresh(_t(spark, location), _own_folder(spark, location))


def order_status_history(spark: SparkSession, location: str) -> DataFrame:
    """The history published before for this location, brought up to date with its feed."""
    root = _own_folder(spark, location)
    return history.order_status_history(_t(spark, location), root, history.published_changes(spark, root))


def review_order_status(spark: SparkSession, location: str) -> DataFrame:
    return history.review_order_status(_t(spark, location))


def revenue_subtotals(spark: SparkSession, location: str) -> DataFrame:
    return sales.revenue_subtotals(_t(spark, location))


def repeat_purchase_survival(spark: SparkSession, location: str) -> DataFrame:
    return sales.repeat_purchase_survival(_t(spark, location))


def rolling_active_buyers(spark: SparkSession, location: str) -> DataFrame:
    """Rolling buyer counts from the daily sketches stored before for this location, with new days added."""
    return approx.rolling_active_buyers(_t(spark, location), _own_folder(spark, location))


def buyer_city_repair(spark: SparkSession, location: str) -> DataFrame:
    return places.buyer_city_repair(_t(spark, location))


def nearest_sellers(spark: SparkSession, location: str) -> DataFrame:
    return places.nearest_sellers(_t(spark, location))


def category_purchase_sequences(spark: SparkSession, location: str) -> DataFrame:
    return sequences.category_purchase_sequences(_t(spark, location))


def stream_status_bursts(spark: SparkSession, location: str) -> DataFrame:
    return feeds.stream_status_bursts(_t(spark, location))
