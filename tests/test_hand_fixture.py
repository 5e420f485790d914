"""Expected values of the six-order fixture, worked out by hand from the job definitions."""

import datetime as dt

import pytest

from marketlens.plans import cohorts, delivery, quality, scorecard, validation
from tests.hand_fixture import CUSTOMERS, ITEMS, ORDERS, hand_tables, ts


@pytest.fixture(scope="module")
def t(spark):
    return hand_tables(spark)


def rows(df, *cols):
    return [tuple(r[c] for c in cols) for r in df.collect()]


def test_scorecard(t):
    got = rows(
        scorecard.seller_scorecard(t),
        "seller_id", "total_orders", "total_revenue", "on_time_rate_pct", "avg_review_score",
        "cancellation_rate_pct", "composite_score", "seller_rank",
    )
    assert got == [
        (31, 1, 600.0, 200.0, 5.0, 0.0, 1.0, 1),
        (32, 2, 225.0, 100.0, 3.0, 0.0, 0.5625, 2),
        (33, 2, 175.0, 50.0, 2.0, 33.33, 0.2625, 3),
        (34, 0, 0.0, 0.0, 0.0, 0.0, 0.15, 4),
    ]


def test_scorecard_for_state_rescales(t):
    got = rows(scorecard.seller_scorecard(t, seller_state="SP"), "seller_id", "composite_score", "seller_rank")
    assert got == [(31, 0.85, 1), (32, 0.0, 2)]


def test_scorecard_start_after_end_scores_reviews_only(t):
    got = rows(scorecard.seller_scorecard(t, None, "2018-03-01", "2018-01-01"), "seller_id", "total_orders", "composite_score")
    assert got == [(31, 0, 0.25), (32, 0, 0.15), (33, 0, 0.1), (34, 0, 0.0)]


def test_cohorts(t):
    got = rows(
        cohorts.cohort_retention(t), "cohort_month", "cohort_size", "returned_30d", "retention_rate_30d",
        "returned_60d", "retention_rate_60d", "returned_90d",
    )
    assert got == [
        (dt.date(2018, 1, 1), 2, 1, 50.0, 2, 100.0, 2),
        (dt.date(2018, 2, 1), 1, 0, 0.0, 0, 0.0, 0),
    ]


def test_cohort_window_cuts_every_order(t):
    got = rows(cohorts.cohort_retention(t, None, "2018-01-31"), "cohort_month", "cohort_size", "returned_30d", "returned_60d")
    assert got == [(dt.date(2018, 1, 1), 2, 1, 1)]


def test_null_city_identity_never_returns(spark):
    customers = [(c, u, z, None if c <= 14 else city, s) for c, u, z, city, s in CUSTOMERS]
    t1 = hand_tables(spark, customers=customers)
    got = rows(cohorts.cohort_retention(t1), "cohort_month", "cohort_size", "returned_90d")
    assert got == [(dt.date(2018, 1, 1), 1, 0), (dt.date(2018, 2, 1), 1, 0)]


def test_repeated_order_row_is_not_a_return(spark):
    t1 = hand_tables(spark, orders=ORDERS + [ORDERS[5]])
    got = rows(cohorts.cohort_retention(t1), "cohort_month", "returned_90d")
    assert got == [(dt.date(2018, 1, 1), 2), (dt.date(2018, 2, 1), 0)]
    dup = {r["tableName"]: (r["duplicateKeys"], r["totalDuplicateRows"]) for r in quality.duplicate_check(t1).collect()}
    assert dup["orders"] == (1, 2)


def test_corridors(t):
    got = rows(
        delivery.delivery_corridors(t), "corridor", "total_deliveries", "avg_actual_days", "avg_estimated_days",
        "avg_days_early_late", "on_time_rate_pct", "late_rate_pct", "rank_best_corridors", "rank_worst_corridors",
    )
    assert got == [
        ("SP → SP", 3, 6.0, 9.3, 3.3, 100.0, 0.0, 1, 2),
        ("RJ → RJ", 2, 10.5, 11.0, 0.5, 50.0, 50.0, 2, 1),
    ]


def test_order_gaps(t):
    got = rows(quality.order_gaps(t), "gapStart", "gapEnd", "missingDays", "Severity")
    d = dt.date
    assert got == [
        (d(2018, 1, 2), d(2018, 1, 2), 1, "single day"),
        (d(2018, 1, 4), d(2018, 1, 30), 27, "!!!Extended gap!!! (> 7 days)"),
        (d(2018, 2, 1), d(2018, 2, 2), 2, "short gap (≤ 3 days)"),
        (d(2018, 2, 4), d(2018, 2, 8), 5, "week-level gap"),
    ]


def test_profiles(t):
    r = quality.date_range(t).collect()[0]
    assert (r["PurchaseDays"], r["calendarDays"]) == (6, 40)
    dup = {x["tableName"]: (x["duplicateKeys"], x["totalDuplicateRows"]) for x in quality.duplicate_check(t).collect()}
    assert dup == {"orders": (0, 0), "customers": (1, 2), "products": (0, 0)}
    assert {x["orphan_count"] for x in quality.orphaned_keys(t).collect()} == {0}


def test_null_seller_lands_under_product_heading(spark):
    items = [ITEMS[0][:2] + (None,) + ITEMS[0][3:]] + ITEMS[1:]
    t1 = hand_tables(spark, items=items)
    line = {r["tableName"]: r for r in quality.null_check(t1).collect()}["orderItems"]
    assert line["nullProductIdPercent"] == 14.29
    orphans = {r["foreignKeys"]: r["orphan_count"] for r in quality.orphaned_keys(t1).collect()}
    assert orphans["orphanedSellerId"] == 1


def test_null_freight_drops_line_revenue_only(spark):
    items = list(ITEMS)
    items[2] = (2, 41, 32, "190", None)
    got = {r["seller_id"]: (r["total_orders"], r["total_revenue"]) for r in scorecard.seller_scorecard(hand_tables(spark, items=items)).collect()}
    assert got[32] == (2, 25.0)


def test_validation_fails_row_counts_only(t):
    got = {r["check"]: r["passed"] for r in validation.validation_gate(t, today=dt.date(2020, 1, 1)).collect()}
    assert got == {"tables_exist": True, "key_columns_not_null": True, "date_range": True, "row_counts": False}
    with pytest.raises(validation.ValidationError, match="row_counts"):
        validation.validate(t, halt_on_failure=True, today=dt.date(2020, 1, 1))
    assert validation.validate(t, halt_on_failure=False, today=dt.date(2020, 1, 1))["row_counts"] is False


def test_missing_orders_table_fails_checks_without_raising(spark, t):
    frames = {n: t[n] for n in ["order_items", "customers", "sellers", "products", "category_translation",
                                "order_reviews", "order_payments", "geolocation"]}
    from marketlens.sources.tables import MarketTables

    t1 = MarketTables.from_frames(spark, frames)
    got = {r["check"]: r["passed"] for r in validation.validation_gate(t1).collect()}
    assert got == {"tables_exist": False, "key_columns_not_null": False, "date_range": False, "row_counts": False}


def test_state_without_sellers_gives_no_rows(t):
    assert scorecard.seller_scorecard(t, seller_state="XX").count() == 0
    assert delivery.delivery_corridors(t, seller_state="XX").count() == 0


def test_status_scopes(t):
    from marketlens.operators.filters import filter_measurable_deliveries, filter_order_status

    def ids(df):
        return sorted(r["order_id"] for r in df.collect())

    assert ids(filter_order_status(t.orders, "billable")) == [1, 2, 3, 4, 6]
    assert ids(filter_order_status(t.orders, "cancelled")) == [5]
    assert ids(filter_order_status(t.orders, "delivered")) == [1, 2, 3, 4, 6]
    assert ids(filter_measurable_deliveries(t.orders)) == [1, 2, 3, 6]


def test_custom_weights_rank_on_revenue_alone(t):
    weights = (("norm_revenue", 1.0), ("norm_on_time", 0.0), ("norm_review", 0.0), ("norm_cancellation", 0.0))
    got = rows(scorecard.seller_scorecard(t, weights=weights), "seller_id", "composite_score", "seller_rank")
    assert got == [(31, 1.0, 1), (32, 0.375, 2), (33, 0.2917, 3), (34, 0.0, 4)]


@pytest.mark.parametrize("n, passes", [(999, False), (1000, True)])
def test_row_count_minimum_is_inclusive(spark, n, passes):
    from marketlens.sources.tables import MarketTables

    ids = spark.range(1, n + 1)
    frames = {
        "order_headers": ids.selectExpr("id AS order_id", "id AS customer_id"),
        "order_items": ids.selectExpr("id AS order_id", "id AS product_id", "id AS seller_id"),
        "customers": ids.selectExpr("id AS customer_id"),
    }
    got = {r["check"]: r["passed"] for r in validation.check_row_counts(MarketTables.from_frames(spark, frames)).collect()}
    assert got == {"row_counts": passes}


def test_future_purchases_only_warn(t):
    row = validation.check_date_range(t, today=dt.date(2018, 1, 15)).collect()[0]
    assert row["passed"] is True and "warning" in row["detail"]
    early = validation.check_date_range(t, earliest=dt.date(2018, 1, 2), today=dt.date(2020, 1, 1)).collect()[0]
    assert early["passed"] is False


def test_first_orders_and_returns_by_hand(spark):
    # 14 orders again at the same instant, 11's order is sent twice, 15 first orders without a time; 12 has no city
    orders = [
        (1, 11, "delivered", "01-01 23:00", None, None),
        (1, 11, "delivered", "01-01 23:00", None, None),
        (4, 14, "delivered", "01-20 08:00", None, None),
        (3, 14, "delivered", "01-20 08:00", None, None),
        (6, 15, "delivered", None, None, None),
        (5, 15, "delivered", "02-10 12:00", None, None),
        (7, 15, "delivered", "04-11 00:30", None, None),
        (8, 15, "DELIVERED", "02-11 12:00", None, None),
        (9, 12, "delivered", "01-02 10:00", None, None),
        (10, 12, "delivered", "01-03 10:00", None, None),
        (11, None, "delivered", "01-03 10:00", None, None),
    ]
    customers = [(11, 21, "100", "x", "SP"), (12, 22, "100", None, "SP"), (14, 23, "200", "y", "RJ"), (15, 25, "300", "z", None)]
    t1 = hand_tables(spark, orders=orders, customers=customers)
    jan, feb = dt.date(2018, 1, 1), dt.date(2018, 2, 1)
    first = {r[0]: r[1:] for r in rows(cohorts.first_orders_report(t1), "customer_unique", "first_order_id", "first_order_ts", "cohort_month")}
    assert first == {
        "100_x": (1, ts("01-01 23:00"), jan),
        "200_y": (3, ts("01-20 08:00"), jan),
        "300_z": (5, ts("02-10 12:00"), feb),
        None: (9, ts("01-02 10:00"), jan),
    }
    activity = rows(cohorts.customer_return_activity(t1), "customer_unique", "second_order_ts", "days_to_return", "retained_30d", "retained_60d", "retained_90d")
    assert {r[0]: r[1:] for r in activity} == {
        "100_x": (None, None, 0, 0, 0),
        "200_y": (ts("01-20 08:00"), 0, 1, 1, 1),
        "300_z": (ts("04-11 00:30"), 60, 0, 1, 1),
        None: (None, None, 0, 0, 0),
    }


def test_delivery_times_by_hand(spark):
    orders = [
        (1, 11, "delivered", "01-01 23:00", "01-02 01:00", "01-10 00:00"),
        (1, 11, "delivered", "01-01 23:00", "01-02 01:00", "01-10 00:00"),  # sent twice
        (2, 12, "delivered", None, "02-10 18:00", "02-09 00:00"),
        (3, 13, "shipped", "01-03 10:00", "01-20 09:00", "01-15 00:00"),
        (4, 99, "delivered", "01-03 10:00", "01-20 09:00", "01-15 00:00"),
        (6, 15, "delivered", "02-10 12:00", None, "02-20 00:00"),
    ]
    items = [(1, 41, 31, "1", "1"), (1, 41, 33, "1", None), (2, 41, 32, "1", "1"), (2, 41, None, "1", "1"), (3, 41, 32, "1", "1"), (4, 41, 32, "1", "1"), (6, 41, 32, "1", "1")]
    got = rows(delivery.item_delivery_times(hand_tables(spark, orders=orders, items=items)), "order_id", "seller_id", "seller_state", "customer_state", "actual_days", "estimated_days", "days_early_late")
    assert sorted(got, key=repr) == [(1, 31, "SP", "SP", 1, 9, 8)] * 2 + [(1, 33, "RJ", "SP", 1, 9, 8)] * 2 + [(2, 32, "SP", "SP", None, None, -1)]


def test_daily_orders_by_hand(spark):
    orders = [(1, 11, None, "01-01 00:00", None, None), (1, 11, None, "01-01 00:00", None, None), (2, 11, "canceled", "01-01 23:59", None, None), (3, 11, "x", None, None, None), (4, 11, "x", "01-03 10:00", None, None)]
    assert sorted(rows(quality.daily_orders(hand_tables(spark, orders=orders)), "order_date", "orders")) == [(dt.date(2018, 1, 1), 3), (dt.date(2018, 1, 3), 1)]
