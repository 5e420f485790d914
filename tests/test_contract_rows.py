"""Results worked out by hand: ties, missing times, repeated rows and exact half-way means."""

import datetime as dt

from marketlens.plans import delivery, graphs, scorecard
from marketlens.sources.tables import MarketTables
from tests.hand_fixture import hand_tables


def test_late_deliveries_by_cause(spark):
    at = [None, *(dt.datetime(2023, 5, d) for d in range(1, 20))]
    orders = [  # order, status, handed over, delivered, estimated
        (1, "delivered", at[3], at[9], at[8]),
        (2, "delivered", at[5], at[9], at[8]),
        (2, "delivered", at[5], at[9], at[8]),  # sent twice
        (3, "delivered", None, at[9], at[8]),
        (4, "delivered", at[5], at[8], at[8]),
        (5, "shipped", at[5], at[9], at[8]),
        (6, "delivered", at[4], at[9], None),
    ]
    items = [(o, s, at[4]) for o in range(1, 7) for s in (70, 71)] + [(2, 70, at[6]), (1, None, at[4]), (3, 71, None)]
    t = MarketTables.from_frames(
        spark,
        {
            "order_headers": spark.createDataFrame(
                orders,
                "order_id bigint, order_status string, order_delivered_carrier_date timestamp_ntz,"
                " order_delivered_customer_date timestamp_ntz, order_estimated_delivery_date timestamp_ntz",
            ),
            "order_items": spark.createDataFrame(items, "order_id bigint, seller_id bigint, shipping_limit_date timestamp_ntz"),
        },
    )
    assert sorted(tuple(r) for r in delivery.late_delivery_causes(t).collect()) == [(70, 4, 3, 1, 1, 1), (71, 4, 3, 1, 1, 1)]


def test_standard_weights_change_no_rank(spark):
    t = hand_tables(spark)
    same = scorecard.seller_scorecard_weights(t, 0.30, 0.30, 0.25, 0.15)
    assert same.where("rank_change <> 0").isEmpty()
    columns = ["seller_id", "composite_score", "seller_rank"]
    assert sorted(same.select(columns).collect()) == sorted(scorecard.seller_scorecard(t).select(columns).collect())
    doubled = scorecard.seller_scorecard_weights(t, 0.5, 0.5, 0.5, 0.5).select("seller_id", "seller_rank")
    assert sorted(doubled.collect()) == sorted(
        scorecard.seller_scorecard_weights(t, 0.25, 0.25, 0.25, 0.25).select("seller_id", "seller_rank").collect()
    )


def test_identities_keep_long_prefixes_apart(spark):
    buyers = [
        (1, 21, "123456", "são paulo"),
        (2, 22, "12345", "São  Paulo"),
        (3, 23, "12345", " sao paulo"),
        (4, 23, "900", "x"),
        (5, 24, "00900", "X"),
        (6, 25, None, "x"),
    ]
    schema = "customer_id bigint, customer_unique_id bigint, customer_zip_code_prefix string, customer_city string"
    t = MarketTables.from_frames(spark, {"customers": spark.createDataFrame(buyers, schema)})
    got = {r.customer_id: (r.identity_id, r.identity_size) for r in graphs.customer_identity_resolution(t).collect()}
    assert got == {1: (1, 1), 2: (2, 4), 3: (2, 4), 4: (2, 4), 5: (2, 4), 6: (6, 1)}


def test_review_scores_read_no_orders(spark, sf0001):
    plan = scorecard.seller_review_score(MarketTables(spark, sf0001))._jdf.queryExecution().toString()
    assert "order_status" not in plan
