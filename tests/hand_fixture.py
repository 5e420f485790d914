"""A six-order marketplace built by hand, small enough to work every result out on paper.

Ids: orders 1–6, buyer records 11–15 (persons 21, 22, 23, 23, 25), sellers
31–34, products 41–44. All dates are in 2018.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import SparkSession

from marketlens.sources.tables import MarketTables


def ts(text: str | None):
    return None if text is None else dt.datetime.fromisoformat(f"2018-{text}")


ORDERS = [
    (1, 11, "delivered", "01-01 23:00", "01-05 01:00", "01-10 00:00"),
    (2, 12, "delivered", "01-31 23:30", "02-10 18:00", "02-10 00:00"),
    (3, 13, "delivered", "01-03 10:00", "01-20 09:00", "01-15 00:00"),
    (4, 14, "delivered", "02-03 08:00", None, "02-20 00:00"),
    (5, 15, "canceled", "02-09 12:00", None, "02-25 00:00"),
    (6, 15, "delivered", "02-10 12:00", "02-14 12:00", "02-20 00:00"),
]
ITEMS = [
    (1, 41, 31, "290", "10"),
    (1, 41, 31, "290", "10"),
    (2, 41, 32, "190", "10"),
    (3, 42, 33, "140", "10"),
    (4, 43, 32, "20", "5"),
    (5, 42, 33, "90", "10"),
    (6, 44, 33, "20", "5"),
]
CUSTOMERS = [
    (11, 21, "100", "x", "SP"),
    (12, 22, "100", "x", "SP"),
    (13, 23, "200", "y", "RJ"),
    (14, 23, "200", "y", "RJ"),
    (15, 25, "300", "z", "RJ"),
]
SELLERS = [(31, "alpha", "SP"), (32, "beta", "SP"), (33, "gamma", "RJ"), (34, "delta", "MG")]
PRODUCTS = [(41, "livros"), (42, "jogos"), (43, None), (44, "livros")]
TRANSLATION = [("livros", "books")]
REVIEWS = [(1, 5), (2, 4), (2, 2), (3, 1), (5, 2), (6, 3)]


def money(v):
    return None if v is None else Decimal(v)


def hand_tables(spark: SparkSession, orders=ORDERS, items=ITEMS, customers=CUSTOMERS, products=PRODUCTS) -> MarketTables:
    frames = {
        "order_headers": spark.createDataFrame(
            [(o, c, s, ts(p), ts(d), ts(e)) for o, c, s, p, d, e in orders],
            "order_id bigint, customer_id bigint, order_status string, order_purchase_timestamp timestamp_ntz, "
            "order_delivered_customer_date timestamp_ntz, order_estimated_delivery_date timestamp_ntz",
        ),
        "order_items": spark.createDataFrame(
            [(o, i + 1, p, s, money(a), money(b)) for i, (o, p, s, a, b) in enumerate(items)],
            "order_id bigint, order_item_id int, product_id bigint, seller_id bigint, price decimal(12,2), freight_value decimal(12,2)",
        ),
        "customers": spark.createDataFrame(
            customers,
            "customer_id bigint, customer_unique_id bigint, customer_zip_code_prefix string, customer_city string, customer_state string",
        ),
        "sellers": spark.createDataFrame(SELLERS, "seller_id bigint, seller_city string, seller_state string"),
        "products": spark.createDataFrame(products, "product_id bigint, product_category_name string"),
        "category_translation": spark.createDataFrame(
            TRANSLATION, "product_category_name string, product_category_name_english string"
        ),
        "order_reviews": spark.createDataFrame(REVIEWS, "order_id bigint, review_score int"),
        "order_payments": spark.createDataFrame([(o[0],) for o in orders], "order_id bigint"),
        "geolocation": spark.createDataFrame([("00100",)], "geolocation_zip_code_prefix string"),
    }
    return MarketTables.from_frames(spark, frames)
