"""Order line facts: odd lines keep their row, and lines are joined to their order last."""

from datetime import datetime

from marketlens.plans.facts import order_line_facts
from tests.hand_fixture import ORDERS, PRODUCTS, REVIEWS, hand_tables
from tests.plan_shape import moved_columns, planned_for_large_tables


def test_lines_with_missing_and_repeated_parents(spark):
    items = [(1, 41, 31, "290", "10"), (1, 41, 31, "290", "10"), (4, 43, 99, None, "5"), (9, None, None, "1", "2"), (None, 99, 33, "1", "2")]
    items += [(None, 41, 31, "3", "1"), (7, 42, 32, "4", "1"), (8, 41, 34, "5", None)]
    orders = [*ORDERS, *ORDERS[:2], (7, None, None, None, None, "02-20 00:00"), (8, 99, "shipped", "02-01 09:00", None, None)]
    t = hand_tables(spark, orders=orders, items=items, products=PRODUCTS * 2)
    # order 9 has reviews but is not among the orders
    t = t.with_frames(order_reviews=spark.createDataFrame([*REVIEWS, (9, 2), (9, 5)], "order_id bigint, review_score int"))
    got = {r.order_item_id: tuple(r)[6:] for r in order_line_facts(t).collect()}
    first = ("delivered", datetime(2018, 1, 1, 23), 21, "SP", "SP", "books", 5, 5.0)
    assert order_line_facts(t).count() == len(items) and got == {
        1: first,
        2: first,
        3: ("delivered", datetime(2018, 2, 3, 8), 23, "RJ", None, None, None, None),
        4: (None, None, None, None, None, None, None, 3.5),
        5: (None, None, None, None, "RJ", None, None, None),
        6: (None, None, None, None, "SP", "books", None, None),
        7: (None, None, None, None, "SP", None, None, None),
        8: ("shipped", datetime(2018, 2, 1, 9), None, None, "MG", "books", None, None),
    }


def test_lines_are_not_moved_with_the_facts_of_their_order(spark):
    with planned_for_large_tables(spark):
        moved = moved_columns(order_line_facts(hand_tables(spark)))
    assert any("price" in columns for columns in moved)
    assert not any({"price", "customer_state"} <= columns for columns in moved)
