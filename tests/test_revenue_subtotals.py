"""Revenue subtotals against plain Python, and what their groupings multiply."""

import random
from collections import defaultdict
from datetime import date
from itertools import product

from marketlens.plans.sales import revenue_subtotals
from tests.hand_fixture import CUSTOMERS, PRODUCTS, SELLERS, TRANSLATION, hand_tables, money


def test_orders_count_once_in_every_subtotal(spark):
    r = random.Random(3)
    states = ["delivered", "shipped", "canceled", None]
    orders = [(i, r.choice(CUSTOMERS)[0], r.choice(states), r.choice(["01-05 10:00", "02-05 10:00", None]), None, None) for i in range(60)]
    # rows that come twice, and one order stored under two months
    orders += [*orders[:6], (70, 11, "delivered", "01-05 10:00", None, None), (70, 11, "delivered", "03-05 10:00", None, None)]
    ids = [*range(60), 70, 70, 70, 99, None]
    items = [(r.choice(ids), r.choice([41, 42, 43, 44, 99, None]), r.choice([31, 32, 33, 34, 99, None]), r.choice(["5", "7", None]), "1") for _ in range(300)]

    state, english = {s: x for s, _, x in SELLERS}, dict(TRANSLATION)
    category = {p: english.get(name) for p, name in PRODUCTS}
    sold = defaultdict(lambda: (set(), []))
    for (i, _, status, when, *_), (order, item, seller, price, freight) in product(orders, items):
        if i == order and status in ("delivered", "shipped"):
            group = when and date(2018, int(when[:2]), 1), state.get(seller), category.get(item)
            for summed in product([False, True], repeat=3):
                seen, amounts = sold[*(None if s else x for x, s in zip(group, summed, strict=True)), *summed]
                seen.add(order)
                amounts += [money(price) + money(freight)] if price else []
    expected = {(*group, len(seen), sum(amounts) if amounts else None) for group, (seen, amounts) in sold.items()}
    got = revenue_subtotals(hand_tables(spark, orders=orders, items=items)).collect()
    assert len(got) == len(expected) and {tuple(x) for x in got} == expected
    assert revenue_subtotals(hand_tables(spark, items=[(99, 41, 31, "1", "1")])).isEmpty()


def test_groupings_do_not_multiply_orders(spark):
    plan = revenue_subtotals(hand_tables(spark))._jdf.queryExecution().optimizedPlan().toString()
    expanded = [line for line in plan.splitlines() if "Expand" in line]
    assert len(expanded) == 1 and "order_id" not in expanded[0]
