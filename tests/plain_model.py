"""The marketplace analyses in plain Python over lists of rows, for tables of a few dozen rows."""

from __future__ import annotations

from collections import defaultdict
from decimal import ROUND_HALF_UP, Decimal
from fractions import Fraction

CANCELLED = ("canceled", "unavailable")


def rounded(value: Fraction | None, places: int) -> float | None:
    """Halves away from zero."""
    if value is None:
        return None
    exact = Decimal(value.numerator) / Decimal(value.denominator)
    return float(exact.quantize(Decimal(1).scaleb(-places), ROUND_HALF_UP))


class Market:
    """Rows as made by ``tests.test_random_tables.marketplace``."""

    def __init__(self, rows):
        self.orders, self.items, self.customers, self.sellers, self.products, self.reviews, self.payments = rows
        by_order = defaultdict(list)
        for order in self.orders:
            by_order[order[0]].append(order)
        #: every line with every row of its order
        self.lines = [(item, order) for item in self.items for order in by_order.get(item[0], [])]

    def seller_metrics(self, month=None, by_order=False):
        """seller_id -> orders, revenue, on-time rate, review score, cancellation rate."""
        out = {}
        for seller in {s[0] for s in self.sellers}:
            own = [(i, o) for i, o in self.lines if i[3] == seller and (month is None or o[3] and (o[3].year, o[3].month) == month)]
            billable = [(i, o) for i, o in own if o[2] is not None and o[2] not in CANCELLED]
            revenue = sum((i[4] + i[5] for i, _ in billable if i[4] is not None and i[5] is not None), Decimal(0))
            measured = [o for _, o in own if o[2] == "delivered" and o[4] and o[5]]
            on_time = [o[0] for o in measured if o[4].date() <= o[5].date()]
            cancelled = [o[0] for _, o in own if o[2] in CANCELLED]
            if by_order:
                on_time, cancelled = set(on_time), set(cancelled)
            sold = {i[0] for i in self.items if i[3] == seller}
            scores = [r[2] for r in self.reviews if r[1] in sold]
            out[seller] = (
                len({o[0] for _, o in billable}),
                float(revenue),
                rounded(Fraction(100 * len(on_time), len({o[0] for o in measured}) or 1), 2),
                rounded(Fraction(sum(scores), len(scores) or 1), 2),
                rounded(Fraction(100 * len(cancelled), len({o[0] for _, o in own}) or 1), 2),
            )
        return out

    @staticmethod
    def norms(metrics):
        """seller_id -> the four metrics scaled to 0..1; None where all are equal."""
        out = {seller: [] for seller in metrics}
        for k in range(1, 5):
            low, high = min(m[k] for m in metrics.values()), max(m[k] for m in metrics.values())
            for seller, m in metrics.items():
                scaled = None if high == low else (m[k] - low) / (high - low)
                out[seller].append(1 - scaled if k == 4 and scaled is not None else scaled)
        return out

    def scorecard(self, sellers=None, **how):
        """seller_id -> orders, revenue, rates, score and composite score, scaled over ``sellers``."""
        metrics = {s: m for s, m in self.seller_metrics(**how).items() if sellers is None or s in sellers}
        norms = self.norms(metrics)
        weights = (0.30, 0.30, 0.25, 0.15)
        return {s: (*m, sum(w * (n or 0) for w, n in zip(weights, norms[s], strict=True))) for s, m in metrics.items()}

    def revenue_of(self, column):
        """Billable revenue by a column of the lines; None if every line lacks an amount."""
        out = {}
        for i, o in self.lines:
            if o[2] is not None and o[2] not in CANCELLED:
                own = None if None in i[4:6] else i[4] + i[5]
                before = out.get(i[column])
                out[i[column]] = own if before is None else before + (own or 0)
        return out

    @staticmethod
    def pareto(revenue):
        """key -> revenue, running share and tier; equal revenues share theirs, and an unknown one comes last."""
        known, out = [v for v in revenue.values() if v is not None], {}
        for key, own in revenue.items():
            share = Fraction(100 * sum(v for v in known if own is None or v >= own)) / Fraction(sum(known)) if sum(known) else None
            out[key] = (own if own is None else float(own), rounded(share, 4), "C" if share is None or share > 95 else "B" if share > 80 else "A")
        return out

    def activity(self, person=False):
        """identity -> first order id and time, next order's time."""
        buyers = {c[0]: (c[1] if person else None if None in c[2:4] else f"{c[2]}_{c[3]}") for c in self.customers}
        orders = defaultdict(set)
        for o in self.orders:
            if o[2] == "delivered" and o[1] in buyers:
                orders[buyers[o[1]]].add((o[3] is None, o[3], o[0]))
        out = {}
        for who, own in orders.items():
            _, first, order = min(own, key=lambda x: (x[0], x[1] or 0, x[2]))
            later = [x[1] for x in own if x[2] != order and x[1] is not None]
            out[who] = order, first, min(later) if later and who is not None else None
        return out

    def deliveries(self):
        """order, seller, both states and the three day counts of every delivered line."""
        buyers, sellers = {c[0]: c[4] for c in self.customers}, {s[0]: s[3] for s in self.sellers}
        out = []
        for i, o in self.lines:
            if o[2] == "delivered" and o[4] and o[5] and o[1] in buyers and i[3] in sellers:
                done, due = o[4].date(), o[5].date()
                bought = o[3] and o[3].date()
                out.append((o[0], i[3], sellers[i[3]], buyers[o[1]], bought and (done - bought).days, bought and (due - bought).days, (due - done).days))
        return out
