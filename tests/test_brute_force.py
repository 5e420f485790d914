"""Jobs without an exact SQL statement, checked against brute-force computations."""

import math
import unicodedata

import pytest

from marketlens import queries
from tests.compare import duck


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def location(request):
    from tests.conftest import data_root

    return f"{data_root()}/{request.param}"


def _exact(con, sql):
    return {r[0]: r[1] for r in con.execute(sql).fetchall()}


def test_approx_distinct_buyers_within_five_percent(spark, location):
    exact = _exact(
        duck(location),
        """SELECT DATE_TRUNC('month', o.order_purchase_timestamp)::DATE, COUNT(DISTINCT c.customer_unique_id)
           FROM order_headers o JOIN customers c ON o.customer_id = c.customer_id
           WHERE o.order_purchase_timestamp IS NOT NULL GROUP BY 1""",
    )
    got = {r[0]: r[1] for r in queries.approx_distinct_buyers_monthly(spark, location).collect()}
    assert set(got) == set(exact)
    for k, v in exact.items():
        assert abs(got[k] - v) <= 0.05 * v


def test_approx_distinct_products_within_five_percent(spark, location):
    exact = _exact(
        duck(location),
        """SELECT t.product_category_name_english, COUNT(DISTINCT i.product_id)
           FROM order_items i JOIN order_headers o ON i.order_id = o.order_id
           LEFT JOIN (SELECT DISTINCT product_id, product_category_name FROM products) p ON i.product_id = p.product_id
           LEFT JOIN category_translation t ON p.product_category_name = t.product_category_name
           WHERE o.order_status IS NOT NULL AND o.order_status NOT IN ('canceled', 'unavailable') GROUP BY 1""",
    )
    got = {r[0]: r[1] for r in queries.approx_distinct_products_by_category(spark, location).collect()}
    assert set(got) == set(exact)
    for k, v in exact.items():
        assert abs(got[k] - v) <= 0.05 * v


def test_approx_quantiles_rank_within_tolerance(spark, location):
    con = duck(location)
    rows = con.execute(
        """WITH o AS (SELECT DISTINCT order_id, customer_id,
                  DATEDIFF('day', order_purchase_timestamp::DATE, order_delivered_customer_date::DATE) AS d
              FROM order_headers WHERE order_status = 'delivered' AND order_purchase_timestamp IS NOT NULL
                AND order_delivered_customer_date IS NOT NULL)
           SELECT c.customer_state, LIST(o.d ORDER BY o.d) FROM o JOIN customers c ON o.customer_id = c.customer_id
           GROUP BY 1"""
    ).fetchall()
    values = {r[0]: r[1] for r in rows}
    got = {r[0]: r for r in queries.approx_delivery_quantiles(spark, location).collect()}
    assert set(got) == set(values)
    for state, vals in values.items():
        n = len(vals)
        assert got[state]["orders"] == n
        tol = max(1, int(0.01 * n))
        for q, col in ((0.5, "median_days"), (0.9, "p90_days")):
            target = math.ceil(q * n)
            v = got[state][col]
            ranks = [i + 1 for i, x in enumerate(vals) if x == v]
            assert ranks and min(abs(r - target) for r in ranks) <= tol


def test_heavy_sellers_meet_share_rules(spark, location):
    con = duck(location)
    total = con.execute("SELECT COUNT(*) FROM order_items").fetchone()[0]
    share = {r[0]: 100.0 * r[1] / total for r in con.execute("SELECT seller_id, COUNT(*) FROM order_items GROUP BY 1").fetchall()}
    got = {r[0]: r[1] for r in queries.approx_heavy_sellers(spark, location).collect()}
    for s, v in share.items():
        if v >= 2.0:
            assert s in got
        if v < 1.0:
            assert s not in got
    for s, v in got.items():
        assert abs(v - share[s]) <= 0.5


class _UnionFind:
    def __init__(self):
        self.parent = {}

    def find(self, x):
        self.parent.setdefault(x, x)
        while self.parent[x] != x:
            self.parent[x] = self.parent[self.parent[x]]
            x = self.parent[x]
        return x

    def union(self, a, b):
        ra, rb = self.find(a), self.find(b)
        if ra != rb:
            self.parent[max(ra, rb, key=repr)] = min(ra, rb, key=repr)


def test_seller_components_match_union_find(spark, location):
    links = duck(location).execute(
        """SELECT DISTINCT i.seller_id, c.customer_unique_id FROM order_items i
           JOIN order_headers o ON i.order_id = o.order_id JOIN customers c ON o.customer_id = c.customer_id
           WHERE i.seller_id IS NOT NULL"""
    ).fetchall()
    uf = _UnionFind()
    for s, p in links:
        uf.union(("s", s), ("p", p))
    comps = {}
    for s, p in links:
        root = uf.find(("s", s))
        comps.setdefault(root, (set(), set()))
        comps[root][0].add(s)
        comps[root][1].add(p)
    got = {r["seller_id"]: r for r in queries.seller_buyer_components(spark, location).collect()}
    sellers = {s for s, _ in links}
    assert set(got) == sellers
    for s in sellers:
        ss, pp = comps[uf.find(("s", s))]
        assert (got[s]["component_id"], got[s]["component_sellers"], got[s]["component_persons"]) == (min(ss), len(ss), len(pp))


def _norm_city(c):
    c = " ".join(c.split()).lower()
    return "".join(ch for ch in unicodedata.normalize("NFD", c) if not unicodedata.combining(ch))


def test_identity_resolution_matches_union_find(spark, location):
    rows = duck(location).execute(
        "SELECT customer_id, customer_unique_id, customer_zip_code_prefix, customer_city FROM customers"
    ).fetchall()
    uf = _UnionFind()
    for cid, uid, zp, city in rows:
        uf.find(("c", cid))
        uf.union(("c", cid), ("u", uid))
        if zp is not None and city is not None:
            uf.union(("c", cid), ("a", zp.strip().rjust(5, "0"), _norm_city(city)))
    members = {}
    for cid, *_ in rows:
        members.setdefault(uf.find(("c", cid)), set()).add(cid)
    got = {r["customer_id"]: r for r in queries.customer_identity_resolution(spark, location).collect()}
    assert set(got) == {r[0] for r in rows}
    for cid, *_ in rows:
        m = members[uf.find(("c", cid))]
        assert (got[cid]["identity_id"], got[cid]["identity_size"]) == (min(m), len(m))
