"""City repair, nearest sellers, purchase sequences and status bursts against plain Python."""

import datetime as dt
import math
import random
from collections import defaultdict
from statistics import median

import pytest

from marketlens.plans import sequences
from marketlens.plans.places import buyer_city_repair, nearest_sellers
from marketlens.plans.sequences import category_purchase_sequences
from marketlens.session import materialize
from marketlens.sources.tables import MarketTables
from marketlens.streaming.feeds import status_bursts, stream_status_bursts
from tests.hand_fixture import hand_tables
from tests.plan_shape import moved_columns, planned_for_large_tables


def _edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row, above = [i], row
        for j, y in enumerate(b, 1):
            row.append(min(above[j] + 1, row[-1] + 1, above[j - 1] + (x != y)))
    return row[-1]


def test_misspelt_cities(spark):
    r = random.Random(1)
    known = [("SP", "".join(r.choices("abc", k=r.randint(1, 12)))) for _ in range(60)] + [("RJ", "Niterói"), ("rj", "niteroi")]
    cities = [("SP", "".join(r.choices("abc", k=r.randint(1, 12)))) for _ in range(150)]
    for state, city in known:  # names with one to three made-up slips
        for _ in range(3):
            at = r.randrange(len(city))
            city = r.choice([city[:at] + city[at + 1 :], city[:at] + "c" + city[at:], city[:at] + "a" + city[at + 1 :]]) or "a"
            cities.append((state, city))
    cities += [("RJ", " NITERÓI "), ("RJ", "nitroi"), ("SP", "niteroi"), (None, "x"), ("SP", None), ("SP", "")]
    t = MarketTables.from_frames(
        spark,
        {
            "customers": spark.createDataFrame(cities, "customer_state string, customer_city string"),
            "geolocation": spark.createDataFrame(known, "geolocation_state string, geolocation_city string"),
        },
    )

    def plain(state, city):
        return state.upper(), " ".join(city.split()).lower().replace("ó", "o")

    expected = defaultdict(int)
    for place in cities:
        if None not in place:
            expected[plain(*place)] += 1
    names = {plain(*k) for k in known}
    got = buyer_city_repair(t).collect()
    assert len(got) == len(expected)
    for row in got:
        near = [(_edits(row.city, name), name) for state, name in names if state == row.state]
        near = [x for x in near if x[0] == 0 or x[0] <= 2 and 4 * x[0] <= len(row.city)]
        assert (row.edits, row.matched_city) == min(near, default=(None, None))
        assert row.records == expected[row.state, row.city]


def test_nearest_sellers(spark):
    r = random.Random(2)
    # crowded, lonely, on both sides of the date line and at a pole
    spots = [(r.gauss(-23, 0.3), r.gauss(-46, 0.3)) for _ in range(60)] + [(r.uniform(-80, 80), r.uniform(-180, 180)) for _ in range(30)]
    spots += [(10.0, 179.99), (10.0, -179.99), (89.9, 0.0), (89.9, 180.0)]
    readings = [(str(i), lat + d, lng, "x") for i, (lat, lng) in enumerate(spots) for d in (0.0, 0.0, 0.01, -0.02)]
    sellers = [(i, str(r.randrange(len(spots))).zfill(r.choice([1, 5]))) for i in range(80)] + [(900, "99999"), (901, None), (0, "3"), (902, "90"), (903, "92")]
    sellers = list({i: (i, p) for i, p in sellers}.values())
    buyers = [(str(i % len(spots)),) for i in range(150)] + [("88888",), (None,)]

    def table(sellers):
        return MarketTables.from_frames(
            spark,
            {
                "customers": spark.createDataFrame(buyers, "customer_zip_code_prefix string"),
                "sellers": spark.createDataFrame(sellers, "seller_id bigint, seller_zip_code_prefix string"),
                "geolocation": spark.createDataFrame(
                    readings, "geolocation_zip_code_prefix string, geolocation_lat double, geolocation_lng double, geolocation_city string"
                ),
            },
        )

    at = {str(i).zfill(5): (median({lat, lat + 0.01, lat - 0.02}), lng) for i, (lat, lng) in enumerate(spots)}

    def km(a, b):
        (p, q), (s, u) = (map(math.radians, x) for x in (a, b))
        h = math.sin((s - p) / 2) ** 2 + math.cos(p) * math.cos(s) * math.sin((u - q) / 2) ** 2
        return 2 * 6371 * math.asin(min(1, math.sqrt(h)))

    for some, k in ((sellers, 4), (sellers[:2], 4)):
        got = defaultdict(list)
        for row in nearest_sellers(table(some), k).orderBy("postcode", "proximity_rank").collect():
            got[row.postcode].append((row.distance_km, row.seller_id))
            assert row.proximity_rank == len(got[row.postcode])
        assert set(got) == set(at)
        for code, found in got.items():
            best = sorted((km(at[code], at[p.zfill(5)]), i) for i, p in some if p and p.zfill(5) in at)[:k]
            assert [i for _, i in found] == [i for _, i in best]
            assert [d for d, _ in found] == pytest.approx([d for d, _ in best], abs=1e-6)


def test_purchase_sequences(spark):
    r = random.Random(5)
    orders, items = [], []
    for i in range(120):
        day = f"0{r.randint(1, 9)}-0{r.randint(1, 3)} 10:00"
        orders.append((i, 11 + i % 5, r.choice(["delivered", "shipped", "canceled", None]), r.choice([day, day, None]), None, None))
        items += [(i, p, 31, "1", "1") for p in r.choices([41, 42, 43, 44], k=r.randint(0, 3))]
    orders += orders[:5]
    t = hand_tables(spark, orders=orders, items=items + items[:9], products=[(41, "livros"), (42, "jogos"), (43, None), (44, "casa")]).with_frames(
        category_translation=spark.createDataFrame(
            [("livros", "books"), ("jogos", "games"), ("casa", "home")], "product_category_name string, product_category_name_english string"
        )
    )
    person = {11: 21, 12: 22, 13: 23, 14: 23, 15: 25}
    name = {41: "books", 42: "games", 44: "home"}
    history = defaultdict(lambda: defaultdict(set))
    for i, buyer, status, when, *_ in set(orders):
        if when and status in ("delivered", "shipped"):
            history[person[buyer]][when] |= {name[x[1]] for x in items if x[0] == i and x[1] in name}
    followed = defaultdict(set)
    for who, days in history.items():
        steps, reached = [days[d] for d in sorted(days)], {()}
        for step in steps:
            reached |= {(*s, c) for s in reached for c in step if len(s) < 4}
        for s in reached:
            followed[s].add(who)
    expected = {" > ".join(s): (len(s), len(w), len(w) / len(followed[s[:-1]])) for s, w in followed.items() if len(s) > 1 and len(w) >= 3}
    got = {x.sequence: (x.length, x.persons, x.confidence) for x in category_purchase_sequences(t, 3).where("length <= 4").collect()}
    assert expected and got == expected
    assert category_purchase_sequences(hand_tables(spark, items=[(9, 41, 31, "1", "1")])).isEmpty()


def test_purchases_of_a_person_are_brought_together_once(spark, monkeypatch):
    moved = {}

    def planned(df, name):
        moved[name] = moved_columns(df)
        return materialize(df, name)

    monkeypatch.setattr(sequences, "materialize", planned)
    with planned_for_large_tables(spark):
        category_purchase_sequences(hand_tables(spark))
    assert len([columns for columns in moved["purchase_histories"] if "person" in columns and "customer_id" not in columns]) == 1


def test_status_bursts(spark, sf0001):
    r = random.Random(6)
    start = dt.datetime(2020, 1, 1)
    rows = [(i, i % 7, r.choice("abc"), start + dt.timedelta(minutes=r.randrange(400))) for i in range(400)]
    # exactly five minutes apart is too far
    rows += [(500, 99, "a", start), (501, 99, "b", start + dt.timedelta(minutes=5)), (502, 99, "c", start + dt.timedelta(minutes=9, seconds=59))]
    expected = set()
    for order in {x[1] for x in rows}:
        own = sorted((x[3], x[0], x[2]) for x in rows if x[1] == order)
        cuts = [0, *(i for i in range(1, len(own)) if own[i][0] - own[i - 1][0] >= dt.timedelta(minutes=5)), len(own)]
        expected |= {(order, own[a][0], own[b - 1][0], b - a, own[a][2], own[b - 1][2]) for a, b in zip(cuts, cuts[1:], strict=False) if b - a > 1}
    schema = "update_id bigint, order_id bigint, order_status string, status_timestamp timestamp_ntz"
    updates = spark.createDataFrame(rows, schema)
    assert {tuple(x) for x in status_bursts(updates).collect()} == expected

    t = MarketTables(spark, sf0001)
    every = t.order_updates.dropDuplicates(["update_id"])
    streamed = {tuple(x) for x in stream_status_bursts(t, 600).collect()}
    assert streamed and streamed == {tuple(x) for x in status_bursts(every, 600).collect()}
