"""Jobs that build on what they published before: scorecard refresh, status merge, daily buyer sketches."""

import datetime as dt
import shutil
import tempfile

import pytest
from pyspark.sql import functions as F

from marketlens import queries
from marketlens.plans import approx, curation, scorecard, scorecard_refresh
from marketlens.sources.tables import MarketTables


def _rows(df, columns):
    return sorted(tuple(r) for r in df.select(columns).collect())


@pytest.mark.parametrize("sample", ["sf0001", "odd"])
def test_refreshed_scorecard_equals_a_full_one(spark, request, sample):
    t = MarketTables(spark, request.getfixturevalue(sample))
    merged = curation.order_status_upsert(t)
    want = _rows(scorecard.seller_scorecard(t.with_frames(order_headers=merged)), scorecard.SCORECARD_COLUMNS)
    first = t.orders.select(curation.UPSERT_COLUMNS[:-1]).distinct()
    before = {r.seller_id: r.seller_rank for r in scorecard.seller_scorecard(t.with_frames(order_headers=first)).collect()}
    facts = F.struct(*scorecard_refresh.FACTS)
    changed = merged.select("order_id", facts.alias("now")).join(first.select("order_id", facts.alias("then")), "order_id", "left")
    changed = changed.where(~F.col("now").eqNullSafe(F.col("then"))).select("order_id")
    moved = t.order_items.select("seller_id", "order_id").distinct().join(changed, "order_id").groupBy("seller_id").count().collect()
    moved = {r.seller_id: r["count"] for r in moved}

    out = tempfile.mkdtemp(prefix="scorecard-")
    # later updates first, then all of them, then the early ones again
    late, early = (t.order_updates.where(f"update_id % 2 = {k}") for k in (1, 0))
    for feed in (late, t.order_updates, early):
        got = scorecard_refresh.seller_scorecard_refresh(t.with_frames(order_updates=feed), out)
    assert _rows(got, scorecard.SCORECARD_COLUMNS) == want
    assert {r.seller_id: (r.changed_orders, r.previous_rank) for r in got.collect()} == {s: (moved.get(s, 0), rank) for s, rank in before.items()}


def test_failed_refresh_leaves_the_last_one(spark, sf0001):
    t, out = MarketTables(spark, sf0001), tempfile.mkdtemp(prefix="scorecard-")
    first = scorecard_refresh.seller_scorecard_refresh(t.with_frames(order_updates=t.order_updates.limit(50)), out)
    broken = t.sellers.withColumn("seller_city", F.raise_error(F.lit("stopped")).cast("string"))
    with pytest.raises(Exception, match="stopped"):
        scorecard_refresh.seller_scorecard_refresh(t.with_frames(sellers=broken), out)
    again = scorecard_refresh.seller_scorecard_refresh(t.with_frames(order_updates=t.order_updates.limit(0)), out)
    assert _rows(first, first.columns) == _rows(again, again.columns)


def test_older_part_of_the_feed_leaves_the_merged_orders(spark, sf0001):
    folder = tempfile.mkdtemp(prefix="market-") + "/tables"
    shutil.copytree(sf0001, folder, copy_function=shutil.copyfile)  # the samples may be read-only
    updates = spark.read.parquet(f"{sf0001}/order_updates.parquet")
    before = queries.order_status_upsert(spark, folder)
    whole = _rows(before, before.columns)
    # the folder now holds only each order's first update
    first = updates.groupBy("order_id").agg(F.min_by("update_id", "status_timestamp").alias("update_id"))
    older = updates.join(first, ["order_id", "update_id"]).select(updates.columns)
    older.toPandas().astype({"status_timestamp": "datetime64[us]"}).to_parquet(f"{folder}/order_updates.parquet", index=False, coerce_timestamps="us")
    again = queries.order_status_upsert(spark, folder)
    assert _rows(again, again.columns) == whole


def test_rolling_buyers_from_stored_days(spark, sf0001):
    t, out = MarketTables(spark, sf0001), tempfile.mkdtemp(prefix="buyers-")
    people = dict(t.customers.select("customer_id", "customer_unique_id").collect())
    bought = [(r[1].date(), people[r[0]]) for r in t.orders.select("customer_id", "order_purchase_timestamp").collect() if r[1] and r[0] in people]
    early = t.orders.where("order_purchase_timestamp < '2022-06-15 12:00:00'")
    approx.rolling_active_buyers(t.with_frames(order_headers=early), out)
    got = approx.rolling_active_buyers(t, out).collect()
    assert [r.day for r in sorted(got)] == [min(bought)[0] + dt.timedelta(n) for n in range(len(got))] and max(r.day for r in got) == max(bought)[0]
    for r in got:
        for n in (7, 30, 90):
            exact = len({who for day, who in bought if r.day - dt.timedelta(n) < day <= r.day})
            assert r[f"buyers_{n}d"] == pytest.approx(exact, rel=0.05)
    sketches = approx.daily_buyer_sketches(t)
    year = approx.distinct_buyers(sketches, dt.date(2022, 1, 1), dt.date(2022, 12, 31)).first()[0]
    assert year == pytest.approx(len({who for day, who in bought if day.year == 2022}), rel=0.05)
