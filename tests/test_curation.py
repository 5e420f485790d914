"""Curation jobs: schema enforcement, idempotence and partition laws."""

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from marketlens.plans import curation
from marketlens.sources.files import latest_version
from marketlens.sources.tables import MarketTables, load_tables


def test_ingest_rejects_missing_or_mistyped_column_before_writing(spark, sf001):
    t = MarketTables(spark, sf001)
    broken = t.with_frames(order_items=t.order_items.drop("price"))
    out = tempfile.mkdtemp(prefix="curated-")
    with pytest.raises(curation.SchemaMismatch, match="order_items.price missing"):
        curation.ingest_raw_tables(broken, out)
    assert os.listdir(out) == []
    mistyped = t.with_frames(order_items=t.order_items.withColumn("price", F.col("price").cast("string")))
    with pytest.raises(curation.SchemaMismatch, match="order_items.price is string"):
        curation.ingest_raw_tables(mistyped, out)


def test_ingest_keeps_rows_and_extra_columns(spark, sf001):
    t = MarketTables(spark, sf001)
    extra = t.with_frames(sellers=t.sellers.withColumn("note", F.lit("x")))
    out = tempfile.mkdtemp(prefix="curated-")
    counts = {r["table_name"]: (r["rows_read"], r["rows_written"]) for r in curation.ingest_raw_tables(extra, out).collect()}
    assert all(a == b for a, b in counts.values())
    sellers = load_tables(spark, out).sellers
    assert "note" in sellers.columns and sellers.count() == t.sellers.count()


def test_dedup_is_idempotent(spark, odd):
    t = MarketTables(spark, odd)
    out = tempfile.mkdtemp(prefix="dedup-")
    first = {r["table_name"]: r for r in curation.dedup_raw_tables(t, out, tables=("order_headers", "products")).collect()}
    assert first["order_headers"]["removed"] >= 0
    again = load_tables(spark, out)
    second = {r["table_name"]: r["removed"] for r in curation.dedup_raw_tables(again, tempfile.mkdtemp(), tables=("order_headers", "products")).collect()}
    assert second == {"order_headers": 0, "products": 0}


def test_status_merge_is_idempotent(spark, odd):
    t = MarketTables(spark, odd)
    once = curation.order_status_upsert(t)
    twice = curation.order_status_upsert(t, base=once)
    assert once.exceptAll(twice).count() == 0 and twice.exceptAll(once).count() == 0
    assert once.count() == once.select("order_id").distinct().count()


def test_quarantine_and_clean_lines_partition_the_input(spark, odd):
    t = MarketTables(spark, odd)
    out = tempfile.mkdtemp(prefix="quarantine-")
    bad = curation.quarantine_order_items(t, out)
    clean = spark.read.parquet(f"{latest_version(spark, f'{out}/order_items')}/clean_order_items.parquet")
    assert clean.count() + bad.count() == t.order_items.count()
    assert clean.unionByName(bad.drop("reason")).exceptAll(t.order_items).count() == 0


def test_failed_ingest_leaves_the_earlier_set(spark, sf0001):
    t = MarketTables(spark, sf0001)
    out = tempfile.mkdtemp(prefix="curated-")
    curation.ingest_raw_tables(t, out, tables=("sellers", "products"))
    before = latest_version(spark, out)
    broken = t.products.withColumn("product_id", F.assert_true(F.lit(False)).cast("bigint"))
    with pytest.raises(Exception):
        curation.ingest_raw_tables(t.with_frames(products=broken), out, tables=("sellers", "products"))
    assert latest_version(spark, out) == before
    assert load_tables(spark, out).products.count() == t.products.count()


def test_replaying_an_older_update_changes_nothing(spark):
    schema = (
        "update_id bigint, order_id bigint, order_status string, status_timestamp timestamp_ntz, ingested_at timestamp_ntz,"
        " order_delivered_customer_date timestamp_ntz, order_estimated_delivery_date timestamp_ntz"
    )
    at = [dt.datetime(2023, 1, d) for d in range(1, 5)]
    feed = [
        (1, 7, "shipped", at[1], at[1], None, None),
        (2, 7, "canceled", at[2], at[2], None, None),
        (3, 7, "delivered", at[2], at[2], at[2], None),
    ]
    orders = spark.createDataFrame(
        [(7, 70, "created", at[0], None, None)],
        "order_id bigint, customer_id bigint, order_status string, order_purchase_timestamp timestamp_ntz,"
        " order_delivered_customer_date timestamp_ntz, order_estimated_delivery_date timestamp_ntz",
    )
    merged = curation.merge_order_updates(orders, spark.createDataFrame(feed, schema))
    assert [(r.order_status, r.order_delivered_customer_date) for r in merged.collect()] == [("delivered", at[2])]
    for part in (feed[:1], feed[1:2], feed):
        again = curation.merge_order_updates(merged, spark.createDataFrame(part, schema))
        assert again.collect() == merged.collect()
