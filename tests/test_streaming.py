"""Streaming jobs: incremental arrival, restart from checkpoint, equality with the batch result."""

import os
import shutil
import tempfile

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq

from marketlens.plans import oracle
from marketlens.sources.tables import MarketTables
from marketlens.streaming import feeds, state_table
from tests.compare import assert_same_rows, duck


def _feed_parts(source_dir: str, n: int = 4):
    table = pq.read_table(f"{source_dir}/order_updates.parquet")
    table = table.sort_by([("ingested_at", "ascending")])
    size = -(-table.num_rows // n)
    return [table.slice(i * size, size) for i in range(n)]


def _deliver(parts, feed_dir: str, names):
    # Files appear complete: written under a hidden name, then renamed into the feed folder.
    for i in names:
        tmp = os.path.join(feed_dir, f".part-{i}.tmp")
        pq.write_table(parts[i], tmp)
        os.rename(tmp, os.path.join(feed_dir, f"part-{i}.parquet"))


def test_feed_jobs_resume_and_match_batch(spark, sf001):
    location = tempfile.mkdtemp(prefix="feed-")
    feed_dir = os.path.join(location, "order_updates.parquet")
    os.mkdir(feed_dir)
    parts = _feed_parts(sf001)
    t = MarketTables(spark, location)
    sql = oracle.all_sql()

    _deliver(parts, feed_dir, [0, 1])
    first = feeds.order_updates_stream_state(t, max_files_per_trigger=1).collect()
    assert first

    _deliver(parts, feed_dir, [2, 3])
    con = duck(location)
    assert_same_rows(feeds.order_updates_stream_state(t, max_files_per_trigger=1), con, sql["order_updates_stream_state"])
    assert_same_rows(feeds.stream_daily_created_orders(t, max_files_per_trigger=1), con, sql["stream_daily_created_orders"])


def test_all_feed_jobs_over_several_batches(spark, sf001, monkeypatch):
    # Snapshot every second batch, so reads combine a snapshot with later batches.
    monkeypatch.setattr(state_table, "COMPACT_EVERY", 2)
    location = tempfile.mkdtemp(prefix="feed-")
    feed_dir = os.path.join(location, "order_updates.parquet")
    os.mkdir(feed_dir)
    shutil.copy(f"{sf001}/order_items.parquet", os.path.join(location, "order_items.parquet"))
    parts = _feed_parts(sf001)
    t = MarketTables(spark, location)
    sql = oracle.all_sql()
    jobs = [
        "order_updates_stream_state",
        "stream_daily_created_orders",
        "stream_hourly_status_counts",
        "stream_delivery_lead_times",
        "stream_late_arrivals",
        "stream_seller_delivered_revenue",
    ]
    _deliver(parts, feed_dir, [0])
    for name in jobs:
        getattr(feeds, name)(t, max_files_per_trigger=1).count()
    _deliver(parts, feed_dir, [1, 2, 3])
    con = duck(location)
    for name in jobs:
        assert_same_rows(getattr(feeds, name)(t, max_files_per_trigger=1), con, sql[name])
    snapshots = feeds.work_dir(spark, "order_state", location) + "/state/snapshots"
    assert sorted(os.listdir(snapshots.replace("file:", ""))) == ["upto=000000000001", "upto=000000000003"]

    # A rerun with nothing new leaves the results unchanged.
    assert_same_rows(feeds.order_updates_stream_state(t), con, sql["order_updates_stream_state"])


def test_repeated_update_counts_once(spark, sf001):
    location = tempfile.mkdtemp(prefix="feed-")
    feed_dir = os.path.join(location, "order_updates.parquet")
    os.mkdir(feed_dir)
    parts = _feed_parts(sf001, 2)
    _deliver(parts, feed_dir, [0, 1])
    # The first file delivered again under another name: every update in it is a repeat.
    tmp = os.path.join(feed_dir, ".again.tmp")
    pq.write_table(parts[0], tmp)
    os.rename(tmp, os.path.join(feed_dir, "part-again.parquet"))
    t = MarketTables(spark, location)
    got = {r["order_id"]: r["updates"] for r in feeds.order_updates_stream_state(t, max_files_per_trigger=1).collect()}
    ids = pc.unique(pq.read_table(f"{sf001}/order_updates.parquet").column("update_id"))
    assert sum(got.values()) == len(ids)


def test_replaced_single_file_is_read_again(spark, sf001):
    location = tempfile.mkdtemp(prefix="feed-")
    parts = _feed_parts(sf001, 2)
    path = os.path.join(location, "order_updates.parquet")
    pq.write_table(parts[0], path)
    t = MarketTables(spark, location)
    first = feeds.order_updates_stream_state(t).count()
    pq.write_table(pa.concat_tables(parts), path + ".tmp")
    os.replace(path + ".tmp", path)
    con = duck(location)
    again = feeds.order_updates_stream_state(t)
    assert again.count() > first
    assert_same_rows(again, con, oracle.all_sql()["order_updates_stream_state"])
