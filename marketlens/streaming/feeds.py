"""Streaming jobs over ``order_updates``, the order-status change feed.

Every job reads the feed as a file stream in arrival order, drops repeated
``update_id`` values with exact streaming deduplication (no watermark: a copy
may arrive at any time, and late changes are never dropped), keeps a keyed,
exact aggregate in Spark's state store, and writes the updated keys of each
micro-batch to a keyed state table (:mod:`marketlens.streaming.state_table`).
The reported result is a roll-up of that table, so it equals the same
computation over the whole feed whatever the batch boundaries, and a restart
from the checkpoint resumes without losing or double-counting updates.

Distinct counts (orders per day, per hour) are kept exact by aggregating per
(key, order_id) in the stream and counting those rows in the roll-up.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketlens.functions.dates import day_diff
from marketlens.session import checkpoint_root, materialize
from marketlens.sources.files import _Fs
from marketlens.sources.tables import SCHEMAS, MarketTables
from marketlens.streaming.state_table import KeyedStateSink, read_current

FEED = "order_updates"
LATE_AFTER_SECONDS = 3600
# Version of the checkpoint and state-table layout; a new layout starts new folders
# instead of resuming from an incompatible checkpoint.
STATE_LAYOUT = "v3"


def read_feed(spark: SparkSession, location: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The change feed as a stream, under its declared schema.

    ``<location>/order_updates.parquet`` may be a folder receiving new files or a
    single file. A single file may be replaced by a longer export under the same name,
    which a file stream would take for one it has read. So each export is copied under a name
    of its own and the copies are watched; updates that exports share count once.
    """
    path = f"{location.rstrip('/')}/{FEED}.parquet"
    reader = spark.readStream.schema(SCHEMAS[FEED])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    fs = _Fs(spark, path)
    if fs.fs.getFileStatus(fs.path(path)).isDirectory():
        return reader.parquet(path)
    exports = f"{checkpoint_root(spark)}/streams/{STATE_LAYOUT}/exports/{_tag(location)}"
    status = fs.fs.getFileStatus(fs.path(path))
    target = f"{exports}/export-{status.getModificationTime()}-{status.getLen()}"
    if not fs.exists(target):
        fs.mkdirs(exports)
        staging = f"{exports}/_staging-{uuid.uuid4().hex}"
        spark.read.schema(SCHEMAS[FEED]).parquet(path).write.parquet(staging)
        fs.rename_new(staging, target)
    return reader.option("recursiveFileLookup", "true").parquet(exports)


def unique_updates(feed: DataFrame) -> DataFrame:
    """Each update_id once (exact streaming deduplication)."""
    return feed.dropDuplicates(["update_id"])


def _tag(location: str) -> str:
    return hashlib.sha1(location.rstrip("/").encode()).hexdigest()[:12]


def work_dir(spark: SparkSession, job: str, location: str) -> str:
    """Checkpoint and state folder of one job over one feed location (in the shared checkpoint folder)."""
    return f"{checkpoint_root(spark)}/streams/{STATE_LAYOUT}/{job}/{_tag(location)}"


def run_to_state(
    stream: DataFrame,
    folder: str,
    keys: list[str],
    looked_up: Callable[[DataFrame], DataFrame] | None = None,
    schema: T.StructType | None = None,
) -> DataFrame:
    """Run the stream over everything available now and return the current keyed table.

    ``looked_up`` turns the rows of each batch into those to keep, which have ``schema``.
    """
    spark = stream.sparkSession
    schema = schema or stream.schema
    sink = KeyedStateSink(f"{folder}/state", keys, schema)
    query = (
        stream.writeStream.outputMode("update")
        .option("checkpointLocation", f"{folder}/checkpoint")
        .foreachBatch(lambda batch, batch_id: sink(batch, batch_id, looked_up))
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return read_current(spark, f"{folder}/state", keys, schema)


def _latest_struct() -> Column:
    return F.max(F.struct("status_timestamp", "update_id", "order_status"))


def order_state(feed: DataFrame) -> DataFrame:
    """Stream: per order, its latest update and number of distinct updates."""
    return unique_updates(feed).groupBy("order_id").agg(
        _latest_struct().alias("latest"), F.count(F.lit(1)).alias("updates")
    )


def created_per_day(feed: DataFrame) -> DataFrame:
    """Stream: per (status date, order), the number of distinct 'created' updates."""
    created = unique_updates(feed.where(F.col("order_status") == "created"))
    return created.groupBy(F.to_date("status_timestamp").alias("status_date"), "order_id").agg(
        F.count(F.lit(1)).alias("updates")
    )


def status_per_hour(feed: DataFrame) -> DataFrame:
    """Stream: per (hour window, status, order), the number of distinct updates."""
    start = F.window("status_timestamp", "1 hour")["start"].cast("timestamp_ntz")
    return unique_updates(feed).groupBy(start.alias("window_start"), "order_status", "order_id").agg(
        F.count(F.lit(1)).alias("updates")
    )


def lead_time_events(feed: DataFrame) -> DataFrame:
    """Stream: per order, earliest 'created' and earliest 'delivered' status time."""
    relevant = unique_updates(feed.where(F.col("order_status").isin("created", "delivered")))
    return relevant.groupBy("order_id").agg(
        F.min(F.when(F.col("order_status") == "created", F.col("status_timestamp"))).alias("created_at"),
        F.min(F.when(F.col("order_status") == "delivered", F.col("status_timestamp"))).alias("delivered_at"),
    )


def arrivals_per_day(feed: DataFrame, late_after: int = LATE_AFTER_SECONDS) -> DataFrame:
    """Stream: per arrival date, updates, late updates and the largest delay in seconds."""
    delay = F.timestamp_diff("SECOND", F.col("status_timestamp"), F.col("ingested_at"))
    u = unique_updates(feed).withColumn("delay", delay)
    return u.groupBy(F.to_date("ingested_at").alias("arrival_date")).agg(
        F.count(F.lit(1)).cast("bigint").alias("updates"),
        F.count_if(F.col("delay") > late_after).cast("bigint").alias("late_updates"),
        F.max("delay").cast("bigint").alias("max_delay_seconds"),
    )


def delivered_orders(feed: DataFrame) -> DataFrame:
    """Stream: each order once, as its first delivery update arrives."""
    return feed.where(F.col("order_status") == "delivered").dropDuplicates(["order_id"]).select("order_id")


def revenue_of_orders(orders: DataFrame, order_items: DataFrame) -> DataFrame:
    """Revenue per (order, seller) of the given orders; each order is given once.

    The orders are written first. Few of them are then sent to the lines, and the other lines are never shuffled.
    """
    lines = order_items.select("order_id", "seller_id", (F.col("price") + F.col("freight_value")).alias("amount"))
    return lines.join(materialize(orders, "delivered_orders"), "order_id").groupBy("order_id", "seller_id").agg(
        F.sum("amount").alias("revenue")
    )


# Jobs: run the stream, then roll up the keyed state table.


def order_updates_stream_state(t: MarketTables, max_files_per_trigger: int | None = None) -> DataFrame:
    spark = t.spark
    state = run_to_state(order_state(read_feed(spark, t.location, max_files_per_trigger)), work_dir(spark, "order_state", t.location), ["order_id"])
    return state.select(
        "order_id",
        F.col("latest.order_status").alias("order_status"),
        F.col("latest.status_timestamp").alias("status_timestamp"),
        F.col("latest.update_id").alias("update_id"),
        F.col("updates").cast("bigint").alias("updates"),
    )


def stream_daily_created_orders(t: MarketTables, max_files_per_trigger: int | None = None) -> DataFrame:
    spark = t.spark
    state = run_to_state(
        created_per_day(read_feed(spark, t.location, max_files_per_trigger)),
        work_dir(spark, "daily_created", t.location),
        ["status_date", "order_id"],
    )
    return state.groupBy("status_date").agg(
        F.count(F.lit(1)).cast("bigint").alias("created_orders"), F.sum("updates").cast("bigint").alias("updates")
    )


def stream_hourly_status_counts(t: MarketTables, max_files_per_trigger: int | None = None) -> DataFrame:
    spark = t.spark
    state = run_to_state(
        status_per_hour(read_feed(spark, t.location, max_files_per_trigger)),
        work_dir(spark, "hourly_status", t.location),
        ["window_start", "order_status", "order_id"],
    )
    return state.groupBy("window_start", "order_status").agg(
        F.sum("updates").cast("bigint").alias("updates"), F.count(F.lit(1)).cast("bigint").alias("orders")
    )


def stream_delivery_lead_times(t: MarketTables, max_files_per_trigger: int | None = None) -> DataFrame:
    spark = t.spark
    state = run_to_state(
        lead_time_events(read_feed(spark, t.location, max_files_per_trigger)), work_dir(spark, "lead_times", t.location), ["order_id"]
    )
    both = state.where(F.col("created_at").isNotNull() & F.col("delivered_at").isNotNull())
    return both.select("order_id", "created_at", "delivered_at", day_diff(F.col("delivered_at"), F.col("created_at")).alias("lead_days"))


def stream_late_arrivals(t: MarketTables, max_files_per_trigger: int | None = None) -> DataFrame:
    spark = t.spark
    return run_to_state(
        arrivals_per_day(read_feed(spark, t.location, max_files_per_trigger)), work_dir(spark, "late_arrivals", t.location), ["arrival_date"]
    )


def stream_seller_delivered_revenue(t: MarketTables, max_files_per_trigger: int | None = None) -> DataFrame:
    spark = t.spark
    pairs = run_to_state(
        delivered_orders(read_feed(spark, t.location, max_files_per_trigger)),
        work_dir(spark, "delivered_revenue", t.location),
        ["order_id", "seller_id"],
        lambda orders: revenue_of_orders(orders, t.order_items),
        T.StructType.fromDDL("order_id bigint, seller_id bigint, revenue decimal(23,2)"),
    )
    return pairs.groupBy("seller_id").agg(
        F.count(F.lit(1)).cast("bigint").alias("delivered_orders"), F.sum("revenue").cast("double").alias("revenue")
    )


def status_bursts(updates: DataFrame, gap_minutes: int = 5) -> DataFrame:
    """Runs of two or more updates of an order that follow each other by less than ``gap_minutes``."""
    # a session takes in what starts at its very end, so it ends a microsecond early
    gap = f"{gap_minutes * 60_000_000 - 1} microseconds"
    placed = F.struct("status_timestamp", "update_id", "order_status")
    bursts = updates.groupBy("order_id", F.session_window("status_timestamp", gap)).agg(
        F.min(placed).alias("first"), F.max(placed).alias("last"), F.count(F.lit(1)).alias("updates")
    )
    return bursts.where(F.col("updates") > 1).select(
        "order_id",
        F.col("first.status_timestamp").alias("burst_start"),
        F.col("last.status_timestamp").alias("burst_end"),
        "updates",
        F.col("first.order_status").alias("first_status"),
        F.col("last.order_status").alias("last_status"),
    )


def stream_status_bursts(t: MarketTables, gap_minutes: int = 5, max_files_per_trigger: int | None = None) -> DataFrame:
    """Bursts of status changes per order. A late update may join two of them, so they are formed from all stored updates."""
    spark = t.spark
    feed = read_feed(spark, t.location, max_files_per_trigger).select("update_id", "order_id", "order_status", "status_timestamp")
    return status_bursts(run_to_state(unique_updates(feed), work_dir(spark, "status_bursts", t.location), ["update_id"]), gap_minutes)
