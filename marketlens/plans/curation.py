"""Curation of the raw exports: declared-schema ingest, exact dedup, quarantine, status merge.

Outputs are published as version folders under an output root (see
:mod:`marketlens.sources.files`): each table is written completely, then its
``_LATEST`` pointer is switched, so a failed run leaves the previous versions
readable and a restarted run publishes whole new versions.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketlens.operators.joins import left_flag_join
from marketlens.session import materialize
from marketlens.sources.files import has_version, latest_version, publish_folder, publish_set
from marketlens.sources.tables import SCHEMAS, MarketTables

RAW_TABLES = tuple(SCHEMAS)


class SchemaMismatch(ValueError):
    """A raw file lacks a declared column or holds one of an incompatible type."""


def _compatible(found: T.DataType, declared: T.DataType) -> bool:
    """Whether values of ``found`` convert to ``declared`` without loss or change of meaning."""
    if found == declared:
        return True
    integral = (T.ByteType, T.ShortType, T.IntegerType, T.LongType)
    if isinstance(declared, integral) and isinstance(found, integral):
        return integral.index(type(found)) <= integral.index(type(declared))
    if isinstance(declared, T.DecimalType) and isinstance(found, T.DecimalType):
        return found.scale == declared.scale and found.precision <= declared.precision
    return False


def conform(df: DataFrame, name: str) -> DataFrame:
    """Check ``df`` against the declared schema of table ``name`` and cast to it.

    Declared columns come first in declared order and types; extra columns pass
    through unchanged. Raises :class:`SchemaMismatch` on a missing column or an
    incompatible type. Only the schema is inspected (no data is read).
    """
    found = {f.name: f.dataType for f in df.schema.fields}
    problems = []
    for field in SCHEMAS[name].fields:
        if field.name not in found:
            problems.append(f"{name}.{field.name} missing")
        elif not _compatible(found[field.name], field.dataType):
            problems.append(f"{name}.{field.name} is {found[field.name].simpleString()}, not {field.dataType.simpleString()}")
    if problems:
        raise SchemaMismatch("; ".join(problems))
    declared = [F.col(f.name).cast(f.dataType).alias(f.name) for f in SCHEMAS[name].fields]
    extra = [c for c in df.columns if c not in {f.name for f in SCHEMAS[name].fields}]
    return df.select(*declared, *extra)


def _counts_frame(spark, rows: list[tuple], schema: str) -> DataFrame:
    # One row per table (ten rows): bounded by the table list, not the data.
    return spark.createDataFrame(rows, schema)


def ingest_raw_tables(t: MarketTables, output_root: str, tables=RAW_TABLES) -> DataFrame:
    """Read each raw table under its declared schema and publish it as a curated table.

    Every schema is checked before anything is written, and all tables are
    published together, so a failure leaves the earlier set in place. Open the
    newest set with ``load_tables(spark, output_root)``. Rows are neither dropped
    nor altered. Returns (table_name, rows_read, rows_written).
    """
    spark = t.spark
    conformed = {name: conform(t[name], name) for name in tables}
    version = publish_set(conformed, spark, output_root)
    rows = [(name, df.count(), spark.read.parquet(f"{version}/{name}.parquet").count()) for name, df in conformed.items()]
    return _counts_frame(spark, rows, "table_name string, rows_read bigint, rows_written bigint")


def dedup_raw_tables(t: MarketTables, output_root: str, tables=RAW_TABLES) -> DataFrame:
    """Keep each exact repeated row once (NULL equals NULL) and publish all results together.

    ``distinct`` is a hash aggregate with map-side combine, so even a row
    repeated a huge number of times collapses before the shuffle.
    Returns (table_name, rows_in, rows_out, removed).
    """
    spark = t.spark
    version = publish_set({name: t[name].distinct() for name in tables}, spark, output_root)
    rows = []
    for name in tables:
        n_in, n_out = t[name].count(), spark.read.parquet(f"{version}/{name}.parquet").count()
        rows.append((name, n_in, n_out, n_in - n_out))
    return _counts_frame(spark, rows, "table_name string, rows_in bigint, rows_out bigint, removed bigint")


def label_order_items(t: MarketTables) -> DataFrame:
    """Every order line with ``reason``: 'order', 'product' or 'seller' for the first
    missing or unknown reference, NULL for a clean line.

    Parent keys are reduced to distinct ids and met with left joins; NULL line
    keys are spread over salted join keys, so lines missing a reference do not
    all land in one task (a hot seller is a skewed key that adaptive execution
    splits).
    """
    items = t.order_items
    labelled = left_flag_join(items, t.orders, "order_id", "__o")
    labelled = left_flag_join(labelled, t.products, "product_id", "__p")
    labelled = left_flag_join(labelled, t.sellers, "seller_id", "__s")
    reason = (
        F.when(~F.col("__o"), F.lit("order"))
        .when(~F.col("__p"), F.lit("product"))
        .when(~F.col("__s"), F.lit("seller"))
    )
    return labelled.select(*items.columns, reason.alias("reason"))


def quarantine_order_items(t: MarketTables, output_root: str | None = None) -> DataFrame:
    """Quarantined order lines with their reason; optionally publish clean and quarantined tables.

    With ``output_root`` the labelled lines are written once to the checkpoint
    folder, then split and published together as ``clean_order_items`` and
    ``quarantined_order_items`` in one version of ``order_items``; the returned
    frame reads the published quarantine table.
    """
    labelled = label_order_items(t)
    if output_root is None:
        return labelled.where(F.col("reason").isNotNull())
    spark = t.spark
    labelled = materialize(labelled, "labelled_order_items")
    clean = labelled.where(F.col("reason").isNull()).drop("reason")
    bad = labelled.where(F.col("reason").isNotNull())
    version = publish_set({"clean_order_items": clean, "quarantined_order_items": bad}, spark, f"{output_root}/order_items")
    return spark.read.parquet(f"{version}/quarantined_order_items.parquet")


def latest_updates(updates: DataFrame) -> DataFrame:
    """Per order: its latest update (greatest status_timestamp, ties to greatest update_id)
    and the number of distinct update ids. Repeated update ids count once.

    A plain aggregation with ``max(struct(...))``: combinable map-side, so an
    order (or a burst of updates) never lands whole in one task before the shuffle.
    """
    distinct_updates = updates.dropDuplicates(["update_id"])
    latest = F.max(
        F.struct(
            F.col("status_timestamp"),
            F.col("update_id"),
            F.col("order_status"),
            F.col("order_delivered_customer_date"),
            F.col("order_estimated_delivery_date"),
        )
    )
    return distinct_updates.groupBy("order_id").agg(
        latest.alias("latest"), F.count_distinct("update_id").cast("bigint").alias("updates")
    )


UPSERT_COLUMNS = [
    "order_id",
    "customer_id",
    "order_status",
    "order_purchase_timestamp",
    "order_delivered_customer_date",
    "order_estimated_delivery_date",
    "status_updated_at",
]
#: Kept in the merged table to tell later updates of the same instant from earlier ones.
LAST_UPDATE = "status_update_id"


def merge_order_updates(orders: DataFrame, updates: DataFrame) -> DataFrame:
    """Apply the status feed to the order table (matched rows updated, new orders inserted).

    The result remembers the time and id of each order's last update, and only a later
    one is applied, so replaying the feed, or an older part of it, changes nothing.
    """
    # A merged table carries status_updated_at already; a raw order table does not.
    if "status_updated_at" in orders.columns:
        base = orders if LAST_UPDATE in orders.columns else orders.withColumn(LAST_UPDATE, F.lit(2**63 - 1))
        base = base.select(*UPSERT_COLUMNS, LAST_UPDATE).distinct()
    else:
        base = (
            orders.select(*UPSERT_COLUMNS[:-1])
            .distinct()
            .withColumn("status_updated_at", F.lit(None).cast("timestamp_ntz"))
            .withColumn(LAST_UPDATE, F.lit(None).cast("bigint"))
        )
    lu = latest_updates(updates).select(F.col("order_id").alias("__id"), "latest")
    j = base.join(lu, base["order_id"] == lu["__id"], "full_outer")
    known, new = F.struct("status_updated_at", LAST_UPDATE), F.struct("latest.status_timestamp", "latest.update_id")
    has = F.col("latest").isNotNull() & (F.col("status_updated_at").isNull() | (new > known))
    delivered_now = has & (F.col("latest.order_status") == "delivered")
    return j.select(
        F.coalesce(F.col("order_id"), F.col("__id")).alias("order_id"),
        "customer_id",
        F.when(has, F.col("latest.order_status")).otherwise(F.col("order_status")).alias("order_status"),
        "order_purchase_timestamp",
        F.when(delivered_now, F.col("latest.order_delivered_customer_date"))
        .otherwise(F.col("order_delivered_customer_date"))
        .alias("order_delivered_customer_date"),
        F.when(has & F.col("latest.order_estimated_delivery_date").isNotNull(), F.col("latest.order_estimated_delivery_date"))
        .otherwise(F.col("order_estimated_delivery_date"))
        .alias("order_estimated_delivery_date"),
        F.when(has, F.col("latest.status_timestamp")).otherwise(F.col("status_updated_at")).alias("status_updated_at"),
        F.when(has, F.col("latest.update_id")).otherwise(F.col(LAST_UPDATE)).alias(LAST_UPDATE),
    )


def published_orders(t: MarketTables, output_root: str) -> DataFrame | None:
    """The merged order table published last under ``output_root``, with the orders placed since then; None if there is none."""
    folder = f"{output_root}/orders_current"
    if not has_version(t.spark, folder):
        return None
    merged = t.spark.read.parquet(latest_version(t.spark, folder))
    placed = t.orders.select(UPSERT_COLUMNS[:-1]).distinct().join(merged.select("order_id").hint("merge"), "order_id", "left_anti")
    return merged.unionByName(placed, allowMissingColumns=True)


def order_status_upsert(t: MarketTables, output_root: str | None = None, base: DataFrame | None = None) -> DataFrame:
    """Merge ``order_updates`` into the order table; optionally publish the merged table.

    ``base`` is the order table to update (default: the raw ``order_headers``);
    passing a previously merged version and the same feed returns it unchanged.
    With ``output_root`` the result is published as ``orders_current``.
    """
    merged = merge_order_updates(t.orders if base is None else base, t.order_updates)
    if output_root is None:
        return merged.select(UPSERT_COLUMNS)
    spark = t.spark
    version = publish_folder(merged.write, spark, f"{output_root}/orders_current", "parquet")
    return spark.read.parquet(version).select(UPSERT_COLUMNS)


# Tables keyed by order: bucketed by order_id so their joins need no shuffle.
ORDER_KEYED = ("order_headers", "order_items", "order_reviews", "order_payments", "order_updates")


def publish_bucketed_tables(t: MarketTables, database: str, buckets: int = 512, tables=RAW_TABLES) -> DataFrame:
    """Publish the raw tables, under their declared schemas, as catalog tables for the jobs.

    Order-keyed tables are bucketed and sorted by ``order_id`` with the same
    bucket count, so joins between them (lines ⋈ orders, ⋈ reviews, ⋈ payments)
    and the per-order aggregations after them run without a shuffle. Each table
    is written as a new version ``<name>__v<id>``; the view ``<name>`` is then
    pointed at it, an atomic catalog change, so readers never see a partial
    table and earlier versions stay available. Every schema is checked before
    anything is written. Returns (table_name, rows_written, bucketed).

    Read the result with ``MarketTables.from_catalog(spark, database)``.
    """
    spark = t.spark
    conformed = {name: conform(t[name], name) for name in tables}
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")
    version = uuid.uuid4().hex[:12]
    rows = []
    for name, df in conformed.items():
        target = f"`{database}`.`{name}__v{version}`"
        writer = df.write.format("parquet")
        bucketed = name in ORDER_KEYED
        if bucketed:
            writer = writer.bucketBy(buckets, "order_id").sortBy("order_id")
        writer.saveAsTable(target)
        spark.sql(f"CREATE OR REPLACE VIEW `{database}`.`{name}` AS SELECT * FROM {target}")
        rows.append((name, spark.table(target).count(), bucketed))
    return _counts_frame(spark, rows, "table_name string, rows_written bigint, bucketed boolean")
