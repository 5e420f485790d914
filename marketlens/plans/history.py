"""The status history of orders as dated periods."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketlens.sources.files import has_version, latest_version, publish_set
from marketlens.sources.tables import MarketTables

CHANGES = "order_status_changes"
HISTORY = "order_status_history"


def status_changes(updates: DataFrame, known: DataFrame | None = None) -> DataFrame:
    """The update that holds for each order and instant: the one with the greatest id.

    ``known`` is an earlier result to which the updates are added. Updates that it has seen change nothing.
    """
    columns = ["order_id", "status_timestamp", "update_id", "order_status"]
    rows = updates.select(columns)
    if known is not None:
        rows = rows.unionByName(known.select(columns))
    last = F.max(F.struct("update_id", "order_status")).alias("last")
    return rows.groupBy("order_id", "status_timestamp").agg(last).select("order_id", "status_timestamp", "last.*")


def status_periods(changes: DataFrame) -> DataFrame:
    """Periods of one status per order; the last one has no end."""
    along = Window.partitionBy("order_id").orderBy("status_timestamp")
    goes_on = (F.row_number().over(along) > 1) & F.lag("order_status").over(along).eqNullSafe(F.col("order_status"))
    return (
        changes.withColumn("starts", ~goes_on)
        .where("starts")
        .select(
            "order_id",
            "order_status",
            F.col("status_timestamp").alias("valid_from"),
            F.lead("status_timestamp").over(along).alias("valid_to"),
        )
    )


def published_changes(spark: SparkSession, output_root: str) -> DataFrame | None:
    """The changes behind the last history published under ``output_root``, if there is one."""
    folder = f"{output_root}/{HISTORY}"
    return spark.read.parquet(f"{latest_version(spark, folder)}/{CHANGES}.parquet") if has_version(spark, folder) else None


def order_status_history(t: MarketTables, output_root: str | None = None, known: DataFrame | None = None) -> DataFrame:
    """Every order's statuses over time, from the change feed: order_id, order_status, valid_from, valid_to.

    With ``output_root`` the history is published together with the changes behind it. Pass those as ``known`` with the
    next part of the feed: a late update then corrects earlier periods, and a replayed one changes nothing.
    """
    changes = status_changes(t.order_updates, known)
    if output_root is None:
        return status_periods(changes)
    version = publish_set({CHANGES: changes, HISTORY: status_periods(changes)}, t.spark, f"{output_root}/{HISTORY}")
    return t.spark.read.parquet(f"{version}/{HISTORY}.parquet")


def review_order_status(t: MarketTables) -> DataFrame:
    """Every review with the status its order had when the review was answered, and since when.

    Reviews are laid between the status periods of their order in time and take the last one before them, so no review meets all
    periods. Both columns are NULL for a review without a time, or one from before the order's first known status.
    """
    periods = status_periods(status_changes(t.order_updates))
    status = F.struct("order_status", F.col("valid_from").alias("status_since")).alias("status")
    starts = periods.select("order_id", F.col("valid_from").alias("at"), status)
    review = F.struct("review_id", "review_score", F.col("review_answer_timestamp").alias("answered_at")).alias("review")
    reviews = t.order_reviews.select("order_id", F.col("review_answer_timestamp").alias("at"), review)
    # at the same instant the status comes first
    along = Window.partitionBy("order_id").orderBy("at", F.col("review").isNotNull()).rowsBetween(Window.unboundedPreceding, 0)
    rows = starts.unionByName(reviews, allowMissingColumns=True).withColumn("status", F.last("status", ignorenulls=True).over(along))
    return rows.where("review IS NOT NULL").select(
        "review.review_id", "order_id", "review.review_score", "review.answered_at", "status.order_status", "status.status_since"
    )
