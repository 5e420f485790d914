"""Global ranks and running totals without a single-partition window.

``Window.orderBy(...)`` with no ``partitionBy`` moves every row into one task.
Sellers and products grow with the data, so these operators split the ordering
into value buckets instead:

1. Reduce the rows to their distinct ordering values (ties collapse here, so a
   value shared by a third of all rows costs one row after map-side combine).
2. Give each value a bucket that is a monotone function of the value; only
   values of one bucket are sorted together.
3. Sum per bucket (a table of at most a few thousand rows per group) and turn
   that into offsets with a window over the small table.
4. Rank or accumulate inside each bucket and add the offset.
5. Join the result back to the rows on the ordering value (null-safe). A hot
   value is a hot join key; adaptive execution splits such skewed partitions.

Ties share their rank and their running total, as with SQL's default RANGE frame.
NULL values order last (descending) and see the whole group's total.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

NULL_BUCKET = -(2**31)



def log_bucket(value: Column) -> Column:
    """Monotone bucket of a number on a log scale (about 16 buckets per doubling).

    Fine near 0 (values in [0, 1] still spread over ~160 buckets) and coarse for
    large amounts, so heavy-tailed revenue does not crowd into few buckets.
    """
    v = value.cast("double")
    return (F.signum(v) * F.floor(F.log2(F.abs(v) * F.lit(1024.0) + F.lit(1.0)) * F.lit(16.0))).cast("int")


def _bucketed(values: DataFrame, value: str, keys: list[str], bucket) -> DataFrame:
    return values.withColumn("__bucket", F.coalesce(bucket(F.col(value)), F.lit(NULL_BUCKET)))


def _join_back(df: DataFrame, ranked: DataFrame, value: str, keys: list[str], outs: list[str]) -> DataFrame:
    # The ranked side derives from df; renaming its keys keeps the join unambiguous.
    cols = [*keys, value]
    renamed = ranked.select(*[F.col(c).alias(f"__key{i}") for i, c in enumerate(cols)], *outs)
    on = [F.col(c).eqNullSafe(F.col(f"__key{i}")) for i, c in enumerate(cols)]
    return df.join(renamed, on, "left").drop(*[f"__key{i}" for i in range(len(cols))])


def _join_keys(left: DataFrame, right: DataFrame, cols: list[str]) -> DataFrame:
    """Inner join on ``cols`` where NULL matches NULL (group keys may be NULL)."""
    renamed = right.select(
        *[F.col(c).alias(f"__rk{i}") for i, c in enumerate(cols)],
        *[c for c in right.columns if c not in cols],
    )
    on = [F.col(c).eqNullSafe(F.col(f"__rk{i}")) for i, c in enumerate(cols)]
    return left.join(renamed, on, "inner").drop(*[f"__rk{i}" for i in range(len(cols))])


def _order(col: str, descending: bool) -> Column:
    return F.col(col).desc_nulls_last() if descending else F.col(col).asc_nulls_last()


def global_dense_rank(
    df: DataFrame,
    value: str,
    out: str,
    descending: bool = True,
    partition_by: Iterable[str] = (),
    bucket=log_bucket,
) -> DataFrame:
    """Add ``out`` = dense rank of ``value`` over all rows (or within ``partition_by``).

    Rank 1 is the highest value when ``descending``. Equal values share a rank.
    """
    keys = list(partition_by)
    values = _bucketed(df.select(*keys, value).distinct(), value, keys, bucket)
    # NULL sorts last: put its bucket after every numeric bucket in rank order.
    order_bucket = F.when(F.col("__bucket") == NULL_BUCKET, F.lit(None)).otherwise(F.col("__bucket"))
    per_bucket = values.groupBy(*keys, "__bucket").agg(F.count(F.lit(1)).alias("__n"))
    w_off = Window.partitionBy(*keys).orderBy(
        (order_bucket.desc_nulls_last() if descending else order_bucket.asc_nulls_last())
    ).rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_bucket.withColumn("__offset", F.coalesce(F.sum("__n").over(w_off), F.lit(0))).drop("__n")
    if not keys:
        offsets = F.broadcast(offsets)  # at most a few thousand buckets
    w_in = Window.partitionBy(*keys, "__bucket").orderBy(_order(value, descending))
    ranked = (
        _join_keys(values, offsets, [*keys, "__bucket"])
        .withColumn(out, (F.col("__offset") + F.row_number().over(w_in)).cast("bigint"))
        .select(*keys, value, out)
    )
    return _join_back(df, ranked, value, keys, [out])


def global_running_total(
    df: DataFrame,
    value: str,
    amount: str,
    out: str,
    total_out: str | None = None,
    descending: bool = True,
    partition_by: Iterable[str] = (),
    bucket=log_bucket,
) -> DataFrame:
    """Add ``out`` = Σ ``amount`` over rows whose ``value`` ranks at or before this row's.

    With ``descending`` that is the sum over rows with value ≥ this one, ties
    included, as a running SUM with the default RANGE frame. ``total_out`` (if
    given) receives the group's grand total. Sums keep ``amount``'s type, so
    decimal money stays exact.
    """
    keys = list(partition_by)
    sums = df.groupBy(*keys, value).agg(F.sum(amount).alias("__s"))
    values = _bucketed(sums, value, keys, bucket)
    order_bucket = F.when(F.col("__bucket") == NULL_BUCKET, F.lit(None)).otherwise(F.col("__bucket"))
    per_bucket = values.groupBy(*keys, "__bucket").agg(F.sum("__s").alias("__t"))
    ordered = order_bucket.desc_nulls_last() if descending else order_bucket.asc_nulls_last()
    w_before = Window.partitionBy(*keys).orderBy(ordered).rowsBetween(Window.unboundedPreceding, -1)
    w_all = Window.partitionBy(*keys)
    offsets = per_bucket.select(
        *keys,
        "__bucket",
        F.sum("__t").over(w_before).alias("__offset"),
        F.sum("__t").over(w_all).alias("__total"),
    )
    if not keys:
        offsets = F.broadcast(offsets)  # at most a few thousand buckets
    w_in = (
        Window.partitionBy(*keys, "__bucket")
        .orderBy(_order(value, descending))
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    running = F.sum("__s").over(w_in)
    # Sums ignore NULLs: an absent offset or running part adds nothing, but a
    # group whose every amount is NULL keeps a NULL total.
    total = F.when(F.col("__offset").isNull(), running).otherwise(
        F.when(running.isNull(), F.col("__offset")).otherwise(F.col("__offset") + running)
    )
    ranked = _join_keys(values, offsets, [*keys, "__bucket"]).select(
        *keys, value, total.alias(out), F.col("__total").alias("__grand")
    )
    outs = [out]
    if total_out:
        ranked = ranked.withColumnRenamed("__grand", total_out)
        outs.append(total_out)
    return _join_back(df, ranked, value, keys, outs)


def exact_median(df: DataFrame, key: str, value: str, bucket) -> DataFrame:
    """Per ``key`` the median of ``value``: the middle one, or the mean of the middle two. NULL values don't count.

    Equal values are counted before they are ordered, and ordered in buckets, so no task holds a whole group.
    """
    counts = df.where(F.col(value).isNotNull()).groupBy(key, value).agg(F.count(F.lit(1)).alias("__n"))
    placed = global_running_total(counts, value, "__n", "__upto", "__all", descending=False, partition_by=[key], bucket=bucket)
    reached = F.col("__upto") * 2
    low = F.min(F.when(reached >= F.col("__all"), F.col(value)))
    high = F.min(F.when(reached > F.col("__all"), F.col(value)))
    return placed.groupBy(key).agg(((low + high) / 2).alias(value))
