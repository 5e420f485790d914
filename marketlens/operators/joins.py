"""Join helpers for skewed keys."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

NULL_SALT_BUCKETS = 1024
BUSY_ROWS = 100_000


def spread_key(key: Column, key_type, salt_source: list[Column], buckets: int = NULL_SALT_BUCKETS) -> Column:
    """A join key that spreads NULL keys over ``buckets`` values instead of one partition.

    Returns ``struct(key is NULL, coalesce(key, salt))``. Parents are keyed with
    :func:`parent_key` (flag false), so a salted NULL row can never match one,
    exactly like a plain NULL key — but NULL rows no longer hash to a single
    shuffle partition.
    """
    salt = F.pmod(F.xxhash64(*salt_source), F.lit(buckets)).cast(key_type)
    return F.struct(key.isNull().alias("missing"), F.coalesce(key, salt).alias("k"))


def parent_key(key: Column) -> Column:
    return F.struct(F.lit(False).alias("missing"), key.alias("k"))


def left_flag_join(df: DataFrame, parents: DataFrame, key: str, flag: str) -> DataFrame:
    """Add boolean ``flag``: whether ``df[key]`` matches a parent key (NULL never matches).

    Parent keys are reduced to distinct values first; NULL child keys are
    spread by a salt so they do not pile into one task.
    """
    salt_cols = [F.col(c) for c in df.columns]
    key_type = df.schema[key].dataType
    left = df.withColumn("__jk", spread_key(F.col(key), key_type, salt_cols))
    right = (
        parents.select(parent_key(F.col(key).cast(key_type)).alias("__jk")).distinct().withColumn(flag, F.lit(True))
    )
    return left.join(right, "__jk", "left").drop("__jk").fillna({flag: False})


def left_lookup(df: DataFrame, lookup: DataFrame, key: str) -> DataFrame:
    """``df`` left-joined to ``lookup`` on ``key`` (one lookup row per key expected).

    Same result as ``df.join(lookup, key, "left")``, but NULL keys of ``df``
    are spread over salted join keys instead of hashing to one partition.
    """
    salt_cols = [F.col(c) for c in df.columns]
    key_type = df.schema[key].dataType
    left = df.withColumn("__jk", spread_key(F.col(key), key_type, salt_cols))
    right = lookup.withColumn("__jk", parent_key(F.col(key).cast(key_type))).drop(key)
    return left.join(right, "__jk", "left").drop("__jk")


def busy_lookup(df: DataFrame, lookup: DataFrame, key: str, rows: str) -> DataFrame:
    """``df`` joined to ``lookup`` on ``key``, without bringing the rows of a very frequent key together.

    ``lookup`` has one row per key; its column ``rows`` says how many rows of ``df`` have
    that key at most. Keys with over ``BUSY_ROWS`` rows are few, at most one in
    so many rows: their lookup rows are broadcast and the rows of ``df`` stay where they are.
    """
    busy = F.broadcast(lookup.where(F.col(rows) > BUSY_ROWS))
    others = lookup.where(F.col(rows) <= BUSY_ROWS)
    return df.join(busy, key).unionByName(df.join(busy.select(key), key, "left_anti").join(others, key))
