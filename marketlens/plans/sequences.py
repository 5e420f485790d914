"""Which product categories people buy one after another."""

from __future__ import annotations

from pyspark.ml.fpm import PrefixSpan
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.operators.filters import is_billable
from marketlens.plans.sales import _english_categories
from marketlens.session import materialize
from marketlens.sources.tables import MarketTables


def category_purchase_sequences(t: MarketTables, min_persons: int = 5) -> DataFrame:
    """Sequences of two or more categories that at least ``min_persons`` persons bought in turn.

    Other purchases may lie between. Categories bought at the same time form no sequence, and each person counts once.
    ``confidence`` is the share of those who followed the sequence up to its last category and went on to that one.
    The number of sequences grows quickly as ``min_persons`` falls: raise it with the number of buyers.
    """
    orders = t.orders.where(is_billable(F.col("order_status")) & F.col("order_purchase_timestamp").isNotNull())
    orders = orders.select("order_id", "customer_id", F.col("order_purchase_timestamp").alias("at"))
    lines = t.order_items.select("order_id", "product_id").distinct().join(_english_categories(t).dropna(), "product_id")
    people = t.customers.select("customer_id", F.col("customer_unique_id").alias("person"))
    # a person's purchases are brought together once; the sets leave out what repeated orders add
    bought = lines.join(orders, "order_id").join(people, "customer_id").select("person", "at", "category").repartition("person")
    bought = bought.groupBy("person", "at").agg(F.collect_set("category").alias("categories"))
    in_turn = F.array_sort(F.collect_list(F.struct("at", "categories")))["categories"]
    histories = materialize(bought.groupBy("person").agg(in_turn.alias("sequence")).select("sequence"), "purchase_histories")

    # half a person less, so that rounding never asks for one more
    support = min(1.0, (min_persons - 0.5) / max(1, histories.count()))
    miner = PrefixSpan(minSupport=support, maxPatternLength=2**31 - 1, sequenceCol="sequence")
    found = miner.findFrequentSequentialPatterns(histories).where(F.col("freq") >= min_persons)
    one_each = found.where(F.forall("sequence", lambda c: F.size(c) == 1)).select(F.flatten("sequence").alias("steps"), F.col("freq").alias("persons"))
    one_each = materialize(one_each, "category_sequences")
    begun = one_each.select(F.col("steps").alias("begun"), F.col("persons").alias("before"))
    longer = one_each.where(F.size("steps") > 1).withColumn("begun", F.slice("steps", F.lit(1), F.size("steps") - 1))
    return longer.join(begun, "begun").select(
        F.array_join("steps", " > ").alias("sequence"),
        F.size("steps").cast("bigint").alias("length"),
        "persons",
        (F.col("persons") / F.col("before")).alias("confidence"),
    )
