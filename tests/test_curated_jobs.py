"""Status history, order line facts, the nightly refresh and exact medians: replays, late rows and laws."""

import datetime as dt
import statistics

import pytest

from marketlens import queries
from marketlens.operators.ranking import exact_median
from marketlens.plans import facts, history
from marketlens.plans.curation import SchemaMismatch
from marketlens.sources.files import latest_version
from marketlens.sources.tables import MarketTables


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def test_late_and_replayed_updates_in_the_history(spark, tmp_path):
    at = [dt.datetime(2023, 5, d) for d in range(1, 9)]
    kind = "update_id bigint, order_id bigint, order_status string, status_timestamp timestamp_ntz"
    first = [(1, 7, "created", at[0]), (2, 7, "shipped", at[2]), (3, 7, "shipped", at[4]), (2, 7, "shipped", at[2])]
    late = [(5, 7, "approved", at[3]), (4, 7, "canceled", at[3]), (6, 8, "created", at[1])]

    def run(rows, known=None):
        t = MarketTables.from_frames(spark, {"order_updates": spark.createDataFrame(rows, kind)})
        return _rows(history.order_status_history(t, str(tmp_path), known))

    def published():
        folder = latest_version(spark, f"{tmp_path}/{history.HISTORY}")
        return spark.read.parquet(f"{folder}/{history.CHANGES}.parquet")

    assert run(first) == [(7, "created", at[0], at[2]), (7, "shipped", at[2], None)]
    corrected = [
        (7, "approved", at[3], at[4]),
        (7, "created", at[0], at[2]),
        (7, "shipped", at[2], at[3]),
        (7, "shipped", at[4], None),
        (8, "created", at[1], None),
    ]
    assert run(late, published()) == corrected
    assert run(first[:2], published()) == corrected
    assert run(late[1:2] + first, published()) == corrected


def test_registered_history_keeps_orders_of_earlier_feeds(spark, tmp_path):
    at = [dt.datetime(2023, 5, d) for d in range(1, 4)]
    kind = "update_id bigint, order_id bigint, order_status string, status_timestamp timestamp_ntz"

    def run(place, rows):
        spark.createDataFrame(rows, kind).write.mode("overwrite").parquet(f"{tmp_path}/{place}/order_updates.parquet")
        return _rows(queries.order_status_history(spark, f"{tmp_path}/{place}"))

    first, second = (7, "created", at[0], at[1]), (7, "shipped", at[1], None)
    assert run("a", [(1, 7, "created", at[0]), (2, 7, "shipped", at[1])]) == [first, second]
    both = [first, second, (8, "created", at[2], None)]
    assert run("a", [(3, 8, "created", at[2])]) == both
    assert run("a", [(2, 7, "shipped", at[1])]) == both
    assert run("b", [(3, 8, "created", at[2])]) == both[2:]


def test_facts_keep_every_line_and_replace_the_last_table(spark, sf0001, tmp_path):
    t = MarketTables(spark, sf0001)
    for _ in range(2):
        table = facts.order_line_facts(t, str(tmp_path))
    sums = "count(*)", "sum(price)", "sum(freight_value)"
    assert table.selectExpr(*sums).first() == t.order_items.selectExpr(*sums).first()
    months = spark.read.parquet(latest_version(spark, f"{tmp_path}/order_line_facts")).select("purchase_month").distinct()
    assert months.where("purchase_month IS NULL").count() == 1


def test_exact_median(spark):
    groups = {"a": [3.0, 1.0, 2.0, 2.0], "b": [-5.5], "c": [0.25, -7.0], "d": [1.0, 1.0, 9.0, 9.0, 9.0, None]}
    df = spark.createDataFrame([(k, v) for k, vs in groups.items() for v in vs], "k string, v double")
    got = dict(tuple(r) for r in exact_median(df, "k", "v", lambda v: v.cast("int")).collect())
    assert got == {k: statistics.median([v for v in vs if v is not None]) for k, vs in groups.items()}
