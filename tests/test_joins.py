"""Joins for skewed keys give the plain join's result, and frequent keys stay spread over the tasks."""

import pytest
from pyspark.sql import functions as F

from marketlens.operators import joins
from marketlens.operators.components import connected_components
from marketlens.operators.joins import busy_lookup, left_flag_join, left_lookup


@pytest.mark.parametrize("key_type", ["bigint", "string"])
def test_salted_joins_equal_plain_joins(spark, key_type):
    rows = [(1, "a"), (2, "b"), (None, "c"), (None, "d"), (5, "e"), (1, "f")]
    df = spark.createDataFrame(rows, "k bigint, v string").selectExpr(f"CAST(k AS {key_type}) AS k", "v")
    parents = spark.createDataFrame([(1, "one"), (5, "five"), (7, "seven")], "k bigint, name string").selectExpr(
        f"CAST(k AS {key_type}) AS k", "name"
    )
    assert {(r["v"], r["name"]) for r in left_lookup(df, parents, "k").collect()} == {
        (r["v"], r["name"]) for r in df.join(parents, "k", "left").collect()
    }
    flags = {r["v"]: r["known"] for r in left_flag_join(df, parents, "k", "known").collect()}
    assert flags == {"a": True, "b": False, "c": False, "d": False, "e": True, "f": True}


def test_rows_of_a_busy_key_stay_in_their_tasks(spark, monkeypatch):
    monkeypatch.setattr(joins, "BUSY_ROWS", 100)
    df = spark.range(0, 4000, 1, 8).selectExpr("IF(id % 4 = 0, id % 400, -1) AS k", "id")
    lookup = df.groupBy("k").agg(F.max("id").alias("last"), F.count(F.lit(1)).alias("n"))
    got = busy_lookup(df, lookup, "k", "n")
    assert got.columns == ["k", "id", "last", "n"]
    assert sorted(got.collect()) == sorted(df.join(lookup, "k").collect())
    tables_are_large = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(tables_are_large)
    spark.conf.set(tables_are_large, "-1")
    try:
        tasks, plain = (
            [r["count"] for r in x.where("k = -1").groupBy(F.spark_partition_id()).count().collect()]
            for x in (busy_lookup(df, lookup, "k", "n"), df.join(lookup, "k"))
        )
    finally:
        spark.conf.set(tables_are_large, before)
    assert tasks == [375] * 8 and plain == [3000]


def test_components_around_busy_nodes(spark, monkeypatch):
    monkeypatch.setattr(joins, "BUSY_ROWS", 5)
    # one chain of large groups, a large group of its own, and a member that is in many groups
    rows = [(n, n // 20) for n in range(200)] + [(20 * g, g - 1) for g in range(1, 10)]
    rows += [(n, 50) for n in range(300, 340)] + [(999, g) for g in range(60, 90)] + [(400 + g, g) for g in range(60, 90)]
    got = connected_components(spark.createDataFrame(rows, "member bigint, team bigint"), "member", "team").collect()
    expected = {n: 0 for n in range(200)} | {n: 300 for n in range(300, 340)} | {n: 460 for n in [999, *range(460, 490)]}
    assert len(got) == len(expected) and {r.member: r.label for r in got} == expected
