"""The bucketed global rank and running total equal their single-window forms."""

from decimal import Decimal

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F

from marketlens.operators.ranking import global_dense_rank, global_running_total

values = st.lists(
    st.tuples(st.sampled_from(["a", "b", None]), st.one_of(st.none(), st.integers(-10**6, 10**9))),
    min_size=0,
    max_size=60,
)


@settings(max_examples=15, deadline=None)
@given(values)
def test_dense_rank_matches_window(spark, rows):
    df = spark.createDataFrame([(i, g, None if v is None else v / 7.0) for i, (g, v) in enumerate(rows)],
                               "id int, g string, v double")
    got = {r["id"]: r["r"] for r in global_dense_rank(df, "v", "r", partition_by=["g"]).collect()}
    w = Window.partitionBy("g").orderBy(F.col("v").desc_nulls_last())
    want = {r["id"]: r["r"] for r in df.withColumn("r", F.dense_rank().over(w)).collect()}
    assert got == want


@settings(max_examples=15, deadline=None)
@given(values)
def test_running_total_matches_range_frame(spark, rows):
    df = spark.createDataFrame(
        [(i, None if v is None else Decimal(v) / 100) for i, (_, v) in enumerate(rows)], "id int, v decimal(20,2)"
    )
    got = {r["id"]: (r["run"], r["tot"]) for r in global_running_total(df, "v", "v", "run", "tot").collect()}
    w = Window.orderBy(F.col("v").desc_nulls_last())
    want = {
        r["id"]: (r["run"], r["tot"])
        for r in df.select("id", F.sum("v").over(w).alias("run"), F.sum("v").over(Window.partitionBy()).alias("tot")).collect()
    }
    assert got == want
