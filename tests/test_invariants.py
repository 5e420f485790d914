"""Laws the results must obey on the samples, and properties of the physical plans."""

import contextlib
import io

import pytest
from pyspark.sql import functions as F

from marketlens import queries
from marketlens.operators.ranking import global_dense_rank
from marketlens.plans import scorecard
from marketlens.sources.tables import MarketTables


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def location(request):
    from tests.conftest import data_root

    return f"{data_root()}/{request.param}"


def test_retention_counts_nest(spark, location):
    c = queries.cohort_retention(spark, location)
    bad = c.where(
        (F.col("returned_30d") > F.col("returned_60d"))
        | (F.col("returned_60d") > F.col("returned_90d"))
        | (F.col("returned_90d") > F.col("cohort_size"))
    )
    assert bad.count() == 0
    by_state = queries.cohort_retention_by_state(spark, location).groupBy("cohort_month").agg(F.sum("cohort_size").alias("s"))
    joined = c.join(by_state, c["cohort_month"].eqNullSafe(by_state["cohort_month"]))
    assert joined.where(F.col("s") != F.col("cohort_size")).count() == 0


def test_corridor_rates_add_up(spark, location):
    d = queries.delivery_corridors(spark, location)
    assert d.where(F.abs(F.col("on_time_rate_pct") + F.col("late_rate_pct") - 100) > 0.011).count() == 0


def test_calendar_law(spark, location):
    r = queries.date_range(spark, location).first()
    missing = queries.missing_days(spark, location).count()
    gaps = queries.order_gaps(spark, location).agg(F.sum("missingDays")).first()[0] or 0
    assert r["PurchaseDays"] + missing == r["calendarDays"] + 1
    assert gaps == missing


def test_duplicate_views_agree(spark, location):
    summary = {r["tableName"]: (r["duplicateKeys"], r["totalDuplicateRows"]) for r in queries.duplicate_check(spark, location).collect()}
    detail = queries.duplicated_keys(spark, location).groupBy("tableName").agg(F.count(F.lit(1)), F.sum("cnt")).collect()
    for r in detail:
        assert summary[r[0]] == (r[1], r[2])


def test_results_do_not_depend_on_partition_count(spark, location):
    t = MarketTables(spark, location)
    previous = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        a = scorecard.seller_scorecard(t).collect()
        spark.conf.set("spark.sql.shuffle.partitions", "17")
        b = scorecard.seller_scorecard(t).collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", previous)
    assert a == b


def _plan(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


def test_bucketed_rank_has_no_single_partition_window_over_rows(spark):
    df = spark.range(1000).select(F.col("id"), (F.col("id") % 97).cast("double").alias("v"))
    plan = _plan(global_dense_rank(df, "v", "r"))
    windows = [line for line in plan.splitlines() if line.startswith("Arguments:") and "windowspecdefinition" in line]
    # The row-level window is partitioned by bucket; only the per-bucket offset sum is unpartitioned.
    row_level = [w for w in windows if "row_number()" in w]
    assert row_level and all("windowspecdefinition(__bucket" in w for w in row_level)
    unpartitioned = [w for w in windows if "windowspecdefinition(__bucket" not in w]
    assert all("sum(__n" in w for w in unpartitioned)
