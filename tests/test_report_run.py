"""The report run: gate, outputs written whole, replaced on a rerun."""

import csv
import datetime as dt
import glob
import json
import os
import tempfile

import pytest

from marketlens.plans import run
from marketlens.plans.delivery import delivery_corridors
from marketlens.plans.validation import ValidationError
from marketlens.sources.files import latest_version
from marketlens.sources.tables import MarketTables
from tests.hand_fixture import hand_tables


def test_run_writes_and_replaces_outputs(spark, sf001):
    out = tempfile.mkdtemp(prefix="report-")
    t = MarketTables(spark, sf001)
    first = run.run_report(t, out)
    summary = first.summary.collect()
    with open(first.summary_path, newline="") as f:
        lines = list(csv.DictReader(f))
    assert [r["seller_state"] for r in lines] == [r["seller_state"] or "" for r in summary]
    revenues = [float(r["state_total_revenue"]) for r in lines]
    assert revenues == sorted(revenues, reverse=True)
    with open(first.chart_path) as f:
        chart = [json.loads(line) for line in f]
    assert sum(r["seller_count"] for r in chart) == t.sellers.count()
    tiers = spark.read.parquet(first.detail_path).groupBy("abc_tier").count().collect()
    assert {r["abc_tier"]: r["count"] for r in tiers}["A"] == summary[0]["abc_a_products"]
    expected = delivery_corridors(t)
    assert first.corridors.exceptAll(expected).isEmpty() and first.corridors.count() == expected.count()

    # A second run publishes complete new outputs in place of the first.
    second = run.run_report(t, out, seller_state="CB", start_date=dt.date(2022, 1, 1), end_date=dt.date(2022, 12, 31))
    with open(second.summary_path, newline="") as f:
        states = [r["seller_state"] for r in csv.DictReader(f)]
    assert states == ["CB"]
    assert os.path.dirname(second.detail_path) == latest_version(spark, out)
    assert not glob.glob(os.path.join(out, "_staging-*"))


def test_halting_run_stops_before_output(spark):
    out = tempfile.mkdtemp(prefix="report-")
    with pytest.raises(ValidationError, match="row_counts"):
        run.run_report(hand_tables(spark), out, halt_on_failure=True, today=dt.date(2020, 1, 1))
    assert os.listdir(out) == []
