"""The report run: validate, analyse, summarise and publish.

One Spark application runs the whole report:

1. the validation gate (one small action); failures warn, or stop the run
   before any output when ``halt_on_failure`` is set;
2. the four analyses with the run's state and date filters — the scorecard
   follows the per-state rules, ABC and cohorts follow the date window only;
3. the state summary and chart data;
4. publication: the summary as one CSV file with a header, the ABC detail as a
   Parquet folder, the chart data as one JSON-lines file. They are staged in one
   folder that becomes the newest version at once, so no reader sees files of two
   runs, and a failed run leaves the previous version.

The scorecard and ABC results feed two outputs each; they are written once
to the shared checkpoint folder and read back, which also cuts their lineage
so a lost executor does not recompute the analyses from the raw tables.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame

from marketlens.plans.abc import abc_classification
from marketlens.plans.cohorts import cohort_retention
from marketlens.plans.delivery import delivery_corridors
from marketlens.plans.reports import state_chart_data, summary_report
from marketlens.plans.scorecard import seller_scorecard
from marketlens.plans.validation import validate
from marketlens.session import checkpoint_root, materialize
from marketlens.sources.files import publish_version, write_chart_json, write_detail_parquet, write_summary_csv
from marketlens.sources.tables import MarketTables


@dataclass
class ReportResult:
    """What a report run returns: the summary and corridors, plus where files went."""

    summary: DataFrame
    corridors: DataFrame
    checks: dict[str, bool]
    summary_path: str
    detail_path: str
    chart_path: str


def run_report(
    t: MarketTables,
    output_dir: str,
    seller_state: str | None = None,
    start_date: dt.date | str | None = None,
    end_date: dt.date | str | None = None,
    halt_on_failure: bool = False,
    **validation_options,
) -> ReportResult:
    """Run the whole report and publish its three files under ``output_dir``."""
    spark = t.spark
    checkpoint_root(spark)  # fail early when no shared checkpoint folder is configured
    checks = validate(t, halt_on_failure=halt_on_failure, **validation_options)

    scorecard = materialize(seller_scorecard(t, seller_state, start_date, end_date), "report_scorecard")
    abc = materialize(abc_classification(t, start_date, end_date), "report_abc")
    cohorts = cohort_retention(t, start_date, end_date)
    corridors = materialize(delivery_corridors(t, seller_state, start_date, end_date), "report_corridors")
    summary = materialize(summary_report(scorecard, abc, cohorts), "report_summary")
    chart = state_chart_data(scorecard)

    def write(folder: str) -> None:
        write_summary_csv(summary, f"{folder}/summary.csv")
        write_detail_parquet(abc, f"{folder}/abc_detail.parquet")
        write_chart_json(chart, f"{folder}/state_chart.json")

    version = publish_version(spark, output_dir.rstrip("/"), write)
    return ReportResult(
        summary, corridors, checks, f"{version}/summary.csv", f"{version}/abc_detail.parquet", f"{version}/state_chart.json"
    )
