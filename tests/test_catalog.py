"""Bucketed catalog tables: same results as the Parquet folder, without the order_id shuffle."""

import contextlib
import io
import uuid

from marketlens.plans import curation, scorecard
from marketlens.sources.tables import MarketTables


def _plan(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain()
    return buf.getvalue()


def test_bucketed_tables_give_same_scorecard_without_order_shuffle(spark, sf001):
    database = f"marketlens_{uuid.uuid4().hex[:8]}"
    counts = {r["table_name"]: r for r in curation.publish_bucketed_tables(MarketTables(spark, sf001), database, buckets=8).collect()}
    assert counts["order_items"]["bucketed"] and not counts["sellers"]["bucketed"]
    by_path = MarketTables(spark, sf001)
    by_catalog = MarketTables.from_catalog(spark, database)
    assert counts["order_items"]["rows_written"] == by_path.order_items.count()
    assert scorecard.seller_scorecard(by_catalog).collect() == scorecard.seller_scorecard(by_path).collect()

    previous = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = _plan(scorecard.seller_order_pairs(by_catalog))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", previous)
    assert "Bucketed: true" in plan
    assert "SortMergeJoin" in plan and "Exchange" not in plan
