"""Loading tables and parameterised SQL over them."""

import pytest

from marketlens import load_tables
from marketlens.sources.tables import run_sql


def test_missing_location_is_an_error(spark):
    with pytest.raises(FileNotFoundError):
        load_tables(spark, "/nonexistent/marketplace")


def test_run_sql_binds_null_as_open_filter(spark, sf001):
    t = load_tables(spark, sf001)
    sql = (
        "SELECT COUNT(*) AS n FROM orders WHERE (:start IS NULL OR CAST(order_purchase_timestamp AS DATE) >= :start)"
    )
    everything = run_sql(t, sql, {"start": None}).collect()[0]["n"]
    assert everything == t.orders.count()
    import datetime as dt

    some = run_sql(t, sql, {"start": dt.date(2022, 1, 1)}).collect()[0]["n"]
    assert 0 < some < everything
