"""Validation gate: four input checks that decide whether the report may run.

Each check yields one row ``(check, passed, detail)``; all four are always
evaluated (no short-circuit). The checks read Parquet metadata and a handful of
one-row aggregates, so the gate costs one small action.
"""

from __future__ import annotations

import datetime as dt
import logging
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.sources.tables import REPORT_TABLES, MarketTables

log = logging.getLogger(__name__)

# Key columns that must hold at least one non-NULL value.
KEY_COLUMNS = (
    ("order_headers", "order_id"),
    ("order_headers", "customer_id"),
    ("order_items", "order_id"),
    ("order_items", "product_id"),
    ("order_items", "seller_id"),
    ("customers", "customer_id"),
    ("products", "product_id"),
    ("sellers", "seller_id"),
)

# Minimum row counts, repeats included.
MIN_ROWS = (("order_headers", 1000), ("order_items", 1000), ("customers", 1000))

# Earliest plausible purchase date.
EARLIEST_PURCHASE = dt.date(2016, 1, 1)

CHECKS = ("tables_exist", "key_columns_not_null", "date_range", "row_counts")


def _row(spark, check: str, passed: Column | bool, detail: Column | str) -> DataFrame:
    base = spark.range(1)
    p = passed if isinstance(passed, Column) else F.lit(passed)
    d = detail if isinstance(detail, Column) else F.lit(detail)
    return base.select(F.lit(check).alias("check"), p.alias("passed"), d.alias("detail"))


def check_tables_exist(t: MarketTables, expected=REPORT_TABLES) -> DataFrame:
    """Passes when every expected table is present; extra tables are fine."""
    missing = [name for name in expected if not t.has(name)]
    detail = "all tables present" if not missing else "missing: " + ", ".join(missing)
    return _row(t.spark, "tables_exist", not missing, detail)


def check_key_columns_not_null(t: MarketTables, keys=KEY_COLUMNS) -> DataFrame:
    """Each key column needs at least one non-NULL value; a missing table or column fails."""
    frames, absent = [], []
    by_table: dict[str, list[str]] = {}
    for table, col in keys:
        by_table.setdefault(table, []).append(col)
    for table, cols in by_table.items():
        df = t.get(table)
        if df is None:
            absent += [f"{table}.{c}" for c in cols]
            continue
        present = [c for c in cols if c in df.columns]
        absent += [f"{table}.{c}" for c in cols if c not in df.columns]
        if present:
            agg = df.agg(*[F.count(c).alias(c) for c in present])
            frames += [
                agg.select(F.lit(f"{table}.{c}").alias("key"), (F.col(c) > 0).alias("ok")) for c in present
            ]
    for key in absent:
        frames.append(_row(t.spark, "", False, "").select(F.lit(key).alias("key"), F.lit(False).alias("ok")))
    allk = reduce(DataFrame.unionByName, frames)
    failed = F.array_sort(F.collect_list(F.when(~F.col("ok"), F.col("key"))))
    return allk.agg(F.bool_and("ok").alias("passed"), failed.alias("failed")).select(
        F.lit("key_columns_not_null").alias("check"),
        "passed",
        F.when(F.col("passed"), F.lit("every key column has values")).otherwise(
            F.concat(F.lit("no values in: "), F.array_join("failed", ", "))
        ).alias("detail"),
    )


FUTURE_PURCHASES = "warning: purchases after today"


def check_date_range(
    t: MarketTables, earliest: dt.date = EARLIEST_PURCHASE, today: dt.date | None = None
) -> DataFrame:
    """Fails without any purchase time or when the first is before ``earliest``.

    Purchases after ``today`` (default: the current date) only add a warning to
    the detail. A missing order table fails the check instead of raising.
    """
    orders = t.get("order_headers")
    if orders is None or "order_purchase_timestamp" not in orders.columns:
        return _row(t.spark, "date_range", False, "no order purchase times")
    today_col = F.lit(today.isoformat()).cast("date") if today else F.current_date()
    agg = orders.agg(
        F.min("order_purchase_timestamp").alias("lo"), F.max("order_purchase_timestamp").alias("hi")
    )
    floor = F.lit(earliest.isoformat()).cast("date")
    passed = F.col("lo").isNotNull() & (F.to_date("lo") >= floor)
    detail = (
        F.when(F.col("lo").isNull(), F.lit("no purchase times"))
        .when(F.to_date("lo") < floor, F.concat(F.lit("first purchase before "), floor.cast("string")))
        .otherwise(F.concat(F.lit("purchases from "), F.col("lo").cast("string"), F.lit(" to "), F.col("hi").cast("string")))
    )
    detail = F.when(
        F.to_date("hi") > today_col, F.concat(detail, F.lit(f"; {FUTURE_PURCHASES}"))
    ).otherwise(detail)
    return agg.select(F.lit("date_range").alias("check"), passed.alias("passed"), detail.alias("detail"))


def check_row_counts(t: MarketTables, minimums=MIN_ROWS) -> DataFrame:
    """orders, order_items and customers need at least the minimum rows; a missing table fails."""
    frames = []
    for table, minimum in minimums:
        df = t.get(table)
        if df is None:
            frames.append(
                _row(t.spark, "", False, "").select(F.lit(table).alias("table"), F.lit(None).cast("bigint").alias("n"),
                                                     F.lit(minimum).cast("bigint").alias("minimum"))
            )
        else:
            frames.append(
                df.agg(F.count(F.lit(1)).alias("n")).select(
                    F.lit(table).alias("table"), "n", F.lit(minimum).cast("bigint").alias("minimum")
                )
            )
    counts = reduce(DataFrame.unionByName, frames)
    ok = F.coalesce(F.col("n") >= F.col("minimum"), F.lit(False))
    text = F.concat(F.col("table"), F.lit("="), F.coalesce(F.col("n").cast("string"), F.lit("missing")))
    return counts.agg(
        F.bool_and(ok).alias("passed"), F.array_join(F.array_sort(F.collect_list(text)), ", ").alias("detail")
    ).select(F.lit("row_counts").alias("check"), "passed", "detail")


def validation_gate(
    t: MarketTables, earliest: dt.date = EARLIEST_PURCHASE, today: dt.date | None = None
) -> DataFrame:
    """The four checks as rows of (check, passed, detail)."""
    return reduce(
        DataFrame.unionByName,
        [
            check_tables_exist(t),
            check_key_columns_not_null(t),
            check_date_range(t, earliest, today),
            check_row_counts(t),
        ],
    )


class ValidationError(RuntimeError):
    """Raised when halting is requested and a check failed."""


def validate(t: MarketTables, halt_on_failure: bool = False, **kwargs) -> dict[str, bool]:
    """Run every check; warn on failures, or raise naming all failed checks when halting.

    Collects the four result rows (bounded) to make the decision.
    """
    rows = validation_gate(t, **kwargs).collect()
    results = {r["check"]: bool(r["passed"]) for r in rows}
    failed = [r for r in rows if not r["passed"]]
    for r in failed:
        log.warning("validation check %s failed: %s", r["check"], r["detail"])
    for r in rows:
        if r["passed"] and FUTURE_PURCHASES in r["detail"]:
            log.warning("validation check %s: %s", r["check"], r["detail"])
    if failed and halt_on_failure:
        raise ValidationError("validation failed: " + ", ".join(r["check"] for r in failed))
    return results
