"""The marketplace tables: names, declared schemas and loading.

A location is a folder holding one Parquet file (or folder) per table, named
``<table>.parquet``. ``MarketTables`` reads each table lazily on first use, so
a job only scans what it touches and Catalyst prunes columns and pushes
filters into each scan.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

from marketlens.sources.files import has_version, latest_version

ID = T.LongType()
TS = T.TimestampNTZType()
MONEY = T.DecimalType(12, 2)


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


# Declared schemas of the raw exports (ids bigint, timestamps without time zone,
# money decimal(12,2)). Extra columns in a file pass through.
SCHEMAS: dict[str, T.StructType] = {
    "order_headers": _schema(
        ("order_id", ID),
        ("customer_id", ID),
        ("order_status", T.StringType()),
        ("order_purchase_timestamp", TS),
        ("order_approved_at", TS),
        ("order_delivered_carrier_date", TS),
        ("order_delivered_customer_date", TS),
        ("order_estimated_delivery_date", TS),
    ),
    "order_items": _schema(
        ("order_id", ID),
        ("order_item_id", T.IntegerType()),
        ("product_id", ID),
        ("seller_id", ID),
        ("shipping_limit_date", TS),
        ("price", MONEY),
        ("freight_value", MONEY),
    ),
    "customers": _schema(
        ("customer_id", ID),
        ("customer_unique_id", ID),
        ("customer_zip_code_prefix", T.StringType()),
        ("customer_city", T.StringType()),
        ("customer_state", T.StringType()),
    ),
    "sellers": _schema(
        ("seller_id", ID),
        ("seller_zip_code_prefix", T.StringType()),
        ("seller_city", T.StringType()),
        ("seller_state", T.StringType()),
    ),
    "products": _schema(
        ("product_id", ID),
        ("product_category_name", T.StringType()),
        ("product_name_length", T.IntegerType()),
        ("product_description_length", T.IntegerType()),
        ("product_photos_qty", T.IntegerType()),
        ("product_weight_g", T.IntegerType()),
        ("product_length_cm", T.IntegerType()),
        ("product_height_cm", T.IntegerType()),
        ("product_width_cm", T.IntegerType()),
    ),
    "category_translation": _schema(
        ("product_category_name", T.StringType()),
        ("product_category_name_english", T.StringType()),
    ),
    "order_reviews": _schema(
        ("review_id", ID),
        ("order_id", ID),
        ("review_score", T.IntegerType()),
        ("review_comment_title", T.StringType()),
        ("review_comment_message", T.StringType()),
        ("review_creation_date", TS),
        ("review_answer_timestamp", TS),
    ),
    "order_payments": _schema(
        ("order_id", ID),
        ("payment_sequential", T.IntegerType()),
        ("payment_type", T.StringType()),
        ("payment_installments", T.IntegerType()),
        ("payment_value", MONEY),
    ),
    "geolocation": _schema(
        ("geolocation_zip_code_prefix", T.StringType()),
        ("geolocation_lat", T.DoubleType()),
        ("geolocation_lng", T.DoubleType()),
        ("geolocation_city", T.StringType()),
        ("geolocation_state", T.StringType()),
    ),
    "order_updates": _schema(
        ("update_id", ID),
        ("order_id", ID),
        ("order_status", T.StringType()),
        ("status_timestamp", TS),
        ("ingested_at", TS),
        ("order_delivered_customer_date", TS),
        ("order_estimated_delivery_date", TS),
    ),
}

# The nine tables the report reads, in the order the validation gate lists them.
REPORT_TABLES = (
    "order_headers",
    "order_items",
    "customers",
    "sellers",
    "products",
    "category_translation",
    "order_reviews",
    "order_payments",
    "geolocation",
)

# Report labels of the tables (camelCase, as the profiles print them).
TABLE_LABELS = {
    "category_translation": "categoryTranslation",
    "customers": "customers",
    "geolocation": "geolocation",
    "order_items": "orderItems",
    "order_payments": "orderPayments",
    "order_reviews": "orderReviews",
    "order_headers": "orders",
    "products": "products",
    "sellers": "sellers",
}


class MarketTables:
    """Name → DataFrame mapping over a folder of Parquet tables or given frames.

    ``tables.orders`` is the order header table (``order_headers``); every other
    table is reached by its file name, e.g. ``tables["order_items"]``.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str | None = None,
        frames: Mapping[str, DataFrame] | None = None,
        database: str | None = None,
    ):
        self.spark = spark
        self.location = location.rstrip("/") if location else None
        self.database = database
        self._frames: dict[str, DataFrame] = dict(frames or {})
        self._missing: set[str] = set()

    @classmethod
    def from_frames(cls, spark: SparkSession, frames: Mapping[str, DataFrame]) -> MarketTables:
        return cls(spark, None, frames)

    @classmethod
    def from_catalog(cls, spark: SparkSession, database: str) -> MarketTables:
        """Tables (or views) of a catalog database, e.g. the bucketed ones published by
        :func:`marketlens.plans.curation.publish_bucketed_tables`; bucketing then lets
        joins on order_id run without a shuffle."""
        return cls(spark, None, None, database)

    def path(self, name: str) -> str:
        if self.location is None:
            raise KeyError(name)
        return f"{self.location}/{name}.parquet"

    def has(self, name: str) -> bool:
        """Whether the table exists (reads only Parquet metadata)."""
        try:
            self[name]
            return True
        except KeyError:
            return False

    def __getitem__(self, name: str) -> DataFrame:
        if name in self._frames:
            return self._frames[name]
        if name in self._missing or (self.location is None and self.database is None):
            raise KeyError(name)
        if self.database is not None:
            if not self.spark.catalog.tableExists(f"{self.database}.{name}"):
                self._missing.add(name)
                raise KeyError(name)
            df = self.spark.table(f"{self.database}.{name}")
            self._frames[name] = df
            return df
        try:
            df = self.spark.read.parquet(self.path(name))
        except AnalysisException as err:
            self._missing.add(name)
            raise KeyError(name) from err
        self._frames[name] = df
        return df

    def get(self, name: str) -> DataFrame | None:
        try:
            return self[name]
        except KeyError:
            return None

    @property
    def orders(self) -> DataFrame:
        return self["order_headers"]

    @property
    def order_items(self) -> DataFrame:
        return self["order_items"]

    @property
    def customers(self) -> DataFrame:
        return self["customers"]

    @property
    def sellers(self) -> DataFrame:
        return self["sellers"]

    @property
    def products(self) -> DataFrame:
        return self["products"]

    @property
    def category_translation(self) -> DataFrame:
        return self["category_translation"]

    @property
    def order_reviews(self) -> DataFrame:
        return self["order_reviews"]

    @property
    def order_payments(self) -> DataFrame:
        return self["order_payments"]

    @property
    def geolocation(self) -> DataFrame:
        return self["geolocation"]

    @property
    def order_updates(self) -> DataFrame:
        return self["order_updates"]

    def with_frames(self, **frames: DataFrame) -> MarketTables:
        """A copy with some tables replaced (e.g. a deduplicated or curated version)."""
        merged = MarketTables(self.spark, self.location, {**self._frames, **frames}, self.database)
        merged._missing = set(self._missing) - set(frames)
        return merged


def load_tables(spark: SparkSession, location: str) -> MarketTables:
    """Open the marketplace tables under ``location``; a missing folder is an error.

    ``location`` may also hold published sets of tables: then the newest set is opened.
    """
    jvm_path = spark._jvm.org.apache.hadoop.fs.Path(location)
    fs = jvm_path.getFileSystem(spark._jsc.hadoopConfiguration())
    if not fs.exists(jvm_path):
        raise FileNotFoundError(location)
    return MarketTables(spark, latest_version(spark, location) if has_version(spark, location) else location)


def run_sql(t: MarketTables, sql: str, args: dict | None = None) -> DataFrame:
    """Run Spark SQL over the marketplace tables with bound, nullable parameters.

    Every table the text names is registered as a temporary view under its file
    name (``order_headers`` is also reachable as ``orders``). Parameters use
    ``:name`` markers; a None value binds SQL NULL, so ``:start IS NULL OR ...``
    works as an optional filter and constant folding removes it.
    """
    import re

    words = set(re.findall(r"[A-Za-z_][A-Za-z0-9_]*", sql))
    for name in [*SCHEMAS, "orders"]:
        if name in words:
            df = t.orders if name == "orders" else t.get(name)
            if df is not None:
                df.createOrReplaceTempView(name)
    return t.spark.sql(sql, args=args or {})
