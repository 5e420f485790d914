"""A keyed table kept current from a streaming query's update-mode output.

Layout under the table folder:

* ``batches/batch=<id>`` — the updated rows of one micro-batch, staged and then
  renamed into place. A batch replayed after a restart finds its folder
  already committed and is skipped, so replays neither lose nor double-count.
* ``snapshots/upto=<id>`` — every ``COMPACT_EVERY`` batches, the whole current
  table as of that batch, written the same way.

Readers take the snapshot that ``_SNAPSHOT`` names plus the batches after it and keep, per key, the row of the newest batch — a
combinable ``max_by`` aggregation — so reading cost stays bounded by the
snapshot size and the last few batches, not by the stream's whole history.
Older folders are left in place.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketlens.sources.files import _Fs

COMPACT_EVERY = 50
NEWEST_SNAPSHOT = "_SNAPSHOT"


def _staged_write(df: DataFrame, fs: _Fs, root: str, target: str) -> None:
    staging = f"{root}/_staging-{uuid.uuid4().hex}"
    try:
        df.write.parquet(staging)
        fs.rename_new(staging, target)
    finally:
        if fs.exists(staging):
            fs.remove_own(staging)


class KeyedStateSink:
    """``foreachBatch`` target: append each batch as an idempotent folder, snapshot periodically."""

    def __init__(self, path: str, keys: list[str], schema: T.StructType, compact_every: int | None = None):
        self.path = path.rstrip("/")
        self.keys = keys
        self.schema = schema
        self.compact_every = compact_every

    def __call__(self, batch: DataFrame, batch_id: int, looked_up: Callable[[DataFrame], DataFrame] | None = None) -> None:
        spark = batch.sparkSession
        fs = _Fs(spark, self.path)
        target = f"{self.path}/batches/batch={batch_id:012d}"
        if not fs.exists(target):
            fs.mkdirs(f"{self.path}/batches")
            _staged_write(looked_up(batch) if looked_up else batch, fs, self.path, target)
        every = self.compact_every or COMPACT_EVERY
        snapshot = f"{self.path}/snapshots/upto={batch_id:012d}"
        if (batch_id + 1) % every == 0 and not fs.exists(snapshot):
            fs.mkdirs(f"{self.path}/snapshots")
            current = read_current(spark, self.path, self.keys, self.schema)
            _staged_write(current, fs, self.path, snapshot)
            pointer = f"{self.path}/_staging-{uuid.uuid4().hex}"
            fs.write_text(pointer, str(batch_id))
            fs.rename_over(pointer, f"{self.path}/{NEWEST_SNAPSHOT}")


def read_current(spark: SparkSession, path: str, keys: list[str], schema: T.StructType) -> DataFrame:
    """The current row per key: the one from the newest batch that touched the key.

    Batches are numbered without gaps, so those after the newest snapshot are found by
    name, and older folders are never listed.
    """
    fs = _Fs(spark, path)
    path = path.rstrip("/")
    pointer = f"{path}/{NEWEST_SNAPSHOT}"
    upto = int(fs.read_text(pointer)) if fs.exists(pointer) else -1
    parts = []
    if upto >= 0:
        snap = spark.read.schema(schema).parquet(f"{path}/snapshots/upto={upto:012d}")
        parts.append(snap.withColumn("batch", F.lit(upto).cast("long")))
    batches = []
    while fs.exists(found := f"{path}/batches/batch={upto + len(batches) + 1:012d}"):
        batches.append(found)
    if batches:
        with_batch = T.StructType([*schema.fields, T.StructField("batch", T.LongType())])
        parts.append(spark.read.schema(with_batch).option("basePath", f"{path}/batches").parquet(*batches))
    if not parts:
        return spark.createDataFrame([], schema)
    log = parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1])
    values = [c for c in schema.fieldNames() if c not in keys]
    latest = log.groupBy(*keys).agg(F.max_by(F.struct(*values), "batch").alias("__row"))
    return latest.select(*keys, *[F.col(f"__row.{c}").alias(c) for c in values])
