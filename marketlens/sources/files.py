"""Atomic publication of report files on any Hadoop-compatible file system.

Outputs are first written completely into a fresh staging folder that this
run creates, then moved into place with one rename, so a reader never sees a
partial or mixed output and a run restarted after a failure simply publishes
again:

* single files (the summary CSV, the chart JSON) replace the previous file by an
  overwriting rename;
* folders, and sets of files or tables that belong together, are published as a
  new version folder followed by an atomic switch of the ``_LATEST`` pointer file.

Only the staging folders made by the current run are ever removed.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

LATEST = "_LATEST"


class _Fs:
    def __init__(self, spark: SparkSession, path: str):
        self.jvm = spark._jvm
        self.gateway = spark.sparkContext._gateway
        self.conf = spark._jsc.hadoopConfiguration()
        self.Path = self.jvm.org.apache.hadoop.fs.Path
        self.fs = self.Path(path).getFileSystem(self.conf)

    def path(self, p: str):
        return self.Path(p)

    def exists(self, p: str) -> bool:
        return self.fs.exists(self.Path(p))

    def mkdirs(self, p: str) -> None:
        self.fs.mkdirs(self.Path(p))

    def list(self, p: str) -> list[str]:
        return [s.getPath().toString() for s in self.fs.listStatus(self.Path(p))]

    def rename_over(self, src: str, dst: str) -> None:
        """Rename ``src`` to ``dst``, atomically replacing an existing file ``dst``."""
        fc = self.jvm.org.apache.hadoop.fs.FileContext.getFileContext(self.Path(dst).toUri(), self.conf)
        opts = self.jvm.org.apache.hadoop.fs.Options.Rename
        arr = self.gateway.new_array(opts, 1)
        arr[0] = opts.OVERWRITE
        fc.rename(self.Path(src), self.Path(dst), arr)

    def rename_new(self, src: str, dst: str) -> None:
        """Rename ``src`` to a ``dst`` that does not exist yet."""
        if not self.fs.rename(self.Path(src), self.Path(dst)):
            raise RuntimeError(f"could not publish {dst}")

    def remove_own(self, p: str) -> None:
        """Remove a staging folder created by this run."""
        self.fs.delete(self.Path(p), True)

    def read_text(self, p: str) -> str:
        stream = self.fs.open(self.Path(p))
        try:
            reader = self.jvm.java.io.BufferedReader(self.jvm.java.io.InputStreamReader(stream, "UTF-8"))
            return reader.readLine() or ""
        finally:
            stream.close()

    def write_text(self, p: str, text: str) -> None:
        out = self.fs.create(self.Path(p), True)
        try:
            out.write(bytearray(text.encode("utf-8")))
        finally:
            out.close()


def _parent(path: str) -> str:
    return path.rstrip("/").rsplit("/", 1)[0]


def publish_file(df: DataFrame, path: str, fmt: str, **options) -> str:
    """Write ``df`` as exactly one file at ``path`` (CSV with header, JSON lines, ...).

    The caller bounds the data (one partition is written). Row order follows the
    DataFrame's own ordering.
    """
    spark = df.sparkSession
    fs = _Fs(spark, path)
    parent = _parent(path)
    fs.mkdirs(parent)
    staging = f"{parent}/_staging-{uuid.uuid4().hex}"
    try:
        df.coalesce(1).write.format(fmt).options(**options).save(staging)
        parts = [p for p in fs.list(staging) if p.rsplit("/", 1)[-1].startswith("part-")]
        if len(parts) != 1:
            raise RuntimeError(f"expected one output file, found {len(parts)}")
        fs.rename_over(parts[0], path)
    finally:
        if fs.exists(staging):
            fs.remove_own(staging)
    return path


def publish_version(spark: SparkSession, path: str, write: Callable[[str], object]) -> str:
    """Let ``write`` fill a staging folder, make it a new version under ``path`` and point ``_LATEST`` at it.

    Everything in the folder becomes current at once; a failure leaves the version before it.
    """
    fs = _Fs(spark, path)
    fs.mkdirs(path)
    version = f"v-{uuid.uuid4().hex}"
    staging = f"{path}/_staging-{version}"
    try:
        write(staging)
        fs.rename_new(staging, f"{path}/{version}")
        pointer = f"{path}/_staging-{version}.pointer"
        fs.write_text(pointer, version)
        fs.rename_over(pointer, f"{path}/{LATEST}")
    finally:
        for leftover in (staging, f"{path}/_staging-{version}.pointer"):
            if fs.exists(leftover):
                fs.remove_own(leftover)
    return f"{path}/{version}"


def publish_folder(writer: DataFrameWriter, spark: SparkSession, path: str, fmt: str) -> str:
    """Write a folder output as a new version under ``path`` and point ``_LATEST`` at it."""
    return publish_version(spark, path, writer.format(fmt).save)


def publish_set(tables: Mapping[str, DataFrame], spark: SparkSession, path: str) -> str:
    """Publish several tables together, as ``<name>.parquet`` in one new version under ``path``."""

    def write(folder: str) -> None:
        for name, df in tables.items():
            df.write.parquet(f"{folder}/{name}.parquet")

    return publish_version(spark, path, write)


def latest_version(spark: SparkSession, path: str) -> str:
    """Folder of the most recently published version under ``path``."""
    fs = _Fs(spark, path)
    return f"{path.rstrip('/')}/{fs.read_text(f'{path}/{LATEST}').strip()}"


def has_version(spark: SparkSession, path: str) -> bool:
    """Whether a version was ever published under ``path``."""
    fs = _Fs(spark, path)
    return fs.exists(f"{path.rstrip('/')}/{LATEST}")


def write_summary_csv(summary: DataFrame, path: str) -> str:
    """The state summary as one CSV file with a header, highest state revenue first."""
    ordered = summary.orderBy(
        summary["state_total_revenue"].desc_nulls_last(), summary["seller_state"].asc_nulls_first()
    )
    return publish_file(ordered, path, "csv", header="true")


def write_detail_parquet(detail: DataFrame, path: str) -> str:
    """The ABC detail as a Parquet folder at ``path``, which must not exist yet."""
    detail.write.parquet(path)
    return path


def write_chart_json(chart: DataFrame, path: str) -> str:
    """The per-state chart data as one JSON-lines file (one record per state)."""
    return publish_file(chart, path, "json")
