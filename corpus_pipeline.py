"""From raw documents to training shards: each stage works on what the one before it kept.

Quality rules, near-duplicate removal, benchmark decontamination, mixing of sources, sharding.
Every stage's result is written as Parquet and read again, so a lost executor costs one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.llm.decontamination import find_benchmark_items
from marketlens.llm.mixing import mix_sources
from marketlens.llm.near_dedup import near_duplicates
from marketlens.llm.quality_rules import judge_quality, learn_quality
from marketlens.llm.queries import SHARDS
from marketlens.llm.sharding import number_in_order, shard_by_size
from marketlens.session import materialize


def _without(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """``docs`` but for the rejected ids; rows without an id stay.

    The ids grow with the documents, so they are joined by key at every size.
    """
    ids = rejected.select("doc_id").distinct().hint("merge")
    return docs.join(ids, "doc_id", "left_anti").select(docs.columns)


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that the quality rules reject."""
    model = learn_quality(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return _without(docs, judge_quality(docs, model).where(~F.col("kept")))


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return _without(docs, near_duplicates(docs).where(~F.col("kept")))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that contain a benchmark item."""
    return _without(docs, find_benchmark_items(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet")))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Put the documents in an order in which all sources weigh the same for as long as they last.

    Adds mixed_place, each document's place in that order, in place of such a column.
    """
    places = mix_sources(docs).select(F.col("doc_id").alias("_placed"), F.struct("slot", "row_in_block").alias("_place"))
    docs = docs.drop("mixed_place")
    placed = docs.join(places.dropDuplicates(["_placed"]), F.col("doc_id").eqNullSafe(F.col("_placed")), "left")
    return placed.repartitionByRange("_place").sortWithinPartitions("_place").select(*docs.columns, F.col("_place").alias("mixed_place"))


def shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deal the documents to training shards of near-equal bytes, each in the mixed order.

    Adds shard and slot, in place of such columns and of mixed_place.
    """
    dealt = shard_by_size(docs, SHARDS).select(F.col("doc_id").alias("_dealt"), "shard").dropDuplicates(["_dealt"])
    places = docs.select("doc_id", "mixed_place").dropDuplicates(["doc_id"]).hint("merge")
    placed = dealt.join(places, F.col("doc_id").eqNullSafe(F.col("_dealt"))).select("_dealt", "shard", "mixed_place")
    dealt = number_in_order(placed, "mixed_place", "_dealt").drop("mixed_place")
    kept = docs.drop("shard", "slot", "mixed_place")
    return kept.join(dealt, F.col("doc_id").eqNullSafe(F.col("_dealt")), "left").drop("_dealt")


STAGES = [
    ("quality rules", keep_good),
    ("near-duplicate removal", keep_one_of_each),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("source mixing", mix),
    ("sharding", shard),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder. Returns them with shard and slot."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name.replace(" ", "_"))
    return docs
