"""The corpus operators over the tables of one folder, with the parameters used in production."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.llm.decontamination import find_benchmark_items
from marketlens.llm.labelled import held_out
from marketlens.llm.mixing import mix_sources
from marketlens.llm.near_dedup import near_duplicates
from marketlens.llm.page_text import extract_page_text
from marketlens.llm.quality_ranking import learn_ranking, rank_quality
from marketlens.llm.quality_rules import judge_quality, learn_quality
from marketlens.llm.repeated_passages import remove_repeated_passages
from marketlens.llm.sharding import shard_by_size
from marketlens.llm.source_divergence import source_divergence
from marketlens.llm.toxicity import learn_toxicity, score_toxicity
from marketlens.llm.warc import read_records, write_archives
from marketlens.session import fresh_dir, output_root

SHARDS = 40
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _led_by(rows: DataFrame, *columns: str) -> DataFrame:
    """The same columns with doc_id and these in front."""
    first = ["doc_id", *columns]
    return rows.select(*first, *(c for c in rows.columns if c not in first))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that contain a benchmark item, with the place and similarity of the passage."""
    return find_benchmark_items(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """All documents dealt to 40 shards of near-equal bytes."""
    dealt = shard_by_size(_table(spark, folder, "documents"), SHARDS)
    dealt = dealt.withColumn("law", F.lit("bytes")).withColumn("grown_shard", F.lit(None).cast("int"))
    return dealt.select("doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard")


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents whose sets of four-word shingles are 80 % alike."""
    return near_duplicates(_table(spark, folder, "documents"), shingle=4, percent=80)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Every document judged by fixed rules and the learned quality model."""
    docs = _table(spark, folder, "documents")
    return _led_by(judge_quality(docs, learn_quality(docs, _table(spark, folder, "labels"))), *COUNTS, "base_failed", "kept")


def source_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """The place of every document in a mixture where all sources weigh the same."""
    return mix_sources(_table(spark, folder, "documents"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every web page."""
    return extract_page_text(_table(spark, folder, "pages")).withColumn("n_chars", F.length("text").cast("long"))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity scores of all documents, with the labels and similarities of the nearest examples."""
    docs = _table(spark, folder, "documents")
    scored = score_toxicity(docs, learn_toxicity(docs, _table(spark, folder, "labels"))).withColumn("held_out", held_out())
    return _led_by(scored, "held_out", "score", "predicted")


def document_ranking(spark: SparkSession, folder: str) -> DataFrame:
    """Quality scores of all documents, learned from preferences between labelled ones."""
    docs = _table(spark, folder, "documents")
    scored = rank_quality(docs, learn_ranking(docs, _table(spark, folder, "labels"))).withColumn("held_out", held_out())
    return _led_by(scored, "held_out", "score", "predicted")


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """How many words each document loses as repeats of earlier passages, and a digest of the words it keeps."""
    cleaned = remove_repeated_passages(_table(spark, folder, "documents"))
    return cleaned.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


def divergence_of_sources(spark: SparkSession, folder: str) -> DataFrame:
    """How far the sources of each language differ in their words, and the terms that set each apart."""
    return source_divergence(_table(spark, folder, "documents"))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Every web page written to WARC archives and read back, equal payloads stored once."""
    return read_records(write_archives(_table(spark, folder, "pages"), fresh_dir(output_root(spark), "archives")))
