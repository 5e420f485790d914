"""How far the sources of each language differ in the words they use.

A language's vocabulary is every term in enough of its documents, without a limit on its size. ``CountVectorizer``
turns every document into an exact sparse vector of term counts; one model holds the terms of all languages, and counts
of terms that a document's language does not keep are dropped afterwards. Vectors are
summed per language and source, and two sources are compared on their sums: terms that both have meet in a join, and
what a source has alone is added from the number of terms per count, so absent terms cost nothing.

Texts are split into terms a slice at a time over Arrow buffers, which takes far less time than replacing and splitting
every text as a string.

The driver and every executor hold the vocabulary, the terms found in ``min_docs`` documents of their language. It
grows far slower than the documents (320,000 terms in 0.9 GB of text): raise ``min_docs`` for corpora of many terabytes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.feature import CountVectorizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlens.llm.words import NO_LETTER, Texts, text_slices
from marketlens.session import materialize

#: Added to every count, so that an absent term has a share above zero.
PRIOR = 2
#: Shares are whole parts of this, so that all sums are exact.
PARTS = 1_000_000_000


def _terms(texts: Texts) -> tuple[pa.Array, np.ndarray]:
    """All terms of a slice in order, with A-Z in lower case, and the index of each text's first term.

    Terms are runs of ASCII letters and of characters beyond ASCII.
    """
    texts = texts.lowered()
    starts, ends, bounds = texts.word_bounds(NO_LETTER)
    offsets = np.concatenate([[0], np.cumsum(ends - starts)]).astype(np.int32)
    letters = texts.data[~NO_LETTER[texts.data]]
    return pa.StringArray.from_buffers(len(starts), pa.py_buffer(offsets), pa.py_buffer(letters)), bounds


def _split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The terms of every document."""
    for batch in batches:
        for texts in text_slices(batch["text"]):
            terms, bounds = _terms(texts)
            rows = batch.slice(texts.first, len(texts))
            lists = pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), terms)
            yield pa.record_batch([rows["lang"], rows["source"], lists], ["lang", "source", "terms"])


def _distinct(numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The different numbers in order, and how often each occurs."""
    numbers = np.sort(numbers)
    first = np.flatnonzero(np.diff(numbers, prepend=-1))
    return numbers[first], np.diff(first, append=len(numbers))


def _document_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """In how many documents of each language a term occurs, per slice."""
    for batch in batches:
        for texts in text_slices(batch["text"]):
            terms, bounds = _terms(texts)
            terms = terms.dictionary_encode()
            size = max(len(terms.dictionary), 1)
            langs = batch["lang"].slice(texts.first, len(texts)).dictionary_encode()
            once = _distinct(np.repeat(np.arange(len(texts)), np.diff(bounds)) * size + terms.indices.to_numpy())[0]
            document, term = np.divmod(once, size)
            found, docs = _distinct(langs.indices.to_numpy()[document] * np.int64(size) + term)
            lang, term = np.divmod(found, size)
            columns = [langs.dictionary.take(pa.array(lang)), terms.dictionary.take(pa.array(term)), pa.array(docs, pa.int64())]
            yield pa.record_batch(columns, ["lang", "term", "docs"])


def _term_counts(docs: DataFrame, min_docs: int) -> tuple[DataFrame, DataFrame]:
    """Occurrences of each kept term per language and source, and the vocabulary as (lang, term)."""
    # documents per term are counted before the shuffle, in far less time than a fit over all documents takes
    found = docs.select("text", "lang").mapInArrow(_document_counts, "lang string, term string, docs long")
    found = found.groupBy("lang", "term").agg(F.sum("docs").alias("docs"))
    kept = materialize(found.where(F.col("docs") >= min_docs).select("lang", "term"), "divergence_terms")
    # one more, empty term: a vocabulary may not be empty
    own = kept.select("lang", "term", F.array("term").alias("terms"))
    fitted = own.select("terms").unionByName(docs.sparkSession.range(1).select(F.array(F.lit("")).alias("terms")))
    model = CountVectorizer(inputCol="terms", outputCol="counts", minDF=1, vocabSize=2**31 - 1).fit(fitted)
    vector = F.unwrap_udt("counts")
    vectors = model.transform(docs.mapInArrow(_split, "lang string, source string, terms array<string>"))
    pairs = F.explode(F.arrays_zip(vector["indices"].alias("at"), vector["values"].alias("n"))).alias("pair")
    each = vectors.select("lang", "source", pairs).select("lang", "source", "pair.*")
    sums = each.groupBy("lang", "source", "at").agg(F.sum(F.col("n").cast("long")).alias("n"))
    numbers = model.transform(own).select("lang", "term", vector["indices"][0].alias("at"))
    return sums.join(numbers, ["lang", "at"]), kept


def _share(n: str | int, total: str) -> Column:
    """A term's share in whole parts, from its count and the sum of all counts with their priors."""
    # decimals: counts times PARTS exceed 64 bits in large corpora
    return F.expr(f"1 + CAST({n} + {PRIOR} AS DECIMAL(19, 0)) * {PARTS} div CAST({total} AS DECIMAL(20, 0))")


def _gap(p: str, q: str) -> Column:
    """The triangular discrimination of two shares, rounded down."""
    return F.expr(f"({p} - {q}) * ({p} - {q}) div ({p} + {q})")


def _pair_values(counts: DataFrame, groups: DataFrame) -> DataFrame:
    """For each two sources of a language, the sum of their gaps over the whole vocabulary."""
    x, y = groups.alias("x"), groups.alias("y")
    pairs = x.join(y, F.expr("x.lang = y.lang AND x.source < y.source")).select(
        "x.lang", F.col("x.source").alias("a"), F.col("y.source").alias("b"), F.col("x.none").alias("none_a"), F.col("y.none").alias("none_b"), "x.terms"
    )
    # as if no term occurred in either
    parts = [pairs.select("lang", "a", "b", (F.coalesce("terms", F.lit(0)) * F.coalesce(_gap("none_a", "none_b"), F.lit(0))).alias("value"))]
    # what the terms of one add while the other has none of them
    same = counts.groupBy("lang", "source", "p").agg(F.count(F.lit(1)).alias("m"))
    for own, other in (("a", "b"), ("b", "a")):
        added = F.col("m") * (_gap("p", f"none_{other}") - _gap("none_a", "none_b"))
        parts.append(pairs.join(same.withColumnRenamed("source", own), ["lang", own]).select("lang", "a", "b", added.alias("value")))
    # and what changes where both have the term
    x, y = counts.alias("x"), counts.alias("y")
    both = _gap("x.p", "y.p") - _gap("x.p", "y.none") - _gap("x.none", "y.p") + _gap("x.none", "y.none")
    met = x.join(y, F.expr("x.lang = y.lang AND x.at = y.at AND x.source < y.source"))
    parts.append(met.select("x.lang", F.col("x.source").alias("a"), F.col("y.source").alias("b"), both.alias("value")))
    sums = [part.groupBy("lang", "a", "b").agg(F.sum("value").alias("value")) for part in parts]
    every = sums[0]
    for more in sums[1:]:
        every = every.unionByName(more)
    values = every.groupBy("lang", "a", "b").agg(F.sum("value").alias("value"))
    way = [F.struct(F.col(x).alias("source"), F.col(y).alias("item")) for x, y in (("a", "b"), ("b", "a"))]
    return values.select("lang", F.explode(F.array(way)).alias("way"), "value").select("lang", "way.*", "value")


def source_divergence(docs: DataFrame, min_docs: int = 10, top: int = 10) -> DataFrame:
    """Compare the sources of each language with each other, and name the terms that set each one apart.

    ``docs`` needs text, lang and source; other columns are ignored and NULL counts as empty. Terms are runs of letters
    with A-Z in lower case; a language keeps those in at least ``min_docs`` of its documents. Returns lang, source, part,
    item, value and rank, the largest value first and equal ones by item. Part ``pair`` has every other source of the
    language and how far it is from this one, from 0; sources without kept terms are compared too. Part ``term`` has the
    ``top`` terms that the source uses more than its language does. Repeated rows count as often as they occur. An empty
    table gives no rows, and a language of one source no pairs.
    """
    docs = docs.select(*(F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("text", "lang", "source")))
    counts, vocabulary = _term_counts(docs, min_docs)
    counts = materialize(counts, "divergence_counts")
    sizes = vocabulary.groupBy("lang").agg(F.count(F.lit(1)).alias("terms"))
    sums = counts.groupBy("lang", "source").agg(F.sum("n").alias("n"))
    groups = docs.select("lang", "source").distinct().join(sums, ["lang", "source"], "left").join(sizes, "lang", "left")
    groups = groups.withColumn("total", F.coalesce("n", F.lit(0)) + 2 * F.col("terms")).withColumn("none", _share(0, "total"))
    groups = materialize(groups.select("lang", "source", "terms", "total", "none"), "divergence_groups")
    known = counts.join(groups, ["lang", "source"]).withColumn("p", _share("n", "total"))
    known = materialize(known.select("lang", "source", "at", "term", "n", "p", "none"), "divergence_shares")

    pairs = _pair_values(known, groups).withColumn("part", F.lit("pair"))
    whole = sums.groupBy("lang").agg(F.sum("n").alias("n")).join(sizes, "lang").select("lang", (F.col("n") + 2 * F.col("terms")).alias("total"))
    usual = known.groupBy("lang", "at").agg(F.sum("n").alias("n")).join(whole, "lang").select("lang", "at", _share("n", "total").alias("q"))
    terms = known.join(usual, ["lang", "at"]).where("p > q").select("lang", "source", F.col("term").alias("item"), _gap("p", "q").alias("value"))
    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    best = terms.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top).withColumn("part", F.lit("term"))
    columns = ["lang", "source", "part", "item", "value", "rank"]
    return pairs.withColumn("rank", F.row_number().over(order)).select(columns).unionByName(best.select(columns))
