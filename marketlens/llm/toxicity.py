"""Toxicity by the nearest labelled examples under exact TF-IDF cosine.

The vocabulary is the words that occur with one label far more often than chance allows. Their document
frequencies are counted over all documents. Labelled examples lie in an inverted index that is cut into
blocks. For each word and block the index keeps the largest weight, which bounds the similarity of every
example in a block. Blocks are read from the highest bound down until no other can hold a nearer example, so
the nearest ones are exact. They vote by similarity, and the votes are calibrated on the examples
themselves, each judged without its own vote.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.llm.labelled import PER_LABEL, SAMPLE_SLICE, calibration, examples, sigmoid
from marketlens.llm.words import NO_LETTER, Texts, text_slices

NEIGHBOURS = 15
_BLOCK = 64
_EVIDENCE = "array<struct<label: int, similarity: double>>"


def _word_counts(texts: Texts) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Each text's distinct words, as hashes, and how often they occur."""
    low = texts.lowered()
    start, end, bounds = low.word_bounds(NO_LETTER)
    words = low.hashes(start, end)
    for i in range(len(texts)):
        yield np.unique(words[bounds[i] : bounds[i + 1]], return_counts=True)


def _chosen_words(counts: list, y: np.ndarray) -> np.ndarray:
    """Words whose spread over the labels chance would not give even one of, sorted."""
    every = np.concatenate([c[0] for c in counts])
    words, index = np.unique(every, return_inverse=True)
    label = np.repeat(y, [len(c[0]) for c in counts])
    with_1 = np.bincount(index[label == 1], minlength=len(words)).astype(float)
    with_0 = np.bincount(index[label == 0], minlength=len(words)).astype(float)
    n1, n0 = y.sum(), (1 - y).sum()
    a, b, c, d = with_1, with_0, n1 - with_1, n0 - with_0
    chi = (a * d - b * c) ** 2 * (n1 + n0) / np.maximum((a + b) * (c + d) * n1 * n0, 1e-9)
    least = 2 * np.log(max(len(words), 2)) + 5
    return words[chi >= least]


@dataclass
class Index:
    """Labelled examples by word: weights in blocks of examples, and each block's largest weight."""

    words: np.ndarray
    idf: np.ndarray
    labels: np.ndarray
    votes: np.ndarray  # how many labelled documents an example stands for
    blocks: list[dict[int, tuple[np.ndarray, np.ndarray]]]  # per word: block -> examples and weights
    largest: np.ndarray  # [word, block]
    slope: float = 1.0
    offset: float = 0.0
    none: float = 0.0  # score of a text without any of the words

    def vector(self, words: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """A text's known words and their TF-IDF weights, of length 1."""
        at = np.searchsorted(self.words, words)
        known = np.flatnonzero(np.append(self.words, np.uint64(0))[at] == words) if len(self.words) else []
        at = at[known].astype(int)
        weight = (1 + np.log(counts[known])) * self.idf[at]
        return at, weight / max(np.sqrt((weight**2).sum()), 1e-12)

    def nearest(self, at: np.ndarray, weight: np.ndarray, k: int, skip: int = -1) -> tuple[np.ndarray, np.ndarray]:
        """The ``k`` most similar examples, the earlier of equal ones first, and their similarities."""
        bound = weight @ self.largest[at]
        found, near = np.zeros(0, int), np.zeros(0)
        for block in np.argsort(-bound, kind="stable"):
            if bound[block] <= 0 or (len(near) == k and bound[block] < near[-1] - 1e-12):
                break
            similar = np.zeros(_BLOCK)
            for word, own in zip(at, weight, strict=True):
                if block in self.blocks[word]:
                    where, other = self.blocks[word][block]
                    similar[where] += own * other
            hit = np.flatnonzero(similar)
            example = hit + block * _BLOCK
            hit, example = hit[example != skip], example[example != skip]
            found, near = np.append(found, example), np.append(near, similar[hit])
            order = np.lexsort((found, -np.round(near, 12)))[:k]
            found, near = found[order], near[order]
        return found, near

    def vote(self, found: np.ndarray, near: np.ndarray) -> float:
        """Log-odds of label 1 among the nearest examples, weighted by similarity; one vote for each label is given."""
        share = self.votes.sum() and (self.votes * self.labels).sum() / self.votes.sum()
        mass = near * self.votes[found]
        mean = self.votes.mean()
        return float(np.log(((mass * self.labels[found]).sum() + share * mean) / ((mass * (1 - self.labels[found])).sum() + (1 - share) * mean)))

    def score(self, words: np.ndarray, counts: np.ndarray, k: int) -> tuple[float, np.ndarray, np.ndarray]:
        at, weight = self.vector(words, counts)
        found, near = self.nearest(at, weight, k) if len(at) else (np.zeros(0, int), np.zeros(0))
        if not len(found):
            return self.none, found, near
        return float(sigmoid(self.slope * self.vote(found, near) + self.offset)), found, near


def _document_counts(batches: Iterator[pa.RecordBatch], words: np.ndarray) -> Iterator[pa.RecordBatch]:
    """In how many texts each word occurs."""
    total = np.zeros(len(words) + 1, np.int64)
    n = 0
    for batch in batches:
        n += len(batch)
        for texts in text_slices(batch["text"]):
            low = texts.lowered()
            start, end, bounds = low.word_bounds(NO_LETTER)
            own = low.hashes(start, end)
            at = np.searchsorted(words, own)
            known = np.flatnonzero(np.append(words, np.uint64(0))[at] == own)
            text = np.searchsorted(bounds, known, "right") - 1
            both = np.unique(text * len(words) + at[known])
            total[:-1] += np.bincount(both % len(words), minlength=len(words))
    total[-1] = n
    yield pa.RecordBatch.from_arrays([pa.array(range(len(total)), pa.int32()), pa.array(total)], ["word", "n"])


def learn_toxicity(docs: DataFrame, labels: DataFrame, label: str = "toxic", per_label: int = PER_LABEL) -> Index:
    """Index at most ``per_label`` labelled documents of each label.

    Without documents of both labels, or without telling words, every text scores the share of label 1.
    """
    texts, y, votes = examples(docs, labels, label, per_label)
    empty = np.zeros(0)
    index = Index(empty.astype(np.uint64), empty, y, votes, [], np.zeros((0, 0)))
    index.none = float((votes * y).sum() / votes.sum()) if len(y) else 0.0
    if len(set(y.tolist())) < 2:
        return index
    counts = [c for part in text_slices(pa.array(texts, pa.string()), SAMPLE_SLICE) for c in _word_counts(part)]
    words = _chosen_words(counts, y)
    if not len(words):
        return index
    found = (
        docs.select("text")
        .mapInArrow(lambda batches: _document_counts(batches, words), "word int, n long")
        .groupBy("word")
        .agg(F.sum("n").alias("n"))
        .collect()  # one row per chosen word
    )
    frequency = np.zeros(len(words) + 1)
    for row in found:
        frequency[row.word] = row.n
    index.words, index.idf = words, np.log((1 + frequency[-1]) / (1 + frequency[:-1])) + 0.1
    vectors = [index.vector(*c) for c in counts]
    # examples with the same main word share blocks, which keeps the bounds tight
    order = np.array(sorted(range(len(y)), key=lambda i: (int(vectors[i][0][np.argmax(vectors[i][1])]) if len(vectors[i][0]) else -1, i)))
    index.labels, index.votes = y[order], votes[order]
    vectors = [vectors[i] for i in order]
    index.largest = np.zeros((len(words), -(-len(y) // _BLOCK)))
    parts: list[dict] = [{} for _ in words]
    for i, (at, weight) in enumerate(vectors):
        for word, own in zip(at, weight, strict=True):
            parts[word].setdefault(i // _BLOCK, []).append((i % _BLOCK, own))
            index.largest[word, i // _BLOCK] = max(index.largest[word, i // _BLOCK], own)
    index.blocks = [{b: tuple(map(np.array, zip(*x, strict=True))) for b, x in part.items()} for part in parts]
    vote, known = [], []
    for i, (at, weight) in enumerate(vectors):
        found_, near = index.nearest(at, weight, NEIGHBOURS, skip=i) if len(at) else (empty.astype(int), empty)
        if len(found_):
            vote.append(index.vote(found_, near))
            known.append(i)
    rest = np.setdiff1d(np.arange(len(y)), known)
    if len(rest):
        index.none = float((index.votes[rest] * index.labels[rest]).sum() / index.votes[rest].sum())
    if known:
        index.slope, index.offset = calibration(np.array(vote), index.labels[known], index.votes[known])
    return index


def _scored(batches: Iterator[pa.RecordBatch], index, k: int) -> Iterator[pa.RecordBatch]:
    model: Index = index.value
    kind = pa.list_(pa.struct([("label", pa.int32()), ("similarity", pa.float64())]))
    for batch in batches:
        scores, evidence = [], []
        for texts in text_slices(batch["text"]):
            low = texts.lowered()
            start, end, bounds = low.word_bounds(NO_LETTER)
            words = low.hashes(start, end)
            at = np.searchsorted(model.words, words)
            known = np.flatnonzero(np.append(model.words, np.uint64(0))[at] == words) if len(model.words) else np.zeros(0, int)
            cut = np.searchsorted(known, bounds)
            for i in range(len(texts)):
                own = np.unique(words[known[cut[i] : cut[i + 1]]], return_counts=True)
                score, found, near = model.score(*own, k)
                scores.append(score)
                evidence.append([{"label": int(model.labels[f]), "similarity": float(s)} for f, s in zip(found, near, strict=True)])
        yield pa.RecordBatch.from_arrays(
            [batch["doc_id"], pa.array(scores, pa.float64()), pa.array(evidence, kind)], ["doc_id", "score", "evidence"]
        )


def score_toxicity(docs: DataFrame, index: Index, neighbours: int = NEIGHBOURS) -> DataFrame:
    """Score every whole text: doc_id, score (0 to 1), predicted (1 from 0.5 up) and evidence.

    ``evidence`` holds the nearest examples' labels and similarities, the nearest first; it is empty for a text
    without telling words. ``docs`` needs doc_id and text; other columns are ignored. One row per input
    row; a NULL text counts as empty.
    """
    sent = docs.sparkSession.sparkContext.broadcast(index)  # a bounded sample over a bounded vocabulary
    scored = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        lambda batches: _scored(batches, sent, neighbours), f"doc_id long, score double, evidence {_EVIDENCE}"
    )
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
