"""Quality rules: fixed limits on a text's form, then a logistic regression on hashed n-grams.

The regression sees words, word pairs and runs of four bytes, hashed into 2**18 weights. It learns from
a bounded sample of labelled documents, and its scores are calibrated on a part of the sample that it
did not learn from. Whole texts are scored in Arrow batches.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.llm.labelled import PER_LABEL, SAMPLE_SLICE, calibration, examples, sigmoid
from marketlens.llm.measures import measure
from marketlens.llm.words import Texts, text_slices, windows

_WEIGHT_BITS = 18
_GRAM = 4
_ROUNDS = 6
#: Documents with a lower probability of being good are rejected.
LEAST_QUALITY = 0.3
MIN_WORDS, MAX_REPEAT_PERCENT = 10, 20
_RULES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


@dataclass
class NgramModel:
    weights: np.ndarray
    slope: float
    offset: float

    def probability(self, texts: Texts) -> np.ndarray:
        """Probability of label 1 for each text."""
        score = np.zeros(len(texts))
        for index, bounds in _ngrams(texts):
            total = np.concatenate([[0.0], np.cumsum(self.weights[index], dtype=np.float64)])
            score += (total[bounds[:, 1]] - total[bounds[:, 0]]) / np.sqrt(np.maximum(bounds[:, 1] - bounds[:, 0], 1))
        return sigmoid(score * self.slope + self.offset)


def _ngrams(texts: Texts) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Hashed n-grams of each kind, and where those of each text lie."""
    start, end, bounds = texts.word_bounds()
    words = texts.hashes(start, end)
    for n in (1, 2):
        runs, at = windows(words, bounds, n)
        yield (runs >> np.uint64(64 - _WEIGHT_BITS)).astype(np.int64), np.stack([at[:-1], at[1:]], axis=1)
    if len(texts.data) >= _GRAM:
        gram = np.zeros(len(texts.data) - _GRAM + 1, np.uint32)
        for i in range(_GRAM):
            gram = gram * np.uint32(0x01000193) + texts.data[i : len(gram) + i]
        gram = (gram * np.uint32(0x9E3779B1)) >> np.uint32(32 - _WEIGHT_BITS)
        low = np.minimum(texts.offsets[:-1], len(gram))
        yield gram.astype(np.int64), np.stack([low, np.maximum(low, texts.offsets[1:] - _GRAM + 1)], axis=1)


def _vectors(texts: list[str]) -> list[tuple[np.ndarray, np.ndarray]]:
    """Each text's n-gram indices and values, as the model weighs them."""
    out = []
    for part in text_slices(pa.array(texts, pa.string()), SAMPLE_SLICE):
        kinds = list(_ngrams(part))
        for i in range(len(part)):
            index, value = [], []
            for gram, bounds in kinds:
                own, count = np.unique(gram[bounds[i, 0] : bounds[i, 1]], return_counts=True)
                index.append(own)
                value.append(count / np.sqrt(max(1, count.sum())))
            out.append((np.concatenate(index).astype(np.int32), np.concatenate(value).astype(np.float32)))
    return out


def learn_quality(docs: DataFrame, labels: DataFrame, label: str = "quality", per_label: int = PER_LABEL) -> NgramModel:
    """Fit the regression on at most ``per_label`` labelled documents of each label.

    Where either label is missing, the model finds every text good.
    """
    texts, y, weight = examples(docs, labels, label, per_label)
    model = NgramModel(np.zeros(1 << _WEIGHT_BITS), 1.0, 10.0)
    if len(set(y.tolist())) < 2:
        return model
    vectors = _vectors(texts)
    random = np.random.default_rng(7)
    order = random.permutation(len(y))
    judge, learn = order[: len(y) // 4], order[len(y) // 4 :]
    balance = np.bincount(y[learn], minlength=2)
    rate = (balance.sum() / 2 / np.maximum(balance, 1))[y]
    w = model.weights
    for turn in range(_ROUNDS):
        for i in random.permutation(learn):
            index, value = vectors[i]
            miss = y[i] - sigmoid(w[index] @ value)
            # dividing by the squared length lets long and repetitive texts learn at the same pace
            np.add.at(w, index, min(rate[i], 5) * miss * value * (2 / (1 + turn)) / (1 + value @ value))
    if len(set(y[judge].tolist())) < 2:
        judge = order
    score = np.array([w[vectors[i][0]] @ vectors[i][1] for i in judge])
    model.slope, model.offset = calibration(score, y[judge], weight[judge])
    model.weights = w.astype(np.float32)
    return model


def _judged(batches: Iterator[pa.RecordBatch], model) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        parts: list[list[np.ndarray]] = [[] for _ in range(len(_RULES) + 1)]
        for texts in text_slices(batch["text"]):
            found = measure(texts)
            for part, values in zip(parts, [*(found[k] for k in _RULES), model.value.probability(texts)], strict=True):
                part.append(values)
        columns = [np.concatenate(p) if p else np.zeros(0) for p in parts]
        arrays = [pa.array(c.astype(np.int64)) for c in columns[:-1]] + [pa.array(columns[-1])]
        rest = [n for n in batch.schema.names if n != "text"]
        yield pa.RecordBatch.from_arrays([*(batch[n] for n in rest), *arrays], [*rest, *_RULES, "quality_score"])


def judge_quality(docs: DataFrame, model: NgramModel, least: float = LEAST_QUALITY) -> DataFrame:
    """Judge every whole text by the fixed rules and the learned model.

    ``docs`` needs doc_id and text; other columns are ignored. Returns one row per input row: doc_id, n_words,
    word_chars, n_symbols, n_dup_lines, n_repeat_words, quality_score (0 to 1), base_failed (fewer than ten words, or
    over a fifth of them in repeated five-word windows) and kept (rules passed and score at least ``least``).
    A NULL text is an empty one: it has no words and is not kept.
    """
    sent = docs.sparkSession.sparkContext.broadcast(model)  # one weight per n-gram hash: 1 MB
    counts = ", ".join(f"{k} long" for k in _RULES)
    judged = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        lambda batches: _judged(batches, sent), f"doc_id long, {counts}, quality_score double"
    )
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words"))
    return judged.withColumn("base_failed", failed).withColumn(
        "kept", ~F.col("base_failed") & (F.col("quality_score") >= least)
    )
