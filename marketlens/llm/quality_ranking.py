"""Quality scores learned from preferences between documents, as in a Bradley-Terry model.

Each good document of a labelled sample is preferred to each bad one it is paired with. The model is a
score whose difference gives the log-odds of a preference: a weighted sum of measures of a text's form,
fitted by logistic loss on differences of measures. The threshold is a quantile of the scores of all documents.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.llm.labelled import PER_LABEL, SAMPLE_SLICE, examples, sigmoid
from marketlens.llm.measures import measure
from marketlens.llm.words import Texts, text_slices

#: The score of a document at the threshold quantile.
THRESHOLD = 0.3
PAIRS = 40_000
#: Scores of all documents are counted in this many bins to find the quantile.
BINS = 1 << 14


def _features(texts: Texts) -> np.ndarray:
    """Shares and log sizes that do not depend on a text's language."""
    m = {k: v.astype(float) for k, v in measure(texts).items()}
    words, letters = np.maximum(m["n_words"], 1), np.maximum(m["n_letters"], 1)
    chars = np.maximum(m["word_chars"], 1)
    shares = [
        m["n_symbols"] / words,
        m["n_upper"] / letters,
        m["n_marks"] / words,
        m["n_digits"] / chars,
        m["n_dup_lines"] / np.maximum(m["n_lines"], 1),
        m["n_repeat_words"] / words,
        m["n_adjacent"] / words,
        m["n_letters"] / chars,
    ]
    return np.stack([*(np.sqrt(s) for s in shares), np.log1p(m["n_words"]), m["word_chars"] / words], axis=1)


@dataclass
class Ranking:
    centre: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    threshold: float

    def strength(self, features: np.ndarray) -> np.ndarray:
        return np.clip((features - self.centre) / self.scale, -8, 8) @ self.weights

    @property
    def reach(self) -> float:
        """No strength lies farther from 0."""
        return 8 * float(np.abs(self.weights).sum()) + 1e-9

    def bins(self, strength: np.ndarray) -> np.ndarray:
        return np.minimum((strength / self.reach + 1) / 2 * BINS, BINS - 1).astype(int)

    def score(self, texts: Texts) -> np.ndarray:
        """0 to 1, and ``THRESHOLD`` at the threshold quantile."""
        return sigmoid(self.strength(_features(texts)) - self.threshold + np.log(THRESHOLD / (1 - THRESHOLD)))


def learn_ranking(docs: DataFrame, labels: DataFrame, label: str = "quality", per_label: int = PER_LABEL) -> Ranking:
    """Fit document scores on pairs of labelled documents, at most ``per_label`` of each label.

    The threshold is the quantile of the scores of all ``docs`` that the bad documents' share of all labelled ones sets,
    moved to the middle of the widest gap between neighbouring scores within two hundredths of it. Where either label is missing, all
    documents score above the threshold.
    """
    texts, y, weight = examples(docs, labels, label, per_label)
    width = len(_features(next(text_slices(pa.array(["a"]))))[0])
    if len(set(y.tolist())) < 2:
        return Ranking(np.zeros(width), np.ones(width), np.zeros(width), -1.0)
    x = np.concatenate([_features(t) for t in text_slices(pa.array(texts, pa.string()), SAMPLE_SLICE)])
    model = Ranking(x.mean(axis=0), np.maximum(x.std(axis=0), 1e-3), np.zeros(width), 0.0)
    z = np.clip((x - model.centre) / model.scale, -8, 8)
    random = np.random.default_rng(11)
    better, worse = (random.choice(np.flatnonzero(y == k), PAIRS) for k in (1, 0))
    apart = z[better] - z[worse]
    rate = 4 / (np.linalg.eigvalsh(apart.T @ apart / PAIRS)[-1] + 1e-3)
    speed = np.zeros(width)
    for _ in range(400):
        gradient = -(apart * sigmoid(-(apart @ model.weights))[:, None]).mean(axis=0) + 1e-3 * model.weights
        speed = 0.9 * speed - rate * 0.1 * gradient
        model.weights += speed
    model.threshold = _threshold(docs, model, weight[y == 0].sum() / weight.sum())
    return model


def _binned(batches: Iterator[pa.RecordBatch], model) -> Iterator[pa.RecordBatch]:
    """How many texts fall into each bin of scores."""
    counts = np.zeros(BINS, np.int64)
    for batch in batches:
        for texts in text_slices(batch["text"]):
            counts += np.bincount(model.value.bins(model.value.strength(_features(texts))), minlength=BINS)
    full = np.flatnonzero(counts)
    yield pa.RecordBatch.from_arrays([pa.array(full, pa.int32()), pa.array(counts[full])], ["bin", "n"])


def _threshold(docs: DataFrame, model: Ranking, share: float) -> float:
    """The score that ``share`` of all documents lie below, moved into the widest gap nearby."""
    sent = docs.sparkSession.sparkContext.broadcast(model)  # a few numbers
    binned = docs.select("text").mapInArrow(lambda batches: _binned(batches, sent), "bin int, n long")
    rows = binned.groupBy("bin").agg(F.sum("n").alias("n")).orderBy("bin").collect()  # at most BINS rows
    full, counts = (np.array([r[i] for r in rows], float) for i in (0, 1))
    if len(full) < 2:
        return -1.0
    below = np.cumsum(counts)[:-1] / counts.sum()
    near = np.flatnonzero(np.abs(below - share) <= 0.02)
    if not len(near):
        near = np.array([np.argmin(np.abs(below - share))])
    at = near[np.argmax(np.diff(full)[near])]
    return float(((full[at] + full[at + 1] + 1) / BINS - 1) * model.reach)


def _scored(batches: Iterator[pa.RecordBatch], model) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        scores = [model.value.score(texts) for texts in text_slices(batch["text"])]
        score = pa.array(np.concatenate(scores) if scores else np.zeros(0))
        yield pa.RecordBatch.from_arrays([batch["doc_id"], score], ["doc_id", "score"])


def rank_quality(docs: DataFrame, model: Ranking) -> DataFrame:
    """Score every whole text: doc_id, score (0 to 1, higher is better) and predicted (1 from ``THRESHOLD`` up).

    ``docs`` needs doc_id and text; other columns are ignored. One row per input row; a NULL text counts as empty.
    """
    sent = docs.sparkSession.sparkContext.broadcast(model)
    scored = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        lambda batches: _scored(batches, sent), "doc_id long, score double"
    )
    return scored.withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))
