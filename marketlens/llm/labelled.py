"""Labelled examples for the text models, and the calibration they share."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Most examples of each label that a model learns from.
PER_LABEL = 1500
#: The driver reads the sample in smaller slices than tasks read theirs, as it has to hold the sample too.
SAMPLE_SLICE = 256 << 10


def held_out(doc_id: str = "doc_id") -> Column:
    """Whether a document is kept from learning, so that scores can be judged on it: a fifth of all."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 5 == 0, F.lit(False))


def examples(docs: DataFrame, labels: DataFrame, label: str, per_label: int = PER_LABEL):
    """Texts, labels (0 or 1) and weights of a bounded sample of the labelled documents.

    At most ``per_label`` documents of each label are taken, those whose hashed doc_id is smallest; held-out
    ones never. Weights restore each label's share among all labelled documents.
    """
    known = (
        labels.select(F.col("doc_id").cast("long").alias("doc_id"), F.col(label).cast("int").alias("label"))
        .where(F.col("label").isin(0, 1) & F.col("doc_id").isNotNull() & ~held_out())
        .dropDuplicates(["doc_id"])
    )
    shares = {r.label: r["count"] for r in known.groupBy("label").count().collect()}
    order = F.xxhash64("doc_id")
    taken = [known.where(F.col("label") == k).orderBy(order, "doc_id").limit(per_label) for k in (0, 1)]
    wanted = F.broadcast(taken[0].unionByName(taken[1]))  # two bounded samples
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").join(wanted, "doc_id").collect()
    rows.sort(key=lambda r: (r.doc_id, r.text or ""))
    y = np.array([r.label for r in rows], int)
    count = np.bincount(y, minlength=2)
    share = np.array([shares.get(k, 0) / max(1, count[k]) for k in (0, 1)])
    return [r.text or "" for r in rows], y, share[y] if len(y) else np.zeros(0)


def calibration(score: np.ndarray, label: np.ndarray, weight: np.ndarray) -> tuple[float, float]:
    """Slope and offset that turn scores into log-odds of label 1, by weighted logistic regression.

    A slight pull towards slope 1 and a count of one per label keep separable scores finite.
    """
    weight = weight * len(weight) / max(weight.sum(), 1e-9)
    scale = max(float(np.std(score)), 1e-6)
    x = np.stack([score / scale, np.ones(len(score))], axis=1)
    target = (label * len(label) + 0.5) / (len(label) + 1)
    w = np.zeros(2)
    for _ in range(50):
        p = sigmoid(x @ w)
        grad = x.T @ (weight * (p - target)) + 0.1 * w * [1, 0]
        curve = (x * (weight * p * (1 - p))[:, None]).T @ x + np.diag([0.1, 1e-6])
        step = np.linalg.solve(curve, grad)
        w -= step / max(1.0, np.abs(step).max() / 2)
        if np.abs(step).max() < 1e-8:
            break
    return float(w[0] / scale), float(w[1])


def sigmoid(x):
    return 1 / (1 + np.exp(-np.clip(x, -50, 50)))
