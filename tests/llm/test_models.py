"""Quality rules, quality ranking and toxicity on labelled rows made for the test."""

import random
import re
from collections import Counter

import pytest

from marketlens.llm.labelled import held_out
from marketlens.llm.quality_ranking import learn_ranking, rank_quality
from marketlens.llm.quality_rules import judge_quality, learn_quality
from marketlens.llm.toxicity import learn_toxicity, score_toxicity
from tests.llm.conftest import SCHEMA, prose


@pytest.fixture(scope="module")
def labelled(spark):
    """Prose, some of it shouted and starred (bad), some with one of three made-up insults (toxic)."""
    r = random.Random(1)
    rows, labels = [], []
    for i in range(400):
        words, good, toxic = prose(1000 + i, 80).split(), i % 4 != 0, i % 3 == 0
        if toxic:
            words[r.randrange(80)] = r.choice(["grobnik", "flumper", "zantwit"])
        if not good:
            words = [w.upper() + "!!***" for w in words]
        rows.append((i, " ".join(words), *[None] * 5))
        labels.append((i, int(good), int(toxic)))
    return spark.createDataFrame(rows, SCHEMA), spark.createDataFrame(labels, "doc_id bigint, quality int, toxic int")


def _right(scored, labels, label, verdict):
    rows = scored.join(labels, "doc_id").where(held_out()).select(label, verdict).collect()
    assert len(rows) > 50
    return sum(int(a) == int(b) for a, b in rows) / len(rows)


def test_held_out_accuracy(labelled):
    docs, labels = labelled
    assert _right(judge_quality(docs, learn_quality(docs, labels)), labels, "quality", "kept") > 0.95
    assert _right(rank_quality(docs, learn_ranking(docs, labels)), labels, "quality", "predicted") > 0.95
    assert _right(score_toxicity(docs, learn_toxicity(docs, labels)), labels, "toxic", "predicted") > 0.95


def test_nearest_examples_are_exact(labelled):
    docs, labels = labelled
    index = learn_toxicity(docs, labels)
    import numpy as np

    n = len(index.labels)
    dense = np.zeros((n, len(index.words)))
    for word, blocks in enumerate(index.blocks):
        for block, (where, weight) in blocks.items():
            dense[block * 64 + where, word] = weight
    for i in range(0, n, 7):
        at = np.flatnonzero(dense[i])
        if len(at):
            _, near = index.nearest(at, dense[i, at], 15)
            assert near == pytest.approx(np.sort(dense @ dense[i])[::-1][:15])


def test_rules_match_plain_counts(odd_docs, odd_rows, labelled):
    got = {r.doc_id: r for r in judge_quality(odd_docs, learn_quality(*labelled)).collect()}
    for doc_id, text, *_ in odd_rows:
        words = re.findall("[^\x20\x09-\x0d]+", text or "")
        runs = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
        often = Counter(runs)
        again = {j for i, run in enumerate(runs) if often[run] > 1 for j in range(i, i + 5)}
        r = got[doc_id]
        assert (r.n_words, r.word_chars, r.n_repeat_words) == (len(words), sum(map(len, words)), len(again))
        assert r.base_failed == (len(words) < 10 or 100 * len(again) > 20 * len(words))


def test_without_labels(spark, odd_docs, no_docs):
    none = spark.createDataFrame([], "doc_id bigint, quality int, toxic int")
    assert judge_quality(odd_docs, learn_quality(odd_docs, none)).where("quality_score < 0.3").isEmpty()
    assert rank_quality(odd_docs, learn_ranking(odd_docs, none)).where("predicted = 0").isEmpty()
    assert score_toxicity(odd_docs, learn_toxicity(odd_docs, none)).where("score > 0").isEmpty()
    assert score_toxicity(no_docs, learn_toxicity(no_docs, none)).isEmpty()
