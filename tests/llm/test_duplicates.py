"""Near duplicates, repeated passages and benchmark passages against brute force."""

import random
import re
from collections import Counter

import pytest

from marketlens.llm.decontamination import find_benchmark_items
from marketlens.llm.near_dedup import SMALL_NODE, _crowd_pairs, near_duplicates
from marketlens.llm.repeated_passages import remove_repeated_passages
from tests.llm.conftest import SCHEMA, prose


def _words(text):
    return re.findall("[^\x20\x09-\x0d]+", text or "")


def _set(text, n):
    words = _words(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i : i + n]) for i in range(len(words) - n + 1)} or ({tuple(words)} if words else set())


def _components(rows, n, percent):
    label = {r[0]: r[0] for r in rows}
    sets = {r[0]: _set(r[1], n) for r in rows}
    for a in sorted(sets):
        for b in sorted(sets):
            both = len(sets[a] & sets[b])
            if a < b and both and 100 * both >= percent * len(sets[a] | sets[b]) and label[a] != label[b]:
                low, high = sorted((label[a], label[b]))
                label = {k: low if v == high else v for k, v in label.items()}
    return label


@pytest.mark.parametrize("n", [4, 5])
def test_near_duplicates_match_all_pairs(odd_docs, odd_rows, n):
    got = near_duplicates(odd_docs, shingle=n).collect()
    assert {r.doc_id: r.component_id for r in got} == _components(odd_rows, n, 80)
    assert {r.doc_id: r.n_shingles for r in got} == {r[0]: len(_set(r[1], n)) for r in odd_rows}
    assert all(r.kept == (r.doc_id == r.component_id) for r in got)


def test_large_group_of_near_copies_stays_one(spark):
    words = prose(5, 200).split()
    r = random.Random(3)
    rows = []
    for i in range(400):
        own = list(words)
        own[r.randrange(200)] = f"w{i}"
        rows.append((i, " ".join(own), *[None] * 5))
    got = near_duplicates(spark.createDataFrame(rows, SCHEMA)).collect()
    assert {x.component_id for x in got} == {0} and len(got) == 400


def test_pairs_inside_a_crowd_with_one_template(spark):
    # all texts are 0.75 alike; 2i and 2i + 1 share four more words and are 0.80 alike
    template = prose(5, 104)
    rows = []
    for i in range(1600):
        own = [f"p{i // 2}x{k}" for k in range(4)] + [f"w{i}x{k}" for k in range(13)]
        rows.append((i, " ".join([template, *own]), *[None] * 5))
    got = near_duplicates(spark.createDataFrame(rows, SCHEMA)).collect()
    assert {x.doc_id: x.component_id for x in got} == {i: i // 2 * 2 for i in range(1600)}


def _edited(n, words=70, again=True):
    """Copies of one text in which one to eight words differ; with ``again``, half of the new words come in several copies."""
    template, r = prose(5, words).split(), random.Random(n)
    rows = []
    for i in range(n):
        own = list(template)
        for at in r.sample(range(words), i % 8 + 1):
            own[at] = r.choice([f"w{i}x{at}", f"often{at}" if again else f"v{i}x{at}"])
        rows.append((i, " ".join(own), *[None] * 5))
    return rows


def test_crowd_of_edited_copies_matches_all_pairs(spark):
    rows = _edited(300)
    got = near_duplicates(spark.createDataFrame(rows, SCHEMA), shingle=4).collect()
    assert {r.doc_id: r.component_id for r in got} == _components(rows, 4, 80)


def test_pairs_grow_with_the_copies_not_their_square(spark):
    for again, most in ((False, 1), (True, SMALL_NODE)):
        for n in (600, 1200):
            # as after the first links: texts with few edits are one group, the others are alone
            docs = spark.createDataFrame(_edited(n, 200, again), SCHEMA).selectExpr("doc_id", "if(doc_id % 8 < 3, 0, doc_id) AS label", "text")
            assert sum(part.count() for part in _crowd_pairs(docs, 5, 80)) < most * n


def test_repeated_passages_match_brute_force(odd_docs, odd_rows):
    got = {r.doc_id: r for r in remove_repeated_passages(odd_docs).collect()}
    seen = set()
    for doc_id, text, *_ in odd_rows:
        words = _words(text)
        cut = set()
        for i in range(len(words) - 19):
            window = tuple(words[i : i + 20])
            if window in seen:
                cut.update(range(i, i + 20))
            seen.add(window)
        kept = " ".join(w for i, w in enumerate(words) if i not in cut)
        assert (got[doc_id].n_words, got[doc_id].n_removed, got[doc_id].kept_text) == (len(words), len(cut), kept)


def test_small_sketch_changes_nothing(odd_docs):
    small = remove_repeated_passages(odd_docs, cells=1 << 12)
    assert sorted(small.collect()) == sorted(remove_repeated_passages(odd_docs).collect())


def test_benchmark_items_match_brute_force(spark, odd_docs, odd_rows):
    edited = prose(99, 30).split()
    edited[-1] = "other"
    items = [(0, prose(99, 30)), (1, " ".join(edited)), (2, prose(3, 20).upper()), (3, prose(1234, 40)), (4, None), (5, ""), (6, "two words")]
    got = {(r.doc_id, r.item_id): r.similarity for r in find_benchmark_items(odd_docs, spark.createDataFrame(items, "item_id int, text string")).collect()}
    want = {}
    for item, text in items:
        own = _words((text or "").lower())
        n = min(5, len(own))
        shingles = Counter(tuple(own[i : i + n]) for i in range(len(own) - n + 1)) if own else Counter()
        for doc_id, doc, *_ in odd_rows:
            words = _words((doc or "").lower())
            runs = [tuple(words[i : i + n]) for i in range(len(words) - n + 1)]
            width = len(own) - n + 1
            best = max((_alike(Counter(runs[i : i + width]), shingles) for i in range(max(1, len(runs) - width + 1))), default=0) if own else 0
            if best >= 0.8:
                want[doc_id, item] = best
    assert got == pytest.approx(want)


def test_shortened_benchmark_item_as_whole_document(spark):
    words = prose(8, 40).split()
    rows = [(n, " ".join(words[:n]), *[None] * 5) for n in (38, 33, 32, 3)]
    items = spark.createDataFrame([(5, " ".join(words))], "item_id int, text string")
    found = {r.doc_id: (r.start_word, r.n_words, r.similarity) for r in find_benchmark_items(spark.createDataFrame(rows, SCHEMA), items).collect()}
    assert found == {38: (0, 38, 34 / 36), 33: (0, 33, 29 / 36)}


def test_benchmark_items_in_capitals(spark):
    item = "der schöne übergang über die brücke führt im märz jährlich viele gäste zur großen höhle"
    rows = [(1, f"Vorher {item.upper().replace('SS', 'ß')} nachher", *[None] * 5)]
    found = find_benchmark_items(spark.createDataFrame(rows, SCHEMA), spark.createDataFrame([(5, item)], "item_id int, text string"))
    assert [(r.doc_id, r.item_id, r.start_word) for r in found.collect()] == [(1, 5, 1)]


def _alike(a, b):
    return sum((a & b).values()) / max(1, sum((a | b).values()))


def test_empty_tables(spark, no_docs, odd_docs):
    no_items = spark.createDataFrame([], "item_id int, text string")
    assert near_duplicates(no_docs).isEmpty()
    assert remove_repeated_passages(no_docs).isEmpty()
    assert find_benchmark_items(odd_docs, no_items).isEmpty()
