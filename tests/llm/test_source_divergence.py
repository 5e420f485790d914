"""Source divergence against a plain count over made-up documents."""

import random
import re
from collections import Counter, defaultdict

import pyarrow as pa

from marketlens.llm.source_divergence import _document_counts, source_divergence

SCHEMA = "doc_id int, text string, lang string, source string, term string, value int"


def _expected(rows, min_docs, top):
    found, seen, count = {}, defaultdict(Counter), defaultdict(Counter)
    for i, (_, text, lang, source, *_) in enumerate(rows):
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        found[i] = (lang or "", source or "", re.findall("[^\x00-\x40\x5b-\x60\x7b-\x7f]+", lowered))
        seen[lang or ""].update(set(found[i][2]))
    kept = {lang: {t for t, n in c.items() if n >= min_docs} for lang, c in seen.items()}
    for lang, source, terms in found.values():
        for key in ((lang, source), (lang, None)):
            count[key].update(t for t in terms if t in kept[lang])

    def shares(key):
        total = sum(count[key].values()) + 2 * len(kept[key[0]])
        return {t: 1 + 1_000_000_000 * (count[key][t] + 2) // total for t in kept[key[0]]}

    def gap(p, q):
        return (p - q) ** 2 // (p + q)

    out = set()
    for lang, source in {x[:2] for x in found.values()}:
        own, usual = shares((lang, source)), shares((lang, None))
        pairs = []
        for other in {x[1] for x in found.values() if x[0] == lang} - {source}:
            theirs = shares((lang, other))
            pairs.append((-sum(gap(own[t], theirs[t]) for t in own), other.encode(), other))
        terms = [(-gap(own[t], usual[t]), t.encode(), t) for t in own if count[lang, source][t] and own[t] > usual[t]]
        for part, items in (("pair", sorted(pairs)), ("term", sorted(terms)[:top])):
            out |= {(lang, source, part, item, -value, i + 1) for i, (value, _, item) in enumerate(items)}
    return out


def test_matches_plain_counts(spark):
    r = random.Random(4)
    vocabulary = ["alpha", "Beta", "gäste", "Ärger", "日本", "x", "delta-two", "don't", "ÉTÉ", "été", "𝒳y", "é\tz"]
    rows = []
    for i in range(300):
        text = " ".join(r.choices(vocabulary, weights=range(1, 13), k=r.randint(0, 30)))
        rows.append((i, text, r.choice(["en", "de", None, ""]), r.choice(["a", "b", "ü", "z", None]), "t", 1))
    rows += [(400, None, "en", "a", None, None), (401, "rare words only", "fr", "a", None, None), (402, "", "fr", "b", None, None)]
    rows += [(403, "alpha " * 5000, "en", "a", "t", 1)] + rows[:5]
    got = source_divergence(spark.createDataFrame(rows, SCHEMA).repartition(3), min_docs=10, top=4)
    assert got.columns == ["lang", "source", "part", "item", "value", "rank"]
    got = [tuple(x) for x in got.collect()]
    assert len(got) == len(set(got)) and set(got) == _expected(rows, 10, 4)
    assert ("fr", "a", "pair", "b", 0, 1) in got


def test_no_documents(spark):
    assert source_divergence(spark.createDataFrame([], SCHEMA)).isEmpty()


def test_documents_per_term_are_added_up_before_the_shuffle():
    texts = ["One one, two", "ONE\tÉté", "", "two-one"] * 50
    batch = pa.record_batch([pa.array(texts), pa.array(["en", "de", "en", "en"] * 50)], ["text", "lang"])
    got = [tuple(row.values()) for part in _document_counts(iter([batch])) for row in part.to_pylist()]
    assert sorted(got) == [("de", "one", 50), ("de", "Été", 50), ("en", "one", 100), ("en", "two", 100)]
