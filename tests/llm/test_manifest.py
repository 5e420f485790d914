"""The Merkle manifest against a plain recursive tree."""

import hashlib

from pyspark.sql import functions as F

from marketlens.llm import manifest
from marketlens.llm.manifest import append_log, folded, log_place, prove_rows, row_digest, verify_rows


def _h(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def _tree(leaves):
    """The top of a tree, and for each leaf its siblings level by level."""
    proofs, at, level = [[] for _ in leaves], list(range(len(leaves))), leaves
    while len(level) > 1:
        for i, k in enumerate(at):
            run = range(k - k % 3, min(k - k % 3 + 3, len(level)))
            proofs[i].append([level[j] for j in run if j != k])
        level = [_h(*level[i : i + 3]) for i in range(0, len(level), 3)]
        at = [k // 3 for k in at]
    return level[0], proofs


def _expected(rows):
    """For each (source, doc_id): leaf, subroot, root and the proof's siblings."""
    sources = sorted({r[1] for r in rows}, key=lambda s: (s is not None, (s or "").encode()))
    own = {s: sorted(((r[0], _h(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in r))) for r in rows if r[1] == s)) for s in sources}
    subroots = {s: _tree([leaf for _, leaf in own[s]]) for s in sources}
    root, above = _tree([subroots[s][0] for s in sources])
    return {
        (doc_id, leaf): (subroots[s][0], root, [x for level in proof + above[i] for x in level])
        for i, s in enumerate(sources)
        for (doc_id, leaf), proof in zip(own[s], subroots[s][1], strict=True)
    }


def test_places_in_the_log():
    for leaves in range(1, 30):
        levels = manifest._levels(leaves)
        digests = [f"{i:064x}" for i in range(leaves)]
        log = append_log(digests, levels)
        level = digests
        for height in range(levels + 1):
            assert [log[log_place(height, i, leaves, levels)] for i in range(len(level))] == level
            level = [_h(*level[i : i + 3]) for i in range(0, len(level), 3)]


def test_matches_a_plain_tree(spark):
    # one source over several segments, some of one to a few rows; NULLs, an empty name, equal texts and a repeated row
    sizes = {"big": 2200, "b": 730, "one": 1, "": 2, None: 4, "ü": 3, "z": 9}
    rows = [(i * 7 + k, s, f"text {i % 5}\n{s}" if i % 3 else None) for k, (s, n) in enumerate(sizes.items()) for i in range(n)]
    rows.append(rows[0])
    docs = spark.createDataFrame([(*r, "x", 1) for r in rows], "doc_id long, source string, text string, tree string, at int").repartition(3)
    now = F.when(F.col("doc_id") % 2 == 0, F.replace("text", F.lit("\n"), F.lit(""))).otherwise(F.col("text"))
    leaves = docs.withColumn("leaf", row_digest("doc_id", "source", "text")).withColumn("found", row_digest("doc_id", "source", now))
    want = _expected(rows)
    got = verify_rows(leaves).join(docs.select("doc_id", "source", "text").distinct(), "doc_id").collect()
    got = [r for r in got if r.leaf == _h(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in (r.doc_id, r.source, r.text)))]
    assert len(got) == len(rows)
    for r in got:
        subroot, root, proof = want[r.doc_id, r.leaf]
        assert (r.subroot, r.root, r.proof_sha256) == (subroot, root, _h(*proof))
        assert r.verified == (r.folded_root == root) == (r.doc_id % 2 != 0 or r.text is None)


def test_proofs_fold_to_the_root(spark):
    rows = spark.range(1000).selectExpr("id AS doc_id", "string(id % 11) AS source").withColumn("leaf", row_digest("doc_id"))
    proved = prove_rows(rows).withColumn("again", folded("leaf", "proof"))
    assert proved.count() == 1000 and proved.where("again != root").isEmpty() and proved.select("root").distinct().count() == 1
    assert prove_rows(rows.limit(0)).isEmpty()
    gone = verify_rows(rows.withColumn("found", F.lit(None).cast("string")))
    assert gone.where("verified").isEmpty() and gone.count() == 1000
