"""A Merkle manifest of a dataset: one digest that proves every row, and short proofs for single rows.

The rows of each tree are numbered in order and dealt to aligned segments of ``SEGMENT`` rows. Builders hash their
segments in parallel and append every node to the segment's log in the order in which the nodes are completed, children
before parents. The tops of the segments are the rows of the next tier, until each tree has one top. In a log of that
order the place of every node follows from the sizes of the subtrees before it, so the siblings that prove a row are read
from their places; there is no index and no search.

Nothing handles more than a segment at once, however many rows a tree has. The logs are written to the shared checkpoint
folder, so a lost executor rebuilds only its own segments.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable
from itertools import count

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlens.session import materialize

#: So many neighbours are hashed into one node.
FANOUT = 3
#: Levels that one builder adds, and the rows of its segment.
LEVELS = 6
SEGMENT = FANOUT**LEVELS
_HEX = 64
_PROOF = "array<struct<left: string, right: string>>"
_PROOF_ARROW = pa.struct([("left", pa.string()), ("right", pa.string())])


def row_digest(*fields: Column | str) -> Column:
    """SHA-256 of a row's fields: a dash for NULL, else the length in bytes, a colon and the value as text."""
    texts = [F.col(f).cast("string") if isinstance(f, str) else f.cast("string") for f in fields]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(x), F.lit(":"), x), F.lit("-")) for x in texts)), 256)


def folded(digest: Column | str, proof: Column | str) -> Column:
    """The root that follows from a row's digest and its proof."""
    return F.aggregate(proof, F.col(digest) if isinstance(digest, str) else digest, lambda own, x: F.sha2(F.concat(x["left"], own, x["right"]), 256))


def _levels(n: int) -> int:
    """Levels above ``n`` nodes of a segment until one is left."""
    return next(level for level in count() if FANOUT**level >= n)


def append_log(digests: Iterable[str], levels: int) -> list[str]:
    """Every node of the tree over ``digests``, in the order in which nodes are completed."""
    log, open_runs = [], [[] for _ in range(levels + 1)]

    def add(level: int, digest: str) -> None:
        log.append(digest)
        open_runs[level].append(digest)
        if level < levels and len(open_runs[level]) == FANOUT:
            close(level)

    def close(level: int) -> None:
        run = "".join(open_runs[level])
        open_runs[level].clear()
        add(level + 1, hashlib.sha256(run.encode()).hexdigest())

    for digest in digests:
        add(0, digest)
    for level in range(levels):
        if open_runs[level]:  # the last run may be short
            close(level)
    return log


def log_place(level: int, at: int, leaves: int, levels: int) -> int:
    """Where the node number ``at`` of a level stands in the log of a tree with so many leaves."""
    before = min((at + 1) * FANOUT**level, leaves) - 1
    return level + sum(before // FANOUT**i for i in range(levels + 1))


def siblings(at: int, leaves: int, levels: int) -> Iterable[tuple[list[int], list[int]]]:
    """For each level, the places of a leaf's siblings to the left and to the right."""
    for level in range(levels):
        first, width = at - at % FANOUT, -(-leaves // FANOUT**level)
        run = [[log_place(level, i, leaves, levels) for i in side] for side in (range(first, at), range(at + 1, min(first + FANOUT, width)))]
        yield run[0], run[1]
        at //= FANOUT


def _built(key: tuple, rows: pa.Table) -> pa.Table:
    """The log of one segment."""
    rows = rows.sort_by("at")
    n = rows["n"][0].as_py()
    log = append_log(rows["digest"].to_pylist(), LEVELS if n > SEGMENT else _levels(n))
    return pa.table({"tree": [key[0].as_py()], "segment": [key[1].as_py()], "n": [n], "leaves": [len(rows)], "digest": [log[-1]], "nodes": ["".join(log)]})


def _proved(rows: pa.Table, log: pa.Table) -> pa.Table:
    """The rows of one segment with their proofs: siblings in the segment, then those above it."""
    nodes, leaves, above = log["nodes"][0].as_py(), log["leaves"][0].as_py(), log["above"][0].as_py()
    levels = LEVELS if log["n"][0].as_py() > SEGMENT else _levels(leaves)
    left, right, ends = [], [], [0]
    for at in rows["at"].to_pylist():
        for sides in siblings(at % SEGMENT, leaves, levels):
            for side, places in zip((left, right), sides, strict=True):
                side.append("".join(nodes[i * _HEX : (i + 1) * _HEX] for i in places))
        left.extend(x["left"] for x in above)
        right.extend(x["right"] for x in above)
        ends.append(len(left))
    steps = pa.StructArray.from_arrays([pa.array(left, pa.string()), pa.array(right, pa.string())], fields=list(_PROOF_ARROW))
    return rows.append_column("proof", pa.ListArray.from_arrays(pa.array(ends, pa.int32()), steps)).drop_columns(["segment", "n"])


def _numbered(rows: DataFrame, *order: str) -> DataFrame:
    """Add at, the row's number in its tree from 0, and n, the rows of the tree. No task holds a whole tree."""
    ordered = rows.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order)
    ordered = materialize(ordered.withColumn("id", F.monotonically_increasing_id()), "manifest_order").withColumn("task", F.shiftright("id", 33))
    runs = ordered.groupBy("task", "tree").agg(F.count(F.lit(1)).alias("rows"), F.min("id").alias("first"))
    tree = Window.partitionBy("tree")
    before = F.sum("rows").over(tree.orderBy("task").rowsBetween(Window.unboundedPreceding, 0)) - F.col("rows")
    starts = runs.select("task", "tree", (before - F.col("first")).alias("start"), F.sum("rows").over(tree).alias("n"))
    return ordered.join(starts, ["task", "tree"]).select(*rows.columns, (F.col("start") + F.col("id")).alias("at"), "n")


def _build(rows: DataFrame) -> list[DataFrame]:
    """The logs of all trees, a table per tier. ``rows`` needs tree, at, n and digest."""
    tiers = []
    while True:
        dealt = rows.select("tree", F.floor(F.col("at") / SEGMENT).alias("segment"), "at", "n", "digest")
        log = dealt.groupBy("tree", "segment").applyInArrow(_built, "tree string, segment long, n long, leaves long, digest string, nodes string")
        tiers.append(materialize(log, "manifest_log"))
        rows = tiers[-1].where(F.col("n") > SEGMENT).select("tree", F.col("segment").alias("at"), F.ceil(F.col("n") / SEGMENT).alias("n"), "digest")
        if rows.isEmpty():
            return tiers


def _tops(tiers: list[DataFrame]) -> DataFrame:
    """The last node of each tree: (tree, digest)."""
    tops = [log.where(F.col("n") <= SEGMENT).select("tree", "digest") for log in tiers]
    every = tops[0]
    for more in tops[1:]:
        every = every.unionByName(more)
    return every


def _prove(rows: DataFrame, tiers: list[DataFrame], above: DataFrame) -> DataFrame:
    """``rows`` with their proofs. ``above`` has what follows each tree's own top, as (tree, above)."""
    paths = None
    for tier in reversed(range(len(tiers))):
        log = tiers[tier].where(F.col("n") <= SEGMENT).join(above, "tree")
        if paths is not None:
            higher = paths.select("tree", F.col("at").alias("segment"), F.col("proof").alias("above"))
            log = log.unionByName(tiers[tier].where(F.col("n") > SEGMENT).join(higher, ["tree", "segment"]))
        asked = tiers[tier - 1].where(F.col("n") > SEGMENT).select("tree", F.col("segment").alias("at"), "n") if tier else rows
        kept = [x for x in asked.schema.fields if x.name != "n"]
        asked = asked.withColumn("segment", F.floor(F.col("at") / SEGMENT))
        both = asked.groupBy("tree", "segment").cogroup(log.groupBy("tree", "segment"))
        paths = both.applyInArrow(_proved, ", ".join(f"{x.name} {x.dataType.simpleString()}" for x in kept) + f", proof {_PROOF}")
    return paths


def prove_rows(rows: DataFrame) -> DataFrame:
    """Build the manifest of a dataset and prove each of its rows.

    ``rows`` needs source, doc_id (an integer) and leaf, the digest of the row (``row_digest``); if it has a column found, a digest
    of the same row at another time, that is kept. Other columns are ignored. Each source is a tree over its rows by doc_id; the tops of the
    sources, NULL first and then by name, are the leaves of the last tree. Every three neighbours become one node, the last
    run of a level may be shorter, and a tree of one row is that row's digest. Rows that repeat a doc_id stand side by
    side, ordered by their digests; NULL ids come first. An empty table gives no rows.

    Returns doc_id, leaf, found where given, subroot (the top of the source), root (the top of all) and proof: for each level the
    siblings to the left and to the right. ``folded(leaf, proof)`` gives the root for every intact row.
    """
    extra = [c for c in ("found",) if c in rows.columns]
    # the name of a source gets a mark in front, so that NULL differs from an empty name and comes first
    tree = F.coalesce(F.concat(F.lit("="), F.col("source")), F.lit("")).alias("tree")
    leaves = rows.select(tree, F.col("doc_id").cast("long").alias("doc_id"), "leaf", *extra)
    leaves = materialize(_numbered(leaves, "doc_id", "leaf", *extra), "manifest_leaves")
    trees = _build(leaves.withColumnRenamed("leaf", "digest"))
    subroots = materialize(_tops(trees), "manifest_subroots")
    sources = subroots.select(F.lit("").alias("tree"), F.col("tree").alias("name"), "digest")
    sources = materialize(_numbered(sources, "name"), "manifest_sources")
    top = _build(sources)
    root = _tops(top).select("tree", F.col("digest").alias("root"), F.expr(f"CAST(array() AS {_PROOF})").alias("above"))
    last = _prove(sources.select("tree", "at", "n", "name"), top, root.select("tree", "above"))
    above = last.join(root.select("tree", "root"), "tree").select(F.col("name").alias("tree"), F.col("proof").alias("above"), "root")
    above = materialize(above, "manifest_source_proofs")
    proved = _prove(leaves, trees, above.select("tree", "above"))
    tops = subroots.withColumnRenamed("digest", "subroot").join(above.select("tree", "root"), "tree")
    return proved.join(tops, "tree").select("doc_id", "leaf", *extra, "subroot", "root", "proof")


def verify_rows(rows: DataFrame) -> DataFrame:
    """Check rows against the manifest of what they were.

    ``rows`` is as for ``prove_rows``, with found, the digest of each row as it is now (NULL where the row is gone). Returns
    doc_id, leaf, subroot, root, proof_sha256 (a digest of the proof's siblings from left to right, level by level),
    folded_root (what the row as it is now and its proof lead to) and verified, false for every changed or missing row.
    """
    siblings_text = F.array_join(F.transform("proof", lambda x: F.concat(x["left"], x["right"])), "")
    checked = prove_rows(rows).withColumn("folded_root", folded("found", "proof"))
    verified = F.coalesce(F.col("folded_root") == F.col("root"), F.lit(False)).alias("verified")
    return checked.select("doc_id", "leaf", "subroot", "root", F.sha2(siblings_text, 256).alias("proof_sha256"), "folded_root", verified)
