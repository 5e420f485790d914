"""Near-duplicate documents by a chosen-path set similarity join.

A document is the set of its distinct word shingles. In each of several independent trees a
document walks down a path of minwise tokens: at every step it picks the shingle that is
smallest under that step's hash, so two documents take the same step with a probability equal to
their Jaccard similarity. Documents are branched only while their node is large; the documents of
a small node are compared with each other. Every pair in a small node after one step is found with
probability J per tree, so 16 trees at J = 0.8 miss one in 10^11. Nodes that are still large after four
steps are crowds around a shared template. Their documents are joined exactly, by their rare shingles or, where
they have only common ones, in blocks, so a pair is missed only if it parts ways in all trees: at J = 0.8 with probability below 0.0003.

Nodes only propose pairs, judged by short sketches of the same minwise tokens. A pair counts as a
link only after its full shingle sets have been compared, so no false link is ever returned.
Documents with equal sets are one class from the start and never meet each other, so a group of
exact copies costs no comparisons. In a node, each document is first checked against one partner;
only pairs that these links leave in different components are checked after that. A group of near
copies therefore costs comparisons in proportion to its size.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.llm.words import mix, seeds, shingle_sets, text_slices
from marketlens.operators.components import linked_components
from marketlens.session import materialize

TREES, STEPS = 16, 4
#: Nodes of at most this many documents are compared pair by pair.
SMALL_NODE = 48
#: Pairs whose sketches agree less than this share below the wanted similarity are not verified:
#: five standard deviations of a 64-token sketch.
SKETCH_MARGIN = 0.25
#: Cells in which the shingles of crowds are counted, as a power of two (16 MB).
CELL_BITS = 22
#: Documents close to a template are compared in blocks of about this many.
CROWD_BLOCK = 1024


def _signatures(batches: Iterator[pa.RecordBatch], shingle: int) -> Iterator[pa.RecordBatch]:
    """Per document: the size and two digests of its shingle set, and its minwise tokens."""
    steps = seeds(TREES * STEPS)
    for batch in batches:
        sizes, digests, names = [], [], []
        for texts in text_slices(batch["text"]):
            sets = list(shingle_sets(texts.lowered(), shingle))
            size = np.array([len(own) for own in sets])
            full = np.flatnonzero(size)
            tokens = np.zeros((len(sets), len(steps)), np.uint64)
            if len(full):
                every = np.concatenate(sets)
                starts = (np.cumsum(size) - size)[full]
                for i, step in enumerate(steps):
                    tokens[full, i] = np.minimum.reduceat(every * step, starts)
            sizes.extend(size)
            digests.extend((mix(own).sum(), mix(own ^ steps[0]).sum()) for own in sets)
            names.append((mix(tokens.reshape(-1)) >> np.uint64(32)).astype(np.uint32).view(np.int32))
        names = np.concatenate(names) if names else np.zeros(0, np.int32)
        digest = np.array(digests, np.uint64).reshape(-1, 2).view(np.int64)
        yield pa.RecordBatch.from_arrays(
            [
                batch["doc_id"],
                pa.array(sizes, pa.int64()),
                pa.array(digest[:, 0]),
                pa.array(digest[:, 1]),
                pa.ListArray.from_arrays(np.arange(len(sizes) + 1, dtype=np.int32) * len(steps), pa.array(names)),
            ],
            ["doc_id", "n_shingles", "digest", "digest2", "tokens"],
        )


def _small_nodes(classes: DataFrame) -> DataFrame:
    """Branch every document down its trees until its node is small: rows of (node, doc_id, crowd, sketch).

    Documents that are alone in a node leave that tree. Nodes that are large after the last step are dealt
    into small ones at random, anew in each tree, with the node's lowest document in all. That links groups of
    near copies cheaply but compares few of the pairs; ``crowd`` names the large node, and is NULL elsewhere.
    """
    sketch = F.transform("tokens", lambda x: x.bitwiseAND(F.lit(127)).cast("tinyint"))
    # one path per tree: the tree's number and its minwise tokens
    at = F.explode(F.sequence(F.lit(0), F.lit(TREES - 1))).alias("tree")
    paths = classes.select("doc_id", at, "tokens").select(
        "doc_id", "tree", F.slice("tokens", F.col("tree") * STEPS + 1, F.lit(STEPS)).alias("path")
    )
    small = []
    for step in range(1, STEPS + 1):
        here = paths.withColumn("node", F.xxhash64("tree", F.slice("path", 1, step)))
        sizes = materialize(
            here.groupBy("node").agg(F.count(F.lit(1)).alias("size"), F.min("doc_id").alias("lowest")).where("size > 1"),
            "dedup_node_sizes",
        )
        known = materialize(here.join(sizes, "node"), "dedup_nodes")
        small.append(known.where(F.col("size") <= SMALL_NODE).select("node", "doc_id", F.lit(None).cast("long").alias("crowd")))
        paths = known.where(F.col("size") > SMALL_NODE)
        if sizes.where(F.col("size") > SMALL_NODE).isEmpty():
            break
        if step < STEPS:
            paths = paths.select("doc_id", "tree", "path")
    part = F.pmod(F.xxhash64("doc_id", "tree"), F.ceil(F.col("size") / (SMALL_NODE - 1)))
    dealt = paths.select(F.xxhash64("node", part).alias("node"), "doc_id", "lowest", F.col("node").alias("crowd"))
    small += [dealt.select("node", "doc_id", "crowd"), dealt.select("node", F.col("lowest").alias("doc_id"), "crowd").distinct()]
    rows = small[0]
    for more in small[1:]:
        rows = rows.unionByName(more)
    return rows.distinct().join(classes.select("doc_id", "n_shingles", sketch.alias("sketch")), "doc_id")


def _similar(batches: Iterator[pa.RecordBatch], least: float, every: bool) -> Iterator[pa.RecordBatch]:
    """Pairs of a node whose sketches agree, from rows sorted by node.

    With ``every``, all such pairs whose labels differ; else for each document its first partner.
    """
    rest = None
    for batch in batches:
        table = pa.Table.from_batches([batch])
        table = table if rest is None else pa.concat_tables([rest, table])
        node = table["node"].to_numpy()
        cut = int(np.searchsorted(node, node[-1])) if len(node) else 0  # the last node may go on
        rest = table.slice(cut)
        yield from _pairs(table.slice(0, cut), least, every)
    if rest is not None:
        yield from _pairs(rest, least, every)


def _pairs(table: pa.Table, least: float, every: bool) -> Iterator[pa.RecordBatch]:
    n = len(table)
    if n < 2:
        return
    node, doc, size = (table[c].to_numpy() for c in ("node", "doc_id", "n_shingles"))
    sketch = table["sketch"].combine_chunks().flatten().to_numpy().reshape(n, -1)
    label = table["label"].to_numpy() if every else None
    partner = np.full(n, -1)
    found = []
    for gap in range(1, n):
        a = np.flatnonzero(node[:-gap] == node[gap:])
        if not len(a):
            break
        b = a + gap
        if every:
            a, b = a[label[a] != label[b]], b[label[a] != label[b]]
        near = (sketch[a] == sketch[b]).mean(axis=1) >= least - SKETCH_MARGIN
        near &= np.minimum(size[a], size[b]) >= least * np.maximum(size[a], size[b]) - 1e-9
        a, b = a[near], b[near]
        if every:
            found.append(np.stack([doc[a], doc[b]]))
        else:
            partner[b] = a  # ever farther back: the first partner stays
            lone = a[partner[a] < 0]
            partner[lone] = lone + gap
    if not every:
        has = np.flatnonzero(partner >= 0)
        found = [np.stack([doc[has], doc[partner[has]]])]
    pairs = np.concatenate(found, axis=1) if found else np.zeros((2, 0), np.int64)
    yield pa.RecordBatch.from_arrays([pa.array(pairs.min(axis=0)), pa.array(pairs.max(axis=0))], ["a", "b"])


def _confirmed(batches: Iterator[pa.RecordBatch], shingle: int, percent: int) -> Iterator[pa.RecordBatch]:
    """The pairs whose full shingle sets are similar enough."""
    for batch in batches:
        keep = []
        left = (own for x in text_slices(batch["text_a"]) for own in shingle_sets(x.lowered(), shingle))
        right = (own for x in text_slices(batch["text_b"]) for own in shingle_sets(x.lowered(), shingle))
        for a, b in zip(left, right, strict=True):
            both = len(np.intersect1d(a, b, assume_unique=True))
            keep.append(both > 0 and 100 * both >= percent * (len(a) + len(b) - both))
        yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))


def _links(pairs: DataFrame, texts: DataFrame, shingle: int, percent: int) -> DataFrame:
    """Confirmed links among the proposed pairs."""
    both = pairs.join(texts.select(F.col("doc_id").alias("a"), F.col("text").alias("text_a")), "a").join(
        texts.select(F.col("doc_id").alias("b"), F.col("text").alias("text_b")), "b"
    )
    return both.select("a", "b", "text_a", "text_b").mapInArrow(
        lambda batches: _confirmed(batches, shingle, percent), "a long, b long"
    )


def _cells(shingles: np.ndarray) -> np.ndarray:
    return (shingles >> np.uint64(64 - CELL_BITS)).astype(np.int64)


def _counts(batches: Iterator[pa.RecordBatch], shingle: int) -> Iterator[pa.RecordBatch]:
    """How many documents have a shingle in each cell."""
    for batch in batches:
        sets = [own for texts in text_slices(batch["text"]) for own in shingle_sets(texts.lowered(), shingle)]
        cell, n = np.unique(_cells(np.concatenate(sets)), return_counts=True) if sets else (np.zeros(0, np.int64),) * 2
        yield pa.RecordBatch.from_arrays([pa.array(cell, pa.int64()), pa.array(n, pa.int64())], ["cell", "n"])


def _rare_and_common(batches: Iterator[pa.RecordBatch], shingle: int, percent: int, often) -> Iterator[pa.RecordBatch]:
    """Per document, its rarest shingles (as ``rare``), or all its common ones if they alone may make it similar to another."""
    for batch in batches:
        rows = []
        ids, labels = batch["doc_id"].to_pylist(), batch["label"].to_pylist()
        sets = (own for texts in text_slices(batch["text"]) for own in shingle_sets(texts.lowered(), shingle))
        for doc_id, label, own in zip(ids, labels, sets, strict=True):
            n = often.value[_cells(own)]
            order = np.lexsort((own, n))
            own, n, size = own[order], n[order], len(own)
            least = -(-percent * size // 100)
            # if the other set is no smaller, even more must be shared
            early = size + 1 + (-2 * percent * size // (100 + percent))
            first = np.flatnonzero((n[: size - least + 1] > 1) & (n[: size - least + 1] <= SMALL_NODE))
            common = own[n > SMALL_NODE]
            rows.append((doc_id, label, size, own[first].view(np.int64), first < early, common.view(np.int64) if len(common) >= least else None))
        columns = list(zip(*rows, strict=True)) or [[]] * 6
        kinds = [pa.int64(), pa.int64(), pa.int64(), pa.list_(pa.int64()), pa.list_(pa.bool_()), pa.list_(pa.int64())]
        yield pa.RecordBatch.from_arrays([pa.array(c, kind) for c, kind in zip(columns, kinds, strict=True)], ["doc_id", "label", "size", "rare", "early", "common"])


def _matrix(sets: list[np.ndarray], known: np.ndarray) -> np.ndarray:
    """Which of the ``known`` shingles each set has, as zeros and ones."""
    out = np.zeros((len(sets), len(known)), np.float32)
    for row, own in zip(out, sets, strict=True):
        row[np.searchsorted(known, np.intersect1d(own, known, assume_unique=True))] = 1
    return out


def _common_links(rows: pa.Table, percent: int) -> pa.Table:
    """Links of a block of asked documents to a part of the crowd, one for each document and label."""
    asked = rows["asked"].to_numpy()
    doc, label, size = (rows[c].to_numpy() for c in ("doc_id", "label", "size"))
    sets = [x.values.to_numpy() for x in rows["common"]]
    x, y = np.flatnonzero(asked), np.flatnonzero(~asked)
    links = set()
    if len(x) and len(y):
        every = np.unique(np.concatenate([sets[i] for i in x]))
        both = np.zeros((len(x), len(y)), np.float32)
        for at in range(0, len(every), 4096):
            part = every[at : at + 4096]
            both += _matrix([sets[i] for i in x], part) @ _matrix([sets[i] for i in y], part).T
        alike = (100 + percent) * both >= percent * (size[x][:, None] + size[y][None, :])
        i, j = np.nonzero(alike & (label[x][:, None] != label[y][None, :]))
        links = set({(doc[x[a]], label[y[b]]): (doc[x[a]], doc[y[b]]) for a, b in zip(i, j, strict=True)}.values())
    return pa.table({"a": pa.array([int(min(p)) for p in links], pa.int64()), "b": pa.array([int(max(p)) for p in links], pa.int64())})


def _crowd_pairs(texts: DataFrame, shingle: int, percent: int) -> tuple[DataFrame, DataFrame]:
    """All pairs with different labels that may be similar enough, and links that are certain already.

    Shingles are rare if at most ``SMALL_NODE`` of the documents have them. Sort each set from rare to common: two similar sets then
    share one of their first 1 - t shingles, and one of the first (1 - t) / (1 + t) of the smaller set, plus one each. If that one is rare, a join on
    rare shingles proposes the pair, and no document meets more than ``SMALL_NODE`` others there. If two sets share common shingles only,
    these must fill t of both. Such documents lie close to a template; those outside the largest label are compared with all of them, block by
    block, on their common shingles alone, which gives exact links and leaves nothing to verify. ``texts`` needs doc_id, label and text.
    """
    spark = texts.sparkSession
    counted = texts.select("text").mapInArrow(lambda batches: _counts(batches, shingle), "cell long, n long")
    counted = counted.groupBy("cell").agg(F.sum("n").alias("n")).where("n > 1").toArrow()
    # one number for each of a fixed number of cells: never too low, so no shingle passes as rarer than it is
    often = np.ones(1 << CELL_BITS, np.int32)
    often[counted["cell"].to_numpy()] = np.minimum(counted["n"].to_numpy(), np.iinfo(np.int32).max)
    known = spark.sparkContext.broadcast(often)
    rows = texts.select("doc_id", "label", "text").mapInArrow(
        lambda batches: _rare_and_common(batches, shingle, percent, known),
        "doc_id long, label long, size long, rare array<long>, early array<boolean>, common array<long>",
    )
    rows = materialize(rows, "dedup_rare_shingles")
    first = rows.select("doc_id", "label", "size", F.explode(F.arrays_zip("rare", "early")).alias("x")).select("doc_id", "label", "size", "x.*")
    x, y = first.where("early").alias("x"), first.alias("y")
    fits = (F.col("x.size") <= F.col("y.size")) & (F.col("x.size") * 100 >= F.col("y.size") * percent)
    on = (F.col("x.rare") == F.col("y.rare")) & (F.col("x.label") != F.col("y.label")) & fits
    pairs = x.join(y, on).select(F.least("x.doc_id", "y.doc_id").alias("a"), F.greatest("x.doc_id", "y.doc_id").alias("b")).distinct()

    close = rows.where("common IS NOT NULL").select("doc_id", "label", "size", "common")
    top = close.groupBy("label").count().orderBy(F.desc("count"), "label").first()
    others = close.where(F.col("label") != (top.label if top else None))
    blocks, parts = (max(1, -(-df.count() // CROWD_BLOCK)) for df in (others, close))

    def dealt(df: DataFrame, own: str, n: int, each: str, times: int) -> DataFrame:
        block = F.pmod(F.xxhash64("doc_id"), F.lit(n)).alias(own)
        return df.select("*", block, F.explode(F.sequence(F.lit(0), F.lit(times - 1))).alias(each), F.lit(own == "block").alias("asked"))

    met = dealt(others, "block", blocks, "part", parts).unionByName(dealt(close, "part", parts, "block", blocks))
    links = met.groupBy("block", "part").applyInArrow(lambda table: _common_links(table, percent), "a long, b long")
    return pairs, links


def near_duplicates(docs: DataFrame, shingle: int = 5, percent: int = 80) -> DataFrame:
    """Group documents whose shingle sets have a Jaccard similarity of ``percent`` or more.

    ``docs`` needs doc_id (long) and text; other columns are ignored. Words are compared with A-Z in
    lower case. Returns one row per input row: doc_id, n_shingles, component_id (the smallest doc_id
    reachable over links, the row's own included) and kept (doc_id = component_id). A text with
    fewer words than a shingle counts as one shingle; a NULL or wordless text is linked with nothing.
    Rows with a NULL doc_id come back alone in a component NULL and are kept. Repeated rows with one
    doc_id share its component.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    signed = materialize(
        docs.mapInArrow(
            lambda batches: _signatures(batches, shingle),
            "doc_id long, n_shingles long, digest long, digest2 long, tokens array<int>",
        ),
        "dedup_signatures",
    )
    usable = (F.col("n_shingles") > 0) & F.col("doc_id").isNotNull()
    classes = materialize(
        signed.where(usable).groupBy("digest", "digest2").agg(F.min("doc_id").alias("class_id")), "dedup_classes"
    )
    first = signed.join(classes, F.col("doc_id") == F.col("class_id"), "left_semi").dropDuplicates(["doc_id"])
    nodes = materialize(_small_nodes(first), "dedup_small_nodes")

    def proposed(rows: DataFrame, every: bool) -> DataFrame:
        dealt = rows.repartition("node").sortWithinPartitions("node", "doc_id")
        pairs = dealt.mapInArrow(lambda batches: _similar(batches, percent / 100, every), "a long, b long")
        return materialize(pairs.distinct(), "dedup_pairs")

    pairs = proposed(nodes, every=False)
    ends = pairs.select(F.col("a").alias("doc_id")).unionByName(pairs.select(F.col("b").alias("doc_id"))).distinct()
    # the ids grow with the documents: join them by key at every size, never by sending them to all tasks
    texts = materialize(docs.join(ends.hint("merge"), "doc_id").dropDuplicates(["doc_id"]), "dedup_texts")
    links = materialize(_links(pairs, texts, shingle, percent), "dedup_links")
    labels = linked_components(links, "a", "b").withColumnRenamed("node", "doc_id")

    def joined(labels: DataFrame, more: DataFrame) -> DataFrame:
        if more.isEmpty():
            return labels
        stars = labels.select(F.col("doc_id").alias("a"), F.col("label").alias("b"))
        return linked_components(stars.unionByName(more), "a", "b").withColumnRenamed("node", "doc_id")

    # pairs that the first links left apart
    labelled = nodes.where("crowd IS NULL").join(ends, "doc_id").join(labels, "doc_id", "left").withColumn("label", F.coalesce("label", "doc_id"))
    apart = proposed(labelled, every=True).join(pairs, ["a", "b"], "left_anti")
    labels = joined(labels, materialize(_links(apart, texts, shingle, percent), "dedup_links"))
    # crowds that are not yet one component
    crowds = nodes.where("crowd IS NOT NULL").select("crowd", "doc_id").distinct().join(labels, "doc_id", "left")
    crowds = materialize(crowds.withColumn("label", F.coalesce("label", "doc_id")), "dedup_crowds")
    mixed = crowds.groupBy("crowd").agg(F.min("label").alias("low"), F.max("label").alias("high")).where("low < high")
    members = materialize(crowds.join(mixed, "crowd", "left_semi").select("doc_id", "label").distinct(), "dedup_crowds")
    if not members.isEmpty():
        texts = materialize(docs.join(members.hint("merge"), "doc_id").dropDuplicates(["doc_id"]), "dedup_texts")
        pairs, close = _crowd_pairs(texts, shingle, percent)
        links = _links(materialize(pairs, "dedup_pairs"), texts, shingle, percent)
        labels = joined(labels, materialize(links.unionByName(close), "dedup_links"))

    grouped = classes.join(labels, F.col("class_id") == F.col("doc_id"), "left").select(
        "digest", "digest2", F.coalesce("label", "class_id").alias("component_id")
    )
    component = F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id"))
    return signed.join(materialize(grouped, "dedup_groups"), ["digest", "digest2"], "left").select(
        "doc_id",
        "n_shingles",
        F.when(F.col("doc_id").isNotNull(), component).alias("component_id"),
        F.coalesce(F.col("doc_id") == component, F.lit(True)).alias("kept"),
    )
