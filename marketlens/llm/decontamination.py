"""Find benchmark items inside documents by SimHash fingerprints of item-sized windows.

Every item has a 128-bit SimHash of its word shingles. A document window of the item's length whose
shingles are 80 % alike differs from the item in about 19 bits, with a standard deviation of 4.
Fingerprints within 40 bits are candidates. They are found by multi-index blocks: of 16 blocks of
8 bits, two fingerprints within 40 bits (even 47) must have one that differs in two bits at most,
so looking up each block among the items' blocks misses none of them. The candidates are then
compared exactly, by the weighted Jaccard similarity of their shingles, each weighted by how often
it occurs.

Items are a stated query set: they are sent to every task in groups of bounded size, and all
documents are searched for each group. Windows that hold no shingle of any item have similarity 0
and get no fingerprint.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlens.llm.words import mix, text_slices, windows

#: Bits in which a candidate's fingerprint may differ from the item's.
RADIUS = 40
#: Items searched for in one pass over the documents; they take about 2 KB each in every task.
ITEMS_PER_PASS = 20_000
_BLOCKS = 16
_ONES = np.array([bin(i).count("1") for i in range(256)], np.uint8)
_FOUND = "doc_id long, item_id long, start_word int, n_words int, hamming int, similarity double"


def _bits(shingles: np.ndarray) -> np.ndarray:
    """The 128 hash bits of each shingle as +1 and -1."""
    both = np.stack([mix(shingles), mix(shingles ^ np.uint64(0x5851F42D4C957F2D))], axis=1)
    return np.unpackbits(both.view(np.uint8).reshape(-1, 16), axis=1).astype(np.int32) * 2 - 1


@dataclass
class _Items:
    """Items of one length in words: ids, sorted shingles, fingerprints, and items by block value."""

    n_words: int
    shingle: int
    ids: list[int]
    shingles: list[np.ndarray]
    prints: np.ndarray
    near: np.ndarray  # [block, value, item]: whether the item's block is within two bits of the value


def _prepared(rows: list, shingle: int) -> list[_Items]:
    by_length: dict[int, list] = {}
    for texts in text_slices(pa.array([r.text for r in rows], pa.string())):
        start, end, bounds = texts.word_bounds()
        words = texts.hashes(start, end)
        for i in range(len(texts)):
            own = words[bounds[i] : bounds[i + 1]]
            if len(own):
                size = min(shingle, len(own))
                runs, _ = windows(own, np.array([0, len(own)]), size)
                by_length.setdefault(len(own), []).append((rows[texts.first + i].item_id, np.sort(runs)))
    out = []
    for n, items in sorted(by_length.items()):
        prints = np.packbits(np.array([_bits(s).sum(axis=0) > 0 for _, s in items]), axis=1)
        near = _ONES[np.arange(256, dtype=np.uint8)[None, :, None] ^ prints.T[:, None, :]] <= 2
        out.append(_Items(n, min(shingle, n), [i for i, _ in items], [s for _, s in items], prints, near))
    return out


def _alike(a: np.ndarray, b: np.ndarray) -> float:
    """Weighted Jaccard similarity of two shingle lists."""
    keys, index = np.unique(np.concatenate([a, b]), return_inverse=True)
    x, y = np.bincount(index[: len(a)], minlength=len(keys)), np.bincount(index[len(a) :], minlength=len(keys))
    return float(np.minimum(x, y).sum() / np.maximum(x, y).sum())


def _search(batches: Iterator[pa.RecordBatch], groups, least: float) -> Iterator[pa.RecordBatch]:
    items: list[_Items] = groups.value
    known = {k: np.unique(np.concatenate([s for x in items if x.shingle == k for s in x.shingles])) for k in {x.shingle for x in items}}
    # a table over 20 bits of the hash answers most lookups
    maybe = {k: np.bincount((v >> np.uint64(44)).astype(np.int64), minlength=1 << 20) > 0 for k, v in known.items()}
    for batch in batches:
        found = []
        ids = batch["doc_id"]
        for texts in text_slices(batch["text"]):
            start, end, bounds = texts.word_bounds()
            words = texts.hashes(start, end)
            for size, wanted in known.items():
                runs, at = windows(words, bounds, size)
                index = np.flatnonzero(maybe[size][(runs >> np.uint64(44)).astype(np.int64)])
                index = index[wanted[np.minimum(np.searchsorted(wanted, runs[index]), len(wanted) - 1)] == runs[index]]
                text = np.searchsorted(at, index, "right") - 1
                for i in np.unique(text):
                    own, hits = runs[at[i] : at[i + 1]], index[text == i] - at[i]
                    doc_id = ids[int(texts.first + i)].as_py()
                    for x in items:
                        if x.shingle == size:
                            found += [(doc_id, *f) for f in _in_text(own, hits, x, least)]
        yield pa.RecordBatch.from_pylist(
            [dict(zip(("doc_id", "item_id", "start_word", "n_words", "hamming", "similarity"), f, strict=True)) for f in found],
            pa.schema(
                [("doc_id", pa.int64()), ("item_id", pa.int64()), ("start_word", pa.int32()), ("n_words", pa.int32())]
                + [("hamming", pa.int32()), ("similarity", pa.float64())]
            ),
        )


def _in_text(own: np.ndarray, hits: np.ndarray, items: _Items, least: float) -> Iterator[tuple]:
    """Item-sized windows of one text that are similar to an item: the best window of each item.

    A text shorter than the items is one window as a whole.
    """
    width = items.n_words - items.shingle + 1
    if len(own) < width:
        if len(own) / width < least:  # too short to be similar enough
            return
        width = len(own)
    # windows that hold a shingle of some item, in stretches that lie together
    near = np.zeros(len(own) - width + 2, np.int32)
    np.add.at(near, np.clip(hits - width + 1, 0, len(near) - 1), 1)
    np.add.at(near, np.minimum(hits + 1, len(near) - 1), -1)
    at = np.flatnonzero(np.cumsum(near[:-1]) > 0)
    best: dict[int, tuple] = {}
    for part in np.split(at, np.flatnonzero(np.diff(at) > 1) + 1):
        for low in range(0, len(part), 4096):
            starts = part[low : low + 4096]
            if not len(starts):
                continue
            first = starts[0]
            total = np.zeros((starts[-1] - first + width + 1, 128), np.int32)
            np.cumsum(_bits(own[first : starts[-1] + width]), axis=0, out=total[1:])
            prints = np.packbits(total[starts - first + width] - total[starts - first] > 0, axis=1)
            candidate = np.zeros((len(starts), len(items.ids)), bool)
            for block in range(_BLOCKS):
                candidate |= items.near[block, prints[:, block]]
            window, item = np.nonzero(candidate)
            distance = _ONES[prints[window] ^ items.prints[item]].sum(axis=1, dtype=np.int32)
            for w, i, d in zip(*(v[distance <= RADIUS] for v in (window, item, distance)), strict=True):
                alike = _alike(own[starts[w] : starts[w] + width], items.shingles[i])
                if alike >= least and alike > best.get(i, (0, 0, 0, 0, 0.0))[4]:
                    best[i] = (items.ids[i], int(starts[w]), width + items.shingle - 1, int(d), alike)
    yield from best.values()


def find_benchmark_items(docs: DataFrame, items: DataFrame, shingle: int = 5, least: float = 0.8) -> DataFrame:
    """Documents that contain a benchmark item, or a passage at least ``least`` similar to one.

    ``docs`` needs doc_id and text, ``items`` item_id and text; other columns are ignored. Texts are
    compared by runs of ``shingle`` words in lower case, accented letters included; an item with fewer words is one run.
    A text with fewer words than an item is compared with it as a whole.
    Returns one row per document and item found, for the most similar window (the first of equal ones):
    doc_id, item_id, start_word, n_words, hamming, similarity. NULL, empty and wordless texts contain
    nothing and are contained in nothing. Repeated rows are reported once.
    """
    spark = docs.sparkSession
    items = items.select(F.col("item_id").cast("long").alias("item_id"), F.lower("text").alias("text")).where(F.col("text").isNotNull())
    n = items.count()
    passes = -(-n // ITEMS_PER_PASS)
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.lower("text").alias("text")).where(F.col("text").isNotNull())
    found = spark.createDataFrame([], _FOUND) if not passes else None
    for k in range(passes):
        part = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(passes)) == k).collect()
        groups = _prepared(part, shingle)
        if groups:
            sent = spark.sparkContext.broadcast(groups)
            one = texts.mapInArrow(lambda batches, sent=sent: _search(batches, sent, least), _FOUND)
            found = one if found is None else found.unionByName(one)
    if found is None:
        found = spark.createDataFrame([], _FOUND)
    best = Window.partitionBy("doc_id", "item_id").orderBy(F.desc("similarity"), "start_word")
    return found.withColumn("place", F.row_number().over(best)).where("place = 1").drop("place")
