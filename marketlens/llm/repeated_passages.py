"""Removal of passages that repeat inside or across documents, behind a count-min prefilter.

Every run of ``window`` words is a window. Equal windows share an anchor: the smallest hashed run of
words inside them, so one anchor stands for several neighbouring windows. The first pass counts
anchors in a count-min sketch, built per task and merged by cell range. A sketch never counts too
few, so every repeated window has an anchor counted at least twice. The second pass hashes only the
windows of such anchors to 96 bits and groups them exactly, losing none.

The merged sketch keeps one bit per cell ("counted more than once") and has a fixed size: 32 MB for
two rows of 2**27 cells, whatever the input. On inputs far beyond 10**8 anchors it lets more single
windows through to the exact pass; the result stays the same. Raise ``cells`` there.

Equal windows of one slice of texts are reduced to the earliest before the shuffle, so a passage that
a third of all documents share reaches its task once per slice and not once per document.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlens.llm.words import Texts, mix, text_slices, windows

CELLS = 1 << 27
_SEGMENTS = 64
_PLACE = np.uint64((1 << 24) - 1)
_FOUND = "h long, h2 int, doc_id long, start int, run int"


def _anchors(words: np.ndarray, bounds: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Each window's anchor, as its hash above its place, and the index of each text's first window.

    Of equal hashes in a window the leftmost counts, so equal windows have equal anchors at equal places.
    """
    part = max(1, window * 2 // 5)
    runs, at = windows(words, bounds, part)
    span = window - part + 1
    low = (runs & ~_PLACE) | (np.arange(len(runs), dtype=np.uint64) & _PLACE)
    width = 1
    while width < span:
        step = min(width, span - width)
        low = np.minimum(low[:-step], low[step:]) if len(low) > step else low[:0]
        width += step
    counts = np.maximum(np.diff(bounds) - window + 1, 0)
    starts = np.concatenate([[0], np.cumsum(counts)])
    return low[np.arange(starts[-1]) + np.repeat(at[:-1] - starts[:-1], counts)], starts


def _cells(anchors: np.ndarray, cells: int) -> list[np.ndarray]:
    """The cell of each anchor in either row of the sketch."""
    value = mix(anchors >> np.uint64(24))
    return [(value % np.uint64(cells)).astype(np.int64), ((value >> np.uint64(32)) % np.uint64(cells)).astype(np.int64)]


def _words(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    start, end, bounds = texts.word_bounds()
    return texts.hashes(start, end), bounds


def _count(batches: Iterator[pa.RecordBatch], window: int, cells: int) -> Iterator[pa.RecordBatch]:
    """Partial sketches: per row and cell range, the cells hit, twice where hit more than once."""
    size = cells // _SEGMENTS
    for batch in batches:
        hit: list[list[np.ndarray]] = [[], []]
        for texts in text_slices(batch["text"]):
            anchors, _ = _anchors(*_words(texts), window)
            # a place counts once, however many windows it is the anchor of
            for row, cell in zip(hit, _cells(anchors[np.diff(anchors, prepend=~anchors[:1]) != 0], cells), strict=True):
                row.append(cell)
        for row, parts in enumerate(hit):
            cell = np.sort(np.concatenate(parts)) if parts else np.zeros(0, np.int64)
            # of a cell hit more than twice, two are enough
            cell = cell[np.concatenate([np.ones(min(2, len(cell)), bool), cell[2:] != cell[:-2]])]
            edges = np.searchsorted(cell, np.arange(_SEGMENTS + 1) * size)
            full = np.flatnonzero(np.diff(edges))
            hits = [(cell[edges[i] : edges[i + 1]] - i * size).astype(np.uint32).tobytes() for i in full]
            yield pa.RecordBatch.from_arrays(
                [pa.array(full + row * _SEGMENTS, pa.int32()), pa.array(hits, pa.binary())], ["segment", "hits"]
            )


def _merge(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    """One bit per cell of each cell range: whether it was hit more than once."""
    seen: dict[int, np.ndarray] = {}
    for batch in batches:
        for segment, hits in zip(batch["segment"].to_pylist(), batch["hits"], strict=True):
            once = seen.setdefault(segment, np.zeros((2, size // 8), np.uint8))
            cell = np.frombuffer(hits.as_buffer(), np.uint32)
            twice = np.concatenate([cell[1:] == cell[:-1], [False]])
            new = np.zeros((2, size), np.uint8)
            new[0, cell], new[1, cell[twice]] = 1, 1
            new = np.packbits(new, axis=1)
            once[1] |= new[1] | (once[0] & new[0])
            once[0] |= new[0]
    yield pa.RecordBatch.from_arrays(
        [pa.array(list(seen), pa.int32()), pa.array([x[1].tobytes() for x in seen.values()], pa.binary())],
        ["segment", "hits"],
    )


def _repeated(batches: Iterator[pa.RecordBatch], window: int, cells: int, sketch) -> Iterator[pa.RecordBatch]:
    """Windows that may repeat: the earliest of each slice to be grouped, and runs of later ones.

    The later ones (``run`` > 0) are known to repeat; they carry a hash only to spread them evenly.
    """
    bits = sketch.value
    for batch in batches:
        batch = batch.take(pa.array(np.argsort(batch["doc_id"].to_numpy(), kind="stable")))
        ids = batch["doc_id"].to_numpy()
        for texts in text_slices(batch["text"]):
            words, bounds = _words(texts)
            anchors, starts = _anchors(words, bounds, window)
            often = np.ones(len(anchors), bool)
            for row, cell in zip(bits, _cells(anchors, cells), strict=True):
                often &= (row[cell >> 3] >> (7 - (cell & 7)).astype(np.uint8)) & 1 == 1
            index = np.flatnonzero(often)
            if not len(index):
                continue
            text = np.searchsorted(starts, index, "right") - 1
            hashes = windows(words, bounds, window)[0][index]
            second = mix(windows(words[::-1], len(words) - bounds[::-1], window)[0][::-1][index])
            start, doc = index - starts[text], ids[text + texts.first]
            order = np.argsort(hashes, kind="stable")
            head = np.ones(len(order), bool)
            head[1:] = hashes[order][1:] != hashes[order][:-1]
            first = order[np.maximum.accumulate(np.where(head, np.arange(len(order)), 0))]
            later = np.zeros(len(order), bool)
            later[order] = (doc[first] != doc[order]) | (start[first] != start[order])
            yield _rows(hashes[~later], second[~later], doc[~later], start[~later], np.zeros((~later).sum(), np.int32))
            where = np.flatnonzero(later)
            head = np.ones(len(where), bool)
            head[1:] = (np.diff(index[where]) != 1) | (np.diff(text[where]) != 0)
            at = np.flatnonzero(head)
            where, run = where[at], np.diff(np.append(at, len(where)))
            yield _rows(mix(hashes[where] + start[where].astype(np.uint64)), second[where], doc[where], start[where], run)


def _rows(h, h2, doc, start, run) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [
            pa.array(h.view(np.int64)),
            pa.array((h2 >> np.uint64(32)).astype(np.uint32).view(np.int32)),
            pa.array(doc),
            pa.array(start.astype(np.int32)),
            pa.array(run.astype(np.int32)),
        ],
        ["h", "h2", "doc_id", "start", "run"],
    )


def _without(batches: Iterator[pa.RecordBatch], window: int) -> Iterator[pa.RecordBatch]:
    """Each text without the words its repeated windows cover."""
    for batch in batches:
        total, removed, kept = [], [], []
        for text, found in zip(batch["text"], batch["found"], strict=True):
            words = (text.as_py() or "").encode().split()
            total.append(len(words))
            if found.is_valid:
                spans = found.values.flatten()
                start, run = spans[0].to_numpy(), spans[1].to_numpy()
                edge = np.zeros(len(words) + 1, np.int64)
                np.add.at(edge, start, 1)
                np.add.at(edge, np.minimum(start + np.maximum(run, 1) + window - 1, len(words)), -1)
                words = [words[i] for i in np.flatnonzero(np.cumsum(edge[:-1]) == 0)]
            removed.append(total[-1] - len(words))
            kept.append(b" ".join(words))
        yield pa.RecordBatch.from_arrays(
            [batch["doc_id"], pa.array(total, pa.int64()), pa.array(removed, pa.int64()), pa.array(kept, pa.binary()).cast(pa.string())],
            ["doc_id", "n_words", "n_removed", "kept_text"],
        )


def remove_repeated_passages(docs: DataFrame, window: int = 20, cells: int = CELLS) -> DataFrame:
    """Drop every word that lies in a window of words also found earlier.

    Earlier means in a document with a smaller doc_id, or nearer the start of the same one. Windows are
    judged on the input, not on what is left of it. Words are taken as they are, in upper or lower case.

    ``docs`` needs doc_id (long) and text; other columns are ignored. Returns one row per input row:
    doc_id, n_words, n_removed and kept_text, the words left joined by single spaces. NULL and empty texts
    have no words. Texts with fewer words than a window stay whole, and so do rows with a NULL doc_id,
    which no other row is compared with. Rows that share a doc_id must share their text.
    """
    spark = docs.sparkSession
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    known = docs.where(F.col("doc_id").isNotNull())
    merged = (
        known.select("text")
        .mapInArrow(lambda batches: _count(batches, window, cells), "segment int, hits binary")
        .repartition("segment")
        .mapInArrow(lambda batches: _merge(batches, cells // _SEGMENTS), "segment int, hits binary")
    )
    bits = np.zeros((2, _SEGMENTS, cells // _SEGMENTS // 8), np.uint8)
    for row in merged.collect():  # a fixed number of cell ranges of a fixed size
        bits[row.segment // _SEGMENTS, row.segment % _SEGMENTS] = np.frombuffer(row.hits, np.uint8)
    sketch = spark.sparkContext.broadcast(bits.reshape(2, -1))
    windows_ = known.mapInArrow(lambda batches: _repeated(batches, window, cells, sketch), _FOUND)
    place = F.rank().over(Window.partitionBy("h", "h2").orderBy("doc_id", "start"))
    found = (
        windows_.withColumn("place", place)
        .where((F.col("run") > 0) | (F.col("place") > 1))
        .groupBy("doc_id")
        .agg(F.collect_list(F.struct("start", "run")).alias("found"))
    )
    return docs.join(found, "doc_id", "left").mapInArrow(
        lambda batches: _without(batches, window), "doc_id long, n_words long, n_removed long, kept_text string"
    )
