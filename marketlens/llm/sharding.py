"""Shards of near-equal size from a consistent-hash ring with bounded loads.

The ring has 2**16 cells. Every shard owns many points on it; a document belongs to the first point
clockwise from its own hash. A shard takes documents until it holds its fair share of all bytes. Documents
that meet a full shard continue clockwise to the next one with room, so no shard is overfull, and only
the overflow leaves its place on the ring.

Only the size of each cell goes to the driver, a fixed number of rows, and comes back as ranges of bytes
per shard. Documents are numbered inside cells, so no task handles a whole shard.
"""

from __future__ import annotations

from bisect import bisect_left

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlens.llm.words import mix, seeds
from marketlens.session import materialize

RING_BITS = 16
POINTS_PER_SHARD = 256
#: How far a shard may exceed its fair share of bytes.
SLACK = 0.001
#: Bytes that a document takes besides its text.
ROW_BYTES = 16


def place_cells(cells: list[tuple[int, int]], shards: int, slack: float) -> list[tuple[int, int, int, int]]:
    """Deal ring cells, given as (cell, bytes), to shards: (cell, from byte, to byte, shard)."""
    hashes = mix(seeds(shards * POINTS_PER_SHARD, 77))
    ring = sorted((int(h) >> (64 - RING_BITS), int(h), i // POINTS_PER_SHARD) for i, h in enumerate(hashes))
    room = [int((1 + slack) * sum(size for _, size in cells) / shards) + 1] * shards
    parts = []
    for cell, size in sorted(cells):
        done = 0
        while done < size:
            shard = ring[bisect_left(ring, (cell,)) % len(ring)][2]
            take = min(room[shard], size - done)
            parts.append((cell, done, done + take, shard))
            done += take
            room[shard] -= take
            if not room[shard]:
                ring = [x for x in ring if x[2] != shard]
    return parts


def number_in_order(rows: DataFrame, *order: str) -> DataFrame:
    """Add slot, each row's number in its shard from 0, gapless and in the given order.

    Rows are numbered in ranges, and a shard may span several, so no task needs to hold a whole shard.
    """
    spread = max(1, int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    ordered = materialize(
        rows.repartitionByRange(spread, "shard", *order)
        .sortWithinPartitions("shard", *order)
        .withColumn("at", F.monotonically_increasing_id()),
        "shard_order",
    ).withColumn("part", F.shiftright("at", 33))
    runs = ordered.groupBy("part", "shard").agg(F.count(F.lit(1)).alias("n"), F.min("at").alias("first"))
    before = Window.partitionBy("shard").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = runs.select("part", "shard", (F.coalesce(F.sum("n").over(before), F.lit(0)) - F.col("first")).alias("start"))
    # at most one row per range and one per shard
    return ordered.join(F.broadcast(starts), ["part", "shard"]).select(*rows.columns, (F.col("start") + F.col("at")).alias("slot"))


def shard_by_size(docs: DataFrame, shards: int, slack: float = SLACK) -> DataFrame:
    """Deal documents to ``shards`` shards of near-equal bytes.

    ``docs`` needs doc_id and text; other columns are ignored. Returns one row per input row: doc_id, size (bytes of
    the text in UTF-8 plus ``ROW_BYTES``), text_crc32 (a NULL text counts as empty), shard from 0 and slot, the row's
    number in its shard, gapless from 0. A shard exceeds its share by ``slack`` and half a document at most where cells
    are split. Equal rows are spread like any others.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    rows = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        (F.octet_length(text) + ROW_BYTES).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"),
    ).withColumn("point", F.xxhash64("doc_id", "text_crc32"))
    along = Window.partitionBy("cell").orderBy("point", "doc_id", "size")
    rows = materialize(
        rows.withColumn("cell", F.shiftrightunsigned("point", 64 - RING_BITS).cast("int"))
        .withColumn("number", F.row_number().over(along))
        .withColumn("until", F.sum("size").over(along.rowsBetween(Window.unboundedPreceding, 0))),
        "shard_rows",
    )
    cells = [(r.cell, r.size) for r in rows.groupBy("cell").agg(F.max("until").alias("size")).collect()]
    parts = rows.sparkSession.createDataFrame(
        [(i, *part) for i, part in enumerate(place_cells(cells, shards, slack))],
        "part int, in_cell int, low long, high long, shard int",
    )
    middle = F.col("until") - F.col("size") / 2
    dealt = rows.join(
        F.broadcast(parts),  # at most one row per cell and one per shard
        (F.col("cell") == F.col("in_cell")) & (middle >= F.col("low")) & (middle < F.col("high")),
    )
    counts = dealt.groupBy("part", "shard").agg(F.count(F.lit(1)).alias("n"), F.min("number").alias("first"))
    before = Window.partitionBy("shard").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select("part", (F.coalesce(F.sum("n").over(before), F.lit(0)) - F.col("first")).alias("start"))
    return dealt.join(F.broadcast(starts), "part").select(
        "doc_id", "size", "text_crc32", "shard", (F.col("start") + F.col("number")).cast("long").alias("slot")
    )
