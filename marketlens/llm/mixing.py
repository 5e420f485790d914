"""Mix sources to target weights with a Pfair schedule.

Each source's documents are cut into blocks. Block k of a source with weight w is released at slot
k / w and due at slot (k + 1) / w. Every slot goes to the released block that is due first. All blocks
then keep their windows, so at every slot each source is less than one block away from its target.

Sources of equal weight are scheduled as one group and take its slots in turn, which keeps them within
the same bound. The schedule of the groups repeats after one cycle of integer weights, so only a cycle is planned
on the driver; every block finds its slot by arithmetic. When a source runs out, the others go on in their own
proportions. No document is dropped or repeated.
"""

from __future__ import annotations

import heapq
import json
from bisect import bisect_left
from fractions import Fraction
from math import lcm

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketlens.session import materialize

BLOCK_ROWS = 16
#: Weights are exact if they repeat within this many slots, else met to one part in so many.
LONGEST_CYCLE = 1 << 16
_CELLS = 1024
_PAGES = 4096


def _exact(weight: float | Fraction) -> Fraction:
    """The simple fraction that a weight stands for: 0.1 is a tenth and 1 / 3 a third."""
    near = Fraction(weight).limit_denominator(100_000)
    return near if float(near) == float(weight) else Fraction(str(weight))


def _parts(weights: dict[int, Fraction]) -> dict[int, int]:
    """Weights as integers without a common factor."""
    total = sum(weights.values())
    shares = {k: w / total for k, w in weights.items()}
    cycle = lcm(*(w.denominator for w in shares.values()))
    if cycle > LONGEST_CYCLE:
        return {k: max(1, round(LONGEST_CYCLE * w)) for k, w in shares.items()}
    return {k: int(w * cycle) for k, w in shares.items()}


def cycle_places(parts: dict[int, int]) -> dict[int, list[int]]:
    """The slots of each group in one cycle: of the released blocks, the one due first."""
    cycle = sum(parts.values())
    places: dict[int, list[int]] = {k: [] for k in parts}
    coming, due = [(0, k) for k in sorted(parts)], []
    for slot in range(cycle):
        while coming and coming[0][0] <= slot:
            k = heapq.heappop(coming)[1]
            heapq.heappush(due, (-(-(len(places[k]) + 1) * cycle // parts[k]), k))
        k = heapq.heappop(due)[1]
        places[k].append(slot)
        if len(places[k]) < parts[k]:
            heapq.heappush(coming, (len(places[k]) * cycle // parts[k], k))
    return places


def plan_slots(blocks: dict[str | None, int], weights: dict[str | None, float]) -> tuple[list[dict], list[dict], list[dict]]:
    """Where the blocks of each source lie, in three small tables.

    The first gives each source its group and its turn in the group's rounds. In the second, each group's rounds from
    ``low`` to ``high`` have ``width`` blocks each, and the first of them is the group's block ``start``. In the third, a group's
    blocks from ``low`` to ``high`` lie at ``places`` of cycles that follow each other from slot ``base``.
    """
    groups: dict[Fraction, list] = {}
    for name in sorted(blocks, key=lambda k: (-blocks[k], k is None, k or "")):
        groups.setdefault(_exact(weights[name]), []).append(name)
    sources, rounds, phases = [], [], []
    ends: list[list[tuple[int, int]]] = []  # per group: where its rounds get smaller, the last place first, and their width
    for group, names in enumerate(groups.values()):
        sources += [{"planned": name, "group": group, "turn": turn} for turn, name in enumerate(names)]
        low, start, own = 0, 0, []
        for width in range(len(names), 0, -1):
            high = blocks[names[width - 1]]
            if high > low:
                rounds.append({"of": group, "low": low, "high": high, "start": start, "width": width})
                low, start = high, start + (high - low) * width
                own.append((start, width))
        ends.append(own[::-1])
    done, base = [0] * len(ends), 0
    while left := [k for k, own in enumerate(ends) if own]:
        if len(left) == 1:
            ends[left[0]] = ends[left[0]][:1]  # alone, a group takes every slot, however wide its rounds are
        parts = _parts({k: w * ends[k][-1][1] for k, w in enumerate(groups) if ends[k]})
        places, cycle = cycle_places(parts), sum(parts.values())
        rest = {k: ends[k][-1][0] - done[k] for k in left}
        end = min(n // parts[k] * cycle + places[k][n % parts[k]] for k, n in rest.items())
        for k in left:
            taken = end // cycle * parts[k] + bisect_left(places[k], end % cycle)
            if taken:
                phases.append({"of": k, "low": done[k], "high": done[k] + taken, "base": base, "cycle": cycle, "places": places[k][:taken]})
            done[k] += taken
            if done[k] == ends[k][-1][0]:
                ends[k].pop()
        base += end
    return sources, rounds, phases


def _table(spark: SparkSession, rows: list[dict], columns: str) -> DataFrame:
    return spark.range(1).select(F.inline(F.from_json(F.lit(json.dumps(rows)), f"array<struct<{columns}>>")))


def _in_range(rows: DataFrame, ranges: DataFrame, group: str, value: Column, longest: int) -> DataFrame:
    """Each row with the range of its group that ``value`` lies in. Ranges are cut into pages, so few are compared."""
    page = longest // _PAGES + 1
    paged = ranges.withColumn("page", F.explode(F.sequence(F.floor(F.col("low") / page), F.floor((F.col("high") - 1) / page))))
    found = (F.col(group) == F.col("of")) & (F.floor(value / page) == F.col("page")) & (value >= F.col("low")) & (value < F.col("high"))
    return rows.join(F.broadcast(paged), found).drop("of", "page", "high")  # grows with the sources, which the driver holds anyway


def mix_sources(
    docs: DataFrame, weights: dict[str, float] | None = None, other: float = 1.0, block_rows: int = BLOCK_ROWS
) -> DataFrame:
    """Give every document its place in a mixture of sources.

    ``docs`` needs doc_id and source; other columns are ignored. ``weights`` maps sources to positive target weights;
    all sources that it doesn't name, and rows without a source, are mixed as one with weight ``other``. Without it, all
    sources weigh the same. Returns one row per input row: doc_id, source, block (number in its source), slot
    (the block's place in the mixture, gapless from 0) and row_in_block. A source's documents come in a fixed random
    order; the last block of each may be short. Deviations count in blocks, from the weights of the sources left.
    """
    name = F.col("source")
    if weights is not None:
        name = F.when(name.isin(list(weights)), name)
    in_cell = Window.partitionBy("name", "cell").orderBy("point", "doc_id")
    rows = materialize(
        docs.select(F.col("doc_id").cast("long").alias("doc_id"), "source", name.alias("name"))
        .withColumn("point", F.xxhash64("doc_id", F.lit("mixture")))
        .withColumn("cell", F.pmod("point", F.lit(_CELLS)).cast("int"))
        .withColumn("number", F.row_number().over(in_cell)),
        "mixture_rows",
    )
    cells = rows.groupBy("name", "cell").agg(F.count(F.lit(1)).alias("n"))
    before = Window.partitionBy("name").orderBy("cell").rowsBetween(Window.unboundedPreceding, -1)
    starts = cells.select(
        F.col("name").alias("of"), F.col("cell").alias("in_cell"), F.coalesce(F.sum("n").over(before), F.lit(0)).alias("start")
    )
    blocks = {r.name: -(-r.n // block_rows) for r in cells.groupBy("name").agg(F.sum("n").alias("n")).collect()}
    spark = docs.sparkSession
    sources, rounds, phases = plan_slots(blocks, {k: (weights or {}).get(k, other) for k in blocks})
    turns = _table(spark, sources, "planned string, group bigint, turn bigint")
    starts = starts.join(F.broadcast(turns), F.col("of").eqNullSafe(F.col("planned"))).drop("planned")
    at = F.col("start") + F.col("number") - 1
    numbered = rows.join(starts, F.col("name").eqNullSafe(F.col("of")) & (F.col("cell") == F.col("in_cell"))).select(
        "doc_id", "source", "group", "turn", F.floor(at / block_rows).alias("block"), (at % block_rows).cast("int").alias("row_in_block")
    )
    rounds_ = _table(spark, rounds, "of bigint, low bigint, high bigint, start bigint, width bigint")
    in_group = F.col("start") + (F.col("block") - F.col("low")) * F.col("width") + F.col("turn")
    numbered = _in_range(numbered, rounds_, "group", F.col("block"), max(blocks.values(), default=0)).select(
        "doc_id", "source", "group", "block", "row_in_block", in_group.alias("in_group")
    )
    phases_ = _table(spark, phases, "of bigint, low bigint, high bigint, base bigint, cycle bigint, places array<bigint>")
    own, size = F.col("in_group") - F.col("low"), F.size("places")
    slot = F.col("base") + F.floor(own / size) * F.col("cycle") + F.element_at("places", (own % size + 1).cast("int"))
    placed = _in_range(numbered, phases_, "group", F.col("in_group"), sum(blocks.values()))
    return placed.select("doc_id", "source", "block", slot.alias("slot"), "row_in_block")
