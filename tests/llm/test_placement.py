"""Sharding, mixing and the whole pipeline."""

import random
from collections import Counter, defaultdict

import pytest

import corpus_pipeline
from marketlens.llm.mixing import mix_sources, plan_slots
from marketlens.llm.sharding import place_cells, shard_by_size


def test_shards_are_near_equal_and_numbered(spark):
    docs = spark.range(20_000).selectExpr("id AS doc_id", "repeat('é', int(id % 50)) AS text", "'x' AS shard")
    rows = shard_by_size(docs, 7).collect()
    size, slots = Counter(), defaultdict(list)
    for r in rows:
        assert r.size == 2 * (r.doc_id % 50) + 16
        size[r.shard] += r.size
        slots[r.shard].append(r.slot)
    assert len(rows) == 20_000 and max(size.values()) < 1.01 * min(size.values())
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())


def test_one_more_shard_moves_few_cells():
    cells = [(i, 100) for i in range(0, 1 << 16, 16)]

    def homes(n):
        return {(c, b): s for c, low, high, s in place_cells(cells, n, 0.05) for b in range(low, high)}

    before, after = homes(10), homes(11)
    assert sum(before[k] != after[k] for k in before) < 0.35 * len(before)


def _slots(blocks, weights):
    """The source of every slot, read off the plan one block at a time."""
    sources, rounds, phases = plan_slots(blocks, weights)
    found = {}
    for s in sources:
        for b in range(blocks[s["planned"]]):
            r = next(r for r in rounds if r["of"] == s["group"] and r["low"] <= b < r["high"])
            at = r["start"] + (b - r["low"]) * r["width"] + s["turn"]
            p = next(p for p in phases if p["of"] == s["group"] and p["low"] <= at < p["high"])
            turn, place = divmod(at - p["low"], len(p["places"]))
            slot = p["base"] + turn * p["cycle"] + p["places"][place]
            assert slot not in found
            found[slot] = s["planned"]
    assert sorted(found) == list(range(sum(blocks.values())))
    return [found[i] for i in range(len(found))]


@pytest.mark.parametrize(
    "weights",
    [{"a": 1 / 3, "b": 2 / 3}, {"a": 0.0002, "b": 0.9998}, {"a": 7, "b": 2, "c": 1, None: 3}, {"a": 0.3, "b": 0.1, "c": 0.1, "d": 0.1, "e": 0.4}],
)
def test_sources_stay_within_a_block_of_their_weights(weights):
    total = sum(weights.values())
    blocks = {k: int(100_000 * w / total) for k, w in weights.items()}
    count = Counter()
    for slot, source in enumerate(_slots(blocks, weights)[:99_000], 1):
        count[source] += 1
        assert abs(count[source] - slot * weights[source] / total) < 1
    assert all(abs(count[k] - 99_000 * w / total) < 1 for k, w in weights.items())


def test_sources_that_end_leave_no_gap():
    r = random.Random(3)
    for _ in range(50):
        names = [None, *"abcdefg"][: r.randint(1, 8)]
        _slots({k: r.randint(1, 40) for k in names}, {k: r.choice([1, 1, 0.5, 0.3, 1 / 7]) for k in names})


def test_many_sources_are_planned_together():
    sources, rounds, phases = plan_slots({str(i): 10 + i for i in range(10_000)}, dict.fromkeys(map(str, range(10_000)), 1.0))
    assert len(sources) == len(rounds) == 10_000 and len(phases) == 1


def test_mixture_holds_every_row_once(odd_docs, odd_rows, no_docs):
    for weights in (None, {"s0": 3.0, "s1": 1.0}):
        rows = mix_sources(odd_docs, weights, block_rows=2).collect()
        assert sorted(r.doc_id for r in rows) == [r[0] for r in odd_rows]
        assert {r.slot for r in rows} == set(range(max(r.slot for r in rows) + 1))
    assert mix_sources(no_docs).isEmpty() and shard_by_size(no_docs, 4).isEmpty()


def test_shards_keep_the_mixed_order(spark):
    docs = spark.range(6000).selectExpr("id AS doc_id", "repeat('x', 50) AS text", "if(id < 3000, 'a', 'b') AS source", "7 AS slot")
    place = {r.doc_id: (r.slot, r.row_in_block) for r in mix_sources(docs).collect()}
    sharded = corpus_pipeline.shard(spark, corpus_pipeline.mix(spark, docs, ""), "")
    assert sorted(sharded.columns) == ["doc_id", "shard", "slot", "source", "text"]
    shards = defaultdict(list)
    for r in sharded.collect():
        shards[r.shard].append((r.slot, place[r.doc_id]))
    assert sum(map(len, shards.values())) == 6000
    for rows in shards.values():
        assert [slot for slot, _ in sorted(rows)] == list(range(len(rows)))
        assert [at for _, at in sorted(rows)] == sorted(at for _, at in rows)


def test_pipeline_on_odd_rows(spark, odd_docs, odd_rows, tmp_path):
    odd_docs.write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(0, odd_rows[5][1])], "item_id int, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    spark.createDataFrame([], "doc_id bigint, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    got = {r.doc_id for r in corpus_pipeline.run(spark, str(tmp_path)).collect()}
    # copies of document 0 and 1 go, so do the leaked 5, the short texts and the text that repeats itself
    assert got == {0, 1, 2, 3, 4, 6, 7, 8, 9, 10, 11, 15, 16, 23}
