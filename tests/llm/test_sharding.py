"""Bounded-load sharding: balance, gapless slots, copies together, and little movement on growth."""

from __future__ import annotations

import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from sentinela.llm.queries import sharded_documents
from sentinela.llm.sharding import assign_shards, pour, ring

SCHEMA = "doc_id long, text string, size string, shard string"


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, f"text {i} " * (1 + i % 40), None, "x") for i in range(6000)]
    rows += [(10_000 + i, "the same words", None, "x") for i in range(3000)]
    rows += [(20_001, None, None, None), (20_002, None, None, None), (20_003, "", None, None), (1, rows[1][1], None, "x")]
    return spark.createDataFrame(rows, SCHEMA)


def plain_pour(loads, owners, slack):
    """Walk every unit of load clockwise by itself."""
    shards = max(owners) + 1
    room = [int(np.ceil(sum(loads) * (1 + slack) / shards))] * shards
    where = [[] for _ in loads]
    waiting = [(arc, 0) for arc, load in enumerate(loads) for _ in range(load)]
    while waiting:
        later = []
        for arc, step in waiting:
            shard = owners[(arc + step) % len(owners)]
            if room[shard]:
                room[shard] -= 1
                where[arc].append(shard)
            else:
                later.append((arc, step + 1))
        waiting = later
    return [s for arc in where for s in arc]


def test_pour_equals_a_walk_unit_by_unit():
    random = np.random.default_rng(5)
    for _ in range(40):
        points = int(random.integers(2, 30))
        owners = random.permutation(np.concatenate([np.arange(4), random.integers(0, 4, points)]))
        loads = random.integers(0, 9, len(owners) + 1) * random.integers(0, 2, len(owners) + 1)
        ends, shards = pour(loads.astype(np.int64), owners, 0.1)
        sizes = np.diff(np.concatenate([[0], ends]))
        assert np.repeat(shards, sizes).tolist() == plain_pour(loads.tolist(), owners.tolist(), 0.1)


def test_shards_are_balanced_gapless_and_keep_copies_together(docs):
    dealt = assign_shards(docs, carried=F.struct("doc_id", "text")).collect()
    assert len(dealt) == docs.count()
    bytes_of, slots, shards_of = Counter(), defaultdict(list), defaultdict(set)
    for r in dealt:
        assert r.size == len((r.carried.text or "").encode()) + 1
        bytes_of[r.shard] += r.size
        slots[r.shard].append(r.slot)
        shards_of[r.carried.text].add(r.shard)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    even = sum(bytes_of.values()) / 8
    assert all(abs(b - even) < 0.02 * even + 500 for b in bytes_of.values())
    # only texts at the border of a full shard are cut apart
    assert sum(len(s) > 1 for s in shards_of.values()) < 20


def test_a_ninth_shard_moves_little_more_than_its_part(docs):
    before = {r.carried: (r.shard, r.size) for r in assign_shards(docs, shards=8).collect()}
    after = {r.carried: r.shard for r in assign_shards(docs, shards=9).collect()}
    moved = sum(size for i, (shard, size) in before.items() if after[i] != shard)
    assert moved < (1 / 9 + 0.1) * sum(size for _, size in before.values())


def test_more_shards_only_add_points():
    few, many = ring(3, 50), ring(4, 50)
    assert set(zip(*map(np.ndarray.tolist, few))) < set(zip(*map(np.ndarray.tolist, many)))


def test_reruns_and_partitioning_agree(docs):
    def dealt(d):
        return sorted((r.carried, r.size, r.shard, r.slot) for r in assign_shards(d).collect())

    assert dealt(docs) == dealt(docs.repartition(7))


def test_empty_table_and_one_text_for_all(spark, docs):
    assert assign_shards(docs.limit(0)).count() == 0
    same = assign_shards(docs.where("text = 'the same words'")).groupBy("shard").count().collect()
    assert len(same) == 8 and max(r["count"] for r in same) - min(r["count"] for r in same) <= 10


def test_sharded_documents(spark, docs, scratch):
    docs.write.parquet(f"{scratch}/documents.parquet")
    got = sharded_documents(spark, scratch)
    texts = {r.doc_id: r.text for r in docs.collect()}
    assert got.columns == ["doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard"]
    for r in got.collect():
        text = texts[r.doc_id]
        assert r.text_crc32 == (None if text is None else zlib.crc32(text.encode()))
        assert r.law == "bytes" and 0 <= r.shard < 8 and r.grown_shard is None
