"""Mixing: targets against a step-by-step reshare, and words taken against targets."""

from __future__ import annotations

from collections import Counter, defaultdict

import pytest

from sentinela.llm.mixing import mix_sources, plan_mix

SCHEMA = "doc_id long, text string, source string, size string"


def plain_targets(sizes: dict, weights=(5, 2, 1), most=3) -> dict:
    order = sorted(sizes, key=lambda s: (s is None, (s or "").encode()))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    target, free, left = {}, set(order), sum(sizes.values())
    while free:
        share = {s: left * weight[s] / sum(weight[x] for x in free) for s in free}
        over = {s for s in free if share[s] > most * sizes[s]}
        if not over:
            return target | share
        for s in over:
            target[s] = most * sizes[s]
            left -= target[s]
        free -= over
    return target


@pytest.fixture(scope="module")
def docs(spark):
    rows, n = [], 0
    for source, count, words in (("a", 900, 30), ("b", 5, 40), ("C", 60, 17), (None, 300, 11), ("é", 200, 60), ("z", 3, 0)):
        for i in range(count):
            n += 1
            rows.append((n, " \n".join(["word"] * (words and words // 2 + i * 13 % words)), source, "x"))
    rows += [(n + 1, None, "a", None), (None, "one two", "a", None), (1, rows[0][1], "a", "x")]
    return spark.createDataFrame(rows, SCHEMA)


def test_targets_and_words_taken(docs):
    rows = docs.collect()
    plan = plan_mix(docs).collect()
    assert len(plan) == len(rows)
    sizes = defaultdict(int)
    for r in rows:
        sizes[r.source] += len((r.text or "").split())
    target = plain_targets(sizes)
    source = {r.doc_id: r.source for r in rows}
    words, taken = {r.doc_id: len((r.text or "").split()) for r in rows}, Counter()
    for p in plan:
        s = source[p.doc_id]
        assert p.size == words[p.doc_id] and p.source_size == sizes[s]
        assert p.target == pytest.approx(target[s])
        assert 0 <= p.copies <= 3
        taken[s] += p.size * p.copies
    for s in sizes:
        assert abs(taken[s] - target[s]) <= 3 * max((words[i] for i in source if source[i] == s), default=0)


def test_reruns_and_partitioning_agree(docs):
    same = lambda d: sorted((str(r.doc_id), r.size, r.copies) for r in plan_mix(d).collect())
    assert same(docs) == same(docs.repartition(7))


def test_emitted_rows_follow_the_plan(docs):
    mixed = mix_sources(docs)
    assert mixed.schema == docs.schema
    planned = Counter()
    for p in plan_mix(docs).collect():
        planned[p.doc_id] += p.copies
    assert Counter(r.doc_id for r in mixed.collect()) == +planned


def test_empty_and_wordless_tables(spark, docs):
    assert plan_mix(docs.limit(0)).count() == mix_sources(docs.limit(0)).count() == 0
    blank = spark.createDataFrame([(1, "", "a", None), (2, None, None, None)], SCHEMA)
    assert [(r.target, r.copies) for r in plan_mix(blank).collect()] == [(0.0, 0)] * 2


def test_plan_uses_no_python(docs):
    assert "Python" not in plan_mix(docs)._jdf.queryExecution().toString()
