"""Fingerprints and near-duplicate groups against brute force over small texts."""

from __future__ import annotations

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from sentinela.llm.components import connected_components
from sentinela.llm.simhash import (
    GrayIndex,
    drop_near_duplicates,
    fingerprint,
    gray_rank,
    link_to_lowest,
    near_duplicate_groups,
    near_links,
)

MASK = (1 << 64) - 1


def plain_fingerprint(text: str | None, n: int = 3) -> int:
    words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    for c in "\t\n\v\f\r":
        words = words.replace(c, " ")
    words = [w for w in words.split(" ") if w]
    if not words:
        return 0
    shingles = [" ".join(words[i : i + n]) for i in range(max(1, len(words) - n + 1))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_components(codes: list[int], d: int) -> dict[int, int]:
    root = {c: c for c in codes}

    def find(c):
        while root[c] != c:
            c = root[c]
        return c

    for i, a in enumerate(codes):
        for b in codes[:i]:
            if (a ^ b).bit_count() <= d:
                x, y = sorted((find(a), find(b)))
                root[y] = x
    return {c: find(c) for c in codes}


def signed(code: int) -> int:
    return code - (1 << 64) if code >> 63 else code


def clustered_codes(n: int, seed: int = 5) -> list[int]:
    rng = np.random.default_rng(seed)
    centres = rng.integers(0, 1 << 63, 12, dtype=np.uint64)
    codes = {0, MASK}
    while len(codes) < n:
        c = int(rng.choice(centres))
        for b in rng.integers(0, 64, rng.integers(0, 7)).tolist():
            c ^= 1 << b
        codes.add(c)
    return sorted(codes)


@pytest.mark.parametrize("text", [None, "", " \n", "One", "a b", "Ä B c d E f", "x\x0by\x1cz  q r s t", "the cat sat " * 50])
def test_fingerprint_matches_bit_by_bit_count(text):
    assert fingerprint((text or "").encode(), 3) & MASK == plain_fingerprint(text)


def test_fingerprint_agrees_with_spark_hashes(spark):
    assert fingerprint("Ab Cd eF".encode(), 3) == spark.range(1).select(F.xxhash64(F.lit("ab cd ef"))).first()[0]


def test_gray_neighbours_differ_in_one_bit():
    codes = np.arange(1 << 10, dtype=np.uint64)
    order = codes[np.argsort(gray_rank(codes))]
    assert set(np.bitwise_count(order[1:] ^ order[:-1]).tolist()) == {1}


@pytest.mark.parametrize("n", [2, 17, 700])
def test_index_finds_every_near_pair(n):
    codes = clustered_codes(n)
    index = GrayIndex(np.array(codes, np.uint64))
    query, found = index.search(np.array(codes, np.uint64), 2)
    got = {(codes[q], int(index.codes[f])) for q, f in zip(query.tolist(), found.tolist())}
    assert len(got) == len(query)
    assert got == {(a, b) for a in codes for b in codes if (a ^ b).bit_count() <= 2}


def test_local_links_join_the_same_components():
    codes = clustered_codes(700)
    a, b = link_to_lowest(np.array(codes, np.uint64), 2)
    roots = {signed(c): signed(c) for c in codes} | dict(zip(a.tolist(), b.tolist()))
    plain = plain_components(codes, 2)
    groups = lambda of, f: {frozenset(f(c) for c in codes if of(c) == r) for r in {of(c) for c in codes}}
    assert groups(lambda c: roots[signed(c)], signed) == groups(lambda c: plain[c], signed)


@pytest.mark.parametrize("bound", [1 << 20, 20])
def test_distributed_links_connect_what_is_near(spark, bound):
    codes = clustered_codes(500, seed=9)
    df = spark.createDataFrame([(signed(c),) for c in codes], "fingerprint long")
    links = [(r.a & MASK, r.b & MASK) for r in near_links(df, 2, group_bound=bound).collect()]
    assert len(links) <= 18 * len(codes)
    joined = {c: c for c in codes}
    for _ in codes:
        for a, b in links:
            joined[a] = joined[b] = min(joined[a], joined[b])
    assert joined == plain_components(codes, 2)


def test_components_of_chains_hubs_and_loose_ends(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 140)] + [(7, 7), (5, None), (200, 199), (199, 200)]
    got = {r.node: r.root for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {i: 0 for i in range(41)} | {i: 100 for i in range(100, 140)} | {199: 199, 200: 199}
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


# made up: short texts with copies, near copies, empty and missing values
LONG = " ".join(f"w{i * 7919 % 1000}" for i in range(4000))
DOCS = [
    (9, "The cat sat on the mat", "x", 1),
    (4, "the  cat\nsat on the MAT", "y", 1),
    (5, LONG, "x", 1),
    (8, LONG + " end", None, 2),
    (6, None, None, None),
    (7, "", "x", None),
    (12, "something else entirely here", "x", 1),
    (12, "something else entirely here", "x", 1),
    (None, "no id on this row", "x", 1),
]
SCHEMA = "doc_id long, text string, fingerprint string, block int"


def test_groups_of_documents(spark):
    docs = spark.createDataFrame(DOCS, SCHEMA)
    got = [tuple(r) for r in near_duplicate_groups(docs).collect()]
    assert len(got) == len(DOCS)
    assert {i: c for i, _, c in got} == {9: 4, 4: 4, 5: 5, 8: 5, 6: 6, 7: 6, 12: 12, None: None}
    assert {i: f & MASK for i, f, _ in got} == {r[0]: plain_fingerprint(r[1]) for r in DOCS}


def test_one_document_of_each_group_stays(spark):
    docs = spark.createDataFrame(DOCS, SCHEMA)
    kept = drop_near_duplicates(docs)
    assert kept.schema == docs.schema
    assert sorted(r.doc_id or 0 for r in kept.collect()) == [0, 4, 5, 6, 12]
    assert drop_near_duplicates(docs.limit(0)).count() == 0


def test_rows_are_told_apart_by_id_and_text(spark):
    # made up: one id for two texts, near copies without any id, and a row that is repeated
    rows = [
        (1, LONG, "a", 1), (2, LONG, "b", 2), (2, "a text of its own kind", "c", 3), (2, "a text of its own kind", "d", 4),
        (None, "said twice and nowhere numbered", "e", 5), (None, "said  twice and nowhere numbered", "f", 6), (None, LONG, "g", 7),
    ]
    kept = drop_near_duplicates(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted((r.doc_id or 0, " ".join(r.text.split())) for r in kept) == [
        (0, "said twice and nowhere numbered"), (1, LONG), (2, "a text of its own kind"),
    ]


def test_fingerprints_without_a_partner_give_no_links(spark):
    # any two of these differ in every block of bits
    codes = spark.createDataFrame([(int.from_bytes(bytes([i] * 8), "big"),) for i in range(100)], "fingerprint long")
    assert near_links(codes, 2).count() == 0
