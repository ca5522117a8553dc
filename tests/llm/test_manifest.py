"""Hash-tree proofs against a plain tree built step by step."""

from __future__ import annotations

import hashlib
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from sentinela.llm import manifest
from sentinela.llm.queries import document_proofs

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, leaf string, tree int"


def sha(*texts: str) -> str:
    return hashlib.sha256("".join(texts).encode()).hexdigest()


def plain_leaf(r, text) -> str:
    values = (r.doc_id, r.source, r.lang, r.n_chars, text)
    return sha(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def plain_tree(nodes: list[str]) -> tuple[str, list[list[tuple[str, str]]]]:
    """Root of the nodes, and each node's siblings to the left and right, level by level."""
    steps, below = [[] for _ in nodes], [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        runs = [range(a, min(a + 3, len(nodes))) for a in range(0, len(nodes), 3)]
        for run in runs:
            for k in run:
                left, right = "".join(nodes[run.start : k]), "".join(nodes[k + 1 : run.stop])
                for i in below[k]:
                    steps[i].append((left, right))
        nodes, below = [sha(*(nodes[k] for k in run)) for run in runs], [sum((below[k] for k in run), []) for run in runs]
    return nodes[0], steps


def plain_proofs(rows) -> dict:
    sources = defaultdict(list)
    for r in sorted(rows, key=lambda r: r.doc_id):
        sources[r.source].append(r)
    names = sorted(sources, key=lambda s: (s is not None, (s or "").encode()))
    trees = {s: plain_tree([plain_leaf(r, r.text) for r in sources[s]]) for s in names}
    root, upper = plain_tree([trees[s][0] for s in names])
    return {
        r.doc_id: (plain_leaf(r, r.text), trees[s][0], root, steps + upper[i])
        for i, s in enumerate(names)
        for r, steps in zip(sources[s], trees[s][1])
    }


@pytest.fixture(scope="module")
def docs(spark):
    counts = {"a": 40, None: 9, "é": 1, "Z": 10, "": 3, "b": 27}
    rows = [
        (i * 7 % 1009, None if i % 11 == 0 else f"línea {i}\n\n" * (i % 4), None if i % 5 else "es", source, i, "x", 1)
        for i, source in enumerate(s for s, n in counts.items() for _ in range(n))
    ]
    return spark.createDataFrame(rows, SCHEMA).repartition(5)


@pytest.mark.parametrize("height", [1, 2, 6])
def test_proofs_equal_a_plain_tree_whatever_the_block_size(docs, monkeypatch, height):
    monkeypatch.setattr(manifest, "HEIGHT", height)
    expected = plain_proofs(docs.collect())
    got = manifest.table_manifest(docs).collect()
    assert len(got) == len(expected)
    for r in got:
        assert (r.leaf, r.subroot, r.root, [tuple(s) for s in r.proof]) == expected[r.carried]


def test_every_proof_folds_to_the_root_and_none_does_for_a_changed_leaf(docs):
    proofs = manifest.table_manifest(docs)
    folded = proofs.select("root", manifest.fold_proof(F.col("leaf"), F.col("proof")).alias("kept"),
                           manifest.fold_proof(F.sha2("leaf", 256), F.col("proof")).alias("changed"))
    assert all(r.kept == r.root != r.changed for r in folded.collect())


def test_repeated_rows_and_null_ids_keep_a_leaf_each(spark):
    rows = [(1, "a", None, "s", 1, None, 0)] * 3 + [(None, None, None, "s", None, None, 0)] * 2
    got = manifest.table_manifest(spark.createDataFrame(rows, SCHEMA))
    folded = got.select("root", manifest.fold_proof(F.col("leaf"), F.col("proof")).alias("folded")).collect()
    assert len(folded) == 5 and all(r.root == r.folded for r in folded)


def test_empty_table_and_single_row(spark, docs):
    assert manifest.table_manifest(docs.limit(0)).count() == 0
    one = manifest.table_manifest(docs.where("source = 'é'")).first()
    assert one.leaf == one.subroot == one.root and one.proof == []


def test_document_proofs_notice_deleted_line_breaks(spark, docs, scratch):
    import zlib

    docs.write.parquet(f"{scratch}/documents.parquet")
    rows = {r.doc_id: r for r in docs.collect()}
    expected = plain_proofs(rows.values())
    got = document_proofs(spark, scratch).collect()
    assert len(got) == len(rows)
    for r in got:
        leaf, subroot, root, steps = expected[r.doc_id]
        doc, folded = rows[r.doc_id], leaf
        if zlib.crc32(str(r.doc_id).encode()) % 2 == 0:
            folded = plain_leaf(doc, doc.text and doc.text.replace("\n", ""))
        for left, right in steps:
            folded = sha(left, folded, right)
        siblings = sha(*(left + right for left, right in steps))
        assert tuple(r) == (r.doc_id, leaf, subroot, root, siblings, folded, folded == root)
    assert len({r.verified for r in got}) == 2
