"""The whole pipeline on the smallest tables and on the odd ones, stage by stage."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from corpus_pipeline import STAGES, run
from sentinela.llm.common import write_and_read
from sentinela.llm.private_data import find_by_rule
from sentinela.sources.tables import read_table


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_stages_keep_columns_and_take_effect(spark, data_root, folder):
    path = f"{data_root}/{folder}"
    docs = read_table(spark, path, "documents")
    columns, counts = docs.columns, [docs.count()]
    for name, stage in STAGES:
        docs = write_and_read(stage(spark, docs, path), name)
        assert docs.columns == columns
        counts.append(docs.count())
        if name == "near_duplicates":
            assert docs.where("doc_id is not null").groupBy("doc_id").count().where("count > 1").isEmpty()
        if name == "private_data":
            assert not any(find_by_rule(r.text or "") for r in docs.select("text").collect())
            assert docs.where(F.length("text") != F.col("n_chars")).isEmpty()
    start, good, distinct, unseen, masked, mixed = counts
    assert start > good > distinct >= unseen == masked > 0 and mixed > 0


def test_empty_documents(spark, data_root, tmp_path):
    for table in ("documents", "labels", "benchmark"):
        rows = read_table(spark, f"{data_root}/sf0.001", table)
        rows.limit(0 if table == "documents" else 50).write.parquet(f"{tmp_path}/{table}.parquet")
    assert run(spark, str(tmp_path)).count() == 0
