"""Turn raw documents into a training corpus.

Poor documents go, then near-duplicates and documents that contain test items;
personal data is masked in what is left, and the sources are mixed to their
target weights. Each stage is written below the shared checkpoint folder before
the next one starts, so a lost executor never sends the job back to the start.

    from corpus_pipeline import run
    corpus = run(spark, "s3://bucket/tables")
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sentinela.llm.common import write_and_read
from sentinela.llm.decontamination import drop_leaked
from sentinela.llm.mixing import mix_sources
from sentinela.llm.private_data import redact
from sentinela.llm.quality import keep_good
from sentinela.llm.simhash import drop_near_duplicates
from sentinela.sources.tables import read_table


def good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier, trained on the labelled ones, does not reject."""
    return keep_good(docs, read_table(spark, sf_dir, "labels"), least_score=0.7)


def distinct_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return drop_near_duplicates(docs, shingle_words=3, max_bits=2)


def unseen_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without any item of the benchmark."""
    return drop_leaked(docs, read_table(spark, sf_dir, "benchmark"))


def masked_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with personal data replaced by its kind and the length brought up to date."""
    length = F.length("text").cast(docs.schema["n_chars"].dataType)
    return redact(docs).withColumn("n_chars", F.coalesce(length, "n_chars"))


def mixed_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents repeated or left out so that sources weigh 5, 2 and 1 in turn."""
    return mix_sources(docs, weights=(5, 2, 1), most_repeats=3)


STAGES = [
    ("quality", good_documents),
    ("near_duplicates", distinct_documents),
    ("decontamination", unseen_documents),
    ("private_data", masked_documents),
    ("mixing", mixed_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table of ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = write_and_read(stage(spark, docs, sf_dir), f"corpus_{name}")
    return docs
