"""The training-data operators applied to whole tables of a folder.

Each function takes ``(spark, folder)`` and returns a DataFrame with one row per
document, page, conversation or search hit, in compact columns that can be
compared between runs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sentinela.llm import (
    decontamination, language, likelihood, main_text, manifest, mixing, neighbours, private_data, quality, sharding, simhash, whitening,
)
from sentinela.llm.common import fold
from sentinela.sources.tables import read_table


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document."""
    groups = simhash.near_duplicate_groups(read_table(spark, folder, "documents"), shingle_words=3, max_bits=2)
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def mixed_sources(spark: SparkSession, folder: str) -> DataFrame:
    """Words each document gives to a mix of all sources at weights 5, 2, 1 in turn."""
    plan = mixing.plan_mix(read_table(spark, folder, "documents"), weights=(5, 2, 1), most_repeats=3)
    return plan.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document; a quarter of the ids is held out of training."""
    docs = read_table(spark, folder, "documents")
    held_out = fold(F.col("doc_id"), 4) == 2
    model = quality.fit_quality(docs.where(~held_out), read_table(spark, folder, "labels"))
    scored = docs.select("doc_id", held_out.alias("held_out"), quality.quality_score(model).alias("score"))
    return scored.select("*", (F.col("score") >= 0.7).cast("int").alias("predicted"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every document; a quarter of the ids is held out of training."""
    docs = read_table(spark, folder, "documents")
    model = language.learn_languages(docs.where(fold(F.col("doc_id"), 4) != 2))
    found = language.label_languages(docs, model)
    return found.select("doc_id", (fold(F.col("doc_id"), 4) == 2).alias("held_out"), "lang_pred", "score", "spans")


def private_data_in_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document: counts and digest of the rules' spans, and all spans as text."""
    found = private_data.private_spans(read_table(spark, folder, "documents"))

    def listed(spans: str) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("by_rule", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select(
        "doc_id", *(count(k) for k in private_data.KINDS), F.sha2(listed("by_rule"), 256).alias("base_sha256"),
        listed("spans").alias("spans"),
    )


def page_main_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every page and its length in characters."""
    return main_text.main_texts(read_table(spark, folder, "pages")).withColumn("n_chars", F.length("text").cast("long"))


def leaked_test_items(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that contain items of the benchmark, with the alignment score of each item."""
    leaks = decontamination.leaked_items(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
    return leaks.select("doc_id", "item_id", "score")


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth id, out of all vectors."""
    return neighbours.nearest_vectors(read_table(spark, folder, "embeddings"), F.col("vec_id") % 20 == 0, k=20)


def document_likelihoods(spark: SparkSession, folder: str) -> DataFrame:
    """Log-probability of every document; a seventh of the ids is held out of training."""
    held_out = fold(F.col("doc_id"), 7) == 2
    scored = likelihood.text_likelihoods(read_table(spark, folder, "documents"), ~held_out)
    return scored.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Every usable embedding's coordinates along the four strongest components, one row for each component."""
    vectors = read_table(spark, folder, "embeddings").where(whitening.is_usable("embedding"))
    model = whitening.fit_whitening(vectors, "embedding", steps=256, components=4)
    shares = F.lit((model.variances / model.total_variance).tolist() or [0.0])
    found = vectors.select("vec_id", whitening.whitened(model, "embedding").alias("w"))
    by_component = found.select("vec_id", "w.deviation", F.posexplode("w.coordinates").alias("i", "whitened"))
    return by_component.select(
        "vec_id", (F.col("i") + 1).alias("component"), F.lit(model.n).cast("long").alias("n"), "deviation", "whitened",
        F.element_at(shares, F.col("i") + 1).alias("explained"), F.lit(model.identity_error).alias("identity_error"),
    )


def sharded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Shard and slot of every document, in eight shards with nearly equal bytes."""
    document = F.struct("doc_id", F.crc32(F.encode("text", "UTF-8")).alias("text_crc32"))
    dealt = sharding.assign_shards(read_table(spark, folder, "documents"), shards=8, carried=document)
    return dealt.select(
        "carried.doc_id", "size", "carried.text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def document_proofs(spark: SparkSession, folder: str) -> DataFrame:
    """Hash-tree proof of every document, and whether it still holds after half the texts lost their line breaks."""
    columns = ["doc_id", "source", "lang", "n_chars", "text"]
    changed = [F.replace("text", F.lit("\n"), F.lit("")) if c == "text" else F.col(c) for c in columns]
    tampered = F.when(fold(F.col("doc_id"), 2) == 0, manifest.record_digest(changed))
    proofs = manifest.table_manifest(
        read_table(spark, folder, "documents"), columns, tree="source", order="doc_id",
        carried=F.struct("doc_id", tampered.alias("tampered")),
    )
    siblings = F.array_join(F.transform("proof", lambda s: F.concat(s["left"], s["right"])), "")
    folded = manifest.fold_proof(F.coalesce("carried.tampered", "leaf"), F.col("proof"))
    return proofs.select(
        "carried.doc_id", "leaf", "subroot", "root", F.sha2(siblings, 256).alias("proof_sha256"), folded.alias("folded_root"),
    ).withColumn("verified", F.col("folded_root") == F.col("root"))
