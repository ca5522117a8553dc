"""Mix documents so that sources reach target weights, by systematic sampling.

Everything here is DataFrame expressions. Each source gets a target number of
words. A document's expected number of copies is its source's target divided by
the source's size; the expected copies are added up over the source's
documents, one random offset is added, and a document is emitted once for each
whole number that its stretch of the sum crosses. Documents are summed in order
of size, so every size is taken in proportion and the words taken stay close to
the target.

The running sum needs no task to hold a source: documents fall into chunks by
source, size class and a hash of their id. Sums over the chunk counts give
every chunk its start, and a window numbers only the documents of one chunk.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sentinela.llm.common import write_and_read

WORD = r"[^\x20\x09-\x0D]+"
CHUNKS_PER_SIZE_CLASS = 256
SIZE_CLASSES_PER_DOUBLING = 8


def source_targets(sizes: DataFrame, weights: Sequence[float], most_repeats: float) -> DataFrame:
    """Target words per source: ``(source_key, source_size, target)``.

    ``sizes`` has one row per source with ``source_key`` (empty for the null
    source) and ``source_size``. Sources in code-point order, null last, take
    ``weights`` in turn and share the total size by weight. No target exceeds
    ``most_repeats`` times its source's size; what is cut off goes to the other
    sources by weight. The level at which the shares stop is the largest of the
    levels reached when sources are capped in the order in which they fill up.
    """
    in_turn = Window.orderBy(F.col("source_key") == "", "source_key")
    number = (F.row_number().over(in_turn) - 1) % len(weights)
    weighted = sizes.select(
        "source_key",
        "source_size",
        F.element_at(F.array(*(F.lit(float(w)) for w in weights)), (number + 1).cast("int")).alias("weight"),
        (F.col("source_size") * most_repeats).alias("most"),
    )
    filling = Window.orderBy(F.col("most") / F.col("weight"), "source_key")
    full_before = F.coalesce(F.sum("most").over(filling.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    weight_left = F.sum("weight").over(filling.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    whole = Window.partitionBy()
    level = (F.sum("source_size").over(whole) - full_before) / weight_left
    levels = weighted.withColumn("level", level)
    target = F.least("most", F.col("weight") * F.max("level").over(whole))
    return levels.select("source_key", "source_size", target.alias("target"))


def _with_copies(
    docs: DataFrame, carried: Column, weights: Sequence[float], most_repeats: float, seed: int
) -> DataFrame:
    """``carried`` with the document's size, its source's size and target, and its copies in the mix."""
    size = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long")
    sized = docs.select(
        carried.alias("carried"),
        # the null source has the empty key, every named one a key of its own
        F.coalesce(F.concat(F.lit("="), F.col("source").cast("string")), F.lit("")).alias("source_key"),
        size.alias("size"),
        F.coalesce(F.col("doc_id").cast("long"), F.xxhash64("text")).alias("order_id"),
    ).select(
        "*",
        F.floor(F.log2(F.col("size") + 1) * SIZE_CLASSES_PER_DOUBLING).alias("size_class"),
        F.pmod(F.xxhash64("order_id", F.lit(seed)), F.lit(CHUNKS_PER_SIZE_CLASS)).alias("chunk"),
    )
    keys = ["source_key", "size_class", "chunk"]
    chunks = write_and_read(sized.groupBy(keys).agg(F.count("*").alias("n"), F.sum("size").alias("words")), "mix_chunks")

    classes = chunks.groupBy("source_key", "size_class").agg(F.sum("n").alias("n"), F.sum("words").alias("words"))
    sources = source_targets(classes.groupBy("source_key").agg(F.sum("words").alias("source_size")), weights, most_repeats)
    before = Window.partitionBy("source_key").orderBy("size_class").rowsBetween(Window.unboundedPreceding, -1)
    class_start = classes.select("source_key", "size_class", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("class_start"))
    before = Window.partitionBy("source_key", "size_class").orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)
    starts = (
        chunks.withColumn("in_class", F.coalesce(F.sum("n").over(before), F.lit(0)))
        .join(class_start, ["source_key", "size_class"])
        .join(sources, "source_key")
        .select(*keys, (F.col("class_start") + F.col("in_class")).alias("start"), "source_size", "target")
    )

    numbered = Window.partitionBy(keys).orderBy("order_id", "size")
    expected = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    offset = F.pmod(F.xxhash64("source_key", F.lit(seed)), F.lit(1 << 20)) / (1 << 20)
    placed = sized.join(starts, keys).select(
        "carried", "size", "source_size", "target", expected.alias("expected"), offset.alias("offset"),
        (F.col("start") + F.row_number().over(numbered)).alias("place"),
    )
    crossed = F.floor(F.col("offset") + F.col("expected") * F.col("place")) - F.floor(
        F.col("offset") + F.col("expected") * (F.col("place") - 1)
    )
    # rounding in the sums must not add a copy beyond the next whole number
    copies = F.least(crossed, F.ceil("expected")).cast("int")
    return placed.select("carried", "size", "source_size", "target", copies.alias("copies"))


def plan_mix(
    docs: DataFrame, weights: Sequence[float] = (5, 2, 1), most_repeats: float = 3, seed: int = 0
) -> DataFrame:
    """Copies of each document in the mix: ``(doc_id, size, source_size, target, copies)``.

    Sizes count words between ASCII white space; a null text has size 0 and a
    null source is a source of its own. If all texts are empty nothing is taken.
    Repeated rows are documents of their own. The same input and seed give the
    same copies.
    """
    return _with_copies(docs, F.col("doc_id"), weights, most_repeats, seed).withColumnRenamed("carried", "doc_id")


def mix_sources(
    docs: DataFrame, weights: Sequence[float] = (5, 2, 1), most_repeats: float = 3, seed: int = 0
) -> DataFrame:
    """The mixed documents: every column of ``docs``, each row as often as the mix takes it."""
    whole = F.struct(*(F.col(f"`{c}`") for c in docs.columns))
    copies = _with_copies(docs, whole, weights, most_repeats, seed).where("copies > 0")
    return copies.select("carried", F.explode(F.sequence(F.lit(1), "copies"))).select("carried.*")
