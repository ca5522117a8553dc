"""Probability of texts under a log-bilinear neural language model.

Spark counts every word of the training texts, and how often each class of word
follows each other. The most frequent words are classes of their own; the
others share one class per kind of ending. A log-bilinear model, in which the
score of a word after another is the product of two learned vectors, is trained
in numpy on these counts by noise-contrastive estimation: it learns to tell the
pairs seen from pairs with words drawn at random. One matrix product then gives
the normalised log-probabilities of all classes after each other, and a text is
scored by looking its words up. Within its class, a rare word counts by its own
frequency, so any word has a probability.

Tasks hold the counts of a fixed number of frequent words. The others, few per
text, are joined with the full table of counts, which grows with the corpus.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sentinela.llm.common import byte_texts, lower_words, map_batches, write_and_read

END = b"\n"
"""The token that ends a text, and stands before its first word; no word holds a line feed."""
OWN_CLASSES = 960
ENDINGS = 64
CLASSES = OWN_CLASSES + ENDINGS
FREQUENT_WORDS = 1 << 17
NOISE = 16.0
"""Random pairs per pair seen."""


def ending_class(word: bytes) -> int:
    """Class of a word that has none of its own, from its last two bytes."""
    return OWN_CLASSES + (int.from_bytes(word[-2:], "big") * 40503 >> 8) % ENDINGS


def word_counts(docs: DataFrame) -> DataFrame:
    """``(word, n)`` over the texts of ``docs``; each text also ends with the end token."""

    def per_batch(batch: pa.RecordBatch) -> dict:
        seen: Counter[bytes] = Counter()
        for text in byte_texts(batch, "text"):
            seen.update(lower_words(text))
        seen[END] += batch.num_rows
        return {"word": list(seen), "n": list(seen.values())}

    return map_batches(docs.select("text"), per_batch, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n"))


@dataclass(frozen=True)
class Vocabulary:
    """Frequent words with their places, and per place the count and class; totals over all words."""

    places: dict[bytes, int]
    counts: np.ndarray
    classes: np.ndarray
    tokens: int
    distinct: int
    class_log: np.ndarray  # log10 of what the words of an ending share; 0 for words with a class of their own

    def look_up(self, text: bytes) -> tuple[list[bytes], np.ndarray, np.ndarray]:
        """The text's tokens, their places (-1 for words that are not frequent), and their classes."""
        words = [*lower_words(text), END]
        at = np.fromiter(map(self.places.get, words, repeat(-1)), np.int64, len(words))
        classes = self.classes[at]
        rare = np.flatnonzero(at < 0)
        classes[rare] = [ending_class(words[i]) for i in rare.tolist()]
        return words, at, classes


def read_vocabulary(counts: DataFrame) -> Vocabulary:
    tokens, distinct = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    # the least count that at most so many words reach; those with that count or more fit into the caller's memory
    with_more = F.sum("words").over(Window.orderBy(F.desc("n")))
    by_count = counts.groupBy("n").agg(F.count("*").alias("words")).withColumn("words", with_more)
    least = by_count.where(F.col("words") <= FREQUENT_WORDS).agg(F.min("n")).first()[0]
    common = [] if least is None else counts.where(F.col("n") >= least).collect()
    frequent = sorted(((bytes(w), n) for w, n in common), key=lambda pair: (-pair[1], pair[0]))
    own = [END] + [w for w, _ in frequent[:OWN_CLASSES] if w != END][: OWN_CLASSES - 1]
    class_of = {w: c for c, w in enumerate(own)}
    words = [w for w, _ in frequent] + ([] if END in dict(frequent) else [END])
    classes = np.array([class_of[w] if w in class_of else ending_class(w) for w in words])

    # what the words of each ending share: their counts, plus one for each and for all that are unseen
    last_two = F.hex(F.expr("substring(word, greatest(length(word) - 1, 1), 2)"))
    by_ending = counts.groupBy(((F.conv(last_two, 16, 10).cast("long") * 40503 / 256).cast("long") % ENDINGS).alias("ending"))
    shared = np.zeros(CLASSES)
    for ending, n in by_ending.agg(F.sum(F.col("n") + 1)).collect():  # one row per ending
        shared[OWN_CLASSES + ending] = n
    for w, n in frequent:
        if w in class_of:
            shared[ending_class(w)] -= n + 1
    return Vocabulary(
        {w: i for i, w in enumerate(words)}, np.array([n for _, n in frequent] + [0] * (len(words) - len(frequent)), float), classes,
        tokens, distinct, np.where(np.arange(CLASSES) < OWN_CLASSES, 0.0, np.log10(shared + 1)),
    )


def class_pairs(docs: DataFrame, vocabulary: Vocabulary) -> np.ndarray:
    """How often each class (column) follows each class (row) in the texts of ``docs``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros(CLASSES * CLASSES, np.int64)
        for batch in batches:
            for text in byte_texts(batch, "text"):
                classes = vocabulary.look_up(text)[2]
                np.add.at(seen, np.r_[0, classes[:-1]] * CLASSES + classes, 1)
        used = np.flatnonzero(seen)
        yield pa.RecordBatch.from_pydict({"pair": used, "n": seen[used]})

    rows = docs.select("text").mapInArrow(count, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n")).toPandas()
    pairs = np.zeros(CLASSES * CLASSES)
    pairs[rows["pair"]] = rows["n"]
    return pairs.reshape(CLASSES, CLASSES)


def train_log_bilinear(pairs: np.ndarray, size: int = 32, rounds: int = 250, seed: int = 0) -> np.ndarray:
    """Log10-probability of each class (column) after each class (row).

    Each round takes one Adam step on the expected noise-contrastive loss over
    all pairs. Noise words are drawn by their own frequency.
    """
    rng, classes = np.random.default_rng(seed), len(pairs)
    noise = ((pairs.sum(0) + 1) / (pairs.sum() + classes)).astype(np.float32)
    seen = (pairs / max(pairs.sum(), 1)).astype(np.float32)
    drawn = NOISE * seen.sum(1, keepdims=True) * noise
    offset = np.log(NOISE * noise)
    weights = [rng.normal(0, 0.1, (classes, size)).astype(np.float32) for _ in range(2)] + [np.log(noise)]
    mean, spread = ([np.zeros_like(w) for w in weights] for _ in range(2))
    for t in range(1, rounds + 1):
        before, after, bias = weights
        real = 0.5 * np.tanh(0.5 * (before @ after.T + (bias - offset))) + 0.5  # belief that a pair was seen
        slope = (seen + drawn) * real - seen
        rate = 0.05 * min(1.0, 2 * (1 - t / (rounds + 1)))
        for w, m, s, g in zip(weights, mean, spread, (slope @ after, slope.T @ before, slope.sum(0))):
            m += 0.1 * (g - m)
            s += 0.01 * (g * g - s)
            w -= rate * (m / (1 - 0.9**t)) / (np.sqrt(s / (1 - 0.99**t)) + 1e-9)
    before, after, bias = weights
    scores = (before @ after.T + bias).astype(np.float64)
    scores -= scores.max(1, keepdims=True)
    return (scores - np.log(np.exp(scores).sum(1, keepdims=True))) / np.log(10)


def text_likelihoods(docs: DataFrame, is_training: Column) -> DataFrame:
    """``(doc_id, n_tokens, n_known, train_tokens, base_score, score)`` per row of ``docs``.

    The model learns from the rows that ``is_training`` marks. Tokens are the
    lower-cased words and the end of the text, so a null or empty text has one.
    ``score`` is the log10-probability of the text by the model, ``base_score``
    that by word frequencies alone, and ``n_known`` counts the tokens seen in
    training. Without training texts every word is new and ``base_score`` is 0.
    """
    learned = docs.where(is_training)
    counts = write_and_read(word_counts(learned), "word_counts")
    vocabulary = read_vocabulary(counts)
    after = train_log_bilinear(class_pairs(learned, vocabulary)).astype(np.float32)

    def per_batch(batch: pa.RecordBatch) -> dict:
        rows = []
        for doc, text in zip(batch.column("doc_id").to_pylist(), byte_texts(batch, "text")):
            words, at, classes = vocabulary.look_up(text)
            n = np.where(at < 0, 0, vocabulary.counts[at])
            own = np.log10(n + 1)
            model = after[np.r_[0, classes[:-1]], classes].sum(dtype=np.float64)
            model += own[classes >= OWN_CLASSES].sum() - vocabulary.class_log[classes].sum()
            rare = Counter([words[i] for i in np.flatnonzero(at < 0).tolist()])
            rows.append((doc, len(words), int((n > 0).sum()), float(own.sum()), float(model), list(rare), list(rare.values())))
        return dict(zip(("doc_id", "n_tokens", "n_known", "base", "model", "rare", "times"), zip(*rows)))

    scored = map_batches(
        docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text"), per_batch,
        "doc_id long, n_tokens long, n_known long, base double, model double, rare array<binary>, times array<long>",
    )
    scored = write_and_read(scored.withColumn("row", F.monotonically_increasing_id()), "scored_texts")
    rare = scored.select("row", F.explode(F.arrays_zip("rare", "times")).alias("r")).select("row", F.col("r.rare").alias("word"), "r.times")
    looked_up = rare.join(counts, "word").groupBy("row").agg(
        F.sum("times").alias("more_known"), F.sum(F.col("times") * F.log10(F.col("n") + 1)).alias("more")
    )
    more = F.coalesce("more", F.lit(0.0))
    every = float(np.log10(vocabulary.tokens + vocabulary.distinct + 1))
    return scored.drop("rare", "times").join(looked_up, "row", "left").select(
        "doc_id", "n_tokens", (F.col("n_known") + F.coalesce("more_known", F.lit(0))).alias("n_known"),
        F.lit(vocabulary.tokens).cast("long").alias("train_tokens"),
        (F.col("base") + more - F.col("n_tokens") * every).alias("base_score"), (F.col("model") + more).alias("score"),
    )
