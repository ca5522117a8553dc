"""Documents that contain test items, also with words changed, added or left out.

Rare word sequences of the test items serve as seeds. Each item is cut into so
many stretches that a copy within the allowed number of edits leaves at least
one of them whole, and the sequence that is rarest in the corpus stands for its
stretch. So no such copy is missed, and common phrases are hardly ever looked
up. Around each seed found in a document, a Smith-Waterman alignment scores the
passage against the item: every word in common counts one, and every word
changed, added or left out in between costs two.

Words are compared in lower case and without punctuation, so that marks and
line breaks hide nothing. In scripts that put no spaces between words, such as
Chinese, Japanese or Thai, each character counts as a word. The corpus is read twice, to count sequences and to find
seeds; only passages around seeds are shuffled.
"""

from __future__ import annotations

import re
import string
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sentinela.llm.common import byte_texts, map_batches, write_and_read

SEED_WORDS = 5
LEAST_EDITED_WORDS = 5
"""Shorter items are found only word for word."""
LEAST_SCORE = 0.6
"""One word in five may differ, as each costs two."""
SHORT_ITEM_SCORE, ENOUGH_WORDS = 0.8, 8
"""Fewer words in common than ``ENOUGH_WORDS`` may be a mere phrase, unless they are nearly the whole item."""
FILTER_BITS = 1 << 25
"""Size of the filter that tasks hold; more test items than it suits cost time, not results."""

QUOTES_AND_DASHES = "“”„‘’«»…–—"
UNSPACED_MARKS = re.compile("[\u3000-\u3004\u3008-\u3020\u3030\u30fb\uff01-\uff0f\uff1a-\uff20\uff3b-\uff40\uff5b-\uff65\u104a\u104b\u17d4-\u17da]")
UNSPACED = re.compile(
    "[\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u3005-\u3007\u3040-\u30ff\u31f0-\u31ff\u3400-\u4dbf\u4e00-\u9fff\uf900-\ufaff\uff66-\uff9f\U00020000-\U0003ffff]"
)
"""Thai, Lao, Burmese, Khmer, Japanese and Chinese characters."""
MARKS = bytes.maketrans(string.punctuation.encode(), b" " * len(string.punctuation))


def plain_words(text: bytes) -> list[bytes]:
    """Words in lower case, parted by white space and punctuation; characters of unspaced scripts one by one."""
    lower = text.decode("utf-8", "replace").lower()
    if not lower.isascii():
        for mark in QUOTES_AND_DASHES:
            lower = lower.replace(mark, " ")
        lower = UNSPACED.sub(r" \g<0> ", UNSPACED_MARKS.sub(" ", lower))
    return lower.encode().translate(MARKS).split()


def sequence_keys(words: list[bytes], sizes: list[int]) -> Iterator[np.ndarray]:
    """For each of ``sizes``, a 64-bit key for each run of so many words.

    A single word is a sequence only where it is the whole text.
    """
    hashed = np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words))
    for size in sizes:
        count = max(len(words) - size + 1, 0) if size > 1 or len(words) == 1 else 0
        keys = np.full(count, size, np.uint64)
        for k in range(size):
            keys = (keys ^ hashed[k : k + count]) * np.uint64(0x9E3779B97F4A7C15)
            keys ^= keys >> np.uint64(29)
        yield keys.view(np.int64)


def allowed_loss(words: int, least_score: float) -> int:
    """By how many words the alignment score of a copy may fall short of a full copy's."""
    if words < LEAST_EDITED_WORDS:
        return 0
    return int(words - max(words * least_score, min(words * SHORT_ITEM_SCORE, ENOUGH_WORDS)) + 1e-9)


def stretches(words: int, least_score: float) -> tuple[np.ndarray, int]:
    """Bounds of an item's stretches, and the length of their seeds in words.

    A score may fall short by ``loss`` words in all. An edit costs two and
    breaks one stretch; a word missing at either end costs one and may break
    another. One stretch more than can break leaves one whole.
    """
    loss = allowed_loss(words, least_score)
    count = 1 + (loss if loss < 2 else loss // 2 + 1)
    return np.linspace(0, words, count + 1).astype(int), min(SEED_WORDS, words // count)


def alignment_score(item: np.ndarray, passage: np.ndarray) -> int:
    """Best local alignment of two sequences of word numbers: common words less two per edit between them."""
    extra = 2 * np.arange(1, len(passage) + 1)
    last, top = np.zeros(len(passage) + 1, np.int64), 0
    for word in item:
        best = np.maximum(last[:-1] + np.where(passage == word, 1, -1), last[1:] - 1)
        # words that only the passage has: each one further to the right costs two
        best = np.maximum.accumulate(np.maximum(best, 0) + extra) - extra
        last[1:] = best
        top = max(top, int(best.max(initial=0)))
    return top


def _filter_of(keys: DataFrame) -> np.ndarray:
    """Bit field of fixed size with a bit set for each ``key``."""
    used = keys.select(F.col("key").bitwiseAND(FILTER_BITS - 1).alias("bit")).distinct().toPandas()["bit"]
    bits = np.zeros(FILTER_BITS, bool)
    bits[used] = True
    return np.packbits(bits, bitorder="little")


def _may_be_in(bits: np.ndarray, keys: np.ndarray) -> np.ndarray:
    at = keys & (FILTER_BITS - 1)
    return (bits[at >> 3] >> (at & 7).astype(np.uint8) & 1).astype(bool)


def _item_sequences(items: DataFrame, least_score: float) -> DataFrame:
    def per_batch(batch: pa.RecordBatch) -> dict:
        rows = []
        for item, text in zip(batch.column("item_key").to_pylist(), byte_texts(batch, "item_text")):
            words = plain_words(text)
            if not words:
                continue
            cuts, size = stretches(len(words), least_score)
            keys = next(sequence_keys(words, [size])).tolist()
            for n, (start, end) in enumerate(zip(cuts[:-1], cuts[1:])):
                rows += [(item, len(words), n, size, key) for key in keys[start : end - size + 1]]
        return dict(zip(("item_key", "words", "stretch", "size", "key"), zip(*rows) if rows else [[]] * 5))

    return map_batches(items, per_batch, "item_key long, words int, stretch int, size int, key long")


def _count_sequences(docs: DataFrame, bits: np.ndarray, sizes: list[int]) -> DataFrame:
    """How often the documents hold each sequence of the filter."""

    def per_batch(batch: pa.RecordBatch) -> dict:
        found = [np.zeros(0, np.int64)]
        for text in byte_texts(batch, "text"):
            found += [keys[_may_be_in(bits, keys)] for keys in sequence_keys(plain_words(text), sizes)]
        keys, n = np.unique(np.concatenate(found), return_counts=True)
        return {"key": keys, "n": n}

    return map_batches(docs.select("text"), per_batch, "key long, n long").groupBy("key").agg(F.sum("n").alias("n"))


def _seeded_passages(docs: DataFrame, bits: np.ndarray, sizes: list[int], reach: int) -> DataFrame:
    """Passages of ``reach`` words around the seeds in each document; those that meet are one."""

    def per_batch(batch: pa.RecordBatch) -> dict:
        rows = []
        for doc, text_key, text in zip(batch.column("doc_id").to_pylist(), batch.column("text_key").to_pylist(), byte_texts(batch, "text")):
            words = plain_words(text)
            hits = []
            for keys in sequence_keys(words, sizes):
                at = np.flatnonzero(_may_be_in(bits, keys))
                hits += zip(at.tolist(), keys[at].tolist())
            hits.sort()
            first = 0
            for i in range(1, len(hits) + 1):
                if i == len(hits) or hits[i][0] - hits[i - 1][0] > 2 * reach:
                    start, end = max(hits[first][0] - reach, 0), hits[i - 1][0] + reach
                    passage, keys = b" ".join(words[start:end]).decode(), list({key for _, key in hits[first:i]})
                    rows.append((doc, text_key, len(words), start, passage, keys))
                    first = i
        return dict(zip(("doc_id", "text_key", "text_words", "start", "passage", "keys"), zip(*rows) if rows else [[]] * 6))

    return map_batches(
        docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64("text").alias("text_key"), "text"),
        per_batch, "doc_id long, text_key long, text_words int, start int, passage string, keys array<long>",
    )


def _align(pairs: DataFrame, least_score: float) -> DataFrame:
    """Score of each pair, null if it is too low for the item's length."""

    def per_batch(batch: pa.RecordBatch) -> dict:
        scores, lengths = [], []
        for item, passage in zip(byte_texts(batch, "item_text"), byte_texts(batch, "passage")):
            words = plain_words(item)
            numbers = {w: n for n, w in enumerate(words)}
            text = np.array([numbers.get(w, -1) for w in passage.split(b" ")])
            common = alignment_score(np.array([numbers[w] for w in words]), text)
            lengths.append(len(words))
            scores.append(common / len(words) if common >= len(words) - allowed_loss(len(words), least_score) else None)
        kept = ("doc_id", "text_key", "text_words", "item_key")
        return {c: batch.column(c) for c in kept} | {"item_words": lengths, "score": scores}

    return map_batches(pairs, per_batch, "doc_id long, text_key long, text_words int, item_key long, item_words int, score double")


def leaked_items(docs: DataFrame, benchmark: DataFrame, least_score: float = LEAST_SCORE) -> DataFrame:
    """``(doc_id, text_key, text_words, item_id, item_words, score)`` per test item that a document contains.

    ``score`` is the alignment score over the item's words: 1 for a full copy,
    and ``least_score`` at least, or more for items of less than 14 words, since
    a few words in common may be chance. ``text_key`` is the ``xxhash64`` of the text, which tells
    rows with the same or no ``doc_id`` apart; repeated rows are reported once. The word counts are those of the
    whole document and the whole item.
    Null and empty texts contain nothing. Items of two to four words are found
    word for word only. One word is found only where it is the whole document,
    since any text may use it.
    """
    items = benchmark.select("item_id", F.xxhash64("text").alias("item_key"), F.col("text").alias("item_text")).distinct()
    texts = items.select("item_key", "item_text").distinct()
    sequences = write_and_read(_item_sequences(texts, least_score), "item_sequences")
    sizes = [r[0] for r in sequences.select("size").distinct().collect()]  # five lengths at most
    reach = int((sequences.agg(F.max("words")).first()[0] or 0) * (2 - least_score)) + 1

    counts = _count_sequences(docs, _filter_of(sequences), sizes)
    rarest = sequences.join(counts, "key", "left").groupBy("item_key", "stretch").agg(
        F.min(F.struct(F.coalesce("n", F.lit(0)).alias("n"), "key")).alias("seed")
    )
    # a stretch with a sequence that no document holds is whole in none
    seeds = write_and_read(rarest.where("seed.n > 0").select("item_key", "seed.key").distinct(), "item_seeds")
    passages = write_and_read(_seeded_passages(docs, _filter_of(seeds), sizes, reach), "seeded_passages")

    met = passages.select("*", F.explode("keys").alias("key")).join(seeds, "key")
    pairs = met.dropDuplicates(["doc_id", "text_key", "start", "item_key"]).join(texts, "item_key")
    best = _align(pairs, least_score).where("score is not null").groupBy(
        "doc_id", "text_key", "text_words", "item_key", "item_words"
    ).agg(F.max("score").alias("score"))
    return best.join(items.select("item_key", "item_id"), "item_key").select(
        "doc_id", "text_key", "text_words", "item_id", "item_words", "score"
    )


def drop_leaked(docs: DataFrame, benchmark: DataFrame, least_score: float = LEAST_SCORE) -> DataFrame:
    """Documents that contain no test item, with all their columns.

    Any text may mention an item of two to four words, such as the name of a
    city. Such an item removes a document only if it is more than half of it.
    Null and empty texts stay. Repeated rows stay or go together.
    """
    leaks = leaked_items(docs, benchmark, least_score)
    telling = (F.col("item_words") >= LEAST_EDITED_WORDS) | (2 * F.col("item_words") > F.col("text_words"))
    leaks = write_and_read(leaks.where(telling).select("doc_id", "text_key").distinct(), "leaked_documents")
    same = docs["doc_id"].cast("long").eqNullSafe(leaks["doc_id"]) & (F.xxhash64(docs["text"]) == leaks["text_key"])
    return docs.join(leaks, same, "left_anti")
