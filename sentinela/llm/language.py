"""Language of documents, and of the stretches of mixed-language ones.

Training counts, per language, the three-character sequences of its words and
the scripts they are written in, over all labelled documents. To label a text,
each word's script leaves only the languages written in it; the sequences of
the word score these; and a Viterbi pass over the words, with a penalty for
each switch, labels the text in spans. Sequences are hashed into a fixed number
of counters, so the model has a fixed size per language.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

COUNTERS = 1 << 16
BLOCK_CHARS = 2_000_000
UNKNOWN = "und"

# First code points of Unicode ranges by script; a range ends where the next begins.
SCRIPTS = (
    (0x0000, "Latin"), (0x0370, "Greek"), (0x0400, "Cyrillic"), (0x0530, "Armenian"), (0x0590, "Hebrew"),
    (0x0600, "Arabic"), (0x0900, "Indic"), (0x0E00, "Thai"), (0x0E80, "other"), (0x10A0, "Georgian"),
    (0x1100, "Hangul"), (0x1200, "other"), (0x1E00, "Latin"), (0x1F00, "Greek"), (0x2000, "other"),
    (0x3040, "Kana"), (0x3100, "Han"), (0xAC00, "Hangul"), (0xD7B0, "other"), (0xF900, "Han"), (0xFB00, "other"),
    (0x20000, "Han"), (0x32000, "other"),
)
SCRIPT_NAMES = sorted({name for _, name in SCRIPTS})


@cache
def _characters() -> tuple[np.ndarray, np.ndarray]:
    """Per code point: its lower-case form, 0 unless it is a letter or mark; and its script's number."""
    letters = np.zeros(0x110000, np.uint32)
    for code in range(0x110000):
        c = chr(code)
        if c.isalpha():
            low = c.lower()
            letters[code] = ord(low) if len(low) == 1 else code
    letters[0x300:0x370] = np.arange(0x300, 0x370)  # accents written after their letter
    starts = [start for start, _ in SCRIPTS]
    numbers = np.array([SCRIPT_NAMES.index(name) for _, name in SCRIPTS], np.uint8)
    return letters, numbers[np.searchsorted(starts, np.arange(0x110000), "right") - 1]


@dataclass
class Words:
    """The words of several texts: hashed sequences by character, and where words and texts begin."""

    sequences: np.ndarray  # counter of the three-character sequence that ends at each letter
    firsts: np.ndarray  # index into sequences of each word's first letter
    scripts: np.ndarray  # script of each word
    counts: np.ndarray  # words per text
    begins: np.ndarray  # character position of each word in its text
    ends: np.ndarray


def split_words(texts: list[str]) -> Words:
    """Runs of letters in each text, in lower case; all else separates words."""
    letters, scripts = _characters()
    lengths = np.fromiter(map(len, texts), np.int64, len(texts)) + 1
    # texts are joined by a separator, so no word runs over
    raw = np.frombuffer(("\n".join(texts) + "\n").encode("utf-32-le", "surrogatepass"), np.uint32)
    low = letters[raw]
    inside = low > 0
    marks = inside & (raw >= 0x300) & (raw < 0x370)
    if marks.any():
        # accents that follow no letter are no part of a word
        at = np.arange(len(raw))
        inside &= np.maximum.accumulate(np.where(inside & ~marks, at, -1)) > np.maximum.accumulate(np.where(inside, -1, at))
    edge = np.diff(inside.astype(np.int8), prepend=0)
    firsts, ends = np.flatnonzero(edge == 1), np.flatnonzero(edge == -1)
    before = np.r_[np.zeros(2, np.uint32), low]
    mixed = low * np.uint32(2654435761) + before[1:-1] * np.uint32(2246822519)
    # a word's first letter sees only the gap before it, whatever stood beyond
    mixed += np.where(before[1:-1] > 0, before[:-2], 0).astype(np.uint32) * np.uint32(3266489917)
    hashed = (mixed ^ (mixed >> np.uint32(15))) * np.uint32(668265263) >> np.uint32(16)
    at = np.cumsum(inside) - 1
    text = np.repeat(np.arange(len(texts)), lengths)
    starts = np.r_[0, np.cumsum(lengths)[:-1]]
    owner = text[firsts]
    return Words(
        hashed[inside], at[firsts], scripts[raw[firsts]], np.bincount(owner, minlength=len(texts)),
        firsts - starts[owner], ends - starts[owner],
    )


def _blocks(texts: list[str]) -> Iterator[np.ndarray]:
    """Positions of texts in blocks of bounded size (or single texts), texts of like length together."""
    lengths = np.fromiter(map(len, texts), np.int64, len(texts))
    order = np.argsort(-lengths, kind="stable")
    block = np.cumsum(lengths[order]) // BLOCK_CHARS
    yield from np.split(order, np.flatnonzero(np.diff(block)) + 1)


@dataclass(frozen=True)
class LanguageModel:
    languages: list[str]
    log_shares: np.ndarray  # (COUNTERS, languages)
    written: np.ndarray  # (scripts, languages): whether the language uses the script

    def word_scores(self, words: Words) -> np.ndarray:
        """Log score of each word in each language; languages not written in its script are far behind."""
        if not len(words.firsts):
            return np.zeros((0, len(self.languages)), np.float32)
        scores = np.stack([np.add.reduceat(column[words.sequences], words.firsts) for column in self.log_shares.T], 1)
        usable = self.written[words.scripts]
        usable |= ~usable.any(1, keepdims=True)  # an unseen script rules out nothing
        return np.where(usable, scores, scores - np.float32(1e4))


def best_path(scores: np.ndarray, counts: np.ndarray, penalty: float) -> np.ndarray:
    """Viterbi labels of the words of several texts at once; each change of label costs ``penalty``.

    ``scores`` lists the words of one text after another; ``counts`` has the
    words per text. All texts advance together, one word at a time.
    """
    order = np.argsort(-counts, kind="stable")
    first, sizes = (np.cumsum(counts) - counts)[order], counts[order]
    labels = np.zeros(len(scores), np.uint16)
    if not len(scores):
        return labels
    # how many texts, longest first, have a word at each step
    active = np.searchsorted(-sizes, -np.arange(sizes[0]), "left")
    switched = np.zeros(scores.shape, bool)
    leader = np.zeros(len(scores), np.uint16)
    current = np.zeros(active[0], np.uint16)
    total = scores[first[: active[0]]]
    for step in range(1, sizes[0]):
        n = active[step]
        current[n : len(total)] = total[n:].argmax(1)
        total = total[:n]
        at = first[:n] + step
        leader[at] = best = total.argmax(1)
        changed = total[np.arange(n), best][:, None] - np.float32(penalty)
        switched[at] = changed > total
        # only differences matter, so the numbers stay small over long texts
        total = np.maximum(total, changed) - changed + scores[at]
    current[: len(total)] = total.argmax(1)
    for step in range(sizes[0] - 1, -1, -1):
        at, now = first[: active[step]] + step, current[: active[step]]
        labels[at] = now
        now[:] = np.where(switched[at, now], leader[at], now)
    return labels


def learn_languages(docs: DataFrame, smoothing: float = 0.5, least_script_share: float = 0.01) -> LanguageModel:
    """Learn from every row of ``docs`` with a ``text`` and a ``lang``.

    A language counts as written in a script if at least ``least_script_share``
    of its words are. Spark adds up the counters; a few numbers per language
    and counter reach the driver.
    """

    def per_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: dict[str, np.ndarray] = {}
        for batch in batches:
            texts, languages = batch.column("text").to_pylist(), np.array(batch.column("lang").to_pylist(), object)
            for language in set(languages.tolist()):
                own = [texts[i] for i in np.flatnonzero(languages == language)]
                counts = seen.setdefault(language, np.zeros(COUNTERS + len(SCRIPT_NAMES), np.int64))
                for block in _blocks(own):
                    words = split_words([own[i] for i in block])
                    counts[:COUNTERS] += np.bincount(words.sequences, minlength=COUNTERS)
                    counts[COUNTERS:] += np.bincount(words.scripts, minlength=len(SCRIPT_NAMES))
        for language, counts in seen.items():
            used = np.flatnonzero(counts)
            yield pa.RecordBatch.from_pydict({"lang": [language] * len(used), "counter": used, "n": counts[used]})

    labelled = docs.where("text is not null and lang is not null").select("text", "lang")
    counted = labelled.mapInArrow(per_partition, "lang string, counter long, n long")
    rows = counted.groupBy("lang", "counter").agg(F.sum("n").alias("n")).toPandas()
    languages = sorted(rows["lang"].unique())
    counts = np.zeros((COUNTERS + len(SCRIPT_NAMES), len(languages)))
    counts[rows["counter"], rows["lang"].map(languages.index)] = rows["n"]
    sequences, scripts = counts[:COUNTERS] + smoothing, counts[COUNTERS:]
    log_shares = np.log(sequences / sequences.sum(0)).astype(np.float32)
    return LanguageModel(languages, log_shares, scripts > least_script_share * scripts.sum(0))


def label_languages(docs: DataFrame, model: LanguageModel, switch_penalty: float = 12.0) -> DataFrame:
    """Language and spans per row: ``(doc_id, lang_pred, score, spans)``.

    ``lang_pred`` is the language of most letters, ties going to the first by
    name, and ``score`` their share of all letters. ``spans`` lists stretches of
    one language with start and end in characters, end exclusive; it is empty
    for a text that is null or has no letter, whose language is ``und`` with
    score 0. Without any language learned all texts are ``und``.
    """
    schema = "doc_id long, lang_pred string, score double, spans array<struct<start:long,end:long,lang:string>>"
    span_type = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64()), ("lang", pa.string())]))

    def label(texts: list[str]) -> list[tuple]:
        found = [(UNKNOWN, 0.0, [])] * len(texts)
        for block in _blocks(texts) if texts and model.languages else ():
            words = split_words([texts[i] for i in block])
            labels = best_path(model.word_scores(words), words.counts, switch_penalty)
            letters = np.diff(np.r_[words.firsts, len(words.sequences)])
            stops = np.cumsum(words.counts)
            for i, start, stop in zip(block, stops - words.counts, stops):
                if start == stop:
                    continue
                own = labels[start:stop]
                share = np.bincount(own, letters[start:stop], len(model.languages))
                cuts = np.r_[0, np.flatnonzero(np.diff(own)) + 1, len(own)]
                spans = [
                    {"start": int(words.begins[start + a]), "end": int(words.ends[start + b - 1]), "lang": model.languages[own[a]]}
                    for a, b in zip(cuts[:-1], cuts[1:])
                ]
                found[i] = model.languages[share.argmax()], share.max() / share.sum(), spans
        return found

    def per_batch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = label([t or "" for t in batch.column("text").to_pylist()])
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array([f[0] for f in found], pa.string()),
                 pa.array([f[1] for f in found], pa.float64()), pa.array([f[2] for f in found], span_type)],
                names=["doc_id", "lang_pred", "score", "spans"],
            )

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(per_batch, schema)
