"""Quality scores from document statistics by a regularised quadratic discriminant.

Each text becomes a short vector of transformed statistics: length, word and
line shape, shares of character kinds, and repetition. Spark sums counts,
vectors and cross products per class over all labelled documents, so the fit
reads every label and holds only a few hundred numbers. Each class keeps a mean
and a covariance that is shrunk towards its diagonal and the pooled variances;
scores are logistic functions of the difference of the two log densities, with
Mahalanobis distances taken through Cholesky factors that are computed once.
"""

from __future__ import annotations

from dataclasses import dataclass
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType

FEATURES = (
    "log words", "mean word length", "log words per line", "upper-case share", "symbol share",
    "digit share", "stop mark share", "distinct word level", "repeated neighbour share", "word length spread",
)


def _kinds() -> np.ndarray:
    """Which of four kinds each byte is: capital, symbol, digit, mark that ends or parts sentences."""
    kinds = np.zeros((256, 4))
    for k, chars in enumerate(("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "#$%&*+/<=>@[\\]^_`{|}~!", "0123456789", ".,;:?")):
        kinds[list(chars.encode()), k] = 1
    return kinds


KINDS = _kinds()


def statistics(text: bytes) -> np.ndarray:
    """The statistics named in ``FEATURES`` for one whole text; an empty text gives zeros."""
    words = text.split()
    if not words:
        return np.zeros(len(FEATURES))
    n = len(words)
    lengths = np.fromiter(map(len, words), np.int64, n)
    kinds = np.bincount(np.frombuffer(text, np.uint8), minlength=256) @ KINDS / lengths.sum()
    upper, symbol, digit, stop = np.sqrt(kinds)
    distinct = np.log(len(set(words))) / np.log(n) if n > 1 else 1.0
    repeated = np.sqrt(sum(map(eq, words, words[1:])) / n)
    return np.array([
        np.log1p(n), np.log(lengths.mean()), np.log1p(n / (text.count(b"\n") + 1)), upper, symbol,
        digit, stop, distinct, repeated, np.log1p(lengths.std()),
    ])


def _texts(column: pa.Array) -> list[bytes]:
    return [t or b"" for t in column.cast(pa.binary()).to_pylist()]


@F.arrow_udf(ArrayType(DoubleType()))
def text_statistics(column: pa.Array) -> pa.Array:
    rows = [statistics(t) for t in _texts(column)]
    flat = np.concatenate(rows) if rows else np.zeros(0)
    return pa.ListArray.from_arrays(np.arange(len(rows) + 1, dtype=np.int32) * len(FEATURES), flat)


@dataclass(frozen=True)
class QualityModel:
    """Two Gaussian classes (0: poor, 1: good); ``factors`` are inverse Cholesky factors."""

    log_priors: np.ndarray
    means: np.ndarray
    factors: np.ndarray

    def scores(self, x: np.ndarray) -> np.ndarray:
        """Probability of the good class for each row of statistics."""
        density = [
            p - 0.5 * (((x - m) @ f.T) ** 2).sum(1) + np.log(np.diag(f)).sum()
            for p, m, f in zip(self.log_priors, self.means, self.factors)
        ]
        return 1 / (1 + np.exp(np.clip(density[0] - density[1], -700, 700)))


def fit_quality(docs: DataFrame, labels: DataFrame, shrinkage: float = 0.1) -> QualityModel:
    """Learn from all documents of ``docs`` that have a 0 or 1 in ``labels.quality``.

    ``labels`` has one row per ``doc_id``. A class without documents gets the
    pooled mean and variances and a prior of one document, so an unlabelled
    corpus scores one half throughout.
    """
    d = len(FEATURES)
    marked = labels.where("quality in (0, 1)").select("doc_id", F.col("quality").alias("class"))
    x = docs.select("doc_id", text_statistics("text").alias("x")).join(marked, "doc_id").select("class", "x")
    pairs = [(i, j) for i in range(d) for j in range(i, d)]
    sums = x.groupBy("class").agg(
        F.count("*"), *(F.sum(F.col("x")[i]) for i in range(d)), *(F.sum(F.col("x")[i] * F.col("x")[j]) for i, j in pairs)
    )
    n, total, cross = np.zeros(2), np.zeros((2, d)), np.zeros((2, d, d))
    for row in sums.collect():  # two rows
        c = row[0]
        n[c], total[c] = row[1], row[2 : 2 + d]
        for (i, j), v in zip(pairs, row[2 + d :]):
            cross[c, i, j] = cross[c, j, i] = v

    everything = max(n.sum(), 1)
    pooled_mean = total.sum(0) / everything
    pooled = np.maximum(np.diag(cross.sum(0)) / everything - pooled_mean**2, 1e-6)
    means, factors = np.tile(pooled_mean, (2, 1)), np.zeros((2, d, d))
    for c in (0, 1):
        covariance = np.diag(pooled)
        if n[c]:
            means[c] = total[c] / n[c]
            seen = cross[c] / n[c] - np.outer(means[c], means[c])
            # few documents say little about a covariance: trust it as their number grows
            a = max(shrinkage, d / (d + n[c]))
            covariance = (1 - a) * seen + a * (0.5 * np.diag(np.diag(seen)) + 0.5 * np.diag(pooled))
        factors[c] = np.linalg.inv(np.linalg.cholesky(covariance))
    return QualityModel(np.log((n + 1) / (n.sum() + 2)), means, factors)


def quality_score(model: QualityModel, text: Column | str = "text") -> Column:
    """Column with the probability that the text is good; null texts score like empty ones."""

    @F.arrow_udf("double")
    def score(column: pa.Array) -> pa.Array:
        return pa.array(model.scores(np.array([statistics(t) for t in _texts(column)]).reshape(-1, len(FEATURES))))

    return score(text)


def keep_good(docs: DataFrame, labels: DataFrame, least_score: float = 0.7) -> DataFrame:
    """Documents whose score reaches ``least_score``, with all their columns."""
    return docs.where(quality_score(fit_quality(docs, labels)) >= least_score)
