"""Text quality by regularised quadratic discriminant analysis over document statistics.

Each document becomes a short vector of transformed statistics: how much of it
is symbols, capitals or digits, how often words repeat, how long they are. Both
classes get a normal density whose covariance is shrunk towards the common one
and towards a sphere. The score is the difference of the two log densities, from
Mahalanobis distances by the classes' Cholesky factors, computed once.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwright.llm.common import binary_texts, cut, held_out, read_columns
from cartwright.llm.toxicity import with_decision

GOOD = 0.5

_UPPER = b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_DIGITS = b"0123456789"
_SYMBOLS = b"!#$%&*+/<=>@\\^_`{|}~"
_STOPS = b".,;:?"

STATISTICS = ("length", "word_length", "symbols", "capitals", "digits", "stops", "variety", "repeats", "lines")


def document_statistics(text: bytes | None) -> list[float]:
    """The text's :data:`STATISTICS`. Shares enter as logs, so rare and very rare differ; no text gives zeros."""
    if not text:
        return [0.0] * len(STATISTICS)
    words, n = text.split(), len(text)
    count = max(1, len(words))

    def share(signs: bytes) -> float:
        return (n - len(text.translate(None, signs))) / n

    repeated = sum(map(eq, words, words[1:])) / count
    shares = [share(s) for s in (_SYMBOLS, _UPPER, _DIGITS, _STOPS)]
    variety = np.log1p(len(set(words))) / np.log1p(count)
    lines = text.count(b"\n") / count
    return [
        float(np.log1p(count)),
        float(np.log(n / count)),
        *(float(np.log(x + 0.003)) for x in shares),
        float(variety),
        float(np.log(repeated + 0.01)),
        float(np.log(lines + 0.003)),
    ]


def _statistics(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    for texts in batches:
        yield pa.array([document_statistics(t) for t in binary_texts(texts)], pa.list_(pa.float64()))


@dataclass
class QuadraticDiscriminant:
    """Per class 0 and 1: log share, mean, inverse Cholesky factor and log determinant."""

    log_share: np.ndarray
    means: np.ndarray
    factors: np.ndarray
    log_dets: np.ndarray

    @classmethod
    def from_moments(cls, n, sums, squares, to_common: float = 0.1, to_sphere: float = 0.02) -> QuadraticDiscriminant:
        """From each class's row count, sum of vectors and sum of outer products.

        A class without rows takes the other's density, so only the shares decide.
        """
        n, sums, squares = (np.asarray(x, float) for x in (n, sums, squares))
        safe = np.maximum(n, 1)
        means = sums / safe[:, None]
        means[n == 0] = means[::-1][n == 0]
        own = squares / safe[:, None, None] - means[:, :, None] * means[:, None, :]
        own[n == 0] = own[::-1][n == 0]
        common = (own * n[:, None, None]).sum(0) / max(1.0, n.sum())
        width = means.shape[1]
        mixed = (1 - to_common) * own + to_common * common
        level = np.trace(mixed, axis1=1, axis2=2) / width + 1e-6
        shrunk = (1 - to_sphere) * mixed + to_sphere * level[:, None, None] * np.eye(width)
        lower = np.linalg.cholesky(shrunk)
        log_dets = 2 * np.log(np.diagonal(lower, axis1=1, axis2=2)).sum(1)
        return cls(np.log((n + 1) / (n.sum() + 2)), means, np.linalg.inv(lower), log_dets)

    def score(self, vectors: np.ndarray) -> np.ndarray:
        """Probability of class 1."""
        logs = []
        for share, mean, factor, det in zip(self.log_share, self.means, self.factors, self.log_dets):
            logs.append(share - 0.5 * (det + (((vectors - mean) @ factor.T) ** 2).sum(1)))
        return 1 / (1 + np.exp(np.clip(logs[0] - logs[1], -500, 500)))


def fit_quality(rows: DataFrame) -> QuadraticDiscriminant:
    """Fit from ``rows`` (``label`` 0 or 1, ``statistics``), all of them, summed where they are."""
    width = len(STATISTICS)
    pairs = [(i, j) for i in range(width) for j in range(i + 1)]
    x = [F.col("statistics")[i] for i in range(width)]
    sums = [F.sum(c) for c in x] + [F.sum(x[i] * x[j]) for i, j in pairs]
    n, first, second = np.zeros(2), np.zeros((2, width)), np.zeros((2, width, width))
    for label, count, *values in rows.where("label in (0, 1)").groupBy("label").agg(F.count("*"), *sums).collect():
        n[label], first[label] = count, values[:width]
        for (i, j), value in zip(pairs, values[width:]):
            second[label, i, j] = second[label, j, i] = value
    return QuadraticDiscriminant.from_moments(n, first, second)


def scorer(model: QuadraticDiscriminant):
    """A column function statistics -> score from 0 to 1."""

    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for rows in batches:
            vectors = rows.flatten().to_numpy(zero_copy_only=False).reshape(len(rows), -1)
            yield pa.array(model.score(vectors) if len(rows) else [], pa.float64())

    return F.arrow_udf(score, "double")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every whole text of ``documents``, learnt from labels that aren't held out."""
    docs = read_columns(spark, data_dir, "documents", "doc_id", "text")
    measured = cut(docs.select("doc_id", F.arrow_udf(_statistics, "array<double>")("text").alias("statistics")))
    labels = read_columns(spark, data_dir, "labels", "doc_id", F.col("quality").alias("label"))
    known = measured.join(labels.where(~held_out(F.col("doc_id"))), "doc_id")
    return with_decision(measured, scorer(fit_quality(known))("statistics"), GOOD)
