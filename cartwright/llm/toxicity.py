"""Toxicity from confirmed toxic examples and unlabelled text.

A linear classifier over words and word beginnings, trained by non-negative
positive-unlabelled learning. Only toxic labels are used: no document counts as
confirmed clean. The risk of calling clean text toxic is estimated from the
unlabelled documents minus the part that, by the class prior, their hidden toxic
documents contribute, and that estimate is held at zero or above.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwright.llm.common import WordHashes, cut, held_out, read_columns

#: Most documents of either kind that training reads, chosen by the hash of their id.
TRAINING_DOCUMENTS = 10_000

#: Word features kept: those that tell toxic from unlabelled documents best.
FEATURES = 4_000

#: Score from which a document counts as toxic.
TOXIC = 0.7

#: Lengths of the word beginnings that are features besides whole words.
BEGINNINGS = (4, 5, 6)

_WORDS = re.compile(r"\w+")


class _Features(dict):
    """Hashes of a word's features, remembered per word; ``chosen`` maps those that count to their number."""

    def __init__(self, chosen: dict[int, int] | None = None):
        super().__init__()
        self.chosen, self.hashes = chosen, WordHashes()

    def __missing__(self, word: str) -> tuple[int, ...]:
        if len(self) >= 500_000:
            self.clear()
        parts = [f"={word}", *(word[:n] for n in BEGINNINGS if len(word) >= n)]
        found = [self.hashes[p.encode("utf-8", "replace")] >> 1 for p in parts]
        if self.chosen is not None:
            found = [self.chosen[x] for x in found if x in self.chosen]
        self[word] = tuple(found)
        return self[word]

    def of(self, text: str | None) -> set[int]:
        """The distinct features of a text."""
        return {x for word in set(_WORDS.findall((text or "").lower())) for x in self[word]}


@dataclass
class ToxicityModel:
    """Weights of the chosen features and the bias."""

    features: np.ndarray
    weights: np.ndarray
    bias: float

    def scorer(self):
        """A column function text -> score from 0 to 1. Null is read as the empty text."""
        model = self

        def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            lookup = _Features({int(f): i for i, f in enumerate(model.features)})
            for texts in batches:
                sums = [model.weights[list(lookup.of(t))].sum() + model.bias for t in texts.to_pylist()]
                yield pa.array(1 / (1 + np.exp(-np.clip(np.array(sums, float), -50, 50))), pa.float64())

        return F.arrow_udf(score, "double")


def fit_positive_unlabelled(
    rows: list[np.ndarray], positive: np.ndarray, n_features: int, prior: float, steps: int = 400, rate: float = 0.1
) -> tuple[np.ndarray, float]:
    """Weights and bias that minimise the non-negative risk over sparse 0/1 rows.

    ``positive`` marks the confirmed rows; the others are unlabelled. The loss is
    logistic. While the corrected risk on the negative side is below zero, a step
    only brings that part back up. Without rows of either kind all weights are 0
    and the bias gives the prior.
    """
    weights, bias = np.zeros(n_features), float(np.log(prior / (1 - prior)))
    n_pos, n_unl = int(positive.sum()), int((~positive).sum())
    if not n_pos or not n_unl:
        return weights, bias
    owner = np.repeat(np.arange(len(rows)), [len(r) for r in rows])
    column = np.concatenate(rows).astype(np.int64) if len(owner) else np.empty(0, np.int64)
    share = np.where(positive, prior / n_pos, 1 / n_unl)
    moments = np.zeros((2, n_features + 1))
    for step in range(1, steps + 1):
        score = bias + np.bincount(owner, weights[column], len(rows))
        chance = 1 / (1 + np.exp(-np.clip(score, -50, 50)))
        called_toxic = np.logaddexp(0, score)
        negative_side = (share * np.where(positive, -called_toxic, called_toxic)).sum()
        if negative_side >= 0:
            slope = share * np.where(positive, -1.0, chance)
        else:
            slope = share * np.where(positive, chance, -chance)
        gradient = np.append(np.bincount(column, slope[owner], n_features) + 1e-4 * weights, slope.sum())
        moments[0] += 0.1 * (gradient - moments[0])
        moments[1] += 0.001 * (gradient**2 - moments[1])
        move = rate * moments[0] / (1 - 0.9**step) / (np.sqrt(moments[1] / (1 - 0.999**step)) + 1e-8)
        weights, bias = weights - move[:-1], bias - float(move[-1])
    return weights, bias


def _feature_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    features = _Features()
    for batch in batches:
        found = [sorted(features.of(t)) for t in batch.column("text").to_pylist()]
        yield pa.RecordBatch.from_arrays(
            [batch.column("positive"), pa.array(found, pa.list_(pa.int64()))], ["positive", "features"]
        )


def fit_toxicity(docs: DataFrame, toxic_ids: DataFrame, prior: float, sample: int = TRAINING_DOCUMENTS) -> ToxicityModel:
    """Train on ``docs`` (``doc_id``, ``text``), of which ``toxic_ids`` (``doc_id``) are confirmed toxic.

    Reads at most ``sample`` confirmed and ``sample`` other documents, each
    distinct text once. ``prior`` is the expected share of toxic documents.
    """
    prior = min(max(prior, 1e-3), 0.5)

    def some(ids: DataFrame) -> DataFrame:
        return ids.where("doc_id is not null").distinct().orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample)

    chosen = some(toxic_ids).withColumn("positive", F.lit(True))
    chosen = chosen.unionByName(some(docs.select("doc_id")).withColumn("positive", F.lit(False)))
    # At most two ids per sampled document: small at any size.
    texts = docs.select("doc_id", "text").join(F.broadcast(cut(chosen)), "doc_id").select("positive", "text")
    rows = cut(texts.dropDuplicates().mapInArrow(_feature_rows, "positive boolean, features array<long>"))
    sizes = {r["positive"]: r["count"] for r in rows.groupBy("positive").count().collect()}
    n_pos, n_unl = sizes.get(True, 0), sizes.get(False, 0)
    toxic = F.sum(F.col("positive").cast("int"))
    counts = rows.select("positive", F.explode("features").alias("feature")).groupBy("feature")
    counts = counts.agg(toxic.alias("toxic"), F.count("*").alias("n")).where("toxic >= 3")
    usual = (F.col("n") - F.col("toxic") + 1) / F.lit(n_unl + 1.0)
    surprise = (F.col("toxic") / F.lit(n_pos + 1.0) - usual) / F.sqrt(usual)
    best = counts.where(F.col("toxic") / F.lit(n_pos + 1.0) > 2 * usual).orderBy(F.desc(surprise), "feature")
    features = np.array([r["feature"] for r in best.limit(FEATURES).collect()], np.int64)
    kept = F.array_intersect("features", F.lit(features.tolist()).cast("array<long>"))
    table = rows.select("positive", kept.alias("features")).toArrow()
    number = {int(f): i for i, f in enumerate(features)}
    sparse = [np.array([number[x] for x in row], np.int64) for row in table.column("features").to_pylist()]
    positive = np.array(table.column("positive").to_pylist(), bool)
    return ToxicityModel(features, *fit_positive_unlabelled(sparse, positive, len(features), prior))


def fit_from_labels(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Train from ``labels`` (``doc_id``, ``toxic``), leaving out held-out documents.

    The class prior is the share of toxic rows among all labels that may be used.
    """
    usable = labels.where(~held_out(F.col("doc_id")))
    prior = usable.agg(F.avg("toxic")).first()[0] or 0.0
    texts = docs.select("doc_id", "text").where(~held_out(F.col("doc_id")))
    return fit_toxicity(texts, usable.where("toxic = 1").select("doc_id"), float(prior))


def without_toxic(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of ``docs`` that score below :data:`TOXIC`, with all their columns.

    Rows with null or empty text score as text without any toxic word and stay.
    """
    return docs.where(fit_from_labels(docs, labels).scorer()("text") < TOXIC)


def with_decision(docs: DataFrame, score: Column, threshold: float) -> DataFrame:
    """``doc_id``, ``held_out``, ``score`` and ``predicted``, 1 from ``threshold`` up."""
    scored = docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), score.alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity score of every whole text of ``documents``."""
    docs = read_columns(spark, data_dir, "documents", "doc_id", "text")
    model = fit_from_labels(docs, read_columns(spark, data_dir, "labels", "doc_id", "toxic"))
    return with_decision(docs, model.scorer()("text"), TOXIC)
