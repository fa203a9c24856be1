"""Whitening of embeddings: project them on the leading directions of their covariance, at unit variance.

The covariance itself is never formed, since squaring loses half of the digits.
Each task reduces its centred rows to one small triangle, block by block: the
QR decomposition of the triangle so far and the next rows. Triangles are merged
in the same way until few are left. Only their union, whose size depends on the
vectors' length and not on their number, is decomposed on Spark's driver.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwright.llm.bidiagonal import leading_directions
from cartwright.llm.common import read_columns
from cartwright.llm.topk import usable

#: Triangles that one task merges, and how many may be left for the last merge.
FAN_IN = 32
#: Whole numbers stay below this, so that their sums are exact.
_FARTHEST = float(1 << 31)
#: Variance below this share of the largest is rounding, not a direction.
_NO_VARIANCE = 1e-20


def whole_grid(vector: Column, steps: int, shift: int) -> Column:
    """Each component ``c`` as the whole number ``floor(steps * c) + shift``."""

    def place(c: Column) -> Column:
        scaled = F.greatest(F.least(c.cast("double") * steps, F.lit(_FARTHEST)), F.lit(-_FARTHEST))
        return F.floor(scaled) + F.lit(shift).cast("long")

    return F.transform(vector, place)


def _matrix(column: pa.Array) -> np.ndarray:
    values = column.flatten().to_numpy()
    return values.reshape(len(column), -1)


@dataclass
class Whitening:
    """Centre, directions (columns) and variances of the vectors it was fitted on.

    ``count`` vectors with component sums ``sums`` took part. A direction in
    which they do not vary has a variance of 0 and no whitened coordinate.
    """

    count: int
    sums: np.ndarray
    directions: np.ndarray
    variances: np.ndarray
    total_variance: float

    def centred(self, vectors: np.ndarray) -> np.ndarray:
        """``count`` times each vector's distance from the mean, in whole numbers."""
        return vectors * self.count - self.sums

    def project(self, centred: np.ndarray) -> np.ndarray:
        """Whitened coordinates; NaN where a direction has no variance."""
        with np.errstate(divide="ignore", invalid="ignore"):
            scale = np.where(self.variances > 0, 1 / np.sqrt(self.variances), np.nan)
        return (centred / self.count) @ self.directions * scale


def _component_sums(vectors: DataFrame) -> tuple[int, np.ndarray]:
    """Number of the vectors and the exact sum of each component."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count, sums = 0, np.zeros(0, np.int64)
        for batch in batches:
            if batch.num_rows:
                sums = _matrix(batch.column(0)).sum(axis=0) + (sums if count else 0)
                count += batch.num_rows
        if count:
            columns = [np.full(len(sums), count), np.arange(len(sums)), sums]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["n", "place", "total"])

    parts = vectors.select("vector").mapInArrow(add, "n long, place long, total long")
    rows = parts.groupBy("place").agg(F.sum("n").alias("n"), F.sum("total").alias("total")).orderBy("place").collect()
    return (rows[0]["n"] if rows else 0), np.array([r["total"] for r in rows], np.int64)


def _triangle(blocks: Iterator[np.ndarray]) -> np.ndarray | None:
    """The triangle whose cross products equal those of all rows of the blocks."""
    so_far = None
    for block in blocks:
        so_far = np.linalg.qr(block if so_far is None else np.vstack((so_far, block)), mode="r")
    return so_far


def _reduced(vectors: DataFrame, count: int, sums: np.ndarray) -> np.ndarray:
    """A square matrix with the cross products of all centred vectors, divided by their number."""
    width = len(sums)
    scale = 1 / (count * np.sqrt(count))

    def packed(triangle: np.ndarray | None) -> Iterator[pa.RecordBatch]:
        if triangle is not None:
            yield pa.RecordBatch.from_arrays([pa.array([triangle.tobytes()], pa.binary())], ["triangle"])

    def reduce_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from packed(_triangle((_matrix(b.column(0)) * count - sums) * scale for b in batches if b.num_rows))

    def unpacked(texts: list[bytes]) -> Iterator[np.ndarray]:
        return (np.frombuffer(x).reshape(-1, width) for x in texts)

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from packed(_triangle(t for b in batches for t in unpacked(b.column(0).to_pylist())))

    triangles = vectors.select("vector").mapInArrow(reduce_rows, "triangle binary")
    left = triangles.rdd.getNumPartitions()
    while left > FAN_IN:
        left = -(-left // FAN_IN)
        triangles = triangles.repartition(left).mapInArrow(merge, "triangle binary")
    found = _triangle(unpacked([bytes(r["triangle"]) for r in triangles.collect()]))
    square = np.zeros((width, width))
    square[: len(found)] = found
    return square


def common_length(vectors: DataFrame) -> DataFrame:
    """The vectors of the length that most have; of equally common lengths, the greatest."""
    lengths = vectors.groupBy(F.size("vector").alias("length")).count().orderBy(F.desc("count"), F.desc("length"))
    most = lengths.where("length > 0").first()
    return vectors.where(F.size("vector") == (most["length"] if most else -1))


def fit_whitening(vectors: DataFrame, components: int) -> Whitening | None:
    """Learn from ``vector``, arrays of whole numbers of one length without nulls; None if there are none."""
    count, sums = _component_sums(vectors)
    if not count:
        return None
    reduced = _reduced(vectors, count, sums)
    variances, directions = leading_directions(reduced, components)
    variances = np.where(variances > _NO_VARIANCE * variances.max(initial=0), variances, 0.0)
    return Whitening(count, sums, directions, variances, float((reduced**2).sum()))


def identity_error(vectors: DataFrame, model: Whitening) -> float:
    """Largest entry of the whitened vectors' covariance minus the identity, measured over all vectors.

    Directions without variance do not count.
    """
    live = int((model.variances > 0).sum())  # variances fall, so these come first

    def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        products = np.zeros((live, live))
        for batch in batches:
            rows = model.project(model.centred(_matrix(batch.column(0))))[:, :live] if batch.num_rows else products[:0]
            products += rows.T @ rows
        columns = [np.arange(live * live), products.ravel()]
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["place", "product"])

    sums = vectors.select("vector").mapInArrow(multiply, "place long, product double").groupBy("place").sum("product")
    wanted = F.when(F.col("place") % (live + 1) == 0, 1.0).otherwise(0.0)
    return float(sums.agg(F.max(F.abs(F.col("sum(product)") / model.count - wanted))).first()[0] or 0.0)


_WHITENED = "vec_id long, component int, deviation decimal(38,0), whitened double"


def whiten(vectors: DataFrame, model: Whitening) -> DataFrame:
    """``vec_id``, ``component`` from 1, ``deviation`` and ``whitened`` for each row of ``vectors``.

    ``deviation`` is the exact squared distance from the mean, times the square of
    the number of fitted vectors. ``whitened`` is null in a direction without variance.
    """
    width = len(model.variances)

    def squares(centred: np.ndarray) -> list[int]:
        if np.abs(centred).max(initial=0) < np.sqrt(2.0**62 / centred.shape[1]):
            return (centred * centred).sum(axis=1).tolist()
        return [sum(x * x for x in row) for row in centred.tolist()]

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            centred = model.centred(_matrix(batch.column(1)))
            places = np.repeat(np.arange(batch.num_rows), width)
            columns = [
                batch.column(0).take(pa.array(places)),
                pa.array(np.tile(np.arange(1, width + 1, dtype=np.int32), batch.num_rows)),
                pa.array(squares(centred), pa.decimal128(38, 0)).take(pa.array(places)),
                pa.array(model.project(centred).ravel(), from_pandas=True),
            ]
            yield pa.RecordBatch.from_arrays(columns, ["vec_id", "component", "deviation", "whitened"])

    return vectors.select(F.col("vec_id").cast("long").alias("vec_id"), "vector").mapInArrow(project, _WHITENED)


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """All usable ``embeddings`` on the eight leading directions of their covariance.

    Rows whose vector is null, holds null or non-finite components or has another
    length than most are left out; repeated rows stay, and without usable rows
    the result is empty. ``deviation`` is null where it exceeds a long.
    """
    vectors = read_columns(spark, data_dir, "embeddings", "vec_id", "embedding").where(usable(F.col("embedding")))
    vectors = common_length(vectors.select("vec_id", whole_grid(F.col("embedding"), 1024, 100_000).alias("vector")))
    model = fit_whitening(vectors, 8)
    if model is None:
        model = Whitening(1, np.zeros(0, np.int64), np.zeros((0, 0)), np.zeros(0), 0.0)
    total = model.total_variance
    shares = {k + 1: float(v / total) for k, v in enumerate(model.variances)} if total else {}
    explained = F.element_at(F.create_map(*(F.lit(x) for pair in shares.items() for x in pair)), F.col("component"))
    return whiten(vectors, model).select(
        "vec_id",
        "component",
        F.lit(model.count).cast("long").alias("n"),
        F.expr("try_cast(deviation as long)").alias("deviation"),
        "whitened",
        (explained if shares else F.lit(None).cast("double")).alias("explained"),
        F.lit(identity_error(vectors, model)).alias("identity_error"),
    )
