"""Exact nearest vectors by inner product: tiled matrix products and merged top lists.

Candidates are dealt to shards of bounded size. Every shard meets all queries,
block after block: one matrix product per tile, a partial selection of each
query's best in the tile, and then the merging of these short lists, first
within each task and then per query. No task holds more than one shard and one
block, and only top lists are shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cartwright.llm.common import read_columns, sorted_groups

#: Most vectors per shard and queries per tile.
SHARD_ROWS = 16_384
TILE_QUERIES = 1_024

#: Shards are made smaller than the most, down to this, as long as cores are left without one.
LEAST_SHARD_ROWS = 1_024

#: Products of whole numbers are exact in doubles below this.
_EXACT = float(1 << 53)

_TOP = "query_id long, vec_id long, score long"


def usable(vector: Column) -> Column:
    """False for null vectors and those holding null, NaN or infinite components."""
    limit = F.lit(float("inf"))
    fine = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < limit))
    return F.coalesce(fine, F.lit(False))


def grid(vector: Column, steps: int) -> Column:
    """Each component ``x`` as the whole number ``floor(steps * x)``, held in a double."""
    return F.transform(vector, lambda x: F.floor(x.cast("double") * steps).cast("double"))


def _matrix(group: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Ids in ascending order and their vectors; a repeated id counts once, with its smallest vector."""
    ids = group.column("vec_id").to_numpy()
    vectors = np.array(group.column("vector").to_pylist(), dtype=np.float64).reshape(len(ids), -1)
    order = np.lexsort((*vectors.T[::-1], ids))
    ids, vectors = ids[order], vectors[order]
    first = np.concatenate(([True], ids[1:] != ids[:-1]))
    return ids[first], vectors[first]


def _by_length(group: pa.Table) -> dict[int, tuple[np.ndarray, np.ndarray]]:
    """:func:`_matrix` of the group's vectors of each length."""
    lengths = pc.list_value_length(group.column("vector")).to_numpy()
    return {int(n): _matrix(group.filter(pa.array(lengths == n))) for n in np.unique(lengths)}


def _tile(queries: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Inner products as 64-bit whole numbers."""
    if np.abs(queries).max(initial=0) * np.abs(vectors).max(initial=0) * vectors.shape[1] < _EXACT:
        return (queries @ vectors.T).astype(np.int64)
    return queries.astype(np.int64) @ vectors.T.astype(np.int64)


def _best(scores: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Row and column of each row's ``k`` largest scores; ties go to the smaller column."""
    if scores.shape[1] > k:
        least = -np.partition(-scores, k - 1, axis=1)[:, k - 1 : k]
        above, equal = scores > least, scores == least
        room = k - above.sum(axis=1, keepdims=True)
        return np.nonzero(above | (equal & (np.cumsum(equal, axis=1) <= room)))
    return np.nonzero(np.ones(scores.shape, bool))


def top_matches(queries: DataFrame, candidates: DataFrame, k: int) -> DataFrame:
    """The ``k`` candidates with the highest inner product for each query.

    Both sides have ``vec_id`` and ``vector``, whole numbers in doubles, without
    nulls. Only vectors of the same length match. A query never matches rows of
    its own id; a repeated id counts once, with its smallest vector (as a
    candidate, once per length). Returns ``query_id``, ``rank``
    from 1, ``vec_id`` and ``score``; ties go to the smaller id. Fewer than
    ``k`` candidates are all returned, and an empty side gives an empty result.
    """
    n, cores = candidates.count(), candidates.sparkSession.sparkContext.defaultParallelism
    shards = max(1, -(-n // SHARD_ROWS), min(cores, n // LEAST_SHARD_ROWS))
    blocks = max(1, -(-queries.count() // TILE_QUERIES))
    mark = F.pmod(F.xxhash64("vec_id"), F.lit(shards)).cast("int")
    ranked = candidates.select(mark.alias("shard"), F.lit(-1).alias("block"), "vec_id", "vector")
    asked = (
        queries.groupBy("vec_id")
        .agg(F.min("vector").alias("vector"))
        .withColumn("block", F.pmod(F.xxhash64(F.lit(1), "vec_id"), F.lit(blocks)).cast("int"))
        .select(F.explode(F.sequence(F.lit(0), F.lit(shards - 1))).alias("shard"), "block", "vec_id", "vector")
    )

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, held = None, {}
        for group in sorted_groups(batches, "part"):
            at, block = group.column("shard")[0].as_py(), group.column("block")[0].as_py()
            if block < 0:
                shard, held = at, _by_length(group)
                continue
            for length, (names, tile) in _by_length(group).items() if shard == at else ():
                if length not in held:
                    continue
                ids, vectors = held[length]
                scores = _tile(tile, vectors)
                own = np.searchsorted(ids, names)
                hit = np.flatnonzero((own < len(ids)) & (ids[np.minimum(own, len(ids) - 1)] == names))
                lowest = np.iinfo(np.int64).min + 1
                scores[hit, own[hit]] = lowest
                row, column = _best(scores, k)
                keep = scores[row, column] > lowest
                row, column = row[keep], column[keep]
                found = [names[row], ids[column], scores[row, column]]
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in found], ["query_id", "vec_id", "score"])

    part = (F.col("shard").cast("long") * (blocks + 1) + F.col("block") + 1).alias("part")
    tiles = ranked.unionByName(asked).select(part, "shard", "block", "vec_id", "vector")
    tiles = tiles.repartitionById(shards, "shard").sortWithinPartitions("part")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    merged = tiles.mapInArrow(search, _TOP).withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
    return merged.select("query_id", "rank", "vec_id", "score")


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five nearest of all ``embeddings`` for every vector whose id is divisible by 50."""
    vectors = read_columns(spark, data_dir, "embeddings", "vec_id", "embedding").where(usable(F.col("embedding")))
    vectors = vectors.select("vec_id", grid(F.col("embedding"), 256).alias("vector"))
    return top_matches(vectors.where("vec_id % 50 = 0"), vectors, 5)
