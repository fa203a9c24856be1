"""Helpers shared by the text operators: word hashes, sorted streams and lineage cuts."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Java and Python pattern of a word: a run of anything but ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"


def read_columns(spark: SparkSession, data_dir: str, table: str, *columns: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{table}.parquet").select(*columns)


def cut(df: DataFrame) -> DataFrame:
    """Write ``df`` to the session's shared checkpoint folder and go on from the written rows.

    A lost executor then costs a re-read, not a recomputation. Spark deletes the
    files with the DataFrame when ``spark.cleaner.referenceTracking.cleanCheckpoints`` is on.
    """
    return df.checkpoint(eager=True)


def held_out(doc_id: Column) -> Column:
    """True for the third of all documents whose labels no model may learn from."""
    return F.coalesce(F.crc32(doc_id.cast("string")), F.lit(0)) % 3 == 1


def presence_key(value: Column) -> Column:
    """A text that joins null with null and never equals that of a real value."""
    return F.when(value.isNull(), F.lit("")).otherwise(F.concat(F.lit("="), value.cast("string")))


class WordHashes(dict):
    """64-bit hash of each word, computed once; forgets everything at ``limit`` words."""

    def __init__(self, limit: int = 500_000):
        super().__init__()
        self.limit = limit

    def __missing__(self, word: bytes) -> int:
        if len(self) >= self.limit:
            self.clear()
        value = int.from_bytes(hashlib.blake2b(word, digest_size=8).digest(), "little")
        self[word] = value
        return value


_STEP = np.uint64(0x9E3779B97F4A7C15)


def mix64(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every output bit depends on every input bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def shingle_set(text: bytes | None, hashes: WordHashes, width: int = 5) -> np.ndarray:
    """Sorted distinct hashes of the text's ``width``-word shingles, A-Z lower-cased.

    A text with fewer words is one shingle; one without words has none.
    """
    words = (text or b"").lower().split()
    if not words:
        return np.empty(0, np.uint64)
    values = np.fromiter(map(hashes.__getitem__, words), np.uint64, len(words))
    n = max(1, len(words) - width + 1)
    with np.errstate(over="ignore"):
        out = np.full(n, min(len(words), width), np.uint64)
        for k in range(min(width, len(words))):
            out = out * _STEP + values[k : k + n]
        return np.unique(mix64(out))


def binary_texts(column: pa.Array) -> list[bytes | None]:
    """The column's texts as UTF-8 bytes, without decoding them."""
    kind = pa.large_binary() if pa.types.is_large_string(column.type) else pa.binary()
    return column.cast(kind).to_pylist()


def whole_groups(batches: Iterator[pa.RecordBatch], key: str) -> Iterator[tuple[pa.Table, list[int]]]:
    """Tables of whole groups from a partition sorted by ``key``, and where each group starts and the last ends.

    Holds one batch and one unfinished group at a time.
    """
    rest: list[pa.RecordBatch] = []
    last = None

    def grouped(parts: list[pa.RecordBatch]) -> tuple[pa.Table, list[int]]:
        table = pa.Table.from_batches(parts).combine_chunks()
        keys = table.column(key).to_numpy()
        return table, [0, *(np.flatnonzero(keys[1:] != keys[:-1]) + 1).tolist(), len(keys)]

    for batch in batches:
        if not batch.num_rows:
            continue
        keys = batch.column(key).to_numpy(zero_copy_only=False)
        if rest and keys[0] != last:
            yield grouped(rest)
            rest = []
        last = keys[-1]
        cut_at = int(np.searchsorted(keys, last)) if (keys[1:] >= keys[:-1]).all() else 0
        if cut_at:
            yield grouped([*rest, batch.slice(0, cut_at)])
            rest = []
        rest.append(batch.slice(cut_at))
    if rest:
        yield grouped(rest)


def sorted_groups(batches: Iterator[pa.RecordBatch], key: str) -> Iterator[pa.Table]:
    """The groups of equal ``key`` in a partition sorted by it, one at a time."""
    for table, bounds in whole_groups(batches, key):
        for start, end in zip(bounds, bounds[1:]):
            yield table.slice(start, end - start)


def broadcast_if_small(df: DataFrame, row_bytes: int, most_bytes: int = 64 << 20) -> DataFrame:
    """``df`` marked for broadcast if its counted rows fit; else as it is, for a shuffle join."""
    return F.broadcast(df) if df.count() * row_bytes <= most_bytes else df
