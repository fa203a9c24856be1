"""Drop lines that occur in many documents.

Only line hashes travel. They are range-partitioned by (hash, document), so a
line that a third of all documents share is spread over many tasks, and sorted
by document and position within each. A task streams its hashes once and lets
the rows of a line pass as soon as enough documents have shown it. A line whose
rows may continue in a neighbouring task is settled by the sum of its parts:
each task reports the number of documents of its first and last line.

The result per document is a compressed bitmap of the lines it keeps, which
then cuts the document's text. Documents without a dropped line need no bitmap.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwright.llm.common import cut, read_columns

#: Documents that must show a line before it is dropped.
LEAST_DOCUMENTS = 10

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_SEEN = "hi long, lo int, doc_id long, text_hash long, line int, settled boolean, documents long"


def line_key(line: Column) -> Column:
    """The line without ASCII white space at its ends and with A-Z lower-cased."""
    return F.translate(F.btrim(line, F.lit(" \t\n\x0b\f\r")), _UPPER, _LOWER)


def _line_hashes(docs: DataFrame, shortest: int) -> DataFrame:
    """One row per line with a key of at least ``shortest`` code points."""
    lines = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), F.posexplode(F.split("text", "\n")))
    keyed = lines.select("doc_id", "text_hash", F.col("pos").alias("line"), line_key(F.col("col")).alias("key"))
    hashes = F.xxhash64("key").alias("hi"), F.hash("key").alias("lo")
    return keyed.where(F.length("key") >= shortest).select(*hashes, "doc_id", "text_hash", "line")


class _Line:
    """The line whose rows are being read: its key, documents so far and rows not yet passed on."""

    def __init__(self, key: tuple, first: bool):
        self.key, self.first = key, first
        self.document, self.documents = None, 0
        self.held: list[pa.RecordBatch] = []


def _marked(rows: pa.RecordBatch, settled: bool, documents: int = 0) -> pa.RecordBatch:
    n = rows.num_rows
    marks = [pa.array(np.full(n, settled)), pa.array(np.full(n, documents, np.int64))]
    return pa.RecordBatch.from_arrays([*rows.columns, *marks], [*rows.schema.names, "settled", "documents"])


def frequent_rows(batches: Iterator[pa.RecordBatch], least: int) -> Iterator[pa.RecordBatch]:
    """Rows of the lines that at least ``least`` documents show, from a partition sorted by line and document.

    The first and last line may go on in other partitions. Their rows pass
    unsettled, and a row with ``line`` -1 reports their number of documents.
    """
    open_line: _Line | None = None

    def extend(line: _Line, rows: pa.RecordBatch, new: int, start: tuple, end: tuple) -> Iterator[pa.RecordBatch]:
        line.documents += new - (start == line.document)
        line.document = end
        line.held.append(rows)
        if line.first or line.documents >= least:
            yield from (_marked(x, not line.first) for x in line.held)
            line.held = []

    def report(line: _Line) -> Iterator[pa.RecordBatch]:
        yield from (_marked(x, False) for x in line.held)
        values = [*line.key, None, None, -1, False, line.documents]
        types = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int32(), pa.bool_(), pa.int64()]
        names = ["hi", "lo", "doc_id", "text_hash", "line", "settled", "documents"]
        yield pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip(values, types)], names)

    for batch in batches:
        if not batch.num_rows:
            continue
        hi, lo, doc, text = (batch.column(i).fill_null(0).to_numpy() for i in range(4))
        absent = batch.column(2).is_null().to_numpy(zero_copy_only=False)
        new_line = np.concatenate(([True], (hi[1:] != hi[:-1]) | (lo[1:] != lo[:-1])))
        new_doc = (doc[1:] != doc[:-1]) | (text[1:] != text[:-1]) | (absent[1:] != absent[:-1])
        new_doc = new_line | np.concatenate(([True], new_doc))
        starts = np.flatnonzero(new_line)
        ends = np.append(starts[1:], len(hi))
        documents = np.add.reduceat(new_doc.astype(np.int64), starts)

        last = len(starts) - 1
        for run in sorted({0, last}):
            start, end = int(starts[run]), int(ends[run])
            key = (int(hi[start]), int(lo[start]))
            if open_line is None or open_line.key != key:
                if open_line is not None and open_line.first:
                    yield from report(open_line)
                open_line = _Line(key, first=open_line is None)
            marks = [(absent[i], doc[i], text[i]) for i in (start, end - 1)]
            yield from extend(open_line, batch.slice(start, end - start), int(documents[run]), *marks)
            if run == 0 and last > 1:
                inner = np.repeat(documents[1:last] >= least, (ends - starts)[1:last])
                if inner.any():
                    rows = batch.slice(int(starts[1]), len(inner)).filter(pa.array(inner))
                    yield _marked(rows, True)
    if open_line is not None:
        yield from report(open_line)


def _keep_bitmap(dropped: pa.Array) -> pa.Array:
    """Compressed bits, 1 for each line kept; lines beyond the last bit are kept too."""
    out = []
    for lines in dropped.to_pylist():
        keep = np.ones(-(-(max(lines) + 1) // 8) * 8, np.uint8)
        keep[lines] = 0
        out.append(zlib.compress(np.packbits(keep).tobytes()))
    return pa.array(out, pa.binary())


def keep_bitmaps(docs: DataFrame, least: int = LEAST_DOCUMENTS, shortest: int = 1) -> DataFrame:
    """``doc_id``, ``text_hash`` and ``keep`` of each document that loses a line.

    A line is dropped, everywhere, if its key (:func:`line_key`) has at least
    ``shortest`` code points and at least ``least`` documents show it. Rows equal
    in ``doc_id`` and ``text`` are one document.
    """
    hashes = _line_hashes(docs, shortest).repartitionByRange("hi", "lo", "doc_id", "text_hash")
    ordered = hashes.sortWithinPartitions("hi", "lo", "doc_id", "text_hash", "line")
    seen = cut(ordered.mapInArrow(lambda batches: frequent_rows(batches, least), _SEEN))
    reported = seen.where("line = -1").groupBy("hi", "lo").agg(F.sum("documents").alias("total"))
    # At most two lines per partition are reported, so this side is small at any size.
    across = F.broadcast(reported.where(F.col("total") >= least).select("hi", "lo"))
    rows = seen.where("line >= 0")
    dropped = rows.where("settled").unionByName(rows.where("not settled").join(across, ["hi", "lo"], "left_semi"))
    lines = dropped.groupBy("doc_id", "text_hash").agg(F.collect_list("line").alias("lines"))
    return lines.select("doc_id", "text_hash", F.arrow_udf(_keep_bitmap, "binary")("lines").alias("keep"))


def _apply(texts: pa.Array, bitmaps: pa.Array) -> pa.Array:
    total, dropped, kept = [], [], []
    for text, packed in zip(texts.to_pylist(), bitmaps.to_pylist()):
        if packed is None:
            total.append((text or "").count("\n") + 1)
            dropped.append(0)
            kept.append(text)
            continue
        lines = text.split("\n")
        keep = np.unpackbits(np.frombuffer(zlib.decompress(packed), np.uint8))[: len(lines)].tolist()
        stay = [line for line, k in zip(lines, keep) if k] + lines[len(keep) :]
        total.append(len(lines))
        dropped.append(len(lines) - len(stay))
        kept.append("\n".join(stay))
    columns = [pa.array(total, pa.int64()), pa.array(dropped, pa.int64()), pa.array(kept, pa.string())]
    return pa.StructArray.from_arrays(columns, ["n_lines", "n_dropped", "kept"])


def without_frequent_lines(docs: DataFrame, **options) -> DataFrame:
    """Each row of ``docs`` with ``result``: ``n_lines``, ``n_dropped`` and the text ``kept``.

    Needs ``doc_id`` and ``text``; other columns are carried in ``row``, which
    holds the whole input row. A null text is one empty line and stays null.
    Takes the options of :func:`keep_bitmaps`.
    """
    bitmaps = keep_bitmaps(docs.select("doc_id", "text"), **options)
    bitmaps = bitmaps.select(F.col("doc_id").alias("__doc"), F.col("text_hash").alias("__text"), "keep")
    rows = docs.select(F.struct(*docs.columns).alias("row"))
    same = rows["row.doc_id"].eqNullSafe(bitmaps["__doc"]) & (F.xxhash64(rows["row.text"]) == bitmaps["__text"])
    applied = F.arrow_udf(_apply, "n_lines long, n_dropped long, kept string")
    return rows.join(bitmaps, same, "left").select("row", applied("row.text", "keep").alias("result"))


def deduplicate_lines(docs: DataFrame, **options) -> DataFrame:
    """``docs`` with the frequent lines gone from ``text`` and all columns as they were."""
    columns = [F.col("result.kept").alias(c) if c == "text" else F.col(f"row.`{c}`") for c in docs.columns]
    return without_frequent_lines(docs, **options).select(*columns)


def line_dedup_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines before, lines dropped and digest of the text kept, for every document."""
    docs = read_columns(spark, data_dir, "documents", "doc_id", "text")
    return without_frequent_lines(docs).select(
        "row.doc_id",
        "result.n_lines",
        "result.n_dropped",
        F.sha2(F.coalesce("result.kept", F.lit("")), 256).alias("kept_sha256"),
    )
