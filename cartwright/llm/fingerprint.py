"""Document fingerprints from spot signatures.

Very common words are anchors. The next few content words after an anchor form a
chain, and anchor and chain together are one signature, so running text yields
many signatures and menus, numbers and lists few. A document's fingerprint is
the set of its signatures. Fingerprints are compared by Jaccard likeness. Their
sizes bound it from above, so two sets from length partitions too far apart for
the wanted likeness are never intersected.

To find alike documents in a whole corpus, only sets that share one of their
rarest signatures, in the same or a neighbouring length partition, are compared.
A signature that very many sets share is first compared in blocks. What the
blocks leave unconnected is then compared with all of them, so no link is lost
and copies of one text cost no more than their number.
"""

from __future__ import annotations

import base64
import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartwright.llm.common import WordHashes, cut, mix64, whole_groups
from cartwright.llm.components import connected_components

#: Frequent short words of English, German, French and Spanish.
ANCHORS = (
    "a an and are be is of that the to was "
    "das der die ein eine ist und von zu "
    "de des est et la le les un une "
    "el en es los que y"
).split()

#: Content words in a chain.
CHAIN = 3

#: Sets that one task compares with each other.
BLOCK_SETS = 500

_BREAKS = bytes.maketrans(b".,;:!?\"()[]|", b" " * 12)
_STEP = np.uint64(0x9E3779B97F4A7C15)


class SpotSignatures:
    """Computes signature sets; remembers word hashes and the last few texts."""

    def __init__(self, anchors: tuple[str, ...] | list[str] = ANCHORS, chain: int = CHAIN):
        self.hashes, self.chain = WordHashes(), chain
        self.anchors = np.array(sorted(self.hashes[a.encode()] for a in anchors), np.uint64)
        self.recent: dict[str, np.ndarray] = {}

    def of(self, text: str | None) -> np.ndarray:
        """Sorted distinct 32-bit signatures.

        The start of a text counts as an anchor, so any text with a word has a
        signature; one without content words is a signature as a whole. Only
        texts without a visible sign have none.
        """
        text = text or ""
        found = self.recent.get(text)
        if found is None:
            found = self._compute(text)
            if len(self.recent) >= 4:
                self.recent.pop(next(iter(self.recent)))
            self.recent[text] = found
        return found

    def _compute(self, text: str) -> np.ndarray:
        raw = text.lower().encode("utf-8", "replace")
        words = raw.translate(_BREAKS).split() or raw.split()
        if not words:
            return np.empty(0, np.uint32)
        values = np.fromiter(map(self.hashes.__getitem__, words), np.uint64, len(words))
        near = np.minimum(np.searchsorted(self.anchors, values), len(self.anchors) - 1)
        common = self.anchors[near] == values
        content = values[~common]
        if not len(content):
            content, common = values, np.zeros(len(values), bool)
        before = np.cumsum(~common)[common]
        starts, leads = np.append(0, before), np.append(np.uint64(1), values[common])
        whole = starts + self.chain <= len(content)
        whole[0] = True
        starts, out = starts[whole], leads[whole]
        for k in range(min(self.chain, len(content))):
            out = out * _STEP + content[starts + k]
        return np.unique((mix64(out) >> np.uint64(32)).astype(np.uint32))


def length_partition(size: int, at_least: float) -> int:
    """Sets alike by ``at_least`` lie in the same or in neighbouring partitions."""
    return int(np.log(max(size, 1)) / -np.log(at_least) + 1e-9)


def likeness(a: np.ndarray, b: np.ndarray, at_least: float = 0.0) -> float:
    """Jaccard likeness of two sorted sets; 0 if it cannot reach ``at_least``. Two empty sets are alike."""
    if not len(a) or not len(b):
        return float(len(a) == len(b))
    if 0 < at_least < 1 and abs(length_partition(len(a), at_least) - length_partition(len(b), at_least)) > 1:
        return 0.0
    if min(len(a), len(b)) < at_least * max(len(a), len(b)):
        return 0.0
    common = len(np.intersect1d(a, b, assume_unique=True))
    found = common / (len(a) + len(b) - common)
    return found if found >= at_least else 0.0


def as_text(signatures: np.ndarray) -> str:
    """The set as base64 of its signatures in ascending order."""
    return base64.b64encode(signatures.astype("<u4").tobytes()).decode()


def fingerprint(text: Column) -> Column:
    """Fingerprint of each whole text as :func:`as_text`; null is read as the empty text."""

    def compute(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        signatures = SpotSignatures()
        for texts in batches:
            yield pa.array([as_text(signatures.of(t)) for t in texts.to_pylist()], pa.string())

    return F.arrow_udf(compute, "string")(text)


def compare_versions(versions: DataFrame) -> DataFrame:
    """Fingerprints of ``text`` and ``edited`` and their likeness, and that of ``text`` to ``next_text``.

    Other columns stay. Null texts count as empty; repeated rows get equal
    results, and an empty table gives an empty one.
    """

    def compute(batches: Iterator[tuple[pa.Array, pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        signatures = SpotSignatures()
        names = ["fingerprint", "edited_fingerprint", "near_edited", "near_next"]
        for columns in batches:
            rows = []
            for texts in zip(*(c.to_pylist() for c in columns)):
                own, edited, after = map(signatures.of, texts)
                rows.append((as_text(own), as_text(edited), likeness(own, edited), likeness(own, after)))
            parts = list(zip(*rows)) or [(), (), (), ()]
            types = [pa.string(), pa.string(), pa.float64(), pa.float64()]
            yield pa.StructArray.from_arrays([pa.array(p, t) for p, t in zip(parts, types)], names)

    kind = "fingerprint string, edited_fingerprint string, near_edited double, near_next double"
    found = versions.withColumn("__found", F.arrow_udf(compute, kind)("text", "edited", "next_text"))
    return found.select(*versions.columns, "__found.*")


def _signature_sets(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    """Signatures of each text and a key of the whole set, null for texts without any."""
    signatures = SpotSignatures()
    for texts in batches:
        sets = [signatures.of(t) for t in texts.to_pylist()]
        keys = [hashlib.blake2b(x.tobytes(), digest_size=16).digest() if len(x) else None for x in sets]
        columns = [pa.array([x.astype(np.int64) for x in sets], pa.list_(pa.int64())), pa.array(keys, pa.binary())]
        yield pa.StructArray.from_arrays(columns, ["signatures", "key"])


def candidate_buckets(sets: DataFrame, at_least: float) -> DataFrame:
    """``bucket`` and ``id``: any two ``sets`` (``id``, ``signatures``) alike by ``at_least`` share a bucket.

    Of ``n`` signatures, such sets have one in common among the rarest
    ``n - ceil(at_least * n) + 1``. A bucket is one signature in one length
    partition and the one below it; of buckets with the same members one stays.
    """
    n = F.size("signatures")
    single = sets.select("id", n.alias("n"), F.explode("signatures").alias("signature"))
    shared = single.groupBy("signature").agg(F.count("*").alias("holders")).where("holders > 1")
    rarest = F.sort_array(F.collect_list(F.struct("holders", "signature")))
    # Signatures of one holder are the rarest of all: they use up places but link nothing.
    # The small subtrahend keeps rounding from making the prefix too short.
    places = F.col("n") - F.ceil(F.col("n") * at_least - 1e-6) + 1 - (F.col("n") - F.size("rarest"))
    found = single.join(shared, "signature").groupBy("id", "n").agg(rarest.alias("rarest"))
    found = found.withColumn("places", places.cast("int")).where("places > 0")
    part = F.floor(F.log(F.col("n")) / -math.log(at_least) + 1e-9)
    rows = found.select("id", part.alias("part"), F.explode(F.slice("rarest", F.lit(1), F.col("places"))).alias("r"))
    rows = rows.select("id", F.explode(F.array("part", F.col("part") + 1)).alias("part"), "r.signature")
    rows = cut(rows.select(F.xxhash64("signature", "part").alias("bucket"), "id").distinct())
    members = F.sum(F.xxhash64("id").cast("decimal(38,0)")), F.sum(F.xxhash64(F.lit(1), "id").cast("decimal(38,0)"))
    buckets = rows.groupBy("bucket").agg(F.count("*").alias("count"), *(m.alias(f"m{i}") for i, m in enumerate(members)))
    buckets = buckets.where("count > 1").groupBy("count", "m0", "m1").agg(F.min("bucket").alias("bucket"))
    return rows.join(buckets.select("bucket", "count"), "bucket")


def alike_links(sizes: np.ndarray, sets: list[np.ndarray], at_least: float) -> list[tuple[int, int]]:
    """Links that connect all sets that are alike, directly or through others; never more than there are sets."""
    roots, links = np.arange(len(sets)), []
    for i in range(1, len(sets)):
        near = (sizes[:i] >= at_least * sizes[i]) & (sizes[i] >= at_least * sizes[:i])
        for j in np.flatnonzero(near):
            if roots[i] != roots[j] and likeness(sets[i], sets[j], at_least) > 0:
                links.append((i, int(j)))
                roots[roots == roots[i]] = roots[j]
    return links


def _compare(blocks: DataFrame, sets: DataFrame, at_least: float) -> DataFrame:
    """Links ``a``, ``b`` within each block (``block``, ``id``)."""

    def links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, bounds in whole_groups(batches, "block"):
            ids, found = table.column("id").to_numpy(), []
            for start, end in zip(bounds, bounds[1:]):
                own = [np.asarray(x.values) for x in table.column("signatures")[start:end]]
                pairs = alike_links(np.array([len(x) for x in own]), own, at_least)
                found += [(ids[start + i], ids[start + j]) for i, j in pairs]
            a, b = zip(*found) if found else ((), ())
            yield pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], ["a", "b"])

    placed = blocks.join(sets, "id").select("block", "id", "signatures")
    return placed.repartition("block").sortWithinPartitions("block").mapInArrow(links, "a long, b long")


def _left_over(large: DataFrame, components: DataFrame) -> DataFrame:
    """Blocks in which each set outside its bucket's main component meets every set of the bucket."""
    named = large.join(components.withColumnRenamed("node", "id"), "id", "left")
    named = cut(named.select("bucket", "id", "blocks", F.coalesce("component", "id").alias("component")))
    held = named.groupBy("bucket", "component").count()
    main = held.groupBy("bucket").agg(F.max_by("component", F.struct("count", "component")).alias("main"))
    outside = named.join(main, "bucket").where("component != main")
    chunks = outside.groupBy("bucket").agg(F.ceil(F.count("*") / BLOCK_SETS).cast("int").alias("chunks"))
    block, chunk = F.pmod(F.xxhash64("id"), "blocks"), F.pmod(F.xxhash64(F.lit(1), "id"), "chunks")

    def every(count: str) -> Column:
        return F.explode(F.sequence(F.lit(0), F.col(count) - 1))

    resident = named.join(chunks, "bucket").withColumn("block", block).withColumn("chunk", every("chunks"))
    visitors = outside.join(chunks, "bucket").withColumn("chunk", chunk).withColumn("block", every("blocks"))
    both = [x.select(F.xxhash64("bucket", "block", "chunk").alias("block"), "id") for x in (resident, visitors)]
    return both[0].unionByName(both[1]).distinct()


def alike_groups(docs: DataFrame, at_least: float = 0.8) -> DataFrame:
    """``doc_id`` and ``group_id`` of every row of ``docs`` (``doc_id``, ``text``).

    ``group_id`` is the smallest ``doc_id`` reached over fingerprints alike by
    ``at_least`` (between 0 and 1), the row's own included. Rows without
    signatures or ``doc_id`` are linked with nothing. Repeated rows get equal
    results; rows that share a ``doc_id`` but not the text are grouped by their
    own texts.
    """
    signed = F.arrow_udf(_signature_sets, "signatures array<long>, key binary")("text")
    rows = cut(docs.select("doc_id", signed.alias("s")).select("doc_id", "s.*"))
    known = rows.where("doc_id is not null and key is not null").groupBy("key")
    sets = known.agg(F.min("doc_id").alias("first"), F.min("signatures").alias("signatures"))
    sets = cut(sets.withColumn("id", F.monotonically_increasing_id()))

    buckets = cut(candidate_buckets(sets, at_least))
    small = buckets.where(F.col("count") <= BLOCK_SETS).select(F.col("bucket").alias("block"), "id")
    large = buckets.where(F.col("count") > BLOCK_SETS)
    large = large.withColumn("blocks", F.ceil(F.col("count") / BLOCK_SETS).cast("int"))
    blocks = large.select(F.xxhash64("bucket", F.pmod(F.xxhash64("id"), "blocks")).alias("block"), "id")
    links = cut(_compare(small.unionByName(blocks), sets, at_least))
    components = connected_components(links)
    if not large.isEmpty():
        components = connected_components(links.unionByName(_compare(_left_over(large, components), sets, at_least)))

    named = sets.join(components.withColumnRenamed("node", "id"), "id", "left")
    named = cut(named.select("key", "first", F.coalesce("component", "id").alias("component")))
    groups = named.groupBy("component").agg(F.min("first").alias("group"))
    groups = named.join(groups, "component").select("key", "group")
    own = F.when(F.col("doc_id").isNotNull(), F.coalesce("group", "doc_id"))
    return rows.join(groups, "key", "left").select("doc_id", own.alias("group_id"))
