"""Groups of near-identical documents by a chosen-path set similarity join.

A document's set holds its word shingles. Equal sets are one from the start. The
distinct sets then walk down independent random trees. At a node each set
selects its minwise token under the node's hash functions and moves to the child
of that token, so similar sets tend to stay together and others part. A node that
is small enough is compared exhaustively; larger ones branch again. Every tree
gives a similar pair another chance to meet, which sets the recall: with the
defaults a pair at the threshold meets with a chance of over 0.999.

Texts built on one template hardly part in the trees, whether or not they link.
Sets of such dense nodes are joined by the shingles that few of them hold instead.

Within a node, sketches of 128 minwise tokens rule out most pairs, and what is
left is confirmed on the full sets. Only as many links as are needed to connect
a group leave a task, never all pairs.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cartwright.llm.common import (
    WordHashes,
    binary_texts,
    broadcast_if_small,
    cut,
    mix64,
    read_columns,
    shingle_set,
    whole_groups,
)
from cartwright.llm.components import connected_components

#: By default documents are linked when 100 * intersection >= PERCENT * union of their shingle sets.
PERCENT = 85
SHINGLE_WORDS = 5

#: Most pairs at the threshold that may meet in no tree.
MISSED = 0.001
#: Tokens selected on the way to a tree's first nodes, and at each further level.
FIRST_TOKENS, MORE_TOKENS = 3, 2
#: Most sets that a node compares exhaustively.
NODE_SETS = 2_000
#: A node that takes more than this share of its parent's sets is dense: its sets share most shingles.
DENSE = 0.8
#: Most that the sets of a typical large node may multiply by at each level.
GROWTH = 1.1

SKETCH = 128
_rng = np.random.default_rng(20_011)
_FLIP = _rng.integers(0, 1 << 63, SKETCH, dtype=np.uint64)
_SPREAD = _rng.integers(0, 1 << 63, SKETCH, dtype=np.uint64) * np.uint64(2) + np.uint64(1)

_SETS = "doc_id long, said long, n_shingles long, set_key binary, sketch binary"


def minwise_tokens(shingles: np.ndarray) -> np.ndarray:
    """The set's selected token under each of the :data:`SKETCH` hash functions, as 16 bits."""
    least = np.empty(SKETCH, np.uint64)
    step = max(1, (1 << 20) // len(shingles))
    for i in range(0, SKETCH, step):
        part = slice(i, i + step)
        least[part] = ((shingles[:, None] ^ _FLIP[part]) * _SPREAD[part]).min(axis=0)
    return mix64(least).astype(np.uint16)


def set_key(shingles: np.ndarray) -> bytes:
    return hashlib.blake2b(shingles.tobytes(), digest_size=16).digest()


def _describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    hashes = WordHashes()
    for batch in batches:
        sizes, keys, sketches = [], [], []
        for text in binary_texts(batch.column("text")):
            shingles = shingle_set(text, hashes, SHINGLE_WORDS)
            sizes.append(len(shingles))
            keys.append(set_key(shingles) if len(shingles) else None)
            sketches.append(minwise_tokens(shingles).tobytes() if len(shingles) else None)
        columns = [batch.column("doc_id"), batch.column("said"), pa.array(sizes, pa.int64())]
        columns += [pa.array(c, pa.binary()) for c in (keys, sketches)]
        yield pa.RecordBatch.from_arrays(columns, ["doc_id", "said", "n_shingles", "set_key", "sketch"])


def _tokens(sketches: pa.Array) -> np.ndarray:
    """One row of tokens per sketch."""
    return np.frombuffer(b"".join(sketches.to_pylist()), np.uint16).reshape(-1, SKETCH)


def _child(node: np.ndarray, tokens: np.ndarray, columns: np.ndarray) -> np.ndarray:
    """Child node reached from ``node`` by the tokens in ``columns`` (one row of columns per set)."""
    node = node.astype(np.uint64)
    for column in columns.T:
        picked = tokens[np.arange(len(tokens)), column].astype(np.uint64)
        node = mix64(node * np.uint64(0x9E3779B97F4A7C15) + picked * np.uint64(SKETCH) + column.astype(np.uint64))
    return node


def tree_count(percent: int) -> int:
    """Trees in which all but :data:`MISSED` of the pairs at the threshold meet, however deep the trees get.

    A pair shares a first node by all its tokens. From there each node has two
    children, and the pair's line dies out with the chance of a branching process.
    """
    alike = percent / 100
    together = alike**MORE_TOKENS
    meet = alike**FIRST_TOKENS * (1 - ((1 - together) / together) ** 2) if together > 0.5 else 0.0
    trees = math.ceil(math.log(MISSED) / math.log1p(-meet)) if 0 < meet < 1 else int(meet)
    if not 0 < trees * FIRST_TOKENS <= SKETCH:
        raise ValueError(f"no set of trees finds pairs at {percent} percent")
    return trees


def _first_nodes(batches: Iterator[pa.RecordBatch], trees: int) -> Iterator[pa.RecordBatch]:
    """Every set's first node in each tree."""
    for batch in batches:
        tokens = _tokens(batch.column("sketch"))
        for tree in range(trees if len(tokens) else 0):
            columns = np.tile(np.arange(FIRST_TOKENS) + tree * FIRST_TOKENS, (len(tokens), 1))
            nodes = _child(np.full(len(tokens), tree + 1, np.uint64), tokens, columns)
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(nodes.view(np.int64))], ["id", "node"])


def _branch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Move the sets of large nodes one level down.

    A node's hash picks the token columns. Most nodes send their sets down a
    second way too, so that a pair at the threshold is expected to stay together
    in more than one child, however deep the tree gets. Nodes of more similar
    sets, which part slowly but have links to spare, do so less often.
    """
    for batch in batches:
        if not batch.num_rows:
            continue
        tokens, node = _tokens(batch.column("sketch")), batch.column("node").to_numpy().view(np.uint64)
        again = GROWTH / np.maximum(batch.column("share").to_numpy(), 0.5) - 1
        twice = (mix64(node ^ np.uint64(99)) >> np.uint64(11)).astype(float) / (1 << 53) < again
        for way, rows in enumerate((np.ones(len(node), bool), twice)):
            picks = [mix64(node + np.uint64(7 * way + k + 1)) % np.uint64(SKETCH) for k in range(MORE_TOKENS)]
            children = _child(node + np.uint64(way), tokens, np.stack(picks, 1).astype(np.int64))
            moved = [batch.column("id"), pa.array(children.view(np.int64)), batch.column("parent")]
            yield pa.RecordBatch.from_arrays(moved, ["id", "node", "parent"]).filter(pa.array(rows))


def tree_nodes(sets: DataFrame, percent: int) -> tuple[DataFrame, DataFrame]:
    """``node`` and ``id`` of all sets that share a node of at most :data:`NODE_SETS`, and ``id`` of those in dense ones.

    Large nodes branch until they are small or dense. Every level takes at least
    ``1 - DENSE`` off a node, so the number of levels grows with the logarithm of its size.
    """
    first = sets.mapInArrow(partial(_first_nodes, trees=tree_count(percent)), "id long, node long")
    at = cut(first.withColumn("parent", F.lit(None).cast("long")))
    small: list[DataFrame] = []
    dense: list[DataFrame] = []
    while True:
        sizes = at.groupBy("node").count().where("count > 1")
        share = F.coalesce(F.col("count") / F.col("parent"), F.lit(0.0))
        sized = cut(at.join(sizes, "node").withColumn("share", share))
        small.append(sized.where(F.col("count") <= NODE_SETS).select("node", "id"))
        large = sized.where(F.col("count") > NODE_SETS)
        dense.append(large.where(F.col("share") > DENSE).select("id"))
        if large.isEmpty():
            return _union(small), _union(dense).distinct()
        parted = large.where(F.col("share") <= DENSE).select("id", "node", "share", F.col("count").alias("parent"))
        at = cut(parted.join(sets, "id").mapInArrow(_branch, "id long, node long, parent long"))


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


_LISTED = "id long, size long, open long, shingles array<long>"


def _listed(batches: Iterator[pa.RecordBatch], percent: int) -> Iterator[pa.RecordBatch]:
    """Each set's shingles, and how many of them, in any common order, hold one of every set it links with."""
    hashes = WordHashes()
    for batch in batches:
        rows = []
        texts = binary_texts(batch.column("text"))
        for own, expected, text in zip(batch.column("id").to_pylist(), batch.column("set_key").to_pylist(), texts):
            shingles = shingle_set(text, hashes, SHINGLE_WORDS)
            if len(shingles) and set_key(shingles) == expected:
                least = -(-percent * len(shingles) // 100)
                rows.append((own, len(shingles), len(shingles) - least + 1, shingles.view(np.int64)))
        columns = list(zip(*rows)) or [[]] * 4
        kinds = [pa.int64()] * 3 + [pa.list_(pa.int64())]
        yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], ["id", "size", "open", "shingles"])


def _without_rare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split off the shingles that are not ``frequent``; ``kind`` tells sets with different rests apart."""
    for batch in batches:
        rare, rests, kinds, still = [], [], [], []
        common = batch.column("frequent")
        for i, (shingles, left) in enumerate(zip(batch.column("shingles"), batch.column("open").to_pylist())):
            values = shingles.values.to_numpy()
            known = np.isin(values, common[i].values.to_numpy()) if common[i].is_valid else np.zeros(len(values), bool)
            rare.append(values[~known][:left])
            still.append(left - int((~known).sum()))
            rests.append(values[known] if still[-1] > 0 else values[:0])
            kinds.append(set_key(rests[-1]))
        lists = [pa.array(x, pa.list_(pa.int64())) for x in (rests, rare)]
        columns = [batch.column("id"), batch.column("size"), pa.array(still, pa.int64()), lists[0]]
        columns += [batch.column("target"), lists[1], pa.array(kinds, pa.binary())]
        yield pa.RecordBatch.from_arrays(columns, ["id", "size", "open", "shingles", "target", "rare", "kind"])


def _with_frequent(sets: DataFrame, most: int) -> DataFrame:
    """``sets`` with those of their shingles that more than ``most`` targets have, as ``frequent``; null without any."""
    held = sets.select("id", "target", F.explode("shingles").alias("shingle"))
    counts = held.where("target").groupBy("shingle").count().where(F.col("count") > most).select("shingle")
    # Dealt out anew, so that the join shuffles both sides and can split a shingle that most sets have.
    found = held.select("id", "shingle").join(counts.hint("rebalance"), "shingle")
    return sets.join(found.groupBy("id").agg(F.collect_list("shingle").alias("frequent")), "id", "left")


def dense_nodes(sets: DataFrame) -> DataFrame:
    """``node`` and ``id`` such that comparing each node's sets connects all sets that link, however alike the rest are.

    Sets that share a rare shingle meet in its node. Others can only link by their
    frequent shingles. Of all sets with the same frequent ones, the smallest then
    links with whatever any of them links with, and with the linked one itself. So
    it is enough to compare all sets with these smallest ones, the next targets.
    There a shingle may be rare that was frequent before. The bound doubles each
    time, so this ends after a number of rounds that grows with the logarithm of
    the number of sets.
    """
    sets, found, most = cut(sets.withColumn("target", F.lit(True))), [], NODE_SETS // 2
    while True:
        targets = sets.where("target")
        n_targets = targets.count()
        if n_targets <= most:
            counts = F.lit(sets.count()).alias("n"), F.lit(n_targets).alias("targets")
            found.append(_blocks(sets.select(F.lit(most).cast("long").alias("node"), "id", "target", *counts)))
            return _union(found).distinct()
        marked = _with_frequent(sets, most)
        parted = cut(marked.mapInArrow(_without_rare, f"{_LISTED}, target boolean, rare array<long>, kind binary"))
        held = parted.select(F.explode("rare").alias("node"), "id", "target")
        sizes = held.groupBy("node").agg(
            F.count("*").alias("n"), F.count_if("target").alias("targets"), F.bit_xor(F.xxhash64("id")).alias("members")
        )
        sizes = sizes.where("n > 1 and targets > 0").groupBy("n", "targets", "members").agg(F.min("node").alias("node"))
        found.append(cut(_blocks(held.join(sizes.drop("members"), "node"))))
        rest = parted.where("open > 0").drop("rare")
        least = rest.where("target").groupBy("kind").agg(F.min(F.struct("size", "id")).alias("least"))
        least = least.select(F.col("least.id").alias("id"), F.lit(True).alias("target"))
        again = rest.drop("target", "kind").join(least, "id", "left")
        sets, most = cut(again.withColumn("target", F.coalesce("target", F.lit(False)))), 2 * most


def _blocks(held: DataFrame) -> DataFrame:
    """Cut nodes of more than :data:`NODE_SETS` into blocks in which each set meets every target of its node."""
    half = NODE_SETS // 2

    def parts(count: str) -> Column:
        return F.when(F.col("n") <= NODE_SETS, 1).otherwise(F.ceil(F.col(count) / half)).cast("int")

    def every(count: str) -> Column:
        return F.explode(F.sequence(F.lit(1), F.greatest(parts(count), F.lit(1))))

    def one(count: str) -> Column:
        return F.pmod(F.xxhash64("id", "node"), F.greatest(parts(count), F.lit(1))).cast("int") + 1

    sets = held.select("node", "id", one("n").alias("row"), every("targets").alias("column"))
    targets = held.where("target").select("node", "id", every("n").alias("row"), one("targets").alias("column"))
    return sets.unionByName(targets).distinct().select(F.xxhash64("node", "row", "column").alias("node"), "id")


def _join_roots(links: np.ndarray) -> np.ndarray:
    """Smallest member of each one's connected group, from a symmetric matrix of links."""
    root = np.full(len(links), -1)
    for start in range(len(links)):
        if root[start] < 0:
            front = np.zeros(len(links), bool)
            front[start] = True
            while front.any():
                root[front] = start
                front = links[front].any(axis=0) & (root < 0)
    return root


def _likely_groups(batches: Iterator[pa.RecordBatch], percent: int) -> Iterator[pa.RecordBatch]:
    """Within each node, the groups of sets that the sketches cannot rule out."""
    chance = percent / 100
    least = int(SKETCH * chance - 3.5 * np.sqrt(SKETCH * chance * (1 - chance)))
    for table, bounds in whole_groups(batches, "node"):
        ids, tokens = table.column("id").to_numpy(), _tokens(table.column("sketch"))
        keys, members = [], []
        for start, end in zip(bounds, bounds[1:]):
            own, sketch = ids[start:end], tokens[start:end]
            links = np.stack([(sketch == row).sum(axis=1) >= least for row in sketch])
            roots = _join_roots(links)
            for root in np.flatnonzero(np.bincount(roots, minlength=len(own)) > 1):
                group = np.sort(own[roots == root])
                key = int.from_bytes(hashlib.blake2b(group.tobytes(), digest_size=8).digest(), "little", signed=True)
                keys.append(np.full(len(group), key))
                members.append(group)
        if keys:
            columns = [pa.array(np.concatenate(keys)), pa.array(np.concatenate(members))]
            yield pa.RecordBatch.from_arrays(columns, ["group", "id"])


def confirmed_roots(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """For each set the first one connected with it by links on the full sets."""
    sizes = np.array([len(s) for s in sets])
    owner = np.repeat(np.arange(len(sets)), sizes)
    _, value, seen = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    order = np.argsort(value, kind="stable")
    holders, first = owner[order], np.concatenate(([0], np.cumsum(seen)))
    starts = np.concatenate(([0], np.cumsum(sizes)))
    links = np.zeros((len(sets), len(sets)), bool)
    for i in range(len(sets)):
        own = value[starts[i] : starts[i + 1]]
        counts = seen[own]
        ends = np.cumsum(counts)
        places = np.arange(ends[-1]) + np.repeat(first[own] - ends + counts, counts)
        common = np.bincount(holders[places], minlength=len(sets))
        links[i] = 100 * common >= percent * (sizes[i] + sizes - common)
    return _join_roots(links)


def _confirmed(batches: Iterator[pa.RecordBatch], percent: int) -> Iterator[pa.RecordBatch]:
    """A link from each set to the first one of its confirmed group."""
    hashes = WordHashes()
    for table, bounds in whole_groups(batches, "group"):
        ids, expected = table.column("id").to_numpy(), table.column("set_key").to_pylist()
        texts = binary_texts(table.column("text").combine_chunks())
        found: list[np.ndarray] = []
        for start, end in zip(bounds, bounds[1:]):
            sets = [shingle_set(t, hashes, SHINGLE_WORDS) for t in texts[start:end]]
            kept = [i for i, s in enumerate(sets) if len(s) and set_key(s) == expected[start + i]]
            if len(kept) > 1:
                own, roots = ids[start:end][kept], confirmed_roots([sets[i] for i in kept], percent)
                found.append(np.stack([own, own[roots]])[:, roots != np.arange(len(kept))])
        links = np.concatenate(found, axis=1) if found else np.empty((2, 0), np.int64)
        yield pa.RecordBatch.from_arrays([pa.array(links[0]), pa.array(links[1])], ["a", "b"])


def _grouped(docs: DataFrame, percent: int) -> DataFrame:
    """``doc_id``, ``said`` (hash of the text) and ``n_shingles`` of every row, and ``first``: the least of its group.

    ``first`` holds ``doc_id`` and ``said``; it is null for rows that are linked with nothing by rule.
    """
    texts = docs.select("doc_id", "text")
    rows = cut(texts.withColumn("said", F.xxhash64("text")).mapInArrow(_describe, _SETS))
    known = rows.where("doc_id is not null and set_key is not null")
    sets = known.groupBy("set_key").agg(F.min(F.struct("doc_id", "said")).alias("first"), F.min("sketch").alias("sketch"))
    sets = cut(sets.withColumn("id", F.monotonically_increasing_id()))
    keys = sets.select("id", "set_key", F.col("first.doc_id").alias("holder"))

    sketches = sets.select("id", "sketch")
    nodes, dense = tree_nodes(sketches, percent)
    dense = cut(dense)
    if not dense.isEmpty():
        wanted = broadcast_if_small(cut(dense.join(keys, "id")), row_bytes=64)
        alike = texts.join(wanted, texts["doc_id"] == wanted["holder"]).select("id", "set_key", "text")
        listed = alike.mapInArrow(partial(_listed, percent=percent), _LISTED)
        nodes = nodes.unionByName(dense_nodes(listed.dropDuplicates(["id"])))
    met = nodes.join(sketches, "id").repartition("node").sortWithinPartitions("node")
    groups = cut(met.mapInArrow(partial(_likely_groups, percent=percent), "group long, id long").distinct())
    wanted = broadcast_if_small(cut(groups.join(keys, "id")), row_bytes=64)
    full = texts.join(wanted, texts["doc_id"] == wanted["holder"]).select("group", "id", "set_key", "text")
    full = full.repartition("group").sortWithinPartitions("group", "id")
    links = full.mapInArrow(partial(_confirmed, percent=percent), "a long, b long")
    roots = connected_components(links).withColumnRenamed("node", "id")

    placed = sets.join(roots, "id", "left").select("set_key", "first", F.coalesce("component", "id").alias("component"))
    least = placed.groupBy("component").agg(F.min("first").alias("first"))
    named = placed.drop("first").join(least, "component").select("set_key", "first")
    first = F.when(F.col("doc_id").isNotNull(), F.col("first")).alias("first")
    return rows.join(named, "set_key", "left").select("doc_id", "said", "n_shingles", first)


def near_duplicate_groups(docs: DataFrame, percent: int = PERCENT) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` of every row of ``docs`` (``doc_id``, ``text``).

    ``component_id`` is the smallest ``doc_id`` that links lead to, the row's own
    included. Texts link when their shingle sets are alike by ``percent``; texts
    without words, and rows without ``doc_id``, are linked with nothing. Repeated
    rows get equal results; rows that share a ``doc_id`` but not the text are
    grouped by their own texts.
    """
    component = F.coalesce("first.doc_id", "doc_id").alias("component_id")
    return _grouped(docs, percent).select("doc_id", "n_shingles", component)


def without_near_duplicates(docs: DataFrame, percent: int = PERCENT) -> DataFrame:
    """``docs`` with one document of each near-duplicate group, the one with the smallest ``doc_id``.

    All columns stay as they are. Of rows that share ``doc_id`` and text one stays;
    rows without ``doc_id`` all stay.
    """
    groups = _grouped(docs, percent).where("first.doc_id != doc_id or first.said != said")
    groups = groups.select(F.col("doc_id").alias("gone"), "said").distinct()
    rows = docs.select(F.struct(*docs.columns).alias("row")).withColumn("text_hash", F.xxhash64("row.text"))
    kept = rows.join(groups, (rows["row.doc_id"] == groups["gone"]) & (rows["text_hash"] == groups["said"]), "left_anti")
    place = F.row_number().over(Window.partitionBy("row.doc_id", "text_hash").orderBy("text_hash"))
    return kept.withColumn("place", place).where("place = 1 or row.doc_id is null").select("row.*")


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate group of every document, and whether it is the one that is kept."""
    groups = near_duplicate_groups(read_columns(spark, data_dir, "documents", "doc_id", "text"))
    return groups.withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))
