"""Even shards in which linked rows lie together, by balanced label propagation.

Rows that share a key are linked. They are first laid out over the shards in the
order of one of their keys, which brings most groups together. Then, in each
round, the rows behind a key vote for the shard that holds most of them, and the
others ask to move there. What may move between two shards is limited by quotas,
found from the bytes that all rows together would move, so that no shard gets
more than its share. A full shard is no longer a choice, so a group that is too
large for one shard fills several, one after the other. Rows without links come
last and even out the shards.

Shards cost memory on Spark's driver, rows don't: it sees sums per pair of
shards and the few rows that are large next to a shard.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cartwright.llm.common import cut, read_columns

#: A row of more than one part in so many of a shard is placed by itself, so there are at most this many a shard.
LARGE = 64
#: Rows that one task numbers or lays out.
SLICE_ROWS = 50_000
#: Sums that the driver gets in a round.
_SUMS = 1 << 16


def _large_rows(rows: DataFrame, capacity: float, shards: int) -> tuple[list[tuple[int, int]], np.ndarray]:
    """Place the largest rows first, linked ones together while they fit; the others go where most room is."""
    large = rows.where(F.col("size") > capacity / LARGE).select("id", "size", F.array_min("links").alias("link"))
    loads, homes, placed = np.zeros(shards), {}, []
    for row in sorted(large.collect(), key=lambda r: (-r["size"], str(r["link"]), r["id"])):
        home = homes.get(row["link"]) if row["link"] is not None else None
        if home is None or loads[home] + row["size"] > capacity:
            home = int(np.argmin(loads))
        homes[row["link"]] = home
        loads[home] += row["size"]
        placed.append((row["id"], home))
    return placed, loads


def quotas(wanted: np.ndarray, loads: np.ndarray, capacity: float) -> np.ndarray:
    """How much of the ``wanted`` bytes may move from each shard (row) to each other (column).

    Starts from all of them and cuts what flows into overfull shards. Less then
    leaves other shards, which can overfill these, so it goes on until all fit.
    """
    allowed = wanted.astype(float)
    for _ in range(1_000):
        into, out = allowed.sum(axis=0), allowed.sum(axis=1)
        room = np.maximum(capacity - loads + out, 0)
        if (into <= room + capacity * 1e-6).all():
            break
        allowed *= np.where(into > room, room / np.maximum(into, 1), 1.0)
    return allowed


def _limits(sums: list, shards: int, cells: int, loads: np.ndarray, capacity: float) -> tuple[np.ndarray, np.ndarray]:
    """For each pair of shards the first cell that must stay, and the bytes that move."""
    flows = np.zeros((shards, shards, cells))
    for r in sums:
        flows[r["shard"], r["target"], r["cell"]] = r["bytes"]
    ends = flows.cumsum(axis=2)
    fits = ends <= quotas(ends[:, :, -1], loads, capacity)[:, :, None] + 0.5
    return fits.sum(axis=2), np.where(fits, flows, 0).sum(axis=2)


def _propagate(
    members: DataFrame, labels: DataFrame, loads: np.ndarray, capacity: float, rounds: int
) -> tuple[DataFrame, np.ndarray]:
    """Move the rows of ``labels`` (``id``, ``size``, ``shard``) towards those that share their links."""
    shards = len(loads)
    cells = max(16, _SUMS // shards**2)
    linked = loads.sum()
    for turn in range(rounds):
        is_open = F.lit([bool(x) for x in loads < capacity * 0.995])
        placed = members.join(labels, "id")
        votes = placed.groupBy("link", "shard").agg(F.count("*").alias("votes"))
        liking = F.struct("votes", F.xxhash64("link", "shard").alias("tie"), "shard")
        votes = votes.groupBy("link").agg(
            F.max(F.when(is_open[F.col("shard")], liking)).alias("best"),
            F.map_from_entries(F.collect_list(F.struct("shard", liking))).alias("now"),
        )
        own = F.col("now")[F.col("shard")]
        gain = F.when(F.col("best") > own, F.col("best.votes") - own["votes"])
        wish = F.when(gain.isNotNull(), F.struct(gain.alias("gain"), "link", F.col("best.shard").alias("target")))
        wishes = placed.join(votes.hint("rebalance"), "link").withColumn("wish", wish).groupBy("id")
        wishes = cut(wishes.agg(F.first("size").alias("size"), F.first("shard").alias("shard"), F.max("wish").alias("wish")))
        # Rows of one link stand together, so that a quota splits few groups.
        parts = min(16, cells)
        cell = F.pmod(F.xxhash64("wish.link"), F.lit(cells // parts)) * parts
        cell = (cell + F.pmod(F.xxhash64(F.lit(turn), "id"), F.lit(parts))).cast("int")
        wishes = wishes.select("id", "size", "shard", F.col("wish.target").alias("target"), cell.alias("cell"))
        sums = wishes.where("target is not null").groupBy("shard", "target", "cell").agg(F.sum("size").alias("bytes"))
        limits, moved = _limits(sums.collect(), shards, cells, loads, capacity)
        limit = F.lit(limits.ravel().tolist())[F.col("shard") * shards + F.col("target")]
        goes = F.col("target").isNotNull() & (F.col("cell") < limit)
        labels = wishes.select("id", "size", F.when(goes, F.col("target")).otherwise(F.col("shard")).alias("shard"))
        loads = loads + moved.sum(axis=0) - moved.sum(axis=1)
        if moved.sum() <= 1e-3 * linked:
            break
    return labels, loads


def _rooms(loads: np.ndarray, free: float) -> np.ndarray:
    """How ``free`` bytes are shared out so that the least filled shards rise to one level."""
    order = np.sort(loads)
    levels = (free + order.cumsum()) / np.arange(1, len(order) + 1)
    return np.maximum(levels.min() - loads, 0)


def _slice(rows: int) -> Column:
    return F.pmod(F.xxhash64("id"), F.lit(rows // SLICE_ROWS + 1)).alias("slice")


def _laid_out(rows: DataFrame, count: int, rooms: np.ndarray, *first: str) -> DataFrame:
    """Deal rows to shards in proportion to ``rooms``.

    Each slice is laid end to end, ordered by the columns ``first``, and cut at
    the shards' shares. Slices are random, so rows of one key fall alike in each.
    """
    ends = (rooms.cumsum() / max(rooms.sum(), 1.0)).tolist()[:-1]
    order = Window.partitionBy("slice").orderBy(*first, "id")
    middle = (F.sum("size").over(order) - F.col("size") / 2) / F.sum("size").over(Window.partitionBy("slice"))
    shard = F.size(F.filter(F.lit(ends).cast("array<double>"), lambda end: end <= F.col("middle")))
    placed = rows.withColumn("slice", _slice(count)).withColumn("middle", middle)
    return placed.select("id", "size", shard.cast("int").alias("shard"))


def balanced_shards(rows: DataFrame, shards: int, slack: float = 0.01, rounds: int = 12) -> DataFrame:
    """``id``, ``size`` and ``shard`` from 0 for every row of ``rows``.

    ``rows`` has a unique ``id``, a ``size`` above 0 and ``links``, an array of
    keys; rows that share a key should lie together. Without links or rows it may
    be null or empty. Shards differ by about ``slack`` of their size, or by a row
    that is larger. An empty table gives an empty one.
    """
    count, total = rows.agg(F.count("*"), F.sum("size")).first()
    capacity = (total or 0) / shards
    placed, base = _large_rows(rows, capacity, shards)
    small = rows.where(F.col("size") <= capacity / LARGE)
    members = small.select("id", "size", F.explode(F.array_distinct("links")).alias("link")).where("link is not null")
    shared = members.groupBy("link").agg(F.count("*").alias("n")).where("n > 1").select("link")
    # Dealt out anew, so that the join shuffles both sides and can split a key that very many rows share.
    members = cut(members.join(shared.hint("rebalance"), "link"))
    linked = members.groupBy("id", "size").agg(F.min(F.xxhash64("link")).alias("link"))
    # Shard after shard is filled but for a little room to move, so that large groups need few.
    ends = np.maximum(capacity * 0.97 - base, 0).cumsum()
    bytes_linked = max(float(linked.agg(F.sum("size")).first()[0] or 0), 1.0)
    rooms = np.diff(np.minimum(ends * max(1.0, bytes_linked / max(ends[-1], 1.0)), bytes_linked), prepend=0.0)
    labels = cut(_laid_out(linked, count, rooms, "link"))
    loads = base.copy()
    for r in labels.groupBy("shard").agg(F.sum("size").alias("bytes")).collect():
        loads[r["shard"]] += r["bytes"]
    labels, loads = _propagate(members.select("id", "link"), labels, loads, capacity * (1 + slack), rounds)
    alone = rows.sparkSession.createDataFrame(placed, "id long, shard int")
    known = labels.select("id", "shard").unionByName(alone)
    settled = cut(rows.select("id", "size").join(known, "id", "left"))
    free = settled.where("shard is null").select("id", "size")
    rest = _laid_out(free, count, _rooms(loads, float((total or 0) - loads.sum())))
    return settled.where("shard is not null").unionByName(rest)


def with_slots(rows: DataFrame) -> DataFrame:
    """``rows`` (``id``, ``shard``) with ``slot``, a number from 0 without gaps in each shard."""
    sliced = rows.withColumn("slice", _slice(rows.count()))
    before = Window.partitionBy("shard").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    starts = sliced.groupBy("shard", "slice").agg(F.count("*").alias("n"))
    starts = starts.select("shard", "slice", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("start"))
    place = F.row_number().over(Window.partitionBy("shard", "slice").orderBy("id"))
    numbered = sliced.withColumn("place", place).join(starts, ["shard", "slice"])
    return numbered.withColumn("slot", F.col("start") + F.col("place") - 1).drop("slice", "place", "start")


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """All ``documents`` in 16 shards of nearly equal size, equal texts together where they fit.

    A null text counts as an empty one. ``doc_id`` may be null or repeated.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    docs = read_columns(spark, data_dir, "documents", "doc_id", "text").select(
        F.monotonically_increasing_id().alias("id"),
        "doc_id",
        (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.array(F.unhex(F.md5(text))).alias("links"),
    )
    docs = cut(docs)
    shards = with_slots(cut(balanced_shards(docs.select("id", "size", "links"), 16)))
    return docs.select("id", "doc_id", "size", "text_crc32").join(shards.select("id", "shard", "slot"), "id").select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )
