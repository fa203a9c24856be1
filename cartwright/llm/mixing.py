"""Mix sources to target weights by systematic sampling.

Each source gets a target in words. All its documents then expect the same
number of copies, ``target / size of the source``. Documents stand in a fixed
order, their expected copies are summed along it, one random offset per source
is added, and a document is emitted once for every whole number its share of
the sum crosses. The order runs by size, so short and long documents are taken
in proportion and the words taken stay near the target.

The running sum needs no task that sees a whole source: documents are dealt to
(source, size class, slice) cells, cell counts give each cell its place in the
order, and only a cell's own documents are numbered together.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cartwright.llm.common import WORD, cut, presence_key, read_columns

#: Least number of slices of one size class of one source; each is numbered by one task.
SLICES = 16

#: With more documents than this per slice there are more slices, so no task numbers more than about this many.
SLICE_DOCUMENTS = 1_000_000

WEIGHTS = (5, 2, 1)

_CELL = ["__source", "__class", "__slice"]


def word_count(text: Column) -> Column:
    """Number of runs of anything but ASCII white space; null counts 0."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, share: float, most: float, weights: tuple[int, ...]) -> DataFrame:
    """Words to take from each source (columns ``__source``, ``__words``).

    Sources in code-point order, null last, weigh ``weights`` in turn and share
    ``share`` times all words. A target stops at ``most`` times its source and
    the excess goes to the others by weight. Sorted by how soon they fill, the
    first ``k`` sources are full and the rest take one common level per unit of
    weight; that level is the highest over all ``k``.
    """
    by_name = Window.orderBy(F.col("__source") == "", "__source")
    fill = Window.orderBy(F.col("__cap") / F.col("__weight"), "__source")
    everything = Window.partitionBy()
    place = (F.row_number().over(by_name) - 1) % len(weights) + 1
    before, after = fill.rowsBetween(Window.unboundedPreceding, -1), fill.rowsBetween(0, Window.unboundedFollowing)
    full = F.coalesce(F.sum("__cap").over(before), F.lit(0.0))
    return (
        sizes.withColumn("__weight", F.element_at(F.array(*map(F.lit, weights)), place))
        .withColumn("__cap", F.col("__words") * F.lit(float(most)))
        .withColumn("__all", F.sum("__words").over(everything) * F.lit(float(share)))
        .withColumn("__level", (F.col("__all") - full) / F.sum("__weight").over(after))
        .withColumn("__level", F.max("__level").over(everything))
        .select("__source", "__words", F.least("__cap", F.col("__level") * F.col("__weight")).alias("__target"))
    )


def _crossed(rank: Column, rate: Column, offset: Column, most: float) -> Column:
    """Whole numbers crossed between a document's start and end in the running sum."""
    crossed = F.floor(rank * rate + offset) - F.floor((rank - 1) * rate + offset)
    return F.least(crossed, F.ceil(F.lit(most))).cast("long")


def with_copies(
    docs: DataFrame,
    share: float = 1.5,
    most: float = 2.0,
    weights: tuple[int, ...] = WEIGHTS,
    seed: int = 17,
    ties: tuple[Column, ...] = (),
) -> DataFrame:
    """``docs`` (``doc_id``, ``source``, ``size`` in words) with ``source_size``, ``target`` and ``copies``.

    Every input row stays, once. A null source is a source of its own, a null
    ``doc_id`` or repeated row is sampled like any other, and an empty table
    gives an empty one. Documents of size 0 may be taken but add no words.
    Reruns over the same rows agree; ``ties`` orders rows equal in ``doc_id``
    and ``size`` if they differ in more than that.
    """
    slices = max(SLICES, docs.count() // SLICE_DOCUMENTS)
    spread = F.xxhash64(F.lit(seed), F.col("doc_id"))
    order = [spread, F.col("doc_id"), F.col("size"), *ties]
    placed = (
        docs.withColumn("__source", presence_key(F.col("source")))
        .withColumn("__class", F.floor(F.log2(F.col("size") + 1) * 16).cast("int"))
        .withColumn("__slice", F.pmod(spread, F.lit(slices)).cast("int"))
    )
    cells = cut(placed.groupBy(*_CELL).agg(F.count("*").alias("__n"), F.sum("size").alias("__words")))
    targets = source_targets(cells.groupBy("__source").agg(F.sum("__words").alias("__words")), share, most, weights)

    def running(keys: list[str], last: str) -> Column:
        earlier = Window.partitionBy(*keys).orderBy(last).rowsBetween(Window.unboundedPreceding, -1)
        return F.coalesce(F.sum("__n").over(earlier), F.lit(0))

    classes = cells.groupBy("__source", "__class").agg(F.sum("__n").alias("__n"))
    classes = classes.select("__source", "__class", running(["__source"], "__class").alias("__class_start"))
    starts = (
        cells.withColumn("__slice_start", running(["__source", "__class"], "__slice"))
        .join(classes, ["__source", "__class"])
        .join(targets.withColumnRenamed("__words", "source_size"), "__source")
        .select(
            *_CELL,
            "source_size",
            F.col("__target").alias("target"),
            (F.col("__class_start") + F.col("__slice_start")).alias("__start"),
        )
    )
    ranked = (
        placed.withColumn("__rank", F.row_number().over(Window.partitionBy(*_CELL).orderBy(*order)))
        .join(starts, _CELL)
        .withColumn("__rank", F.col("__rank") + F.col("__start"))
        .withColumn("__rate", F.coalesce(F.try_divide("target", "source_size"), F.lit(0.0)))
    )
    draw = F.pmod(F.xxhash64(F.lit(seed), F.col("__source")), F.lit(1 << 30)) / float(1 << 30)
    copies = _crossed(F.col("__rank"), F.col("__rate"), draw, most)
    return ranked.withColumn("copies", copies).drop(*_CELL, "__rank", "__start", "__rate")


def mix(docs: DataFrame, **options) -> DataFrame:
    """The mixed corpus: each document of ``docs`` as often as it is taken, columns unchanged.

    Takes the options of :func:`with_copies`.
    """
    row = F.struct(*docs.columns).alias("row")
    sized = docs.select(row, "doc_id", "source", word_count(F.col("text")).alias("size"))
    taken = with_copies(sized, ties=(F.xxhash64("row.text"),), **options).where("copies > 0")
    return taken.select("row", F.explode(F.sequence(F.lit(1), F.col("copies")))).select("row.*")


def mixing_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words taken from every document when ``documents`` is mixed to its target weights."""
    docs = read_columns(spark, data_dir, "documents", "doc_id", "source", "text")
    sized = cut(docs.select("doc_id", "source", word_count(F.col("text")).alias("size")))
    taken = (F.col("copies") * F.col("size")).alias("taken")
    return with_copies(sized).select("doc_id", "size", "source_size", "target", taken)
