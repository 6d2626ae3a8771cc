"""Mixing sources to target weights by repeating or leaving out whole documents."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.llm.stored import stored

WORD = r"[^\x20\x09-\x0D]+"
DRAW_BITS = 52


def size_in_words(text: Column) -> Column:
    """Number of words of a text; null has none."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: Sequence[float], budget: float, most: float) -> DataFrame:
    """``(source, source_size, target)`` for each source of ``sizes``, which has the columns source and size.

    Sources in code-point order, null last, take ``weights`` in turn and share
    ``budget`` times all sizes in proportion. No target passes ``most`` times
    its source's size: what a source can't take is shared among the others by
    weight until none is above. Sources fill up in the order of their limit
    per weight, so the common level at which the others stop follows from
    running sums over that order.
    """
    if budget > most:
        raise ValueError("the budget can't exceed what all sources may give")
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    turn = F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (turn % len(weights) + 1).cast("int"))
    by_level = Window.orderBy("level", F.asc_nulls_last("source"))
    everything = Window.partitionBy()
    filled = (
        totals.select("source", "source_size", weight.alias("weight"), (F.col("source_size") * most).alias("limit"))
        .withColumn("level", F.col("limit") / F.col("weight"))
        .withColumn("below", F.sum("limit").over(by_level) - F.col("limit"))
        .withColumn("open", F.sum("weight").over(by_level.rowsBetween(0, Window.unboundedFollowing)))
        .withColumn("shared", F.sum("source_size").over(everything) * budget)
    )
    # The level reached if this source and all after it stay below their limits; it only sinks once that holds.
    reach = (F.col("shared") - F.col("below")) / F.col("open")
    level = F.max(F.when(reach <= F.col("level"), reach)).over(everything)
    target = F.least("limit", F.coalesce(level, F.lit(float("inf"))) * F.col("weight"))
    return filled.select("source", "source_size", target.cast("double").alias("target"))


def draw(seed: int, *keys: Column) -> Column:
    """A number from 0 up to 1 that depends on ``keys`` and ``seed`` alone."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), *keys), 64 - DRAW_BITS) / F.lit(float(2**DRAW_BITS))


def _copies(sizes: DataFrame, targets: DataFrame, seed: int) -> DataFrame:
    """``sizes`` with ``of_source``, ``source_size``, ``target`` and ``copies``: how often each document is taken.

    A document of a source with rate ``target / source_size`` is taken
    floor(rate) times, and once more with a probability equal to the rest,
    drawn from a hash of its id, so that reruns agree.
    """
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    copies = F.floor(rate) + (draw(seed, F.col("doc_id")) < rate - F.floor(rate)).cast("long")
    targets = targets.withColumnRenamed("source", "of_source")
    return sizes.join(targets, F.col("source").eqNullSafe(F.col("of_source"))).withColumn("copies", copies.cast("long"))


def copies_per_document(
    docs: DataFrame, weights: Sequence[float], budget: float = 1.5, most: float = 2.0, seed: int = 7
) -> DataFrame:
    """``(doc_id, size, source_size, target, copies)`` of every row of ``docs``.

    Rows that repeat an id share its draw. Null texts have size 0; a source
    without words has rate 0; a null source is a source of its own. An empty
    table gives no rows.
    """
    sizes = stored(docs.select("doc_id", "source", size_in_words(F.col("text")).alias("size")), "sizes")
    taken = _copies(sizes, source_targets(sizes, weights, budget, most), seed)
    return taken.select("doc_id", "size", "source_size", "target", "copies")


def mix(docs: DataFrame, weights: Sequence[float], budget: float = 1.5, most: float = 2.0, seed: int = 7) -> DataFrame:
    """``docs`` with every row repeated as often as ``copies_per_document`` says; the columns stay the same."""
    sizes = docs.select("source", size_in_words(F.col("text")).alias("size"))
    rows = docs.select("doc_id", "source", F.struct(*docs.columns).alias("row"))
    taken = _copies(rows, source_targets(sizes, weights, budget, most), seed).where("copies > 0")
    repeated = taken.select("row", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int"))))
    return repeated.select(*[F.col("row").getField(c).alias(c) for c in docs.columns])
