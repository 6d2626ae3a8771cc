"""Similar documents among all, found through the signatures that follow common words.

Documents with equal signatures form a class, and only classes are compared.
They are partitioned by the number of their signatures: each partition reaches
from one length to that length over the least likeness, so similar classes lie
in the same or in neighbouring partitions. Two such classes share one of their
rarest signatures, which is where candidates meet; candidates too different in
length are pruned before their Jaccard likeness is taken.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.llm.arrays import slices
from tidemark.llm.spots import common_hashes, set_sizes, signatures
from tidemark.llm.stored import stored

#: Groups of signatures whose frequency is counted together. Any order of signatures gives the same links.
RARITY_GROUPS = 65_536
_ROUNDING = 1e-9


def _signed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    common = common_hashes()
    for part in (part for batch in batches for part in slices(batch, "text")):
        sets = signatures(part["text"], common)
        values = (sets & np.uint64(0xFFFFFFFF)).astype(np.uint32).view(np.int32)
        edges = np.append(0, np.cumsum(set_sizes(sets, len(part)))).astype(np.int32)
        classes = [hashlib.blake2b(values[lo:hi].tobytes(), digest_size=16).hexdigest() for lo, hi in zip(edges, edges[1:])]
        columns = [part["doc_id"], pa.array(classes), pa.ListArray.from_arrays(pa.array(edges), pa.array(values))]
        yield pa.RecordBatch.from_arrays(columns, ["doc_id", "class_id", "signatures"])


def _rarest(classes: DataFrame, least: float) -> DataFrame:
    """``(class_id, n, signature)``: so many of each class's rarest signatures that similar classes share one."""
    group = F.pmod("signature", F.lit(RARITY_GROUPS)).alias("group")
    counts = classes.select(F.explode("signatures").alias("signature")).groupBy(group).count().toArrow()
    frequency = np.zeros(RARITY_GROUPS, np.int64)
    frequency[counts["group"].to_numpy()] = counts["count"].to_numpy()

    def pick(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values, sizes = batch["signatures"].flatten().to_numpy(), np.diff(batch["signatures"].offsets.to_numpy())
            owner = np.repeat(np.arange(len(sizes)), sizes)
            order = np.lexsort((values, frequency[values % RARITY_GROUPS], owner))
            place = np.arange(len(values)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
            order = order[place < (sizes - np.ceil(least * sizes - _ROUNDING) + 1)[owner]]
            columns = [batch["class_id"].take(pa.array(owner[order])), pa.array(sizes[owner[order]]), pa.array(values[order])]
            yield pa.RecordBatch.from_arrays(columns, ["class_id", "n", "signature"])

    return classes.select("class_id", "signatures").mapInArrow(pick, "class_id string, n int, signature int")


def _length_partition(n: Column, least: float) -> Column:
    return F.floor(F.log(n) / -np.log(min(least, 1 - _ROUNDING)) + _ROUNDING)


def similar_documents(docs: DataFrame, least: float = 0.8) -> tuple[DataFrame, DataFrame]:
    """The class of every document, and all pairs of classes whose Jaccard likeness is ``least`` or more.

    Returns ``(doc_id, class_id)`` with a row for each row of ``docs``, and
    ``(left_class, right_class, likeness)`` with a row for each linked pair,
    the class with fewer signatures on the left. Copies share a class and are
    not expanded into pairs. Null and blank texts form one class, which has no
    links. An empty table gives two empty ones. ``least`` lies above 0, up to 1.
    """
    if not 0 < least <= 1:
        raise ValueError(f"least must lie above 0, up to 1: {least}")
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    signed = stored(texts.mapInArrow(_signed, "doc_id long, class_id string, signatures array<int>"), "spots")
    classes = stored(signed.select("class_id", "signatures").dropDuplicates(["class_id"]), "spot-classes")
    rarest = _rarest(classes, least).withColumn("partition", _length_partition(F.col("n"), least))
    near = F.explode(F.array(F.col("partition"), F.col("partition") + 1)).alias("partition")
    left = rarest.select(F.col("class_id").alias("left_class"), F.col("n").alias("fewer"), "signature", near)
    right = rarest.select(F.col("class_id").alias("right_class"), F.col("n").alias("more"), "signature", "partition")
    ordered = F.struct("fewer", "left_class") < F.struct("more", "right_class")
    long_enough = F.col("fewer") >= least * F.col("more") - _ROUNDING
    candidates = left.join(right, ["signature", "partition"]).where(ordered & long_enough)
    pairs = candidates.select("left_class", "right_class").distinct()
    for side in ("left", "right"):
        pairs = pairs.join(classes.select(F.col("class_id").alias(f"{side}_class"), F.col("signatures").alias(side)), f"{side}_class")
    shared = F.size(F.array_intersect("left", "right"))
    likeness = (shared / (F.size("left") + F.size("right") - shared)).alias("likeness")
    links = pairs.select("left_class", "right_class", likeness).where(F.col("likeness") >= least)
    return signed.select("doc_id", "class_id"), links
