"""Packing tokenized documents into sequences of fixed capacity by minimum bin slack.

How pieces fit together depends on their lengths alone, and there are no more
different lengths than the capacity has tokens. The driver therefore plans on
one count per length: it repeatedly takes the longest piece left, finds by
subset sums over the remaining lengths what fills its sequence best, and
repeats that sequence as often as the counts allow. Spark then deals the
pieces of each length to the planned places.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.llm.arrays import ranges, slices
from tidemark.llm.stored import stored
from tidemark.llm.word_ids import WordIds

#: Pieces of one length that are numbered together.
NUMBERED_TOGETHER = 2_000
#: Text that is encoded at once, in bytes; the work arrays for it are many times larger.
SLICE_BYTES = 1_000_000


def pieces(docs: DataFrame, tokenizer: str, capacity: int, end_id: int = 0) -> DataFrame:
    """Each document's tokens, closed by ``end_id`` and cut where they pass ``capacity``.

    Columns: ``doc_id``, ``piece`` from 0, ``start`` (the document's tokens
    before it), ``length`` and ``ids``. A null text is an empty one, which
    still has its closing token.
    """
    fields = [("doc_id", T.LongType()), ("piece", T.IntegerType()), ("start", T.LongType()), ("length", T.LongType())]
    fields += [("ids", T.ArrayType(T.IntegerType()))]

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = WordIds(tokenizer)
        for part in (part for batch in batches for part in slices(batch, "text", SLICE_BYTES)):
            every, edges = encoder.encode(part["text"])
            ids = np.insert(np.asarray(every).astype(np.int32), edges[1:], end_id)
            sizes = np.diff(edges) + 1
            many = -(-sizes // capacity)
            piece = ranges(np.zeros(len(many), np.int64), many)
            start = piece * capacity
            length = np.minimum(np.repeat(sizes, many) - start, capacity)
            own = pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(length)), pa.int32()), pa.array(ids))
            columns = [part["doc_id"].take(pa.array(np.repeat(np.arange(len(many)), many))), pa.array(piece, pa.int32())]
            yield pa.RecordBatch.from_arrays([*columns, pa.array(start), pa.array(length), own], [name for name, _ in fields])

    chosen = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return chosen.mapInArrow(cut, T.StructType([T.StructField(*f) for f in fields]))


def fullest(counts: dict[int, int], room: int) -> dict[int, int]:
    """The pieces, by length, that leave the least of ``room`` free; ``counts`` says how many there are of each length."""
    within = (1 << (room + 1)) - 1
    sums = [1]  # bit n is set if some of the lengths so far add up to n
    lengths = [n for n in sorted(counts, reverse=True) if n <= room]
    for n in lengths:
        reached = added = sums[-1]
        for _ in range(min(counts[n], room // n)):
            added = (added << n) & within
            reached |= added
        sums.append(reached)
        if reached >> room:
            break
    left, chosen = sums[-1].bit_length() - 1, {}
    for n, before in zip(reversed(lengths[: len(sums) - 1]), reversed(sums[:-1])):
        while not before >> left & 1:
            chosen[n] = chosen.get(n, 0) + 1
            left -= n
    return chosen


@dataclass
class Places:
    """Where the pieces of each length go: from a number on, so many to each sequence, at an offset."""

    first: np.ndarray  # length and number of the first piece, in one key
    sequence: np.ndarray
    offset: np.ndarray
    each: np.ndarray

    @staticmethod
    def key(length: np.ndarray, number: np.ndarray) -> np.ndarray:
        return (np.asarray(length, np.int64) << 44) + number

    def of(self, length: np.ndarray, number: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Sequence and offset of the pieces with these lengths and numbers."""
        key = self.key(length, number)
        at = np.searchsorted(self.first, key, "right") - 1
        since, each = key - self.first[at], self.each[at]
        return self.sequence[at] + since // each, self.offset[at] + since % each * length


def plan(counts: dict[int, int], capacity: int) -> Places:
    """Fill sequences one kind after another until no piece is left.

    Every kind of sequence uses up at least one length, so there are no more
    kinds than lengths, however many pieces there are.
    """
    left = {n: c for n, c in counts.items() if c}
    placed = dict.fromkeys(left, 0)
    sequence, rows = 0, []
    while left:
        longest = max(left)
        others = {n: c - (n == longest) for n, c in left.items()}
        kind = fullest(others, capacity - longest)
        kind[longest] = kind.get(longest, 0) + 1
        times = min(left[n] // each for n, each in kind.items())
        offset = 0
        for n, each in kind.items():
            rows.append((Places.key(n, placed[n]), sequence, offset, each))
            offset += n * each
            placed[n] += times * each
            left[n] -= times * each
            if not left[n]:
                del left[n]
        sequence += times
    return Places(*np.array(sorted(rows), np.int64).reshape(-1, 4).T)


def pack(docs: DataFrame, tokenizer: str, capacity: int = 2048, end_id: int = 0) -> DataFrame:
    """The columns of ``pieces``, token ids included, with the ``sequence_id`` and ``offset`` at which each piece is packed.

    Only documents longer than ``capacity`` are cut. Sequences have no gaps,
    and none is longer than ``capacity``. Rows that repeat a document are
    packed as often as they come; an empty table gives no rows.
    """
    cut = stored(pieces(docs, tokenizer, capacity, end_id), "pieces")
    counts = {r["length"]: r["count"] for r in cut.groupBy("length").count().collect()}  # at most ``capacity`` rows
    places = plan(counts, capacity)
    spread = max(counts.values(), default=0) // NUMBERED_TOGETHER + 1
    dealt = cut.withColumn("lot", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(spread)))
    before = Window.partitionBy("length").orderBy("lot").rowsBetween(Window.unboundedPreceding, -1)
    lots = dealt.groupBy("length", "lot").count().select("length", "lot", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("before"))
    within = F.row_number().over(Window.partitionBy("length", "lot").orderBy("doc_id", "piece")) - 1
    numbered = dealt.withColumn("within", within).join(lots, ["length", "lot"])
    numbered = numbered.select(*cut.columns, (F.col("within") + F.col("before")).cast("long").alias("number"))

    # Only numbers go through Python here; the ids stay where they are.
    @F.arrow_udf("sequence_id long, offset long")
    def place(length: pa.Array, number: pa.Array) -> pa.Array:
        return pa.StructArray.from_arrays([pa.array(c) for c in places.of(length.to_numpy(), number.to_numpy())], ["sequence_id", "offset"])

    return numbered.withColumn("place", place("length", "number")).select(*cut.columns, "place.sequence_id", "place.offset")
