"""Questions about keys of a whole corpus, asked and answered in packed arrays.

Documents are dealt into parts of a few megabytes of text. A part lists its
distinct keys once, in one packed row for each bucket of the key space; a
bucket sees every part's keys and answers each part in one row. A key that a
third of all documents hold therefore reaches its bucket once per part, not
once per document, and no task sees more than one part or one bucket.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Text in one part, in bytes.
PART_BYTES = 8_000_000
ASKED = "bucket int, part int, keys binary, facts binary"
ANSWERED = "part int, keys binary, facts binary"


def in_parts(docs: DataFrame, part_bytes: int = PART_BYTES) -> tuple[DataFrame, int]:
    """``(part, doc_id, text, rest)`` for each row of ``docs``, and the number of parts.

    Rows with equal ``doc_id`` share a part. ``rest`` holds all columns but
    the text, so that their names can't clash with the ones added here.
    """
    total = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = int(total // part_bytes) + 1
    rest = F.struct(*[docs[c] for c in docs.columns if c != "text"])
    part = F.pmod(F.xxhash64(F.col("doc_id").cast("long")), F.lit(parts)).cast("int")
    return docs.select(part.alias("part"), F.col("doc_id").cast("long").alias("doc_id"), "text", rest.alias("rest")), parts


def pack(part: int, buckets: int, keys: np.ndarray, facts: np.ndarray | None = None) -> pa.Table:
    """One row for each bucket that has some of ``keys``, which are sorted 64-bit values."""
    bucket = ((keys >> np.uint64(32)) * np.uint64(buckets)) >> np.uint64(32)
    edges = np.flatnonzero(np.diff(bucket)) + 1
    edges = [0, *edges.tolist(), len(keys)] if len(keys) else []
    rows = list(zip(edges, edges[1:]))
    return pa.table(
        {
            "bucket": pa.array([int(bucket[lo]) for lo, _ in rows], pa.int32()),
            "part": pa.array([part] * len(rows), pa.int32()),
            "keys": pa.array([keys[lo:hi].tobytes() for lo, hi in rows], pa.binary()),
            "facts": pa.array([b"" if facts is None else facts[lo:hi].tobytes() for lo, hi in rows], pa.binary()),
        }
    )


def unpack(column: pa.ChunkedArray, dtype: type) -> list[np.ndarray]:
    return [np.frombuffer(cell.as_buffer(), dtype) for cell in column]


def answers(asked: DataFrame, answer: Callable[[list[np.ndarray], list[np.ndarray]], Iterator[tuple]], fact: type) -> DataFrame:
    """Let ``answer`` see the keys and facts of all parts in each bucket and give each part its keys and facts back."""

    def of_bucket(table: pa.Table) -> pa.Table:
        table = table.sort_by("part")
        found = answer(unpack(table["keys"], np.uint64), unpack(table["facts"], fact))
        rows = [(part, keys.tobytes(), facts.tobytes()) for part, (keys, facts) in zip(table["part"], found)]
        return pa.table(
            {
                "part": pa.array([part.as_py() for part, *_ in rows], pa.int32()),
                "keys": pa.array([keys for _, keys, _ in rows], pa.binary()),
                "facts": pa.array([facts for *_, facts in rows], pa.binary()),
            }
        )

    return asked.groupBy("bucket").applyInArrow(of_bucket, ANSWERED)


def joined(column: pa.ChunkedArray, dtype: type) -> np.ndarray:
    """All packed values of a column in one array."""
    found = unpack(column, dtype)
    return np.concatenate(found) if found else np.zeros(0, dtype)


def member(values: np.ndarray, table: np.ndarray) -> np.ndarray:
    """Which of ``values`` are in ``table``, a sorted array."""
    if not len(table):
        return np.zeros(len(values), bool)
    return table[np.minimum(np.searchsorted(table, values), len(table) - 1)] == values
