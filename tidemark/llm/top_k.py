"""Exact nearest vectors by inner product, selected through score histograms.

Queries go in blocks of fixed size against all vectors where these lie, so no
vector is shuffled. For each block, histograms of all scores close in on every
query's k-th highest score, a range at a time; what reaches it is then ranked.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.llm.stored import stored
from tidemark.session import run_folder

#: Queries that are sent to all vectors together, and vectors that are scored together.
QUERY_BLOCK, VECTOR_BLOCK = 2_048, 1_024
BINS = 256


def quantized(vectors: DataFrame, scale: float) -> DataFrame:
    """``(vec_id, vector)`` with each component as floor(scale * x), without vectors that miss a finite component."""

    def convert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, found = [], []
            for vec_id, vector in zip(batch["vec_id"].to_pylist(), batch["embedding"]):
                if vec_id is None or not vector.is_valid or vector.values.null_count:
                    continue
                values = np.asarray(vector.values, np.float64)
                if np.isfinite(values).all():
                    ids.append(vec_id)
                    found.append(np.floor(scale * values).astype(np.int64))
            yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(found, pa.list_(pa.int64()))], ["vec_id", "vector"])

    return vectors.select("vec_id", "embedding").mapInArrow(convert, "vec_id long, vector array<long>")


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    """The vectors as rows; shorter ones count as zero beyond their end."""
    lengths = np.diff(column.offsets.to_numpy())
    out = np.zeros((len(column), max(width, int(lengths.max(initial=0)))), np.int64)
    row = np.repeat(np.arange(len(column)), lengths)
    out[row, np.arange(len(row)) - np.repeat(np.cumsum(lengths) - lengths, lengths)] = column.flatten().to_numpy()
    return out[:, :width]


@dataclass
class _Block:
    """Some queries, and for each the range of scores in which its k-th highest lies."""

    ids: np.ndarray
    vectors: np.ndarray
    low: np.ndarray  # lowest score of the range
    wanted: np.ndarray  # how many more are needed from this range on downwards
    span: np.ndarray  # scores in the range

    @property
    def step(self) -> np.ndarray:
        """Scores in one bin."""
        return -(-self.span // BINS)

    def scores(self, batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Vector ids, their scores with every query, and which of these are a query's own."""
        for batch in batches:
            for lo in range(0, len(batch), VECTOR_BLOCK):
                part = batch.slice(lo, VECTOR_BLOCK)
                ids, vectors = part["vec_id"].to_numpy(), _matrix(part["vector"], self.vectors.shape[1])
                bound = float(np.abs(self.vectors).max(initial=0)) * float(np.abs(vectors).max(initial=0)) * vectors.shape[1]
                kind = np.float32 if bound < 2**24 else np.float64 if bound < 2**53 else np.int64
                yield ids, (vectors.astype(kind) @ self.vectors.T.astype(kind)).astype(np.int64), ids[:, None] == self.ids

    def histogram(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Bins of all scores of a partition, each query's highest until they hold as many as it wants."""
        counts = np.zeros((len(self.ids), BINS), np.int64)
        for _, scores, own in self.scores(batches):
            bins = (scores - self.low) // self.step
            within = (scores >= self.low) & (scores < self.low + self.span) & ~own
            cell = np.broadcast_to(np.arange(len(self.ids)) * BINS, bins.shape)[within] + bins[within]
            counts += np.bincount(cell, minlength=counts.size).reshape(counts.shape)
        above = np.cumsum(counts[:, ::-1], axis=1)[:, ::-1] - counts
        query, bins = np.nonzero((counts > 0) & (above < self.wanted[:, None]))
        yield pa.RecordBatch.from_arrays([pa.array(query), pa.array(bins), pa.array(counts[query, bins])], ["query", "bin", "n"])

    def best(self, k: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Scores from each query's k-th highest on; of equal ones, the smallest ids of each block suffice."""
        for ids, scores, own in self.scores(batches):
            order = np.argsort(ids, kind="stable")
            ids, scores, own = ids[order], scores[order], own[order]
            tied = (scores == self.low) & ~own
            reached = (scores > self.low) & ~own | tied & (np.cumsum(tied, axis=0) <= k)
            vector, query = np.nonzero(reached)
            columns = [pa.array(self.ids[query]), pa.array(ids[vector]), pa.array(scores[vector, query])]
            yield pa.RecordBatch.from_arrays(columns, ["query_id", "vec_id", "score"])


def _narrowed(block: _Block, vectors: DataFrame) -> _Block:
    """One round: the bin of each query's range that holds its k-th highest score becomes its range."""
    counts = vectors.mapInArrow(block.histogram, "query long, bin long, n long").groupBy("query", "bin").agg(F.sum("n").alias("n"))
    from_top = Window.partitionBy("query").orderBy(F.desc("bin"))
    counts = counts.withColumn("reached", F.sum("n").over(from_top))
    wanted = F.element_at(F.lit(block.wanted.tolist()), (F.col("query") + 1).cast("int"))
    held = counts.where(F.col("reached") >= wanted).groupBy("query").agg(F.max(F.struct("bin", "n", "reached")).alias("top"))
    low, left = block.low.copy(), block.wanted.copy()
    for query, (number, n, reached) in held.collect():  # one row for each query of the block
        low[query] += number * block.step[query]
        left[query] -= reached - n
    return _Block(block.ids, block.vectors, low, left, block.step)


def nearest(vectors: DataFrame, is_query: Column, k: int = 20, scale: float = 64.0) -> DataFrame:
    """The ``k`` vectors with the highest inner product for each query: ``(query_id, rank, vec_id, score)``.

    ``vectors`` has the columns ``vec_id`` and ``embedding``; ``is_query`` is a
    condition on its ``vec_id``. Components count as floor(scale * x). All
    vectors are candidates but those with the query's own id; equal scores go
    by the smaller id. A query with fewer than ``k`` candidates gets them all.
    Vectors without an id, null ones, and those with a null or non-finite
    component take no part. Of queries that share an id, one is answered.
    """
    table = stored(quantized(vectors, scale), "vectors")
    peak, width = table.agg(F.max(F.array_max(F.transform("vector", F.abs))), F.max(F.size("vector"))).first()
    queries = table.where(is_query).groupBy("vec_id").agg(F.min("vector").alias("vector"))
    blocks = queries.count() // QUERY_BLOCK + 1
    queries = stored(queries.withColumn("block", F.pmod(F.xxhash64("vec_id"), F.lit(blocks))), "queries")
    path, found = run_folder(table.sparkSession, "nearest"), "query_id long, vec_id long, score long"
    table.sparkSession.createDataFrame([], found).write.parquet(path)
    for number in range(blocks):
        own = queries.where(F.col("block") == number).orderBy("vec_id").select("vec_id", "vector").toArrow().combine_chunks()
        if not len(own):
            continue
        rows = _matrix(own["vector"].combine_chunks(), width)
        reach = np.abs(rows).sum(axis=1) * (peak or 0)
        block = _Block(own["vec_id"].to_numpy(), rows, -reach, np.full(len(rows), k), 2 * reach + 1)
        while block.span.max() > 1:
            block = _narrowed(block, table)
        taken = table.mapInArrow(lambda batches, block=block: block.best(k, batches), found)
        taken.write.mode("append").parquet(path)
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    reached = table.sparkSession.read.schema(found).parquet(path)
    return reached.select("query_id", rank.alias("rank"), "vec_id", "score").where(F.col("rank") <= k)
