"""Near-duplicate texts by SimHash, matched with an unequal division of the allowed bit differences.

Two fingerprints within ``distance`` bits of each other must, in at least one
part of a division of the 64 bits into parts, differ by no more than that
part's share, when the shares add up to ``distance - parts + 1`` (a share of
-1 leaves a part out). Bits that vary together go into one part, and shares
are dealt by dynamic programming on the number of candidate pairs that each
share would bring. Candidates that meet in a part are compared in full.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.arrays import LOWER_TABLE, mix
from tidemark.llm.components import components
from tidemark.llm.stored import free_name, stored

BITS = 64
HASH_SEED = 42
#: Fingerprints from which the division of the bits is chosen. It decides speed only: every fingerprint is matched.
PLAN_SAMPLE = 8_000
#: A group of candidates above this size is divided again by its remaining bits instead of compared pair by pair.
DIRECT_GROUP = 2_000


def fingerprint(text: str | None, words: int) -> int:
    """SimHash of a text: a bit is set if more than half the hashes of its word shingles have it set."""
    tokens = (text or "").encode("utf-8", "replace").translate(LOWER_TABLE).split()
    if not tokens:
        return 0
    runs = zip(*(tokens[i:] for i in range(words))) if len(tokens) >= words else [tokens]
    hashes = np.fromiter((xxhash.xxh64_intdigest(b" ".join(run), HASH_SEED) for run in runs), "<u8")
    counts = np.zeros(BITS, np.int64)
    for lo in range(0, len(hashes), 65536):
        part = hashes[lo : lo + 65536].view(np.uint8).reshape(-1, 8)
        counts += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * counts > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, words: int = 3) -> DataFrame:
    """``(doc_id, fingerprint)`` of every row of ``docs``; a null or blank text has fingerprint 0."""

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = np.array([fingerprint(t.as_py(), words) for t in batch.column(1)], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(values.view(np.int64))], ["doc_id", "fingerprint"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(score, "doc_id long, fingerprint long")


def _bits(values: np.ndarray) -> np.ndarray:
    return np.unpackbits(values.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")


def _close_pairs(values: np.ndarray, bits: list[int], share: int) -> float:
    """Pairs that differ by at most ``share`` of ``bits``, counted through the groups they would meet in."""
    if share < 0 or not len(values):
        return 0.0
    total = 0.0
    for left_out in itertools.combinations(bits, share):
        counts = np.unique(values & _mask(set(bits) - set(left_out)), return_counts=True)[1].astype(float)
        total += float((counts * (counts - 1) / 2).sum()) + len(values) / len(counts)
    return total


def _mask(bits: set[int]) -> np.uint64:
    return np.uint64(sum(1 << b for b in bits))


def divide_bits(sample: np.ndarray, distance: int) -> list[tuple[list[int], int]]:
    """Parts of the 64 bits and the share of ``distance`` that each may differ by, chosen on sampled fingerprints."""
    parts = distance + 1
    varied = _bits(sample).astype(float) if len(sample) else np.zeros((1, BITS))
    centred = varied - varied.mean(axis=0)
    spread = np.sqrt((centred**2).sum(axis=0)) + 1e-9
    alike = np.abs(centred.T @ centred) / np.outer(spread, spread)
    free, division = set(range(BITS)), []
    for k in range(parts):
        size = len(free) // (parts - k)
        part = [min(free, key=lambda b: (alike[b, sorted(free)].sum(), b))]
        free.remove(part[0])
        while len(part) < size:
            part.append(max(free, key=lambda b: (alike[b, part].sum(), -b)))
            free.remove(part[-1])
        division.append(sorted(part))
    best = {0: (0.0, [])}  # differences dealt so far, each part counted with one more than its share
    for part in division:
        step: dict[int, tuple[float, list[int]]] = {}
        costs = [_close_pairs(sample, part, share) if share < 2 else np.inf for share in range(-1, distance + 1)]
        for (dealt, (cost, shares)), (share, more) in itertools.product(best.items(), enumerate(costs, -1)):
            now = dealt + share + 1
            if now <= distance + 1 and cost + more < step.get(now, (np.inf, []))[0]:
                step[now] = (cost + more, [*shares, share])
        best = step
    return [(part, share) for part, share in zip(division, best[distance + 1][1]) if share >= 0]


def _link(values: np.ndarray, ids: np.ndarray, distance: int, bits: list[int]) -> list[np.ndarray]:
    """Links between all values within ``distance`` bits of each other; the values agree outside ``bits``."""
    if len(values) <= DIRECT_GROUP or len(bits) <= distance:
        found = []
        for i in range(len(values) - 1):
            near = np.flatnonzero(np.bitwise_count(values[i + 1 :] ^ values[i]) <= distance) + i + 1
            if len(near):
                found.append(np.stack([np.full(len(near), ids[i]), ids[near]]))
        return found
    found = []
    for k in range(distance + 1):
        part = bits[k :: distance + 1]
        keys = values & _mask(set(part))
        order = np.argsort(keys, kind="stable")
        edges = np.flatnonzero(np.diff(keys[order])) + 1
        rest = [b for b in bits if b not in part]
        for group in np.split(order, edges):
            if len(group) > 1:
                found += _link(values[group], ids[group], distance, rest)
    return found


def _probe(division: list[tuple[list[int], int]], batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A row for each group that a fingerprint may meet its neighbours in."""
    for batch in batches:
        node, values = batch.column(0), batch.column(1).to_numpy().view(np.uint64)
        number = 0
        for bits, share in division:
            for left_out in itertools.combinations(bits, share):
                kept = values & _mask(set(bits) - set(left_out))
                number += 1
                key = mix(mix(kept) + np.uint64(number)).view(np.int64)
                yield pa.RecordBatch.from_arrays([pa.array(key), node, batch.column(1)], ["meet", "node", "fingerprint"])


def _verify(distance: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links within each group; the rows arrive sorted by group."""
    schema = pa.schema([("a", pa.int64()), ("b", pa.int64())])
    held: list[np.ndarray] = []

    def link(rows: np.ndarray) -> Iterator[pa.RecordBatch]:
        edges = np.flatnonzero(np.diff(rows[0])) + 1
        lengths = np.diff([0, *edges, rows.shape[1]])
        starts = np.array([0, *edges])[lengths > 1]
        found = []
        for start, length in zip(starts, lengths[lengths > 1]):
            _, ids, values = rows[:, start : start + length]
            found += _link(values.view(np.uint64), ids, distance, list(range(BITS)))
        if found:
            a, b = np.concatenate(found, axis=1)
            yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], schema=schema)

    for batch in batches:
        rows = np.stack([c.to_numpy() for c in batch.columns])
        edges = np.flatnonzero(np.diff(rows[0])) + 1
        if held and rows.shape[1] and (held[0][0, 0] != rows[0, 0] or len(edges)):
            cut = 0 if held[0][0, 0] != rows[0, 0] else int(edges[0])
            yield from link(np.concatenate([*held, rows[:, :cut]], axis=1))
            held, rows = [], rows[:, cut:]
            edges = np.flatnonzero(np.diff(rows[0])) + 1
        if len(edges):
            yield from link(rows[:, : edges[-1]])
            rows = rows[:, edges[-1] :]
        if rows.shape[1]:
            held.append(rows)
    if held:
        yield from link(np.concatenate(held, axis=1))


def link_fingerprints(nodes: DataFrame, distance: int) -> DataFrame:
    """Pairs ``(a, b)`` of nodes whose fingerprints differ by at most ``distance`` bits.

    ``nodes`` has one row per distinct fingerprint, with the columns ``node``
    and ``fingerprint``. A pair may come more than once.
    """
    sample = nodes.orderBy(F.xxhash64("fingerprint"), "fingerprint").limit(PLAN_SAMPLE).select("fingerprint").toPandas()
    division = divide_bits(sample["fingerprint"].to_numpy(np.int64).view(np.uint64), distance)
    probes = nodes.select("node", "fingerprint").mapInArrow(partial(_probe, division), "meet long, node long, fingerprint long")
    met = probes.repartition("meet").sortWithinPartitions("meet", "node")
    return met.mapInArrow(partial(_verify, distance), "a long, b long")


def near_duplicates(docs: DataFrame, words: int = 3, distance: int = 2) -> DataFrame:
    """Fingerprint and group of every document: ``(doc_id, fingerprint, component_id)``.

    Documents whose fingerprints differ by at most ``distance`` bits are
    linked, and linked documents share the smallest ``doc_id`` that any of
    them reaches. ``fingerprint`` is written as 16 hexadecimal digits. Null
    and blank texts have fingerprint zero and are linked like any other;
    repeated rows come back once each; a null ``doc_id`` takes part but names
    no group unless all members are null. An empty table gives no rows.
    """
    marked = stored(fingerprints(docs, words), "fingerprints")
    nodes = stored(marked.groupBy("fingerprint").agg(F.min("doc_id").alias("node")), "nodes")
    reached = components(link_fingerprints(nodes.where("node is not null"), distance))
    named = nodes.join(reached, "node", "left").select("fingerprint", F.coalesce("component", "node").alias("component_id"))
    return marked.join(named, "fingerprint").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"
    )


def drop_near_duplicates(docs: DataFrame, words: int = 3, distance: int = 2) -> DataFrame:
    """``docs`` with one document left of each group of near duplicates: the one with the smallest ``doc_id``.

    Of rows that repeat a ``doc_id``, one is kept. Rows without a ``doc_id``
    can't be told apart and are all kept.
    """
    groups = near_duplicates(docs.where("doc_id is not null"), words, distance)
    leader = free_name(docs, "leader")
    leaders = groups.where("doc_id = component_id").select(F.col("doc_id").alias(leader)).distinct()
    unnamed = docs.where("doc_id is null")
    return docs.join(leaders, F.col("doc_id") == F.col(leader), "left_semi").dropDuplicates(["doc_id"]).unionByName(unnamed)
