"""Removal of long byte strings that occur more than once, with run-length BWT indexes.

Every string of the given length is filed under the smallest hash among the
shorter runs inside it, so equal strings meet under one key however the texts
around them differ. Neighbouring strings with the same key form a segment.
Segments that recur whole are settled by their hash; only where different
segments share a key are they brought together and indexed: a run-compressed
Burrows-Wheeler transform keeps the text positions at the ends of its runs,
the common prefixes with the neighbouring suffixes are computed there alone,
and streaming through the text fills in all others, since along a run they
shrink by one with each byte. Keys with too much text for an index are settled
by hashes of their strings, which are spread over all buckets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.arrays import byte_values, mix, ranges, run_hashes, slices, utf8
from tidemark.llm.exchange import ANSWERED, ASKED, PART_BYTES, answers, in_parts, member, pack, unpack

#: Length of the hashed runs inside a string, as a part of its own. Longer runs bring fewer segments together.
RUN_SHARE = 0.75
WHOLE, SENT, HASHED = 1, 2, 4
#: Text that is indexed at once, in bytes. A key with more text is settled by hashes of its strings.
INDEX_BYTES = 2_000_000


class _Segments:
    """Runs of neighbouring strings with the same key, in a part's texts.

    ``inner`` also finds segments that hold their key twice and so may repeat themselves.
    """

    def __init__(self, table: pa.Table, length: int, inner: bool = False):
        self.length, self.run = length, int(length * RUN_SHARE)
        self.data, found, base, edges = [], [], 0, [np.zeros(1, np.int64)]
        for batch in table.select(["text"]).combine_chunks().to_batches():
            for part in slices(batch, "text"):
                data, offsets = utf8(part.column(0))
                found.append(self._of(data, offsets, base, inner))
                self.data.append(data)
                edges.append(offsets[1:] + base)
                base += len(data)
        self.edges = np.concatenate(edges)  # of the texts
        self.keys, self.contents, self.starts, self.counts, self.inner = (np.concatenate(c) for c in zip(*found))

    def _of(self, data: np.ndarray, offsets: np.ndarray, base: int, inner: bool) -> tuple[np.ndarray, ...]:
        n, width = len(data) - self.length + 1, self.length - self.run + 1
        if n < 1:
            return tuple(np.zeros(0, kind) for kind in (np.uint64, np.uint64, np.int64, np.int64, bool))
        values, at = byte_values(data), np.arange(len(data) - self.run + 1)
        hashes = run_hashes(values, at, at + self.run)
        blocks = np.full(-(-len(hashes) // width) * width, np.uint64(2**64 - 1))
        blocks[: len(hashes)] = hashes
        blocks = blocks.reshape(-1, width)
        ahead = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
        least = np.minimum(ahead[:n], np.minimum.accumulate(blocks, axis=1).ravel()[width - 1 : width - 1 + n])
        inside = np.zeros(n + 1, np.int32)  # strings that don't cross the end of a text
        sizes = np.diff(offsets)
        np.add.at(inside, offsets[:-1][sizes >= self.length], 1)
        np.add.at(inside, (offsets[1:] - self.length + 1)[sizes >= self.length], -1)
        inside = np.cumsum(inside)[:-1] > 0
        first = inside & np.append(True, (least[1:] != least[:-1]) | ~inside[:-1])
        since = np.arange(n) - np.maximum.accumulate(np.where(first, np.arange(n), 0))
        starts = np.flatnonzero(inside & (since % width == 0))
        counts = np.diff(np.append(np.cumsum(inside)[starts] - 1, inside.sum()))
        twice = np.zeros(len(starts), bool)
        if inner and len(starts):
            spans = counts + width - 1
            same = hashes[ranges(starts, spans)] == np.repeat(least[starts], spans)
            twice = np.add.reduceat(same.astype(np.int32), np.cumsum(spans) - spans) > 1
        return mix(least[starts]), run_hashes(values, starts, starts + counts + self.length - 1), starts + base, counts, twice

    def text(self) -> np.ndarray:
        return np.concatenate(self.data) if self.data else np.zeros(0, np.uint8)


def _settled(keys: list[np.ndarray], contents: list[np.ndarray], most: int):
    """What each part must know of its segments: that they recur whole, or that their text is needed.

    Keys with more than ``most`` different segments need the hashes of their strings instead of text.
    """
    key, content = np.concatenate(keys), np.concatenate(contents)
    order = np.lexsort((content, key))
    new_key = np.append(True, key[order][1:] != key[order][:-1])
    new = new_key | np.append(True, content[order][1:] != content[order][:-1])
    group, kind = np.cumsum(new_key) - 1, np.cumsum(new) - 1
    kinds = np.bincount(group, new)
    wanted = np.where(kinds > most, HASHED, np.where(kinds > 1, SENT, 0))
    status = np.zeros(len(key), np.int64)
    status[order] = WHOLE * (np.bincount(kind)[kind] > 1) + wanted[group] * new
    for own, part in zip(contents, np.split(status, np.cumsum([len(k) for k in keys])[:-1])):
        yield own[part > 0], part[part > 0]


def _suffixes(text: np.ndarray) -> np.ndarray:
    """Order of all suffixes of a text whose values below zero are all different.

    Suffixes are ordered by twice as many values in each round, and only those
    that are still tied are sorted again.
    """
    n = len(text)
    order = np.argsort(text, kind="stable")
    place = np.arange(n)
    first = np.maximum.accumulate(np.where(np.append(True, np.diff(text[order]) != 0), place, 0))
    rank, step, tied = np.zeros(2 * n, np.int64), 1, place  # no suffix is as long as n, so ranks beyond the end don't matter
    rank[order] = first + 1
    while len(tied := tied[_shared(rank[order[tied]])]):
        own = order[tied]
        key = rank[own] * (n + 1) + rank[own + step]
        sort = np.argsort(key, kind="stable")
        order[tied], key = own[sort], key[sort]
        rank[order[tied]] = np.maximum.accumulate(np.where(np.append(True, np.diff(key) != 0), tied, 0)) + 1
        step = min(2 * step, n)
    return order


def _shared(ranks: np.ndarray) -> np.ndarray:
    """Which of some ranks in order are not alone."""
    same = ranks[1:] == ranks[:-1]
    return np.append(same, False) | np.append(False, same)


def _common(values: np.ndarray, a: np.ndarray, b: np.ndarray, most: int) -> np.ndarray:
    """Length of the common prefix of the suffixes at ``a`` and ``b``, up to ``most``, by halving."""
    low, high = np.zeros(len(a), np.int64), np.minimum(most, len(values) - np.maximum(a, b))
    while (open_ := low < high).any():
        middle = (low + high + 1) // 2
        same = run_hashes(values, a, a + middle) == run_hashes(values, b, b + middle)
        low, high = np.where(open_ & same, middle, low), np.where(open_ & ~same, middle - 1, high)
    return low


def matching_statistics(text: np.ndarray, most: int) -> np.ndarray:
    """For each position, how many values from there on also occur from another position.

    Values below zero end the pieces of the text and are all different; no
    piece is longer than ``most``.
    """
    order = _suffixes(text)
    before = text[order - 1]
    values = mix(text.astype(np.uint64) + np.uint64(0x9E3779B97F4A7C15))
    run_edge = np.append(True, before[1:] != before[:-1]) | (order == 0) | np.roll(order == 0, 1)
    run_edge[0] = True
    found = np.zeros(len(text), np.int64)
    # Once with the suffix before, sampled where runs begin, and once with the suffix after, sampled where they end.
    for own, other in ((slice(1, None), slice(None, -1)), (slice(None, -1), slice(1, None))):
        edge, sampled = run_edge[1:], np.full(len(text), -1, np.int64)
        a, b = order[own][edge], order[other][edge]
        sampled[a] = _common(values, a, b, most) + a
        sampled[order[0 if own.start else -1]] = order[0 if own.start else -1]  # has no neighbour on this side
        last = np.maximum.accumulate(np.where(sampled >= 0, np.arange(len(text)), 0))
        found = np.maximum(found, sampled[last] - np.arange(len(text)))
    return found


def _recurring(text: np.ndarray, sizes: np.ndarray, length: int) -> np.ndarray:
    """Which positions of the segments' joined text begin a string that also begins elsewhere in it."""
    joined = np.insert(text.astype(np.int64), np.cumsum(sizes), -1 - np.arange(len(sizes)))
    return np.delete(matching_statistics(joined, int(sizes.max())) >= length, np.cumsum(sizes) + np.arange(len(sizes)))


def _string_hashes(segments: _Segments, text: np.ndarray, chosen: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where the strings of some segments begin, and their hashes."""
    at, found = ranges(segments.starts[chosen], segments.counts[chosen]), []
    for lo in range(0, len(at), INDEX_BYTES):
        some = at[lo : lo + INDEX_BYTES]
        base = some.min()
        values = byte_values(text[base : some.max() + segments.length])
        found.append(run_hashes(values, some - base, some - base + segments.length))
    return at, np.concatenate([np.zeros(0, np.uint64), *found])


def _repeated(table: pa.Table) -> pa.Table:
    """A bucket's answers: the hashes of each part's strings that occur more than once, marked by -1."""
    keys, counts = unpack(table["keys"], np.uint64), unpack(table["contents"], np.uint8)
    every, at = np.unique(np.concatenate(keys), return_inverse=True)
    again = (np.bincount(at, np.concatenate(counts)) > 1)[at]
    own = [k[a] for k, a in zip(keys, np.split(again, np.cumsum([len(k) for k in keys])[:-1]))]
    facts = [np.full(len(k), -1, np.int64).tobytes() for k in own]
    return pa.table({"part": table["part"], "keys": pa.array([k.tobytes() for k in own], pa.binary()), "facts": pa.array(facts, pa.binary())})


def _indexed(length: int, table: pa.Table) -> pa.Table:
    """A bucket's answers: for each segment's content, the ranges of strings in it that recur."""
    keys, contents, sizes = (unpack(table[c], t) for c, t in (("keys", np.uint64), ("contents", np.uint64), ("sizes", np.int64)))
    part = np.repeat(table["part"].to_numpy(), [len(k) for k in keys])
    key, content, size = np.concatenate(keys), np.concatenate(contents), np.concatenate(sizes)
    text = np.concatenate(unpack(table["text"], np.uint8))
    order = np.argsort(key, kind="stable")
    starts = np.cumsum(size) - size
    groups = np.split(order, np.flatnonzero(np.diff(key[order])) + 1)
    rows, held, room = [], [], 0
    for number, group in enumerate(groups):
        held.append(group)
        room += size[group].sum()
        if room < INDEX_BYTES and number + 1 < len(groups) and size[groups[number + 1]].sum() < INDEX_BYTES:
            continue
        own = np.concatenate(held)
        again = _recurring(text[ranges(starts[own], size[own])], size[own], length)
        edges = np.diff(np.concatenate([[0], again.astype(np.int8), [0]]))
        lo, hi = np.flatnonzero(edges == 1), np.flatnonzero(edges == -1)
        ends = np.cumsum(size[own])
        segment = np.searchsorted(ends, lo, "right")
        rows.append((part[own][segment], content[own][segment], (lo - (ends - size[own])[segment]) << 32 | (hi - lo)))
        held, room = [], 0
    part, content, found = (np.concatenate(c) for c in zip(*rows))
    parts = np.unique(part)
    return pa.table(
        {
            "part": pa.array(parts, pa.int32()),
            "keys": pa.array([content[part == p].tobytes() for p in parts], pa.binary()),
            "facts": pa.array([found[part == p].tobytes() for p in parts], pa.binary()),
        }
    )


def _by_content(answer: pa.Table, kind: int) -> tuple[np.ndarray, np.ndarray]:
    """Contents in order, with their facts."""
    own = answer.filter(pa.compute.equal(answer["kind"], kind)) if "kind" in answer.column_names else answer
    contents = np.concatenate([np.zeros(0, np.uint64), *unpack(own["keys"], np.uint64)])
    facts = np.concatenate([np.zeros(0, np.int64), *unpack(own["facts"], np.int64)])
    order = np.argsort(contents, kind="stable")
    return contents[order], facts[order]


def _removed(segments: _Segments, answer: pa.Table) -> Iterator[np.ndarray]:
    """Which bytes of all texts a recurring string covers."""
    contents, status = _by_content(answer, 0)
    lo, hi = np.searchsorted(contents, segments.contents), np.searchsorted(contents, segments.contents, "right")
    whole = np.zeros(len(lo), bool)
    whole[lo < hi] = status[lo[lo < hi]] & WHOLE > 0
    hashed = np.isin(segments.contents, contents[status & HASHED > 0]) & ~whole
    contents, found = _by_content(answer, 1)
    repeated, contents, found = contents[found < 0], contents[found >= 0], found[found >= 0]
    lo = np.searchsorted(contents, segments.contents)
    many = np.where(whole, 0, np.searchsorted(contents, segments.contents, "right") - lo)
    found = found[ranges(lo, many)]
    starts = np.append(segments.starts[whole], np.repeat(segments.starts, many) + (found >> 32))
    counts = np.append(segments.counts[whole], found & 0xFFFFFFFF)
    if hashed.any():
        at, hashes = _string_hashes(segments, segments.text(), hashed)
        at = at[member(hashes, repeated)]
        starts, counts = np.append(starts, at), np.append(counts, np.ones(len(at), np.int64))
    marks = np.zeros(segments.edges[-1] + 1, np.int32)
    np.add.at(marks, starts, 1)
    np.add.at(marks, starts + counts + segments.length - 1, -1)
    return np.cumsum(marks)[:-1] > 0


def without_repeats(docs: DataFrame, length: int = 400, part_bytes: int = PART_BYTES, index_bytes: int = INDEX_BYTES) -> DataFrame:
    """``(doc_id, n_bytes, removed, kept)`` of every row: the removed spans and the UTF-8 bytes that stay.

    A byte goes if a string of ``length`` bytes covers it that also begins at
    any other place of the corpus, the same text included; every copy goes.
    Strings are judged on the given texts and don't cross from one to another.
    ``removed`` lists the longest spans as start and length. Null texts are
    empty; texts below ``length`` bytes stay whole. Rows that repeat a text
    remove one another.
    """
    parts, buckets = in_parts(docs.select("doc_id", "text"), part_bytes)
    groups = parts.groupBy("part")

    def ask(key: tuple, table: pa.Table) -> pa.Table:
        segments = _Segments(table, length)
        order = np.lexsort((segments.contents, segments.keys))
        keys, contents = segments.keys[order], segments.contents[order]
        kept = np.ones(len(keys), bool)
        kept[2:] = (keys[2:] != keys[:-2]) | (contents[2:] != contents[:-2])  # two copies tell as much as more
        return pack(key[0].as_py(), buckets, keys[kept], contents[kept])

    def send(key: tuple, table: pa.Table, answer: pa.Table) -> pa.Table:
        segments = _Segments(table, length, inner=True)
        contents, status = _by_content(answer, 0)
        first = np.unique(segments.contents, return_index=True)[1]
        hashed = first[np.isin(segments.contents[first], contents[status & HASHED > 0])]
        repeating = segments.inner[first] & ~np.isin(segments.contents[first], contents)
        first = first[repeating | np.isin(segments.contents[first], contents[status & SENT > 0])]
        first = first[np.argsort(segments.keys[first], kind="stable")]
        out, text = pack(key[0].as_py(), buckets, segments.keys[first], segments.contents[first]), segments.text()
        sizes = np.split(segments.counts[first] + length - 1, np.cumsum([len(k) for k in unpack(out["keys"], np.uint64)]))
        starts = np.split(segments.starts[first], np.cumsum([len(k) for k in unpack(out["keys"], np.uint64)]))
        out = out.append_column("sizes", pa.array([s.astype(np.int64).tobytes() for s in sizes[: len(out)]], pa.binary()))
        texts = [text[ranges(a, s)].tobytes() for a, s in zip(starts[: len(out)], sizes)]
        out = out.rename_columns(["bucket", "part", "keys", "contents", "sizes"]).append_column("text", pa.array(texts, pa.binary()))
        strings, many = np.unique(_string_hashes(segments, text, hashed)[1], return_counts=True)
        asked = pack(key[0].as_py(), buckets, strings, np.minimum(many, 2).astype(np.uint8))
        nothing = pa.array([b""] * len(asked), pa.binary())
        spread = pa.array(asked["bucket"].to_numpy() + buckets, pa.int32())  # buckets of their own
        return pa.concat_tables([out, pa.table([spread, asked["part"], asked["keys"], asked["facts"], nothing, nothing], out.column_names)])

    def settle(key: tuple, table: pa.Table) -> pa.Table:
        return _indexed(length, table) if key[0].as_py() < buckets else _repeated(table)

    def remove(table: pa.Table, answer: pa.Table) -> pa.Table:
        segments = _Segments(table, length)
        gone, text = _removed(segments, answer), segments.text()
        spans, kept = [], []
        for lo, hi in zip(segments.edges, segments.edges[1:]):
            edges = np.flatnonzero(np.diff(np.concatenate([[False], gone[lo:hi], [False]]).astype(np.int8)))
            spans.append([{"start": int(a), "length": int(b - a)} for a, b in edges.reshape(-1, 2)])
            kept.append(text[lo:hi][~gone[lo:hi]].tobytes() if spans[-1] else text[lo:hi].tobytes())
        span = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64())]))
        columns = [table["doc_id"], np.diff(segments.edges), pa.array(spans, span), pa.array(kept, pa.binary())]
        return pa.table(dict(zip(["doc_id", "n_bytes", "removed", "kept"], columns)))

    most = index_bytes // (2 * length - int(length * RUN_SHARE))  # no segment is longer than that
    told = answers(groups.applyInArrow(ask, ASKED), lambda keys, facts: list(_settled(keys, facts, most)), np.uint64)
    sent = groups.cogroup(told.groupBy("part")).applyInArrow(
        send, "bucket int, part int, keys binary, contents binary, sizes binary, text binary"
    )
    found = sent.groupBy("bucket").applyInArrow(settle, ANSWERED)
    both = told.withColumn("kind", F.lit(0)).unionByName(found.withColumn("kind", F.lit(1)))
    return groups.cogroup(both.groupBy("part")).applyInArrow(
        remove, "doc_id long, n_bytes long, removed array<struct<start: long, length: long>>, kept binary"
    )
