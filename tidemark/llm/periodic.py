"""Finding stretches of text that repeat themselves, word by word, with a fixed period.

A run of period q is a longest stretch in which words q apart are equal. The
text is cut into blocks of 1, 2, 4, ... words. Each finished block is a
catcher: it watches the words that follow for its own repeat, at the
distances for which some block of its size lies wholly inside the first half
of every square (a stretch said twice). A catch is followed word by word, to
both sides, until the comparison fails. What holds for at least one period is
a square, and squares of one period that overlap merge into one run.

All catchers of a size, in all texts of a slice, watch a distance together,
so the work is a few array steps per distance. A block is compared with about
twice its own length of text, which adds up to some n log n comparisons for n
words. Blocks are compared by 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from tidemark.llm.arrays import mix, ranges, slices, utf8, word_hashes, word_spans

RUN = T.StructType([T.StructField(name, T.LongType()) for name in ("start", "length", "period")])
#: Words compared at once when a catch is followed.
STRIDE = 32
_PAIR = np.uint64(0x9E3779B97F4A7C15)


def watched_distances(size: int, longest: int, min_length: int) -> np.ndarray:
    """The periods whose squares are caught by blocks of ``size`` words, up to half of the ``longest`` text.

    Words must equal those a period later for one period at least, and long
    enough for a run of ``min_length``. A stretch of 2 * size - 1 words always
    holds a whole block of that size; the largest such size is taken.
    """
    periods = np.arange(1, min(4 * size + min_length, longest // 2 + 1))
    equal = np.maximum(periods, min_length - periods)
    return periods[(equal >= 2 * size - 1) & (equal < 4 * size - 1)]


def _catches(blocks: np.ndarray, size: int, starts: np.ndarray, ends: np.ndarray, periods: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where blocks repeat a period later inside their own text: ``(start, period)``, in order of period and start.

    ``ends`` holds the end of each block's text.
    """
    found = []
    if len(periods) <= len(starts):
        for period in periods.tolist():
            at = starts[: np.searchsorted(starts, len(blocks) - period)]
            at = at[blocks[at] == blocks[at + period]]
            found.append((at, np.full(len(at), period)))
    else:
        for start in starts.tolist():
            within = periods[: np.searchsorted(periods, len(blocks) - start)]
            within = within[blocks[start + within] == blocks[start]]
            found.append((np.full(len(within), start), within))
    if not found:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    at, period = (np.concatenate(part) for part in zip(*found))
    inside = at + period + size <= ends[np.searchsorted(starts, at)]
    at, period = at[inside], period[inside]
    order = np.lexsort((at, period))
    return at[order], period[order]


def _follow(words: np.ndarray, at: np.ndarray, period: np.ndarray, step: int) -> np.ndarray:
    """For how many words from ``at`` on, going by ``step``, each word equals the one ``period`` later."""
    length, active = np.zeros(len(at), np.int64), np.arange(len(at))
    while len(active):
        here = (at[active] + step * length[active])[:, None] + step * np.arange(STRIDE)
        there = here + period[active][:, None]
        same = (here >= 0) & (there < len(words))
        same &= words[np.where(same, here, 0)] == words[np.where(same, there, 0)]
        whole = same.all(axis=1)
        length[active] += np.where(whole, STRIDE, same.argmin(axis=1))
        active = active[whole]
    return length


def _explained(runs: np.ndarray, start: np.ndarray, period: np.ndarray, size: int) -> np.ndarray:
    """Which catches lie in a known run whose period divides theirs, and so are that run again."""
    if not len(runs):
        return np.zeros(len(start), bool)
    runs = runs[np.lexsort((-runs[:, 2], runs[:, 0]))]  # of equal runs, the last has the smallest period
    ends = runs[:, 0] + runs[:, 1]
    farthest = np.maximum.accumulate(ends)
    best = np.maximum.accumulate(np.where(ends == farthest, np.arange(len(ends)), 0))
    run = best[np.maximum(np.searchsorted(runs[:, 0], start, "right") - 1, 0)]
    return (runs[run, 0] <= start) & (start + period + size <= ends[run]) & (period % runs[run, 2] == 0)


def find_runs(words: np.ndarray, edges: np.ndarray, min_length: int) -> np.ndarray:
    """``(start, length, period)`` of every run in texts of 64-bit words, by start and period.

    ``edges`` holds the word at which each text begins, closed by the end.
    Starts count from the first word of all.
    """
    # A value that occurs nowhere else stands between texts, so that no run crosses them.
    lengths = np.diff(edges)
    first = edges[:-1] + np.arange(len(lengths))
    line = mix(np.arange(len(words) + len(lengths), dtype=np.uint64) + np.uint64(2**63))
    line[ranges(first, lengths)] = words
    runs, blocks, size, longest = np.zeros((0, 3), np.int64), line, 1, int(lengths.max(initial=0))
    while size <= longest // 2:
        periods = watched_distances(size, longest, min_length)
        if len(periods):
            long_enough = np.flatnonzero(lengths >= max(min_length, 2 * periods[0]))
            begin = -(-first[long_enough] // size) * size
            end = first[long_enough] + lengths[long_enough]
            count = np.maximum((end - begin) // size, 0)
            starts = np.repeat(begin, count) + size * ranges(np.zeros(len(count), np.int64), count)
            start, period = _catches(blocks, size, starts, np.repeat(end, count), periods)
            new = ~_explained(runs, start, period, size)
            start, period = start[new], period[new]
            # Neighbouring blocks that repeat at one distance are one catch.
            opens = np.ones(len(start), bool)
            opens[1:] = (np.diff(start) != size) | (np.diff(period) != 0)
            head = np.flatnonzero(opens)
            tail = np.append(head[1:], len(start))[: len(head)] - 1
            left = _follow(line, start[head] - 1, period[head], -1)
            right = _follow(line, start[tail] + size, period[head], 1)
            equal = start[tail] + size + right - (start[head] - left)
            caught = np.stack([start[head] - left, equal + period[head], period[head]], axis=1)
            runs = np.concatenate([runs, caught[(equal >= period[head]) & (caught[:, 1] >= min_length)]])
        blocks = mix(blocks[:-size] * _PAIR + blocks[size:])
        size *= 2
    # A run is also caught at multiples of its period; the smallest one counts.
    runs = runs[np.lexsort((runs[:, 2], runs[:, 1], runs[:, 0]))]
    runs = runs[np.append(True, (np.diff(runs[:, :2], axis=0) != 0).any(axis=1))[: len(runs)]]
    runs = runs[np.lexsort((runs[:, 2], runs[:, 0]))]
    runs[:, 0] -= np.searchsorted(first, runs[:, 0], "right") - 1
    return runs


def _joined_words(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, edges: np.ndarray, kept: np.ndarray) -> pa.Array:
    """The kept words of every text, joined by single spaces."""
    before = np.append(0, np.cumsum(kept))[edges]
    starts, lengths = starts[kept], (ends - starts)[kept] + 1
    text = np.append(data, np.uint8(0x20))[ranges(starts, lengths)]
    close = np.append(0, np.cumsum(lengths))
    text[close[1:] - 1] = 0x20
    last = np.zeros(len(text), bool)
    last[close[before[1:][np.diff(before) > 0]] - 1] = True  # the space after a text's last word
    offsets = close[before] - np.append(0, np.cumsum(np.diff(before) > 0))
    joined = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(edges) - 1, [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(text[~last])])
    return joined.cast(pa.large_string()).cast(pa.string())


def periodic_runs(docs: DataFrame, min_length: int = 12) -> DataFrame:
    """``(doc_id, n_words, runs, collapsed)`` for every row of ``docs``.

    ``runs`` lists every run of at least ``min_length`` words that says its
    period twice or more, by start and period; a stretch with several periods
    counts with its smallest. ``collapsed`` is the text with each run cut to
    its first period, its words joined by single spaces. Words are runs of
    characters other than ASCII white space. A null or empty text has no
    words, no runs and an empty ``collapsed``. Rows are handled one by one,
    so repeated ids or null ids don't matter; an empty table gives no rows.
    """
    schema = T.StructType(
        [docs.schema["doc_id"], T.StructField("n_words", T.LongType()), T.StructField("runs", T.ArrayType(RUN)), T.StructField("collapsed", T.StringType())]
    )

    def of_slice(part: pa.RecordBatch) -> pa.RecordBatch:
        data, offsets = utf8(part["text"])
        starts, ends, edges = word_spans(data, offsets)
        runs = find_runs(word_hashes(data, starts, ends), edges, min_length)
        again = np.zeros(len(starts) + 1, np.int64)  # how many runs say each word again
        np.add.at(again, runs[:, 0] + runs[:, 2], 1)
        np.add.at(again, runs[:, 0] + runs[:, 1], -1)
        kept = np.cumsum(again[:-1]) == 0
        bounds = np.searchsorted(runs[:, 0], edges)
        runs[:, 0] -= np.repeat(edges[:-1], np.diff(bounds))
        found = pa.StructArray.from_arrays([pa.array(np.ascontiguousarray(c)) for c in runs.T], RUN.fieldNames())
        columns = [part["doc_id"], pa.array(np.diff(edges)), pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), found)]
        return pa.RecordBatch.from_arrays([*columns, _joined_words(data, starts, ends, edges, kept)], schema.fieldNames())

    def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from map(of_slice, slices(batch, "text"))

    return docs.select("doc_id", "text").mapInArrow(of_batches, schema)
