"""Removal of word sequences that already occurred, found through difference-cover anchors.

Runs of ``ANCHOR`` words are hashed only where their position modulo
``PERIOD`` lies in ``COVER``. Any two positions have a shift below
``PERIOD`` that brings both onto the cover, so two equal windows always
share an anchor at the same place inside them. Only windows around an anchor
that occurs twice are extended to their full length and compared.
"""

from __future__ import annotations


import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.arrays import run_hashes, slices, utf8, word_hashes, word_spans
from tidemark.llm.exchange import ASKED, PART_BYTES, answers, in_parts, joined, member, pack

PERIOD = 7
COVER = (1, 2, 4)
LAST = np.iinfo(np.int64).max


class _Words:
    """The hashed words of a part's documents, in the order of their ids."""

    def __init__(self, table: pa.Table, window: int):
        keys = pa.table({"doc_id": table["doc_id"], "size": pa.compute.binary_length(table["text"]), "row": np.arange(len(table))})
        self.table = table.take(keys.sort_by([("doc_id", "ascending"), ("size", "ascending"), ("row", "ascending")])["row"])
        hashes, counts = [], []
        for batch in self.table.select(["text"]).combine_chunks().to_batches():
            for part in slices(batch, "text"):
                data, offsets = utf8(part.column(0))
                starts, ends, firsts = word_spans(data, offsets)
                hashes.append(word_hashes(data, starts, ends))
                counts.append(np.diff(firsts))
        self.hashes = np.concatenate(hashes) if hashes else np.zeros(0, np.uint64)
        self.counts = np.concatenate(counts) if counts else np.zeros(0, np.int64)
        self.firsts = np.cumsum(self.counts) - self.counts
        self.place = np.arange(len(self.hashes)) - np.repeat(self.firsts, self.counts)
        self.left = np.repeat(self.counts, self.counts) - self.place  # words from here to the end of the document
        self.window = window

    def anchors(self) -> tuple[np.ndarray, np.ndarray]:
        """Positions on the cover that begin an anchor, and the anchors' hashes."""
        length = self.window - PERIOD + 1
        at = np.flatnonzero(np.isin(self.place % PERIOD, COVER) & (self.left >= length))
        return at, run_hashes(self.hashes, at, at + length)

    def windows(self, repeated: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Starts and hashes of the full windows that hold one of the ``repeated`` anchors."""
        at, anchors = self.anchors()
        met = np.zeros(len(self.hashes) + PERIOD, np.int32)
        np.add.at(met, (at := at[member(anchors, repeated)]) + 1, -1)
        np.add.at(met, np.maximum(at - PERIOD + 1, 0), 1)
        starts = np.flatnonzero((np.cumsum(met)[: len(self.hashes)] > 0) & (self.left >= self.window))
        return starts, run_hashes(self.hashes, starts, starts + self.window)

    def doc_ids(self) -> np.ndarray:
        return self.table["doc_id"].combine_chunks().fill_null(LAST).to_numpy()


def _repeated_anchors(keys: list[np.ndarray], _: list[np.ndarray]):
    """Each part's anchors that occur at least twice in the corpus; a part lists an anchor it has often two times."""
    values, counts = np.unique(np.concatenate(keys), return_counts=True)
    repeated = values[counts > 1]
    return [(np.unique(own[member(own, repeated)]), np.zeros(0, np.int64)) for own in keys]


def _later_windows(keys: list[np.ndarray], docs: list[np.ndarray]):
    """Each part's windows that occur in another part's document with a smaller id."""
    every, first = np.concatenate(keys), np.concatenate(docs)
    part = np.repeat(np.arange(len(keys)), [len(k) for k in keys])
    order = np.lexsort((part, first, every))
    later = np.zeros(len(every), bool)
    later[order[1:]] = every[order[1:]] == every[order[:-1]]
    edges = np.cumsum([len(k) for k in keys])[:-1]
    return [(own[mark], np.zeros(0, np.int64)) for own, mark in zip(keys, np.split(later, edges))]


def _removed(words: _Words, repeated: np.ndarray, later: np.ndarray) -> np.ndarray:
    """Which words a window covers that occurred before."""
    starts, windows = words.windows(repeated)
    again = np.ones(len(starts), bool)
    again[np.unique(windows, return_index=True)[1]] = False
    starts = starts[again | member(windows, later)]
    edges = np.zeros(len(words.hashes) + 1, np.int32)
    edges[starts] += 1
    edges[starts + words.window] -= 1
    return np.cumsum(edges)[:-1] > 0


def _kept_text(text: str, removed: np.ndarray) -> str:
    """The words that stay; the white space between neighbours that both stay is unchanged."""
    data = np.frombuffer(text.encode(), np.uint8)
    starts, ends, _ = word_spans(data, np.array([0, len(data)]))
    kept = np.concatenate([[False], ~removed, [False]])
    first, last = np.flatnonzero(kept[1:] & ~kept[:-1]), np.flatnonzero(kept[:-1] & ~kept[1:]) - 1
    return b" ".join(data[starts[a] : ends[b]].tobytes() for a, b in zip(first, last)).decode()


def _marked(docs: DataFrame, window: int, part_bytes: int) -> DataFrame:
    """``(text, rest, n_words, n_removed)``: each document with the words left that no earlier window covers."""
    if window < 2 * PERIOD:
        raise ValueError(f"a window must have at least {2 * PERIOD} words")
    parts, buckets = in_parts(docs, part_bytes)
    groups = parts.groupBy("part")

    def ask_anchors(key: tuple, table: pa.Table) -> pa.Table:
        values, counts = np.unique(_Words(table, window).anchors()[1], return_counts=True)
        return pack(key[0].as_py(), buckets, np.repeat(values, np.minimum(counts, 2)))

    def ask_windows(key: tuple, table: pa.Table, answer: pa.Table) -> pa.Table:
        words = _Words(table, window)
        starts, windows = words.windows(np.sort(joined(answer["keys"], np.uint64)))
        values, first = np.unique(windows, return_index=True)
        docs_of = np.repeat(words.doc_ids(), words.counts)[starts[first]]
        return pack(key[0].as_py(), buckets, values, docs_of)

    def remove(table: pa.Table, answer: pa.Table) -> pa.Table:
        words = _Words(table, window)
        kinds = answer["kind"].to_numpy()
        repeated, later = (np.sort(joined(answer["keys"].filter(pa.array(kinds == k)), np.uint64)) for k in (0, 1))
        removed = _removed(words, repeated, later)
        marks = np.split(removed, words.firsts[1:]) if len(words.firsts) else []
        gone = np.array([mark.sum() for mark in marks], np.int64)
        texts = [_kept_text(t.as_py(), mark) if n else t.as_py() for t, mark, n in zip(words.table["text"], marks, gone)]
        return pa.table(
            {"text": pa.array(texts, pa.string()), "rest": words.table["rest"], "n_words": words.counts, "n_removed": gone}
        )

    repeated = answers(groups.applyInArrow(ask_anchors, ASKED), _repeated_anchors, np.int64)
    asked = groups.cogroup(repeated.groupBy("part")).applyInArrow(ask_windows, ASKED)
    later = answers(asked, _later_windows, np.int64)
    told = repeated.withColumn("kind", F.lit(0)).unionByName(later.withColumn("kind", F.lit(1)))
    out = parts.select("text", "rest").schema.add("n_words", "long").add("n_removed", "long")
    return groups.cogroup(told.groupBy("part")).applyInArrow(remove, out)


def repeated_words(docs: DataFrame, window: int = 20, part_bytes: int = PART_BYTES) -> DataFrame:
    """``(doc_id, text, n_words, n_removed)`` with the text that is left of every document.

    A word goes if a window of ``window`` consecutive words covers it whose
    words also occur earlier: in a document with a smaller ``doc_id``, or
    further ahead in the same one. All windows are judged on the given texts,
    not on what is left. Null and blank texts have no words and stay as they
    are. Rows that share a ``doc_id`` count as following one another, shorter
    texts first; a null ``doc_id`` comes after all others.
    """
    return _marked(docs, window, part_bytes).select(F.col("rest.doc_id").alias("doc_id"), "text", "n_words", "n_removed")


def drop_repeated_words(docs: DataFrame, window: int = 20, part_bytes: int = PART_BYTES) -> DataFrame:
    """``docs`` with the same columns and shortened texts; ``n_chars``, where there is one, follows the text."""
    kept = _marked(docs, window, part_bytes)
    columns = [F.col("text") if c == "text" else F.col("rest").getField(c).alias(c) for c in docs.columns]
    out = kept.select(*columns)
    return out.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else out
