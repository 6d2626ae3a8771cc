"""Aligning the tokens of two tokenizers over the same texts.

A text is encoded by both. Both token sequences spell the same bytes, so they
can be cut wherever a token of each ends at the same byte. Ends that are
followed by a space-marked token on both sides are anchors: the windows
between them are about a word long, and few of them are new. What a window
looks like depends on its ids alone, so each pair of id tuples is aligned once
and remembered.

How often two ids are linked in a whole corpus is counted by blocks of
documents. A block lists each of its pairs once and gets the pair's count back
once, however many of its documents hold it.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from sentencepiece import SentencePieceProcessor

from tidemark.llm.arrays import mix, ranges, run_hashes, slices, utf8, word_hashes
from tidemark.llm.stored import stored

#: Text that is encoded at once, in bytes, and how many such slices are counted together as a block.
SLICE_BYTES = 700_000
SLICES_IN_BLOCK = 8
#: Bits of a pair's number that hold the id of the second tokenizer.
ID_BITS = 24
SPACE_MARK = "\N{LOWER ONE EIGHTH BLOCK}"
#: How byte-level tokenizers cut a text before they merge bytes.
WORD_PARTS = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"


WHITE = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E), *range(0x1C, 0x20)])


class Vocabulary:
    """The bytes of every token, in one array, and which tokens begin with a space."""

    def __init__(self, tokens: list[bytes]):
        self.lengths = np.array([len(t) for t in tokens], np.int64)
        self.starts = np.cumsum(self.lengths) - self.lengths
        self.data = np.frombuffer(b"".join(tokens), np.uint8)
        self.spaced = np.array([t[:1] == b" " for t in tokens])

    def spell(self, ids: np.ndarray) -> np.ndarray:
        return self.data[ranges(self.starts[ids], self.lengths[ids])]


def byte_level_vocabulary(path: str) -> Vocabulary:
    """Tokens of a byte-level tokenizer file, whose entries stand for bytes by one printable character each."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printable]
    byte = {chr(b): b for b in printable} | {chr(256 + k): b for k, b in enumerate(others)}
    with open(path, encoding="utf-8") as file:
        model = json.load(file)
    tokens = {i: bytes(byte[c] for c in token) for token, i in model["model"]["vocab"].items()}
    tokens |= {t["id"]: t["content"].encode() for t in model["added_tokens"]}
    return Vocabulary([tokens.get(i, b"") for i in range(max(tokens) + 1)])


def piece_vocabulary(model: SentencePieceProcessor) -> Vocabulary:
    """Pieces of a sentencepiece model, with spaces for space marks and single bytes for byte pieces."""
    pieces = [model.id_to_piece(i) for i in range(model.get_piece_size())]
    return Vocabulary([
        bytes([int(p[3:5], 16)]) if model.is_byte(i) else p.replace(SPACE_MARK, " ").encode() for i, p in enumerate(pieces)
    ])


def merge_ranks(path: str) -> tiktoken.Encoding:
    """The tokenizer in a byte-level file as ranks, which encode the same ids faster."""
    vocabulary = byte_level_vocabulary(path)
    ends = vocabulary.starts + vocabulary.lengths
    tokens = [vocabulary.data[lo:hi].tobytes() for lo, hi in zip(vocabulary.starts.tolist(), ends.tolist())]
    with open(path, encoding="utf-8") as file:
        special = {t["id"] for t in json.load(file)["added_tokens"]}
    ranks = {token: i for i, token in enumerate(tokens) if i not in special}
    return tiktoken.Encoding("byte_level", pat_str=WORD_PARTS, mergeable_ranks=ranks, special_tokens={})


def align(a: np.ndarray, a_ends: np.ndarray, b: np.ndarray, b_ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The links of two token sequences that spell the same bytes: a number for each pair whose bytes overlap.

    Also returned: the byte at which each link's overlap ends, and the ends that both sequences share.
    """
    ends = np.union1d(a_ends, b_ends)  # between two of these lies a single token of each side
    of_a, of_b = np.searchsorted(a_ends, ends), np.searchsorted(b_ends, ends)
    shared = ends[(a_ends[of_a] == ends) & (b_ends[of_b] == ends)] if len(ends) else ends
    return (a[of_a].astype(np.int64) << ID_BITS) + b[of_b], ends, shared


def word_starts(data: np.ndarray) -> np.ndarray:
    """Single spaces between two characters that aren't white space.

    Spaces after characters that share their first bytes with white space
    outside ASCII are left out, whatever those characters are.
    """
    at = np.flatnonzero(data == 0x20)
    at = at[(at > 2) & (at + 1 < len(data))]
    at = at[~WHITE[data[at - 1]] & ~WHITE[data[at + 1]]]
    third, second, last = (data[at - n] for n in (3, 2, 1))
    rare = (second == 0xC2) | ((third == 0xE1) & (second == 0x9A)) | ((third == 0xE2) & (second <= 0x81)) | ((third == 0xE3) & (second == 0x80))
    return at[(last < 0x80) | ~rare]


class Decimals:
    """Ids in decimal digits, each followed by one more character."""

    def __init__(self, most: int):
        self.lengths = np.array([len(str(i)) + 1 for i in range(most)], np.int64)
        self.starts = np.cumsum(self.lengths) - self.lengths
        self.data = np.frombuffer(b"".join(b"%d," % i for i in range(most)), np.uint8)

    def write(self, ids: np.ndarray, after: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All ids written one after another with the characters ``after``, and the length of each."""
        lengths = self.lengths[ids]
        text = self.data[ranges(self.starts[ids], lengths)]
        text[np.cumsum(lengths) - 1] = after
        return text, lengths


class Aligner:
    """Encodes columns of texts with two tokenizers and aligns their tokens."""

    def __init__(self, byte_level: str, pieces: str):
        self.first = merge_ranks(byte_level)
        self.second = SentencePieceProcessor(model_file=pieces)
        self.vocabularies = byte_level_vocabulary(byte_level), piece_vocabulary(self.second)
        pieces_of = map(self.second.id_to_piece, range(self.second.get_piece_size()))
        self.whole_words = not any(SPACE_MARK in piece.lstrip(SPACE_MARK) for piece in pieces_of)
        self.decimals = Decimals(max(len(v.lengths) for v in self.vocabularies))

    def _encode(self, data: np.ndarray, edges: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
        """For each tokenizer the ids of all texts and where each text's begin, closed by the end.

        ``data`` holds the texts with a space before each. No token of either
        reaches over the start of a word after a single space, so texts are
        cut there, and each distinct part is encoded once. (Texts with space
        marks of their own are the exception; they can't be spelled back.)
        """
        starts = np.union1d(edges[:-1], word_starts(data)) if self.whole_words else edges[:-1]
        ends = np.append(starts[1:], len(data))[: len(starts)]
        _, one, part = np.unique(word_hashes(data, starts, ends), return_index=True, return_inverse=True)
        parts = [data[lo:hi].tobytes().decode() for lo, hi in zip(starts[one].tolist(), ends[one].tolist())]
        first_parts = np.searchsorted(starts, edges)
        found = []
        for ids in ([self.first.encode_ordinary(p) for p in parts], self.second.encode([p[1:] for p in parts], num_threads=1)):
            lengths = np.array([len(i) for i in ids], np.int64)
            flat = np.fromiter(chain.from_iterable(ids), np.int32, lengths.sum())
            every = flat[ranges((np.cumsum(lengths) - lengths)[part], lengths[part])]
            found.append((every, np.append(0, np.cumsum(lengths[part]))[first_parts]))
        return found

    def _spells(self, ids: np.ndarray, edges: np.ndarray, vocabulary: Vocabulary, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Which texts, of at least one byte, their tokens spell exactly."""
        lengths = np.append(0, np.cumsum(vocabulary.lengths[ids]))[edges]
        right = np.diff(lengths) == np.diff(offsets)
        if not right.any():
            return right
        spelled = vocabulary.spell(ids[ranges(edges[:-1][right], np.diff(edges)[right])])
        sizes = np.diff(offsets)[right]
        wrong = spelled != data[ranges(offsets[:-1][right], sizes)]
        right[right] = np.add.reduceat(wrong, np.cumsum(sizes) - sizes) == 0
        return right

    def _windows(self, sides: list[np.ndarray], ends: list[np.ndarray]) -> list[np.ndarray]:
        """Where each window between anchors begins on both sides, closed by the end.

        Anchors are ends that both sides share, if the next token of both is space-marked or there is none.
        """
        _, *shared = np.intersect1d(*ends, assume_unique=True, return_indices=True)
        opens = [np.append(v.spaced[ids], True)[at + 1] for v, ids, at in zip(self.vocabularies, sides, shared)]
        return [np.append(0, at[opens[0] & opens[1]] + 1) for at in shared]

    def _align_windows(self, sides: list[np.ndarray], first: list[np.ndarray], sizes: list[np.ndarray]) -> dict[str, np.ndarray]:
        """Links, written groups and number of groups of the given windows, one window after another."""
        ids = [side[ranges(at, n)] for side, at, n in zip(sides, first, sizes)]
        ends = [np.cumsum(v.lengths[i]) for v, i in zip(self.vocabularies, ids)]
        close = ends[0][np.cumsum(sizes[0]) - 1]  # the byte at which each window ends
        links, link_ends, shared = align(ids[0], ends[0], ids[1], ends[1])
        group = [np.searchsorted(shared, e) for e in ends]
        # A group's tokens of the first side come before those of the second.
        order = np.argsort(np.append(2 * group[0], 2 * group[1] + 1), kind="stable")
        after = [np.where(np.append(np.diff(g), 1)[: len(g)] > 0, mark, ord(",")) for g, mark in zip(group, b"|;")]
        text, lengths = self.decimals.write(np.concatenate(ids)[order], np.concatenate(after)[order])
        window = np.searchsorted(close, np.concatenate(ends)[order])
        count = len(close)
        return {
            "links": links,
            "n_links": np.bincount(np.searchsorted(close, link_ends), minlength=count),
            "text": text,
            "n_text": np.bincount(window, lengths, count).astype(np.int64),
            "n_groups": np.bincount(np.searchsorted(close, shared), minlength=count),
        }

    def __call__(self, column: pa.Array) -> list[pa.Array]:
        """For each text the columns of ``aligned_tokens`` from ``n_a`` on."""
        raw, offsets = utf8(column)
        filled = np.flatnonzero(np.diff(offsets))
        data = np.insert(raw, offsets[:-1][filled], 0x20)
        edges = np.append(0, np.cumsum(np.diff(offsets)[filled] + 1))
        encoded = self._encode(data, edges)
        right = np.ones(len(filled), bool)
        for (ids, at), vocabulary in zip(encoded, self.vocabularies):
            right &= self._spells(ids, at, vocabulary, data, edges)
        rows = np.zeros(len(column), bool)
        rows[filled[right]] = True
        tokens = [np.diff(at)[right] for _, at in encoded]
        if not rows.any():
            nothing = [pa.array(np.zeros(len(column), np.int64))] * 3
            return [*nothing, pa.array([""] * len(column)), *[pa.array([[]] * len(column), pa.list_(pa.int64()))] * 2]
        sides = [ids[ranges(at[:-1][right], n)] for (ids, at), n in zip(encoded, tokens)]
        bounds = self._windows(sides, [np.cumsum(v.lengths[ids]) for v, ids in zip(self.vocabularies, sides)])
        text_of = np.repeat(np.arange(len(tokens[0])), tokens[0])[bounds[0][:-1]]

        # Windows with the same ids on both sides are aligned once.
        hashes = [run_hashes(mix(ids.astype(np.uint64) + np.uint64(1)), at[:-1], at[1:]) for ids, at in zip(sides, bounds)]
        _, one, window = np.unique(mix(hashes[0]) + hashes[1], return_index=True, return_inverse=True)
        known = self._align_windows(sides, [at[one] for at in bounds], [np.diff(at)[one] for at in bounds])

        def of_windows(values: np.ndarray, sizes: np.ndarray) -> np.ndarray:
            return values[ranges((np.cumsum(sizes) - sizes)[window], sizes[window])]

        def per_text(sizes: np.ndarray, of: np.ndarray = text_of) -> np.ndarray:
            whole = np.zeros(len(column), np.int64)
            whole[rows] = np.bincount(of, sizes, len(tokens[0]))
            return whole

        distinct, links = np.unique(known["links"], return_inverse=True)
        owner = np.repeat(text_of, known["n_links"][window])
        held = np.sort((owner << 32) + of_windows(links, known["n_links"]))
        new = np.flatnonzero(np.diff(held, prepend=-1))
        lists = pa.array(np.append(0, np.cumsum(per_text(None, held[new] >> 32))), pa.int32())
        counts = [pa.array(per_text(n, np.arange(len(n)))) for n in tokens]
        written = of_windows(known["text"], known["n_text"]).tobytes().decode("ascii")
        ends = np.append(0, np.cumsum(per_text(known["n_text"][window]))).tolist()
        return [
            *counts,
            pa.array(per_text(known["n_groups"][window])),
            pa.array([written[lo : max(hi - 1, lo)] for lo, hi in zip(ends, ends[1:])], pa.string()),
            pa.ListArray.from_arrays(lists, pa.array(distinct[held[new] & 0xFFFFFFFF])),
            pa.ListArray.from_arrays(lists, pa.array(np.diff(new, append=len(held)))),
        ]


NUMBERS = ("n_a", "n_b", "n_groups")
LINKED = T.StructType([T.StructField("pairs", T.ArrayType(T.LongType())), T.StructField("times", T.ArrayType(T.LongType()))])


def aligned_tokens(docs: DataFrame, byte_level: str, pieces: str) -> DataFrame:
    """How the tokens of a byte-level tokenizer (A) and a sentencepiece model (B) correspond in each text.

    Columns: ``doc_id``; ``n_a``, ``n_b`` and ``n_groups``; ``groups``, the ids
    between shared ends as ``a1,a2|b1;a3|b2,b3``; ``pairs`` and ``times``, the
    different pairs of ids whose bytes overlap and how often they do; and
    ``block``, which numbers the documents that were encoded together.

    A is given each text with a space before it, as B adds one itself. Null
    and empty texts, and texts that either tokenizer doesn't spell back byte
    by byte, have no tokens. An empty table gives no rows.
    """
    fields = [T.StructField("block", T.LongType()), docs.schema["doc_id"], *[T.StructField(n, T.LongType()) for n in NUMBERS]]
    schema = T.StructType([*fields, T.StructField("groups", T.StringType()), *LINKED.fields])

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner, first = Aligner(byte_level, pieces), TaskContext.get().partitionId() << 32
        parts = (part for batch in batches for part in slices(batch, "text", SLICE_BYTES))
        for n, part in enumerate(parts):
            block = pa.array([first + n // SLICES_IN_BLOCK] * len(part), pa.int64())
            yield pa.RecordBatch.from_arrays([block, part["doc_id"], *aligner(part["text"])], schema.fieldNames())

    return docs.select("doc_id", "text").mapInArrow(encode, schema)


def with_corpus_counts(aligned: DataFrame) -> DataFrame:
    """``aligned`` with what the whole corpus says about each document's links, in place of ``pairs``, ``times`` and ``block``.

    A pair counts once for every document that holds it. ``n_links`` is the
    document's number of links, ``n_best`` how many of them have the highest
    count that their A id has with any B id, and ``count_sum`` adds up the
    counts of all links.
    """
    aligned = stored(aligned, "aligned")
    in_block = aligned.select("block", F.explode("pairs").alias("pair")).groupBy("block", "pair").agg(F.count(F.lit(1)).alias("docs"))
    in_block = stored(in_block, "block_pairs")
    counts = in_block.groupBy("pair").agg(F.sum("docs").alias("count"))
    a_id = F.shiftright("pair", ID_BITS).alias("a_id")
    highest = counts.groupBy(a_id).agg(F.max("count").alias("highest"))
    judged = counts.withColumn("a_id", a_id).join(highest, "a_id").select("pair", "count", (F.col("count") == F.col("highest")).alias("best"))
    answers = in_block.select("block", "pair").join(judged, "pair")
    others = [c for c in aligned.columns if c not in ("block", *LINKED.fieldNames())]
    sums = ["n_links", "n_best", "count_sum"]
    schema = T.StructType([*[aligned.schema[c] for c in others], *[T.StructField(s, T.LongType()) for s in sums]])

    def add_up(documents: pa.Table, found: pa.Table) -> pa.Table:
        documents, found = documents.combine_chunks(), found.sort_by("pair")
        pairs = documents["pairs"].combine_chunks()
        times = np.append(0, documents["times"].combine_chunks().flatten().to_numpy())
        at = np.searchsorted(found["pair"].to_numpy(), pairs.flatten().to_numpy())
        edges = np.append(0, np.cumsum(pairs.value_lengths().to_numpy()))
        each = [np.ones(len(at), np.int64), found["best"].to_numpy().astype(np.int64)[at], found["count"].to_numpy()[at]]
        totals = [np.cumsum(times * np.append(0, values))[edges] for values in each]
        return pa.table([*[documents[c] for c in others], *[pa.array(np.diff(t)) for t in totals]], names=schema.fieldNames())

    return aligned.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(add_up, schema)
