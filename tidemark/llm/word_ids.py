"""Token ids of whole columns of texts for tokenizers that treat white space as a mere separator.

A text's ids are those of its words in order, so each distinct word is
encoded once and remembered by its hash. Words of plain Latin letters, digits
and signs go through a merge table with the same ranks, all in one call; the
tokenizer itself encodes the rest.
"""

from __future__ import annotations

import json

import numpy as np
import pyarrow as pa
import tiktoken
from tokenizers import Tokenizer

from tidemark.llm.arrays import ranges, utf8, word_hashes, word_spans
from tidemark.llm.exchange import member

#: Distinct words that are remembered before memory starts afresh.
REMEMBERED_WORDS = 1_000_000
WORD_END, BREAK = 0x1F, 0x0A
_LETTER, _DIGIT, _SIGN, _LEAD, _TRAIL, _ODD = 1, 2, 3, 4, 5, 6


def _kinds() -> np.ndarray:
    """Kind of each UTF-8 byte. Two-byte letters from À to ÿ begin with 0xC3; apostrophes may begin a suffix."""
    kinds = np.full(256, _ODD, np.uint8)
    kinds[0x21:0x7F] = _SIGN
    kinds[[*range(0x41, 0x5B), *range(0x61, 0x7B)]] = _LETTER
    kinds[0x30:0x3A] = _DIGIT
    kinds[0x27] = _ODD
    kinds[0x80:0xC0] = _TRAIL
    kinds[[0x97, 0xB7]] = _ODD  # the signs × and ÷
    kinds[0xC3] = _LEAD
    return kinds


KINDS = _kinds()


def merge_table(path: str) -> tiktoken.Encoding:
    """The vocabulary of a byte-level tokenizer with word ends, as ranks over bytes that close each word with 0x1F."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printable]
    byte = {chr(b): b for b in printable} | {chr(256 + k): b for k, b in enumerate(others)}
    with open(path, encoding="utf-8") as file:
        model = json.load(file)
    special = {t["content"] for t in model["added_tokens"]}
    suffix = model["model"]["end_of_word_suffix"]
    ranks = {
        bytes(byte[c] for c in token.removesuffix(suffix)) + bytes([WORD_END] * token.endswith(suffix)): rank
        for token, rank in model["model"]["vocab"].items()
        if token not in special
    }
    return tiktoken.Encoding("words", pat_str="[^\x1f\n]+\x1f|\n", mergeable_ranks=ranks, special_tokens={})


class WordIds:
    """Encodes columns of texts and remembers the words it has met."""

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        self.merges = merge_table(path)
        self.line_break = self.merges.encode_single_token(bytes([BREAK]))
        self._forget()

    def _forget(self) -> None:
        self.known = np.zeros(0, np.uint64)  # hashes in order, and where each word's ids are
        self.starts, self.lengths = np.zeros(0, np.int64), np.zeros(0, np.int64)
        self.ids = np.zeros(0, np.uint32)

    def encode(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in one array, and where each text's begin, closed by the end."""
        data, offsets = utf8(column)
        starts, ends, firsts = word_spans(data, offsets)
        hashes, first, word = np.unique(word_hashes(data, starts, ends), return_index=True, return_inverse=True)
        if len(self.known) + len(hashes) > REMEMBERED_WORDS:
            self._forget()
        new = first[~member(hashes, self.known)]
        if len(new):
            self._learn(hashes[~member(hashes, self.known)], data, starts[new], ends[new])
        at = np.searchsorted(self.known, hashes)[word]
        lengths = self.lengths[at]
        return self.ids[ranges(self.starts[at], lengths)], np.append(0, np.cumsum(lengths))[firsts]

    def _learn(self, hashes: np.ndarray, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> None:
        kinds = KINDS[data]
        odd = (kinds == _ODD) | ((kinds == _LEAD) ^ (np.append(kinds[1:], 0) == _TRAIL))
        odd[:-1] |= (data[:-1] == ord("<")) & (data[1:] == ord("|"))  # may begin a special token
        before = np.append(0, np.cumsum(odd))
        plain = before[ends] == before[starts]
        lengths = np.zeros(len(hashes), np.int64)
        parts = []
        if plain.any():
            found, lengths[plain] = self._merge(data, starts[plain], ends[plain])
            parts.append(found)
        if not plain.all():
            words = [data[a:b].tobytes().decode() for a, b in zip(starts[~plain], ends[~plain])]
            found = [np.array(e.ids, np.uint32) for e in self.tokenizer.encode_batch_fast(words, add_special_tokens=False)]
            lengths[~plain] = [len(f) for f in found]
            parts += found
        order = np.append(np.flatnonzero(plain), np.flatnonzero(~plain))
        ids, places = np.concatenate(parts), np.empty(len(hashes), np.int64)
        places[order] = len(self.ids) + np.cumsum(lengths[order]) - lengths[order]
        sort = np.argsort(known := np.append(self.known, hashes))
        self.known, self.ids = known[sort], np.append(self.ids, ids)
        self.starts, self.lengths = np.append(self.starts, places)[sort], np.append(self.lengths, lengths)[sort]

    def _merge(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of plain words and how many each has. Letters stay together, signs stay together, digits stand alone."""
        lengths = ends - starts
        text = np.append(data, np.uint8(BREAK))[ranges(starts, lengths + 1)]
        text[np.cumsum(lengths + 1) - 1] = BREAK
        kinds = KINDS[text]
        upper = (text >= 0x41) & (text <= 0x5A) | (kinds == _TRAIL) & (text < 0x9F)
        text[upper] += 0x20
        kinds[(kinds == _LEAD) | (kinds == _TRAIL)] = _LETTER
        kinds[text == BREAK] = 0
        closes = (kinds > 0) & ((kinds != np.append(kinds[1:], 0)) | (kinds == _DIGIT))
        place = np.arange(len(text)) + np.cumsum(closes) - closes
        out = np.full(len(text) + int(closes.sum()), WORD_END, np.uint8)
        out[place] = text
        ids = self.merges.encode_to_numpy(out.tobytes().decode(), disallowed_special=())
        breaks = np.flatnonzero(ids == self.line_break)
        return np.delete(ids, breaks), np.diff(breaks, prepend=-1) - 1
