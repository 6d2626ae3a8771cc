"""Language-model scores from a hashed maximum-entropy model.

A token's probability is that of its class in context times that of the token
within its class, and both follow hashed features of the three tokens before
it: the last word, the last two classes, and, skipping the last, the two
classes before. The class comes from a softmax. Within a class, the leading
bits of a token's hash lead through a binary tree; each turn is a logistic
choice that starts from the tokens counted on either side and shifts with the
same features. The few tokens that share a leaf follow their smoothed counts,
and unseen tokens share one place in each leaf. Tasks update the weights on
their own documents by gradient steps, and the updates of all tasks are
averaged by how often each feature was seen.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.llm.arrays import lower_ascii, mix, slices, utf8, word_hashes, word_spans
from tidemark.llm.exchange import PART_BYTES, in_parts, pack, unpack
from tidemark.llm.stored import stored

#: Powers of two, as are the rows of turns below, so that the low bits of a hash choose among them.
CLASSES, FEATURES = 64, 4096
#: Turns of the tree in each class, and its leaves.
TURNS = 10
LEAVES = 1 << TURNS
#: Rows of weights for the turns; each of their cells serves some pairs of a feature and a turn.
TURN_ROWS = 4096
ROWS = FEATURES + 1 + TURN_ROWS
#: Words of up to three bytes fall into classes of their own; longer ones go by their last two bytes.
SHORT_CLASSES = 15
END = np.uint64(0x454E44)
#: Passes in which all training documents are seen once between them, with the weights averaged after each.
ROUNDS = 2
BATCH, RATE = 8_192, 0.2
#: Tokens whose turns are learned from at once, and the weight of the starting point against them.
TURN_BATCH, HOLD = 32_768, 4.0
#: Tasks whose updates are added up together before the sums meet.
LOTS = 64


@dataclass
class Tokens:
    """Hash and class of every token of some texts, each text closed by an end token."""

    hashes: np.ndarray
    classes: np.ndarray
    edges: np.ndarray  # first token of each text, closed by the total

    @staticmethod
    def of(column: pa.Array) -> Tokens:
        data, offsets = utf8(column)
        data = lower_ascii(data)
        starts, ends, firsts = word_spans(data, offsets)
        tail = data[ends - 1].astype(np.uint64) * np.uint64(256) + data[np.maximum(ends - 2, starts)]
        words = word_hashes(data, starts, ends)
        long = mix(tail) % np.uint64(CLASSES - SHORT_CLASSES - 1)
        short = words % np.uint64(SHORT_CLASSES) + np.uint64(CLASSES - SHORT_CLASSES - 1)
        edges = firsts + np.arange(len(firsts))
        place = np.arange(len(words)) + np.repeat(np.arange(len(column)), np.diff(firsts))
        hashes, classes = np.full(edges[-1], END), np.full(edges[-1], CLASSES - 1, np.int64)
        hashes[place], classes[place] = words, np.where(ends - starts > 3, long, short)
        return Tokens(hashes, classes, edges)

    def contexts(self) -> np.ndarray:
        """Hashes of the three features before each token."""
        before = np.arange(len(self.hashes)) - np.repeat(self.edges[:-1], np.diff(self.edges))
        past = [np.where(before >= k, np.roll(self.classes, k), CLASSES).astype(np.uint64) for k in (1, 2, 3)]
        word = np.where(before >= 1, np.roll(self.hashes, 1), np.uint64(0))
        pair, skip = past[0] * np.uint64(128) + past[1], past[1] * np.uint64(128) + past[2] + np.uint64(1 << 20)
        return np.stack([mix(f + np.uint64(1)) for f in (word, pair, skip)])

    def leaves(self) -> np.ndarray:
        """The leaf of each token, numbered through all classes."""
        return leaf(self.hashes, self.classes)


def leaf(hashes: np.ndarray, classes: np.ndarray) -> np.ndarray:
    return classes * LEAVES + (hashes >> np.uint64(64 - TURNS)).astype(np.int64)


def starting_odds(sizes: np.ndarray) -> np.ndarray:
    """Log odds of the second side at each turn of each class's tree, from the sizes of all leaves."""
    odds, level = np.zeros((CLASSES, LEAVES), np.float32), sizes.reshape(CLASSES, LEAVES)
    for turn in reversed(range(TURNS)):
        odds[:, 1 << turn : 2 << turn] = np.log(level[:, 1::2] / level[:, ::2])
        level = level[:, ::2] + level[:, 1::2]
    return odds.ravel()


_TURN = np.arange(TURNS)
#: For each leaf and turn: the number of the turn's node, its hash, and the side taken there as 1 or -1.
_NODES = (np.arange(CLASSES * LEAVES) // LEAVES * LEAVES)[:, None] + (1 << _TURN) + (np.arange(CLASSES * LEAVES)[:, None] % LEAVES >> (TURNS - _TURN))
_NODE_HASHES = mix(_NODES.astype(np.uint64) + np.uint64(1)).astype(np.uint32)
_SIDES = ((np.arange(LEAVES)[:, None] >> (TURNS - 1 - _TURN) & 1) * 2 - 1).astype(np.float32)


def _turns(weights: np.ndarray, odds: np.ndarray, contexts: np.ndarray, leaves: np.ndarray) -> tuple[np.ndarray, ...]:
    """For each token and turn: the weights' cells, the side taken as 1 or -1, and the log odds of that side."""
    # The upper half of each feature's hash, as the lower bits choose the rows of the classes.
    cells = (contexts >> np.uint64(32)).astype(np.uint32)[:, :, None] ^ np.take(_NODE_HASHES, leaves, axis=0)
    cells &= np.uint32(TURN_ROWS * CLASSES - 1)
    side, own = _SIDES[leaves % LEAVES], weights[FEATURES + 1 :].reshape(-1)
    taken = odds[np.take(_NODES, leaves, axis=0)]
    for feature in cells:
        taken += own[feature]
    return cells, side, side * taken


def _odds_of_classes(weights: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Scores of every class after each context, and their exponentials; one row of the weights is common to all."""
    logits = weights[rows[0]]
    logits += weights[rows[1]]
    logits += weights[rows[2]]
    logits += weights[FEATURES]
    logits -= logits.max(axis=1, keepdims=True)
    return logits, np.exp(logits)


def _rows(contexts: np.ndarray) -> np.ndarray:
    """The rows of the weights that the features have for the classes."""
    return (contexts & np.uint64(FEATURES - 1)).astype(np.uint16)


def log_probabilities(weights: np.ndarray, odds: np.ndarray, tokens: Tokens) -> np.ndarray:
    """Natural log of the probability of each token's class and of its leaf within the class, in context."""
    contexts, leaves, found = tokens.contexts(), tokens.leaves(), np.zeros(len(tokens.hashes))
    for lo in range(0, len(found), BATCH):
        some = slice(lo, lo + BATCH)
        logits, all_odds = _odds_of_classes(weights, _rows(contexts[:, some]))
        taken = _turns(weights, odds, contexts[:, some], leaves[some])[2]
        chosen = logits[np.arange(len(logits)), tokens.classes[some]] - np.log(all_odds.sum(axis=1))
        found[some] = chosen - np.log1p(np.exp(-np.maximum(taken, -80))).sum(axis=1)
    return found


def _updates(start: np.ndarray, odds: np.ndarray, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """What a task's documents change in the weights, with each feature's number of tokens."""
    weights, past = start.copy(), np.full(FEATURES + 1, 1e-3, np.float32)
    turn_weights, turn_past = weights[FEATURES + 1 :].reshape(-1), np.full(TURN_ROWS * CLASSES, HOLD)
    seen, lot = np.zeros(len(start)), TaskContext.get().partitionId() % LOTS if TaskContext.get() else 0
    for part in (part for batch in batches for part in slices(batch, "text")):
        tokens = Tokens.of(part["text"])
        contexts, leaves = tokens.contexts(), tokens.leaves()
        rows_of = _rows(contexts)
        for lo in range(0, len(tokens.hashes), BATCH):
            own, target = rows_of[:, lo : lo + BATCH], tokens.classes[lo : lo + BATCH]
            _, error = _odds_of_classes(weights, own)
            error /= error.sum(axis=1, keepdims=True)
            error[np.arange(len(target)), target] -= 1
            order = np.argsort(own.ravel(), kind="stable")
            rows = own.ravel()[order].astype(np.int64)
            edges = np.append(0, np.flatnonzero(np.diff(rows)) + 1)
            by_class = np.take(np.ascontiguousarray(error.T), order % len(target), axis=1)
            slope = np.vstack([np.add.reduceat(by_class, edges, axis=1).T, error.sum(axis=0)])
            counts = np.append(np.diff(np.append(edges, len(order))), len(target)).astype(np.float32)
            rows = np.append(rows[edges], FEATURES)
            slope /= np.sqrt(counts)[:, None]
            past[rows] += (slope**2).mean(axis=1)
            weights[rows] -= RATE * slope / np.sqrt(past[rows] * CLASSES)[:, None]
            seen[rows] += counts
        for lo in range(0, len(tokens.hashes), TURN_BATCH):
            some = slice(lo, lo + TURN_BATCH)
            cells, side, taken = _turns(weights, odds, contexts[:, some], leaves[some])
            error = -side / (1 + np.exp(np.minimum(taken, 80)))
            cells, size = cells.reshape(len(cells), -1), len(turn_past)
            errors = error.ravel().astype(float)
            slope = sum(np.bincount(c, errors, size) for c in cells)
            counts = sum(np.bincount(c, minlength=size) for c in cells)
            slope /= np.sqrt(np.maximum(counts, 1))
            turn_past += slope**2
            turn_weights -= RATE * slope / np.sqrt(turn_past)
            seen[FEATURES + 1 :] += counts.reshape(-1, CLASSES).sum(axis=1)
    rows = np.flatnonzero(seen)
    change = ((weights - start)[rows] * seen[rows, None]).astype(np.float32)
    for lo in range(0, len(rows), 512):
        own = slice(lo, lo + 512)
        sums = np.hstack([seen[rows[own], None].astype(np.float32), change[own]])
        columns = [pa.array([v]) for v in (lot, lo // 512, rows[own].astype(np.int32).tobytes(), sums.tobytes())]
        yield pa.RecordBatch.from_arrays(columns, ["lot", "share", "rows", "sums"])


def _added(table: pa.Table) -> pa.Table:
    """The sums of some tasks' updates, by feature."""
    total = np.zeros((ROWS, CLASSES + 1), np.float32)
    for rows, sums in zip(unpack(table["rows"], np.int32), unpack(table["sums"], np.float32)):
        total[rows] += sums.reshape(len(rows), -1)
    rows = np.flatnonzero(total[:, 0])
    return pa.table({"lot": pa.array([0]), "share": table["share"][:1], "rows": [rows.astype(np.int32).tobytes()], "sums": [total[rows].tobytes()]})


def train(docs: DataFrame, odds: np.ndarray, rounds: int = ROUNDS) -> np.ndarray:
    """The weights after every row of ``docs`` has been learned from once."""
    weights = np.zeros((ROWS, CLASSES), np.float32)
    kind = "lot long, share long, rows binary, sums binary"
    for number in range(rounds):
        own = docs.where(F.pmod(F.xxhash64("doc_id"), F.lit(rounds)) == number).select("text")
        updates = own.mapInArrow(lambda batches, weights=weights: _updates(weights, odds, batches), kind)
        sums = updates.groupBy("lot", "share").applyInArrow(_added, kind).groupBy("share").applyInArrow(_added, kind)
        total = np.zeros((ROWS, CLASSES + 1), np.float32)
        for row in sums.select("rows", "sums").collect():  # as large as the weights, whatever the corpus
            at = np.frombuffer(row["rows"], np.int32)
            total[at] += np.frombuffer(row["sums"], np.float32).reshape(len(at), -1)
        weights = weights + total[:, 1:] / np.maximum(total[:, :1], 1)
    return weights


def _tokens(table: pa.Table) -> Tokens:
    """The tokens of a part, whose texts are taken in slices."""
    found = [Tokens.of(p.column(0)) for b in table.select(["text"]).combine_chunks().to_batches() for p in slices(b, "text")]
    sizes = np.concatenate([np.diff(t.edges) for t in found])
    return Tokens(np.concatenate([t.hashes for t in found]), np.concatenate([t.classes for t in found]), np.append(0, np.cumsum(sizes)))


def _counted(table: pa.Table) -> pa.Table:
    """A bucket's answers: how often each part's tokens occur in training; and, as part -1, the tokens and types of its leaves."""
    keys, facts = unpack(table["keys"], np.uint64), unpack(table["facts"], np.int32)
    every, told = np.concatenate(keys), np.concatenate(facts)
    order = np.argsort(every, kind="stable")
    edges = np.append(0, np.flatnonzero(np.diff(every[order])) + 1)
    sums = np.add.reduceat((told // CLASSES)[order].astype(np.int64), edges)
    classes = told[order[edges]] % CLASSES
    counts = np.empty(len(every), np.int64)
    counts[order] = np.repeat(sums, np.diff(np.append(edges, len(every))))
    leaves, at = np.unique(leaf(every[order[edges]], classes), return_inverse=True)
    totals = np.stack([leaves, np.bincount(at, sums), np.bincount(at, sums > 0)]).astype(np.int64)
    split = np.split(counts, np.cumsum([len(k) for k in keys])[:-1])
    bucket = table["bucket"][0].as_py()
    return pa.table(
        {
            "part": pa.array([*table["part"].to_pylist(), -1], pa.int32()),
            "bucket": pa.array([bucket] * (len(keys) + 1), pa.int32()),
            "facts": pa.array([*(c.tobytes() for c in split), totals.tobytes()], pa.binary()),
        }
    )


def score(docs: DataFrame, learns: Column, part_bytes: int = PART_BYTES) -> DataFrame:
    """Base-10 log probabilities of all texts under the model and under plain token counts.

    ``learns`` tells which rows of ``docs`` train. Tokens are the words with
    A-Z in lower case and one end for each text; null texts are empty. Columns:
    ``doc_id``, ``n_tokens``, ``n_known`` (tokens that training holds),
    ``train_tokens``, ``base_score`` and ``score``.
    """
    marked = docs.select("doc_id", "text", F.coalesce(learns, F.lit(False)).alias("learns"))
    parts, buckets = in_parts(marked, part_bytes)

    def ask(key: tuple, table: pa.Table) -> pa.Table:
        tokens = _tokens(table)
        learned = np.repeat([r["learns"] for r in table["rest"].to_pylist()], np.diff(tokens.edges))
        keys, first, at = np.unique(tokens.hashes, return_index=True, return_inverse=True)
        counts = np.bincount(at, learned, len(keys)).astype(np.int32)
        return pack(key[0].as_py(), buckets, keys, counts * CLASSES + tokens.classes[first].astype(np.int32))

    asked = parts.groupBy("part").applyInArrow(ask, "bucket int, part int, keys binary, facts binary")
    counted = stored(asked.groupBy("bucket").applyInArrow(_counted, "part int, bucket int, facts binary"), "counts")
    totals = np.zeros((2, CLASSES * LEAVES), np.int64)
    # Buckets are ranges of hashes, as leaves are, so that each bucket tells of few leaves.
    for row in counted.where("part = -1").select("facts").toLocalIterator():
        leaves, *sums = np.frombuffer(row["facts"], np.int64).reshape(3, -1)
        totals[:, leaves] += sums
    n_train, n_types = (int(t) for t in totals.sum(axis=1))
    sizes = totals[0] + 0.5 * (totals[1] + 1)
    odds = starting_odds(sizes)
    weights = train(marked.where("learns"), odds)

    def rate(table: pa.Table, answer: pa.Table) -> pa.Table:
        tokens = _tokens(table)
        counts = np.concatenate(unpack(answer.sort_by("bucket")["facts"], np.int64))
        seen = counts[np.unique(tokens.hashes, return_inverse=True)[1]]
        own = np.log10(seen + 0.5)
        within = own - np.log10(sizes)[tokens.leaves()] + log_probabilities(weights, odds, tokens) / np.log(10)
        first = tokens.edges[:-1]
        return pa.table(
            {
                "doc_id": table["doc_id"],
                "n_tokens": np.diff(tokens.edges),
                "n_known": np.add.reduceat((seen > 0).astype(np.int64), first),
                "train_tokens": np.full(len(first), n_train),
                "base_score": np.add.reduceat(own - np.log10(n_train + 0.5 * (n_types + 1)), first),
                "score": np.add.reduceat(within, first),
            }
        )

    answers = counted.where("part >= 0").groupBy("part")
    return parts.groupBy("part").cogroup(answers).applyInArrow(
        rate, "doc_id long, n_tokens long, n_known long, train_tokens long, base_score double, score double"
    )
