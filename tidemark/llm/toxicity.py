"""Toxicity scores from weak supervision.

Many voters look for abuse: lexicons of words and of word beginnings mined
from labelled documents, a general lexicon of insults, and patterns of
shouting. A generative label model estimates from their votes how often each
fires on toxic and on clean documents and how much they repeat one another,
and gives every document a posterior label. A linear classifier over hashed
words and word beginnings is trained on those posteriors and scores the
corpus.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.llm.arrays import byte_values, lower_ascii, run_hashes, slices, utf8, word_spans
from tidemark.llm.exchange import member
from tidemark.llm.stored import stored

FEATURE_BITS = 20
#: Letters of the word beginnings that count as patterns.
BEGINNINGS = (4, 5)
#: General insults, whatever the training documents hold.
INSULTS = (
    "bastard clown creep disgusting dumb fool garbage idiot imbecile jerk liar loser moron pathetic pig scum stupid trash ugly"
    " vermin worthless"
).split()
#: Lexicons that the mined terms of each kind are dealt to.
LEXICONS = 6
#: Labelled documents that voters, label model and classifier are fitted on, at most.
FIT_DOCUMENTS = 12_000
#: Words and word beginnings that the classifier knows, at most.
TERMS = 8_192

#: Log-likelihood gain at which a term counts as tied to the label: chance alone brings it less than once in a lexicon.
SIGNIFICANT = 14.0
#: Part of a mined term's documents that must be toxic. Words that merely sit beside abuse in copied texts stay below.
PRECISE = 0.8
INSULT = 3

_LETTERS = np.zeros(256, bool)
_LETTERS[[*range(0x61, 0x7B), *range(0x80, 0x100)]] = True


def features(column: pa.Array, insults: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Text number and hashed feature of every word and word beginning; the kind is in the feature's lowest two bits.

    Words among ``insults`` add the common feature ``INSULT``.
    """
    data, offsets = utf8(column)
    data = lower_ascii(data)
    data[1:][(data[:-1] == 0xC3) & (data[1:] < 0x9F)] += 0x20  # accented capitals
    letters = np.where(_LETTERS[data], data, np.uint8(0x20))
    starts, ends, firsts = word_spans(letters, offsets)
    text, values = np.repeat(np.arange(len(column)), np.diff(firsts)), byte_values(letters)
    found = []
    for kind, length in enumerate((None, *BEGINNINGS)):
        fits = slice(None) if length is None else ends - starts > length
        lo = starts[fits]
        hashes = run_hashes(values, lo, ends[fits] if length is None else lo + length)
        found.append((text[fits], (hashes >> np.uint64(64 - FEATURE_BITS + 2) << np.uint64(2)).astype(np.int64) + kind))
    if insults is not None:
        hit = np.isin(found[0][1], insults)
        found.append((text[hit], np.full(int(hit.sum()), INSULT)))
    return np.concatenate([t for t, _ in found]), np.concatenate([f for _, f in found])


def insult_features() -> np.ndarray:
    return np.unique([f for f in features(pa.array(INSULTS))[1] if f % 4 == 0])


def shouting(text: str) -> tuple[bool, bool]:
    """Whether most letters are capitals, and whether exclamation marks pile up."""
    letters = sum(c.isalpha() for c in text)
    return 2 * sum(c.isupper() for c in text) > letters, text.count("!") > 3


def _chance(logit: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(logit, -30, 30)))


@dataclass
class LabelModel:
    """How often each voter fires on toxic and on clean documents, and what each vote counts beside the others."""

    share: float
    on_toxic: np.ndarray
    on_clean: np.ndarray
    weight: np.ndarray

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        fired = np.log(self.on_toxic / self.on_clean)
        silent = np.log((1 - self.on_toxic) / (1 - self.on_clean))
        logit = np.log(self.share / (1 - self.share)) + (votes * fired + (1 - votes) * silent) @ self.weight
        return _chance(logit)


def label_model(votes: np.ndarray, share: float, rounds: int = 25) -> LabelModel:
    """Fit the voters' accuracies and correlations by expectation maximisation; no label is used here.

    Voters that agree beyond what the label explains share their weight: the
    weight of each is one over one plus its correlations with the others
    among documents of the same posterior label.
    """
    votes = votes.astype(float)
    share = min(max(share, 1e-3), 0.5)
    toxic = np.where(votes.sum(axis=1) > 0, 0.9, share / 10)
    for _ in range(rounds):
        mass = toxic.sum(), (1 - toxic).sum()
        on_toxic = np.clip((toxic @ votes + 1) / (mass[0] + 2), 1e-4, 1 - 1e-4)
        on_clean = np.clip(((1 - toxic) @ votes + 0.1) / (mass[1] + 2), 1e-4, 1 - 1e-4)
        rest = votes - np.outer(toxic, on_toxic) - np.outer(1 - toxic, on_clean)
        spread = np.sqrt((rest**2).sum(axis=0)) + 1e-9
        alike = np.clip(rest.T @ rest / np.outer(spread, spread), 0, 1)
        model = LabelModel(float(np.clip(toxic.mean(), 1e-3, 0.5)), on_toxic, on_clean, 1 / np.maximum(alike.sum(axis=0), 1))
        toxic = model.posterior(votes)
    return model


@dataclass
class Classifier:
    """A logistic model over the features in ``known`` (sorted)."""

    known: np.ndarray
    weights: np.ndarray
    bias: float

    def scores(self, column: pa.Array) -> np.ndarray:
        text, feature = features(column, insult_features())
        at = np.minimum(np.searchsorted(self.known, feature), max(len(self.known) - 1, 0))
        hit = self.known[at] == feature if len(self.known) else np.zeros(len(feature), bool)
        pairs = np.unique(text[hit] * len(self.known) + at[hit])
        text, at = np.divmod(pairs, max(len(self.known), 1))
        return _chance(self.bias + np.bincount(text, self.weights[at], len(column)))


def _train(rows: np.ndarray, columns: np.ndarray, labels: np.ndarray, width: int, rounds: int = 300) -> tuple[np.ndarray, float]:
    """Logistic regression on soft labels by full gradients with per-weight step sizes."""
    weights, bias = np.zeros(width), -2.0
    past, past_bias = np.full(width, 1e-6), 1e-6
    for _ in range(rounds):
        error = _chance(bias + np.bincount(rows, weights[columns], len(labels))) - labels
        slope = np.bincount(columns, error[rows], width) + 0.02 * weights
        past, past_bias = past + slope**2, past_bias + error.sum() ** 2
        weights -= 0.1 * slope / np.sqrt(past)
        bias -= 0.1 * error.sum() / np.sqrt(past_bias)
    return weights, bias


def _terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """What the voters look at in each text: its different features, and whether it shouts in either way."""
    insults = insult_features()
    for part in (part for batch in batches for part in slices(batch, "text")):
        row, feature = features(part["text"], insults)
        row, feature = np.divmod(np.unique((row << FEATURE_BITS) + feature), 1 << FEATURE_BITS)
        edges = pa.array(np.searchsorted(row, np.arange(len(part) + 1)), pa.int32())
        terms = pa.ListArray.from_arrays(edges, pa.array(feature.astype(np.int32)))
        loud = [pa.array(c, pa.bool_()) for c in np.array([shouting(t or "") for t in part["text"].to_pylist()]).reshape(-1, 2).T]
        yield pa.RecordBatch.from_arrays([part["doc_id"], part["toxic"], terms, *loud], ["doc_id", "toxic", "terms", "capitals", "exclaims"])


def tied_terms(texts: DataFrame, n_toxic: int, n_clean: int, most: int) -> DataFrame:
    """``(term, on_toxic, seen)`` of the terms that tell toxic from clean texts, at most the ``most`` telling ones."""
    share = n_toxic / (n_toxic + n_clean)
    counts = texts.select("toxic", F.explode("terms").alias("term")).groupBy("term").agg(
        F.count_if("toxic").alias("on_toxic"), F.count(F.lit(1)).alias("seen")
    )

    def part(count: Column, expected: float) -> Column:
        return F.when(count > 0, count * F.log(count / (F.col("seen") * expected))).otherwise(0.0)

    gain = part(F.col("on_toxic"), share) + part(F.col("seen") - F.col("on_toxic"), 1 - share)
    tied = counts.withColumn("gain", gain + F.when(F.col("term") == INSULT, SIGNIFICANT).otherwise(0.0))
    return tied.where(F.col("gain") >= SIGNIFICANT).orderBy(F.desc("gain"), "term").limit(most).select("term", "on_toxic", "seen")


def fit(texts: pa.Table, known: np.ndarray, precise: np.ndarray, share: float) -> Classifier:
    """Let the voters vote, and train the classifier on the label model's posteriors.

    ``texts`` holds, for each text, ``terms`` as places in ``known``, and how
    it shouts; ``precise`` tells which known terms are worth a vote.
    """
    lists = texts["terms"].combine_chunks()
    rows, columns = np.repeat(np.arange(len(texts)), lists.value_lengths().to_numpy()), lists.flatten().to_numpy()
    voter = np.full(len(known), -1)
    voter[precise] = known[precise] % 4 * LEXICONS + np.arange(int(precise.sum())) % LEXICONS
    votes = np.zeros((len(texts), 3 * LEXICONS + 3), bool)
    fired = voter[columns] >= 0
    votes[rows[fired], voter[columns[fired]]] = True
    votes[rows[known[columns] == INSULT], -3] = True
    votes[:, -2:] = np.stack([texts[c].to_numpy() for c in ("capitals", "exclaims")], axis=1)
    votes = votes[:, votes.any(axis=0)]
    labels = label_model(votes, share).posterior(votes.astype(float)) if votes.size else np.zeros(len(texts))
    return Classifier(known, *_train(rows, columns, labels, len(known)))


def learn(docs: DataFrame, labels: DataFrame, most: int = FIT_DOCUMENTS, most_terms: int = TERMS) -> Classifier:
    """Fit on at most ``most`` of the documents that ``labels`` (``doc_id``, ``toxic``) marks, chosen by a hash of their ids.

    The classifier knows at most ``most_terms`` words and word beginnings,
    those most tied to the label. Texts stay in the tasks, which turn them
    into terms and count these by label; the driver sees the chosen terms of
    each document only. Without toxic documents every text scores low.
    """
    marked = labels.where("doc_id is not null and toxic is not null").select("doc_id", (F.col("toxic") > 0).alias("toxic"))
    marked = marked.dropDuplicates(["doc_id"]).orderBy(F.xxhash64("doc_id"), "doc_id").limit(most)
    sample = docs.select("doc_id", "text").join(F.broadcast(marked), "doc_id").dropDuplicates(["doc_id"])
    kinds = "doc_id long, toxic boolean, terms array<int>, capitals boolean, exclaims boolean"
    sample = sample.select(F.col("doc_id").cast("long").alias("doc_id"), "text", "toxic")
    texts = stored(sample.mapInArrow(_terms, kinds), "toxicity_terms")
    n_toxic, n_clean = texts.agg(F.count_if("toxic"), F.count_if(~F.col("toxic"))).first()
    if not n_toxic:
        return Classifier(np.zeros(0, np.int64), np.zeros(0), -5.0)
    tied = tied_terms(texts, n_toxic, n_clean, most_terms).toArrow().sort_by("term")
    known, on_toxic, seen = (c.to_numpy().astype(np.int64) for c in tied.columns)

    @F.arrow_udf("array<int>")
    def places(terms: pa.Array) -> pa.Array:
        flat, edges = terms.flatten().to_numpy(), np.append(0, np.cumsum(terms.value_lengths().to_numpy()))
        at = np.searchsorted(known, flat)
        hit = member(flat, known)
        return pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(hit))[edges], pa.int32()), pa.array(at[hit].astype(np.int32)))

    chosen = texts.select("doc_id", places("terms").alias("terms"), "capitals", "exclaims").orderBy("doc_id").toArrow()
    return fit(chosen, known, (on_toxic >= PRECISE * seen) & (known != INSULT), n_toxic / (n_toxic + n_clean))


def score(docs: DataFrame, classifier: Classifier, into: str = "score") -> DataFrame:
    """``docs`` with the column ``into``: how likely each whole text is toxic, from 0 to 1.

    Null and empty texts get the score of a text without any known word. The
    text alone decides: equal texts have equal scores.
    """

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (part for batch in batches for part in slices(batch, "text")):
            yield pa.RecordBatch.from_arrays([*part.columns, pa.array(classifier.scores(part["text"]))], [*part.schema.names, into])

    return docs.mapInArrow(add, T.StructType([*docs.schema, T.StructField(into, T.DoubleType())]))


def is_held_out(doc_id: Column, folds: int, fold: int) -> Column:
    """Whether a document belongs to the fold that no model learns from."""
    return F.crc32(doc_id.cast("string")) % folds == fold
