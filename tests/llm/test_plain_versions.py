"""Corpus operators against plain versions in Python, over odd and very long texts made up for the tests."""

import math
import re
from collections import Counter

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from tidemark.llm import language_model, repeats, simhash, substrings, top_k

SPACE = "[\x20\x09-\x0d]+"


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def tokens(text):
    return [w for w in re.split(SPACE, lower(text)) if w]


@pytest.fixture(scope="module")
def texts():
    rng = np.random.default_rng(12)
    long = " ".join(f"w{x}" for x in rng.zipf(1.3, 300_000) % 50_000)
    return [None, "", " \n\t", "One", "one two", "ONE two\x0bthree", "Über ÜBER über a b", "a a a a", "a a a a", long, "\x00 \x1c x", "x " * 5000]


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(k, t, "made up", 1) for k, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, keys string, part int").repartition(3)


def test_token_counts_and_base_scores(docs, texts):
    learned = [k for k in range(len(texts)) if k % 3]
    counts = Counter(w for k in learned for w in [*tokens(texts[k]), None])
    total, kinds = sum(counts.values()), len(counts)
    found = {r.doc_id: r for r in language_model.score(docs, F.col("doc_id") % 3 != 0).collect()}
    assert sorted(found) == list(range(len(texts)))
    for k, text in enumerate(texts):
        own = [*tokens(text), None]
        base = sum(math.log10((counts[w] + 0.5) / (total + 0.5 * (kinds + 1))) for w in own)
        assert (found[k].n_tokens, found[k].n_known, found[k].train_tokens) == (len(own), sum(w in counts for w in own), total)
        assert found[k].base_score == pytest.approx(base)
        assert math.isfinite(found[k].score) and found[k].score < 0


def plain_fingerprint(text):
    words = tokens(text)
    shingles = [" ".join(words[k : k + 3]) for k in range(max(len(words) - 2, 1))] if words else []
    bits = Counter(b for s in shingles for h in [xxhash.xxh64_intdigest(s, 42)] for b in range(64) if h >> b & 1)
    return sum(1 << b for b, n in bits.items() if 2 * n > len(shingles))


def test_bit_fingerprints(docs, texts):
    found = {r.doc_id: r.fingerprint for r in simhash.near_duplicates(docs).collect()}
    assert found == {k: f"{plain_fingerprint(t):016x}" for k, t in enumerate(texts)}


def test_repeats_of_a_very_long_text(spark, texts):
    long = texts[9]
    docs = spark.createDataFrame([(1, long, 0), (2, "before " + long, 0), (3, "apart", 0)], "doc_id long, text string, bucket int")
    left = {r.doc_id: (r.n_words, r.n_removed) for r in substrings.repeated_words(docs, window=20).collect()}
    assert left[2] == (300_001, 300_000) and left[1][0] == 300_000 and left[3] == (1, 0)
    kept = {r.doc_id: bytes(r.kept) for r in repeats.without_repeats(docs, length=400).collect()}
    assert kept == {1: b"", 2: b"before ", 3: b"apart"}


def test_queries_in_several_blocks(spark, monkeypatch):
    monkeypatch.setattr(top_k, "QUERY_BLOCK", 2)
    rng = np.random.default_rng(8)
    rows = [(k, [float(x) for x in rng.normal(size=3)]) for k in range(40)]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    whole = {k: np.floor(64 * np.array(v)).astype(int) for k, v in rows}
    found = {(r.query_id, r.rank): (r.vec_id, r.score) for r in top_k.nearest(vectors, F.col("vec_id") % 4 == 0, 3).collect()}
    expected = {}
    for q in range(0, 40, 4):
        best = sorted((-int(v @ whole[q]), k) for k, v in whole.items() if k != q)[:3]
        expected |= {(q, rank): (k, -score) for rank, (score, k) in enumerate(best, 1)}
    assert found == expected
    assert top_k.nearest(vectors, F.col("vec_id") < 0, 3).count() == 0
    assert top_k.nearest(vectors.limit(0), F.col("vec_id") % 4 == 0, 3).count() == 0
