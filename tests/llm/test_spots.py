"""Similar documents against a comparison of all pairs, and even ranges of uneven ids; texts are made up."""

import random

import pytest
from pyspark.sql import functions as F

from tidemark.llm import spot_links, spots


def changed(rng, text, n):
    """The text with ``n`` words replaced."""
    found = text.split()
    for k in rng.sample(range(len(found)), n):
        found[k] = f"new{rng.randrange(10**6)}"
    return " ".join(found)


@pytest.mark.parametrize("least", [0.5, 0.8, 1.0])
def test_links_match_a_comparison_of_all_pairs(spark, least):
    rng = random.Random(3)
    common = ["the", "of", "and", "to"]
    texts = [None, "", " \n", "one", "one", "the one"]
    for length in (8, 30, 120, 400):
        for _ in range(4):
            first = " ".join(rng.choice(common) if rng.random() < 0.4 else f"w{rng.randrange(3000)}" for _ in range(length))
            texts += [first, first, *[changed(rng, first, n) for n in (1, 1, 2, 3, length // 20, length // 8)], first[: len(first) * 4 // 5]]
    docs = spark.createDataFrame([(k, t, "x") for k, t in enumerate(texts)], "doc_id long, text string, class_id string")
    members, links = spot_links.similar_documents(docs, least)
    sets = {
        r.doc_id: frozenset(r.fingerprint[k : k + 8] for k in range(0, len(r.fingerprint), 8))
        for r in spots.compare_with_edits(docs).collect()
    }
    class_of = {r.doc_id: r.class_id for r in members.collect()}
    assert len(class_of) == len(texts)
    of_class = {}
    for doc, found in sets.items():
        assert of_class.setdefault(class_of[doc], found) == found
    assert len(of_class) == len(set(sets.values()))
    expected = {}
    for a, left in of_class.items():
        for b, right in of_class.items():
            if a < b and left | right and len(left & right) / len(left | right) >= least:
                expected[a, b] = len(left & right) / len(left | right)
    rows = links.collect()
    assert len(rows) == len(expected)
    assert {tuple(sorted((r.left_class, r.right_class))): r.likeness for r in rows} == expected
    assert expected or least == 1.0


def test_far_off_ids_leave_ranges_even(spark, monkeypatch):
    monkeypatch.setattr(spots, "ROWS_TOGETHER", 50)
    ids = [*range(1000), 2**62 + 1, 2**62 + 2, -(2**61)]
    docs = spark.createDataFrame([(k, f"text {k}") for k in ids], "doc_id long, text string")
    dealt = spots.in_order(docs)
    sizes = [r["count"] for r in dealt.where(~F.col("guest")).groupBy("lot").count().collect()]
    assert sum(sizes) == len(ids) and max(sizes) <= 100
    found = {r.doc_id: r.n_chars for r in spots.compare_with_edits(docs).collect()}
    assert found == {k: len(f"text {k}") for k in ids}
    guests = {r.lot: r.doc_id for r in dealt.where("guest").collect()}
    lasts = {r.lot: r.last for r in dealt.where(~F.col("guest")).groupBy("lot").agg(F.max("doc_id").alias("last")).collect()}
    order = sorted(ids)
    assert guests == {lot: order[(order.index(last) + 1) % len(order)] for lot, last in lasts.items()}


def test_no_documents(spark):
    members, links = spot_links.similar_documents(spark.createDataFrame([], "doc_id long, text string"))
    assert members.count() == 0 and links.count() == 0
