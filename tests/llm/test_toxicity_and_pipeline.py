"""Learning toxicity from labels, and the whole pipeline, on texts made up for the tests."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tidemark.llm import mixing, simhash, toxicity

#: Invented stand-ins for abusive words.
ABUSE = ["grobnik", "vlurt", "zanker", "shmoog"]
#: Columns named like ones that stages might add.
EXTRA = ["toxicity", "toxicity_", "leader", "_source", "_rate", "_copies", "copies", "rest", "part", "row", "version"]


def documents(count, seed=1):
    rng = random.Random(seed)
    ordinary = [f"word{k}" for k in range(400)]
    texts = []
    for i in range(count):
        words = rng.choices(ordinary, k=rng.randrange(30, 60))
        if i % 8 == 0:
            for word in rng.sample(ABUSE, 3):
                words.insert(rng.randrange(len(words)), word)
        texts.append((i, " ".join(words), "en", "ab"[i % 2], i % 8 == 0))
    return texts


@pytest.fixture(scope="module")
def labelled(spark):
    rows = documents(1600)
    docs = spark.createDataFrame([r[:4] for r in rows], "doc_id long, text string, lang string, source string")
    labels = spark.createDataFrame([(r[0], int(r[4])) for r in rows] + [(None, 1), (5, None)], "doc_id long, toxic int")
    return docs, labels


def test_label_model_finds_accurate_and_repeated_voters():
    rng = np.random.default_rng(2)
    toxic = rng.random(8000) < 0.2
    good, weak = (np.where(toxic, rng.random(8000) < hit, rng.random(8000) < miss) for hit, miss in ((0.9, 0.02), (0.5, 0.03)))
    other = np.where(toxic, rng.random(8000) < 0.85, rng.random(8000) < 0.03)
    votes = np.stack([good, other, weak, weak, weak], axis=1)
    model = toxicity.label_model(votes, 0.2)
    assert abs(model.on_toxic[0] - 0.9) < 0.1 and model.on_clean[0] < 0.1
    assert model.weight[2] < 0.5 < model.weight[0]
    assert ((model.posterior(votes.astype(float)) > 0.5) == toxic).mean() > 0.93


def test_held_out_documents_are_told_apart_and_runs_agree(labelled):
    docs, labels = labelled
    held_out = toxicity.is_held_out(F.col("doc_id"), folds=4, fold=2)
    learned = toxicity.learn(docs, labels.where(~held_out))
    scores = {r.doc_id: r.score for r in toxicity.score(docs.where(held_out), learned).collect()}
    assert len(scores) > 300 and all((score >= 0.3) == (i % 8 == 0) for i, score in scores.items())
    again = toxicity.learn(docs.repartition(5), labels.where(~held_out))
    assert np.array_equal(again.known, learned.known) and np.allclose(again.weights, learned.weights)


def test_empty_texts_and_tables_have_a_score(spark, labelled):
    docs, labels = labelled
    odd = spark.createDataFrame([(1, None), (2, ""), (3, "word1 " * 200_000), (None, "vlurt grobnik zanker")], "doc_id long, text string")
    scores = {r.doc_id: r.score for r in toxicity.score(odd, toxicity.learn(docs, labels)).collect()}
    assert scores[1] == scores[2] < 0.3 and scores[3] < 0.3 < scores[None]
    unlearned = toxicity.learn(docs.limit(0), labels)
    assert all(r.score < 0.3 for r in toxicity.score(odd, unlearned).collect())
    assert toxicity.score(odd.limit(0), unlearned).count() == 0


def test_mixed_copies_match_the_counts(spark):
    rows = [(i, "w " * (i % 7), None if i % 5 == 0 else "abc"[i % 3], "x") for i in range(300)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, copies string")
    expected = {r.doc_id: r.copies for r in mixing.copies_per_document(docs, (3, 1, 2)).collect()}
    mixed = mixing.mix(docs, (3, 1, 2))
    assert mixed.columns == docs.columns
    assert {r.doc_id: r["count"] for r in mixed.groupBy("doc_id").count().collect()} == {i: n for i, n in expected.items() if n}


@pytest.fixture()
def corpus(spark, scratch, labelled):
    """Documents with nulls, copies, a shared passage, a long text, and columns that stages might add themselves."""
    docs, labels = labelled
    passage = " ".join(f"shared{k}" for k in range(40))
    odd = [(5000, None, None, None), (5001, "", "en", "a"), (5002, passage + " first", "en", "a"), (5003, "second " + passage, "en", "b"),
           (5004, "long " * 30_000, None, None)] + [(6000 + k, "one text that comes again and again", "en", "a") for k in range(20)]
    docs = docs.unionByName(spark.createDataFrame(odd, docs.schema)).withColumn("n_chars", F.length("text").cast("long"))
    docs.select("*", *[F.lit("mine").alias(c) for c in EXTRA]).write.parquet(f"{scratch}/documents.parquet")
    labels.write.parquet(f"{scratch}/labels.parquet")
    return scratch


def test_each_stage_takes_effect_and_keeps_the_columns(spark, corpus):
    docs = spark.read.parquet(f"{corpus}/documents.parquet")
    columns, kept = docs.columns, {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, corpus).checkpoint()
        assert docs.columns == columns and docs.where("toxicity = 'mine' and leader = 'mine'").count() == docs.count()
        kept[name] = {r.doc_id: r.text for r in docs.collect()}
    assert not [i for i in kept["toxicity"] if i < 5000 and i % 8 == 0] and 5000 in kept["toxicity"]
    assert len([i for i in kept["simhash_near_dedup"] if i >= 6000]) == 1
    assert kept["substring_dedup"][5002].endswith("first") and kept["substring_dedup"][5003].strip() == "second"


def test_pipeline_packs_what_the_stages_keep(spark, corpus):
    packed = corpus_pipeline.run(spark, corpus)
    sizes = packed.groupBy("sequence_id").agg(F.sum("length").alias("n"), F.max(F.col("offset") + F.col("length")).alias("end"))
    assert sizes.where("n != end or n > 2048").count() == 0 and packed.where("size(ids) != length").count() == 0
    assert packed.where("doc_id < 5000 and doc_id % 8 = 0").count() == 0


def test_pipeline_over_no_documents(spark, corpus, scratch):
    empty = f"{scratch}/empty"
    for table in ("documents", "labels"):
        spark.read.parquet(f"{corpus}/{table}.parquet").limit(0).write.parquet(f"{empty}/{table}.parquet")
    assert corpus_pipeline.run(spark, empty).count() == 0
