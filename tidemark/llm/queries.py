"""The corpus jobs over a folder of Parquet tables, each applying one operator to its whole table."""

from __future__ import annotations

import os
import zlib

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm import alignment, language_model, lines, mixing, packing, repeats, simhash, spots, substrings, templates, top_k, toxicity


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def simhash_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents whose fingerprints of 3-word shingles differ by at most 2 bits."""
    return simhash.near_duplicates(_table(spark, folder, "documents"), words=3, distance=2)


def repeated_substrings(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without the 20-word windows that occurred before."""
    kept = substrings.repeated_words(_table(spark, folder, "documents"), window=20)
    words = F.regexp_replace(F.coalesce(F.col("text"), F.lit("")), r"[\x20\x09-\x0D]+", " ")
    return kept.select("doc_id", "n_words", "n_removed", F.sha2(F.trim(words), 256).alias("kept_sha256"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words a mix of all sources takes from each document; sources weigh 3, 1 and 2 in turn."""
    mixed = mixing.copies_per_document(_table(spark, folder, "documents"), weights=(3, 1, 2), budget=1.5, most=2.0)
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))


def word_tokenizer() -> str:
    """The tokenizer file for packing, in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def with_checksums(packed: DataFrame) -> DataFrame:
    """``packed`` with ``ids_crc32``, over the ids as little-endian 32-bit numbers, in place of ``ids``."""

    @F.arrow_udf("long")
    def checksum(ids: pa.Array) -> pa.Array:
        values, edges = ids.values.to_numpy().astype("<i4", copy=False), ids.offsets.to_numpy()
        return pa.array([zlib.crc32(values[lo:hi]) for lo, hi in zip(edges, edges[1:])], pa.int64())

    return packed.select(*[checksum("ids").alias("ids_crc32") if c == "ids" else c for c in packed.columns])


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into training sequences of at most 2048 tokens, with a checksum of each packed piece."""
    packed = packing.pack(_table(spark, folder, "documents"), word_tokenizer(), capacity=2048, end_id=0)
    return with_checksums(packed)


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The article of every web page, without the parts that surround it."""
    return templates.main_texts(_table(spark, folder, "pages")).withColumn("n_chars", F.length("text").cast("long"))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, learned from three quarters of the labelled ones."""
    docs, labels = _table(spark, folder, "documents"), _table(spark, folder, "labels")
    held_out = F.coalesce(toxicity.is_held_out(F.col("doc_id"), folds=4, fold=2), F.lit(False))
    classifier = toxicity.learn(docs, labels.where(~held_out))
    scored = toxicity.score(docs.select("doc_id", "text"), classifier)
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 best matches among all embeddings for every embedding whose id is divisible by 20."""
    return top_k.nearest(_table(spark, folder, "embeddings"), F.col("vec_id") % 20 == 0, k=20, scale=64.0)


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of all documents, held against an edited copy and against the next document."""
    return spots.compare_with_edits(_table(spark, folder, "documents"))


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Log probability of every document under a model learned from four fifths of them."""
    docs = _table(spark, folder, "documents")
    held_out = toxicity.is_held_out(F.col("doc_id"), folds=5, fold=1)
    scores = language_model.score(docs, learns=~held_out)
    return scores.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def repeated_bytes(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without the 400-byte strings that occur more than once."""
    kept = repeats.without_repeats(_table(spark, folder, "documents"), length=400)
    removed = F.aggregate("removed", F.lit(0).cast("long"), lambda total, span: total + span["length"])
    return kept.select(
        "doc_id",
        "n_bytes",
        removed.alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without the lines of 20 characters or more that stand in three documents or more."""
    found = lines.keep_bitmaps(_table(spark, folder, "documents"), min_chars=20, min_docs=3)
    stay = F.aggregate("kept", F.lit(0), lambda total, run: total + run["lines"])
    return found.select(
        "doc_id",
        F.col("n_lines").cast("long").alias("n_lines"),
        (F.col("n_lines") - stay).cast("long").alias("n_dropped"),
        F.sha2(lines.kept_text(F.col("text"), F.col("kept")), 256).alias("kept_sha256"),
    )


def aligned_vocabularies(spark: SparkSession, folder: str) -> DataFrame:
    """How two tokenizers' tokens correspond in every document, and how common its links are in the whole corpus."""
    files = [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
    found = alignment.aligned_tokens(_table(spark, folder, "documents"), *files)
    digest = F.when(F.col("n_a") > 0, F.sha2("groups", 256)).otherwise("")
    counted = alignment.with_corpus_counts(found.withColumn("groups_sha256", digest).drop("groups"))
    return counted.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
