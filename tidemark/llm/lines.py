"""Dropping lines that stand in many documents, found by a sorted pass over the hashes of all lines.

Lines are compared by 128-bit hashes of their keys: the line without outer
white space and with A-Z in lower case. The hashes are dealt into ranges and
sorted by key and document, so that a key's last document, which keeps it,
comes first and the others follow. Texts stay where they are meanwhile; what
comes back is one bitmap of kept lines per document, compressed to its runs.

A key that fills more than a thousandth of all lines would hold up the task of
its range. There are at most a thousand such keys, so they are summed up by
themselves and sent to their lines instead.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.llm.stored import stored

WHITE_SPACE = " \t\n\x0b\x0c\r"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: Share of all lines from which a key is summed up by itself; its inverse bounds the number of such keys.
HEAVY_SHARE = 1 / 1000
KEY = ["hash", "hash2"]


def lines_of(text: Column) -> Column:
    return F.split(F.coalesce(text, F.lit("")), "\n")


def line_key(line: Column) -> Column:
    """A line as it is compared: without outer white space, A-Z in lower case."""
    bare = F.btrim(line, F.lit(WHITE_SPACE))
    # For text of ASCII characters alone, lower() does the same faster.
    return F.when(F.octet_length(bare) == F.length(bare), F.lower(bare)).otherwise(F.translate(bare, UPPER, LOWER))


def _line_hashes(docs: DataFrame, min_chars: int) -> DataFrame:
    """``(doc_id, version, position, hash, hash2)`` of every line whose key has at least ``min_chars`` characters."""
    text = F.coalesce("text", F.lit(""))
    lines = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64(text).alias("version"), F.posexplode(lines_of(text)).alias("position", "line"))
    keys = lines.where(F.length("line") >= min_chars).withColumn("key", line_key(F.col("line"))).where(F.length("key") >= min_chars)
    return keys.select("doc_id", "version", "position", F.xxhash64("key").alias("hash"), F.xxhash64(F.lit(1), "key").alias("hash2"))


def _heavy_keys(lines: DataFrame) -> DataFrame:
    """``(hash, hash2, keeper, documents)`` of the keys that fill more than ``HEAVY_SHARE`` of all lines.

    Such a key makes its cell of the hash space heavy too, and cells are few
    enough to be counted first.
    """
    least = lines.count() * HEAVY_SHARE
    cell = F.shiftrightunsigned("hash", 48)
    cells = lines.groupBy(cell.alias("cell")).count().where(F.col("count") > least).select("cell")
    documents = F.count_distinct("doc_id") + F.max(F.col("doc_id").isNull()).cast("long")
    keys = lines.join(F.broadcast(cells), cell == F.col("cell"), "left_semi").groupBy(*KEY).agg(
        F.count(F.lit(1)).alias("lines"), F.max("doc_id").alias("keeper"), documents.alias("documents")
    )
    return keys.where(F.col("lines") > least).drop("lines")


def dropped_lines(docs: DataFrame, min_chars: int = 20, min_docs: int = 3) -> DataFrame:
    """``(doc_id, version, dropped)``: the sorted positions of the lines that go, for documents that lose any.

    ``version`` is the hash of the text, which tells rows apart that repeat an id.
    """
    lines = stored(_line_hashes(docs, min_chars), "line_hashes")
    heavy = stored(_heavy_keys(lines), "heavy_lines")
    common = lines.join(F.broadcast(heavy), KEY).where((F.col("documents") >= min_docs) & ~F.col("doc_id").eqNullSafe(F.col("keeper")))
    others = lines.join(F.broadcast(heavy), KEY, "left_anti").repartitionByRange(*KEY)
    # The first document of a key keeps it; the last one's rank is the number of documents.
    rank = F.dense_rank().over(Window.partitionBy(*KEY).orderBy(F.desc_nulls_last("doc_id")))
    ranked = others.withColumn("rank", rank).withColumn("documents", F.max("rank").over(Window.partitionBy(*KEY)))
    gone = ranked.where((F.col("rank") > 1) & (F.col("documents") >= min_docs))
    where = ["doc_id", "version", "position"]
    return common.select(*where).unionByName(gone.select(*where)).groupBy("doc_id", "version").agg(
        F.array_sort(F.collect_set("position")).alias("dropped")
    )


def _with_bitmaps(docs: DataFrame, min_chars: int, min_docs: int) -> DataFrame:
    """``(row, n_lines, kept)``: all columns of ``docs`` in one, and what ``keep_bitmaps`` says of the row."""
    dropped = dropped_lines(docs, min_chars, min_docs).withColumnsRenamed({"doc_id": "id", "version": "of"})
    rows = docs.select(F.struct(*docs.columns).alias("row"))
    same = F.col("row.doc_id").cast("long").eqNullSafe(F.col("id")) & (F.xxhash64(F.coalesce("row.text", F.lit(""))) == F.col("of"))
    found = rows.join(dropped, same, "left").withColumn("n_lines", F.size(lines_of(F.col("row.text"))))
    edges = F.concat(F.array(F.lit(-1)), F.coalesce("dropped", F.array().cast("array<int>")), F.array("n_lines"))
    found = found.select("row", "n_lines", edges.alias("edges"))
    runs = F.transform(
        F.slice("edges", 1, F.size("edges") - 1),
        lambda edge, i: F.struct((edge + 1).alias("first"), (F.get("edges", i + 1) - edge - 1).alias("lines")),
    )
    return found.select("row", "n_lines", F.filter(runs, lambda run: run["lines"] > 0).alias("kept"))


def keep_bitmaps(docs: DataFrame, min_chars: int = 20, min_docs: int = 3) -> DataFrame:
    """``(doc_id, text, n_lines, kept)`` of every row of ``docs``; ``kept`` holds the runs of lines that stay.

    A line goes if its key has at least ``min_chars`` characters and stands
    in at least ``min_docs`` documents, unless its document has the largest
    id of them; there all its lines stay. A null text is an empty one, with
    one empty line. Rows that repeat an id count as one document; rows
    without an id count as one more, below all others. An empty table gives
    no rows.
    """
    return _with_bitmaps(docs, min_chars, min_docs).select("row.doc_id", "row.text", "n_lines", "kept")


def kept_text(text: Column, kept: Column) -> Column:
    """The lines of ``text`` in the runs ``kept``, joined again."""
    return F.array_join(F.flatten(F.transform(kept, lambda run: F.slice(lines_of(text), run["first"] + 1, run["lines"]))), "\n")


def drop_repeated_lines(docs: DataFrame, min_chars: int = 20, min_docs: int = 3) -> DataFrame:
    """``docs`` with the same columns and each text without the lines that ``keep_bitmaps`` leaves out; null stays null."""
    found = _with_bitmaps(docs, min_chars, min_docs)
    text = F.when(F.col("row.text").isNotNull(), kept_text(F.col("row.text"), F.col("kept")))
    return found.select(*[text.alias(c) if c == "text" else F.col("row").getField(c).alias(c) for c in docs.columns])
