"""Document fingerprints from the spots that follow common words.

Every common word is an anchor; the next few words that are none form its
chain, and anchor and chain together make a signature. Boilerplate hardly
holds such words, so the set of a document's signatures follows its prose. Two
sets are compared by Jaccard likeness.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.llm.arrays import byte_values, lower_ascii, run_hashes, slices, utf8, word_spans

#: Common words of English, French, German and Spanish.
COMMON_WORDS = (
    "a an and are as at be by for from had has have he in is it not of on or she that the they this to was were will with"
    " au aux dans de des du elle en est et il la le les mais ne ou par pas pour que qui se sont sur un une"
    " aber auch auf das dem den der die ein eine er es ich im ist mit nicht sich sie sind und von war wie zu"
    " al como con del el ella era las lo los no para pero por su una y"
).split()
#: Words whose hash is a multiple of this also anchor, so that texts without common words have spots.
OTHER_ANCHORS = 16
CHAIN = 3
#: Most ranges into which documents are dealt in order, and fewest rows of a range.
RANGES, ROWS_TOGETHER = 2_048, 2_000


def common_hashes() -> np.ndarray:
    data, offsets = utf8(pa.array(COMMON_WORDS))
    return np.unique(run_hashes(byte_values(data), offsets[:-1], offsets[1:]))


def signatures(column: pa.Array, common: np.ndarray, chain: int = CHAIN) -> np.ndarray:
    """Sorted ``text number * 2**32 + signature`` of all texts, each signature once for a text.

    The start of a text counts as an anchor of its first words, so only blank
    texts have no signature.
    """
    data, offsets = utf8(column)
    data = lower_ascii(data)
    starts, ends, firsts = word_spans(data, offsets)
    words = run_hashes(byte_values(data), starts, ends)
    text = np.repeat(np.arange(len(column)), np.diff(firsts))
    anchor = np.isin(words, common) | (words % np.uint64(OTHER_ANCHORS) == 0)
    content = np.flatnonzero(~anchor)
    content_ends = np.searchsorted(content, firsts[1:])
    at = np.flatnonzero(anchor)
    lo = np.searchsorted(content, at)
    hi = np.minimum(lo + chain, content_ends[text[at]])
    at, lo, hi = at[lo < hi], lo[lo < hi], hi[lo < hi]
    spots = run_hashes(words[content], lo, hi) + words[at]
    full = np.flatnonzero(np.diff(firsts))
    heads = run_hashes(words, firsts[full], np.minimum(firsts[full] + chain, firsts[full + 1]))
    owner = np.concatenate([text[at], full]).astype(np.uint64)
    return np.unique(owner << np.uint64(32) | np.concatenate([spots, heads]) >> np.uint64(32))


def set_sizes(sets: np.ndarray, n: int) -> np.ndarray:
    return np.bincount((sets >> np.uint64(32)).astype(np.int64), minlength=n)


def likeness(left: np.ndarray, right: np.ndarray, n: int) -> np.ndarray:
    """Jaccard likeness of the ``n`` pairs of signature sets; two empty sets are alike."""
    shared = set_sizes(np.intersect1d(left, right, assume_unique=True), n)
    union = set_sizes(left, n) + set_sizes(right, n) - shared
    return np.where(union > 0, shared / np.maximum(union, 1), 1.0)


def fingerprints(sets: np.ndarray, n: int) -> list[str]:
    """Each set as text: its signatures in order, eight hexadecimal digits each."""
    digits = (sets & np.uint64(0xFFFFFFFF)).astype(">u4").tobytes().hex()
    edges = np.append(0, np.cumsum(set_sizes(sets, n))) * 8
    return [digits[lo:hi] for lo, hi in zip(edges, edges[1:])]


def _last_at_most(value: Column, bounds: list[int]) -> Column:
    """Position of the last of ``bounds``, which ascend, that is at most ``value``; the first if none is."""
    known = F.split(F.lit(",".join(map(str, bounds))), ",").cast("array<bigint>")
    steps = F.array(*[F.lit(2**k) for k in reversed(range(len(bounds).bit_length()))])
    return F.aggregate(steps, F.lit(0), lambda at, step: F.when(F.get(known, at + step) <= value, at + step).otherwise(at))


def in_order(docs: DataFrame) -> DataFrame:
    """Rows dealt to consecutive ranges of ``doc_id``, each range followed by the first row of the next as a guest.

    Ranges are cut at quantiles, so they hold about equally many rows wherever
    the ids lie. The last range is followed by the first row of all.
    Partitions hold whole ranges, sorted; columns: ``lot``, ``guest``,
    ``doc_id``, ``text``. Rows without an id come last, all in one range.
    """
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    place = F.coalesce("doc_id", F.lit(2**63 - 1))
    ranges = min(rows.count() // ROWS_TOGETHER + 1, RANGES)
    shares = [k / ranges for k in range(ranges)]
    cuts = rows.agg(F.percentile_approx(place, shares, 10 * RANGES)).first()[0] or [0]
    by_cut = rows.groupBy(_last_at_most(place, sorted(set(cuts)))).agg(F.min(place).alias("first"))
    firsts = sorted(r["first"] for r in by_cut.collect()) or [0]  # a row for each range
    lot = _last_at_most(place, firsts)
    own = F.struct(lot.alias("lot"), F.lit(False).alias("guest"))
    lent = F.struct(F.pmod(lot - 1, F.lit(len(firsts))).alias("lot"), F.lit(True).alias("guest"))
    places = F.explode(F.when(place.isin(firsts), F.array(own, lent)).otherwise(F.array(own)))
    dealt = rows.withColumn("at", places).select("at.lot", "at.guest", "doc_id", "text")
    return dealt.repartition(F.col("lot")).sortWithinPartitions("lot", "guest", F.asc_nulls_last("doc_id"), "text")


def _with_neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    common = common_hashes()
    held = None
    for part in (part for batch in batches for part in slices(batch, "text")):
        rows = part if held is None else pa.Table.from_batches([held, part]).combine_chunks().to_batches()[0]
        held = rows.slice(len(rows) - 1)
        texts = [t or "" for t in rows["text"].to_pylist()]
        n = len(texts) - 1
        if not n:
            continue
        cuts = [len(t) // 4 for t in texts]
        edited = [t[: len(t) - cut] + after[:cut] for t, cut, after in zip(texts, cuts, texts[1:])]
        sets, changed = signatures(rows["text"], common), signatures(pa.array(edited, pa.large_string()), common)
        own, after = sets[sets < np.uint64(n << 32)], sets[sets >= np.uint64(1 << 32)] - np.uint64(1 << 32)
        lengths = [len(t) for t in texts[:n]]
        digests = [hashlib.sha256(t.encode()).hexdigest() for t in edited]
        columns = [
            rows["doc_id"].slice(0, n), lengths, digests, fingerprints(own, n), fingerprints(changed, n),
            likeness(own, changed, n), likeness(own, after, n),
        ]
        out = pa.RecordBatch.from_arrays([c if isinstance(c, pa.Array) else pa.array(c) for c in columns], NEIGHBOURS)
        yield out.filter(pa.compute.invert(rows["guest"].slice(0, n)))


NEIGHBOURS = ["doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"]


def compare_with_edits(docs: DataFrame) -> DataFrame:
    """Fingerprint of every document and how it compares with an edited copy and with the next document.

    In the edited copy the last quarter of the characters is replaced by as
    many from the start of the next document in the order of ``doc_id``; the
    first follows the last. Null texts are empty, and an empty text has an
    empty fingerprint. Rows that share an id follow one another by their text.
    """
    return in_order(docs).mapInArrow(
        _with_neighbours,
        "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string,"
        " near_edited double, near_next double",
    )
