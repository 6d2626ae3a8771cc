"""Repeated lines, periodic runs and token alignment against plain versions, on rows made up for the tests."""

import os
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tidemark.llm import alignment, lines, periodic, queries

DOCS = "doc_id long, text string, kept string, version int"


def frame(spark, texts, ids=None):
    """Documents with two further columns named like ones that the operators use."""
    rows = [(i, t, "x", 1) for i, t in zip(ids or range(len(texts)), texts)]
    return spark.createDataFrame(rows, DOCS).repartition(3)


def test_lines_match_a_plain_version(spark):
    rng = random.Random(4)
    common = [f"This line stands in many documents, number {k}" for k in range(30)] + ["short", "", "ÄÖ line with capitals É"]
    texts = ["\n".join(rng.choice([" ", "\t\v", ""]) + rng.choice([str.upper, str])(rng.choice(common)) for _ in range(rng.randrange(1, 9))) for _ in range(60)]
    texts += [None, "", "\n", "own line of this document only\n\n", ("the same long line in one document\n" * 3000)]
    keys = defaultdict(set)
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    split = {i: [(line, line.strip(" \t\n\v\f\r").translate(lower)) for line in (t or "").split("\n")] for i, t in enumerate(texts)}
    for i, found in split.items():
        for _, key in found:
            keys[key].add(i)
    expected = {i: [x for x, k in found if len(k) < 20 or len(keys[k]) < 3 or max(keys[k]) == i] for i, found in split.items()}
    docs = frame(spark, texts)
    assert sum(map(len, expected.values())) < sum(map(len, split.values()))
    for r in lines.keep_bitmaps(docs).collect():
        kept = [split[r.doc_id][k][0] for run in r.kept for k in range(run["first"], run["first"] + run["lines"])]
        assert (r.n_lines, kept) == (len(split[r.doc_id]), expected[r.doc_id])
    left = lines.drop_repeated_lines(docs)
    assert left.columns == docs.columns
    assert {r.doc_id: r.text for r in left.collect()} == {i: None if texts[i] is None else "\n".join(e) for i, e in expected.items()}


def test_lines_of_rows_that_repeat_or_lack_an_id(spark):
    line = "a line of more than twenty characters"
    docs = frame(spark, [line, line + "\nx", line, line, line + "\ny"], [1, 1, 2, None, None])
    found = sorted(((r.doc_id, r.text) for r in lines.drop_repeated_lines(docs).collect()), key=str)
    assert found == [(1, ""), (1, "x"), (2, line), (None, ""), (None, "y")]
    assert lines.drop_repeated_lines(docs.where("doc_id = 1")).where(F.col("text").contains(line)).count() == 2
    assert lines.keep_bitmaps(docs.limit(0)).count() == 0


def plain_runs(words, least):
    found = set()
    for q in range(1, len(words) // 2 + 1):
        start = 0
        for end in [i for i in range(len(words) - q) if words[i] != words[i + q]] + [len(words) - q]:
            length = end - start + q
            if length >= max(least, 2 * q) and not any((start, length, p) in found for p in range(1, q)):
                found.add((start, length, q))
            start = end + 1
    return sorted(found, key=lambda r: (r[0], r[2]))


def test_periodic_runs_match_a_plain_version(spark):
    rng = random.Random(9)
    texts = [None, "", " \n", "one", "ab " * 11, "ab " * 12, "a b c " * 4000]
    texts += [" ".join(str(bin(i).count("1") % 2) for i in range(300))]  # has squares, but no word sequence three times in a row
    for _ in range(150):
        own = [rng.choice("abcdefgh"[: rng.choice([2, 3, 8])]) for _ in range(rng.randrange(90))]
        again = own[rng.randrange(len(own) + 1) :]
        texts.append(rng.choice([" ", "\n", " \t "]).join(own + again * rng.randrange(4)))
    for r in periodic.periodic_runs(frame(spark, texts), 12).collect():
        words = (texts[r.doc_id] or "").split()
        runs = plain_runs(words, 12) if len(words) < 5000 else [(0, 12000, 3)]
        assert r.n_words == len(words) and [tuple(x) for x in r.runs] == runs
        gone = {i for start, length, period in runs for i in range(start + period, start + length)}
        assert r.collapsed == " ".join(w for i, w in enumerate(words) if i not in gone)
    assert periodic.periodic_runs(frame(spark, ["a"]).limit(0)).count() == 0


def test_alignment_matches_a_plain_version(spark, monkeypatch):
    folder = os.environ["TOKENIZER_DIR"]
    files = [os.path.join(folder, name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
    first, second = Tokenizer.from_file(files[0]), SentencePieceProcessor(model_file=files[1])
    first.encode_special_tokens = True
    bytes_of = [alignment.byte_level_vocabulary(files[0]), alignment.piece_vocabulary(second)]
    texts = [None, "", " ", "plain words, twice: plain words", "naïve café 中文 😀 <|endoftext|> <s>", "a  b\t\nc", "mark \N{LOWER ONE EIGHTH BLOCK} inside",
             "unbelievable antidisestablishmentarianism 12345", "it's we'll don't"]
    texts += [texts[3]] * 5 + ["long text " * 20_000]
    expected, holding = {}, Counter()
    for i, text in enumerate(texts):
        sides = [first.encode(" " + text, add_special_tokens=False).ids, second.encode(text)] if text else [[], []]
        if [v.spell(ids).tobytes() if ids else b"" for v, ids in zip(bytes_of, sides)] != [(" " + text).encode() if text else b""] * 2:
            sides = [[], []]
        ends = [[sum(v.lengths[ids[: k + 1]]) for k in range(len(ids))] if len(ids) < 1000 else v.lengths[ids].cumsum().tolist() for v, ids in zip(bytes_of, sides)]
        owner = [[k for k, (lo, hi) in enumerate(zip([0, *e], e)) for _ in range(hi - lo)] for e in ends]
        links = Counter((sides[0][a], sides[1][b]) for a, b in set(zip(*owner)))
        shared = sorted(set(ends[0]) & set(ends[1]))
        groups, since = [], [0, 0]
        for end in shared:
            upto = [owner[0][end - 1] + 1, owner[1][end - 1] + 1]
            groups.append("|".join(",".join(map(str, ids[lo:hi])) for ids, lo, hi in zip(sides, since, upto)))
            since = upto
        expected[i] = (len(sides[0]), len(sides[1]), ";".join(groups), links)
        holding.update(links.keys())
    highest = {a: max(n for (x, _), n in holding.items() if x == a) for a, _ in holding}
    monkeypatch.setattr(alignment, "SLICES_IN_BLOCK", 1)
    found = alignment.aligned_tokens(frame(spark, texts), *files)
    assert {r.doc_id: (r.n_a, r.n_b, r.groups, r.n_groups) for r in found.collect()} == {
        i: (a, b, g, len(g.split(";")) if g else 0) for i, (a, b, g, _) in expected.items()}
    for r in alignment.with_corpus_counts(found).collect():
        links = expected[r.doc_id][3]
        assert r.n_links == sum(links.values()) and r.count_sum == sum(n * holding[pair] for pair, n in links.items())
        assert r.n_best == sum(n for pair, n in links.items() if holding[pair] == highest[pair[0]])
    assert alignment.with_corpus_counts(found.limit(0)).count() == 0
