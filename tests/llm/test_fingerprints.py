"""Hash trees against trees built in plain Python, on small made-up texts."""

import hashlib
import re

from pyspark.sql import functions as F

from quotelake.llm import fingerprints

TEXTS = ["one line", "a.\nb, c.\n\nsecond part\nend\n", "a.\nb, c.\n\n \n\n\nthird", "", None, "\n\n\n", "x" * 1000, "é. ü\r\n\r\nz"]


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def lines(text):
    return re.findall(r"[^\n]*\n|[^\n]+$", text) or [""]


def root(text):
    sections, current = [], []
    parts = lines(text or "")
    for i, line in enumerate(parts):
        current.append(line)
        blank = not line.strip(" \t\r\n") and i > 0
        if blank and not (i + 1 < len(parts) and parts[i + 1].endswith("\n") and not parts[i + 1].strip(" \t\r\n")):
            sections.append(current)
            current = []
    if current:
        sections.append(current)
    return sha("".join(sha("".join(map(sha, s))) for s in sections))


def trees(spark, texts):
    return fingerprints.with_hash_trees(spark.createDataFrame(list(enumerate(texts)), "id long, text string"), tree="text")


def test_roots_equal_plain_trees(spark):
    found = {r["id"]: r["tree"]["root"] for r in trees(spark, TEXTS).collect()}
    assert found == {i: root(t) for i, t in enumerate(TEXTS)}
    assert len(set(found.values())) == len(TEXTS) - 1  # null and empty are the same


def test_phrases_cover_the_text(spark):
    whole = F.array_join(F.regexp_extract_all("text", F.lit(fingerprints.PHRASE), F.lit(0)), "")
    df = spark.createDataFrame([(t or "",) for t in TEXTS], "text string")
    assert df.where(whole != F.col("text")).count() == 0


def test_likeness(spark):
    pairs = [("a. b. c. d.", "a. b. c. x."), ("a. b.", "a. b."), ("", None), ("a", ""), ("a. b.", "b. a. ")]
    df = spark.createDataFrame(pairs, "a string, b string")
    out = fingerprints.with_hash_trees(df, x="a", y="b").select(fingerprints.likeness(F.col("x"), F.col("y"))).collect()
    assert [round(r[0], 3) for r in out] == [0.75, 1.0, 1.0, 0.0, 0.0]


def test_edits_are_located(spark):
    before = ["p\nq\n\nr\ns\n", "same\n", "gone"]
    after = ["p\nq\n\nr\nnew\n", "same\n", None, "added\ntwo"]
    found = fingerprints.edited_paragraphs(trees(spark, before), trees(spark, after), "id").collect()
    assert sorted(map(tuple, found)) == [(0, 1, 1), (2, 0, 0), (3, 0, 0), (3, 0, 1)]
    assert fingerprints.edited_paragraphs(trees(spark, before), trees(spark, before), "id").count() == 0
