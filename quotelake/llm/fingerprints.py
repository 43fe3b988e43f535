"""Fingerprints of documents as hash trees over their sections and paragraphs.

A paragraph is a line with its line end; a section ends with a blank line. Each
paragraph has the SHA-256 digest of its text, each section that of its
paragraphs' digests, and the root that of the sections' digests. Equal roots
mean equal texts. Where roots differ, only the branches that differ have to be
followed to find the edits. Each paragraph also keeps short hashes of its
phrases, so that two trees tell how alike their texts are without the texts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PARAGRAPH_END = r"(?<=\n)(?!\z)"
# A line of up to 80 blanks counts as blank.
SECTION_END = PARAGRAPH_END + r"(?<=\n[ \t\r]{0,80}\n)(?![ \t\r]*+\n)"
# A phrase runs to the next punctuation mark or line end, or over 64 characters.
PHRASE = r"[^.,;:!?\n]{1,64}+[.,;:!?\n]*+|[.,;:!?\n]++"


def _sections(text: Column) -> Column:

    def paragraph(p):
        return F.struct(F.sha2(p, 256).alias("digest"), F.transform(F.regexp_extract_all(p, F.lit(PHRASE), F.lit(0)), lambda phrase: F.xxhash64(phrase)).alias("phrases"))

    def section(s):
        return F.transform(F.split(s, PARAGRAPH_END), paragraph)

    def digested(paragraphs):
        return F.struct(_joint_digest(paragraphs).alias("digest"), paragraphs.alias("paragraphs"))

    return F.transform(F.transform(F.split(F.coalesce(text, F.lit("")), SECTION_END), section), digested)


def _joint_digest(parts: Column) -> Column:
    return F.sha2(F.array_join(F.transform(parts, lambda p: p["digest"]), ""), 256)


def with_hash_trees(df: DataFrame, **texts: str) -> DataFrame:
    """Add to ``df`` a tree column for each keyword, of the text column it names.

    A tree has its ``root`` digest and its ``sections``, each with a ``digest``
    and ``paragraphs``, each of these with a ``digest`` and the hashes of its
    ``phrases``. A null text has the tree of an empty one.
    """
    sections = df.select("*", *[_sections(F.col(text)).alias(name) for name, text in texts.items()])
    return sections.withColumns({name: F.struct(_joint_digest(F.col(name)).alias("root"), F.col(name).alias("sections")) for name in texts})


def likeness(a: Column, b: Column) -> Column:
    """How alike the texts of two trees are, from 0 to 1: the share of distinct phrases that both have.

    It is 1 for equal texts, empty ones included.
    """

    def phrases(tree):
        return F.array_distinct(F.flatten(F.transform(F.flatten(tree["sections"]["paragraphs"]), lambda p: p["phrases"])))

    common = 2.0 * F.size(F.array_intersect(phrases(a), phrases(b)))
    return F.when(a["root"] == b["root"], 1.0).otherwise(common / F.greatest(F.lit(1), F.size(phrases(a)) + F.size(phrases(b))))


def edited_paragraphs(before: DataFrame, after: DataFrame, key: str, tree: str = "tree") -> DataFrame:
    """Where documents changed: the paragraphs of ``after`` that the same document did not have ``before``.

    Only documents with different roots are opened, and of them only sections
    with a new digest. Returns ``key``, ``section`` and ``paragraph``, both
    counted from 0. Documents that are new, or whose key is null, are new as a
    whole. ``key`` must be unique in both tables.
    """
    old, new = (df.select(F.col(key).alias("key"), F.col(tree).alias("tree")) for df in (before, after))
    changed = new.join(old.select("key", F.col("tree.root").alias("root")), "key", "left").where(~F.col("tree.root").eqNullSafe(F.col("root")))

    def sections(df):
        return df.select("key", F.posexplode("tree.sections").alias("section", "s")).select("key", "section", F.col("s.digest").alias("digest"), F.col("s.paragraphs").alias("paragraphs"))

    def paragraphs(df):
        return df.select("key", "section", F.posexplode("paragraphs").alias("paragraph", "p")).select("key", "section", "paragraph", F.col("p.digest").alias("digest"))

    opened = sections(changed.select("key", "tree")).join(sections(old).select("key", "digest"), ["key", "digest"], "left_anti")
    found = paragraphs(opened).join(paragraphs(sections(old)).select("key", "digest"), ["key", "digest"], "left_anti")
    return found.select(F.col("key").alias(key), "section", "paragraph")
