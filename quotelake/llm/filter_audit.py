"""How quality filters interact: what each one removes, in every order of applying them.

Each document becomes a 32-bit truth table: bit S is set when the document
survives the subset S of the five filters. Counting each bit over all documents
of a part gives the survivors of every subset, and the effect of a filter after
any others is the difference of two such counts, so no order is ever run.
"""

from __future__ import annotations

import hashlib
from itertools import permutations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .storage import stored

FILTERS = "ABCDE"
COPY = 1 << FILTERS.index("E")
UPPER = b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"
SYMBOLS = b"#$%&*|"
SUBSETS = np.arange(32)
# SURVIVAL[f] is the truth table of a document that fails the filters in the bits of f.
SURVIVAL = np.array([sum(1 << s for s in range(32) if not s & f) for f in range(32)], np.uint32)
WITH_COPY = np.uint32(sum(1 << s for s in range(32) if s & COPY))

_REPORT = "part string, filter_order string, step int, kept long, removed long, redundant long, unique_fails long, good_lost long, toxic_lost long, shapley long"


def text_failures(text: bytes) -> int:
    """The filters A to D that a text fails, as bits."""
    words = text.split()
    short = len(words) < 200
    repetitive = 100 * len(set(words)) < 50 * len(words)
    # Continuation bytes are no code points of their own.
    chars = len(text) if text.isascii() else len(text.decode())
    shouting = 100 * (len(text) - len(text.translate(None, UPPER))) > 3 * chars
    symbols = len(text.translate(None, SYMBOLS)) < len(text)
    return short | repetitive << 1 | shouting << 2 | symbols << 3


def document_failures(docs: DataFrame) -> DataFrame:
    """One narrow row per document: its part, a digest of its text and the failed filters A to D.

    A null text counts as an empty one, a null language as the part ``""``.
    """

    def run(batches):
        for batch in batches:
            digests, fails = [], []
            for text in batch.column(2):
                data = (text.as_py() or "").encode()
                digests.append(hashlib.blake2b(data, digest_size=16).digest())
                fails.append(text_failures(data))
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(digests, pa.binary()), pa.array(fails, pa.int32())], ["doc_id", "part", "digest", "fails"])

    narrow = docs.select(F.col("doc_id").cast("long"), F.coalesce("lang", F.lit("")).alias("part"), "text")
    return narrow.mapInArrow(run, "doc_id long, part string, digest binary, fails int")


def bit_counts(words: np.ndarray) -> np.ndarray:
    """How many of the 32-bit words have each bit set.

    Carry-save adders turn three words of one weight into a sum word of the
    same and a carry word of twice the weight, for all 32 positions at once,
    until at most two words of each weight are left to be read bit by bit.
    """
    counts, weight = np.zeros(32, np.int64), 1
    while len(words):
        carries = [words[:0]]
        while len(words) > 2:
            n = len(words) // 3
            a, b, c = words[:n], words[n : 2 * n], words[2 * n : 3 * n]
            either = a ^ b
            carries.append(a & b | either & c)
            words = np.concatenate([either ^ c, words[3 * n :]])
        for word in words:
            counts += weight * (word >> SUBSETS & 1).astype(np.int64)
        words, weight = np.concatenate(carries), 2 * weight
    return counts


def subset_survivors(documents: DataFrame) -> DataFrame:
    """Per part and subset of the filters: how many documents survive it, also among the good and the toxic ones.

    ``documents`` has the columns part, digest, fails (without E), doc_id,
    good and toxic. Filter E keeps only the first document of each text. So
    subsets with E are counted over these first documents and all others over
    all documents, and no text's copies have to meet in one place. A repeated
    row is a copy of the first one; documents without an id come after all others.
    """
    row = ["part", "fails", "good", "toxic"]
    first = F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", *row)).alias("first")
    firsts = documents.groupBy("digest").agg(first).select(*[f"first.{c}" for c in row], F.lit(True).alias("is_first"))
    words = documents.select(*row, F.lit(False).alias("is_first")).unionByName(firsts)

    def run(batches):
        for batch in batches:
            part = batch.column(0).dictionary_encode()
            fails, good, toxic, first = (batch.column(i).to_numpy(zero_copy_only=False) for i in range(1, 5))
            survival = SURVIVAL[fails] & np.where(first, WITH_COPY, ~WITH_COPY)
            codes = part.indices.to_numpy()
            order = np.argsort(codes, kind="stable")
            bounds = np.searchsorted(codes[order], np.arange(len(part.dictionary) + 1))
            for name, start, stop in zip(part.dictionary.to_pylist(), bounds[:-1], bounds[1:]):
                rows = order[start:stop]
                counts = [bit_counts(survival[r]) for r in (rows, rows[good[rows]], rows[toxic[rows]])]
                yield pa.RecordBatch.from_arrays([pa.array([name] * 32), pa.array(SUBSETS, pa.int32()), *map(pa.array, counts)], ["part", "subset", "docs", "good", "toxic"])

    counted = words.mapInArrow(run, "part string, subset int, docs long, good long, toxic long")
    return counted.groupBy("part", "subset").agg(*[F.sum(c).alias(c) for c in ("docs", "good", "toxic")])


def order_effects(part: str, docs: np.ndarray, good: np.ndarray, toxic: np.ndarray) -> pd.DataFrame:
    """The effect of every filter in every order, from the survivors of the 32 subsets."""
    every = len(docs) - 1
    rows, total = [], dict.fromkeys(FILTERS, 0)
    for order in permutations(FILTERS):
        before = 0
        for step, name in enumerate(order, 1):
            own = 1 << FILTERS.index(name)
            after = before | own
            removed = docs[before] - docs[after]
            total[name] += removed
            redundant = docs[0] - docs[own] - removed
            rows.append((part, "".join(order), step, docs[after], removed, redundant, docs[every ^ own] - docs[every], good[before] - good[after], toxic[before] - toxic[after]))
            before = after
    out = pd.DataFrame(rows, columns=[c.split()[0] for c in _REPORT.split(", ")[:-1]])
    out["shapley"] = [total[order[step - 1]] for order, step in zip(out["filter_order"], out["step"])]
    return out


def audit(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Effect of the filters on ``docs``, one row per part, order and step.

    ``docs`` has doc_id, text and lang; ``labels`` has doc_id, quality and
    toxic. A document with several label rows is good or toxic if one of them
    says so, and neither if there is none. Empty tables give no rows.
    """
    marks = labels.groupBy("doc_id").agg(*[F.max(F.coalesce(F.col(c) == 1, F.lit(False))).alias(name) for c, name in (("quality", "good"), ("toxic", "toxic"))])
    marked = document_failures(docs).join(marks, "doc_id", "left").fillna(False, ["good", "toxic"])
    survivors = subset_survivors(stored(marked, "filter-failures"))

    def report(key, subsets):
        subsets = subsets.sort_values("subset")
        return order_effects(key[0], *(subsets[c].to_numpy() for c in ("docs", "good", "toxic")))

    return survivors.groupBy("part").applyInPandas(report, _REPORT)
