"""Packing of tokenised documents into fixed windows with little padding.

Documents are cut into whole windows and one remainder each. How remainders
share windows is decided on the histogram of their lengths alone: shallow
combinations of lengths that fill a window are enumerated, non-negative least
squares finds how often to use each, the counts are rounded down, and what is
left is packed greedily. Each piece then finds its place by its rank among the
pieces of its length, so the work per document is distributed.
"""

from __future__ import annotations

import zlib
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .bpe import PIECES, codec, default_vocabulary
from .storage import stored

WINDOW, END_ID = 1024, 0


def combinations(window: int, lengths: np.ndarray) -> list[tuple[int, ...]]:
    """Pairs, and triples around a ladder of middle lengths, that exactly fill a window."""
    have = set(lengths.tolist())
    out = [(a, window - a) for a in range(window // 2, window) if a in have and window - a in have]
    for middle in [m for m in range(8, window // 2, max(1, window // 32)) if m in have]:
        out += [(a, middle, window - a - middle) for a in range((window - middle + 1) // 2, window - middle) if a in have and window - a - middle in have]
    return out


def fit_counts(combos: list[tuple[int, ...]], histogram: np.ndarray, sweeps: int = 60) -> np.ndarray:
    """Non-negative least squares: uses of each combination that best reproduce the histogram.

    Solved by projected gradient steps over the sparse columns; each column has
    at most three entries and each row's share is bounded by its column count.
    """
    if not combos:
        return np.zeros(0)
    column = np.repeat(np.arange(len(combos)), list(map(len, combos)))
    row = np.fromiter((length for c in combos for length in c), np.int64)
    sharing = np.bincount(row, minlength=len(histogram)).astype(float)
    step = 1 / np.bincount(column, sharing[row])
    x = y = np.zeros(len(combos))
    for k in range(1, sweeps * 10):
        left = histogram - np.bincount(row, y[column], len(histogram))
        new = np.maximum(0, y + step * np.bincount(column, left[row]))
        x, y = new, new + (k - 1) / (k + 2) * (new - x)
    return x


def plan(histogram: np.ndarray, window: int = WINDOW) -> list[tuple[tuple[int, ...], int]]:
    """(lengths that share a window, number of such windows), covering the histogram exactly."""
    left = histogram.astype(np.int64).copy()
    patterns = [((window,), int(left[window]))] if left[window] else []
    left[window] = 0
    combos = combinations(window, np.flatnonzero(left))
    for combo, uses in sorted(zip(combos, fit_counts(combos, left.astype(float))), key=lambda x: -x[1]):
        need = {length: combo.count(length) for length in combo}
        n = min(int(uses + 1e-6), *(left[length] // k for length, k in need.items()))
        if n > 0:
            patterns.append((combo, int(n)))
            for length in combo:
                left[length] -= n
    while left.any():
        # The longest piece, then always the longest that still fits.
        combo, room, spare = [], window, left.copy()
        while len(fits := np.flatnonzero(spare[: room + 1])):
            combo.append(int(fits[-1]))
            spare[fits[-1]] -= 1
            room -= fits[-1]
        n = min(left[length] // combo.count(length) for length in set(combo))
        patterns.append((tuple(combo), int(n)))
        for length in combo:
            left[length] -= n
    return patterns


@lru_cache(maxsize=2)
def _fast_encoder(path: str) -> tiktoken.Encoding:
    """The vocabulary file's tokens in a compiled encoder; it yields the same ids."""
    tokens = codec(path)
    special = set(tokens.special.values())
    ranks = {b: i for i, b in enumerate(tokens.token_bytes) if i not in special and b}
    return tiktoken.Encoding("vocabulary", pat_str=PIECES.pattern, mergeable_ranks=ranks, special_tokens=tokens.special)


def pack(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", window: int = WINDOW, vocabulary: str | None = None) -> DataFrame:
    """Pack all documents' tokens, each followed by the end id 0, into windows.

    Returns one row per piece: (doc_id, start, length, ids_crc32, doc_tokens,
    sequence_id, offset). Pieces of a document do not overlap and cover it;
    those of a sequence follow each other without gaps from offset 0. A null or
    empty text is one end token; repeated rows are packed each; no rows give
    none; other columns are ignored.
    """
    path = vocabulary or default_vocabulary()
    docs = docs.select(docs[id_col].cast("long").alias("doc_id"), docs[text_col].cast("string").alias("text"))

    def cut(batches):
        encoder, end = _fast_encoder(path), np.array([END_ID], np.uint32)
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids = np.append(encoder.encode_to_numpy(text.as_py() or "", allowed_special="all"), end).astype("<u4")
                for a in range(0, len(ids), window):
                    piece = ids[a : a + window]
                    rows.append((doc_id, a, len(piece), zlib.crc32(piece.tobytes()), len(ids)))
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*rows)], ["doc_id", "start", "length", "ids_crc32", "doc_tokens"])

    pieces = stored(docs.mapInArrow(cut, "doc_id long, start long, length long, ids_crc32 long, doc_tokens long"), "pieces")
    # Pieces of one length are numbered in shares, so that no length meets in one task.
    share = F.pmod(F.xxhash64("doc_id", "start"), F.lit(256)).cast("int")
    by_share = pieces.groupBy("length", share.alias("share")).agg(F.count("*").alias("n"))
    before = by_share.select("length", "share", "n", (F.sum("n").over(Window.partitionBy("length").orderBy("share")) - F.col("n")).alias("before"))
    histogram = np.zeros(window + 1, np.int64)
    for r in by_share.groupBy("length").agg(F.sum("n").alias("n")).collect():
        histogram[r["length"]] = r["n"]
    segments, used, sequence = [], np.zeros(window + 1, np.int64), 0
    for combo, n in plan(histogram, window):
        offset = 0
        for length in combo:
            segments.append((int(length), int(used[length]), int(used[length] + n), sequence, int(offset)))
            used[length] += n
            offset += length
        sequence += n
    spark = docs.sparkSession
    # At most a few thousand patterns, whatever the number of documents.
    places = spark.createDataFrame(segments, "length long, first long, last long, sequence long, offset long")
    places = places.groupBy("length").agg(F.array_sort(F.collect_list(F.struct("first", "last", "sequence", "offset"))).alias("places"))
    rank = F.row_number().over(Window.partitionBy("length", "share").orderBy("doc_id", "start")) - 1
    ranked = pieces.withColumn("share", share).withColumn("rank", rank).join(F.broadcast(before.drop("n")), ["length", "share"])
    ranked = ranked.withColumn("rank", F.col("rank") + F.col("before")).join(F.broadcast(places), "length")
    place = F.filter("places", lambda p: (p["first"] <= F.col("rank")) & (F.col("rank") < p["last"]))[0]
    return ranked.withColumn("place", place).select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens",
        (F.col("place.sequence") + F.col("rank") - F.col("place.first")).alias("sequence_id"),
        F.col("place.offset").alias("offset"),
    )
