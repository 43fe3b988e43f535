"""Removal of long passages that occur more than once, by bucket-pointer refinement.

Every start of a passage belongs to a bucket of suffixes, at first that of the
smallest q-gram within the passage. Neighbouring starts that share a q-gram form
a cell. Equal cells are settled as a whole, and one of them stands for all, so
large groups of copies are refined once. Cells that share a q-gram with different
cells meet, with their bytes, in one task. There, buckets of short grams are
refined by sorting on the bucket identifiers of later offsets; each round reuses
the identifiers of the one before and doubles the length that a bucket shares.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .arrays import RangeHashes, mix, text_blocks
from .storage import stored, text_buckets

GRAM = 24
_CELLS = "bucket int, keys binary, starts binary, sizes binary, grams binary, wholes binary"
_RANGES = "row_key long, start long, stop long, kind int"
_TO_REFINE = "bucket int, keys binary, starts binary, sizes binary, kinds binary, grams binary, texts binary"
#: Bytes of cells that are refined at once, which takes about 80 times as much memory; cells that share a q-gram stay together.
_SLICE = 1 << 20
#: Kinds of ranges of starts: known to be repeated; to be refined; repeated, and refined for others' sake.
REPEATED, OPEN, WITNESS = 0, 1, 2


def _smallest_grams(hashes: RangeHashes, width: int) -> tuple[np.ndarray, np.ndarray]:
    """For every passage start, the place of the smallest q-gram inside, and all q-gram hashes."""
    grams = mix(hashes.windows(GRAM))
    low = grams & np.uint64(0xFFFFFFFF00000000) | np.arange(len(grams), dtype=np.uint64)
    reach, step = width - GRAM + 1, 1
    while 2 * step <= reach:
        low = np.minimum(low[:-step], low[step:])
        step *= 2
    rest = reach - step
    low = np.minimum(low[: len(low) - rest], low[rest:]) if rest else low
    return (low & np.uint64(0xFFFFFFFF)).astype(np.int64), grams


def _deal(buckets: int, by: np.ndarray, columns: list[np.ndarray], names: list[str]):
    """One row of packed columns for each bucket of ``by``."""
    bucket = ((by >> np.uint64(32)) * np.uint64(buckets) >> np.uint64(32)).astype(np.int64)
    order = np.argsort(bucket, kind="stable")
    edges = np.searchsorted(bucket[order], np.arange(buckets + 1))
    columns = [c[order] for c in columns]
    some = np.flatnonzero(np.diff(edges))
    packed = [pa.array([c[edges[b] : edges[b + 1]].tobytes() for b in some], pa.binary()) for c in columns]
    return pa.RecordBatch.from_arrays([pa.array(some, pa.int32()), *packed], ["bucket", *names])


def _find_cells(width: int, buckets: int):
    if width >= 1 << 16:
        raise ValueError("width must be below 65536")

    def run(batches):
        for batch in batches:
            keys = batch.column(0).to_numpy()
            for row, data, offsets in text_blocks(batch.column(1)):
                if len(data) < width:
                    continue
                hashes = RangeHashes(data)
                at, grams = _smallest_grams(hashes, width)
                starts = np.arange(len(at))
                text = np.searchsorted(offsets, starts, "right") - 1
                valid = starts + width <= offsets[text + 1]
                starts, at, text = starts[valid], at[valid], text[valid]
                if not len(starts):
                    continue
                first = np.flatnonzero(np.concatenate(([True], (at[1:] != at[:-1]) | (text[1:] != text[:-1]))))
                begin, text = starts[first], text[first]
                end = starts[np.append(first[1:], len(starts)) - 1] + 1
                whole = mix(hashes.of(begin, end + width - 1) + (end - begin).astype(np.uint64))
                gram = grams[at[first]]
                local = offsets[text]
                # Half of the q-gram's hash will do: a chance match only refines more cells.
                columns = [keys[row + text], (begin - local).astype("<u4"), (end - begin).astype("<u2"), gram.astype("<u4"), whole]
                yield _deal(buckets, gram, columns, ["keys", "starts", "sizes", "grams", "wholes"])

    return run


def _unpack(table: pa.Table, types: dict[str, str]) -> list[np.ndarray]:
    return [np.concatenate([np.frombuffer(x, t) for x in table[name].to_pylist()]) for name, t in types.items()]


def _compare_cells(table: pa.Table) -> pa.Table:
    """Settle the cells of one range of q-grams, or mark them for refinement."""
    keys, starts, sizes, grams, wholes = _unpack(table, {"keys": "i8", "starts": "<u4", "sizes": "<u2", "grams": "<u4", "wholes": "u8"})
    order = np.lexsort((wholes, grams))
    grams, wholes = grams[order], wholes[order]
    new_gram = np.concatenate(([True], grams[1:] != grams[:-1]))
    new_whole = new_gram | np.concatenate(([True], wholes[1:] != wholes[:-1]))
    whole = np.cumsum(new_whole) - 1
    copies = np.bincount(whole)
    of_gram = np.cumsum(new_gram) - 1
    variants = np.bincount(of_gram[new_whole])[of_gram]
    copied = copies[whole] > 1
    kind = np.where(copied, np.where(new_whole & (variants > 1), WITNESS, REPEATED), OPEN)
    keep = copied | (variants > 1)
    order = order[keep]
    starts = starts[order].astype("i8")
    columns = [keys[order], starts, starts + sizes[order], kind[keep].astype("i4"), grams[keep].astype("i8")]
    return pa.table(columns, ["row_key", "start", "stop", "kind", "gram"])


def _pieces(begin: np.ndarray, size: np.ndarray) -> np.ndarray:
    """All places of the ranges that start at ``begin``, one range after the other."""
    return np.repeat(begin - np.concatenate(([0], np.cumsum(size)[:-1])), size) + np.arange(size.sum())


def _cut_cells(width: int, buckets: int):
    """Send the bytes of the cells to refine to their q-gram's bucket."""

    def run(batches):
        for batch in batches:
            keys, ranges = batch.column(0).to_numpy(), batch.column(2)
            for row, data, offsets in text_blocks(batch.column(1)):
                n = len(offsets) - 1
                mine = ranges.slice(row, n)
                flat, per = mine.flatten(), np.diff(mine.offsets.to_numpy())
                begin, end, kind, gram = (flat.field(i).to_numpy() for i in range(4))
                text = np.repeat(np.arange(n), per)
                bucket = gram * buckets >> 32
                order = np.argsort(bucket, kind="stable")
                begin, size, text = begin[order], (end - begin)[order], text[order]
                edges = np.searchsorted(bucket[order], np.arange(buckets + 1))
                length = size + width - 1
                cut = data[_pieces(begin + offsets[text], length)]
                ends = np.concatenate(([0], np.cumsum(length)))
                some = np.flatnonzero(np.diff(edges))
                columns = [keys[row + text], begin.astype("<u4"), size.astype("<u2"), kind[order].astype("u1"), gram[order].astype("<u4")]
                packed = [pa.array([c[edges[b] : edges[b + 1]].tobytes() for b in some], pa.binary()) for c in columns]
                texts = pa.array([cut[ends[edges[b]] : ends[edges[b + 1]]].tobytes() for b in some], pa.binary())
                names = ["bucket", "keys", "starts", "sizes", "kinds", "grams", "texts"]
                yield pa.RecordBatch.from_arrays([pa.array(some, pa.int32()), *packed, texts], names)

    return run


def _shared_buckets(suffixes: np.ndarray, n: int) -> np.ndarray:
    """Number the distinct values of ``suffixes`` from 1; a value that occurs once gets 0."""
    order = np.argsort(suffixes)
    ranked = suffixes[order]
    first = np.concatenate(([True], ranked[1:] != ranked[:-1]))
    alone = first & np.append(first[1:], True)
    out = np.empty(n, np.uint64)
    out[order] = np.where(alone, 0, np.cumsum(first)).astype(np.uint64)
    return out


def repeated_starts(data: np.ndarray, sizes: np.ndarray, width: int) -> np.ndarray:
    """Places in ``data`` at which a string of ``width`` bytes starts that also starts elsewhere in it.

    ``data`` holds texts of the given sizes, one after the other; strings do not cross them.
    """
    room = np.repeat(np.cumsum(sizes), sizes) - np.arange(len(data))
    length = -(-width // 8)
    places = np.flatnonzero(room >= length)
    bucket = np.zeros(len(data), np.uint64)
    bucket[places] = _shared_buckets(mix(RangeHashes(data).windows(length))[places], len(places))
    while length < width:
        step = min(length, width - length)
        # A suffix that is alone in its bucket, now or at the later offset, equals no other.
        places = places[(room[places] >= length + step) & (bucket[places] > 0)]
        places = places[bucket[places + step] > 0]
        refined = _shared_buckets(bucket[places] << np.uint64(32) | bucket[places + step], len(places))
        bucket[:] = 0
        bucket[places] = refined
        length += step
    return places[bucket[places] > 0]


def _refine_cells(width: int):
    """Find the repeated starts of cells that share q-grams."""

    def run(table: pa.Table) -> pa.Table:
        types = {"keys": "i8", "starts": "<u4", "sizes": "<u2", "kinds": "u1", "grams": "<u4", "texts": "u1"}
        keys, starts, sizes, kinds, grams, data = _unpack(table, types)
        order = np.argsort(grams, kind="stable")
        length = sizes.astype(np.int64) + width - 1
        begin = np.concatenate(([0], np.cumsum(length)[:-1]))
        gram_starts = np.flatnonzero(np.concatenate(([True], np.diff(grams[order]) != 0)))
        before = np.concatenate(([0], np.cumsum(length[order])))[gram_starts]
        cuts = gram_starts[np.concatenate(([True], np.diff(before // _SLICE) != 0))]
        out = []
        for cells in np.split(order, cuts[1:]):
            found = repeated_starts(data[_pieces(begin[cells], length[cells])], length[cells], width)
            ends = np.cumsum(length[cells])
            cell = np.searchsorted(ends, found, "right")
            mine = kinds[cells[cell]] == OPEN
            found, cell = found[mine], cell[mine]
            if not len(found):
                continue
            first = np.flatnonzero(np.concatenate(([True], (np.diff(found) > 1) | (np.diff(cell) > 0))))
            last = np.append(first[1:], len(found)) - 1
            at = cells[cell[first]]
            start = starts[at].astype(np.int64) + found[first] - (ends - length[cells])[cell[first]]
            out.append((keys[at], start, start + found[last] - found[first] + 1))
        columns = [np.concatenate(x) for x in zip(*out)] if out else [np.zeros(0, np.int64)] * 3
        return pa.table([*columns, np.zeros(len(columns[0]), "i4")], ["row_key", "start", "stop", "kind"])

    return run


def _spanned(docs: DataFrame, width: int, text_col: str) -> DataFrame:
    """Each row of ``docs`` as ``doc``, so that its names clash with no others, and its ``spans``."""
    if width < 2 * GRAM:
        raise ValueError(f"width must be at least {2 * GRAM}")
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    ids = [c for c, t in docs.dtypes if t in ("bigint", "int", "string") and c != text_col]
    keyed = docs.select(F.xxhash64(*ids, text).alias("row_key"), F.struct(*docs.columns).alias("doc"))
    texts = docs.select(F.xxhash64(*ids, text).alias("row_key"), text.alias("text"))
    buckets = text_buckets(texts, "text")
    cells = texts.mapInArrow(_find_cells(width, buckets), _CELLS)
    ranges = stored(cells.groupBy("bucket").applyInArrow(_compare_cells, _RANGES + ", gram long"), "cells")
    grouped = lambda df, *columns: df.groupBy("row_key").agg(F.collect_list(F.struct(*columns)).alias("ranges"))
    shared = texts.join(grouped(ranges.where(F.col("kind") != REPEATED), "start", "stop", "kind", "gram"), "row_key").select("row_key", "text", "ranges")
    refined = shared.mapInArrow(_cut_cells(width, buckets), _TO_REFINE).groupBy("bucket").applyInArrow(_refine_cells(width), _RANGES)
    settled = ranges.where(F.col("kind") != OPEN).drop("gram").unionByName(refined)
    span = "array<struct<start:bigint,stop:bigint>>"
    merged = grouped(settled, "start", "stop").mapInArrow(_merge(width), f"row_key long, spans {span}")
    return keyed.join(merged, "row_key", "left").select("doc", F.coalesce("spans", F.array().cast(span)).alias("spans"))


def repeated_spans(docs: DataFrame, width: int = 200, text_col: str = "text") -> DataFrame:
    """Add ``spans``: the byte ranges of every whole text covered by repeated passages.

    A passage is any run of ``width`` bytes (at least twice the q-gram) that
    starts at another place too, in the same text or another; overlaps count and
    no passage crosses texts. Spans are sorted, maximal and 0-based, [start,
    stop). A null, empty or short text has none. All rows and
    columns stay, but a column named ``spans`` is replaced; of repeated rows each
    is the other's copy.
    """
    found = _spanned(docs, width, text_col)
    return found.select(*[F.col("doc")[c].alias(c) for c in docs.columns if c != "spans"], "spans")


def _merge(width: int):
    """Join ranges of starts into maximal covered byte ranges."""

    def run(batches):
        for batch in batches:
            spans = []
            for ranges in batch.column(1):
                begin, end = (ranges.values.field(i).to_numpy() for i in range(2))
                order = np.argsort(begin, kind="stable")
                begin, end = begin[order], np.maximum.accumulate(end[order] + width - 1)
                first = np.flatnonzero(np.concatenate(([True], begin[1:] > end[:-1])))
                last = np.append(first[1:], len(begin)) - 1
                spans.append([{"start": a, "stop": b} for a, b in zip(begin[first].tolist(), end[last].tolist())])
            kind = pa.list_(pa.struct([("start", pa.int64()), ("stop", pa.int64())]))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(spans, kind)], ["row_key", "spans"])

    return run


def kept_bytes(text: str | None, spans: list[dict]) -> bytes:
    """What remains of a text's UTF-8 bytes without its spans."""
    data, out, at = (text or "").encode(), [], 0
    for s in spans:
        out.append(data[at : s["start"]])
        at = s["stop"]
    return b"".join([*out, data[at:]])


def without_repeats(docs: DataFrame, width: int = 200, text_col: str = "text") -> DataFrame:
    """Remove repeated passages from every text; all columns and rows stay.

    A character of which only some bytes are covered goes as a whole.
    """
    cleaned = F.udf(lambda text, spans: kept_bytes(text, spans).decode("utf-8", "ignore"), "string", useArrow=True)
    text = F.col("doc")[text_col]
    text = F.when(F.size("spans") > 0, cleaned(text, "spans")).otherwise(text)
    return _spanned(docs, width, text_col).select(*[(text if c == text_col else F.col("doc")[c]).alias(c) for c in docs.columns])
