"""Language-model scores of whole texts.

:func:`unigram_scores` counts every word of the training texts and scores each
text with add-one smoothing. :class:`MixingModel` predicts texts bit by bit: a
predictor for each context length reads the counts of the bytes that followed,
gated weights combine them in the logistic domain, and an adaptive map refines
the result. Its total over a text's bits gives bits per byte.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .arrays import LOWER, mix, text_blocks, word_hashes, words
from .storage import LARGE_ROWS, passing_tables, stored, text_buckets

# --- word counts -------------------------------------------------------------

#: A word in this share of a block's texts (and in MANY texts) travels apart from the other words.
COMMON_SHARE, MANY = 0.1, 64
_COLUMNS = {"bucket": pa.int32(), "word": pa.int64(), "ids": pa.binary(), "words": pa.binary(), "trained": pa.binary(), "texts": pa.binary(), "at": pa.binary(), "times": pa.binary()}
_BLOCK_SCHEMA = "bucket int, word long, ids binary, words binary, trained binary, texts binary, at binary, times binary"
_SUMS_SCHEMA = "block long, ids binary, base binary, known binary, tokens long, distinct long, word long, count long"


def _runs(sorted_values: np.ndarray) -> np.ndarray:
    """Starts of runs of equal values."""
    if not len(sorted_values):
        return np.zeros(0, np.int64)
    return np.flatnonzero(np.concatenate(([True], sorted_values[1:] != sorted_values[:-1])))


def _count_blocks(buckets: int):
    """Word occurrences by block of texts, dealt to buckets by the words' hashes."""

    def block(ids: np.ndarray, trains: np.ndarray, hashed: np.ndarray, at: np.ndarray):
        order = np.argsort(hashed, kind="stable")
        hashed, at = hashed[order], at[order]
        pair = _runs(hashed * np.uint64(0x9E3779B97F4A7C15) + at.astype(np.uint64))
        times = np.diff(np.append(pair, len(hashed)))
        hashed, at = hashed[pair], at[pair]
        first = _runs(hashed)
        texts = np.diff(np.append(first, len(hashed)))
        trained = np.add.reduceat(times * trains[at], first) if len(first) else texts
        word = hashed[first]
        common = (texts >= MANY) & (texts >= COMMON_SHARE * len(ids))
        for w in np.flatnonzero(common):
            mine = slice(first[w], first[w] + texts[w])
            yield -1, word[w : w + 1].view(np.int64)[0], ids[at[mine]].tobytes(), b"", b"", b"", b"", times[mine].astype("<u4").tobytes()
        keep = ~np.repeat(common, texts)
        at, times = at[keep], times[keep]
        texts = np.where(common, 0, texts)
        ends = np.concatenate(([0], np.cumsum(texts)))
        # Hashes are sorted, so each bucket is one range of words.
        edges = np.searchsorted((word >> np.uint64(40)).astype(np.int64) * buckets >> 24, np.arange(buckets + 1))
        for b in range(buckets):
            i, j = edges[b], edges[b + 1]
            if i == j:
                continue
            pairs = slice(ends[i], ends[j])
            here, local = np.unique(at[pairs], return_inverse=True)
            yield b, int(ids[0]), ids[here].tobytes(), word[i:j].tobytes(), trained[i:j].astype("<u4").tobytes(), texts[i:j].astype("<u4").tobytes(), local.astype("<u4").tobytes(), times[pairs].astype("<u4").tobytes()

    def run(batches):
        for batch in batches:
            all_ids, all_trains = batch.column(0).to_numpy(), batch.column(2).to_numpy(zero_copy_only=False)
            gathered, size, begin, row = [], 0, 0, 0
            for row, data, offsets in text_blocks(batch.column(1)):
                data = LOWER[data]
                starts, ends, bounds = words(data, offsets)
                gathered.append((word_hashes(data, starts, ends), np.repeat(np.arange(row, row + len(offsets) - 1), np.diff(bounds))))
                size += len(data)
                done = row + len(offsets) - 1
                if size >= 8 << 20 or done == batch.num_rows:
                    hashed, at = (np.concatenate(x) for x in zip(*gathered))
                    rows = list(zip(*block(all_ids[begin:done], all_trains[begin:done], hashed, at - begin)))
                    if rows:
                        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(rows, _COLUMNS.values())], list(_COLUMNS))
                    gathered, size, begin = [], 0, done

    return run


def _sum_bucket(table: pa.Table) -> pa.Table:
    """Global counts of one bucket's words, and what they add to each text's score."""
    rows = table.select(["word", "ids", "words", "trained", "texts", "at", "times"]).to_pylist()
    word = np.concatenate([np.frombuffer(r["words"], np.uint64) for r in rows])
    trained = np.concatenate([np.frombuffer(r["trained"], "<u4") for r in rows]).astype(np.float64)
    texts = np.concatenate([np.frombuffer(r["texts"], "<u4") for r in rows])
    distinct, which = np.unique(word, return_inverse=True)
    counts = np.bincount(which, trained, len(distinct))
    value, seen = np.log10(counts + 1)[which], (counts > 0)[which]
    asked = np.unique(which[texts == 0])
    out, a = [], 0
    for r in rows:
        n, ids = len(r["words"]) // 8, np.frombuffer(r["ids"], np.int64)
        per, at, times = (np.frombuffer(r[k], "<u4") for k in ("texts", "at", "times"))
        out.append((ids, np.bincount(at, np.repeat(value[a : a + n], per) * times, len(ids)), np.bincount(at, np.repeat(seen[a : a + n], per) * times, len(ids))))
        a += n
    blank = lambda n, kind=pa.int64(): pa.nulls(n, kind)
    packed = lambda k: pa.array([x[k].astype("f8" if k == 1 else "i8").tobytes() for x in out], pa.binary())
    of_texts = [pa.array([r["word"] for r in rows], pa.int64()), packed(0), packed(1), packed(2), *[blank(len(rows))] * 4]
    none = lambda n: [blank(n), *[blank(n, pa.binary())] * 3]
    total = [*none(1), pa.array([int(counts.sum())]), pa.array([int((counts > 0).sum())]), blank(1), blank(1)]
    k = len(asked)
    of_words = [*none(k), blank(k), blank(k), pa.array(distinct[asked].view(np.int64)), pa.array(counts[asked].astype(np.int64))]
    names = ["block", "ids", "base", "known", "tokens", "distinct", "word", "count"]
    return pa.concat_tables([pa.table(x, names) for x in (of_texts, total, of_words)])


def _sum_block(table: pa.Table) -> pa.Table:
    """Add up what all buckets found for the texts of one block."""
    ids, base, known = (np.concatenate([np.frombuffer(x, t) for x in table[k].to_pylist()]) for k, t in (("ids", "i8"), ("base", "f8"), ("known", "i8")))
    texts, at = np.unique(ids, return_inverse=True)
    sums = [np.bincount(at, x, len(texts)) for x in (base, known)]
    return pa.table([texts, sums[0], sums[1].astype(np.int64)], ["doc_id", "base", "known"])


def _sum_common(batches):
    """What one common word adds to the texts of a block."""
    for batch in batches:
        for ids, times, count in zip(*(batch.column(i).to_pylist() for i in range(3))):
            ids, times = np.frombuffer(ids, np.int64), np.frombuffer(times, "<u4").astype(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(ids), pa.array(times * np.log10(count + 1)), pa.array(times * (count > 0))], ["doc_id", "base", "known"])


def unigram_scores(docs: DataFrame, training: str = "training", id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Add-one unigram score of every whole text, learned from rows where ``training`` holds.

    Tokens are the text's words, A-Z lower-cased, and one end token. Returns
    (doc_id, n_known, train_tokens, log_counts, log_total): the tokens that occur
    in a training text, all training tokens, the sum of log10(count + 1) and
    log10(train_tokens + distinct + 1); a text of n tokens scores log_counts -
    n * log_total. A null or empty text has
    the end token only; rows that share an id count as parts of one text with
    an end token each; no rows give no rows.

    Words meet by hash, so that no word list is broadcast. A word of very many
    texts sends only its counts there; its count comes back to the blocks.
    """
    docs = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"), F.coalesce(F.col(training), F.lit(False)).alias("trains"))
    buckets = text_buckets(docs, "text")
    with passing_tables(docs.sparkSession) as keep:
        blocks = keep(docs.mapInArrow(_count_blocks(buckets), _BLOCK_SCHEMA), "word-blocks", **LARGE_ROWS)
        sums = keep(blocks.where("bucket >= 0").groupBy("bucket").applyInArrow(_sum_bucket, _SUMS_SCHEMA), "word-sums", **LARGE_ROWS)
        counts = sums.where("word is not null").select("word", "count")
        common = blocks.where("bucket < 0").join(counts, "word").select("ids", "times", "count")
        parts = sums.where("block is not null").groupBy("block").applyInArrow(_sum_block, "doc_id long, base double, known long").unionByName(common.mapInArrow(_sum_common, "doc_id long, base double, known long"))
        texts = docs.select("doc_id", F.lit(0.0).alias("base"), F.lit(0).cast("long").alias("known"), F.lit(1).cast("long").alias("ends"))
        ends = docs.where("trains").count()
        total = sums.agg(F.sum("tokens"), F.sum("distinct")).first()
        train_tokens, distinct = (total[0] or 0) + ends, (total[1] or 0) + (ends > 0)
        summed = parts.withColumn("ends", F.lit(0).cast("long")).unionByName(texts).groupBy("doc_id").agg(F.sum("base").alias("base"), F.sum("known").alias("known"), F.sum("ends").alias("ends"))
        scores = summed.select(
            "doc_id",
            (F.col("known") + F.col("ends") * int(ends > 0)).alias("n_known"),
            F.lit(train_tokens).cast("long").alias("train_tokens"),
            (F.col("base") + F.col("ends") * float(np.log10(ends + 1))).alias("log_counts"),
            F.lit(float(np.log10(train_tokens + distinct + 1))).alias("log_total"),
        )
        return stored(scores, "word-scores")


# --- context mixing ----------------------------------------------------------

#: Context lengths in bytes. Those up to SHARED have at most 2^24 different entries and go to every task;
#: the counts of longer ones stay in a distributed table, dealt by the SHARED + 1 nearest bytes.
ORDERS, SHARED = (1, 2, 3, 4, 5), 2
_TEXTS_BYTES, _STEP = 4 << 20, 1 << 13
_CONTEXTS = "bucket int, grams binary, times binary"


def _tail(order: int) -> np.uint64:
    """Mask of a gram's last byte and the ``order`` bytes before it."""
    return np.uint64((1 << 8 * (order + 1)) - 1)


def _grams(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Each byte with those before it in its text that make its longest context (zeros before the start)."""
    grams = data.astype(np.uint64)
    for k in ORDERS:
        before = np.zeros(len(data), np.uint64)
        before[k:] = data[:-k]
        for j in range(k):
            at = offsets[:-1] + j
            before[at[at < offsets[1:]]] = 0
        grams |= before << np.uint64(8 * k)
    return grams


def _tally(grams: np.ndarray, times: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct grams in order, and the sum of their ``times``."""
    order = np.argsort(grams)
    grams = grams[order]
    first = _runs(grams)
    return grams[first], np.add.reduceat(times[order], first) if len(first) else times[:0]


def _dealt(grams: np.ndarray, buckets: int):
    """Yield (bucket, places of its grams); grams that share a context longer than SHARED share a bucket."""
    near = mix(grams >> np.uint64(8) & _tail(SHARED))
    bucket = ((near >> np.uint64(32)) * np.uint64(buckets) >> np.uint64(32)).astype(np.int64)
    order = np.argsort(bucket, kind="stable")
    for places in np.split(order, _runs(bucket[order])[1:]) if len(order) else []:
        yield int(bucket[places[0]]), places


def _packed(values: np.ndarray) -> bytes:
    """64-bit values with their lowest bytes first, then the next ones and so on: high bytes are mostly alike and compress well."""
    return values.view("u1").reshape(-1, 8).T.tobytes()


def _unpacked(data: bytes, kind: str = "i8") -> np.ndarray:
    return np.frombuffer(data, "u1").reshape(8, -1).T.copy().view(kind).ravel()


def _packed_grams(grams: np.ndarray) -> bytes:
    """Grams in rising order, as the steps between them."""
    return _packed(np.diff(grams, prepend=np.uint64(0)))


def _unpacked_grams(data: bytes) -> np.ndarray:
    return np.cumsum(_unpacked(data, "u8"), dtype=np.uint64)


def _counted(grams, times) -> tuple[np.ndarray, np.ndarray]:
    """Grams and counts of several rows together."""
    rows = [(_unpacked_grams(g), _unpacked(n)) for g, n in zip(grams.to_pylist(), times.to_pylist())]
    return tuple(np.concatenate(x) for x in zip(*rows)) if rows else (np.zeros(0, np.uint64), np.zeros(0, np.int64))


def _count_grams(buckets: int):
    def run(batches):
        for batch in batches:
            for _, data, offsets in text_blocks(batch.column(0), _TEXTS_BYTES):
                grams = np.sort(_grams(data, offsets))
                first = _runs(grams)
                grams, times = grams[first], np.diff(np.append(first, len(grams)))
                rows = [(b, _packed_grams(grams[at]), _packed(times[at])) for b, at in _dealt(grams, buckets)]
                if rows:
                    columns = [pa.array(c, t) for c, t in zip(zip(*rows), (pa.int32(), pa.binary(), pa.binary()))]
                    yield pa.RecordBatch.from_arrays(columns, ["bucket", "grams", "times"])

    return run


def _add_grams(table: pa.Table) -> pa.Table:
    grams, times = _tally(*_counted(table["grams"], table["times"]))
    cuts = range(0, len(grams), 1 << 18)
    part = lambda pack, x: pa.array([pack(x[a : a + (1 << 18)]) for a in cuts], pa.binary())
    return pa.table([pa.array([table["bucket"][0].as_py()] * len(cuts), pa.int32()), part(_packed_grams, grams), part(_packed, times)], ["bucket", "grams", "times"])


def _shared_counts(batches):
    """Counts of the contexts that go to every task."""
    for batch in batches:
        grams, times = _counted(batch.column(1), batch.column(2))
        grams, times = _tally(grams & _tail(SHARED), times)
        yield pa.RecordBatch.from_arrays([pa.array(grams.astype("i8")), pa.array(times)], ["gram", "times"])


def _stretch(p):
    p = np.clip(p, 1e-6, 1 - 1e-6)
    return np.log(p / (1 - p))


def _squash(x):
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def _running(grams: np.ndarray, times: np.ndarray, order: int) -> tuple[np.ndarray, np.ndarray]:
    keys, n = _tally(grams & _tail(order), times)
    return keys, np.concatenate(([0], np.cumsum(n))).astype(np.float64)


@dataclass
class MixingModel:
    """Byte counts by context, mixing weights and adaptive map."""

    #: For each context length, contexts with their next byte in order, and running sums of their counts.
    counts: list[tuple[np.ndarray, np.ndarray]]
    #: Mixing weights by gate; a gate is the bit's place and the number of context lengths seen before.
    weights: np.ndarray
    #: Refined probability by bit place and mixed probability, as hits and trials.
    refined: np.ndarray
    #: Counts of all grams, of which a task adds those of its bucket by :meth:`within`.
    contexts: DataFrame | None = None
    buckets: int = 1

    LEVELS, BINS = len(ORDERS) + 1, 33
    GATES = 8 * LEVELS

    def within(self, grams: np.ndarray, times: np.ndarray) -> MixingModel:
        """This model with the longer contexts of one bucket."""
        return replace(self, counts=self.counts[:SHARED] + [_running(grams, times, k) for k in ORDERS[SHARED:]])

    def _inputs(self, grams: np.ndarray, own: int = 0):
        """For each gram and bit of its last byte: inputs, gate and the bit; ``own`` occurrences of the gram do not count."""
        grams = grams.astype(np.uint64)
        byte = (grams & np.uint64(255)).astype(np.int64)
        inputs = np.full((len(grams), 8, len(ORDERS) + 1), 0.3)
        seen, bits = np.zeros((len(grams), 8), np.int64), (byte[:, None] >> np.arange(7, -1, -1)) & 1
        for k, order in enumerate(ORDERS):
            keys, sums = self.counts[k]
            context = grams & _tail(order) & ~np.uint64(255)
            a, b = (sums[np.searchsorted(keys, context + np.uint64(edge))] for edge in (0, 256))
            for d in range(8):
                middle = (byte >> (8 - d) << (8 - d)) + (128 >> d)
                m, bit = sums[np.searchsorted(keys, context + middle.astype(np.uint64))], bits[:, d]
                n = b - a - own
                inputs[:, d, k] = _stretch((b - m - own * bit + 0.02) / (n + 0.04))
                seen[:, d] += n > 0
                a, b = np.where(bit, m, a), np.where(bit, b, m)
        return inputs.reshape(-1, len(ORDERS) + 1), (seen + np.arange(8) * self.LEVELS).ravel(), bits.ravel()

    def _refine_at(self, gate, mixed):
        return gate // self.LEVELS * self.BINS + np.clip(np.round(mixed * 2) + self.BINS // 2, 0, self.BINS - 1).astype(np.int64)

    def learned_weights(self, grams: np.ndarray, times: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Weights adapted to these grams by Newton steps, times the trials of each gate, and the trials."""
        weights, trials = self.weights.copy(), np.zeros(self.GATES)
        curve = np.tile(np.eye(weights.shape[1]), (self.GATES, 1, 1))
        order = np.random.default_rng(1).permutation(len(grams))
        for c in range(0, len(grams), _STEP):
            at = order[c : c + _STEP]
            x, gate, bit = self._inputs(grams[at], 1)
            n = np.repeat(times[at], 8).astype(np.float64)
            p = _squash((x * weights[gate]).sum(1))
            by_gate = np.argsort(gate, kind="stable")
            for rows in np.split(by_gate, _runs(gate[by_gate])[1:]):
                g, xs = gate[rows[0]], x[rows]
                curve[g] += (xs * (n * np.maximum(p * (1 - p), 0.01))[rows, None]).T @ xs
                weights[g] += np.linalg.solve(curve[g], xs.T @ (n * (bit - p))[rows])
                trials[g] += n[rows].sum()
        return weights * trials[:, None], trials

    def refinements(self, grams: np.ndarray, times: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Hits and trials of the adaptive map over these grams."""
        hits, trials = np.zeros(len(self.refined)), np.zeros(len(self.refined))
        for c in range(0, len(grams), _STEP):
            x, gate, bit = self._inputs(grams[c : c + _STEP], 1)
            at, n = self._refine_at(gate, (x * self.weights[gate]).sum(1)), np.repeat(times[c : c + _STEP], 8)
            hits += np.bincount(at, n * bit, len(hits))
            trials += np.bincount(at, n, len(hits))
        return hits, trials

    def bits(self, grams: np.ndarray) -> np.ndarray:
        """Code length in bits of the last byte of each gram."""
        out = np.empty(len(grams))
        for a in range(0, len(grams), _STEP):
            x, gate, bit = self._inputs(grams[a : a + _STEP])
            mixed = (x * self.weights[gate]).sum(1)
            hit, n = self.refined[self._refine_at(gate, mixed)].T
            p = np.clip(0.5 * _squash(mixed) + 0.5 * hit / n, 1e-6, 1 - 1e-6)
            out[a : a + _STEP] = -np.log2(np.where(bit == 1, p, 1 - p)).reshape(-1, 8).sum(1)
        return out

    def _gathered(self, method: str) -> tuple[np.ndarray, np.ndarray]:
        """Sum what ``method`` returns for the grams of every bucket."""
        shared = self.contexts.sparkSession.sparkContext.broadcast(replace(self, contexts=None))

        def run(table: pa.Table) -> pa.Table:
            grams, times = _counted(table["grams"], table["times"])
            found = getattr(shared.value.within(grams, times), method)(grams, times)
            return pa.table([pa.array([x.tobytes()], pa.binary()) for x in found], ["a", "b"])

        a, b = 0.0, 0.0
        for r in self.contexts.groupBy("bucket").applyInArrow(run, "a binary, b binary").toLocalIterator():
            a, b = a + np.frombuffer(r["a"]), b + np.frombuffer(r["b"])
        return a, b


def train_mixing(docs: DataFrame, text_col: str = "text") -> MixingModel:
    """Count bytes after each context over all texts, then learn weights and map from all of them.

    Tasks learn from the grams of their bucket, each as often as it occurs and
    without its own occurrence in the counts; their results are combined by
    the number of trials. Without texts every byte is about equally likely.
    """
    texts = docs.select(docs[text_col].cast("string").alias("text")).where("text is not null")
    buckets = text_buckets(texts, "text")
    contexts = stored(texts.mapInArrow(_count_grams(buckets), _CONTEXTS).groupBy("bucket").applyInArrow(_add_grams, _CONTEXTS), "contexts", **LARGE_ROWS)
    near = contexts.mapInArrow(_shared_counts, "gram long, times long").groupBy("gram").agg(F.sum("times").alias("times")).toArrow()
    grams, times = near["gram"].to_numpy().astype(np.uint64), near["times"].to_numpy().astype(np.int64)
    none = np.zeros(0, np.uint64), np.zeros(1)
    start = np.tile(_squash((np.arange(MixingModel.BINS) - MixingModel.BINS // 2) / 2), 8)
    model = MixingModel(
        [_running(grams, times, k) if k <= SHARED else none for k in ORDERS],
        np.full((MixingModel.GATES, len(ORDERS) + 1), 0.3),
        np.stack([start * 20, np.full(len(start), 20.0)], 1),
        contexts,
        buckets,
    )
    if len(grams):
        weights, trials = model._gathered("learned_weights")
        weights = weights.reshape(model.weights.shape)
        model.weights = np.where(trials[:, None] > 0, weights / np.maximum(trials, 1)[:, None], model.weights)
        model.refined = model.refined + np.stack(model._gathered("refinements"), 1)
    return model


_PARTS = "block long, bucket int, data binary, ids array<bigint>, sizes binary, words binary"


def _text_parts(buckets: int):
    """Blocks of texts (bucket -1), and the distinct grams of each block by bucket."""

    def run(batches):
        block = TaskContext.get().partitionId() << 32
        for batch in batches:
            for row, data, offsets in text_blocks(batch.column(1), _TEXTS_BYTES):
                n = len(offsets) - 1
                grams = np.sort(_grams(data, offsets))
                grams = grams[_runs(grams)]
                asked = [(b, _packed_grams(grams[at])) for b, at in _dealt(grams, buckets)]
                rest = [None] * len(asked)
                columns = [
                    pa.array([block] * (len(asked) + 1), pa.int64()),
                    pa.array([-1, *[b for b, _ in asked]], pa.int32()),
                    pa.array([data.tobytes(), *[g for _, g in asked]], pa.binary()),
                    pa.array([batch.column(0).slice(row, n).to_pylist(), *rest], pa.list_(pa.int64())),
                    pa.array([np.diff(offsets).astype("i8").tobytes(), *rest], pa.binary()),
                    pa.array([np.diff(words(data, offsets)[2]).astype("i8").tobytes(), *rest], pa.binary()),
                ]
                yield pa.RecordBatch.from_arrays(columns, ["block", "bucket", "data", "ids", "sizes", "words"])
                block += 1

    return run


def _sum_texts(buckets: int):
    """Add up the code lengths of a block's grams by text."""

    def run(table: pa.Table) -> pa.Table:
        rows = {r["bucket"]: r for r in table.to_pylist()}
        texts = rows[-1]
        sizes = np.frombuffer(texts["sizes"], "i8")
        offsets = np.concatenate(([0], np.cumsum(sizes)))
        grams = _grams(np.frombuffer(texts["data"], np.uint8), offsets)
        order = np.argsort(grams)
        first = _runs(grams[order])
        bits = np.empty(len(first))
        for b, at in _dealt(grams[order[first]], buckets):
            bits[at] = np.frombuffer(rows[b]["data"], "f4")
        length = np.empty(len(grams))
        length[order] = np.repeat(bits, np.diff(np.append(first, len(grams))))
        total = np.concatenate(([0], np.cumsum(length)))
        return pa.table([pa.array(texts["ids"], pa.int64()), np.frombuffer(texts["words"], "i8"), sizes, np.diff(total[offsets])], ["doc_id", "n_words", "n_bytes", "bits"])

    return run


def mixing_scores(docs: DataFrame, model: MixingModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Total code length of every whole text: (doc_id, n_words, n_bytes, bits).

    A null or empty text has 0 bits; repeated rows stay. The texts' contexts
    meet the counts by bucket, and the code lengths return to blocks of texts.
    """
    shared = docs.sparkSession.sparkContext.broadcast(replace(model, contexts=None))
    docs = docs.select(docs[id_col].cast("long").alias("doc_id"), docs[text_col].cast("string").alias("text"))
    parts = stored(docs.mapInArrow(_text_parts(model.buckets), _PARTS), "text-parts", **LARGE_ROWS)

    def measure(table: pa.Table) -> pa.Table:
        known = table.filter(pc.is_null(table["block"]))
        asked = table.filter(pc.is_valid(table["block"]))
        own = [_unpacked_grams(x) for x in asked["data"].to_pylist()]
        every = np.unique(np.concatenate([np.zeros(0, np.uint64), *own]))
        bits = shared.value.within(*_counted(known["data"], known["times"])).bits(every).astype("f4")
        found = pa.array([bits[np.searchsorted(every, x)].tobytes() for x in own], pa.binary())
        return pa.table([asked["block"], asked["bucket"], found], ["block", "bucket", "data"])

    counts = model.contexts.select(F.lit(None).cast("long").alias("block"), "bucket", F.col("grams").alias("data"), "times")
    asked = parts.where("bucket >= 0").select("block", "bucket", "data", F.lit(None).cast("binary").alias("times"))
    lengths = asked.unionByName(counts).groupBy("bucket").applyInArrow(measure, "block long, bucket int, data binary")
    both = parts.where("bucket < 0").unionByName(lengths, allowMissingColumns=True)
    return both.groupBy("block").applyInArrow(_sum_texts(model.buckets), "doc_id long, n_words long, n_bytes long, bits double")
