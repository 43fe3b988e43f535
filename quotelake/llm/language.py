"""Language identification: sparse multinomial logistic regression on character n-grams.

Features are hashed n-grams of one to three characters, weighted by term
frequency and inverse document frequency. Weights are learned online with the
follow-the-regularised-leader rule under an elastic-net penalty; a temperature
fitted on texts set aside turns the scores into probabilities.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FEATURES = 1 << 15
ORDERS = 3
UNDETERMINED = "und"
#: Brings averaged n-gram weights to the order of one.
SCALE = 30.0
_LETTER = regex.compile(r"\p{L}")
_LETTERS = np.array([chr(c).isalpha() for c in range(0x10000)])


@dataclass(frozen=True)
class LanguageModel:
    languages: list[str]
    #: Weight of every feature for every language, inverse document frequency included.
    weights: np.ndarray
    bias: np.ndarray
    temperature: float


def _gram_blocks(texts: list[str | None], block_chars: int = 1 << 19):
    """Yields (first text, starts, ends, features of each order) for runs of whole texts."""
    first = 0
    while first < len(texts):
        run, size = [], 0
        while first + len(run) < len(texts) and (not run or size < block_chars):
            run.append((texts[first + len(run)] or "").lower())
            size += len(run[-1])
        # Two spaces before each text keep n-grams from reaching into its neighbour.
        points = np.frombuffer(("  " + "  ".join(run)).encode("utf-32-le", "replace"), np.uint32)
        lengths = np.fromiter(map(len, run), np.int64, len(run))
        ends = np.cumsum(lengths + 2)
        letters = np.where(_LETTERS[np.minimum(points, 0xFFFF)] | (points > 0xFFFF), points, 32).astype(np.uint32)
        grams, key = [], letters
        for order in range(ORDERS):
            if order:
                key = key.copy()
                key[order:] = key[order:] * np.uint32(0x01000193) ^ letters[:-order]
            grams.append(((key + np.uint32(order)) * np.uint32(0x9E3779B1)) >> np.uint32(32 - 15))
        yield first, ends - lengths, ends, grams
        first += len(run)


def document_frequencies(docs: DataFrame, text_col: str = "text") -> tuple[np.ndarray, int]:
    """In how many texts each hashed n-gram occurs, over all rows, and the number of texts."""

    def run(batches):
        seen, n = np.zeros(FEATURES + 1, np.int64), 0
        for batch in batches:
            for _, starts, ends, grams in _gram_blocks(batch.column(0).to_pylist()):
                for a, b in zip(starts.tolist(), ends.tolist()):
                    here = np.zeros(FEATURES, bool)
                    for g in grams:
                        here[g[a:b]] = True
                    seen[:FEATURES] += here
                n += len(starts)
        seen[FEATURES] = n
        some = np.flatnonzero(seen)
        yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(seen[some])], ["feature", "n"])

    counted = docs.select(text_col).mapInArrow(run, "feature long, n long").groupBy("feature").agg(F.sum("n").alias("n")).collect()
    out = np.zeros(FEATURES + 1, np.int64)
    for r in counted:
        out[r["feature"]] = r["n"]
    return out[:FEATURES], int(out[FEATURES])


def _sparse(texts: list[str], idf: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
    out = []
    for _, starts, ends, grams in _gram_blocks(texts):
        for a, b in zip(starts.tolist(), ends.tolist()):
            at, n = np.unique(np.concatenate([g[a:b] for g in grams]), return_counts=True)
            out.append((at, SCALE * n / max(1, b - a) * idf[at]))
    return out


def fit(texts: list[str], languages: list[str], idf: np.ndarray, alpha=0.5, beta=1.0, l1=1e-3, l2=1e-3, epochs=3) -> LanguageModel:
    """Learn from labelled texts, a fifth of which only sets the temperature."""
    names = sorted(set(languages))
    rows = _sparse(texts, idf)
    labels = np.array([names.index(x) for x in languages], np.int64)
    z, n = np.zeros((FEATURES + 1, len(names))), np.zeros((FEATURES + 1, len(names)))

    def weights(at):
        return np.where(np.abs(z[at]) <= l1, 0.0, (np.sign(z[at]) * l1 - z[at]) / ((beta + np.sqrt(n[at])) / alpha + l2))

    def softmax(s):
        e = np.exp(s - s.max(-1, keepdims=True))
        return e / e.sum(-1, keepdims=True)

    learned = [i for i in range(len(rows)) if i % 5 or len(rows) < 20]
    order = np.random.default_rng(7)
    for _ in range(epochs):
        for i in order.permutation(learned):
            at, x = np.append(rows[i][0], FEATURES), np.append(rows[i][1], 1.0)
            w = weights(at)
            p = softmax(x @ w)
            p[labels[i]] -= 1
            g = np.outer(x, p)
            z[at] += g - (np.sqrt(n[at] + g * g) - np.sqrt(n[at])) / alpha * w
            n[at] += g * g
    w = weights(np.arange(FEATURES + 1))
    aside = [i for i in range(len(rows)) if i % 5 == 0]
    scores = np.array([rows[i][1] @ w[rows[i][0]] + w[-1] for i in aside])
    loss = lambda t: -np.log(softmax(scores / t)[np.arange(len(aside)), labels[aside]] + 1e-12).mean()
    temperature = min(np.geomspace(0.05, 20, 60), key=loss)
    return LanguageModel(names, (w[:-1] * idf[:, None] * SCALE).astype(np.float32), w[-1], float(temperature))


def train(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang", sample_docs: int = 3000) -> LanguageModel | None:
    """Learn a model from the rows with a language and a text.

    Document frequencies come from all these rows; the regression is fitted on
    ``sample_docs`` whole texts, those with the smallest hash of their id. None
    if no row is labelled.
    """
    docs = docs.select(docs[id_col].alias("doc_id"), docs[text_col].alias("text"), docs[lang_col].alias("lang"))
    docs = docs.where("text is not null and lang is not null")
    chosen = [r[0] for r in docs.select("doc_id").distinct().orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample_docs).collect()]
    if not chosen:
        return None
    seen, n = document_frequencies(docs)
    idf = np.log((1 + n) / (1 + seen)) + 0.1
    rows = docs.where(F.col("doc_id").isin(chosen)).select("text", "lang").collect()
    rows.sort()
    return fit([r["text"] for r in rows], [r["lang"] for r in rows], idf)


def predict(docs: DataFrame, model: LanguageModel | None, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Language and calibrated probability of every whole text.

    Returns (doc_id, lang_pred, score); a null text or one without a letter is
    ``und`` with score 0, as is every text if there is no model.
    """
    docs = docs.select(docs[id_col].cast("long").alias("doc_id"), docs[text_col].cast("string").alias("text"))

    def run(batches):
        for batch in batches:
            texts = batch.column(1).to_pylist()
            names, scores = [UNDETERMINED] * len(texts), [0.0] * len(texts)
            for first, starts, ends, grams in _gram_blocks(texts) if model else ():
                sums = np.zeros((len(starts), len(model.languages)))
                some = np.flatnonzero(ends > starts)
                if not len(some):
                    continue
                # Even entries are texts, odd ones the two spaces between them.
                cuts = np.stack([starts[some], ends[some]], 1).ravel()
                cuts = cuts[:-1] if cuts[-1] >= len(grams[0]) else cuts
                for g in grams:
                    for k in range(len(model.languages)):
                        sums[some, k] += np.add.reduceat(model.weights[:, k][g], cuts, dtype=np.float64)[::2]
                sums = (sums / np.maximum(1, ends - starts)[:, None] + model.bias) / model.temperature
                p = np.exp(sums - sums.max(1, keepdims=True))
                p /= p.sum(1, keepdims=True)
                for i in some.tolist():
                    if _LETTER.search(texts[first + i]):
                        best = int(p[i].argmax())
                        names[first + i], scores[first + i] = model.languages[best], float(min(1.0, p[i, best]))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(names), pa.array(scores)], ["doc_id", "lang_pred", "score"])

    return docs.mapInArrow(run, "doc_id long, lang_pred string, score double")


def fold(id_column: Column, folds: int) -> Column:
    """A stable fold number of a row: the CRC-32 of its id as text, modulo ``folds``."""
    return F.crc32(id_column.cast("string").cast("binary")) % folds
