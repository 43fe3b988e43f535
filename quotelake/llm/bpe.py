"""Byte-pair encoding and decoding of whole texts with a published byte-level vocabulary."""

from __future__ import annotations

import heapq
import json
import os
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

#: How a byte-level vocabulary of this kind splits text before merging.
PIECES = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
#: Cached chunks of text per process; the cache starts anew when it is full.
CACHE_ENTRIES = 600_000
#: Words of more bytes are merged one by one, with a heap instead of arrays.
LONG = 512
NO_RANK = np.iinfo(np.int32).max


def default_vocabulary() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def _byte_letters() -> dict[str, int]:
    """The printable letter that stands for each byte in vocabulary files."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in set(shown)]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


class BytePairCodec:
    """Turns texts into token ids and back.

    The merge loop keeps, for many words at once, a contiguous array of parts
    and one of the ranks of adjacent parts: it takes the smallest rank, deletes
    that boundary and refreshes the two neighbouring ranks. Long words, whose
    arrays would be read once for every merge, keep their ranks in a heap.
    """

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        letters = _byte_letters()
        vocab = spec["model"]["vocab"]
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        size = max([*vocab.values(), *self.special.values()]) + 1
        self.token_bytes = [b""] * size
        for token, i in vocab.items():
            self.token_bytes[i] = bytes(letters[c] for c in token)
        for token, i in self.special.items():
            self.token_bytes[i] = token.encode()
        self._first = np.zeros(256, np.int64)
        for letter, b in letters.items():
            self._first[b] = vocab[letter]
        merges = [m if isinstance(m, list) else m.split(" ") for m in spec["model"]["merges"]]
        keys = np.array([vocab[a] << 32 | vocab[b] for a, b in merges], np.int64)
        self._merged = np.array([vocab[a + b] for a, b in merges], np.int64)
        self._order = np.argsort(keys, kind="stable").astype(np.int32)
        self._keys = keys[self._order]
        self._rank_of: dict[int, int] | None = None
        self._cache: dict[str, bytes | None] = {}

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        key = left << 32 | right
        at = np.minimum(np.searchsorted(self._keys, key), len(self._keys) - 1)
        return np.where((self._keys[at] == key) & (left >= 0) & (right >= 0), self._order[at], NO_RANK)

    def _merge_group(self, group: list[bytes], width: int) -> list[bytes]:
        n = len(group)
        raw = np.frombuffer(b"".join(w.ljust(width, b"\0") for w in group), np.uint8).reshape(n, width)
        sizes = np.fromiter(map(len, group), np.int64, n)
        parts = np.where(np.arange(width) < sizes[:, None], self._first[raw], -1)
        ranks = self._ranks(parts[:, :-1], parts[:, 1:])
        out: list[bytes] = [b""] * n
        rows = np.arange(n)
        while len(rows):
            at = ranks.argmin(1)
            best = ranks[np.arange(len(rows)), at]
            over = best == NO_RANK
            done = np.flatnonzero(over)
            if len(done):
                ids, stride = parts[done].astype("<u4").tobytes(), 4 * parts.shape[1]
                for k, (row, size) in enumerate(zip(rows[done].tolist(), sizes[done].tolist())):
                    out[row] = ids[k * stride : k * stride + 4 * size]
                go = np.flatnonzero(~over)
                rows, parts, ranks, sizes, at, best = rows[go], parts[go], ranks[go], sizes[go], at[go], best[go]
            if not len(rows):
                break
            each, last = np.arange(len(rows)), parts.shape[1] - 1
            parts[each, at] = self._merged[best]
            cols = np.arange(last)
            moved = cols >= at[:, None]
            moved[each, at] = False
            parts = np.where(moved, parts[:, 1:], parts[:, :-1])
            ranks = np.where(moved[:, : last - 1], ranks[:, 1:], ranks[:, :-1]) if last > 1 else ranks[:, :0]
            if last == 1:
                ranks = np.full((len(rows), 1), NO_RANK, np.int32)
                parts = np.concatenate([parts, np.full((len(rows), 1), -1)], 1)
            else:
                right = np.minimum(at, last - 2)
                ranks[each, right] = self._ranks(parts[each, right], parts[each, right + 1])
                left = np.maximum(at - 1, 0)
                ranks[each, left] = self._ranks(parts[each, left], parts[each, left + 1])
            sizes -= 1
        return out

    def _merge_long(self, word: bytes) -> bytes:
        """Merge one long word: pairs wait in a heap by rank and place, so no merge looks at the whole word."""
        if self._rank_of is None:
            self._rank_of = dict(zip(self._keys.tolist(), self._order.tolist()))
        first = self._first[np.frombuffer(word, np.uint8)].astype(np.int64)
        ranks = self._ranks(first[:-1], first[1:])
        parts, n = first.tolist(), len(word)
        before, after = list(range(-1, n - 1)), list(range(1, n + 1))
        waiting = [(rank, i, parts[i], parts[i + 1]) for i, rank in enumerate(ranks.tolist()) if rank != NO_RANK]
        heapq.heapify(waiting)
        while waiting:
            rank, i, left, right = heapq.heappop(waiting)
            j = after[i]
            if j >= n or parts[i] != left or parts[j] != right:
                continue  # one of the two was merged since
            parts[i], parts[j], after[i] = int(self._merged[rank]), -1, after[j]
            if after[i] < n:
                before[after[i]] = i
            for a, b in ((before[i], i), (i, after[i])):
                if a >= 0 and b < n:
                    found = self._rank_of.get(parts[a] << 32 | parts[b])
                    if found is not None:
                        heapq.heappush(waiting, (found, a, parts[a], parts[b]))
        return np.array([p for p in parts if p >= 0], "<u4").tobytes()

    def encode_words(self, words: list[bytes]) -> list[bytes]:
        """Token ids of each word, merged within the word only, as 32-bit numbers."""
        out = [b""] * len(words)
        by_width: dict[int, list[int]] = {}
        for i, w in enumerate(words):
            n = len(w)
            if n > LONG:
                out[i] = self._merge_long(w)
                continue
            by_width.setdefault(max(4, n + n % 2) if n <= 20 else 1 << (n - 1).bit_length(), []).append(i)
        for width, members in by_width.items():
            step = max(1, (1 << 18) // width)
            for a in range(0, len(members), step):
                some = members[a : a + step]
                for i, ids in zip(some, self._merge_group([words[i] for i in some], width)):
                    out[i] = ids
        return out

    def _learn(self, chunks: set[str]) -> None:
        """Put the ids of new chunks into the cache; None marks one whose pieces depend on what precedes it."""
        spaced = {c for c in chunks if c[:1] == " " and (len(c) == 1 or c[1].isspace())}
        pieces = {c: (c,) if c[:1] == " " and c[1:].isalpha() else PIECES.findall(c) for c in chunks - spaced}
        distinct = list({p for ps in pieces.values() for p in ps})
        ids = dict(zip(distinct, self.encode_words([p.encode() for p in distinct])))
        self._cache.update(dict.fromkeys(spaced))
        for chunk, ps in pieces.items():
            self._cache[chunk] = ids[ps[0]] if len(ps) == 1 else b"".join(map(ids.__getitem__, ps))

    def encode(self, texts: Iterable[str | None]) -> list[bytes]:
        """Each text's ids as little-endian unsigned 32-bit numbers; a null has none.

        Texts are cut before every space, where the splitting pattern always
        starts a new piece unless more white space follows; a text with such
        runs of white space is cut by the pattern itself. Special tokens found
        in a text keep their own id.
        """
        texts = [t or "" for t in texts]
        if len(self._cache) > CACHE_ENTRIES:
            self._cache.clear()
        cut = [PIECES.findall(t) if "\x00" in t else t.replace(" ", "\x00 ").split("\x00") for t in texts]
        ids_of = self._cache.get
        found = [list(map(ids_of, parts)) for parts in cut]
        partial = [i for i, ids in enumerate(found) if None in ids]
        self._learn({c for i in partial for c, ids in zip(cut[i], found[i]) if ids is None} - self._cache.keys())
        for i in partial:
            found[i] = list(map(ids_of, cut[i]))
            if None in found[i]:
                found[i] = self.encode_words([p.encode() for p in PIECES.findall(texts[i])])
        return [
            self._encode_with_special(text) if any(token in text for token in self.special) else b"".join(ids)
            for text, ids in zip(texts, found)
        ]

    def _encode_with_special(self, text: str) -> bytes:
        runs = regex.split("(" + "|".join(map(regex.escape, self.special)) + ")", text)
        words, out = [PIECES.findall(r) if r not in self.special else [] for r in runs], []
        for run, pieces in zip(runs, words):
            out += [np.array([self.special[run]], "<u4").tobytes()] if run in self.special else self.encode_words([p.encode() for p in pieces])
        return b"".join(out)

    def decode(self, ids: np.ndarray | bytes) -> str:
        ids = np.frombuffer(ids, "<u4") if isinstance(ids, bytes) else ids
        return b"".join(map(self.token_bytes.__getitem__, ids.tolist())).decode("utf-8", "replace")


@lru_cache(maxsize=2)
def codec(path: str) -> BytePairCodec:
    """The codec of a vocabulary file, read once per process."""
    return BytePairCodec(path)


def encoded_batches(batches: Iterator[pa.RecordBatch], text_col: str, path: str, step: int = 256):
    """Yields (batch slice, ids of each of its texts) for slices of bounded size."""
    tokens = codec(path)
    for batch in batches:
        for a in range(0, batch.num_rows, step):
            part = batch.slice(a, step)
            yield part, tokens.encode(part.column(part.schema.get_field_index(text_col)).to_pylist())


def encode(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", vocabulary: str | None = None) -> DataFrame:
    """Token ids of every whole text: (id, ids array<int>).

    A null or empty text has an empty array; repeated rows stay as they are;
    other columns are ignored.
    """
    path = vocabulary or default_vocabulary()
    docs = docs.select(docs[id_col].cast("long").alias("doc_id"), docs[text_col].alias("text"))

    def run(batches):
        for part, ids in encoded_batches(batches, "text", path):
            lists = pa.array([np.frombuffer(x, np.int32) for x in ids], pa.list_(pa.int32()))
            yield pa.RecordBatch.from_arrays([part.column(0), lists], ["doc_id", "ids"])

    return docs.mapInArrow(run, "doc_id long, ids array<int>")


def decode(encoded: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """Texts of (doc_id, ids) rows; null ids give an empty text."""
    path = vocabulary or default_vocabulary()

    def run(batches):
        tokens = codec(path)
        for batch in batches:
            for a in range(0, batch.num_rows, 256):
                part = batch.slice(a, 256)
                texts = [tokens.decode(np.array(x or [], np.int64)) for x in part.column(1).to_pylist()]
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(texts, pa.string())], ["doc_id", "text"])

    return encoded.select("doc_id", "ids").mapInArrow(run, "doc_id long, text string")
