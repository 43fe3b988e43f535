"""Every column of the queries over documents against plain Python, on a small folder of tables."""

import hashlib
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from quotelake.llm import bpe, queries

#: Made-up texts: copies, repeated lines, symbols, license lines, nulls, long words and odd white space.
PASSAGE = " ".join(f"shared{i}" for i in range(40))
TEXTS = [
    f"One text with {PASSAGE} and an end.",
    f"Another one: {PASSAGE}",
    "Licensed under CC BY 4.0. All rights reserved.\nGNU General Public License; cc-by",
    "same line\nsame line\n\n \nother #1 $5 | <b>\nsame line",
    " ".join(["again and again"] * 30),
    " ".join(f"Word{i}" for i in range(1500)),
    "Größe é x y \x0b z",
    "x" * 700,
    "",
    " \n\t",
    None,
]


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lowered(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def sha(data: bytes) -> str:
    return hashlib.sha256(data).hexdigest()


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("tables"))
    rows = [(i, t, ("en", "de", None)[i % 3], "web") for i, t in enumerate(TEXTS)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string").write.parquet(f"{path}/documents.parquet")
    return path


@pytest.fixture(scope="module")
def ids():
    public = Tokenizer.from_file(bpe.default_vocabulary())
    return {i: public.encode(t or "", add_special_tokens=False).ids for i, t in enumerate(TEXTS)}


def by_id(df):
    return {r["doc_id"]: r for r in df.collect()}


def test_token_digests(spark, folder, ids):
    public = Tokenizer.from_file(bpe.default_vocabulary())
    found = {k: tuple(r) for k, r in by_id(queries.token_digests(spark, folder)).items()}
    assert found == {i: (i, len(x), sha(",".join(map(str, x)).encode()), sha(public.decode(x, skip_special_tokens=False).encode())) for i, x in ids.items()}


def test_packed_sequences(spark, folder, ids):
    places = defaultdict(list)
    covered = Counter()
    for r in queries.packed_sequences(spark, folder).collect():
        tokens = [*ids[r["doc_id"]], 0]
        piece = tokens[r["start"] : r["start"] + r["length"]]
        assert (len(piece), len(tokens)) == (r["length"], r["doc_tokens"])
        assert r["ids_crc32"] == zlib.crc32(np.array(piece, "<u4").tobytes())
        places[r["sequence_id"]].append((r["offset"], r["length"]))
        covered.update((r["doc_id"], k) for k in range(r["start"], r["start"] + r["length"]))
    assert covered == Counter((i, k) for i, x in ids.items() for k in range(len(x) + 1))
    for parts in places.values():
        parts.sort()
        assert [p[0] for p in parts] == [sum(n for _, n in parts[:k]) for k in range(len(parts))]
        assert sum(n for _, n in parts) <= 1024


def test_repeated_passages(spark, folder):
    data = {i: (t or "").encode() for i, t in enumerate(TEXTS)}
    seen = Counter(b[k : k + 200] for b in data.values() for k in range(len(b) - 199))
    found = by_id(queries.repeated_passages(spark, folder))
    for i, b in data.items():
        cut = np.zeros(len(b) + 1, bool)
        for k in range(len(b) - 199):
            if seen[b[k : k + 200]] > 1:
                cut[k : k + 200] = True
        kept = bytes(x for x, gone in zip(b, cut) if not gone)
        runs = int((np.diff(cut.astype(int), prepend=0) == 1).sum())
        assert tuple(found[i]) == (i, len(b), int(cut.sum()), runs, sha(kept))


def test_license_labels(spark, folder):
    phrases = {"cc-by": ["cc", "by"], "gpl": ["general", "public", "license"], "reserved": ["all", "rights", "reserved"]}
    found = by_id(queries.license_labels(spark, folder))
    for i, t in enumerate(TEXTS):
        ws = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered(t))
        places = [(k, label) for label, p in phrases.items() for k in range(len(ws)) if ws[k : k + len(p)] == p]
        r, starts, labels = found[i], [k for k, _ in places], {label for _, label in places}
        assert (r["n_words"], r["n_base"], r["first_word"], r["last_word"]) == (len(ws), len(places), min(starts, default=None), max(starts, default=None))
        assert r["base_labels"] == ",".join(sorted(labels)) and labels <= set(r["labels"].split(",")) | {""} and 0 <= r["score"] <= 1


def test_quality_verdicts(spark, folder):
    found = by_id(queries.quality_verdicts(spark, folder))
    for i, t in enumerate(TEXTS):
        ws = words(t)
        runs = list(zip(ws, ws[1:], ws[2:]))
        often = Counter(runs)
        repeated = len({k + j for k, run in enumerate(runs) if often[run] > 1 for j in range(3)})
        lines = [line for line in (t or "").split("\n") if words(line)]
        expected = (len(ws), sum(map(len, ws)), len(re.findall(r"[#*$%&|<>]", t or "")), len(lines) - len(set(lines)), repeated, len(ws) < 50 or 100 * repeated > 50 * len(ws))
        r = found[i]
        assert tuple(r[c] for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed")) == expected
        assert not (r["base_failed"] and r["kept"])


def test_text_scores(spark, folder):
    held_out = {i: zlib.crc32(str(i).encode()) % 7 == 2 for i in range(len(TEXTS))}
    tokens = {i: [*words(lowered(t)), None] for i, t in enumerate(TEXTS)}
    counts = Counter(w for i, ws in tokens.items() if not held_out[i] for w in ws)
    total = sum(counts.values())
    found = by_id(queries.text_scores(spark, folder))
    for i, ws in tokens.items():
        r = found[i]
        assert (r["held_out"], r["n_tokens"], r["n_known"], r["train_tokens"]) == (held_out[i], len(ws), sum(counts[w] > 0 for w in ws), total)
        assert r["base_score"] == pytest.approx(sum(np.log10((counts[w] + 1) / (total + len(counts) + 1)) for w in ws))
        assert r["score"] <= 0


def test_document_languages(spark, folder):
    found = by_id(queries.document_languages(spark, folder))
    assert {i: r["held_out"] for i, r in found.items()} == {i: zlib.crc32(str(i).encode()) % 5 == 0 for i in range(len(TEXTS))}
    assert {r["lang_pred"] for r in found.values()} <= {"en", "de", "und"} and all(0 <= r["score"] <= 1 for r in found.values())
    assert [found[i]["lang_pred"] for i in (8, 9, 10)] == ["und"] * 3
