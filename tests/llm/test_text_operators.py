"""Text operators against brute-force versions and round trips, on small rows with odd ones among them."""

import re
import tracemalloc
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from quotelake.llm import bpe, language, license, packing, pseudonyms, quality, scoring, suffixes

WORDS = [f"w{i}" for i in range(400)]


@pytest.fixture(scope="module")
def rows():
    """Made-up texts: near and exact copies, shared passages, nulls, ties, odd white space."""
    rng = np.random.default_rng(5)
    text = lambda n: " ".join(rng.choice(WORDS, n))
    base, passage = text(120), text(60)
    near = base.split()
    near[50] = "other"
    out = [base, base, " ".join(near), base.upper(), passage + " " + text(40), text(30) + " " + passage, text(3), "one two", "one  two\n", "", None, " \n\t ", "é" * 150 + passage, "a" * 900]
    out += ["The same line here\nThe same line here\nlast", "<|endoftext|> x  y", text(3000)]
    return [(i, t, None, i) for i, t in enumerate(out)] + [(100, base, "en", 1)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, n long").repartition(3)


@pytest.fixture(scope="module")
def empty(docs):
    return docs.limit(0)


def test_codec_equals_the_public_tokenizer(docs, rows, empty):
    public = Tokenizer.from_file(bpe.default_vocabulary())
    encoded = bpe.encode(docs)
    found = {r["doc_id"]: r["ids"] for r in encoded.collect()}
    assert found == {r[0]: public.encode(r[1] or "", add_special_tokens=False).ids for r in rows}
    assert {r["doc_id"]: r["text"] for r in bpe.decode(encoded).collect()} == {r[0]: r[1] or "" for r in rows}
    assert bpe.encode(empty).count() == 0


def shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
    return {tuple(words[i : i + 5]) for i in range(len(words) - 4)} if len(words) >= 5 else {tuple(words)} - {()}


def test_repeated_passages_equal_a_scan_of_all_starts(docs, rows, empty):
    data = {r[0]: (r[1] or "").encode() for r in rows}
    seen = Counter(b[i : i + 200] for b in data.values() for i in range(len(b) - 199))
    expected = {}
    for k, b in data.items():
        covered = np.zeros(len(b), bool)
        for i in range(len(b) - 199):
            if seen[b[i : i + 200]] > 1:
                covered[i : i + 200] = True
        expected[k] = bytes(np.frombuffer(b, np.uint8)[~covered])
    found = suffixes.repeated_spans(docs).collect()
    assert {r["doc_id"]: suffixes.kept_bytes(r["text"], r["spans"]) for r in found} == expected
    assert suffixes.without_repeats(docs).columns == docs.columns
    assert suffixes.repeated_spans(empty).count() == 0
    clashing = docs.withColumns({"spans": F.lit(1), "row_key": F.lit("x"), "start": F.lit(2)})
    assert {r["doc_id"]: suffixes.kept_bytes(r["text"], r["spans"]) for r in suffixes.repeated_spans(clashing).collect()} == expected
    assert suffixes.without_repeats(clashing).where("spans = 1 and row_key = 'x' and start = 2").count() == len(rows)


def test_refining_many_cells_takes_little_memory():
    # Made-up cells: 40,000 strings of 287 random bytes, two for each q-gram.
    n, width = 40_000, 200
    columns = {
        "keys": np.arange(n, dtype="i8"), "starts": np.zeros(n, "<u4"), "sizes": np.full(n, 88, "<u2"), "kinds": np.full(n, suffixes.OPEN, "u1"),
        "grams": np.arange(n, dtype="<u4") // 2, "texts": np.random.default_rng(1).integers(0, 256, n * (88 + width - 1), "u1"),
    }
    table = pa.table({name: [c.tobytes()] for name, c in columns.items()})
    tracemalloc.start()
    try:
        assert suffixes._refine_cells(width)(table).num_rows == 0
        assert tracemalloc.get_traced_memory()[1] < 200 << 20
    finally:
        tracemalloc.stop()


def test_refinement_equals_a_count_of_all_strings():
    rng = np.random.default_rng(5)
    for width in (48, 50, 200):
        parts = [rng.integers(97, 99, n).astype(np.uint8) for n in (30, 120, 260)]
        texts = [np.concatenate([parts[k] for k in rng.integers(0, 3, 4)]) for _ in range(12)] + [np.full(width + 9, 97, np.uint8), parts[0]]
        data, sizes = np.concatenate(texts), np.array([len(t) for t in texts])
        begin = np.cumsum(sizes) - sizes
        strings = {int(b) + i: t[i : i + width].tobytes() for b, t in zip(begin, texts) for i in range(len(t) - width + 1)}
        seen = Counter(strings.values())
        assert suffixes.repeated_starts(data, sizes, width).tolist() == [i for i, x in strings.items() if seen[x] > 1]


def test_packing_covers_every_token_once(docs, rows, empty):
    pieces, lengths = defaultdict(list), defaultdict(int)
    for r in packing.pack(docs).collect():
        pieces[r["doc_id"]].append((r["start"], r["length"], r["doc_tokens"]))
        lengths[r["sequence_id"]] += r["length"]
    assert set(pieces) == {r[0] for r in rows} and max(lengths.values()) <= 1024
    for parts in pieces.values():
        parts.sort()
        assert [p[0] for p in parts] == [sum(q[1] for q in parts[:i]) for i in range(len(parts))]
        assert sum(p[1] for p in parts) == parts[0][2]
    assert packing.pack(empty).count() == 0


def test_plan_uses_the_histogram_exactly():
    histogram = np.random.default_rng(1).integers(0, 50, 1025)
    histogram[0] = 0
    used = np.zeros(1025, int)
    for combo, n in packing.plan(histogram):
        assert n > 0 and sum(combo) <= 1024
        for length in combo:
            used[length] += n
    assert (used == histogram).all()


def test_license_templates_need_their_mandatory_words(spark):
    texts = ["x CC BY 4.0, cc-by", "Licensed under the Apache License, Version 2.0.", "licensed under an Apache license version 2 0", "GNU General Public License", None, ""]
    found = license.license_spans(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    labels = {r["doc_id"]: sorted((s["label"], s["start"]) for s in r["spans"]) for r in found.collect()}
    assert labels == {0: [("cc-by", 1), ("cc-by", 5)], 1: [("apache-2.0", 0)], 2: [], 3: [("gpl", 1)], 4: [], 5: []}


def test_language_on_held_out_texts(spark):
    # Made-up sentences from a few words of each language.
    words = {"en": "the house and of water with that was".split(), "de": "das haus und der mit nicht wasser ist".split()}
    rng = np.random.default_rng(3)
    rows = [(i, " ".join(rng.choice(words[k], 12)), k) for i in range(120) for k in [("en", "de")[i % 2]]]
    df = spark.createDataFrame(rows + [(900, None, "en"), (901, "12 34", None)], "doc_id long, text string, lang string")
    model = language.train(df.where("doc_id % 5 <> 0"))
    found = {r["doc_id"]: r["lang_pred"] for r in language.predict(df, model).collect()}
    assert np.mean([found[i] == k for i, _, k in rows if i % 5 == 0]) >= 0.95
    assert found[900] == found[901] == "und"
    assert language.train(df.limit(0)) is None and language.predict(df, None).where("lang_pred <> 'und'").count() == 0


def test_quality_counts(docs, rows, empty):
    for r in quality.quality_verdicts(docs).collect():
        text = next(x[1] for x in rows if x[0] == r["doc_id"]) or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        runs = list(zip(words, words[1:], words[2:]))
        often = Counter(runs)
        inside = {i + k for i, run in enumerate(runs) if often[run] > 1 for k in range(3)}
        assert (r["n_words"], r["word_chars"], r["n_repeat_words"]) == (len(words), sum(map(len, words)), len(inside))
        assert not (r["base_failed"] and r["kept"])
    assert quality.quality_verdicts(empty).count() == 0


def test_every_language_has_a_reference(spark):
    # Made-up languages: 51 in Latin letters with two texts each, and one of digits with a single text.
    rows = [(i, " ".join(f"{WORDS[i][0]}{chr(97 + k % 26)}{chr(97 + k // 26)}" for k in range(200)), f"l{i // 2}") for i in range(102)]
    rows.append((200, " ".join(str(1000 + k) for k in range(200)), "digits"))
    found = quality.quality_verdicts(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    assert found.where("doc_id = 200").first()["character_distance"] == 0


def test_pseudonyms_keep_format_and_links(spark):
    # Invented values; the first card number has a valid check digit, the second has not.
    text = "call +1 (974) 555-3436 or pay 4111 1111 1111 1111, not 1234567890123456; 10.0.0.1 on 2024-02-29, a.b@example.com"
    df = spark.createDataFrame([(1, text), (2, "4111111111111111"), (3, None), (4, "")], "doc_id long, text string")
    found = {r["doc_id"]: r for r in pseudonyms.pseudonymise(df, "key").collect()}
    new = found[1]["text"]
    assert found[1]["n_replaced"] == 5 and "1234567890123456" in new and "a.b@" not in new
    shape = lambda s: re.sub(r"\d", "9", s)
    assert shape(new[: new.index(";")]) == shape(text[: text.index(";")])
    assert found[2]["text"] in new.replace(" ", "") and found[3]["text"] is None and found[4]["text"] == ""


def test_pseudonyms_of_international_layouts(spark):
    # Invented or documentation values, none of a real person; the token is made up.
    values = ["+15551234567", "+44 20 7946 0958", "+49 (0)30 123456", "01 23 45 67 89", "0123456789", "030 12345678", "31/12/1999", "12/31/1999", "12.05.1980", "1.5.1980", "3782 822463 10005", "a1B2" * 75]
    others = ["99.99.1999", "3782 822463 10006", "1.2.3", "12 000 000", "2024"]
    df = spark.createDataFrame([(i, f"see {v}, then 200 more") for i, v in enumerate(values + others)], "doc_id long, text string")
    found = {r["doc_id"]: r for r in pseudonyms.pseudonymise(df, "key").collect()}
    for i, v in enumerate(values):
        new = found[i]["text"].removeprefix("see ").removesuffix(", then 200 more")
        assert found[i]["n_replaced"] == 1 and new != v, v
        assert re.sub(r"\d+", "", new) == re.sub(r"\d+", "", v) or v.startswith("a1"), (v, new)
        assert len(new) == len(v) or v == "1.5.1980"
    assert found[0]["text"].startswith("see +1") and found[1]["text"].startswith("see +44 ")
    assert [found[len(values) + i]["n_replaced"] for i in range(len(others))] == [0] * len(others)


def test_digit_permutation_is_one_to_one(spark):
    df = spark.range(1000).selectExpr("lpad(cast(id as string), 3, '0') as d")
    assert df.select(pseudonyms.permute_digits(df.d, "k").alias("p")).distinct().count() == 1000


def test_unigram_scores_equal_counting(docs, rows):
    training = docs.selectExpr("*", "doc_id % 3 <> 0 as training")
    words = {r[0]: re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), r[1] or "")) + [None] for r in rows}
    counts = Counter(w for i, ws in words.items() if i % 3 for w in ws)
    total = sum(counts.values())
    for r in scoring.unigram_scores(training).collect():
        ws = words[r["doc_id"]]
        assert (r["n_known"], r["train_tokens"]) == (sum(counts[w] > 0 for w in ws), total)
        expected = sum(np.log10((counts[w] + 1) / (total + len(counts) + 1)) for w in ws)
        assert r["log_counts"] - len(ws) * r["log_total"] == pytest.approx(expected)


def test_mixing_predicts_known_text_better(docs):
    model = scoring.train_mixing(docs)
    bits = {r["doc_id"]: (r["bits"], r["n_bytes"]) for r in scoring.mixing_scores(docs, model).collect()}
    assert bits[0][0] / bits[0][1] < 4 and bits[9] == bits[10] == (0, 0)
    every = np.arange(256, dtype=np.uint32) | np.uint32(0x77312000)
    assert (2.0 ** -model.bits(every)).sum() == pytest.approx(1, abs=1e-3)


def test_mixing_learns_from_every_text_and_long_contexts(spark):
    # Made-up texts: only the byte four places back tells which one follows.
    rng = np.random.default_rng(2)
    text = lambda: "".join(str(rng.choice(["a...b", "c...d"])) for _ in range(60))
    df = spark.createDataFrame([(i, text()) for i in range(150)], "doc_id long, text string")
    model = scoring.train_mixing(df)
    assert model.refined[:, 1].sum() - 20 * len(model.refined) == 8 * 150 * 300
    found = scoring.mixing_scores(df, model).agg({"bits": "sum", "n_bytes": "sum"}).first()
    assert found["sum(bits)"] / found["sum(n_bytes)"] < 0.3
