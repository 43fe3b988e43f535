"""The filter audit against filters that are really applied one after the other."""

import re
from itertools import permutations

import numpy as np
import pytest

from quotelake.llm import filter_audit


@pytest.fixture(scope="module")
def rows():
    """Made-up texts of two languages and none: long, repetitive, shouting, with symbols, copied, empty."""
    rng = np.random.default_rng(11)
    out = []
    for i in range(60):
        words = [f"w{k}" for k in rng.integers(0, rng.choice([40, 4000]), rng.choice([30, 250]))]
        text = " ".join(w.upper() if rng.random() < 0.1 else w for w in words) if i % 3 else " ".join(words)
        out.append([i + 10, text + " é$" * int(rng.integers(0, 2)), rng.choice(["en", "de"])])
    out += [[100 + i, out[i % 4][1], "de"] for i in range(9)] + [[1, out[0][1], "en"]]
    return out + [[200, None, None], [201, "", "en"], [202, "", None], [203, " \n\x1c ", None], [204, "\x85" * 3, "en"]]


def failures(text, i, rows):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    return {
        "A": len(words) < 200,
        "B": 100 * len(set(words)) < 50 * len(words),
        "C": 100 * len(re.findall("[A-Z]", text)) > 3 * len(text),
        "D": bool(re.search(r"[#$%&*|]", text)),
        "E": any(j < i and (t or "") == text for j, t, _ in rows),
    }


def test_every_order_equals_applying_the_filters(spark, rows):
    labels = {i: (i % 3 == 0, i % 5 == 0) for i, _, _ in rows if i % 7}
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string").selectExpr("*", "1 AS part", "'x' AS digest").repartition(5)
    marks = spark.createDataFrame([(i, int(q), int(t)) for i, (q, t) in labels.items()] + [(10, None, None)], "doc_id long, quality int, toxic int")
    found = {(r["part"], r["filter_order"], r["step"]): tuple(r)[3:] for r in filter_audit.audit(docs, marks).collect()}

    expected = {}
    fails = {i: failures(t, i, rows) for i, t, _ in rows}
    for part in {lang or "" for _, _, lang in rows}:
        ids = [i for i, _, lang in rows if (lang or "") == part]
        total = dict.fromkeys("ABCDE", 0)
        for order in permutations("ABCDE"):
            left = set(ids)
            for step, name in enumerate(order, 1):
                gone = {i for i in left if fails[i][name]}
                left -= gone
                total[name] += len(gone)
                redundant = sum(fails[i][name] for i in ids) - len(gone)
                unique = sum(fails[i][name] and sum(fails[i].values()) == 1 for i in ids)
                lost = [sum(labels.get(i, (0, 0))[k] for i in gone) for k in range(2)]
                expected[part, "".join(order), step] = [len(left), len(gone), redundant, unique, *lost]
        for (p, order, step), values in expected.items():
            if p == part:
                values.append(total[order[step - 1]])
    assert {k: list(v) for k, v in found.items()} == expected


def test_bit_counts_equal_reading_every_word():
    for n in (0, 1, 2, 3, 7, 1000):
        words = np.random.default_rng(n).integers(0, 1 << 32, n, dtype=np.uint32)
        assert filter_audit.bit_counts(words).tolist() == [int((words >> np.uint32(b) & 1).sum()) for b in range(32)]


def test_copies_without_an_id_and_empty_tables(spark):
    docs = spark.createDataFrame([(None, "a", "en"), (5, "a", "en"), (5, "a", "en"), (None, "a", None)], "doc_id long, text string, lang string")
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    first = {r["part"]: (r["kept"], r["removed"]) for r in filter_audit.audit(docs, labels).where("filter_order = 'EABCD' AND step = 1").collect()}
    assert first == {"en": (1, 2), "": (0, 1)}
    assert filter_audit.audit(docs.limit(0), labels).count() == 0
