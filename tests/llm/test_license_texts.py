"""Whole licenses, altered ones and openings; the copyright holders are made up."""

import re

from quotelake.llm import license
from quotelake.llm.license_texts import LICENSES


def filled(label: str) -> str:
    """A license as it stands in a source file, with optional words and a name in every replaceable place."""
    text = re.sub(r"<\d+>", "Example Authors", LICENSES[label].replace("|", ""))
    return "Copyright 2020 Example\n" + re.sub("(?m)^", " * ", re.sub(r"[\[\]]", "", text))


def labels_of(spark, texts: dict[str, str]) -> dict[str, list[str]]:
    found = license.license_spans(spark.createDataFrame([(i, t) for i, t in enumerate(texts.values())], "doc_id long, text string"))
    by_id = {r["doc_id"]: sorted(s["label"] for s in r["spans"]) for r in found.collect()}
    return {name: by_id[i] for i, name in enumerate(texts)}


def test_whole_licenses_have_their_own_label(spark):
    assert labels_of(spark, {k: filled(k) for k in LICENSES}) == {k: [k] for k in LICENSES}


def test_altered_licenses_keep_only_the_opening(spark):
    mit, bsd = filled("mit"), filled("bsd-3-clause")
    texts = {
        "restricted": mit.replace("THE SOFTWARE IS PROVIDED", "The Software shall be used for Good, not Evil. THE SOFTWARE IS PROVIDED", 1),
        "cut": mit[: len(mit) // 2],
        "fourth clause": bsd.replace("THIS SOFTWARE IS", "4. Advertising must name the authors. THIS SOFTWARE IS", 1),
        "both": mit + mit.replace("sublicense", "", 1),
        "other grant": mit.replace("free of charge", "for a fee"),
    }
    assert labels_of(spark, texts) == {"restricted": ["mit-opening"], "cut": ["mit-opening"], "fourth clause": ["bsd-opening"], "both": ["mit", "mit-opening"], "other grant": []}
