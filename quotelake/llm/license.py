"""License wording found by templates with optional and replaceable regions.

A template is plain text with two kinds of markup: ``[words]`` may be left out,
and ``<n>`` stands for up to n words of any kind (names, years, versions).
Everything else is mandatory and must stand in the text word for word; case,
punctuation and line breaks do not matter. Each template is compiled into an
automaton over words. A text that only begins like a license, because it was
cut or its terms were altered, gets the label of the opening: ``mit-opening``.
"""

from __future__ import annotations

import re
from collections import defaultdict
from dataclasses import dataclass, replace
from os.path import commonprefix

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from .arrays import LOWER, text_blocks
from .license_texts import LICENSES, NOTICES

#: Label and phrase of notices that count wherever they stand.
PHRASES = {"cc-by": "cc by", "gpl": "general public license", "reserved": "all rights reserved"}
#: Letters and digits of ASCII and everything beyond ASCII make words.
_WORD = re.compile(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
_SEPARATOR = np.array([not _WORD.match(bytes([b])) for b in range(256)])


@dataclass(frozen=True)
class Automaton:
    """States are positions in the template; ``words[i]`` leads from i to i + 1."""

    label: str
    words: tuple[bytes | None, ...]
    skips: tuple[tuple[int, ...], ...]
    rare: bytes
    #: Whole licenses that begin with this opening; where one of them stands, the opening says nothing new.
    wholes: frozenset[str] = frozenset()

    def match(self, text: list[bytes], start: int) -> int:
        """End of the longest accepted run of words from ``start``, or -1."""
        states, end, at = set(self.skips[0]), -1, start
        while states:
            if len(self.words) in states:
                end = at
            if at == len(text):
                break
            word = text[at]
            states = {t for s in states if s < len(self.words) and self.words[s] in (None, word) for t in self.skips[s + 1]}
            at += 1
        return end


def compile_template(label: str, template: str) -> Automaton:
    """Build the automaton of one template; it must begin with a mandatory word."""
    words: list[bytes | None] = []
    optional: list[tuple[int, int]] = []
    mandatory: list[bytes] = []
    for part in re.findall(r"\[[^\]]*\]|<\d+>|[^\[<]+", template):
        plain = _WORD.findall(part.lower().encode())
        if part[0] == "[":
            optional.append((len(words), len(words) + len(plain)))
            words += plain
        elif part[0] == "<":
            for _ in range(int(part[1:-1])):
                optional.append((len(words), len(words) + 1))
                words.append(None)
        else:
            words += plain
            mandatory += plain
    jumps = dict(optional)
    skips = []
    for s in range(len(words) + 1):
        reach = [s]
        while reach[-1] in jumps:
            reach.append(jumps[reach[-1]])
        skips.append(tuple(reach))
    if not mandatory or words[0] != mandatory[0]:
        raise ValueError(f"template {label!r} must begin with a mandatory word")
    return Automaton(label, tuple(words), tuple(skips), max(mandatory, key=len))


def compile_licenses(licenses: dict[str, str]) -> list[Automaton]:
    """Automata of whole licenses and, after them, of their openings."""
    openings = defaultdict(list)
    for label, text in licenses.items():
        openings[text.partition("|")[0]].append(label)
    # Licenses that begin alike share an opening, named by what their labels have in common.
    named = [(commonprefix(labels).rstrip("-") + "-opening", text, frozenset(labels)) for text, labels in openings.items()]
    wholes = [compile_template(label, text.replace("|", " ")) for label, text in licenses.items()]
    return wholes + [replace(compile_template(label, text), wholes=labels) for label, text, labels in named]


SCHEMA = "doc_id long, n_words long, spans array<struct<label:string,start:long,stop:long>>"


def license_spans(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    phrases: dict[str, str] = PHRASES,
    notices: dict[str, str] = NOTICES,
    licenses: dict[str, str] = LICENSES,
) -> DataFrame:
    """Every place in every whole text where a template's wording stands.

    Returns (doc_id, n_words, spans), each span with its label and the word
    positions [start, stop). Case is ignored for A-Z. A null, empty or wordless
    text has no spans; repeated rows stay; other columns are ignored. Terms
    added before or after a whole license are not seen; those inside it leave
    only its opening.
    """
    automata = [compile_template(k, v) for k, v in {**phrases, **notices}.items()] + compile_licenses(licenses)
    docs = docs.select(docs[id_col].cast("long").alias("doc_id"), docs[text_col].cast("string").alias("text"))

    def spans_of(text: bytes) -> list[dict]:
        wanted = [a for a in automata if a.rare in text and a.words[0] in text]
        if not wanted:
            return []
        words = _WORD.findall(text)
        places = defaultdict(list)
        first = {a.words[0] for a in wanted}
        for i, w in enumerate(words):
            if w in first:
                places[w].append(i)
        found = {}
        for a in wanted:
            for i in places[a.words[0]]:
                if not any((label, i) in found for label in a.wholes) and (end := a.match(words, i)) >= 0:
                    found[a.label, i] = end
        return [{"label": label, "start": i, "stop": end} for (label, i), end in found.items()]

    def run(batches):
        for batch in batches:
            for row, data, offsets in text_blocks(batch.column(1)):
                data = LOWER[data]
                inside = ~_SEPARATOR[data]
                opens = inside.copy()
                opens[1:] &= ~inside[:-1]
                cut = offsets[:-1][offsets[:-1] < len(data)]
                opens[cut] = inside[cut]
                before = np.concatenate(([0], np.cumsum(opens)))
                raw = data.tobytes()
                spans = [spans_of(raw[a:b]) for a, b in zip(offsets[:-1].tolist(), offsets[1:].tolist())]
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0).slice(row, len(spans)),
                        pa.array(np.diff(before[offsets])),
                        pa.array(spans, pa.list_(pa.struct([("label", pa.string()), ("start", pa.int64()), ("stop", pa.int64())]))),
                    ],
                    ["doc_id", "n_words", "spans"],
                )

    return docs.mapInArrow(run, SCHEMA)
