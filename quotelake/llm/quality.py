"""Quality rules for texts, in SQL functions only.

Besides simple counts, each text's shares of character classes and of common
words are compared with those of every language's texts by Jensen-Shannon
distance; a text that is far from all of them is not running prose.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .storage import stored

_WHITE = " \t\n\x0b\x0c\r"
#: Symbols that pages of markup, tables and code are full of.
SYMBOLS = "#*$%&|<>"
#: The most frequent words of English, French, German and Spanish.
COMMON_WORDS = (
    "the of and to in is was for on with that by "
    "de la le et les des en un une du que qui "
    "der die und das von mit den ist nicht sich dem ein "
    "el los las y por con para del se una como su"
).split()
CHARACTER_CLASSES = {"digits": "0123456789", "capitals": "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "stops": ".,;:!?", "symbols": SYMBOLS, "white": _WHITE}
#: Largest distances of a text that is kept, and the words it must have for them to say anything.
MAX_CHARACTER_DISTANCE, MAX_WORD_DISTANCE, MAX_TOGETHER, GUARD_WORDS = 0.25, 0.45, 0.42, 50


def _count(text: Column, characters: str) -> Column:
    return F.length(text) - F.length(F.translate(text, characters, ""))


def _times(words: str, word: str) -> Column:
    return F.size(words) - F.size(F.array_remove(words, word))


def text_counts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """Counts of every whole text.

    Returns doc_id, lang, n_words, word_chars, n_symbols, n_dup_lines (lines with
    a word that equal an earlier line), n_repeat_words (words inside three-word
    runs that the text has more than once), and the histograms ``characters``
    and ``common``. A null text counts as empty; repeated rows stay.
    """
    lang = docs[lang_col].cast("string") if lang_col in docs.columns else F.lit(None).cast("string")
    text = F.coalesce(docs[text_col].cast("string"), F.lit(""))
    df = docs.select(docs[id_col].cast("long").alias("doc_id"), lang.alias("lang"), text.alias("text"))
    df = df.withColumns(
        {
            "words": F.filter(F.split("text", "[\\x20\\x09-\\x0D]+"), lambda w: w != ""),
            "lines": F.filter(F.split("text", "\n"), lambda x: F.length(F.translate(x, _WHITE, "")) > 0),
            "chars": F.length("text"),
            **{k: _count(F.col("text"), v) for k, v in CHARACTER_CLASSES.items()},
        }
    )
    runs = F.transform(
        F.slice("words", 1, F.greatest(F.size("words") - 2, F.lit(0))),
        lambda w, i: F.xxhash64(w, F.get("words", i + 1), F.get("words", i + 2)),
    )
    df = df.withColumns({"runs": runs, "listed": F.filter(F.transform("words", F.lower), lambda w: w.isin(COMMON_WORDS))})
    df = df.withColumn("placed", F.when(F.size(F.array_distinct("runs")) < F.size("runs"), F.sort_array(F.transform("runs", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))))
    same = lambda x, j: F.coalesce(F.get("placed", j)["h"] == x["h"], F.lit(False))
    df = df.withColumn("again", F.transform(F.filter("placed", lambda x, i: same(x, i - 1) | same(x, i + 1)), lambda x: x["i"]))
    covered = F.size(F.array_distinct(F.flatten(F.transform("again", lambda i: F.array(i, i + 1, i + 2)))))
    rest = F.col("chars") - reduce(Column.__add__, [F.col(k) for k in CHARACTER_CLASSES])
    return df.select(
        "doc_id",
        "lang",
        F.size("words").cast("long").alias("n_words"),
        (F.col("chars") - F.col("white")).cast("long").alias("word_chars"),
        F.col("symbols").cast("long").alias("n_symbols"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.when(F.col("again").isNull(), 0).otherwise(covered).cast("long").alias("n_repeat_words"),
        F.transform(F.array(*CHARACTER_CLASSES, rest), lambda n: n / F.greatest(F.col("chars"), F.lit(1))).alias("characters"),
        F.transform(
            F.array(*[_times("listed", word) for word in COMMON_WORDS], F.size("words") - F.size("listed")),
            lambda n: n / F.greatest(F.size("words"), F.lit(1)),
        ).alias("common"),
    )


def jensen_shannon(p: Column, q: Column) -> Column:
    """Jensen-Shannon distance (0 to 1) of two histograms given as arrays of shares."""
    part = lambda a, b: F.when(a > 0, a * F.log2(2 * a / (a + b))).otherwise(0.0)
    total = F.aggregate(F.zip_with(p, q, lambda a, b: part(a, b) + part(b, a)), F.lit(0.0), lambda s, x: s + x)
    return F.sqrt(F.greatest(total / 2, F.lit(0.0)))


def quality_verdicts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """Judge every text.

    Adds to :func:`text_counts` the distances to the nearest language reference,
    ``base_failed`` (under 50 words, or over half of them in repeated runs) and
    ``kept``. References are the mean histograms of each language's texts that
    pass the base rules; without any, only the base rules count.
    """
    counts = stored(text_counts(docs, id_col, text_col, lang_col), "text-counts")
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    counts = counts.withColumn("base_failed", failed)
    means = lambda column, n: F.array(*[F.avg(F.get(column, F.lit(i))) for i in range(n)]).alias(column)
    references = (
        counts.where("not base_failed and lang is not null")
        .groupBy("lang")
        .agg(means("characters", len(CHARACTER_CLASSES) + 1), means("common", len(COMMON_WORDS) + 1))
        .agg(F.collect_list(F.struct("characters", "common")).alias("references"))
    )
    nearest = lambda column: F.array_min(F.transform("references", lambda r: jensen_shannon(F.col(column), r[column])))
    judged = counts.crossJoin(F.broadcast(references)).withColumns({"character_distance": nearest("characters"), "word_distance": nearest("common")})
    far = (F.col("character_distance") > MAX_CHARACTER_DISTANCE) | (F.col("word_distance") > MAX_WORD_DISTANCE)
    far |= F.col("character_distance") + F.col("word_distance") > MAX_TOGETHER
    far = F.coalesce(far & (F.col("n_words") >= GUARD_WORDS), F.lit(False))
    return judged.withColumn("kept", ~F.col("base_failed") & ~far).drop("references", "characters", "common")
