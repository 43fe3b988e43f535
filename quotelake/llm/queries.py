"""The operators applied to whole tables of a data folder, each returning one row per document or vector."""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from . import bpe, filter_audit, language, license, packing, pseudonyms, quality, scoring, suffixes, vectors, whitening


def _documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir}/documents.parquet")


def token_digests(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Encode and decode every text; token count and digests of ids and decoded text."""
    path = bpe.default_vocabulary()

    def run(batches):
        tokens = bpe.codec(path)
        numbers = [str(i) for i in range(len(tokens.token_bytes))]
        for part, encoded in bpe.encoded_batches(batches, "text", path):
            ids = [np.frombuffer(x, "<u4") for x in encoded]
            yield pa.RecordBatch.from_arrays(
                [
                    part.column(0),
                    pa.array([len(x) for x in ids], pa.int64()),
                    pa.array([hashlib.sha256(",".join(map(numbers.__getitem__, x.tolist())).encode()).hexdigest() for x in ids]),
                    pa.array([hashlib.sha256(tokens.decode(x).encode()).hexdigest() for x in ids]),
                ],
                ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"],
            )

    docs = _documents(spark, sf_dir).select("doc_id", "text")
    return docs.mapInArrow(run, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")


def license_labels(spark: SparkSession, sf_dir: str) -> DataFrame:
    """License wording in every text; score is the share of its words inside such wording."""
    found = license.license_spans(_documents(spark, sf_dir))
    base = F.filter("spans", lambda s: s["label"].isin(list(license.PHRASES)))
    labels = lambda spans: F.array_join(F.array_sort(F.array_distinct(F.transform(spans, lambda s: s["label"]))), ",")
    starts = F.transform(base, lambda s: s["start"])
    inside = F.size(F.array_distinct(F.flatten(F.transform("spans", lambda s: F.sequence(s["start"], s["stop"] - 1)))))
    return found.select(
        "doc_id",
        "n_words",
        F.size(base).cast("long").alias("n_base"),
        F.array_min(starts).alias("first_word"),
        F.array_max(starts).alias("last_word"),
        labels(base).alias("base_labels"),
        labels(F.col("spans")).alias("labels"),
        F.when(F.size("spans") > 0, inside / F.col("n_words")).otherwise(0.0).alias("score"),
    )


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predicted language of every text by a model that learns from four fifths of the documents."""
    docs = _documents(spark, sf_dir)
    held_out = language.fold(F.col("doc_id"), 5) == 0
    model = language.train(docs.where(~held_out))
    return language.predict(docs, model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def text_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Unigram and context-mixing log10 probabilities of every text; a seventh of the texts is not learned from."""
    docs = _documents(spark, sf_dir)
    held_out = language.fold(F.col("doc_id"), 7) == 2
    words = scoring.unigram_scores(docs.withColumn("training", ~held_out), "training")
    model = scoring.train_mixing(docs.where(~held_out))
    bits = scoring.mixing_scores(docs, model).groupBy("doc_id").agg((F.sum("n_words") + F.count("*")).alias("n_tokens"), F.sum("bits").alias("bits"))
    return words.join(bits, "doc_id").select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        "train_tokens",
        (F.col("log_counts") - F.col("n_tokens") * F.col("log_total")).alias("base_score"),
        (F.col("bits") * float(-np.log10(2))).alias("score"),
    )


def packed_sequences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents' tokens in sequences of at most 1024."""
    return packing.pack(_documents(spark, sf_dir))


def quality_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Counts and verdict of the quality rules for every text."""
    return quality.quality_verdicts(_documents(spark, sf_dir)).drop("lang")


def pseudonymised_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every text with its personal data replaced by pseudonyms."""
    return pseudonyms.pseudonymise(_documents(spark, sf_dir).select("doc_id", "text"), pseudonyms.secret_key(spark))


def repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per document, what remains after removing 200-byte passages that occur more than once."""

    def run(batches):
        for batch in batches:
            rows = []
            for doc_id, text, spans in zip(*(batch.column(i) for i in range(3))):
                text, spans = text.as_py(), spans.as_py()
                kept, size = suffixes.kept_bytes(text, spans), len((text or "").encode())
                rows.append((doc_id.as_py(), size, size - len(kept), len(spans), hashlib.sha256(kept).hexdigest()))
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows)], ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256"])

    spans = suffixes.repeated_spans(_documents(spark, sf_dir).select("doc_id", "text")).select("doc_id", "text", "spans")
    return spans.mapInArrow(run, "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string")


def embedding_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Links and groups of embeddings with a cosine of at least 0.93 within their label."""
    return vectors.near_duplicate_vectors(spark.read.parquet(f"{sf_dir}/embeddings.parquet"))


def filter_interactions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What each quality filter removes per language, in every order of the filters."""
    return filter_audit.audit(_documents(spark, sf_dir), spark.read.parquet(f"{sf_dir}/labels.parquet"))


def whitened_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every embedding on the eight leading components of all embeddings, one row per vector and component."""
    vectors_in = spark.read.parquet(f"{sf_dir}/embeddings.parquet")
    model = whitening.fit(vectors_in.select("embedding"))
    if model is None:
        return spark.createDataFrame([], "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double")
    explained = F.array(*[F.lit(float(v / model.total_variance)) for v in model.variances])
    rows = whitening.whiten(vectors_in, model).select("vec_id", "deviation", F.posexplode("whitened").alias("position", "whitened"))
    return rows.select(
        "vec_id",
        (F.col("position") + 1).alias("component"),
        F.lit(model.n).cast("long").alias("n"),
        "deviation",
        "whitened",
        F.element_at(explained, F.col("position") + 1).alias("explained"),
        F.lit(model.identity_error).alias("identity_error"),
    )
