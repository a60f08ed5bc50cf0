"""The operators applied to the document tables of a source folder.

Every function takes (spark, source_dir), reads whole tables there and returns
one row per document unless its text says otherwise.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm import (
    class_ngrams,
    decontamination,
    fingerprints,
    jaccard_join,
    license_scan,
    packing,
    quality_pu,
    source_audit,
    token_store,
    toxicity,
    tree_bpe,
    whitening,
)
from tillroll.llm.folds import fold
from tillroll.llm.storage import prepare_session
from tillroll.session import checkpoint_dir
from tillroll.sources.tables import new_version_path


def table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """One Parquet table of the source folder."""
    prepare_session(spark)
    return spark.read.parquet(f"{source_dir.rstrip('/')}/{name}.parquet")


def vocabulary(file_name: str) -> str:
    """Path of a tokenizer vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], file_name)


def encoded_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Token count and digests of every document's byte-level BPE ids and decoded text."""
    docs = table(spark, source_dir, "documents")
    return tree_bpe.encoding_digests(tree_bpe.encode_and_decode(docs, vocabulary("byte_bpe_50k.json")))


def stored_tokens(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document's place, length and checksum in a compressed token store."""
    path = new_version_path(checkpoint_dir(spark), "token_store")
    token_store.write_tokens(table(spark, source_dir, "documents"), vocabulary("word_bpe_49k.json"), path)
    return token_store.read_tokens(spark, path, with_ids=False)


def edited_fingerprints(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fingerprints of every document and of its half-edited text."""
    return fingerprints.fingerprint_edits(table(spark, source_dir, "documents"))


QUALITY_FOLDS, QUALITY_HELD_OUT, QUALITY_THRESHOLD = 5, 0, 0.3


def quality_model(spark: SparkSession, source_dir: str) -> quality_pu.QualityModel | None:
    """The quality model fitted on all tables but the held-out fold's labels."""
    labels = table(spark, source_dir, "labels").where(fold("doc_id", QUALITY_FOLDS) != QUALITY_HELD_OUT)
    return quality_pu.train_quality(table(spark, source_dir, "documents"), labels)


def quality_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quality score and verdict of every document, with one fold of labels held out."""
    docs = table(spark, source_dir, "documents").select("doc_id", "text")
    scored = quality_pu.score_quality(docs, quality_model(spark, source_dir))
    return scored.select(
        "doc_id",
        (fold("doc_id", QUALITY_FOLDS) == QUALITY_HELD_OUT).alias("held_out"),
        F.col("quality_score").alias("score"),
        (F.col("quality_score") >= QUALITY_THRESHOLD).cast("int").alias("predicted"),
    )


TOXICITY_FOLDS, TOXICITY_HELD_OUT, TOXICITY_THRESHOLD = 3, 1, 0.7


def toxicity_model(spark: SparkSession, source_dir: str) -> toxicity.ToxicityModel:
    """The toxicity model fitted without the held-out fold's labels."""
    labels = table(spark, source_dir, "labels").where(fold("doc_id", TOXICITY_FOLDS) != TOXICITY_HELD_OUT)
    return toxicity.train_toxicity(table(spark, source_dir, "documents"), labels)


def toxicity_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Toxicity score and verdict of every document, with one fold of labels held out."""
    docs = table(spark, source_dir, "documents").select("doc_id", "text")
    scored = toxicity.score_toxicity(docs, toxicity_model(spark, source_dir))
    return scored.select(
        "doc_id",
        (fold("doc_id", TOXICITY_FOLDS) == TOXICITY_HELD_OUT).alias("held_out"),
        F.col("toxicity_score").alias("score"),
        (F.col("toxicity_score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted"),
    )


def overlapping_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Components of documents whose three-word shingles overlap by nine tenths."""
    return jaccard_join.jaccard_components(table(spark, source_dir, "documents"), width=3, percent=90)


def language_model_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Log probabilities of every document by a class-based bigram model; one fold in seven is held out."""
    docs = table(spark, source_dir, "documents").select("doc_id", "text")
    held_out = fold("doc_id", 7) == 2
    scored = class_ngrams.score_texts(docs, ~held_out)
    return scored.select(
        "doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score"
    )


def benchmark_leaks(spark: SparkSession, source_dir: str) -> DataFrame:
    """Benchmark items found in documents: one row per document and item."""
    docs = table(spark, source_dir, "documents").select("doc_id", "text")
    marked = decontamination.mark_leaks(docs, table(spark, source_dir, "benchmark"))
    return marked.select("doc_id", F.explode("leaks").alias("leak")).select("doc_id", "leak.*")


def document_licenses(spark: SparkSession, source_dir: str) -> DataFrame:
    """Licence notices found in documents: one row per document and licence."""
    return license_scan.scan_licenses(table(spark, source_dir, "documents"))


def packed_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """The place of every document, or of its parts, in training sequences of 4096 tokens."""
    return packing.pack_texts(table(spark, source_dir, "documents"), vocabulary("word_bpe_49k.json"), with_ids=False)


def whitened_embeddings(spark: SparkSession, source_dir: str) -> DataFrame:
    """The first eight whitened components of every embedding: one row per vector and component.

    Vectors with null or non-finite entries are left out.  Entries are rounded
    down to 1/1024 and shifted to positive whole numbers, so sums are exact.
    """

    def scaled(entry):
        return F.when(F.abs(entry) < whitening.LARGEST / 2048, F.floor(entry * 1024) + 100_000)

    entries = F.col("embedding").cast("array<double>")
    rows = table(spark, source_dir, "embeddings").select("vec_id", F.transform(entries, scaled).alias("x"))
    vectors = whitening.usable_vectors(rows, "x")
    model = whitening.fit_whitening(vectors, "x")
    columns = "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double"
    if model is None or not len(model.variances):
        return spark.createDataFrame([], columns)
    explained = F.array(*map(F.lit, model.explained.tolist()))
    placed = whitening.whiten(vectors, "x", model).select("vec_id", "deviation", F.posexplode("whitened").alias("place", "whitened"))
    return placed.select(
        "vec_id",
        (F.col("place") + 1).alias("component"),
        F.lit(model.count).cast("long").alias("n"),
        "deviation",
        "whitened",
        explained[F.col("place")].alias("explained"),
        F.lit(model.identity_error).alias("identity_error"),
    )


def source_divergence(spark: SparkSession, source_dir: str) -> DataFrame:
    """How the word use of each language's sources diverges, and each source's typical terms."""
    return source_audit.audit_sources(table(spark, source_dir, "documents"))
