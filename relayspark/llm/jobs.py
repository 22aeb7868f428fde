"""Corpus jobs over a folder of tables: each reads whole tables and returns one row per document or match."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from relayspark.llm import (byte_bpe, exact_dedup, licenses, mixing, near_duplicates, quality, secret_scan, token_files,
                            toxicity, vector_codes, vector_dedup, vector_search, whitening)
from relayspark.llm.common import read
from relayspark.llm.labelled import fold
from relayspark.sources.storage import run_folder


def mix_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document the mix takes, so that each source meets its target."""
    mix = mixing.mix_sources(read(spark, data_dir, "documents"))
    rows = mix.withColumn("turn", F.explode(F.sequence(F.lit(1), F.col("repeats"))))
    return rows.select("doc_id", F.col("words").alias("size"), "source_size", "target",
                       (F.col("words") * F.col("copies")).alias("taken"), "source", "copies")


def token_file_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus as compressed token files and return where each document's ids stand in them."""
    path = run_folder(spark, "token-files")
    token_files.write_token_files(read(spark, data_dir, "documents"), path, token_files.read_model())
    return token_files.read_token_files(spark, path, ids=False)


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document its group of equal texts and whether it is the one that stays."""
    groups = exact_dedup.copy_groups(read(spark, data_dir, "documents"), digests=True)
    return groups.select("doc_id", "keep_id", "group_size", "kept", F.col("full_hash").alias("text_sha256"))


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests of every document's byte-level BPE ids and of the bytes they decode to."""
    return byte_bpe.round_trip_digests(read(spark, data_dir, "documents"), byte_bpe.read_ranks())


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document the component of near copies it belongs to."""
    return near_duplicates.near_duplicates(read(spark, data_dir, "documents"))


def _scored(docs: DataFrame, score: str, held_out) -> DataFrame:
    return docs.select("doc_id", held_out.alias("held_out"), F.col(score).alias("score"),
                       (F.col(score) >= 0.5).cast("int").alias("predicted"))


def toxic_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, learnt from four fifths of the labels."""
    docs, labels = read(spark, data_dir, "documents"), read(spark, data_dir, "labels")
    model = toxicity.fit_toxicity(docs, labels.filter(fold(5) != 0))
    return _scored(toxicity.score_toxicity(docs.select("doc_id", "text"), model), "toxicity", fold(5) == 0)


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten best matches of every hundredth vector among all vectors."""
    return vector_search.top_k(read(spark, data_dir, "embeddings"))


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets in every document: counts by format, and the places of all spans."""
    found = secret_scan.scan_secrets(read(spark, data_dir, "documents"))
    formats = len(secret_scan.FORMATS)
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long")
    base = F.filter("spans", lambda s: s["kind"] < formats)
    return found.select("doc_id", *[count(k).alias(f"n_{name}") for k, (name, *_) in enumerate(secret_scan.FORMATS)],
                        F.sha2(secret_scan.span_text(base), 256).alias("base_sha256"),
                        secret_scan.span_text(F.col("spans")).alias("spans"))


def license_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence phrases and notices in every document."""
    found = licenses.scan_licenses(read(spark, data_dir, "documents"))
    return found.select("doc_id", "n_words", F.size("starts").cast("long").alias("n_base"),
                        F.array_min("starts").alias("first_word"), F.array_max("starts").alias("last_word"),
                        F.array_join("base_labels", ",").alias("base_labels"), F.array_join("labels", ",").alias("labels"),
                        "score")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document, learnt from two thirds of the labels and unlabelled documents."""
    docs, labels = read(spark, data_dir, "documents"), read(spark, data_dir, "labels")
    model = quality.fit_quality(docs, labels.filter(fold(3) != 1))
    return _scored(quality.score_quality(docs.select("doc_id", "text"), model), "quality_score", fold(3) == 1)


def near_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every embedding the component of near copies with its label that it belongs to."""
    return vector_dedup.near_vectors(read(spark, data_dir, "embeddings"))


def whitened_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The leading whitened components of every embedding."""
    found = whitening.whiten(read(spark, data_dir, "embeddings"))
    return found.withColumn("deviation", F.col("deviation").cast("long"))


def vector_code_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every embedding as the codes of its parts, with the error that costs."""
    codes, books = vector_codes.compress(read(spark, data_dir, "embeddings"))
    return codes.withColumn("codebooks_sha256", F.lit(vector_codes.codebook_digest(books)))
