"""Bounded samples of labelled rows for the classifiers, and which rows are held out."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def fold(folds: int, doc_id: str = "doc_id") -> Column:
    """crc32 of the doc_id as text, modulo ``folds``."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % folds


def labelled_texts(docs: DataFrame, labels: DataFrame, label: str, value: int, most: int) -> DataFrame:
    """``doc_id`` and ``text`` of up to ``most`` documents whose ``label`` is ``value``, chosen by a hash of the doc_id.

    A doc_id with contradicting labels, or without one, is not used.  The bound is
    on what the classifier learns from; scoring covers every row.
    """
    ids = (labels.filter(F.col("doc_id").isNotNull() & F.col(label).isNotNull()).groupBy("doc_id")
           .agg(F.min(label).alias("low"), F.max(label).alias("high")).filter((F.col("low") == value) & (F.col("high") == value))
           .select("doc_id").orderBy(F.xxhash64("doc_id"), "doc_id").limit(most))
    # At most `most` ids, so this side is small by construction.
    return docs.select("doc_id", "text").filter("text is not null").join(F.broadcast(ids), "doc_id")
