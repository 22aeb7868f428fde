"""Exact duplicates by progressive refinement: length, then a prefix hash, then the full hash.

Most texts are alone in their length and prefix, so they are settled from two
small numbers.  Only groups that survive both have their full content hashed.
No step moves texts unless the surviving keys are too many to broadcast, and
every grouping is a partial aggregate, so a text that a third of all rows hold
is combined before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from relayspark.llm.common import flag_ids, free_names, join_facts, stored, text_of

# Characters covered by the second step's hash.
PREFIX_CHARS = 256


def _keyed(docs: DataFrame, prefix_chars: int) -> DataFrame:
    text = text_of()
    return docs.select("doc_id", text.alias("body"), F.octet_length(text).alias("size"),
                       F.xxhash64(F.substring(text, 1, prefix_chars)).alias("prefix"))


def copy_groups(docs: DataFrame, digests: bool = False, prefix_chars: int = PREFIX_CHARS) -> DataFrame:
    """For each row its group of equal texts.

    Returns ``doc_id``, ``full_hash`` (SHA-256 in lowercase hex; null for rows
    settled before the last step unless ``digests`` asks for every text's),
    ``keep_id`` (the largest doc_id of the group), ``group_size`` and ``kept``.

    A null text counts as empty.  A null doc_id is smaller than any other; a
    group of only such rows has a null ``keep_id`` and keeps them.  Rows that
    repeat one doc_id with one text count singly and share their decision.  An
    empty table gives no rows; other columns are not looked at.
    """
    keys = stored(_keyed(docs, prefix_chars).drop("body"), "text-keys")
    # Counted first, so that a length or prefix that many rows share is one row in the join.
    counted = keys.groupBy("size", "prefix").count()
    sizes = counted.groupBy("size").agg(F.sum("count").alias("rows")).filter("rows > 1").select("size")
    open_keys = stored(counted.join(sizes, "size", "left_semi").filter("count > 1")
                       .select("size", "prefix", F.lit(True).alias("is_open")), "open-text-keys")

    full = F.sha2(F.col("body"), 256)
    hashed = stored(
        _keyed(docs, prefix_chars).join(open_keys, ["size", "prefix"], "left")
        .select("doc_id", F.col("is_open").isNotNull().alias("is_open"),
                (full if digests else F.when(F.col("is_open"), full)).alias("full_hash")), "text-hashes")
    groups = (hashed.filter("is_open").groupBy("full_hash")
              .agg(F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size")))
    together = join_facts(hashed.filter("is_open"), groups, ["full_hash"], "doc_id")
    alone = hashed.filter("not is_open").withColumns({"keep_id": F.col("doc_id"), "group_size": F.lit(1).cast("long")})
    columns = ["doc_id", "full_hash", "keep_id", "group_size"]
    return together.select(columns).union(alone.select(columns)).withColumn(
        "kept", F.col("doc_id").eqNullSafe(F.col("keep_id")))


def drop_copies(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` with one row of each group of equal texts, all columns unchanged.

    The row with the largest doc_id stays; of rows that repeat that doc_id with
    the same text, any one.  Nulls and empty tables as in :func:`copy_groups`.
    """
    copy_id, copy_hash, row_hash, maybe = free_names(docs, "copy_id", "copy_hash", "row_hash", "maybe")
    # Per group and id that has rows to drop: dropped altogether, or kept and repeated.
    ids = stored(copy_groups(docs).filter("group_size > 1")
                 .groupBy(F.col("doc_id").alias(copy_id), F.col("full_hash").alias(copy_hash))
                 .agg(F.first("kept").alias("stays"), F.count("*").alias("rows")).filter("not stays or rows > 1"), "copies")
    flagged = flag_ids(docs, "doc_id", ids.select(copy_id), maybe)
    keyed = flagged.filter(F.col(maybe)).withColumn(row_hash, F.sha2(text_of(), 256))
    same = F.col("doc_id").eqNullSafe(F.col(copy_id)) & (F.col(row_hash) == F.col(copy_hash))
    once = keyed.join(ids.select(copy_id, copy_hash), same, "left_anti")
    repeated = (keyed.join(ids.filter("stays").select(copy_id, copy_hash), same, "left_semi")
                .dropDuplicates(["doc_id", row_hash]))
    return flagged.filter(~F.col(maybe)).unionByName(once.unionByName(repeated).drop(row_hash)).drop(maybe)
