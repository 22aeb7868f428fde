"""Shared helpers: reading tables, stored intermediate results, row removal."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from relayspark.sources.storage import run_folder
from relayspark.sources.tables import table_path

# A word: a run of anything but space, tab, line feed, vertical tab, form feed, carriage return.
WORD = r"[^\x20\x09-\x0D]+"
# Pieces that the rows of one key are dealt to in a join.
PIECES = 32
# Bits of one bitmap, as Spark's bitmap functions have them, and bitmaps of an id filter: 8 MB at any input size.
BITS, BITMAPS = 32768, 2048


def read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Table ``name`` of the folder, all columns, as written."""
    return spark.read.parquet(table_path(data_dir, name))


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet in the shared checkpoint folder and read it back.

    This cuts the lineage with a result every executor can read again, and it
    tells the planner the true size, so it broadcasts a side only when that
    side is below the session's limit.
    """
    path = run_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def text_of(column: str = "text") -> Column:
    """The text, null taken as empty."""
    return F.coalesce(F.col(column), F.lit(""))


def partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def slices(batches: Iterator[pd.DataFrame], chars: int, column: str = "text") -> Iterator[pd.DataFrame]:
    """The rows of ``batches`` in pieces whose texts have about ``chars`` characters; one longer text is a piece."""
    for batch in batches:
        piece = batch[column].str.len().fillna(0).cumsum() // chars
        for _, rows in batch.groupby(piece.to_numpy(), sort=False):
            yield rows


def free_names(df: DataFrame, *names: str) -> list[str]:
    """``names``, each with as many underscores behind it as make it a name that ``df`` doesn't have."""
    taken = {c.lower() for c in df.columns}
    found = []
    for name in names:
        while name in taken:
            name += "_"
        found.append(name)
    return found


def join_facts(rows: DataFrame, facts: DataFrame, key: list[str], by: str) -> DataFrame:
    """Left join of ``rows`` with ``facts``, which has one row for each value of ``key``.

    The rows of a key are dealt to pieces by ``by``, and each piece that occurs gets
    its own copy of the key's facts, so a key with a third of all rows is no single task.
    """
    dealt = rows.withColumn("piece", F.pmod(F.xxhash64(by), F.lit(PIECES)))
    copies = dealt.select(*key, "piece").distinct().join(facts, key)
    return dealt.join(copies, [*key, "piece"], "left").drop("piece")


def flag_ids(rows: DataFrame, key: str, ids: DataFrame, name: str) -> DataFrame:
    """``rows`` with the boolean column ``name``: false only if ``key`` is not among ``ids`` (one column).

    For use before a join that would move long texts: the ids' hashes set bits of a table of
    fixed size, so it can be sent to every task.  The more ids, the more other rows are flagged; the
    join decides.
    """
    at, bits, bit = free_names(rows, "at", "bits", "bit")
    slot = lambda c: F.pmod(F.xxhash64(c), F.lit(BITS * BITMAPS))
    table = (ids.select(slot(ids.columns[0]).alias("slot"))
             .select(F.floor(F.col("slot") / BITS).cast("int").alias(at), F.pmod("slot", F.lit(BITS)).alias("place"))
             .repartition(at).groupBy(at).agg(F.bitmap_construct_agg("place").alias(bits)))
    byte = F.conv(F.hex(F.substring(bits, F.floor(F.col(bit) / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    found = (rows.withColumns({at: F.floor(slot(key) / BITS).cast("int"), bit: F.pmod(slot(key), F.lit(BITS)).cast("int")})
             .join(F.broadcast(table), at, "left"))
    return found.withColumn(name, F.coalesce(F.getbit(byte, F.pmod(bit, F.lit(8))) == 1, F.lit(False))).drop(at, bits, bit)
