"""Read the replicator's tables with their declared schemas.

A table is one Parquet dataset ``<root>/<name>.parquet``.  The declared
schema is applied on read so that a file written with other types fails
loudly instead of silently changing a comparison, and only the requested
columns reach the scan (the Parquet reader prunes the rest).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from relayspark import schemas


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str, columns=None) -> DataFrame:
    """Read table ``name`` under ``root`` with its declared schema."""
    schema = schemas.TABLES.get(name)
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    df = reader.parquet(table_path(root, name))
    if columns is not None:
        df = df.select(*columns)
    return df


def read_tables(spark: SparkSession, root: str, *names: str):
    """Read several tables at once; returns them in the order named."""
    return tuple(read_table(spark, root, n) for n in names)
