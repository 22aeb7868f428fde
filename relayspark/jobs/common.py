"""Shared helpers of the named jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from relayspark.sources.storage import ensure_checkpoint_dir, run_folder, store_once
from relayspark.sources.tables import read_table

# Parameters the scheduled jobs run with unless told otherwise.
REFRESH_ACTOR = "refresh"
REFRESH_AS_OF = "2024-02-01 08:00:00"
WINDOW_DATES = ("2024-01-15", "2024-03-15")
WINDOW_TIMES = ("07:00:00", "19:00:00")
HUB = "00"
# The column-protection key: the 16 bytes 0x00 to 0x0f.
PROTECTION_KEY_HEX = "000102030405060708090a0b0c0d0e0f"


def load(spark: SparkSession, data_dir: str, *names: str):
    """Read tables by name; a single name returns the DataFrame itself."""
    ensure_checkpoint_dir(spark)
    frames = tuple(read_table(spark, data_dir, n) for n in names)
    return frames[0] if len(frames) == 1 else frames


def output_root(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job``."""
    return run_folder(spark, job)


def materialize(df: DataFrame) -> DataFrame:
    """Cut lineage: a reliable checkpoint in the session's checkpoint folder."""
    return store_once(df)
