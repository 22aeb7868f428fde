"""Shared steps of the vector operators: usable rows and blocks of rows."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def usable(vectors: DataFrame) -> DataFrame:
    """``vec_id``, ``label`` and ``vector`` (array<double>) of rows whose ``embedding`` holds only finite numbers."""
    bad = F.exists("embedding", lambda v: v.isNull() | F.isnan(v) | (F.abs(v) == float("inf")))
    return vectors.filter((F.size("embedding") > 0) & ~bad).select(
        "vec_id", "label", F.col("embedding").cast("array<double>").alias("vector"))


def stacked(column: pd.Series) -> np.ndarray:
    """A batch's vectors as one matrix; vectors of different lengths are an error."""
    return np.stack(column.to_numpy()) if len(column) else np.zeros((0, 0))


def blocks(batches: Iterator[pd.DataFrame], rows: int) -> Iterator[pd.DataFrame]:
    """The rows of a partition in frames of ``rows`` (the last may be shorter), whatever the batches are."""
    held: list[pd.DataFrame] = []
    for batch in batches:
        held.append(batch)
        while sum(map(len, held)) >= rows:
            whole = pd.concat(held, ignore_index=True)
            yield whole.iloc[:rows].reset_index(drop=True)
            held = [whole.iloc[rows:]]
    if sum(map(len, held)):
        yield pd.concat(held, ignore_index=True)
