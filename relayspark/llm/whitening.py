"""Whiten embeddings: project them onto the leading eigenvectors of their covariance, each scaled to variance one.

Spark sums the vectors, then the products of their centred components; both are
partial sums per task.  Only the covariance, whose size is the number of
dimensions squared, reaches the driver, where ``contour`` finds its eigenvectors.
"""

from __future__ import annotations

from collections.abc import Iterator
from decimal import Decimal

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from relayspark.llm.common import stored
from relayspark.llm.contour import top_eigenpairs
from relayspark.llm.vectors import stacked, usable

COMPONENTS = 32
# A component x counts as floor(STEPS * x) + OFFSET.
STEPS, OFFSET = 64, 1_000_000
# Components whose eigenvalue is below this share of the total variance are rounding, not variance.
LEAST_SHARE = 1e-12

_SCHEMA = ("vec_id bigint, component int, n bigint, deviation decimal(38,0), whitened double, explained double, "
           "identity_error double")


def _sums(rows: DataFrame) -> tuple[int, np.ndarray]:
    """Number of vectors and the exact sum of each dimension."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            total = stacked(batch["vector"]).sum(0)
            yield pd.DataFrame({"at": np.arange(len(total)), "total": total, "rows": len(batch)})

    parts = rows.select("vector").mapInPandas(run, "at int, total bigint, rows bigint")
    sums = parts.groupBy("at").agg(F.sum("total").alias("total"), F.sum("rows").alias("rows")).orderBy("at").collect()
    if len({row["rows"] for row in sums}) > 1:
        raise ValueError("the vectors differ in length")
    return (sums[0]["rows"] if sums else 0), np.array([row["total"] for row in sums], np.int64)


def _covariance(rows: DataFrame, n: int, mean: np.ndarray, turn: np.ndarray | None = None) -> np.ndarray:
    """Covariance of the vectors, or of their products with ``turn``; each is centred before it is multiplied."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = 0
        for batch in batches:
            centred = stacked(batch["vector"]) - mean
            centred = centred if turn is None else centred @ turn
            total = total + centred.T @ centred
        if np.ndim(total):
            i, j = np.triu_indices(len(total))
            yield pd.DataFrame({"i": i, "j": j, "value": total[i, j]})

    found = (rows.select("vector").mapInPandas(run, "i int, j int, value double")
             .groupBy("i", "j").agg(F.sum("value").alias("value")).toPandas())
    matrix = np.zeros((found["i"].max() + 1,) * 2)
    matrix[found["i"], found["j"]] = matrix[found["j"], found["i"]] = found["value"] / n
    return matrix


def whiten(vectors: DataFrame, components: int = COMPONENTS) -> DataFrame:
    """Up to ``components`` whitened values of every row of ``vectors`` (``vec_id``, ``embedding``).

    Returns one row per vector and component: ``vec_id``, ``component`` (from 1, by
    falling variance), ``n`` (vectors), ``deviation`` (exact sum over dimensions of
    (n * x - sum)^2), ``whitened``, ``explained`` (share of the total variance) and
    ``identity_error`` (largest entry of the whitened values' covariance minus the identity).

    Rows whose vector is null, empty or holds a null or non-finite component are left out, as are
    components without variance, so equal vectors alone give no rows, and neither does an
    empty table.  Rows that repeat an id count singly.  Vectors of different lengths are an error.
    """
    whole = F.transform("vector", lambda x: (F.floor(x * STEPS) + OFFSET).cast("long"))
    rows = stored(usable(vectors.select("vec_id", "embedding", F.lit(0).alias("label")))
                  .select("vec_id", whole.alias("vector")), "whole-vectors")
    n, sums = _sums(rows)
    if not n:
        return rows.sparkSession.createDataFrame([], _SCHEMA)
    mean = sums / n
    covariance = _covariance(rows, n, mean)
    values, axes = top_eigenpairs(covariance, components)
    explained = values / (np.trace(covariance) or 1)
    values, axes, explained = (x[..., explained > LEAST_SHARE] for x in (values, axes, explained))
    if not len(values):
        return rows.sparkSession.createDataFrame([], _SCHEMA)
    turn = axes / np.sqrt(values)
    error = float(np.abs(_covariance(rows, n, mean, turn) - np.eye(len(values))).max())

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        width = len(values)
        for batch in batches:
            x = stacked(batch["vector"])
            away = n * x - sums
            wide = float(np.abs(away).max()) ** 2 * len(sums) >= 2**62  # beyond 64 bits: Python's integers
            squares = ((away.astype(object) if wide else away) ** 2).sum(1)
            yield pd.DataFrame({
                "vec_id": batch["vec_id"].repeat(width), "component": np.tile(np.arange(1, width + 1), len(x)), "n": n,
                "deviation": np.repeat(np.array([Decimal(int(s)) for s in squares], object), width),
                "whitened": ((x - mean) @ turn).ravel(), "explained": np.tile(explained, len(x)), "identity_error": error})

    return rows.mapInPandas(run, _SCHEMA)
