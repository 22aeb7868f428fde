"""Idempotent, restartable writes for the outputs of a pass.

Parquet has no multi-table transaction, and Structured Streaming may run a
batch twice, so every output is written under its batch id and made
visible by a commit marker written after the data:

    <root>/_data/<batch>-<attempt>/...     the rows of one attempt
    <root>/_commits/<batch>-<attempt>      marker: this attempt is the batch

A batch whose marker exists is never written again, so rerunning a batch
changes nothing.  An attempt that died before its marker is ignored by
readers; it is never deleted, because the folder came from an earlier run.

:class:`AppendTable` unions all committed batches (archive, error ledger,
inboxes, delivered history, run log).  :class:`VersionedTable` keeps a
table partitioned by destination where each batch rewrites only the
destinations it changed and names them in its marker; a reader takes, per
destination, the newest committed batch that changed it, so a version being read
is never overwritten and a destination left without rows stays empty.
"""

from __future__ import annotations

import json
import uuid
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from relayspark.sources.storage import list_dirs, path_exists, read_marker, write_marker, _fs


def _batch_name(batch_id) -> str:
    return f"{int(batch_id):012d}"


class _Committed:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def commits(self) -> dict[str, str]:
        """batch name -> attempt folder name, for committed batches."""
        fs, hpath = _fs(self.spark, f"{self.root}/_commits")
        if not fs.exists(hpath):
            return {}
        found = {}
        for st in sorted(fs.listStatus(hpath), key=lambda s: s.getPath().getName()):
            name = st.getPath().getName()
            batch = name.split("-", 1)[0]
            found.setdefault(batch, name)
        return found

    def is_committed(self, batch_id) -> bool:
        return _batch_name(batch_id) in self.commits()

    def _attempt(self, batch_id) -> str:
        return f"{_batch_name(batch_id)}-{uuid.uuid4().hex[:12]}"

    def _commit(self, attempt: str, text: str = "") -> None:
        write_marker(self.spark, f"{self.root}/_commits/{attempt}", text)


# Partition column naming the write attempt a row of an append table came from.
ATTEMPT = "write_attempt"


class AppendTable(_Committed):
    """An append-only table written once per batch id."""

    def append(self, df: DataFrame, batch_id, partition_by=None) -> bool:
        """Write ``df`` as batch ``batch_id``; returns False if it was already committed."""
        if self.is_committed(batch_id):
            return False
        attempt = self._attempt(batch_id)
        writer = df.write.mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(f"{self.root}/_data/{ATTEMPT}={attempt}")
        self._commit(attempt)
        return True

    def read(self, schema=None, before=None, last: bool = False) -> DataFrame | None:
        """All committed batches, or None while nothing is committed.

        ``before`` leaves out that batch and later ones, so a batch that runs again
        does not see what its first run wrote; ``last`` keeps only the newest batch
        of the rest, even if it has no rows.

        Every attempt is a ``write_attempt=...`` partition of one table, so
        the committed attempts are read in one scan however many there are.
        """
        base = f"{self.root}/_data"
        found = sorted(self.commits().items())
        if before is not None:
            found = [(batch, a) for batch, a in found if batch < _batch_name(before)]
        paths = [f"{base}/{ATTEMPT}={a}" for _, a in (found[-1:] if last else found)]
        if not paths:
            return None
        if schema is not None:
            full = StructType(list(schema.fields) + [StructField(ATTEMPT, StringType())])
            df = self.spark.read.schema(full).option("basePath", base).parquet(*paths)
        else:
            df = read_partitioned(self.spark, *paths, base=base)
        return df.drop(ATTEMPT)


class VersionedTable(_Committed):
    """A table partitioned by destination; each batch rewrites only changed destinations.

    ``base`` is the table before the first batch (for example the member
    rows as delivered); destinations no batch has rewritten are read from it.
    """

    def __init__(self, spark: SparkSession, root: str, base: DataFrame | None = None,
                 partition_column: str = "destination"):
        super().__init__(spark, root)
        self.base = base
        self.partition_column = partition_column

    def _latest_paths(self, before=None) -> dict[str, str | None]:
        """destination value -> folder of its newest committed version (older than ``before``).

        None stands for a version without rows.
        """
        latest = {}
        prefix = f"{self.partition_column}="
        limit = _batch_name(before) if before is not None else None
        for batch, attempt in sorted(self.commits().items()):
            if limit is not None and batch >= limit:
                continue
            folder = f"{self.root}/_data/{attempt}"
            written = {unquote(part[len(prefix):]): f"{folder}/{part}"
                       for part in list_dirs(self.spark, folder) if part.startswith(prefix)}
            for value in json.loads(read_marker(self.spark, f"{self.root}/_commits/{attempt}")):
                latest[value] = written.get(value)
        return latest

    def read(self, before=None) -> DataFrame:
        """The table as of the newest committed batch, or as of just before batch ``before``."""
        latest = self._latest_paths(before)
        frames = []
        if latest:
            cols = self.base.columns if self.base is not None else None
            for value, path in sorted(latest.items()):
                if path is None:
                    continue
                part = self.spark.read.parquet(path).withColumn(self.partition_column, F.lit(value))
                frames.append(part.select(*cols) if cols else part)
        if self.base is not None:
            rest = self.base
            if latest:
                rest = rest.filter(~F.col(self.partition_column).isin(list(latest)))
            frames.append(rest)
        if not frames:
            raise ValueError(f"no committed rows under {self.root} and no base table")
        out = frames[0]
        for f in frames[1:]:
            out = out.unionByName(f)
        return out

    def commit(self, new_table: DataFrame, changed: list[str], batch_id) -> bool:
        """Write the rows of the ``changed`` destinations of ``new_table`` as batch ``batch_id``.

        ``new_table`` is typically computed from :meth:`read`; it is written
        into a fresh folder, so the version it reads from stays intact.
        Returns False when the batch was already committed.
        """
        if self.is_committed(batch_id):
            return False
        attempt = self._attempt(batch_id)
        if changed:
            rows = new_table.filter(F.col(self.partition_column).isin(list(changed)))
            # Range-split on (destination, key): a busy destination is written by
            # several tasks, and each task writes only a few destinations.
            n = int(self.spark.conf.get("spark.sql.shuffle.partitions"))
            order = [c for c in ("row_key", "slip_no") if c in rows.columns]
            (rows.repartitionByRange(n, self.partition_column, *order)
             .write.mode("errorifexists").partitionBy(self.partition_column)
             .parquet(f"{self.root}/_data/{attempt}"))
        self._commit(attempt, json.dumps(sorted(changed)))
        return True


def changed_destinations(outcomes: DataFrame) -> list[str]:
    """Destinations with at least one applied change (one small row each)."""
    rows = outcomes.filter(F.col("outcome") == "applied").select("destination").distinct().collect()
    return sorted(r[0] for r in rows if r[0] is not None)


def write_feeds(df: DataFrame, path: str, key: str = "destination", position: str = "position",
                num_ranges: int | None = None) -> None:
    """Write one feed per ``key`` value whose files, read in position order, replay in order.

    Rows are range-partitioned on (key, position) so a busy destination is
    split over several tasks and files; each file is sorted by position.
    """
    n = num_ranges or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    (df.repartitionByRange(n, key, position)
     .sortWithinPartitions(key, position)
     .write.mode("errorifexists").partitionBy(key).parquet(path))


def read_feed(spark: SparkSession, path: str, key: str = "destination", position: str = "position") -> DataFrame:
    return read_partitioned(spark, path).orderBy(key, position)


def _partition_columns(spark: SparkSession, folder: str) -> list[str]:
    """Names of the ``name=value`` folder levels under ``folder`` (first branch only)."""
    names = []
    while True:
        parts = [d for d in list_dirs(spark, folder) if "=" in d]
        if not parts:
            return names
        names.append(parts[0].split("=", 1)[0])
        folder = f"{folder}/{parts[0]}"


def _read_layout(spark: SparkSession, paths: list[str], text: list[str], base: str | None) -> DataFrame:
    reader = spark.read if base is None else spark.read.option("basePath", base)
    found = reader.parquet(*paths)
    if not text:
        return found
    schema = StructType([StructField(f.name, StringType(), True) if f.name in text else f
                         for f in found.schema.fields])
    return reader.schema(schema).parquet(*paths)


def read_partitioned(spark: SparkSession, *paths: str, base: str | None = None) -> DataFrame:
    """Read Parquet folders whose partition values stay text.

    Partition discovery would turn a destination ``'00'`` into the number 0
    and a day into a date; the values were written from text columns, so
    the partition columns are read back as strings.  A batch that wrote no
    rows has no partition folders, so folders are grouped by layout and
    each layout is read in one scan.
    """
    layouts: dict[tuple, list[str]] = {}
    for path in paths:
        layouts.setdefault(tuple(_partition_columns(spark, path)), []).append(path)
    frames = [_read_layout(spark, group, [ATTEMPT, *cols], base) for cols, group in layouts.items()]
    out = frames[0]
    for frame in frames[1:]:
        out = out.unionByName(frame, allowMissingColumns=True)
    return out


__all__ = ["AppendTable", "VersionedTable", "changed_destinations", "write_feeds", "read_feed", "read_partitioned", "path_exists"]
