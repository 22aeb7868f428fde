"""Where a job keeps what it writes: checkpoints, versioned tables, feeds.

On a cluster every write goes to the shared folder named by the session's
``spark.checkpoint.dir`` (or a path the caller passes).  A session without
one -- a test, a notebook on a laptop -- gets a fresh folder of its own.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The session's checkpoint folder, or None when none is set."""
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current
    return spark.conf.get("spark.checkpoint.dir", None)


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the checkpoint folder; a local session without one gets a private folder, a cluster an error."""
    current = checkpoint_dir(spark)
    if not current:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder that all executors share")
        current = tempfile.mkdtemp(prefix="relayspark-ckpt-")
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(current)
    return spark.sparkContext.getCheckpointDir() or current


def run_folder(spark: SparkSession, name: str) -> str:
    """A new, unique folder under the checkpoint folder for one run's outputs."""
    base = ensure_checkpoint_dir(spark).rstrip("/")
    return f"{base}/runs/{name}-{uuid.uuid4().hex[:12]}"


def store_once(df: DataFrame) -> DataFrame:
    """``df`` as written once under the checkpoint folder: lineage is cut and nothing is computed again.

    A checkpoint of the rows would compute them twice, once to count and once to write, and is read back whole.
    Here readers take only the columns they need.
    """
    path = run_folder(df.sparkSession, "rows")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` exists on its file system (local, HDFS, object store)."""
    fs, hpath = _fs(spark, path)
    return bool(fs.exists(hpath))


def is_dir(spark: SparkSession, path: str) -> bool:
    """True when ``path`` is a folder."""
    fs, hpath = _fs(spark, path)
    return bool(fs.exists(hpath)) and bool(fs.getFileStatus(hpath).isDirectory())


def list_dirs(spark: SparkSession, path: str) -> list[str]:
    """Names of the sub-folders of ``path`` (empty when it does not exist)."""
    fs, hpath = _fs(spark, path)
    if not fs.exists(hpath):
        return []
    return [st.getPath().getName() for st in fs.listStatus(hpath) if st.isDirectory()]


def write_marker(spark: SparkSession, path: str, text: str = "") -> None:
    """Create a small file at ``path`` (a commit marker) that holds ``text``."""
    fs, hpath = _fs(spark, path)
    out = fs.create(hpath, True)
    out.write(bytearray(text.encode()))
    out.close()


def read_marker(spark: SparkSession, path: str) -> str:
    """The text of a commit marker."""
    fs, hpath = _fs(spark, path)
    file = fs.open(hpath)
    text = bytes(file.readAllBytes()).decode()
    file.close()
    return text
