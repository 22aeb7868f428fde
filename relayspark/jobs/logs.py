"""Jobs over processor logs and protected columns."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from relayspark import schemas
from relayspark.functions.protect import encrypt_text, fingerprint, key_from_hex
from relayspark.functions.timefmt import date_text
from relayspark.jobs.common import PROTECTION_KEY_HEX, load, output_root
from relayspark.operators import reports
from relayspark.sources.sinks import AppendTable

LOG_COLUMNS = ["processor", "log_date", "node", "pass_id", "ts", "message", "failed"]


def write_run_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write processor messages partitioned by processor and day; read them back."""
    log = load(spark, data_dir, "run_log").withColumn("log_date", date_text(F.col("ts")))
    table = AppendTable(spark, output_root(spark, "run_log"))
    table.append(log, batch_id=1, partition_by=["processor", "log_date"])
    # Partition values come back as text, as they were written.
    schema = StructType(schemas.RUN_LOG.fields + [StructField("log_date", StringType())])
    return table.read(schema=schema).select(*LOG_COLUMNS)


def alert_digest(spark: SparkSession, data_dir: str) -> DataFrame:
    """One alert per node and pass with the pass's messages and a failure flag."""
    return reports.alert_digest(load(spark, data_dir, "run_log")).select(
        "node", "pass_id", "processor", "started", "lines", "message", "failed")


def encrypt_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Member phone and email protected with AES-GCM under the configured key."""
    member = load(spark, data_dir, "member_rows")
    key = key_from_hex(PROTECTION_KEY_HEX)
    return member.select("destination", "row_key", encrypt_text(F.col("phone"), key).alias("phone"),
                         encrypt_text(F.col("email"), key).alias("email"))


def fingerprint_column(spark: SparkSession, data_dir: str) -> DataFrame:
    """A fingerprint of each member name: upper-case hex MD5 of its UTF-16LE bytes."""
    member = load(spark, data_dir, "member_rows")
    return member.select("destination", "row_key", fingerprint(F.col("name")).alias("fingerprint"))
