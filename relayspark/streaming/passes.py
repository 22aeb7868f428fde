"""Streaming inbound, outbound and web passes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from relayspark import schemas
from relayspark.plans.inbound import publish, web_member
from relayspark.plans.outbound import sync_out
from relayspark.plans.runs import commit_changed, run_sync_in
from relayspark.plans.services import ReplayService
from relayspark.sources.queue import with_origin
from relayspark.sources.sinks import AppendTable, VersionedTable
from relayspark.sources.storage import is_dir
from relayspark.sources.tables import table_path
from relayspark.streaming.days import day_stream

# Queue rows carried from one batch to the next, tagged with the batch that carried them.
CARRIED = StructType(schemas.CHANGE_QUEUE.fields + [StructField("batch", LongType())])


def queue_stream(spark: SparkSession, folder: str, file_glob: str = "*.parquet",
                 files_per_batch: int | None = 1) -> DataFrame:
    """The change queue as a file stream with its declared schema, one file per batch (None: all new files)."""
    reader = spark.readStream.schema(schemas.CHANGE_QUEUE).option("pathGlobFilter", file_glob)
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(folder)


def table_stream(spark: SparkSession, root: str) -> DataFrame:
    """The stored change queue under ``root`` as a stream that brings the whole table in one batch.

    The table may be one file or a folder of files.  A file can only be streamed by way of the folder it is in.
    """
    path = table_path(root, "change_queue")
    if is_dir(spark, path):
        return queue_stream(spark, path, "*", files_per_batch=None)
    folder, name = path.rsplit("/", 1)
    return queue_stream(spark, folder, name, files_per_batch=None)


def _run(stream: DataFrame, root: str, handle, available_now: bool = True):
    writer = stream.writeStream.foreachBatch(handle).option("checkpointLocation", f"{root}/_stream")
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="60 seconds")
    query = writer.start()
    if available_now:
        query.awaitTermination()
    return query


def _latest(outcomes: DataFrame) -> DataFrame:
    """The last outcome of each change over all batches that tried it."""
    w = Window.partitionBy("origin", "seq")
    return (
        outcomes.withColumn("_last", F.max("batch").over(w))
        .filter(F.col("batch") == F.col("_last"))
        .drop("_last", "batch")
    )


def _untried(batch: DataFrame, outcomes: AppendTable, batch_id: int) -> DataFrame:
    """The rows of ``batch`` whose change no earlier batch has tried."""
    rows = with_origin(batch)
    tried = outcomes.read(before=batch_id)
    return rows if tried is None else rows.join(tried.select("origin", "seq"), ["origin", "seq"], "left_anti").select(rows.columns)


def stream_sync_in(spark: SparkSession, stream: DataFrame, member: DataFrame, nodes: DataFrame,
                   root: str, available_now: bool = True):
    """Run an inbound pass on every new batch of queued changes.

    Parked changes are never retried, and copies of changes that an earlier batch
    settled or parked are left out, so after all input the outcomes equal one pass
    over everything that arrived
    (batch boundaries can only reorder changes arriving in different
    batches).  Outputs live under ``root`` (see :mod:`relayspark.plans.runs`).
    """
    outcomes_t = AppendTable(spark, f"{root}/outcomes")

    def handle(batch: DataFrame, batch_id: int) -> None:
        run_sync_in(spark, root, _untried(batch, outcomes_t, batch_id), member, nodes, batch_id=batch_id)

    return _run(stream, root, handle, available_now)


def stream_days_in(spark: SparkSession, days: dict[str, int], service: ReplayService, root: str) -> None:
    """Run the passes of ``service`` as a stream with one batch per day, until all ``days`` are done.

    The pass has the batch's number, so a batch that runs again after a stop changes nothing.
    """
    def handle(batch: DataFrame, batch_id: int) -> None:
        for (day,) in batch.collect():  # one row: the day
            service.run(batch_id + 1, day, days.get(day, 0))

    query = day_stream(spark, list(days)).writeStream.foreachBatch(handle).option("checkpointLocation", f"{root}/_days").start()
    query.processAllAvailable()
    query.stop()


def stream_sync_out(spark: SparkSession, stream: DataFrame, nodes: DataFrame, claims: DataFrame,
                    delivered: DataFrame, root: str, sender: str = "00", available_now: bool = True):
    """Store and forward as a stream: held rows are offered again with each batch.

    Every batch routes its new rows plus the rows earlier batches held.
    Delivery is checked against the delivered history and everything
    delivered by earlier batches, so no change reaches a destination twice,
    also across a restart.
    """
    outcomes_t = AppendTable(spark, f"{root}/outcomes")
    held_t = AppendTable(spark, f"{root}/held")
    inbox_t = AppendTable(spark, f"{root}/inbox")
    sent_t = AppendTable(spark, f"{root}/delivered")

    def handle(batch: DataFrame, batch_id: int) -> None:
        if outcomes_t.is_committed(batch_id):
            return
        rows = with_origin(batch)
        held = held_t.read(schema=CARRIED, before=batch_id, last=True)
        if held is not None:
            rows = rows.unionByName(held.drop("batch"))
        history = delivered.select("destination", "origin", "seq")
        sent = sent_t.read(before=batch_id)
        if sent is not None:
            history = history.unionByName(sent.select("destination", "origin", "seq"))
        result = sync_out(rows, nodes, claims, history, sender=sender)
        outcomes = result.outcomes
        inbox_t.append(result.inbox, batch_id, partition_by=["destination"])
        sent_t.append(result.delivered, batch_id)
        still = outcomes.filter(F.col("outcome") == "held").select(*schemas.QUEUE_COLUMNS)
        held_t.append(still.withColumn("batch", F.lit(batch_id).cast("bigint")), batch_id)
        outcomes_t.append(outcomes.select("origin", "seq", "destination", "outcome",
                                          F.lit(batch_id).cast("bigint").alias("batch")), batch_id)

    return _run(stream, root, handle, available_now)


def stream_publish(spark: SparkSession, stream: DataFrame, member: DataFrame, nodes: DataFrame,
                   root: str, available_now: bool = True):
    """Publish queued web changes continuously, retrying failures with every batch.

    Each batch publishes its new rows plus the changes still pending after
    the previous batch, and leaves out new copies of changes already tried; one ledger row is appended per failed attempt, keyed
    by the batch, so a replayed batch adds none.
    """
    outcomes_t = AppendTable(spark, f"{root}/outcomes")
    pending_t = AppendTable(spark, f"{root}/pending")
    ledger_t = AppendTable(spark, f"{root}/ledger")
    web_t = VersionedTable(spark, f"{root}/web_member", web_member(member, nodes))

    def handle(batch: DataFrame, batch_id: int) -> None:
        if outcomes_t.is_committed(batch_id):
            return
        rows = _untried(batch, outcomes_t, batch_id)
        pend = pending_t.read(schema=CARRIED, before=batch_id, last=True)
        if pend is not None:
            rows = rows.unionByName(pend.drop("batch"))
        current = web_t.read(before=batch_id)
        result = publish(rows, current, nodes, pass_id=batch_id + 1, persist=True)
        ledger_t.append(result.side, batch_id)
        failed = result.outcomes.filter(F.col("outcome") == "error").select("origin", "seq")
        still = rows.join(failed, ["origin", "seq"], "left_semi").dropDuplicates(["seq"])
        pending_t.append(still.select(*schemas.QUEUE_COLUMNS).withColumn("batch", F.lit(batch_id).cast("bigint")),
                         batch_id)
        commit_changed(web_t, current, result.outcomes, batch_id)
        outcomes_t.append(result.outcomes.select("origin", "seq", "destination", "row_key", "outcome",
                                                 F.lit(batch_id).cast("bigint").alias("batch")), batch_id)

    return _run(stream, root, handle, available_now)


def final_outcomes(spark: SparkSession, root: str) -> DataFrame | None:
    """The last outcome per change written by a streaming run under ``root``."""
    out = AppendTable(spark, f"{root}/outcomes").read()
    if out is None:
        return None
    if "batch" not in out.columns:
        return out
    return _latest(out)
