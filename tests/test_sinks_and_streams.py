"""Idempotent sinks, versioned tables and streaming restarts."""

import os
import shutil

from pyspark.sql import functions as F

from relayspark import schemas
from relayspark.jobs import streams
from relayspark.jobs.reference_sql import PUBLISH_PASS, SYNC_IN_PASS, SYNC_OUT_PASS
from relayspark.plans.flows import publish_retry_passes
from relayspark.sources.sinks import AppendTable, VersionedTable
from relayspark.sources.storage import run_folder
from relayspark.streaming import passes

from helpers import bag, duck


def test_append_table_writes_a_batch_once(spark):
    table = AppendTable(spark, run_folder(spark, "append"))
    df = spark.createDataFrame([("00", 1), ("01", 2)], "destination string, n int")
    assert table.append(df, batch_id=3, partition_by=["destination"])
    assert not table.append(df, batch_id=3, partition_by=["destination"])
    rows = table.read().collect()
    assert sorted((r.destination, r.n) for r in rows) == [("00", 1), ("01", 2)]


def test_versioned_table_rewrites_only_changed_destinations(spark):
    base = spark.createDataFrame([("00", "a", 1), ("01", "b", 2)], "destination string, row_key string, v int")
    table = VersionedTable(spark, run_folder(spark, "versioned"), base)
    new = spark.createDataFrame([("00", "a", 9), ("01", "b", 99)], "destination string, row_key string, v int")
    assert table.commit(new, ["00"], batch_id=1)
    assert not table.commit(new.withColumn("v", F.lit(0)), ["00", "01"], batch_id=1)
    assert sorted(tuple(r) for r in table.read().select("destination", "row_key", "v").collect()) == [
        ("00", "a", 9), ("01", "b", 2)]
    assert sorted(tuple(r) for r in table.read(before=1).select("destination", "row_key", "v").collect()) == [
        ("00", "a", 1), ("01", "b", 2)]


def test_emptied_destination_stays_empty(spark):
    base = spark.createDataFrame([("00", "a", 1), ("01", "b", 2)], "destination string, row_key string, v int")
    table = VersionedTable(spark, run_folder(spark, "emptied"), base)
    assert table.commit(base.filter("destination = '01'"), ["00"], batch_id=1)
    assert [r.row_key for r in table.read().collect()] == ["b"]
    assert table.commit(base.filter("destination = '01'").withColumn("v", F.lit(7)), ["01"], batch_id=2)
    assert [(r.row_key, r.v) for r in table.read().collect()] == [("b", 7)]
    assert table.read(before=1).count() == 2


def test_last_batch_before_another_even_if_empty(spark):
    table = AppendTable(spark, run_folder(spark, "carried"))
    rows = spark.createDataFrame([(1,), (2,)], "n int")
    for batch_id, kept in enumerate(["n > 0", "n > 5", "n = 2"]):
        table.append(rows.filter(kept), batch_id)
    numbers = lambda frame: sorted(r.n for r in frame.collect())
    assert numbers(table.read(before=2, last=True)) == []
    assert numbers(table.read(before=1, last=True)) == [1, 2]
    assert numbers(table.read()) == [1, 2, 2]
    assert table.read(before=0) is None


def test_stream_publish_retries_only_what_failed(spark, small, tmp_path):
    """The queue, then all of it again: two passes, in which only failed changes are tried twice."""
    queue = spark.read.schema(schemas.CHANGE_QUEUE).parquet(f"{small}/change_queue.parquet")
    for name in "ab":
        shutil.copy(f"{small}/change_queue.parquet", f"{tmp_path}/{name}.parquet")
    member = spark.read.parquet(f"{small}/member_rows.parquet")
    nodes = spark.read.parquet(f"{small}/sync_nodes.parquet")
    root = run_folder(spark, "stream_publish_test")
    passes.stream_publish(spark, passes.queue_stream(spark, str(tmp_path)), member, nodes, root)
    tried = AppendTable(spark, f"{root}/outcomes").read()
    got = tried.groupBy("origin", "seq").agg(F.max_by("outcome", "batch"), F.count("*"), F.count_if(F.col("outcome") == "error"))
    want = publish_retry_passes(queue, member, nodes, passes=2)
    assert want.filter("passes = 2").count() and want.filter("passes = 1").count()
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))


def _queue_in_parts(spark, small, folder):
    """The small tables, with the queue as a folder of three files."""
    for name in ("member_rows", "sync_nodes", "node_claims", "delivered_ids"):
        os.symlink(f"{small}/{name}.parquet", f"{folder}/{name}.parquet")
    queue = spark.read.schema(schemas.CHANGE_QUEUE).parquet(f"{small}/change_queue.parquet")
    queue.repartition(3, "seq").write.parquet(f"{folder}/change_queue.parquet")


def test_stream_publish_reads_a_queue_of_several_files_as_one_batch(spark, small, tmp_path):
    _queue_in_parts(spark, small, tmp_path)
    got = streams.stream_publish(spark, str(tmp_path))
    assert bag(got.collect(), got.columns) == bag(duck(small).execute(PUBLISH_PASS).fetchall(), got.columns)


def test_stream_sync_out_reads_a_queue_of_several_files(spark, small, tmp_path):
    _queue_in_parts(spark, small, tmp_path)
    got = streams.stream_sync_out(spark, str(tmp_path))
    assert bag(got.collect(), got.columns) == bag(duck(small).execute(SYNC_OUT_PASS).fetchall(), got.columns)


def _split_queue(spark, small, folder):
    """The queue as two files, in arrival order, for a file stream."""
    queue = spark.read.schema(schemas.CHANGE_QUEUE).parquet(f"{small}/change_queue.parquet")
    early = queue.filter(F.col("seq") % 2 == 0)
    late = queue.filter(F.col("seq") % 2 == 1)
    early.coalesce(1).write.parquet(f"{folder}/part1")
    late.coalesce(1).write.parquet(f"{folder}/part2")
    os.makedirs(f"{folder}/stream")
    for i, part in enumerate(("part1", "part2")):
        src = [f for f in os.listdir(f"{folder}/{part}") if f.endswith(".parquet")][0]
        shutil.copy(f"{folder}/{part}/{src}", f"{folder}/stream/q{i}.parquet")


def test_stream_sync_out_restart_delivers_nothing_twice(spark, small, tmp_path):
    folder = str(tmp_path)
    _split_queue(spark, small, folder)
    nodes = spark.read.parquet(f"{small}/sync_nodes.parquet")
    claims = spark.read.parquet(f"{small}/node_claims.parquet")
    delivered = spark.read.parquet(f"{small}/delivered_ids.parquet")
    root = run_folder(spark, "stream_out_test")
    for _ in range(2):  # the second run resumes from the checkpoint and finds nothing new
        passes.stream_sync_out(spark, passes.queue_stream(spark, f"{folder}/stream"), nodes, claims, delivered, root)
    final = passes.final_outcomes(spark, root).select("origin", "seq", "destination", "outcome")
    want = duck(small).execute(SYNC_OUT_PASS).fetchall()
    assert bag(final.collect(), final.columns) == bag(want, final.columns)
    inbox = AppendTable(spark, f"{root}/inbox").read()
    ids = inbox.groupBy("destination", "origin", "seq").count()
    assert ids.filter("count > 1").count() == 0


def test_stream_sync_in_restart_applies_nothing_twice(spark, small, tmp_path):
    folder = str(tmp_path)
    queue = spark.read.schema(schemas.CHANGE_QUEUE).parquet(f"{small}/change_queue.parquet")
    os.makedirs(f"{folder}/stream")
    queue.coalesce(1).write.parquet(f"{folder}/one")
    src = [f for f in os.listdir(f"{folder}/one") if f.endswith(".parquet")][0]
    for name in ("q0", "q1"):  # the second file delivers every change again
        shutil.copy(f"{folder}/one/{src}", f"{folder}/stream/{name}.parquet")
    member = spark.read.parquet(f"{small}/member_rows.parquet")
    nodes = spark.read.parquet(f"{small}/sync_nodes.parquet")
    root = run_folder(spark, "stream_in_test")
    for _ in range(2):
        passes.stream_sync_in(spark, passes.queue_stream(spark, f"{folder}/stream"), member, nodes, root)
    final = passes.final_outcomes(spark, root).select("origin", "seq", "destination", "row_key", "outcome")
    want = duck(small).execute(SYNC_IN_PASS).fetchall()
    assert bag(final.collect(), final.columns) == bag(want, final.columns)
