"""Ordered scans per key that stay balanced when one key holds most rows.

A window ``partitionBy(key).orderBy(order)`` sends every row of a key to one
task.  When a single destination or member key holds a third of the queue,
that task holds a third of the data.  Keys of ordinary size take that window.  The
ordered rows of the others are split into contiguous ranges instead:

1. ``repartitionByRange(n, *key, *order)`` samples the data and cuts the
   (key, order) line into ``n`` balanced ranges; a hot key spans many.
2. Each range is labelled with its partition id (``_seg``) and summarised per
   (key, segment) with a partial aggregate -- one row per key per range.
3. A window over that small summary, per key ordered by segment, gives each
   segment what the earlier segments carry into it.
4. Rows join their segment's carry and finish with a window over
   (key, segment), which is at most one range.

The result equals the plain per-key window.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from relayspark.operators.dims import small
from relayspark.sources.storage import checkpoint_dir, store_once

SEGMENT = "_seg"
# A key with more rows than this is spread over several tasks.
HOT_ROWS = 100_000


def range_count(spark: SparkSession, num_ranges: int | None = None) -> int:
    if num_ranges:
        return int(num_ranges)
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def segment_rows(df: DataFrame, keys, order, num_ranges: int | None = None) -> DataFrame:
    """Cut the (key, order) line into balanced contiguous ranges, labelled ``_seg``.

    The labelled rows are checkpointed to the session's checkpoint folder:
    the summary and the rows must see the same labels, and a range split
    planned twice can cut elsewhere (the sampler re-seeds per shuffle when
    it resamples a large partition).  Pass an input that is cheap to read
    twice -- the split samples it before shuffling it.
    """
    n = range_count(df.sparkSession, num_ranges)
    labelled = df.repartitionByRange(n, *keys, *order).withColumn(SEGMENT, F.spark_partition_id())
    if not checkpoint_dir(df.sparkSession):
        raise RuntimeError("set spark.checkpoint.dir (SparkContext.setCheckpointDir) before an ordered scan")
    return store_once(labelled)


def _before(keys_and_seg, order) -> Window:
    return (
        Window.partitionBy(*keys_and_seg)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )


def hot_keys(df: DataFrame, keys, hot_rows: int = HOT_ROWS) -> DataFrame | None:
    """The keys with more than ``hot_rows`` rows, or None if there are none; few keys can be that large."""
    hot = store_once(df.groupBy(*keys).count().filter(F.col("count") > hot_rows).select(*keys))
    return None if hot.isEmpty() else small(hot)


def split_hot(df: DataFrame, keys, hot_rows: int = HOT_ROWS) -> tuple[DataFrame, DataFrame | None]:
    """The rows of keys with at most ``hot_rows`` rows, and the others (None if there are none).

    Only the names of the large keys are joined.  Starting states may belong to keys of either part.
    """
    hot = hot_keys(df, keys, hot_rows)
    if hot is None:
        return df, None
    hot = hot.select(*[F.col(k).alias(f"_hot_{k}") for k in keys])
    same = [F.col(k).eqNullSafe(F.col(f"_hot_{k}")) for k in keys]
    return df.join(hot, same, "left_anti"), df.join(hot, same, "left_semi")


def _with_last_state(rows: DataFrame, start: DataFrame | None, keys, order, state: str, out: str, ident: str | None) -> DataFrame:
    """Add ``out`` by one window per key; ``start`` holds the states before the first row of a key.

    The starting states stand in front of the rows, as their order columns are null, so no join is needed.
    """
    real = rows.withColumn("_real", F.lit(True))
    if start is not None:
        real = real.unionByName(start.select(*keys, state), allowMissingColumns=True)
    ordered = Window.partitionBy(*keys).orderBy(*order)
    last = F.last(state, ignorenulls=True).over(ordered.rowsBetween(Window.unboundedPreceding, -1))
    repeat = F.lit(False) if ident is None else F.coalesce(F.lag(ident).over(ordered) == F.col(ident), F.lit(False))
    return real.select("*", last.alias(out), repeat.alias("_repeat")).filter("_real AND NOT _repeat").drop("_real", "_repeat")


def last_state_before(
    df: DataFrame,
    keys,
    order,
    state: str,
    initial: DataFrame | None = None,
    out: str = "state_before",
    num_ranges: int | None = None,
    ident: str | None = None,
    hot_rows: int = HOT_ROWS,
) -> DataFrame:
    """For each row, the last non-null ``state`` of an earlier row of its key.

    ``initial`` optionally gives a starting state per key (columns ``keys`` and
    ``state``, one row per key); it applies where no earlier row has a state.
    Rows with the same ``ident`` are copies, equal in key and order, of which one is returned.
    Keys with more than ``hot_rows`` rows are split over ranges; all keys are if ``num_ranges`` is given and above 1.
    Pass an input that is cheap to read twice.
    """
    if num_ranges == 1:
        return _with_last_state(df, initial, keys, order, state, out, ident)
    if num_ranges:
        return _last_state_by_range(df, keys, order, state, initial, out, num_ranges, ident)
    rest, hot = split_hot(df, keys, hot_rows)
    found = _with_last_state(rest, initial, keys, order, state, out, ident)
    if hot is None:
        return found
    return found.unionByName(_last_state_by_range(hot, keys, order, state, initial, out, None, ident).drop(SEGMENT))


def _last_state_by_range(df: DataFrame, keys, order, state: str, initial: DataFrame | None, out: str,
                         num_ranges: int | None, ident: str | None) -> DataFrame:
    """:func:`last_state_before` on balanced ranges of the (key, order) line."""
    seg = segment_rows(df, keys, order, num_ranges)
    ordered_state = F.when(
        F.col(state).isNotNull(),
        F.struct(*[F.col(o) for o in order], F.col(state).alias("_v")),
    )
    summary = seg.groupBy(*keys, SEGMENT).agg(F.max(ordered_state)["_v"].alias("_last"))
    carry = F.last("_last", ignorenulls=True).over(_before(keys, [SEGMENT]))
    summary = summary.withColumn("_carry", carry).drop("_last")
    if initial is not None:
        init = initial.select(*keys, F.col(state).alias("_init"))
        summary = summary.join(init, list(keys), "left").select(
            *keys, SEGMENT, F.coalesce("_carry", "_init").alias("_carry")
        )
    start = summary.withColumnRenamed("_carry", state)
    return _with_last_state(seg, start, [*keys, SEGMENT], order, state, out, ident)


def running_position(
    df: DataFrame, keys, order, out: str = "position", num_ranges: int | None = None
) -> DataFrame:
    """Gap-free 1-based position of each row within its key, in ``order``.

    Balanced like :func:`last_state_before`: each range counts its rows per
    key, earlier ranges' counts are summed on the small summary, and rows
    number themselves within their range.
    """
    seg = segment_rows(df, keys, order, num_ranges)
    counts = seg.groupBy(*keys, SEGMENT).agg(F.count(F.lit(1)).alias("_n"))
    w = Window.partitionBy(*keys).orderBy(SEGMENT).rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(*keys, SEGMENT, F.coalesce(F.sum("_n").over(w), F.lit(0)).alias("_offset"))
    rows = seg.join(offsets, [*keys, SEGMENT], "left")
    local = F.row_number().over(Window.partitionBy(*keys, SEGMENT).orderBy(*order))
    return rows.withColumn(out, (local + F.col("_offset")).cast("bigint")).drop("_offset", SEGMENT)


def _with_totals(df: DataFrame, keys, order, amounts, initial: DataFrame | None) -> DataFrame:
    """:func:`running_totals` by one window per key; starting sums stand in front of the rows."""
    rows = df.withColumn("_real", F.lit(True))
    if initial is not None:
        rows = rows.unionByName(initial.select(*keys, *amounts), allowMissingColumns=True)
    zero = lambda c: F.coalesce(c, F.lit(0))
    sums = {f"before_{a}": zero(F.sum(a).over(_before(keys, order))) for a in amounts} | {
        f"total_{a}": zero(F.sum(a).over(Window.partitionBy(*keys))) for a in amounts}
    return rows.withColumns(sums).filter("_real").drop("_real")


def running_totals(
    df: DataFrame, keys, order, amounts, initial: DataFrame | None = None, num_ranges: int | None = None
) -> DataFrame:
    """For each column of ``amounts``, the sum over the earlier rows of the key and over all its rows.

    Adds ``before_<name>`` and ``total_<name>``, 0 where nothing is summed.  ``initial`` optionally gives
    starting sums (columns ``keys`` and ``amounts``, one row per key), which both include.  Rows that
    already carry ``_seg`` for the same keys and order are not split again.  Large keys are split as in
    :func:`last_state_before`.
    """
    if SEGMENT not in df.columns and num_ranges is None:
        rest, hot = split_hot(df, keys)
        found = _with_totals(rest, keys, order, amounts, initial)
        return found if hot is None else found.unionByName(
            running_totals(hot, keys, order, amounts, initial, range_count(df.sparkSession)).drop(SEGMENT))
    if SEGMENT not in df.columns and num_ranges == 1:
        return _with_totals(df, keys, order, amounts, initial)
    seg = df if SEGMENT in df.columns else segment_rows(df, keys, order, num_ranges)
    zero = lambda c: F.coalesce(c, F.lit(0))
    sums = seg.groupBy(*keys, SEGMENT).agg(*[zero(F.sum(a)).alias(a) for a in amounts])
    earlier, whole = _before(keys, [SEGMENT]), Window.partitionBy(*keys)
    carried = sums.select(*keys, SEGMENT, *[zero(F.sum(a).over(earlier)).alias(f"_carry_{a}") for a in amounts],
                          *[F.sum(a).over(whole).alias(f"total_{a}") for a in amounts])
    if initial is not None:
        start = initial.select(*keys, *[F.col(a).alias(f"_start_{a}") for a in amounts])
        carried = carried.join(start, list(keys), "left").select(*keys, SEGMENT, *[
            (F.col(f"{part}_{a}") + zero(F.col(f"_start_{a}"))).alias(f"{part}_{a}") for a in amounts for part in ("_carry", "total")])
    rows = seg.join(carried, [*keys, SEGMENT])
    local = _before([*keys, SEGMENT], order)
    return rows.withColumns({f"before_{a}": zero(F.sum(a).over(local)) + F.col(f"_carry_{a}") for a in amounts}).drop(
        *[f"_carry_{a}" for a in amounts])
