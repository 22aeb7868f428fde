"""Date and time text as the replicator stores and compares it."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def date_text(ts: Column) -> Column:
    """``yyyy-MM-dd`` of a timestamp.  Taken from its text, so no time zone moves a TIMESTAMP_NTZ."""
    return F.substring(ts.cast("string"), 1, 10)


def time_text(ts: Column) -> Column:
    """``HH:mm:ss`` of a timestamp; fractions of a second are dropped."""
    return F.substring(ts.cast("string"), 12, 8)


def in_service_window(date_col: Column, time_col: Column, first_date: str, last_date: str,
                      start_time: str, end_time: str) -> Column:
    """True when the date lies in [first_date, last_date] and the time in [start, end].

    Both are compared as fixed-width text, inclusive on both ends.  A window
    whose start time is after its end time contains nothing: the window
    cannot span midnight.  Rows outside are flagged, never dropped.
    """
    if start_time > end_time:
        return F.lit(False)
    inside = date_col.between(F.lit(first_date), F.lit(last_date)) & time_col.between(
        F.lit(start_time), F.lit(end_time)
    )
    return F.coalesce(inside, F.lit(False))
