"""Readers with declared schemas, and the sinks a pass writes to."""

from relayspark.sources.tables import read_table, read_tables
from relayspark.sources.queue import read_change_queue, distinct_changes

__all__ = ["read_table", "read_tables", "read_change_queue", "distinct_changes"]
