"""A stream that delivers the days of a stored queue, one per batch and oldest first.

The offset is the last day delivered.  A batch names its day, and its handler reads that day's changes
from the table, so the rows themselves never pass through the source.
"""

from __future__ import annotations

import json
from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource, SimpleDataSourceStreamReader


class DaySource(DataSource):
    """Streaming source ``arrival_days``; option ``days`` is a JSON list of texts in order."""

    @classmethod
    def name(cls) -> str:
        return "arrival_days"

    def schema(self) -> str:
        return "day string"

    def simpleStreamReader(self, schema) -> SimpleDataSourceStreamReader:
        return _DayReader(json.loads(self.options["days"]))


class _DayReader(SimpleDataSourceStreamReader):
    def __init__(self, days: list[str]):
        self.days = days

    def initialOffset(self) -> dict:
        return {"day": ""}

    def read(self, start: dict) -> tuple[Iterator[tuple], dict]:
        later = [day for day in self.days if day > start["day"]][:1]
        return iter([(day,) for day in later]), {"day": later[0]} if later else start

    def readBetweenOffsets(self, start: dict, end: dict) -> Iterator[tuple]:
        return iter([(day,) for day in self.days if start["day"] < day <= end["day"]])


def day_stream(spark: SparkSession, days: list[str]) -> DataFrame:
    """The ``days`` as a stream of one row per batch."""
    spark.dataSource.register(DaySource)
    return spark.readStream.format("arrival_days").option("days", json.dumps(days)).load()
