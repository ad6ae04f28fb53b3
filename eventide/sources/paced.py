"""A streaming source of numbered rows, released at a given pace."""

from __future__ import annotations

import time
from collections.abc import Iterator

from pyspark.sql.datasource import DataSource, DataSourceStreamReader, InputPartition


class Span(InputPartition):
    """The ids from ``first`` up to, not including, ``stop``."""

    def __init__(self, first: int, stop: int):
        self.first, self.stop = first, stop


class PacedReader(DataSourceStreamReader):
    def __init__(self, options: dict[str, str]):
        self.first, self.last = int(options.get("first", 1)), int(options["last"])
        self.per_second = float(options.get("rowsPerSecond", 10))
        self.started = float(options["startedAt"])
        self.tasks = int(options.get("numPartitions", 1))

    def initialOffset(self) -> dict:
        return {"next": self.first}

    def latestOffset(self) -> dict:
        released = int(max(0.0, time.time() - self.started) * self.per_second)
        return {"next": min(self.first + released, max(self.last + 1, self.first))}

    def partitions(self, start: dict, end: dict) -> list[Span]:
        size = max(0, end["next"] - start["next"])
        cuts = [start["next"] + size * i // self.tasks for i in range(self.tasks + 1)]
        return [Span(a, b) for a, b in zip(cuts, cuts[1:]) if a < b]

    def read(self, partition: Span) -> Iterator[tuple[int]]:
        return ((i,) for i in range(partition.first, partition.stop))


class PacedIds(DataSource):
    """``spark.readStream.format("paced_ids")``: every id from ``first`` (1) to
    ``last`` once, ``rowsPerSecond`` (10) of them a second.

    The pace counts from ``startedAt``, in seconds since 1970.  Give a query that
    is started again the same value: it goes on after the last id it handled and
    makes up for the time it stood still.  ``numPartitions`` tasks share each
    micro-batch.  Register the class first, with ``spark.dataSource.register``.
    """

    @classmethod
    def name(cls) -> str:
        return "paced_ids"

    def schema(self) -> str:
        return "id long"

    def streamReader(self, schema) -> PacedReader:
        return PacedReader(self.options)
