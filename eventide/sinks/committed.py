"""A streaming sink for records in a form of your own, each visible exactly once.

Tasks write their records to files that nobody reads yet and report them.  When
all tasks of a micro-batch are done, one small list of their files is moved into
place, which makes the whole micro-batch visible at once.  A task or attempt that
fails leaves only files that no list names, and a micro-batch that is repeated
after a stop finds its list and adds nothing.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterator
from dataclasses import dataclass

from pyarrow import fs
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.datasource import DataSource, DataSourceStreamWriter, WriterCommitMessage

from eventide.session import path_exists


@dataclass
class Written(WriterCommitMessage):
    """The file of one task and how many records it holds; no file without records."""

    file: str | None
    records: int


class CommittedWriter(DataSourceStreamWriter):
    def __init__(self, path: str, line):
        self.path, self.line = path.rstrip("/"), line

    def write(self, rows: Iterator[Row]) -> Written:
        first = next(rows, None)
        if first is None:
            return Written(None, 0)
        store, folder = fs.FileSystem.from_uri(f"{self.path}/records")
        store.create_dir(folder)
        name, records = f"{uuid.uuid4().hex}.txt", 1
        with store.open_output_stream(f"{folder}/{name}") as out:
            out.write(self.line(first).encode() + b"\n")
            for row in rows:
                out.write(self.line(row).encode() + b"\n")
                records += 1
        return Written(name, records)

    def commit(self, messages: list[Written | None], batch_id: int) -> None:
        store, folder = fs.FileSystem.from_uri(f"{self.path}/batches")
        target = f"{folder}/{batch_id}.json"
        if store.get_file_info(target).type != fs.FileType.NotFound:
            return
        store.create_dir(folder)
        attempt = f"{folder}/_{batch_id}-{uuid.uuid4().hex}"
        with store.open_output_stream(attempt) as out:
            for done in messages:
                if done and done.file:
                    out.write(json.dumps({"file": done.file, "records": done.records})
                              .encode() + b"\n")
        store.move(attempt, target)

    def abort(self, messages: list[Written | None], batch_id: int) -> None:
        """Nothing to undo: files that no list names are never read."""


class CommittedLines(DataSource):
    """``df.writeStream.format("committed_lines").option("path", ...)``: one line per
    record, JSON unless a subclass with a name of its own says otherwise.

    ``path`` is a local path or a URI that every executor reaches.  Register the
    class first, with ``spark.dataSource.register``."""

    @classmethod
    def name(cls) -> str:
        return "committed_lines"

    @staticmethod
    def line(row: Row) -> str:
        """The text of one record, without line ends."""
        return json.dumps(row.asDict(recursive=True), default=str, ensure_ascii=False)

    def streamWriter(self, schema, overwrite: bool) -> CommittedWriter:
        return CommittedWriter(self.options["path"], self.line)


def committed_lines(spark: SparkSession, path: str) -> DataFrame:
    """(value): the records of all committed micro-batches."""
    path = path.rstrip("/")
    if not path_exists(spark, f"{path}/batches"):
        return spark.createDataFrame([], "value string")
    lists = spark.read.schema("file string, records long").json(f"{path}/batches")
    files = [f"{path}/records/{row.file}" for row in lists.select("file").toLocalIterator()]
    return spark.read.text(files) if files else spark.createDataFrame([], "value string")
