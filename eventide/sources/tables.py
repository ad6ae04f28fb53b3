"""Read the platform's tables, as batch DataFrames or as streams.

A table ``name`` lives in ``<folder>/<name>.parquet``.  Streams read the same
file through the file source, filtered by name, with the schema taken from
the file footer (streams never infer schemas from data).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

from eventide.session import is_directory

#: The file source skips files that are so much older than the newest it has
#: seen.  Copied and restored files keep old times, so nothing is too old here.
MAX_FILE_AGE = "36500d"


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Batch read of one table; filters and projections reach the scan."""
    return spark.read.parquet(table_path(folder, name))


def _reader(spark: SparkSession, schema, max_files_per_trigger: int | None) -> DataStreamReader:
    reader = spark.readStream.schema(schema).option("maxFileAge", MAX_FILE_AGE)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader


def stream_table(spark: SparkSession, folder: str, name: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """The table as a stream from its earliest data.

    The table is one Parquet file or a folder of part files.  The file source
    replays every file already present, oldest first, and then picks up new
    ones; with ``max_files_per_trigger`` each micro-batch takes at most that
    many files.
    """
    path = table_path(folder, name)
    reader = _reader(spark, spark.read.parquet(path).schema, max_files_per_trigger)
    if is_directory(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(folder)


def stream_folder(spark: SparkSession, path: str, schema,
                  max_files_per_trigger: int | None = None) -> DataFrame:
    """A folder of Parquet files (for example one that a job appends to) as a stream."""
    return _reader(spark, schema, max_files_per_trigger).parquet(path)
