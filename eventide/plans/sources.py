"""Source jobs: literal tables with a declared row type, ordered
collections, generated tables and SQL over registered views."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from eventide.operators.dedupe import drop_copies
from eventide.operators import scan
from eventide.sinks.files import foreach_partition, format_for_print, print_lines
from eventide.sources import literal
from eventide.sources.tables import read_table


def source_values(spark: SparkSession, folder: str) -> DataFrame:
    """nation's keys and names as rows of the declared type (id INT, name STRING)."""
    rows = read_table(spark, folder, "nation").select(
        F.col("n_nationkey").alias("id"), F.col("n_name").alias("name"))
    return literal.with_row_type(rows, StructType.fromDDL("id INT, name STRING"))


def source_collection(spark: SparkSession, folder: str) -> DataFrame:
    """Login events as one ordered collection, numbered 0..n-1 in seq order
    (repeated rows included)."""
    events = read_table(spark, folder, "login_events")
    return scan.position(events, "seq", "_pos").select(
        F.col("_pos").alias("seq"), "user_id", "ip", "status", "ts_ms")


def sql_select(spark: SparkSession, folder: str, view: str = "login_events") -> DataFrame:
    """Register the login events under ``view`` and select them all with SQL."""
    read_table(spark, folder, "login_events").createOrReplaceTempView(view)
    return spark.sql(f"SELECT * FROM `{view}`")


def generated_names(spark: SparkSession, folder: str, first: int = 1, last: int = 1000,
                    view: str = "generated_names") -> DataFrame:
    """Ids ``first``..``last`` with random names drawn from the login user
    ids, registered as ``view`` and read back through SQL."""
    names = read_table(spark, folder, "login_events").select(F.col("user_id").alias("name"))
    literal.generated_table(names, "name", first, last).createOrReplaceTempView(view)
    return spark.sql(f"SELECT * FROM `{view}`")


def sink_print(spark: SparkSession, folder: str, label: str | None = "login") -> DataFrame:
    """Print every login event as ``label> {json}`` and return the lines.

    Each executor prints its own rows on its standard output;
    ``eventide.sinks.files.print_records`` prints them on the driver's, and
    ``print_stream`` does the same for a stream."""
    lines = format_for_print(read_table(spark, folder, "login_events"), label)
    foreach_partition(lines, print_lines)
    return lines


def sink_collect(spark: SparkSession, folder: str) -> DataFrame:
    """A job whose rows the caller iterates with
    ``eventide.sinks.files.collect_rows``: attempts per login status."""
    return (drop_copies(read_table(spark, folder, "login_events"), ["seq"], ["status"])
            .groupBy("status").agg(F.count(F.lit(1)).alias("attempts")))


# DuckDB statements stating what the jobs above return (independent checks).

SOURCE_VALUES_SQL = """
SELECT n_nationkey::INTEGER AS id, n_name AS name FROM nation
"""

SOURCE_COLLECTION_SQL = """
SELECT (row_number() OVER (ORDER BY seq) - 1)::BIGINT AS seq, user_id, ip, status, ts_ms
FROM login_events
"""

SQL_SELECT_SQL = """
SELECT * FROM login_events
"""

SINK_COLLECT_SQL = """
SELECT status, count(*) AS attempts FROM (SELECT DISTINCT * FROM login_events) e GROUP BY status
"""

SINK_PRINT_SQL = """
SELECT 'login> ' || json_object('seq', seq, 'user_id', user_id, 'ip', ip, 'status', status,
  'ts_ms', ts_ms)::VARCHAR AS line
FROM login_events
"""
