"""Kafka topics as streams, with the wire columns the record jobs expect.

Spark's Kafka source yields key, value, topic, partition, offset and
timestamp, the same columns as the stored ``order_records`` table, so every
record job runs unchanged on either.  Streams start from the earliest offset
(Spark's default is the latest); the query's checkpoint holds the offsets
consumed, so a restart neither skips nor repeats records.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

WIRE_COLUMNS = ["key", "value", "topic", "partition", "offset", "timestamp"]


def topic_stream(spark: SparkSession, bootstrap_servers: str, topic: str,
                 starting_offsets: str = "earliest", options: dict[str, str] | None = None,
                 max_offsets_per_trigger: int | None = None) -> DataFrame:
    """Subscribe to ``topic`` from ``starting_offsets``."""
    reader = (spark.readStream.format("kafka")
              .option("kafka.bootstrap.servers", bootstrap_servers)
              .option("subscribe", topic)
              .option("startingOffsets", starting_offsets))
    if max_offsets_per_trigger:
        reader = reader.option("maxOffsetsPerTrigger", max_offsets_per_trigger)
    for key, value in (options or {}).items():
        reader = reader.option(key, value)
    return reader.load().select(*WIRE_COLUMNS)


def topic_sink(df: DataFrame, bootstrap_servers: str, checkpoint: str,
               options: dict[str, str] | None = None):
    """Start a streaming query that publishes ``df`` (topic, key, value) to
    Kafka; Kafka's sink is at-least-once, so consumers key on record ids."""
    writer = (df.select("topic", "key", "value").writeStream.format("kafka")
              .option("kafka.bootstrap.servers", bootstrap_servers)
              .option("checkpointLocation", checkpoint))
    for key, value in (options or {}).items():
        writer = writer.option(key, value)
    return writer.start()
