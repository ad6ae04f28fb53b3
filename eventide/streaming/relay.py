"""Outbox relay: publish every committed outbox event once as a keyed JSON
message.

Each run reads the events that no earlier run published, however late their ids
committed (``sources.incremental``), publishes them (key = order id, value =
``{"order_id": ..., "total": ...}`` with nulls written out) and only then counts
them as handled.  A run that stops midway is taken up with the same events and
skips what was already published.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.operators.dedupe import drop_copies
from eventide.session import work_dir
from eventide.plans import order_store
from eventide.sinks.files import has_batches, publish_topic, read_batches, to_kafka, write_once
from eventide.sources.incremental import begin_read, commit_read, last_read
from eventide.sources.tables import read_table, stream_folder, stream_table
from eventide.streaming.common import run

TOPIC = "outbox"


def messages(events: DataFrame, topic: str = TOPIC) -> DataFrame:
    """Keyed JSON messages for outbox events (one per id)."""
    value = F.to_json(F.struct("order_id", "total"), {"ignoreNullFields": "false"})
    return events.select(F.col("id").alias("outbox_id"), F.lit(topic).alias("topic"),
                         F.col("order_id").alias("key"), value.alias("value"))


def relay_once(spark: SparkSession, events: DataFrame, base: str, topic: str = TOPIC,
               kafka_options: dict[str, str] | None = None) -> int:
    """One relay run over ``events`` (the outbox table); returns the run number.

    With ``kafka_options`` the run's messages also go to the Kafka topic before
    the run is committed.  A run that stops between the two sends them again, so
    consumers there should key on the order id."""
    number, fresh = begin_read(events, "id", base)
    out = f"{base}/published/run={number}"
    write_once(messages(fresh, topic), out)
    if kafka_options:
        to_kafka(spark.read.parquet(out), kafka_options)
    commit_read(spark, base, number)
    return number


def published_messages(spark: SparkSession, base: str) -> DataFrame:
    """Everything published by committed runs."""
    return (spark.read.parquet(f"{base}/published").where(F.col("run") <= last_read(spark, base))
            .select("outbox_id", "key", "value"))


def outbox_relay(spark: SparkSession, folder: str, out_dir: str | None = None,
                 kafka_options: dict[str, str] | None = None) -> DataFrame:
    """Relay the outbox table once and return the published messages."""
    base = out_dir or work_dir(spark, "outbox_relay")
    relay_once(spark, read_table(spark, folder, "outbox_log"), base, kafka_options=kafka_options)
    return published_messages(spark, base)


# DuckDB statement stating what a relay run publishes (a check, not run by
# the job).
OUTBOX_RELAY_SQL = """
SELECT id AS outbox_id, order_id AS key,
  json_object('order_id', order_id, 'total', total)::VARCHAR AS value
FROM (SELECT DISTINCT * FROM outbox_log) e
"""


def relay_store_stream(spark: SparkSession, store_base: str, out_dir: str,
                       topic: str = TOPIC, kafka_options: dict[str, str] | None = None,
                       processing_time: str | None = None) -> DataFrame:
    """Publish the outbox events of an order store (``plans.order_store``)
    as a stream: every order stored by a run becomes one keyed JSON message,
    published once per micro-batch id; the checkpoint remembers which run
    files were published.  Returns the messages published to files; with
    ``kafka_options`` they are in the topic instead."""
    stored = stream_folder(spark, f"{store_base}/runs", order_store.RUN_SCHEMA) \
        .where("outcome = 'stored'")
    value = F.to_json(F.struct("order_id", "total"), {"ignoreNullFields": "false"})
    events = stored.select(F.lit(topic).alias("topic"), F.col("order_id").alias("key"),
                           value.alias("value"))

    def publish(batch: DataFrame, batch_id: int) -> None:
        publish_topic(batch, f"{out_dir}/published", batch_id, kafka_options)

    query = run(events.writeStream.foreachBatch(publish), f"{out_dir}/checkpoints/relay",
                available_now=processing_time is None, processing_time=processing_time)
    if processing_time is not None:
        query.processAllAvailable()
    if not has_batches(spark, f"{out_dir}/published"):
        return spark.createDataFrame([], "topic string, key string, value string")
    return read_batches(spark, f"{out_dir}/published")


def outbox_relay_stream(spark: SparkSession, folder: str, out_dir: str | None = None,
                        max_files_per_trigger: int | None = None,
                        kafka_options: dict[str, str] | None = None) -> DataFrame:
    """Store placed orders as they arrive and publish their outbox events.

    Each micro-batch of orders is one run of the order store, named by its
    number, so a batch that is repeated after a stop stores nothing twice.
    Returns one row per published message, with the total it carries."""
    base = out_dir or work_dir(spark, "outbox_relay_stream")

    def store(batch: DataFrame, batch_id: int) -> None:
        order_store.store_run(drop_copies(batch, ["id"]), f"{base}/store", f"batch-{batch_id}")

    placed = stream_table(spark, folder, "order_placed", max_files_per_trigger)
    run(placed.writeStream.foreachBatch(store), f"{base}/checkpoints/store")
    sent = relay_store_stream(spark, f"{base}/store", base, kafka_options=kafka_options)
    return sent.select("key", F.from_json("value", "total decimal(31,2)")["total"].alias("total"),
                       "value")


# What the stream publishes, but for the spelling of ``value``.
OUTBOX_STREAM_TOTALS_SQL = f"""
SELECT order_id AS key, total FROM ({order_store.PLACE_ORDERS_SQL}) o
"""
