"""Jobs over the order topic's wire records (table ``order_records``).

Every job first collapses repeated deliveries to one record per
(partition, offset), then decodes the key and the big-endian amount with
Column expressions, so scans prune to the columns used and nothing leaves
the JVM.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.functions.records import record_error as wire_error
from eventide.functions.time import utc_hour_start
from eventide.operators import records as rec
from eventide.operators import scan, sketches
from eventide.sources.tables import read_table

TABLE = "order_records"


def decoded_records(spark: SparkSession, folder: str, with_time: bool = True) -> DataFrame:
    """One decoded row per record, bad ones included (``error`` set).

    Only the key, the value and (``with_time``) the record time are read
    besides the record id."""
    columns = ["key", "value", "timestamp"] if with_time else ["key", "value"]
    return rec.decode(rec.distinct_records(read_table(spark, folder, TABLE), columns))


def good_decoded(spark: SparkSession, folder: str, with_time: bool = False) -> DataFrame:
    return rec.good_records(decoded_records(spark, folder, with_time))


def decode_records(spark: SparkSession, folder: str) -> DataFrame:
    """Typed rows with key_text, amount and the reason a record is bad."""
    return decoded_records(spark, folder).select(
        "partition", "offset", "timestamp", "key_text", "amount", "error")


def encode_records(spark: SparkSession, folder: str, topic: str = "my_orders") -> DataFrame:
    """Good records turned back into wire records for ``topic``."""
    return rec.encode(good_decoded(spark, folder), topic).select(
        "partition", "offset", "topic", "key", "value")


def filter_high_value(spark: SparkSession, folder: str,
                      threshold: int = rec.HIGH_VALUE_THRESHOLD) -> DataFrame:
    """Good records whose amount is strictly above ``threshold``."""
    return rec.above(good_decoded(spark, folder), threshold).select(
        "partition", "offset", "key_text", "amount")


def high_value_records(spark: SparkSession, folder: str,
                       threshold: int = rec.HIGH_VALUE_THRESHOLD,
                       topic: str = "my_high_end_orders") -> DataFrame:
    """Batch form of the high-value router: kept records, re-encoded."""
    kept = rec.above(good_decoded(spark, folder), threshold)
    return rec.encode(kept, topic).select(
        F.col("partition").alias("source_partition"),
        F.col("offset").alias("source_offset"), "topic", "key", "value")


def region_amount_summary(spark: SparkSession, folder: str,
                          threshold: int = rec.HIGH_VALUE_THRESHOLD) -> DataFrame:
    """Per decoded key: records, 64-bit total, extremes and high-value count."""
    return (good_decoded(spark, folder).groupBy("key_text")
            .agg(F.count(F.lit(1)).alias("records"),
                 F.sum(F.col("amount").cast("long")).alias("total_amount"),
                 F.min("amount").alias("min_amount"), F.max("amount").alias("max_amount"),
                 F.count_if(F.col("amount") > threshold).alias("high_count")))


def region_hourly_high_value(spark: SparkSession, folder: str,
                             threshold: int = rec.HIGH_VALUE_THRESHOLD) -> DataFrame:
    """Per key and UTC hour of record time: count and sum of high-value records."""
    return (rec.above(good_decoded(spark, folder, with_time=True), threshold)
            .groupBy("key_text", utc_hour_start(F.col("timestamp")).alias("hour_start"))
            .agg(F.count(F.lit(1)).alias("high_count"),
                 F.sum(F.col("amount").cast("long")).alias("high_amount")))


def approx_amount_quantiles_by_region(spark: SparkSession, folder: str,
                                      accuracy: int = sketches.QUANTILE_ACCURACY) -> DataFrame:
    """Per key: exact record count and approximate p50, p90 and p99 amounts."""
    q = sketches.quantiles(F.col("amount"), [0.5, 0.9, 0.99], accuracy)
    return (good_decoded(spark, folder).groupBy("key_text")
            .agg(F.count(F.lit(1)).alias("records"), q.alias("_q"))
            .select("key_text", "records", F.col("_q")[0].alias("p50"),
                    F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99")))


def approx_top_regions(spark: SparkSession, folder: str, n: int = 10) -> DataFrame:
    """The ``n`` keys with the most records.

    Counting per key is combined map-side, so the shuffle is one row per key
    and partition and the counts come out exact, inside any error bound.
    """
    keyed = rec.distinct_records(read_table(spark, folder, TABLE), ["key"]) \
        .where(F.col("key").isNotNull()) \
        .select(rec.wire.key_text(F.col("key")).alias("key_text"))
    return sketches.top_counts(keyed, "key_text", n, out_col="count_estimate")


def topic_partition_health(spark: SparkSession, folder: str) -> DataFrame:
    """Per topic partition: rows, records, repeated deliveries, bad records,
    offset range and records whose time is behind an earlier offset's.

    One pass: grouping identical rows gives each record with its number of
    deliveries, so raw rows and distinct records come from the same scan.
    """
    raw = read_table(spark, folder, TABLE).select("partition", "offset", "key", "value",
                                                  "timestamp")
    near = scan.gathered(raw, "offset", ["partition"])
    records = (near.groupBy(*near.columns).agg(F.count(F.lit(1)).alias("_deliveries"))
               .withColumn("_bad", wire_error(F.col("key"), F.col("value")).isNotNull())
               .withColumn("_ts", F.unix_micros("timestamp"))
               .drop("key", "value", "timestamp"))
    flagged = scan.prior_max(records, "offset", "_ts", "_prior", partition_by=["partition"],
                             source=raw.withColumn("_ts", F.unix_micros("timestamp")))
    return (flagged.groupBy("partition")
            .agg(F.sum("_deliveries").alias("rows"), F.count(F.lit(1)).alias("records"),
                 F.count_if("_bad").alias("bad"),
                 F.min("offset").alias("min_offset"), F.max("offset").alias("max_offset"),
                 F.count_if(F.col("_ts") < F.col("_prior")).alias("late"))
            .select("partition", "rows", "records",
                    (F.col("rows") - F.col("records")).alias("redelivered"),
                    "bad", "min_offset", "max_offset", "late"))


# DuckDB statements stating what the jobs above return, over the tables
# registered as views under their names.  They are used as independent
# checks; the jobs themselves never run them.

DECODED_RECORDS_SQL = r"""
WITH records AS (SELECT DISTINCT * FROM order_records),
raw AS (
  SELECT "partition", "offset", timezone('UTC', "timestamp") AS "timestamp", key, value,
    CASE WHEN key IS NOT NULL THEN coalesce(try(decode(key)),
         regexp_replace(key::VARCHAR, '\\x[0-9A-F]{2}', '�', 'g')) END AS key_text,
    CASE WHEN key IS NULL THEN 'null_key' WHEN value IS NULL THEN 'null_value'
         WHEN octet_length(value) < 4 THEN 'short_value' END AS error,
    CASE WHEN octet_length(value) >= 4 THEN ('0x' || substr(hex(value), 1, 8))::BIGINT END AS u
  FROM records)
SELECT "partition", "offset", "timestamp", key_text, error,
  CASE WHEN error IS NULL THEN (CASE WHEN u >= 2147483648 THEN u - 4294967296 ELSE u END)::INTEGER
  END AS amount
FROM raw
"""

DECODE_RECORDS_SQL = f"""
SELECT "partition", "offset", "timestamp", key_text, amount, error
FROM ({DECODED_RECORDS_SQL}) d
"""

ENCODE_RECORDS_SQL = f"""
SELECT "partition", "offset", 'my_orders' AS topic, encode(key_text) AS key,
  unhex(lpad(hex(amount::BIGINT & 4294967295), 8, '0')) AS value
FROM ({DECODED_RECORDS_SQL}) d WHERE error IS NULL
"""

FILTER_HIGH_VALUE_SQL = f"""
SELECT "partition", "offset", key_text, amount
FROM ({DECODED_RECORDS_SQL}) d WHERE error IS NULL AND amount > 40000
"""

HIGH_VALUE_ORDERS_SQL = f"""
SELECT "partition" AS source_partition, "offset" AS source_offset,
  'my_high_end_orders' AS topic, encode(key_text) AS key,
  unhex(lpad(hex(amount::BIGINT & 4294967295), 8, '0')) AS value
FROM ({DECODED_RECORDS_SQL}) d WHERE error IS NULL AND amount > 40000
"""

REGION_AMOUNT_SUMMARY_SQL = f"""
SELECT key_text, count(*) AS records, sum(amount)::BIGINT AS total_amount,
  min(amount) AS min_amount, max(amount) AS max_amount,
  count(*) FILTER (WHERE amount > 40000) AS high_count
FROM ({DECODED_RECORDS_SQL}) d WHERE error IS NULL GROUP BY key_text
"""

REGION_HOURLY_HIGH_VALUE_SQL = f"""
SELECT key_text, date_trunc('hour', "timestamp") AS hour_start, count(*) AS high_count,
  sum(amount)::BIGINT AS high_amount
FROM ({DECODED_RECORDS_SQL}) d WHERE error IS NULL AND amount > 40000 GROUP BY 1, 2
"""

TOP_REGIONS_SQL = f"""
SELECT key_text, count(*) AS count_estimate
FROM ({DECODED_RECORDS_SQL}) d WHERE key_text IS NOT NULL
GROUP BY key_text ORDER BY count_estimate DESC, key_text LIMIT 10
"""

TOPIC_PARTITION_HEALTH_SQL = """
WITH all_rows AS (SELECT "partition", count(*) AS "rows" FROM order_records GROUP BY 1),
records AS (SELECT DISTINCT "partition", "offset", key, value, "timestamp" FROM order_records),
flagged AS (
  SELECT *, max("timestamp") OVER (PARTITION BY "partition" ORDER BY "offset"
            ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior
  FROM records)
SELECT f."partition", a."rows", count(*) AS records, a."rows" - count(*) AS redelivered,
  count(*) FILTER (WHERE key IS NULL OR value IS NULL OR octet_length(value) < 4) AS bad,
  min("offset") AS min_offset, max("offset") AS max_offset,
  count(*) FILTER (WHERE "timestamp" < prior) AS late
FROM flagged f JOIN all_rows a USING ("partition")
GROUP BY f."partition", a."rows"
"""
