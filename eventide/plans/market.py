"""Jobs that bring the trade log and the market's ticks together, or symbols
with each other (tables ``stock_trade`` and ``trade_ticks``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.functions.time import from_epoch_ms, tumbling_start_ms, wall_clock_micros
from eventide.operators import asof
from eventide.operators.dedupe import drop_copies
from eventide.plans.ticks import ticks
from eventide.sources.tables import read_table

HOUR_MS = 3_600_000


def _traded(spark: SparkSession, folder: str) -> DataFrame:
    return ticks(spark, folder, ["symbol", "quantity", "ts_ms"]) \
        .where("symbol is not null and quantity is not null")


def trades_with_latest_tick(spark: SparkSession, folder: str) -> DataFrame:
    """Every trade with the latest tick of its symbol at or before its time."""
    trades = drop_copies(read_table(spark, folder, "stock_trade"), ["id"],
                         ["stock_symbol", "trade_timestamp"]) \
        .withColumn("micros", wall_clock_micros(F.col("trade_timestamp")))
    events = _traded(spark, folder).withColumn("micros", F.col("ts_ms") * 1000)
    return asof.with_latest(trades, "stock_symbol", "micros", events, "symbol", "micros", "seq",
                            ["ts_ms", "quantity"], "tick") \
        .select("id", "stock_symbol", "trade_timestamp", F.col("tick.order").alias("tick_seq"),
                from_epoch_ms(F.col("tick.ts_ms")).alias("tick_time"),
                F.col("tick.quantity").alias("tick_quantity"))


def symbol_volume_correlation(spark: SparkSession, folder: str) -> DataFrame:
    """The correlation of the hourly traded quantities of every two symbols.

    Hours without ticks count as 0 from the first hour of any symbol to the last,
    but are never written out: sums over the hours that two symbols share are
    enough.  Sums are exact, so a series counts as constant only when it is.
    """
    exact = "decimal(19,0)"
    hourly = _traded(spark, folder) \
        .groupBy("symbol", tumbling_start_ms(F.col("ts_ms"), HOUR_MS).alias("hour")) \
        .agg(F.sum(F.col("quantity").cast("long")).cast(exact).alias("q"))
    first, last = hourly.agg(F.min("hour"), F.max("hour")).first()
    hours = F.lit(0 if first is None else (last - first) // HOUR_MS + 1).cast("decimal(10,0)")
    sums = hourly.groupBy("symbol").agg(F.sum("q").cast("decimal(19,0)").alias("s"),
                                        F.sum(F.col("q") * F.col("q")).alias("ss")) \
        .select("symbol", "s", (hours * F.col("ss") - F.col("s") * F.col("s")).alias("spread"))
    a, b = (hourly.select("hour", F.col("symbol").alias(f"symbol_{x}"), F.col("q").alias(f"q_{x}"))
            for x in "ab")
    shared = a.join(b, "hour").where("symbol_a < symbol_b").groupBy("symbol_a", "symbol_b") \
        .agg(F.sum(F.col("q_a") * F.col("q_b")).alias("ab"))
    a, b = (sums.withColumnsRenamed({c: f"{c}_{x}" for c in sums.columns}) for x in "ab")
    joint = hours * F.coalesce("ab", F.lit(0).cast("decimal(38,0)")) - F.col("s_a") * F.col("s_b")
    return a.join(b, F.col("symbol_a") < F.col("symbol_b")) \
        .join(shared, ["symbol_a", "symbol_b"], "left") \
        .select("symbol_a", "symbol_b", F.when(
            (F.col("spread_a") > 0) & (F.col("spread_b") > 0), joint.cast("double")
            / F.sqrt(F.col("spread_a").cast("double")) / F.sqrt(F.col("spread_b").cast("double")))
            .alias("correlation"))


TRADES_WITH_LATEST_TICK_SQL = """
WITH trade AS (SELECT DISTINCT id, stock_symbol, trade_timestamp FROM stock_trade),
tick AS (SELECT symbol, make_timestamp(ts_ms * 1000) AS tick_time, max(seq) AS seq, arg_max(quantity, seq) AS q
  FROM trade_ticks WHERE symbol IS NOT NULL AND quantity IS NOT NULL GROUP BY symbol, ts_ms)
SELECT id, stock_symbol, trade_timestamp, seq AS tick_seq, tick_time, q AS tick_quantity
FROM trade ASOF LEFT JOIN tick ON stock_symbol = symbol AND trade_timestamp >= tick_time
"""

#: Writes out every hour of every symbol.
SYMBOL_VOLUME_CORRELATION_SQL = """
WITH tick AS (SELECT DISTINCT seq, symbol, quantity, ts_ms // 3600000 AS hour FROM trade_ticks
  WHERE symbol IS NOT NULL AND quantity IS NOT NULL),
hours AS (SELECT unnest(range(min(hour), max(hour) + 1)) AS hour FROM tick),
series AS (SELECT s.symbol, h.hour, coalesce(sum(t.quantity), 0)::DOUBLE AS q
  FROM (SELECT DISTINCT symbol FROM tick) s CROSS JOIN hours h
  LEFT JOIN tick t ON t.symbol = s.symbol AND t.hour = h.hour GROUP BY s.symbol, h.hour)
SELECT a.symbol AS symbol_a, b.symbol AS symbol_b,
  CASE WHEN min(a.q) < max(a.q) AND min(b.q) < max(b.q) THEN corr(a.q, b.q) END AS correlation
FROM series a JOIN series b ON a.hour = b.hour AND a.symbol < b.symbol GROUP BY a.symbol, b.symbol
"""
