"""Jobs over traded quantities per symbol (table ``trade_ticks``).

``seq`` is arrival order and identifies a tick; rows sharing a ``seq`` are
repeated deliveries.  ``ts_ms`` is event time in epoch milliseconds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.operators.dedupe import drop_copies
from eventide.functions.time import from_epoch_ms, tumbling_start_ms
from eventide.operators import scan, transforms, windows
from eventide.session import work_dir
from eventide.sinks.files import fan_out as fan_out_branches
from eventide.sources.tables import read_table

TABLE = "trade_ticks"
WINDOW_MS = 5000


def ticks(spark: SparkSession, folder: str, columns: list[str] | None = None) -> DataFrame:
    """One row per tick, with ``columns`` (default: all) besides seq."""
    return drop_copies(read_table(spark, folder, TABLE), ["seq"], columns)


def ticks_with_watermark(spark: SparkSession, folder: str,
                         columns: tuple[str, ...] = ()) -> DataFrame:
    """One row per tick with ``prior``: the greatest time of all earlier ticks."""
    raw = read_table(spark, folder, TABLE).select("seq", "ts_ms", *columns)
    return scan.prior_max(scan.gathered(raw, "seq").distinct(), "seq", "ts_ms", "prior",
                          source=raw)


def map_increment(spark: SparkSession, folder: str) -> DataFrame:
    """quantity + 1 for every tick, as a 64-bit integer."""
    return ticks(spark, folder, ["quantity"]).select("seq", transforms.increment(F.col("quantity"))
                                       .alias("value"))


def map_parity(spark: SparkSession, folder: str) -> DataFrame:
    """'even' or 'odd' for every tick's quantity (null stays null)."""
    return ticks(spark, folder, ["quantity"]).select("seq", transforms.parity(F.col("quantity"))
                                       .alias("parity"))


def filter_even(spark: SparkSession, folder: str) -> DataFrame:
    """Ticks whose quantity is even (null quantities dropped)."""
    return ticks(spark, folder).where(transforms.is_even(F.col("quantity"))) \
        .select("seq", "symbol", "quantity", "ts_ms")


def flat_map_numeric(spark: SparkSession, folder: str) -> DataFrame:
    """Four rows per tick: v, v + 1, v - 1 and 2v."""
    t = ticks(spark, folder, ["quantity"]).where(F.col("quantity").isNotNull())
    return transforms.flat_map(t, transforms.numeric_fan(F.col("quantity")), ["seq"])


def fan_out(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Feed each tick's quantity to a parity branch and a four-way numeric
    branch, each written to its own folder by one job; returns the contents of
    both as (branch, seq, pos, value)."""
    base = out_dir or work_dir(spark, "fan_out")
    src = ticks(spark, folder, ["quantity"]).where(F.col("quantity").isNotNull())

    parity = F.array(transforms.parity(F.col("quantity")))
    numeric = F.array(*transforms.numeric_fan(F.col("quantity"))).cast("array<string>")
    fan_out_branches(src, {"parity": parity, "numeric": numeric}, ["seq"], base)
    return spark.read.parquet(base).select(F.col("branch").cast("string").alias("branch"), "seq",
                                           "pos", "value")


def key_by(spark: SparkSession, folder: str, n: int = 2) -> DataFrame:
    """Every tick with the partition (of ``n``) that holds its symbol."""
    return transforms.key_by(ticks(spark, folder, ["symbol"]),
                             F.col("symbol"), n)


def tag_partition(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct tick seqs keyed by parity into two tasks, labelled
    'Partition <task>: <seq>'."""
    values = read_table(spark, folder, TABLE).select(F.col("seq").alias("value")).distinct()
    keyed = transforms.key_by(values, F.pmod(F.col("value"), F.lit(2)), 2, partition_col=None)
    return transforms.tag_partition(keyed, "value")


def set_parallelism(spark: SparkSession, folder: str, n: int = 4) -> DataFrame:
    """Ticks redistributed over ``n`` tasks, each row with the task index."""
    return transforms.with_parallelism(ticks(spark, folder, ["symbol"]), n) \
        .withColumn("partition_id", F.spark_partition_id())


def source_sequence(spark: SparkSession, folder: str, first: int | None = None,
                    last: int | None = None) -> DataFrame:
    """Every 64-bit integer from ``first`` to ``last``, both included; the
    defaults are 0 and the tick table's row count."""
    a = 0 if first is None else first
    b = read_table(spark, folder, TABLE).count() if last is None else last
    return spark.range(a, b + 1).select(F.col("id").alias("value"))


def symbol_window_totals(spark: SparkSession, folder: str, size_ms: int = WINDOW_MS) -> DataFrame:
    """Quantity per symbol in epoch-aligned tumbling event-time windows."""
    t = ticks(spark, folder, ["symbol", "quantity", "ts_ms"]).where(
        F.col("symbol").isNotNull() & F.col("quantity").isNotNull())
    return windows.tumbling_sum(t, ["symbol"], "ts_ms", "quantity", size_ms)


def symbol_running_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Batch form: each tick with its symbol's total so far in seq order."""
    t = ticks(spark, folder, ["symbol", "quantity"]).where(F.col("symbol").isNotNull())
    return scan.running_sum(t, "seq", "quantity", "total", partition_by=["symbol"]) \
        .select("seq", "symbol", "total")


def watermark_event_time(spark: SparkSession, folder: str, delay_ms: int = 0) -> DataFrame:
    """Each tick's event time and whether it is late against the ascending
    watermark (greatest earlier time minus ``delay_ms``)."""
    t = ticks_with_watermark(spark, folder)
    late = F.coalesce(F.col("ts_ms") < F.col("prior") - F.lit(delay_ms), F.lit(False))
    return t.select("seq", from_epoch_ms(F.col("ts_ms")).alias("event_time"), late.alias("late"))


def symbol_quantity_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per symbol: ticks, null quantities, 64-bit total, extremes, corrections
    (negative quantities) and ticks that arrived behind the watermark."""
    t = ticks_with_watermark(spark, folder, ("symbol", "quantity"))
    return (t.groupBy("symbol")
            .agg(F.count(F.lit(1)).alias("ticks"),
                 F.count_if(F.col("quantity").isNull()).alias("null_quantities"),
                 F.coalesce(F.sum(F.col("quantity").cast("long")), F.lit(0)).alias("total"),
                 F.min("quantity").alias("min_quantity"), F.max("quantity").alias("max_quantity"),
                 F.count_if(F.col("quantity") < 0).alias("negatives"),
                 F.count_if(F.col("ts_ms") < F.col("prior")).alias("late")))


def late_window_corrections(spark: SparkSession, folder: str,
                            size_ms: int = WINDOW_MS) -> DataFrame:
    """Windows whose streamed total misses ticks that came after they closed.

    A window closes once any earlier tick is at or past its end.  Per symbol
    and window with such late ticks: their number, the total without them
    (null when no other tick is in the window) and the total with them.
    """
    t = ticks_with_watermark(spark, folder, ("symbol", "quantity")) \
        .where(F.col("symbol").isNotNull() & F.col("quantity").isNotNull()) \
        .withColumn("start", tumbling_start_ms(F.col("ts_ms"), size_ms))
    late = F.coalesce(F.col("start") + size_ms <= F.col("prior"), F.lit(False))
    return (t.groupBy("symbol", from_epoch_ms(F.col("start")).alias("window_start"))
            .agg(F.count_if(late).alias("late_ticks"),
                 F.sum(F.when(~late, F.col("quantity"))).alias("streamed_total"),
                 F.sum("quantity").alias("corrected_total"))
            .where("late_ticks > 0"))


def udf_map(spark: SparkSession, folder: str) -> DataFrame:
    """A user function applied to every tick: the symbol cleaned of padding
    and case (a vectorised pandas function)."""
    def clean(symbol):
        return symbol.str.strip().str.upper()
    return transforms.map_rows(ticks(spark, folder, ["symbol"]), clean,
                               "clean_symbol", "string", inputs=["symbol"])


def udf_filter(spark: SparkSession, folder: str) -> DataFrame:
    """A user predicate: ticks that are corrections (quantity at most zero)."""
    return transforms.filter_rows(ticks(spark, folder), lambda q: q <= 0, ["quantity"]) \
        .select("seq", "symbol", "quantity", "ts_ms")


# DuckDB statements stating what the jobs above return (independent checks).

MAP_INCREMENT_SQL = """
SELECT seq, quantity::BIGINT + 1 AS value FROM (SELECT DISTINCT * FROM trade_ticks) t
"""

MAP_PARITY_SQL = """
SELECT seq, CASE WHEN quantity IS NULL THEN NULL WHEN quantity % 2 = 0 THEN 'even'
  ELSE 'odd' END AS parity
FROM (SELECT DISTINCT * FROM trade_ticks) t
"""

FILTER_EVEN_SQL = """
SELECT seq, symbol, quantity, ts_ms FROM (SELECT DISTINCT * FROM trade_ticks) t
WHERE quantity % 2 = 0
"""

FLAT_MAP_NUMERIC_SQL = """
WITH t AS (SELECT DISTINCT seq, quantity::BIGINT AS v FROM trade_ticks WHERE quantity IS NOT NULL)
SELECT seq, 0 AS pos, v AS value FROM t UNION ALL
SELECT seq, 1, v + 1 FROM t UNION ALL
SELECT seq, 2, v - 1 FROM t UNION ALL
SELECT seq, 3, 2 * v FROM t
"""

FAN_OUT_SQL = """
WITH t AS (SELECT DISTINCT seq, quantity::BIGINT AS v FROM trade_ticks WHERE quantity IS NOT NULL)
SELECT 'parity' AS branch, seq, 0 AS pos,
  CASE WHEN v % 2 = 0 THEN 'even' ELSE 'odd' END AS value FROM t UNION ALL
SELECT 'numeric', seq, 0, v::VARCHAR FROM t UNION ALL
SELECT 'numeric', seq, 1, (v + 1)::VARCHAR FROM t UNION ALL
SELECT 'numeric', seq, 2, (v - 1)::VARCHAR FROM t UNION ALL
SELECT 'numeric', seq, 3, (2 * v)::VARCHAR FROM t
"""

SOURCE_SEQUENCE_SQL = """
SELECT range AS value FROM range(0, (SELECT count(*) FROM trade_ticks) + 1)
"""

SYMBOL_WINDOW_TOTALS_SQL = """
WITH t AS (SELECT DISTINCT * FROM trade_ticks WHERE symbol IS NOT NULL AND quantity IS NOT NULL),
w AS (SELECT symbol, quantity, ts_ms - (((ts_ms % 5000) + 5000) % 5000) AS s FROM t)
SELECT symbol, make_timestamp(s * 1000) AS window_start,
  make_timestamp((s + 5000) * 1000) AS window_end, sum(quantity)::BIGINT AS total
FROM w GROUP BY symbol, s
"""

SYMBOL_RUNNING_TOTALS_SQL = """
SELECT seq, symbol, sum(coalesce(quantity, 0)) OVER (PARTITION BY symbol ORDER BY seq
  ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)::BIGINT AS total
FROM (SELECT DISTINCT * FROM trade_ticks WHERE symbol IS NOT NULL) t
"""

SYMBOL_WINDOW_TOTALS_STREAM_SQL = """
WITH t AS (SELECT DISTINCT * FROM trade_ticks),
g AS (SELECT *, ts_ms - (((ts_ms % 5000) + 5000) % 5000) AS s,
        max(ts_ms) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior
      FROM t)
SELECT symbol, make_timestamp(s * 1000) AS window_start,
  make_timestamp((s + 5000) * 1000) AS window_end, sum(quantity)::BIGINT AS total
FROM g WHERE symbol IS NOT NULL AND quantity IS NOT NULL AND (prior IS NULL OR s + 5000 > prior)
GROUP BY symbol, s
"""

LATE_WINDOW_CORRECTIONS_SQL = """
WITH t AS (SELECT DISTINCT * FROM trade_ticks),
g AS (SELECT *, ts_ms - (((ts_ms % 5000) + 5000) % 5000) AS s,
        max(ts_ms) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior
      FROM t),
w AS (SELECT *, coalesce(s + 5000 <= prior, false) AS late FROM g
      WHERE symbol IS NOT NULL AND quantity IS NOT NULL)
SELECT symbol, make_timestamp(s * 1000) AS window_start, count(*) FILTER (WHERE late) AS late_ticks,
  (sum(quantity) FILTER (WHERE NOT late))::BIGINT AS streamed_total,
  sum(quantity)::BIGINT AS corrected_total
FROM w GROUP BY symbol, s HAVING count(*) FILTER (WHERE late) > 0
"""

WATERMARK_EVENT_TIME_SQL = """
SELECT seq, make_timestamp(ts_ms * 1000) AS event_time, coalesce(ts_ms < prior, false) AS late
FROM (SELECT *, max(ts_ms) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
      AS prior FROM (SELECT DISTINCT * FROM trade_ticks) t) g
"""

SYMBOL_QUANTITY_SUMMARY_SQL = """
WITH g AS (SELECT *, max(ts_ms) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
             AS prior FROM (SELECT DISTINCT * FROM trade_ticks) t)
SELECT symbol, count(*) AS ticks, count(*) FILTER (WHERE quantity IS NULL) AS null_quantities,
  coalesce(sum(quantity), 0)::BIGINT AS total, min(quantity) AS min_quantity,
  max(quantity) AS max_quantity, count(*) FILTER (WHERE quantity < 0) AS negatives,
  count(*) FILTER (WHERE ts_ms < prior) AS late
FROM g GROUP BY symbol
"""

UDF_FILTER_SQL = """
SELECT seq, symbol, quantity, ts_ms FROM (SELECT DISTINCT * FROM trade_ticks) t WHERE quantity <= 0
"""


def udaf_window(spark: SparkSession, folder: str, size_ms: int = WINDOW_MS) -> DataFrame:
    """Quantity per symbol and five-second window through a user-defined
    aggregate (create, add, merge, result) with map-side partials."""
    t = ticks(spark, folder, ["symbol", "quantity", "ts_ms"]).where(
        F.col("symbol").isNotNull() & F.col("quantity").isNotNull())
    return windows.user_window_aggregate(t, ["symbol"], "ts_ms", "quantity", size_ms,
                                         windows.Aggregator())


def keyed_process(spark: SparkSession, folder: str) -> DataFrame:
    """The running total per symbol through the generic keyed process
    function (per-key state over rows in seq order), batch form.  A busy
    symbol's ticks are processed by several tasks."""
    from eventide.operators import keyed

    t = ticks(spark, folder, ["symbol", "quantity"])
    return keyed.keyed_process_merged(t, "symbol", "seq", keyed.running_total, keyed.add_totals,
                                      "seq long, symbol string, total long", "total long")

UDF_MAP_SQL = """
SELECT seq, symbol, upper(trim(symbol)) AS clean_symbol
FROM (SELECT DISTINCT seq, symbol FROM trade_ticks) t
"""
