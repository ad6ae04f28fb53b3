"""Jobs over the trade log (table ``stock_trade``) and its per-symbol read
model (table ``stock_count``).

A trade is valid when the write database would accept it: symbol present
and at most 10 characters, type exactly 'buy' or 'sell', amount present
with absolute value below 100000000.  Rows sharing an ``id`` are copies.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.operators.dedupe import drop_copies
from eventide.functions.time import wall_clock_day
from eventide.operators import checks, scan
from eventide.session import work_dir
from eventide.sinks.files import has_batches, write_once
from eventide.sources.tables import read_table

TABLE = "stock_trade"
READ_MODEL = "stock_count"
AMOUNT_SUM = "decimal(38,2)"


def trades(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, TABLE)


def table_select(spark: SparkSession, folder: str,
                 columns: tuple[str, ...] = ("id", "stock_symbol", "amount")) -> DataFrame:
    """The chosen columns of every row of the trade log."""
    return trades(spark, folder).select(*columns)


def trade_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Per symbol: valid trades (distinct ids), buys, sells and last trade time."""
    return (checks.valid_trades(trades(spark, folder)).groupBy("stock_symbol")
            .agg(F.count(F.lit(1)).alias("trade_count"),
                 F.count_if(F.col("trade_type") == "buy").alias("buy_count"),
                 F.count_if(F.col("trade_type") == "sell").alias("sell_count"),
                 F.max("trade_timestamp").alias("last_trade")))


def recount(valid: DataFrame) -> DataFrame:
    """Absolute valid-trade counts per symbol."""
    return valid.groupBy("stock_symbol").agg(F.count(F.lit(1)).alias("trade_count"))


def refresh_read_model(snapshot: DataFrame, valid: DataFrame,
                       as_of: dt.datetime | None = None) -> DataFrame:
    """The read model after a refresh: symbols with valid trades get their
    absolute count and ``as_of``; other snapshot rows stay unchanged.

    ``as_of`` defaults to the greatest valid trade time."""
    if as_of is None:
        as_of = valid.agg(F.max("trade_timestamp")).first()[0]
    counts = recount(valid)
    stamp = F.lit(as_of.isoformat(sep=" ") if as_of is not None else None) \
        .cast("timestamp_ntz")
    fresh = counts.select("stock_symbol", "trade_count", stamp.alias("last_updated"))
    kept = snapshot.join(fresh.select("stock_symbol"), on="stock_symbol", how="left_anti") \
        .select("stock_symbol", "trade_count", "last_updated")
    return fresh.unionByName(kept)


def trade_read_model(spark: SparkSession, folder: str,
                     as_of: dt.datetime | None = None) -> DataFrame:
    """One full refresh of the per-symbol trade count read model."""
    return refresh_read_model(read_table(spark, folder, READ_MODEL),
                              checks.valid_trades(trades(spark, folder)), as_of)


def read_model_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Per symbol in the snapshot or the log: snapshot count, recomputed
    count and their difference."""
    snap = read_table(spark, folder, READ_MODEL).select(
        "stock_symbol", F.col("trade_count").alias("snapshot_count"))
    log = recount(checks.valid_trades(trades(spark, folder))).withColumnRenamed(
        "trade_count", "log_count")
    return (snap.join(log, on="stock_symbol", how="full_outer")
            .select("stock_symbol", "snapshot_count",
                    F.coalesce("log_count", F.lit(0)).alias("log_count"))
            .withColumn("difference", F.col("log_count")
                        - F.coalesce(F.col("snapshot_count"), F.lit(0))))


def symbol_daily_activity(spark: SparkSession, folder: str) -> DataFrame:
    """Per symbol and day: buys, sells and their exact amounts."""
    is_buy = F.col("trade_type") == "buy"
    zero = F.lit(0).cast(AMOUNT_SUM)
    return (checks.valid_trades(trades(spark, folder))
            .groupBy("stock_symbol", wall_clock_day(F.col("trade_timestamp")).alias("day"))
            .agg(F.count_if(is_buy).alias("buys"), F.count_if(~is_buy).alias("sells"),
                 F.coalesce(F.sum(F.when(is_buy, F.col("amount"))), zero)
                 .cast(AMOUNT_SUM).alias("buy_amount"),
                 F.coalesce(F.sum(F.when(~is_buy, F.col("amount"))), zero)
                 .cast(AMOUNT_SUM).alias("sell_amount")))


def trade_rejections_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Submissions per day and outcome (accepted or the first failed rule)."""
    v = checks.validate_trades(drop_copies(trades(spark, folder), ["id"]))
    return (v.groupBy(wall_clock_day(F.col("trade_timestamp")).alias("day"),
                      F.coalesce(F.col("reason"), F.lit("accepted")).alias("outcome"))
            .agg(F.count(F.lit(1)).alias("submissions")))


def record_trades(spark: SparkSession, folder: str, out_dir: str | None = None,
                  run_id: str | None = None) -> DataFrame:
    """Validate submissions, append accepted trades to the trade table and
    rejected ones to a quarantine, each id once even when replayed.

    A run is one job: it reads the submissions once and writes
    ``runs/run=<id>/outcome=accepted`` and ``outcome=rejected`` together, so
    the run's accepted and rejected rows commit as a whole.  Ids that an
    earlier run already handled are skipped, so a replay appends nothing.  Each
    call is a run of its own unless ``run_id`` names one to repeat.
    Returns every distinct submission with accepted and reason.
    """
    base = out_dir or work_dir(spark, "record_trades")
    checked = _submissions(spark, folder)
    _write_run(_unhandled(checked, base), base, run_id)
    return checked


def _submissions(spark: SparkSession, folder: str) -> DataFrame:
    return checks.validate_trades(drop_copies(trades(spark, folder), ["id"])) \
        .select("id", "stock_symbol", "trade_timestamp", "trade_type", "amount",
                "accepted", "reason")


def _unhandled(checked: DataFrame, base: str) -> DataFrame:
    """Submissions that no earlier run of ``base`` handled."""
    spark = checked.sparkSession
    if not has_batches(spark, f"{base}/runs"):
        return checked
    return checked.join(_runs(spark, base).select("id"), on="id", how="left_anti")


def _write_run(fresh: DataFrame, base: str, run_id: str | None) -> None:
    outcome = F.when(F.col("accepted"), F.lit("accepted")).otherwise(F.lit("rejected"))
    write_once(fresh.withColumn("outcome", outcome),
               f"{base}/runs/run={run_id or uuid.uuid4().hex}", partition_by=("outcome",))


def append_trades(spark: SparkSession, folder: str, out_dir: str | None = None,
                  run_id: str | None = None) -> DataFrame:
    """Append accepted submissions to a trade table that gives each an id.

    Works like ``record_trades``, but the table's ids are its own: a run
    continues after the greatest id so far, in the order of the submissions,
    and leaves gaps for rejected ones.  A submission keeps the id it was
    given.  Returns the table with each trade's submission.  For a relational
    database use ``eventide.sinks.database.save_trades``.
    """
    base = out_dir or work_dir(spark, "append_trades")
    fresh, last = _unhandled(_submissions(spark, folder), base), 0
    if has_batches(spark, f"{base}/runs"):
        last = _runs(spark, base).agg(F.max("trade_id")).first()[0] or 0
    numbered = scan.position(fresh, "id", "place")
    _write_run(numbered.select("*", F.when(F.col("accepted"), F.col("place") + (last + 1))
                               .alias("trade_id")).drop("place"), base, run_id)
    return _runs(spark, base).where("outcome = 'accepted'").select(
        F.col("id").alias("submission_id"), "trade_id", "stock_symbol", "trade_timestamp",
        "trade_type", F.col("amount").cast("decimal(10,2)").alias("amount"))


#: What a run writes, so that runs without rows can be read too.
RUN_SCHEMA = ("id long, stock_symbol string, trade_timestamp timestamp_ntz, trade_type string, "
              "amount decimal(12,2), accepted boolean, reason string, trade_id long, run string, "
              "outcome string")


def _runs(spark: SparkSession, base: str) -> DataFrame:
    return spark.read.schema(RUN_SCHEMA).parquet(f"{base}/runs")


def stored_trades(spark: SparkSession, base: str) -> DataFrame:
    """The trade table that ``record_trades`` runs appended to."""
    return (_runs(spark, base).where(F.col("outcome") == "accepted")
            .select("id", "stock_symbol", "trade_timestamp", "trade_type", "amount"))


def rejected_trades(spark: SparkSession, base: str) -> DataFrame:
    """The submissions that ``record_trades`` runs set aside, with their reason."""
    return (_runs(spark, base).where(F.col("outcome") == "rejected")
            .select("id", "stock_symbol", "trade_timestamp", "trade_type", "amount", "reason"))


# DuckDB statements stating what the jobs above return (independent checks).

CHECKED_TRADES_SQL = """
SELECT *, CASE
    WHEN stock_symbol IS NULL THEN 'symbol_null'
    WHEN length(stock_symbol) > 10 THEN 'symbol_length'
    WHEN trade_type IS NULL OR trade_type NOT IN ('buy', 'sell') THEN 'trade_type'
    WHEN amount IS NULL THEN 'amount_null'
    WHEN abs(amount) >= 100000000 THEN 'amount_range' END AS reason
FROM (SELECT DISTINCT * FROM stock_trade) t
"""

VALID_TRADES_SQL = f"SELECT * FROM ({CHECKED_TRADES_SQL}) c WHERE reason IS NULL"

TABLE_SELECT_SQL = "SELECT id, stock_symbol, amount FROM stock_trade"

TRADE_COUNTS_SQL = f"""
SELECT stock_symbol, count(*) AS trade_count,
  count(*) FILTER (WHERE trade_type = 'buy') AS buy_count,
  count(*) FILTER (WHERE trade_type = 'sell') AS sell_count, max(trade_timestamp) AS last_trade
FROM ({VALID_TRADES_SQL}) v GROUP BY stock_symbol
"""

READ_MODEL_DRIFT_SQL = f"""
WITH log AS (SELECT stock_symbol, count(*) AS log_count FROM ({VALID_TRADES_SQL}) v GROUP BY 1)
SELECT coalesce(s.stock_symbol, l.stock_symbol) AS stock_symbol, s.trade_count AS snapshot_count,
  coalesce(l.log_count, 0) AS log_count,
  coalesce(l.log_count, 0) - coalesce(s.trade_count, 0) AS difference
FROM stock_count s FULL OUTER JOIN log l ON s.stock_symbol = l.stock_symbol
"""

SYMBOL_DAILY_ACTIVITY_SQL = f"""
SELECT stock_symbol, trade_timestamp::DATE AS day,
  count(*) FILTER (WHERE trade_type = 'buy') AS buys,
  count(*) FILTER (WHERE trade_type = 'sell') AS sells,
  coalesce(sum(amount) FILTER (WHERE trade_type = 'buy'), 0)::DECIMAL(38,2) AS buy_amount,
  coalesce(sum(amount) FILTER (WHERE trade_type = 'sell'), 0)::DECIMAL(38,2) AS sell_amount
FROM ({VALID_TRADES_SQL}) v GROUP BY 1, 2
"""

TRADE_REJECTIONS_DAILY_SQL = f"""
SELECT trade_timestamp::DATE AS day, coalesce(reason, 'accepted') AS outcome,
  count(*) AS submissions
FROM ({CHECKED_TRADES_SQL}) c GROUP BY 1, 2
"""

RECORD_TRADES_SQL = f"""
SELECT id, stock_symbol, trade_timestamp, trade_type, amount, reason IS NULL AS accepted, reason
FROM ({CHECKED_TRADES_SQL}) c
"""

TRADE_READ_MODEL_SQL = f"""
WITH counts AS (SELECT stock_symbol, count(*) AS trade_count FROM ({VALID_TRADES_SQL}) v GROUP BY 1),
as_of AS (SELECT max(trade_timestamp) AS ts FROM ({VALID_TRADES_SQL}) v)
SELECT stock_symbol, trade_count, (SELECT ts FROM as_of) AS last_updated FROM counts
UNION ALL
SELECT stock_symbol, trade_count, last_updated FROM stock_count
WHERE stock_symbol NOT IN (SELECT stock_symbol FROM counts)
"""

ACCEPTED_TRADES_SQL = f"""
SELECT id AS submission_id, stock_symbol, trade_timestamp, trade_type, amount::DECIMAL(10,2) AS amount
FROM ({RECORD_TRADES_SQL}) r WHERE accepted
"""
