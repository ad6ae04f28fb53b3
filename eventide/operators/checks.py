"""Validation: the write database's rules, foreign keys and primary keys.

Rejected rows are set aside with a reason instead of failing the job.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventide.operators.dedupe import drop_copies

# Rules of the trade table: symbol of at most 10 characters, type buy or sell,
# amount that fits DECIMAL(10,2).
MAX_SYMBOL_LENGTH = 10
TRADE_TYPES = ("buy", "sell")
AMOUNT_LIMIT = 100000000


def trade_rejection(symbol: Column, trade_type: Column, amount: Column) -> Column:
    """First failed rule of a submitted trade, or null when it is valid."""
    return (F.when(symbol.isNull(), F.lit("symbol_null"))
            .when(F.char_length(symbol) > MAX_SYMBOL_LENGTH, F.lit("symbol_length"))
            .when(trade_type.isNull() | ~trade_type.isin(*TRADE_TYPES), F.lit("trade_type"))
            .when(amount.isNull(), F.lit("amount_null"))
            .when(F.abs(amount) >= F.lit(AMOUNT_LIMIT), F.lit("amount_range")))


def validate_trades(trades: DataFrame) -> DataFrame:
    """Add ``reason`` (null when valid) and ``accepted``."""
    reason = trade_rejection(F.col("stock_symbol"), F.col("trade_type"), F.col("amount"))
    return trades.withColumn("reason", reason).withColumn("accepted", reason.isNull())


def valid_trades(trades: DataFrame) -> DataFrame:
    """Distinct valid trades of the log (rows with one id are copies)."""
    return validate_trades(drop_copies(trades, ["id"])).where("accepted")


def foreign_key_orphans(child: DataFrame, parent: DataFrame, child_key: str,
                        parent_key: str) -> DataFrame:
    """Child rows whose non-null key names no parent row (exact match)."""
    parents = parent.select(F.col(parent_key).alias("_parent_key")).where(
        F.col("_parent_key").isNotNull())
    return (child.where(F.col(child_key).isNotNull())
            .join(parents, F.col(child_key) == F.col("_parent_key"), "left_anti"))


def primary_key_violations(table: DataFrame, key: str, table_name: str) -> DataFrame:
    """One row per null or repeated key value: table_name, key_value, row_count."""
    return (table.groupBy(F.col(key).cast("string").alias("key_value"))
            .agg(F.count(F.lit(1)).alias("row_count"))
            .where(F.col("key_value").isNull() | (F.col("row_count") > 1))
            .select(F.lit(table_name).alias("table_name"), "key_value", "row_count"))


def primary_key_report(tables: Sequence[tuple[str, DataFrame, str]]) -> DataFrame:
    """Violations of several tables, given as (table_name, table, key)."""
    parts = [primary_key_violations(t, k, name) for name, t, k in tables]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
