"""Incremental refresh of the per-symbol trade count read model.

Each run reads the trades that no earlier run counted, however late their ids
committed (``sources.incremental``), validates them and sets invalid ones aside
with their reason.  It adds the rest to the stored counts, so every count stays
absolute: the number of distinct valid ids of the symbol in the whole log.
Replaying any part of the log counts no id twice.

The counts are split by a hash of the symbol.  A run writes only the parts whose
symbols it saw, beside a list of each part's latest version, and then commits
the read.

The published read model is the counts with ``as_of`` (the greatest valid
trade time seen) plus the rows of the previous snapshot for symbols that
have no valid trade.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.operators import checks
from eventide.session import work_dir
from eventide.sinks.database import upsert_counts
from eventide.sinks.files import write_once
from eventide.sources.incremental import begin_read, commit_read, last_read
from eventide.sources.tables import read_table, stream_table
from eventide.streaming.common import run

#: The counts are stored in so many parts.
PARTS = 64
_COUNTS = "stock_symbol string, trade_count long, latest_trade timestamp_ntz"


def _versions(spark: SparkSession, base: str, number: int) -> dict[int, int]:
    """The run that last wrote each part, as of run ``number``."""
    if number < 0:
        return {}
    return {r["part"]: r["version"]
            for r in spark.read.parquet(f"{base}/versions/run={number}").collect()}


def _counts(spark: SparkSession, base: str, versions: dict[int, int]) -> DataFrame:
    """(stock_symbol, trade_count, latest_trade) of the given parts."""
    paths = [f"{base}/counts/run={run}/part={part}" for part, run in versions.items()]
    if not paths:
        return spark.createDataFrame([], _COUNTS)
    return spark.read.schema(_COUNTS).parquet(*paths)


def refresh_once(spark: SparkSession, trades: DataFrame, base: str) -> int:
    """Count the trades that are new; returns the committed run number."""
    number, fresh = begin_read(trades, "id", base)
    checked = checks.validate_trades(fresh)
    write_once(checked.where("NOT accepted").drop("accepted"), f"{base}/rejected/run={number}")
    part = F.pmod(F.xxhash64("stock_symbol"), F.lit(PARTS)).cast("int")
    write_once(checked.where("accepted").groupBy("stock_symbol", part.alias("part")).agg(
        F.count("*").alias("trade_count"), F.max("trade_timestamp").alias("latest_trade")),
        f"{base}/added/run={number}")
    added = spark.read.parquet(f"{base}/added/run={number}")
    changed = {r["part"] for r in added.select("part").distinct().collect()}
    versions = _versions(spark, base, number - 1)
    before = _counts(spark, base, {p: run for p, run in versions.items() if p in changed})
    write_once(before.withColumn("part", part).unionByName(added).groupBy("part", "stock_symbol")
               .agg(F.sum("trade_count").alias("trade_count"),
                    F.max("latest_trade").alias("latest_trade")).repartition("part"),
               f"{base}/counts/run={number}", partition_by=("part",))
    versions |= dict.fromkeys(changed, number)
    write_once(spark.createDataFrame(list(versions.items()), "part int, version int"),
               f"{base}/versions/run={number}")
    commit_read(spark, base, number)
    return number


def read_model(spark: SparkSession, base: str, snapshot: DataFrame,
               as_of: dt.datetime | None = None) -> DataFrame:
    """The read model as of the last committed run."""
    counts = _counts(spark, base, _versions(spark, base, last_read(spark, base)))
    if as_of is None:
        as_of = counts.agg(F.max("latest_trade")).first()[0]
    stamp = F.lit(as_of.isoformat(sep=" ") if as_of is not None else None).cast("timestamp_ntz")
    fresh = counts.select("stock_symbol", "trade_count", stamp.alias("last_updated"))
    kept = snapshot.join(fresh.select("stock_symbol"), on="stock_symbol", how="left_anti") \
        .select("stock_symbol", "trade_count", "last_updated")
    return fresh.unionByName(kept)


def trade_read_model(spark: SparkSession, folder: str, out_dir: str | None = None,
                     as_of: dt.datetime | None = None) -> DataFrame:
    """Refresh the read model from the trade log once and return it, stamped
    with ``as_of`` or else the greatest valid trade time."""
    base = out_dir or work_dir(spark, "trade_read_model")
    refresh_once(spark, read_table(spark, folder, "stock_trade"), base)
    return read_model(spark, base, read_table(spark, folder, "stock_count"), as_of)


def refresh_stream(spark: SparkSession, folder: str, out_dir: str | None = None,
                   max_files_per_trigger: int | None = None,
                   connect: Callable[[], object] | None = None) -> DataFrame:
    """Keep the read model current from the trade log as a stream: every
    micro-batch is applied like one refresh run (a replayed batch finds its
    ids handled and changes nothing), whatever the order of files.  With
    ``connect``, which opens a database connection, each micro-batch also
    upserts the counts into the table ``stock_count`` there.  Returns the read
    model."""
    base = out_dir or work_dir(spark, "refresh_stream")
    snapshot = read_table(spark, folder, "stock_count")

    def apply(batch: DataFrame, batch_id: int) -> None:
        refresh_once(spark, batch, base)
        if connect is not None:
            upsert_counts(read_model(spark, base, snapshot), connect)

    trades = stream_table(spark, folder, "stock_trade", max_files_per_trigger)
    run(trades.writeStream.foreachBatch(apply), f"{base}/checkpoints/refresh")
    return read_model(spark, base, snapshot)
