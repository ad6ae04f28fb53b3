"""Streams give the same result however the input is cut into micro-batches,
with repeated deliveries in later batches, and after a stop and restart from
their checkpoints."""

from __future__ import annotations

import os
import shutil

import pytest

from eventide.plans import ticks
from eventide.streaming import logins as login_stream
from eventide.streaming import running_totals, window_totals
from tests.conftest import assert_same, data_dir, split_table

SOURCE = "sf0.01"


@pytest.fixture
def split(scratch):
    def make(name: str, order: list[str], parts: int = 4, copy_forward: int = 25,
             copy_back: int = 40) -> str:
        split_table(data_dir(SOURCE), name, order, parts, scratch, copy_forward, copy_back)
        return scratch
    return make


def test_running_totals_in_batches(spark, split, scratch):
    folder = split("trade_ticks", ["seq"])
    out = running_totals.symbol_running_totals(spark, folder, os.path.join(scratch, "out"),
                                               max_files_per_trigger=1)
    assert_same(out, ticks.SYMBOL_RUNNING_TOTALS_SQL, folder)


def test_window_totals_in_batches(spark, split, scratch):
    folder = split("trade_ticks", ["seq"])
    out = window_totals.symbol_window_totals_stream(spark, folder, os.path.join(scratch, "out"),
                                                    max_files_per_trigger=1)
    assert_same(out, ticks.SYMBOL_WINDOW_TOTALS_STREAM_SQL, folder)


def test_suspicious_logins_in_batches(spark, split, scratch):
    folder = split("login_events", ["seq"])
    out = login_stream.suspicious_logins_stream(spark, folder, os.path.join(scratch, "out"),
                                                max_files_per_trigger=1)
    assert_same(out, login_stream.SUSPICIOUS_LOGINS_STREAM_SQL, folder)


def test_stopped_step_is_taken_up(spark, split, scratch, monkeypatch):
    """A run that stops between two writes of a step, followed by one with more
    input, gives the result of an undisturbed run."""
    folder, out_dir = split("trade_ticks", ["seq"]), os.path.join(scratch, "out")
    table, aside = _restart(scratch, "trade_ticks")
    write = running_totals.write_batch

    def stop(df, path, step):
        if path.endswith("carried"):
            raise RuntimeError("stopped")
        write(df, path, step)

    monkeypatch.setattr(running_totals, "write_batch", stop)
    with pytest.raises(RuntimeError, match="stopped"):
        running_totals.symbol_running_totals(spark, folder, out_dir)
    monkeypatch.undo()
    _deliver(table, aside)
    out = running_totals.symbol_running_totals(spark, folder, out_dir)
    assert_same(out, ticks.SYMBOL_RUNNING_TOTALS_SQL, folder)


def test_new_row_before_handled_ones_is_an_error(spark, scratch):
    """Rows made up for the test."""
    table, out_dir = os.path.join(scratch, "trade_ticks.parquet"), os.path.join(scratch, "out")
    schema = "seq long, symbol string, quantity int, ts_ms long"
    spark.createDataFrame([(1, "A", 1, 10), (3, "A", 1, 30)], schema).write.parquet(table)
    running_totals.symbol_running_totals(spark, scratch, out_dir)
    spark.createDataFrame([(3, "A", 1, 30), (2, "A", 1, 20)], schema).write.mode("append") \
        .parquet(table)
    with pytest.raises(ValueError, match="seq 2 came after"):
        running_totals.symbol_running_totals(spark, scratch, out_dir)


def test_open_windows_take_later_input(spark, scratch):
    """A default run returns open windows, and the next one still adds to them."""
    table, out_dir = os.path.join(scratch, "trade_ticks.parquet"), os.path.join(scratch, "out")
    schema = "seq long, symbol string, quantity int, ts_ms long"
    totals = []
    for tick in [(1, "A", 1, 1000), (2, "A", 2, 2000), (3, "A", 4, 6000), (4, "A", 8, 3000)]:
        spark.createDataFrame([tick], schema).write.mode("append").parquet(table)
        out = window_totals.symbol_window_totals_stream(spark, scratch, out_dir)
        totals.append(sorted(r.total for r in out.collect()))
    assert totals == [[1], [3], [3, 4], [3, 4]]


def _restart(scratch: str, name: str) -> tuple[str, str]:
    """Move the last two part files aside; returns (folder, aside)."""
    table = os.path.join(scratch, f"{name}.parquet")
    aside = os.path.join(scratch, "later")
    os.makedirs(aside)
    for part in sorted(os.listdir(table))[2:]:
        shutil.copy2(os.path.join(table, part), aside)
        os.remove(os.path.join(table, part))
    return table, aside


def _deliver(table: str, aside: str) -> None:
    for part in sorted(os.listdir(aside)):
        shutil.copy2(os.path.join(aside, part), table)


def test_running_totals_restart(spark, split, scratch):
    folder = split("trade_ticks", ["seq"])
    table, aside = _restart(scratch, "trade_ticks")
    out_dir = os.path.join(scratch, "out")
    running_totals.symbol_running_totals(spark, folder, out_dir, max_files_per_trigger=1)
    _deliver(table, aside)
    out = running_totals.symbol_running_totals(spark, folder, out_dir, max_files_per_trigger=1)
    assert_same(out, ticks.SYMBOL_RUNNING_TOTALS_SQL, folder)


def test_suspicious_logins_restart(spark, split, scratch):
    folder = split("login_events", ["seq"])
    table, aside = _restart(scratch, "login_events")
    out_dir = os.path.join(scratch, "out")
    login_stream.suspicious_logins_stream(spark, folder, out_dir, max_files_per_trigger=1)
    _deliver(table, aside)
    out = login_stream.suspicious_logins_stream(spark, folder, out_dir, max_files_per_trigger=1)
    assert_same(out, login_stream.SUSPICIOUS_LOGINS_STREAM_SQL, folder)


def test_window_totals_restart(spark, split, scratch):
    folder = split("trade_ticks", ["seq"])
    table, aside = _restart(scratch, "trade_ticks")
    out_dir = os.path.join(scratch, "out")
    window_totals.symbol_window_totals_stream(spark, folder, out_dir, end_of_input=False,
                                              max_files_per_trigger=1)
    _deliver(table, aside)
    out = window_totals.symbol_window_totals_stream(spark, folder, out_dir,
                                                    max_files_per_trigger=1)
    assert_same(out, ticks.SYMBOL_WINDOW_TOTALS_STREAM_SQL, folder)


def test_read_model_stream_in_batches(spark, split, scratch):
    from eventide.plans import trade_log
    from eventide.streaming import read_model

    folder = split("stock_trade", ["id"])
    shutil.copy2(os.path.join(data_dir(SOURCE), "stock_count.parquet"), folder)
    out = read_model.refresh_stream(spark, folder, os.path.join(scratch, "model"),
                                    max_files_per_trigger=1)
    assert_same(out, trade_log.TRADE_READ_MODEL_SQL, folder)
