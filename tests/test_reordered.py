"""Streams that keep running while rows arrive in any order.  All rows are made up."""

import glob
import os

import pyarrow.parquet as pq
import pytest

from eventide.plans import ticks
from eventide.sources.tables import stream_table
from eventide.streaming import reordered, running_totals
from tests.conftest import assert_same, data_dir, split_table

SCHEMA = "seq long, symbol string, quantity int, ts_ms long"


def deliver(spark, folder, *seqs):
    rows = [(i, None if i == 4 else "AB"[i % 2], 10 ** i, i) for i in seqs]
    spark.createDataFrame(rows, SCHEMA).coalesce(1).write.mode("append") \
        .parquet(f"{folder}/trade_ticks.parquet")


def expected(*seqs):
    return {i: sum(10 ** k for k in seqs if k <= i and k % 2 == i % 2 and k != 4)
            for i in seqs if i != 4}


def test_ticks_wait_for_those_they_overtook(spark, scratch):
    out = f"{scratch}/out"
    deliver(spark, scratch, 0, 3)
    query = running_totals.follow_running_totals(
        stream_table(spark, scratch, "trade_ticks"), out, processing_time="0 seconds")
    present = [0, 3]
    try:
        for more in ([5, 4], [1, 3], [7], [2, 0], [6, 8]):
            deliver(spark, scratch, *more)
            present = sorted({*present, *more})
            query.processAllAvailable()
            got = running_totals.totals_so_far(spark, out).collect()
            assert {r.seq: r.total for r in got} == expected(*present) and \
                len(got) == len(expected(*present))
            missing = min(set(range(10)) - set(present))
            waiting = reordered.waiting_rows(spark, out, "seq")
            assert sorted(r.seq for r in waiting.collect()) == [i for i in present if i > missing]
    finally:
        query.stop()
    deliver(spark, scratch, 9)
    running_totals.follow_running_totals(stream_table(spark, scratch, "trade_ticks"), out)
    assert {r.seq: r.total for r in running_totals.totals_so_far(spark, out).collect()} \
        == expected(*range(10))


def test_a_gap_is_given_up_and_late_ticks_are_set_aside(spark, scratch):
    out = f"{scratch}/out"
    for new in ([0, 2], [3], [1, 2], [6]):
        deliver(spark, scratch, *new)
        running_totals.follow_running_totals(stream_table(spark, scratch, "trade_ticks"), out,
                                             patience=0.0)
    assert {r.seq: r.total for r in running_totals.totals_so_far(spark, out).collect()} \
        == expected(0, 2, 3, 6)
    assert [r.seq for r in spark.read.parquet(f"{out}/late").collect()] == [1]


def test_waiting_ticks_are_stored_once(spark, scratch):
    out = f"{scratch}/out"
    for new in (6, 5, 4, 3, 2, 1, 0):
        deliver(spark, scratch, new)
        running_totals.follow_running_totals(stream_table(spark, scratch, "trade_ticks"), out)
    assert {r.seq: r.total for r in running_totals.totals_so_far(spark, out).collect()} \
        == expected(*range(7))
    files = glob.glob(f"{out}/*/batch_id=*/*.parquet")
    stored = sum(pq.ParquetFile(f).metadata.num_rows for f in files
                 if "seq" in pq.ParquetFile(f).schema.names)
    assert stored <= 3 * 7  # as they come, when they are handled, and their totals


def test_the_first_missing_number_is_found_far_ahead(spark):
    rows = spark.range(5, 3_000_000).union(spark.range(3_000_001, 3_000_009))
    assert reordered._first_missing(rows, "id", 5) == 3_000_000
    assert reordered._first_missing(rows, "id", 3_000_001) == 3_000_009
    assert reordered._first_missing(rows, "id", 4) == 4


def test_a_stopped_batch_is_taken_up(spark, scratch, monkeypatch):
    out = f"{scratch}/out"
    deliver(spark, scratch, 0, 1, 3)
    write = running_totals.write_batch

    def stop(df, path, step):
        if path.endswith("carried"):
            raise RuntimeError("stopped")
        write(df, path, step)

    monkeypatch.setattr(running_totals, "write_batch", stop)
    with pytest.raises(Exception, match="stopped"):
        running_totals.symbol_running_totals_live(spark, scratch, out)
    monkeypatch.undo()
    deliver(spark, scratch, 2)
    got = running_totals.symbol_running_totals_live(spark, scratch, out)
    assert {r.seq: r.total for r in got.collect()} == expected(0, 1, 2, 3)


def test_files_in_any_order_give_the_batch_result(spark, scratch):
    split_table(data_dir("sf0.01"), "trade_ticks", ["seq"], 4, scratch, 25, 40)
    for age, part in enumerate([2, 0, 3, 1]):
        path = os.path.join(scratch, "trade_ticks.parquet", f"part-{part:04d}.parquet")
        os.utime(path, (1_700_000_000 + age * 10,) * 2)
    got = running_totals.symbol_running_totals_live(spark, scratch, f"{scratch}/out")
    assert_same(got, ticks.SYMBOL_RUNNING_TOTALS_SQL, scratch)
