"""Literal, ranged and throttled sources, and the console print stream."""

from __future__ import annotations

import os
import time

import pytest

from eventide.sinks.files import print_stream
from eventide.sources import literal
from eventide.sources.tables import stream_table


def test_values_table_keeps_declared_types(spark):
    df = literal.values_table(spark, [(1, "Alice"), (2, "Bob"), (2, "Bob"), (3, None)],
                              "id INT, name STRING")
    assert df.schema.simpleString() == "struct<id:int,name:string>"
    assert sorted(tuple(r) for r in df.collect()) == [(1, "Alice"), (2, "Bob"), (2, "Bob"),
                                                      (3, None)]


def test_values_table_rejects_wrong_types(spark):
    with pytest.raises(Exception):
        literal.values_table(spark, [("one", "Alice")], "id INT, name STRING").collect()


def test_sequence_includes_both_ends(spark):
    assert [r.value for r in literal.sequence(spark, -2, 2).collect()] == [-2, -1, 0, 1, 2]
    assert literal.sequence(spark, 3, 2).count() == 0


def test_rate_stream_stays_in_range(spark):
    query = (literal.rate_stream(spark, 1, 20, rows_per_second=50).writeStream
             .format("memory").queryName("generated_ids").start())
    try:
        deadline = time.time() + 30
        while time.time() < deadline and spark.table("generated_ids").count() < 20:
            time.sleep(0.5)
    finally:
        query.stop()
    ids = [r.id for r in spark.table("generated_ids").collect()]
    assert sorted(ids) == list(range(1, 21))


def test_print_stream_runs(spark, scratch):
    from tests.test_golden_cases import LOGIN_SCHEMA, _login_rows, write

    write(spark, scratch, "login_events", _login_rows()[:3], LOGIN_SCHEMA)
    query = print_stream(stream_table(spark, scratch, "login_events"), "login",
                         os.path.join(scratch, "ckpt"))
    try:
        query.processAllAvailable()
        assert query.exception() is None
    finally:
        query.stop()
