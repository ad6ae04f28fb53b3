"""User aggregates over streams, table functions in SQL and orders stored by order.
All rows are made up."""

import os

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from eventide.operators import orders, transforms
from eventide.plans import lines, order_store, ticks
from eventide.streaming import user_windows
from tests.conftest import assert_same, data_dir, rows_of, split_table

SCHEMA = "n long, k string, t long, q int"
ROWS = [(0, "a", 1, None), (1, "b", 3, 4), (2, "a", 4, None), (3, "b", 2, 7), (4, "b", 12, None),
        (5, "a", 13, -9), (6, "b", 9, 99), (7, None, 14, 2), (8, "a", 25, 3)]


def test_user_aggregate_over_the_tick_stream(spark, scratch):
    split_table(data_dir("sf0.001"), "trade_ticks", ["seq"], 3, scratch)
    got = user_windows.udaf_window_stream(spark, scratch, f"{scratch}/out", 1)
    assert_same(got, ticks.SYMBOL_WINDOW_TOTALS_STREAM_SQL, data_dir("sf0.001"))


def test_table_function_in_sql_and_dataframes(spark, scratch):
    assert_same(lines.line_fields_sql(spark, data_dir("sf0.001")), lines.UDTF_FLAT_MAP_SQL,
                data_dir("sf0.001"))
    pq.write_table(pa.table({"seq": [1, 2, 3, 4, 4], "line": ["a,,b", None, "", "x", "x"]}),
                   os.path.join(scratch, "order_lines.parquet"))
    fields = transforms.table_function(lines.numbered_fields, "pos int, field string")
    table = lines.lines(spark, scratch)
    frame = transforms.lateral_rows(table, fields, ["line"], ["seq"])
    expected = [(1, 0, "a"), (1, 1, ""), (1, 2, "b"), (3, 0, ""), (4, 0, "x")]
    assert rows_of(frame) == rows_of(lines.line_fields_sql(spark, scratch)) == expected


def test_orders_stored_by_order_join_without_a_shuffle(spark, scratch):
    headers = spark.createDataFrame([(1, 5), (2, 0), (3, None)], "id long, total int")
    items = spark.createDataFrame(
        [(11, 1, "b", 1, 2), (10, 1, "a", 1, 3), (12, 9, "c", 1, 1), (13, None, "d", 1, 1)],
        "id long, order_id long, product string, quantity int, price int") \
        .withColumn("price", F.col("price").cast("decimal(18,2)"))
    stored = orders.store_by_order(headers, items, f"{scratch}/stored", f"t{os.getpid()}", 4)
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        nested = orders.assemble(*stored)
        plan = nested._jdf.queryExecution().executedPlan().toString()
        assert "Exchange" not in plan and "Join" in plan
        got = {r.order_id: [i.product for i in r["items"]] for r in nested.collect()}
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    assert got == {1: ["a", "b"], 2: [], 3: []}


def test_stored_orders_come_back_whole(spark):
    folder = data_dir("sf0.001")
    assert rows_of(order_store.assemble_stored_orders(spark, folder, 4)) \
        == rows_of(order_store.assemble_orders(spark, folder))
