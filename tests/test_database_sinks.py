"""Database writers against an embedded SQLite file (no server).

Orders and trades below are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import os
import sqlite3
from decimal import Decimal

import pytest

from eventide.plans import order_store
from eventide.sinks.database import save_orders, save_trades, upsert_counts
from eventide.streaming import read_model
from tests.conftest import data_dir, rows_of

SCHEMA = """
CREATE TABLE orders (id TEXT PRIMARY KEY, total TEXT);
CREATE TABLE order_items (id INTEGER PRIMARY KEY AUTOINCREMENT, order_id TEXT NOT NULL
  REFERENCES orders(id), product TEXT, quantity INTEGER, price TEXT);
CREATE TABLE outbox (id INTEGER PRIMARY KEY AUTOINCREMENT, order_id TEXT, total TEXT);
CREATE TABLE stock_count (stock_symbol TEXT PRIMARY KEY, trade_count INTEGER,
  last_updated TEXT);
CREATE TABLE stock_trade (id INTEGER PRIMARY KEY AUTOINCREMENT, submission_id INTEGER UNIQUE,
  stock_symbol TEXT, trade_timestamp TEXT, trade_type TEXT, amount TEXT);
"""


def _connector(path: str, fail_on: str | None = None):
    def connect():
        sqlite3.register_adapter(Decimal, str)
        sqlite3.register_adapter(dt.datetime, lambda v: v.isoformat(sep=" "))
        conn = sqlite3.connect(path)
        if fail_on:
            conn.create_function("fail_if", 1, lambda oid: 1 / 0 if oid == fail_on else 0)
            conn.execute("CREATE TEMP TRIGGER IF NOT EXISTS boom BEFORE INSERT ON outbox "
                         "BEGIN SELECT fail_if(NEW.order_id); END")
        return conn
    return connect


@pytest.fixture
def database(scratch):
    path = os.path.join(scratch, "orders.db")
    with sqlite3.connect(path) as conn:
        conn.executescript(SCHEMA)
    return path


def _orders(spark):
    t = dt.datetime(2026, 3, 1)
    rows = [("o1", [("pen", 2, Decimal("19.99")), ("cap", 1, Decimal("0.02"))], t),
            ("o2", [("ink", 3, Decimal("0.10")), ("ink", 3, Decimal("0.10"))], t),
            ("o3", [], t)]
    df = spark.createDataFrame(rows, "id string, items array<struct<product:string,"
                                     "quantity:int,price:decimal(18,2)>>, placed_at timestamp")
    return order_store.stage_orders(df)


def _tables(path):
    with sqlite3.connect(path) as conn:
        return {t: conn.execute(f"SELECT * FROM {t} ORDER BY 1").fetchall()
                for t in ("orders", "order_items", "outbox")}


def test_orders_saved_whole_and_once(spark, database):
    orders = _orders(spark).repartition(2)
    save_orders(orders, _connector(database))
    save_orders(orders, _connector(database))
    t = _tables(database)
    assert [(o, Decimal(v)) for o, v in t["orders"]] == [
        ("o1", Decimal("40.00")), ("o2", Decimal("0.60")), ("o3", Decimal("0.00"))]
    assert len(t["order_items"]) == 4 and len(t["outbox"]) == 3


def test_failed_order_is_stored_nowhere(spark, database):
    orders = _orders(spark).coalesce(1)
    with pytest.raises(Exception):
        save_orders(orders, _connector(database, fail_on="o2"))
    t = _tables(database)
    assert "o2" not in {r[0] for r in t["orders"]}
    assert "o2" not in {r[1] for r in t["order_items"]} | {r[1] for r in t["outbox"]}
    save_orders(orders, _connector(database))
    t = _tables(database)
    assert [r[0] for r in t["orders"]] == ["o1", "o2", "o3"] and len(t["outbox"]) == 3


def test_counts_upserted_absolutely(spark, database):
    t = dt.datetime(2026, 3, 1)
    counts = spark.createDataFrame([("ADBE", 2, t), ("ZM", 1, t)],
                                   "stock_symbol string, trade_count long, last_updated timestamp_ntz")
    for _ in range(2):
        upsert_counts(counts, _connector(database))
    with sqlite3.connect(database) as conn:
        assert conn.execute("SELECT stock_symbol, trade_count FROM stock_count ORDER BY 1"
                            ).fetchall() == [("ADBE", 2), ("ZM", 1)]


def test_the_database_numbers_appended_trades(spark, database):
    t = dt.datetime(2026, 3, 1)
    trades = spark.createDataFrame(
        [(70, "ADBE", t, "buy", Decimal("1.50")), (80, "ZM", t, "sell", Decimal(2))],
        "id long, stock_symbol string, trade_timestamp timestamp_ntz, trade_type string, "
        "amount decimal(10,2)").coalesce(1)
    for _ in range(2):
        save_trades(trades, _connector(database))
    with sqlite3.connect(database) as conn:
        assert conn.execute("SELECT id, submission_id, stock_symbol FROM stock_trade ORDER BY 1"
                            ).fetchall() == [(1, 70, "ADBE"), (2, 80, "ZM")]


def test_a_stream_keeps_the_database_counts(spark, database, scratch):
    model = read_model.refresh_stream(spark, data_dir("odd"), f"{scratch}/model",
                                      connect=_connector(database))
    with sqlite3.connect(database) as conn:
        stored = conn.execute("SELECT stock_symbol, trade_count FROM stock_count").fetchall()
    assert sorted(stored) == rows_of(model.select("stock_symbol", "trade_count"))
