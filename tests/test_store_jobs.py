"""Trade-log and order-store jobs against DuckDB statements of their results."""

from __future__ import annotations

import json

import pytest

from eventide.plans import order_store, trade_log
from eventide.streaming import read_model, relay
from tests.conftest import assert_same, data_dir, duck_rows, rows_of

CASES = [
    (trade_log.table_select, trade_log.TABLE_SELECT_SQL),
    (trade_log.trade_counts, trade_log.TRADE_COUNTS_SQL),
    (trade_log.read_model_drift, trade_log.READ_MODEL_DRIFT_SQL),
    (trade_log.symbol_daily_activity, trade_log.SYMBOL_DAILY_ACTIVITY_SQL),
    (trade_log.trade_rejections_daily, trade_log.TRADE_REJECTIONS_DAILY_SQL),
    (trade_log.record_trades, trade_log.RECORD_TRADES_SQL),
    (trade_log.trade_read_model, trade_log.TRADE_READ_MODEL_SQL),
    (read_model.trade_read_model, trade_log.TRADE_READ_MODEL_SQL),
    (order_store.item_subtotal, order_store.ITEM_SUBTOTAL_SQL),
    (order_store.flatten_orders, order_store.FLATTEN_ORDERS_SQL),
    (order_store.product_sales, order_store.PRODUCT_SALES_SQL),
    (order_store.order_hourly_revenue, order_store.ORDER_HOURLY_REVENUE_SQL),
    (order_store.order_totals, order_store.ORDER_TOTALS_SQL),
    (order_store.assemble_orders, order_store.ASSEMBLE_ORDERS_SQL),
    (order_store.check_foreign_key, order_store.CHECK_FOREIGN_KEY_SQL),
    (order_store.check_primary_key, order_store.CHECK_PRIMARY_KEY_SQL),
    (order_store.order_reconciliation, order_store.ORDER_RECONCILIATION_SQL),
    (order_store.outbox_unmatched_events, order_store.OUTBOX_UNMATCHED_EVENTS_SQL),
    (order_store.products_bought_together, order_store.PRODUCTS_BOUGHT_TOGETHER_SQL),
    (order_store.order_store_replay, order_store.ORDER_STORE_REPLAY_SQL),
    (order_store.place_orders, order_store.PLACE_ORDERS_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES,
                         ids=[f"{c[0].__module__.split('.')[-1]}.{c[0].__name__}" for c in CASES])
def test_matches_statement(spark, folder, job, sql):
    assert_same(job(spark, data_dir(folder)), sql, data_dir(folder))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_outbox_relay_messages(spark, folder):
    """Messages equal the events as parsed JSON (exact decimal totals)."""
    got = rows_of(relay.outbox_relay(spark, data_dir(folder)))
    _, expected = duck_rows(relay.OUTBOX_RELAY_SQL, data_dir(folder))
    parse = lambda rows: sorted((i, k, json.dumps(json.loads(v, parse_float=str),
                                                  sort_keys=True)) for i, k, v in rows)
    assert parse(got) == parse(expected)
