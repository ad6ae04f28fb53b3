"""Golden cases: small tables built here, run through the jobs.

All rows below are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal


from eventide.plans import lines, logins, order_store, sources, ticks, topic, trade_log
from eventide.sinks.files import collect_rows, print_records
from eventide.streaming import logins as login_stream
from eventide.streaming import read_model, relay, running_totals, window_totals

TICK_SCHEMA = "seq long, symbol string, quantity int, ts_ms long"
LOGIN_SCHEMA = "seq long, user_id string, ip string, status string, ts_ms long"


def write(spark, folder: str, name: str, rows, schema: str) -> str:
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("overwrite") \
        .parquet(os.path.join(folder, f"{name}.parquet"))
    return folder


def sorted_rows(df, *cols):
    return sorted(tuple(r) for r in df.select(*cols).collect())


# order lines ---------------------------------------------------------

def test_classify_order_lines(spark, scratch):
    cases = ["order_1,500", "order_2,600", "order_3,300", "a,400", "b,401,extra",
             "order_17,0400", "c", "c,", "c, 5", "c,5.0", "c,2147483648", None, "",
             "x,-5", "y,+401", "z,٤٠١"]
    write(spark, scratch, "order_lines", [(i, s) for i, s in enumerate(cases)] + [(0, cases[0])],
          "seq long, line string")
    out = dict(sorted_rows(lines.classify_order_lines(spark, scratch,
                                                      out_dir=os.path.join(scratch, "o")),
                           "seq", "result"))
    assert out == {0: "order_1:high", 1: "order_2:high", 2: "order_3:low", 3: "a:low",
                   4: "b:high", 5: "order_17:low", 13: "x:low", 14: "y:high"}
    quarantine = dict(sorted_rows(lines.quarantined_lines(spark, os.path.join(scratch, "o")),
                                  "seq", "reason"))
    assert quarantine == {6: "no_comma", 7: "bad_amount", 8: "bad_amount", 9: "bad_amount",
                          10: "bad_amount", 11: "null_line", 12: "no_comma", 15: "bad_amount"}


def test_classify_hands_results_to_record_sink(spark, scratch):
    write(spark, scratch, "order_lines", [(0, "order_1,500"), (1, "bad")], "seq long, line string")
    seen = []
    lines.classify_order_lines(spark, scratch, record_sink=lambda df: seen.extend(df.collect()),
                               out_dir=os.path.join(scratch, "o"))
    assert [(r.seq, r.result) for r in seen] == [(0, "order_1:high")]


def test_flat_map_suffix(spark, scratch):
    write(spark, scratch, "order_lines", [(0, "1"), (1, "2"), (2, "3"), (3, None), (4, "")],
          "seq long, line string")
    got = sorted_rows(lines.flat_map_suffix(spark, scratch), "seq", "pos", "value")
    assert got == [(0, 0, "1"), (0, 1, "1!"), (1, 0, "2"), (1, 1, "2!"), (2, 0, "3"),
                   (2, 1, "3!"), (4, 0, ""), (4, 1, "!")]


# scalar streams --------------------------------------------------------

def _ticks_of(values):
    return [(i, "S", v, 1000 * i) for i, v in enumerate(values)]


def test_map_increment_and_parity(spark, scratch):
    write(spark, scratch, "trade_ticks", _ticks_of([1, 2, 3, 2147483647, -1, None, -3, 0]),
          TICK_SCHEMA)
    inc = dict(sorted_rows(ticks.map_increment(spark, scratch), "seq", "value"))
    assert inc == {0: 2, 1: 3, 2: 4, 3: 2147483648, 4: 0, 5: None, 6: -2, 7: 1}
    par = dict(sorted_rows(ticks.map_parity(spark, scratch), "seq", "parity"))
    assert par == {0: "odd", 1: "even", 2: "odd", 3: "odd", 4: "odd", 5: None, 6: "odd",
                   7: "even"}


def test_filter_even(spark, scratch):
    write(spark, scratch, "trade_ticks", _ticks_of([1, 2, 3, 4, 0, -2, None]), TICK_SCHEMA)
    assert [r[0] for r in sorted_rows(ticks.filter_even(spark, scratch), "quantity")] == \
        [-2, 0, 2, 4]


def test_fan_out_zero_to_hundred(spark, scratch):
    write(spark, scratch, "trade_ticks", _ticks_of(list(range(101))), TICK_SCHEMA)
    out = ticks.fan_out(spark, scratch, os.path.join(scratch, "fan"))
    parity = [r.value for r in out.where("branch = 'parity'").collect()]
    assert parity.count("even") == 51 and parity.count("odd") == 50
    numeric = [int(r.value) for r in out.where("branch = 'numeric'").collect()]
    assert len(numeric) == 404 and sum(numeric) == 25250


def test_flat_map_numeric_law(spark, scratch):
    write(spark, scratch, "trade_ticks", _ticks_of(list(range(101)) + [None]), TICK_SCHEMA)
    values = [r.value for r in ticks.flat_map_numeric(spark, scratch).collect()]
    assert len(values) == 404 and sum(values) == 25250


def test_key_by_keeps_each_key_in_one_partition(spark, scratch):
    rows = [(i, ["A", "B", None, "a"][i % 4], 1, i) for i in range(10001)]
    write(spark, scratch, "trade_ticks", rows, TICK_SCHEMA)
    out = ticks.key_by(spark, scratch, n=2).collect()
    assert len(out) == 10001
    by_symbol: dict = {}
    for r in out:
        by_symbol.setdefault(r.symbol, set()).add(r.partition_id)
        assert 0 <= r.partition_id < 2
    assert all(len(p) == 1 for p in by_symbol.values())


def test_tag_partition(spark, scratch):
    write(spark, scratch, "trade_ticks", [(i, "S", 1, i) for i in range(10001)], TICK_SCHEMA)
    out = ticks.tag_partition(spark, scratch).collect()
    tasks = {}
    for r in out:
        task, value = r.label.removeprefix("Partition ").split(": ")
        assert int(value) == r.value
        tasks.setdefault(r.value % 2, set()).add(int(task))
    assert all(len(t) == 1 and t <= {0, 1} for t in tasks.values())
    assert sum(1 for r in out if r.value % 2 == 0) == 5001


def test_source_sequence(spark, scratch):
    write(spark, scratch, "trade_ticks", _ticks_of([1] * 10) + [(0, "S", 1, 0)], TICK_SCHEMA)
    assert [r.value for r in ticks.source_sequence(spark, scratch).collect()] == list(range(12))
    assert ticks.source_sequence(spark, scratch, 5, 4).count() == 0


# running totals --------------------------------------------------------

RUNNING_TICKS = [(0, "AAPL", 100, 1), (1, "AAPL", 200, 2), (2, "GOOGL", 300, 3), (3, "AAPL", 400, 4),
      (4, "AAPL", -50, 5), (5, "GOOGL", 2147483647, 6), (6, "GOOGL", 10, 7),
      (7, "AAPL", None, 8), (8, None, 5, 9), (1, "AAPL", 200, 2)]
RUNNING_TOTALS = {0: 100, 1: 300, 2: 300, 3: 700, 4: 650, 5: 2147483947, 6: 2147483957, 7: 650}


def test_running_totals_batch(spark, scratch):
    write(spark, scratch, "trade_ticks", RUNNING_TICKS, TICK_SCHEMA)
    assert dict(sorted_rows(ticks.symbol_running_totals(spark, scratch), "seq", "total")) == \
        RUNNING_TOTALS


def test_running_totals_stream(spark, scratch):
    write(spark, scratch, "trade_ticks", RUNNING_TICKS, TICK_SCHEMA)
    out = running_totals.symbol_running_totals(spark, scratch, os.path.join(scratch, "o"))
    assert dict(sorted_rows(out, "seq", "total")) == RUNNING_TOTALS


# tumbling windows -------------------------------------------------------

WINDOW_TICKS = [(0, "AAPL", 100, 1000), (1, "AAPL", 200, 2000), (2, "GOOGL", 300, 3000),
      (3, "AAPL", 400, 4000), (4, "AAPL", 400, 5000), (5, "GOOGL", 400, 6000),
      (6, "AAPL", 400, 7000), (7, "GOOGL", 900, 8000)]
EPOCH = dt.datetime(1970, 1, 1)
WINDOW_TOTALS = {("AAPL", 0): 700, ("GOOGL", 0): 300, ("AAPL", 5): 800, ("GOOGL", 5): 1300}


def _windows(df):
    out = {}
    for r in df.collect():
        start = int((r.window_start - EPOCH).total_seconds())
        assert (r.window_end - r.window_start).total_seconds() == 5
        out[(r.symbol, start)] = r.total
    return out


def test_window_totals_batch(spark, scratch):
    write(spark, scratch, "trade_ticks", WINDOW_TICKS + [(8, None, 5, 1), (9, "X", None, 1)], TICK_SCHEMA)
    assert _windows(ticks.symbol_window_totals(spark, scratch)) == WINDOW_TOTALS


def test_window_totals_stream_fires_last_windows(spark, scratch):
    late = [(8, "AAPL", 1, 4999), (9, "AAPL", 7, 9999)]
    write(spark, scratch, "trade_ticks", WINDOW_TICKS + late, TICK_SCHEMA)
    got = _windows(window_totals.symbol_window_totals_stream(spark, scratch,
                                                             os.path.join(scratch, "o")))
    # the tick at 4999 arrives after 8000 was seen: its window has closed
    assert got == {("AAPL", 0): 700, ("GOOGL", 0): 300, ("AAPL", 5): 807, ("GOOGL", 5): 1300}


# logins -----------------------------------------------------------------

def _login_rows():
    rows = [
        ("user1", "192.168.0.1", "FAIL", 1000), ("user1", "192.168.0.1", "FAIL", 2000),
        ("user1", "10.0.0.1", "SUCCESS", 3000),
        ("u2", "a", "FAIL", 1000), ("u2", "b", "FAIL", 2000), ("u2", "b", "SUCCESS", 3000),
        ("u3", "a", "FAIL", 1000), ("u3", "a", "FAIL", 2000), ("u3", "a", "FAIL", 3000),
        ("u3", "a", "SUCCESS", 4000),
        ("u4", "a", "FAIL", 1000), ("u4", "a", "SUCCESS", 2000), ("u4", "a", "FAIL", 3000),
        ("u4", "a", "SUCCESS", 4000),
        ("u5", "a", "FAIL", 1000), ("other", "z", "FAIL", 1500), ("u5", "a", "FAIL", 2000),
        ("u5", "a", "SUCCESS", 3000),
        ("u6", "a", "FAIL", 0), ("u6", "a", "FAIL", 1), ("u6", "b", "SUCCESS", 599_999),
        ("u7", "a", "FAIL", 600_000), ("u7", "a", "FAIL", 600_001),
        ("u7", None, "SUCCESS", 1_200_000),
        ("u8", "a", "FAIL", 1_300_000), ("u8", "a", "fail", 1_300_001),
        ("u8", "a", "SUCCESS", 1_300_002),
        (None, "a", "FAIL", 1_300_003),
    ]
    return [(i, *r) for i, r in enumerate(rows)]


def _by_user(df):
    return sorted((r.user_id, r.first_seq, r.second_seq, r.success_seq, r.message)
                  for r in df.collect())


EXPECTED_LOGINS = [
    ("u2", 3, 4, 5, "Regular login sequence."),
    ("u3", 7, 8, 9, "Regular login sequence."),
    ("u5", 14, 16, 17, "Regular login sequence."),
    ("u6", 18, 19, 20, "Suspicious login detected for u6 from new IP b"),
    ("user1", 0, 1, 2, "Suspicious login detected for user1 from new IP 10.0.0.1"),
]


def test_suspicious_logins_batch(spark, scratch):
    write(spark, scratch, "login_events", _login_rows(), LOGIN_SCHEMA)
    assert _by_user(logins.suspicious_logins(spark, scratch)) == EXPECTED_LOGINS
    spans = {r.success_seq: r.span_ms for r in logins.match_sequence(spark, scratch).collect()}
    assert spans[23] == 600_000 and 2 in spans and 20 in spans


def test_suspicious_logins_stream(spark, scratch):
    write(spark, scratch, "login_events", _login_rows(), LOGIN_SCHEMA)
    out = login_stream.suspicious_logins_stream(spark, scratch, os.path.join(scratch, "o"))
    # the stream drops attempts behind earlier arrivals' times: u2 to u6 arrive
    # after 3000 ms was seen and start earlier; u7 and u8 are on time
    assert _by_user(out) == [
        ("user1", 0, 1, 2, "Suspicious login detected for user1 from new IP 10.0.0.1")]


def test_null_address_counts_as_changed(spark, scratch):
    rows = [(0, "u", "a", "FAIL", 0), (1, "u", None, "FAIL", 1), (2, "u", None, "SUCCESS", 2)]
    write(spark, scratch, "login_events", rows, LOGIN_SCHEMA)
    (r,) = logins.suspicious_logins(spark, scratch).collect()
    assert r.suspicious and r.message == "Suspicious login detected for u from new IP null"


# tables -----------------------------------------------------------------

def test_source_values_keeps_declared_types(spark, scratch):
    write(spark, scratch, "nation", [(1, "Alice", 0), (2, "Bob", 0), (3, "Charlie", 0)],
          "n_nationkey long, n_name string, n_regionkey int")
    out = sources.source_values(spark, scratch)
    assert out.schema.simpleString() == "struct<id:int,name:string>"
    assert sorted_rows(out, "id", "name") == [(1, "Alice"), (2, "Bob"), (3, "Charlie")]


def test_generated_names(spark, scratch):
    write(spark, scratch, "login_events", _login_rows(), LOGIN_SCHEMA)
    out = sources.generated_names(spark, scratch).collect()
    names = {r[1] for r in _login_rows() if r[1] is not None}
    assert sorted(r.id for r in out) == list(range(1, 1001))
    assert {r.name for r in out} <= names


def test_generated_names_without_users(spark, scratch):
    write(spark, scratch, "login_events", [(0, None, "a", "FAIL", 0)], LOGIN_SCHEMA)
    assert sources.generated_names(spark, scratch).count() == 0


def test_print_and_collect_sinks(spark, scratch):
    write(spark, scratch, "login_events", _login_rows()[:3], LOGIN_SCHEMA)
    printed: list[str] = []
    assert print_records(sources.sql_select(spark, scratch), "login", printed.append) == 3
    assert all(p.startswith('login> {"seq":') for p in printed)
    assert sum(r.attempts for r in collect_rows(sources.sink_collect(spark, scratch))) == 3


# wire records ------------------------------------------------------------

RECORD_SCHEMA = ("key binary, value binary, topic string, partition int, offset long, "
                 "timestamp timestamp")


def _record(offset, key, value):
    return (key, value, "t", 0, offset, dt.datetime(2026, 3, 1) + dt.timedelta(seconds=offset))


def test_decode_filter_and_encode(spark, scratch):
    rows = [_record(0, b"AK", bytes.fromhex("00000032")),
            _record(1, b"CA", bytes.fromhex("00009C40")),
            _record(2, b"NY", bytes.fromhex("00009C41")),
            _record(3, b"TX", bytes.fromhex("000186A0") + b"pad"),
            _record(4, b"WY", bytes.fromhex("FFFFFFFF")),
            _record(5, None, bytes.fromhex("00009C41")),
            _record(6, b"NV", None),
            _record(7, b"OR", b"\x00\x01"),
            _record(8, b"\xffEK", bytes.fromhex("7FFFFFFF")),
            _record(2, b"NY", bytes.fromhex("00009C41"))]
    write(spark, scratch, "order_records", rows, RECORD_SCHEMA)
    dec = {r.offset: (r.key_text, r.amount, r.error)
           for r in topic.decode_records(spark, scratch).collect()}
    assert dec == {0: ("AK", 50, None), 1: ("CA", 40000, None), 2: ("NY", 40001, None),
                   3: ("TX", 100000, None), 4: ("WY", -1, None), 5: (None, None, "null_key"),
                   6: ("NV", None, "null_value"), 7: ("OR", None, "short_value"),
                   8: ("�EK", 2147483647, None)}
    kept = sorted_rows(topic.filter_high_value(spark, scratch), "offset")
    assert kept == [(2,), (3,), (8,)]
    enc = {r.offset: bytes(r.value).hex() for r in topic.encode_records(spark, scratch).collect()}
    assert enc[4] == "ffffffff" and enc[2] == "00009c41" and enc[3] == "000186a0"


# trades and the read model -----------------------------------------------

TRADE_SCHEMA = ("id long, stock_symbol string, trade_timestamp timestamp_ntz, "
                "trade_type string, amount decimal(12,2)")


def _trades():
    t = dt.datetime(2026, 3, 1, 12)
    return [(1, "ADBE", t, "buy", Decimal("10.00")), (2, "ADBE", t, "sell", Decimal("20.50")),
            (3, "ZM", t, "buy", Decimal("0.00")), (4, "ZM", t, "hold", Decimal("1.00")),
            (5, "ZM", t, "BUY", Decimal("1.00")), (6, "ABCDEFGHIJK", t, "buy", Decimal("1.00")),
            (7, "ZM", t, "buy", None), (8, "ZM", t, "sell", Decimal("100000000.00")),
            (9, None, t, "buy", Decimal("1.00")), (10, "zm", t, "sell", Decimal("-5.00")),
            (1, "ADBE", t, "buy", Decimal("10.00"))]


def test_record_trades_reasons_and_replay(spark, scratch):
    write(spark, scratch, "stock_trade", _trades(), TRADE_SCHEMA)
    out_dir = os.path.join(scratch, "o")
    got = dict(sorted_rows(trade_log.record_trades(spark, scratch, out_dir), "id", "reason"))
    assert got == {1: None, 2: None, 3: None, 4: "trade_type", 5: "trade_type",
                   6: "symbol_length", 7: "amount_null", 8: "amount_range", 9: "symbol_null",
                   10: None}
    trade_log.record_trades(spark, scratch, out_dir, run_id="1")
    stored = trade_log.stored_trades(spark, out_dir)
    assert sorted(r.id for r in stored.collect()) == [1, 2, 3, 10]


def test_read_model_counts_and_replay(spark, scratch):
    write(spark, scratch, "stock_trade", _trades(), TRADE_SCHEMA)
    write(spark, scratch, "stock_count",
          [("ADBE", 7, dt.datetime(2026, 2, 1)), ("OLD", 3, dt.datetime(2026, 2, 1))],
          "stock_symbol string, trade_count long, last_updated timestamp_ntz")
    as_of = dt.datetime(2026, 3, 1, 12)
    want = {("ADBE", 2, as_of), ("ZM", 1, as_of), ("zm", 1, as_of),
            ("OLD", 3, dt.datetime(2026, 2, 1))}
    assert set(map(tuple, trade_log.trade_read_model(spark, scratch).collect())) == want
    base = os.path.join(scratch, "model")
    for _ in range(2):
        out = read_model.trade_read_model(spark, scratch, base)
        assert set(map(tuple, out.collect())) == want


# orders and the outbox ------------------------------------------------------

ORDER_SCHEMA = ("id string, items array<struct<product:string,quantity:int,"
                "price:decimal(18,2)>>, placed_at timestamp")


def _orders():
    t = dt.datetime(2026, 3, 1, 10, 30)
    return [("o1", [("pen", 2, Decimal("19.99")), ("cap", 1, Decimal("0.02"))], t),
            ("o2", [("ink", 3, Decimal("0.10")), ("ink", 3, Decimal("0.10"))], t),
            ("o3", [], t),
            ("o4", [("bad", 1, None)], t),
            ("o1", [("pen", 2, Decimal("19.99")), ("cap", 1, Decimal("0.02"))], t)]


def test_place_orders_all_or_nothing_and_replay(spark, scratch):
    write(spark, scratch, "order_placed", _orders(), ORDER_SCHEMA)
    out_dir = os.path.join(scratch, "o")
    want = [("o1", Decimal("40.00"), 2), ("o2", Decimal("0.60"), 2), ("o3", Decimal("0.00"), 0)]
    assert sorted_rows(order_store.place_orders(spark, scratch, out_dir),
                       "order_id", "total", "item_count") == want
    again = order_store.place_orders(spark, scratch, out_dir, run_id="1")
    assert sorted_rows(again, "order_id", "total", "item_count") == want
    store = out_dir
    items = order_store.stored_items(spark, store)
    assert sorted_rows(items.groupBy("order_id").count(), "order_id", "count") == \
        [("o1", 2), ("o2", 2)]
    assert sorted_rows(order_store.stored_outbox(spark, store), "order_id", "total") == \
        [(o, t) for o, t, _ in want]
    quarantine = order_store.failed_orders(spark, out_dir)
    assert [r.order_id for r in quarantine.collect()] == ["o4"]


def test_outbox_relay_restart_publishes_once(spark, scratch):
    rows = [(1, "o1", Decimal("40.00")), (2, "o2", None), (3, None, Decimal("1.50")),
            (1, "o1", Decimal("40.00")), (5, "o1", Decimal("40.00"))]
    write(spark, scratch, "outbox_log", rows, "id long, order_id string, total decimal(31,2)")
    base = os.path.join(scratch, "relay")
    relay.outbox_relay(spark, scratch, base)
    out = relay.outbox_relay(spark, scratch, base)
    got = sorted((r.outbox_id, r.key, r.value) for r in out.collect())
    assert got == [(1, "o1", '{"order_id":"o1","total":40.00}'),
                   (2, "o2", '{"order_id":"o2","total":null}'),
                   (3, None, '{"order_id":null,"total":1.50}'),
                   (5, "o1", '{"order_id":"o1","total":40.00}')]


def test_replays_set_rejects_aside_once(spark, scratch):
    write(spark, scratch, "stock_trade", _trades(), TRADE_SCHEMA)
    write(spark, scratch, "stock_count", [("OLD", 3, dt.datetime(2026, 2, 1))],
          "stock_symbol string, trade_count long, last_updated timestamp_ntz")
    out_dir = os.path.join(scratch, "o")
    trade_log.record_trades(spark, scratch, out_dir)
    trade_log.record_trades(spark, scratch, out_dir, run_id="1")
    rejected = [r.id for r in trade_log.rejected_trades(spark, out_dir).collect()]
    assert sorted(rejected) == [4, 5, 6, 7, 8, 9]
    base = os.path.join(scratch, "model")
    read_model.trade_read_model(spark, scratch, base)
    read_model.trade_read_model(spark, scratch, base)
    rejected = [r.id for r in spark.read.parquet(os.path.join(base, "rejected")).collect()]
    assert sorted(rejected) == [4, 5, 6, 7, 8, 9]


def test_user_window_aggregate(spark, scratch):
    write(spark, scratch, "trade_ticks", WINDOW_TICKS + [(8, None, 5, 1), (9, "X", None, 1)], TICK_SCHEMA)
    assert _windows(ticks.udaf_window(spark, scratch)) == WINDOW_TOTALS


def test_classify_with_only_bad_lines(spark, scratch):
    write(spark, scratch, "order_lines", [(0, "bad"), (1, None)], "seq long, line string")
    base = os.path.join(scratch, "o")
    assert lines.classify_order_lines(spark, scratch, out_dir=base).count() == 0
    assert lines.quarantined_lines(spark, base).count() == 2


def test_store_outbox_relayed_once_as_stream(spark, scratch):
    import json

    from eventide.streaming import relay as relay_stream

    write(spark, scratch, "order_placed", _orders(), ORDER_SCHEMA)
    store = os.path.join(scratch, "store")
    out = os.path.join(scratch, "relay")
    order_store.place_orders(spark, scratch, store)
    relay_stream.relay_store_stream(spark, store, out)
    order_store.place_orders(spark, scratch, store, run_id="1")
    got = relay_stream.relay_store_stream(spark, store, out).collect()
    messages = sorted((r.key, json.loads(r.value, parse_float=Decimal)["total"]) for r in got)
    assert messages == [("o1", Decimal("40.00")), ("o2", Decimal("0.60")),
                        ("o3", Decimal("0.00"))]


def test_set_parallelism_keeps_rows(spark, scratch):
    write(spark, scratch, "trade_ticks", _ticks_of(list(range(500))), TICK_SCHEMA)
    out = ticks.set_parallelism(spark, scratch, n=3)
    assert out.rdd.getNumPartitions() == 3
    rows = out.collect()
    assert sorted(r.seq for r in rows) == list(range(500))
    assert {r.partition_id for r in rows} <= {0, 1, 2}
