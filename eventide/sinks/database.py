"""Writers into a relational database, one connection per task.

Spark has no multi-table transaction, so the order save runs its own
transactions from each partition through a DB-API 2.0 connection: every
order's header, items and outbox event are inserted in one transaction, and
an order whose id is already stored is skipped.  A failed task rolls back its
open transaction and is retried by Spark; the retry skips the orders that
were committed, so every order ends up stored exactly once, whole.

Statements use the ``?`` placeholder by default; pass ``placeholder="%s"``
for drivers with the ``format`` parameter style.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

from pyspark.sql import DataFrame, Row

ORDERS_PER_TRANSACTION = 1


def save_orders(orders: DataFrame, connect: Callable[[], object], placeholder: str = "?",
                orders_per_transaction: int = ORDERS_PER_TRANSACTION) -> None:
    """Store orders (order_id, items, total) in the ``orders``,
    ``order_items`` and ``outbox`` tables, all or nothing per order.

    With ``orders_per_transaction`` above 1 several whole orders share a
    transaction (fewer round trips); a failure still stores none of them.
    """
    p = placeholder
    exists = f"SELECT 1 FROM orders WHERE id = {p}"
    header = f"INSERT INTO orders (id, total) VALUES ({p}, {p})"
    item = (f"INSERT INTO order_items (order_id, product, quantity, price) "
            f"VALUES ({p}, {p}, {p}, {p})")
    event = f"INSERT INTO outbox (order_id, total) VALUES ({p}, {p})"

    def write(rows: Iterator[Row]) -> None:
        conn = connect()
        try:
            cur = conn.cursor()
            pending = 0
            try:
                for r in rows:
                    cur.execute(exists, (r.order_id,))
                    if cur.fetchone():
                        continue
                    cur.execute(header, (r.order_id, r.total))
                    cur.executemany(item, [(r.order_id, i.product, i.quantity, i.price)
                                           for i in r["items"]])
                    cur.execute(event, (r.order_id, r.total))
                    pending += 1
                    if pending >= orders_per_transaction:
                        conn.commit()
                        pending = 0
                conn.commit()
            except BaseException:
                conn.rollback()
                raise
        finally:
            conn.close()

    orders.select("order_id", "items", "total").foreachPartition(write)


def upsert_counts(counts: DataFrame, connect: Callable[[], object],
                  placeholder: str = "?") -> None:
    """Upsert absolute per-symbol counts into ``stock_count`` (one
    transaction per partition).  Counts are absolute, so a replay writes the
    same values again."""
    p = placeholder
    statement = (f"INSERT INTO stock_count (stock_symbol, trade_count, last_updated) "
                 f"VALUES ({p}, {p}, {p}) ON CONFLICT (stock_symbol) DO UPDATE SET "
                 f"trade_count = excluded.trade_count, last_updated = excluded.last_updated")

    _execute_for_each(counts, ["stock_symbol", "trade_count", "last_updated"], statement, connect)


def save_trades(trades: DataFrame, connect: Callable[[], object], placeholder: str = "?") -> None:
    """Append trades to ``stock_trade``, whose ids the database assigns (one
    transaction per partition).  The trade's own id goes to the unique column
    ``submission_id``, by which a repeated trade is left out."""
    columns = ["stock_symbol", "trade_timestamp", "trade_type", "amount"]
    values = ", ".join([placeholder] * 5)
    statement = (f"INSERT INTO stock_trade (submission_id, {', '.join(columns)}) VALUES ({values}) "
                 "ON CONFLICT (submission_id) DO NOTHING")
    _execute_for_each(trades, ["id", *columns], statement, connect)


def _execute_for_each(df: DataFrame, columns: list[str], statement: str,
                      connect: Callable[[], object]) -> None:
    def write(rows: Iterator[Row]) -> None:
        conn = connect()
        try:
            try:
                conn.cursor().executemany(statement, map(tuple, rows))
                conn.commit()
            except BaseException:
                conn.rollback()
                raise
        finally:
            conn.close()

    df.select(*columns).foreachPartition(write)
