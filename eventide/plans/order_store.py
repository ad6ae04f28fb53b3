"""Jobs over placed orders and the order database.

``order_placed`` holds orders as placed (nested items).  The order database
holds ``order_header`` (id, total), ``order_item_rows`` and ``outbox_log``.
An order can be stored only when every item has a quantity and a price.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.operators.dedupe import drop_copies
from eventide.functions.time import utc_hour_start
from eventide.operators import checks, orders
from eventide.session import work_dir
from eventide.sinks.files import has_batches, write_once
from eventide.sources.tables import read_table


def placed(spark: SparkSession, folder: str, columns: list[str] | None = None) -> DataFrame:
    """One row per placed order, with ``columns`` (default: all) besides id."""
    return drop_copies(read_table(spark, folder, "order_placed"), ["id"], columns)


def storable_placed(spark: SparkSession, folder: str,
                    columns: list[str] | None = None) -> DataFrame:
    return orders.storable(placed(spark, folder, columns))


def item_subtotal(spark: SparkSession, folder: str) -> DataFrame:
    """Exact price * quantity of every item of every placed order."""
    items = orders.explode_items(placed(spark, folder, ["items"]))
    return items.select("order_id", "position",
                        orders.subtotal(F.col("price"), F.col("quantity")).alias("subtotal"))


def flatten_orders(spark: SparkSession, folder: str) -> DataFrame:
    """One row per item of every storable order, with its list position."""
    return orders.explode_items(storable_placed(spark, folder, ["items"]))


def product_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Per product text over storable orders: item rows, quantity and revenue."""
    items = orders.explode_items(storable_placed(spark, folder, ["items"]))
    return (items.groupBy("product")
            .agg(F.count(F.lit(1)).alias("item_rows"),
                 F.sum(F.col("quantity").cast("long")).alias("quantity"),
                 F.sum(orders.subtotal(F.col("price"), F.col("quantity")))
                 .cast(orders.SUM_TYPE).alias("revenue")))


def order_hourly_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Per UTC hour of placement: orders, empty orders, items and revenue.

    Each order's revenue is folded inside its row, so items are never
    exploded."""
    per_order = storable_placed(spark, folder).select(
        utc_hour_start(F.col("placed_at")).alias("hour_start"),
        F.size("items").alias("_items"),
        orders.items_total(F.col("items"), orders.SUM_TYPE).alias("_revenue"))
    return (per_order.groupBy("hour_start")
            .agg(F.count(F.lit(1)).alias("orders"),
                 F.count_if(F.col("_items") == 0).alias("empty_orders"),
                 F.sum(F.col("_items").cast("long")).alias("items"),
                 F.sum("_revenue").cast(orders.SUM_TYPE).alias("revenue")))


def order_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Each stored order's total recomputed from its item rows."""
    return orders.order_totals(read_table(spark, folder, "order_header"),
                               read_table(spark, folder, "order_item_rows"))


def assemble_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Stored orders rebuilt as nested rows from their item rows."""
    return orders.assemble(read_table(spark, folder, "order_header"),
                           read_table(spark, folder, "order_item_rows"))


def assemble_stored_orders(spark: SparkSession, folder: str, buckets: int = 64) -> DataFrame:
    """Orders and items stored by order, then rebuilt as nested rows from there."""
    path = work_dir(spark, "stored_orders")
    name = f"stored_{uuid.uuid4().hex}"
    return orders.assemble(*orders.store_by_order(
        read_table(spark, folder, "order_header"),
        read_table(spark, folder, "order_item_rows"), path, name, buckets))


def check_foreign_key(spark: SparkSession, folder: str) -> DataFrame:
    """Item rows naming an order that is not stored."""
    return checks.foreign_key_orphans(
        read_table(spark, folder, "order_item_rows"),
        read_table(spark, folder, "order_header"), "order_id", "id").select("id", "order_id")


def check_primary_key(spark: SparkSession, folder: str) -> DataFrame:
    """Null or repeated primary keys across the stored tables."""
    tables = [("stock_trade", "id"), ("order_placed", "id"), ("order_header", "id"),
              ("order_item_rows", "id"), ("outbox_log", "id")]
    return checks.primary_key_report(
        [(name, read_table(spark, folder, name).select(key), key) for name, key in tables])


def outbox_events(spark: SparkSession, folder: str) -> DataFrame:
    """One row per outbox event."""
    return drop_copies(read_table(spark, folder, "outbox_log"), ["id"])


def order_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Every stored order classified against its items and outbox events."""
    return orders.reconcile(read_table(spark, folder, "order_header"),
                            read_table(spark, folder, "order_item_rows"),
                            outbox_events(spark, folder))


def outbox_unmatched_events(spark: SparkSession, folder: str) -> DataFrame:
    """Outbox events whose order id is null or names no stored order."""
    events = outbox_events(spark, folder)
    headers = read_table(spark, folder, "order_header").select(F.col("id").alias("_oid"))
    unmatched = events.join(headers, events["order_id"] == headers["_oid"], "left_anti")
    return unmatched.select(F.col("id").alias("outbox_id"), "order_id")


def stage_orders(placed_orders: DataFrame) -> DataFrame:
    """Placed orders with their total and failure reason (null when they can
    be stored)."""
    reason = F.when(orders.has_unpriced_item(F.col("items")), F.lit("item_missing_price_or_quantity"))
    return placed_orders.select(
        F.col("id").alias("order_id"), "items", "placed_at",
        F.when(reason.isNull(), orders.items_total(F.col("items"))).alias("total"),
        reason.alias("reason"))


def place_orders(spark: SparkSession, folder: str, out_dir: str | None = None,
                 run_id: str | None = None) -> DataFrame:
    """Store each placed order with its total, items and one outbox event,
    all or nothing per order.

    The unit of storage is one nested row per order in the order store.  A
    run reads the placed orders once and writes, in one job,
    ``runs/run=<id>/outcome=stored`` (the new orders, with their totals) and
    ``outcome=failed`` (orders with an item lacking a quantity or a price,
    with the reason), so a run commits as a whole and an order is stored
    whole or not at all.  The orders, order_items and outbox tables are
    projections of the stored rows, so they never disagree.  Order ids that
    an earlier run handled are skipped, so replaying stores nothing twice.
    Each call is a run of its own unless ``run_id`` names one to repeat.
    Returns the orders table (order_id, total, item_count).  To save into a
    relational database instead, pass the storable rows of ``stage_orders``
    to ``eventide.sinks.database.save_orders``.
    """
    base = out_dir or work_dir(spark, "place_orders")
    store_run(placed(spark, folder), base, run_id)
    return stored_orders(spark, base)


def store_run(placed_orders: DataFrame, base: str, run_id: str | None = None) -> None:
    """Store ``placed_orders`` (one row per order) in ``base`` as one run."""
    spark, runs = placed_orders.sparkSession, f"{base}/runs"
    staged = stage_orders(placed_orders)
    if has_batches(spark, runs):
        staged = staged.join(_runs(spark, base).select("order_id"),
                             on="order_id", how="left_anti")
    outcome = F.when(F.col("reason").isNull(), F.lit("stored")).otherwise(F.lit("failed"))
    write_once(staged.withColumn("outcome", outcome), f"{runs}/run={run_id or uuid.uuid4().hex}",
               partition_by=("outcome",))


def stored_tables(spark: SparkSession, base: str) -> DataFrame:
    """Per order id in any table of an order store: its rows in orders and in
    outbox, the totals they hold, and its items in list order."""
    item = F.struct("position", "product", "quantity", "price")
    nothing = lambda kind: F.lit(None).cast(kind)
    total, place = "decimal(31,2)", ("struct<position:int,product:string,quantity:int,"
                                     "price:decimal(18,2)>")
    rows = stored_orders(spark, base).select(
        "order_id", F.col("total").alias("order_total"), nothing(total).alias("event_total"),
        nothing(place).alias("item")) \
        .unionByName(stored_outbox(spark, base).select(
            "order_id", nothing(total).alias("order_total"), F.col("total").alias("event_total"),
            nothing(place).alias("item"))) \
        .unionByName(stored_items(spark, base).select(
            "order_id", nothing(total).alias("order_total"), nothing(total).alias("event_total"),
            item.cast(place).alias("item")))
    items = F.transform(F.array_sort(F.collect_list("item")),
                        lambda i: F.struct(i["product"].alias("product"),
                                           i["quantity"].alias("quantity"),
                                           i["price"].alias("price")))
    return rows.groupBy("order_id").agg(
        F.count("order_total").alias("order_rows"), F.count("event_total").alias("event_rows"),
        F.sum("order_total").cast(total).alias("order_total"),
        F.sum("event_total").cast(total).alias("event_total"), items.alias("items"))


def order_store_replay(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Place all orders once, twice over, and split over two runs, each way
    into a store of its own, and return what the three stores then hold."""
    base = out_dir or work_dir(spark, "order_store_replay")
    everything = placed(spark, folder)
    half = F.pmod(F.xxhash64("id"), F.lit(2))
    scenarios = {"once": [everything], "twice": [everything, everything],
                 "split": [everything.where(half == 0), everything.where(half == 1)]}
    for name, runs in scenarios.items():
        for run in runs:
            store_run(run, f"{base}/{name}")
    return reduce(DataFrame.unionByName, [
        stored_tables(spark, f"{base}/{name}").select(F.lit(name).alias("scenario"), "*")
        for name in scenarios])


def products_bought_together(spark: SparkSession, folder: str) -> DataFrame:
    """For every two products, how many storable orders contain both.

    An order counts once for two products however often it lists them; the
    first of the two comes first by code points."""
    names = F.array_sort(F.array_distinct(F.filter(
        F.transform("items", lambda i: i["product"]), lambda p: p.isNotNull())))
    firsts = storable_placed(spark, folder, ["items"]).select(names.alias("names")) \
        .where(F.size("names") > 1) \
        .select("names", F.posexplode("names").alias("at", "product_a"))
    return firsts.select("product_a", F.explode(F.slice(
        "names", F.col("at") + 2, F.size("names"))).alias("product_b")) \
        .groupBy("product_a", "product_b").agg(F.count("*").alias("orders"))


#: What a run writes, so that runs without rows can be read too.
RUN_SCHEMA = ("order_id string, items array<struct<product: string, quantity: int, "
              "price: decimal(18,2)>>, placed_at timestamp, total decimal(31,2), reason string, "
              "run string, outcome string")


def _runs(spark: SparkSession, base: str) -> DataFrame:
    return spark.read.schema(RUN_SCHEMA).parquet(f"{base}/runs")


def _stored(spark: SparkSession, base: str) -> DataFrame:
    return _runs(spark, base).where(F.col("outcome") == "stored")


def failed_orders(spark: SparkSession, base: str) -> DataFrame:
    """Orders a run could not store, with the reason."""
    return (_runs(spark, base).where(F.col("outcome") == "failed")
            .select("order_id", "placed_at", "reason"))


def stored_orders(spark: SparkSession, base: str) -> DataFrame:
    """The orders table of an order store."""
    return _stored(spark, base).select(
        "order_id", F.col("total").cast(orders.TOTAL_TYPE).alias("total"),
        F.size("items").alias("item_count"))


def stored_items(spark: SparkSession, base: str) -> DataFrame:
    """The order_items table of an order store."""
    return orders.explode_items(_stored(spark, base), id_col="order_id")


def stored_outbox(spark: SparkSession, base: str) -> DataFrame:
    """The outbox table of an order store: one (order_id, total) event per order."""
    return _stored(spark, base).select(
        "order_id", F.col("total").cast(orders.TOTAL_TYPE).alias("total"))


# DuckDB statements stating what the jobs above return (independent checks).

STORABLE_ORDERS_SQL = """
SELECT * FROM (SELECT DISTINCT * FROM order_placed) o
WHERE NOT coalesce(list_bool_or(list_transform(items, lambda x: x.quantity IS NULL OR x.price IS NULL)),
                   false)
"""

ITEM_SUBTOTAL_SQL = """
SELECT order_id, position, (it.price * it.quantity)::DECIMAL(29,2) AS subtotal
FROM (SELECT id AS order_id, unnest(items) AS it,
        unnest(generate_series(0, len(items) - 1))::INTEGER AS position
      FROM (SELECT DISTINCT * FROM order_placed) o) e
"""

FLATTEN_ORDERS_SQL = f"""
SELECT order_id, position, it.product AS product, it.quantity AS quantity, it.price AS price
FROM (SELECT id AS order_id, unnest(items) AS it,
        unnest(generate_series(0, len(items) - 1))::INTEGER AS position
      FROM ({STORABLE_ORDERS_SQL}) o) e
"""

PRODUCT_SALES_SQL = f"""
SELECT product, count(*) AS item_rows, sum(quantity)::BIGINT AS quantity,
  sum(price * quantity)::DECIMAL(38,2) AS revenue
FROM ({FLATTEN_ORDERS_SQL}) f GROUP BY product
"""

ORDER_HOURLY_REVENUE_SQL = f"""
SELECT date_trunc('hour', timezone('UTC', placed_at)) AS hour_start, count(*) AS orders,
  count(*) FILTER (WHERE len(items) = 0) AS empty_orders, sum(len(items))::BIGINT AS items,
  coalesce(sum(list_sum(list_transform(items, lambda x: x.price * x.quantity))), 0)::DECIMAL(38,2)
    AS revenue
FROM ({STORABLE_ORDERS_SQL}) o GROUP BY 1
"""

ORDER_TOTALS_SQL = """
SELECT h.id AS order_id, count(i.id) AS item_count,
  CASE WHEN count(i.id) = 0 THEN 0::DECIMAL(31,2)
       WHEN count(*) FILTER (WHERE i.id IS NOT NULL AND (i.price IS NULL OR i.quantity IS NULL)) > 0
       THEN NULL ELSE sum(i.price * i.quantity)::DECIMAL(31,2) END AS computed_total
FROM order_header h LEFT JOIN order_item_rows i ON i.order_id = h.id
GROUP BY h.id
"""

ASSEMBLE_ORDERS_SQL = """
SELECT h.id AS order_id,
  coalesce(list({'product': i.product, 'quantity': i.quantity, 'price': i.price} ORDER BY i.id)
           FILTER (WHERE i.id IS NOT NULL), []) AS items
FROM order_header h LEFT JOIN order_item_rows i ON i.order_id = h.id
GROUP BY h.id
"""

CHECK_FOREIGN_KEY_SQL = """
SELECT id, order_id FROM order_item_rows i
WHERE order_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM order_header h WHERE h.id = i.order_id)
"""

CHECK_PRIMARY_KEY_SQL = """
SELECT table_name, key_value, row_count FROM (
  SELECT 'stock_trade' AS table_name, id::VARCHAR AS key_value, count(*) AS row_count
    FROM stock_trade GROUP BY 2
  UNION ALL SELECT 'order_placed', id, count(*) FROM order_placed GROUP BY 2
  UNION ALL SELECT 'order_header', id, count(*) FROM order_header GROUP BY 2
  UNION ALL SELECT 'order_item_rows', id::VARCHAR, count(*) FROM order_item_rows GROUP BY 2
  UNION ALL SELECT 'outbox_log', id::VARCHAR, count(*) FROM outbox_log GROUP BY 2) k
WHERE key_value IS NULL OR row_count > 1
"""

ORDER_RECONCILIATION_SQL = f"""
WITH totals AS ({ORDER_TOTALS_SQL}),
events AS (SELECT DISTINCT * FROM outbox_log),
per AS (
  SELECT h.id AS order_id, h.total AS stored_total, t.computed_total,
    count(e.id) AS event_count,
    count(*) FILTER (WHERE e.id IS NOT NULL AND (e.total IS NULL OR e.total <> h.total))
      AS bad_events
  FROM order_header h JOIN totals t ON t.order_id = h.id
  LEFT JOIN events e ON e.order_id = h.id
  GROUP BY h.id, h.total, t.computed_total)
SELECT order_id, stored_total, computed_total, event_count,
  CASE WHEN event_count = 0 THEN 'no_event' WHEN event_count > 1 THEN 'extra_event'
       WHEN stored_total IS NULL OR computed_total IS NULL THEN 'total_unknown'
       WHEN stored_total <> computed_total THEN 'total_mismatch'
       WHEN bad_events > 0 THEN 'event_mismatch' ELSE 'ok' END AS status
FROM per
"""

OUTBOX_UNMATCHED_EVENTS_SQL = """
SELECT id AS outbox_id, order_id FROM (SELECT DISTINCT * FROM outbox_log) e
WHERE order_id IS NULL OR NOT EXISTS (SELECT 1 FROM order_header h WHERE h.id = e.order_id)
"""

PLACE_ORDERS_SQL = f"""
SELECT id AS order_id,
  coalesce(list_sum(list_transform(items, lambda x: x.price * x.quantity)), 0)::DECIMAL(31,2) AS total,
  len(items)::INTEGER AS item_count
FROM ({STORABLE_ORDERS_SQL}) o
"""

PRODUCTS_BOUGHT_TOGETHER_SQL = f"""
WITH p AS (SELECT DISTINCT id, it.product AS product
           FROM (SELECT id, unnest(items) AS it FROM ({STORABLE_ORDERS_SQL}) o) e
           WHERE it.product IS NOT NULL)
SELECT a.product AS product_a, b.product AS product_b, count(*) AS orders
FROM p a JOIN p b ON a.id = b.id AND a.product < b.product GROUP BY 1, 2
"""

ORDER_STORE_REPLAY_SQL = f"""
SELECT scenario, id AS order_id, 1::BIGINT AS order_rows, 1::BIGINT AS event_rows, total AS order_total,
  total AS event_total, items
FROM (SELECT id, items, coalesce(list_sum(list_transform(items, lambda x: x.price * x.quantity)), 0)
        ::DECIMAL(31,2) AS total FROM ({STORABLE_ORDERS_SQL}) o) t,
  (SELECT unnest(['once', 'twice', 'split']) AS scenario) s
"""
