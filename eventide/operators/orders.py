"""Orders with their items: subtotals, totals, flattening and nesting.

A placed order is one row with an ordered ``items`` array of
(product, quantity, price).  The order store keeps three tables: orders
(id, total), order_items (one row per item) and outbox (one event per order).
Money is exact decimal throughout: price DECIMAL(18,2) times an INT quantity
is DECIMAL(29,2); totals are stored as DECIMAL(31,2).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TOTAL_TYPE = "decimal(31,2)"
SUM_TYPE = "decimal(38,2)"
ITEM_TYPE = "array<struct<product:string,quantity:int,price:decimal(18,2)>>"


def subtotal(price: Column, quantity: Column) -> Column:
    """price * quantity, exact; null when either is null."""
    return price * quantity


def has_unpriced_item(items: Column) -> Column:
    """True when any item lacks a quantity or a price (the order can't be stored)."""
    return F.exists(items, lambda x: x["quantity"].isNull() | x["price"].isNull())


def storable(orders: DataFrame, items_col: str = "items") -> DataFrame:
    return orders.where(~has_unpriced_item(F.col(items_col)))


def items_total(items: Column, type_: str = TOTAL_TYPE) -> Column:
    """Sum of the items' subtotals folded inside the row; 0.00 when empty."""
    zero = F.lit(0).cast(type_)
    return F.aggregate(items, zero,
                       lambda acc, x: (acc + x["price"] * x["quantity"]).cast(type_))


def explode_items(orders: DataFrame, id_col: str = "id", items_col: str = "items",
                  keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per item: order_id, position (from 0) and the item's fields."""
    return (orders.select(F.col(id_col).alias("order_id"), *keep,
                          F.posexplode(items_col).alias("position", "_item"))
            .select("order_id", *keep, "position", "_item.product", "_item.quantity",
                    "_item.price"))


def item_aggregates(item_rows: DataFrame) -> DataFrame:
    """Per order_id: item_count, computed_total (null if any item lacks a
    price or quantity).  Rows with a null order_id belong to no order."""
    return (item_rows.where(F.col("order_id").isNotNull())
            .groupBy("order_id")
            .agg(F.count(F.lit(1)).alias("item_count"),
                 F.sum(subtotal(F.col("price"), F.col("quantity"))).alias("_sum"),
                 F.count_if(F.col("price").isNull() | F.col("quantity").isNull())
                 .alias("_unpriced"))
            .select("order_id", "item_count",
                    F.when(F.col("_unpriced") == 0, F.col("_sum").cast(TOTAL_TYPE))
                    .alias("computed_total")))


def order_totals(headers: DataFrame, item_rows: DataFrame) -> DataFrame:
    """One row per stored order: order_id, item_count and computed_total
    (0.00 when it has no items)."""
    agg = item_aggregates(item_rows)
    return (headers.select(F.col("id").alias("order_id"))
            .join(agg, on="order_id", how="left")
            .select("order_id",
                    F.coalesce("item_count", F.lit(0)).cast("long").alias("item_count"),
                    F.when(F.col("item_count").isNull(), F.lit(0).cast(TOTAL_TYPE))
                    .otherwise(F.col("computed_total")).alias("computed_total")))


def assemble(headers: DataFrame, item_rows: DataFrame) -> DataFrame:
    """Rebuild nested orders: one row per stored order with its items in
    item-id order; an order without items gets an empty list.

    Each order's list is built in one task (it is one output value); the
    null order_id group, which belongs to no order, is dropped first.
    """
    nested = (item_rows.where(F.col("order_id").isNotNull())
              .groupBy("order_id")
              .agg(F.array_sort(F.collect_list(F.struct(
                  "id", "product", "quantity", "price"))).alias("_items")))
    items = F.transform("_items", lambda x: F.struct(
        x["product"].alias("product"), x["quantity"].alias("quantity"),
        x["price"].alias("price")))
    return (headers.select(F.col("id").alias("order_id"))
            .join(nested, on="order_id", how="left")
            .select("order_id", F.coalesce(items, F.array().cast(ITEM_TYPE)).alias("items")))


def store_by_order(headers: DataFrame, item_rows: DataFrame, path: str, name: str,
                   buckets: int) -> tuple[DataFrame, DataFrame]:
    """Store orders and their items in matching buckets and return both tables.

    Rows of one order are then in buckets of the same number, so every later
    grouping by order and join of the two reads them where they are, without a
    shuffle.  The tables ``<name>_orders`` and ``<name>_items`` have their files
    below ``path``.  Choose ``buckets`` so that one fits a task's memory.
    """
    spark, tables = headers.sparkSession, []
    for df, key, kind in ((headers, "id", "orders"), (item_rows, "order_id", "items")):
        df.repartition(buckets, key).write.bucketBy(buckets, key).sortBy(key) \
            .option("path", f"{path}/{kind}").saveAsTable(f"{name}_{kind}")
        tables.append(spark.table(f"{name}_{kind}"))
    return tables[0], tables[1]


def event_aggregates(events: DataFrame) -> DataFrame:
    """Per order_id over distinct outbox events: count, null totals, extremes."""
    return (events.where(F.col("order_id").isNotNull())
            .groupBy("order_id")
            .agg(F.count(F.lit(1)).alias("event_count"),
                 F.count_if(F.col("total").isNull()).alias("_null_totals"),
                 F.min("total").alias("_min_total"), F.max("total").alias("_max_total")))


def reconcile(headers: DataFrame, item_rows: DataFrame, events: DataFrame) -> DataFrame:
    """Classify each stored order against its items and outbox events.

    status, first match wins: no_event, extra_event, total_unknown,
    total_mismatch, event_mismatch, ok.  Items and events are reduced to one
    row per order first, so the stored orders are joined twice, to two
    tables of at most one row per order.
    """
    items = item_aggregates(item_rows)
    ev = event_aggregates(events)
    stored = F.col("stored_total")
    out = (headers.select(F.col("id").alias("order_id"), F.col("total").alias("stored_total"))
           .join(items, on="order_id", how="left")
           .join(ev, on="order_id", how="left")
           .withColumn("event_count", F.coalesce("event_count", F.lit(0)).cast("long"))
           .withColumn("computed_total",
                       F.when(F.col("item_count").isNull(), F.lit(0).cast(TOTAL_TYPE))
                       .otherwise(F.col("computed_total"))))
    status = (F.when(F.col("event_count") == 0, "no_event")
              .when(F.col("event_count") > 1, "extra_event")
              .when(stored.isNull() | F.col("computed_total").isNull(), "total_unknown")
              .when(stored != F.col("computed_total"), "total_mismatch")
              .when((F.col("_null_totals") > 0) | (F.col("_min_total") != stored)
                    | (F.col("_max_total") != stored), "event_mismatch")
              .otherwise("ok"))
    return out.select("order_id", "stored_total",
                      F.col("computed_total").cast(TOTAL_TYPE).alias("computed_total"),
                      "event_count", status.alias("status"))
