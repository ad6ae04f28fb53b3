"""Physical-plan checks: batch jobs stay in the JVM and scans are pruned."""

from __future__ import annotations

import re

import pytest

from eventide.plans import lines, logins, market, order_store, sources, ticks, topic, trade_log
from tests.conftest import data_dir

PYTHON_NODES = ("ArrowEvalPython", "BatchEvalPython", "MapInPandas", "FlatMapGroupsInPandas",
                "PythonUDF", "AggregateInPandas")

JVM_JOBS = [
    topic.decode_records, topic.encode_records, topic.filter_high_value,
    topic.region_amount_summary, topic.region_hourly_high_value, topic.topic_partition_health,
    topic.approx_amount_quantiles_by_region, topic.approx_top_regions,
    lines.flat_map_suffix, ticks.map_increment, ticks.map_parity, ticks.filter_even,
    ticks.flat_map_numeric, ticks.symbol_window_totals, ticks.symbol_running_totals,
    ticks.watermark_event_time, ticks.symbol_quantity_summary, ticks.late_window_corrections,
    logins.login_spray_by_address, order_store.products_bought_together, logins.match_sequence,
    market.trades_with_latest_tick, market.symbol_volume_correlation,
    logins.suspicious_logins, logins.login_daily_outcomes, logins.approx_distinct_users_daily,
    sources.source_collection, trade_log.trade_counts, trade_log.read_model_drift,
    order_store.item_subtotal, order_store.flatten_orders, order_store.order_hourly_revenue,
    order_store.order_totals, order_store.assemble_orders, order_store.order_reconciliation,
    order_store.check_foreign_key, order_store.check_primary_key,
]


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", JVM_JOBS, ids=[j.__name__ for j in JVM_JOBS])
def test_no_python_stage(spark, job):
    plan = plan_of(job(spark, data_dir("sf0.01")))
    assert not [n for n in PYTHON_NODES if n in plan]


@pytest.mark.parametrize("job,table_columns", [
    (topic.region_amount_summary, {"key", "value", "partition", "offset"}),
    (ticks.map_increment, {"seq", "quantity"}),
    (topic.approx_top_regions, {"key", "partition", "offset"}),
    (order_store.order_totals, {"id", "order_id", "quantity", "price"}),
    (trade_log.table_select, {"id", "stock_symbol", "amount"}),
])
def test_scans_are_pruned(spark, job, table_columns):
    plan = plan_of(job(spark, data_dir("sf0.01")))
    read = set()
    for schema in re.findall(r"ReadSchema: struct<(.*?)>(?:,|\s|$)", plan):
        read |= set(re.findall(r"(?:^|,)(\w+):", schema))
    assert read <= table_columns, read - table_columns


@pytest.mark.parametrize("job", [ticks.watermark_event_time, ticks.symbol_quantity_summary,
                                 topic.topic_partition_health], ids=lambda j: j.__name__)
def test_one_shuffle_of_whole_rows(spark, job):
    """Dropping copies and the ordered scan share a shuffle; besides it only
    summaries move."""
    plan = plan_of(job(spark, data_dir("sf0.01")))
    assert plan.count("REPARTITION_BY_COL") == 1
    wide = [line for line in plan.splitlines() if "Exchange hashpartitioning" in line
            and "REPARTITION_BY_COL" not in line and re.search(r"seq#|offset#", line)]
    assert not wide, wide


def test_attempts_are_matched_after_one_shuffle(spark):
    """Without busy users, attempts move once to be matched, and only with the
    columns that the result needs."""
    job = logins.match_sequence(spark, data_dir("sf0.01"))
    job.collect()
    plan = plan_of(job).split("== Initial Plan ==")[0]
    (by_user,) = re.findall(r"Exchange hashpartitioning\(_key.*\n.*", plan)
    assert "ip#" not in by_user


@pytest.mark.parametrize("job", [logins.login_matches_by_address, logins.suspicious_logins],
                         ids=lambda j: j.__name__)
def test_matches_within_a_limit_take_one_pass(spark, job):
    """Attempts are read once, lose their copies, and move once to be matched."""
    plan = plan_of(job(spark, data_dir("sf0.01")))
    assert plan.count("FileScan") == 1
    assert len(re.findall(r"Exchange hashpartitioning\([^)]*seq#", plan)) == 1
    assert len(re.findall(r"Exchange hashpartitioning\(_key", plan)) == 1


def test_matching_moves_no_more_columns_than_it_needs(spark):
    """Besides the attempt, its user's bucket and the steps it satisfies."""
    job = logins.suspicious_logins(spark, data_dir("sf0.01"))
    plan = spark._jvm.PythonSQLUtils.explainString(job._jdf.queryExecution(), "formatted")
    (moved,) = re.findall(
        r"Exchange\nInput \[\d+\]: \[(.*)\]\nArguments: hashpartitioning\(_key", plan)
    assert set(re.findall(r"(\w+)#", moved)) == {
        "_key", "_b", "_s0", "_s1", "_s2", "ip", "seq", "ts_ms"}


def test_filters_reach_the_scan(spark):
    plan = plan_of(order_store.check_foreign_key(spark, data_dir("sf0.01")))
    assert "PushedFilters: [IsNotNull(order_id)]" in plan


def test_handled_ranges_reach_the_scan(spark):
    from eventide.sources.incremental import outside

    trades = spark.read.parquet(f"{data_dir('sf0.01')}/stock_trade.parquet")
    plan = plan_of(outside(trades, "id", [(0, 2999)])).replace(" ", "")
    assert "Or(LessThan(id,0),GreaterThan(id,2999))" in plan
