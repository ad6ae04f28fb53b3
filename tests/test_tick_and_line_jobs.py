"""Trade-tick and order-line jobs against DuckDB statements of their results."""

from __future__ import annotations

import pytest

from eventide.plans import lines, ticks
from eventide.streaming import running_totals, window_totals
from tests.conftest import assert_same, data_dir

CASES = [
    (ticks.map_increment, ticks.MAP_INCREMENT_SQL),
    (ticks.map_parity, ticks.MAP_PARITY_SQL),
    (ticks.filter_even, ticks.FILTER_EVEN_SQL),
    (ticks.flat_map_numeric, ticks.FLAT_MAP_NUMERIC_SQL),
    (ticks.fan_out, ticks.FAN_OUT_SQL),
    (ticks.late_window_corrections, ticks.LATE_WINDOW_CORRECTIONS_SQL),
    (ticks.source_sequence, ticks.SOURCE_SEQUENCE_SQL),
    (ticks.symbol_window_totals, ticks.SYMBOL_WINDOW_TOTALS_SQL),
    (ticks.udaf_window, ticks.SYMBOL_WINDOW_TOTALS_SQL),
    (ticks.keyed_process, ticks.SYMBOL_RUNNING_TOTALS_SQL),
    (ticks.symbol_running_totals, ticks.SYMBOL_RUNNING_TOTALS_SQL),
    (ticks.watermark_event_time, ticks.WATERMARK_EVENT_TIME_SQL),
    (ticks.symbol_quantity_summary, ticks.SYMBOL_QUANTITY_SUMMARY_SQL),
    (ticks.udf_filter, ticks.UDF_FILTER_SQL),
    (lines.classify_order_lines, lines.CLASSIFY_ORDER_LINES_SQL),
    (lines.flat_map_suffix, lines.FLAT_MAP_SUFFIX_SQL),
    (lines.udtf_flat_map, lines.UDTF_FLAT_MAP_SQL),
    (ticks.udf_map, ticks.UDF_MAP_SQL),
    (running_totals.symbol_running_totals, ticks.SYMBOL_RUNNING_TOTALS_SQL),
    (window_totals.symbol_window_totals_stream, ticks.SYMBOL_WINDOW_TOTALS_STREAM_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES,
                         ids=[f"{c[0].__module__.split('.')[-1]}.{c[0].__name__}" for c in CASES])
def test_matches_statement(spark, folder, job, sql):
    assert_same(job(spark, data_dir(folder)), sql, data_dir(folder))
