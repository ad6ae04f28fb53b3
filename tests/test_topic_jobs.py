"""Order-topic jobs against DuckDB statements of their results."""

from __future__ import annotations

import pytest

from eventide.plans import topic
from tests.conftest import assert_same, data_dir

CASES = [
    (topic.decode_records, topic.DECODE_RECORDS_SQL),
    (topic.encode_records, topic.ENCODE_RECORDS_SQL),
    (topic.filter_high_value, topic.FILTER_HIGH_VALUE_SQL),
    (topic.high_value_records, topic.HIGH_VALUE_ORDERS_SQL),
    (topic.region_amount_summary, topic.REGION_AMOUNT_SUMMARY_SQL),
    (topic.region_hourly_high_value, topic.REGION_HOURLY_HIGH_VALUE_SQL),
    (topic.approx_top_regions, topic.TOP_REGIONS_SQL),
    (topic.topic_partition_health, topic.TOPIC_PARTITION_HEALTH_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_statement(spark, folder, job, sql):
    assert_same(job(spark, data_dir(folder)), sql, data_dir(folder))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_quantiles_within_rank_error(spark, folder):
    """Each quantile is an amount of its group with rank error at most 1%."""
    from tests.conftest import duck_rows

    got = {r.key_text: r for r in topic.approx_amount_quantiles_by_region(
        spark, data_dir(folder)).collect()}
    _, rows = duck_rows(f"SELECT key_text, amount FROM ({topic.DECODED_RECORDS_SQL}) d "
                        "WHERE error IS NULL", data_dir(folder))
    groups: dict = {}
    for key, amount in rows:
        groups.setdefault(key, []).append(amount)
    assert set(got) == set(groups)
    for key, amounts in groups.items():
        n = len(amounts)
        assert got[key].records == n
        for p, v in ((0.5, got[key].p50), (0.9, got[key].p90), (0.99, got[key].p99)):
            assert v in amounts
            assert sum(a <= v for a in amounts) >= (p - 0.01) * n
            assert sum(a >= v for a in amounts) >= (1 - p - 0.01) * n
