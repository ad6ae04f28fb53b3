"""Jobs over several tables or symbols, and the joins and groups behind them."""

from __future__ import annotations

import random

import pytest

from eventide.operators.asof import with_latest
from eventide.operators.groups import connected_groups
from eventide.plans import logins, market
from tests.conftest import assert_same, data_dir, duck_rows, rows_of


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", [
    (market.trades_with_latest_tick, market.TRADES_WITH_LATEST_TICK_SQL),
    (logins.linked_accounts, logins.LINKED_ACCOUNTS_SQL)], ids=["ticks", "accounts"])
def test_matches_statement(spark, folder, job, sql):
    assert_same(job(spark, data_dir(folder)), sql, data_dir(folder))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_correlations(spark, folder):
    got = {r[:2]: r[2] for r in rows_of(market.symbol_volume_correlation(spark, data_dir(folder)))}
    _, rows = duck_rows(market.SYMBOL_VOLUME_CORRELATION_SQL, data_dir(folder))
    assert got == {r[:2]: r[2] if r[2] is None else pytest.approx(r[2], abs=1e-9) for r in rows}


@pytest.mark.parametrize("width", [1, 7, 1000])
def test_latest_event_at_or_before(spark, width):
    rng = random.Random(width)
    events = [(rng.choice("aab") if rng.random() > 0.1 else None, rng.choice([None, *range(-50, 50)]), i)
              for i in range(60)]
    rows = [(i, rng.choice(["a", "b", "c", None]), rng.choice([None, *range(-60, 60)])) for i in range(200)]
    rows += rows[:3]
    found = with_latest(spark.createDataFrame(rows, "id int, key string, at long"), "key", "at",
                        spark.createDataFrame(events, "key string, at long, id int"), "key", "at", "id",
                        bucket_width=width)

    def latest(key, at):
        return max(((t, i) for k, t, i in events
                    if None not in (k, t, at) and k == key and t <= at), default=None)

    assert rows_of(found) == sorted(((*r, latest(*r[1:])) for r in rows), key=repr)


def test_groups_over_long_ways(spark):
    rng = random.Random(1)
    names = [f"m{i:03}" for i in rng.sample(range(200), 200)]
    rows = [(m, f"p{i + d}") for i, m in enumerate(names) for d in (0, 1) if i != 150 or d]
    rows += [("alone", "x"), (None, "p1"), ("m000", None), *rows[:5]]
    found = connected_groups(spark.createDataFrame(rows, "who string, place string"), "who", "place")
    want = {m: min(names[:150] if i < 150 else names[150:]) for i, m in enumerate(names)} | {"alone": "alone"}
    assert {r.who: r.group for r in found.collect()} == want
    assert found.count() == len(want)
