"""Login and source jobs against DuckDB statements of their results."""

from __future__ import annotations

import os
import random

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from eventide.plans import logins, sources
from eventide.streaming import logins as login_stream
from tests.conftest import assert_same, data_dir, duck_rows, rows_of

CASES = [
    (logins.match_sequence, logins.MATCH_SEQUENCE_SQL),
    (logins.suspicious_logins, logins.SUSPICIOUS_LOGINS_SQL),
    (logins.login_matches_by_address, logins.LOGIN_MATCHES_BY_ADDRESS_SQL),
    (logins.suspicious_login_daily_counts, logins.SUSPICIOUS_LOGIN_DAILY_COUNTS_SQL),
    (logins.login_spray_by_address, logins.LOGIN_SPRAY_BY_ADDRESS_SQL),
    (logins.login_daily_outcomes, logins.LOGIN_DAILY_OUTCOMES_SQL),
    (login_stream.suspicious_logins_stream, login_stream.SUSPICIOUS_LOGINS_STREAM_SQL),
    (sources.source_values, sources.SOURCE_VALUES_SQL),
    (sources.sql_select, sources.SQL_SELECT_SQL),
    (sources.sink_collect, sources.SINK_COLLECT_SQL),
    (sources.sink_print, sources.SINK_PRINT_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES,
                         ids=[f"{c[0].__module__.split('.')[-1]}.{c[0].__name__}" for c in CASES])
def test_matches_statement(spark, folder, job, sql):
    assert_same(job(spark, data_dir(folder)), sql, data_dir(folder))


def write_attempts(folder: str, attempts: list[tuple]) -> None:
    """``attempts`` as the login table of ``folder``."""
    columns = {"seq": pa.int64(), "user_id": pa.string(), "ip": pa.string(),
               "status": pa.string(), "ts_ms": pa.int64()}
    pq.write_table(pa.table({name: pa.array([a[i] for a in attempts], kind)
                             for i, (name, kind) in enumerate(columns.items())}),
                   os.path.join(folder, "login_events.parquet"))


@pytest.mark.parametrize("job,sql", [
    (logins.match_sequence, logins.MATCH_SEQUENCE_SQL),
    (logins.suspicious_logins, logins.SUSPICIOUS_LOGINS_SQL),
    (logins.login_matches_by_address, logins.LOGIN_MATCHES_BY_ADDRESS_SQL),
    (logins.suspicious_login_daily_counts, logins.SUSPICIOUS_LOGIN_DAILY_COUNTS_SQL),
], ids=lambda v: getattr(v, "__name__", ""))
def test_busy_user_among_odd_rows(spark, scratch, job, sql):
    """Made-up attempts: one user has most of them, gaps are short and long,
    users, addresses and statuses may be missing, and some rows come twice."""
    pick = random.Random(7)
    attempts, ts = [], 1_772_323_200_000
    for seq in range(4000):
        ts += pick.choice([0, 1, 20_000, 299_999, 300_000, 900_000])
        attempts.append((seq, pick.choice(["svc", "svc", "svc", "ann", "bob", "", None]),
                         pick.choice(["10.0.0.1", "10.0.0.2", "", None]),
                         pick.choice(["FAIL", "FAIL", "FAIL", "SUCCESS", "SUCCESS", "fail", None]),
                         ts))
    attempts += pick.sample(attempts, 300)
    write_attempts(scratch, attempts)
    assert_same(job(spark, scratch), sql, scratch)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_collection_positions(spark, folder):
    """Positions run 0..n-1 in seq order; repeated rows take adjacent positions."""
    got = rows_of(sources.source_collection(spark, data_dir(folder)))
    _, expected = duck_rows(sources.SOURCE_COLLECTION_SQL, data_dir(folder))
    assert sorted(r[0] for r in got) == list(range(len(expected)))
    by_pos = {r[0]: r[1:] for r in got}
    want = {r[0]: r[1:] for r in expected}
    assert by_pos == want


@pytest.mark.parametrize("job,sql,tolerance", [
    (logins.approx_distinct_users_daily, logins.DISTINCT_USERS_DAILY_SQL, 0.05),
    (logins.approx_distinct_ips_per_user, logins.DISTINCT_IPS_PER_USER_SQL, 0.05),
])
def test_distinct_estimates(spark, job, sql, tolerance):
    folder = data_dir("sf0.01")
    got = dict(rows_of(job(spark, folder)))
    _, exact = duck_rows(sql, folder)
    exact = dict(exact)
    assert got.keys() == exact.keys()
    for k, n in exact.items():
        if n <= 10:
            assert got[k] == n, (k, got[k], n)
        else:
            assert abs(got[k] - n) <= tolerance * n, (k, got[k], n)
