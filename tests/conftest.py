"""Shared fixtures: a local session, the data folders and result comparison."""

from __future__ import annotations

import datetime as dt
import decimal
import os
import tempfile

import duckdb
import pytest
from pyspark.sql import SparkSession

PROJECT_TABLES = ["order_records", "order_lines", "trade_ticks", "stock_trade", "stock_count",
                  "login_events", "order_placed", "order_header", "order_item_rows",
                  "outbox_log", "nation"]


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def data_dir(name: str) -> str:
    return os.path.join(data_root(), name)


@pytest.fixture(scope="session")
def spark():
    session = (SparkSession.builder.master("local[4]").appName("eventide-tests")
               .config("spark.sql.shuffle.partitions", "8")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.ui.enabled", "false")
               .config("spark.sql.adaptive.enabled", "true")
               .getOrCreate())
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    yield session


@pytest.fixture
def scratch():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def _norm(v):
    if isinstance(v, (bytearray, memoryview)):
        return bytes(v)
    if isinstance(v, decimal.Decimal):
        return v.normalize() if v == v.to_integral_value() else v
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, list):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(_norm(x) for x in v.values())
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    return v


def rows_of(df) -> list[tuple]:
    return sorted((tuple(_norm(v) for v in r) for r in df.collect()), key=repr)


def duck_rows(sql: str, folder: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in PROJECT_TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.isdir(path):
            path = os.path.join(path, "*.parquet")
        elif not os.path.exists(path):
            continue
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    rows = sorted((tuple(_norm(v) for v in r) for r in cur.fetchall()), key=repr)
    return cols, rows


def assert_same(df, sql: str, folder: str) -> None:
    cols, expected = duck_rows(sql, folder)
    assert list(df.columns) == cols, (df.columns, cols)
    got = rows_of(df)
    assert len(got) == len(expected), (len(got), len(expected))
    diff = [(a, b) for a, b in zip(got, expected) if a != b]
    assert not diff, diff[:5]


def split_table(src_folder: str, name: str, order: list[str], parts: int, dest: str,
                copy_forward: int = 0, copy_back: int = 0) -> None:
    """Write table ``name`` as ``parts`` files in ``order`` order, oldest
    first (increasing modification times), so a file stream replays it in
    that many micro-batches.  ``copy_forward`` rows of the first part are
    delivered again in the last part; the last ``copy_back`` rows of each
    part are delivered again at the start of the next part."""
    import pyarrow as pa
    import pyarrow.parquet as pq

    table = pq.read_table(os.path.join(src_folder, f"{name}.parquet"))
    table = table.sort_by([(c, "ascending") for c in order])
    out = os.path.join(dest, f"{name}.parquet")
    os.makedirs(out, exist_ok=True)
    size = -(-table.num_rows // parts)
    chunks = [table.slice(i * size, size) for i in range(parts)]
    if copy_back:
        chunks = [chunks[0]] + [
            pa.concat_tables([prev.slice(max(0, prev.num_rows - copy_back)), cur])
            for prev, cur in zip(chunks, chunks[1:])]
    if copy_forward:
        chunks[-1] = pa.concat_tables([chunks[-1], chunks[0].slice(0, copy_forward)])
    for i, chunk in enumerate(chunks):
        path = os.path.join(out, f"part-{i:04d}.parquet")
        pq.write_table(chunk, path)
        os.utime(path, (1_700_000_000 + i * 10, 1_700_000_000 + i * 10))
