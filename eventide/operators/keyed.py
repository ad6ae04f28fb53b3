"""Keyed processing with user state: a function sees each key's rows in
order together with the state it left for that key, and returns output rows
and the new state.

``process(key, rows, state) -> (output, state)`` gets a pandas DataFrame of
one key's rows sorted by the order column and the key's previous state (a
tuple matching ``state_schema``, or ``None`` at first), and returns a pandas
DataFrame of output rows and the new state tuple.

Batch form: rows are hash-partitioned by key and sorted by (key, order)
within each task; one pandas pass per task walks the sorted Arrow batches,
calling ``process`` for each run of one key and carrying the state when a
key continues into the next batch, so a key's rows are never all held in
memory.  Stream form: ``applyInPandasWithState``, with the state kept in the
state store between micro-batches (rows of a key within a micro-batch are
sorted first; rows at or below the last order value seen are skipped as
repeated deliveries).

In both, one task works through all rows of a key.  Where states can be merged,
``keyed_process_merged`` cuts each key into buckets of the order column, which
run in parallel, so that a busy key takes as many tasks as it has buckets.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout
from pyspark.sql.types import StructField, StructType

Process = Callable[[object, pd.DataFrame, tuple | None], tuple[pd.DataFrame, tuple]]


def keyed_process_batch(df: DataFrame, key: str, order: str, process: Process,
                        output_schema: str) -> DataFrame:
    """Batch form (see the module notes).  ``key`` must not be null."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        current, state = None, None
        for pdf in batches:
            if pdf.empty:
                continue
            keys = pdf[key].to_numpy(object)
            starts = [0, *(np.flatnonzero(keys[1:] != keys[:-1]) + 1).tolist(), len(keys)]
            outputs = []
            for a, b in zip(starts, starts[1:]):
                k = keys[a]
                if k != current:
                    current, state = k, None
                out, state = process(k, pdf.iloc[a:b].reset_index(drop=True), state)
                if out is not None and len(out):
                    outputs.append(out)
            if outputs:
                yield pd.concat(outputs, ignore_index=True)

    return (df.where(F.col(key).isNotNull()).repartition(key)
            .sortWithinPartitions(key, order).mapInPandas(run, output_schema))


Merge = Callable[[tuple, tuple], tuple]
_BUCKET, _BEFORE = "_bucket", "_before_"


def _runs(pdf: pd.DataFrame, columns: list[str]) -> Iterator[tuple[tuple, pd.DataFrame]]:
    """The rows of each run of equal values in ``columns``, with these values."""
    values = [pdf[c].to_numpy(object) for c in columns]
    changes = np.zeros(max(len(pdf) - 1, 0), bool)
    for v in values:
        changes |= v[1:] != v[:-1]
    starts = [0, *(np.flatnonzero(changes) + 1).tolist(), len(pdf)]
    for a, b in zip(starts, starts[1:]):
        if b > a:
            yield tuple(v[a] for v in values), pdf.iloc[a:b].reset_index(drop=True)


def keyed_process_merged(df: DataFrame, key: str, order: str, process: Process, merge: Merge,
                         output_schema: str, state_schema: str,
                         bucket_width: int = 1 << 16) -> DataFrame:
    """Batch form for states that can be merged; gives the same rows.

    ``merge(earlier, later)`` must give the state that ``process`` leaves after
    both parts of a key's rows, from the states that it leaves after each part on
    its own.  Buckets span ``bucket_width`` values of ``order``:

    1. every bucket is processed from an empty state, which gives its own state;
    2. the states of a key, one per bucket, are merged in order;
    3. every bucket is processed again, from the state of all before it.

    So ``process`` runs twice on each row, and its output counts the second time.
    ``key`` must not be null.
    """
    state = StructType.fromDDL(state_schema).fields
    names, columns = [f.name for f in state], df.columns
    keyed = df.where(F.col(key).isNotNull()) \
        .withColumn(_BUCKET, F.floor(F.col(order) / bucket_width).cast("long"))
    bucket = [key, _BUCKET]
    schema = StructType([keyed.schema[key], keyed.schema[_BUCKET],
                         *[StructField(f.name, f.dataType) for f in state]])

    def own_states(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        current, left = None, None
        for pdf in batches:
            done = []
            for at, rows in _runs(pdf, bucket):
                if at != current:
                    if current is not None:
                        done.append((*current, *left))
                    current, left = at, None
                _, left = process(at[0], rows, left)
            yield pd.DataFrame(done, columns=[*bucket, *names])
        if current is not None:
            yield pd.DataFrame([(*current, *left)], columns=[*bucket, *names])

    def states_before(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        current, so_far = None, None
        for pdf in batches:
            before = []
            for at in pdf[[*bucket, *names]].itertuples(index=False, name=None):
                if at[0] != current:
                    current, so_far = at[0], None
                if so_far is not None:
                    before.append((*at[:2], *so_far))
                so_far = at[2:] if so_far is None else merge(so_far, at[2:])
            yield pd.DataFrame(before, columns=[*bucket, *names])

    def finish(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        current, left = None, None
        for pdf in batches:
            for at, rows in _runs(pdf, bucket):
                if at != current:
                    first = rows.iloc[0]
                    current = at
                    left = tuple(first[_BEFORE + n] for n in names) if first["_follows"] else None
                out, left = process(at[0], rows[columns], left)
                if out is not None and len(out):
                    yield out

    in_order = keyed.repartition(*bucket).sortWithinPartitions(*bucket, order)
    before = in_order.mapInPandas(own_states, schema) \
        .repartition(key).sortWithinPartitions(*bucket).mapInPandas(states_before, schema) \
        .withColumnsRenamed({n: _BEFORE + n for n in names}).withColumn("_follows", F.lit(True))
    return keyed.join(before, bucket, "left").fillna(False, ["_follows"]) \
        .repartition(*bucket).sortWithinPartitions(*bucket, order).mapInPandas(finish, output_schema)


def keyed_process_stream(df: DataFrame, key: str, order: str, process: Process,
                         output_schema: str, state_schema: str) -> DataFrame:
    """Stream form (see the module notes).  The state schema gets one more
    field, ``_last``, the greatest order value handled for the key."""
    def run(group_key: tuple, chunks: Iterator[pd.DataFrame],
            group_state: GroupState) -> Iterator[pd.DataFrame]:
        (k,) = group_key
        stored = group_state.get if group_state.exists else None
        state, last = (stored[:-1], stored[-1]) if stored else (None, None)
        rows = pd.concat(list(chunks), ignore_index=True).drop_duplicates(order)
        if last is not None:
            rows = rows[rows[order] > last]
        if rows.empty:
            return
        rows = rows.sort_values(order, ignore_index=True)
        out, state = process(k, rows, state)
        group_state.update((*state, int(rows[order].iloc[-1])))
        if out is not None and len(out):
            yield out

    return (df.where(F.col(key).isNotNull()).groupBy(key)
            .applyInPandasWithState(run, output_schema, f"{state_schema}, _last long",
                                    "append", GroupStateTimeout.NoTimeout))


def running_total(key, rows: pd.DataFrame, state: tuple | None):
    """A ``process`` function: the key's running total of ``quantity``
    (nulls count as 0) for every row, as (seq, symbol, total)."""
    base = state[0] if state else 0
    totals = rows["quantity"].fillna(0).astype("int64").cumsum() + base
    out = pd.DataFrame({"seq": rows["seq"].astype("int64"), "symbol": key, "total": totals})
    return out, (int(totals.iloc[-1]),)


def add_totals(earlier: tuple, later: tuple) -> tuple:
    """The ``merge`` function of ``running_total``."""
    return (earlier[0] + later[0],)
