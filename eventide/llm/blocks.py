"""Blocks of whole groups from a task's sorted stream of Arrow batches."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa


def _last_start(table: pa.Table, keys: Sequence[str]) -> int:
    """Where the last group of equal ``keys`` begins."""
    other = np.zeros(len(table), bool)
    for key in keys:
        values = table[key].to_numpy()
        other |= values != values[-1]
    before = np.flatnonzero(other)
    return int(before[-1]) + 1 if before.size else 0


def whole_groups(batches: Iterable[pa.RecordBatch], keys: Sequence[str], rows: int,
                 merge: Callable[[pa.Table], pa.Table] | None = None) -> Iterator[pa.Table]:
    """Tables of about ``rows`` rows that never cut a group of equal ``keys``.

    The batches must come sorted by ``keys``, which hold numbers.  ``merge``
    may combine rows and must keep the order of groups; it is what keeps a
    group with more rows than fit into memory small.
    """
    held, size, limit = [], 0, rows
    for batch in batches:
        held.append(batch)
        size += batch.num_rows
        if size < limit:
            continue
        table = pa.Table.from_batches(held)
        if merge is not None:
            table = merge(table)
        start = _last_start(table, keys)
        if start:
            yield table.slice(0, start)
            table = table.slice(start)
        held, size = table.combine_chunks().to_batches(), len(table)
        limit = max(rows, 2 * size)
    if size:
        table = pa.Table.from_batches(held)
        yield table if merge is None else merge(table)
