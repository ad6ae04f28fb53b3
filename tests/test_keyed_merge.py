"""Keyed processing of one key by many tasks.  All rows are made up."""

import random

import pandas as pd
import pytest
from pyspark.sql import functions as F

from eventide.operators import keyed

OUT = "seq long, k string, streak int, task int"


def streaks(key, rows, state):
    """How many rows in a row failed, up to each row; the state is (whole part
    failed, streak at its end)."""
    from pyspark import TaskContext

    whole, streak = state or (True, 0)
    found = []
    for seq, failed in zip(rows["seq"], rows["failed"]):
        streak = streak + 1 if failed else 0
        whole = bool(whole and failed)
        found.append((seq, key, streak, TaskContext.get().partitionId()))
    return pd.DataFrame(found, columns=["seq", "k", "streak", "task"]), (whole, streak)


def join_streaks(earlier, later):
    return (earlier[0] and later[0], later[1] + earlier[1] * bool(later[0]))


@pytest.mark.parametrize("batch", ["10000", "3"])
def test_a_busy_key_uses_many_tasks_and_gives_the_same_rows(spark, batch):
    rng = random.Random(2)
    rows = [(i, "busy" if rng.random() < .4 else rng.choice([f"k{j}" for j in range(9)] + [None]),
             rng.random() < .8) for i in range(-30, 900)]
    df = spark.createDataFrame(rows, "seq long, k string, failed boolean").repartition(5)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", batch)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        merged = keyed.keyed_process_merged(df, "k", "seq", streaks, join_streaks, OUT,
                                            "whole boolean, streak int", bucket_width=16).collect()
        alone = keyed.keyed_process_batch(df, "k", "seq", streaks, OUT).collect()
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert sorted(r[:3] for r in merged) == sorted(r[:3] for r in alone)
    assert len({r.task for r in merged if r.k == "busy"}) > 4
    assert len({r.task for r in alone if r.k == "busy"}) == 1
    none = df.where(F.lit(False))
    assert keyed.keyed_process_merged(none, "k", "seq", streaks, join_streaks, OUT,
                                      "whole boolean, streak int").collect() == []
