"""The streaming source and sink with formats of their own.  All rows are made up."""

import json
import time

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from eventide.sinks.committed import CommittedLines, committed_lines
from eventide.sinks.files import read_batches, write_batch
from eventide.sources.paced import PacedIds, PacedReader


class Brittle(CommittedLines):
    """Fails at the record whose id is 13."""

    @classmethod
    def name(cls):
        return "brittle_lines"

    @staticmethod
    def line(row):
        if row.id == 13:
            raise ValueError("unlucky")
        return f"{row.id}:{row.name}"


def _drain(df, kind, path, checkpoint):
    query = df.writeStream.format(kind).option("path", path) \
        .option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()


def _add(spark, ids, folder):
    spark.createDataFrame([(i, None if i % 5 == 0 else f"näme {i}") for i in ids],
                          "id long, name string").repartition(3).write.mode("append").parquet(folder)


def test_records_become_visible_once(spark, scratch):
    spark.dataSource.register(CommittedLines)
    source, out = f"{scratch}/in", f"{scratch}/out"
    assert committed_lines(spark, out).count() == 0
    for ids in (range(10), range(10, 12)):
        _add(spark, ids, source)
        _drain(spark.readStream.schema("id long, name string").parquet(source),
               "committed_lines", out, f"{scratch}/c")
    # a second checkpoint repeats micro-batch 0, which is already there
    _drain(spark.readStream.schema("id long, name string").parquet(source),
           "committed_lines", out, f"{scratch}/c2")
    got = sorted((json.loads(r.value) for r in committed_lines(spark, out).collect()),
                 key=lambda r: r["id"])
    assert got == [{"id": i, "name": None if i % 5 == 0 else f"näme {i}"} for i in range(12)]


def test_a_failed_task_leaves_nothing_visible(spark, scratch):
    spark.dataSource.register(Brittle)
    source, out = f"{scratch}/in", f"{scratch}/out"
    _add(spark, [1, 2], source)
    stream = spark.readStream.schema("id long, name string").parquet(source)
    _drain(stream, "brittle_lines", out, f"{scratch}/c")
    _add(spark, range(10, 20), source)
    with pytest.raises(StreamingQueryException):
        _drain(stream, "brittle_lines", out, f"{scratch}/c")
    assert sorted(r.value for r in committed_lines(spark, out).collect()) == ["1:näme 1", "2:näme 2"]


def test_paced_ids_go_on_after_a_stop(spark, scratch):
    spark.dataSource.register(PacedIds)
    started = time.time()

    def run_until(count, per_second):
        ids = spark.readStream.format("paced_ids").option("last", 40).option("numPartitions", 2) \
            .option("rowsPerSecond", per_second).option("startedAt", started).load()
        query = ids.writeStream.foreachBatch(lambda df, n: write_batch(df, f"{scratch}/ids", n) and None) \
            .option("checkpointLocation", f"{scratch}/c").start()
        try:
            end = time.time() + 60
            while time.time() < end:
                query.awaitTermination(0.2)
                done = [p for p in query.recentProgress if p.numInputRows]
                if done and read_batches(spark, f"{scratch}/ids").count() >= count:
                    return
        finally:
            query.stop()

    run_until(1, 2)
    assert 1 <= read_batches(spark, f"{scratch}/ids").count() < 40
    run_until(40, 1000)
    got = read_batches(spark, f"{scratch}/ids").agg(F.sort_array(F.collect_list("id"))).first()[0]
    assert got == list(range(1, 41))


def test_pace_and_bounds():
    reader = PacedReader({"first": "5", "last": "9", "rowsPerSecond": "2",
                          "startedAt": str(time.time() - 1.2), "numPartitions": "3"})
    assert reader.latestOffset() == {"next": 7}
    spans = reader.partitions({"next": 5}, {"next": 10})
    assert [i for s in spans for (i,) in reader.read(s)] == [5, 6, 7, 8, 9]
    assert reader.partitions({"next": 7}, {"next": 7}) == []
    empty = PacedReader({"first": "5", "last": "4", "startedAt": "0"})
    assert empty.latestOffset() == empty.initialOffset()
