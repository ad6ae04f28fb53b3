"""Suspicious-login detection over the login stream.

Attempts whose time is below the greatest time of any earlier attempt are
dropped; equal times are kept.  Each step matches its own attempts together
with the last two of every user who tried within the time limit, so a match
may span steps.  The matcher splits busy users by time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventide.plans.logins import LIMIT_MS, describe_matches, fail_fail_success, within
from eventide.session import work_dir
from eventide.sinks.files import read_batches, write_batch
from eventide.sources.tables import stream_table
from eventide.streaming.ordered import PRIOR, handle_in_order, latest_time


def last_attempts(attempts: DataFrame, now_ms: int | None, limit_ms: int = LIMIT_MS) -> DataFrame:
    """Each user's last two attempts that a match ending after ``now_ms`` may hold."""
    newest = Window.partitionBy("user_id").orderBy(F.desc("ts_ms"), F.desc("seq"))
    return attempts.where(F.col("ts_ms") + limit_ms > F.lit(now_ms)) \
        .withColumn("_rank", F.row_number().over(newest)).where("_rank <= 2").drop("_rank")


def suspicious_logins_stream(spark: SparkSession, folder: str, out_dir: str | None = None,
                             max_files_per_trigger: int | None = None) -> DataFrame:
    """Handle the attempts that are new since the last run with ``out_dir``
    and return all matches so far."""
    base = out_dir or work_dir(spark, "suspicious_logins_stream")
    source = stream_table(spark, folder, "login_events", max_files_per_trigger) \
        .select("seq", "user_id", "ts_ms", "ip", "status")

    def match(attempts: DataFrame, step: int, previous: int | None) -> None:
        on_time = attempts.where(F.col("user_id").isNotNull()
                                 & ~F.coalesce(F.col("ts_ms") < F.col(PRIOR), F.lit(False))) \
            .drop(PRIOR)
        if previous is not None:
            on_time = on_time.unionByName(
                spark.read.parquet(f"{base}/last_attempts/batch_id={previous}"))
        write_batch(on_time, f"{base}/on_time", step)
        on_time = spark.read.parquet(f"{base}/on_time/batch_id={step}")
        found = describe_matches(within(fail_fail_success(on_time)))
        write_batch(found.select("user_id", "first_seq", "second_seq", "success_seq",
                                 "suspicious", "message"), f"{base}/matches", step)
        write_batch(last_attempts(on_time, latest_time(spark, base, step)),
                    f"{base}/last_attempts", step)

    handle_in_order(source, base, "seq", match, time="ts_ms")
    return read_batches(spark, f"{base}/matches")


# DuckDB statement stating what the stream returns (a check, not run by the
# job): attempts behind the watermark of earlier arrivals are dropped, then
# matched as in the batch job.
SUSPICIOUS_LOGINS_STREAM_SQL = """
WITH g AS (SELECT *, max(ts_ms) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
             AS prior FROM (SELECT DISTINCT * FROM login_events) t),
e AS (SELECT * FROM g WHERE user_id IS NOT NULL AND (prior IS NULL OR ts_ms >= prior)),
o AS (SELECT *, lag(status, 1) OVER w AS status2, lag(status, 2) OVER w AS status1,
        lag(seq, 1) OVER w AS seq2, lag(seq, 2) OVER w AS seq1, lag(ts_ms, 2) OVER w AS ts1,
        lag(ip, 1) OVER w AS ip2
      FROM e WINDOW w AS (PARTITION BY user_id ORDER BY ts_ms, seq)),
m AS (SELECT user_id, seq1, seq2, seq, ip,
        (ip2 IS NULL OR ip IS NULL OR ip2 <> ip) AS suspicious
      FROM o WHERE status1 = 'FAIL' AND status2 = 'FAIL' AND status = 'SUCCESS'
        AND ts_ms - ts1 < 600000)
SELECT user_id, seq1 AS first_seq, seq2 AS second_seq, seq AS success_seq, suspicious,
  CASE WHEN suspicious THEN 'Suspicious login detected for ' || user_id || ' from new IP '
    || coalesce(ip, 'null') ELSE 'Regular login sequence.' END AS message
FROM m
"""
