"""Jobs over login attempts (table ``login_events``).

The suspicious-login rule: per user, in (ts_ms, seq) order, three
consecutive attempts FAIL, FAIL, SUCCESS with the last less than ten minutes
after the first.  The match is suspicious when the success came from another
address than the second failure.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventide.operators.dedupe import drop_copies
from eventide.functions.time import from_epoch_ms, utc_day_of_ms
from eventide.operators import groups, patterns, sketches
from eventide.sources.tables import read_table

TABLE = "login_events"
LIMIT_MS = 10 * 60 * 1000
FAIL = "FAIL"
SUCCESS = "SUCCESS"


def logins(spark: SparkSession, folder: str) -> DataFrame:
    """One row per attempt."""
    return drop_copies(read_table(spark, folder, TABLE), ["seq"])


def linked_accounts(spark: SparkSession, folder: str) -> DataFrame:
    """The users who are connected, directly or through others, by successful
    logins from the same address, and the size of each such group."""
    used = read_table(spark, folder, TABLE).where(F.col("status") == SUCCESS).select("user_id", "ip")
    found = groups.connected_groups(used, "user_id", "ip")
    sizes = found.groupBy("group").agg(F.count("*").alias("group_users"))
    return found.join(sizes, "group") \
        .select("user_id", F.col("group").alias("group_id"), "group_users")


def login_steps() -> list[Column]:
    status = F.col("status")
    return [status == FAIL, status == FAIL, status == SUCCESS]


def fail_fail_success(events: DataFrame, bucket_ms: int = patterns.DEFAULT_BUCKET_MS,
                      limit_ms: int | None = None) -> DataFrame:
    """Every FAIL, FAIL, SUCCESS run per user, or those within ``limit_ms``;
    ``events`` holds one row per attempt."""
    m = patterns.consecutive_matches(
        events.where(F.col("user_id").isNotNull()), "user_id", "ts_ms", "seq",
        login_steps(), carry=["ip"], bucket_ms=bucket_ms, within_ms=limit_ms)
    found = m.select("user_id",
                    F.col("e1.seq").alias("first_seq"), F.col("e2.seq").alias("second_seq"),
                    F.col("e3.seq").alias("success_seq"),
                    (F.col("e3.ts_ms") - F.col("e1.ts_ms")).alias("span_ms"),
                    F.col("e2.ip").alias("second_ip"), F.col("e3.ip").alias("success_ip"),
                    F.col("e3.ts_ms").alias("success_ts_ms"))
    return found if limit_ms is None else within(found, limit_ms)


def describe_matches(matches: DataFrame) -> DataFrame:
    """Add ``suspicious`` (address changed; a null address counts as changed)
    and the alert or regular-login ``message``."""
    changed = (F.col("second_ip").isNull() | F.col("success_ip").isNull()
               | (F.col("second_ip") != F.col("success_ip")))
    message = F.when(changed, F.concat(
        F.lit("Suspicious login detected for "), F.col("user_id"),
        F.lit(" from new IP "), F.coalesce(F.col("success_ip"), F.lit("null")))
    ).otherwise(F.lit("Regular login sequence."))
    return matches.withColumn("suspicious", changed).withColumn("message", message)


def within(matches: DataFrame, limit_ms: int = LIMIT_MS) -> DataFrame:
    """Matches whose last event is less than ``limit_ms`` after the first."""
    return matches.where(F.col("span_ms") < limit_ms)


def suspicious_matches(spark: SparkSession, folder: str, limit_ms: int = LIMIT_MS) -> DataFrame:
    return describe_matches(fail_fail_success(logins(spark, folder), limit_ms=limit_ms))


def match_sequence(spark: SparkSession, folder: str) -> DataFrame:
    """Every FAIL, FAIL, SUCCESS run per user, with no time limit."""
    return fail_fail_success(logins(spark, folder)).select(
        "user_id", "first_seq", "second_seq", "success_seq", "span_ms")


def suspicious_logins(spark: SparkSession, folder: str, limit_ms: int = LIMIT_MS) -> DataFrame:
    """Matches within ten minutes, with the suspicious flag and message."""
    return suspicious_matches(spark, folder, limit_ms).select(
        "user_id", "first_seq", "second_seq", "success_seq", "suspicious", "message")


def login_matches_by_address(spark: SparkSession, folder: str) -> DataFrame:
    """Per address that ends a suspicious match: matches and distinct users."""
    return (suspicious_matches(spark, folder).where("suspicious")
            .groupBy(F.col("success_ip").alias("ip"))
            .agg(F.count(F.lit(1)).alias("matches"),
                 F.count_distinct("user_id").alias("users")))


def suspicious_login_daily_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Per UTC day of the success: matches, suspicious ones and users."""
    return (suspicious_matches(spark, folder)
            .groupBy(utc_day_of_ms(F.col("success_ts_ms")).alias("day"))
            .agg(F.count(F.lit(1)).alias("matches"),
                 F.count_if("suspicious").alias("suspicious"),
                 F.count_distinct("user_id").alias("users")))


def login_spray_by_address(spark: SparkSession, folder: str, span_ms: int = LIMIT_MS,
                           bucket_ms: int = 3_600_000) -> DataFrame:
    """Addresses by how many accounts they try: per address its failures, the
    users they name, the most users within ``span_ms`` and when that began.

    Time is cut into buckets, so that a busy address is spread over tasks; an
    attempt also counts in an earlier bucket when a span that starts there
    reaches it.  A user counts for every start from just after its last
    attempt (at most ``span_ms`` back) to this one.  So a running sum over
    those ranges gives the number of users at each start.
    """
    fails = drop_copies(read_table(spark, folder, TABLE), ["seq"],
                        ["user_id", "ip", "status", "ts_ms"]) \
        .where((F.col("status") == FAIL) & F.col("user_id").isNotNull() & F.col("ip").isNotNull())
    totals = fails.groupBy("ip", "user_id").agg(F.count("*").alias("failures")) \
        .groupBy("ip").agg(F.sum("failures").alias("failures"), F.count("*").alias("users"))
    bucket = lambda ms: F.floor(ms / bucket_ms)
    near = fails.select("ip", "user_id", "ts_ms", F.explode(F.sequence(
        bucket(F.col("ts_ms") - (span_ms - 1)), bucket(F.col("ts_ms")))).alias("bucket")) \
        .repartition("ip", "bucket")
    last = F.lag("ts_ms").over(Window.partitionBy("ip", "bucket", "user_id").orderBy("ts_ms"))
    first_start = F.greatest(last + 1, F.col("ts_ms") - (span_ms - 1), F.col("bucket") * bucket_ms)
    edge = lambda at, change, attempt: F.struct(
        at.alias("at"), F.lit(change).alias("change"), F.lit(attempt).alias("attempt"))
    edges = near.withColumn("from", first_start).select("ip", "bucket", F.inline(F.array(
        edge(F.col("from"), 1, False), edge(F.col("ts_ms"), 0, True),
        edge(F.col("ts_ms") + 1, -1, False))))
    # all changes at one time count together: the default frame ends with the row's last peer
    users = F.sum("change").over(Window.partitionBy("ip", "bucket").orderBy("at"))
    peaks = edges.withColumn("users", users) \
        .where(F.col("attempt") & (bucket(F.col("at")) == F.col("bucket"))) \
        .groupBy("ip").agg(F.max(F.struct("users", (-F.col("at")).alias("minus_at"))).alias("peak"))
    return totals.join(peaks, "ip").select(
        "ip", "failures", "users", F.col("peak.users").alias("peak_users"),
        from_epoch_ms(-F.col("peak.minus_at")).alias("peak_start"))


def login_daily_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    """Per user and UTC day: failures, successes, other outcomes and
    distinct addresses."""
    status = F.col("status")
    return (logins(spark, folder).where(F.col("user_id").isNotNull())
            .groupBy("user_id", utc_day_of_ms(F.col("ts_ms")).alias("day"))
            .agg(F.count_if(status == FAIL).alias("fails"),
                 F.count_if(status == SUCCESS).alias("successes"),
                 F.count_if(status.isNull() | ~status.isin(FAIL, SUCCESS)).alias("others"),
                 F.count_distinct("ip").alias("distinct_ips")))


def approx_distinct_users_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct users attempting a login per UTC day.

    Repeated deliveries repeat a user id, which a distinct count ignores, so
    the raw table is sketched without deduplication."""
    return (read_table(spark, folder, TABLE).where(F.col("user_id").isNotNull())
            .groupBy(utc_day_of_ms(F.col("ts_ms")).alias("day"))
            .agg(sketches.distinct_estimate(F.col("user_id")).alias("users_estimate")))


def approx_distinct_ips_per_user(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct addresses per user, successful or not."""
    return (read_table(spark, folder, TABLE).where(F.col("user_id").isNotNull())
            .groupBy("user_id")
            .agg(sketches.distinct_estimate(F.col("ip")).alias("ips_estimate")))


# DuckDB statements stating what the jobs above return (independent checks).

LOGIN_TRIPLES_SQL = """
WITH e AS (SELECT DISTINCT * FROM login_events WHERE user_id IS NOT NULL),
o AS (SELECT *, lag(status, 1) OVER w AS status2, lag(status, 2) OVER w AS status1,
        lag(seq, 1) OVER w AS seq2, lag(seq, 2) OVER w AS seq1, lag(ts_ms, 2) OVER w AS ts1,
        lag(ip, 1) OVER w AS ip2
      FROM e WINDOW w AS (PARTITION BY user_id ORDER BY ts_ms, seq))
SELECT user_id, seq1 AS first_seq, seq2 AS second_seq, seq AS success_seq,
  ts_ms - ts1 AS span_ms, ts_ms AS success_ts_ms, ip2 AS second_ip, ip AS success_ip,
  (ip2 IS NULL OR ip IS NULL OR ip2 <> ip) AS suspicious
FROM o WHERE status1 = 'FAIL' AND status2 = 'FAIL' AND status = 'SUCCESS'
"""

MATCH_SEQUENCE_SQL = f"""
SELECT user_id, first_seq, second_seq, success_seq, span_ms FROM ({LOGIN_TRIPLES_SQL}) m
"""

SUSPICIOUS_LOGINS_SQL = f"""
SELECT user_id, first_seq, second_seq, success_seq, suspicious,
  CASE WHEN suspicious THEN 'Suspicious login detected for ' || user_id || ' from new IP '
    || coalesce(success_ip, 'null') ELSE 'Regular login sequence.' END AS message
FROM ({LOGIN_TRIPLES_SQL}) m WHERE span_ms < 600000
"""

LOGIN_MATCHES_BY_ADDRESS_SQL = f"""
SELECT success_ip AS ip, count(*) AS matches, count(DISTINCT user_id) AS users
FROM ({LOGIN_TRIPLES_SQL}) m WHERE span_ms < 600000 AND suspicious GROUP BY success_ip
"""

SUSPICIOUS_LOGIN_DAILY_COUNTS_SQL = f"""
SELECT make_timestamp(success_ts_ms * 1000)::DATE AS day, count(*) AS matches,
  count(*) FILTER (WHERE suspicious) AS suspicious, count(DISTINCT user_id) AS users
FROM ({LOGIN_TRIPLES_SQL}) m WHERE span_ms < 600000 GROUP BY 1
"""

LOGIN_DAILY_OUTCOMES_SQL = """
SELECT user_id, make_timestamp(ts_ms * 1000)::DATE AS day,
  count(*) FILTER (WHERE status = 'FAIL') AS fails,
  count(*) FILTER (WHERE status = 'SUCCESS') AS successes,
  count(*) FILTER (WHERE status IS NULL OR status NOT IN ('FAIL', 'SUCCESS')) AS others,
  count(DISTINCT ip) AS distinct_ips
FROM (SELECT DISTINCT * FROM login_events WHERE user_id IS NOT NULL) e GROUP BY 1, 2
"""

DISTINCT_USERS_DAILY_SQL = """
SELECT make_timestamp(ts_ms * 1000)::DATE AS day, count(DISTINCT user_id) AS users_estimate
FROM login_events WHERE user_id IS NOT NULL GROUP BY 1
"""

DISTINCT_IPS_PER_USER_SQL = """
SELECT user_id, count(DISTINCT ip) AS ips_estimate
FROM login_events WHERE user_id IS NOT NULL GROUP BY 1
"""

LOGIN_SPRAY_BY_ADDRESS_SQL = """
WITH f AS (SELECT DISTINCT seq, user_id, ip, ts_ms FROM login_events
           WHERE status = 'FAIL' AND user_id IS NOT NULL AND ip IS NOT NULL),
spans AS (SELECT a.ip, a.ts_ms, count(DISTINCT b.user_id) AS users
          FROM (SELECT DISTINCT ip, ts_ms FROM f) a
          JOIN f b ON a.ip = b.ip AND b.ts_ms >= a.ts_ms AND b.ts_ms < a.ts_ms + 600000
          GROUP BY a.ip, a.ts_ms),
peaks AS (SELECT ip, max(users) AS peak_users FROM spans GROUP BY ip)
SELECT t.ip, t.failures, t.users, p.peak_users, make_timestamp(min(s.ts_ms) * 1000) AS peak_start
FROM (SELECT ip, count(*) AS failures, count(DISTINCT user_id) AS users FROM f GROUP BY ip) t
JOIN peaks p ON p.ip = t.ip JOIN spans s ON s.ip = t.ip AND s.users = p.peak_users
GROUP BY ALL
"""

#: Walks from every user to all they reach.
LINKED_ACCOUNTS_SQL = """
WITH RECURSIVE used AS (SELECT DISTINCT user_id, ip FROM login_events
  WHERE status = 'SUCCESS' AND user_id IS NOT NULL AND ip IS NOT NULL),
link AS (SELECT DISTINCT a.user_id AS a, b.user_id AS b FROM used a JOIN used b USING (ip)),
reached AS (SELECT a, b FROM link UNION
  SELECT r.a, l.b FROM reached r JOIN link l ON r.b = l.a)
SELECT a AS user_id, min(b) AS group_id, count(*) AS group_users FROM reached GROUP BY a
"""
