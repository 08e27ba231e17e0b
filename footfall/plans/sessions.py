"""Build session-level tables and label hits with their session IDs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.functions.clock import HOUR_MS, utc_date
from footfall.functions.statuses import is_failure, is_success
from footfall.operators.capped_sessions import sessionize_with_cap
from footfall.operators.sequence import with_next_page
from footfall.operators.sessions import (
    SESSION_KEYS,
    SESSION_GAP_MS,
    join_events_to_sessions,
    add_session_columns,
    add_session_columns_to_spans,
    sessionize,
    sessions_cte,
)
from footfall.sources.requests import REQUEST_HITS_CTE, read_hits, read_requests
from footfall.storage.scratch import output_path, write_and_read


def url_counts(hits: DataFrame) -> DataFrame:
    """Count hits per session and full URL. Unlike a map per session, one row per URL scales to any session size."""
    return (
        add_session_columns(hits)
        .groupBy(*SESSION_KEYS, "url")
        .agg(F.count("*").alias("hit_count"), F.min("time_ms").alias("first_ms"))
    )


def compute_session_sizes(hits: DataFrame) -> DataFrame:
    """Return one row per session with its start time, duration, hit count and distinct URL count."""
    return (
        add_session_columns(hits)
        .groupBy(*SESSION_KEYS)
        .agg(
            F.min("time_ms").alias("start_ms"),
            (F.max("time_ms") - F.min("time_ms")).alias("duration_ms"),
            F.count("*").alias("hit_count"),
            F.count_distinct("url").alias("unique_url_count"),
        )
    )


def build_session_facts(hits: DataFrame) -> DataFrame:
    """Build one row per session: time range, hit, URL and user agent counts, entry and exit URLs, and bytes sent."""
    # Grouping sets give the distinct URLs and the distinct user agents of each session in one shuffle.
    grouped = (
        add_session_columns(hits)
        .groupingSets(
            [[*SESSION_KEYS, "url"], [*SESSION_KEYS, "user_agent"]],
            *SESSION_KEYS,
            "url",
            "user_agent",
        )
        .agg(
            F.min("ts").alias("first_ts"),
            F.max("ts").alias("last_ts"),
            F.count("*").alias("hits"),
            F.sum("sent_bytes").alias("bytes"),
        )
    )
    is_url_group = F.isnotnull("url")
    start = F.unix_millis(F.min("first_ts"))
    end = F.unix_millis(F.max("last_ts"))
    return grouped.groupBy(*SESSION_KEYS).agg(
        utc_date(start).alias("session_date"),
        start.alias("start_ms"),
        end.alias("end_ms"),
        (end - start).alias("duration_ms"),
        F.sum(F.when(is_url_group, F.col("hits"))).alias("hit_count"),
        F.count("url").alias("unique_url_count"),
        F.min(F.when(is_url_group, F.struct("first_ts", "url")))["url"].alias(
            "entry_url"
        ),
        F.max(F.when(is_url_group, F.struct("last_ts", "url")))["url"].alias(
            "exit_url"
        ),
        F.count("user_agent").alias("agent_count"),
        F.zeroifnull(F.sum(F.when(is_url_group, F.col("bytes")))).alias("sent_bytes"),
    )


def sessionize_by_user_agent(hits: DataFrame) -> DataFrame:
    """Sessionize by client IP and user agent, adding the enclosing IP-level session as ``ip_session_id``."""
    agent_sessions = sessionize(
        hits.fillna({"user_agent": "-"}), keys=("client_ip", "user_agent")
    )
    return add_session_columns_to_spans(
        agent_sessions.withColumnRenamed("session_id", "own_id")
    ).select(
        "client_ip",
        "user_agent",
        F.col("own_id").alias("session_id"),
        "start_ms",
        "duration_ms",
        "hit_count",
        F.col("session_id").alias("ip_session_id"),
    )


def find_sessions_with_failures(requests: DataFrame) -> DataFrame:
    """Return sessions with a failed request during the session or within one gap after its last hit."""
    failures = requests.filter(is_failure()).select(
        "client_ip", "time_ms", "elb_status_code"
    )
    is_during_session = F.col("time_ms") <= F.col("end_ms")
    return (
        join_events_to_sessions(
            failures, sessionize(requests.filter(is_success())), grace_ms=SESSION_GAP_MS
        )
        .groupBy("client_ip", "start_ms", "end_ms")
        .agg(
            F.count_if(is_during_session).alias("failures_during"),
            F.count_if(~is_during_session).alias("failures_after"),
            F.max(F.struct("time_ms", "elb_status_code"))["elb_status_code"].alias(
                "last_elb_status"
            ),
        )
    )


def sample_clients(df: DataFrame, fraction: float, seed: int = 0) -> DataFrame:
    """Deterministically sample a ``fraction`` of clients by hashing ``client_ip``, keeping all of their rows."""
    normalized_hash = (
        F.shiftrightunsigned(F.xxhash64(F.lit(seed), "client_ip"), 11) / 2**53
    )
    return df.filter(normalized_hash < fraction)


def assign_session_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label every hit with its session ID and the gap since the client's previous hit."""
    is_session_start = (F.col("step_no") == 1).alias("opens_session")
    hits = with_next_page(read_hits(spark, data_dir))
    return hits.select(
        "client_ip",
        "hit_no",
        "time_ms",
        "url",
        "gap_ms",
        is_session_start,
        "session_id",
    )


def session_url_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the hits of each distinct URL in each session."""
    return url_counts(read_hits(spark, data_dir))


def session_fact_table(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the session fact table that analysts query."""
    return write_and_read(
        build_session_facts(read_hits(spark, data_dir)), output_path(spark, output)
    )


def sessions_by_ip_and_agent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize by client IP and user agent to distinguish visitors behind a shared gateway."""
    return sessionize_by_user_agent(read_hits(spark, data_dir))


def sessions_with_max_length(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cap sessions at one hour, so that crawlers and gateways can't produce unbounded sessions."""
    return sessionize_with_cap(read_hits(spark, data_dir), HOUR_MS).drop("duration_ms")


def failed_requests_in_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the sessions that contained or ended with a failed request."""
    return find_sessions_with_failures(read_requests(spark, data_dir))


def sample_whole_clients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize a 10% sample of clients. Unlike row-level sampling, this keeps sessions intact."""
    sessions = sessionize(sample_clients(read_hits(spark, data_dir), fraction=0.1))
    return sessions.select(*SESSION_KEYS, "start_ms", "duration_ms", "hit_count")


REQUEST_SESSIONS_CTE = f"""{REQUEST_HITS_CTE}, {sessions_cte("request_hits", order="ts, url")},
steps AS (
    SELECT *, lead(page) OVER visit AS next_page, lead(time_ms) OVER visit - time_ms AS dwell_ms
    FROM session_hits WINDOW visit AS (PARTITION BY client_ip, session_id ORDER BY hit_no)),
facts AS (
    SELECT * FROM sessions JOIN (
        SELECT client_ip, session_id, count(DISTINCT url) AS unique_url_count,
               arg_min(url, hit_no) AS entry_url, arg_max(url, hit_no) AS exit_url,
               count(DISTINCT user_agent) AS agent_count,
               CAST(coalesce(sum(sent_bytes), 0) AS BIGINT) AS sent_bytes
        FROM session_hits GROUP BY client_ip, session_id) USING (client_ip, session_id))"""

ASSIGN_SESSION_IDS_SQL = f"""
WITH {REQUEST_SESSIONS_CTE}
SELECT client_ip, hit_no, time_ms, url, gap_ms, coalesce(gap_ms > 900000, true) AS opens_session, session_id
FROM session_hits"""

SESSION_URL_COUNTS_SQL = f"""
WITH {REQUEST_SESSIONS_CTE}
SELECT client_ip, session_id, url, count(*) AS hit_count, min(time_ms) AS first_ms
FROM session_hits GROUP BY ALL"""

SESSION_FACT_TABLE_SQL = f"WITH {REQUEST_SESSIONS_CTE} SELECT * FROM facts"

SESSIONS_BY_IP_AND_AGENT_SQL = f"""
WITH {REQUEST_SESSIONS_CTE},
visitors AS (
    SELECT client_ip, coalesce(user_agent, '-') AS user_agent, time_ms, session_id AS ip_session_id
    FROM session_hits),
{sessions_cte("visitors", "visit", keys="client_ip, user_agent")}
SELECT client_ip, user_agent, session_id, min(time_ms) AS start_ms, max(time_ms) - min(time_ms) AS duration_ms,
       count(*) AS hit_count, ip_session_id
FROM visit_hits GROUP BY ALL"""

SESSIONS_WITH_MAX_LENGTH_SQL = f"""
WITH RECURSIVE {REQUEST_SESSIONS_CTE},
openings (client_ip, session_id, start_ms, opened_by) AS (
    SELECT client_ip, session_id, start_ms, if(session_id = 0, 'first', 'gap') FROM sessions
    UNION ALL
    SELECT client_ip, session_id, min(time_ms), 'length'
    FROM openings JOIN session_hits USING (client_ip, session_id)
    WHERE time_ms > start_ms + 3600000 GROUP BY client_ip, session_id)
SELECT client_ip, row_number() OVER (PARTITION BY client_ip ORDER BY start_ms) - 1 AS session_id, start_ms,
       max(time_ms) AS end_ms, count(*) AS hit_count, opened_by
FROM openings JOIN session_hits USING (client_ip, session_id)
WHERE time_ms BETWEEN start_ms AND start_ms + 3600000 GROUP BY client_ip, start_ms, opened_by"""

FAILED_REQUESTS_IN_SESSIONS_SQL = f"""
WITH {REQUEST_SESSIONS_CTE}
SELECT client_ip, start_ms, end_ms, count(*) FILTER (time_ms <= end_ms) AS failures_during,
       count(*) FILTER (time_ms > end_ms) AS failures_after,
       last(elb_status_code ORDER BY time_ms, elb_status_code) AS last_elb_status
FROM sessions JOIN timed USING (client_ip)
WHERE greatest(elb_status_code, backend_status_code) >= 400 AND time_ms BETWEEN start_ms AND end_ms + 900000
GROUP BY client_ip, start_ms, end_ms"""
