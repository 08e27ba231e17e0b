"""Streaming sessionization that emits each session once, after it is finalized.

Requests that exceed the allowed lateness go to a separate table. Files must arrive in ``delivered_at`` order, so
that every future accepted request is newer than the cutoff: the latest delivery time minus the allowed lateness.
A session that ended more than one session gap before the cutoff is final. Unlike a watermark on ``ts``, the
cutoff can't be advanced by clock skew.

Open sessions are stored with one row per URL. Spark's ``session_window`` would hold a session's URLs in one
state value and send all of a client's rows to one task.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from footfall.functions.clock import HOUR_MS, date_partition
from footfall.functions.statuses import is_success
from footfall.operators.sessions import (
    SESSION_GAP_MS,
    hits_to_spans,
    add_session_columns_to_spans,
    sessions_cte,
)
from footfall.sources.deliveries import delivery_date, is_late
from footfall.sources.requests import REQUEST_HITS_CTE, with_time_and_page
from footfall.sources.tables import SCHEMAS, read_table
from footfall.storage.scratch import materialize
from footfall.storage.store import Batch, Table
from footfall.streaming.runner import read_table_stream, replay, write_to_store

_SPAN_SCHEMA = "client_ip string, start_ms bigint, end_ms bigint, hit_count bigint"

LATE_REQUESTS = Table("late_requests", SCHEMAS["requests"], partition=delivery_date)
OPEN_SESSION_URLS = Table("open_session_urls", f"{_SPAN_SCHEMA}, url string")
CLOSED_SESSIONS = Table(
    "closed_sessions",
    f"{_SPAN_SCHEMA}, unique_url_count bigint",
    lambda: date_partition("end_ms"),
)


def start_closing_sessions(
    spark: SparkSession,
    inbox: str,
    store_path: str,
    every: str | None = None,
    allowed_ms: int = HOUR_MS,
) -> StreamingQuery:
    """Append finalized sessions to `CLOSED_SESSIONS`, and requests over ``allowed_ms`` late to `LATE_REQUESTS`."""
    process_batch = partial(advance_sessions, allowed_ms=allowed_ms)
    # Splitting a backlog by file timestamp could process deliveries out of order and advance the cutoff too early.
    return write_to_store(
        read_table_stream(spark, inbox, "requests", batch_bytes=None),
        store_path,
        process_batch,
        every,
    )


def advance_sessions(
    batch: Batch, requests: DataFrame, allowed_ms: int = HOUR_MS
) -> None:
    """Merge a micro-batch into the open sessions, and close those that timed out before the lateness cutoff."""
    latest_delivery_ms = requests.agg(F.unix_millis(F.max("delivered_at"))).first()[0]
    if latest_delivery_ms is None:
        return
    batch.append(LATE_REQUESTS, requests.filter(is_late(allowed_ms)))

    hits = with_time_and_page(requests).filter(is_success() & ~is_late(allowed_ms))
    spans = batch.store.read(OPEN_SESSION_URLS).unionByName(
        hits_to_spans(hits).select(*OPEN_SESSION_URLS.columns())
    )
    bounds = [
        F.col("session_start_ms").alias("start_ms"),
        F.col("session_end_ms").alias("end_ms"),
    ]
    session_urls = materialize(
        add_session_columns_to_spans(spans)
        .groupBy("client_ip", *bounds, "url")
        .agg(F.sum("hit_count").alias("hit_count"))
    )
    is_final = F.col("end_ms") + SESSION_GAP_MS < latest_delivery_ms - allowed_ms
    batch.append(CLOSED_SESSIONS, _aggregate_sessions(session_urls.filter(is_final)))
    batch.replace(OPEN_SESSION_URLS, session_urls.filter(~is_final))


def close_all_sessions(batch: Batch) -> None:
    """Close all remaining open sessions. Call this only when no more input will arrive."""
    batch.append(
        CLOSED_SESSIONS, _aggregate_sessions(batch.store.read(OPEN_SESSION_URLS))
    )
    batch.clear(OPEN_SESSION_URLS)


def _aggregate_sessions(session_urls: DataFrame) -> DataFrame:
    return session_urls.groupBy("client_ip", "start_ms", "end_ms").agg(
        F.sum("hit_count").alias("hit_count"), F.count("*").alias("unique_url_count")
    )


def stream_closed_sessions(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Stream ``requests`` with one hour of allowed lateness, and return all emitted sessions."""
    store = replay(
        read_table(spark, data_dir, "requests"), start_closing_sessions, output=output
    )
    store.apply("end-of-input", close_all_sessions)
    return store.read(CLOSED_SESSIONS)


STREAM_CLOSED_SESSIONS_SQL = f"""
WITH {REQUEST_HITS_CTE},
punctual AS (SELECT * FROM request_hits WHERE epoch_us(delivered_at) - epoch_us(ts) <= 3600000000),
{sessions_cte("punctual")}
SELECT client_ip, min(time_ms) AS start_ms, max(time_ms) AS end_ms, count(*) AS hit_count,
       count(DISTINCT url) AS unique_url_count
FROM session_hits GROUP BY client_ip, session_id"""
