"""Streaming jobs that incrementally update the session report and client ranking, with no limit on lateness."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from footfall.functions.clock import date_partition
from footfall.functions.statuses import STATUS_COLUMNS, is_success
from footfall.operators.engagement import rank_clients, ranking_cte
from footfall.operators.sessions import (
    CLIENT_KEYS,
    SESSION_GAP_MS,
    hits_to_spans,
    join_events_to_sessions,
    merge_spans_by_bucket,
)
from footfall.plans.log_analysis import LOG_REPORT_CTE
from footfall.plans.session_table import (
    SESSIONS,
    DateRanges,
    collect_date_ranges,
    merge_spans,
    merge_totals,
    read_totals,
)
from footfall.plans.sessions import REQUEST_SESSIONS_CTE
from footfall.sinks.session_report import format_url_count
from footfall.sources.access_log import protect_leading_bom, log_hits, read_log_table
from footfall.sources.requests import with_time_and_page
from footfall.sources.tables import read_table
from footfall.storage.scratch import materialize_and_measure
from footfall.storage.store import Batch, Store, Table
from footfall.streaming.runner import (
    read_log_stream,
    read_table_stream,
    replay,
    write_to_store,
)

_HIT_TIME_TYPE = "struct<time_ms: bigint, ts_text: string>"

# Hits per client, time bucket and URL. A bucket never spans two sessions, so rows stay valid when sessions merge.
URL_SPANS = Table(
    "url_spans",
    f"{SESSIONS.schema}, url string, first_hit {_HIT_TIME_TYPE}, last_hit {_HIT_TIME_TYPE}",
    partition=lambda: date_partition("start_ms"),
)
SESSION_REPORT = Table(
    "session_report",
    f"{SESSIONS.schema}, session_start string, session_end string, unique_url_count bigint, url_counts string",
    partition=SESSIONS.partition,
)


def start_session_report(
    spark: SparkSession, inbox: str, store_path: str, every: str | None = None
) -> StreamingQuery:
    """Incrementally update `SESSION_REPORT` to match the batch result over all text log files received so far."""
    return write_to_store(
        log_hits(read_log_stream(spark, inbox)), store_path, revise_report, every
    )


def start_client_totals(
    spark: SparkSession, inbox: str, store_path: str, every: str | None = None
) -> StreamingQuery:
    """Incrementally update the session table and client totals defined in `footfall.plans.session_table`."""
    hits = with_time_and_page(read_table_stream(spark, inbox, "requests")).filter(
        is_success()
    )
    return write_to_store(
        hits.select("client_ip", "time_ms"), store_path, merge_totals, every
    )


def revise_report(batch: Batch, hits: DataFrame) -> None:
    """Append parsed hits to `URL_SPANS`, and rebuild the report rows of the affected sessions only."""
    hit_time = F.struct("time_ms", "ts_text")
    hit_time_aggs = {"first_hit": (F.min, hit_time), "last_hit": (F.max, hit_time)}
    added = batch.append(
        URL_SPANS,
        merge_spans_by_bucket(
            hits_to_spans(hits), (*CLIENT_KEYS, "url"), measures=hit_time_aggs
        ),
    ).rows
    spans, metrics = materialize_and_measure(
        merge_spans_by_bucket(added), reach=collect_date_ranges(SESSION_GAP_MS)
    )
    merge_spans(
        batch,
        spans,
        metrics["reach"],
        table=SESSION_REPORT,
        complete=partial(_build_report_rows, batch.store, added),
    )


def _build_report_rows(
    store: Store,
    added: DataFrame,
    sessions: DataFrame,
    replaced: DataFrame,
    replaced_dates: DateRanges,
) -> DataFrame:
    """Build one report row per session, counting hits per URL in parallel before collecting the counts into a list.

    All of a session's earlier hits belong to the sessions it replaces, so stored URL spans are read only for those
    sessions' dates and shuffled only for their clients.
    """
    spans = added.drop("end_ms")
    days = [
        day
        for day in store.partitions(URL_SPANS)
        if any(start <= day <= end for start, end in replaced_dates)
    ]
    if days:
        spans = (
            store.read(URL_SPANS, days)
            .drop("end_ms")
            .join(replaced, list(CLIENT_KEYS), "semi")
            .unionByName(spans)
        )
    url_stats = (
        join_events_to_sessions(
            spans.withColumnsRenamed({"start_ms": "time_ms", "hit_count": "hits"}),
            sessions,
        )
        .groupBy(*sessions.columns, "url")
        .agg(
            F.sum("hits").alias("hits"),
            F.min("first_hit").alias("first"),
            F.max("last_hit").alias("last"),
        )
    )
    entries = F.sort_array(F.collect_list(F.struct("url", "hits")))
    return url_stats.groupBy(*sessions.columns).agg(
        F.min("first")["ts_text"].alias("session_start"),
        F.max("last")["ts_text"].alias("session_end"),
        F.count("*").alias("unique_url_count"),
        F.array_join(
            F.transform(entries, lambda e: format_url_count(e.url, e.hits)), "\n"
        ).alias("url_counts"),
    )


def stream_session_report(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Stream ``access_log`` as text files, and return the final stored report."""
    lines = protect_leading_bom(read_log_table(spark, data_dir))
    store = replay(lines, start_session_report, ["log_line"], "text", output=output)
    duration = (F.col("end_ms") - F.col("start_ms")).alias("duration_ms")
    return store.read(SESSION_REPORT).select(
        "client_ip",
        "session_start",
        "session_end",
        duration,
        "hit_count",
        "unique_url_count",
        "url_counts",
    )


def stream_client_ranking(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Stream ``requests``, and rank clients by their final stored totals."""
    columns = ["ts", "client_ip", *STATUS_COLUMNS]
    store = replay(
        read_table(spark, data_dir, "requests"),
        start_client_totals,
        columns,
        output=output,
    )
    return rank_clients(read_totals(store))


STREAM_SESSION_REPORT_SQL = f"""
WITH {LOG_REPORT_CTE}
SELECT client_ip, session_start, session_end, duration_ms, hit_count, unique_url_count, url_counts FROM report"""

STREAM_CLIENT_RANKING_SQL = f"""
WITH {REQUEST_SESSIONS_CTE}, {ranking_cte()}
SELECT * EXCLUDE (longest_session_ms) FROM ranking"""
