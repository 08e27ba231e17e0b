"""Backfill one date partition of a session table to include late-arriving logs."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.functions.clock import DAY_MS, HOUR_MS, instant, midnight_ms, utc_date
from footfall.operators.sessions import SESSION_GAP_MS, sessionize, sessions_cte
from footfall.sources.deliveries import is_late
from footfall.sources.requests import REQUEST_HITS_CTE, read_hits
from footfall.storage.scratch import materialize_and_measure, output_path
from footfall.storage.store import Batch, Store, Table

DAILY_SESSIONS = Table(
    "daily_sessions",
    "session_date date, client_ip string, start_ms bigint, end_ms bigint, hit_count bigint, rebuilt boolean",
    partition=lambda: F.col("session_date"),
)

_LOOKAHEAD_GROWTH_FACTOR = 8


def load_daily_sessions(
    batch: Batch, hits: DataFrame, gap_ms: int = SESSION_GAP_MS
) -> None:
    """Write `DAILY_SESSIONS`, partitioned by the UTC date of each session's first hit."""
    batch.replace(
        DAILY_SESSIONS,
        _to_daily_session_rows(sessionize(hits, gap_ms=gap_ms), rebuilt=False),
    )


def rebuild_day(
    batch: Batch, hits: DataFrame, day: date, gap_ms: int = SESSION_GAP_MS
) -> None:
    """Overwrite only the partition for ``day``, even if the rebuilt partition is empty."""
    sessions = _to_daily_session_rows(
        build_sessions_for_day(hits, day, gap_ms), rebuilt=True
    )
    batch.replace(DAILY_SESSIONS, sessions, [day.isoformat()])


def build_sessions_for_day(
    hits: DataFrame, day: date, gap_ms: int = SESSION_GAP_MS
) -> DataFrame:
    """Build the complete sessions that start on ``day``, scanning only the required time range.

    A lookback of one gap before midnight identifies sessions that started earlier. End times aren't known in
    advance, so the scan starts with a one-day lookahead and extends it only while a session may still be open.
    """
    day_start_ms = midnight_ms(day)
    day_end_ms = day_start_ms + DAY_MS
    lookahead_ms = DAY_MS
    while True:
        scan_end_ms = day_end_ms + lookahead_ms
        hits_in_range = hits.filter(
            (F.col("ts") >= instant(day_start_ms - gap_ms))
            & (F.col("ts") < instant(scan_end_ms))
        )
        day_sessions = sessionize(hits_in_range, gap_ms=gap_ms).filter(
            F.col("start_ms").between(day_start_ms, day_end_ms - 1)
        )
        sessions, metrics = materialize_and_measure(
            day_sessions, open=F.count_if(F.col("end_ms") + gap_ms >= scan_end_ms)
        )
        if not metrics["open"]:
            return sessions.drop("session_id")
        lookahead_ms *= _LOOKAHEAD_GROWTH_FACTOR


def _to_daily_session_rows(sessions: DataFrame, rebuilt: bool) -> DataFrame:
    return sessions.withColumns(
        {"session_date": utc_date("start_ms"), "rebuilt": F.lit(rebuilt)}
    )


def backfill_session_day(
    spark: SparkSession,
    data_dir: str,
    day: date = date(2024, 3, 1),
    output: str | None = None,
) -> DataFrame:
    """Write sessions from the hits delivered within an hour, then rebuild ``day`` from all hits."""
    hits = read_hits(spark, data_dir)
    store = Store(spark, output_path(spark, output))
    store.apply("punctual", load_daily_sessions, hits.filter(~is_late(HOUR_MS)))
    store.apply(f"backfill-{day}", rebuild_day, hits, day)
    return store.read(DAILY_SESSIONS)


BACKFILL_SESSION_DAY_SQL = f"""
WITH {REQUEST_HITS_CTE},
punctual AS (SELECT * FROM request_hits WHERE epoch_us(delivered_at) - epoch_us(ts) <= 3600000000),
{sessions_cte("punctual", "old_session")}, {sessions_cte("request_hits")}
SELECT session_date, client_ip, start_ms, end_ms, hit_count, false AS rebuilt
FROM old_sessions WHERE session_date <> DATE '2024-03-01'
UNION ALL
SELECT session_date, client_ip, start_ms, end_ms, hit_count, true
FROM sessions WHERE session_date = DATE '2024-03-01'"""
