"""Engagement metrics based on the time each client spends in sessions."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footfall.operators.ranking import with_rank
from footfall.operators.sessions import CLIENT_KEYS


def client_totals(sessions: DataFrame, keys: Sequence[str] = CLIENT_KEYS) -> DataFrame:
    """Aggregate sessions to one row per client. Needs no extra shuffle directly after `sessionize`."""
    return sessions.groupBy(*keys).agg(
        F.sum("hit_count").alias("hit_count"),
        F.count("*").alias("session_count"),
        F.sum("duration_ms").alias("total_session_ms"),
        F.max("duration_ms").alias("longest_session_ms"),
        F.max("end_ms").alias("last_hit_ms"),
    )


def engagement_order(keys: Sequence[str] = CLIENT_KEYS) -> list[Column]:
    """Return the ranking's sort order: *total* session duration (not the longest session) descending, then key."""
    return [F.desc("total_session_ms"), *map(F.asc, keys)]


def rank_clients(totals: DataFrame, keys: Sequence[str] = CLIENT_KEYS) -> DataFrame:
    """Add a unique, consecutive, 1-based ``rank_no``. Clients with a total duration of 0 are included."""
    return with_rank(totals, engagement_order(keys))


def ranking_cte(
    sessions: str = "sessions", name: str = "ranking", key: str = "client_ip"
) -> str:
    """Return a DuckDB CTE called ``name`` that ranks the per-client totals of ``sessions``."""
    return f"""
{name} AS (
    SELECT {key}, CAST(sum(hit_count) AS BIGINT) AS hit_count, count(*) AS session_count,
           CAST(sum(duration_ms) AS BIGINT) AS total_session_ms, max(duration_ms) AS longest_session_ms,
           max(end_ms) AS last_hit_ms, row_number() OVER (ORDER BY sum(duration_ms) DESC, {key}) AS rank_no
    FROM {sessions} GROUP BY {key})"""
