"""Analyses for tuning the two sessionization thresholds: the inactivity gap and the allowed lateness."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from footfall.functions.clock import MINUTE_MS
from footfall.operators.sessions import (
    CLIENT_KEYS,
    SESSION_GAP_MS,
    merge_spans_into_sessions,
    compute_hit_gaps,
    assign_span_session_ids,
    sessionize,
)
from footfall.plans.sessions import REQUEST_SESSIONS_CTE
from footfall.sources.deliveries import is_late
from footfall.sources.requests import read_hits


def compare_gap_thresholds(hits: DataFrame, gaps_ms: Sequence[int]) -> DataFrame:
    """Compute session statistics for each gap threshold in ``gaps_ms``.

    A longer gap can only merge the sessions of a shorter one. So the hits are sessionized once, with the
    shortest gap, and those sessions are merged for each of the other gaps without another shuffle.
    """
    keys = (*CLIENT_KEYS, "gap_ms")
    base_sessions = sessionize(hits, gap_ms=min(gaps_ms))
    spans_per_gap = base_sessions.withColumn(
        "gap_ms", F.explode(F.lit(list(gaps_ms)).cast("array<bigint>"))
    )
    sessions = merge_spans_into_sessions(
        assign_span_session_ids(spans_per_gap, keys, F.col("gap_ms")), keys
    )
    return sessions.groupBy("gap_ms").agg(
        F.count("*").alias("session_count"),
        F.count_if(F.col("hit_count") == 1).alias("single_hit_sessions"),
        F.sum("duration_ms").alias("total_session_ms"),
        F.avg("duration_ms").alias("avg_duration_ms"),
        F.max("duration_ms").alias("longest_session_ms"),
    )


def build_gap_histogram(hits: DataFrame) -> DataFrame:
    """Build a histogram of gaps between each client's consecutive hits. Buckets start at 0 and at powers of two."""
    bucket_start = F.expr("shiftleft(least(gap_ms, 1L), length(bin(gap_ms)) - 1)")
    histogram = (
        compute_hit_gaps(hits)
        .groupBy(bucket_start.alias("bucket_from_ms"))
        .agg(
            F.sum("count").alias("gap_count"),
            F.count_distinct("client_ip").alias("client_count"),
            F.count_if(F.col("gap_ms") > SESSION_GAP_MS).alias("session_breaks"),
        )
    )
    # An unpartitioned window is safe here because there are at most 64 buckets.
    running_window = Window.orderBy("bucket_from_ms")
    full_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    gap_count = F.sum("gap_count")
    return histogram.withColumn(
        "cumulative_share", gap_count.over(running_window) / gap_count.over(full_window)
    )


def compute_lateness_impact(
    hits: DataFrame, allowed_minutes: Sequence[int]
) -> DataFrame:
    """For each lateness limit, count the dropped hits and the sessions that would lose some or all of their hits."""
    late_measures = {
        f"late_{limit}": (F.sum, is_late(limit * MINUTE_MS).cast("long"))
        for limit in allowed_minutes
    }

    def aggregate_impact(limit: int) -> Column:
        late_hits = F.col(f"late_{limit}")
        return F.struct(
            F.lit(limit).alias("allowed_minutes"),
            F.sum(late_hits).alias("late_hits"),
            (F.sum(late_hits) / F.sum("hit_count")).alias("late_share"),
            F.count_if(late_hits > 0).alias("affected_sessions"),
            F.count_if(late_hits == F.col("hit_count")).alias("lost_sessions"),
        )

    totals = sessionize(hits, measures=late_measures).agg(
        F.array(*map(aggregate_impact, allowed_minutes)).alias("costs")
    )
    return totals.select(F.inline("costs")).filter(F.isnotnull("late_hits"))


def gap_threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare session timeouts from a minute to an hour to measure their effect on session statistics."""
    return compare_gap_thresholds(
        read_hits(spark, data_dir),
        [minutes * MINUTE_MS for minutes in (1, 5, 15, 30, 60)],
    )


def inter_hit_gap_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the distribution of gaps between each client's consecutive hits."""
    return build_gap_histogram(read_hits(spark, data_dir))


def delivery_lateness_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the data loss that lateness limits from five minutes to a day would cause."""
    return compute_lateness_impact(read_hits(spark, data_dir), (5, 15, 60, 360, 1440))


GAP_THRESHOLD_SWEEP_SQL = f"""
WITH {REQUEST_SESSIONS_CTE},
trials AS (SELECT *, unnest([60000, 300000, 900000, 1800000, 3600000]) AS timeout FROM session_hits),
visits AS (
    SELECT timeout, count(*) AS hits, max(time_ms) - min(time_ms) AS duration_ms
    FROM (SELECT *, count(*) FILTER (gap_ms > timeout) OVER (PARTITION BY timeout, client_ip ORDER BY hit_no) AS n
          FROM trials)
    GROUP BY timeout, client_ip, n)
SELECT CAST(timeout AS BIGINT) AS gap_ms, count(*) AS session_count,
       count(*) FILTER (hits = 1) AS single_hit_sessions, CAST(sum(duration_ms) AS BIGINT) AS total_session_ms,
       avg(duration_ms) AS avg_duration_ms, max(duration_ms) AS longest_session_ms
FROM visits GROUP BY timeout"""

INTER_HIT_GAP_HISTOGRAM_SQL = f"""
WITH {REQUEST_SESSIONS_CTE},
buckets AS (
    SELECT CAST(CASE WHEN gap_ms = 0 THEN 0 ELSE pow(2, floor(log2(gap_ms))) END AS BIGINT) AS bucket_from_ms,
           count(*) AS gap_count, count(DISTINCT client_ip) AS client_count,
           count(*) FILTER (gap_ms > 900000) AS session_breaks
    FROM session_hits WHERE gap_ms IS NOT NULL GROUP BY 1)
SELECT *, sum(gap_count) OVER (ORDER BY bucket_from_ms) / sum(gap_count) OVER () AS cumulative_share FROM buckets"""

DELIVERY_LATENESS_IMPACT_SQL = f"""
WITH {REQUEST_SESSIONS_CTE},
trials AS (SELECT *, unnest([5, 15, 60, 360, 1440]) AS allowed_minutes FROM session_hits),
visits AS (
    SELECT allowed_minutes, count(*) AS hits,
           count(*) FILTER (epoch_us(delivered_at) - epoch_us(ts) > allowed_minutes * 6e7) AS late
    FROM trials GROUP BY allowed_minutes, client_ip, session_id)
SELECT allowed_minutes, CAST(sum(late) AS BIGINT) AS late_hits, sum(late) / sum(hits) AS late_share,
       count(*) FILTER (late > 0) AS affected_sessions, count(*) FILTER (late = hits) AS lost_sessions
FROM visits GROUP BY allowed_minutes"""
