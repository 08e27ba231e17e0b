"""Aggregate session statistics: duration and concurrency."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from footfall.functions.clock import HOUR_MS, intervals_between, utc_date
from footfall.operators.percentiles import exact_percentiles
from footfall.operators.sessions import sessionize
from footfall.plans.sessions import REQUEST_SESSIONS_CTE, compute_session_sizes
from footfall.sources.requests import read_hits
from footfall.storage.scratch import materialize


def compute_daily_session_stats(sessions: DataFrame) -> DataFrame:
    """Compute means and exact percentiles of `compute_session_sizes` output, per start date and overall ('(all)')."""
    day_labels = F.array(utc_date("start_ms").cast("string"), F.lit("(all)"))
    histogram = materialize(
        sessions.withColumn("day_label", F.explode(day_labels))
        .groupBy("day_label", "duration_ms")
        .agg(
            F.count("*").alias("count"),
            F.sum("hit_count").alias("hits"),
            F.sum("unique_url_count").alias("urls"),
            F.count_if(F.col("hit_count") == 1).alias("single_hits"),
        )
    )

    def mean_per_session(total: Column | str) -> Column:
        return F.sum(total) / F.sum("count")

    means = histogram.groupBy("day_label").agg(
        F.sum("count").alias("session_count"),
        mean_per_session(F.col("duration_ms") * F.col("count")).alias(
            "avg_duration_ms"
        ),
        mean_per_session("hits").alias("avg_hits"),
        mean_per_session("urls").alias("avg_unique_urls"),
        mean_per_session("single_hits").alias("single_hit_share"),
    )
    percentiles = exact_percentiles(
        histogram, ["day_label"], "duration_ms", {"median_ms": 50, "p95_ms": 95}
    )
    duration_cols = ["avg_duration_ms", "median_ms", "p95_ms"]
    return means.join(percentiles, "day_label").select(
        "day_label",
        "session_count",
        *duration_cols,
        "avg_hits",
        "avg_unique_urls",
        "single_hit_share",
    )


def estimate_duration_quantiles(
    sessions: DataFrame,
    percentiles: Sequence[int] = (50, 75, 90, 95, 99),
    relative_error: float = 0.0005,
) -> DataFrame:
    """Estimate daily duration percentiles with a mergeable sketch, with a rank error of at most ``relative_error``."""
    fractions = [percentile / 100 for percentile in percentiles]
    daily_stats = sessions.groupBy(utc_date("start_ms").alias("session_date")).agg(
        F.count("*").alias("session_count"),
        F.percentile_approx("duration_ms", fractions, round(1 / relative_error)).alias(
            "durations"
        ),
    )
    quantiles = F.explode(
        F.map_from_arrays(F.lit(list(percentiles)), "durations")
    ).alias("pct", "duration_ms")
    return daily_stats.select("*", quantiles).select(
        "session_date", "pct", "session_count", "duration_ms"
    )


def compute_hourly_concurrency(sessions: DataFrame) -> DataFrame:
    """Count the open sessions in each clock hour and find its peak concurrency at millisecond resolution.

    Sessions are clipped to each hour they overlap, so the sweep line runs independently per hour. Start and end
    events are first aggregated per millisecond, which bounds each window partition regardless of session count.
    """
    hour = F.col("hour")
    start = F.col("start_ms")
    end = F.col("end_ms")

    def make_event(time: Column, delta: int, is_session_start: Column) -> Column:
        return F.struct(
            time.alias("time_ms"),
            F.lit(delta).alias("step"),
            is_session_start.alias("starts"),
        )

    events = F.array(
        make_event(F.greatest(start, hour), 1, start >= hour),
        make_event(end + 1, -1, F.lit(False)),
    )
    concurrency = (
        sessions.withColumn("hour", F.explode(intervals_between(start, end, HOUR_MS)))
        .select("hour", F.inline(events))
        .filter(F.col("time_ms") < hour + HOUR_MS)
        .groupBy("hour", "time_ms")
        .agg(
            F.sum("step").alias("step"),
            F.count_if(F.col("step") > 0).alias("opened"),
            F.count_if("starts").alias("started"),
        )
        .withColumn(
            "level", F.sum("step").over(Window.partitionBy("hour").orderBy("time_ms"))
        )
    )
    hourly_stats = concurrency.groupBy("hour").agg(
        F.timestamp_millis("hour").alias("hour_start"),
        F.sum("opened").alias("open_sessions"),
        F.sum("started").alias("started_sessions"),
        F.max("level").alias("peak_sessions"),
        F.min_by("time_ms", F.struct(-F.col("level"), "time_ms")).alias("peak_ms"),
    )
    return hourly_stats.drop("hour")


def average_session_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report session duration (mean, median and p95) and mean hits and distinct URLs, per day and overall."""
    return compute_daily_session_stats(
        compute_session_sizes(read_hits(spark, data_dir))
    )


def approx_session_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily percentiles of session duration cheaply."""
    return estimate_duration_quantiles(sessionize(read_hits(spark, data_dir)))


def concurrent_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report concurrent sessions per hour, for capacity planning."""
    return compute_hourly_concurrency(sessionize(read_hits(spark, data_dir)))


AVERAGE_SESSION_TIME_SQL = f"""
WITH {REQUEST_SESSIONS_CTE},
labelled AS (SELECT *, unnest([CAST(session_date AS VARCHAR), '(all)']) AS day_label FROM facts)
SELECT day_label, count(*) AS session_count, avg(duration_ms) AS avg_duration_ms,
       list_sort(list(duration_ms))[(count(*) + 1) // 2] AS median_ms,
       list_sort(list(duration_ms))[(95 * count(*) + 99) // 100] AS p95_ms,
       avg(hit_count) AS avg_hits, avg(unique_url_count) AS avg_unique_urls,
       count(*) FILTER (hit_count = 1) / count(*) AS single_hit_share
FROM labelled GROUP BY day_label"""

CONCURRENT_SESSIONS_SQL = f"""
WITH {REQUEST_SESSIONS_CTE},
hourly AS (SELECT *, 3600000 * unnest(range(start_ms // 3600000, end_ms // 3600000 + 1)) AS hour_ms FROM sessions),
moments AS (SELECT DISTINCT hour_ms, greatest(start_ms, hour_ms) AS moment FROM hourly),
levels AS (
    SELECT hour_ms, moment, count(*) AS open_sessions, count(*) FILTER (start_ms >= hour_ms) AS started_sessions,
           count(*) FILTER (moment BETWEEN start_ms AND end_ms) AS open_now
    FROM moments JOIN hourly USING (hour_ms) GROUP BY hour_ms, moment)
SELECT make_timestamp(1000 * hour_ms) AS hour_start, open_sessions, started_sessions,
       max(open_now) AS peak_sessions, first(moment ORDER BY open_now DESC, moment) AS peak_ms
FROM levels GROUP BY ALL"""
