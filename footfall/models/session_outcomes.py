"""Predict session duration and conversion from a session's first hits and the client's prior sessions.

To avoid leakage, features use only data available at prediction time. Training uses only sessions that had timed
out by the cutoff, so nothing logged after it can affect a model.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from footfall.functions.clock import midnight_ms
from footfall.functions.urls import (
    PAGE_TYPES,
    is_confirmation,
    classify_page,
    strip_query_string,
    query_parameter,
)
from footfall.models.learning import (
    HOLDOUT_DATE,
    encode_time_of_day,
    fit_linear,
    fit_logistic,
    from_log_scale,
    one_hot,
)
from footfall.operators.sequence import with_next_page
from footfall.operators.sessions import SESSION_KEYS, SESSION_GAP_MS, sessionize
from footfall.sources.requests import read_hits
from footfall.storage.scratch import materialize


def predict_session_durations(hits: DataFrame, cutoff: date) -> DataFrame:
    """Predict the duration of each session starting on or after ``cutoff``, as of its first hit."""
    log_duration = F.log1p("duration_ms")
    sessions = materialize(
        sessionize(hits, measures={"entry": (F.min, F.struct("ts", "url"))}).select(
            *SESSION_KEYS,
            "start_ms",
            "end_ms",
            "duration_ms",
            classify_page(strip_query_string("entry.url")).alias("entry_kind"),
            F.avg(log_duration).over(_prior_sessions_window()).alias("usual_length"),
            F.last(log_duration).over(_prior_sessions_window()).alias("last_length"),
            F.avg(F.log("hit_count"))
            .over(_prior_sessions_window())
            .alias("usual_size"),
            F.log(
                F.col("start_ms") - F.max("end_ms").over(_prior_sessions_window())
            ).alias("absence"),
        )
    )
    # Shrink the history features of clients with few prior sessions.
    history_weight = F.col("session_id") / (F.col("session_id") + 4)
    features = [
        F.col("session_id") == 0,
        history_weight,
        *(
            history_weight * F.col(name)
            for name in ("usual_length", "last_length", "usual_size")
        ),
        F.col("absence"),
        *one_hot(F.col("entry_kind"), PAGE_TYPES),
        *encode_time_of_day("start_ms"),
    ]
    predicted = fit_linear(
        sessions.filter(_is_closed_before(cutoff)), features, log_duration
    )
    return sessions.filter(F.col("start_ms") >= midnight_ms(cutoff)).select(
        "client_ip",
        "start_ms",
        F.col("duration_ms").alias("actual_ms"),
        from_log_scale(predicted).alias("predicted_ms"),
    )


def score_conversions(hits: DataFrame, cutoff: date, after_hits: int = 3) -> DataFrame:
    """Score the conversion probability of sessions from ``cutoff`` on that reach ``after_hits`` hits unconverted."""
    step = F.col("step_no")
    is_conversion = is_confirmation("page")
    step_numbers = range(1, after_hits + 1)

    def limit_to_first_hits(value: Column) -> Column:
        return F.when(step <= after_hits, value)

    page_type_index = F.array_position(
        F.lit(list(PAGE_TYPES)), classify_page(F.col("page"))
    )
    sessions = materialize(
        with_next_page(hits)
        .groupBy(*SESSION_KEYS)
        .agg(
            F.min("time_ms").alias("start_ms"),
            F.max("time_ms").alias("end_ms"),
            F.bool_or(is_conversion).alias("converted"),
            (
                (F.max(step) >= after_hits)
                & ~F.bool_or(limit_to_first_hits(is_conversion))
            ).alias("is_undecided"),
            F.max(limit_to_first_hits(F.col("time_ms"))).alias("scored_ms"),
            F.count(limit_to_first_hits(query_parameter("url", "utm_source"))).alias(
                "campaign_hits"
            ),
            *(
                F.max(F.when(step == n, page_type_index)).alias(f"kind_{n}")
                for n in step_numbers
            ),
        )
        .withColumn(
            "earlier_orders", F.count_if("converted").over(_prior_sessions_window())
        )
        .filter("is_undecided")
    )
    features = [
        *(
            flag
            for n in step_numbers
            for flag in one_hot(F.col(f"kind_{n}"), range(1, len(PAGE_TYPES) + 1))
        ),
        F.log1p(F.col("scored_ms") - F.col("start_ms")),
        F.col("campaign_hits") > 0,
        F.log1p("session_id"),
        F.log1p("earlier_orders"),
        F.col("earlier_orders") / (F.col("session_id") + 2),
    ]
    score = fit_logistic(
        sessions.filter(_is_closed_before(cutoff)), features, F.col("converted")
    )
    holdout_df = sessions.filter(F.col("start_ms") >= midnight_ms(cutoff))
    return holdout_df.select("client_ip", "start_ms", "converted", score.alias("score"))


def _prior_sessions_window() -> WindowSpec:
    return (
        Window.partitionBy("client_ip")
        .orderBy("start_ms")
        .rowsBetween(Window.unboundedPreceding, -1)
    )


def _is_closed_before(cutoff: date) -> Column:
    return F.col("end_ms") + SESSION_GAP_MS < midnight_ms(cutoff)


def predict_session_length(
    spark: SparkSession, data_dir: str, cutoff: date = HOLDOUT_DATE
) -> DataFrame:
    """Predict each session's duration as of its first hit."""
    return predict_session_durations(read_hits(spark, data_dir), cutoff)


def predict_session_conversion(
    spark: SparkSession, data_dir: str, cutoff: date = HOLDOUT_DATE
) -> DataFrame:
    """Predict the probability that a session reaches an order confirmation, as of its third hit."""
    return score_conversions(read_hits(spark, data_dir), cutoff)
