"""Volume forecasts: next-minute request load and per-client distinct URL counts."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from footfall.functions.clock import (
    DAY_MS,
    MINUTE_MS,
    floor_to,
    instant,
    intervals_between,
    midnight_ms,
)
from footfall.models.learning import (
    HOLDOUT_DATE,
    encode_time_of_day,
    fit_linear,
    from_log_scale,
)
from footfall.sources.requests import read_hits, read_requests
from footfall.storage.scratch import materialize

_LOOKBACK_MINUTES = (1, 2, 5, 15, 60)
_LOOKBACK_DAYS = (1, 3, 7, 28)
_TRUST_MINUTES = 60


def predict_next_minute_load(requests: DataFrame, day: date) -> DataFrame:
    """Predict requests per second for each minute of ``day`` from the preceding minutes.

    The forecast is the previous minute's load plus a correction. The correction is a regression on rolling mean loads
    and time of day, trained on all earlier days with traffic. Load is never clipped, so the forecast tracks any spike:

    - Minutes near a historical spike are down-weighted in training, as they would otherwise dominate the fit.
    - The correction is clipped to the typical range of historical or recent load changes, because the regression
      can't extrapolate to larger ones.
    - The correction is damped according to its accuracy over the last hour, to adapt quickly to level shifts.
    """
    day_start_ms = midnight_ms(day)
    minutes = _build_load_features(
        requests.filter(F.col("ts") < instant(day_start_ms + DAY_MS)), day_start_ms
    )
    prev_rps = F.col("mean_1")
    delta = F.col("rps") - F.col("mean_1")
    train_df = minutes.filter(
        (F.col("minute") >= F.col("day")) & (F.col("day") < day_start_ms)
    )
    spike_threshold, delta_p99 = train_df.agg(
        3 * F.percentile("rps", 0.99), F.percentile(F.abs(delta), 0.99)
    ).first()
    spike_threshold, delta_p99 = (
        max(value or 0.0, 1 / 60) for value in (spike_threshold, delta_p99)
    )

    scale = spike_threshold / F.greatest("rps", "peak", F.lit(spike_threshold))
    features = [
        *(F.col(f"mean_{lookback}") for lookback in _LOOKBACK_MINUTES),
        *encode_time_of_day("minute"),
    ]
    predicted_delta = fit_linear(
        train_df, features, delta, penalty=1e-4, weight=scale * scale
    )

    day_window = Window.partitionBy("day").orderBy("minute")
    max_delta = F.greatest(
        F.lit(delta_p99),
        6 * F.percentile(F.abs(delta), 0.5).over(day_window.rowsBetween(-15, -1)),
    )
    correction = F.col("correction")
    recent = day_window.rowsBetween(-_TRUST_MINUTES, -1)
    # Least-squares slope of actual on predicted changes, with a prior of one accurate correction of size delta_p99.
    clipped_delta = F.greatest(F.least(delta, F.col("ordinary")), -F.col("ordinary"))
    damping = (F.sum(correction * clipped_delta).over(recent) + delta_p99**2) / (
        F.sum(correction * correction).over(recent) + delta_p99**2
    )
    return (
        minutes.filter(F.col("day") == day_start_ms)
        .withColumn("ordinary", max_delta)
        .withColumn(
            "correction",
            F.greatest(F.least(predicted_delta, F.col("ordinary")), -F.col("ordinary")),
        )
        .withColumn(
            "predicted",
            prev_rps
            + F.greatest(F.least(damping, F.lit(1.0)), F.lit(0.0)) * correction,
        )
        .filter(F.col("minute") >= day_start_ms)
        .select(
            F.timestamp_millis("minute").alias("minute_start"),
            F.col("rps").alias("actual_rps"),
            F.greatest("predicted", F.lit(0.0)).alias("predicted_rps"),
        )
    )


def _build_load_features(requests: DataFrame, target_day_ms: int) -> DataFrame:
    """Compute trailing mean and peak loads for every minute, even idle ones, of the target day and days with traffic.

    Each ``day`` is padded with the last hours of the previous day, so that days can be windowed independently.
    """
    counts = materialize(
        requests.groupBy(floor_to("time_ms", MINUTE_MS).alias("minute")).count()
    )
    target_day = requests.sparkSession.range(target_day_ms, target_day_ms + 1)
    days = (
        counts.select(floor_to("minute", DAY_MS).alias("day"))
        .union(target_day)
        .distinct()
    )
    day = F.col("day")
    max_lookback = max(_LOOKBACK_MINUTES)
    minute_grid = intervals_between(
        day - (max_lookback + _TRUST_MINUTES) * MINUTE_MS, day + DAY_MS - 1, MINUTE_MS
    )
    day_window = Window.partitionBy(day).orderBy("minute")
    rolling_means = {
        f"mean_{n}": F.avg("rps").over(day_window.rowsBetween(-n, -1))
        for n in _LOOKBACK_MINUTES
    }
    return materialize(
        days.withColumn("minute", F.explode(minute_grid))
        .join(counts, "minute", "left")
        .withColumn("rps", F.zeroifnull("count") / 60)
        .withColumns(
            {
                **rolling_means,
                "peak": F.max("rps").over(day_window.rowsBetween(-max_lookback, -1)),
            }
        )
    )


def future_unique_urls(
    hits: DataFrame, cutoff: date, horizon_days: int = 3
) -> DataFrame:
    """Predict the distinct URL count over the ``horizon_days`` from ``cutoff`` for each client seen before it.

    The model trains on the same window shifted back by ``horizon_days``, whose labels are known at the cutoff.
    """
    # Build the training and scoring sets in one pass, using a bitmask of active days per client and URL. Bit 0
    # is the last day of the horizon, and the highest bit covers all days beyond the longest lookback.
    max_bit = 2 * horizon_days + max(_LOOKBACK_DAYS)
    if max_bit > 62:
        raise ValueError(f"a horizon of {horizon_days} days is too long")
    end_ms = midnight_ms(cutoff) + horizon_days * DAY_MS
    day_bit = F.expr(
        f"shiftleft(1L, int(least(({end_ms - 1} - time_ms) div {DAY_MS}, {max_bit})))"
    )
    url_days = (
        hits.filter(F.col("ts") < instant(end_ms))
        .groupBy("client_ip", "url")
        .agg(F.bit_or(day_bit).alias("days"))
    )

    def mask_last_days(day_bits: Column, num_days: int) -> Column:
        return day_bits.bitwiseAND(2**num_days - 1)

    def build_example(days_ago: int) -> Column:
        horizon_bits = F.shiftright("days", days_ago)
        history_bits = F.shiftright("days", days_ago + horizon_days)
        url_counts = [
            F.count_if(mask_last_days(history_bits, lookback) != 0)
            for lookback in _LOOKBACK_DAYS
        ]
        active_days = [
            F.bit_count(F.bit_or(mask_last_days(history_bits, lookback)))
            for lookback in _LOOKBACK_DAYS
        ]
        return F.struct(
            F.bool_or(history_bits != 0).alias("is_known"),
            F.array(*map(F.log1p, url_counts + active_days)).alias("history"),
            F.count_if(mask_last_days(horizon_bits, horizon_days) != 0).alias(
                "actual_urls"
            ),
        )

    clients = materialize(
        url_days.groupBy("client_ip").agg(
            build_example(horizon_days).alias("earlier"), build_example(0).alias("now")
        )
    )
    history = [F.col("history")[index] for index in range(2 * len(_LOOKBACK_DAYS))]
    features = history + [value * value for value in history]
    predicted = fit_linear(
        clients.select("earlier.*").filter("is_known"), features, F.log1p("actual_urls")
    )
    known_clients = clients.select("client_ip", "now.*").filter("is_known")
    return known_clients.select(
        "client_ip", "actual_urls", from_log_scale(predicted).alias("predicted_urls")
    )


def forecast_request_load(
    spark: SparkSession, data_dir: str, day: date = date(2024, 3, 8)
) -> DataFrame:
    """Return predicted and actual requests per second for each minute of ``day``."""
    return predict_next_minute_load(read_requests(spark, data_dir), day)


def predict_unique_urls(
    spark: SparkSession, data_dir: str, cutoff: date = HOLDOUT_DATE
) -> DataFrame:
    """Predict how many distinct URLs each known client will visit in the next three days."""
    return future_unique_urls(read_hits(spark, data_dir), cutoff)
