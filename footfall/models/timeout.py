"""Learn an inactivity timeout: the threshold that separates within-session gaps from between-session gaps."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.functions.clock import SECOND_MS
from footfall.operators.sessions import SESSION_GAP_MS, compute_hit_gaps
from footfall.sources.requests import read_hits

_RESULT_SCHEMA = pa.schema(
    {"gap_count": "int64"}
    | dict.fromkeys(
        (
            "short_weight",
            "short_mean",
            "short_sd",
            "long_mean",
            "long_sd",
            "log_timeout",
        ),
        "double",
    )
)
# No 64-bit gap has a logarithm above 44, so there are never more than 22,000 bins.
_BINS_PER_UNIT = 500
_MAX_ITERATIONS = 200_000
_MIN_VARIANCE = 1e-18


def fit_gap_mixture(
    hits: DataFrame, initial_timeout_ms: int = SESSION_GAP_MS
) -> DataFrame:
    """Fit a two-component Gaussian mixture to ``log(gap_ms)`` for gaps of at least one second.

    ``log_timeout`` is where the weighted densities cross between the means. The fit is initialized by splitting
    the gaps at ``initial_timeout_ms``; the result is empty unless each side has at least two distinct values.

    Expectation-maximization takes hundreds of iterations, so one distributed pass aggregates all gaps into the
    count, mean and variance of bins 0.2% wide, and the iterations run on that bounded summary on the driver.
    """
    gap, log_gap = F.col("gap_ms"), F.log("gap_ms")
    bins = (
        compute_hit_gaps(hits)
        .filter(gap >= SECOND_MS)
        .groupBy(
            (gap > initial_timeout_ms).alias("is_long"),
            F.floor(log_gap * _BINS_PER_UNIT).alias("bin"),
        )
        .agg(F.count("*"), F.avg(log_gap), F.var_pop(log_gap), F.min(gap), F.max(gap))
        .collect()
    )
    is_long, _, counts, means, variances, min_gaps, max_gaps = (
        np.array(sorted(bins), dtype=float).reshape(-1, 7).T
    )
    component_masks = np.array([is_long == 0, is_long == 1])
    rows = []
    if all(
        mask.any() and min_gaps[mask].min() < max_gaps[mask].max()
        for mask in component_masks
    ):
        params = _maximize_likelihood(counts, means, variances, component_masks)
        (weight, _), (short_mean, long_mean), (short_sd, long_sd) = params
        values = (
            int(counts.sum()),
            weight,
            short_mean,
            short_sd,
            long_mean,
            long_sd,
            _find_density_crossing(params),
        )
        rows.append(dict(zip(_RESULT_SCHEMA.names, values, strict=True)))
    return hits.sparkSession.createDataFrame(pa.Table.from_pylist(rows, _RESULT_SCHEMA))


def _log_densities(params: np.ndarray, x: np.ndarray | float) -> np.ndarray:
    """Return each component's weighted log density at ``x``, up to a constant.

    ``params`` has rows for weight, mean and standard deviation, and one column per component.
    """
    weight, mean, stddev = params[:, :, None]
    return np.log(weight / stddev) - ((x - mean) / stddev) ** 2 / 2


def _maximize_likelihood(
    counts: np.ndarray,
    means: np.ndarray,
    variances: np.ndarray,
    responsibilities: np.ndarray,
) -> np.ndarray:
    params = np.zeros((3, 2))
    for _ in range(_MAX_ITERATIONS):
        weighted_counts = responsibilities * counts
        total = weighted_counts.sum(axis=1)
        mean = weighted_counts @ means / total
        variance = (weighted_counts * (variances + (means - mean[:, None]) ** 2)).sum(
            axis=1
        ) / total
        previous = params
        params = np.array(
            [total / total.sum(), mean, np.sqrt(np.maximum(variance, _MIN_VARIANCE))]
        )
        if np.allclose(params, previous, rtol=1e-9, atol=0):
            return params
        log_probs = _log_densities(params, means)
        responsibilities = np.exp(log_probs - np.logaddexp(*log_probs))
    raise ArithmeticError(
        f"the mixture of pauses did not converge in {_MAX_ITERATIONS} iterations"
    )


def _find_density_crossing(params: np.ndarray) -> float | None:
    """Find where the densities cross, if at all, by bisecting between the means, where their ratio is monotonic."""

    def is_short_more_likely(x: float) -> bool:
        short_log_density, long_log_density = _log_densities(params, x)[:, 0]
        return bool(short_log_density > long_log_density)

    short_bound, long_bound = params[1]
    if is_short_more_likely(short_bound) == is_short_more_likely(long_bound):
        return None
    while abs(long_bound - short_bound) > 1e-9:
        midpoint = (short_bound + long_bound) / 2
        short_bound, long_bound = (
            (midpoint, long_bound)
            if is_short_more_likely(midpoint)
            else (short_bound, midpoint)
        )
    return short_bound


def learn_session_timeout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the session inactivity timeout from the request log."""
    return fit_gap_mixture(read_hits(spark, data_dir))
