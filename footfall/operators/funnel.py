"""Ordered funnels within sessions."""

from collections.abc import Sequence
from itertools import pairwise

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from footfall.operators.sessions import (
    CLIENT_KEYS,
    SESSION_KEYS,
    SESSION_GAP_MS,
    assign_span_session_ids,
    time_bucket_start,
)


def compute_funnel_progress(
    hits: DataFrame, stages: Sequence[Column], gap_ms: int = SESSION_GAP_MS
) -> DataFrame:
    """Return one row per session with ``start_ms`` and a ``reached_ms`` array, holding null for unreached stages.

    A session reaches a stage at its earliest hit that matches the stage's predicate and occurs in a strictly
    later millisecond than the previous stage was reached.

    Within a time bucket, stage k can only be reached at its first matching hit, or at the first one after a
    candidate time for stage k-1. Each bucket is therefore reduced to k candidates for stage k, and sessions are
    resolved from those with one scan, no join and no per-session list of hits. The bucket width bounds the
    number of distinct timestamps collected per bucket.
    """
    stage_cols = [f"stage_{index}" for index in range(len(stages))]
    time = F.col("time_ms")
    first_stage = F.array(F.min(F.when(stages[0], time))).alias(stage_cols[0])
    later_stages = [
        F.collect_set(F.when(stages[n], time)).alias(stage_cols[n])
        for n in range(1, len(stages))
    ]
    buckets = hits.groupBy(
        *CLIENT_KEYS, time_bucket_start(time, gap_ms).alias("slot")
    ).agg(
        F.min(time).alias("start_ms"),
        F.max(time).alias("end_ms"),
        first_stage,
        *later_stages,
    )
    for previous, name in pairwise(stage_cols):
        buckets = buckets.withColumn(
            name, _first_after_each(name, F.array_prepend(previous, F.col("slot") - 1))
        )

    session_window = Window.partitionBy(*SESSION_KEYS)
    progress = assign_span_session_ids(buckets, CLIENT_KEYS, gap_ms)
    lower_bound = F.col("slot") - 1
    for name in stage_cols:
        progress = progress.withColumn(
            name, F.min(_first_after(name, lower_bound)).over(session_window)
        )
        lower_bound = F.col(name)
    return progress.groupBy(*SESSION_KEYS).agg(
        F.min("start_ms").alias("start_ms"),
        F.array(*map(F.min, stage_cols)).alias("reached_ms"),
    )


def _first_after(times_col: str, lower_bound: Column) -> Column:
    return F.array_min(F.filter(times_col, lambda time: time > lower_bound))


def _first_after_each(times_col: str, lower_bounds: Column) -> Column:
    return F.transform(lower_bounds, lambda bound: _first_after(times_col, bound))
