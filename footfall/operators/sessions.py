"""Sessionization by inactivity gap.

Consecutive hits with the same key belong to one session unless they are *more* than ``gap_ms`` apart. Sessions
have no maximum length, and their boundaries do not depend on input order or duplicate rows.

A window over each client's raw hits would skew badly, sending all of a crawler's traffic to one task. Instead,
hits are grouped into time buckets (the ``slot`` column) as wide as the gap. A key's hits in one bucket always
share a session, so an aggregation with map-side combine reduces them to one *span* (``start_ms``, ``end_ms``,
``hit_count``). Only spans go through the per-client window: at most 96 per client per day at the default gap,
regardless of traffic volume.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from footfall.functions.clock import MINUTE_MS, floor_to
from footfall.storage.scratch import materialize

SESSION_GAP_MS = 15 * MINUTE_MS
CLIENT_KEYS = ("client_ip",)
SESSION_KEYS = ("client_ip", "session_id")
SKEWED_SLOT_HITS = 200_000

_SAMPLES_PER_SKEWED_SLOT = 200

# Additional session columns: name -> (aggregate, input). The aggregate is applied per time bucket and again to
# the partial results, so it must support re-aggregation, as sum, min and max do.
Measures = Mapping[str, tuple[Callable[[Column | str], Column], Column | str]]

_SPAN_MEASURES: Measures = {
    "start_ms": (F.min, "start_ms"),
    "end_ms": (F.max, "end_ms"),
    "hit_count": (F.sum, "hit_count"),
}


def sessionize(
    hits: DataFrame,
    keys: Sequence[str] = CLIENT_KEYS,
    gap_ms: int = SESSION_GAP_MS,
    measures: Measures | None = None,
) -> DataFrame:
    """Aggregate ``hits`` into one row per session. ``keys`` and ``time_ms`` must be non-null.

    Output columns: the keys, ``session_id`` (zero-based per key, in time order), ``start_ms``, ``end_ms``,
    ``hit_count``, the ``measures`` and ``duration_ms``.
    """
    spans = merge_spans_by_bucket(hits_to_spans(hits), keys, gap_ms, measures)
    return merge_spans_into_sessions(
        assign_span_session_ids(spans, keys, gap_ms), keys, measures
    )


def add_session_columns(
    hits: DataFrame, keys: Sequence[str] = CLIENT_KEYS, gap_ms: int = SESSION_GAP_MS
) -> DataFrame:
    """Add ``session_id``, ``session_start_ms``, ``session_end_ms`` and ``session_hits`` to every hit."""
    return add_session_columns_to_spans(hits_to_spans(hits), keys, gap_ms).drop(
        *_SPAN_MEASURES
    )


def add_session_columns_to_spans(
    spans: DataFrame,
    keys: Sequence[str] = CLIENT_KEYS,
    gap_ms: int = SESSION_GAP_MS,
    crowded_slot_hits: int = SKEWED_SLOT_HITS,
) -> DataFrame:
    """Add the same columns as `add_session_columns` to spans, which each aggregate hits from one session.

    Skewed buckets use a salted join: their session columns are replicated for each salt value. The salt does not
    depend on row content, so even identical rows are spread across tasks.
    """
    session_window = Window.partitionBy(*keys, "session_id")
    session_lookup = assign_span_session_ids(
        merge_spans_by_bucket(spans, keys, gap_ms), keys, gap_ms
    ).select(
        *keys,
        "slot",
        "session_id",
        F.min("start_ms").over(session_window).alias("session_start_ms"),
        F.max("end_ms").over(session_window).alias("session_end_ms"),
        F.sum("hit_count").over(session_window).alias("session_hits"),
    )
    bucketed = spans.withColumn("slot", time_bucket_start("start_ms", gap_ms))
    join_keys = [*keys, "slot"]
    if (
        skewed := find_skewed_buckets(bucketed, join_keys, crowded_slot_hits)
    ) is not None:
        num_salts = F.coalesce(F.ceil(2 * F.col("_load") / crowded_slot_hits), F.lit(1))
        # The salt is nondeterministic, so materialize it: a retried task may assign different row IDs.
        salted = bucketed.join(skewed, join_keys).withColumn(
            "_part", F.pmod(F.monotonically_increasing_id(), num_salts)
        )
        non_skewed = bucketed.join(skewed, join_keys, "anti").withColumn(
            "_part", F.lit(0)
        )
        bucketed = non_skewed.unionByName(materialize(salted.drop("_load")))
        session_lookup = session_lookup.join(skewed, join_keys, "left").withColumn(
            "_part", F.explode(F.sequence(F.lit(0), num_salts - 1))
        )
        session_lookup = session_lookup.drop("_load")
        join_keys = [*join_keys, "_part"]
    # Force a sort-merge join: both sides grow with the log, so broadcasting based on a size estimate is unsafe.
    return bucketed.join(session_lookup.hint("merge"), join_keys).drop("slot", "_part")


def find_skewed_buckets(
    df: DataFrame, bucket_keys: Sequence[str], max_rows: int
) -> DataFrame | None:
    """Return the buckets whose estimated row count, ``_load``, exceeds ``max_rows``, or None if there are none.

    Counts are estimated from a sample. Sampling only affects partitioning, never the query result.
    """
    fraction = min(1.0, _SAMPLES_PER_SKEWED_SLOT / max_rows)
    estimates = (
        df.select(*bucket_keys)
        .sample(fraction, seed=0)
        .groupBy(*bucket_keys)
        .agg((F.count("*") / fraction).alias("_load"))
    )
    skewed = estimates.filter(F.col("_load") > max_rows)
    return None if skewed.isEmpty() else materialize(skewed)


def join_events_to_sessions(
    events: DataFrame,
    sessions: DataFrame,
    grace_ms: int = 0,
    gap_ms: int = SESSION_GAP_MS,
) -> DataFrame:
    """Join each event to the client's session that contains its ``time_ms`` or ended at most ``grace_ms`` earlier.

    Unmatched events are dropped. Sessions are exploded into the time buckets they cover, which turns the range
    join into an equi-join with at most two candidate sessions per event.
    """
    if grace_ms > gap_ms:
        raise ValueError(
            "with a grace period above the gap, an event could belong to several sessions"
        )
    grace_end_ms = F.col("end_ms") + grace_ms
    buckets = F.sequence(
        time_bucket_start("start_ms", gap_ms),
        time_bucket_start(grace_end_ms, gap_ms),
        F.lit(gap_ms),
    )
    return (
        events.withColumn("slot", time_bucket_start("time_ms", gap_ms))
        .join(
            sessions.withColumn("slot", F.explode(buckets)).hint("merge"),
            [*CLIENT_KEYS, "slot"],
        )
        .filter(F.col("time_ms").between(F.col("start_ms"), grace_end_ms))
        .drop("slot")
    )


def compute_hit_gaps(hits: DataFrame) -> DataFrame:
    """Return the gaps between each client's consecutive hits, as ``gap_ms`` and the ``count`` of gaps per row.

    Duplicate timestamps produce gaps of 0, the only rows whose count can exceed 1. Gaps within a time bucket come
    from its collected distinct timestamps, a set bounded by the bucket width. Gaps between buckets come from spans.
    """
    buckets = hits.groupBy(
        *CLIENT_KEYS, time_bucket_start("time_ms").alias("slot")
    ).agg(
        F.sort_array(F.collect_set("time_ms")).alias("times"),
        F.count("*").alias("hits"),
    )
    # A bucket's first timestamp has a null gap, so its row is reused to count the bucket's duplicate timestamps.
    gaps = F.transform(
        "times", lambda time_ms, index: time_ms - F.get("times", index - 1)
    )
    duplicate_count = F.col("hits") - F.size("times")
    intra_bucket = buckets.select(
        *CLIENT_KEYS, duplicate_count.alias("ties"), gaps.alias("gaps")
    ).withColumn("gap", F.explode("gaps"))
    gap_count = F.when(F.isnull("gap"), F.col("ties")).otherwise(1)
    intra_bucket = intra_bucket.select(
        *CLIENT_KEYS, F.zeroifnull("gap").alias("gap_ms"), gap_count.alias("count")
    )
    inter_bucket = assign_span_session_ids(
        merge_spans_by_bucket(hits_to_spans(hits))
    ).select(*CLIENT_KEYS, "pause_ms", F.lit(1))
    return intra_bucket.filter(F.col("count") > 0).union(
        inter_bucket.filter(F.isnotnull("pause_ms"))
    )


def time_bucket_start(time_ms: Column | str, gap_ms: int = SESSION_GAP_MS) -> Column:
    """Return the start of the time bucket that contains ``time_ms``."""
    if gap_ms < 1:
        raise ValueError(f"gap_ms must be positive, not {gap_ms}")
    return floor_to(time_ms, gap_ms)


def hits_to_spans(hits: DataFrame) -> DataFrame:
    """Convert each hit to a single-hit span."""
    time_ms = F.col("time_ms")
    return hits.withColumns(
        {"start_ms": time_ms, "end_ms": time_ms, "hit_count": F.lit(1).cast("long")}
    )


def merge_spans_by_bucket(
    spans: DataFrame,
    keys: Sequence[str] = CLIENT_KEYS,
    gap_ms: int = SESSION_GAP_MS,
    measures: Measures | None = None,
) -> DataFrame:
    """Merge spans that share a key and start in the same time bucket (``slot``)."""
    agg_exprs = [
        agg_func(column).alias(name)
        for name, (agg_func, column) in (_SPAN_MEASURES | (measures or {})).items()
    ]
    return spans.groupBy(
        *keys, time_bucket_start("start_ms", gap_ms).alias("slot")
    ).agg(*agg_exprs)


def assign_span_session_ids(
    spans: DataFrame,
    keys: Sequence[str] = CLIENT_KEYS,
    gap_ms: int | Column = SESSION_GAP_MS,
    order: Sequence[str] = ("start_ms",),
) -> DataFrame:
    """Add ``session_id`` and ``pause_ms``, the idle time before each span. Spans may overlap."""
    key_window = Window.partitionBy(*keys).orderBy(*order)
    max_previous_end = F.max("end_ms").over(
        key_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    spans_with_gaps = spans.withColumn("pause_ms", F.col("start_ms") - max_previous_end)
    return spans_with_gaps.withColumn(
        "session_id", F.count_if(F.col("pause_ms") > gap_ms).over(key_window)
    )


def merge_spans_into_sessions(
    spans: DataFrame,
    keys: Sequence[str] = CLIENT_KEYS,
    measures: Measures | None = None,
) -> DataFrame:
    """Merge spans into one row per key and ``session_id``. Each measure is read from the column of the same name."""
    agg_exprs = [
        agg_func(name).alias(name)
        for name, (agg_func, _) in (_SPAN_MEASURES | (measures or {})).items()
    ]
    sessions = spans.groupBy(*keys, "session_id").agg(*agg_exprs)
    return sessions.withColumn("duration_ms", F.col("end_ms") - F.col("start_ms"))


def sessions_cte(
    hits: str, name: str = "session", keys: str = "client_ip", order: str = "time_ms"
) -> str:
    """Build DuckDB CTEs ``<name>_hits`` and ``<name>s`` from the relation ``hits`` using plain window functions."""
    return f"""
{name}_gaps AS MATERIALIZED (
    SELECT *, row_number() OVER timeline AS hit_no, time_ms - lag(time_ms) OVER timeline AS gap_ms
    FROM {hits} WINDOW timeline AS (PARTITION BY {keys} ORDER BY {order})),
{name}_hits AS MATERIALIZED (
    SELECT *, count(*) FILTER (gap_ms > 900000) OVER (PARTITION BY {keys} ORDER BY hit_no) AS session_id
    FROM {name}_gaps),
{name}s AS (
    SELECT {keys}, session_id, min(time_ms) AS start_ms, max(time_ms) AS end_ms, count(*) AS hit_count,
           max(time_ms) - min(time_ms) AS duration_ms,
           CAST(make_timestamp(1000 * min(time_ms)) AS DATE) AS session_date
    FROM {name}_hits GROUP BY ALL)"""
