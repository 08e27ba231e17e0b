"""Compute each hit's position and its lag and lead values within its client's timeline.

No task sorts a whole client or session. Hits are sorted within *cells*, and values that cross a cell boundary (a
running count, the previous timestamp, the next page) come from a table with one row per cell. A cell is normally
one client's time bucket (``slot``; see `footfall.operators.sessions`). A bucket that is skewed by a burst of
requests, or by duplicates of one, is split into several cells by range partitioning.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from footfall.functions.urls import strip_query_string
from footfall.operators.sessions import (
    CLIENT_KEYS,
    SKEWED_SLOT_HITS,
    SESSION_KEYS,
    SESSION_GAP_MS,
    find_skewed_buckets,
    assign_span_session_ids,
    time_bucket_start,
)
from footfall.storage.scratch import materialize, materialize_and_measure

CELL_KEYS = (*CLIENT_KEYS, "slot", "slot_part")
CHUNK_BYTES = 32 << 10

# Approximate size of a hit, excluding its URL.
_HIT_BYTES = 64


def sequence_hits(
    hits: DataFrame,
    tiebreakers: Sequence[str] = ("ts", "url"),
    gap_ms: int = SESSION_GAP_MS,
    crowded_slot_hits: int = SKEWED_SLOT_HITS,
) -> DataFrame:
    """Order each client's hits by ``time_ms``, then by the ``tiebreakers`` columns, and add:

    ``session_id``  the 0-based session index per client
    ``hit_no``      the 1-based position among the client's hits
    ``step_no``     the 1-based position within the session
    ``gap_ms``      the time since the client's previous hit; null for its first
    ``next_hit``    ``time_ms`` and ``tiebreakers`` of the session's next hit, as a struct; null for its last

    The `CELL_KEYS` columns are retained for `with_lead_values`. The optimizer prunes the work for unused columns.
    """
    order_by = ["time_ms", *tiebreakers]
    cell_hits = _assign_cells(hits, order_by, gap_ms, crowded_slot_hits)

    client_window = Window.partitionBy(*CLIENT_KEYS).orderBy("slot", "slot_part")
    session_window = Window.partitionBy(*SESSION_KEYS).orderBy("slot", "slot_part")
    boundaries = _build_numbered_cells(
        cell_hits, gap_ms, F.min(F.struct(*order_by)).alias("first_hit")
    ).select(
        *CELL_KEYS,
        "session_id",
        F.col("pause_ms").alias("_pause"),
        (F.sum("hit_count").over(client_window) - F.col("hit_count")).alias(
            "_hits_before"
        ),
        (F.sum("hit_count").over(session_window) - F.col("hit_count")).alias(
            "_steps_before"
        ),
        F.lead("first_hit").over(session_window).alias("_hit_after"),
    )

    cell_window = Window.partitionBy(*CELL_KEYS).orderBy(*order_by)
    # Applying lead() to a prebuilt struct would carry a second copy of each URL through the shuffle.
    next_hit = F.struct(
        *(F.lead(name).over(cell_window).alias(name) for name in order_by)
    )
    within_cell_cols = {
        "hit_no": F.row_number().over(cell_window),
        "gap_ms": F.col("time_ms") - F.lag("time_ms").over(cell_window),
        "next_hit": next_hit,
    }
    cross_cell_cols = {
        "hit_no": F.col("hit_no") + F.col("_hits_before"),
        "step_no": F.col("hit_no") + F.col("_steps_before"),
        "gap_ms": F.coalesce("gap_ms", "_pause"),
        "next_hit": F.nvl2("next_hit.time_ms", "next_hit", "_hit_after"),
    }
    # The window leaves the hits partitioned and sorted by cell, so a sort-merge join avoids reshuffling them.
    joined = cell_hits.withColumns(within_cell_cols).join(
        boundaries.hint("merge"), list(CELL_KEYS)
    )
    return joined.withColumns(cross_cell_cols).drop(
        "_pause", "_hits_before", "_steps_before", "_hit_after"
    )


def with_next_page(hits: DataFrame) -> DataFrame:
    """Run `sequence_hits` and add ``page``, plus ``next_page`` and ``dwell_ms`` (null for a session's last hit)."""
    next_hit = F.col("next_hit")
    return sequence_hits(hits.select(*CLIENT_KEYS, "time_ms", "ts", "url")).withColumns(
        {
            "page": strip_query_string("url"),
            "next_page": strip_query_string(next_hit.url),
            "dwell_ms": next_hit.time_ms - F.col("time_ms"),
        }
    )


def with_lead_values(
    hits: DataFrame,
    column: str,
    steps: int,
    order_by: Sequence[str] = ("hit_no",),
    keep: Sequence[str] | None = None,
) -> DataFrame:
    """Add ``ahead``, an ordered array of the non-null ``column``'s values in the session's next ``steps`` rows.

    The array is padded with nulls where the session ends. ``hits`` is the result of `sequence_hits`, or any subset
    of its rows. If ``hit_no`` isn't otherwise needed, pass the hits' sort columns as ``order_by`` to skip computing it.

    The hits are sorted once and materialized with the columns in ``keep`` (all by default). Only the last rows of
    each cell are then joined to the first values of the following cells.
    """
    cell_window = Window.partitionBy(*CELL_KEYS).orderBy(*order_by)
    output_cols = list(
        dict.fromkeys([*CELL_KEYS, "session_id", column, *(keep or hits.columns)])
    )
    leads = F.array_compact(
        F.array(*(F.lead(column, step + 1).over(cell_window) for step in range(steps)))
    )
    df = materialize(
        hits.select(
            *output_cols,
            F.row_number().over(cell_window).alias("_place"),
            leads.alias("ahead"),
        )
    )

    lead_window = (
        Window.partitionBy(*SESSION_KEYS)
        .orderBy("slot", "slot_part")
        .rowsBetween(1, steps)
    )
    cross_cell_leads = (
        df.filter(F.col("_place") <= steps)
        .groupBy(*CELL_KEYS, "session_id")
        .agg(
            F.sort_array(F.collect_list(F.struct("_place", column)))[column].alias(
                "_first"
            )
        )
        .select(
            *CELL_KEYS,
            F.slice(
                F.flatten(F.collect_list("_first").over(lead_window)), 1, steps
            ).alias("_beyond"),
        )
    )
    is_tail = F.size("ahead") < steps
    padded_leads = F.array(
        *(F.get(F.concat("ahead", "_beyond"), step) for step in range(steps))
    )
    tail_rows = (
        df.filter(is_tail)
        .join(cross_cell_leads.hint("merge"), list(CELL_KEYS))
        .select(*output_cols, padded_leads)
    )
    return df.filter(~is_tail).select(*output_cols, "ahead").union(tail_rows)


def collect_hit_chunks(
    hits: DataFrame,
    fields: Sequence[str],
    gap_ms: int = SESSION_GAP_MS,
    crowded_slot_hits: int = SKEWED_SLOT_HITS,
) -> DataFrame:
    """Collect each session's hits into arrays of up to roughly `CHUNK_BYTES`, usually one per cell.

    The ``hits`` column holds structs of ``time_ms`` and ``fields``, sorted by those columns. A session's chunks are
    ordered by ``slot`` and ``slot_part``. Each is also a span, so `merge_spans_into_sessions` can merge them.
    """
    order_by = ["time_ms", *fields]
    cell_hits = _assign_cells(hits, order_by, gap_ms, crowded_slot_hits)
    preceding = (
        Window.partitionBy(*CELL_KEYS)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    chunk_index = F.floor(
        F.zeroifnull(F.sum(F.octet_length("url") + _HIT_BYTES).over(preceding))
        / CHUNK_BYTES
    )
    grouped = cell_hits.withColumn("_piece", chunk_index).groupBy(*CELL_KEYS, "_piece")
    arrays = grouped.agg(
        *_span_aggregates(),
        F.sort_array(F.collect_list(F.struct(*order_by))).alias("hits"),
    )
    chunks = arrays.join(
        _build_numbered_cells(cell_hits, gap_ms)
        .select(*CELL_KEYS, "session_id")
        .hint("merge"),
        list(CELL_KEYS),
    )
    slot_part = F.shiftleft(F.col("slot_part").cast("long"), 32) + F.col("_piece")
    return chunks.withColumn("slot_part", slot_part).drop("_piece")


def _span_aggregates() -> list[Column]:
    return [
        F.min("time_ms").alias("start_ms"),
        F.max("time_ms").alias("end_ms"),
        F.count("*").alias("hit_count"),
    ]


def _build_numbered_cells(
    cell_hits: DataFrame, gap_ms: int, *extra_aggs: Column
) -> DataFrame:
    return assign_span_session_ids(
        cell_hits.groupBy(*CELL_KEYS).agg(*_span_aggregates(), *extra_aggs),
        CLIENT_KEYS,
        gap_ms,
        order=("slot", "slot_part"),
    )


def _assign_cells(
    hits: DataFrame, order_by: Sequence[str], gap_ms: int, crowded_slot_hits: int
) -> DataFrame:
    """Add ``slot`` and ``slot_part`` so that cells cover consecutive ranges of ``order_by``."""
    bucket_keys = [*CLIENT_KEYS, "slot"]
    bucketed = hits.withColumns(
        {"slot": time_bucket_start("time_ms", gap_ms), "slot_part": F.lit(0)}
    )
    if (
        skewed_buckets := find_skewed_buckets(bucketed, bucket_keys, crowded_slot_hits)
    ) is None:
        return bucketed

    # A unique row id lets a range boundary fall between duplicates. The ids and ranges are materialized
    # because they are nondeterministic and could change on a task retry.
    numbered = bucketed.join(skewed_buckets, bucket_keys, "semi").withColumn(
        "_serial", F.monotonically_increasing_id()
    )
    numbered, metrics = materialize_and_measure(numbered, hits=F.count("*"))
    repartitioned = numbered.repartitionByRange(
        2 * metrics["hits"] // crowded_slot_hits + 1, *CLIENT_KEYS, *order_by, "_serial"
    )
    skewed_hits = materialize(
        repartitioned.withColumn("slot_part", F.spark_partition_id()).drop("_serial")
    )
    return bucketed.join(skewed_buckets, bucket_keys, "anti").unionByName(skewed_hits)
