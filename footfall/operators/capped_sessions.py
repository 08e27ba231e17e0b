"""Sessionization with a maximum length as well as an inactivity gap.

The length limit resets at each session's first hit, so every split depends on the previous one, which no window
function can express. The sequential step is kept small: it processes only overlong sessions, encoded as bitmaps of
millisecond hit times whose size is bounded by the time range. Counting hits and assigning them stays parallel.

The hits are scanned twice: once for the spans of all sessions, and once for the hit times of the overlong ones.
"""

from bisect import bisect_right
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from footfall.functions.clock import floor_to
from footfall.operators.joins import look_up
from footfall.operators.sessions import (
    CLIENT_KEYS,
    SESSION_KEYS,
    SESSION_GAP_MS,
    hits_to_spans,
    merge_spans_into_sessions,
    assign_span_session_ids,
    time_bucket_start,
    merge_spans_by_bucket,
)
from footfall.storage.scratch import materialize

_WORD_MS = 60
_SLOT_KEYS = [*CLIENT_KEYS, "slot"]

Batches = Iterator[pa.RecordBatch]


def sessionize_with_cap(
    hits: DataFrame, max_length_ms: int, gap_ms: int = SESSION_GAP_MS
) -> DataFrame:
    """Like `sessionize`, but a hit more than ``max_length_ms`` after the session start also starts a new session.

    ``opened_by`` records why each session started: 'first', 'gap' or 'length'.
    """
    hit_times = hits.select(*CLIENT_KEYS, "time_ms")
    # A slot of this width contains no inactivity gap and at most one split point.
    slot_ms = min(gap_ms, max_length_ms)
    slots = _build_slot_spans(hit_times, max_length_ms, gap_ms, slot_ms)
    overlong = slots.select(*_SLOT_KEYS, "overlong_from").filter(
        F.isnotnull("overlong_from")
    )
    overlong_hits = look_up(
        hit_times.withColumn("slot", time_bucket_start("time_ms", slot_ms)),
        overlong,
        _SLOT_KEYS,
    )
    hit_counts = materialize(overlong_hits.groupBy(overlong_hits.columns).count())

    splits = _find_split_points(hit_counts, max_length_ms).withColumn(
        "slot", time_bucket_start("cut_ms", slot_ms)
    )
    split_spans = hits_to_spans(
        look_up(hit_counts, splits, _SLOT_KEYS, "left")
    ).withColumns(
        {
            "hit_count": F.col("count"),
            "from_cut": F.coalesce(F.col("time_ms") >= F.col("cut_ms"), F.lit(False)),
        }
    )
    unsplit_spans = (
        slots.filter(F.isnull("overlong_from"))
        .drop("overlong_from")
        .withColumn("from_cut", F.lit(False))
    )

    client_window = Window.partitionBy(*CLIENT_KEYS).orderBy("start_ms")
    idle_ms = F.col("start_ms") - F.lag("end_ms").over(client_window)
    spans = (
        merge_spans_by_bucket(split_spans, (*CLIENT_KEYS, "from_cut"), slot_ms)
        .unionByName(unsplit_spans)
        .withColumn("opens", (idle_ms > gap_ms) | F.col("from_cut"))
        .withColumn("session_id", F.count_if("opens").over(client_window))
    )
    opened_by = (
        F.when(idle_ms.isNull(), "first")
        .when(idle_ms > gap_ms, "gap")
        .otherwise("length")
    )
    return merge_spans_into_sessions(spans).withColumn("opened_by", opened_by)


def _build_slot_spans(
    hit_times: DataFrame, max_length_ms: int, gap_ms: int, slot_ms: int
) -> DataFrame:
    """Build one span per slot, with ``overlong_from`` set to the session start if the session must be split."""
    session_window = Window.partitionBy(*SESSION_KEYS)
    start = F.min("start_ms").over(session_window)
    end = F.max("end_ms").over(session_window)
    spans = assign_span_session_ids(
        merge_spans_by_bucket(hits_to_spans(hit_times), gap_ms=slot_ms), gap_ms=gap_ms
    )
    flagged_spans = spans.withColumn(
        "overlong_from", F.when(end - start > max_length_ms, start)
    )
    return materialize(flagged_spans.drop("pause_ms", "session_id"))


def _find_split_points(hit_counts: DataFrame, max_length_ms: int) -> DataFrame:
    """Return ``client_ip`` and ``cut_ms`` for each hit time at which the length limit starts a new session."""
    session_keys = [*CLIENT_KEYS, "overlong_from"]
    bitmaps = (
        hit_counts.groupBy(
            *session_keys, "slot", floor_to("time_ms", _WORD_MS).alias("base")
        )
        .agg(
            F.bit_or(F.expr(f"shiftleft(1L, int(pmod(time_ms, {_WORD_MS})))")).alias(
                "bits"
            )
        )
        .groupBy(*session_keys, "slot")
        .agg(F.sort_array(F.collect_list(F.struct("base", "bits"))).alias("words"))
    )
    sorted_bitmaps = bitmaps.repartition(*session_keys).sortWithinPartitions(
        *session_keys, "slot"
    )
    udf_input = sorted_bitmaps.select(*session_keys, "words.base", "words.bits")
    return udf_input.mapInArrow(
        _make_split_finder(max_length_ms), "client_ip string, cut_ms bigint"
    )


def _make_split_finder(max_length_ms: int) -> Callable[[Batches], Batches]:
    """Build the ``mapInArrow`` function as a self-contained closure, so executors don't need this package."""

    def find_first_hit_after(
        deadline_ms: int, bases: pa.Array, bits: pa.Array
    ) -> int | None:
        start_index = bisect_right(
            bases, deadline_ms - _WORD_MS, key=lambda base: base.as_py()
        )
        for word_index in range(start_index, len(bases)):
            base = bases[word_index].as_py()
            earliest_ms = max(base, deadline_ms + 1)
            if remaining_bits := bits[word_index].as_py() >> (earliest_ms - base):
                return earliest_ms + (remaining_bits & -remaining_bits).bit_length() - 1
        return None

    def find_splits(batches: Batches) -> Batches:
        current_key, session_start_ms = None, 0
        for batch in batches:
            clients, starts, bases, bits = batch.columns
            row_indexes, split_times = [], []
            for index, key in enumerate(
                zip(clients.to_pylist(), starts.to_pylist(), strict=True)
            ):
                if key != current_key:
                    current_key, session_start_ms = key, key[1]
                split_ms = find_first_hit_after(
                    session_start_ms + max_length_ms,
                    bases[index].values,
                    bits[index].values,
                )
                if split_ms is not None:
                    session_start_ms = split_ms
                    row_indexes.append(index)
                    split_times.append(split_ms)
            if row_indexes:
                yield pa.record_batch(
                    {"client_ip": clients.take(row_indexes), "cut_ms": split_times}
                )

    return find_splits
