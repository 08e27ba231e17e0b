"""Incrementally merge new hits into existing sessions without rereading the original hits.

Only a session's bounds matter for the merge: a new hit joins the session if it falls inside them, or within the
session gap of either end. Stored sessions and new spans therefore use the same window as the initial sessionization.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.operators.sessions import (
    CLIENT_KEYS,
    SESSION_KEYS,
    SESSION_GAP_MS,
    assign_span_session_ids,
)

SPAN_COLUMNS = ("start_ms", "end_ms", "hit_count")


def merge_sessions(
    stored_sessions: DataFrame, new_spans: DataFrame, gap_ms: int = SESSION_GAP_MS
) -> DataFrame:
    """Return the sessions containing a new hit, with ``new_hits`` and the array of stored spans each ``replaces``.

    ``new_spans`` is the result of `merge_spans_by_bucket`. Stored sessions are more than a gap apart, so both the
    rows per client and the length of ``replaces`` are bounded by the time range, not the traffic volume. Clients
    without new hits are filtered out first, so a small batch doesn't shuffle their sessions.
    """
    stored_sessions = stored_sessions.join(new_spans, list(CLIENT_KEYS), "semi")
    spans = stored_sessions.select(
        *CLIENT_KEYS, *SPAN_COLUMNS, F.struct(*SPAN_COLUMNS).alias("stored")
    ).unionByName(
        new_spans.select(
            *CLIENT_KEYS, *SPAN_COLUMNS, F.col("hit_count").alias("new_hits")
        ),
        allowMissingColumns=True,
    )
    return (
        assign_span_session_ids(spans, CLIENT_KEYS, gap_ms)
        .groupBy(*SESSION_KEYS)
        .agg(
            F.min("start_ms").alias("start_ms"),
            F.max("end_ms").alias("end_ms"),
            F.sum("hit_count").alias("hit_count"),
            F.sum("new_hits").alias("new_hits"),
            F.collect_list("stored").alias("replaces"),
        )
        .filter(F.col("new_hits") > 0)
        .drop("session_id")
    )


def to_change_feed(merged_sessions: DataFrame) -> DataFrame:
    """Convert merged sessions to a change feed for a table keyed by ``client_ip`` and ``start_ms``.

    ``change_type`` is 'insert', 'update' or 'delete'. ``end_ms`` and ``hit_count`` are the values after the
    change and ``old_end_ms`` and ``old_hit_count`` those before it, each null where there is no such row.
    ``merge_action`` indicates whether a surviving session was 'inserted', 'updated', or 'joined' from several.
    """
    # Position 0 is the surviving session, with its previous version or null. The rest are deleted sessions.
    versions_expr = """posexplode(array_prepend(
        filter(replaces, stored -> stored.start_ms != start_ms),
        get(filter(replaces, stored -> stored.start_ms = start_ms), 0))) AS (place, old)"""
    return merged_sessions.selectExpr(
        "*", "size(replaces) AS replaced", versions_expr
    ).selectExpr(
        *CLIENT_KEYS,
        "coalesce(old.start_ms, start_ms) AS start_ms",
        "CASE WHEN place > 0 THEN 'delete' WHEN old IS NULL THEN 'insert' ELSE 'update' END AS change_type",
        *(
            f"if(place = 0, {name}, NULL) AS {name}"
            for name in ("end_ms", "hit_count", "new_hits")
        ),
        "if(place = 0, decode(replaced, 0, 'inserted', 1, 'updated', 'joined'), NULL) AS merge_action",
        "old.end_ms AS old_end_ms",
        "old.hit_count AS old_hit_count",
    )
