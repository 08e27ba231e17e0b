"""Compare the session operators with a reference implementation that processes each client's hits sequentially."""

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from footfall.operators.capped_sessions import sessionize_with_cap
from footfall.operators.funnel import compute_funnel_progress
from footfall.operators.sequence import (
    CELL_KEYS,
    collect_hit_chunks,
    with_lead_values,
    sequence_hits,
)
from footfall.operators.sessions import SESSION_KEYS, add_session_columns, sessionize
from tests.support import (
    assert_same_rows,
    at,
    request,
    make_requests_df,
    split_sessions,
    to_tuples,
)


@pytest.fixture(scope="module")
def requests():
    """Generate random requests with gaps near the session thresholds, plus one client that skews a single slot."""
    rng = random.Random(7)
    gaps_us = [
        0,
        1,
        999,
        1_000,
        60_000_000,
        300_000_000,
        899_999_000,
        900_000_000,
        900_001_000,
        10**10,
    ]
    rows = []
    for client in range(12):
        elapsed_us = 0
        for _ in range(60):
            elapsed_us += rng.choice(gaps_us[: 6 + client % 5])
            rows.append(
                request(
                    at(microseconds=elapsed_us),
                    f"client-{client}",
                    f"/{rng.randrange(4)}",
                )
            )
    rows += [
        request(at(milliseconds=rng.randrange(500)), "flood", f"/{rng.randrange(4)}")
        for _ in range(150)
    ]
    rows += [request(at(1), "flood", "/copy")] * 250 + [
        request(at(minutes), "flood") for minutes in (-1, 16)
    ]
    rng.shuffle(rows)
    return rows


@pytest.fixture(scope="module")
def hits(spark, requests):
    return make_requests_df(spark, requests)


def summarize_sessions(sessions: dict) -> list[tuple]:
    return [
        (*key, hits[0]["time_ms"], hits[-1]["time_ms"], len(hits))
        for key, hits in sessions.items()
    ]


@pytest.mark.parametrize("gap_ms", [1, 60_000, 900_000])
def test_sessions_split_only_when_gap_exceeds_threshold(hits, requests, gap_ms):
    assert_same_rows(
        sessionize(hits, gap_ms=gap_ms).drop("duration_ms"),
        summarize_sessions(split_sessions(requests, gap_ms)),
    )


def test_sessions_match_spark_session_window(hits):
    windows = hits.groupBy(
        "client_ip", F.session_window(F.timestamp_millis("time_ms"), "15 minutes")
    )
    expected_df = windows.agg(F.min("time_ms"), F.count("*")).drop("session_window")
    assert_same_rows(
        sessionize(hits).select("client_ip", "start_ms", "hit_count"),
        to_tuples(expected_df),
    )


def test_gap_must_be_positive(hits):
    with pytest.raises(ValueError, match="positive"):
        sessionize(hits, gap_ms=0)


def test_session_columns_are_added_to_every_hit(hits, requests):
    actual_df = add_session_columns(hits).select(
        *SESSION_KEYS, "session_start_ms", "session_end_ms", "session_hits"
    )
    assert_same_rows(
        actual_df,
        [
            row
            for row in summarize_sessions(split_sessions(requests))
            for _ in range(row[-1])
        ],
    )


@pytest.mark.parametrize("max_ms", [59, 600_000, 3_600_000])
def test_duration_cap_resets_at_each_session_start(hits, requests, max_ms):
    capped_df = sessionize_with_cap(hits, max_ms).drop("duration_ms", "opened_by")
    assert_same_rows(
        capped_df, summarize_sessions(split_sessions(requests, max_ms=max_ms))
    )


@pytest.mark.parametrize("crowded_slot_hits", [20, 1_000_000])
def test_lag_and_lead_values_span_cell_boundaries(
    hits, requests, many_partitions, crowded_slot_hits
):
    expected = []
    hit_counts = Counter()
    previous_ms = {}
    for (client, session_id), session_hits in split_sessions(requests).items():
        urls = [hit["url"] for hit in session_hits] + [None] * 3
        for step, hit in enumerate(session_hits, 1):
            hit_counts[client] += 1
            gap_ms = (
                hit["time_ms"] - previous_ms[client] if client in previous_ms else None
            )
            previous_ms[client] = hit["time_ms"]
            next_urls = urls[step : step + 3]
            expected.append(
                (
                    client,
                    session_id,
                    hit_counts[client],
                    step,
                    gap_ms,
                    hit["url"],
                    next_urls[0],
                    next_urls,
                )
            )

    sequenced_df = with_lead_values(
        sequence_hits(hits, crowded_slot_hits=crowded_slot_hits), "url", steps=3
    )
    actual_df = sequenced_df.select(
        *SESSION_KEYS, "hit_no", "step_no", "gap_ms", "url", "next_hit.url", "ahead"
    )
    assert_same_rows(actual_df, expected)


def test_bursts_and_duplicates_are_distributed_across_cells(
    hits, requests, many_partitions
):
    chunks = (
        collect_hit_chunks(hits, ("ts", "url"), crowded_slot_hits=100)
        .orderBy(*CELL_KEYS)
        .collect()
    )
    assert max(len(chunk.hits) for chunk in chunks) < 100
    actual = [
        (chunk.client_ip, chunk.session_id, hit.url)
        for chunk in chunks
        for hit in chunk.hits
    ]
    assert actual == [
        (*key, hit["url"])
        for key, session_hits in split_sessions(requests).items()
        for hit in session_hits
    ]


def test_funnel_matches_earliest_hit_strictly_after_previous_step(hits, requests):
    urls = ["/0", "/1", "/1", "/2", "/3"]
    expected = []
    for key, session_hits in split_sessions(requests).items():
        step_times = [session_hits[0]["time_ms"] - 1]
        for url in urls:
            hit_times = [hit["time_ms"] for hit in session_hits if hit["url"] == url]
            candidate_times = [
                time
                for time in hit_times
                if step_times[-1] is not None and time > step_times[-1]
            ]
            step_times.append(min(candidate_times, default=None))
        expected.append((*key, session_hits[0]["time_ms"], step_times[1:]))
    assert_same_rows(
        compute_funnel_progress(hits, [F.col("url") == url for url in urls]), expected
    )
