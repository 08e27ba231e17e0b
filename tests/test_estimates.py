"""Test that sketches and samples stay within their documented error bounds."""

from collections import Counter, defaultdict

import pytest

from footfall.plans.audience import approx_distinct_visitors
from footfall.plans.automation import heavy_hitters
from footfall.plans.session_stats import approx_session_quantiles
from footfall.plans.sessions import sample_clients, sample_whole_clients
from tests.support import (
    assert_same_rows,
    extract_hits,
    split_sessions,
    read_table_rows,
    to_tuples,
)


@pytest.fixture(scope="module")
def requests(mixed_dir):
    return read_table_rows(mixed_dir, "requests")


def test_distinct_counts_are_within_five_percent(run, mixed_dir, requests):
    hits = extract_hits(requests)
    estimates = run(approx_distinct_visitors, mixed_dir).to_pylist()
    assert {row["log_date"]: row["hit_count"] for row in estimates} == Counter(
        hit["ts"].date() for hit in hits
    )
    for row in estimates:
        for days in (1, 7):
            window_hits = [
                hit
                for hit in hits
                if 0 <= (row["log_date"] - hit["ts"].date()).days < days
            ]
            for metric, column in (("clients", "client_ip"), ("urls", "url")):
                assert row[f"{metric}_{days}d"] == pytest.approx(
                    len({hit[column] for hit in window_hits}), rel=0.05
                )


def test_quantiles_are_within_rank_error_bound(run, mixed_dir, requests):
    durations = defaultdict(list)
    for hits in split_sessions(requests).values():
        durations[hits[0]["ts"].date()].append(hits[-1]["time_ms"] - hits[0]["time_ms"])
    quantiles = to_tuples(run(approx_session_quantiles, mixed_dir))
    assert len(quantiles) == 5 * len(durations)
    for day, percentile, count, duration in quantiles:
        assert count == len(durations[day])
        ranks = [
            rank
            for rank, value in enumerate(sorted(durations[day]), 1)
            if value == duration
        ]
        assert (
            min(abs(rank - percentile * count / 100) for rank in ranks)
            <= 0.002 * count + 1
        )


def test_finds_heavy_hitters_when_cardinality_exceeds_sketch_size(spark):
    num_rows = 200_000
    url_expr = "CASE WHEN id % 500 = 0 THEN 'heavy' WHEN id % 1100 = 1 THEN 'light' ELSE string(id) END AS url"
    [(column, value, estimate, total)] = to_tuples(
        heavy_hitters(spark.range(num_rows).selectExpr(url_expr), ["url"])
    )
    assert (column, value, total) == ("url", "heavy", num_rows)
    assert estimate == pytest.approx(num_rows / 500, abs=num_rows / 1000)


def test_sampled_clients_keep_all_their_sessions(run, mixed_dir, requests):
    sample = run(sample_whole_clients, mixed_dir)
    sampled_clients = set(sample["client_ip"].to_pylist())
    assert sampled_clients
    sessions = {
        key: hits
        for key, hits in split_sessions(requests).items()
        if key[0] in sampled_clients
    }
    assert_same_rows(
        sample.drop_columns("duration_ms"),
        [(*k, v[0]["time_ms"], len(v)) for k, v in sessions.items()],
    )


def test_sample_size_matches_requested_fraction(spark):
    clients_df = spark.range(40_000).selectExpr(
        "format_string('10.0.%d.%d', id div 256, id % 256) AS client_ip"
    )
    assert sample_clients(clients_df, 0.1).count() == pytest.approx(4_000, abs=240)
