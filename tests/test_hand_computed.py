"""Test built-in queries against hand-computed results, using small logs with rows on both sides of each threshold."""

from itertools import combinations

import pytest

from footfall.models.bots import human_engagement_ranking
from footfall.models.session_types import score_unusual_sessions
from footfall.plans.automation import approx_heavy_hitters, similar_clients
from footfall.plans.friction import abandoned_carts, broken_links, slow_response_exits
from footfall.plans.navigation import frequent_page_sequences
from footfall.plans.segments import (
    browser_device_report,
    compare_session_periods,
    explain_server_errors,
)
from footfall.plans.site_graph import (
    click_depth,
    page_communities,
    page_conversion_chance,
    page_importance,
)
from tests.support import assert_same_rows, at, ms, request, to_tuples, write_tables

ORDER_CONFIRMATION_PATH = "/checkout/thanks"


@pytest.fixture
def result_of(run, tmp_path):
    return lambda query, requests, **tables: run(
        query, write_tables(tmp_path, requests=requests, **tables)
    )


def make_page_requests(client: str, pages) -> list[dict]:
    return [request(at(seconds=step), client, page) for step, page in enumerate(pages)]


def test_heavy_hitter_threshold_is_between_one_and_two_per_thousand(result_of):
    urls = ["/heavy"] * 20 + ["/light"] * 9 + [f"/{n}" for n in range(9971)]
    rows = [
        request(at(), "heavy" if n % 500 == 0 else str(n), url)
        for n, url in enumerate(urls)
    ]
    rows += [request(at(), url="/failing", status=500)] * 100
    expected = [("url", "/heavy", 20, 10_000), ("client_ip", "heavy", 20, 10_000)]
    assert_same_rows(result_of(approx_heavy_hitters, rows), expected)


def test_similar_clients_require_min_pages_and_jaccard_similarity(result_of):
    pairs = {"at": (32, 24), "under": (31, 23), "enough": (20, 20), "few": (19, 19)}
    rows = [
        hit
        for name, (num_pages, num_shared) in pairs.items()
        for side in "ab"
        for hit in make_page_requests(
            name + side,
            [f"/{name}/{n}{side * (n >= num_shared)}" for n in range(num_pages)],
        )
    ]
    expected = [
        ("ata", "atb", 32, 32, 24, 0.6),
        ("enougha", "enoughb", 20, 20, 20, 1.0),
    ]
    assert_same_rows(result_of(similar_clients, rows), expected)


@pytest.mark.parametrize(("sessions", "needed"), [(20, 5), (400, 8)])
def test_frequent_sequences_require_min_support(result_of, sessions, needed):
    visits = [["/a", f"/between{n}", "/b"] for n in range(needed)] + [["/c", "/d"]] * (
        needed - 1
    )
    visits += [["/"]] * (sessions - len(visits))
    rows = [
        hit
        for n, pages in enumerate(visits)
        for hit in make_page_requests(str(n), pages)
    ]
    assert_same_rows(
        result_of(frequent_page_sequences, rows),
        [("/a > /b", 2, needed, needed / sessions)],
    )


def test_frequent_sequences_are_limited_to_four_pages(result_of):
    result = result_of(
        frequent_page_sequences,
        [hit for n in range(5) for hit in make_page_requests(str(n), "abcde")],
    )
    expected = {
        " > ".join(pages)
        for length in (2, 3, 4)
        for pages in combinations("abcde", length)
    }
    assert set(result["page_sequence"].to_pylist()) == expected


def test_page_importance_uses_85_percent_damping_factor(result_of):
    scores = {
        page: score
        for page, _, score in to_tuples(
            result_of(page_importance, make_page_requests("one", ["/a", "/b"]))
        )
    }
    assert scores == pytest.approx({"/a": 1 / 2.85, "/b": 1.85 / 2.85}, rel=1e-3)


def test_click_depth_is_shortest_path_from_home_page(result_of):
    rows = make_page_requests("one", ["/", "/b", "/c"]) + make_page_requests(
        "two", ["/in", "/", "/a", "/c"]
    )
    expected = [
        ("/", 0, None),
        ("/a", 1, "/"),
        ("/b", 1, "/"),
        ("/c", 2, "/a"),
        ("/in", None, None),
    ]
    assert_same_rows(result_of(click_depth, rows), expected)


def test_conversion_probability_counts_orders_within_ten_transitions(result_of):
    rows = make_page_requests(
        "buyer", [*(f"/{n}" for n in range(11, 0, -1)), ORDER_CONFIRMATION_PATH]
    ) + make_page_requests("leaver", ["/3"])
    probabilities = {
        page: probability
        for page, _, probability in to_tuples(result_of(page_conversion_chance, rows))
    }
    assert [
        probabilities[page]
        for page in ("/11", "/10", "/3", "/2", ORDER_CONFIRMATION_PATH)
    ] == [0, 0.5, 0.5, 1, 1]


def test_two_linked_triangles_form_separate_communities(result_of):
    rows = make_page_requests(
        "one",
        ["/a/1", "/a/2", "/a/3"] * 3
        + ["/a/1"]
        + ["/b/1", "/b/2", "/b/3"] * 3
        + ["/b/1"],
    )
    result = result_of(page_communities, rows).select(
        ["page", "community", "community_pages"]
    )
    assert_same_rows(
        result,
        [(f"/{group}/{n}", f"/{group}/1", 3) for group in "ab" for n in (1, 2, 3)],
    )


def test_only_failing_session_of_ten_is_scored_as_anomalous(result_of):
    rows = [request(at(), str(n), status=200 if n else 404) for n in range(10)]
    scored = result_of(score_unusual_sessions, rows)
    assert_same_rows(
        scored.select(["client_ip", "unusual_score"]),
        [(str(n), float(n == 0)) for n in range(10)],
    )
    assert "session_id" not in scored.column_names


def test_human_ranking_excludes_labeled_and_predicted_bots(result_of):
    rows = [
        hit
        for n in range(7)
        for hit in make_page_requests(f"bot-{n}", [f"/p/{page}" for page in range(60)])
    ]
    rows += [
        hit
        for n in range(7)
        for hit in make_page_requests(f"person-{n}", ["/", "/a.js"])
    ]
    labeled_clients = [f"{label}-{n}" for n in range(6) for label in ("bot", "person")]
    reviews = [
        (n, client, at(), "bot" in client) for n, client in enumerate(labeled_clients)
    ]
    ranking = result_of(human_engagement_ranking, rows, client_reviews=reviews)
    expected = [(f"person-{n}", n + 1, n + 8) for n in range(7)]
    assert_same_rows(
        ranking.select(["client_ip", "rank_no", "rank_no_with_bots"]), expected
    )


def test_session_has_one_exit_despite_duplicates_and_ties(result_of):
    rows = [request(at(microseconds=100), backend_processing_time=0.001)]
    rows += [request(at(microseconds=900), backend_processing_time=0.5)] * 4
    rows += [
        request(at(0), "other", backend_processing_time=0.001),
        request(at(1), "other"),
    ]
    assert_same_rows(
        result_of(slow_response_exits, rows), [(1.0, 2, 0, 0.0), (256.0, 4, 1, 0.25)]
    )


def test_broken_link_is_attributed_to_strictly_earlier_page(result_of):
    offsets_us = {
        "/older": -9,
        "/source": -3,
        "/logo.png": -2,
        "/api/stock": -1,
        "/at-once": 0,
        "/after": 800,
    }
    rows = [
        request(at(microseconds=offset), url=url) for url, offset in offsets_us.items()
    ]
    rows += [
        request(at(-15), "in-reach", "/edge"),
        request(at(-15, microseconds=-1), "out-of-reach", "/edge"),
    ]
    rows += [
        request(at(0), client, "/gone", 404)
        for client in ("1.1.1.1", "in-reach", "out-of-reach")
    ]
    assert_same_rows(
        result_of(broken_links, rows),
        [("/source", "/gone", 1, 1), ("/edge", "/gone", 1, 1)],
    )


def test_cart_recovery_window_is_seven_days(result_of):
    rows = make_page_requests(
        "buyer", ["/cart", ORDER_CONFIRMATION_PATH]
    ) + make_page_requests("again", [ORDER_CONFIRMATION_PATH, "/checkout", "/cart"])
    rows += [
        *make_page_requests("back", ["/cart", "/checkout"]),
        request(at(days=7, seconds=1), "back", ORDER_CONFIRMATION_PATH),
    ]
    rows += [
        *make_page_requests("late", ["/cart"]),
        request(at(days=7, milliseconds=1), "late", ORDER_CONFIRMATION_PATH),
    ]
    start_ms = ms(at())
    expected = [
        ("again", start_ms, start_ms + 2000, False, None),
        ("back", start_ms, start_ms + 1000, True, ms(at(days=7, seconds=1))),
        ("late", start_ms, start_ms, False, None),
    ]
    assert_same_rows(result_of(abandoned_carts, rows), expected)


def test_session_uses_browser_from_first_hit(result_of):
    mobile_agent = "Mozilla/5.0 (iPhone; like Gecko/1) Mobile/15 Safari/604.1 [App/2]"
    rows = [
        request(at(0), user_agent=mobile_agent),
        request(at(1), user_agent="curl/8"),
        request(at(60)),
    ]
    expected = [
        (True, "iPhone", "Safari", "604", 1, 1, 0, 60_000),
        (False, *["(unknown)"] * 3, 1, 1, 1, 0),
    ]
    assert_same_rows(result_of(browser_device_report, rows), expected)


def test_uniform_change_across_clients_has_zero_standard_error(result_of):
    hit_counts = {("a", 0): 1, ("a", 1): 3, ("b", 0): 5, ("b", 1): 7}
    rows = [
        request(at(days=day), client)
        for (client, day), count in hit_counts.items()
        for _ in range(count)
    ]
    stats_by_metric = {
        metric: stats
        for metric, *stats in to_tuples(result_of(compare_session_periods, rows))
    }
    assert stats_by_metric["hit_count"] == [2, 2, 3, 5, 2, 0, 2, 2]
    assert stats_by_metric["bounce"][2:6] == pytest.approx([0.5, 0, -0.5, 0.125**0.5])


def test_server_errors_are_explained_by_attribute_pair(result_of):
    groups = [
        ("a", "/x", 500, 5),
        ("a", "/y", 200, 5),
        ("b", "/x", 200, 20),
        ("c", "/z", 503, 4),
        ("d", "/y", 200, 2),
    ]
    rows = [
        request(at(), url=url, status=status, backend_ip=ip)
        for ip, url, status, n in groups
        for _ in range(n)
    ]
    expected = [
        ("backend_ip", "a", "", "", 10, 5, 2.0),
        ("backend_ip", "a", "page", "/x", 5, 5, 4.0),
    ]
    assert_same_rows(result_of(explain_server_errors, rows), expected)
