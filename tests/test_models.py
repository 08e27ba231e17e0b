"""Test that models beat simple baselines on held-out data and do not leak future data."""

import math
import random
from collections import Counter
from datetime import UTC, datetime
from itertools import pairwise

import numpy as np
import pandas as pd
import pytest

from footfall.models.bots import classify_bot_clients, rank_human_clients
from footfall.models.forecasts import (
    forecast_request_load,
    predict_next_minute_load,
    predict_unique_urls,
)
from footfall.models.next_page import predict_next_page
from footfall.models.recommendations import product_suggestions, recommend_products
from footfall.models.routes import learn_url_templates, session_route_counts
from footfall.models.session_outcomes import (
    predict_session_conversion,
    predict_session_length,
)
from footfall.models.session_types import cluster_sessions, score_session_anomalies
from footfall.models.timeout import learn_session_timeout
from footfall.operators.sessions import sessionize
from tests.support import (
    assert_same_rows,
    at,
    make_df,
    extract_hits,
    ms,
    request,
    make_requests_df,
    split_sessions,
    read_table_rows,
    to_tuples,
    write_tables,
)

CUTOFF = datetime(2024, 3, 6, tzinfo=UTC)
# Maps each model to its key columns and prediction column.
PREDICTION_COLUMNS = {
    forecast_request_load: (["minute_start"], "predicted_rps"),
    predict_unique_urls: (["client_ip"], "predicted_urls"),
    predict_session_length: (["client_ip", "start_ms"], "predicted_ms"),
    predict_session_conversion: (["client_ip", "start_ms"], "score"),
    predict_next_page: (["client_ip", "hit_no"], "predicted_page"),
}
LOG_END = datetime(2024, 3, 8, 6, tzinfo=UTC)


@pytest.fixture(scope="module")
def large_dir(run, samples):
    for query in (*PREDICTION_COLUMNS, classify_bot_clients, recommend_products):
        run.start(query, f"{samples}/sf0.1")
    return f"{samples}/sf0.1"


@pytest.fixture(scope="module")
def shortened_dir(run, mixed_dir, tmp_path_factory):
    rows = [
        row for row in read_table_rows(mixed_dir, "requests") if row["ts"] < LOG_END
    ]
    data_dir = write_tables(tmp_path_factory.mktemp("shortened"), requests=rows)
    for query in PREDICTION_COLUMNS:
        run.start(query, mixed_dir)
        run.start(query, data_dir)
    return data_dir


def root_mean_square(errors: pd.Series) -> float:
    return math.sqrt((errors**2).mean())


def compute_roc_auc(labels: pd.Series, scores: pd.Series) -> float:
    labels = labels.astype(bool)
    return (scores.rank()[labels].mean() - (labels.sum() + 1) / 2) / (~labels).sum()


def test_load_forecast_beats_mean_and_persistence_baselines(run, large_dir):
    forecast = (
        run(forecast_request_load, large_dir).to_pandas().sort_values("minute_start")
    )
    assert len(forecast) == 1440
    rmse = root_mean_square(forecast.predicted_rps - forecast.actual_rps)
    assert rmse < min(
        forecast.actual_rps.std(ddof=0), root_mean_square(forecast.actual_rps.diff())
    )


def test_load_forecast_is_robust_to_spike_in_training_data(spark):
    load_df = spark.range(3 * 1440).selectExpr(
        f"timestamp_millis({ms(CUTOFF)} + id * 60000) AS ts",
        "if(id = 99, 100000, int(20 + 15 * sin(id / 50))) AS load",
    )
    requests_df = load_df.selectExpr(
        "ts", "unix_millis(ts) AS time_ms", "explode(sequence(1, load))"
    )
    forecast = (
        predict_next_minute_load(requests_df, LOG_END.date()).toArrow().to_pandas()
    )
    assert (
        root_mean_square(forecast.predicted_rps - forecast.actual_rps)
        < 0.3 * forecast.actual_rps.std()
    )


@pytest.mark.parametrize(
    ("hours", "factor", "extra"),
    [(6, 100, 0), (2, 1, 2000), (2, 1, 200), (12, 3, 0), (3, 0, 0), (1 / 60, 1, 5000)],
)
def test_load_forecast_tracks_surges_and_outages(spark, samples, hours, factor, extra):
    noon = ms(datetime(2024, 3, 8, 12, tzinfo=UTC))
    ts_expr = f"explode(array_repeat(ts, if(unix_millis(ts) - {noon} BETWEEN 0 AND {hours * 3.6e6 - 1}, {factor}, 1)))"
    scaled_df = spark.read.parquet(f"{samples}/sf0.1/requests.parquet").selectExpr(
        f"{ts_expr} AS ts"
    )
    extra_df = spark.range(round(hours * 60) * extra).selectExpr(
        f"timestamp_millis({noon} + id div {extra} * 60000)"
    )
    requests_df = scaled_df.union(extra_df).selectExpr(
        "ts", "unix_millis(ts) AS time_ms"
    )
    forecast = (
        predict_next_minute_load(requests_df, LOG_END.date())
        .toArrow()
        .to_pandas()
        .sort_values("minute_start")
    )
    rmse = root_mean_square(forecast.predicted_rps - forecast.actual_rps)
    assert rmse <= 1.05 * root_mean_square(forecast.actual_rps.diff())


@pytest.mark.parametrize(
    ("query", "unit", "ratio"),
    [(predict_session_length, "ms", 0.98), (predict_unique_urls, "urls", 0.95)],
)
def test_regression_models_beat_mean_baseline(run, large_dir, query, unit, ratio):
    result = run(query, large_dir).to_pandas()
    actual = np.log1p(result[f"actual_{unit}"])
    predicted = np.log1p(result[f"predicted_{unit}"])
    assert predicted.between(0, 100).all()
    assert root_mean_square(predicted - actual) <= ratio * actual.std(ddof=0)


def test_conversion_scores_rank_converted_sessions_higher(run, large_dir):
    sessions = run(predict_session_conversion, large_dir).to_pandas()
    assert sessions.score.between(0, 1).all()
    assert compute_roc_auc(sessions.converted, sessions.score) >= 0.57


def test_next_page_beats_majority_class_baseline(run, large_dir):
    hits = run(predict_next_page, large_dir).to_pandas()
    assert hits.predicted_page.notna().all()
    assert (
        hits.predicted_page == hits.actual_page
    ).sum() >= 1.5 * hits.actual_page.value_counts().max()


def test_bot_scores_meet_auc_threshold_on_test_split(run, large_dir):
    clients = run(classify_bot_clients, large_dir).to_pandas()
    assert clients.bot_score.between(0, 1).all()
    held_out = clients[clients.split_name == "test"]
    assert compute_roc_auc(held_out.is_bot, held_out.bot_score) >= 0.85


def test_recommendation_hit_rate_beats_popularity_baseline(run, large_dir):
    hits = pd.read_parquet(f"{large_dir}/requests.parquet").query(
        "elb_status_code == backend_status_code == 200"
    )
    hits["product"] = hits.url.str.extract(r"^[^?]*?/p/([^?]+)")
    views = hits.dropna(subset="product")
    splits = views[views.ts < CUTOFF], views[views.ts >= CUTOFF]
    train, test = (
        set(zip(split.client_ip, split["product"], strict=True)) for split in splits
    )
    top_products = (
        pd.Series([product for _, product in train]).value_counts().index[:500]
    )
    clients = {client for client, _ in train}
    baseline = {
        pair
        for c in clients
        for pair in [(c, p) for p in top_products if (c, p) not in train][:10]
    }

    recommendations = (
        run(recommend_products, large_dir)
        .to_pandas()
        .sort_values(["client_ip", "rank_no"])
    )
    pairs = set(zip(recommendations.client_ip, recommendations["product"], strict=True))
    assert len(recommendations) == len(pairs - train) == 10 * len(clients)
    assert not (recommendations.groupby("client_ip").score.diff() > 0).any()
    assert len({client for client, _ in pairs & test}) > len(
        {client for client, _ in baseline & test}
    )


def test_recommendations_are_limited_to_unseen_products(spark):
    views = [("all", "a"), ("all", "b"), ("all", "c"), ("one", "a"), ("none", "")]
    df = make_requests_df(
        spark,
        [
            request(at(n), client, f"/p/{item}?x")
            for n, (client, item) in enumerate(views)
        ],
    )
    assert sorted(
        to_tuples(product_suggestions(df).select("client_ip", "product"))
    ) == [("one", "b"), ("one", "c")]


@pytest.mark.parametrize("query", PREDICTION_COLUMNS)
def test_future_data_does_not_leak_into_predictions(
    run, mixed_dir, shortened_dir, query
):
    key_cols, prediction_col = PREDICTION_COLUMNS[query]
    full = run(query, mixed_dir).to_pandas().set_index(key_cols)[prediction_col]
    truncated = (
        run(query, shortened_dir).to_pandas().set_index(key_cols)[prediction_col]
    )
    if query is forecast_request_load:
        truncated = truncated[truncated.index <= LOG_END]
    assert truncated.nunique() > 1
    pd.testing.assert_series_equal(
        full[truncated.index], truncated, rtol=1e-6, atol=1e-12
    )


def test_session_predictions_cover_held_out_sessions_with_actual_outcomes(
    run, mixed_dir
):
    sessions = [
        hits
        for hits in split_sessions(read_table_rows(mixed_dir, "requests")).values()
        if hits[0]["ts"] >= CUTOFF
    ]
    keys = [(hits[0]["client_ip"], hits[0]["time_ms"]) for hits in sessions]
    durations = [
        (*key, hits[-1]["time_ms"] - key[1])
        for key, hits in zip(keys, sessions, strict=True)
    ]
    assert_same_rows(
        run(predict_session_length, mixed_dir).drop_columns("predicted_ms"), durations
    )

    goal_flags = [
        [hit["page"].endswith("/checkout/thanks") for hit in hits] for hits in sessions
    ]
    labels = [
        (*key, any(flags))
        for key, flags in zip(keys, goal_flags, strict=True)
        if flags[:3] == [False] * 3
    ]
    assert_same_rows(
        run(predict_session_conversion, mixed_dir).drop_columns("score"), labels
    )


def test_next_page_predictions_cover_held_out_transitions_with_actual_pages(
    run, mixed_dir
):
    expected = []
    hit_offsets = Counter()
    train_pages = set()
    for (client, _), session_hits in split_sessions(
        read_table_rows(mixed_dir, "requests")
    ).items():
        steps = enumerate(pairwise(session_hits), hit_offsets[client] + 1)
        expected += [
            (client, n, hit["page"], next_hit["page"])
            for n, (hit, next_hit) in steps
            if hit["ts"] >= CUTOFF
        ]
        train_pages |= {hit["page"] for hit in session_hits if hit["ts"] < CUTOFF}
        hit_offsets[client] += len(session_hits)
    result = run(predict_next_page, mixed_dir)
    assert_same_rows(result.drop_columns("predicted_page"), expected)
    assert set(result["predicted_page"].to_pylist()) <= train_pages


def test_forecasts_include_actual_volumes(run, mixed_dir):
    requests = read_table_rows(mixed_dir, "requests")
    request_counts = Counter(
        row["ts"].replace(second=0, microsecond=0) for row in requests
    )
    assert all(
        rps == request_counts[minute] / 60
        for minute, rps, _ in to_tuples(run(forecast_request_load, mixed_dir))
    )

    hits = extract_hits(requests)
    visits = {
        (hit["client_ip"], hit["url"])
        for hit in hits
        if 0 <= (hit["ts"] - CUTOFF).days < 3
    }
    url_counts = Counter(client for client, _ in visits)
    expected = {
        (hit["client_ip"], url_counts[hit["client_ip"]])
        for hit in hits
        if hit["ts"] < CUTOFF
    }
    assert_same_rows(
        run(predict_unique_urls, mixed_dir).drop_columns("predicted_urls"), expected
    )


def test_held_out_labels_do_not_affect_bot_scores(run, mixed_dir, tmp_path):
    requests = read_table_rows(mixed_dir, "requests")
    clients = sorted({row["client_ip"] for row in requests})[:30]
    futures = []
    for flip in (False, True):
        reviews = [
            (n, client, at(days=n), (n % 3 == 0) ^ (flip and n >= 13))
            for n, client in enumerate(clients)
        ]
        reviews += [
            (100, clients[0], at(days=20), None),
            (101, clients[1], at(days=1), True),
            (102, "-", at(), True),
        ]
        data_dir = write_tables(
            tmp_path / str(flip), requests=requests, client_reviews=reviews
        )
        futures.append(run.start(classify_bot_clients, data_dir))
    original, flipped = (
        future.result().to_pandas().set_index("client_ip").sort_index()
        for future in futures
    )
    assert original.bot_score.tolist() == pytest.approx(flipped.bot_score.tolist())
    assert original.split_name.value_counts().to_dict() == {
        "train": 13,
        "test": 17,
        "unlabelled": len(original) - 30,
    }
    assert original.is_bot[clients[:3]].tolist() == [True, True, False]


def test_labels_override_bot_scores_in_human_ranking(spark):
    scores = [
        ("crawler", None, 0.9),
        ("cleared", False, 0.8),
        ("convicted", True, 0.1),
        ("person", None, 0.2),
    ]
    rows = [
        request(at(minutes), client)
        for n, (client, _, _) in enumerate(scores)
        for minutes in (n, 10)
    ]
    scores_df = make_df(
        spark, scores, "client_ip string, is_bot boolean, bot_score double"
    )
    ranking_df = rank_human_clients(
        sessionize(make_requests_df(spark, rows)), scores_df
    )
    actual_df = ranking_df.select("client_ip", "rank_no", "rank_no_with_bots")
    assert sorted(to_tuples(actual_df)) == [("cleared", 1, 2), ("person", 2, 4)]


def test_clusters_are_compact_and_converged(run, mixed_dir):
    sessions = run(cluster_sessions, mixed_dir).to_pandas()
    log_features = np.log1p(sessions[["duration_ms", "hit_count", "unique_url_count"]])
    scaled_features = (log_features - log_features.mean()) / log_features.std(ddof=0)
    centroids = scaled_features.groupby(sessions.cluster_no).mean()
    squared_distances = (
        (scaled_features.to_numpy()[:, None] - centroids.to_numpy()) ** 2
    ).sum(axis=2)
    assert centroids.index.tolist() == [0, 1, 2, 3, 4]
    assert (squared_distances.argmin(axis=1) == sessions.cluster_no).mean() >= 0.95
    assert (
        squared_distances[sessions.index, sessions.cluster_no].sum()
        <= 0.15 * scaled_features.size
    )


def test_timeout_matches_gaussian_mixture_fit_on_unbinned_gaps(run, mixed_dir):
    hits = pd.DataFrame(
        extract_hits(read_table_rows(mixed_dir, "requests"))
    ).sort_values("time_ms")
    gaps = (
        hits.groupby("client_ip").time_ms.diff().loc[lambda gap: gap >= 1000].to_numpy()
    )
    log_gaps = np.log(gaps)
    responsibilities = np.array([gaps <= 900_000, gaps > 900_000], dtype=float)
    for _ in range(3_000):
        weights = responsibilities.mean(axis=1, keepdims=True)
        means = (responsibilities * log_gaps).mean(axis=1, keepdims=True) / weights
        stddevs = np.sqrt(
            (responsibilities * (log_gaps - means) ** 2).mean(axis=1, keepdims=True)
            / weights
        )
        responsibilities = (
            weights / stddevs * np.exp(-(((log_gaps - means) / stddevs) ** 2) / 2)
        )
        responsibilities /= responsibilities.sum(axis=0)

    [(gap_count, *params, log_timeout)] = to_tuples(
        run(learn_session_timeout, mixed_dir)
    )
    assert gap_count == len(gaps)
    assert params == pytest.approx(
        [weights[0, 0], means[0, 0], stddevs[0, 0], means[1, 0], stddevs[1, 0]],
        rel=1e-3,
    )
    short_density, long_density = (
        weights / stddevs * np.exp(-(((log_timeout - means) / stddevs) ** 2) / 2)
    ).ravel()
    assert short_density == pytest.approx(long_density, rel=1e-2)


def test_injected_anomalies_score_highest(spark):
    rng = random.Random(5)
    pages = ["/", "/p/a", "/p/b", "/c/x", "/search", "/a.js"]
    rows = [
        request(
            at(seconds=step * 30 + rng.randrange(25)), f"person-{n}", rng.choice(pages)
        )
        for n in range(300)
        for step in range(rng.randint(1, 12))
    ]
    rows += [
        request(at(seconds=n / 10), "scanner", f"/admin/{n}", status=404)
        for n in range(40)
    ]
    rows += [request(at(seconds=n), "scraper", f"/p/{n}") for n in range(80)]
    rows += [request(at(14 * n), "poller", "/status") for n in range(30)]
    scores = score_session_anomalies(make_requests_df(spark, rows)).toPandas()
    assert len(scores) == 303
    assert set(scores.nlargest(3, "unusual_score").client_ip) == {
        "scanner",
        "scraper",
        "poller",
    }


def test_routes_parameterize_variable_segments_and_keep_static_segments(run, tmp_path):
    names = ["ash", "birch", "cedar", "elm", "fir", "larch", "maple", "oak", "pine"]
    routes = {
        "https://a.example/": "/",
        "/account/login": "/account/login",
        "/account/orders?x=1": "/account/orders",
    }
    routes |= {
        "/account/orders/0042": "/account/orders/{id}",
        "/api/v1/stock": "/api/v1/stock",
    }
    for n, name in enumerate(names):
        routes[f"http://b.example/p/{name}-{n}"] = "/p/{slug}"
        routes[f"/c/{name}/sub{name}/list"] = "/c/{name}/{name}/list"
        routes[f"/img/{n}/main.jpg"] = "/img/{id}/main.jpg"
        routes[f"/assets/{name}.js"] = "/assets/{name}.js"
    data_dir = write_tables(
        tmp_path, requests=[request(at(0), url=url) for url in routes] * 2
    )

    future = run.start(session_route_counts, data_dir)
    assert {
        url: route for url, route, _ in to_tuples(run(learn_url_templates, data_dir))
    } == routes
    urls_per_route = pd.Series(routes).value_counts()
    assert {row[2:] for row in to_tuples(future.result())} == {
        (r, 2 * n, n) for r, n in urls_per_route.items()
    }


@pytest.mark.parametrize("status", [404, 200])
def test_scanner_traffic_does_not_collapse_valid_routes(run, tmp_path, status):
    routes = {
        url: url for url in ("/cart", "/search", "/checkout/thanks", "/account/login")
    }
    routes["/p/lamp-1234"] = "/p/{slug}"
    visits = [request(at(0), f"person-{n}", url) for n in range(25) for url in routes]
    prefixes = ("", "/account", "/checkout", "/p")
    probes = [
        request(at(0), "scanner", f"{prefix}/x{n}x", status)
        for n in range(1000)
        for prefix in prefixes
    ]
    data_dir = write_tables(tmp_path, requests=visits + probes)

    future = run.start(session_route_counts, data_dir)
    learned_routes = {
        url: route for url, route, _ in to_tuples(run(learn_url_templates, data_dir))
    }
    assert learned_routes.items() >= routes.items()
    assert set(learned_routes.values()) == {
        *routes.values(),
        *(f"{prefix}/{{name}}" for prefix in prefixes),
    }
    assert {
        route
        for client, _, route, *_ in to_tuples(future.result())
        if client != "scanner"
    } == set(routes.values())


def test_timeout_fit_raises_when_not_converged(spark, mixed_dir, monkeypatch):
    monkeypatch.setattr("footfall.models.timeout._MAX_ITERATIONS", 2)
    with pytest.raises(ArithmeticError, match="did not converge"):
        learn_session_timeout(spark, mixed_dir)
