"""Compare the built-in queries with their reference SQL on sample data mixed with edge-case rows."""

import duckdb
import pytest

from footfall.plans import (
    audience,
    automation,
    backfill,
    commerce,
    content,
    delivery_checks,
    engagement,
    friction,
    ingest,
    log_analysis,
    navigation,
    privacy,
    segments,
    service_health,
    session_stats,
    session_table,
    sessions,
    tuning,
)
from footfall.streaming import closed_sessions, live_sessions, loading, monitoring
from tests.support import TABLE_SCHEMAS, assert_same_rows

REFERENCE_QUERIES = {
    audience.client_retention_cohorts: audience.CLIENT_RETENTION_COHORTS_SQL,
    audience.daily_active_clients: audience.DAILY_ACTIVE_CLIENTS_SQL,
    audience.stitch_visitors: audience.STITCH_VISITORS_SQL,
    automation.client_request_bursts: automation.CLIENT_REQUEST_BURSTS_SQL,
    automation.periodic_clients: automation.PERIODIC_CLIENTS_SQL,
    backfill.backfill_session_day: backfill.BACKFILL_SESSION_DAY_SQL,
    commerce.campaign_attribution: commerce.CAMPAIGN_ATTRIBUTION_SQL,
    commerce.checkout_funnel: commerce.CHECKOUT_FUNNEL_SQL,
    commerce.products_viewed_together: commerce.PRODUCTS_VIEWED_TOGETHER_SQL,
    content.entry_exit_pages: content.ENTRY_EXIT_PAGES_SQL,
    content.page_dwell_time: content.PAGE_DWELL_TIME_SQL,
    content.site_search_terms: content.SITE_SEARCH_TERMS_SQL,
    content.url_tree_rollup: content.URL_TREE_ROLLUP_SQL,
    content.url_unique_visits: content.URL_UNIQUE_VISITS_SQL,
    delivery_checks.reconcile_log_files: delivery_checks.RECONCILE_LOG_FILES_SQL,
    engagement.daily_top_clients: engagement.DAILY_TOP_CLIENTS_SQL,
    engagement.engagement_by_network: engagement.ENGAGEMENT_BY_NETWORK_SQL,
    engagement.engagement_deciles: engagement.ENGAGEMENT_DECILES_SQL,
    engagement.events_engagement: engagement.EVENTS_ENGAGEMENT_SQL,
    engagement.longest_session_per_client: engagement.LONGEST_SESSION_PER_CLIENT_SQL,
    friction.abandoned_carts: friction.ABANDONED_CARTS_SQL,
    friction.broken_links: friction.BROKEN_LINKS_SQL,
    friction.slow_response_exits: friction.SLOW_RESPONSE_EXITS_SQL,
    ingest.ingest_access_log: ingest.INGEST_ACCESS_LOG_SQL,
    ingest.quarantine_bad_lines: ingest.QUARANTINE_BAD_LINES_SQL,
    ingest.resume_log_ingest: ingest.RESUME_LOG_INGEST_SQL,
    log_analysis.client_engagement_ranking: log_analysis.CLIENT_ENGAGEMENT_RANKING_SQL,
    log_analysis.session_url_report: log_analysis.SESSION_URL_REPORT_SQL,
    log_analysis.sessionize_log: log_analysis.SESSIONIZE_LOG_SQL,
    log_analysis.successful_hits: log_analysis.SUCCESSFUL_HITS_SQL,
    navigation.page_transitions: navigation.PAGE_TRANSITIONS_SQL,
    navigation.top_navigation_paths: navigation.TOP_NAVIGATION_PATHS_SQL,
    service_health.backend_error_episodes: service_health.BACKEND_ERROR_EPISODES_SQL,
    service_health.backend_latency_percentiles: service_health.BACKEND_LATENCY_PERCENTILES_SQL,
    service_health.tls_dependent_clients: service_health.TLS_DEPENDENT_CLIENTS_SQL,
    service_health.traffic_spikes: service_health.TRAFFIC_SPIKES_SQL,
    service_health.traffic_status_summary: service_health.TRAFFIC_STATUS_SUMMARY_SQL,
    session_stats.average_session_time: session_stats.AVERAGE_SESSION_TIME_SQL,
    session_stats.concurrent_sessions: session_stats.CONCURRENT_SESSIONS_SQL,
    session_table.merge_new_sessions: session_table.MERGE_NEW_SESSIONS_SQL,
    session_table.refresh_client_ranking: session_table.REFRESH_CLIENT_RANKING_SQL,
    session_table.session_change_feed: session_table.SESSION_CHANGE_FEED_SQL,
    sessions.assign_session_ids: sessions.ASSIGN_SESSION_IDS_SQL,
    sessions.failed_requests_in_sessions: sessions.FAILED_REQUESTS_IN_SESSIONS_SQL,
    sessions.session_fact_table: sessions.SESSION_FACT_TABLE_SQL,
    sessions.session_url_counts: sessions.SESSION_URL_COUNTS_SQL,
    sessions.sessions_by_ip_and_agent: sessions.SESSIONS_BY_IP_AND_AGENT_SQL,
    sessions.sessions_with_max_length: sessions.SESSIONS_WITH_MAX_LENGTH_SQL,
    log_analysis.session_report_records: log_analysis.SESSION_REPORT_RECORDS_SQL,
    privacy.erase_client_history: privacy.ERASE_CLIENT_HISTORY_SQL,
    privacy.expire_old_requests: privacy.EXPIRE_OLD_REQUESTS_SQL,
    segments.browser_device_report: segments.BROWSER_DEVICE_REPORT_SQL,
    segments.compare_session_periods: segments.COMPARE_SESSION_PERIODS_SQL,
    segments.explain_server_errors: segments.EXPLAIN_SERVER_ERRORS_SQL,
    tuning.delivery_lateness_impact: tuning.DELIVERY_LATENESS_IMPACT_SQL,
    tuning.gap_threshold_sweep: tuning.GAP_THRESHOLD_SWEEP_SQL,
    tuning.inter_hit_gap_histogram: tuning.INTER_HIT_GAP_HISTOGRAM_SQL,
    closed_sessions.stream_closed_sessions: closed_sessions.STREAM_CLOSED_SESSIONS_SQL,
    live_sessions.stream_client_ranking: live_sessions.STREAM_CLIENT_RANKING_SQL,
    live_sessions.stream_session_report: live_sessions.STREAM_SESSION_REPORT_SQL,
    loading.stream_drop_repeats: loading.STREAM_DROP_REPEATS_SQL,
    loading.stream_log_ingest: loading.STREAM_LOG_INGEST_SQL,
    monitoring.stream_retry_matches: monitoring.STREAM_RETRY_MATCHES_SQL,
    monitoring.stream_traffic_windows: monitoring.STREAM_TRAFFIC_WINDOWS_SQL,
    monitoring.stream_trending_pages: monitoring.STREAM_TRENDING_PAGES_SQL,
}


@pytest.fixture(scope="module")
def database(run, selected_queries, mixed_dir):
    for query in selected_queries:
        run.start(query, mixed_dir)
    with duckdb.connect() as connection:
        for table_name in TABLE_SCHEMAS:
            connection.execute(
                f"CREATE VIEW {table_name} AS SELECT * FROM '{mixed_dir}/{table_name}.parquet'"
            )
        yield connection


@pytest.mark.parametrize("query", REFERENCE_QUERIES)
def test_matches_sql(run, database, mixed_dir, query):
    result = run(query, mixed_dir)
    expected = database.execute(
        f"SELECT {', '.join(result.column_names)} FROM ({REFERENCE_QUERIES[query]})"
    ).fetchall()
    assert expected
    assert_same_rows(result, expected)
