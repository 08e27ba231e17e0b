"""Test incremental session tables with late-arriving hits, replayed batches and interrupted runs."""

from datetime import date

from footfall.operators.session_merge import merge_sessions
from footfall.plans import session_table
from footfall.plans.backfill import load_daily_sessions, rebuild_day
from footfall.plans.ingest import QUARANTINE, REQUESTS, ingest_deliveries, ingest_lines
from footfall.plans.session_table import (
    CLIENT_TOTALS,
    SESSION_CHANGES,
    SESSIONS,
    load_totals,
    merge_daily_deliveries,
    merge_hits,
    merge_totals,
    read_totals,
)
from footfall.sources.deliveries import split_by_delivery_date
from footfall.storage.store import Store
from tests.support import (
    TABLE_SCHEMAS,
    assert_same_rows,
    at,
    make_df,
    make_log_file_rows,
    log_line,
    ms,
    request,
    make_requests_df,
)


def test_interrupted_ingest_resumes_without_duplicates(spark, tmp_path):
    lines = [log_line(), "a made-up broken line"]
    batches = split_by_delivery_date(
        make_df(
            spark,
            make_log_file_rows(1, lines) + make_log_file_rows(2, lines, at(days=1)),
            TABLE_SCHEMAS["access_log"],
        )
    )
    interrupted_store = Store(spark, str(tmp_path))
    ingest_deliveries(interrupted_store, batches[:1])
    ingest_lines(interrupted_store.begin(batches[1][0]), batches[1][1])

    store = Store(spark, str(tmp_path))
    assert ingest_deliveries(store, batches) == ["2024-03-02"]
    assert store.partitions(REQUESTS) == ["2024-03-01"]
    assert_same_rows(
        store.read(REQUESTS).select("file_id", "line_no"), [(1, 1), (2, 1)]
    )
    assert_same_rows(
        store.read(QUARANTINE).select("file_id", "reject_reason"),
        [(1, "shape"), (2, "shape")],
    )


def test_merge_is_atomic_idempotent_and_skips_unaffected_partitions(spark, tmp_path):
    store = Store(spark, str(tmp_path))
    existing_rows = [request(ts) for ts in (at(days=-2), at(0), at(20), at(days=2))]
    new_df = make_requests_df(spark, [request(at(10)), request(at(-5))])
    store.apply("old", load_totals, make_requests_df(spark, existing_rows))
    unaffected_dirs = {
        path
        for path in store.live_folders()
        if "sessions" in path and "03-01" not in path
    }

    merge_totals(store.begin("new"), new_df)
    assert Store(spark, str(tmp_path)).read(SESSIONS).count() == 4

    assert [store.apply("new", merge_totals, new_df) for _ in range(2)] == [True, False]
    assert_same_rows(
        store.read(SESSIONS, ["2024-03-01"]), [("1.1.1.1", ms(at(-5)), ms(at(20)), 4)]
    )
    assert_same_rows(
        read_totals(store), [("1.1.1.1", 6, 3, 25 * 60_000, ms(at(days=2)))]
    )
    assert len(unaffected_dirs) == 2
    assert unaffected_dirs < store.live_folders()


def test_totals_are_upserted_for_changed_clients_and_compacted(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(session_table, "_UPSERTS_PER_COMPACTION", 2)
    store = Store(spark, str(tmp_path))
    store.apply(
        "old",
        load_totals,
        make_requests_df(spark, [request(at(0), "busy"), request(at(0), "idle")]),
    )
    for minutes in (1, 2):
        store.apply(
            f"new-{minutes}",
            merge_totals,
            make_requests_df(spark, [request(at(minutes), "busy")]),
        )
        assert store.read(CLIENT_TOTALS).count() == 3
    assert_same_rows(
        read_totals(store),
        [("busy", 3, 1, 120_000, ms(at(2))), ("idle", 1, 1, 0, ms(at(0)))],
    )


def test_change_feed_is_exactly_once_across_restarts(spark, tmp_path):
    initial_rows = [request(at(0)), request(at(20))]
    for delivered_rows in (
        initial_rows,
        [*initial_rows, request(at(10), delivered_at=at(days=1))],
    ):
        store = Store(spark, str(tmp_path))
        merge_daily_deliveries(store, make_requests_df(spark, delivered_rows))
    assert_same_rows(
        store.read(SESSION_CHANGES).select("batch_id", "change_type", "start_ms"),
        [
            ("2024-03-01", "insert", ms(at(0))),
            ("2024-03-01", "insert", ms(at(20))),
            ("2024-03-02", "update", ms(at(0))),
            ("2024-03-02", "delete", ms(at(20))),
        ],
    )
    assert_same_rows(store.read(SESSIONS), [("1.1.1.1", ms(at(0)), ms(at(20)), 3)])


def test_backfill_can_empty_target_partition_without_affecting_others(spark, tmp_path):
    existing_rows = [request(at(hours=-9, minutes=5)), request(at(days=1))]
    before_midnight = request(at(hours=-9, minutes=-5))
    store = Store(spark, str(tmp_path))
    store.apply("load", load_daily_sessions, make_requests_df(spark, existing_rows))
    next_day_dirs = {
        path for path in store.live_folders() if path.endswith("2024-03-02")
    }
    for batch_id in ("first", "second"):
        store.apply(
            batch_id,
            rebuild_day,
            make_requests_df(spark, [*existing_rows, before_midnight]),
            date(2024, 3, 1),
        )
        assert store.live_folders() == next_day_dirs != set()


def test_late_hit_scans_only_candidate_partitions(spark, tmp_path, scanned_folders):
    daily_hits = [request(at(days=day), "daily") for day in range(8)]
    multi_day_hits = [
        request(at(minutes, days=1), "endless") for minutes in range(0, 3 * 1440, 10)
    ]
    store = Store(spark, str(tmp_path))
    store.apply("old", merge_hits, make_requests_df(spark, daily_hits + multi_day_hits))
    scanned_folders.clear()
    store.apply(
        "stray",
        merge_hits,
        make_requests_df(spark, [request(at(5, days=2), "endless")]),
    )
    assert {path[-5:] for path in scanned_folders if "=sessions" in path} == {
        "03-03",
        "03-05",
    }
    assert_same_rows(
        store.read(SESSIONS).select("hit_count"),
        [(len(multi_day_hits) + 1,), *[(1,)] * len(daily_hits)],
    )


def test_small_batch_filters_unaffected_clients_before_shuffle(spark, capsys):
    existing_df = spark.range(10**9).selectExpr(
        "string(id) client_ip", "id start_ms", "id end_ms", "1L hit_count"
    )
    merge_sessions(
        existing_df, make_df(spark, [("7", 0, 0, 1)], SESSIONS.schema)
    ).explain()
    plan_above_join, _, plan_below_join = capsys.readouterr().out.partition(
        "BroadcastHashJoin"
    )
    assert "Exchange hashpartitioning" in plan_above_join
    assert "LeftSemi" in plan_below_join
    assert "Exchange hashpartitioning" not in plan_below_join
