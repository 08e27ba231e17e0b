"""Test streaming behavior across micro-batches. Final results are validated against SQL elsewhere."""

import os
import re
import time
from itertools import count
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrameWriter, SparkSession

from footfall.storage import scratch
from footfall.storage.store import Store
from footfall.streaming import (
    closed_sessions,
    live_sessions,
    loading,
    monitoring,
    runner,
)
from footfall.streaming.runner import StartJob
from tests.support import (
    TABLE_SCHEMAS,
    make_arrow_table,
    assert_same_rows,
    at,
    make_df,
    log_line,
    ms,
    request,
)


class StreamingJobHarness:
    """Writes input files for a streaming job, restarting it from its checkpoint for each file."""

    def __init__(self, spark: SparkSession, folder: Path, start_job: StartJob):
        self._spark = spark
        self._folder = folder
        self._start_job = start_job
        self._files = (folder / "inbox" / str(index) for index in count())
        (folder / "inbox").mkdir()

    def requests(self, *rows: dict, age_days: int = 0) -> Store:
        pq.write_table(
            make_arrow_table(rows, TABLE_SCHEMAS["requests"]), file := next(self._files)
        )
        return self._deliver(file, age_days)

    def lines(self, *lines: str, age_days: int = 0) -> Store:
        (file := next(self._files)).write_text("\n".join(lines))
        return self._deliver(file, age_days)

    def _deliver(self, file: Path, age_days: int) -> Store:
        os.utime(file, (time.time() - age_days * 86_400,) * 2)
        return self.resume()

    def resume(self) -> Store:
        self._start_job(
            self._spark, f"{self._folder}/inbox", f"{self._folder}/store"
        ).awaitTermination()
        return Store(self._spark, f"{self._folder}/store")


@pytest.mark.parametrize("published", [False, True])
def test_processes_exactly_once_despite_crash_before_or_after_commit(
    spark, tmp_path, monkeypatch, published
):
    original_commit = Store.commit

    def failing_commit(store, batch):
        if published:
            original_commit(store, batch)
        raise RuntimeError("made-up crash")

    harness = StreamingJobHarness(spark, tmp_path, monitoring.start_traffic_windows)
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="made-up crash"
    ):
        patch.setattr(Store, "commit", failing_commit)
        harness.requests(request(at(0)))
    windows_df = harness.requests(request(at(0), delivered_at=at(days=30))).read(
        monitoring.TRAFFIC_WINDOWS
    )
    assert_same_rows(
        windows_df.select("window_start", "request_count"),
        [(at(-offset), 2) for offset in range(5)],
    )


def test_sessions_close_only_when_they_can_no_longer_be_extended(spark, tmp_path):
    harness = StreamingJobHarness(
        spark, tmp_path, closed_sessions.start_closing_sessions
    )
    store = harness.requests(request(at(0)), request(at(75), "other"))
    assert store.read(closed_sessions.CLOSED_SESSIONS).isEmpty()

    boundary_request = request(at(15), url="/b", delivered_at=at(75))
    late_request = request(at(16), delivered_at=at(120))
    store = harness.requests(boundary_request, late_request)
    assert_same_rows(
        store.read(closed_sessions.CLOSED_SESSIONS),
        [("1.1.1.1", ms(at(0)), ms(at(15)), 2, 2)],
    )
    assert_same_rows(
        store.read(closed_sessions.OPEN_SESSION_URLS).select("client_ip"), [("other",)]
    )
    assert_same_rows(
        store.read(closed_sessions.LATE_REQUESTS).select("ts"), [(at(16),)]
    )


def test_redelivered_requests_are_deduplicated(spark, tmp_path):
    rows = [
        request(at(0), backend_processing_time=seconds)
        for seconds in (None, float("nan"), 0.5)
    ]
    harness = StreamingJobHarness(spark, tmp_path, loading.start_deduplication)
    harness.requests(*rows, *rows)
    store = harness.requests(*(row | {"delivered_at": at(days=400)} for row in rows))
    assert_same_rows(
        store.read(loading.DISTINCT_REQUESTS).select("delivered_at"), [(at(0),)] * 3
    )


def test_late_log_line_merges_reported_sessions(spark, tmp_path):
    harness = StreamingJobHarness(spark, tmp_path, live_sessions.start_session_report)
    harness.lines(log_line(at(890), url="/b"), log_line(at(910), url="/a"))
    harness.lines("a made-up broken line")
    report_df = harness.lines(log_line(at(900), url="/b")).read(
        live_sessions.SESSION_REPORT
    )
    assert_same_rows(
        report_df.select("start_ms", "hit_count", "url_counts"),
        [(ms(at(890)), 3, "/a---1\n/b---2")],
    )


def test_new_sessions_are_reported_without_reading_stored_urls(
    spark, tmp_path, scanned_folders
):
    harness = StreamingJobHarness(spark, tmp_path, live_sessions.start_session_report)
    url_span_folders = harness.lines(log_line(at(0), url="/a")).folders(
        live_sessions.URL_SPANS
    )
    scanned_folders.clear()
    store = harness.lines(log_line(at(60), url="/b"), log_line(at(0), "2.2.2.2", "/c"))
    assert not set(url_span_folders) & set(scanned_folders)
    report_df = store.read(live_sessions.SESSION_REPORT)
    assert_same_rows(
        report_df.select("url_counts"), [("/a---1",), ("/b---1",), ("/c---1",)]
    )


def test_earlier_session_start_preserves_stored_urls_with_duplicates_and_nulls(
    spark, tmp_path
):
    def make_hits_df(*rows: tuple):
        hit_rows = [
            (client_ip, ms(at(minutes)), str(minutes), url)
            for client_ip, minutes, url in rows
        ]
        return make_df(
            spark,
            hit_rows,
            "client_ip string, time_ms bigint, ts_text string, url string",
        )

    store = Store(spark, f"{tmp_path}/store")
    edge_cases = [(None, 0, "/"), ("b", 0, None), ("b", 0, "")]
    store.apply(
        "first",
        live_sessions.revise_report,
        make_hits_df(*edge_cases, ("a", 2335, "/x"), ("a", 2345, "/y")),
    )
    store.apply(
        "second",
        live_sessions.revise_report,
        make_hits_df(*edge_cases, ("a", 2325, "/x"), ("a", 2325, "/x")),
    )
    report_df = store.read(live_sessions.SESSION_REPORT).select(
        "client_ip", "session_start", "session_end", "url_counts"
    )
    assert_same_rows(
        report_df, [("a", "2325", "2345", "/x---3\n/y---1"), ("b", "0", "0", "2\n---2")]
    )


def test_retry_after_midnight_updates_previous_day_failure(spark, tmp_path):
    harness = StreamingJobHarness(spark, tmp_path, monitoring.start_retry_matching)
    harness.requests(
        request(at(900, seconds=-10), status=503), request(at(900, seconds=40))
    )
    retries_df = harness.requests(request(at(900, seconds=5))).read(monitoring.RETRIES)
    assert_same_rows(retries_df.select("wait_us"), [(15_000_000,)])


def test_parquet_file_with_old_mtime_is_ingested_once(spark, tmp_path):
    harness = StreamingJobHarness(spark, tmp_path, monitoring.start_traffic_windows)
    harness.requests(request(at(0)))
    harness.requests(request(at(0)), age_days=365)
    assert_same_rows(
        harness.resume().read(monitoring.TRAFFIC_WINDOWS).select("request_count"),
        [(2,)] * 5,
    )


def test_text_file_with_old_mtime_is_ingested_once(spark, tmp_path):
    harness = StreamingJobHarness(spark, tmp_path, live_sessions.start_session_report)
    harness.lines(log_line(at(0)))
    harness.lines(log_line(at(1)), age_days=365)
    assert_same_rows(
        harness.resume().read(live_sessions.SESSION_REPORT).select("hit_count"), [(2,)]
    )


def test_retry_matching_prunes_hourly_partitions_and_avoids_rewrites(
    spark, tmp_path, scanned_folders
):
    harness = StreamingJobHarness(spark, tmp_path, monitoring.start_retry_matching)
    store_before = harness.requests(
        request(at(0), status=500), *(request(at(hours=n, seconds=9)) for n in range(5))
    )
    scanned_folders.clear()
    store = harness.requests(
        request(at(hours=3, seconds=-1), status=500), request(at(seconds=30))
    )
    assert_same_rows(
        store.read(monitoring.RETRIES).select("wait_us"), [(9_000_000,), (10_000_000,)]
    )
    assert {folder[-3:] for folder in scanned_folders if "successes" in folder} == {
        "T11",
        "T12",
    }
    assert store_before.live_folders() < store.live_folders()


def test_retry_matching_scans_successes_once(spark, tmp_path, monkeypatch, capsys):
    harness = StreamingJobHarness(spark, tmp_path, monitoring.start_retry_matching)
    write = DataFrameWriter.parquet
    monkeypatch.setattr(
        DataFrameWriter,
        "parquet",
        lambda writer, path: writer._df.explain() or write(writer, path),
    )
    store = harness.requests(request(at(0), status=500), request(at(seconds=1)))
    assert_same_rows(store.read(monitoring.RETRIES).select("wait_us"), [(1_000_000,)])
    plans = capsys.readouterr().out
    # The batch is scanned once for storage and once for matching. The file scans are new failures and stored successes.
    assert plans.count("Scan ExistingRDD") == 2
    assert len(re.findall(r"FileScan parquet \[client_ip#\d+,url#\d+,ts#", plans)) == 2


def test_retry_matching_deduplicates_and_excludes_null_keys(spark, tmp_path):
    failures = [
        request(at(0), url=url, status=500) for url in ("", "/late", "/never")
    ] * 2
    null_key_rows = [
        request(at(seconds=seconds), status=status) | {column: None}
        for column in ("client_ip", "url", "ts")
        for seconds, status in ((0, 500), (1, 200))
    ]
    harness = StreamingJobHarness(spark, tmp_path, monitoring.start_retry_matching)
    harness.requests(
        *failures,
        *null_key_rows,
        request(at(seconds=2), url=""),
        request(at(0), url="/never"),
    )
    harness.requests()
    successes = (
        request(at(seconds=3), url=""),
        request(at(1), url="/late"),
        request(at(1, microseconds=1), url="/never"),
    )
    retries_df = harness.requests(*failures, *null_key_rows, *successes).read(
        monitoring.RETRIES
    )
    assert_same_rows(
        retries_df.select("url", "wait_us"),
        [("", 2_000_000), ("/late", 60_000_000), ("/never", None)],
    )


def test_streams_compact_tables_and_clean_up_scratch_tables(
    spark, tmp_path, monkeypatch
):
    scratch_paths, write = [], scratch.write_and_read
    monkeypatch.setattr(
        scratch,
        "write_and_read",
        lambda df, path, *_: scratch_paths.append(path) or write(df, path),
    )
    monkeypatch.setattr(runner, "_FOLDERS_PER_COMPACTION", 3)
    harness = StreamingJobHarness(spark, tmp_path, loading.start_deduplication)
    stores = [harness.requests(request(at(minutes))) for minutes in range(3)]
    assert [len(store.live_folders()) for store in stores] == [1, 2, 1]
    assert stores[-1].read(loading.DISTINCT_REQUESTS).count() == len(scratch_paths) == 3
    assert not any(map(os.path.exists, scratch_paths))
