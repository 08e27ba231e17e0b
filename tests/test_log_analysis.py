import csv
import gzip
import json
from pathlib import Path

import duckdb
import pytest
from pyspark.errors import AnalysisException

from footfall.cli import TABLES_DIR, main
from footfall.operators.engagement import client_totals
from footfall.operators.sequence import collect_hit_chunks
from footfall.operators.sessions import merge_spans_into_sessions
from footfall.plans.ingest import QUARANTINE, REQUESTS, quarantine_bad_lines
from footfall.plans.log_analysis import (
    WRITTEN_RECORDS_SQL,
    analyse_log_archives,
    analyse_logs,
    client_engagement_ranking,
    session_report_records,
    sessionize_log,
    store_sessions,
)
from footfall.sinks.ranking import read_ranking_records, write_ranking
from footfall.sinks.session_report import write_session_report
from footfall.sources.access_log import log_hits
from footfall.storage.store import Store
from footfall.streaming.live_sessions import stream_session_report
from tests.support import (
    SITE,
    START,
    TABLE_SCHEMAS,
    decompress_lines,
    make_arrow_table,
    assert_same_rows,
    make_df,
    make_log_file_rows,
    log_line,
    read_table_rows,
    write_tables,
)

TIMESTAMPS = [
    "2015-07-22T09:00:28.019143Z",
    "2015-07-22T09:01:28.019143Z",
    "2015-07-22T09:16:28.019143Z",
    "2015-07-22T10:00:28.019143Z",
    "2015-07-23T10:00:28.019143Z",
]
LOG_LINES = [
    log_line(ts, "9.9.9.9" if n == 5 else "1.1.1.1", f"{SITE}/{n}")
    for n, ts in enumerate(TIMESTAMPS, 1)
]
EXPECTED_SESSION_REPORT = [
    f'1.1.1.1,{TIMESTAMPS[0]},{TIMESTAMPS[2]},"{SITE}/1---1\n{SITE}/2---1\n{SITE}/3---1","{SITE}/1\n{SITE}/2\n{SITE}/3"',
    f'1.1.1.1,{TIMESTAMPS[3]},{TIMESTAMPS[3]},"{SITE}/4---1","{SITE}/4"',
    f'9.9.9.9,{TIMESTAMPS[4]},{TIMESTAMPS[4]},"{SITE}/5---1","{SITE}/5"',
]
EXPECTED_DURATION_RANKING = ["(960000,1.1.1.1)", "(0,9.9.9.9)"]
# The third archive is deliberately truncated; its only hit would otherwise add a client.
COMPRESSED_LOG_FILES = {
    "a.log.gz": gzip.compress("\n".join(LOG_LINES[::2]).encode()),
    "b.log.gz": gzip.compress(
        "\r\n".join(
            [LOG_LINES[3], "junk", LOG_LINES[1], log_line(statuses="200 500")]
        ).encode()
    ),
    "c.log.gz": gzip.compress(f"{log_line(client='2.2.2.2')}\n".encode())[:-3],
}


def list_part_files(directory: str | Path) -> list[Path]:
    return sorted(Path(directory).glob("part-*"))


def read_part_files(directory: str | Path) -> str:
    return "".join(part.read_text() for part in list_part_files(directory))


def test_cli_writes_one_file_per_output_and_reports_damaged_archives(spark, tmp_path):
    for name, gz_bytes in COMPRESSED_LOG_FILES.items():
        (tmp_path / name).write_bytes(gz_bytes)
    output = tmp_path / "out"
    main(["analyse", f"{tmp_path}/*.gz", str(output), "--single-file"])

    assert read_part_files(output / "sessionUrlInfo") == "".join(
        f"{record}\n" for record in EXPECTED_SESSION_REPORT
    )
    assert (
        read_part_files(output / "longestSessionIp").splitlines()
        == EXPECTED_DURATION_RANKING
    )
    assert (
        len(list_part_files(output / "sessionUrlInfo"))
        == len(list_part_files(output / "longestSessionIp"))
        == 1
    )
    assert (
        json.loads(read_part_files(output / "damagedArchives"))["file_path"]
        == f"file:{tmp_path}/c.log.gz"
    )


def test_cli_runs_listed_query_and_refuses_to_overwrite(
    spark, mixed_dir, tmp_path, capsys
):
    main(["list"])
    assert "successful_hits" in capsys.readouterr().out
    command = ["query", "successful_hits", mixed_dir, str(tmp_path / "hits")]
    main(command)
    assert not spark.read.parquet(command[-1]).isEmpty()
    with pytest.raises(SystemExit, match="1"):
        main(command)


def test_analyse_log_archives_returns_written_records(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        log_archives=[
            (name, START, gz_bytes) for name, gz_bytes in COMPRESSED_LOG_FILES.items()
        ],
    )
    expected_sessions = [
        ("sessionUrlInfo", record, None) for record in EXPECTED_SESSION_REPORT
    ]
    expected_ranking = [
        ("longestSessionIp", record, rank)
        for rank, record in enumerate(EXPECTED_DURATION_RANKING, 1)
    ]
    assert_same_rows(
        analyse_log_archives(spark, data_dir), expected_sessions + expected_ranking
    )


def test_sample_archive_records_match_reference_sql(spark, samples):
    archives = read_table_rows(f"{samples}/sf0.01", "log_archives")
    lines = [
        line for archive in archives for line in decompress_lines(archive["gz_bytes"])
    ]
    conn = duckdb.connect()
    conn.register(
        "access_log",
        make_arrow_table(make_log_file_rows(1, lines), TABLE_SCHEMAS["access_log"]),
    )
    assert_same_rows(
        analyse_log_archives(spark, f"{samples}/sf0.01"),
        conn.execute(WRITTEN_RECORDS_SQL).fetchall(),
    )


def test_job_fails_before_writing_if_output_exists(spark, tmp_path):
    (tmp_path / "longestSessionIp").mkdir()
    with pytest.raises(FileExistsError):
        analyse_logs(spark, str(tmp_path / "unread"), str(tmp_path))
    assert [entry.name for entry in tmp_path.iterdir()] == ["longestSessionIp"]


def test_csv_layout_is_standard_csv(spark, tmp_path):
    client = 'a,"b"'
    lines = [
        log_line(ts, client, url)
        for ts, url in zip(TIMESTAMPS, ["/b\\", "/a,c", "/b\\"], strict=False)
    ]
    (tmp_path / "in.log").write_text("\n".join(reversed(lines)))
    output = analyse_logs(
        spark, str(tmp_path / "in.log"), str(tmp_path), gzipped=False, layout="csv"
    )

    report, ranking = (
        list(csv.reader(read_part_files(path).splitlines(True)))
        for path in (output.report, output.ranking)
    )
    assert report == [
        [client, TIMESTAMPS[0], TIMESTAMPS[2], "/a,c---1\n/b\\---2", "/b\\\n/a,c\n/b\\"]
    ]
    assert ranking == [["960000", client]]


@pytest.mark.parametrize("single_file", [False, True])
def test_ranking_files_are_in_rank_order(spark, tmp_path, many_partitions, single_file):
    totals = [(n * 37 % 11, f"10.0.0.{n}") for n in range(200)]
    path = str(tmp_path / "ranking")
    write_ranking(
        make_df(spark, totals, "total_session_ms bigint, client_ip string"),
        path,
        single_file=single_file,
    )

    expected = [
        f"({total},{client})"
        for total, client in sorted(totals, key=lambda row: (-row[0], row[1]))
    ]
    assert read_part_files(path).splitlines() == expected
    assert (len(list_part_files(path)) == 1) == single_file
    assert_same_rows(
        read_ranking_records(spark, path),
        [(record, rank) for rank, record in enumerate(expected, 1)],
    )


@pytest.mark.parametrize("layout", ["text", "csv"])
def test_writers_do_not_overwrite_existing_path(spark, tmp_path, layout):
    chunks_df = collect_hit_chunks(
        log_hits(make_df(spark, [(LOG_LINES[0],)], "log_line string")),
        ("ts_text", "url"),
    )
    for write, df in (
        (write_session_report, chunks_df),
        (write_ranking, client_totals(merge_spans_into_sessions(chunks_df))),
    ):
        with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
            write(df, str(tmp_path), layout)


def test_skewed_session_is_written_as_one_record(spark, tmp_path, many_partitions):
    urls = ["/a"] * 150 + ["/b"] * 50
    hits_df = log_hits(
        make_df(
            spark,
            [(log_line(TIMESTAMPS[0], url=url),) for url in urls],
            "log_line string",
        )
    )
    write_session_report(
        collect_hit_chunks(hits_df, ("ts_text", "url"), crowded_slot_hits=30),
        str(tmp_path / "report"),
    )
    all_urls = "\n".join(urls)
    assert (
        read_part_files(tmp_path / "report")
        == f'1.1.1.1,{TIMESTAMPS[0]},{TIMESTAMPS[0]},"/a---150\n/b---50","{all_urls}"\n'
    )


def test_stored_sessions_preserve_hit_order(spark, tmp_path):
    sessions_df = store_sessions(
        make_df(spark, [(line,) for line in reversed(LOG_LINES)], "log_line string"),
        str(tmp_path),
    )
    assert sorted(row.duration_ms for row in sessions_df.collect()) == [0, 0, 960_000]
    chunks = (
        spark.read.parquet(f"{tmp_path}/hits")
        .orderBy("client_ip", "session_id", "slot", "slot_part")
        .collect()
    )
    stored_hits = [
        (chunk.session_id, hit.ts_text, hit.elb_status_code)
        for chunk in chunks
        for hit in chunk.hits
    ]
    assert stored_hits == [
        (session_id, ts, 200)
        for session_id, ts in zip([0, 0, 0, 1, 0], TIMESTAMPS, strict=True)
    ]


def test_session_report_records_returns_one_row_per_session(spark, tmp_path):
    records_df = session_report_records(
        spark, write_tables(tmp_path, access_log=make_log_file_rows(1, LOG_LINES))
    )
    assert_same_rows(
        records_df,
        [
            ("1.1.1.1", 0, EXPECTED_SESSION_REPORT[0]),
            ("1.1.1.1", 1, EXPECTED_SESSION_REPORT[1]),
            ("9.9.9.9", 0, EXPECTED_SESSION_REPORT[2]),
        ],
    )


def test_cli_retains_tables_written_by_query(spark, tmp_path):
    data_dir = write_tables(
        tmp_path / "in",
        access_log=make_log_file_rows(1, [*LOG_LINES, "a made-up broken line"]),
    )
    main(["query", "ingest_access_log", data_dir, f"{tmp_path}/out"])
    store = Store(spark, f"{tmp_path}/out/{TABLES_DIR}")
    assert (
        spark.read.parquet(f"{tmp_path}/out").count()
        == store.read(REQUESTS).count()
        == len(LOG_LINES)
    )
    assert store.read(QUARANTINE).count() == 1


def test_line_with_bom_is_rejected_by_batch_and_streaming_queries(run, tmp_path):
    bom_line = "\N{ZERO WIDTH NO-BREAK SPACE}" + log_line(client="marked")
    data_dir = write_tables(
        tmp_path, access_log=make_log_file_rows(1, [bom_line, log_line(client="plain")])
    )
    queries = sessionize_log, stream_session_report, client_engagement_ranking
    futures = [run.start(query, data_dir) for query in queries]
    assert run(quarantine_bad_lines, data_dir)["log_line"].to_pylist() == [bom_line]
    assert all(
        future.result()["client_ip"].to_pylist() == ["plain"] for future in futures
    )
