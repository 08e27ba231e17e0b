import gzip
from pathlib import Path

import duckdb
import pytest
from pyspark.sql import DataFrameWriter

from footfall.plans import history
from footfall.plans.delivery_checks import LINES
from footfall.plans.history import (
    CONSOLIDATED_CLIENTS_SQL,
    consolidate,
    consolidate_log_history,
)
from tests.support import (
    START,
    TABLE_SCHEMAS,
    decompress_lines,
    make_arrow_table,
    assert_same_rows,
    at,
    make_df,
    make_log_file_rows,
    log_line,
    request,
    read_table_rows,
    write_tables,
)


def test_consolidates_sources_into_output_tables(spark, tmp_path):
    lines = [log_line(at(0)), "a made-up broken line"]
    gzipped = [
        gzip.compress(newline.join(lines).encode()) for newline in ("\n", "\r\n")
    ]
    data_dir = write_tables(
        tmp_path,
        log_archives=[
            ("a.gz", START, gzipped[0]),
            ("b.gz", START, gzipped[1]),
            ("cut.gz", START, gzipped[0][:-1]),
        ],
        requests=[
            request(at(10)),
            request(at(10)),
            request(at(days=1), "failing", status=500),
        ],
        access_log=make_log_file_rows(1, lines)
        + make_log_file_rows(2, lines, step=2)
        + make_log_file_rows(3, [log_line(at(60))]),
    )
    output_dir = f"{tmp_path}/history"
    expected = [
        ("1.1.1.1", 1, 2, 2, 5, 2, 1, 600_000, 1),
        ("failing", 0, 1, 0, 0, 0, 0, 0, None),
    ]
    assert_same_rows(consolidate_log_history(spark, data_dir, output_dir), expected)

    skipped_df = spark.read.parquet(f"{output_dir}/skipped_files").select(
        "file", "copy_of"
    )
    assert_same_rows(skipped_df, [("b.gz", "a.gz"), ("cut.gz", None), ("2", "1")])
    assert_same_rows(
        spark.read.parquet(f"{output_dir}/quarantine").select("file", "line_no"),
        [("a.gz", 2), ("1", 2)],
    )
    assert len(list(Path(output_dir).glob("requests/log_date=2024-03-0[12]"))) == 2
    with pytest.raises(FileExistsError):
        consolidate_log_history(spark, data_dir, output_dir)


def test_log_lines_are_read_twice_and_parsed_once(spark, tmp_path, monkeypatch, capsys):
    lines_read = spark.sparkContext.accumulator(0)
    write = DataFrameWriter.parquet

    def count_lines(batches):
        for batch in batches:
            lines_read.add(batch.num_rows)
            yield batch

    monkeypatch.setattr(
        DataFrameWriter,
        "parquet",
        lambda writer, path: writer._df.explain() or write(writer, path),
    )
    lines_df = make_df(
        spark,
        make_log_file_rows(1, [log_line()]) + make_log_file_rows(2, [log_line()]),
        TABLE_SCHEMAS["access_log"],
    )
    archives_df = make_df(spark, [], f"{LINES.schema}, damage string")
    requests_df = make_df(spark, [], TABLE_SCHEMAS["requests"])
    clients_df = consolidate(
        archives_df,
        requests_df,
        lines_df.mapInArrow(count_lines, lines_df.schema),
        f"{tmp_path}/history",
    )
    assert_same_rows(clients_df, [("1.1.1.1", 0, 0, 1, 1, 1, 0, 0, 1)])
    assert lines_read.value == 2 * lines_df.count()
    assert capsys.readouterr().out.count("RLIKE(log_line") == 1


def test_handles_null_keys_null_lines_and_duplicate_rows(spark, tmp_path):
    lines = [log_line(at(0)), None, ""]
    data_dir = write_tables(
        tmp_path,
        requests=[request(at(0), None)] * 2,
        access_log=make_log_file_rows(1, lines)
        + make_log_file_rows(2, lines)
        + make_log_file_rows(None, lines)
        + make_log_file_rows(3, [log_line(at(1))]) * 2,
    )
    expected = [
        ("1.1.1.1", 0, 0, 4, 4, 1, 0, 60_000, 1),
        (None, 0, 2, 0, 0, 0, 0, 0, None),
    ]
    assert_same_rows(
        consolidate_log_history(spark, data_dir, f"{tmp_path}/history"), expected
    )
    assert spark.read.parquet(f"{tmp_path}/history/quarantine").count() == 4


@pytest.mark.parametrize("step", ["parse_log", "_write_requests"])
def test_row_count_mismatch_fails_job_before_writing_sessions(
    spark, tmp_path, monkeypatch, step
):
    original_step = getattr(history, step)
    monkeypatch.setattr(
        history,
        step,
        lambda *args: original_step(*args).filter("line_no IS DISTINCT FROM 2"),
    )
    data_dir = write_tables(
        tmp_path,
        requests=[request(at(0))],
        access_log=make_log_file_rows(1, [log_line()] * 2),
    )
    with pytest.raises(
        RuntimeError, match="read 3 lines and rows, but .* accounts for 2"
    ):
        consolidate_log_history(spark, data_dir, f"{tmp_path}/history")
    assert not (tmp_path / "history/sessions").exists()


def test_sample_data_matches_reference_sql(spark, mixed_dir):
    lines = read_table_rows(mixed_dir, "access_log")
    for archive_no, archive in enumerate(read_table_rows(mixed_dir, "log_archives"), 1):
        lines += make_log_file_rows(-archive_no, decompress_lines(archive["gz_bytes"]))
    with duckdb.connect() as conn:
        conn.register(
            "access_log", make_arrow_table(lines, TABLE_SCHEMAS["access_log"])
        )
        conn.execute(f"CREATE VIEW requests AS FROM '{mixed_dir}/requests.parquet'")
        expected = conn.execute(CONSOLIDATED_CLIENTS_SQL).fetchall()
    assert_same_rows(consolidate_log_history(spark, mixed_dir), expected)
