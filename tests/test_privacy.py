"""Test pseudonymization, erasure and retention. All secrets, IP addresses and tokens are synthetic."""

import hmac
import re
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from footfall.functions.aliases import pseudonymize
from footfall.operators.sessions import sessionize
from footfall.plans import privacy
from footfall.plans.log_analysis import successful_hits
from footfall.plans.session_table import SESSIONS
from footfall.sources.access_log import log_hits, read_log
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
    to_tuples,
    write_tables,
)


def alias(text: str, secret: str = "demo-secret") -> str:
    return hmac.new(secret.encode(), text.encode(), "sha256").hexdigest()[:32]


def read_distinct_values(root_dir: Path, column: str) -> set:
    tables = [pq.ParquetFile(file).read() for file in root_dir.rglob("*.parquet")]
    return {
        value
        for table in tables
        if column in table.column_names
        for value in table[column].to_pylist()
    }


@pytest.mark.parametrize("secret", ["", "k" * 64, "é" * 40])
def test_pseudonymize_matches_hmac_sha256(spark, secret):
    assert spark.range(1).select(pseudonymize(F.lit("ünï"), secret)).first()[
        0
    ] == alias("ünï", secret)


def test_pseudonymization_changes_only_addresses_and_tokens(spark, tmp_path):
    def make_lines(mask) -> list[str]:
        return [
            log_line(
                client=mask("2001:db8::1"),
                url=f"/vid=a?VId={mask('%41?vid=b')}&avid=c&vid=&&vid={mask('d')}",
            ),
            log_line(
                endpoint=f"{mask('é')}:x:",
                request=f'" /?vid={mask("d")}"',
                agent='"a  ?vid=d 1.1.1.1"',
            ),
            log_line(client=mask("1.1.1.1"), url="/plain?"),
        ]

    data_dir = write_tables(
        tmp_path, access_log=make_log_file_rows(1, [*make_lines(str), "broken 1.1.1.1"])
    )
    published_df = privacy.pseudonymize_access_log(
        spark, data_dir, output=f"{tmp_path}/out"
    )
    assert_same_rows(
        published_df.select("line_no", "published_line"),
        enumerate(make_lines(alias), 1),
    )
    assert_same_rows(
        read_log(spark, f"{tmp_path}/out"), [(line,) for line in make_lines(alias)]
    )
    assert (tmp_path / "out" / "_withheld").read_text() == "1\n"


def test_pseudonymization_preserves_sessions(spark, mixed_dir, tmp_path):
    published_df = privacy.pseudonymize_access_log(
        spark, mixed_dir, "other", f"{tmp_path}/out"
    )
    assert all(
        re.fullmatch("[0-9a-f]{32}", digest)
        for (digest,) in to_tuples(published_df.select("client_alias"))
    )
    original_sessions = to_tuples(sessionize(successful_hits(spark, mixed_dir)))
    expected = [(alias(client, "other"), *rest) for client, *rest in original_sessions]
    assert_same_rows(sessionize(log_hits(read_log(spark, f"{tmp_path}/out"))), expected)


@pytest.mark.parametrize("stopped_in", ["commit", "purge"])
def test_interrupted_erasure_completes_on_retry_and_purges_data(
    spark, tmp_path, monkeypatch, stopped_in
):
    visits = {"gone": (0, 1), "cut": (-1440, 0, 5, 10, 100), "other": (0, 9)}
    lines = [
        log_line(at(minutes), client)
        for client, times in visits.items()
        for minutes in times
    ]
    store = Store(spark, str(tmp_path))
    store.apply(
        "log",
        privacy.load_history,
        make_df(spark, make_log_file_rows(1, lines), TABLE_SCHEMAS["access_log"]),
    )
    erasure_requests = [
        ("gone", ms(at(1))),
        ("cut", ms(at(0))),
        ("cut", 0),
        ("unknown", ms(at(0))),
    ]
    erasure_requests = make_df(
        spark, erasure_requests, "client_ip string, until_ms bigint"
    )
    with monkeypatch.context() as patch, pytest.raises(TypeError):
        patch.setattr(Store, stopped_in, None)
        privacy.erase_client_requests(store, erasure_requests)

    store = Store(spark, str(tmp_path))
    assert privacy.erase_client_requests(store, erasure_requests) == []
    assert_same_rows(
        store.read(privacy.RANKING), [("other", 1, 540_000, 1), ("cut", 2, 300_000, 2)]
    )
    assert_same_rows(
        store.read(SESSIONS).select("start_ms"),
        [(ms(at(minutes)),) for minutes in (0, 5, 100)],
    )
    assert read_distinct_values(tmp_path, "client_ip") == {"cut", "other"}
    assert read_distinct_values(tmp_path, "line_no") == {5, 6, 7, 8, 9}
    files_before_rerun = set(tmp_path.rglob("*"))
    privacy.erase_client_requests(Store(spark, str(tmp_path)), erasure_requests)
    assert set(tmp_path.rglob("*")) == files_before_rerun


def test_retention_recovers_from_failure_between_aggregation_and_purge(
    spark, tmp_path, monkeypatch
):
    rows = [request(at(days=day), f"day-{day}") for day in range(3)] + [
        request(at(0), "late", delivered_at=at(days=2))
    ]
    store = Store(spark, str(tmp_path))
    privacy.load_with_retention(
        store, make_df(spark, rows[:2], TABLE_SCHEMAS["requests"]), 2
    )
    with monkeypatch.context() as patch, pytest.raises(TypeError):
        patch.setattr(Store, "purge", None)
        privacy.load_with_retention(
            store, make_df(spark, rows, TABLE_SCHEMAS["requests"]), 2
        )
    assert "day-0" in read_distinct_values(tmp_path, "client_ip")

    store = Store(spark, str(tmp_path))
    assert (
        privacy.load_with_retention(
            store, make_df(spark, rows, TABLE_SCHEMAS["requests"]), 2
        )
        == []
    )
    assert read_distinct_values(tmp_path, "client_ip") == {"day-1", "day-2"}
    assert_same_rows(
        store.read(privacy.PAGE_SUMMARY), [(at(0).date(), "/", 200, 2, 2, 0)]
    )
