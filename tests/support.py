"""Test data builders and pure-Python reference implementations for checking query results."""

import gzip
import math
import zlib
from collections.abc import Callable, Iterable
from concurrent.futures import Future, ThreadPoolExecutor
from datetime import UTC, datetime, timedelta
from itertools import groupby
from operator import itemgetter
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from footfall.sources.requests import with_time_and_page
from footfall.sources.tables import SCHEMAS

SITE = "https://shop.example:443"
START = datetime(2024, 3, 1, 9, tzinfo=UTC)
EPOCH = datetime(1970, 1, 1, tzinfo=UTC)
TABLE_SCHEMAS = SCHEMAS | {
    "events": "event_id bigint, ts timestamp_ntz, user_id bigint, event_type string"
}


def at(minutes: float = 0, **timedelta_kwargs: float) -> datetime:
    return START + timedelta(minutes=minutes, **timedelta_kwargs)


def ms(ts: datetime) -> int:
    return (ts - EPOCH) // timedelta(milliseconds=1)


def request(
    ts: datetime,
    client_ip: str = "1.1.1.1",
    url: str = "/",
    status: int = 200,
    **fields,
) -> dict:
    defaults = {
        "elb": "lb",
        "backend_ip": "172.16.0.1",
        "elb_status_code": status,
        "backend_status_code": status,
    }
    return (
        defaults
        | {"ts": ts, "client_ip": client_ip, "url": url, "delivered_at": ts}
        | fields
    )


def log_line(
    ts: datetime | str = START,
    client: str = "1.1.1.1",
    url: str = f"{SITE}/",
    **overrides: str,
) -> str:
    fields = {
        "ts": ts if isinstance(ts, str) else f"{ts:%Y-%m-%dT%H:%M:%S.%f}Z",
        "elb": "lb",
        "endpoint": f"{client}:54635",
        "backend": "172.16.0.1:80",
        "times": "0.00002 0.025 0.00003",
        "statuses": "200 200",
        "sizes": "0 699",
        "request": f'"GET {url} HTTP/1.1"',
        "agent": '"agent/1.0 (test)"',
        "tls": "AES128-SHA TLSv1.2",
    }
    return " ".join((fields | overrides).values())


def make_log_file_rows(
    file_id: int, lines: Iterable[str], delivered_at: datetime = START, step: int = 1
) -> list[dict]:
    return [
        {
            "file_id": file_id,
            "line_no": step * number,
            "delivered_at": delivered_at,
            "log_line": line,
        }
        for number, line in enumerate(lines, 1)
    ]


def decompress_lines(gz_bytes: bytes) -> list[str]:
    """Return the lines of a gzip file, or an empty list if it is corrupt."""
    try:
        return [line.decode() for line in gzip.decompress(gz_bytes).splitlines()]
    except (EOFError, OSError, zlib.error):
        return []


def make_arrow_table(rows: Iterable, schema: str) -> pa.Table:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [
        (
            row
            if isinstance(row, dict)
            else dict(zip(arrow_schema.names, row, strict=True))
        )
        for row in rows
    ]
    return pa.Table.from_pylist(records, arrow_schema)


def make_df(spark: SparkSession, rows: Iterable, schema: str) -> DataFrame:
    return spark.createDataFrame(
        make_arrow_table(rows, schema), StructType.fromDDL(schema)
    )


def make_requests_df(spark: SparkSession, rows: Iterable[dict]) -> DataFrame:
    return with_time_and_page(make_df(spark, rows, SCHEMAS["requests"]))


def write_tables(folder: Path, **rows_by_table: Iterable) -> str:
    """Write every standard table as Parquet. Omitted tables are written empty."""
    folder.mkdir(exist_ok=True)
    for name, schema in TABLE_SCHEMAS.items():
        pq.write_table(
            make_arrow_table(rows_by_table.get(name, []), schema),
            folder / f"{name}.parquet",
        )
    return str(folder)


def read_table_rows(data_dir: str, table_name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def to_tuples(table: DataFrame | pa.Table) -> list[tuple]:
    table = table.toArrow() if isinstance(table, DataFrame) else table
    return list(zip(*(column.to_pylist() for column in table.columns), strict=True))


def assert_same_rows(actual: DataFrame | pa.Table, expected: Iterable[tuple]) -> None:
    """Assert that rows match, ignoring order and float rounding. Naive timestamps are treated as UTC."""

    def normalize_rows(rows: Iterable[tuple]) -> list[tuple]:
        naive_rows = [
            tuple(v.replace(tzinfo=None) if isinstance(v, datetime) else v for v in row)
            for row in rows
        ]
        return sorted(
            naive_rows,
            key=lambda row: [
                repr(value) for value in row if not isinstance(value, float)
            ],
        )

    actual_rows = normalize_rows(to_tuples(actual))
    expected_rows = normalize_rows(expected)
    for actual_row, expected_row in zip(actual_rows, expected_rows, strict=False):
        for a, b in zip(actual_row, expected_row, strict=True):
            is_close = (
                isinstance(a, float)
                and isinstance(b, float)
                and math.isclose(a, b, abs_tol=1e-12)
            )
            assert a == b or is_close, f"{actual_row} != {expected_row}"
    assert len(actual_rows) == len(expected_rows)


def extract_hits(requests: Iterable[dict]) -> list[dict]:
    hits = [
        row
        for row in requests
        if row["elb_status_code"] == row["backend_status_code"] == 200
    ]
    return [
        row | {"time_ms": ms(row["ts"]), "page": row["url"].partition("?")[0]}
        for row in hits
    ]


def split_sessions(
    requests: Iterable[dict], gap_ms: int = 900_000, max_ms: float = math.inf
) -> dict[tuple, list]:
    """Sessionize requests and return the ordered hits keyed by (client, session number)."""
    sessions = {}
    sorted_hits = sorted(
        extract_hits(requests), key=itemgetter("client_ip", "ts", "url")
    )
    for client, hits in groupby(sorted_hits, itemgetter("client_ip")):
        session_id, session = -1, []
        for hit in hits:
            time_ms = hit["time_ms"]
            if (
                not session
                or time_ms - session[-1]["time_ms"] > gap_ms
                or time_ms - session[0]["time_ms"] > max_ms
            ):
                session_id += 1
                session = sessions[client, session_id] = []
            session.append(hit)
    return sessions


class QueryRunner:
    """Run each query once per data directory and cache the result.

    Queries run concurrently because small ones spend most of their time in planning.
    """

    def __init__(self, spark: SparkSession, pool: ThreadPoolExecutor):
        self._spark = spark
        self._pool = pool
        self._results: dict[tuple, Future] = {}

    def start(
        self, query: Callable[[SparkSession, str], DataFrame], data_dir: str
    ) -> Future:
        if (query, data_dir) not in self._results:
            self._results[query, data_dir] = self._pool.submit(
                self._execute, query, data_dir
            )
        return self._results[query, data_dir]

    def __call__(
        self, query: Callable[[SparkSession, str], DataFrame], data_dir: str
    ) -> pa.Table:
        return self.start(query, data_dir).result()

    def _execute(
        self, query: Callable[[SparkSession, str], DataFrame], data_dir: str
    ) -> pa.Table:
        return query(self._spark, data_dir).toArrow()
