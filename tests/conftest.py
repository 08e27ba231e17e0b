import os
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql import SparkSession

from footfall.storage.store import Store
from tests import odd_rows
from tests.support import TABLE_SCHEMAS, QueryRunner, read_table_rows, write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.driver.memory", "4g")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.checkpoint.dir", str(tmp_path_factory.mktemp("shared")))
        # Deliberately not UTC: results must not depend on the session time zone.
        .config("spark.sql.session.timeZone", "America/New_York")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def pool():
    executor = ThreadPoolExecutor(4)
    yield executor
    executor.shutdown(cancel_futures=True)


@pytest.fixture(scope="session")
def run(spark, pool):
    return QueryRunner(spark, pool)


@pytest.fixture(scope="module")
def selected_queries(request):
    """Return the ``query`` parameters of the module's selected tests, so the queries can be started in advance."""
    return [
        item.callspec.params["query"]
        for item in request.session.items
        if item.module is request.module
    ]


@pytest.fixture
def many_partitions(spark):
    """Disable AQE partition coalescing so that small shuffles span multiple partitions, as large ones do."""
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


@pytest.fixture
def scanned_folders(monkeypatch):
    """Record the table folders that `Store.scan` reads during the test."""
    scanned, original_scan = [], Store.scan

    def record_and_scan(store, table, folders):
        scanned.extend(folders := list(folders))
        return original_scan(store, table, folders)

    monkeypatch.setattr(Store, "scan", record_and_scan)
    return scanned


@pytest.fixture(scope="session")
def samples():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def mixed_dir(spark, samples, tmp_path_factory):
    """Write the smallest sample tables with edge-case rows appended, and return their directory."""
    edge_cases = {
        "requests": odd_rows.edge_case_requests(),
        "access_log": odd_rows.edge_case_log_rows(),
        "ip_blocks": odd_rows.edge_case_ip_blocks(),
        "client_reviews": odd_rows.edge_case_reviews(),
        "events": odd_rows.edge_case_events(),
    }
    tables = {
        name: read_table_rows(f"{samples}/sf0.001", name) + edge_cases.get(name, [])
        for name in TABLE_SCHEMAS
    }
    return write_tables(tmp_path_factory.mktemp("mixed"), **tables)


@pytest.fixture(scope="session")
def empty_dir(spark, tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"))
