"""Ingest raw log lines into a typed request table, quarantining malformed lines."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.functions.clock import date_partition, utc_date
from footfall.sources.access_log import (
    PARSED_LOG_CTE,
    PARSED_SCHEMA,
    is_well_formed,
    parse_log,
    read_log_table,
)
from footfall.sources.deliveries import split_by_delivery_date, delivery_date
from footfall.sources.tables import read_table
from footfall.storage.scratch import output_path, write_and_read
from footfall.storage.store import Batch, Store, Table

_LINEAGE_SCHEMA = "file_id bigint, line_no bigint, delivered_at timestamp"

REQUESTS = Table(
    "requests",
    f"{_LINEAGE_SCHEMA}, {PARSED_SCHEMA}",
    partition=lambda: date_partition("time_ms"),
)
QUARANTINE = Table(
    "quarantine",
    f"{_LINEAGE_SCHEMA}, log_line string, reject_reason string",
    partition=delivery_date,
)


def ingest_lines(batch: Batch, lines: DataFrame) -> None:
    """Append each line to `REQUESTS` (partitioned by UTC event date) or `QUARANTINE`, in one pass with no shuffle."""
    batch.distribute(
        parse_log(lines), {REQUESTS: is_well_formed(), QUARANTINE: ~is_well_formed()}
    )


def ingest_deliveries(
    store: Store, deliveries: Iterable[tuple[str, DataFrame]]
) -> list[str]:
    """Ingest named deliveries in order, each exactly once, and return the names of those newly ingested."""
    return [
        name for name, lines in deliveries if store.apply(name, ingest_lines, lines)
    ]


def summarize_loaded_requests(requests: DataFrame) -> DataFrame:
    """Summarize `REQUESTS` by date and load balancer, counting rows delivered on a later date as late arrivals."""
    log_date = utc_date("time_ms")
    return requests.groupBy(log_date.alias("log_date"), "elb").agg(
        F.count("*").alias("request_count"),
        F.count_distinct("file_id").alias("file_count"),
        F.count_if(delivery_date() > log_date).alias("late_count"),
        F.min("time_ms").alias("first_ms"),
        F.max("time_ms").alias("last_ms"),
    )


def ingest_access_log(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Ingest ``access_log`` in one batch, and return the resulting request table."""
    store = Store(spark, output_path(spark, output))
    store.apply("access_log", ingest_lines, read_log_table(spark, data_dir))
    return store.read(REQUESTS).drop("delivered_at")


def quarantine_bad_lines(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the malformed lines of ``access_log``, each with the first validation rule that it fails."""
    rejected = parse_log(read_log_table(spark, data_dir)).filter(~is_well_formed())
    quarantine = rejected.select("file_id", "line_no", "log_line", "reject_reason")
    return write_and_read(quarantine.hint("rebalance"), output_path(spark, output))


def resume_log_ingest(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Ingest ``access_log`` in daily batches with a simulated crash and restart, and summarize the final table.

    The first run stops during the middle batch, with its rows written but not committed. The second run replays
    every batch, relying only on the store's persisted state.
    """
    path = output_path(spark, output)
    deliveries = split_by_delivery_date(read_table(spark, data_dir, "access_log"))
    if deliveries:
        crash_index = len(deliveries) // 2
        interrupted_store = Store(spark, path)
        ingest_deliveries(interrupted_store, deliveries[:crash_index])
        name, lines = deliveries[crash_index]
        ingest_lines(interrupted_store.begin(name), lines)

    restarted_store = Store(spark, path)
    ingest_deliveries(restarted_store, deliveries)
    return summarize_loaded_requests(restarted_store.read(REQUESTS))


INGEST_ACCESS_LOG_SQL = f"""
WITH {PARSED_LOG_CTE}
SELECT * EXCLUDE (delivered_at, log_line, reject_reason) FROM parsed WHERE reject_reason IS NULL"""

QUARANTINE_BAD_LINES_SQL = f"""
WITH {PARSED_LOG_CTE}
SELECT file_id, line_no, log_line, reject_reason FROM parsed WHERE reject_reason IS NOT NULL"""

RESUME_LOG_INGEST_SQL = f"""
WITH {PARSED_LOG_CTE},
loaded AS (
    SELECT *, CAST(make_timestamp(1000 * time_ms) AS DATE) AS log_date FROM parsed WHERE reject_reason IS NULL)
SELECT log_date, elb, count(*) AS request_count, count(DISTINCT file_id) AS file_count,
       count(*) FILTER (CAST(make_timestamp(epoch_us(delivered_at)) AS DATE) > log_date) AS late_count,
       min(time_ms) AS first_ms, max(time_ms) AS last_ms
FROM loaded GROUP BY ALL"""
