"""Streaming ingestion jobs that parse raw log lines and deduplicate requests."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from footfall.functions.clock import date_partition
from footfall.functions.statuses import STATUS_COLUMNS
from footfall.plans.ingest import QUARANTINE, REQUESTS, ingest_lines
from footfall.sources.access_log import PARSED_LOG_CTE, read_log_table
from footfall.sources.tables import SCHEMAS, read_table
from footfall.storage.scratch import materialize_and_measure
from footfall.storage.store import Batch, Table
from footfall.streaming.runner import read_table_stream, replay, write_to_store

DISTINCT_REQUESTS = Table(
    "distinct_requests",
    SCHEMAS["requests"],
    lambda: date_partition(F.unix_millis("ts")),
)


def start_ingest(
    spark: SparkSession, inbox: str, store_path: str, every: str | None = None
) -> StreamingQuery:
    """Parse incoming ``access_log`` rows into the batch loader's request and quarantine tables."""
    return write_to_store(
        read_table_stream(spark, inbox, "access_log"), store_path, ingest_lines, every
    )


def start_deduplication(
    spark: SparkSession, inbox: str, store_path: str, every: str | None = None
) -> StreamingQuery:
    """Deduplicate incoming requests into `DISTINCT_REQUESTS`, regardless of how late the duplicates arrive."""
    return write_to_store(
        read_table_stream(spark, inbox, "requests"), store_path, append_unseen, every
    )


def append_unseen(batch: Batch, requests: DataFrame) -> None:
    """Append the requests that aren't stored yet, keeping the earliest delivery time of each.

    Duplicates match on every column except ``delivered_at``, so only the incoming date partitions are read, and
    only stored rows with a matching ``ts`` are compared in full.
    """
    timestamps, metrics = materialize_and_measure(
        requests.select("ts").distinct(),
        days=F.collect_set(DISTINCT_REQUESTS.partition_key()),
    )
    candidate_duplicates = batch.store.read(DISTINCT_REQUESTS, metrics["days"]).join(
        timestamps, "ts", "semi"
    )
    dedup_keys = [name for name in requests.columns if name != "delivered_at"]
    deduplicated = (
        requests.unionByName(
            candidate_duplicates.withColumn("stored", F.lit(True)),
            allowMissingColumns=True,
        )
        .groupBy(*dedup_keys)
        .agg(
            F.min("delivered_at").alias("delivered_at"),
            F.count("stored").alias("stored"),
        )
    )
    batch.append(DISTINCT_REQUESTS, deduplicated.filter("stored = 0"))


def stream_log_ingest(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Stream ``access_log``, and return the union of parsed and quarantined rows, one per input line."""
    store = replay(read_log_table(spark, data_dir), start_ingest, output=output)
    combined = store.read(REQUESTS).unionByName(
        store.read(QUARANTINE), allowMissingColumns=True
    )
    return combined.select(
        "file_id",
        "line_no",
        "reject_reason",
        "time_ms",
        "client_ip",
        "url",
        *STATUS_COLUMNS,
    )


def stream_drop_repeats(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Stream ``requests``, and return each distinct request with its earliest delivery time."""
    stored = replay(
        read_table(spark, data_dir, "requests"), start_deduplication, output=output
    ).read(DISTINCT_REQUESTS)
    first_delivery = F.col("delivered_at").alias("first_delivered_at")
    return stored.select(
        "ts",
        "elb",
        "client_ip",
        "client_port",
        "url",
        "elb_status_code",
        first_delivery,
    )


STREAM_LOG_INGEST_SQL = f"""
WITH {PARSED_LOG_CTE}
SELECT file_id, line_no, reject_reason, time_ms, client_ip, url, elb_status_code, backend_status_code
FROM parsed WHERE reject_reason IS NULL
UNION ALL BY NAME
SELECT file_id, line_no, reject_reason FROM parsed WHERE reject_reason IS NOT NULL"""

STREAM_DROP_REPEATS_SQL = """
SELECT make_timestamp(epoch_us(ts)) AS ts, elb, client_ip, client_port, url, elb_status_code,
       make_timestamp(first_us) AS first_delivered_at
FROM (SELECT * EXCLUDE (delivered_at), min(epoch_us(delivered_at)) AS first_us FROM requests GROUP BY ALL)"""
