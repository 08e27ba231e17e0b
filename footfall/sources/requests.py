"""Read the typed ``requests`` table and add the derived columns that most jobs use."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.functions.statuses import is_success
from footfall.functions.urls import strip_query_string
from footfall.sources.tables import read_table


def with_time_and_page(requests_df: DataFrame) -> DataFrame:
    """Add ``time_ms`` (``ts`` floored to epoch milliseconds) and ``page`` (``url`` without its query string)."""
    return requests_df.withColumns(
        {"time_ms": F.unix_millis("ts"), "page": strip_query_string("url")}
    )


def read_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all requests, regardless of status code."""
    return with_time_and_page(read_table(spark, data_dir, "requests"))


def read_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read requests where both the load balancer and the backend returned 200. Duplicates are kept."""
    return read_requests(spark, data_dir).filter(is_success())


REQUEST_HITS_CTE = """
timed AS (
    SELECT *, CAST(floor(epoch_us(ts) / 1000) AS BIGINT) AS time_ms, split_part(url, '?', 1) AS page,
           CAST(make_timestamp(epoch_us(ts)) AS DATE) AS log_date
    FROM requests),
request_hits AS (SELECT * FROM timed WHERE elb_status_code = 200 AND backend_status_code = 200)"""
