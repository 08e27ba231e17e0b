"""Automated traffic detection: request bursts, periodic polling, heavy hitters and distributed scrapers."""

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from footfall.functions.clock import MINUTE_MS, intervals_between
from footfall.operators.sessions import compute_hit_gaps
from footfall.operators.similarity import similar_sets
from footfall.sources.requests import REQUEST_HITS_CTE, read_hits, read_requests
from footfall.storage.scratch import materialize_and_measure

_WINDOWS_PER_BLOCK = 10


def find_peak_windows(requests: DataFrame, window_ms: int = MINUTE_MS) -> DataFrame:
    """Find each client's busiest sliding window and its failure count. Ties go to the earliest window.

    Requests are counted per millisecond and partitioned by client and time block, with each block overlapping the
    previous one by one window. Window counts are differences of running sums, which takes linear time; a sliding
    frame would recompute the sum for every window.
    """
    time_ms = F.col("time_ms")
    block_ms = _WINDOWS_PER_BLOCK * window_ms
    block_window = Window.partitionBy("client_ip", "block").orderBy(time_ms)

    def rolling_sum(column: str) -> Column:
        expired_sum = F.sum(column).over(
            block_window.rangeBetween(Window.unboundedPreceding, -window_ms)
        )
        return F.sum(column).over(block_window) - F.zeroifnull(expired_sum)

    peak = F.min(F.struct(-F.col("size"), time_ms, "failed"))
    return (
        requests.groupBy("client_ip", time_ms)
        .agg(
            F.count("*").alias("requests"),
            F.count_if(F.col("elb_status_code") >= 400).alias("failures"),
        )
        .withColumn(
            "block",
            F.explode(intervals_between(time_ms, time_ms + window_ms - 1, block_ms)),
        )
        .withColumns(
            {"size": rolling_sum("requests"), "failed": rolling_sum("failures")}
        )
        .filter(time_ms >= F.col("block"))
        .groupBy("client_ip")
        .agg(
            F.sum("requests").alias("request_count"),
            F.max("size").alias("peak_requests"),
            peak.time_ms.alias("peak_ms"),
            peak.failed.alias("peak_failures"),
        )
    )


def find_polling_clients(
    requests: DataFrame, min_gaps: int = 10, min_period_seconds: int = 60
) -> DataFrame:
    """Find clients whose most frequent request gap, rounded to seconds, accounts for at least half of their gaps."""
    return (
        compute_hit_gaps(requests)
        .filter(F.col("gap_ms") > 0)
        .groupBy("client_ip", F.expr("(gap_ms + 500) div 1000").alias("seconds"))
        .count()
        .groupBy("client_ip")
        .agg(
            F.sum("count").alias("gap_count"),
            F.min_by("seconds", F.struct(-F.col("count"), "seconds")).alias(
                "period_seconds"
            ),
            F.max("count").alias("periodic_gaps"),
            (F.max("count") / F.sum("count")).alias("periodic_share"),
        )
        .filter(
            (F.col("gap_count") >= min_gaps)
            & (F.col("period_seconds") >= min_period_seconds)
        )
        .filter(F.col("periodic_share") >= 0.5)
    )


def heavy_hitters(
    hits: DataFrame, columns: list[str], error: float = 0.001
) -> DataFrame:
    """Find the most frequent values of ``columns`` in a single pass using fixed-size frequent-items sketches.

    Given N hits, values with at least 2 * ``error`` * N hits are always reported, and values with fewer than
    ``error`` * N never are. The error in each count is less than ``error`` * N.
    """
    estimates, metrics = materialize_and_measure(
        sketch_in_groups(hits, columns, error), hits=F.zeroifnull(F.sum("hits"))
    )
    return (
        estimates.select(F.explode("top").alias("item_kind", "items"))
        .select("item_kind", F.inline("items").alias("item", "hits"))
        .groupBy("item_kind", "item")
        .agg(
            F.sum("hits").alias("estimated_hits"),
            F.lit(metrics["hits"]).cast("long").alias("total_hits"),
        )
        .filter(F.col("estimated_hits") >= 1.5 * error * F.col("total_hits"))
    )


def sketch_in_groups(hits: DataFrame, columns: list[str], error: float) -> DataFrame:
    """Merge per-task sketches into as many groups as there are shuffle partitions, avoiding a single-task merge.

    A sketch with m counters has an error below 4/m of its hits, so the summed group errors stay within the bound
    for a single sketch. Sizing for half the allowed error lets the cutoff lie midway between the reporting bounds.
    """
    num_counters = F.lit(math.ceil(8 / error))
    sketches = [
        F.call_function("approx_top_k", F.col(name), num_counters, num_counters)
        for name in columns
    ]
    num_groups = int(hits.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    grouped = hits.select(
        *columns, (F.spark_partition_id() % num_groups).alias("group")
    ).groupBy("group")
    return grouped.agg(
        F.count("*").alias("hits"),
        F.map_from_arrays(F.lit(columns), F.array(*sketches)).alias("top"),
    )


def client_request_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each client's busiest one-minute sliding window, to detect scanners and choose rate limits."""
    return find_peak_windows(read_requests(spark, data_dir))


def periodic_clients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find clients that poll at a fixed interval, which inflates their engagement ranking."""
    return find_polling_clients(read_requests(spark, data_dir))


def approx_heavy_hitters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the clients and URLs with about 0.2% of the hits or more."""
    return heavy_hitters(read_hits(spark, data_dir), ["client_ip", "url"])


def similar_clients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of IP addresses that fetch nearly the same pages, which indicates a distributed scraper."""
    pages = (
        read_hits(spark, data_dir).select("client_ip", "page").toDF("set_id", "item")
    )
    pairs = similar_sets(pages, min_jaccard=0.6, min_size=20)
    return pairs.toDF(
        "client_a", "client_b", "pages_a", "pages_b", "shared_pages", "jaccard"
    )


CLIENT_REQUEST_BURSTS_SQL = f"""
WITH {REQUEST_HITS_CTE},
minutes AS (
    SELECT client_ip, time_ms, count(*) OVER sliding AS size,
           count(*) FILTER (elb_status_code >= 400) OVER sliding AS failed
    FROM timed
    WINDOW sliding AS (PARTITION BY client_ip ORDER BY time_ms RANGE BETWEEN 59999 PRECEDING AND CURRENT ROW))
SELECT client_ip, count(*) AS request_count, max(size) AS peak_requests,
       first(time_ms ORDER BY size DESC, time_ms) AS peak_ms,
       first(failed ORDER BY size DESC, time_ms) AS peak_failures
FROM minutes GROUP BY client_ip"""

PERIODIC_CLIENTS_SQL = f"""
WITH {REQUEST_HITS_CTE},
gaps AS (
    SELECT client_ip, (time_ms - lag(time_ms) OVER (PARTITION BY client_ip ORDER BY time_ms) + 500) // 1000 AS gap
    FROM (SELECT DISTINCT client_ip, time_ms FROM timed))
SELECT client_ip, CAST(sum(n) AS BIGINT) AS gap_count, first(gap ORDER BY n DESC, gap) AS period_seconds,
       max(n) AS periodic_gaps, max(n) / sum(n) AS periodic_share
FROM (SELECT client_ip, gap, count(*) AS n FROM gaps WHERE gap IS NOT NULL GROUP BY ALL)
GROUP BY client_ip HAVING gap_count >= 10 AND period_seconds >= 60 AND 2 * periodic_gaps >= gap_count"""
